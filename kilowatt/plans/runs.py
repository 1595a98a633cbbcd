"""Whole scheduled runs, from raw tables to published results."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatt.config import DEFAULTS, Settings
from kilowatt.operators import reports
from kilowatt.plans import models, panel, pricing, sessions
from kilowatt.sources.sinks import work_path, write_table
from kilowatt.sources.storage import path_exists
from kilowatt.sources.tables import read_charge_sessions, read_grid_info, read_metrics, read_tick_calendar

SESSION_REPORTS = (
    reports.sessions_by_hour, reports.sessions_by_weekday, reports.energy_distribution, reports.charging_vs_idle,
    reports.idle_distribution, reports.revenue_distribution, reports.efficiency_by_hour,
    reports.sensitivity_distribution, reports.sensitivity_by_time_of_day,
)
PANEL_REPORTS = (
    reports.utilization_heatmap, reports.zone_windows, reports.utilization_distribution, reports.cbd_vs_suburb,
    reports.dynamic_vs_static, reports.revenue_gain_by_hour, reports.utilization_by_hour, reports.rank_peak_hours,
    reports.period_volatility, reports.queue_by_hour, reports.price_distribution,
)


def _preprocess(spark: SparkSession, base_dir: str, out_dir: str, s: Settings = DEFAULTS) -> tuple[DataFrame, DataFrame]:
    """The panel and the processed sessions, stored under ``out_dir`` and read back."""
    processed = sessions.run_session_preprocessing(spark, read_charge_sessions(spark, base_dir), out_dir, s)
    cells = panel.run_panel_alignment(
        spark, read_metrics(spark, base_dir), read_tick_calendar(spark, base_dir), read_grid_info(spark, base_dir), os.path.join(out_dir, "panel"), s
    )
    return cells, processed


def model_tariff_run(spark: SparkSession, base_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """The pricing run on trained models: all episodes priced from their predictions, without exploration."""
    run_dir = work_path(spark, "model_run", fresh=True)
    cells, processed = _preprocess(spark, base_dir, run_dir, s)
    predictions, hourly = models.model_signals(spark, base_dir, cells, processed, run_dir)
    pricing.run_tariff_learning(spark, cells, None, run_dir, epsilon=pricing.EXACT, predictions=predictions, hourly_revenue=hourly, s=s)
    return pricing.priced_signals(spark, run_dir, s)


def run_refresh(spark: SparkSession, base_dir: str, out_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """Store the preprocessed tables, every report and the tariffs, then publish them together under ``out_dir``.

    Reports and pricing read only the stored sessions and panel. Each refresh writes
    to a folder of its own. Its last step adds a row to ``<out_dir>/published``, and
    ``published_table`` reads from the newest refresh there: readers see all of a
    refresh or nothing of it. Returns stage, table_name and row_count of each table.
    """
    folder = os.path.join(out_dir, f"refresh-{uuid.uuid4().hex}")
    cells, processed = _preprocess(spark, base_dir, folder, s)
    tables = [("preprocessing", "processed_sessions"), ("preprocessing", "panel")]
    for source, jobs in ((processed, SESSION_REPORTS), (cells, PANEL_REPORTS)):
        for job in jobs:
            write_table(job(source), os.path.join(folder, job.__name__))
            tables.append(("reports", job.__name__))
    run_dir = os.path.join(folder, "pricing_run")
    priced = {"policy": pricing.run_tariff_learning(spark, cells, processed, run_dir, s=s)}
    priced |= {"tariff_recommendations": pricing.read_decisions(spark, run_dir), "metrics_summary": pricing.read_history(spark, run_dir)}
    for name, table in priced.items():
        write_table(table, os.path.join(folder, name))
        tables.append(("pricing", name))
    counts = [(stage, name, spark.read.parquet(os.path.join(folder, name)).count()) for stage, name in tables]
    row = spark.range(1).select(F.lit(os.path.basename(folder)).alias("folder"), F.current_timestamp().alias("published_at"))
    write_table(row, os.path.join(out_dir, "published"), mode="append")
    return spark.createDataFrame(counts, "stage string, table_name string, row_count long")


def published_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A table of the newest published refresh under ``out_dir``."""
    log = os.path.join(out_dir, "published")
    if not path_exists(spark, log):
        raise FileNotFoundError(f"nothing is published under {out_dir}")
    newest = spark.read.parquet(log).agg(F.max_by("folder", "published_at")).first()[0]
    return spark.read.parquet(os.path.join(out_dir, newest, name))


def scheduled_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole scheduled run over ``base_dir``: preprocessing, all reports and the tariffs, 25 tables in all."""
    return run_refresh(spark, base_dir, work_path(spark, "refreshed", fresh=True))
