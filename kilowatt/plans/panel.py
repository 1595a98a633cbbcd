"""Telemetry jobs: tick index, aligned panel, rolling volume, quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatt.config import DEFAULTS, Settings
from kilowatt.operators import capacity
from kilowatt.operators import panel as ops
from kilowatt.operators import quality
from kilowatt.sources.checks import REQUIRED_PANEL_COLUMNS, warn_absent, warn_missing
from kilowatt.sources.schemas import METRICS
from kilowatt.sources.sinks import shared_dir, work_path, write_table
from kilowatt.sources.tables import absent_columns, read_grid_info, read_metrics, read_tick_calendar


def tick_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number the calendar's ticks and give each its timestamp."""
    return ops.tick_index(read_tick_calendar(spark, base_dir))


def _cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.align_cells(
        read_metrics(spark, base_dir), ops.tick_index(read_tick_calendar(spark, base_dir)), read_grid_info(spark, base_dir)
    )


def panel_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four metrics aligned on (tick, district) with timestamps and district attributes."""
    return _cells(spark, base_dir).select(*ops.CELL_COLUMNS)


def panel_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per aligned cell: calendar parts, utilisation, price, revenue, queue, density, zone."""
    return ops.panel_features(_cells(spark, base_dir)).select("timestamp_idx", "gridID", *ops.FEATURE_COLUMNS)


def rolling_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per district, the trailing 36-row mean of session volume."""
    return ops.rolling_volume(_cells(spark, base_dir)).select("timestamp_idx", "gridID", "rolling_3h_volume")


def load_panel(spark: SparkSession, base_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """The 39-column panel built from the input tables (lazy)."""
    return ops.build_panel(
        read_metrics(spark, base_dir), read_tick_calendar(spark, base_dir), read_grid_info(spark, base_dir), s
    )


def write_panel(panel: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the panel partitioned by date, ordered by district then time in each partition."""
    write_table(panel, path, partition_by=["date"], sort_within=["gridID", "timestamp", "timestamp_idx"], mode=mode)


def run_panel_alignment(
    spark: SparkSession,
    metrics: dict[str, DataFrame],
    calendar: DataFrame,
    grids: DataFrame,
    out_path: str,
    s: Settings = DEFAULTS,
) -> DataFrame:
    """Build and write the panel at ``out_path`` (replacing earlier output); returns it read back."""
    panel = ops.build_panel(metrics, calendar, grids, s)
    warn_missing(panel, REQUIRED_PANEL_COLUMNS, "panel")
    write_panel(panel, out_path)
    return spark.read.parquet(out_path).select(*ops.PANEL_COLUMNS)


def panel_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole telemetry job, written to a fresh folder under the shared folder."""
    warn_absent(absent_columns(spark, base_dir, "grid_info"), "district table")
    out = work_path(spark, "panel", fresh=True)
    return run_panel_alignment(
        spark, read_metrics(spark, base_dir), read_tick_calendar(spark, base_dir), read_grid_info(spark, base_dir), out
    )


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Cells of a metric matrix stored as CSV: a row per tick, and after the tick a column per district.

    The header names the districts, so their columns may stand in any order. Every
    column of every row gives a cell; text that isn't a number is NULL.
    """
    wide = spark.read.option("header", True).csv(path)
    tick, *districts = wide.columns
    numbers = wide.select(F.col(f"`{tick}`").try_cast("int").alias("tick"), *[F.col(f"`{c}`").try_cast("double").alias(c) for c in districts])
    return ops.unpivot_metric(numbers)


def run_panel_from_matrices(
    spark: SparkSession, matrices: dict[str, str], calendar: DataFrame, grids: DataFrame, out_path: str, s: Settings = DEFAULTS
) -> DataFrame:
    """Build and write the panel from one CSV matrix per metric (metric name to path).

    The occupancy matrix decides which rows exist, its empty cells included.
    """
    return run_panel_alignment(spark, {m: read_matrix(spark, matrices[m]) for m in METRICS}, calendar, grids, out_path, s)


def append_to_panel(
    spark: SparkSession,
    panel_path: str,
    new_metrics: dict[str, DataFrame],
    calendar: DataFrame,
    grids: DataFrame,
    s: Settings = DEFAULTS,
) -> DataFrame:
    """Append panel rows for new, later ticks to a stored panel without rebuilding it.

    New cells already in the stored panel are skipped, so a re-delivery appends
    nothing. The rolling volume of each new row reads up to 35 earlier stored
    rows of its district: only the stored rows of the last two dates are read
    (partition pruning), plus the full history of any district with fewer than
    35 rows there, so the result equals a rebuild.
    """
    stored = spark.read.parquet(panel_path)
    cells = ops.align_cells(new_metrics, ops.tick_index(calendar), grids)
    fresh = cells.join(stored.select("timestamp_idx", "gridID"), ["timestamp_idx", "gridID"], "left_anti")
    new_rows = ops.panel_features(fresh, s)

    last_date = stored.agg(F.max("date").alias("d")).select("d").scalar()
    recent = stored.where(F.col("date") >= F.date_sub(last_date, 1))
    short = (
        recent.groupBy("gridID").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= s.rolling_rows - 1)
    )
    long_history = recent.join(short.select("gridID"), "gridID", "left_semi")
    short_history = stored.join(short.select("gridID"), "gridID", "left_anti").join(
        new_rows.select("gridID").distinct(), "gridID", "left_semi"
    )
    context = long_history.unionByName(short_history).select(*new_rows.columns).withColumn("_new", F.lit(False))
    combined = context.unionByName(new_rows.withColumn("_new", F.lit(True)))
    appended = ops.rolling_volume(combined, s).where(F.col("_new")).select(*ops.PANEL_COLUMNS)
    write_panel(appended, panel_path, mode="append")
    return spark.read.parquet(panel_path).select(*ops.PANEL_COLUMNS)


def panel_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per district: telemetry completeness and whether the district is known."""
    return quality.gap_report(read_metrics(spark, base_dir), read_tick_calendar(spark, base_dir), read_grid_info(spark, base_dir))


def metric_table_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per telemetry table: rows, repeats, empty values, unknown districts and ticks."""
    return quality.metric_quality(read_metrics(spark, base_dir), read_tick_calendar(spark, base_dir), read_grid_info(spark, base_dir))


def nearest_spare_capacity(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every congested district and tick, the nearest district with free chargers at that moment."""
    shared_dir(spark)
    return capacity.nearest_spare_capacity(load_panel(spark, base_dir), read_grid_info(spark, base_dir))
