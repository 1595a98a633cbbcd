"""Planning jobs: tariffs set a day ahead, and how demand answers to price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatt.config import DEFAULTS, Settings
from kilowatt.operators import elasticity, forecast, tariffs
from kilowatt.operators.reports import hourly_mean_revenue
from kilowatt.plans.panel import load_panel
from kilowatt.plans.sessions import load_processed_sessions
from kilowatt.sources.sinks import work_path, write_table


def price_elasticity_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measured elasticity of utilisation to price, per district and overall."""
    return elasticity.estimated_elasticity(load_panel(spark, base_dir))


def tariff_plan(panel: DataFrame, hourly_revenue: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Forecasts and rule tariffs for the last fifth of the panel's dates, each made from earlier dates only."""
    levels = forecast.hourly_levels(panel)
    planned = forecast.last_dates(forecast.day_ahead_forecasts(levels))
    signal = planned.withColumn("mean_predicted_util", F.col("forecast_util"))
    return tariffs.rule_tariffs(signal, hourly_revenue, s).select(
        "date", "gridID", "hour", "forecast_util", "actual_util", "pricing_action", "rule_tariff_kwh"
    )


def day_ahead_tariff_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """District utilisation forecast for the next day by hour, with tariffs; the plan is written."""
    hourly = hourly_mean_revenue(load_processed_sessions(spark, base_dir))
    path = work_path(spark, "tariff_plan", fresh=True)
    # The hourly levels are far fewer than the panel's rows, and every forecast step reads them.
    write_table(tariff_plan(load_panel(spark, base_dir), hourly), path)
    return spark.read.parquet(path)
