"""Column checks that run on a schema before any model or pricing work."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Columns the demand model and the pricing loop read from the panel.
REQUIRED_PANEL_COLUMNS = (
    "gridID", "timestamp", "hour", "day_of_week", "is_weekend", "is_peak_hr", "CBD",
    "dynamic_pricing", "count", "fast_count", "rolling_3h_volume", "occupancy_density",
    "queue_length_proxy", "charger_util_rate", "volume",
)

# Columns the revenue model and the reports read from processed sessions.
REQUIRED_SESSION_COLUMNS = (
    "hour", "session_duration_hr", "charging_duration_hr", "is_peak_hour", "is_weekend",
    "charger_util_rate", "queue_length_proxy", "idle_time_hr", "day_of_week",
    "revenue_per_session", "kWhDelivered",
)


def missing_columns(df: DataFrame, required) -> list[str]:
    """Required columns absent from ``df``, exact names, in the required order."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def warn_missing(df: DataFrame, required, dataset: str) -> list[str]:
    """Log a warning naming missing columns; never fails the job."""
    return warn_absent(missing_columns(df, required), dataset)


def warn_absent(missing: list[str], dataset: str) -> list[str]:
    """Log a warning that names the columns, if there are any, and return them."""
    if missing:
        log.warning("%s is missing required columns: %s", dataset, ", ".join(missing))
    return missing


def missing_column_report(spark: SparkSession, panel: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per missing (dataset, column_name); empty for correct inputs."""
    rows = [("panel", c) for c in warn_missing(panel, REQUIRED_PANEL_COLUMNS, "panel")]
    rows += [("sessions", c) for c in warn_missing(sessions, REQUIRED_SESSION_COLUMNS, "sessions")]
    return spark.createDataFrame(rows, "dataset string, column_name string")
