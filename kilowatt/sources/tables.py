"""Readers for the input tables.

Each table is a Parquet file or folder named ``<name>.parquet`` under a base
folder (CSV exports with a header are read the same way). Schemas are explicit
so a column-pruned, filter-pushed scan is planned without a schema pass.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kilowatt.sources.schemas import METRICS, TABLE_SCHEMAS


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(base_dir, f"{name}.{fmt}")


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Scan one table with a fixed schema; ``fmt`` is parquet or csv (header row).

    Columns are matched by name in both; one that the files lack is NULL, and so
    is CSV text that isn't a value of its column's type.
    """
    if fmt == "csv":
        table = spark.read.option("header", True).csv(path)
        return table.select(
            *[(F.col(f"`{f.name}`") if f.name in table.columns else F.lit(None)).try_cast(f.dataType).alias(f.name) for f in schema]
        )
    return spark.read.schema(schema).parquet(path)


def absent_columns(spark: SparkSession, base_dir: str, *names: str) -> list[str]:
    """Columns that the schemas of the named tables declare and the stored files lack."""
    return [
        f.name for name in names for f in TABLE_SCHEMAS[name] if f.name not in spark.read.parquet(table_path(base_dir, name)).columns
    ]


def _named(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, name), TABLE_SCHEMAS[name])


def read_charge_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _named(spark, base_dir, "charge_sessions")


def read_session_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return _named(spark, base_dir, "session_deliveries")


def read_grid_info(spark: SparkSession, base_dir: str) -> DataFrame:
    return _named(spark, base_dir, "grid_info")


def read_tick_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return _named(spark, base_dir, "tick_calendar")


def read_metric(spark: SparkSession, base_dir: str, metric: str) -> DataFrame:
    """Cells of one telemetry metric: occupancy, price, duration or volume."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}")
    return _named(spark, base_dir, f"grid_{metric}")


def read_metrics(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {m: read_metric(spark, base_dir, m) for m in METRICS}
