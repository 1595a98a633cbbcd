"""Profiling: numeric summaries, missing values, categorical frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from kilowatt.operators.tallies import tally_statistics, value_tallies

# Session measures summarised by the numeric profile.
PROFILED_SESSION_COLUMNS = (
    "kWhDelivered", "session_duration_hr", "charging_duration_hr", "idle_time_hr",
    "charger_util_rate", "revenue_per_session", "price_sensitivity",
)

# Categorical fields of the raw export whose codings are checked.
CATEGORICAL_SESSION_COLUMNS = ("paymentRequired", "timezone", "clusterID")


def numeric_profile(df: DataFrame, columns=PROFILED_SESSION_COLUMNS) -> DataFrame:
    """Count, mean, sample stddev, min, exact quartiles (linear interpolation), max per column.

    Columns are unpivoted to (column_name, v), so that one count of values serves them all.
    """
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])).alias("p")
    ).select("p.column_name", "p.v")
    agg = tally_statistics(value_tallies(long, "column_name", "v"), "column_name", "v")
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(agg, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        "mean",
        "stddev",
        "min",
        F.col("quantiles")[0].alias("p25"),
        F.col("quantiles")[1].alias("p50"),
        F.col("quantiles")[2].alias("p75"),
        "max",
    )


def null_profile(df: DataFrame, dataset: str) -> DataFrame:
    """Rows and missing values per column: NULL, or NaN in floating columns. One scan."""
    def missing(field):
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (DoubleType, FloatType)):
            return F.count_if(c.isNull() | F.isnan(c))
        return F.count_if(c.isNull())

    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[missing(f).alias(f"_m{i}") for i, f in enumerate(fields)])
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("null_count")) for i, f in enumerate(fields)])
    return agg.select(F.col("_rows").alias("rows"), F.explode(pairs).alias("p")).select(
        F.lit(dataset).alias("dataset"), "p.column_name", F.col("rows").cast("long").alias("rows"), F.col("p.null_count").cast("long").alias("null_count")
    )


def value_counts(df: DataFrame, columns=CATEGORICAL_SESSION_COLUMNS) -> DataFrame:
    """Frequency of each non-NULL value per column, exact text compare."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("p")
    ).select("p.column_name", "p.value").where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
