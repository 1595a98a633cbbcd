"""Equal-width histograms that emit every bin, empty ones included.

Bounds are the observed minimum and maximum, computed as scalar subqueries so
the plan stays one distributed job: no cross join and no driver round trip.
Bin edges are lower_i = min + i * (max - min) / n; a value belongs to the bin
with lower_i <= v < lower_{i+1}, the maximum to the last bin. When min equals
max the range is widened to [min - 0.5, max + 0.5].
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _edge(lo: Column, width: Column, i: Column) -> Column:
    return lo + i.cast("double") * width


def equal_width_histogram(df: DataFrame, value: Column, bins: int) -> DataFrame:
    """Columns: bin (0-based), bin_lower, bin_upper, row_count.

    ``value`` is evaluated on ``df``; NULL values are not counted. The bounds
    are one struct-valued scalar subquery, computed once per query and bound
    to columns so expressions stay small.
    """
    spark: SparkSession = df.sparkSession
    vals = df.select(value.cast("double").alias("v")).where(F.col("v").isNotNull())
    bounds = vals.agg(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi")).alias("b")).select("b").scalar()

    def with_range(frame: DataFrame) -> DataFrame:
        frame = frame.withColumn("_b", bounds)
        raw_lo, raw_hi = F.col("_b.lo"), F.col("_b.hi")
        frame = frame.withColumns(
            {
                "_lo": F.when(raw_lo == raw_hi, raw_lo - 0.5).otherwise(raw_lo),
                "_hi": F.when(raw_lo == raw_hi, raw_hi + 0.5).otherwise(raw_hi),
            }
        )
        return frame.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))).drop("_b")

    lo, hi, width = F.col("_lo"), F.col("_hi"), F.col("_w")
    ranged = with_range(vals)
    guess = F.least(F.greatest(F.floor((F.col("v") - lo) / width).cast("int"), F.lit(0)), F.lit(bins - 1))
    ranged = ranged.withColumn("_g", guess)
    g = F.col("_g")
    # Step back or forward one bin where floating-point error put v across an edge.
    fixed = (
        F.when(F.col("v") < _edge(lo, width, g), g - 1)
        .when((g < bins - 1) & (F.col("v") >= _edge(lo, width, g + 1)), g + 1)
        .otherwise(g)
    )
    counts = (
        ranged.select(F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    frame = with_range(spark.range(bins).select(F.col("id").cast("int").alias("bin")))
    frame = frame.select(
        "bin",
        F.when(lo.isNotNull(), _edge(lo, width, F.col("bin"))).alias("bin_lower"),
        F.when(lo.isNotNull(), F.when(F.col("bin") == bins - 1, hi).otherwise(_edge(lo, width, F.col("bin") + 1))).alias(
            "bin_upper"
        ),
    )
    return frame.join(counts, "bin", "left").select(
        "bin", "bin_lower", "bin_upper", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
    )
