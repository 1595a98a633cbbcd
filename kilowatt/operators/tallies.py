"""Exact statistics of a numeric column from how often each value occurs.

Rows are counted per distinct value once and stored; every statistic is then taken
from these counts. They are stored by ranges of values: running totals over the
ranges tell in which one a quantile's rank lies, and only that range is put in order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatt.sources.sinks import shared_dir


def value_tallies(rows: DataFrame, group: str, value: str) -> DataFrame:
    """(group, value, n, range) of the non-null values, checkpointed to the shared folder.

    Ranges follow the order of group and value, and Spark makes them about equally full.
    """
    shared_dir(rows.sparkSession)
    counts = rows.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("n"))
    return counts.repartitionByRange(group, value).withColumn("range", F.spark_partition_id()).checkpoint()


def tally_statistics(tallies: DataFrame, group: str, value: str, shares=(0.25, 0.5, 0.75)) -> DataFrame:
    """Per group: count, mean, stddev (null below two values), min, max and ``quantiles``, interpolated linearly."""
    v, n = F.col(value), F.col("n")
    basics = tallies.groupBy(group).agg(
        F.sum(n).alias("count"), (F.sum(v * n) / F.sum(n)).alias("mean"), F.min(v).alias("min"), F.max(v).alias("max")
    )
    ranged = tallies.join(basics.select(group, "count", "mean"), group)
    totals = ranged.groupBy(group, "range", "count").agg(F.sum(n).alias("inside"), F.sum(n * (v - F.col("mean")) ** 2).alias("squares"))
    in_order = Window.partitionBy(group).orderBy("range")
    totals = totals.withColumn("before", F.sum("inside").over(in_order) - F.col("inside"))

    def position(share: float) -> Column:
        return F.lit(float(share)) * (F.col("count") - 1)

    ranks = [f(position(share)) for share in shares for f in (F.floor, F.ceil)]
    holds = reduce(Column.__or__, [(F.col("before") <= rank) & (rank < F.col("before") + F.col("inside")) for rank in ranks])
    up_to = F.col("before") + F.sum(n).over(Window.partitionBy(group, "range").orderBy(value))
    picked = ranged.join(totals.where(holds).select(group, "range", "before"), [group, "range"]).withColumn("up_to", up_to)
    found = picked.groupBy(group, "count").agg(*[F.min(F.when(F.col("up_to") > rank, v)).alias(f"v{i}") for i, rank in enumerate(ranks)])

    def between(i: int, share: float) -> Column:
        low, high = F.col(f"v{2 * i}"), F.col(f"v{2 * i + 1}")
        part = position(share) - F.floor(position(share))
        return F.when(low == high, low).otherwise((1 - part) * low + part * high)

    quantiles = found.select(group, F.array(*[between(i, share) for i, share in enumerate(shares)]).alias("quantiles"))
    spread = totals.groupBy(group).agg(F.sum("squares").alias("squares"))
    return basics.join(spread, group).join(quantiles, group).select(
        group, "count", "mean", F.when(F.col("count") > 1, F.sqrt(F.col("squares") / (F.col("count") - 1))).alias("stddev"), "min", "max", "quantiles"
    )


def distinct_value_at(tallies: DataFrame, value: str, rank: int):
    """The distinct value with ``rank`` smaller ones, of tallies of a single group."""
    sizes = sorted(tallies.groupBy("range").agg(F.count("*").alias("size")).collect())
    for part in sizes:
        if rank < part["size"]:
            place = F.row_number().over(Window.partitionBy("range").orderBy(value)) - 1
            return tallies.where(F.col("range") == part["range"]).withColumn("place", place).where(F.col("place") == rank).first()[value]
        rank -= part["size"]
    return None
