"""Folding decision rewards into the tariff policy.

The sequential update q <- q + alpha (r - q), applied to the rewards of a
(util_bin, tariff) pair in (episode, gridID, hour) order, has the closed form

    q_m = w^m q_0 + alpha * sum_i w^(m - i) r_i,   w = 1 - alpha.

A reward's weight only needs the number of rewards after it, so the sum
splits into blocks: per (pair, episode, gridID) block (at most 24 hourly
rows) the rows are weighted within the block; blocks are offset by the rows of
later districts in their range of districts, and ranges by the rows of later
ranges and episodes. Every window is bounded (hours, a range's districts,
ranges), so a pair that receives a third of all rewards never lands in one
task, and the final sum is a plain grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatt.config import DEFAULTS
from kilowatt.operators.ranking import with_ranges


def update_policy(policy: DataFrame, rewards: DataFrame, alpha: float = DEFAULTS.alpha) -> DataFrame:
    """The policy after applying ``rewards`` (episode, gridID, hour, util_bin, tariff, reward)."""
    w = 1.0 - alpha
    pair = ["util_bin", "tariff"]
    known = rewards.join(policy.select(*pair), pair, "left_semi").where(F.col("reward").isNotNull())

    block = pair + ["episode", "gridID"]
    in_block = Window.partitionBy(*block).orderBy("hour")
    rows = known.withColumns(
        {"_k": F.row_number().over(in_block), "_c": F.count(F.lit(1)).over(Window.partitionBy(*block))}
    )
    blocks = rows.groupBy(*block).agg(
        F.sum(F.pow(F.lit(w), F.col("_c") - F.col("_k")) * F.col("reward")).alias("_s"),
        F.count(F.lit(1)).alias("_c"),
    )
    blocks = with_ranges(blocks, "gridID", "_range")
    span = pair + ["episode", "_range"]
    later_grids = Window.partitionBy(*span).orderBy("gridID").rowsBetween(1, Window.unboundedFollowing)
    blocks = blocks.withColumn("_after_grid", F.coalesce(F.sum("_c").over(later_grids), F.lit(0)))

    spans = blocks.groupBy(*span).agg(F.sum("_c").alias("_cs"))
    later_spans = Window.partitionBy(*pair).orderBy("episode", "_range").rowsBetween(1, Window.unboundedFollowing)
    spans = spans.select(*span, F.coalesce(F.sum("_cs").over(later_spans), F.lit(0)).alias("_after_span"))

    folded = blocks.join(spans, span).groupBy(*pair).agg(
        F.sum(F.pow(F.lit(w), F.col("_after_grid") + F.col("_after_span")) * F.col("_s")).alias("_sum"),
        F.sum("_c").alias("_m"),
    )
    out = policy.join(folded, pair, "left")
    m = F.coalesce(F.col("_m"), F.lit(0))
    q = F.when(m > 0, F.pow(F.lit(w), m) * F.col("q") + F.lit(alpha) * F.col("_sum")).otherwise(F.col("q"))
    return out.select("util_bin", "tariff", q.alias("q"), (F.col("n") + m).cast("long").alias("n"))
