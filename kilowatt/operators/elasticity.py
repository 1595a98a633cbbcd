"""How district utilisation answers to the tariff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatt.functions.exprs import safe_div


def estimated_elasticity(panel: DataFrame) -> DataFrame:
    """Elasticity of utilisation to price with its standard error, per district and overall (gridID NULL).

    A regression within groups of rows of one district, hour and kind of day, so
    that neither busy hours nor busy districts pass for an answer to the price;
    only groups with different prices count. Every group yields its counts, means and
    sums of squared deviations, which add up to those of a district and of all districts.
    """
    rows = panel.where(F.col("occupancy").isNotNull() & F.col("price").isNotNull() & F.col("timestamp").isNotNull() & (F.col("count") > 0))
    groups = rows.groupBy("gridID", "hour", "is_weekend").agg(
        F.count("*").alias("n"), F.sum("charger_util_rate").alias("u"), F.sum("price").alias("p"), (F.min("price") < F.max("price")).alias("used"),
        (F.covar_pop("charger_util_rate", "price") * F.count("*")).alias("up"), (F.var_pop("price") * F.count("*")).alias("pp"), (F.var_pop("charger_util_rate") * F.count("*")).alias("uu"),
    )
    sums = groups.rollup("gridID").agg(
        F.count_if("used").alias("groups_used"), *[F.sum(F.when(F.col("used"), F.col(c))).alias(c) for c in ("n", "u", "p", "up", "pp", "uu")]
    )
    n, groups_used = F.coalesce("n", F.lit(0)), F.col("groups_used")
    slope, scale = safe_div("up", "pp"), safe_div("p", "u")
    # Sum of squares that the line leaves; rounding may take an exact fit below zero.
    left = F.greatest(F.col("uu") - 2 * slope * F.col("up") + slope * slope * F.col("pp"), F.lit(0.0))
    freedom = n - groups_used - 1
    error = F.when(freedom > 0, scale * F.sqrt(safe_div(left / freedom, "pp")))
    return sums.select("gridID", n.alias("rows_used"), "groups_used", (slope * scale).alias("elasticity"), error.alias("std_error"))
