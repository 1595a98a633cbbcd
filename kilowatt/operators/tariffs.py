"""Tariff selection: utilisation bins, the bandit policy and the tariff rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatt.config import ALLOWED_TARIFFS, DEFAULTS, PRIOR_Q, Settings
from kilowatt.functions.exprs import round_half_up, safe_div, unit_draw, util_bin

POLICY_SCHEMA = "util_bin string, tariff int, q double, n long"


def initial_policy(spark: SparkSession, s: Settings = DEFAULTS) -> DataFrame:
    """The 35 prior Q-values (5 bins x 7 tariffs) with zero counts."""
    rows = [(b, int(t), float(q), 0) for b, qs in PRIOR_Q.items() for t, q in zip(s.tariffs, qs)]
    return spark.createDataFrame(rows, POLICY_SCHEMA)


def allowed_arms(spark: SparkSession) -> DataFrame:
    """(util_bin, tariff) pairs a bin may choose."""
    return spark.createDataFrame([(b, int(t)) for b, ts in ALLOWED_TARIFFS.items() for t in ts], "util_bin string, tariff int")


def greedy_policy(policy: DataFrame) -> DataFrame:
    """Per bin, the allowed tariff with the highest Q; ties go to the lowest tariff."""
    arms = allowed_arms(policy.sparkSession)
    cand = policy.join(arms, ["util_bin", "tariff"], "inner")
    return cand.groupBy("util_bin").agg(
        F.min_by("tariff", F.struct((-F.col("q")).alias("nq"), F.col("tariff").alias("t"))).alias("greedy_tariff")
    )


def _allowed_map():
    return F.create_map(
        *[x for b, ts in ALLOWED_TARIFFS.items() for x in (F.lit(b), F.array(*[F.lit(int(t)) for t in ts]))]
    )


def bandit_tariffs(signal: DataFrame, policy: DataFrame, epsilon: float, seed: int) -> DataFrame:
    """Epsilon-greedy tariff per (episode, gridID, hour), with repeatable draws.

    Draws come from an MD5 of (seed, episode, gridID, hour), so they do not
    depend on partitioning or retries. The greedy table has one row per bin
    (five rows), so its join is broadcast.
    """
    greedy = F.broadcast(greedy_policy(policy))
    binned = signal.withColumn("util_bin", util_bin("mean_predicted_util"))
    joined = binned.join(greedy, "util_bin", "left")
    keys = (F.lit(seed), F.col("episode"), F.col("gridID"), F.col("hour"))
    arms = F.element_at(_allowed_map(), F.col("util_bin"))
    pick = F.floor(unit_draw(*keys, F.lit("arm")) * F.size(arms)).cast("int") + 1
    explore = unit_draw(*keys, F.lit("explore")) < F.lit(float(epsilon))
    tariff = F.when(explore, F.element_at(arms, pick)).otherwise(F.col("greedy_tariff"))
    return joined.withColumn("bandit_tariff_kwh", tariff.cast("double")).drop("greedy_tariff")


def rule_tariffs(signal: DataFrame, hourly_revenue: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Rule tariff from predicted utilisation and the hour's predicted revenue.

    A missing hour counts as the baseline revenue. The hourly table has at
    most 24 rows, so its join is broadcast.
    """
    rev = F.broadcast(hourly_revenue.select("hour", F.col("predicted_revenue").alias("_rev")))
    df = signal.join(rev, "hour", "left")
    u = F.col("mean_predicted_util")
    r = F.coalesce(F.col("_rev"), F.lit(s.baseline_revenue))
    action = F.when(u > s.surge_threshold, "surge").when(u < s.discount_threshold, "discount").otherwise("standard")
    tariff = (
        F.when(u > s.surge_threshold, F.when(r > s.baseline_revenue, 21.0).otherwise(18.0))
        .when(u < s.discount_threshold, F.when(r < 0.8 * s.baseline_revenue, 8.0).otherwise(12.0))
        .otherwise(15.0)
    )
    return df.withColumns(
        {"pricing_action": action, "rule_tariff_kwh": tariff, "predicted_revenue_this_hour": round_half_up(r, 2)}
    ).drop("_rev")


DECISION_COLUMNS = (
    "episode", "gridID", "hour", "predicted_util", "util_bin", "pricing_action", "bandit_tariff_kwh",
    "rule_tariff_kwh", "base_tariff_kwh", "predicted_revenue_this_hour", "total_volume", "is_CBD",
    "total_chargers", "congestion_prob", "discount_prob",
)


def tariff_decisions(
    signal: DataFrame, policy: DataFrame, hourly_revenue: DataFrame, epsilon: float, seed: int, s: Settings = DEFAULTS
) -> DataFrame:
    """The decision row per (episode, gridID, hour). Bin and action use the unrounded utilisation."""
    priced = rule_tariffs(bandit_tariffs(signal, policy, epsilon, seed), hourly_revenue, s)
    return priced.select(
        "episode", "gridID", "hour",
        round_half_up("mean_predicted_util", 4).alias("predicted_util"),
        "util_bin", "pricing_action", "bandit_tariff_kwh", "rule_tariff_kwh",
        F.lit(s.base_tariff).alias("base_tariff_kwh"),
        "predicted_revenue_this_hour", "total_volume", "is_CBD", "total_chargers",
        round_half_up("congestion_prob", 4).alias("congestion_prob"),
        round_half_up("discount_prob", 4).alias("discount_prob"),
    )


def _gain_pct(total, base):
    return F.when(base == 0, 0.0).otherwise(round_half_up(safe_div(total - base, base) * 100.0, 3))


def tariff_revenue(decisions: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Bandit, rule and flat revenue per decision, their gains and the off-peak exposure."""
    vol = F.col("total_volume")
    df = decisions.withColumns(
        {
            "bandit_rev_per_session": F.col("bandit_tariff_kwh") * s.energy_per_session,
            "rule_rev_per_session": F.col("rule_tariff_kwh") * s.energy_per_session,
            "base_total_revenue": F.lit(s.baseline_revenue) * vol,
        }
    )
    df = df.withColumns(
        {
            "bandit_total_revenue": F.col("bandit_rev_per_session") * vol,
            "rule_total_revenue": F.col("rule_rev_per_session") * vol,
        }
    )
    df = df.withColumns(
        {
            "bandit_revenue_gain_pct": _gain_pct(F.col("bandit_total_revenue"), F.col("base_total_revenue")),
            "rule_revenue_gain_pct": _gain_pct(F.col("rule_total_revenue"), F.col("base_total_revenue")),
            "off_peak_sessions": vol * F.col("discount_prob"),
            "in_discount_zone": (F.col("predicted_util") < s.discount_threshold).cast("int"),
        }
    )
    return df.select(
        *DECISION_COLUMNS, "bandit_rev_per_session", "bandit_total_revenue", "rule_rev_per_session",
        "rule_total_revenue", "base_total_revenue", "bandit_revenue_gain_pct", "rule_revenue_gain_pct",
        "off_peak_sessions", "in_discount_zone",
    )


def pricing_summary(revenue: DataFrame) -> DataFrame:
    """Per episode: bandit and flat totals, overall gain, decisions and mean tariffs."""
    agg = revenue.groupBy("episode").agg(
        F.sum("bandit_total_revenue").alias("total_bandit_revenue"),
        F.sum("base_total_revenue").alias("total_base_revenue"),
        F.count(F.lit(1)).alias("decisions"),
        F.avg("bandit_tariff_kwh").alias("mean_bandit_tariff"),
        F.avg("rule_tariff_kwh").alias("mean_rule_tariff"),
    )
    b, base = F.col("total_bandit_revenue"), F.col("total_base_revenue")
    return agg.select(
        "episode", "total_bandit_revenue", "total_base_revenue",
        F.when(base > 0, (b - base) / base * 100.0).otherwise(0.0).alias("overall_gain_pct"),
        "decisions", "mean_bandit_tariff", "mean_rule_tariff",
    )


def strategy_comparison(revenue: DataFrame) -> DataFrame:
    """Per episode, bandit against rule tariffs side by side, both against the flat tariff.

    Gains are total revenue over the flat-tariff total, volume held fixed;
    ``better`` names the strategy with the higher total (ties: rule, the
    simpler one).
    """
    agg = revenue.groupBy("episode").agg(
        F.count(F.lit(1)).alias("decisions"),
        F.sum("bandit_total_revenue").alias("bandit_revenue"),
        F.sum("rule_total_revenue").alias("rule_revenue"),
        F.sum("base_total_revenue").alias("base_revenue"),
        F.count_if(F.col("bandit_tariff_kwh") != F.col("rule_tariff_kwh")).alias("disagreements"),
    )
    base = F.col("base_revenue")

    def gain(c):
        return F.when(base > 0, (F.col(c) - base) / base * 100.0).otherwise(0.0)

    return agg.select(
        "episode", "decisions", "bandit_revenue", "rule_revenue", "base_revenue",
        gain("bandit_revenue").alias("bandit_gain_pct"), gain("rule_revenue").alias("rule_gain_pct"),
        "disagreements",
        F.when(F.col("bandit_revenue") > F.col("rule_revenue"), "bandit").otherwise("rule").alias("better"),
    )


def break_even_elasticity(revenue: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """How strongly demand may answer to price before the bandit tariffs earn no more than the flat one.

    Revenue is a straight line in the elasticity, so two sums per district give it
    for any elasticity and where it meets the flat tariff's. One row per district and
    one with gridID NULL over all of them.
    """
    change = (F.col("bandit_tariff_kwh") - s.base_tariff) / s.base_tariff
    sums = revenue.rollup("gridID").agg(
        F.sum("base_total_revenue").alias("base_revenue"), F.sum("bandit_total_revenue").alias("fixed_demand_revenue"),
        F.sum(F.col("bandit_total_revenue") * change).alias("_slope"),
        # Whole tariffs and volumes add up exactly, so zero means zero.
        F.sum(F.col("bandit_tariff_kwh") * F.col("total_volume") * (F.col("bandit_tariff_kwh") - s.base_tariff)).alias("_answer"),
    )
    base, fixed = F.col("base_revenue"), F.col("fixed_demand_revenue")
    out = sums.withColumn("responsive_revenue", fixed + F.lit(s.elasticity) * F.col("_slope"))

    def gain(c: str) -> Column:
        return F.when(base == 0, 0.0).otherwise(safe_div(F.col(c) - base, base) * 100.0)

    return out.select(
        "gridID", "base_revenue", "fixed_demand_revenue", "responsive_revenue",
        gain("fixed_demand_revenue").alias("fixed_demand_gain_pct"), gain("responsive_revenue").alias("responsive_gain_pct"),
        F.when(F.col("_answer") != 0, safe_div(base - fixed, "_slope")).alias("break_even"),
    )
