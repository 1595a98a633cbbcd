"""Impact KPIs per episode and the reward of each tariff decision.

KPIs group by episode, so one job scores any number of batches. Means are
plain means over decision rows; rounding is half away from zero. Revenue
gains hold volume fixed, while the utilisation and off-peak KPIs assume
demand reacts to price through a fixed elasticity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatt.config import DEFAULTS, Settings
from kilowatt.functions.exprs import clip, mean_half_up, round_half_up as r

ZONES = ("surge", "discount", "standard")


def elasticity_what_if(revenue: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Price change of the bandit tariff and the projected utilisation after it."""
    change = (F.col("bandit_tariff_kwh") - s.base_tariff) / s.base_tariff * 100.0
    return revenue.withColumn("price_change_pct", change).withColumn(
        "simulated_util_after",
        clip(F.col("predicted_util") * (1.0 + s.elasticity * F.col("price_change_pct") / 100.0), 0.0, 1.0),
    )


def kpi_revenue_gain(revenue: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Dynamic against flat-tariff revenue per episode, volume held fixed."""
    agg = revenue.groupBy("episode").agg(
        F.sum(F.col("bandit_tariff_kwh") * s.energy_per_session * F.col("total_volume")).alias("dyn"),
        (F.lit(s.baseline_revenue) * F.sum("total_volume")).alias("base"),
    )
    gain = F.when(F.col("base") > 0, (F.col("dyn") - F.col("base")) / F.col("base") * 100.0).otherwise(0.0)
    return agg.select(
        "episode", r(gain, 3).alias("revenue_gain_pct"), r("dyn", 2).alias("total_dynamic_revenue"),
        r("base", 2).alias("total_baseline_revenue"),
    )


def _util_means(what_if: DataFrame) -> DataFrame:
    return what_if.groupBy("episode").agg(
        F.avg("predicted_util").alias("before"), F.avg("simulated_util_after").alias("after")
    )


def kpi_utilization(what_if: DataFrame) -> DataFrame:
    """Mean utilisation before and after the tariffs, and the change, per episode.

    The before mean is of 4-place values, so it is rounded exactly.
    """
    m = what_if.groupBy("episode").agg(
        F.avg("predicted_util").alias("before"), F.avg("simulated_util_after").alias("after"),
        mean_half_up("predicted_util", 4).alias("before4"),
    )
    return m.select(
        "episode", F.col("before4").alias("charger_util_before"), r("after", 4).alias("charger_util_after"),
        r(F.col("after") - F.col("before"), 4).alias("charger_util_change"),
    )


def kpi_by_zone(what_if: DataFrame) -> DataFrame:
    """Per episode and pricing action (all three always present): count, utilisation, tariff, gain.

    Means of values that already have few decimals (utilisation, tariff, gain)
    are rounded exactly.
    """
    agg = what_if.groupBy("episode", F.col("pricing_action").alias("zone")).agg(
        F.count(F.lit(1)).alias("zones_count"),
        mean_half_up("predicted_util", 4).alias("util_before"),
        r(F.avg("simulated_util_after"), 4).alias("util_after"),
        mean_half_up("bandit_tariff_kwh", 2).alias("mean_tariff"),
        mean_half_up("bandit_revenue_gain_pct", 3).alias("revenue_gain_pct"),
    )
    # Every episode gets all three zones, empty ones included.
    frame = what_if.select("episode").distinct().withColumn("zone", F.explode(F.array(*[F.lit(z) for z in ZONES])))
    out = frame.join(agg, ["episode", "zone"], "left")
    return out.select(
        "episode", "zone", F.coalesce("zones_count", F.lit(0)).cast("long").alias("zones_count"),
        "util_before", "util_after", r(F.col("util_after") - F.col("util_before"), 4).alias("util_change"),
        "mean_tariff", "revenue_gain_pct",
    )


def kpi_offpeak_uplift(what_if: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Projected extra sessions in discount rows from lower prices, per episode."""
    disc = F.col("pricing_action") == "discount"
    vol = F.col("total_volume")
    agg = what_if.groupBy("episode").agg(
        F.coalesce(F.sum(F.when(disc, vol)), F.lit(0.0)).alias("before"),
        F.coalesce(
            F.sum(F.when(disc, vol * (1.0 + abs(s.elasticity) * F.abs(F.col("price_change_pct")) / 100.0))), F.lit(0.0)
        ).alias("after"),
    )
    uplift = F.when(F.col("before") > 0, (F.col("after") - F.col("before")) / F.col("before") * 100.0).otherwise(0.0)
    return agg.select(
        "episode", r("before", 1).alias("offpeak_sessions_before"), r("after", 1).alias("offpeak_sessions_after"),
        r(uplift, 3).alias("offpeak_uplift_pct"),
    )


def kpi_wait_reduction(queues: DataFrame, what_if: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Queue before (mean panel queue of the episode) and after (scaled by utilisation), and minutes saved.

    ``queues`` has episode and queue_before_raw.
    """
    m = _util_means(what_if)
    ratio = F.when(F.col("before") == 0, 1.0).otherwise(F.col("after") / F.col("before"))
    df = m.join(queues, "episode", "left").withColumn("_after", F.col("queue_before_raw") * ratio)
    return df.select(
        "episode", r("queue_before_raw", 4).alias("queue_before"), r("_after", 4).alias("queue_after"),
        r((F.col("queue_before_raw") - F.col("_after")) * s.minutes_per_queue_unit, 2).alias("wait_reduction_minutes"),
    )


def kpi_customer_response(what_if: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Mean price change and the implied demand response per episode."""
    m = what_if.groupBy("episode").agg(F.avg("price_change_pct").alias("m"))
    return m.select(
        "episode", r("m", 3).alias("avg_price_change_pct"), r(F.col("m") * s.elasticity, 3).alias("customer_response_rate"),
        F.lit(s.elasticity).alias("elasticity_assumption"),
    )


def kpi_pricing_efficiency(revenue: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Revenue per kWh under the chosen tariffs against the flat tariff, per episode."""
    agg = revenue.groupBy("episode").agg(
        F.sum(F.col("bandit_tariff_kwh") * s.energy_per_session * F.col("total_volume")).alias("dyn"),
        (F.lit(s.energy_per_session) * F.sum("total_volume")).alias("kwh"),
    )
    score = F.when(F.col("kwh") > 0, F.col("dyn") / F.col("kwh")).otherwise(0.0)
    return agg.select(
        "episode", r(score, 4).alias("pricing_efficiency_score"), F.lit(s.base_tariff).alias("baseline_efficiency"),
        r(score - s.base_tariff, 4).alias("efficiency_improvement"),
    )


EPISODE_KPI_COLUMNS = (
    "revenue_gain_pct", "total_dynamic_revenue", "total_baseline_revenue", "charger_util_before",
    "charger_util_after", "charger_util_change",
) + tuple(
    f"{z}_{m}" for z in ZONES for m in ("zones_count", "util_before", "util_after", "util_change", "mean_tariff", "revenue_gain_pct")
) + (
    "offpeak_sessions_before", "offpeak_sessions_after", "offpeak_uplift_pct", "queue_before", "queue_after",
    "wait_reduction_minutes", "avg_price_change_pct", "customer_response_rate", "elasticity_assumption",
    "pricing_efficiency_score", "baseline_efficiency", "efficiency_improvement", "episode", "timestamp",
)


def episode_kpis(revenue: DataFrame, queues: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """The 38-column impact row per episode.

    All KPIs come from ONE grouped aggregate over the decision rows (zone
    results as conditional aggregates) plus the per-episode queue table, so
    an episode costs one scan and one shuffle instead of a join of seven
    separately aggregated tables. Formulas are those of the single KPI
    functions above.
    """
    w = elasticity_what_if(revenue, s)
    vol = F.col("total_volume")
    act = F.col("pricing_action")
    disc = act == "discount"
    aggs = [
        F.sum(F.col("bandit_tariff_kwh") * s.energy_per_session * vol).alias("_dyn"),
        F.sum(vol).alias("_vol"),
        F.avg("predicted_util").alias("_before"),
        F.avg("simulated_util_after").alias("_after"),
        mean_half_up("predicted_util", 4).alias("charger_util_before"),
        F.coalesce(F.sum(F.when(disc, vol)), F.lit(0.0)).alias("_ob"),
        F.coalesce(
            F.sum(F.when(disc, vol * (1.0 + abs(s.elasticity) * F.abs(F.col("price_change_pct")) / 100.0))), F.lit(0.0)
        ).alias("_oa"),
        F.avg("price_change_pct").alias("_pc"),
    ]
    for z in ZONES:
        in_z = act == z
        aggs += [
            F.count_if(in_z).cast("long").alias(f"{z}_zones_count"),
            mean_half_up(F.when(in_z, F.col("predicted_util")), 4).alias(f"{z}_util_before"),
            r(F.avg(F.when(in_z, F.col("simulated_util_after"))), 4).alias(f"{z}_util_after"),
            mean_half_up(F.when(in_z, F.col("bandit_tariff_kwh")), 2).alias(f"{z}_mean_tariff"),
            mean_half_up(F.when(in_z, F.col("bandit_revenue_gain_pct")), 3).alias(f"{z}_revenue_gain_pct"),
        ]
    agg = w.groupBy("episode").agg(*aggs)
    base = F.lit(s.baseline_revenue) * F.col("_vol")
    kwh = F.lit(s.energy_per_session) * F.col("_vol")
    score = F.when(kwh > 0, F.col("_dyn") / kwh).otherwise(0.0)
    ratio = F.when(F.col("_before") == 0, 1.0).otherwise(F.col("_after") / F.col("_before"))
    out = agg.join(queues, "episode", "left").withColumn("_qa", F.col("queue_before_raw") * ratio)
    cols = {
        "revenue_gain_pct": r(F.when(base > 0, (F.col("_dyn") - base) / base * 100.0).otherwise(0.0), 3),
        "total_dynamic_revenue": r("_dyn", 2),
        "total_baseline_revenue": r(base, 2),
        "charger_util_after": r("_after", 4),
        "charger_util_change": r(F.col("_after") - F.col("_before"), 4),
        "offpeak_sessions_before": r("_ob", 1),
        "offpeak_sessions_after": r("_oa", 1),
        "offpeak_uplift_pct": r(F.when(F.col("_ob") > 0, (F.col("_oa") - F.col("_ob")) / F.col("_ob") * 100.0).otherwise(0.0), 3),
        "queue_before": r("queue_before_raw", 4),
        "queue_after": r("_qa", 4),
        "wait_reduction_minutes": r((F.col("queue_before_raw") - F.col("_qa")) * s.minutes_per_queue_unit, 2),
        "avg_price_change_pct": r("_pc", 3),
        "customer_response_rate": r(F.col("_pc") * s.elasticity, 3),
        "elasticity_assumption": F.lit(s.elasticity),
        "pricing_efficiency_score": r(score, 4),
        "baseline_efficiency": F.lit(s.base_tariff),
        "efficiency_improvement": r(score - s.base_tariff, 4),
        "timestamp": F.localtimestamp(),
    }
    for z in ZONES:
        cols[f"{z}_util_change"] = r(F.col(f"{z}_util_after") - F.col(f"{z}_util_before"), 4)
    return out.withColumns(cols).select(*EPISODE_KPI_COLUMNS)


def episode_kpis_by_join(revenue: DataFrame, queues: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """The same row built by joining the single KPI tables on episode (a cross-check)."""
    what_if = elasticity_what_if(revenue, s)
    zones = kpi_by_zone(what_if)
    wide = zones.groupBy("episode").agg(
        *[
            F.first(F.when(F.col("zone") == z, F.col(m)), ignorenulls=True).alias(f"{z}_{m}")
            for z in ZONES
            for m in ("zones_count", "util_before", "util_after", "util_change", "mean_tariff", "revenue_gain_pct")
        ]
    )
    out = (
        kpi_revenue_gain(revenue, s)
        .join(kpi_utilization(what_if), "episode")
        .join(wide, "episode")
        .join(kpi_offpeak_uplift(what_if, s), "episode")
        .join(kpi_wait_reduction(queues, what_if, s), "episode")
        .join(kpi_customer_response(what_if, s), "episode")
        .join(kpi_pricing_efficiency(revenue, s), "episode")
        .withColumn("timestamp", F.localtimestamp())
    )
    return out.select(*EPISODE_KPI_COLUMNS)


def decision_rewards(what_if: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Reward per decision from its revenue score and projected congestion relief or demand lift."""
    g = F.col("bandit_revenue_gain_pct")
    score = F.when(g > 10, 1.0).when(g > 0, 0.5).when(g > -10, 0.0).when(g > -25, -0.5).otherwise(-1.0)
    b, a = F.col("predicted_util"), F.col("simulated_util_after")

    def c(x):
        return clip(x * 10.0, -1.0, 1.0)

    reward = (
        F.when(b < s.discount_threshold, 0.2 * F.col("revenue_score") + 0.8 * c(a - b))
        .when(b > s.surge_threshold, 0.4 * F.col("revenue_score") + 0.6 * c(b - a))
        .otherwise(F.col("revenue_score"))
    )
    return what_if.withColumn("revenue_score", score).select(
        "episode", "gridID", "hour", "util_bin", F.col("bandit_tariff_kwh").cast("int").alias("tariff"),
        "revenue_score", reward.alias("reward"),
    )
