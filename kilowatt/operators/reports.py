"""Report tables over processed sessions and the panel.

Each is an independent aggregation over a column-pruned input. Histograms emit
every bin; medians and quartiles are exact (Spark's ``percentile`` keeps one
counter per distinct value, and these measures are quantised: kWh to 3
decimals, durations to seconds), so memory grows with distinct values, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatt.config import DAY_ABBREVIATIONS, DAY_NAMES, DEFAULTS, Settings
from kilowatt.functions.exprs import clip, day_order, safe_div
from kilowatt.functions.histogram import equal_width_histogram
from kilowatt.operators.ranking import global_row_number
from kilowatt.operators.tallies import tally_statistics, value_tallies


# ---------------------------------------------------------------- sessions

def sessions_by_hour(sessions: DataFrame) -> DataFrame:
    """Sessions per connect hour with the fixed price class of that hour."""
    h = F.col("hour")
    return (
        sessions.where(h.isNotNull()).groupBy("hour").agg(F.count(F.lit(1)).alias("sessions"))
        .withColumn("price_class", F.when(h.between(14, 17), "surge").when(h.between(4, 13), "discount").otherwise("standard"))
    )


def sessions_by_weekday(sessions: DataFrame) -> DataFrame:
    """Sessions per weekday, named and classed weekday or weekend."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    d = F.col("day_of_week")
    return (
        sessions.where(d.isNotNull()).groupBy("day_of_week").agg(F.count(F.lit(1)).alias("sessions"))
        .select(
            "day_of_week",
            F.element_at(names, d + 1).alias("day_name"),
            F.when(d >= 5, "weekend").otherwise("weekday").alias("day_type"),
            "sessions",
        )
    )


def _with_stats(hist: DataFrame, stats: DataFrame) -> DataFrame:
    """Repeat one-row statistics on every histogram row (one struct-valued scalar subquery)."""
    row = stats.select(F.struct(*stats.columns).alias("s")).scalar()
    return hist.select("*", *[row.getField(c).alias(c) for c in stats.columns])


def energy_distribution(sessions: DataFrame) -> DataFrame:
    """kWh clipped to [0, 60] in 50 bins, with unclipped mean and median."""
    hist = equal_width_histogram(sessions, clip("kWhDelivered", 0.0, 60.0), 50)
    stats = sessions.agg(F.avg("kWhDelivered").alias("mean_kwh"), F.percentile("kWhDelivered", 0.5).alias("median_kwh"))
    return _with_stats(hist, stats)


def charging_vs_idle(sessions: DataFrame) -> DataFrame:
    """Mean charging and idle hours per time of day, and the idle share of their sum."""
    agg = sessions.where(F.col("time_of_day").isNotNull()).groupBy("time_of_day").agg(
        F.avg("charging_duration_hr").alias("mean_charging_hr"), F.avg("idle_time_hr").alias("mean_idle_hr")
    )
    total = F.col("mean_charging_hr") + F.col("mean_idle_hr")
    return agg.select(
        "time_of_day",
        day_order("time_of_day").alias("day_order"),
        "mean_charging_hr",
        "mean_idle_hr",
        F.when(total == 0, 0.0).otherwise(safe_div(F.col("mean_idle_hr"), total) * 100.0).alias("idle_pct"),
    )


def idle_distribution(sessions: DataFrame) -> DataFrame:
    """Idle hours clipped to [0, 12] in 50 bins, mean idle hours and total idle cost."""
    hist = equal_width_histogram(sessions, clip("idle_time_hr", 0.0, 12.0), 50)
    stats = sessions.agg(F.avg("idle_time_hr").alias("mean_idle_hr"), F.sum("idle_opportunity_cost").alias("total_idle_cost"))
    return _with_stats(hist, stats)


def revenue_distribution(sessions: DataFrame) -> DataFrame:
    """Flat-tariff revenue clipped to [0, 800] in 50 bins, unclipped mean and median."""
    hist = equal_width_histogram(sessions, clip("revenue_per_session", 0.0, 800.0), 50)
    stats = sessions.agg(
        F.avg("revenue_per_session").alias("mean_revenue"), F.percentile("revenue_per_session", 0.5).alias("median_revenue")
    )
    return _with_stats(hist, stats)


def efficiency_by_hour(sessions: DataFrame) -> DataFrame:
    """Revenue per kWh by connect hour: the sum (15 x sessions at a flat tariff) and the mean."""
    return sessions.where(F.col("hour").isNotNull()).groupBy("hour").agg(
        F.sum("revenue_per_kWh").cast("double").alias("revenue_per_kwh_sum"),
        F.avg("revenue_per_kWh").alias("revenue_per_kwh_mean"),
        F.count(F.lit(1)).alias("sessions"),
    ).withColumn("revenue_per_kwh_sum", F.coalesce("revenue_per_kwh_sum", F.lit(0.0)))


def sensitivity_distribution(sessions: DataFrame) -> DataFrame:
    """Price sensitivity clipped to [0, 4] in 40 bins, with the unclipped mean."""
    hist = equal_width_histogram(sessions, clip("price_sensitivity", 0.0, 4.0), 40)
    stats = sessions.agg(F.avg("price_sensitivity").alias("mean_sensitivity"))
    return _with_stats(hist, stats)


def sensitivity_by_time_of_day(sessions: DataFrame) -> DataFrame:
    """Mean price sensitivity per time of day, in day order."""
    return (
        sessions.where(F.col("time_of_day").isNotNull()).groupBy("time_of_day")
        .agg(F.avg("price_sensitivity").alias("mean_sensitivity"), F.count(F.lit(1)).alias("sessions"))
        .select("time_of_day", day_order("time_of_day").alias("day_order"), "mean_sensitivity", "sessions")
    )


def station_summary(sessions: DataFrame) -> DataFrame:
    """Per station: sessions, energy, revenue, utilisation, congestion, idle cost, active days, rank.

    Grouped aggregates combine map-side, so a station with a third of all
    sessions is pre-aggregated in every task before the shuffle.
    """
    agg = sessions.where(F.col("stationID").isNotNull()).groupBy("stationID").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("kWhDelivered").alias("total_kwh"),
        F.sum("revenue_per_session").alias("total_revenue"),
        F.avg("charger_util_rate").alias("mean_util"),
        F.count_if(F.col("isCongested") == 1).alias("congested_sessions"),
        F.sum("idle_opportunity_cost").alias("total_idle_cost"),
        F.count_distinct("date").alias("active_days"),
    )
    ranked = global_row_number(agg, "sessions", [F.col("stationID").asc()], "rank", descending=True)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def busiest_stations(sessions: DataFrame, n: int = 20) -> DataFrame:
    """The n stations with most sessions, ties by stationID (a top-k: per-task top n, then merged)."""
    counts = sessions.where(F.col("stationID").isNotNull()).groupBy("stationID").agg(F.count(F.lit(1)).alias("sessions"))
    top = counts.orderBy(F.col("sessions").desc(), F.col("stationID").asc()).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("sessions").desc(), F.col("stationID").asc())).cast("int"))


def user_charging_profile(sessions: DataFrame) -> DataFrame:
    """Per user: sessions, stations, energy, mean session length and sensitivity, first and last connect."""
    return sessions.where(F.col("userID").isNotNull()).groupBy("userID").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("stationID").alias("stations"),
        F.sum("kWhDelivered").alias("total_kwh"),
        F.avg("session_duration_hr").alias("mean_session_hr"),
        F.avg("price_sensitivity").alias("mean_sensitivity"),
        F.min("connectionTime").alias("first_connect"),
        F.max("connectionTime").alias("last_connect"),
    )


def approx_distinct_users_by_station(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact sessions and HyperLogLog++ distinct users per station (relative std. error ``rsd``)."""
    return sessions.where(F.col("stationID").isNotNull()).groupBy("stationID").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("userID", rsd).alias("distinct_users"),
    )


def approx_session_quantiles(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per station: sessions and approximate median and 90th percentile of session hours and kWh."""
    return sessions.where(F.col("stationID").isNotNull()).groupBy("stationID").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("session_duration_hr", 0.5, accuracy).alias("median_session_hr"),
        F.percentile_approx("session_duration_hr", 0.9, accuracy).alias("p90_session_hr"),
        F.percentile_approx("kWhDelivered", 0.5, accuracy).alias("median_kwh"),
        F.percentile_approx("kWhDelivered", 0.9, accuracy).alias("p90_kwh"),
    )


def hourly_mean_revenue(sessions: DataFrame) -> DataFrame:
    """Mean actual revenue per session by connect hour: the stand-in revenue signal."""
    return sessions.where(F.col("hour").isNotNull()).groupBy("hour").agg(
        F.avg("revenue_per_session").alias("predicted_revenue"), F.count(F.lit(1)).alias("sessions")
    )


# ---------------------------------------------------------------- panel

def _hours(panel: DataFrame) -> DataFrame:
    return panel.where(F.col("hour").isNotNull())


def utilization_heatmap(panel: DataFrame) -> DataFrame:
    """Mean utilisation, hour x weekday (Mon..Sun columns)."""
    pivot = _hours(panel).groupBy("hour").pivot("day_of_week", list(range(7))).agg(F.avg("charger_util_rate"))
    return pivot.select("hour", *[F.col(str(i)).alias(DAY_ABBREVIATIONS[i]) for i in range(7)])


def zone_windows(panel: DataFrame) -> DataFrame:
    """Share of ticks congested and underutilised per hour and weekday."""
    return _hours(panel).groupBy("hour", "day_of_week").agg(
        F.count(F.lit(1)).alias("cells"),
        F.avg("is_congested").alias("congested_share"),
        F.avg("is_underutilized").alias("underutilized_share"),
    )


def utilization_distribution(panel: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Utilisation in 50 bins, each classed by its lower edge."""
    hist = equal_width_histogram(panel, F.col("charger_util_rate"), 50)
    lo = F.col("bin_lower")
    return hist.withColumn(
        "zone", F.when(lo < s.discount_threshold, "discount").when(lo > s.surge_threshold, "surge").otherwise("standard")
    )


def cbd_vs_suburb(panel: DataFrame) -> DataFrame:
    """Hourly mean utilisation of CBD districts and of the rest."""
    u = F.col("charger_util_rate")
    return _hours(panel).groupBy("hour").agg(
        F.avg(F.when(F.col("CBD") == 1, u)).alias("cbd_util"),
        F.avg(F.when(F.col("CBD") == 0, u)).alias("suburb_util"),
    )


def dynamic_vs_static(panel: DataFrame) -> DataFrame:
    """Hourly utilisation and revenue per session, dynamic-price against static districts."""
    dyn = F.col("dynamic_pricing") == 1
    sta = F.col("dynamic_pricing") == 0
    return _hours(panel).groupBy("hour").agg(
        F.avg(F.when(dyn, F.col("charger_util_rate"))).alias("dynamic_util"),
        F.avg(F.when(sta, F.col("charger_util_rate"))).alias("static_util"),
        F.avg(F.when(dyn, F.col("revenue_per_session"))).alias("dynamic_revenue"),
        F.avg(F.when(sta, F.col("revenue_per_session"))).alias("static_revenue"),
    )


def revenue_gain_by_hour(panel: DataFrame) -> DataFrame:
    """Actual against flat-tariff revenue per hour plus an overall row (hour NULL)."""
    agg = panel.rollup("hour").agg(
        F.coalesce(F.sum("actual_total_revenue"), F.lit(0.0)).alias("actual_revenue"),
        F.coalesce(F.sum("baseline_total_revenue"), F.lit(0.0)).alias("baseline_revenue"),
        F.grouping("hour").alias("_total"),
    )
    agg = agg.where((F.col("_total") == 1) | F.col("hour").isNotNull())
    gain = F.when(F.col("baseline_revenue") == 0, 0.0).otherwise(
        (F.col("actual_revenue") - F.col("baseline_revenue")) / F.col("baseline_revenue") * 100.0
    )
    return agg.select(
        "hour", "actual_revenue", "baseline_revenue", gain.alias("gain_pct"),
    ).withColumn("direction", F.when(F.col("gain_pct") >= 0, "gain").otherwise("loss"))


def utilization_by_hour(panel: DataFrame) -> DataFrame:
    """Mean utilisation and cells per hour."""
    return _hours(panel).groupBy("hour").agg(
        F.avg("charger_util_rate").alias("mean_util"), F.count(F.lit(1)).alias("cells")
    )


def rank_peak_hours(panel: DataFrame, share: float = 0.25) -> DataFrame:
    """Rank hours by mean utilisation; top floor(H x share) peak, bottom as many off_peak."""
    hourly = utilization_by_hour(panel).select("hour", "mean_util")
    # At most 24 rows: the window runs over the hourly aggregate.
    ranked = hourly.withColumns(
        {
            "rank": F.row_number().over(Window.orderBy(F.col("mean_util").desc(), F.col("hour").asc())).cast("int"),
            "_h": F.count(F.lit(1)).over(Window.partitionBy()),
        }
    )
    n = F.floor(F.col("_h") * F.lit(share))
    period = F.when(F.col("rank") <= n, "peak").when(F.col("rank") > F.col("_h") - n, "off_peak").otherwise("shoulder")
    return ranked.select("hour", "mean_util", "rank", period.alias("period"))


def _demand_period(hour):
    return F.when(hour.between(0, 6), "peak").when(hour.between(7, 9) | hour.between(19, 23), "shoulder").when(
        hour.between(10, 18), "off_peak"
    )


def period_volatility(panel: DataFrame) -> DataFrame:
    """Box-plot statistics of utilisation in three fixed periods of the day."""
    periods = panel.select(_demand_period(F.col("hour")).alias("period"), F.col("charger_util_rate").alias("v")).where("period is not null")
    tallies = value_tallies(periods, "period", "v")
    q = F.col("quantiles")
    box = tally_statistics(tallies, "period", "v").select(
        "period", F.col("count").alias("cells"), "mean", "stddev", q[0].alias("q1"), q[1].alias("median"), q[2].alias("q3"), (q[2] - q[0]).alias("iqr")
    )
    v, low, high = F.col("v"), F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr")
    # A value outside the fences lies beyond the whiskers, and no other does.
    tails = tallies.join(box.select("period", "q1", "q3", "iqr"), "period").groupBy("period").agg(
        F.min(F.when(v >= low, v)).alias("lower_whisker"), F.max(F.when(v <= high, v)).alias("upper_whisker"),
        F.sum(F.when((v < low) | (v > high), F.col("n")).otherwise(0)).alias("outliers"),
    )
    return box.join(tails, "period")


def queue_by_hour(panel: DataFrame) -> DataFrame:
    """Mean queue proxy per hour, flagged above the plain mean of the hourly means."""
    hourly = _hours(panel).groupBy("hour").agg(F.avg("queue_length_proxy").alias("mean_queue"))
    overall = hourly.agg(F.avg("mean_queue").alias("m")).select("m").scalar()
    return hourly.withColumn("above_mean", (F.col("mean_queue") > overall).cast("int"))


def price_distribution(panel: DataFrame) -> DataFrame:
    """Tariff multiplier in 60 bins classed by level, with the observed min and max."""
    hist = equal_width_histogram(panel, F.col("price"), 60)
    lo = F.col("bin_lower")
    hist = hist.withColumn("level", F.when(lo < 0.80, "discount").when(lo > 1.10, "surge").otherwise("standard"))
    stats = panel.agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    return _with_stats(hist, stats)


def grid_hour_profile(panel: DataFrame) -> DataFrame:
    """Per district and hour: cells, utilisation, congestion, queue, volume and revenues."""
    return _hours(panel).groupBy("gridID", "hour").agg(
        F.count(F.lit(1)).alias("cells"),
        F.avg("charger_util_rate").alias("mean_util"),
        F.avg("is_congested").alias("congested_share"),
        F.avg("queue_length_proxy").alias("mean_queue"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("total_volume"),
        F.coalesce(F.sum("actual_total_revenue"), F.lit(0.0)).alias("actual_revenue"),
        F.coalesce(F.sum("baseline_total_revenue"), F.lit(0.0)).alias("baseline_revenue"),
    )


def approx_utilization_quantiles(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per district: exact cells and approximate utilisation quantiles (5, 25, 50, 75, 95%)."""
    probs = F.array(*[F.lit(p) for p in (0.05, 0.25, 0.5, 0.75, 0.95)])
    agg = panel.groupBy("gridID").agg(
        F.count(F.lit(1)).alias("cells"),
        F.percentile_approx("charger_util_rate", probs, accuracy).alias("_q"),
    )
    return agg.select("gridID", "cells", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p05", "p25", "p50", "p75", "p95"))])


def zone_and_flag_totals(panel: DataFrame, sessions: DataFrame) -> DataFrame:
    """Row counts per value of the panel zone and flags and of the session congestion flag."""
    def counts(df, dataset, flag_col):
        return df.groupBy(F.col(flag_col).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(dataset).alias("dataset"), F.lit(flag_col).alias("flag"), "value", "rows"
        )

    parts = [
        counts(panel, "panel", "pricing_zone"),
        counts(panel, "panel", "is_congested"),
        counts(panel, "panel", "is_underutilized"),
        counts(sessions, "sessions", "isCongested"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def station_hour_profile(sessions: DataFrame) -> DataFrame:
    """Per station and connect hour: sessions, mean energy, mean idle hours and congestion share.

    The session-side twin of the district-hour profile: where and when
    chargers are blocked by idle cars, which is what idle fees and surge
    tariffs target.
    """
    return sessions.where(F.col("stationID").isNotNull() & F.col("hour").isNotNull()).groupBy("stationID", "hour").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("kWhDelivered").alias("mean_kwh"),
        F.avg("idle_time_hr").alias("mean_idle_hr"),
        F.avg("isCongested").alias("congested_share"),
    )
