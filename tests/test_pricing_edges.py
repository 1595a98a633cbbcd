import pytest
from pyspark.sql import functions as F

from kilowatt.config import ALLOWED_TARIFFS
from kilowatt.functions.exprs import util_bin
from kilowatt.operators import episodes, impact, tariffs
from kilowatt.plans.pricing import recent_history


def test_util_bin_edges(spark):
    df = spark.createDataFrame([(0.2,), (0.3,), (0.4,), (0.6,), (0.8,), (0.1999,), (None,)], "u double")
    assert [r[0] for r in df.select(util_bin("u")).collect()] == ["low", "low", "medium", "high", "very_high", "very_low", None]


def _signal(spark, rows):
    df = spark.createDataFrame(
        rows, "episode int, gridID long, hour int, mean_predicted_util double, total_volume double, congestion_prob double, discount_prob double"
    )
    return df.withColumns({"is_CBD": F.lit(0), "total_chargers": F.lit(10)})


def test_epsilon_one_always_explores_allowed_arms(spark):
    sig = _signal(spark, [(1, g, h, u, 1.0, 0.0, 0.0) for g, u in enumerate([0.1, 0.5, 0.9]) for h in range(24)])
    out = tariffs.bandit_tariffs(sig, tariffs.initial_policy(spark), 1.0, 11).collect()
    for r in out:
        assert int(r["bandit_tariff_kwh"]) in ALLOWED_TARIFFS[r["util_bin"]]
    # With every row exploring, the medium bin uses more than its greedy arm.
    assert len({r["bandit_tariff_kwh"] for r in out if r["util_bin"] == "medium"}) > 1


def test_exact_thresholds_and_missing_revenue_hour(spark):
    sig = _signal(spark, [(1, 1, 5, 0.8, 0.0, 0.0, 0.0), (1, 2, 5, 0.3, 2.0, 0.0, 0.0), (1, 3, 7, 0.81, 1.0, 0.0, 0.0)])
    rev = spark.createDataFrame([(5, 500.0)], "hour int, predicted_revenue double")
    d = {r["gridID"]: r for r in tariffs.tariff_decisions(sig, tariffs.initial_policy(spark), rev, 0.0, 1).collect()}
    assert (d[1]["util_bin"], d[1]["pricing_action"], d[1]["bandit_tariff_kwh"]) == ("very_high", "standard", 24.0)
    assert (d[2]["util_bin"], d[2]["pricing_action"]) == ("low", "standard")
    # Hour 7 has no revenue entry: the baseline 134.14 is used, which is not above itself.
    assert (d[3]["pricing_action"], d[3]["rule_tariff_kwh"], d[3]["predicted_revenue_this_hour"]) == ("surge", 18.0, 134.14)
    rev_rows = {r["gridID"]: r for r in tariffs.tariff_revenue(tariffs.tariff_decisions(sig, tariffs.initial_policy(spark), rev, 0.0, 1)).collect()}
    assert rev_rows[1]["bandit_revenue_gain_pct"] == 0.0  # zero volume, zero base


def test_recommendation_discount_wins(spark):
    scored = spark.createDataFrame(
        [(1, 1, 3, 0.1, 1.0, 1.0, 0.0, 0, 0, 10)] * 2,
        "episode int, gridID long, hour int, predicted_util double, congestion_prob double, discount_prob double, volume double, CBD int, dynamic_pricing int, count int",
    )
    sig = episodes.demand_signal(scored).collect()[0]
    assert sig["pricing_recommendation"] == "discount"


def _revenue(spark, rows):
    cols = list(tariffs.DECISION_COLUMNS)
    types = ["int", "long", "int", "double", "string", "string"] + ["double"] * 5 + ["int", "int", "double", "double"]
    dec = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(cols, types)))
    return tariffs.tariff_revenue(dec)


def test_empty_zone_and_reward_boundaries(spark):
    # Gains of exactly 10, 0, -10 and -25 percent need base revenue 134.14 per session, tariff x 9 per session.
    base = 134.14
    rows = []
    for i, gain in enumerate((10.0, 0.0, -10.0, -25.0)):
        tariff = base * (1 + gain / 100) / 9
        rows.append((1, i, 0, 0.5, "medium", "standard", tariff, 15.0, 15.0, base, 1.0, 0, 10, 0.0, 0.0))
    rev = _revenue(spark, rows)
    gains = sorted(r["bandit_revenue_gain_pct"] for r in rev.collect())
    assert gains == pytest.approx([-25.0, -10.0, 0.0, 10.0])
    scores = {r["gridID"]: r["revenue_score"] for r in impact.decision_rewards(impact.elasticity_what_if(rev)).collect()}
    assert scores == {0: 0.5, 1: 0.0, 2: -0.5, 3: -1.0}
    zones = {r["zone"]: r for r in impact.kpi_by_zone(impact.elasticity_what_if(rev)).collect()}
    assert zones["surge"]["zones_count"] == 0 and zones["surge"]["util_before"] is None
    assert zones["standard"]["zones_count"] == 4


def test_episodes_leave_remainder_out(spark):
    rows = [(t, g, t * 300) for t in range(1, 8) for g in range(1, 4)]  # 21 rows: size 1, six left out
    panel = spark.createDataFrame(rows, "timestamp_idx int, gridID long, s long").withColumn(
        "timestamp", F.timestamp_seconds("s").cast("timestamp_ntz")
    )
    out = episodes.with_episodes(panel, 15).collect()
    assigned = sorted((r["timestamp_idx"], r["gridID"], r["episode"]) for r in out if r["episode"] is not None)
    assert len(assigned) == 15 and [e for *_, e in assigned] == list(range(1, 16))
    assert all(r["episode"] is None for r in out if r["timestamp_idx"] == 7 or (r["timestamp_idx"] == 6))
    few = episodes.with_episodes(panel.limit(10), 15).where(F.col("episode").isNotNull()).count()
    assert few == 0


def test_episodes_cut_ticks_of_many_districts(spark):
    # Two ticks of 3,000 districts each, numbered with gaps: every boundary lies inside a tick.
    panel = spark.range(6000).select(
        (F.col("id") % 2).cast("int").alias("timestamp_idx"), (F.floor(F.col("id") / 2) * 977).alias("gridID")
    ).withColumn("timestamp", F.timestamp_seconds(F.col("timestamp_idx") * 300).cast("timestamp_ntz"))
    got = episodes.with_episodes(panel, 7).orderBy("timestamp", "gridID").collect()
    assert [r["episode"] for r in got] == [i // 857 + 1 if i < 5999 else None for i in range(6000)]


def test_history_keeps_last_fifty(spark):
    hist = spark.createDataFrame(
        [(e, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0) for e in range(1, 61)],
        "episode int, revenue_gain_pct double, charger_util_change double, offpeak_uplift_pct double, wait_reduction_minutes double, customer_response_rate double, pricing_efficiency_score double",
    )
    kept = sorted(r["episode"] for r in recent_history(hist).collect())
    assert kept == list(range(11, 61))


def test_mean_half_up_ties(spark):
    from kilowatt.functions.exprs import mean_half_up

    # Means that fall exactly on a tie round away from zero.
    df = spark.createDataFrame([(1, 0.171), (1, 0.172), (2, -0.001), (2, -0.002), (3, None), (4, 0.1), (4, 0.2), (4, 0.2)], "k int, v double")
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(mean_half_up("v", 3).alias("m")).collect()}
    assert got == {1: 0.172, 2: -0.002, 3: None, 4: 0.167}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_episodes_equal_plain_row_numbers(spark, data_dir, scale):
    from pyspark.sql import Window

    from kilowatt.plans.panel import load_panel

    panel = load_panel(spark, f"{data_dir}/{scale}").select("timestamp_idx", "gridID", "timestamp").persist()
    n = panel.count()
    size = n // 15
    w = Window.orderBy(F.col("timestamp").asc_nulls_last(), "gridID", "timestamp_idx")
    plain = panel.withColumn("r", F.row_number().over(w)).select(
        "timestamp_idx", "gridID", F.when(F.col("r") <= size * 15, F.ceil(F.col("r") / size).cast("int")).alias("episode")
    )
    got = episodes.with_episodes(panel).select("timestamp_idx", "gridID", "episode")
    assert got.count() == n
    assert got.exceptAll(plain).count() == 0


def test_fused_kpis_equal_joined_kpis(spark, data_dir):
    from kilowatt.plans import pricing

    base = f"{data_dir}/sf0.01"
    rev = pricing._revenue(spark, base)
    queues = pricing._queues(spark, base)
    fused = impact.episode_kpis(rev, queues).drop("timestamp").orderBy("episode").collect()
    joined = impact.episode_kpis_by_join(rev, queues).drop("timestamp").orderBy("episode").collect()
    assert len(fused) == len(joined) == 15
    for a, b in zip(fused, joined):
        for k in a.asDict():
            assert a[k] == pytest.approx(b[k], abs=1e-9) if a[k] is not None else b[k] is None, k
