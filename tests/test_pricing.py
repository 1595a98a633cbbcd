import random

import pytest
from pyspark.sql import functions as F

from kilowatt.config import ALLOWED_TARIFFS
from kilowatt.operators import impact, policy, tariffs


def test_greedy_policy_prior(spark):
    g = {r["util_bin"]: r["greedy_tariff"] for r in tariffs.greedy_policy(tariffs.initial_policy(spark)).collect()}
    assert g == {"very_low": 12, "low": 12, "medium": 15, "high": 18, "very_high": 24}


def test_greedy_ties_go_to_lowest(spark):
    pol = spark.createDataFrame([("low", 8, 0.5, 0), ("low", 10, 0.5, 0), ("low", 12, 0.1, 0)], tariffs.POLICY_SCHEMA)
    assert tariffs.greedy_policy(pol).collect()[0]["greedy_tariff"] == 8


def signal(spark, utils):
    rows = [(1, i, h, float(u), 10.0) for i, u in enumerate(utils) for h in range(24)]
    return spark.createDataFrame(rows, "episode int, gridID long, hour int, mean_predicted_util double, total_volume double")


def test_bandit_laws(spark):
    utils = [0.05, 0.25, 0.5, 0.7, 0.9, 0.2, 0.4, 0.6, 0.8] * 60
    sig = signal(spark, utils)
    pol = tariffs.initial_policy(spark)
    greedy = tariffs.bandit_tariffs(sig, pol, 0.0, 7)
    explored = tariffs.bandit_tariffs(sig, pol, 0.15, 7)
    rows = explored.join(greedy.select("episode", "gridID", "hour", F.col("bandit_tariff_kwh").alias("g")), ["episode", "gridID", "hour"]).collect()
    for r in rows:
        assert int(r["bandit_tariff_kwh"]) in ALLOWED_TARIFFS[r["util_bin"]]
    differ = sum(r["bandit_tariff_kwh"] != r["g"] for r in rows) / len(rows)
    expect = 0.15 * sum(1 - 1 / len(ALLOWED_TARIFFS[r["util_bin"]]) for r in rows) / len(rows)
    assert abs(differ - expect) < 0.02
    again = tariffs.bandit_tariffs(sig.repartition(3), pol, 0.15, 7)
    assert again.exceptAll(explored).count() == 0


def test_rule_tariffs_thresholds(spark):
    sig = spark.createDataFrame(
        [(1, 1, 1, 0.81), (1, 2, 2, 0.81), (1, 3, 3, 0.29), (1, 4, 4, 0.29), (1, 5, 5, 0.3), (1, 6, 6, 0.8), (1, 7, 9, 0.9)],
        "episode int, gridID long, hour int, mean_predicted_util double",
    )
    rev = spark.createDataFrame([(1, 200.0), (2, 100.0), (3, 100.0), (4, 120.0)], "hour int, predicted_revenue double")
    out = {r["gridID"]: (r["pricing_action"], r["rule_tariff_kwh"]) for r in tariffs.rule_tariffs(sig, rev).collect()}
    assert out == {
        1: ("surge", 21.0), 2: ("surge", 18.0), 3: ("discount", 8.0), 4: ("discount", 12.0),
        5: ("standard", 15.0), 6: ("standard", 15.0), 7: ("surge", 18.0),
    }


def fold(q, rewards, alpha=0.1):
    for r in rewards:
        q = q + alpha * (r - q)
    return q


def test_update_policy_equals_sequential_fold(spark):
    rnd = random.Random(3)
    rows = []
    for ep in range(1, 4):
        for grid in range(30):
            for hour in range(24):
                b = rnd.choice(["very_low", "medium", "very_high"])
                t = rnd.choice(ALLOWED_TARIFFS[b])
                rows.append((ep, grid, hour, b, t, rnd.uniform(-1, 1)))
    rewards = spark.createDataFrame(rows, "episode int, gridID long, hour int, util_bin string, tariff int, reward double")
    prior = tariffs.initial_policy(spark)
    got = {(r["util_bin"], r["tariff"]): (r["q"], r["n"]) for r in policy.update_policy(prior, rewards, 0.1).collect()}
    assert len(got) == 35
    for p in prior.collect():
        key = (p["util_bin"], p["tariff"])
        seq = [r[5] for r in sorted(rows) if (r[3], r[4]) == key]
        assert got[key][0] == pytest.approx(fold(p["q"], seq), abs=1e-12)
        assert got[key][1] == len(seq)


def test_update_policy_known_values(spark):
    prior = tariffs.initial_policy(spark)
    rows = [(1, 1, 0, "very_high", 15, 0.2)] + [(1, 2, h, "very_high", 24, 1.0) for h in range(11)]
    rewards = spark.createDataFrame(rows, "episode int, gridID long, hour int, util_bin string, tariff int, reward double")
    got = {(r["util_bin"], r["tariff"]): r["q"] for r in policy.update_policy(prior, rewards).collect()}
    assert got[("very_high", 15)] == pytest.approx(0.11)
    assert got[("very_high", 24)] == pytest.approx(0.874475761564)


def test_revenue_gain_and_elasticity(spark):
    dec = spark.createDataFrame(
        [(1, 1, 1, 0.8572, "very_high", "surge", 24.0, 18.0, 15.0, 134.14, 10.0, 0, 5, 1.0, 0.0),
         (1, 2, 1, 0.25, "low", "discount", 21.0, 8.0, 15.0, 134.14, 0.0, 0, 5, 0.0, 1.0)],
        ", ".join(f"{c} {t}" for c, t in zip(tariffs.DECISION_COLUMNS, ["int", "long", "int", "double", "string", "string"] + ["double"] * 5 + ["int", "int", "double", "double"])),
    )
    rev = {r["gridID"]: r for r in tariffs.tariff_revenue(dec).collect()}
    assert rev[1]["bandit_revenue_gain_pct"] == 61.026
    assert rev[2]["bandit_revenue_gain_pct"] == 0.0
    w = {r["gridID"]: r for r in impact.elasticity_what_if(tariffs.tariff_revenue(dec)).collect()}
    assert w[1]["simulated_util_after"] == pytest.approx(0.7029, abs=1e-4)
    rewards = {r["gridID"]: r["reward"] for r in impact.decision_rewards(impact.elasticity_what_if(tariffs.tariff_revenue(dec))).collect()}
    # Gain 61% scores 1; congestion relief of 0.154 saturates the clip.
    assert rewards[1] == pytest.approx(0.4 * 1 + 0.6 * 1.0)
