import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from kilowatt.config import DEFAULTS
from kilowatt.functions.exprs import util_bin
from kilowatt.operators import models as M
from kilowatt.operators import reports
from kilowatt.operators.tallies import distinct_value_at, tally_statistics, value_tallies
from kilowatt.plans import models, panel, runs, sessions


@pytest.fixture
def small_models(monkeypatch):
    monkeypatch.setattr(M, "DEMAND_TREES", M.TreeParams(trees=4, depth=4, learning_rate=0.6))
    monkeypatch.setattr(M, "REVENUE_TREES", M.TreeParams(trees=3, depth=2, leaf_rows=20))


def test_refresh_publishes_tables_equal_to_the_single_jobs(spark, data_dir, tmp_path):
    base, out = f"{data_dir}/sf0.001", str(tmp_path)
    with pytest.raises(FileNotFoundError):
        runs.published_table(spark, out, "panel")
    done = {r.table_name: r for r in runs.run_refresh(spark, base, out, replace(DEFAULTS, episodes=2)).collect()}
    assert len(done) == 25 and sum(r.stage == "reports" for r in done.values()) == 20
    read = lambda name: runs.published_table(spark, out, name)
    assert all(read(name).count() == r.row_count for name, r in done.items() if r.stage != "reports")
    assert done["metrics_summary"].row_count == 2 and done["policy"].row_count == 35
    processed, cells = sessions.load_processed_sessions(spark, base), panel.load_panel(spark, base)
    for job, source in ((reports.sessions_by_hour, processed), (reports.zone_windows, cells)):
        expected = job(source)
        assert read(job.__name__).select(*expected.columns).exceptAll(expected).count() == 0
    assert read("processed_sessions").select(*processed.columns).exceptAll(processed).count() == 0


def test_models_price_every_episode(spark, data_dir, small_models):
    rows = runs.model_tariff_run(spark, f"{data_dir}/sf0.001", replace(DEFAULTS, episodes=2)).withColumn("bin", util_bin("mean_predicted_util")).toPandas()
    assert set(rows.episode) == {1, 2} and not rows.duplicated(["episode", "gridID", "hour"]).any()
    assert (rows.bin == rows.util_bin).all()
    error = (rows.mean_predicted_util - rows.mean_actual_util).abs().mean()
    assert error < (rows.mean_actual_util - rows.mean_actual_util.mean()).abs().mean()
    expected = [
        (21.0 if r > 134.14 else 18.0) if u > 0.8 else (8.0 if r < 0.8 * 134.14 else 12.0) if u < 0.3 else 15.0
        for u, r in zip(rows.mean_predicted_util, rows.predicted_revenue)
    ]
    assert rows.rule_tariff_kwh.tolist() == expected
    first = rows[rows.episode == 1]
    assert {(b, t) for b, t in zip(first.util_bin, first.bandit_tariff_kwh)} <= {("very_low", 12.0), ("low", 12.0), ("medium", 15.0), ("high", 18.0), ("very_high", 24.0)}


def test_time_holdout_takes_the_last_fifth_of_connect_times(spark, data_dir, small_models):
    base = f"{data_dir}/sf0.001"
    got = models.revenue_model_time_holdout(spark, base).first()
    split, _ = models.revenue_split(sessions.load_processed_sessions(spark, base))
    times = sorted(r.connectionTime for r in split.select("connectionTime").collect())
    distinct = sorted(set(times))
    first_held = distinct[-math.ceil(len(distinct) / 5)]
    held = sum(t >= first_held for t in times)
    assert (got.train_rows, got.test_rows) == (len(times) - held, held)
    assert got.rmse > 0 and got.baseline_rmse > 0


def test_statistics_of_tallies_equal_sparks_own(spark):
    rows = spark.range(5000).select(
        F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("g"), F.when(F.col("id") % 4 > 0, F.round(F.rand(3) ** 3, 2)).alias("v")
    ).unionByName(spark.createDataFrame([("one", 2.5), ("none", None)], "g string, v double"))
    rows = rows.persist()
    tallies = value_tallies(rows, "g", "v")
    got = {r.g: r for r in tally_statistics(tallies, "g", "v", (0.1, 0.5, 0.99)).collect()}
    expected = rows.where("v is not null").groupBy("g").agg(F.count("v"), F.avg("v"), F.stddev_samp("v"), F.min("v"), F.max("v"), F.percentile("v", F.array(*map(F.lit, (0.1, 0.5, 0.99)))))
    assert len(got) == 3
    for g, count, mean, spread, low, high, quantiles in expected.collect():
        assert (got[g]["count"], got[g]["min"], got[g]["max"]) == (count, low, high)
        assert got[g].mean == pytest.approx(mean) and got[g].stddev == (None if spread is None else pytest.approx(spread))
        assert got[g].quantiles == pytest.approx(quantiles)
    ordered = sorted({r.v for r in rows.where("g = 'a' and v is not null").collect()})
    alone = value_tallies(rows.where("g = 'a'"), "g", "v")
    assert [distinct_value_at(alone, "v", i) for i in (0, 17, len(ordered) - 1, len(ordered))] == [ordered[0], ordered[17], ordered[-1], None]
