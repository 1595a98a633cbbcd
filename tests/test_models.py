import math

import pytest
from pyspark.sql import functions as F

from kilowatt.operators import models as M
from kilowatt.operators.attribution import tree_shapley


@pytest.fixture(scope="module")
def toy(spark):
    # Made-up data: y depends on a and b, not on c.
    rows = [(i, i % 7, (i * 3) % 5, (i * 11) % 4, float((i % 7) * 2 + ((i * 3) % 5) ** 2)) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, a int, b int, c int, y double")
    df = df.withColumn("gridID", (F.col("id") % 10).cast("long")).withColumn("timestamp_idx", F.col("id"))
    params = M.TreeParams(trees=8, depth=3, row_sample=1.0, feature_sample=1.0)
    model = M.gbt_pipeline(["a", "b", "c"], "y", params).fit(df)
    return df, model


def exact_shapley(spark, model, rows, background, feats):
    """Interventional Shapley values by enumerating every coalition against every background row."""
    k = len(feats)
    x = rows.select(F.col("id").alias("_key"), *[F.col(f).alias(f"x_{f}") for f in feats])
    z = background.select(*[F.col(f).alias(f"z_{f}") for f in feats])
    pairs = x.crossJoin(z)
    values = {}
    for mask in range(2**k):
        cols = [F.col(f"x_{f}" if mask >> i & 1 else f"z_{f}").alias(f) for i, f in enumerate(feats)]
        pred = model.transform(pairs.select("_key", *cols)).groupBy("_key").agg(F.avg("prediction").alias("v"))
        values[mask] = {r["_key"]: r["v"] for r in pred.collect()}
    out = {}
    for key in values[0]:
        for i, f in enumerate(feats):
            phi = 0.0
            for mask in range(2**k):
                if mask >> i & 1:
                    continue
                s = bin(mask).count("1")
                w = math.factorial(s) * math.factorial(k - s - 1) / math.factorial(k)
                phi += w * (values[mask | 1 << i][key] - values[mask][key])
            out[(key, f)] = phi
    return out


def test_sampled_shapley_close_to_exact(spark, toy):
    df, model = toy
    rows, background = df.where(F.col("id") < 40), df.where(F.col("id") >= 40)
    exact = exact_shapley(spark, model, rows, background, ["a", "b", "c"])
    est = M.sampled_shapley(model, rows, background, ["a", "b", "c"], "id", samples=64, seed=5)
    got = M.mean_abs_attribution(est, ["a", "b", "c"]).collect()
    for r in got:
        true = sum(abs(v) for (k, f), v in exact.items() if f == r["feature"]) / 40
        assert abs(r["mean_abs_contribution"] - true) <= max(0.1 * true, 0.001), (r["feature"], true)
    by_feature = {r["feature"]: r for r in got}
    assert by_feature["c"]["mean_abs_contribution"] == 0.0 and by_feature["c"]["rank"] == 3


def test_tree_shapley_is_exact(spark, toy):
    df, model = toy
    rows, background = df.where(F.col("id") < 40), df.where(F.col("id") >= 40)
    exact = exact_shapley(spark, model, rows, background, ["a", "b", "c"])
    got = {(r["id"], r["feature"]): r["shapley"] for r in tree_shapley(model, rows, background, ["a", "b", "c"], "id").collect()}
    assert got == pytest.approx(exact, abs=1e-9)


def test_shapley_rows_sum_to_prediction_gap(spark, toy):
    df, model = toy
    rows, background = df.where(F.col("id") < 20), df.where(F.col("id") >= 20)
    est = M.sampled_shapley(model, rows, background, ["a", "b", "c"], "id", samples=64, seed=9)
    sums = {r["id"]: r["s"] for r in est.groupBy("id").agg(F.sum("shapley").alias("s")).collect()}
    preds = {r["id"]: r["prediction"] for r in model.transform(rows).collect()}
    base = model.transform(background).agg(F.avg("prediction")).first()[0]
    spread = model.transform(background).agg(F.stddev("prediction")).first()[0]
    for key, s in sums.items():
        assert abs(s - (preds[key] - base)) < 0.5 * spread


def test_model_save_and_reuse(spark, toy, tmp_path):
    df, _ = toy
    params = M.TreeParams(trees=3, depth=2)
    path = str(tmp_path / "model")
    first = M.fit_or_load(df, ["a", "b", "c"], "y", params, path)
    again = M.fit_or_load(df.limit(5), ["a", "b", "c"], "y", params, path)
    a = first.transform(df).select("id", "prediction")
    b = again.transform(df).select("id", "prediction")
    assert a.exceptAll(b).count() == 0
    metrics = M.regression_metrics(first.transform(df), "y").first()
    assert metrics["rmse"] < df.agg(F.stddev_pop("y")).first()[0]


def test_small_training_sets_are_fitted_on_few_partitions(spark, toy, monkeypatch):
    seen = []

    class Recorder:
        def fit(self, rows):
            seen.append((rows.rdd.getNumPartitions(), rows.count()))

    monkeypatch.setattr(M, "gbt_pipeline", lambda *_: Recorder())
    M.fit_or_load(toy[0].repartition(50), ["a", "b", "c"], "y", M.DEMAND_TREES, None)
    assert seen == [(spark.sparkContext.defaultParallelism, 400)]


def test_many_training_rows_are_fitted_as_groups_with_equal_results(spark, toy, monkeypatch, tmp_path):
    df, feats = toy[0], ["a", "b", "c"]
    params = M.TreeParams(trees=8, depth=3, row_sample=1.0, feature_sample=1.0, leaf_rows=20)
    single = M.fit_or_load(df, feats, "y", params, None)
    fitted, fit = [], M.GBTRegressor.fit
    monkeypatch.setattr(M.GBTRegressor, "fit", lambda self, rows, *a: fitted.append(rows.count()) or fit(self, rows, *a))
    monkeypatch.setattr(M, "ROWS_FITTED_SINGLY", 100)
    monkeypatch.setattr(M, "LARGEST_GROUP", 1.0)
    path = str(tmp_path / "grouped")
    M.fit_or_load(df, feats, "y", params, path)
    grouped = M.fit_or_load(df, feats, "y", params, path)
    assert fitted == [df.select(*feats).distinct().count()]
    expected, got = ({r["id"]: r["prediction"] for r in m.transform(df).collect()} for m in (single, grouped))
    assert got == pytest.approx(expected, abs=1e-9)
    rows, background = df.where(F.col("id") < 20), df.where(F.col("id") >= 20)
    seen = [M.as_seen_by_trees(grouped, part, feats) for part in (rows, background)]
    values = {(r["id"], r["feature"]): r["shapley"] for r in tree_shapley(grouped, *seen, feats, "id").collect()}
    assert values == pytest.approx(exact_shapley(spark, grouped, rows, background, feats), abs=1e-9)


def test_large_groups_are_sampled_in_parts(spark):
    rows = spark.createDataFrame([(1.0, float(i)) for i in range(10)] + [(2.0, 5.0)], "bin double, y double")
    got = M.grouped_rows(rows, ["bin"], "y", 4.0).groupBy("bin", "y").agg(F.count("*").alias("parts"), F.sum("weight").alias("rows"))
    assert sorted(map(tuple, got.collect())) == [(1.0, 4.5, 3, pytest.approx(10.0)), (2.0, 5.0, 1, 1.0)]
