from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from kilowatt.config import DEFAULTS
from kilowatt.plans import panel, pricing, sessions


def test_resumed_run_equals_uninterrupted(spark, data_dir, tmp_path, monkeypatch):
    base = f"{data_dir}/sf0.001"
    p, s = panel.load_panel(spark, base), sessions.load_processed_sessions(spark, base)
    whole = pricing.run_tariff_learning(spark, p, s, str(tmp_path / "whole"))

    real = pricing.run_pricing_episode
    calls = []

    def stop_after_six(*args, **kwargs):
        calls.append(args[2])
        if args[2] == 7:
            raise RuntimeError("stopped")
        return real(*args, **kwargs)

    monkeypatch.setattr(pricing, "run_pricing_episode", stop_after_six)
    with pytest.raises(RuntimeError):
        pricing.run_tariff_learning(spark, p, s, str(tmp_path / "resumed"))
    monkeypatch.setattr(pricing, "run_pricing_episode", real)
    resumed = pricing.run_tariff_learning(spark, p, s, str(tmp_path / "resumed"))

    assert whole.exceptAll(resumed).count() == 0 and resumed.exceptAll(whole).count() == 0
    decisions = spark.read.parquet(str(tmp_path / "whole" / "decisions")).count()
    assert whole.agg(F.sum("n")).first()[0] == decisions
    history = pricing.read_history(spark, str(tmp_path / "resumed"))
    assert sorted(r["episode"] for r in history.collect()) == list(range(1, 16))
    log = pricing.read_decision_log(spark, str(tmp_path / "resumed"))
    assert log.count() == 45


def test_run_prices_from_given_predictions_and_revenue(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    cells = panel.load_panel(spark, base)
    # Made-up model output: every district is forecast to be nearly full, and every hour earns 10.
    predictions = cells.where("timestamp is not null").select(
        "gridID", "timestamp", F.lit(0.95).alias("predicted_util"), F.lit(1.0).alias("congestion_prob"), F.lit(0.0).alias("discount_prob")
    )
    hourly = spark.range(24).select(F.col("id").cast("int").alias("hour"), F.lit(10.0).alias("predicted_revenue"))
    settings = replace(DEFAULTS, episodes=2)
    run = str(tmp_path / "run")
    pricing.run_tariff_learning(spark, cells, None, run, epsilon=0.0, s=settings, predictions=predictions, hourly_revenue=hourly)
    signal = spark.read.parquet(f"{run}/inputs/signal")
    assert {tuple(r) for r in signal.select("pricing_recommendation", F.round("mean_predicted_util", 6)).distinct().collect()} == {("surge", 0.95)}
    assert spark.read.parquet(f"{run}/inputs/hourly_revenue").exceptAll(hourly).count() == 0
    assert pricing.read_history(spark, run).count() == 2
