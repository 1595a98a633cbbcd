"""Pricing jobs: demand signal, tariffs, impact KPIs, rewards and the learning run.

Registered single-table jobs price every episode with the initial policy
frozen. Where a contract fixes rows exactly only without exploration, those
jobs use epsilon 0; the bandit job itself and the learning run explore with
the default epsilon.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatt.config import DEFAULTS, Settings
from kilowatt.operators import episodes as ep
from kilowatt.operators import impact, policy as pol, tariffs
from kilowatt.operators.reports import hourly_mean_revenue
from kilowatt.plans.panel import load_panel
from kilowatt.plans.sessions import load_processed_sessions
from kilowatt.sources.sinks import shared_dir, work_path, write_table
from kilowatt.sources.storage import path_exists

EXACT = 0.0  # epsilon at which decisions are fixed exactly


def _episode_panel(spark, base_dir, s=DEFAULTS):
    """The panel with episodes, checkpointed to the shared folder.

    The episode cut reads the panel twice (tick counts, then rows) and the
    signal and queues both read the tagged rows; with the panel checkpointed
    once, every one of those passes is a scan of the stored rows.
    """
    shared_dir(spark)
    return ep.with_episodes(load_panel(spark, base_dir, s).checkpoint(), s.episodes)


def _signal_from(episode_panel, s=DEFAULTS):
    return ep.demand_signal(ep.complete_features(ep.standin_predictions(episode_panel, s)), s)


def _signal(spark, base_dir, s=DEFAULTS):
    return _signal_from(_episode_panel(spark, base_dir, s), s)


def _hourly(spark, base_dir):
    return hourly_mean_revenue(load_processed_sessions(spark, base_dir))


def _revenue_from(spark, signal, hourly, epsilon=EXACT, s=DEFAULTS, materialize=False):
    """Decision rows with revenues.

    With ``materialize`` the rows are checkpointed to the shared folder: jobs
    that branch several aggregates off them then run the panel-to-decisions
    chain once.
    """
    decisions = tariffs.tariff_decisions(signal, tariffs.initial_policy(spark, s), hourly, epsilon, s.seed, s)
    revenue = tariffs.tariff_revenue(decisions, s)
    if materialize:
        shared_dir(spark)
        revenue = revenue.checkpoint()
    return revenue


def _revenue(spark, base_dir, epsilon=EXACT, s=DEFAULTS, materialize=False):
    return _revenue_from(spark, _signal(spark, base_dir, s), _hourly(spark, base_dir), epsilon, s, materialize)


def _revenue_and_queues(spark, base_dir, s=DEFAULTS):
    panel = _episode_panel(spark, base_dir, s)
    signal = _signal_from(panel, s)
    revenue = _revenue_from(spark, signal, _hourly(spark, base_dir), EXACT, s, materialize=True)
    return revenue, ep.episode_queues(panel), signal


def assign_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel rows cut into 15 equal, time-ordered episodes."""
    return _episode_panel(spark, base_dir).where(F.col("episode").isNotNull()).select("timestamp_idx", "gridID", "episode")


def standin_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing one-hour mean utilisation per district, flagged like model output."""
    scored = ep.standin_predictions(load_panel(spark, base_dir))
    return ep.complete_features(scored).select("timestamp_idx", "gridID", "predicted_util", "congestion_prob", "discount_prob")


def demand_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per episode, district and hour: prediction summary, flags, volume, facts, zone."""
    return _signal(spark, base_dir)


def zone_recommendation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """District-hours recommended per zone, per episode."""
    return ep.zone_recommendation_counts(_signal(spark, base_dir))


def bandit_tariffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Epsilon-greedy tariffs (epsilon 0.15, seed 42) under the initial policy."""
    out = tariffs.bandit_tariffs(_signal(spark, base_dir), tariffs.initial_policy(spark), DEFAULTS.epsilon, DEFAULTS.seed)
    return out.select("episode", "gridID", "hour", "util_bin", "bandit_tariff_kwh")


def rule_tariffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule tariffs from predicted utilisation and the hour's revenue."""
    out = tariffs.rule_tariffs(_signal(spark, base_dir), _hourly(spark, base_dir))
    return out.select("episode", "gridID", "hour", "pricing_action", "rule_tariff_kwh", "predicted_revenue_this_hour")


def tariff_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decision rows, without exploration so rows are exact."""
    return tariffs.tariff_decisions(
        _signal(spark, base_dir), tariffs.initial_policy(spark), _hourly(spark, base_dir), EXACT, DEFAULTS.seed
    )


def tariff_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of bandit, rule and flat tariffs per decision; written as the tariff recommendations."""
    rev = _revenue(spark, base_dir)
    out = work_path(spark, "tariff_recommendations", fresh=True)
    write_table(rev, out, partition_by=["episode"])
    return spark.read.parquet(out).select(*rev.columns)


def tariff_strategy_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per episode, bandit (without exploration) against rule tariffs, both against the flat tariff."""
    return tariffs.strategy_comparison(_revenue(spark, base_dir))


def break_even_elasticity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The elasticity at which the chosen tariffs earn no more than the flat one, per district and overall."""
    return tariffs.break_even_elasticity(_revenue(spark, base_dir))


def pricing_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-episode revenue totals, gain and mean tariffs."""
    return tariffs.pricing_summary(_revenue(spark, base_dir))


def elasticity_what_if(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projected utilisation after each decision's tariff."""
    return impact.elasticity_what_if(_revenue(spark, base_dir)).select(
        "episode", "gridID", "hour", "predicted_util", "price_change_pct", "simulated_util_after"
    )


def kpi_revenue_gain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue gain over the flat tariff per episode."""
    return impact.kpi_revenue_gain(_revenue(spark, base_dir))


def kpi_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Utilisation before and after per episode."""
    return impact.kpi_utilization(impact.elasticity_what_if(_revenue(spark, base_dir)))


def kpi_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-zone decision KPIs per episode."""
    return impact.kpi_by_zone(impact.elasticity_what_if(_revenue(spark, base_dir)))


def kpi_offpeak_uplift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Off-peak session uplift per episode."""
    return impact.kpi_offpeak_uplift(impact.elasticity_what_if(_revenue(spark, base_dir)))


def _queues(spark, base_dir, s=DEFAULTS):
    return ep.episode_queues(_episode_panel(spark, base_dir, s))


def kpi_wait_reduction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queue before and after, and minutes saved, per episode."""
    rev, queues, _ = _revenue_and_queues(spark, base_dir)
    return impact.kpi_wait_reduction(queues, impact.elasticity_what_if(rev))


def kpi_customer_response(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean price change and implied response per episode."""
    return impact.kpi_customer_response(impact.elasticity_what_if(_revenue(spark, base_dir)))


def kpi_pricing_efficiency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per kWh against the flat tariff per episode."""
    return impact.kpi_pricing_efficiency(_revenue(spark, base_dir))


def episode_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 38-column impact row per episode."""
    rev, queues, _ = _revenue_and_queues(spark, base_dir)
    return impact.episode_kpis(rev, queues)


def decision_rewards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reward per tariff decision."""
    return impact.decision_rewards(impact.elasticity_what_if(_revenue(spark, base_dir)))


def update_policy(spark: SparkSession, base_dir: str) -> DataFrame:
    """The initial policy after folding in every decision's reward; stored for the next episode."""
    rewards = impact.decision_rewards(impact.elasticity_what_if(_revenue(spark, base_dir, materialize=True)))
    new = pol.update_policy(tariffs.initial_policy(spark), rewards, DEFAULTS.alpha)
    out = work_path(spark, "policy", fresh=True)
    write_table(new, out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- decision log

def decision_log_rows(signal: DataFrame, summary: DataFrame, kpis: DataFrame) -> DataFrame:
    """Three audit rows per episode: predict_demand, set_tariffs and evaluate_episode."""
    sig = signal.groupBy("episode").agg(F.count(F.lit(1)).alias("_g"), F.avg("mean_predicted_util").alias("_mu"))
    df = sig.join(summary.select("episode", "decisions", "overall_gain_pct"), "episode", "left").join(
        kpis.select("episode", "revenue_gain_pct", "charger_util_change", "offpeak_uplift_pct"), "episode", "left"
    )
    rows = F.array(
        F.struct(
            F.lit("predict_demand").alias("action"),
            F.format_string("grids=%d", F.col("_g")).alias("input_summary"),
            F.format_string("mean_util=%.3f", F.col("_mu")).alias("output_summary"),
            F.lit(None).cast("double").alias("reward"),
        ),
        F.struct(
            F.lit("set_tariffs").alias("action"),
            F.format_string("grids=%d", F.col("decisions")).alias("input_summary"),
            F.format_string("revenue_gain=%.2f%%", F.col("overall_gain_pct")).alias("output_summary"),
            F.col("overall_gain_pct").cast("double").alias("reward"),
        ),
        F.struct(
            F.lit("evaluate_episode").alias("action"),
            F.format_string("episode=%d, decisions=%d", F.col("episode"), F.col("decisions")).alias("input_summary"),
            F.format_string(
                "rev_gain=%+.2f%%, util_change=%+.4f, offpeak_uplift=%+.2f%%",
                F.col("revenue_gain_pct"), F.col("charger_util_change"), F.col("offpeak_uplift_pct"),
            ).alias("output_summary"),
            F.col("revenue_gain_pct").cast("double").alias("reward"),
        ),
    )
    out = df.select("episode", F.explode(rows).alias("r")).select("episode", "r.*")
    return out.select(
        "episode", "action", F.localtimestamp().alias("timestamp"),
        F.substring("input_summary", 1, 300).alias("input_summary"),
        F.substring("output_summary", 1, 300).alias("output_summary"), "reward",
    )


def decision_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit rows for every episode, priced without exploration under the initial policy.

    They are appended to the decision log in the shared folder as a run of their own.
    """
    rev, queues, signal = _revenue_and_queues(spark, base_dir)
    rows = decision_log_rows(signal, tariffs.pricing_summary(rev), impact.episode_kpis(rev, queues))
    run = work_path(spark, "decision_log", f"run={uuid.uuid4().hex}")
    write_table(rows, run)
    return spark.read.parquet(run)


# ---------------------------------------------------------------- episodes and the learning run

def price_episode(
    signal: DataFrame,
    queues: DataFrame,
    policy: DataFrame,
    hourly_revenue: DataFrame,
    epsilon: float,
    seed: int,
    s: Settings = DEFAULTS,
):
    """One episode with the policy frozen: (revenue rows, KPI row, rewards, next policy, log rows)."""
    decisions = tariffs.tariff_decisions(signal, policy, hourly_revenue, epsilon, seed, s)
    revenue = tariffs.tariff_revenue(decisions, s)
    kpis = impact.episode_kpis(revenue, queues, s)
    rewards = impact.decision_rewards(impact.elasticity_what_if(revenue, s), s)
    next_policy = pol.update_policy(policy, rewards, s.alpha)
    log = decision_log_rows(signal, tariffs.pricing_summary(revenue), kpis)
    return revenue, kpis, rewards, next_policy, log


def _episode_dir(root: str, table: str, k: int) -> str:
    return os.path.join(root, table, f"episode={k}")


def run_pricing_episode(
    spark: SparkSession,
    run_dir: str,
    k: int,
    signal: DataFrame,
    queues: DataFrame,
    policy: DataFrame,
    hourly_revenue: DataFrame,
    epsilon: float,
    seed: int,
    s: Settings = DEFAULTS,
) -> DataFrame:
    """Price episode ``k`` and persist its outputs under ``run_dir``.

    The decisions are written first and read back, so the KPIs, rewards and
    policy update start from a short lineage. Then the KPI row (history),
    three decision-log rows and, last, the next policy are written; the
    policy folder marks the episode as complete. Every write replaces only
    episode k's own folder, so a retried episode leaves no duplicates.
    Returns the KPI row.
    """
    decisions = tariffs.tariff_decisions(signal, policy, hourly_revenue, epsilon, seed, s)
    write_table(tariffs.tariff_revenue(decisions, s).drop("episode"), _episode_dir(run_dir, "decisions", k))
    revenue = spark.read.parquet(_episode_dir(run_dir, "decisions", k)).withColumn("episode", F.lit(k))
    kpis = impact.episode_kpis(revenue, queues, s)
    write_table(kpis.drop("episode").coalesce(1), _episode_dir(run_dir, "history", k))
    kpis = spark.read.parquet(_episode_dir(run_dir, "history", k)).withColumn("episode", F.lit(k))
    log = decision_log_rows(signal, tariffs.pricing_summary(revenue), kpis)
    write_table(log.drop("episode").coalesce(1), _episode_dir(run_dir, "decision_log", k))
    rewards = impact.decision_rewards(impact.elasticity_what_if(revenue, s), s)
    # The policy is 35 rows; write it as one file.
    write_table(pol.update_policy(policy, rewards, s.alpha).coalesce(1), _episode_dir(run_dir, "policy", k))
    return kpis.select(*impact.EPISODE_KPI_COLUMNS)


def _prepare(spark, run_dir, panel, sessions, s, predictions=None, hourly_revenue=None):
    """Demand signal, episode queues and hourly revenue, computed once and stored."""
    paths = {n: os.path.join(run_dir, "inputs", n) for n in ("signal", "queues", "hourly_revenue")}
    if not path_exists(spark, os.path.join(paths["hourly_revenue"], "_SUCCESS")):
        # The episode cut, the signal and the queues all read the panel: compute it once.
        shared_dir(spark)
        with_eps = ep.with_episodes(panel.checkpoint(), s.episodes).checkpoint()
        if predictions is None:
            scored = ep.complete_features(ep.standin_predictions(with_eps, s))
        else:
            key = ["gridID", "timestamp"]
            scored = with_eps.join(predictions.select(*key, "predicted_util", "congestion_prob", "discount_prob"), key)
        signal = ep.demand_signal(scored, s, F.avg("charger_util_rate").alias("mean_actual_util"))
        write_table(signal, paths["signal"], partition_by=["episode"])
        write_table(ep.episode_queues(with_eps), paths["queues"])
        if hourly_revenue is None:
            hourly_revenue = hourly_mean_revenue(sessions)
        write_table(hourly_revenue.select("hour", "predicted_revenue"), paths["hourly_revenue"])
    return {n: spark.read.parquet(p) for n, p in paths.items()}


def run_tariff_learning(
    spark: SparkSession,
    panel: DataFrame,
    sessions: DataFrame | None,
    run_dir: str,
    saved_policy: DataFrame | None = None,
    epsilon: float = DEFAULTS.epsilon,
    seed: int = DEFAULTS.seed,
    s: Settings = DEFAULTS,
    predictions: DataFrame | None = None,
    hourly_revenue: DataFrame | None = None,
) -> DataFrame:
    """The whole pricing run, resumable: episodes 1..n in order, each priced with the
    policy left by the one before. A stopped run restarts after its last completed
    episode. Returns the final policy (35 rows), also written to ``run_dir/final_policy``.

    ``predictions`` and ``hourly_revenue`` take the tables that the trained demand
    and revenue models leave; without them, trailing utilisation and the
    sessions' hourly means stand in. ``sessions`` serves only the latter.
    """
    inputs = _prepare(spark, run_dir, panel, sessions, s, predictions, hourly_revenue)
    policy = saved_policy if saved_policy is not None else tariffs.initial_policy(spark, s)
    for k in range(1, s.episodes + 1):
        done = _episode_dir(run_dir, "policy", k)
        if not path_exists(spark, os.path.join(done, "_SUCCESS")):
            signal = inputs["signal"].where(F.col("episode") == k)
            queues = inputs["queues"].where(F.col("episode") == k)
            run_pricing_episode(spark, run_dir, k, signal, queues, policy, inputs["hourly_revenue"], epsilon, seed, s)
        policy = spark.read.parquet(done)
    final = os.path.join(run_dir, "final_policy")
    write_table(policy.coalesce(1), final)
    return spark.read.parquet(final)


def read_decisions(spark: SparkSession, run_dir: str) -> DataFrame:
    """The stored tariff decisions of all episodes of a run, with their revenues."""
    return spark.read.parquet(os.path.join(run_dir, "decisions"))


def priced_signals(spark: SparkSession, run_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """A run's decisions beside the unrounded signals that they were made from and the utilisation that came about."""
    key = ["episode", "gridID", "hour"]
    inputs = {n: spark.read.parquet(os.path.join(run_dir, "inputs", n)) for n in ("signal", "hourly_revenue")}
    decided = read_decisions(spark, run_dir).select(*key, "util_bin", "pricing_action", "bandit_tariff_kwh", "rule_tariff_kwh")
    signal = inputs["signal"].select(*key, "mean_predicted_util", "mean_actual_util", "total_volume")
    return signal.join(decided, key).join(inputs["hourly_revenue"], "hour", "left").select(
        *key, "mean_predicted_util", "mean_actual_util", "total_volume",
        F.coalesce("predicted_revenue", F.lit(s.baseline_revenue)).alias("predicted_revenue"),
        "util_bin", "pricing_action", "bandit_tariff_kwh", "rule_tariff_kwh",
    )


def read_history(spark: SparkSession, run_dir: str) -> DataFrame:
    """The stored KPI rows of a run, one per completed episode."""
    return spark.read.parquet(os.path.join(run_dir, "history")).select(*impact.EPISODE_KPI_COLUMNS)


def read_decision_log(spark: SparkSession, run_dir: str) -> DataFrame:
    """The stored decision-log rows of a run."""
    return spark.read.parquet(os.path.join(run_dir, "decision_log")).select(
        "episode", "action", "timestamp", "input_summary", "output_summary", "reward"
    )


def recent_history(history: DataFrame, keep: int = 50) -> DataFrame:
    """Headline KPIs of the ``keep`` highest episode numbers (a top-k)."""
    return history.orderBy(F.col("episode").desc()).limit(keep).select(
        "episode", "revenue_gain_pct", "charger_util_change", "offpeak_uplift_pct", "wait_reduction_minutes",
        "customer_response_rate", "pricing_efficiency_score",
    )


def _learning_inputs(spark, base_dir):
    return load_panel(spark, base_dir), load_processed_sessions(spark, base_dir)


def pricing_episode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Episode 1 of a run, priced with the initial policy (epsilon 0.15, seed 42)."""
    run_dir = work_path(spark, "pricing_run", fresh=True)
    panel, sessions = _learning_inputs(spark, base_dir)
    inputs = _prepare(spark, run_dir, panel, sessions, DEFAULTS)
    return run_pricing_episode(
        spark, run_dir, 1, inputs["signal"].where(F.col("episode") == 1), inputs["queues"].where(F.col("episode") == 1),
        tariffs.initial_policy(spark), inputs["hourly_revenue"], DEFAULTS.epsilon, DEFAULTS.seed,
    )


def tariff_learning_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole 15-episode learning run; returns the final policy."""
    panel, sessions = _learning_inputs(spark, base_dir)
    return run_tariff_learning(spark, panel, sessions, work_path(spark, "pricing_run", fresh=True))


def episode_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline results of the last 50 episodes of a learning run."""
    panel, sessions = _learning_inputs(spark, base_dir)
    run_dir = work_path(spark, "pricing_run", fresh=True)
    run_tariff_learning(spark, panel, sessions, run_dir)
    return recent_history(read_history(spark, run_dir))
