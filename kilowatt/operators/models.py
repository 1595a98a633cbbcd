"""Demand and revenue models on Spark MLlib gradient-boosted trees.

Hold-out rows are chosen by a keyed hash, so the split does not depend on
partitioning. Fitted pipelines are saved and reused.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatt.functions.exprs import clip, round_half_up, unit_draw
from kilowatt.operators.ranking import global_row_number
from kilowatt.sources.storage import path_exists

# Features of the district utilisation model, and its target.
DEMAND_FEATURES = (
    "hour", "day_of_week", "is_weekend", "is_peak_hr", "CBD", "dynamic_pricing", "count", "fast_count",
    "rolling_3h_volume", "occupancy_density", "queue_length_proxy",
)
DEMAND_TARGET = "charger_util_rate"

# Candidate features of the per-session revenue model, and its target.
REVENUE_FEATURES = (
    "hour", "session_duration_hr", "charging_duration_hr", "is_peak_hour", "is_weekend",
    "charger_util_rate", "queue_length_proxy", "idle_time_hr", "day_of_week",
)
REVENUE_TARGET = "revenue_per_session"


@dataclass(frozen=True)
class TreeParams:
    trees: int
    depth: int
    learning_rate: float = 0.05
    row_sample: float = 0.8
    feature_sample: float = 0.8
    seed: int = 42
    leaf_rows: int = 1


DEMAND_TREES = TreeParams(trees=300, depth=6)
# Session revenue has rare large values, which small leaves would fit one by one.
REVENUE_TREES = TreeParams(trees=200, depth=5, leaf_rows=400)
# Rows that one task of a model reads; smaller sets are spread over all cores.
ROWS_PER_PARTITION = 500_000
# Values that the trees tell apart in each feature.
BINS = 64
# More training rows than this are fitted as groups that the trees can't tell apart.
ROWS_FITTED_SINGLY = 500_000
# No more than this share of the training rows is sampled as one.
LARGEST_GROUP = 1 / 10_000


def complete_rows(df: DataFrame, features, target: str) -> DataFrame:
    """Rows with every feature and the target present (NaN counts as missing)."""
    cond = None
    for c in list(features) + [target]:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
        cond = ok if cond is None else cond & ok
    return df.where(cond)


def holdout_flag(keys: list[Column], seed: int, share: float = 0.2) -> Column:
    """True for a seeded ``share`` of rows, chosen by their keys."""
    return unit_draw(F.lit(seed), F.lit("holdout"), *keys) < F.lit(share)


def gbt_pipeline(features, target: str, p: TreeParams, weight: str | None = None, leaf_share: float = 0.0) -> Pipeline:
    """Boosted trees over ``features``.

    With ``weight``, a column of numbers of rows, a leaf's least size is ``leaf_share`` of all rows.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    gbt = GBTRegressor(
        featuresCol="features", labelCol=target, predictionCol="prediction", maxIter=p.trees, stepSize=p.learning_rate,
        maxDepth=p.depth, subsamplingRate=p.row_sample, featureSubsetStrategy=str(p.feature_sample), seed=p.seed,
        minInstancesPerNode=p.leaf_rows, checkpointInterval=10, maxBins=BINS,
    )
    if weight:
        gbt.setWeightCol(weight).setMinInstancesPerNode(1).setMinWeightFractionPerNode(leaf_share)
    return Pipeline(stages=[assembler, gbt])


def feature_bins(rows: DataFrame, features) -> Bucketizer:
    """Cuts every feature into ``BINS`` ranges at most: one for each value if these are few, else about equally full ones."""
    shares = [i / BINS for i in range(1, BINS)]
    seen = rows.agg(
        *[F.struct(F.approx_count_distinct(f).alias("values"), F.percentile_approx(F.col(f).cast("double"), shares, 1000).alias("limits")).alias(f) for f in features]
    ).first()
    limits = {f: seen[f]["limits"] for f in features}
    few = [f for f in features if seen[f]["values"] < BINS * 3 / 4]
    if few:
        limits |= rows.agg(*[F.collect_set(F.col(f).cast("double")).alias(f) for f in few]).first().asDict()
    splits = [[-math.inf, *(sorted({v for v in limits[f] if math.isfinite(v)}) or [0.0]), math.inf] for f in features]
    return Bucketizer(inputCols=list(features), outputCols=[f"{f}_bin" for f in features], splitsArray=splits)


def grouped_rows(rows: DataFrame, bins, target: str, largest: float) -> DataFrame:
    """One row for all that are equal in ``bins``, with their mean target and, as ``weight``, their number.

    For trees over ``bins`` that is the same as the single rows. A group of more than
    ``largest`` rows is cut into equal parts, so that row sampling never takes or leaves it whole.
    """
    groups = rows.groupBy(*bins).agg(F.avg(target).alias(target), F.count(F.lit(1)).alias("_rows"))
    parts = F.ceil(F.col("_rows") / F.lit(largest)).cast("int")
    # Bins are in order; as they come, trees would take them for unordered categories.
    ordered = [F.col(b).alias(b, metadata={"ml_attr": {"type": "numeric"}}) for b in bins]
    return groups.select(*ordered, target, F.explode(F.array_repeat(F.col("_rows") / parts, parts)).alias("weight"))


def fit_grouped(train: DataFrame, features, target: str, p: TreeParams, rows: int) -> PipelineModel:
    """The pipeline fitted on groups of equal rows, which grow in number far more slowly than the ``rows`` of ``train``."""
    binning = feature_bins(train, features)
    bins = binning.getOutputCols()
    groups = grouped_rows(binning.transform(train), bins, target, max(1.0, rows * LARGEST_GROUP)).persist()
    tasks = max(train.sparkSession.sparkContext.defaultParallelism, groups.count() // ROWS_PER_PARTITION)
    leaf_share = min(p.leaf_rows / rows, 0.499) if p.leaf_rows > 1 else 0.0
    model = gbt_pipeline(bins, target, p, "weight", leaf_share).fit(groups.repartition(tasks))
    groups.unpersist()
    return PipelineModel([binning, *model.stages])


def as_seen_by_trees(model: PipelineModel, rows: DataFrame, features) -> DataFrame:
    """``rows`` with the values of ``features`` that the model's trees compare: bins, or the features themselves."""
    ready = PipelineModel(model.stages[:-2]).transform(rows)
    return ready.withColumns({f: F.col(seen) for f, seen in zip(features, model.stages[-2].getInputCols())}).select(*rows.columns)


def on_few_partitions(rows: DataFrame) -> DataFrame:
    """The same rows on one partition for each core, or more where there are many rows."""
    return rows.coalesce(max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS_PER_PARTITION))


def fit_or_load(train: DataFrame, features, target: str, p: TreeParams, model_path: str | None) -> PipelineModel:
    """Load the pipeline saved at ``model_path``, or fit on ``train`` and save it there."""
    spark = train.sparkSession
    if model_path and path_exists(spark, model_path):
        return PipelineModel.load(model_path)
    train = train.select(*features, target)
    rows = train.count()
    if rows > ROWS_FITTED_SINGLY:
        model = fit_grouped(train, features, target, p, rows)
    else:
        # Each tree takes several jobs over all partitions, so that many small ones cost far more than the fitting.
        model = gbt_pipeline(features, target, p).fit(on_few_partitions(train))
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def regression_metrics(scored: DataFrame, target: str, places: int = 4) -> DataFrame:
    """RMSE, MAE and R^2 of ``prediction`` against ``target`` in one aggregate."""
    err = F.col("prediction") - F.col(target)
    agg = scored.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(target).alias("_var"),
        F.count(F.lit(1)).alias("_n"),
    )
    r2 = F.when(F.col("_var") > 0, 1.0 - F.col("_sse") / (F.col("_var") * F.col("_n")))
    return agg.select(
        round_half_up("rmse", places).alias("rmse"), round_half_up("mae", places).alias("mae"), round_half_up(r2, places).alias("r2")
    )


def scored_flags(scored: DataFrame, surge: float = 0.80, discount: float = 0.30) -> DataFrame:
    """Clip predictions to [0, 1] and flag predicted congestion and under-use."""
    pred = clip("prediction", 0.0, 1.0)
    return scored.withColumn("predicted_util", pred).withColumns(
        {
            "congestion_prob": F.when(F.col("predicted_util") > surge, 1.0).otherwise(0.0),
            "discount_prob": F.when(F.col("predicted_util") < discount, 1.0).otherwise(0.0),
        }
    )


def last_share_of_time(df: DataFrame, ts: str = "timestamp", share: float = 0.2) -> Column:
    """A boolean column: the row's timestamp is among the last ceil(share x T) distinct timestamps.

    Distinct timestamps are few (one per tick), so they are ranked on their own.
    """
    stamps = df.select(ts).distinct()
    # One row per tick: the window runs over the distinct timestamps only.
    ranked = stamps.withColumn("_r", F.row_number().over(Window.orderBy(F.col(ts).desc())))
    total = stamps.agg(F.count(F.lit(1)).alias("t")).select("t").scalar()
    cutoff = ranked.where(F.col("_r") <= F.ceil(total * F.lit(share))).agg(F.min(ts).alias("c")).select("c").scalar()
    return F.col(ts) >= cutoff


def sampled_shapley(
    model: PipelineModel,
    rows: DataFrame,
    background: DataFrame,
    features,
    key: str,
    samples: int = 64,
    seed: int = 42,
    bg_group: str = "gridID",
    bg_order: str = "timestamp_idx",
) -> DataFrame:
    """Per (row, feature) Shapley value estimates by permutation sampling.

    For each explained row and sample j a random feature order and a random
    background row z are drawn (keyed hashes, so repeatable). Walking the
    order, each feature switches from z's value to the row's value; the change
    in prediction is that feature's contribution. Each sample's contributions
    sum to f(x) - f(z). Samples come in antithetic pairs (an order and its
    reverse) to reduce variance. Every step is a DataFrame job: rows x
    samples x (features + 1) points are scored by ``model.transform``.

    Background rows are numbered 0..n-1 per ``bg_group`` (ordered by
    ``bg_order``) with running offsets, so no single task numbers them all.

    Returns key, feature, shapley.
    """
    feats = list(features)
    k = len(feats)
    bg = global_row_number(background.select(bg_group, bg_order, *feats), bg_group, [F.col(bg_order)], "_bg_idx")
    bg = bg.withColumn("_bg_idx", F.col("_bg_idx") - 1)
    n_bg = background.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()

    pairs = samples // 2
    base = rows.select(F.col(key).alias("_key"), *[F.col(f).alias(f"_x_{i}") for i, f in enumerate(feats)])
    base = base.withColumn("_pair", F.explode(F.sequence(F.lit(0), F.lit(pairs - 1))))
    base = base.withColumn("_bg_idx", F.floor(unit_draw(F.lit(seed), F.lit("bg"), "_key", "_pair") * n_bg).cast("long"))
    base = base.join(bg.select("_bg_idx", *[F.col(f).alias(f"_z_{i}") for i, f in enumerate(feats)]), "_bg_idx")
    # Position of each feature in the pair's random order.
    draws = F.array(*[F.struct(unit_draw(F.lit(seed), F.lit("perm"), "_key", "_pair", F.lit(i)).alias("d"), F.lit(i).alias("f")) for i in range(k)])
    base = base.withColumn("_order", F.transform(F.array_sort(draws), lambda s: s["f"]))
    base = base.withColumn("_rev", F.explode(F.array(F.lit(False), F.lit(True))))
    base = base.withColumn("_order", F.when(F.col("_rev"), F.reverse("_order")).otherwise(F.col("_order")))
    steps = base.withColumn("_t", F.explode(F.sequence(F.lit(0), F.lit(k))))
    # Feature i takes the row's value once its position in the order is below t.
    cols = []
    for i, f in enumerate(feats):
        pos = F.array_position(F.col("_order"), F.lit(i)) - 1
        cols.append(F.when(pos < F.col("_t"), F.col(f"_x_{i}")).otherwise(F.col(f"_z_{i}")).alias(f))
    points = steps.select("_key", "_pair", "_rev", "_t", "_order", *cols)
    pred = model.transform(points).select("_key", "_pair", "_rev", "_t", "_order", "prediction")
    w = Window.partitionBy("_key", "_pair", "_rev").orderBy("_t")
    diffs = pred.withColumn("_delta", F.col("prediction") - F.lag("prediction").over(w)).where(F.col("_t") > 0)
    diffs = diffs.withColumn("_f", F.element_at(F.col("_order"), F.col("_t")))
    names = F.array(*[F.lit(f) for f in feats])
    phi = diffs.groupBy("_key", "_f").agg((F.sum("_delta") / F.lit(float(2 * pairs))).alias("shapley"))
    return phi.select(F.col("_key").alias(key), F.element_at(names, F.col("_f") + 1).alias("feature"), "shapley")


def mean_abs_attribution(shapley: DataFrame, features) -> DataFrame:
    """Mean absolute Shapley value per feature, ranked (1 = largest)."""
    agg = shapley.groupBy("feature").agg(F.avg(F.abs("shapley")).alias("mean_abs_contribution"))
    names = shapley.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    out = names.join(agg, "feature", "left").select("feature", F.coalesce("mean_abs_contribution", F.lit(0.0)).alias("mean_abs_contribution"))
    # One row per feature: the ranking window is over eleven rows.
    return out.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("mean_abs_contribution").desc(), F.col("feature"))).cast("int")
    )
