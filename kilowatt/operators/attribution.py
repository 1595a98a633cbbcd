"""Exact Shapley values of boosted regression trees, with every background row counted.

A tree's prediction is the value of the leaf whose conditions a row meets. Taking
some features from a row and the others from a background row reaches a leaf only
if each of its conditions is met by the side that the feature comes from. So a
leaf's share for each feature depends on two patterns alone: which of the leaf's
features the row satisfies, and which the background row does. Background rows are
counted per leaf and pattern in one pass; a second pass looks up every row's shares.
Both passes take time in proportion to the rows, and the counts in between are as
large as the model, not the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

# Rows worked on at once, so that their patterns stay in the processor's cache.
ROWS_AT_ONCE = 1000


@dataclass(frozen=True)
class Tree:
    """Leaves with up to ``slots`` features each; bit s of a pattern stands for the feature in slot s."""

    values: np.ndarray  # by leaf
    features: np.ndarray  # by leaf and slot; 0 in unused slots
    unused: np.ndarray  # by leaf: the bits of unused slots, which every row satisfies
    bits: dict[int, np.ndarray]  # by feature: the bits that a value in each of its ranges sets, by range and leaf


def _leaves(model: PipelineModel) -> list[list[tuple[float, list[tuple[int, float, bool]]]]]:
    """Per tree, each leaf's weighted value and the conditions before it: feature, threshold, whether at most that."""
    boosted = model.stages[-1]
    weights, trees, path = boosted.treeWeights, [], []
    for words in map(str.split, boosted.toDebugString.splitlines()[1:]):
        if words[0] == "Tree":
            trees.append([])
            path = []
        elif words[0] in ("If", "Else"):
            path.append((int(words[2]), float(words[4].rstrip(")")), words[0] == "If"))
        elif words[0] == "Predict:":
            trees[-1].append((float(words[1]) * weights[len(trees) - 1], list(path)))
            while path and not path[-1][2]:
                path.pop()
            if path:
                path.pop()
    return trees


def _compiled(model: PipelineModel, n_features: int) -> tuple[list[np.ndarray], int, list[Tree]]:
    """Every feature's thresholds in order, the most features that a leaf has, and the trees."""
    leaves = _leaves(model)
    conditions = [c for tree in leaves for _, path in tree for c in path]
    cuts = [np.unique([threshold for f, threshold, _ in conditions if f == i]) for i in range(n_features)]
    slots = max((len({f for f, _, _ in path}) for tree in leaves for _, path in tree), default=0)
    kind = np.min_scalar_type(2**slots - 1)
    trees = []
    for tree in leaves:
        features = np.zeros((len(tree), slots), int)
        unused = np.zeros(len(tree), kind)
        bits = {f: np.zeros((len(cuts[f]) + 1, len(tree)), kind) for f in {f for _, path in tree for f, _, _ in path}}
        for leaf, (_, path) in enumerate(tree):
            ranges = {}
            for f, threshold, at_most in path:
                low, high = ranges.get(f, (0, len(cuts[f])))
                cut = int(np.searchsorted(cuts[f], threshold))
                ranges[f] = (low, min(high, cut)) if at_most else (max(low, cut + 1), high)
            for slot, (f, (low, high)) in enumerate(ranges.items()):
                features[leaf, slot] = f
                bits[f][low : high + 1, leaf] = 1 << slot
            unused[leaf] = 2**slots - 2 ** len(ranges)
        trees.append(Tree(np.array([value for value, _ in tree]), features, unused, bits))
    return cuts, slots, trees


def _shares(slots: int) -> np.ndarray:
    """Each slot's Shapley value for a leaf of value 1, by the background row's pattern, the row's pattern and slot."""
    size = 2**slots
    out = np.zeros((size, size, slots))
    for other in range(size):
        for own in range(size):
            if own | other != size - 1:
                continue  # a feature that neither satisfies: the leaf is never reached
            needed, barred = own & ~other, other & ~own
            a, b = needed.bit_count(), barred.bit_count()
            for slot in range(slots):
                if needed >> slot & 1:
                    out[other, own, slot] = 1 / (a * comb(a + b, a))
                elif barred >> slot & 1:
                    out[other, own, slot] = -1 / (b * comb(a + b, b))
    return out


def _places(batch: pd.DataFrame, features: list[str], cuts: list[np.ndarray], slots: int, trees: list[Tree]) -> Iterator[tuple[slice, int, np.ndarray]]:
    """For some rows and a tree at a time: leaf * 2^slots + pattern, by row and leaf."""
    ranges = [np.searchsorted(cut, batch[f].to_numpy(float)) for f, cut in zip(features, cuts)]
    for start in range(0, len(batch), ROWS_AT_ONCE):
        rows = slice(start, start + ROWS_AT_ONCE)
        for number, tree in enumerate(trees):
            pattern = np.tile(tree.unused, (len(ranges[0][rows]), 1))
            for f, bits in tree.bits.items():
                pattern |= np.take(bits, ranges[f][rows], axis=0)
            yield rows, number, pattern + (np.arange(len(tree.values)) << slots)


def tree_shapley(model: PipelineModel, rows: DataFrame, background: DataFrame, features, key: str) -> DataFrame:
    """(key, feature, shapley): how far each feature moves a row's prediction from the mean one of ``background``.

    ``model`` is a pipeline that ends in boosted regression trees over ``features``,
    none of which may be missing. A row's values sum to its prediction less that mean.
    """
    names = list(features)
    context = rows.sparkSession.sparkContext
    shared = context.broadcast(_compiled(model, len(names)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cuts, slots, trees = shared.value
        totals = [np.zeros(len(tree.values) << slots, np.int64) for tree in trees]
        for batch in batches:
            for _, number, places in _places(batch, names, cuts, slots, trees):
                totals[number] += np.bincount(places.ravel(), minlength=len(totals[number]))
        for number, total in enumerate(totals):
            found = np.flatnonzero(total)
            yield pd.DataFrame({"tree": number, "place": found, "n": total[found]})

    counted = background.select(*names).mapInPandas(count, "tree int, place long, n long")
    counts = counted.groupBy("tree", "place").agg(F.sum("n").alias("n")).toArrow()
    patterns = context.broadcast([counts[c].to_numpy() for c in ("tree", "place", "n")])

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cuts, slots, trees = shared.value
        of_tree, place, n = patterns.value
        shares, effects = _shares(slots).reshape(2**slots, -1), []
        for number, tree in enumerate(trees):
            leaves, here = len(tree.values), of_tree == number
            part = np.zeros((leaves, 2**slots))
            part.ravel()[place[here]] = n[here]
            part *= (tree.values / np.maximum(part.sum(axis=1), 1))[:, None]
            by_slot = (part @ shares).reshape(leaves, 2**slots, slots)
            effect = np.zeros((leaves, 2**slots, len(names)))
            for slot in range(slots):
                effect[np.arange(leaves), :, tree.features[:, slot]] += by_slot[:, :, slot]
            effects.append(effect.reshape(-1, len(names)))
        for batch in batches:
            values = np.zeros((len(batch), len(names)))
            for some, number, places in _places(batch, names, cuts, slots, trees):
                for leaf in np.ascontiguousarray(places.T):
                    values[some] += np.take(effects[number], leaf, axis=0)
            yield pd.DataFrame({"key": batch["key"], **{f"v{i}": values[:, i] for i in range(len(names))}})

    schema = StructType([StructField("key", rows.schema[key].dataType), *[StructField(f"v{i}", DoubleType()) for i in range(len(names))]])
    wide = rows.select(F.col(key).alias("key"), *names).mapInPandas(explain, schema)
    pairs = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(f"v{i}").alias("shapley")) for i, name in enumerate(names)])
    return wide.select(F.col("key").alias(key), F.explode(pairs).alias("p")).select(key, "p.*")
