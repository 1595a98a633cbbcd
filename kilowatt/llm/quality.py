"""A quality classifier trained on weak labels.

Overlapping heuristics each vote that a text is good or bad, or abstain.
Expectation-maximisation over the counts of vote patterns estimates how often
each heuristic gives each vote on good and on bad texts, and so how likely a
text with given votes is good. These posteriors are the labels of a linear
scorer over hashed features, which then scores every text. No hand-made labels
are used.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GOOD, BAD, ABSTAIN = 1, 0, 2
VOTERS = 7
#: The heuristics that see each way of being bad: shouting, symbols, repetition, tables.
BAD_KINDS = ((0, 1), (2, 3), (4, 5), (3, 6))
#: Number of hashed features.
WIDTH = 1024
#: Documents, at most about so many, that the linear scorer is fitted on.
FIT_ROWS = 6000

# Byte classes: white space, lower case, upper case, digits, the marks .,;: and !?, quotes and brackets, | and other symbols.
_CLASSES = np.full(256, 1, np.uint16)  # bytes of non-ASCII letters count as lower case
for _code, _characters in enumerate(
    ["", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".", ",", ";:", "!", "?", "'\"()[]{}", "|", "#$%&*@^~<>=+_\\/`-"]
):
    _CLASSES[[ord(c) for c in _characters]] = _code
_CLASSES[:33] = 0
_BUCKETS = (np.arange(16**3, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(WIDTH - 16)


def _vote(value: float, good_up_to: float, bad_from: float) -> int:
    return BAD if value >= bad_from else GOOD if value <= good_up_to else ABSTAIN


def _measure(text: str | None) -> tuple[list[int], np.ndarray]:
    """The heuristics' votes on a text, and its feature vector."""
    features = np.zeros(WIDTH, np.float32)
    words = (text or "").split()
    if not words:
        return [BAD] * VOTERS, features
    classes = _CLASSES[np.frombuffer(text.encode(), np.uint8)]
    counts = np.bincount(classes, minlength=16)
    letters, size = max(1, counts[1] + counts[2]), len(words)
    again = sum(map(eq, words, words[1:])) / size
    near = sum(map(eq, words, words[2:])) / size
    votes = [
        _vote(counts[2] / letters, 0.25, 0.5),  # capitals
        _vote(counts[7] / size, 0.05, 0.3),  # exclamation marks for each word
        _vote(counts[11] / len(classes), 0.02, 0.1),  # symbols
        _vote((counts[10] + counts[11]) / size, 0.1, 0.4),  # symbols and bars for each word
        _vote(again, 0.05, 0.3),  # words that repeat the one before
        _vote(near, 0.05, 0.3),  # words that repeat the last but one
        _vote(counts[10] / size, 0.05, 0.3),  # bars of table rows
    ]
    if len(classes) > 2:
        triples = classes[:-2] * 256 + classes[1:-1] * 16 + classes[2:]
        shares = np.bincount(triples, minlength=16**3) / len(triples)
        features[: WIDTH - 16] = np.bincount(_BUCKETS, weights=np.sqrt(shares), minlength=WIDTH - 16)
    features[WIDTH - 16 + min(7, int(again * 16))] = 1
    features[WIDTH - 8 + min(7, int(near * 16))] = 1
    return votes, features


def vote_model(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Share of each class, and the chance of each vote by (class, heuristic, vote), by expectation-maximisation.

    Class 0 is good; every kind of bad text is a class of its own, since a
    heuristic made for one kind finds nothing wrong with the others.
    """
    voted = _one_hot(patterns)
    chance = np.tile([0.02, 0.93, 0.05], (1 + len(BAD_KINDS), patterns.shape[1], 1))
    for kind, heuristics in enumerate(BAD_KINDS, 1):
        chance[kind, heuristics] = [0.8, 0.1, 0.1]
    share = np.array([0.8, *[0.2 / len(BAD_KINDS)] * len(BAD_KINDS)])
    prior = chance * (1 + 0.001 * counts.sum())
    for _ in range(steps):
        weight = counts * _classes(voted, share, chance)
        share = (weight.sum(axis=1) + 1) / (counts.sum() + len(share))
        votes = np.einsum("cp,phv->chv", weight, voted) + prior
        chance = votes / votes.sum(axis=2, keepdims=True)
    return share, chance


def _one_hot(votes: np.ndarray) -> np.ndarray:
    return np.stack([votes == vote for vote in range(3)], axis=2).astype(float)


def _classes(voted: np.ndarray, share: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """The chance of each class (rows) for each vote pattern."""
    logs = np.einsum("phv,chv->cp", voted, np.log(chance)) + np.log(share)[:, None]
    odds = np.exp(logs - logs.max(axis=0))
    return odds / odds.sum(axis=0)


def _fit(features: np.ndarray, labels: np.ndarray, copies: np.ndarray, steps: int = 200) -> np.ndarray:
    """Weights and intercept of a logistic scorer with soft labels, by accelerated gradient descent; a row counts ``copies`` times."""
    x = np.hstack([features, np.ones((len(features), 1), np.float32)])
    labels, part = labels.astype(np.float32), (copies / copies.sum()).astype(np.float32)
    rate = np.float32(4 / (x * x).sum(axis=1).max())
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slope = x.T @ (part * (1 / (1 + np.exp(-(x @ ahead))) - labels)) + np.float32(1e-5) * ahead
        moved = ahead - rate * slope
        ahead, weights = moved + np.float32(step / (step + 3)) * (moved - weights), moved
    return weights


def _votes(texts: DataFrame) -> DataFrame:
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [sum(v * 3**i for i, v in enumerate(_measure(text)[0])) for text in batch.column(0).to_pylist()]
            values, counts = np.unique(np.array(codes, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], names=["pattern", "texts"])

    return texts.mapInArrow(vote, "pattern long, texts long").groupBy("pattern").agg(F.sum("texts").alias("texts"))


def quality_scores(docs: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``docs`` with ``quality`` added: the chance, from 0 to 1, that the text is good.

    The heuristics' patterns are counted over all documents. The linear scorer
    is fitted on a random sample of about ``fit_rows`` of them, drawn by a hash
    of the text; copies of a text count as often as they occur. Null, empty and blank texts are bad: 0. Needs a column text;
    a column quality is replaced.
    """
    docs = docs.drop("quality")
    found = _votes(docs.select("text")).collect()  # at most 3^VOTERS patterns
    if not found:
        return docs.withColumn("quality", F.lit(0.0))
    counts = np.array([row.texts for row in found], float)
    patterns = np.array([[row.pattern // 3**i % 3 for i in range(VOTERS)] for row in found])
    share_of, chance = vote_model(patterns, counts)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measured = [_measure(text) for text in batch.column(0).to_pylist()]
            if measured:
                rows = [np.array(votes, np.uint8).tobytes() + features.tobytes() for votes, features in measured]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["measured"])

    share = fit_rows / counts.sum()
    draw = F.xxhash64("text", F.lit(3)) / 2.0**64 + 0.5
    drawn = docs.select("text").where(draw < share).mapInArrow(measure, "measured binary")
    # All copies of a text are drawn together: they come as one row with their number.
    sample = drawn.groupBy("measured").agg(F.count("*").alias("copies")).collect()
    if not sample:
        sample = docs.select("text").limit(1).mapInArrow(measure, "measured binary").withColumn("copies", F.lit(1)).collect()
    voted = np.array([np.frombuffer(row.measured[:VOTERS], np.uint8) for row in sample])
    labels = _classes(_one_hot(voted), share_of, chance)[0]
    weights = _fit(np.array([np.frombuffer(row.measured[VOTERS:], np.float32) for row in sample]), labels, np.array([row.copies for row in sample], float))

    names = docs.columns
    text_at = names.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                scores = [
                    1 / (1 + np.exp(-float(_measure(text)[1] @ weights[:-1] + weights[-1]))) if text and not text.isspace() else 0.0
                    for text in batch.column(text_at).to_pylist()
                ]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*names, "quality"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{schema}, quality double")
