"""Near-duplicate documents by MinHash.

1. Each text becomes its set of word shingles. Texts with equal sets collapse to
   one, so exact copies cost nothing further.
2. Minima of many universal hashes, cut in bands, put likely pairs in a bucket.
3. Within a bucket the signatures are compared, which leaves loose groups.
4. The full shingle sets of each loose group are compared exactly, and the links
   found give the components.

Buckets and groups beyond a block's size are dealt out as pairs of blocks, so
that memory is bounded and no pair is missed for a group's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatt.llm.blocks import paired_blocks, runs, spanning_links
from kilowatt.llm.components import connected_components
from kilowatt.llm.storage import stored

#: Bands and minima in each: a pair at similarity 0.8 shares no bucket once in 150,000 times.
BANDS, BAND_ROWS = 30, 5
#: Rows of a group that one task compares with as many others.
BLOCK_ROWS = 4096
#: Signatures that agree this much less than the threshold still go to the exact comparison.
MARGIN = 0.17
#: An odd number whose powers weigh the bytes of a shingle, modulo 2^64.
BASE = 0x9E3779B97F4A7C15

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _weights(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64."""
    if len(_powers["up"]) < size:
        size = max(size, 2 * len(_powers["up"]))
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words.

    Words are cut at ASCII white space and A-Z is lower-cased. A shorter text is
    one shingle; a text without words has none.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    data = np.frombuffer(b" ".join(parts), np.uint8)
    up, down = _weights(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    spaces = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], spaces + 1])
    ends = np.concatenate([spaces, [len(data)]])
    if len(parts) > words:
        starts, ends = starts[: 1 - words], ends[words - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    return np.unique(_mixed((sums[ends] - sums[starts]) * down[starts]))


def _minima(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Low 16 bits of the smallest value of each hash ``factor * x + shift``, taken over whole sets."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 512):
        hashed = shingles[start : start + 512, None] * factors + shifts
        np.minimum(least, hashed.min(axis=0), out=least)
    return (_mixed(least) & np.uint64(0xFFFF)).astype(np.uint16)


def _documents(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, fingerprint of the set (two longs), bands and minima."""
    draw = np.random.default_rng(11)
    factors = draw.integers(0, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = draw.integers(0, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64)
    spread = draw.integers(0, 1 << 63, (2, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                counts, prints, minima = [], [], []
                for text in batch.column(1).to_pylist():
                    shingles = shingle_set(text, words)
                    counts.append(len(shingles))
                    prints.append((_mixed(shingles).sum(), np.bitwise_xor.reduce(shingles * np.uint64(BASE)) if len(shingles) else 0))
                    minima.append(_minima(shingles, factors, shifts))
                prints = np.array(prints, np.uint64).view(np.int64)
                minima = np.array(minima)
                rows = minima.reshape(len(counts), BANDS, BAND_ROWS).astype(np.uint64)
                bands = _mixed(_mixed((rows * spread[0]).sum(2)) + (rows * spread[1]).sum(2) + np.arange(BANDS, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).cast(pa.int64()),
                        pa.array(counts, pa.int64()),
                        pa.array(prints[:, 0]),
                        pa.array(prints[:, 1]),
                        pa.array(bands.view(np.int64).tolist(), pa.list_(pa.int64())),
                        pa.array([row.tobytes() for row in minima], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "print_a", "print_b", "bands", "minima"],
                )

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>, minima binary")


def _links(found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    if found:
        pairs = np.concatenate(found)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _compare_signatures(least_share: float):
    """Links between rows of a task whose minima agree in at least ``least_share`` of the places."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for run in runs(batches):
            if run.num_rows < 2:
                continue
            ids = run.column("rep").to_numpy()
            minima = np.frombuffer(b"".join(run.column("minima").to_pylist()), np.uint16).reshape(len(ids), -1)
            least = least_share * minima.shape[1]
            pairs = spanning_links(np.arange(len(ids)), lambda x, rest, m=minima, n=least: (m[rest] == m[x]).sum(1) >= n)
            if pairs:
                found.append(ids[np.array(pairs)])
                held += len(pairs)
            if held > 50_000:
                yield from _links(found)
                found, held = [], 0
        yield from _links(found)

    return compare


def _compare_sets(words: int, percent: int):
    """Links between texts of a task with 100 * shared shingles >= ``percent`` * all shingles."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches):
            ids = run.column("rep").to_numpy()
            sets = [np.frombuffer(x, np.uint64) for x in run.column("shingles").to_pylist()]
            sizes = np.array([len(x) for x in sets])
            _, codes, spread = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            marked = np.zeros(len(spread), np.int64)
            # Texts with the most widely shared shingles come first: they are often what the others were copied from.
            order = np.argsort(-np.add.reduceat(spread[codes], starts) / sizes, kind="stable")

            def similar(x, rest, codes=codes, starts=starts, sizes=sizes, marked=marked):
                own = codes[starts[x] : starts[x] + sizes[x]]
                marked[own] = 1
                if len(rest) * 4 > len(sizes):
                    shared = np.add.reduceat(marked[codes], starts)[rest]
                else:
                    shared = np.array([marked[codes[starts[y] : starts[y] + sizes[y]]].sum() for y in rest])
                marked[own] = 0
                return 100 * shared >= percent * (sizes[x] + sizes[rest] - shared)

            pairs = spanning_links(order, similar)
            if pairs:
                yield from _links([ids[np.array(pairs)]])

    return compare


def _shingles(docs: DataFrame, words: int) -> DataFrame:
    """(rep, group, members, text) with the text replaced by its shingle set."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                sets = [shingle_set(text, words).tobytes() for text in batch.column(3).to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sets, pa.binary())], names=["rep", "group", "members", "shingles"])

    return docs.mapInArrow(cut, "rep long, group long, members long, shingles binary")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Texts link when their sets of ``words``-word shingles share at least
    ``percent`` hundredths of their union. component_id is the smallest id
    reachable by links, and kept marks the document that has it. Null, empty
    and blank texts have no shingles and link with nothing. Rows with a null id
    are left out; rows that repeat an id each keep a row. Other columns are
    ignored.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = stored(_documents(texts, words))
    prints = ["n_shingles", "print_a", "print_b"]
    distinct = stored(
        sketches.where("n_shingles > 0").groupBy(*prints).agg(F.min_by(F.struct("bands", "minima"), "doc_id").alias("s"), F.min("doc_id").alias("rep"))
        .select(*prints, "rep", "s.*")
    )

    # Buckets that hold more than one text, and the signatures of their texts.
    members = distinct.select("rep", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    shared = members.join(sizes, "band").join(distinct.select("rep", "minima"), "rep")
    dealt = paired_blocks(shared, "band", "members", "rep", BLOCK_ROWS).select("task", "rep", "minima")
    loose = connected_components(
        dealt.repartition("task").sortWithinPartitions("task").mapInArrow(_compare_signatures(percent / 100 - MARGIN), "a long, b long")
    )

    # Whole shingle sets of the texts in loose groups. Stored first, so that Spark knows the
    # groups' size when it plans the join, and shuffles all texts only if they are many.
    sizes = loose.groupBy("component").agg(F.count("*").alias("members"))
    groups = stored(loose.join(sizes, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("group"), "members"))
    sets = _shingles(texts.join(groups, "doc_id").select(F.col("doc_id").alias("rep"), "group", "members", "text"), words)
    dealt = paired_blocks(sets, "group", "members", "rep", BLOCK_ROWS // 4).select("task", "rep", "shingles")
    components = connected_components(
        dealt.repartition("task").sortWithinPartitions("task").mapInArrow(_compare_sets(words, percent), "a long, b long")
    )

    labelled = distinct.join(components, distinct.rep == components.node, "left").select(*prints, F.coalesce("component", "rep").alias("component"))
    return (
        sketches.select("doc_id", *prints)
        .join(labelled, prints, "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("component_id") == F.col("doc_id"))
    )
