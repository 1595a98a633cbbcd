"""Packing of documents into training sequences along a space-filling curve.

A document's hashed token counts are projected to a few dimensions, and its
place on the Hilbert curve through them is its sort key, so that documents of
like wording follow each other. The documents' tokens, joined in this order, are
cut into sequences. Places come from running sums within ranges of the key and
the ranges' totals: no task sees the whole order, and texts' tokens move once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatt.llm.bpe import SPLIT_PATTERN, parse_ranks
from kilowatt.llm.storage import stored

#: Buckets that token ids are hashed to, dimensions that these are projected to, and bits of each on the curve.
BUCKETS = 256
DIMENSIONS = 4
BITS = 15
#: Bytes of text that are encoded at a time.
SLICE_BYTES = 8 << 20
COORDINATES = [f"x{i}" for i in range(DIMENSIONS)]


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of ``cells``, whole numbers below 2**``bits``.

    From the highest bit down, each cell is mirrored or its axes are swapped so that the curve
    within the chosen half keeps its standard direction; the bits left over, in Gray code, are the key.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(len(x)):
            upper = (x[axis] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[axis] ^= swap
    key = np.zeros(x.shape[1], np.int64)
    parity = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            parity ^= x[axis] >> bit & 1
            key = key << 1 | parity
    return key


def tokenised(docs: DataFrame, ranks_path: str, end_token: int, id_col: str, text_col: str, pattern: str, seed: int) -> DataFrame:
    """(row, id column, tokens, ids, coordinates) of every document, stored; ``ids`` is as narrow as the vocabulary allows."""
    with open(ranks_path, "rb") as file:
        ranks_file = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = parse_ranks(ranks_file.value)
        encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        vocabulary = max(*ranks.values(), end_token) + 1
        width = id_type(vocabulary)
        draw = np.random.default_rng(seed)
        bucket = draw.integers(0, BUCKETS, vocabulary)
        sign = draw.choice([-1.0, 1.0], vocabulary)
        axes = draw.normal(size=(BUCKETS, DIMENSIONS))
        for batch in text_slices(batches, 2):
            found = [[*encoding.encode_ordinary(text or ""), end_token] for text in batch.column(2).to_pylist()]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter(chain.from_iterable(found), width, lengths.sum())
            rows = np.repeat(np.arange(len(lengths)) * BUCKETS, lengths)
            hashed = np.bincount(rows + bucket[ids], weights=sign[ids], minlength=len(lengths) * BUCKETS).reshape(-1, BUCKETS)
            places = hashed / np.maximum(np.linalg.norm(hashed, axis=1, keepdims=True), 1.0) @ axes
            ends = np.concatenate([[0], np.cumsum(lengths)]) * ids.itemsize
            packed = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(ids)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(lengths), packed, *map(pa.array, places.T)], names=["row", id_col, "tokens", "ids", *COORDINATES]
            )

    kind = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    schema = f"row long, `{id_col}` {kind}, tokens long, ids binary, " + ", ".join(f"{x} double" for x in COORDINATES)
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), id_col, text_col).mapInArrow(encode, schema))


def text_slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The rows in slices of about ``SLICE_BYTES`` of text, at least one row each."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64)
            number = np.cumsum(sizes) // SLICE_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), batch.num_rows]
            yield from (batch.slice(a, b - a) for a, b in pairwise(cuts))


def id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def along_curve(documents: DataFrame) -> DataFrame:
    """(row, begin): how many tokens come before each document on the curve.

    Coordinates are measured from their mean, in standard deviations, and squashed
    so that they fill the curve's cells about evenly. Equal documents follow each other.
    """
    spread = documents.agg(*[f(x).alias(f"{f.__name__}_{x}") for x in COORDINATES for f in (F.avg, F.stddev_pop)]).first()
    middle = np.array([spread[f"avg_{x}"] for x in COORDINATES], float)
    unit = np.maximum(np.array([spread[f"stddev_pop_{x}"] for x in COORDINATES], float), 1e-12)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch.column(name).to_numpy() for name in COORDINATES])
            share = 1 / (1 + np.exp(-1.7 * np.clip((x - middle) / unit, -20, 20)))
            cells = np.minimum(share * (1 << BITS), (1 << BITS) - 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(hilbert_keys(cells, BITS))], names=["row", "tokens", "key"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            if batch.num_rows:
                ends = total + np.cumsum(batch.column(1).to_numpy())
                begins = np.concatenate([[total], ends[:-1]])
                total = int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.full(len(ends), part)), pa.array(begins), pa.array(ends)], names=["row", "part", "begin", "end"]
                )

    keyed = stored(documents.select("row", "tokens", *COORDINATES).mapInArrow(keys, "row long, tokens long, key long"))
    ranges = keyed.repartitionByRange("key", "row").sortWithinPartitions("key", "row")
    placed = stored(ranges.select("row", "tokens").mapInArrow(add_up, "row long, part long, begin long, end long"))
    # One row for each range of the key.
    before = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    offsets = placed.groupBy("part").agg(F.max("end").alias("total")).select("part", before.alias("offset"))
    return placed.join(offsets, "part").select("row", (F.col("offset") + F.col("begin")).alias("begin"))


def sequence_starts(total: int, length: int) -> np.ndarray:
    """Starts of the sequences after the last full one, and the end: the rest is cut into falling powers of two."""
    rest = total % length
    sizes = [1 << bit for bit in range(length.bit_length(), -1, -1) if rest >> bit & 1]
    return total - rest + np.cumsum([0, *sizes])


def pack_sequences(
    docs: DataFrame,
    ranks_path: str,
    length: int = 1024,
    end_token: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
    seed: int = 0,
) -> DataFrame:
    """Documents' tokens in sequences of ``length``, neighbours along the curve together.

    Every text is encoded by the rank file at ``ranks_path`` (on the machine that runs
    the Spark driver) and followed by ``end_token``. All sequences are full, except that
    the corpus's last tokens fill a few sequences of shorter powers of two, so none is
    padded. Returns a row for each piece of a document: the id column, start (the
    document's tokens before it), length, token_ids (little-endian unsigned 32-bit
    integers), doc_tokens, sequence_id and offset (its place in the sequence).

    Null and empty texts have the end token only. Repeated rows are packed each on
    their own, and null ids stay. Other columns are dropped.
    """
    documents = tokenised(docs, ranks_path, end_token, id_col, text_col, pattern, seed)
    total = documents.agg(F.sum("tokens")).first()[0] or 0
    tail = sequence_starts(total, length)
    full = int(tail[0])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch = whole.slice(first, 256)
                rows, pieces, places = [], [], []
                for row, (tokens, ids, begin) in enumerate(zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True)):
                    width = "<u2" if len(ids) == 2 * tokens else "<u4"
                    wide = np.frombuffer(ids, width).astype("<u4").tobytes()
                    end = begin + tokens
                    cuts = [begin, *range(begin // length * length + length, min(end, full + 1), length), *tail[(tail > max(begin, full)) & (tail < end)].tolist(), end]
                    for a, b in pairwise(cuts):
                        if a < full:
                            sequence, offset = divmod(a, length)
                        else:
                            after = int(np.searchsorted(tail, a, "right")) - 1
                            sequence, offset = full // length + after, a - int(tail[after])
                        rows.append(row)
                        pieces.append(wide[4 * (a - begin) : 4 * (b - begin)])
                        places.append((a - begin, b - a, tokens, sequence, offset))
                start, size, tokens, sequence, offset = (pa.array(x) for x in np.array(places, np.int64).reshape(-1, 5).T)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), start, size, pa.array(pieces, pa.binary()), tokens, sequence, offset],
                    names=[id_col, "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"],
                )

    kind = documents.schema[id_col].dataType.simpleString()
    return (
        documents.select("row", id_col, "tokens", "ids")
        .join(along_curve(documents), "row")
        .select(id_col, "tokens", "ids", "begin")
        .mapInArrow(cut, f"`{id_col}` {kind}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long")
    )
