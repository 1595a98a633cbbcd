"""Removal of lines that many documents share.

The corpus's line keys are kept as levelled sorted runs. Every batch of
documents is merge-anti-joined with the keys that the runs already know to be
frequent, and adds a run of (key, documents that have it) for the others. Once a
level holds FAN_IN runs they are merged into one run of the next level. The runs
can be opened again, so the lines of earlier deliveries count for later ones.
The keys that enough documents have are then joined against each document's
lines.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kilowatt.llm.storage import shared_folder, stored

#: Runs of a level that are merged into one of the next.
FAN_IN = 4
WHITE_SPACE = b" \t\n\x0b\f\r"
KEY = ["key_a", "key_b"]


class LineRuns:
    """Sorted runs of line keys with the number of documents that have each.

    A key is counted until some run has it in ``enough`` documents. The newest
    row under ``states`` lists the runs in use and the batches in them; it is
    written last, so a batch whose job stopped can simply be added again.
    """

    STATE = "version long, enough long, batches array<string>, runs array<struct<level: int, name: string>>"
    RUN = "key_a long, key_b long, documents long"

    def __init__(self, spark: SparkSession, folder: str, state: Row):
        self.spark, self.folder = spark, folder
        self.version, self.enough = state.version, state.enough
        self.batches = set(state.batches)
        self.runs = [(run.level, run.name) for run in state.runs]

    @classmethod
    def create(cls, spark: SparkSession, enough: int, folder: str | None = None) -> LineRuns:
        """Empty runs in a new folder, by default one under ``spark.checkpoint.dir``."""
        return cls(spark, folder or shared_folder(spark), Row(version=0, enough=enough, batches=[], runs=[]))

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> LineRuns:
        """The runs that earlier batches left in ``folder``."""
        return cls(spark, folder, spark.read.schema(cls.STATE).parquet(f"{folder}/states").orderBy(F.desc("version")).first())

    def _read(self, runs: list[tuple[int, str]]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], self.RUN)
        return self.spark.read.schema(self.RUN).parquet(*(f"{self.folder}/runs/{name}" for _, name in runs))

    def _write(self, counts: DataFrame, level: int) -> None:
        name = uuid.uuid4().hex
        counts.sortWithinPartitions(*KEY).write.parquet(f"{self.folder}/runs/{name}")
        self.runs.append((level, name))

    def _save(self) -> None:
        self.version += 1
        state = (self.version, self.enough, sorted(self.batches), self.runs)
        self.spark.createDataFrame([state], self.STATE).coalesce(1).write.mode("append").parquet(f"{self.folder}/states")

    def add(self, lines: DataFrame, batch: str) -> None:
        """Add a batch: one row for each document and key (columns key_a, key_b). A batch that is in the runs already changes nothing."""
        if batch in self.batches:
            return
        counts = lines.groupBy(*KEY).agg(F.count("*").alias("documents"))
        if self.runs:
            frequent = self._read(self.runs).where(F.col("documents") >= self.enough)
            counts = counts.join(frequent.hint("merge"), KEY, "left_anti")
        self._write(counts, 0)
        level = 0
        while len(full := [run for run in self.runs if run[0] == level]) >= FAN_IN:
            self._write(self._read(full).groupBy(*KEY).agg(F.sum("documents").alias("documents")), level + 1)
            self.runs = [run for run in self.runs if run not in full]
            level += 1
        self.batches.add(batch)
        self._save()

    def frequent(self) -> DataFrame:
        """Keys that at least ``enough`` documents have, over all runs."""
        return self._read(self.runs).groupBy(*KEY).agg(F.sum("documents").alias("documents")).where(F.col("documents") >= self.enough).select(*KEY)


def line_keys(docs: DataFrame, least_chars: int) -> DataFrame:
    """(row_key, doc_id, place, key_a, key_b, first) of every line whose key has ``least_chars`` code points or more."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                rows, places, digests, firsts = [], [], [], []
                for row, text in enumerate(batch.column(2).to_pylist()):
                    seen = set()
                    for place, line in enumerate((text or "").encode().split(b"\n")):
                        key = line.strip(WHITE_SPACE).lower()
                        if len(key) < least_chars or len(key) < 4 * least_chars and len(key.decode()) < least_chars:
                            continue
                        digest = hashlib.blake2b(key, digest_size=16).digest()
                        rows.append(row)
                        places.append(place)
                        digests.append(digest)
                        firsts.append(digest not in seen)
                        seen.add(digest)
                halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows, pa.int64())),
                        batch.column(1).take(pa.array(rows, pa.int64())),
                        pa.array(places, pa.int32()),
                        pa.array(halves[:, 0]),
                        pa.array(halves[:, 1]),
                        pa.array(firsts, pa.bool_()),
                    ],
                    names=["row_key", "doc_id", "place", *KEY, "first"],
                )

    return docs.select("row_key", "doc_id", "text").mapInArrow(
        keys, "row_key long, doc_id long, place int, key_a long, key_b long, first boolean"
    )


def drop_repeated_lines(
    docs: DataFrame, documents: int = 10, least_chars: int = 1, batches: int = FAN_IN, known: LineRuns | None = None, delivery: str = "all"
) -> DataFrame:
    """``docs`` with the lines gone that ``documents`` documents or more share, and n_lines and n_dropped added.

    Lines are cut at newlines and compared without ASCII white space at their
    ends and with A-Z lower-cased; keys shorter than ``least_chars`` code points
    stay. The other lines keep their text and order. A null text counts as one
    empty line and comes back empty. A document counts once for each of its
    keys; repeated rows count as documents of their own. Needs the columns
    doc_id (a whole number, or null) and text; the others are passed on, except
    that n_lines and n_dropped are replaced.

    With ``known``, the documents counted in these runs count too, its ``enough``
    replaces ``documents``, and this table is added under the name ``delivery``,
    once however often it is run.
    """
    docs = docs.drop("n_lines", "n_dropped")
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    lines = stored(line_keys(keyed.withColumn("doc_id", F.col("doc_id").cast("long")), least_chars))
    known = known or LineRuns.create(docs.sparkSession, documents)
    for batch in range(batches):
        known.add(lines.where(F.col("first") & (F.pmod("row_key", F.lit(batches)) == batch)), f"{delivery}:{batch} of {batches}")
    # Stored first, so that the join can split a line that a third of the documents have, or broadcast a short list.
    frequent = stored(known.frequent())
    dropped = (
        lines.join(frequent, KEY)
        .groupBy(F.col("row_key").alias("dropped_key"), F.col("doc_id").alias("dropped_id"))
        .agg(F.collect_set("place").alias("dropped"))
    )
    marked = keyed.join(
        dropped, (F.col("row_key") == F.col("dropped_key")) & F.col("doc_id").eqNullSafe(F.col("dropped_id")), "left"
    ).select(*docs.columns, "dropped")
    names = docs.columns
    text_at = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts, counts, gone = [], [], []
                for text, places in zip(batch.column(text_at).to_pylist(), batch.column(len(names)).to_pylist(), strict=True):
                    parts = (text or "").split("\n")
                    counts.append(len(parts))
                    gone.append(len(places or ()))
                    if places:
                        places = set(places)
                        parts = [part for place, part in enumerate(parts) if place not in places]
                    texts.append("\n".join(parts))
                columns = [*batch.columns[:-1], pa.array(counts, pa.int64()), pa.array(gone, pa.int64())]
                columns[text_at] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_arrays(columns, names=[*names, "n_lines", "n_dropped"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return marked.mapInArrow(cut, f"{schema}, n_lines long, n_dropped long")
