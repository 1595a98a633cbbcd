"""Groups of rows dealt out in blocks, so that no task holds more than two blocks of a group."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def paired_blocks(df: DataFrame, group: str, count: str, row_id: str, block_rows: int) -> DataFrame:
    """Add ``task``: all rows of a group meet pairwise within the tasks' rows.

    A group of up to ``block_rows`` rows (column ``count``) is one task. A larger
    one is dealt into k blocks, and each pair of blocks makes a task, which takes
    k copies of every row; no row is left out.
    """
    blocks = F.ceil(F.col(count) / block_rows).cast("int")
    own = F.pmod(F.xxhash64(row_id, F.lit(7)), blocks).cast("int")
    dealt = df.withColumn("own_block", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    task = F.xxhash64(group, F.least("own_block", "other"), F.greatest("own_block", "other"))
    return dealt.withColumn("task", task).drop("own_block", "other")


def runs(batches: Iterable[pa.RecordBatch], key: str = "task") -> Iterator[pa.Table]:
    """Rows of each key as one table, from batches sorted by the key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), batch.num_rows]
        if held and held[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(cuts[:-2], cuts[1:-1], strict=True):
            yield pa.Table.from_batches([*held, batch.slice(start, end - start)])
            held = []
        held.append(batch.slice(cuts[-2]))
    if held:
        yield pa.Table.from_batches(held)


def spanning_links(order: np.ndarray, similar) -> list[tuple[int, int]]:
    """Links that connect whatever ``similar`` connects, without making all pairs.

    ``similar(x, rest)`` tells which of the rows ``rest`` link with row x. Rows
    that have been reached are not compared again, so a dense group costs about
    one comparison for each row.
    """
    links = []
    while len(order):
        frontier, order = [int(order[0])], order[1:]
        while frontier and len(order):
            x = frontier.pop()
            hit = similar(x, order)
            if hit.any():
                reached = order[hit].tolist()
                links += [(x, y) for y in reached]
                frontier += reached[::-1]
                order = order[~hit]
    return links
