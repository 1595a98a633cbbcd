"""Near-duplicate embeddings.

Spherical k-means, fitted on a bounded sample, gives every vector a home cell.
A vector also visits every other cell in which a linked vector can be at home:
those whose border with its own cell is within the angle of a link. No pair is
lost, and of two cells only one sends visitors to the other. Within a cell,
blocks of vectors are compared by matrix products. Equal vectors are one row
with a count throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatt.llm.blocks import runs, spanning_links
from kilowatt.llm.components import connected_components
from kilowatt.llm.storage import stored
from kilowatt.llm.vectors import as_matrix, unit, usable_vectors

#: Mean number of distinct vectors at home in a cell, and the most cells there are.
CELL_ROWS, MOST_CELLS = 6000, 1000
#: Sampled vectors for each cell that k-means is fitted on: at most 40,000.
FIT_ROWS = 40
#: Vectors at home, and visitors, that one task compares. Fuller cells make several tasks.
HOME_ROWS, VISITOR_ROWS = 8192, 8192
#: What a vector is in a task. Those at home in a cell are compared with one another and with guests from other cells.
RESIDENT, GUEST, HOME = 0, 1, 2


def spherical_kmeans(x: np.ndarray, cells: int, steps: int = 12) -> np.ndarray:
    """Unit centres of ``cells`` cells of the unit vectors ``x``."""
    draw = np.random.default_rng(1)
    centres = x[draw.choice(len(x), min(cells, len(x)), replace=False)]
    for _ in range(steps):
        home = np.argmax(x @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, x)
        norms = np.linalg.norm(sums, axis=1)
        centres = np.where(norms[:, None] > 1e-9, sums / np.maximum(norms, 1e-9)[:, None], centres)
    return centres


def cells_to_visit(x: np.ndarray, centres: np.ndarray, least: float) -> list[np.ndarray]:
    """For each unit vector its home cell, then the cells where it is compared with those at home.

    The plane halfway between two centres parts their cells. Two vectors on
    different sides can have a cosine of ``least`` or more only if each is no
    farther from the plane than the sine of that angle. As this holds for both,
    it is enough that one of them visits the other's cell.
    """
    near = x @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    sine = np.sqrt(1 - min(1.0, max(0.0, least)) ** 2)
    within = near.max(axis=1, keepdims=True) - near <= sine * apart[home] + 1e-6
    cell = np.arange(len(centres))
    sends = (cell[:, None] < cell) == ((cell[:, None] + cell) % 2 == 1)  # one direction for each two cells
    np.fill_diagonal(sends, False)
    return [np.concatenate([[own], np.flatnonzero(row)]) for own, row in zip(home, within & sends[home], strict=True)]


def _deal_out(placed: DataFrame) -> DataFrame:
    """Tasks in which every vector that is in a cell meets every vector at home there."""
    visits = F.posexplode("cells").alias("place", "cell")
    members = placed.select(visits).groupBy("cell").agg(
        F.ceil(F.count_if(F.col("place") == 0) / HOME_ROWS).alias("home_blocks"), F.ceil(F.count("*") / VISITOR_ROWS).alias("visitor_blocks")
    )
    rows = placed.select("rep", "copies", "vector", visits).join(F.broadcast(members), "cell").where("home_blocks > 0")  # at most MOST_CELLS rows

    def blocks(own: str, other: str, seed: int):
        return F.pmod(F.xxhash64("rep", F.lit(seed)), own), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))

    own, all_visitors = blocks("home_blocks", "visitor_blocks", 1)
    homes = rows.where("place = 0").select("*", F.lit(HOME).alias("role"), own.alias("home"), all_visitors.alias("visitor"))
    own, all_homes = blocks("visitor_blocks", "home_blocks", 2)
    role = F.when(F.col("place") == 0, RESIDENT).otherwise(GUEST)
    visitors = rows.select("*", role.alias("role"), own.alias("visitor"), all_homes.alias("home"))
    return homes.unionByName(visitors).select(F.xxhash64("cell", "home", "visitor").alias("task"), "role", "rep", "copies", "vector")


def _linked(x: np.ndarray, y: np.ndarray, least: float) -> np.ndarray:
    """Which unit vectors of ``x`` (rows) and ``y`` (columns) have a cosine of ``least`` or more.

    Single precision decides all pairs but those within its error of ``least``.
    """
    error = (x.shape[1] + 8) * 2.0**-23
    low, high = np.float32(least - error), np.float32(least + error)
    linked = np.empty((len(x), len(y)), bool)
    single_x, single_y = x.astype(np.float32), y.astype(np.float32).T
    for start in range(0, len(x), 256):
        some = linked[start : start + 256]
        cosines = single_x[start : start + 256] @ single_y
        np.greater_equal(cosines, low, out=some)
        if some.any():
            row, column = np.divmod(np.flatnonzero(some), len(y))
            unsure = cosines[row, column] <= high
            row, column = row[unsure], column[unsure]
            for at in range(0, len(row), 65536):
                r, c = row[at : at + 65536], column[at : at + 65536]
                some[r, c] = np.einsum("ij,ij->i", x[start + r], y[c]) >= least
    return linked


def _compare(least: float):
    """Numbers of linked vectors (a: vector, b: how many), and links (a, b) that span what is linked."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches):
            roles = run.column("role").to_numpy()
            order = np.argsort(roles, kind="stable")
            ids, copies = run.column("rep").to_numpy()[order], run.column("copies").to_numpy()[order]
            residents, visitors = np.count_nonzero(roles == RESIDENT), np.count_nonzero(roles != HOME)
            x = unit(as_matrix(run.column("vector")))[order]
            linked = _linked(x[:visitors], x[visitors:], least)
            counts = np.zeros(len(ids), np.int64)
            for start in range(0, visitors, 256):
                row, column = np.divmod(np.flatnonzero(linked[start : start + 256]), max(1, linked.shape[1]))
                row += start
                itself = ids[row] == ids[visitors + column]
                linked[row[itself], column[itself]] = False
                row, column = row[~itself], column[~itself]
                np.add.at(counts, row, copies[visitors + column])
                # Residents meet each other from both sides, guests and those at home only once.
                guest = row >= residents
                np.add.at(counts, visitors + column[guest], copies[row[guest]])

            def similar(one, rest, linked=linked, visitors=visitors):
                hit = np.zeros(len(rest), bool)
                if one < visitors:
                    hit[rest >= visitors] = linked[one, rest[rest >= visitors] - visitors]
                else:
                    hit[rest < visitors] = linked[rest[rest < visitors], one - visitors]
                return hit

            some = np.flatnonzero(counts)
            both = np.concatenate([np.flatnonzero(linked.any(axis=1)), visitors + np.flatnonzero(linked.any(axis=0))])
            links = np.array(spanning_links(both, similar), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([ids[some], ids[links[:, 0]]])),
                    pa.array(np.concatenate([counts[some], ids[links[:, 1]]])),
                    pa.array(np.arange(len(some) + len(links)) >= len(some)),
                ],
                names=["a", "b", "is_link"],
            )

    return compare


def duplicate_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors link when their cosine, in double precision, is ``least`` or more.
    n_links counts the other vectors linked directly, component_id is the
    smallest id reachable by links, and kept marks the vector that has it.
    Vectors without a direction (null, zero, null or non-finite components) link
    with nothing and keep their row; rows without an id are left out. All usable
    vectors must have the same length.
    """
    vectors = usable_vectors(embeddings, id_col, vector_col)
    distinct = stored(vectors.groupBy("vector").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")))
    rows = distinct.count()
    cells = max(1, min(MOST_CELLS, rows // CELL_ROWS))
    sample = distinct.where(F.xxhash64("rep", F.lit(5)) / 2.0**64 + 0.5 <= FIT_ROWS * cells / max(1, rows)).select("vector")
    picked = sample.toArrow().column(0)
    centres = spherical_kmeans(unit(as_matrix(picked)), cells) if len(picked) else None

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 2000):
                batch = whole.slice(start, 2000)
                cells = cells_to_visit(unit(as_matrix(batch.column(0))), centres, least) if centres is not None else [[0]] * batch.num_rows
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int64()))], names=["vector", "rep", "copies", "cells"])

    placed = stored(distinct.select("vector", "rep", "copies").mapInArrow(place, "vector array<float>, rep long, copies long, cells array<long>"))
    found = stored(
        _deal_out(placed)
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(_compare(least), "a long, b long, is_link boolean")
    )
    linked = found.where("not is_link").groupBy(F.col("a").alias("rep")).agg(F.sum("b").alias("linked"))
    components = connected_components(found.where("is_link")).select(F.col("node").alias("rep"), "component")
    groups = distinct.join(linked, "rep", "left").join(components, "rep", "left").select(
        "vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id")
    )
    usable = vectors.join(groups, "vector").select("vec_id", "n_links", "component_id")
    every = embeddings.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<float>").alias("vector")).where("vec_id is not null")
    others = every.exceptAll(vectors).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return usable.unionAll(others).withColumn("kept", F.col("vec_id") == F.col("component_id"))
