"""Where congested districts can send drivers: the nearest district with free chargers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
#: Neighbours looked at first, and neighbours kept of each district in all.
FIRST_LOOK = 16
KEPT = 256


def great_circle_km(la_a, lon_a, la_b, lon_b, of) -> Column | np.ndarray:
    """Great-circle distance between points in degrees; ``of`` is the module whose functions apply."""
    half = [of.sin(of.radians(b - a) / 2) for a, b in ((la_a, la_b), (lon_a, lon_b))]
    share = half[0] * half[0] + of.cos(of.radians(la_a)) * of.cos(of.radians(la_b)) * half[1] * half[1]
    return 2 * EARTH_KM * (of.asin if of is F else of.arcsin)(of.sqrt(share))


def neighbour_order(grids: DataFrame, kept: int = KEPT) -> DataFrame:
    """(gridID, place, near_gridID, distance_km): every district's nearest ones, ties by id, ``kept`` at most.

    The coordinates of all districts, one short row each, go to every task.
    Districts without finite coordinates neither have nor are neighbours.
    """
    placed = grids.select(F.col("grid").cast("long"), "la", "lon").where("abs(la) < double('inf') and abs(lon) < double('inf')").distinct()
    table = placed.toArrow()
    ids, la, lon = (table.column(i).to_numpy() for i in range(3))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, own_la, own_lon in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                km = great_circle_km(own_la, own_lon, la, lon, np)
                order = np.lexsort((ids, km))
                order = order[ids[order] != own][:kept]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(order), own)), pa.array(np.arange(len(order), dtype=np.int32)), pa.array(ids[order]), pa.array(km[order])],
                    names=["gridID", "place", "near_gridID", "distance_km"],
                )

    return placed.mapInArrow(nearest, "gridID long, place int, near_gridID long, distance_km double")


def nearest_spare_capacity(panel: DataFrame, grids: DataFrame, first_look: int = FIRST_LOOK, kept: int = KEPT) -> DataFrame:
    """For each congested panel row, the nearest underused district at its tick, how far it is and its free chargers.

    A congested district asks its nearest neighbours first, then the others of its
    stored neighbour order; the first with free chargers wins. Only rows still
    without an answer are compared with all free districts of their tick, and
    only if there are more districts than the order keeps. The panel rows are
    checkpointed, since each step reads them.
    """
    busy, free = F.col("is_congested") == 1, (F.col("is_underutilized") == 1) & F.col("occupancy").isNotNull() & (F.col("count") > 0)
    cells = panel.where(busy | free).select(
        "timestamp_idx", "gridID", busy.alias("busy"), (F.col("count") - F.col("occupancy")).alias("free_chargers"), "la", "lon"
    ).checkpoint()
    asking = cells.where("busy").select("timestamp_idx", "gridID", "la", "lon")
    offers = cells.where("not busy").select("timestamp_idx", F.col("gridID").alias("near_gridID"), "free_chargers", F.col("la").alias("near_la"), F.col("lon").alias("near_lon"))
    order = neighbour_order(grids, kept).checkpoint()
    key = ["timestamp_idx", "gridID"]

    def best(met: DataFrame) -> DataFrame:
        found = F.min(F.struct("distance_km", "near_gridID", "free_chargers")).alias("found")
        return met.groupBy(*key).agg(found).checkpoint()

    answers, waiting = None, asking
    for looked_at in (F.col("place") < first_look, F.col("place") >= first_look):
        met = best(waiting.join(order.where(looked_at), "gridID").join(offers, ["timestamp_idx", "near_gridID"]))
        answers = met if answers is None else answers.unionByName(met)
        waiting = waiting.join(met, key, "left_anti")
    if grids.select("grid").distinct().count() > kept + 1:
        finite = F.lit(float("inf"))
        inside = (F.abs("la") < finite) & (F.abs("lon") < finite) & (F.abs("near_la") < finite) & (F.abs("near_lon") < finite)
        distance = great_circle_km(F.col("la"), F.col("lon"), F.col("near_la"), F.col("near_lon"), F)
        answers = answers.unionByName(best(waiting.join(offers, "timestamp_idx").where(inside).withColumn("distance_km", distance)))
    return asking.join(answers, key, "left").select(
        *key, F.col("found.near_gridID").alias("nearest_gridID"), F.col("found.distance_km").alias("distance_km"), F.col("found.free_chargers").alias("free_chargers")
    )
