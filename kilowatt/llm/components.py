"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatt.llm.storage import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link every node's neighbours to the smallest node among them and itself.

    ``links`` has each link once, as (high, low). The large star moves the
    neighbours above a node, the small star those below it. The smallest
    neighbour is a map-side combined minimum, stored before it is joined back on
    the node: the join then has shuffles of its own, or none if the minima are
    few, and adaptive execution can split a hub's links over several tasks.
    """
    down = links.select(F.col("high").alias("node"), F.col("low").alias("near"))
    both = down.unionAll(links.select(F.col("low").alias("node"), F.col("high").alias("near"))) if large else down
    least = stored(both.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("least", "node").alias("least")))
    moved = both.join(least, "node")
    if large:
        moved = moved.where("near > node").select(F.col("near").alias("high"), F.col("least").alias("low"))
    else:
        moved = moved.select(F.explode(F.array("node", "near")).alias("high"), F.col("least").alias("low"))
    return moved.where("high > low").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has a link; component is the smallest node reachable.

    ``links`` has whole-number node ids in columns ``a`` and ``b``; repeated,
    reversed, null and self links do no harm. Every pass writes the links to the
    shared folder, and the work ends when a pass changes none.
    """
    links = stored(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    )
    digest = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == digest:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
                links.select("low", "low").distinct()
            )
        digest = now
        links = stored(_star(stored(_star(links, large=True)), large=False))
