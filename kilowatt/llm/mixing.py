"""Mixing of sources to target weights.

Every row has a random key, a hash of its id and text. The rows of a source,
in key order, are taken up to the source's word budget; a budget above the
source's size starts further passes over it. The cut is found by summing words
over slices of the key range, then within the one slice where the budget ends,
so no source is ever sorted or gathered whole, and texts are not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatt.llm.storage import stored

#: Mean number of rows in a slice of a source's key range.
SLICE_ROWS = 20_000
#: Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add each source's ``target`` words to (source, words): a table with one row for each source.

    Sources in code-point order, null last, take ``weights`` in turn and divide
    ``share`` times all words by weight. No target goes beyond ``most`` times
    the source's words; the excess goes to the others by weight.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    table = (
        sizes.withColumn("number", place)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("number") % len(weights) + 1).cast("int")))
        .withColumn("top", most * F.col("words"))
        .withColumn("level", F.col("top") / F.col("weight"))
        .withColumn("budget", F.sum("words").over(everything) * F.lit(float(share)))
    )
    # A source is full if the budget suffices to raise all sources to its level.
    up_to = everything.orderBy("level").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    needed = F.sum("top").over(up_to) + F.col("level") * (F.sum("weight").over(everything) - F.sum("weight").over(up_to))
    table = table.withColumn("full", needed <= F.col("budget"))
    left = F.col("budget") - F.sum(F.when(F.col("full"), F.col("top")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("top")).otherwise(left * F.col("weight") / open_weight)
    return table.withColumn("target", F.least(target, "top")).select("source", "number", "words", "rows", "target")


def _slice(key: Column, slices: Column) -> Column:
    """Number of the slice of the key range that a key falls in."""
    return F.least(F.floor((key / 2.0**64 + 0.5) * slices), slices - 1)


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """``docs`` with size, source_size, target, taken, passes and part added.

    ``size`` is the text's number of words (null: 0), ``source_size`` and
    ``target`` are words of its source, and ``taken`` the words that the mix
    takes of the document: ``passes`` whole copies and the first ``part`` words
    of one more. The words taken of a source add up to its rounded target. Needs
    the columns doc_id, source and text; a null source is a source of its own.
    Rows that repeat another's id and text share its key and what is taken.
    """
    added = ("size", "source_size", "target", "taken", "passes", "part")
    docs = docs.drop(*added)
    sized = docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")).withColumn(
        "mix_key", F.xxhash64(F.lit(seed), "doc_id", "text")
    )
    narrow = stored(sized.select(F.col("source").cast("string").alias("source"), "mix_key", "size"))
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    budget = F.round("target").cast("long")
    sources = stored(
        source_targets(sizes, weights, share, most)
        .withColumn("whole", F.when(F.col("words") > 0, F.floor(budget / F.col("words"))).otherwise(0))
        .withColumn("rest", budget - F.col("whole") * F.col("words"))
        .withColumn("slices", F.ceil(F.col("rows") / SLICE_ROWS))
        .withColumnRenamed("source", "of_source")
    )

    def of_source(rows: DataFrame, table: DataFrame) -> DataFrame:
        return rows.join(table, rows.source.cast("string").eqNullSafe(table.of_source))

    keyed = of_source(narrow, sources.where("rest > 0").select("of_source", "number", "rest", "slices")).select(
        "number", "rest", "mix_key", "size", _slice(F.col("mix_key"), F.col("slices")).alias("slice")
    )
    sums = keyed.groupBy("number", "slice").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    before = F.sum("words").over(Window.partitionBy("number").orderBy("slice")) - F.col("words")
    cut_slices = sums.withColumn("before", before).where("before < rest and rest <= before + words").select("number", "slice", "before")
    in_slice = (
        keyed.join(cut_slices, ["number", "slice"])
        .groupBy("number", "mix_key", "rest", "before")
        .agg(F.sum("size").alias("words"), F.count("*").alias("copies"))
    )
    before_key = F.col("before") + F.sum("words").over(Window.partitionBy("number").orderBy("mix_key")) - F.col("words")
    cuts = (
        in_slice.withColumn("before", before_key)
        .where("before < rest and rest <= before + words")
        .select("number", F.col("mix_key").alias("cut_key"), F.floor((F.col("rest") - F.col("before")) / F.col("copies")).alias("cut_words"))
    )
    plan = sources.join(cuts, "number", "left").select(
        "of_source", F.col("words").alias("source_size"), "target", "whole", "cut_key", "cut_words"
    )
    passes = F.col("whole") + F.when(F.col("mix_key") < F.col("cut_key"), 1).otherwise(0)
    part = F.when(F.col("mix_key") == F.col("cut_key"), F.col("cut_words")).otherwise(0)
    return (
        of_source(sized, plan)
        .withColumn("passes", passes)
        .withColumn("part", part)
        .withColumn("taken", F.col("passes") * F.col("size") + F.col("part"))
        .select(*docs.columns, *added)
    )


def mix_sources(docs: DataFrame, **how) -> DataFrame:
    """The mixed corpus: a row for each copy that ``plan_mix`` takes, with the columns of ``docs``.

    Texts stay whole. The one document of a source at which its budget ends is
    taken if that brings the source nearer to its target, and else left out.
    """
    planned = plan_mix(docs, **how)
    copies = F.col("passes") + F.when((F.col("part") > 0) & (2 * F.col("part") >= F.col("size")), 1).otherwise(0)
    taken = planned.withColumn("copies", copies).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)
