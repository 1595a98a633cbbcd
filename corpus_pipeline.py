"""Prepare a training corpus: filter, deduplicate, mix and tokenise documents.

``run`` reads ``documents.parquet`` in a folder and applies STAGES in order.
Each stage takes (spark, docs, base_dir) and its result is written to the
shared folder before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatt.llm.bpe import encode_texts
from kilowatt.llm.jobs import RANKS_FILE, read_corpus
from kilowatt.llm.lines import drop_repeated_lines
from kilowatt.llm.mixing import mix_sources
from kilowatt.llm.near_duplicates import near_duplicate_groups
from kilowatt.llm.quality import quality_scores
from kilowatt.llm.storage import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return quality_scores(docs).where("quality >= 0.5").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and all others.

    Rows are told apart by a number of their own, since ids may be null or repeated.
    """
    numbered = stored(docs.withColumn("row_number", F.monotonically_increasing_id()))
    groups = near_duplicate_groups(numbered.select(F.col("row_number").alias("doc_id"), "text"))
    others = stored(groups.where("not kept").select(F.col("doc_id").alias("row_number")))
    return numbered.join(others, "row_number", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mix_sources(docs)


def tokenise(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


STAGES = [
    ("quality", keep_good_texts),
    ("lines", drop_shared_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_to_weights),
    ("tokens", tokenise),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``base_dir`` and return the tokenised corpus."""
    docs = read_corpus(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir))
    return docs
