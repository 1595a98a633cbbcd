"""Whole-table jobs over a folder of corpus tables; each takes (spark, base_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatt.llm import bpe, embedding_duplicates, lines, mixing, near_duplicates, neighbours, packing, pii, quality, spelling, toxicity, warc, whitening

#: Rank files, in the folder that the environment variable TOKENIZER_DIR names: for many languages, and mainly for English.
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_RANKS_FILE = "byte_bpe_50k.tiktoken"
#: One in so many different words of a document loses a letter before variants are grouped.
TYPO_EVERY = 199


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document, decode it again and return both sides' SHA-256 with the token count."""
    ranks_path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    encoded = bpe.encode_texts(read_corpus(spark, base_dir, "documents"), ranks_path)
    return bpe.decode_texts(encoded, ranks_path).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents that share four-word shingles to a similarity of 0.8 or more."""
    return near_duplicates.near_duplicate_groups(read_corpus(spark, base_dir, "documents"), words=4)


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop lines that ten documents or more share; return counts and the SHA-256 of what stays."""
    return lines.drop_repeated_lines(read_corpus(spark, base_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix of sources takes of every document."""
    return mixing.plan_mix(read_corpus(spark, base_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document and whether it is kept."""
    scored = quality.quality_scores(read_corpus(spark, base_dir, "documents"))
    return scored.select("doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))


def duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return embedding_duplicates.duplicate_vectors(read_corpus(spark, base_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th one, by inner product."""
    return neighbours.nearest_neighbours(read_corpus(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    docs = read_corpus(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_corpus(spark, base_dir, "labels").where(~held_out).select("doc_id", "toxic")
    scored = toxicity.toxicity_scores(docs.select("doc_id", "text"), docs.select("doc_id", "text").join(labels, "doc_id"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = pii.find_personal_data(read_corpus(spark, base_dir, "documents").select("doc_id", "text"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = joined(F.filter("spans", lambda s: s.kind != "term"))
    return found.select("doc_id", *map(number, pii.KINDS), F.sha2(base.cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def derived_archive_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plain-text and metadata records of every archived page."""
    return warc.derive_records(read_corpus(spark, base_dir, "pages"))


def spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of all documents, some with a letter left out, and the common words that they are variants of."""
    return spelling.spelling_variants(read_corpus(spark, base_dir, "documents"), typo_every=TYPO_EVERY)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding along the four leading principal components, scaled to unit variance."""
    return whitening.whiten(read_corpus(spark, base_dir, "embeddings"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1,024 tokens, with a checksum of its ids."""
    ranks_path = os.path.join(os.environ["TOKENIZER_DIR"], PACKING_RANKS_FILE)
    pieces = packing.pack_sequences(read_corpus(spark, base_dir, "documents"), ranks_path)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
