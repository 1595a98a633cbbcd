import os

from corpus_pipeline import STAGES, run

WORDS = "river stone lantern quiet market walks slowly under every bridge while seven boats wait for morning light and nobody counts them".split()


def prose(i):
    """Made-up sentences that share no five words in a row with another document's."""
    return ". ".join(" ".join(f"{WORDS[(i * 7 + j * k) % len(WORDS)]}{chr(97 + i % 26)}" for j in range(9)).capitalize() for k in range(1, 9)) + "."


def test_pipeline_keeps_clean_documents_and_one_of_each_copy(spark, tmp_path):
    """Repeated rows, null and clashing ids, nulls in every column; the corpus and its words are made up for the test."""
    rows = [(i, prose(i), "en", "web", 1) for i in range(20)]
    rows += [(3, prose(3), "en", "web", 1), (None, prose(3), None, None, None), (None, prose(21), "en", "web", 1), (5, prose(22), "en", "web", 1)]
    rows += [(40, None, "en", "web", 0), (41, "", None, "web", 0), (42, "!!! $$$ ||| ### " * 50, "en", "web", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    kept = docs
    for name, stage in STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    texts = sorted(r.text for r in kept.collect())
    assert texts == sorted({prose(i) for i in range(23) if i != 20})

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    out = run(spark, str(tmp_path)).collect()
    assert out and all(len(r.token_ids) == 4 * r.n_tokens > 0 for r in out)
    os.makedirs(tmp_path / "empty")
    docs.limit(0).write.parquet(str(tmp_path / "empty" / "documents.parquet"))
    assert run(spark, str(tmp_path / "empty")).count() == 0
