import random

from kilowatt.llm import quality


def test_junk_is_told_from_prose(spark):
    """Made-up prose against shouting, symbol noise, repetition and table scraps."""
    random.seed(4)
    word = lambda: "".join(random.choices("aeinorst", k=random.randint(2, 9)))
    prose = lambda: " ".join(word() for _ in range(random.randint(20, 200))).capitalize() + "."
    junk = [
        lambda: prose().upper().replace(" ", "!! "),
        lambda: prose().replace(" ", "%%% "),
        lambda: " ".join([word()] * 80),
        lambda: prose().replace(" ", " | "),
    ]
    rows = [(i, prose(), 1, "x") for i in range(600)] + [(1000 + i, junk[i % 4](), 0, "x") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int, quality string")
    out = quality.quality_scores(docs, fit_rows=400).collect()
    assert len(out) == len(rows)
    assert sum((r.quality >= 0.5) == (r.good == 1) for r in out) >= 0.98 * len(rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (2, " \n"), (3, "a"), (3, "a")], "doc_id long, text string")
    out = quality.quality_scores(docs).collect()
    assert len(out) == 5 and all(0 <= r.quality <= 1 for r in out)
    assert all(r.quality == 0 for r in out if not (r.text or "").strip())
    assert quality.quality_scores(docs.limit(0)).count() == 0
