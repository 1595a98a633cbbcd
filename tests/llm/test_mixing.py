import random
from collections import defaultdict

import pytest

from kilowatt.llm import mixing


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Share the words out again and again until no source is above its top."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_ones, target = share * sum(sizes.values()), set(order), {}
    while open_ones:
        total = sum(weight[s] for s in open_ones)
        above = {s for s in open_ones if left * weight[s] / total > most * sizes[s]}
        if not above:
            return target | {s: left * weight[s] / total for s in open_ones}
        for s in above:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ones -= above
    return target


@pytest.mark.parametrize("slice_rows", [20_000, 7])
def test_each_source_meets_its_target(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(mixing, "SLICE_ROWS", slice_rows)
    random.seed(2)
    rows = [(i, random.choice(["a", "b", "b", "b", "b", "é", None, "Z"]), "word " * random.randint(0, 40)) for i in range(400)]
    rows += [(900, "empty", None), (901, "empty", " \n")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, source string, text string, size int")
    out = mixing.plan_mix(docs).collect()
    assert len(out) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in out:
        assert r.size == len((r.text or "").split()) and 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    expected = plain_targets(sizes)
    for source, words in expected.items():
        assert target[source] == pytest.approx(words)
        assert taken[source] == round(target[source])
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    texts, got = {r[0]: r[2] for r in rows}, defaultdict(int)
    for r in mixed.collect():
        assert r.text == texts[r.doc_id]
        got[r.source] += len((r.text or "").split())
    assert all(abs(got[source] - taken[source]) <= 20 for source in expected)  # half of the longest text


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "x y z")] * 5 + [(None, None, "w")], "doc_id long, source string, text string")
    assert all(r.taken <= 2 * r.size for r in mixing.plan_mix(docs).collect())
    assert mixing.plan_mix(docs.limit(0)).count() == 0
