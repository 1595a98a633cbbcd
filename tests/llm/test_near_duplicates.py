import random

import pytest

from kilowatt.llm import near_duplicates as nd


def plain_groups(rows, words, percent):
    """Components by comparing every pair of texts."""
    sets = {}
    for key, text in rows:
        parts = (text or "").encode().lower().split()
        sets[key] = {tuple(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set()
    group = {key: key for key in sets}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {key: (len(sets[key]), top(key)) for key in keys}


@pytest.mark.parametrize("block", [4096, 16])
def test_groups_equal_the_comparison_of_all_pairs(spark, monkeypatch, block):
    """Edited copies of made-up texts; a small block size deals the groups out in pairs of blocks."""
    monkeypatch.setattr(nd, "BLOCK_ROWS", block)
    random.seed(5)
    vocabulary = [f"w{i}" for i in range(500)]
    rows = []
    for _ in range(12):
        base = random.choices(vocabulary, k=random.randint(3, 200))
        for _ in range(random.randint(1, 12)):
            copy = list(base)
            for _ in range(random.randint(0, 1 + len(base) // 60)):
                copy[random.randrange(len(copy))] = random.choice(vocabulary)
            rows.append((len(rows) * 3 % 997, " ".join(copy)))
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "one"), (2004, "ONE"), (2005, "é one"), (2006, "É one")]
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, component string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicate_groups(docs, words=4).collect()}
    assert got == plain_groups(rows, 4, 80)


def test_empty_table(spark):
    assert nd.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
