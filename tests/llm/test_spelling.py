import re
import zlib
from collections import Counter

import numpy as np
import pytest

from kilowatt.llm import spelling


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def plain_version(rows, typo_every):
    counts = Counter()
    for row_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            place = zlib.crc32(f"{'' if row_id is None else row_id}:{run}".encode())
            if typo_every and place % typo_every == 0:
                run = run[: place % len(run)] + run[place % len(run) + 1 :]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    out = {}
    for word, n in words.items():
        near = sorted((-m, w) for w, m in words.items() if one_edit(word, w))
        form = near[0][1] if near and -near[0][0] >= 5 * n else None
        out[word] = (form, n, len(near), words.get(form))
    for word in out:
        root = word
        while out[root][0]:
            root = out[root][0]
        out[word] += (root,)
    return out


def found(spark, rows, **how):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n", "'x' as word", "'y' as gram")
    out = spelling.spelling_variants(docs, **how).collect()
    return {r.word: (r.form, r.n, r.n_near, r.form_n, r.root) for r in out}


@pytest.mark.parametrize("short_list", [1, 32])
def test_variants_equal_the_comparison_of_all_pairs(spark, monkeypatch, short_list):
    """Words made up from few letters have many near words and shared grams; odd rows are among them."""
    monkeypatch.setattr(spelling, "SHORT_LIST", short_list)
    draw = np.random.default_rng(3)
    words = ["".join(draw.choice(list("abnéÉZ"), draw.integers(5, 10), p=[0.4, 0.3, 0.1, 0.1, 0.05, 0.05])) for _ in range(120)]
    words += ["repeat", "repeats", "repeatt", "aaaaaa", "aaaaaaa", "aaaaaaaa"]
    often = draw.integers(1, 12, len(words)) ** 2
    rows = [(int(i), " ".join(draw.permutation(np.repeat(words, often)))) for i in range(4)]
    rows += [rows[0], (None, "repeat-repeat, repeat 1repeat2 repeat ārepeat"), (7, None), (8, ""), (9, "x" * 50_000), (10, "×÷×÷×÷ " * 5)]
    expected = plain_version(rows, 7)
    assert len(expected) > 100 and any(form for form, *_ in expected.values())
    assert found(spark, rows, typo_every=7) == expected


def test_forms_are_followed_to_the_last(spark):
    text = " ".join(["planet"] * 625 + ["planets"] * 125 + ["planetsa"] * 25 + ["planetsaa"] * 5)
    got = found(spark, [(1, text)])
    assert [got[w][0] for w in ("planet", "planets", "planetsa", "planetsaa")] == [None, "planet", "planets", "planetsa"]
    assert {row[-1] for row in got.values()} == {"planet"}


def test_no_words(spark):
    assert found(spark, []) == {}
    assert found(spark, [(1, None), (2, "short words only")]) == {}
