import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from kilowatt.llm.packing import hilbert_keys, pack_sequences, sequence_starts

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = "river stone lantern quiet market été 東京 12 don't <|endoftext|> \n  ".split(" ")


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_by_single_steps(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions, indexing="ij"), -1).reshape(-1, dimensions)
    keys = hilbert_keys(cells, bits)
    order = np.argsort(keys)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_rest_is_cut_into_powers_of_two():
    assert sequence_starts(2 * 64 + 37, 64).tolist() == [128, 160, 164, 165]
    assert sequence_starts(128, 64).tolist() == [128]


def pieces(spark, rows, length=64):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as row", "'y' as ids", "0 as tokens")
    return pack_sequences(docs, os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), length).toPandas()


def test_sequences_hold_every_token_once(spark):
    draw = np.random.default_rng(4)
    rows = [(i, " ".join(draw.choice(WORDS, draw.integers(1, 90)))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "stone " * 40_000)] + [(200 + i, rows[0][1]) for i in range(60)]
    got = pieces(spark, rows)
    encoder = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    encoder.encode_special_tokens = True
    for doc_id, text in rows:
        own = got[got.doc_id == doc_id].sort_values("start")
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own.token_ids])
        assert ids.tolist() == encoder.encode(text or "", add_special_tokens=False).ids + [0]
        assert (own.start == own.length.cumsum() - own.length).all() and set(own.doc_tokens) == {len(ids)}
    got = got.sort_values(["sequence_id", "offset"])
    sizes = got.groupby("sequence_id").length
    assert (got.offset == sizes.cumsum() - got.length).all()
    sizes = sizes.sum()
    assert sizes.index.tolist() == list(range(len(sizes)))
    assert all(n == 64 or n < 64 and n & (n - 1) == 0 for n in sizes)
    assert (sizes < 64).sum() <= 6


def test_equal_documents_are_neighbours(spark):
    """Two kinds of texts, dealt out in turn, come apart along the curve."""
    rows = [(i, ("river stone lantern " if i % 2 else "12 34 56 78 ") * 15) for i in range(60)]
    got = pieces(spark, rows).sort_values(["sequence_id", "offset"])
    kind = got.doc_id.to_numpy() % 2
    assert (np.diff(kind) != 0).sum() == 1


def test_repeated_rows_null_ids_and_empty_tables(spark):
    got = pieces(spark, [(1, "a b"), (1, "a b"), (None, "c")])
    assert got.length.sum() == 3 + 3 + 2 and got.doc_id.isna().sum() >= 1
    assert len(pieces(spark, [])) == 0
