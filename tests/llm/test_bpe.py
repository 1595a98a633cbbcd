import hashlib
import os
import random

import pytest

from kilowatt.llm import bpe

tiktoken = pytest.importorskip("tiktoken")


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def codec(ranks_path):
    with open(ranks_path, "rb") as file:
        return bpe.ByteBpe(bpe.parse_ranks(file.read()))


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.transducer.ranks, special_tokens={})


def ids(data):
    return list(memoryview(data).cast("I")) if data else []


@pytest.mark.parametrize(
    "text",
    ["", " ", "a", "  two  spaces ", "it's we'll\n\n x", "a" * 9000, "日本語" * 2000, "ab" * 5000 + "c", "🙂é\u0085\x1c　z", "\t\n \r\n"],
)
def test_odd_texts_match_the_library(codec, library, text):
    assert ids(codec.encode(text)) == library.encode_ordinary(text)


def test_random_texts_match_the_library(codec, library):
    random.seed(3)
    letters = list("abcdefghiestr ABC 012 ..,'!\n\t  éèüñ日本語한글🙂½Ⅷ")
    for _ in range(3000):
        text = "".join(random.choices(letters, k=random.randint(0, 40)))
        assert ids(codec.encode(text)) == library.encode_ordinary(text), text


def test_decoding_in_small_chunks_keeps_characters_whole(codec):
    text = "naïve 日本語 🙂 text"
    data = codec.encode(text)
    chunks = list(bpe.decode_stream(codec.transducer.token_bytes, (data[i : i + 4] for i in range(0, len(data), 4))))
    assert "".join(chunks) == text
    assert "�" not in "".join(chunks)


def test_documents_round_trip(spark, ranks_path):
    rows = [(1, "hello world", "x"), (1, "hello world", "x"), (2, None, "y"), (None, "", None), (3, "word " * 50_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    out = bpe.decode_texts(bpe.encode_texts(docs, ranks_path), ranks_path).collect()
    assert sorted(hashlib.md5(r.text.encode()).hexdigest() for r in out) == sorted(hashlib.md5((r[1] or "").encode()).hexdigest() for r in rows)
    assert all((r.n_tokens == 0) == (r.text == "") for r in out)


def test_empty_table(spark, ranks_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode_texts(bpe.encode_texts(docs, ranks_path), ranks_path).count() == 0
