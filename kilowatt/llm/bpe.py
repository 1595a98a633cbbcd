"""Byte-level BPE encoding and decoding.

Encoding runs a finite-state transducer over the bytes of each piece that the
split pattern cuts out. A token sequence is the BPE encoding of its bytes when
every adjacent pair of tokens is, so at each byte exactly one token can end. A
state holds the token boundaries that later bytes may still continue from. The
tokens before a boundary that all of these descend from are final and are
emitted, after a bounded number of further bytes or at the end of the piece.
States and transitions are made the first time a text needs them and then kept.

Decoding joins the bytes of the ids and passes them through an incremental
UTF-8 decoder, so that a character split between two chunks of ids stays whole.
"""

from __future__ import annotations

import base64
import codecs
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern of the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Entries a worker keeps of each cache before it starts that cache anew.
CACHE_WORDS = 150_000
CACHE_STATES = 200_000
#: Stands for the token before a piece.
START = (1 << 31) - 1
#: Bytes of a piece after which its final tokens are emitted.
LOOKAHEAD = 4096


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank from a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class BpeTransducer:
    """Turns the bytes of one piece into token ids, as little-endian 32-bit integers.

    A state is a dict of its known transitions, {byte: (next state, token that
    ends at that byte)}. Under the key -1 it has the boundaries that later
    bytes may still continue from, oldest first: the token that ends there and
    the trie node of the bytes read since, packed in one integer. Node 0 is the
    root of the trie.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.code = {rank: rank.to_bytes(4, "little") for rank in ranks.values()}
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.length = {rank: len(token) for token, rank in ranks.items()}
        self.children: list[dict[int, int]] = [{}]
        self.token_at: list[int] = [-1]
        self.depth: list[int] = [0]
        for token, rank in ranks.items():
            if self._merge(token) == [rank]:  # others never come out of merging
                self._add(token, rank)
        self._reset()

    def _add(self, token: bytes, rank: int) -> None:
        node = 0
        for byte in token:
            following = self.children[node].get(byte)
            if following is None:
                following = self.children[node][byte] = len(self.children)
                self.children.append({})
                self.token_at.append(-1)
                self.depth.append(self.depth[node] + 1)
            node = following
        self.token_at[node] = rank

    def _reset(self) -> None:
        for state in getattr(self, "states", {}).values():
            state.clear()  # states refer to each other, which would keep them in memory
        self.states: dict[tuple, dict] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.start = self._state((START << 32,))

    def _state(self, boundaries: tuple) -> dict:
        state = self.states.get(boundaries)
        if state is None:
            state = self.states[boundaries] = {-1: boundaries}
        return state

    def _merge(self, data: bytes) -> list[int]:
        """BPE by its definition: merge the adjacent pair of lowest rank until none is left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
            if rank == 1 << 60:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _follows(self, token: int, following: int) -> bool:
        """Whether the two tokens stay apart when their bytes are merged together."""
        if token == START:
            return True
        known = self.pairs.get((token, following))
        if known is None:
            both = self.token_bytes[token] + self.token_bytes[following]
            known = self.pairs[token, following] = self._merge(both) == [token, following]
        return known

    def _step(self, state: dict, byte: int) -> tuple[dict, int]:
        live, ends = [], -1
        for boundary in state[-1]:
            token = boundary >> 32
            node = self.children[boundary & 0xFFFFFFFF].get(byte)
            if node is not None:
                found = self.token_at[node]
                if ends < 0 <= found and self._follows(token, found):
                    ends = found
                if self.children[node]:
                    live.append(token << 32 | node)
        if ends < 0:
            raise ValueError(f"no token ends at byte {byte}")
        live.append(ends << 32)
        step = state[byte] = (self._state(tuple(live)), ends)
        return step

    def _settled(self, state: dict, ends: list[int]) -> int:
        """The last boundary that all live ones descend from; tokens before it are final."""
        boundaries = {len(ends) - self.depth[boundary & 0xFFFFFFFF] for boundary in state[-1]}
        while len(boundaries) > 1:
            latest = max(boundaries)
            boundaries.remove(latest)
            boundaries.add(latest - self.length[ends[latest - 1]])
        return boundaries.pop()

    def encode(self, piece: bytes) -> bytes:
        if len(self.states) > CACHE_STATES:
            self._reset()
        state, ends, out = self.start, [], []
        for start in range(0, len(piece), LOOKAHEAD):
            for byte in piece[start : start + LOOKAHEAD]:
                state, token = state.get(byte) or self._step(state, byte)
                ends.append(token)
            final = at = len(ends) if start + LOOKAHEAD >= len(piece) else self._settled(state, ends)
            tokens = []
            while at:
                tokens.append(self.code[ends[at - 1]])
                at -= self.length[ends[at - 1]]
            out.append(b"".join(reversed(tokens)))
            del ends[:final]
        return b"".join(out)


class _SpacedWords(dict):
    """Ids of ' ' + word for words cut at single spaces."""

    def __init__(self, codec: ByteBpe):
        super().__init__()
        self.codec = codec

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise _SpaceRun
        if len(self) >= CACHE_WORDS:
            self.clear()
        ids = self.codec.encode_pieces(" " + word)
        if len(word) <= 64:
            self[word] = ids
        return ids


class _SpaceRun(Exception):
    """The text has a run of white space, which single spaces would cut wrongly."""


class ByteBpe:
    """A byte-level BPE codec for whole texts."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.transducer = BpeTransducer(ranks)
        self.pieces = regex.compile(pattern).findall
        self.before_word = re.compile(r" (?=\S)").split
        self.words = _SpacedWords(self)

    def forget(self) -> None:
        """Free what was kept of earlier texts."""
        self.words.clear()
        self.transducer._reset()

    def encode_pieces(self, text: str) -> bytes:
        """Each match of the split pattern on its own, without the word cache."""
        return b"".join(self.transducer.encode(piece.encode()) for piece in self.pieces(text))

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers.

        A space before a visible character always starts a piece, so the text
        is cut there and every word is looked up with its space.
        """
        words = text.split(" ")
        try:
            return self.encode_pieces(words[0]) + b"".join(map(self.words.__getitem__, words[1:]))
        except _SpaceRun:
            words = self.before_word(text)
            return self.encode_pieces(words[0]) + b"".join(map(self.words.__getitem__, words[1:]))


def decode_stream(token_bytes: dict[int, bytes], chunks: Iterable[bytes]) -> Iterator[str]:
    """Text of each chunk of ids; a character's bytes wait until it is whole. Bad bytes become U+FFFD."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for chunk in chunks:
        yield decoder.decode(b"".join(map(token_bytes.__getitem__, memoryview(chunk).cast("I"))))
    yield decoder.decode(b"", True)


_codecs: dict[tuple[int, str], ByteBpe] = {}


def _codec(ranks_file, pattern: str) -> ByteBpe:
    """The worker's codec for a broadcast rank file; tasks of one worker share its tables."""
    content = ranks_file.value
    key = (hash(content), pattern)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = ByteBpe(parse_ranks(content), pattern)
    return _codecs[key]


def _read_ranks(spark: SparkSession, path: str):
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(
    docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode whole texts: the id column, ``n_tokens`` and ``token_ids``.

    ``ranks_path`` is a rank file on the machine that runs the Spark driver; it
    goes to the workers once. ``token_ids`` is binary, little-endian unsigned
    32-bit integers. Null and empty texts have no tokens. Repeated rows stay;
    other columns are dropped.
    """
    ranks_file = _read_ranks(docs.sparkSession, ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks_file, pattern)
        for batch in batches:
            for part in _slices(batch):
                ids = [codec.encode(text) if text else b"" for text in part.column(1).to_pylist()]
                counts = pa.array([len(x) // 4 for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), counts, pa.array(ids, pa.binary())], names=[id_col, "n_tokens", "token_ids"])
        codec.forget()  # Spark keeps the worker, whose memory later tasks of other kinds need

    kind = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {kind}, n_tokens long, token_ids binary")


def decode_texts(encoded: DataFrame, ranks_path: str, chunk_tokens: int = 65_536) -> DataFrame:
    """Add ``text``, decoded from ``token_ids`` in chunks of ``chunk_tokens``; null ids give an empty text."""
    ranks_file = _read_ranks(encoded.sparkSession, ranks_path)
    at = encoded.columns.index("token_ids")
    size = 4 * chunk_tokens

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = {rank: token for token, rank in parse_ranks(ranks_file.value).items()}
        for batch in batches:
            for part in _slices(batch):
                texts = [
                    "".join(decode_stream(token_bytes, (ids[i : i + size] for i in range(0, len(ids), size))))
                    if ids
                    else ""
                    for ids in part.column(at).to_pylist()
                ]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{schema}, text string")


def _slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Short slices keep what a worker holds at once small when texts are long."""
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))
