"""Personal data: identifiers found by pattern, and the terms that give them away.

E-mail addresses, IP addresses, card numbers and phone numbers are protected
entities. A term that shares documents with an entity tells about it; how much
is the pointwise mutual information between the two over the corpus, as a share
of the entity's own information. Terms beyond the disclosure threshold that also
leave few other entities to guess from are replaced as well. Ordinary words are
often rare too, so a word that the corpus writes in lower case needs more proof
than a name.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatt.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
#: Documents added to each term's own, with entities as frequent as in the corpus, so that few documents prove less than many.
SMOOTHING = 1.0
#: The same for words that some document writes in lower case, or whose script has no capitals.
ORDINARY_SMOOTHING = 5.0
#: Share of an entity's information that a term may disclose.
MOST_DISCLOSED = 0.8
#: A term reveals an entity only if at least this share of its documents holds the entity, however large the corpus.
LEAST_CHANCE = 0.35
#: Bits of the filter of wanted terms, 16 MB at any number of terms.
FILTER_BITS = 1 << 27

_local = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_domain = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+").match
# A number that fails at its first digit fails at the others too, so matches start where no digit stands before.
_ips = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)").finditer
_cards = re.compile(r"[0-9](?:[ -]?[0-9])+").finditer
_phones = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer
_not_digits = re.compile(r"[^0-9]+")
_terms = re.compile(r"[^\W\d_]+").finditer
_words = re.compile(r"[^\W\d_]+").findall


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _local:
            start -= 1
        found = _domain(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every identifier, by kind and place; offsets are code points."""
    spans = [("email", start, end) for start, end in _emails(text)]
    spans += [("ip", m.start(), m.end()) for m in _ips(text) if all(int(x[-4:]) <= 255 and not x[:-3].strip("0") for x in m[0].split("."))]
    for found in _cards(text):
        digits = _not_digits.sub("", found[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", found.start(), found.end()))
    spans += [("phone", m.start(), m.end()) for m in _phones(text) if 8 <= len(_not_digits.sub("", m[0])) <= 15]
    return spans


def _outside(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text without its identifiers."""
    parts, free = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        parts.append(text[free:start])
        free = max(free, end)
    return " ".join([*parts, text[free:]])


def term_filter(terms: DataFrame) -> Callable[[str], int]:
    """A test that is true for every one of ``terms`` and false for most others.

    It has one bit for each hash value, so its size is fixed. It saves the
    shuffle of words that a join would drop; the join still decides.
    """
    place = F.crc32(F.col("term").cast("binary")).bitwiseAND(F.lit(FILTER_BITS - 1))
    parts = terms.groupBy(F.shiftright(place, 15).alias("part")).agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit(32767))).alias("bits"))
    bits = bytearray(FILTER_BITS // 8)
    for row in parts.toLocalIterator():
        bits[row.part * 4096 : (row.part + 1) * 4096] = row.bits
    bits = bytes(bits)

    def wanted(term: str) -> int:
        at = crc32(term.encode()) & (FILTER_BITS - 1)
        return bits[at >> 3] >> (at & 7) & 1

    return wanted


def _near_terms(texts: DataFrame) -> DataFrame:
    """(term, entities, with_entity, both): documents that hold a term and the entities of one group.

    Entities that stand in the same documents are one group, so a log with very
    many addresses of its own gives one row for each of its words, not one for
    each pair. A null group stands for entities of any kind.
    """

    def mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 100):
                rows = []
                for doc, text in zip(*(c.to_pylist() for c in whole.slice(start, 100).columns), strict=True):
                    if spans := identifiers(text):
                        rows += [(doc, name, False) for name in {f"{kind}:{text[a:b].lower()}" for kind, a, b in spans}]
                        rows += [(doc, name, True) for name in {word.lower() for word in _words(_outside(text, spans))}]
                if rows:
                    doc, name, is_term = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(name), pa.array(is_term)], names=["doc", "name", "is_term"])

    found = texts.select(F.xxhash64("text").alias("doc"), "text").mapInArrow(mentions, "doc long, name string, is_term boolean")
    found = stored(found.groupBy("doc", "name", "is_term").agg(F.count("*").alias("copies")))
    entities = found.where("not is_term")
    groups = entities.groupBy("name").agg(F.bit_xor(F.xxhash64("doc")).alias("entities"), F.sum("copies").alias("with_entity"))
    held = entities.join(groups, "name").select("doc", "entities", "with_entity").distinct()
    held = held.unionByName(entities.select("doc").distinct(), allowMissingColumns=True)
    terms = found.where("is_term").select("doc", F.col("name").alias("term"), "copies")
    return stored(terms.join(held, "doc").groupBy("term", "entities", "with_entity").agg(F.sum("copies").alias("both")))


def revealing_terms(
    keyed: DataFrame, most_disclosed: float = MOST_DISCLOSED, smoothing: float = SMOOTHING, ordinary_smoothing: float = ORDINARY_SMOOTHING, least_chance: float = LEAST_CHANCE
) -> DataFrame:
    """(row_key, terms): the terms of each text, in lower case, that disclose more than ``most_disclosed`` of an entity's information.

    Takes texts with their row_key; those without such terms give no row.

    With N documents, n(t) that hold the term, n(e) that hold the entity and n(te)
    that hold both, the entity's chance is p(e) = n(e) / N, and beside the term
    p(e|t) = (n(te) + s p(e)) / (n(t) + s), where s is ``smoothing``, or
    ``ordinary_smoothing`` for words that any document writes in lower case. The
    term discloses log(p(e|t) / p(e)) / log(1 / p(e)). That share grows with N for
    any rare word, so p(e|t) must also reach ``least_chance``. All documents,
    entities and terms are counted, however rare or short.
    """
    texts = keyed.select("row_key", "text").where("text is not null")
    near = _near_terms(texts)
    everything = float(max(1, texts.count()))
    chance = F.col("with_entity") / everything
    # No term has fewer documents than those with an entity, so this leaves out only terms that can't reach the least chance.
    likeliest = F.max(F.col("both") + smoothing * chance) / (F.max(F.when(F.col("entities").isNull(), F.col("both"))) + smoothing)
    candidates = stored(near.groupBy("term").agg(likeliest.alias("likeliest")).where(F.col("likeliest") >= least_chance).select("term"))
    wanted = term_filter(candidates)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                keys, terms, ordinary = [], [], []
                for key, text in zip(*(c.to_pylist() for c in whole.slice(start, 500).columns), strict=True):
                    held = {}
                    for word in set(_words(text)):
                        term = word.lower()
                        if wanted(term):
                            held[term] = held.get(term, False) or word == term
                    keys += [key] * len(held)
                    terms += held
                    ordinary += held.values()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(terms, pa.string()), pa.array(ordinary, pa.bool_())], names=["row_key", "term", "ordinary"]
                )

    held = stored(texts.mapInArrow(find, "row_key long, term string, ordinary boolean").join(candidates, "term", "left_semi"))
    counted = stored(held.groupBy("term").agg(F.count("*").alias("with_term"), F.max("ordinary").alias("ordinary")))
    proof = F.when(F.col("ordinary"), ordinary_smoothing).otherwise(smoothing)
    beside = (F.col("both") + proof * chance) / (F.col("with_term") + proof)
    told = F.when(chance < 1, 1 - F.log(beside) / F.log(chance))
    revealed = near.where("entities is not null").join(counted, "term").where((told > most_disclosed) & (beside >= least_chance))
    revealed = stored(revealed.select("term").distinct())
    return stored(held.join(revealed, "term", "left_semi").groupBy("row_key").agg(F.collect_set("term").alias("terms")))


def find_personal_data(docs: DataFrame, **disclosure) -> DataFrame:
    """``docs`` with ``spans`` and ``clean_text`` added.

    ``spans`` lists (kind, start, end) of the identifiers by kind (email, ip,
    card, phone) and place, then of the revealing terms (kind term); ends are
    exclusive and offsets are code points. ``clean_text`` has [KIND] in place of
    each, the longer one where two overlap. Null texts count as empty. Needs the
    columns doc_id and text.
    """
    docs = docs.drop("spans", "clean_text")
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    # Stored, so the few documents with such terms are broadcast if they are small, and the texts then stay where they are.
    marked = keyed.join(revealing_terms(keyed, **disclosure), "row_key", "left").select(*docs.columns, "terms")
    names = docs.columns
    text_at = names.index("text")
    kind_of_spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 500):
                batch = whole.slice(begin, 500)
                spans, cleaned = [], []
                for text, terms in zip(batch.column(text_at).to_pylist(), batch.column(len(names)).to_pylist(), strict=True):
                    text = text or ""
                    found = identifiers(text)
                    if terms:
                        terms = set(terms)
                        found += [("term", m.start(), m.end()) for m in _terms(text) if m[0].lower() in terms]
                    parts, free = [], 0
                    for kind, start, end in sorted(found, key=lambda s: (s[1], -s[2])):
                        if start >= free:
                            parts += [text[free:start], f"[{kind.upper()}]"]
                        free = max(free, end)
                    spans.append([{"kind": k, "start": s, "end": e} for k, s, e in found])
                    cleaned.append("".join([*parts, text[free:]]))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(spans, kind_of_spans), pa.array(cleaned, pa.string())], names=[*names, "spans", "clean_text"]
                )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return marked.mapInArrow(find, f"{schema}, spans array<struct<kind: string, start: int, end: int>>, clean_text string")
