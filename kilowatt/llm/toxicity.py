"""Toxicity by a weighted finite-state grammar over clauses.

A lexical transducer turns words into symbols: insult, threat, target, negation,
reported speech, filler or other. A clause transducer reads the symbols and
tells in which way an insult or threat is meant. A text's score joins the
weights of all its matches, so that "no idiot" or "he was called an idiot"
weighs as much as such clauses have weighed in labelled texts.

The insults are word beginnings learned from labelled texts, in any language; the other
words are listed here.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts that the grammar is fitted on, at most about so many.
FIT_ROWS = 20_000
#: Lengths of the word beginnings that can become insults; a shorter word counts whole.
STEM_LENGTHS = (4, 5, 6)

# Words of the grammar in English, German, French and Spanish.
THREATS = "kill hurt destroy murder stab töten umbringen verletzen tuer blesser détruire matar herir destruir"
TARGETS = "you your he she they him her them du dich ihr euch sie tu toi vous ils elles tú usted ustedes ellos"
NEGATIONS = "not no never isn't aren't nicht kein keine keinen niemals ne pas jamais aucun nunca ningún"
REPORTS = "said says called wrote claimed quoted sagte nannte schrieb behauptete dit écrit appelé dijo llamó escribió"
FILLERS = "a an the such ein eine einen der die das un une le la les una el los las"

SYMBOLS = {
    word: symbol
    for symbol, words in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS), ("filler", FILLERS))
    for word in words.split()
}
#: Share of toxic texts among those with such a match, before any label is seen, and how many matches that belief counts for.
PRIOR = {"insult": 0.9, "aimed insult": 0.95, "negated insult": 0.3, "reported insult": 0.4, "threat": 0.7}
PRIOR_MATCHES = 5

# The clause transducer: (state, symbol) to (state, match). Other symbols lead from every state to the one under "other".
CLAUSE = {
    ("plain", "negation"): ("negated", None),
    ("aimed", "negation"): ("negated", None),
    ("negated", "filler"): ("negated", None),
    ("aimed", "filler"): ("aimed", None),
    ("plain", "target"): ("aimed", None),
    ("aimed", "target"): ("aimed", None),
    ("threatening", "filler"): ("threatening", None),
    ("threatening", "target"): ("plain", "threat"),
    ("plain", "threat"): ("threatening", None),
    ("aimed", "threat"): ("threatening", None),
    ("plain", "report"): ("reported", None),
    ("aimed", "report"): ("reported", None),
    ("plain", "insult"): ("plain", "insult"),
    ("aimed", "insult"): ("plain", "aimed insult"),
    ("negated", "insult"): ("plain", "negated insult"),
    ("threatening", "insult"): ("plain", "insult"),
    ("reported", "insult"): ("reported", "reported insult"),
}
AFTER_OTHER = {"plain": "plain", "aimed": "aimed", "negated": "plain", "threatening": "plain", "reported": "reported"}

_words = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?").findall
_clauses = re.compile(r"[.!?;:,\n]+").split


def _stems(word: str) -> set[str]:
    return {word[:n] for n in STEM_LENGTHS}


def find_matches(text: str | None, insults: dict[str, float]) -> list[tuple[str, float]]:
    """(match, weight of its word) for every match of the clause transducer."""
    lower = (text or "").lower()
    known = {}
    for word in set(_words(lower)):
        symbol = SYMBOLS.get(word)
        if symbol is None and (weight := max(insults.get(word[:n], 0.0) for n in STEM_LENGTHS)):
            known[word] = ("insult", weight)
        elif symbol == "threat":
            known[word] = (symbol, 1.0)
    if not known:
        return []
    found = []
    for clause in _clauses(lower):
        state = "plain"
        for word in _words(clause):
            symbol, weight = known.get(word) or (SYMBOLS.get(word, "other"), 1.0)
            state, match = CLAUSE.get((state, symbol)) or (AFTER_OTHER[state], None)
            if match:
                found.append((match, weight))
    return found


def _contexts(texts: DataFrame, stems: dict[str, int] | None = None) -> DataFrame:
    """(stem, contexts): in how many different contexts the texts have a stem; only of ``stems``, if given.

    A context is the words on both sides of a word's first place in a text, so
    copies of a text count once.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                found = set()
                for text in whole.slice(start, 500).column(0).to_pylist():
                    words = _words((text or "").lower())
                    first = dict(zip(reversed(words), range(len(words) - 1, -1, -1), strict=True))
                    for word, at in first.items():
                        own = _stems(word) if stems is None else [stem for stem in _stems(word) if stem in stems]
                        if own:
                            around = crc32(" ".join(words[max(0, at - 1) : at] + words[at + 1 : at + 2]).encode())
                            found.update((stem, around) for stem in own)
                if found:
                    held, around = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(around, pa.int64())], names=["stem", "around"])

    return texts.mapInArrow(find, "stem string, around long").distinct().groupBy("stem").agg(F.count("*").alias("contexts"))


def _learn_insults(labelled: DataFrame) -> dict[str, float]:
    """Word beginnings that labelled texts show to be toxic, with the share of their contexts that are.

    A stem must be in so many toxic contexts that chance would hardly put any
    stem there. The other texts are searched only for the stems that are.
    """
    texts, toxic = labelled.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic or toxic == texts:
        return {}
    least = max(3, round(np.log(1e-6) / np.log(toxic / texts) / 1.5))
    frequent = _contexts(labelled.where("toxic = 1").select("text")).where(F.col("contexts") >= least)
    bad = {row.stem: row.contexts for row in frequent.collect()}  # stems of a bounded sample
    fine = {row.stem: row.contexts for row in _contexts(labelled.where("toxic = 0").select("text"), bad).collect()}
    return {stem: (n + 0.5) / (n + fine.get(stem, 0) + 1) for stem, n in bad.items() if n >= 9 * fine.get(stem, 0)}


def toxicity_scores(docs: DataFrame, labelled: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``docs`` with ``score`` added: from 0 to 1, higher for texts that are likelier toxic.

    ``labelled`` has the columns text and toxic (0 or 1; rows with a null are
    left out); the grammar is fitted on a random sample of about ``fit_rows`` of
    them. Without toxic labels nothing is an insult, and only threats score.
    Null and empty texts score 0. Only the text has a part in the score.
    """
    docs = docs.drop("score")
    labelled = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("text is not null and toxic is not null")
    share = fit_rows / max(1, labelled.count())
    sample = labelled.where(F.xxhash64("text", F.lit(9)) / 2.0**64 + 0.5 < share)
    insults = _learn_insults(sample)

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text, toxic in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                counts.update((match, toxic) for match in {match for match, _ in find_matches(text, insults)})
        for (match, toxic), n in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([match]), pa.array([toxic], pa.int32()), pa.array([n], pa.int64())], names=["match", "toxic", "n"])

    seen = sample.mapInArrow(matches, "match string, toxic int, n long").groupBy("match", "toxic").agg(F.sum("n").alias("n")).collect()
    tally = {(row.match, row.toxic): row.n for row in seen}  # two counts for each kind of match
    weights = {
        match: (PRIOR_MATCHES * prior + tally.get((match, 1), 0)) / (PRIOR_MATCHES + tally.get((match, 1), 0) + tally.get((match, 0), 0))
        for match, prior in PRIOR.items()
    }
    names = docs.columns
    text_at = names.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                scores = []
                for text in batch.column(text_at).to_pylist():
                    harmless = 1.0
                    for match, weight in find_matches(text, insults):
                        harmless *= 1 - weights[match] * weight
                    scores.append(1 - harmless)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*names, "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{schema}, score double")
