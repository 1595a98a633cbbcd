"""Groups of spelling variants among a corpus's words.

Pairs of words one edit apart are found with an index of variable-length
grams. A gram grows from two characters until few words hold it, so that the
index's lists stay short. One edit changes only the grams that cover its place:
at most ``affected`` of a word's grams. Two words one edit apart therefore share
a gram among the ``affected`` + 1 rarest of each, and only these lists are merged.
Every pair that meets in one is verified.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatt.llm.storage import stored

#: A run of letters in lower-cased UTF-8: a-z and U+00C0 to U+00FF.
LETTERS = re.compile(rb"[a-z]+(?:\xc3[\x80-\xbf][a-z]*)*|(?:\xc3[\x80-\xbf][a-z]*)+")
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 200_000
SHORTEST_GRAM = 2
#: Grams that fewer words hold don't grow.
SHORT_LIST = 32
#: Each length has at most so many grams that grow, which bounds what is sent to every task.
MOST_FREQUENT = 50_000
#: Stands after the last letter.
END = "$"


def count_words(docs: DataFrame, least_chars: int, typo_every: int | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(word, n): words of at least ``least_chars`` code points and how often the texts hold them.

    With ``typo_every``, a run loses a letter if that number divides the CRC-32 of
    ``<id>:<run>``, which stands in for misspelt words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def passed_on() -> pa.RecordBatch:
            words = pa.array(list(held), pa.binary()).cast(pa.string())
            out = pa.RecordBatch.from_arrays([words, pa.array(list(held.values()), pa.int64())], names=["word", "n"])
            held.clear()
            return out

        for batch in batches:
            for row_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                before = zlib.crc32(f"{'' if row_id is None else row_id}:".encode())
                for run, n in Counter(LETTERS.findall((text or b"").lower())).items():
                    if len(run) < least_chars:
                        continue
                    if typo_every and not (place := zlib.crc32(run, before)) % typo_every:
                        letters = run.decode()
                        place %= len(letters)
                        run = (letters[:place] + letters[place + 1 :]).encode()
                    if len(run) - run.count(b"\xc3") >= least_chars:
                        held[run] += n
                if len(held) >= HELD_WORDS:
                    yield passed_on()
        if held:
            yield passed_on()

    texts = docs.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_grams(words: DataFrame, longest: int) -> dict[str, int]:
    """Grams that so many words hold that they need to grow, with their counts.

    A length's grams in all words number about as many as the words' letters; those
    above a ``MOST_FREQUENT``-th of that are at most ``MOST_FREQUENT``.
    """

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for word in batch.column(0).to_pylist():
                word += END
                found.update(word[i : i + size] for size in range(SHORTEST_GRAM, longest + 1) for i in range(len(word) - size + 1))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["gram", "n"])

    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    counts = words.select("word").mapInArrow(grams, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return dict(map(tuple, counts.where(F.col("n") > max(SHORT_LIST, letters / MOST_FREQUENT)).collect()))


def variable_grams(word: str, frequent: dict[str, int], longest: int) -> list[tuple[int, str]]:
    """(place, gram) at each place: the shortest gram that isn't frequent, up to ``longest`` characters.

    The end mark counts as a character. A gram depends on its own characters only.
    """
    word += END
    found = []
    for place in range(len(word) - SHORTEST_GRAM + 1):
        end = place + SHORTEST_GRAM
        while word[place:end] in frequent and end < min(len(word), place + longest):
            end += 1
        found.append((place, word[place:end]))
    return found


def rarest_grams(word: str, frequent: dict[str, int], longest: int) -> list[tuple[int, str]]:
    """The grams whose lists must be merged: one more than an edit of ``word`` can affect, rarest first."""
    grams = variable_grams(word, frequent, longest)
    affected = max(sum(place <= i < place + len(gram) for place, gram in grams) for i in range(len(word)))
    return sorted(grams, key=lambda g: (frequent.get(g[1], 0), g[1], g[0]))[: affected + 1]


def near_pairs(words: DataFrame, least_chars: int) -> DataFrame:
    """(word, near): both directions of every pair of words that one inserted, deleted or replaced code point separates.

    ``words`` has distinct words of ``least_chars`` code points or more.
    """
    # The shortest word then has a gram that an edit leaves alone.
    longest = least_chars - 1
    frequent = frequent_grams(words, longest)

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(word, place, gram) for word in batch.column(0).to_pylist() for place, gram in rarest_grams(word, frequent, longest)]
            columns = list(zip(*rows, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.string())],
                names=["word", "place", "gram"],
            )

    index = stored(words.select("word").mapInArrow(lists, "word string, place int, gram string").withColumn("size", F.length("word")))
    # The longer word has the shared gram at the same place or, if its extra letter comes before, one later.
    moves = F.array(*[F.struct(F.lit(size).alias("size"), F.lit(place).alias("place")) for size, place in ((0, 0), (1, 0), (1, 1))])
    shorter = index.withColumn("move", F.explode(moves)).select(
        F.col("word").alias("near"), "gram", (F.col("place") + F.col("move.place")).alias("place"), (F.col("size") + F.col("move.size")).alias("size"), F.col("move.size").alias("more")
    )
    met = index.join(shorter, ["gram", "place", "size"]).where(
        ((F.col("more") == 1) | (F.col("word") > F.col("near"))) & (F.levenshtein("word", "near", 1) == 1)
    )
    pairs = met.select("word", "near").distinct()
    return pairs.select(F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))).alias("p")).select("p.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following (word, form) from each word ends. Forms must not lead in a circle.

    Each pass doubles the steps taken; the work ends when no root has a form of its own.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(
    docs: DataFrame,
    least_chars: int = 6,
    least_count: int = 5,
    times: int = 5,
    typo_every: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The corpus's words, each with the common word that it is likely a misspelling of.

    Words are runs of the letters a-z and U+00C0 to U+00FF, with A-Z lower-cased,
    of at least ``least_chars`` code points and ``least_count`` occurrences. A word's
    form is the most frequent word one edit away (ties: the first in code-point
    order), if it occurs at least ``times`` times as often; ``root`` is where
    following forms ends. Returns word, form, root, n, n_near (words one edit away)
    and form_n; form and form_n are null for words that keep their spelling.

    Null and empty texts have no words, and repeated rows count again. A null id
    counts as empty text in the ``typo_every`` rule of ``count_words``.
    ``least_chars`` must be at least 3 and ``times`` above 1.
    """
    if least_chars <= SHORTEST_GRAM or times <= 1:
        raise ValueError("least_chars must be at least 3 and times above 1")
    words = stored(count_words(docs, least_chars, typo_every, id_col, text_col).where(F.col("n") >= least_count))
    near = near_pairs(words, least_chars).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"),
        F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near")).alias("best"),
    )
    chosen = F.col("best.near_n") >= times * F.col("n")
    linked = stored(
        words.join(best, "word", "left").select(
            "word", F.when(chosen, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(chosen, F.col("best.near_n")).alias("form_n"),
        )
    )
    roots = last_forms(linked.where("form is not null"))
    return linked.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
