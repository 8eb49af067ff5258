"""Spelling variants: words one edit away from a much more frequent one.

Pairs of similar words are found by pivotal grams.  Bigrams are ranked from rare to frequent.  A
word's prefix is its three rarest bigrams, and its pivots are two of these that don't overlap,
chosen by dynamic programming for the fewest words that share them.  One edit can destroy only
one of two disjoint bigrams, so of two similar words, the one whose prefix ends at the rarer bigram
has a pivot that is in the other's prefix: the second pivot if the edit lies before it, else the
first.  The word is then unchanged on the pivot's other side, and unchanged in one half of the side
with the edit.  So a pivot is looked up together with these parts, which also fixes its position.
The pairs found are then compared in full.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.joins import small_or_shuffled, stored
from reelhouse.llm.workers import give_back

#: Bytes of a Latin-1 text: letters as they are, A-Z in lower case, everything else a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
WORD_ENTRIES = 300_000  # different words that a task counts before it hands them on


def letter_runs(text: str) -> bytes:
    """A text with a byte for each character: letters A-Z (in lower case) and U+00C0 to U+00FF, else spaces."""
    return text.encode("latin-1", "replace").translate(LETTERS)


def _count_words(least_length: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            found = [(w.decode("latin-1"), n) for w, n in counts.items() if len(w) >= least_length]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(letter_runs(text.as_py() or "").split())
            if len(counts) >= WORD_ENTRIES:
                yield counted()
        yield counted()
        give_back()

    return count


def pivots(word: str, uses: dict[str, int]) -> tuple[list[int], tuple[int, int]]:
    """Positions of a word's prefix bigrams (with all that are equal to the last one), and of its two pivots."""
    rank = [(uses[word[i:i + 2]], word[i:i + 2]) for i in range(len(word) - 1)]
    last = sorted(rank)[2]
    prefix = [i for i, r in enumerate(rank) if r <= last]
    best: tuple[int, int, int] | None = None
    first: tuple[int, int] | None = None  # the cheapest pivot that ends before the one looked at
    waiting = iter(prefix)
    ahead = next(waiting)
    for i in prefix:
        while ahead <= i - 2:
            first = min(first or (rank[ahead][0], ahead), (rank[ahead][0], ahead))
            ahead = next(waiting)
        if first and (best is None or first[0] + rank[i][0] < best[0]):
            best = first[0] + rank[i][0], first[1], i
    return prefix, best[1:]


def places(word: str, at: int, length: int, before: bool) -> list[str]:
    """Where to look for words of ``length`` that have this word's bigram at ``at`` and one edit before or else behind it.

    A place is named by what such a word shares with this one.  With the word's own length these
    are the places at which others find it.
    """
    more = len(word) - length
    if before:
        own = at - more  # of the bigram in the other word
        half = own // 2
        far = [f"{length}>{word[half + more:]}"] if half + more >= 0 else []
        return [*far, f"{length}>{own}{word[:half]}-{word[at:]}"]
    half = (at + length + 3) // 2
    return [f"{length}<{word[:half]}", f"{length}<{at}{word[:at + 2]}-{word[half + more:]}"]


def _entries(uses: dict[str, int]):
    """``key, asks, word``: the places of the prefix bigrams, and those at which similar words are looked for."""
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, asks, words = [], [], []
            for word in batch.column(0).to_pylist():
                prefix, (first, second) = pivots(word, uses)
                found = [key for i in prefix for before in (True, False) for key in places(word, i, len(word), before)]
                asked = [key for length in range(len(word) - 1, len(word) + 2) for i, before in ((second, True), (first, False))
                         for key in places(word, i, length, before)]
                keys += found + asked
                asks += [False] * len(found) + [True] * len(asked)
                words += [word] * (len(found) + len(asked))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(asks, pa.bool_()), pa.array(words, pa.string())], ["key", "asks", "word"])
        give_back()

    return entries


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``a, b`` (``a < b``) of ``words`` (``word``: distinct, four characters and more) that differ
    by exactly one inserted, deleted or replaced character."""
    grams = F.explode(F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring("word", i, F.lit(2))))
    # A row per pair of letters: the alphabet bounds them.
    uses = {r.gram: r["count"] for r in words.select(grams.alias("gram")).groupBy("gram").count().collect()}
    entries = stored(words.select("word").mapInArrow(_entries(uses), "key string, asks boolean, word string"))
    asking, asked = (entries.where(c).select("key", F.col("word").alias(name)) for c, name in (("asks", "one"), ("not asks", "other")))
    pairs = asking.join(asked, "key").where((F.col("one") != F.col("other")) & (F.levenshtein("one", "other", 1) == 1))
    return pairs.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``word, form``: the end of the chain of forms.  Each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_length: int = 6, least_uses: int = 5, times: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``docs`` (``text``).

    Words are runs of the letters A-Z and U+00C0 to U+00FF, with A-Z in lower case, that have
    ``least_length`` characters (4 and more) and occur ``least_uses`` times in all texts.  ``n_near`` counts
    the words that differ from it by one inserted, deleted or replaced character.  The most
    frequent of these (ties: the first in code-point order) is its ``form`` if it occurs at least
    ``times`` times as often, else the form is null.  ``root`` is where a chain of forms ends, the
    word itself without a form.  Null and empty texts have no words, repeated rows count each,
    other columns are ignored, and an empty table gives no rows.
    """
    if least_length < 4 or times < 2:
        raise ValueError("words need four characters for two disjoint bigrams, and forms must be more frequent")
    words = stored(docs.select("text").mapInArrow(_count_words(least_length), "word string, n long")
                   .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_uses))
    near = near_words(words)
    both = near.union(near.select("b", "a")).toDF("word", "other")
    uses = small_or_shuffled(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")))
    best = (both.join(uses, "other").groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")))
    formed = stored(words.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
                    .withColumn("has_form", F.coalesce(F.col("form_n") >= times * F.col("n"), F.lit(False)))
                    .select("word", F.when(F.col("has_form"), F.col("best.other")).alias("form"), "n",
                            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("has_form"), F.col("form_n")).alias("form_n")))
    roots = small_or_shuffled(_roots(formed.where("form is not null")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
