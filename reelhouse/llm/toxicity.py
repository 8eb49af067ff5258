"""Toxicity by a learned lexicon whose terms are found misspelled too.

The lexicon holds words, and beginnings of words, that labelled toxic documents use and clean ones
don't.  Its trie is intersected with Levenshtein automata: a word of a document runs through one
deterministic automaton that follows all terms within reach of so many edits at once.  Every hit is
then weighed by its context window: a term alone inside quotation marks is reported speech and
counts little, one outside them or next to other hits counts in full.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.workers import give_back

WORD = re.compile(r"\w+")
QUOTE_BEFORE, QUOTE_AFTER = re.compile(r"""(?:["“”„«»]|(?<!\w)['‘])[^"“”„«»]*$"""), re.compile(r"""^[^"“”„«»]*(?:["“”„«»]|['’](?!\w))""")
WINDOW = 60  # characters on either side of a hit
QUOTED = 0.2  # weight of a hit that is quoted
MISSPELLED = 0.8  # weight of each edit
EXPLAINED = 0.7  # weight of a toxic document for a further term, by each term found in it
BASE = 0.02  # score without a hit
STEMS = (4, 5, 6, 7)  # lengths of the word beginnings that are tried
WORD_ENTRIES = 150_000  # words whose weight a worker remembers


def edits_allowed(term: str) -> int:
    """Short words have too many proper neighbours to be found misspelled."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


@dataclass(frozen=True)
class Lexicon:
    """Probabilities that a document with the term is toxic, by term; and words of clean documents
    that resemble a term but are not a misspelling of it."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    clean: frozenset[str] = frozenset()


class TermAutomaton(dict):
    """Weight of a lower-case word by the closest term of a lexicon; 0 if none is close enough.

    A state is a set of trie nodes with the edits spent on the way there.  States and transitions
    are made when a word first needs them.
    """

    def __init__(self, lexicon: Lexicon) -> None:
        super().__init__()
        self.lexicon = lexicon
        self.next: list[dict[str, int]] = [{}]
        self.limit = [0]  # most edits of the terms below a node
        self.ends: dict[int, tuple[float, int]] = {}
        for term, weight in lexicon.words.items():
            node, most = 0, edits_allowed(term)
            for c in term:
                self.limit[node] = max(self.limit[node], most)
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    self.limit.append(0)
                node = self.next[node][c]
            self.limit[node] = max(self.limit[node], most)
            self.ends[node] = weight, most
        self.forget()

    def forget(self) -> None:
        """Start the word table and the states anew, as both grow with the words met."""
        self.clear()
        self.states: list[frozenset[tuple[int, int]]] = [frozenset()]
        self.numbers = {self.states[0]: 0}
        self.steps: dict[tuple[int, str], int] = {}
        self.start = self._number({(0, 0)})

    def _number(self, places: set[tuple[int, int]]) -> int:
        """The state for these places and those that skipped letters of a term lead to."""
        todo = list(places)
        while todo:
            node, edits = todo.pop()
            for child in self.next[node].values():
                if edits < self.limit[child] and (child, edits + 1) not in places:
                    places.add((child, edits + 1))
                    todo.append((child, edits + 1))
        state = frozenset(places)
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state]

    def _step(self, state: int, letter: str) -> int:
        places = set()
        for node, edits in self.states[state]:
            if edits < self.limit[node]:
                places.add((node, edits + 1))
            for c, child in self.next[node].items():
                if c == letter:
                    places.add((child, edits))
                elif edits < self.limit[child]:
                    places.add((child, edits + 1))
        found = self.steps[state, letter] = self._number(places)
        return found

    def __missing__(self, word: str) -> float:
        if len(self) >= WORD_ENTRIES:
            self.forget()
        weight = max((self.lexicon.stems.get(word[:n], 0.0) for n in STEMS), default=0.0)
        if not weight and word not in self.lexicon.clean:
            state = self.start
            for letter in word:
                state = self.steps.get((state, letter), -1) if (state, letter) in self.steps else self._step(state, letter)
                if not state:
                    break
            for node, edits in self.states[state]:
                if node in self.ends and edits <= self.ends[node][1]:
                    weight = max(weight, self.ends[node][0] * MISSPELLED**edits)
        self[word] = weight
        return weight

    def score(self, text: str) -> float:
        """Probability that at least one hit is abuse."""
        text = text.lower()
        if not any(map(self.__getitem__, WORD.findall(text))):
            return BASE
        hits = [(m.start(), m.end(), self[m[0]]) for m in WORD.finditer(text) if self[m[0]]]
        clean = 1 - BASE
        for i, (start, end, weight) in enumerate(hits):
            company = i and start - hits[i - 1][1] <= WINDOW or i + 1 < len(hits) and hits[i + 1][0] - end <= WINDOW
            if not company and QUOTE_BEFORE.search(text[max(0, start - WINDOW):start]) and QUOTE_AFTER.search(text[end:end + WINDOW]):
                weight *= QUOTED
            clean *= 1 - weight
        return 1 - clean


def _evidence(toxic: float, clean: float, share: float) -> float:
    """Log-likelihood ratio of a term in so many toxic and clean documents against their overall share."""
    part = lambda n, p: n * math.log(n / ((toxic + clean) * p)) if n else 0.0
    return 2 * (part(toxic, share) + part(clean, 1 - share))


def learn_lexicon(docs: DataFrame, labels: DataFrame, rows: int = 8000, least_evidence: float = 20.0,
                  least_docs: int = 5) -> Lexicon:
    """A lexicon from at most ``rows`` labelled documents, up to half of them toxic.

    docs: ``doc_id, text``; labels: ``doc_id, toxic`` (0 or 1; others are left out).  Terms are
    chosen one by one, each for the toxic documents that the ones before don't explain, so a word
    that merely goes with toxic terms is not taken.  A term needs a log-likelihood ratio of
    ``least_evidence`` and has to occur in ``least_docs`` toxic documents, however many there are, so
    that terms of a rare language or topic count too.  Near copies, which mostly share the lowest
    hashes of their words, count as one document for a term: they are no evidence of their own.  Without labels of both kinds the lexicon is empty.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    half = lambda value: known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2)
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}_]+"), F.lit(0)))
    stems = F.array_distinct(F.flatten(F.transform("words", lambda w: F.transform(
        F.filter(F.array(*map(F.lit, STEMS)), lambda n: F.char_length(w) > n), lambda n: F.substring(w, F.lit(1), n)))))
    sample = (docs.where("text is not null").select("doc_id", "text")
              .join(F.broadcast(half(0).union(half(1))), "doc_id")  # at most `rows` ids
              .select("toxic", found.alias("words"))
              .withColumn("origin", F.xxhash64(F.slice(F.array_sort(F.transform("words", lambda w: F.xxhash64(w))), 1, 3))))
    totals = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count_distinct("origin").alias("n")).collect()}
    if len(totals) < 2:
        return Lexicon()
    share = totals[1] / (totals[0] + totals[1])
    kind = lambda stem, column: F.transform(column, lambda w: F.struct(F.lit(stem).alias("stem"), w.alias("term")))
    uses = sample.select("origin", "toxic", F.explode(F.concat(kind(False, "words"), kind(True, stems))).alias("t")).select("origin", "toxic", "t.*").distinct()
    both = F.col("a") + F.col("b")
    part = lambda n, p: F.when(n > 0, n * F.log(n / (both * p))).otherwise(0.0)
    ranked = (uses.groupBy("stem", "term").agg(F.count_if(F.col("toxic") == 1).alias("a"), F.count_if(F.col("toxic") == 0).alias("b"))
              .where((F.col("a") >= least_docs) & (F.col("a") * (1 - share) > 8 * F.col("b") * share))
              .withColumn("evidence", 2 * (part(F.col("a"), share) + part(F.col("b"), 1 - share)))
              .where(F.col("evidence") >= least_evidence)
              .orderBy(F.desc("evidence"), "stem", F.desc(F.char_length("term")), "term").collect())  # terms of the bounded sample
    if not ranked:
        return Lexicon()
    wanted = docs.sparkSession.createDataFrame([(r.stem, r.term) for r in ranked], "stem boolean, term string")
    where = {(r.stem, r.term): set(r.ids) for r in uses.where("toxic = 1").join(F.broadcast(wanted), ["stem", "term"])
             .groupBy("stem", "term").agg(F.collect_set("origin").alias("ids")).collect()}
    known_terms: Counter[int] = Counter()
    chosen: dict[bool, dict[str, float]] = {False: {}, True: {}}
    while ranked:
        worth = [_evidence(sum(EXPLAINED ** known_terms[i] for i in where[r.stem, r.term]), r.b, share) for r in ranked]
        if max(worth) < least_evidence:
            break
        best = ranked[worth.index(max(worth))]
        chosen[best.stem][best.term] = (best.a / totals[1]) / (best.a / totals[1] + (best.b + 0.5) / totals[0])
        known_terms.update(where[best.stem, best.term])
        ranked = [r for r in ranked if not (r.term.startswith(best.term) and (best.stem or not r.stem) or best.term.startswith(r.term))]
    lexicon = Lexicon(chosen[False], chosen[True])

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TermAutomaton(lexicon)
        for batch in batches:
            near = [w for w in batch.column(0).to_pylist() if automaton[w]]
            yield pa.RecordBatch.from_arrays([pa.array(near, pa.string())], ["term"])

    # Only words a few edits from a term of the bounded lexicon come back.
    proper = (sample.where("toxic = 0").select(F.explode("words").alias("term")).distinct()
              .mapInArrow(similar, "term string").collect())
    return Lexicon(chosen[False], chosen[True], frozenset(r.term for r in proper) - set(chosen[False]))


def score_documents(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: 0 to 1, higher for likelier toxic whole texts.

    Null and empty texts have the score of a text without hits.  Repeated rows are scored each;
    other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TermAutomaton(lexicon)
        for batch in batches:
            scores = [automaton.score(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])
        automaton.forget()
        give_back()

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, lexicon: Lexicon, least: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``least``."""
    position = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TermAutomaton(lexicon)
        for batch in batches:
            yield batch.filter(pa.array([automaton.score(text.as_py() or "") < least for text in batch.column(position)], pa.bool_()))
        automaton.forget()
        give_back()

    return docs.mapInArrow(keep, docs.schema)
