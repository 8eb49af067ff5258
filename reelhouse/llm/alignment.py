"""Tokens of two tokenizers, aligned by the bytes that they cover.

Every text is encoded by a byte-level BPE tokenizer (A) and by a sentence-piece model (B).  The
tokens of both are sorted by where they start, and the furthest end so far is carried along: where
a token starts at that end, no token of either side crosses the place and a new group begins.
Inside a group, the token of each side that covers a byte overlaps the other one there.

No token of either side crosses from a visible character to a space.  Texts are therefore cut there,
into parts that are mostly words, and only parts that a task hasn't met lately are encoded and
aligned, many of them at once.

Which B token belongs to an A token is then a matter of the whole corpus: pairs whose bytes end
together are counted over all documents.  In such a pair one token's bytes are the end of the
other's, so however large the corpus is, there are at most as many pairs as the two vocabularies
have bytes, and their counts fit into every worker.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.bpe import WORDS, byte_characters
from reelhouse.llm.joins import stored
from reelhouse.llm.workers import give_back

#: A longer run of white space is too much for the first tokenizer's own splitting.
LONG_SPACE = regex.compile(r"\p{White_Space}{50000}")
PAIR_BITS = 32  # a pair's number holds the A id above so many bits and the B id below
CUT, DOUBLE_SPACE = re.compile(r"(?<=\S) (?= *\S)"), re.compile(r"\s\s|\s\Z")
TEXTS = 100  # cut at once
PART_ENTRIES, PART_LENGTH = 300_000, 64  # parts that a worker keeps, and their most characters


@dataclass(frozen=True)
class Alignment:
    """Token ids of one text on either side, the group of each token, and the overlapping tokens.

    ``left`` and ``right`` are the places of overlapping tokens, in order; ``together`` tells which
    of these pairs end at the same byte.
    """

    a: np.ndarray
    b: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    left: np.ndarray
    right: np.ndarray
    together: np.ndarray


def coalesce(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> Alignment:
    """Align two sequences of tokens, of the given sizes in bytes, that cover the same bytes."""
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    ends, second = np.concatenate([a_ends, b_ends]), np.repeat([False, True], [len(a), len(b)])
    starts = ends - np.concatenate([a_sizes, b_sizes])
    order = np.lexsort((second, starts))
    start, second = starts[order], second[order]
    reach = np.maximum.accumulate(ends[order])
    fresh = np.ones(len(order), bool)
    fresh[1:] = start[1:] >= reach[:-1]
    group = np.cumsum(fresh) - 1
    last = np.ones(len(order), bool)  # of the tokens that start here, so that both sides are up to date
    last[:-1] = start[1:] > start[:-1]
    left, right = (np.cumsum(~second) - 1)[last], (np.cumsum(second) - 1)[last]
    return Alignment(a, b, group[~second], group[second], left, right, a_ends[left] == b_ends[right])


class Groups(NamedTuple):
    """Numbers of tokens and groups of a text; the groups in order, as in ``a1,a2|b1;a3|b2,b3`` (ids of the first side,
    then of the second); and the linked pairs: tokens that overlap and end together."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes


@lru_cache(maxsize=1)
def _numbers(count: int) -> list[str]:
    """Every number below ``count`` with a comma, a bar and a semicolon behind it."""
    return [f"{i}{mark}" for i in range(count) for mark in ",|;"]


def group_texts(x: Alignment) -> list[str]:
    """The ids of both sides, group by group, each with the mark that follows it."""
    marks = [np.append(np.diff(group) > 0, True) * last for group, last in ((x.a_group, 1), (x.b_group, 2))]
    codes = np.zeros(len(x.a) + len(x.b), np.int64)
    codes[np.arange(len(x.a)) + np.searchsorted(x.b_group, x.a_group, "left")] = 3 * x.a + marks[0]
    codes[np.arange(len(x.b)) + np.searchsorted(x.a_group, x.b_group, "right")] = 3 * x.b + marks[1]
    return list(map(_numbers(1 << 17).__getitem__, codes.tolist()))


def pair_numbers(x: Alignment) -> np.ndarray:
    a, b = (ids[at[x.together]] for ids, at in ((x.a, x.left), (x.b, x.right)))
    return (a << PAIR_BITS) | b


class TokenizerPair:
    """Both tokenizers and the bytes of their tokens.  Names of special tokens are ordinary text."""

    def __init__(self, definition: str, model: bytes) -> None:
        loaded, to_byte = json.loads(definition), byte_characters()
        special = {t["content"] for t in loaded["added_tokens"]}
        ranks = {bytes(to_byte[c] for c in label): i for label, i in loaded["model"]["vocab"].items() if label not in special}
        self.first = tiktoken.Encoding("aligned", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={})
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = [len(label) for label in ranks]
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = range(self.second.get_piece_size())
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in ((i, self.second.id_to_piece(i)) for i in pieces)]
        self.b_sizes = np.array([len(p) for p in self.b_bytes])
        self.known: dict[str, tuple | None] = {}

    def _encode_first(self, text: str) -> np.ndarray:
        if len(text) >= 50000 and LONG_SPACE.search(text):
            return np.array([i for word in WORDS.findall(text) for i in self.first._encode_single_piece(word)], np.int64)
        return self.first.encode_to_numpy(text, disallowed_special=()).astype(np.int64)

    def _learn(self, parts: list[str]) -> None:
        """Align parts with a space before each; those that a side's tokens don't spell have None."""
        joined = " ".join(parts)
        whole, ids = f" {joined}", self.second.encode(joined)  # which puts a space in front
        if b"".join(map(self.b_bytes.__getitem__, ids)) != whole.encode():
            if len(parts) == 1:
                self.known[joined] = None
            else:
                for part in parts:
                    self._learn([part])
            return
        a, b = self._encode_first(whole), np.array(ids, np.int64)
        x = coalesce(a, b, self.a_sizes[a], self.b_sizes[b])
        texts, links = group_texts(x), pair_numbers(x)
        ends = np.cumsum([1 + (len(part) if part.isascii() else len(part.encode())) for part in parts])
        a_ends = np.cumsum(self.a_sizes[a])
        counts = [np.searchsorted(e, ends, "right") for e in (a_ends, np.cumsum(self.b_sizes[b]), a_ends[x.left[x.together]])]
        groups = x.a_group[counts[0] - 1] + 1
        i = j = k = g = 0
        for part, i2, j2, k2, g2 in zip(parts, *(c.tolist() for c in (*counts, groups))):
            self.known[part] = i2 - i, j2 - j, g2 - g, "".join(texts[i + j:i2 + j2])[:-1], links[k:k2].tobytes()
            i, j, k, g = i2, j2, k2, g2

    def align(self, texts: list[str]) -> Iterator[Groups | None]:
        """For each text, with a space before it, its groups; None if it is empty or if a side's tokens don't spell it."""
        for at in range(0, len(texts), TEXTS):
            cut = [(CUT.split(text) if DOUBLE_SPACE.search(f" {text}") else text.split(" ")) if text else [] for text in texts[at:at + TEXTS]]
            met = set().union(*cut)
            if len(self.known) + len(met) > PART_ENTRIES:
                self.known.clear()
            new = met.difference(self.known)
            alone = {part for part in new if not part or part[-1].isspace() or "▁" in part}
            if together := list(new - alone):
                self._learn(together)
            for part in alone:
                self._learn([part])
            for parts in cut:
                found = list(map(self.known.__getitem__, parts))
                if not found or None in found:
                    yield None
                else:
                    n_a, n_b, n_groups, groups, links = zip(*found)
                    yield Groups(sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(links))
            for part in met:
                if len(part) > PART_LENGTH:
                    del self.known[part]


@lru_cache(maxsize=1)
def _loaded(definition: str, model: bytes) -> TokenizerPair:
    return TokenizerPair(definition, model)


def map_aligned(docs: DataFrame, definition: str, model: bytes, result: Callable[[Groups | None], tuple],
                fields: list[tuple[str, str, pa.DataType]]) -> DataFrame:
    """``doc_id`` and what ``result(groups)`` gives for each document's whole text.

    ``definition`` is the content of the first tokenizer's JSON file, ``model`` that of the second's
    model file.  ``fields`` are name, SQL type and Arrow type of the results.  Null and empty texts,
    and texts that the tokens of a side don't spell, have None for their groups.  Rows with the same
    or no id are aligned each on its own; other columns are ignored; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _loaded(*shared.value)
        for batch in batches:
            rows = [result(x) for x in pair.align([text.as_py() or "" for text in batch.column(1)])]
            columns = [pa.array([r[i] for r in rows], kind) for i, (_, _, kind) in enumerate(fields)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *(f[0] for f in fields)])
        give_back()

    schema = "doc_id long, " + ", ".join(f"{name} {kind}" for name, kind, _ in fields)
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(aligned, schema)


def link_array(x: Groups | None) -> np.ndarray:
    """The numbers of a text's linked pairs."""
    return np.frombuffer(x.links if x else b"", np.int64)


def align_documents(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """``doc_id, groups, links``: the groups of token ids as text (see :class:`Groups`) and the numbers of linked pairs."""
    return map_aligned(docs, definition, model, lambda x: (x.groups if x else "", link_array(x)),
                       [("groups", "string", pa.string()), ("links", "array<long>", pa.list_(pa.int64()))])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``pair, n`` of one task's links."""
    pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        found, n = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
        pairs, at = np.unique(np.concatenate([pairs, found]), return_inverse=True)
        both, counts = np.concatenate([counts, n]), np.zeros(len(pairs), np.int64)
        np.add.at(counts, at, both)
    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])


def _score(counts):
    """Replace ``links`` by ``n_best`` and ``count_sum``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n = counts.value
        second = pairs & (2**PAIR_BITS - 1)
        highest = np.zeros(int(second.max(initial=0)) + 1, np.int64)
        np.maximum.at(highest, second, n)
        best = n == highest[second]
        for batch in batches:
            links = batch.column("links")
            at = np.searchsorted(pairs, links.flatten().to_numpy())
            ends = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[at])])[ends]) for x in (best.astype(np.int64), n)]
            kept = [i for i, name in enumerate(batch.schema.names) if name != "links"]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *map(pa.array, sums)],
                                             [*(batch.schema.names[i] for i in kept), "n_best", "count_sum"])
        give_back()

    return score


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with two numbers in place of ``links`` (arrays of pair numbers, none of them null).

    A pair's count is how often it is linked in all rows.  ``n_best`` tells how many of a row's
    links have the highest count of their B id (ties included), ``count_sum`` adds up their counts.
    """
    table = stored(aligned)
    # At most as many rows as both vocabularies have bytes (see above).
    found = table.select("links").mapInArrow(_count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    order = np.argsort(found["pair"].to_numpy())
    counts = table.sparkSession.sparkContext.broadcast(tuple(found[c].to_numpy()[order] for c in ("pair", "n")))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema if f.name != "links")
    return table.mapInArrow(_score(counts), f"{kept}, n_best long, count_sum long")
