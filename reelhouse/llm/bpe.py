"""Byte-pair encoding with a tokenization automaton.

The automaton's states are the tokens: a text's encoding is the one path through tokens on which
every token may follow the one before.  It is built from the merges, one gadget each.  The gadget
for ``left + right -> merged`` lets ``merged`` be entered wherever ``left`` could be and left
wherever ``right`` could be, and takes away the arc from ``left`` to ``right``.  A token's arcs
are therefore those of its parts, less the arcs taken away while it had these parts at its edge;
``may_follow`` reads an arc off the gadgets once and keeps it in the transition table.

Words are encoded by following arcs, longest token first; decoding emits the labels of the path.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from reelhouse.llm.workers import give_back

#: How byte-level tokenizers split a text into words, with white space by its Unicode property.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

#: Entries that a worker keeps of its word and transition tables before it starts them anew.
WORD_ENTRIES, ARC_ENTRIES = 200_000, 500_000

#: Documents whose token ids a worker holds at once.
SLICE = 100


def byte_characters() -> dict[str, int]:
    """The printable stand-ins for bytes in a byte-level vocabulary: visible Latin-1 characters
    stand for themselves, the other bytes for the characters from 256 on."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Words(dict):
    """Paths of the words met so far; a new word is encoded on its first look-up."""

    def __init__(self, encode: Callable[[bytes], tuple[int, ...]]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= WORD_ENTRIES:
            self.clear()
        found = self.encode(word.encode())
        if len(word) <= 64:
            self[word] = found
        return found


class MergeAutomaton:
    """Encoder and decoder for the vocabulary of a byte-level BPE tokenizer file."""

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)
        to_byte = byte_characters()
        raw = lambda s: bytes(to_byte[c] for c in s)
        self.labels = {i: raw(s) for s, i in model["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ids = {label: i for i, label in self.labels.items()}
        self.labels |= {i: s.encode() for s, i in self.special.items()}
        self.tokens = {bytes([b]): ids[bytes([b])] for b in range(256) if bytes([b]) in ids}
        self.born: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.removed: dict[tuple[int, int], int] = {}
        self.arcs: dict[tuple[int, int], bool] = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            left, right = map(raw, pair if isinstance(pair, list) else pair.split(" "))
            self._add_gadget(rank, ids[left], ids[right], left + right, ids[left + right])
        self.arcs.clear()
        self.reach: dict[bytes, int] = {}  # the longest token by its first four bytes
        for label in self.tokens:
            if len(label) > 3:
                self.reach[label[:4]] = max(self.reach.get(label[:4], 0), len(label))
        self.words = _Words(self.encode_word)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _add_gadget(self, rank: int, left: int, right: int, label: bytes, merged: int) -> None:
        if label not in self.tokens and self._arc(left, right):  # else no text leads to it
            self.tokens[label], self.born[merged], self.parts[merged] = merged, rank, (left, right)
        self.removed.setdefault((left, right), rank)

    def _arc(self, before: int, after: int) -> bool:
        """Whether no gadget took away the arc while the tokens had the gadget's parts at their edges.

        A merge works from left to right, so of equal parts the first two are joined: the gadget
        that made ``after`` still counts against it, the one that made ``before`` doesn't.
        """
        until_before = float("inf")
        while True:
            edge, until_after = after, float("inf")
            while True:
                rank = self.removed.get((before, edge))
                if rank is not None and rank < until_before and rank <= until_after:
                    return False
                if edge not in self.parts:
                    break
                until_after, edge = self.born[edge], self.parts[edge][0]
            if before not in self.parts:
                return True
            until_before, before = self.born[before], self.parts[before][1]

    def may_follow(self, before: int, after: int) -> bool:
        found = self.arcs.get((before, after))
        if found is None:
            if len(self.arcs) >= ARC_ENTRIES:
                self.arcs.clear()
            found = self.arcs[before, after] = self._arc(before, after)
        return found

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        """The path for a word.  A prefix has one path only, so a position from which the rest
        can't be reached is never tried again and the time is linear in the word's length."""
        path: list[int] = []
        ends, dead, at, most = [0], bytearray(len(word) + 1), 0, len(word)
        while at < len(word):
            for end in range(min(at + min(most, self.reach.get(word[at:at + 4], 3)), len(word)), at, -1):
                token = None if dead[end] else self.tokens.get(word[at:end])
                if token is not None and (not path or self.may_follow(path[-1], token)):
                    path.append(token)
                    ends.append(end)
                    at, most = end, len(word)
                    break
            else:
                if not path:
                    raise ValueError("the vocabulary lacks a byte of this text")
                dead[at] = 1
                path.pop()
                most = ends.pop() - ends[-1] - 1
                at = ends[-1]
        return tuple(path)

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; the names of special tokens in it become those tokens."""
        if self.split_special is None or not self.split_special.search(text):
            return list(chain.from_iterable(map(self.words.__getitem__, WORDS.findall(text))))
        ids: list[int] = []
        for part in self.split_special.split(text):
            if part in self.special:
                ids.append(self.special[part])
            else:
                ids.extend(chain.from_iterable(map(self.words.__getitem__, WORDS.findall(part))))
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a path; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def compiled(definition: str) -> MergeAutomaton:
    """The automaton of a tokenizer file, built once in each Python worker."""
    return MergeAutomaton(definition)


def map_encoded(docs: DataFrame, definition: str, result: Callable[[MergeAutomaton, str, list[int]], tuple],
                fields: list[tuple[str, str, pa.DataType]]) -> DataFrame:
    """``doc_id`` and what ``result(automaton, text, ids)`` gives for each document's whole text.

    ``definition`` is the tokenizer file's content (its size is bounded by the vocabulary); each
    worker compiles it once.  ``fields`` are name, SQL type and Arrow type of the results.  Null
    texts count as empty, rows with the same id are encoded each on its own, and other columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = compiled(shared.value)
        give_back()
        for batch in (b.slice(i, SLICE) for b in batches for i in range(0, len(b), SLICE)):
            rows = [result(automaton, text, automaton.encode(text))
                    for text in (x.as_py() or "" for x in batch.column(1))]
            columns = [pa.array([r[i] for r in rows], kind) for i, (_, _, kind) in enumerate(fields)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *(f[0] for f in fields)])
        give_back()

    schema = "doc_id long, " + ", ".join(f"{name} {kind}" for name, kind, _ in fields)
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(encode, schema)


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id, ids``: every document's token ids."""
    return map_encoded(docs, definition, lambda _, text, ids: (ids,), [("ids", "array<int>", pa.list_(pa.int32()))])


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = compiled(shared.value)
        for batch in batches:
            texts = pa.array([automaton.decode(x.as_py() or []) for x in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], ["doc_id", "text"])

    return encoded.selectExpr("cast(doc_id as long) as doc_id", "ids").mapInArrow(decode, "doc_id long, text string")
