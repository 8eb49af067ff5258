import random
import re

import numpy as np
import pyarrow as pa
import pytest

from reelhouse.llm import jaccard
from reelhouse.llm.shingles import parity_map, set_hash, shingle_sets

WORDS = re.compile("[^\x20\x09-\x0d]+")


def shingles(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def components(docs):
    """By comparing every two distinct sets."""
    sets = {}
    for i, text in docs:
        sets.setdefault(shingles(text), []).append(i)
    names = [s for s in sets if s]
    parent = {s: s for s in names}

    def top(s):
        while parent[s] is not s:
            s = parent[s]
        return s

    for i, a in enumerate(names):
        for b in names[:i]:
            both = len(a & b)
            if 100 * both >= 75 * (len(a) + len(b) - both):
                parent[top(a)] = top(b)
    first = {}
    for s in names:
        first[top(s)] = min([first.get(top(s), 10**9), *(i for i in sets[s] if i is not None)])
    return {(i, len(shingles(t)), first[top(shingles(t))] if shingles(t) else i) for i, t in docs}


def test_shingles_equal_sets_of_words():
    texts = ["a b", "A  b", "", " \t", None, "a b c d e", "a b c d e f a b c d e", "x\x0bb", "É é", "é é", "ab c", "a bc"]
    texts += [" ".join(random.Random(i).choices("ab cd\n ef\r gh".split(" "), k=40)) for i in range(50)]
    found, names = list(shingle_sets(pa.array([None, *texts], pa.string())[1:])), {}
    for text, tokens in zip(texts, found):
        assert len(tokens) == len(shingles(text)) and (np.diff(tokens.astype(object)) > 0).all()
        assert names.setdefault(shingles(text), set_hash(tokens)) == set_hash(tokens)
    assert len(set(names.values())) == len(names)


@pytest.mark.parametrize("frequent", [64, 4])
def test_groups_equal_comparing_everything(spark, monkeypatch, frequent):
    monkeypatch.setattr(jaccard, "FREQUENT", frequent)
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefg", k=4)) for _ in range(400)]
    prose = lambda n: rng.choices(vocabulary, k=n)
    passage, line, texts = prose(60), prose(9), []
    for _ in range(25):  # groups of copies with more and more changes
        base = prose(rng.choice([6, 12, 40, 90, 200]))
        for _ in range(rng.choice([1, 3, 12])):
            base = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 60)):
                base[rng.randrange(len(base))] = rng.choice(vocabulary)
            texts.append(base)
    big = prose(120)
    for _ in range(90):
        copy = list(big)
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(120)] = "new"
        texts.append(copy)
    texts += [prose(rng.randint(0, 60)) + passage + prose(rng.randint(0, 60)) for _ in range(80)]
    texts += [prose(rng.randint(0, 4)) + line + prose(rng.randint(0, 4)) for _ in range(80)]
    docs = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rng.shuffle(docs)
    docs += [(9000, None), (9001, ""), (9002, " \n"), (9003, "One two"), (9004, "one  TWO"), (9005, docs[0][1].upper()), docs[0], (None, "one two"),
             (None, None), (9006, "word " * 50000)]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as node", "2 as first").repartition(3)
    got = jaccard.near_duplicates(df).collect()
    assert len(got) == len(docs)
    assert {tuple(r) for r in got} == components(docs)


def test_largest_groups_of_neighbouring_size_classes_meet(spark):
    rng = random.Random(3)
    words, rows = [f"w{i}" for i in range(154)], []
    for group, length in enumerate([94, 122, 154], 1):  # versions of 90, 118 and 150 shingles, each in a class of its own
        for changes in (0, 1, 1, 1, 1):
            copy = words[:length]
            for _ in range(changes):
                copy[rng.randrange(length)] = "new"
            tokens = next(shingle_sets(pa.array([" ".join(copy)]), 5))
            rows.append((set_hash(tokens), group, len(tokens), parity_map(tokens)))
    rows = list({r[0]: r for r in rows}.values())
    pairs = jaccard._apart_in_blocks(spark.createDataFrame(rows, "node long, found long, size int, map binary"), 75).collect()
    group = {r[0]: r[1] for r in rows}
    assert {tuple(sorted((group[p.a], group[p.b]))) for p in pairs} == {(1, 2), (2, 3)}


def test_no_documents(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard.near_duplicates(df).count() == 0
