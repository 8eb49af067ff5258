import random
import re
from collections import Counter

import pytest

from reelhouse.llm.spelling import near_words, spelling_variants


def one_edit(a, b):
    """Whether exactly one character is inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_hand(texts):
    runs = [r.translate({c: c + 32 for c in range(65, 91)}) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    counts = {w: n for w, n in Counter(runs).items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def test_variants_equal_comparing_all_words(spark):
    rng = random.Random(4)
    # Made-up words, misspelled on purpose; repetitive letters make equal bigrams in one word.
    stems = ["".join(rng.choices("abÉé÷", k=rng.randint(5, 9))) for _ in range(60)] + ["straße", "ÀÉÎÕÜß", "aaaaaa", "aaaaaaa", "ababab", "bababa"]
    words = []
    for s in stems:
        words += [s] * rng.choice([5, 30, 200])
        for _ in range(6):
            i = rng.randrange(len(s) + 1)
            words += [s[:i] + rng.choice(["", "a", "b", "é"]) + s[i + rng.randint(0, 1):]] * rng.choice([4, 5, 6, 40])
    words += ["abcdefgh"] * 5 + ["abcdefg"] * 25 + ["abcdef"] * 125 + ["Abcdef"] * 500 + ["abcdeg"] * 625
    rng.shuffle(words)
    marks = [" ", "\n", "1", "\u017f", "\u0100", "🙂", "-", "\u212a"]
    texts = [None, "", "\x00", "a b"] + ["".join(w + rng.choice(marks) for w in words[i:i + 50]) for i in range(0, len(words), 50)]
    df = spark.createDataFrame([(i % 7 or None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    want = by_hand(texts)
    got = list(map(tuple, spelling_variants(df).collect()))
    assert len(got) == len(set(got)) and set(got) == want
    assert sum(r[1] is not None for r in want) > 50 and any(r[1] != r[2] for r in want if r[1])
    assert spelling_variants(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(df, least_length=3)


def test_no_near_pair_is_lost(spark):
    rng = random.Random(9)
    words = sorted({"".join(rng.choices("abc", k=rng.randint(4, 7))) for _ in range(700)})
    got = {tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == {(a, b) for i, a in enumerate(words) for b in words[i + 1:] if one_edit(a, b)}
