import random

from reelhouse.llm.toxicity import BASE, Lexicon, TermAutomaton, edits_allowed, learn_lexicon, score_documents


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_equals_edit_distance():
    terms = ["scum", "idiot", "moron", "worthless", "disgusting"]
    automaton, rng = TermAutomaton(Lexicon(dict.fromkeys(terms, 0.9))), random.Random(1)
    for _ in range(4000):
        word = list(rng.choice(terms))
        for _ in range(rng.randint(0, 3)):
            i = rng.randrange(len(word) + 1)
            word[i:i + rng.randint(0, 1)] = rng.choice(["", "x", "o", "s"])
        word = "".join(word)
        assert bool(automaton[word]) == any(distance(word, t) <= edits_allowed(t) for t in terms), word


def test_context_and_misspellings():
    automaton = TermAutomaton(Lexicon({"moron": 0.95, "pathetic": 0.95}, {"vequ": 0.9}, frozenset({"morin"})))
    assert automaton.score("You MORON!") > 0.9
    assert automaton.score("you m0ron, vequance") > automaton.score("you m0ron") > 0.5
    assert automaton.score('The word "moron" comes from Greek.') < 0.3
    assert automaton.score('"You pathetic moron"') > 0.9
    assert automaton.score("Mr Morin plays") == automaton.score("") == BASE


def test_learned_terms_and_odd_rows(spark):
    # Made-up texts: toxic ones hold one of two terms, in one language always beside a harmless word.
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    docs, labels = [], []
    for i in range(600):
        bad = i % 5 == 0
        text = rng.choices(words, k=30) + (["wretch"] if bad and i % 10 else ["scoundrel" + rng.choice("xyz")] if bad else [])
        rng.shuffle(text)
        docs.append((i, " ".join(text)))
        labels.append((i, int(bad)))
    docs += [(None, None), (1000, None), (1001, ""), (1002, "a WRETCHH " + "x " * 50000), (1002, "a WRETCHH " + "x " * 50000)]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as words", "0 as toxic")
    known = spark.createDataFrame(labels + [(None, 1), (3, None), (1000, 0)], "doc_id long, toxic int")
    lexicon = learn_lexicon(df, known)
    assert "wretch" in lexicon.words and any("scoundrel".startswith(s) for s in lexicon.stems)
    rows = score_documents(df, lexicon).collect()
    assert len(rows) == len(docs)
    truth = dict(labels) | {None: 0, 1000: 0, 1001: 0, 1002: 1}
    assert all((r.score >= 0.3) == bool(truth[r.doc_id]) for r in rows)
    assert learn_lexicon(df.limit(0), known) == learn_lexicon(df, known.limit(0)) == Lexicon()


def test_terms_of_a_rare_topic_are_learned_and_words_of_copies_are_not(spark):
    # Made-up texts: 2% of the toxic ones have a term of their own, and 30 others are copies of one text.
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    copied, docs = rng.choices(words, k=60) + ["zzyzx", "wretch"], []
    for i in range(4000):
        text = rng.choices(words, k=30)
        if i < 1000:
            text = [*copied[:i], "new", *copied[i + 1:]] if i < 30 else [*text, "scoundrel" if i < 50 else "wretch"]
        docs.append((i, " ".join(text), int(i < 1000)))
    df = spark.createDataFrame(docs, "doc_id long, text string, toxic int")
    lexicon = learn_lexicon(df.drop("toxic"), df.drop("text"))
    automaton = TermAutomaton(lexicon)
    assert automaton["scoundrel"] > 0.5 and automaton["wretch"] > 0.5
    assert not automaton["zzyzx"]
