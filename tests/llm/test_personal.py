import hashlib
import random
import re

from pyspark.sql import functions as F

from reelhouse.llm import jobs
from reelhouse.llm.personal import find_personal_data

KINDS = ["email", "ip", "card", "phone"]


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def by_hand(text):
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern in (("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if 12 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15:
                found.append((kind, m))
    return sorted(((m.start(), KINDS.index(k), k, m.end()) for k, m in found))


# Everything in these texts is made up for the test.
TEXTS = [
    None, "", "write to a.b+c@mail.example.com, or x@y", "a@b.com_x@y.zz.@q.w a@b..c é🙂 d@e-f.g-", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.255.0 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111  1111", "79927398713 0000000000000000000 00000000000000000000", "+1 (243) 555-5526 +12345678 ++49 30 1234567.",
    "4929348385146306 7536784127813050 12", "9" * 3000 + ".1.1.1", "1 " * 20000 + "x", "a" * 3000, "a@" + "b." * 20000, "5" * 3000 + " +" + "1" * 20, "+1" + " " * 30000,
]


def test_forms_equal_a_direct_search(spark):
    rng = random.Random(1)
    pieces = ["a", "@", ".", "b.c", "1", "12", "+", "-", " ", "(", ")", "411111111111", "1111", "é", "x@y.z", "255", "+49", "🙂", "\n"]
    texts = TEXTS + ["".join(rng.choices(pieces, k=40)) for _ in range(600)]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, texts[2], 1)] * 2, "doc_id long, text string, by_form int")
    rows = find_personal_data(df.withColumn("doc", F.lit(1))).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        assert [tuple(s) for s in r.by_form] == by_hand(r.text or "")
        assert r.by_context == []
    assert {s.kind for r in rows for s in r.by_form} == set(KINDS)
    assert find_personal_data(df.limit(0)).count() == 0


def test_long_runs_take_no_longer(spark):
    df = spark.createDataFrame([(1, "a" * 1_000_000), (2, "7" * 1_000_000), (3, "1.2 " * 250_000)], "doc_id long, text string")
    assert [r.by_form for r in find_personal_data(df).collect()] == [[], [], []]


def test_words_before_known_numbers_find_others(spark, scratch_dir):
    # Made-up numbers: "phone:" stands before known ones, "fax" only before those that follow "phone:" elsewhere.
    number = lambda i: f"555-0{i:03d}77"
    texts = [f"text {i} phone: +1 (243) 555-{5500 + i} the {7000000 + i} end" for i in range(12)]
    texts += [f"Phone: {number(i)} and the fax {number(i)}" for i in range(8)]
    texts += ["é fax 555-099999", "the 555-099999 the", "phone: none", "invoice 20240101", "phone: 12"] + ["the cat and the dog"] * 5
    texts += ["copied +1 (243) 555-5526 text"] * 40 + ["copied 1234567"]  # one number only, however often
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, texts[12]), (0, texts[0])], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    rows = jobs.personal_spans(spark, scratch_dir).collect()
    assert len(rows) == len(texts) + 2
    added = {}
    for r in rows:
        text = texts[12 if r.doc_id is None else r.doc_id]
        base = by_hand(text)
        join = lambda spans: ",".join(f"{k}:{a}:{b}" for a, _, k, b in spans)
        assert r.base_sha256 == hashlib.sha256(join(base).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[2] == k for s in base) for k in KINDS]
        spans = [s.split(":") for s in r.spans.split(",") if s]
        assert {x for x in join(base).split(",") if x} <= set(r.spans.split(","))
        added[r.doc_id] = [text[int(a):int(b)] for k, a, b in spans if f"{k}:{a}:{b}" not in join(base).split(",")]
    want = {i: [] for i in range(len(texts))} | {12 + i: [number(i)] * 2 for i in range(8)} | {20: ["555-099999"], None: [number(0)] * 2}
    assert added == want
