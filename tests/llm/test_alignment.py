import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from reelhouse.llm import jobs
from reelhouse.llm.alignment import TokenizerPair, align_documents, coalesce
from reelhouse.llm.bpe import byte_characters

tokenizers = pytest.importorskip("tokenizers")
sentencepiece = pytest.importorskip("sentencepiece")


def by_hand(texts):
    """Tokens, groups and links of each text, found byte by byte."""
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    to_byte = byte_characters()
    out = []
    for text in texts:
        whole = f" {text or ''}".encode()
        a = first.encode(whole.decode(), add_special_tokens=False).ids
        b = second.encode(text or "")
        a_bytes = [bytes(to_byte[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(second.id_to_piece, b))]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            out.append(([], []))
            continue
        ends = [dict(zip(np.cumsum([len(t) for t in side]).tolist(), ids)) for side, ids in ((a_bytes, a), (b_bytes, b))]
        groups, now = [], ([], [])
        for at in range(1, len(whole) + 1):
            for side in (0, 1):
                if at in ends[side]:
                    now[side].append(ends[side][at])
            if at in ends[0] and at in ends[1]:
                groups.append(now)
                now = ([], [])
        out.append((groups, [(ends[0][at], ends[1][at]) for at in ends[0] if at in ends[1]]))
    return out


TEXTS = ["Hello world, unbelievable tokenization", None, "", " ", "a ▁ b", "<|endoftext|> <s> <0x41> </s>", "é🙂日本 ñandú\t\t\n  x",
         "the the the", "the the the", "\x00\x85\x1c", " leading", "x" * 3000, "ab" + " " * 60000 + "c", "word 12345 " * 20000]


def test_digests_equal_those_found_byte_by_byte(spark, scratch_dir):
    rows = [(i % 12 or None, t, 1) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, links int").write.parquet(f"{scratch_dir}/documents.parquet")
    found = by_hand(TEXTS)
    counts = Counter(pair for _, links in found for pair in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    want = []
    for (doc_id, _, _), (groups, links) in zip(rows, found):
        spelled = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        want.append((doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                     sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links),
                     hashlib.sha256(spelled.encode()).hexdigest() if groups else ""))
    got = jobs.token_alignment(spark, scratch_dir)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert sum(n > 0 for _, n, *_ in want) == 11


def test_empty_table_and_token_lists(spark, scratch_dir):
    empty = spark.createDataFrame([], "doc_id long, text string")
    empty.write.parquet(f"{scratch_dir}/documents.parquet")
    assert jobs.token_alignment(spark, scratch_dir).count() == 0
    folder = os.environ["TOKENIZER_DIR"]
    row = align_documents(spark.createDataFrame([(1, "unbelievable")], "doc_id long, text string"), jobs.tokenizer_definition(),
                          open(f"{folder}/piece_bpe_32k.model", "rb").read()).first()
    assert row.groups.count("|") == row.groups.count(";") + 1 == len(row.links)


def test_parts_that_were_met_before_change_nothing():
    folder = os.environ["TOKENIZER_DIR"]
    pair = TokenizerPair(jobs.tokenizer_definition(), open(f"{folder}/piece_bpe_32k.model", "rb").read())
    rng = random.Random(3)
    pieces = ["a", "word", " ", "  ", "\n", "\t", "\xa0", "\x1c", "é", "日本", "🙂", "'s", ".", "12", "the", "▁", "\u3000", "ﬁ", "e\u0301", "<s>", "-"]
    texts = ["".join(rng.choices(pieces, weights=[3 if p == " " else 1 if p != "▁" else 0.05 for p in pieces], k=rng.randint(1, 30))) for _ in range(1500)]
    for text, x, (groups, _) in zip(texts, pair.align(texts), by_hand(texts)):
        assert (x.groups if x else "") == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups), repr(text)


def test_overlaps_cover_every_byte():
    rng = np.random.default_rng(2)
    for _ in range(200):
        cuts = [np.append(np.flatnonzero(rng.random(40) < p) + 1, 41) for p in rng.random(2)]
        sizes = [np.diff(c, prepend=0) for c in cuts]
        x = coalesce(np.arange(len(cuts[0])), np.arange(len(cuts[1])), *sizes)
        owner = [np.repeat(np.arange(len(s)), s) for s in sizes]
        assert sorted(zip(x.left.tolist(), x.right.tolist())) == sorted(set(zip(*(o.tolist() for o in owner))))
        assert x.a_group[-1] + 1 == len(set(cuts[0].tolist()) & set(cuts[1].tolist())) == x.together.sum()
