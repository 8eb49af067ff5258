import os
import random

import pytest

from reelhouse.llm.bpe import MergeAutomaton, decode_documents, encode_documents

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_paths_equal_merging_by_rank(path):
    automaton, other = MergeAutomaton(open(path).read()), tokenizers.Tokenizer.from_file(path)
    parts = ["a", "aa", " ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", " ", "​", "é", "ß", "日本", "🙂", "'s", "'S", "0",
             "١", "²", "the", " the", "ation", "<|endoftext|>", "<|endoftext", "-", "--", "=", "____", "\x00", "﻿", "ing"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(5000)] + ["a" * 5000, "ab" * 3000, " " * 3000, "=" * 4001]
    for text in texts:
        ids = other.encode(text, add_special_tokens=False).ids
        assert automaton.encode(text) == ids
        assert automaton.decode(ids) == text


def test_documents_round_trip(spark, path):
    texts = ["Hello world", None, "", "é🙂 " * 30000, "Hello world"]
    df = spark.createDataFrame([(i % 4 or None, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, ids int")
    definition = open(path).read()
    back = decode_documents(encode_documents(df, definition), definition)
    assert sorted(((r.doc_id, r.text) for r in back.collect()), key=repr) == sorted(((i % 4 or None, t or "") for i, t in enumerate(texts)), key=repr)
    assert encode_documents(df.limit(0), definition).count() == 0
