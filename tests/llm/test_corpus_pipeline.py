import os

from pyspark.sql import functions as F

import corpus_pipeline
from reelhouse.llm.mixing import mix_sources
from reelhouse.llm.text import first_words, word_count


def test_mixed_texts_have_the_words_that_the_mix_takes(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    # Names that the stages use themselves.
    docs = (spark.read.parquet(f"{root}/documents.parquet")
            .selectExpr("*", "1 as size", "2 as words", "3 as times", "4 as secrets", "5 as `a.b`"))
    mixed = corpus_pipeline.mixed_sources(spark, corpus_pipeline.without_secrets(spark, docs, root), root)
    assert mixed.dtypes == docs.dtypes
    assert mixed.where("size <> 1 or words <> 2 or times <> 3 or secrets <> 4 or `a.b` <> 5 or n_chars <> char_length(text)").count() == 0
    got = {r.source: r.words for r in mixed.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("words")).collect()}
    planned = mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(F.max("target").alias("target"))
    for row in planned.collect():
        assert abs(got[row.source] - row.target) <= 0.03 * row.target


def test_first_words(spark):
    text = " one\t two\n\nthree  "
    df = spark.createDataFrame([(text, n) for n in range(1, 5)], "text string, n int")
    got = df.select(first_words(F.col("text"), word_count(F.col("text")), F.col("n")).alias("t")).collect()
    assert [r.t for r in got] == ["one", "one\t two", text, text]


def test_stages_on_given_and_odd_tables(spark, scratch_dir):
    for name in ("sf0.001", "odd"):
        root = os.path.join(os.environ["TEST_DATA_DIR"], name)
        docs = spark.read.parquet(f"{root}/documents.parquet")
        columns, counts = docs.dtypes, [docs.count()]
        for stage, function in corpus_pipeline.STAGES:
            path = os.path.join(scratch_dir, name, stage)
            function(spark, docs, root).write.parquet(path)
            docs = spark.read.parquet(path)
            counts.append(docs.count())
            if stage != "tokens":
                assert docs.dtypes == columns
        assert counts[0] >= counts[1] > counts[2] == counts[3] > 0
        assert counts[4] == counts[5] > counts[3]


def test_copies_secrets_and_empty_tables(spark, scratch_dir):
    # Made-up texts and credentials.
    root = os.path.join(scratch_dir, "own")
    text = "a plain text about nothing in particular that two sites carry"
    rows = [(1, text, "en", "s", 5), (2, text.upper(), "en", "t", 5), (3, "token=abcdefabcdef0123", "en", "t", 5), (3, "token=abcdefabcdef0123", "en", "t", 5),
            (None, "no id here", None, None, None), (4, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    got = corpus_pipeline.run(spark, root).collect()
    assert {r.doc_id for r in got} == {1, 3, None}
    for _, function in corpus_pipeline.STAGES:
        assert function(spark, docs.limit(0), root).count() == 0
