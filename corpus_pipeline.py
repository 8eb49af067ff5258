"""From raw documents to training tokens, in five stages.

Toxic documents go, one document of each group of near duplicates stays, secrets are masked, the
sources are mixed to their target weights, and the texts are encoded.  Every stage works on all
documents that the one before kept; the first four return the columns of the input table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.bpe import encode_documents
from reelhouse.llm.jaccard import near_duplicates
from reelhouse.llm.jobs import held_out, read_table, tokenizer_definition
from reelhouse.llm.joins import small_or_shuffled
from reelhouse.llm.mixing import mix_sources
from reelhouse.llm.secrets import redact
from reelhouse.llm.text import first_words, quoted, word_count
from reelhouse.llm.toxicity import drop_toxic, learn_lexicon
from reelhouse.session import job_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity score does not reject."""
    return drop_toxic(docs, learn_lexicon(docs, read_table(spark, sf_dir, "labels").where(~held_out())))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group; documents without words or id all stay.

    Of rows that repeat an id one stays.
    """
    groups = near_duplicates(docs).where("doc_id is not null").groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"), F.count(F.lit(1)).alias("rows"))
    dropped = small_or_shuffled(groups.where("component_id <> doc_id").select("doc_id"))
    repeated = small_or_shuffled(groups.where("component_id = doc_id and rows > 1").select("doc_id"))
    kept = docs.join(dropped, "doc_id", "left_anti")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def counted(docs: DataFrame) -> DataFrame:
    """``docs`` with the lengths of its present texts, if it has a column for them."""
    return docs.withColumns({c: F.char_length("text").cast("long") for c in docs.columns if c == "n_chars"})


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return counted(redact(docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix takes it; the last copy ends where the mix stops taking words.

    A mix takes a source's documents from their first word on, so what it takes of a document are
    whole copies and the beginning of one more.  Rows without id, or with the same one, share evenly
    what is taken of them together.
    """
    taken = (mix_sources(docs).where("taken > 0").groupBy("doc_id")
             .agg((F.sum("taken") / F.sum("size")).alias("times")))
    rows = docs.select(F.struct(*map(quoted, docs.columns)).alias("document"), word_count(F.col("text")).alias("size"))
    words = F.round(F.col("times") * F.col("size")).cast("long")
    copies = (rows.join(small_or_shuffled(taken), F.col("document.doc_id").eqNullSafe(F.col("doc_id")))
              .withColumn("words", words).where("words > 0")
              .withColumn("before", F.explode(F.sequence(F.lit(0).cast("long"), F.col("words") - 1, F.col("size")))))
    text = first_words(F.col("document.text"), F.col("size"), F.col("words") - F.col("before"))
    return counted(copies.select(*[text.alias(c) if c == "text" else F.col("document").getField(c).alias(c) for c in docs.columns]))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, ids``: the token ids of every text."""
    return encode_documents(docs, tokenizer_definition())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("source_mix", mixed_sources),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``; each stage's result is stored for the next."""
    folder = job_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
