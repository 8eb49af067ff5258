"""Jobs ``(spark, root) -> DataFrame`` over the text, page and vector tables below ``root``."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.alignment import Groups, link_array, map_aligned, score_links
from reelhouse.llm.bpe import map_encoded
from reelhouse.llm.html_text import extract_text
from reelhouse.llm.jaccard import near_duplicates
from reelhouse.llm.mixing import mix_sources
from reelhouse.llm.personal import FORMS, find_personal_data
from reelhouse.llm.secrets import find_secrets
from reelhouse.llm.sharding import shard_by_bytes
from reelhouse.llm.topk import top_scores
from reelhouse.llm.toxicity import learn_lexicon, score_documents
from reelhouse.llm.vector_links import link_vectors
from reelhouse.llm.warc import read_archives, write_archives
from reelhouse.llm.workers import ship_library
from reelhouse.session import job_folder


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table below ``root``.  Texts are long, so the session hands Python fewer rows at a time than usual."""
    ship_library(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 contiguous shards of nearly equal bytes."""
    return shard_by_bytes(read_table(spark, root, "documents"), shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to WARC archives, and what reading them back gives for each."""
    folder = job_folder(spark, "archives")
    write_archives(read_table(spark, root, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of the credentials in every document."""
    found = find_secrets(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spans = _span_list(F.col("secrets"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(spans.cast("binary"), 256).alias("base_sha256"), spans.alias("spans"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of all sources at weights 5, 2, 1 takes from every document."""
    return mix_sources(read_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def tokenizer_definition(path: str | None = None) -> str:
    """The content of a byte-level BPE tokenizer file, by default of the one in the folder that the
    environment variable ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_digests(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    return map_encoded(
        read_table(spark, root, "documents"), tokenizer_definition(tokenizer),
        lambda automaton, _, ids: (len(ids), sha(",".join(map(str, ids))), sha(automaton.decode(ids))),
        [("n_tokens", "long", pa.int64()), ("ids_sha256", "string", pa.string()), ("decoded_sha256", "string", pa.string())])


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 best-scoring other vectors for every fiftieth vector id."""
    return top_scores(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors with the same label whose cosines of 0.93 and more link them."""
    return link_vectors(read_table(spark, root, "embeddings"), least=0.93)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a quarter of all ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from labels that are not held out."""
    docs = read_table(spark, root, "documents")
    lexicon = learn_lexicon(docs, read_table(spark, root, "labels").where(~held_out()))
    return score_documents(docs, lexicon).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that similarities of 0.75 and more between their five-word shingles link."""
    return near_duplicates(read_table(spark, root, "documents"))


def token_alignment(spark: SparkSession, root: str, tokenizer: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers fall together in every document, and how usual its pairs are."""
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()

    def digest(x: Groups | None) -> tuple:
        links = link_array(x)
        return (*x[:3], len(links), hashlib.sha256(x.groups.encode()).hexdigest(), links) if x else (0, 0, 0, 0, "", links)

    count = lambda name: (name, "long", pa.int64())
    aligned = map_aligned(read_table(spark, root, "documents"), tokenizer_definition(tokenizer), model, digest,
                          [*map(count, ("n_a", "n_b", "n_groups", "n_links")), ("groups_sha256", "string", pa.string()),
                           ("links", "array<long>", pa.list_(pa.int64()))])
    return score_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Positions of the personal data in every document.  Counts and digest cover what was found by form."""
    found = find_personal_data(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("by_form", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(form.kind) for form in FORMS), F.sha2(_span_list(F.col("by_form")).cast("binary"), 256).alias("base_sha256"),
                        _span_list(F.array_sort(F.concat("by_form", "by_context"))).alias("spans"))
