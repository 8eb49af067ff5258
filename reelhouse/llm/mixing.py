"""Mix sources to target weights with whole blocks of words.

Every source gets a share by weight, at most ``max_repeats`` times its own words; what a full
source cannot use goes to the others by weight.  A source's documents, in a seeded order, are cut
into blocks of equal length.  Blocks are awarded by highest quotients (Sainte-Lague: the target
divided by 1, 3, 5, ...), shard after shard, which gives every shard an integer quota of each
source.  The awarded blocks are taken in the seeded order, starting over when a source repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.text import word_count
from reelhouse.session import ensure_checkpoint_dir

BUCKETS = 1024


def source_targets(totals: DataFrame, weights: tuple[int, ...], share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` to a table of ``source_key, source_size`` (a row per source).

    A target is ``min(max_repeats * source_size, level * weight)``, with the one level at which
    the targets add up to ``share`` of all words.  Sorted by the level at which each is full, the
    sources before the sought level are full and the rest divide what is left.
    """
    by_name = Window.orderBy("source_key")
    whole = Window.partitionBy(F.lit(1))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_level = Window.orderBy("full_at", "source_key")
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(0, Window.unboundedFollowing)
    return (totals
            .withColumn("weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
            .withColumn("limit", F.col("source_size").cast("double") * max_repeats)
            .withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("wanted", F.sum("source_size").over(whole) * F.lit(float(share)))
            .withColumn("level", (F.col("wanted") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
                        / F.sum("weight").over(onwards))
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level")))
                        .over(whole)["level"])
            .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
            .select("source_key", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2,
                shards: int = 16, block_words: int = 256, seed: int = 7) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken, pieces``.

    ``pieces`` lists what the mix takes of the document: ``shard``, ``first_word`` and ``words``;
    a repeated piece is listed again.  ``taken`` adds them up.  Sources are weighted in code-point
    order, a null source last.  Sources shorter than 64 blocks use shorter blocks, so that small
    targets are met as closely.  Null and blank texts have size 0 and nothing is taken of them.
    The order depends on ``seed``, id and text only, so reruns agree; rows with the same id are
    separate documents.  An empty table gives no rows; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = (docs.select("doc_id", F.coalesce(F.concat(F.lit("a"), "source"), F.lit("b")).alias("source_key"),
                        word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash"))
            .withColumn("place", F.xxhash64("doc_id", F.lit(seed)))
            .withColumn("bucket", F.pmod("place", F.lit(BUCKETS)))
            .checkpoint())
    buckets = rows.groupBy("source_key", "bucket").agg(F.sum("size").alias("bucket_size"))
    before = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select("source_key", "bucket", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)).alias("offset"))
    targets = source_targets(buckets.groupBy("source_key").agg(F.sum("bucket_size").alias("source_size")),
                             weights, share, max_repeats)
    quotas = (targets
              .withColumn("block", F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(F.col("source_size") / 64))).cast("long"))
              .withColumn("blocks", F.ceil(F.col("source_size") / F.col("block")))
              .withColumn("goal", F.col("target") / F.col("block"))
              .withColumn("awarded", F.floor(F.col("goal") + 0.5)))
    inside = (Window.partitionBy("source_key", "bucket").orderBy("place", "doc_id", "text_hash", "size")
              .rowsBetween(Window.unboundedPreceding, 0))
    placed = (rows.join(offsets, ["source_key", "bucket"])
              .withColumn("start", F.col("offset") + F.sum("size").over(inside) - F.col("size"))
              .join(quotas, "source_key"))
    pieces = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), _pieces_of_pass(shards)))
    return (placed
            .withColumn("pieces", F.when(F.col("size") > 0, pieces))
            .withColumn("taken", F.coalesce(F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["words"]), F.lit(0)))
            .select("doc_id", "size", "source_size", "target", F.col("taken").cast("long").alias("taken"), "pieces"))


def _pieces_of_pass(shards: int):
    """The awarded pieces of a document in one pass over its source."""
    start, end, block = F.col("start"), F.col("start") + F.col("size"), F.col("block")

    def pieces(nth: Column) -> Column:
        def piece(b: Column) -> Column:
            first = F.greatest(start, b * block)
            seat = nth * F.col("blocks") + b
            # Seats up to shard h are those with a quotient of at least shards / (2 h).
            shard = F.ceil((seat + 0.5) * shards / F.col("goal")) - 1
            return F.struct(F.least(shard, F.lit(shards - 1)).cast("int").alias("shard"),
                            (first - start).cast("long").alias("first_word"),
                            (F.least(end, (b + 1) * block) - first).cast("long").alias("words"))

        touched = F.sequence(F.floor(start / block), F.floor((end - 1) / block))
        return F.transform(F.filter(touched, lambda b: nth * F.col("blocks") + b < F.col("awarded")), piece)

    return pieces
