"""Exact join of near-duplicate documents by the Jaccard similarity of their word shingles.

Similar sets share one of their first few tokens in any common order (the prefix).  Here rare
tokens come first and frequent ones, which many documents share in passages or in large groups of
copies, come last.  Rare tokens in a prefix are indexed one by one.  Where a prefix reaches into
the frequent class it is extended by one token, similar sets then share two of them, and pairs of
frequent tokens are indexed instead.  A set with too many such pairs is indexed by its single
frequent tokens and compared with all sets that have one of these.

Sets that share an index entry are candidates.  Small parity maps of the sets show for most of them
that too many tokens differ; the rest are compared in full.  First every set is
compared with one leader per entry, the one with most frequent tokens (an original has more of them
than its changed copies), which joins large groups of copies by a number of comparisons
in proportion to the index.  Then all candidates that are still in different groups are compared:
pairs that share a rare entry one by one, and those that share frequent tokens by their parity
maps in blocks, where of two sets of similar size at least one is outside the largest group and asks.  No link
between groups is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.components import smallest_reachable
from reelhouse.llm.joins import small_or_shuffled, stored
from reelhouse.llm.workers import give_back
from reelhouse.llm.shingles import least_difference, mix, parity_map, set_hash, shingle_sets

#: Sets that make a token frequent; tokens are told apart by so many leading bits.
FREQUENT, CLASS_BITS = 16, 24
#: Frequent tokens in a prefix up to which their pairs are indexed.
PAIRED = 12
SINGLE, LIGHT, HEAVY = 0, 1, 2
TOKENS = 5_000_000  # counted at once
SLICE = 500  # documents whose index entries are held at once
MEMBERS = 500  # sets that are compared with a leader in one group
BLOCK = 20_000  # sets whose parity maps meet in one group


def _describe(width: int):
    """``doc_id, n_shingles, node, map`` of each document (``node`` names its set), and ``token, uses``
    of tokens that several distinct sets of a few thousand share."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_shingles", "node", "map", "token", "uses"]
        distinct, few, many = set(), [], []

        def shared() -> pa.RecordBatch:
            tokens = np.concatenate([np.zeros(0, np.uint64), *many, *few])
            for kept in (distinct, few, many):
                kept.clear()
            tokens.sort()
            found, uses = np.unique(tokens[1:][tokens[1:] == tokens[:-1]], return_counts=True)
            none = pa.nulls(len(found), pa.int64())
            return pa.RecordBatch.from_arrays([none, none, none, pa.nulls(len(none), pa.binary()), pa.array(found.view(np.int64)),
                                               pa.array(uses.astype(np.int64) + 1)], names)

        for batch in batches:
            sizes, nodes, maps = [], [], []
            for tokens in shingle_sets(batch.column(1), width):
                sizes.append(len(tokens))
                nodes.append(set_hash(tokens) if len(tokens) else None)
                maps.append(parity_map(tokens))
                if nodes[-1] not in distinct:
                    distinct.add(nodes[-1])
                    few.append(tokens)
                if len(few) == SLICE:  # one large array is given back to the system, many small ones aren't
                    many.append(np.concatenate(few))
                    few.clear()
            none = pa.nulls(len(batch), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                                              pa.array(maps, pa.binary()), none, none], names)
            if sum(map(len, many)) > TOKENS:
                yield shared()
        yield shared()
        give_back()

    return describe


def _frequent_classes(shared: DataFrame) -> bytes:
    """A bit for each class of tokens (by leading bits), set if one of them is frequent: 2 MB at any size of input."""
    slot = F.shiftrightunsigned("token", 64 - CLASS_BITS) + 1
    bits = (shared.groupBy("token").agg(F.sum("uses").alias("uses")).where(F.col("uses") >= FREQUENT)
            .groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")))
    found = bytearray(2**CLASS_BITS // 8)
    for row in bits.collect():
        found[(row.part - 1) * 4096:row.part * 4096] = row.bits
    return bytes(found)


def is_frequent(tokens: np.ndarray, classes: np.ndarray) -> np.ndarray:
    slot = tokens >> np.uint64(64 - CLASS_BITS)
    return (classes[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & np.uint8(1)).astype(bool)


def signatures(tokens: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Index entries of a set: those of kind ``SINGLE``, then its single frequent tokens and their kind."""
    prefix = len(tokens) + percent * len(tokens) // -100 + 1
    rare = tokens[~frequent][:prefix]
    if len(rare) == prefix:
        return rare, tokens[:0], LIGHT
    common = tokens[frequent][:prefix + 1 - len(rare)]
    if not 2 <= len(common) <= PAIRED:
        return rare, common, HEAVY
    i, j = np.triu_indices(len(common), 1)
    pairs = mix(common[i] * np.uint64(3) + mix(common[j]))
    return np.concatenate([rare, pairs]), common, LIGHT


def _index(width: int, percent: int, shared_classes):
    """``signature, node, size, kind, common``: the number of shingles, and how many of a thousand are frequent."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, done = np.frombuffer(shared_classes.value, np.uint8), set()
        for batch in (b.slice(i, SLICE) for b in batches for i in range(0, len(b), SLICE)):
            entries, nodes, sizes, kinds, commons, lengths = [], [], [], [], [], []
            for tokens in shingle_sets(batch.column(0), width):
                if not len(tokens) or (node := set_hash(tokens)) in done:
                    continue
                done.add(node)
                frequent = is_frequent(tokens, classes)
                single, common, kind = signatures(tokens, frequent, percent)
                for part, k in ((single, SINGLE), (common, kind)):
                    entries.append(part)
                    lengths.append(len(part))
                    nodes.append(node)
                    sizes.append(len(tokens))
                    kinds.append(k)
                    commons.append(1000 * int(frequent.sum()) // len(tokens))
            if entries:
                spread = lambda x, kind: pa.array(np.repeat(np.array(x, kind), lengths))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(entries).view(np.int64)), spread(nodes, np.int64), spread(sizes, np.int32),
                                                  spread(kinds, np.int32), spread(commons, np.int32)],
                                                 ["signature", "node", "size", "kind", "common"])
        give_back()

    return index


def _sets(width: int):
    """``node, tokens`` of each document, the tokens as bytes."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {set_hash(t): t.tobytes() for t in shingle_sets(batch.column(0), width) if len(t)}
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())], ["node", "tokens"])
        give_back()

    return sets


def _comparable(percent: int, a: str, b: str) -> Column:
    """Sizes near enough for the similarity."""
    return (F.col(a).cast("long") * 100 >= F.col(b).cast("long") * percent) & (F.col(b).cast("long") * 100 >= F.col(a).cast("long") * percent)


def _near_enough(percent: int):
    """Leave out pairs whose parity maps differ too much for the similarity."""
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, size, maps_a, maps_b = batch.columns
            keep = [least_difference(x.as_py(), y.as_py()) * (100 + percent) <= (100 - percent) * n
                    for x, y, n in zip(maps_a, maps_b, size.to_pylist())]
            yield pa.RecordBatch.from_arrays([a, b], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return near


def _meet(percent: int):
    def meet(rows: pa.Table) -> pa.Table:
        """Pairs of an asking and another set in different groups whose parity maps are near enough."""
        asks = np.asarray(rows["asks"])
        node, found, size = (rows[c].to_numpy() for c in ("node", "found", "size"))
        maps = [np.frombuffer(m.as_py(), np.uint64) for m in rows["map"]]
        lengths, pairs = np.array([len(m) for m in maps]), [np.zeros((0, 2), np.int64)]
        for length in np.unique(lengths):
            # Sets of comparable size have maps of the same length or of lengths next to each other.
            near = np.flatnonzero((lengths == length) | (lengths == 2 * length))
            folded = np.stack([maps[i] if lengths[i] == length else maps[i][:length] ^ maps[i][length:] for i in near])
            others = np.flatnonzero(~asks[near])
            for i in np.flatnonzero(asks[near]):
                here = others if lengths[near[i]] == length else others[lengths[near[others]] == length]
                differ = np.bitwise_count(folded[here] ^ folded[i]).sum(axis=1, dtype=np.int64)
                x, y = near[i], near[here]
                keep = (differ * (100 + percent) <= (100 - percent) * (size[y] + size[x])) & (found[y] != found[x])
                pairs.append(np.stack([np.minimum(node[y[keep]], node[x]), np.maximum(node[y[keep]], node[x])], axis=1))
        pairs = np.unique(np.concatenate(pairs), axis=0)
        return pa.table([pairs[:, 0], pairs[:, 1]], ["a", "b"])

    return meet


def _apart_in_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of ``sets`` (``node, found, size, map``) in different groups that may be similar.

    Sets are dealt by size class and ask all sets of their own and the neighbouring classes.  Only
    the largest group of both classes together doesn't ask from one to the other: of two sets in
    different groups at least one asks.  Both sides come in blocks of bounded size.
    """
    sets = sets.withColumn("class", F.floor(F.log(F.col("size").cast("double")) / math.log(100 / percent)).cast("int"))
    # Classes c and c + 1 meet under the number 2 c + 1, class c meets itself under 2 c.
    meetings = F.explode(F.array(*[F.struct((2 * F.col("class") + i).alias("meeting"), (F.col("class") + i).alias("to")) for i in (-1, 0, 1)]))
    largest = (sets.groupBy("class", "found").count().select("found", "count", meetings.alias("m")).groupBy("m.meeting", "found").agg(F.sum("count").alias("count"))
               .groupBy("meeting").agg(F.max_by("found", F.struct("count", "found")).alias("largest")))
    fields = ["node", "found", "size", "map"]
    asking_to = (sets.select(*fields, meetings.alias("m")).select(*fields, "m.*")
                 .join(F.broadcast(largest), "meeting").where(F.col("found") != F.col("largest")))  # three rows per size class
    total, asking = sets.count(), asking_to.select("node").distinct().count()
    deal = lambda n: F.pmod(F.xxhash64("node"), F.lit(-(-n // BLOCK) or 1)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit((-(-n // BLOCK) or 1) - 1)))
    others = sets.select("class", deal(total).alias("block"), every(asking).alias("asking"), F.lit(False).alias("asks"), *fields)
    asked = asking_to.select(F.col("to").alias("class"), every(total).alias("block"), deal(asking).alias("asking"), F.lit(True).alias("asks"), *fields)
    return others.union(asked).groupBy("class", "block", "asking").applyInArrow(_meet(percent), "a long, b long")


def _compare(percent: int):
    def compare(rows: pa.Table) -> pa.Table:
        """The pairs of a leader ``a`` and a member ``b`` whose sets are similar."""
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in rows["tokens"]]
        leaders, members, found = {}, [], []
        for a, b, tokens in zip(rows["a"].to_pylist(), rows["b"].to_pylist(), sets):
            if b is None:
                leaders[a] = tokens
            else:
                members.append((a, b, tokens))
        for a, b, tokens in members:
            both = len(np.intersect1d(leaders[a], tokens, assume_unique=True))
            if 100 * both >= percent * (len(leaders[a]) + len(tokens) - both):
                found.append((a, b))
        return pa.table([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return compare


def _similar_pairs(pairs: DataFrame, docs: DataFrame, holders: DataFrame, width: int, percent: int) -> DataFrame:
    """Of ``pairs`` (``a, b``: nodes) those with similar sets.  holders: ``node, doc_id, size, map``, with a document that has the set."""
    side = lambda x: holders.select(F.col("node").alias(x), F.col("size").alias(f"size_{x}"), F.col("map").alias(f"map_{x}"))
    pairs = stored(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", F.col("size_a") + F.col("size_b"), "map_a", "map_b")
             .mapInArrow(_near_enough(percent), "a long, b long"))
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = small_or_shuffled(holders.join(nodes, "node").select(F.col("doc_id").alias("holder")).distinct())
    sets = stored(docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("holder"))).select("text").mapInArrow(_sets(width), "node long, tokens binary")
            .groupBy("node").agg(F.first("tokens").alias("tokens")))
    # A leader with many members is compared with them in several groups; leaders with few share one.
    members = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / MEMBERS).cast("int").alias("parts"))
    groups = max(1, pairs.count() // MEMBERS)
    dealt = (pairs.join(members, "a").withColumn("part", F.pmod(F.xxhash64("b"), F.col("parts")))
             .select("a", "b", F.pmod(F.xxhash64("a", "part"), F.lit(groups)).alias("group")))
    rows = dealt.join(sets, dealt.b == sets.node).select("group", "a", "b", "tokens").union(
        dealt.select("group", "a").distinct().join(sets, F.col("a") == sets.node).select("group", "a", F.lit(None).cast("long").alias("b"), "tokens"))
    return stored(rows.groupBy("group").applyInArrow(_compare(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``percent`` / 100.  ``component_id`` is the smallest id that links reach.  A text with
    fewer words has one shingle; null and blank texts have none and are linked with nothing.
    Repeated rows are documents of their own with the same component; a null id has the component
    of its group or, alone, none.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    fields = "doc_id long, n_shingles long, node long, map binary, token long, uses long"
    described = stored(docs.mapInArrow(_describe(width), fields))
    rows = described.where("n_shingles is not null").select("doc_id", "n_shingles", "node")
    holders = described.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("map").alias("map"))
    classes = spark.sparkContext.broadcast(_frequent_classes(described.where("token is not null")))

    entry = Window.partitionBy("signature")
    index = stored(docs.select("text").mapInArrow(_index(width, percent, classes), "signature long, node long, size int, kind int, common int")
             .withColumn("shared", F.min("node").over(entry) < F.max("node").over(entry))
             .withColumn("leader", F.max(F.struct("kind", "common", "node", "size")).over(entry))
             .where(F.col("shared") & ((F.col("kind") == SINGLE) | (F.col("leader.kind") == HEAVY)))
             .select("signature", "node", "size", "kind", "leader"))
    led = (index.where((F.col("node") != F.col("leader.node")) & _comparable(percent, "size", "leader.size"))
           .select(F.col("leader.node").alias("a"), F.col("node").alias("b")).distinct())
    links = _similar_pairs(led, docs, holders, width, percent)

    groups = smallest_reachable(links).withColumnRenamed("component", "found")
    grouped = stored(index.drop("leader").join(small_or_shuffled(groups), "node", "left").withColumn("found", F.coalesce("found", "node"))
               .withColumn("apart", F.min("found").over(entry) < F.max("found").over(entry)).where("apart")
               .select("signature", "node", "size", "kind", "found").distinct())
    rare = grouped.where(F.col("kind") == SINGLE)
    side = lambda s: rare.select("signature", *(F.col(c).alias(f"{c}_{s}") for c in ("node", "size", "found")))
    apart = (side("a").join(side("b"), "signature")
             .where((F.col("node_a") < F.col("node_b")) & (F.col("found_a") != F.col("found_b")) & _comparable(percent, "size_a", "size_b"))
             .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))
    common = grouped.where(F.col("kind") != SINGLE).select("node", "found").distinct().join(holders.select("node", "size", "map"), "node")
    apart = apart.union(_apart_in_blocks(stored(common), percent)).distinct()
    links = links.union(_similar_pairs(apart, docs, holders, width, percent))

    component = small_or_shuffled(smallest_reachable(links))
    placed = rows.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = (placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("component", "first"))
    return placed.join(small_or_shuffled(first), "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))
