import zlib

from reelhouse.llm.sharding import shard_by_bytes


def test_shards_are_contiguous_and_nearly_equal(spark):
    texts = {i: "ä" * (i * 37 % 50) for i in range(400)} | {400: None, 401: "x" * 900}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumnRenamed("text", "text")
    rows = sorted(shard_by_bytes(df.repartition(5), shards=7).collect())
    assert [r.doc_id for r in rows] == sorted(texts)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    totals = {s: sum(r.size for r in rows if r.shard == s) for s in range(7)}
    equal = sum(totals.values()) / 7
    assert all(abs(t - equal) <= 901 for t in totals.values())
    for s in range(7):
        assert [r.slot for r in rows if r.shard == s] == list(range(sum(r.shard == s for r in rows)))


def test_repeated_rows_null_ids_clashing_columns_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a", 5, 6)] * 3 + [(None, None, 5, 6)] * 2, "doc_id long, text string, shard int, part int")
    rows = shard_by_bytes(df, shards=2).collect()
    assert sorted((r.doc_id is None, r.size) for r in rows) == [(False, 2)] * 3 + [(True, 1)] * 2
    assert sorted((r.shard, r.slot) for r in rows) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]
    assert shard_by_bytes(df.limit(0)).count() == 0
