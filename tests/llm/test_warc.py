import base64
import hashlib
import os

from reelhouse.llm.warc import read_archives, write_archives


def test_round_trip_with_records_inside_payloads(spark, scratch_dir):
    inner = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    # Its length leads from inside the payload to the start of the next real record.
    leads_out = "<p>" + "WARC/1.1\r\nContent-Length: 0\r\n\r\n"
    pages = [(1, "http://a", "<p>é🙂</p>"), (2, "http://a/2", "<p>é🙂</p>"), (3, None, None), (4, "u\r\nX: y", ""),
             (5, "u", inner), (6, "u", inner * 3 + "tail"), (7, "u", leads_out), (8, "u", "WARC/1.1\r\n" * 5), (9, "u", "x\r\n\r\n"),
             (10, "u", "WARC/1.1\r\n"), (11, "u", "y" * 300_000), (None, "u", "<b>"), (None, "u", "<p>é🙂</p>"), (12, "u", "twice"), (12, "u", "twice")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    for parts in (1, 4):
        folder = os.path.join(scratch_dir, f"archives{parts}")
        write_archives(df.selectExpr("*", "1 as digest").coalesce(parts), folder)
        rows = read_archives(spark, folder).collect()
        assert len(rows) == len(pages)
        best = {}
        for i, _, html in pages:
            best[html or ""] = max(best.get(html or "", -1), -1 if i is None else i)
        want = []
        for i, _, html in pages:
            raw = (html or "").encode()
            revisit = best[html or ""] not in (-1, i)
            want.append((i, "revisit" if revisit else "response", best[html or ""] if revisit else None, len(raw),
                         base64.b32encode(hashlib.sha1(raw).digest()).decode(), None if revisit else html or ""))
        got = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.html) for r in rows]
        assert sorted(got, key=repr) == sorted(want, key=repr)


def test_small_archives_in_tiny_splits_and_no_pages(spark, scratch_dir):
    df = spark.range(300).selectExpr("id as page_id", "concat('http://h/', id) as url", "repeat(concat('WARC/1.1\\r\\n', id), 20) as html")
    folder = os.path.join(scratch_dir, "split")
    write_archives(df.coalesce(1), folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7001")
    try:
        rows = {r.page_id: r for r in read_archives(spark, folder).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {i: r.html for i, r in rows.items()} == {r.page_id: r.html for r in df.collect()}
    write_archives(df.limit(0), os.path.join(scratch_dir, "none"))
    assert read_archives(spark, os.path.join(scratch_dir, "none")).count() == 0
