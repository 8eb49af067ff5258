"""Write web pages to WARC archives and read the archives back.

A payload that several pages share is stored once: the page with the largest id holds it as a
``response`` record, the others are ``revisit`` records that name it.

Reading starts from the text ``WARC/1.1``, which may also stand inside a payload.  Every
occurrence is taken for a record at first and gives a link from its own byte offset to the one
where its content length says that the next record starts.  Only occurrences that the chain of
links from the start of the file reaches are records; pointer jumping follows the chains of all
files at once, in a number of steps that grows with the logarithm of the false starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.joins import small_or_shuffled
from reelhouse.session import ensure_checkpoint_dir

LINE = "\r\n"
MAGIC = "WARC/1.1" + LINE
BLANK = LINE + LINE
HTTP_HEAD = f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "


def base32_sha1(text: Column) -> Column:
    """Upper-case base32 SHA-1 of a text's UTF-8 bytes: five hexadecimal digits make four base32 ones."""
    digits = F.sha1(text.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write one record for every row of ``pages`` (``page_id, url, html``) below ``folder``.

    Null html is an empty payload.  Payloads under ``least_bytes`` are never revisited.  Rows that
    repeat the largest id of their payload are all responses; a null id is never the largest.
    Line ends in a url are percent-encoded, a null url is left out.  Other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), base32_sha1(html).alias("digest"),
                        F.octet_length(html).alias("bytes"))
    shared = (rows.where(F.col("bytes") >= least_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("pages"))
              .where((F.col("pages") > 1) & F.col("holder").isNotNull()).select("digest", "holder"))
    revisit = F.col("holder").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit(HTTP_HEAD), "bytes", F.lit(BLANK))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    field = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit(LINE))
    record = F.concat(
        F.lit(MAGIC),
        field("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        field("WARC-Record-ID", name(F.col("page_id"))),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(field("WARC-Target-URI", url), F.lit("")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(field("WARC-Refers-To", name(F.col("holder"))), field(
            "WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(F.lit("")),
        field("Content-Type", F.lit("application/http;msgtype=response")),
        field("Content-Length", F.octet_length(block)), F.lit(LINE), block, F.lit(LINE))
    (rows.join(small_or_shuffled(shared), "digest", "left").select(record.alias("record"))
     .write.option("lineSep", LINE).text(folder))  # the writer adds the last line end


def _chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The archives' text between two occurrences of the magic, a row each.

    ``file, split, nth`` name a chunk; a scan numbers the chunks of a split in file order.
    """
    return (spark.read.option("lineSep", MAGIC).text(folder)
            .select("value", F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("nth")))


def _reachable(links: DataFrame) -> DataFrame:
    """``file, at`` of the runs that the chain from offset 0 reaches.  links: ``file, at, next``."""
    found = links.where("at = 0").select("file", "at")
    known = found.count()
    while True:
        hop = links.select("file", F.col("at").alias("from"), F.col("next").alias("at"))
        reached = found.withColumnRenamed("at", "from").join(hop, ["file", "from"]).select("file", "at")
        found = found.union(reached.join(links, ["file", "at"], "left_semi")).distinct().checkpoint()
        if (now := found.count()) == known:
            return found
        known = now
        far = links.select("file", F.col("at").alias("next"), F.col("next").alias("far"))
        links = links.join(far, ["file", "next"], "left").select("file", "at", F.col("far").alias("next")).checkpoint()


def _exceptions(chunks: DataFrame) -> DataFrame:
    """``file, split, nth, owner`` of the chunks whose record has more than one chunk.

    ``owner`` is the record's offset; it is null before a file's first record.
    """
    size = F.octet_length("value")
    head = F.substring_index("value", BLANK, 1)
    length = F.regexp_extract(F.concat(F.lit(LINE), head), r"(?i)\r\nContent-Length:[ \t]*([0-9]{1,18})[ \t]*(?:\r\n|$)", 1)
    rows = chunks.select("file", "split", "nth", (size + len(MAGIC)).cast("long").alias("bytes"),
                         (F.octet_length(head) + F.nullif(length, F.lit("")).cast("long") + 2 * len(BLANK)).alias("to_next"))
    splits = rows.groupBy("file", "split").agg(F.sum("bytes").alias("split_bytes"))
    by_file = Window.partitionBy("file").orderBy("split")
    offsets = splits.select("file", "split", F.coalesce(
        F.sum("split_bytes").over(by_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    inside = Window.partitionBy("file", "split").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    in_file = Window.partitionBy("file").orderBy("at")
    starts = (rows.join(offsets, ["file", "split"])
              .withColumn("body", F.col("before") + F.sum("bytes").over(inside) - F.col("bytes"))
              .withColumn("at", F.col("body") - len(MAGIC))  # below 0: what stands before the first magic
              .withColumn("next", F.when(F.col("at") >= 0, F.col("body") + F.col("to_next")))
              .withColumn("joined", F.coalesce(F.col("next") == F.lead("at").over(in_file), F.lit(False)))
              .select("file", "split", "nth", "at", "next", "joined").checkpoint())
    # Runs of chunks that each lead to the following one are followed as a whole.  A run also
    # ends where a link from elsewhere comes in.
    entered = starts.where("not joined and next is not null").select("file", F.col("next").alias("at")).distinct().withColumn("entered", F.lit(True))
    runs = (starts.join(small_or_shuffled(entered), ["file", "at"], "left")
            .withColumn("new", ~F.coalesce(F.lag("joined").over(in_file), F.lit(False)) | F.col("entered").isNotNull() | (F.col("at") <= 0))
            .withColumn("run", F.max(F.when(F.col("new"), F.col("at"))).over(in_file)))
    links = runs.groupBy("file", "run").agg(F.max_by("next", "at").alias("next")).withColumnRenamed("run", "at").checkpoint()
    real = small_or_shuffled(_reachable(links).select("file", F.col("at").alias("run"), F.lit(True).alias("real")))
    owned = (runs.join(real, ["file", "run"], "left")
             .withColumn("owner", F.max(F.when(F.col("real"), F.col("at"))).over(in_file))
             .withColumn("alone", F.col("owner").isNotNull() & (F.col("owner") == F.col("at"))
                         & F.coalesce(F.lead("real").over(in_file), F.lead("at").over(in_file).isNull())))
    return owned.where("not alone").select("file", "split", "nth", "owner")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, html``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload.  A response's digest is
    computed from what was read; a revisit has no ``html`` and gives its response's digest.  Text
    outside any record is skipped.  A record that the file's end cuts off is returned as far as it goes.
    """
    ensure_checkpoint_dir(spark)
    chunks = _chunks(spark, folder)
    rare = small_or_shuffled(_exceptions(chunks))
    marked = chunks.join(rare.withColumn("rare", F.lit(True)), ["file", "split", "nth"], "left")
    whole = marked.where("rare is null").select("value")
    parts = (marked.where("rare and owner is not null").groupBy("file", "owner")
             .agg(F.array_sort(F.collect_list(F.struct("split", "nth", "value"))).alias("parts"))
             .select(F.array_join(F.col("parts.value"), MAGIC).alias("value")))
    head = F.concat(F.lit(LINE), F.substring_index("value", BLANK, 1), F.lit(LINE))
    field = lambda key, value="([^\r]*)": F.regexp_extract("head", rf"(?i)\r\n{key}:[ \t]*{value}", 1)
    page = lambda key: F.nullif(field(key, "<urn:page:([0-9-]+)>"), F.lit("")).cast("long")
    after = lambda text, front: F.substring(text.cast("binary"), F.octet_length(front) + len(BLANK) + 1, F.lit(2**31 - 1))
    records = (whole.unionByName(parts).withColumn("head", head)
               .withColumn("block", F.substring(F.col("value").cast("binary"), F.octet_length("head") + 1,
                                                field("Content-Length", "([0-9]+)").cast("int")).cast("string"))
               .withColumn("http", F.substring_index("block", BLANK, 1))
               .withColumn("type", field("WARC-Type")))
    html = F.when(F.col("type") == "response", after(F.col("block"), F.col("http")).cast("string"))
    url = field("WARC-Target-URI")
    return records.withColumn("html", html).select(
        page("WARC-Record-ID").alias("page_id"), F.nullif(url, F.lit("")).alias("url"), F.col("type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
        F.coalesce(F.octet_length("html"), F.regexp_extract("http", r"(?i)\r\nContent-Length:[ \t]*([0-9]+)", 1).cast("int")).cast("long").alias("payload_bytes"),
        F.coalesce(base32_sha1(F.col("html")), F.substring(field("WARC-Payload-Digest"), 6, 32)).alias("payload_digest"), "html")
