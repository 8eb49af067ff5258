"""The 54 named checks of the video warehouse: 20 on staging, 17 on the
dimension and 17 on the statistics history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DayTimeIntervalType

from reelhouse.operators import quality as q

# Readable duration: M:SS or H:MM:SS (any number of leading digits).
READABLE_PATTERN = r"^[0-9]+:[0-9]{2}(:[0-9]{2})?\z"
# A duration text starts with P.
DURATION_PATTERN = r"^P.*"
LABELS = ("short", "long")


def duration_seconds(df: DataFrame):
    """duration_seconds as a number of seconds, whether stored as an interval or
    as whole seconds (the relational export)."""
    if isinstance(df.schema["duration_seconds"].dataType, DayTimeIntervalType):
        return F.col("duration_seconds").cast("decimal(18,6)")
    return F.col("duration_seconds")


STAGING_CHECKS = [
    q.row_count("stg01"),
    q.missing("stg02", "video_id"),
    q.missing("stg03", "title"),
    q.missing("stg04", "published_at"),
    q.missing("stg05", "duration"),
    q.missing("stg06", "duration_readable"),
    q.missing("stg07", "channel_id"),
    q.missing("stg08", "channel_handle"),
    q.missing("stg09", "extraction_date"),
    q.length_exact("stg10", "video_id", 11),
    q.length_between("stg11", "title", 1, 500),
    q.regex("stg12", "duration", DURATION_PATTERN),
    q.regex("stg13", "duration_readable", READABLE_PATTERN),
    q.length_between("stg14", "channel_id", 10, 50),
    q.valid_min("stg15", "view_count", 0),
    q.valid_min("stg16", "like_count", 0),
    q.valid_min("stg17", "comment_count", 0),
    q.duplicates("stg18", "video_id"),
    q.freshness("stg19", "extraction_date"),
    q.freshness("stg20", "created_at"),
]

DIMENSION_RULES = {
    "dim11": lambda df, now: (F.col("duration_label") == "short") & (duration_seconds(df) >= 60),
    "dim12": lambda df, now: (F.col("duration_label") == "long") & (duration_seconds(df) < 60),
    "dim13": lambda df, now: F.col("duration_seconds").isNull(),
    "dim17": lambda df, now: F.col("published_at") > now,
}

DIMENSION_CHECKS = [
    q.row_count("dim01"),
    q.missing("dim02", "video_id"),
    q.missing("dim03", "title"),
    q.missing("dim04", "published_at"),
    q.missing("dim05", "channel_id"),
    q.missing("dim06", "duration_seconds"),
    q.missing("dim07", "duration_label"),
    q.length_exact("dim08", "video_id", 11),
    q.length_between("dim09", "title", 1, 500),
    q.valid_values("dim10", "duration_label", LABELS),
    q.failed_rows("dim11", DIMENSION_RULES["dim11"]),
    q.failed_rows("dim12", DIMENSION_RULES["dim12"]),
    q.failed_rows("dim13", DIMENSION_RULES["dim13"]),
    q.duplicates("dim14", "video_id"),
    q.freshness("dim15", "created_at"),
    q.freshness("dim16", "updated_at"),
    q.failed_rows("dim17", DIMENSION_RULES["dim17"]),
]

HISTORY_RULES = {
    "his10": lambda df, now: F.col("like_count") > F.col("view_count"),
    "his11": lambda df, now: F.col("comment_count") > F.col("view_count"),
    "his12": lambda df, now: F.col("recorded_at") > now,
    "his16": lambda df, now: (F.col("view_count") == 0) & (F.col("like_count") > 0),
    "his17": lambda df, now: (F.col("view_count") == 0) & (F.col("comment_count") > 0),
}

HISTORY_CHECKS = [
    q.row_count("his01"),
    q.missing("his02", "video_id"),
    q.missing("his03", "view_count"),
    q.missing("his04", "like_count"),
    q.missing("his05", "comment_count"),
    q.missing("his06", "recorded_at"),
    q.valid_min("his07", "view_count", 0),
    q.valid_min("his08", "like_count", 0),
    q.valid_min("his09", "comment_count", 0),
    q.failed_rows("his10", HISTORY_RULES["his10"]),
    q.failed_rows("his11", HISTORY_RULES["his11"]),
    q.failed_rows("his12", HISTORY_RULES["his12"]),
    q.freshness("his13", "recorded_at"),
    q.freshness("his14", "created_at"),
    q.reference("his15", "video_id"),
    q.failed_rows("his16", HISTORY_RULES["his16"]),
    q.failed_rows("his17", HISTORY_RULES["his17"]),
]


def check_staging(staging: DataFrame, now) -> DataFrame:
    return q.evaluate(staging, "staging", STAGING_CHECKS, now)


def check_dimension(dimension: DataFrame, now) -> DataFrame:
    return q.evaluate(dimension, "dimension", DIMENSION_CHECKS, now)


def check_history(history: DataFrame, dimension: DataFrame, now) -> DataFrame:
    return q.evaluate(history, "history", HISTORY_CHECKS, now, parents={"his15": dimension})


def quality_suite(staging: DataFrame, dimension: DataFrame, history: DataFrame, now) -> DataFrame:
    """All 54 checks over the three tables."""
    return (check_staging(staging, now)
            .unionByName(check_dimension(dimension, now))
            .unionByName(check_history(history, dimension, now)))


def failed_row_keys(dimension: DataFrame, history: DataFrame, now) -> DataFrame:
    """(check_id, table_name, row_key) for every row failing a row-level rule."""
    parts = []
    for cid, rule in DIMENSION_RULES.items():
        parts.append(q.failing_rows(dimension, q.failed_rows(cid, rule), now)
                     .select(F.lit(cid).alias("check_id"), F.lit("dimension").alias("table_name"),
                             F.col("video_id").alias("row_key")))
    for cid, rule in HISTORY_RULES.items():
        parts.append(q.failing_rows(history, q.failed_rows(cid, rule), now)
                     .select(F.lit(cid).alias("check_id"), F.lit("history").alias("table_name"),
                             F.col("id").cast("string").alias("row_key")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
