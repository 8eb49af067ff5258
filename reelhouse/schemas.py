"""Declared schemas (Spark DDL strings) of every input and warehouse table.

Nothing is inferred; readers pass these strings to ``DataFrameReader.schema``.
"""

from __future__ import annotations



# Raw inputs: landed snapshot files and their entries, landed API responses and
# the export of the older relational warehouse.
SNAPSHOT_FILES = (
    "file_name STRING, modified_at TIMESTAMP_NTZ, channel_handle STRING, channel_id STRING, "
    "extraction_date STRING, total_videos BIGINT")

SNAPSHOT_ENTRIES = (
    "file_name STRING, pos INT, video_id STRING, title STRING, published_at STRING, "
    "duration STRING, duration_readable STRING, view_count STRING, like_count STRING, "
    "comment_count STRING")

CHANNEL_RESPONSES = (
    "response_id BIGINT, channel_id STRING, channel_handle STRING, fetched_at TIMESTAMP_NTZ, "
    "items ARRAY<STRUCT<contentDetails: STRUCT<relatedPlaylists: STRUCT<uploads: STRING>>, "
    "statistics: STRUCT<videoCount: STRING>>>")

PLAYLIST_PAGES = (
    "response_id BIGINT, channel_id STRING, fetched_at TIMESTAMP_NTZ, page_no INT, "
    "next_page_token STRING, items ARRAY<STRUCT<contentDetails: STRUCT<videoId: STRING>>>")

DETAIL_BATCHES = (
    "response_id BIGINT, channel_id STRING, fetched_at TIMESTAMP_NTZ, batch_no INT, "
    "items ARRAY<STRUCT<id: STRING, snippet: STRUCT<title: STRING, publishedAt: STRING>, "
    "contentDetails: STRUCT<duration: STRING>, "
    "statistics: STRUCT<viewCount: STRING, likeCount: STRING, commentCount: STRING>>>")

WAREHOUSE_VIDEOS = (
    "video_id STRING, title STRING, published_at TIMESTAMP_NTZ, duration STRING, "
    "duration_readable STRING, duration_seconds BIGINT, duration_label STRING, "
    "channel_id STRING, channel_handle STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ")

WAREHOUSE_STATS = (
    "id BIGINT, video_id STRING, view_count BIGINT, like_count BIGINT, comment_count BIGINT, "
    "recorded_at TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ")

INPUT_TABLES = {
    "snapshot_files": SNAPSHOT_FILES,
    "snapshot_entries": SNAPSHOT_ENTRIES,
    "channel_responses": CHANNEL_RESPONSES,
    "playlist_pages": PLAYLIST_PAGES,
    "detail_batches": DETAIL_BATCHES,
    "warehouse_videos": WAREHOUSE_VIDEOS,
    "warehouse_stats": WAREHOUSE_STATS,
}

# The snapshot document: one envelope per channel and extraction.
VIDEO_RECORD = (
    "video_id STRING, title STRING, published_at STRING, duration STRING, "
    "duration_readable STRING, view_count STRING, like_count STRING, comment_count STRING")

SNAPSHOT_ENVELOPE = (
    "channel_handle STRING, channel_id STRING, extraction_date STRING, total_videos BIGINT, "
    "videos ARRAY<STRUCT<video_id: STRING, title: STRING, published_at: STRING, "
    "duration: STRING, duration_readable: STRING, view_count: STRING, like_count: STRING, "
    "comment_count: STRING>>")

# Warehouse tables.
STAGING = (
    "video_id STRING, title STRING, published_at TIMESTAMP_NTZ, duration STRING, "
    "duration_readable STRING, view_count BIGINT, like_count BIGINT, comment_count BIGINT, "
    "channel_id STRING, channel_handle STRING, extraction_date TIMESTAMP_NTZ, "
    "created_at TIMESTAMP_NTZ")

DIMENSION = (
    "video_id STRING, title STRING, published_at TIMESTAMP_NTZ, duration STRING, "
    "duration_readable STRING, duration_seconds INTERVAL DAY TO SECOND, duration_label STRING, "
    "channel_id STRING, channel_handle STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ")

HISTORY = (
    "id BIGINT, video_id STRING, view_count BIGINT, like_count BIGINT, comment_count BIGINT, "
    "recorded_at TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ")

CHECK_RESULT = (
    "check_id STRING, table_name STRING, kind STRING, column_name STRING, value BIGINT, "
    "outcome STRING")
