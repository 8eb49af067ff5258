"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is one query over the input tables registered as views under
their own names.  The test suite runs them in DuckDB and compares the rows
with the Spark jobs.  They are written independently of the Spark plans (for
example, the replay finds a video's current run with NOT EXISTS rather than
with window islands), so agreement is a real check.
"""

# Usable files, applied files (one per channel and extraction time) and file
# snapshots (highest pos per video) with lenient typed counters.
APPLIED_SNAPSHOT_CTES = r"""
WITH f AS (
  SELECT *,
    CASE WHEN regexp_full_match(extraction_date,
      '([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?')
    THEN try_cast(regexp_extract(extraction_date,
      '^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)', 1) AS TIMESTAMP) END
      AS extraction_time
  FROM snapshot_files
),
uf AS (
  SELECT * FROM f
  WHERE channel_id IS NOT NULL AND channel_handle IS NOT NULL AND extraction_time IS NOT NULL
),
af0 AS (
  SELECT * FROM uf
  QUALIFY row_number() OVER (PARTITION BY channel_id, extraction_time ORDER BY file_name DESC) = 1
),
af AS (
  SELECT *,
    row_number() OVER (PARTITION BY channel_id ORDER BY extraction_time) AS file_seq,
    count(*) OVER (PARTITION BY channel_id) AS last_seq
  FROM af0
),
snap AS (
  SELECT * FROM snapshot_entries WHERE video_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_name, video_id ORDER BY pos DESC) = 1
),
s AS (
  SELECT snap.file_name, snap.pos, snap.video_id, snap.title, snap.published_at, snap.duration,
    snap.duration_readable,
    snap.view_count AS raw_view_count, snap.like_count AS raw_like_count,
    snap.comment_count AS raw_comment_count,
    CASE WHEN snap.view_count IS NULL THEN 0::BIGINT
         WHEN regexp_full_match(snap.view_count, '[0-9]+') THEN try_cast(snap.view_count AS BIGINT) END AS view_count,
    CASE WHEN snap.like_count IS NULL THEN 0::BIGINT
         WHEN regexp_full_match(snap.like_count, '[0-9]+') THEN try_cast(snap.like_count AS BIGINT) END AS like_count,
    CASE WHEN snap.comment_count IS NULL THEN 0::BIGINT
         WHEN regexp_full_match(snap.comment_count, '[0-9]+') THEN try_cast(snap.comment_count AS BIGINT) END AS comment_count,
    af.channel_id, af.channel_handle, af.extraction_time, af.file_seq, af.last_seq
  FROM snap JOIN af USING (file_name)
)
"""

# Zone part dropped, clock time kept.
_ISO_TS = r"""CASE WHEN regexp_full_match({c},
  '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?)(Z|[+-][0-9]{{2}}:[0-9]{{2}})?')
  THEN try_cast(regexp_extract({c},
  '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?)', 1) AS TIMESTAMP) END"""


def iso_ts(column: str) -> str:
    return _ISO_TS.format(c=column)


# Live videos with the first file of their current unbroken run: one past the
# last applied file of the channel, before the last, that does not list the video.
LIVE_RUNS_CTES = APPLIED_SNAPSHOT_CTES + r""",
live AS (SELECT * FROM s WHERE file_seq = last_seq),
live_start AS (
  SELECT live.video_id, live.channel_id,
    coalesce((SELECT max(a.file_seq) FROM af a
              WHERE a.channel_id = live.channel_id AND a.file_seq < live.last_seq
                AND NOT EXISTS (SELECT 1 FROM s x WHERE x.file_name = a.file_name
                                AND x.video_id = live.video_id)), 0) + 1 AS start_seq
  FROM live
),
first_row AS (
  SELECT s.* FROM s JOIN live_start ls
    ON s.channel_id = ls.channel_id AND s.video_id = ls.video_id AND s.file_seq = ls.start_seq
)
"""

STAGING_STATE_SQL = LIVE_RUNS_CTES + f"""
SELECT live.video_id, live.title, {iso_ts('fr.published_at')} AS published_at,
  fr.duration, fr.duration_readable, live.view_count, live.like_count, live.comment_count,
  live.channel_id, fr.channel_handle, live.extraction_time AS extraction_date,
  fr.extraction_time AS created_at
FROM live JOIN first_row fr ON fr.video_id = live.video_id AND fr.channel_id = live.channel_id
"""

LIVE_VIDEO_LATEST_STATS_SQL = LIVE_RUNS_CTES + f"""
SELECT live.video_id, live.title, {iso_ts('fr.published_at')} AS published_at,
  fr.duration_readable, live.view_count, live.like_count, live.comment_count,
  live.extraction_time AS stats_date
FROM live JOIN first_row fr ON fr.video_id = live.video_id AND fr.channel_id = live.channel_id
"""

HISTORY_STATE_SQL = LIVE_RUNS_CTES + """
SELECT s.video_id, s.view_count, s.like_count, s.comment_count, s.extraction_time AS recorded_at
FROM s JOIN live_start ls ON s.channel_id = ls.channel_id AND s.video_id = ls.video_id
WHERE s.file_seq >= ls.start_seq
"""


SNAPSHOT_ROWS_SQL = APPLIED_SNAPSHOT_CTES + """
SELECT e.file_name, e.pos, e.video_id, e.title, e.published_at, e.duration, e.duration_readable,
  e.view_count, e.like_count, e.comment_count, uf.channel_id, uf.channel_handle,
  uf.extraction_time
FROM snapshot_entries e JOIN uf USING (file_name)
"""

SNAPSHOT_DEDUP_LAST_SQL = """
SELECT DISTINCT file_name, pos, video_id, title, published_at, duration, duration_readable,
  view_count, like_count, comment_count
FROM snapshot_entries e
WHERE video_id IS NOT NULL
  AND pos = (SELECT max(pos) FROM snapshot_entries x
             WHERE x.file_name = e.file_name AND x.video_id = e.video_id)
"""

_COUNTER = """CASE WHEN {c} IS NULL THEN 0::BIGINT
  WHEN regexp_full_match({c}, '[0-9]+') THEN try_cast({c} AS BIGINT) END"""


def counter_sql(column: str) -> str:
    return _COUNTER.format(c=column)


ENTRY_COUNTERS_SQL = f"""
SELECT DISTINCT file_name, pos, {counter_sql('view_count')} AS view_count,
  {counter_sql('like_count')} AS like_count, {counter_sql('comment_count')} AS comment_count
FROM snapshot_entries
"""

MALFORMED_COUNTERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM snapshot_entries),
k AS (
  SELECT d.*, video_id IS NOT NULL AND
    pos = max(pos) OVER (PARTITION BY file_name, video_id) AS kept
  FROM d
),
cells AS (
  SELECT file_name, pos, video_id, 'view_count' AS column_name, view_count AS raw_value, kept FROM k
  UNION ALL SELECT file_name, pos, video_id, 'like_count', like_count, kept FROM k
  UNION ALL SELECT file_name, pos, video_id, 'comment_count', comment_count, kept FROM k
)
SELECT * FROM cells WHERE raw_value IS NOT NULL AND NOT regexp_full_match(raw_value, '[0-9]+')
"""

ENTRY_TIMESTAMPS_SQL = f"""
SELECT DISTINCT e.file_name, e.pos, {iso_ts('e.published_at')} AS published_ts,
  {iso_ts('f.extraction_date')} AS extraction_ts
FROM snapshot_entries e JOIN snapshot_files f USING (file_name)
"""

_DURATION_RE = r"'^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?$'"


def duration_seconds_sql(column: str) -> str:
    """Total seconds of a valid duration (decimal), else null."""
    parts = []
    for group, factor in ((1, 604800), (2, 86400), (3, 3600), (4, 60), (5, 1)):
        parts.append(f"coalesce(try_cast(nullif(regexp_extract({column}, {_DURATION_RE}, {group}), '') "
                     f"AS DECIMAL(24,6)), 0) * {factor}")
    valid = (f"(regexp_matches({column}, {_DURATION_RE}) AND regexp_matches({column}, '[WDHMS]$'))")
    return f"CASE WHEN {valid} THEN CAST(({' + '.join(parts)}) AS DECIMAL(18,6)) END"


def duration_valid_sql(column: str) -> str:
    return f"coalesce(regexp_matches({column}, {_DURATION_RE}) AND regexp_matches({column}, '[WDHMS]$'), false)"


DURATION_ENRICH_SQL = f"""
WITH d AS (SELECT DISTINCT duration FROM snapshot_entries WHERE duration IS NOT NULL),
s AS (SELECT duration, {duration_valid_sql('duration')} AS valid,
        {duration_seconds_sql('duration')} AS total_seconds FROM d)
SELECT duration, valid, total_seconds,
  to_microseconds(CAST(round(total_seconds * 1000000) AS BIGINT)) AS duration_seconds,
  CASE WHEN total_seconds IS NULL THEN NULL WHEN total_seconds < 60 THEN 'short' ELSE 'long' END
    AS duration_label
FROM s
"""


def readable_sql(column: str) -> str:
    secs = f"coalesce(CAST(floor({duration_seconds_sql(column)}) AS BIGINT), 0)"
    return (f"(CASE WHEN {secs} >= 3600 THEN printf('%d:%02d:%02d', {secs} // 3600, "
            f"({secs} % 3600) // 60, {secs} % 60) ELSE printf('%d:%02d', ({secs} % 3600) // 60, "
            f"{secs} % 60) END)")


DURATION_READABLE_AUDIT_SQL = f"""
WITH d AS (SELECT DISTINCT file_name, pos, duration, duration_readable FROM snapshot_entries),
r AS (SELECT file_name, pos, duration, duration_readable AS stored,
        {readable_sql('duration')} AS expected FROM d)
SELECT * FROM r WHERE stored IS DISTINCT FROM expected
"""

LATEST_SNAPSHOT_FILE_SQL = APPLIED_SNAPSHOT_CTES + """
SELECT channel_id, file_name, modified_at, extraction_time,
  extraction_time >= max(extraction_time) OVER (PARTITION BY channel_id) AS newest_extraction
FROM uf
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY modified_at DESC, file_name DESC) = 1
"""

CROSS_CHANNEL_CLAIMS_SQL = APPLIED_SNAPSHOT_CTES + """
SELECT e.video_id, count(DISTINCT uf.channel_id) AS channels,
  list_sort(list(DISTINCT uf.channel_id)) AS channel_ids, min(uf.extraction_time) AS first_seen
FROM snapshot_entries e JOIN uf USING (file_name)
WHERE e.video_id IS NOT NULL
GROUP BY e.video_id HAVING count(DISTINCT uf.channel_id) > 1
"""

# Consecutive applied files of a channel, joined on the video.
_PAIRS = APPLIED_SNAPSHOT_CTES + """,
pairs AS (
  SELECT n.channel_id, n.video_id, n.extraction_time, o.extraction_time AS prev_time,
    n.title, o.title AS prev_title, n.view_count, o.view_count AS prev_view_count,
    n.like_count, o.like_count AS prev_like_count, n.comment_count,
    o.comment_count AS prev_comment_count, n.file_name
  FROM s n JOIN s o ON n.channel_id = o.channel_id AND n.video_id = o.video_id
   AND o.file_seq = n.file_seq - 1
)
"""

VIDEO_DAILY_DELTAS_SQL = _PAIRS + """
SELECT channel_id, video_id, extraction_time,
  date_diff('microsecond', prev_time, extraction_time) / 3600000000.0 AS hours,
  view_count - prev_view_count AS view_delta, like_count - prev_like_count AS like_delta,
  comment_count - prev_comment_count AS comment_delta
FROM pairs
"""

SNAPSHOT_DIFF_SQL = APPLIED_SNAPSHOT_CTES + """,
nf AS (SELECT n.channel_id, n.file_name, n.file_seq, o.file_name AS prev_file
       FROM af n JOIN af o ON n.channel_id = o.channel_id AND o.file_seq = n.file_seq - 1),
new_side AS (SELECT s.* FROM s JOIN nf USING (file_name)),
old_side AS (SELECT nf.file_name AS new_file, s.* FROM s JOIN nf ON s.file_name = nf.prev_file)
SELECT nf.channel_id, nf.file_name, coalesce(n.video_id, o.video_id) AS video_id,
  CASE WHEN o.video_id IS NULL THEN 'insert' WHEN n.video_id IS NULL THEN 'delete' ELSE 'update' END
    AS action,
  CASE WHEN n.video_id IS NOT NULL AND o.video_id IS NOT NULL THEN
    (n.title IS DISTINCT FROM o.title OR n.view_count IS DISTINCT FROM o.view_count
     OR n.like_count IS DISTINCT FROM o.like_count OR n.comment_count IS DISTINCT FROM o.comment_count)
  END AS changed
FROM nf
JOIN (SELECT n.file_name AS nfile, n.video_id AS nvid, o.new_file AS ofile, o.video_id AS ovid
      FROM new_side n FULL JOIN old_side o ON n.file_name = o.new_file AND n.video_id = o.video_id) j
  ON nf.file_name = coalesce(j.nfile, j.ofile)
LEFT JOIN new_side n ON n.file_name = j.nfile AND n.video_id = j.nvid
LEFT JOIN old_side o ON o.new_file = j.ofile AND o.video_id = j.ovid
"""

CHANNEL_DAILY_TOTALS_SQL = APPLIED_SNAPSHOT_CTES + f"""
SELECT af.channel_id, af.channel_handle, af.extraction_time,
  count(s.video_id) AS videos, coalesce(sum(s.view_count), 0)::BIGINT AS views,
  coalesce(sum(s.like_count), 0)::BIGINT AS likes,
  coalesce(sum(s.comment_count), 0)::BIGINT AS comments,
  count(*) FILTER (WHERE s.video_id IS NOT NULL AND {duration_seconds_sql('s.duration')} < 60) AS shorts
FROM af LEFT JOIN s USING (file_name)
GROUP BY af.channel_id, af.channel_handle, af.extraction_time
"""

TOP_GROWTH_VIDEOS_SQL = APPLIED_SNAPSHOT_CTES + """,
g AS (
  SELECT l.channel_id, l.video_id, l.view_count - f.view_count AS gain, l.title
  FROM s l JOIN s f ON l.channel_id = f.channel_id AND l.video_id = f.video_id
  WHERE l.file_seq = l.last_seq AND f.file_seq = 1
    AND l.view_count IS NOT NULL AND f.view_count IS NOT NULL
)
SELECT channel_id, CAST(rank AS INTEGER) AS rank, video_id, gain, title FROM (
  SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY gain DESC, video_id) AS rank FROM g
) WHERE rank <= 10
"""

COUNTER_REGRESSIONS_SQL = _PAIRS + """
SELECT video_id, extraction_time, 'view_count' AS column_name, prev_view_count AS before,
  view_count AS after FROM pairs WHERE view_count < prev_view_count
UNION ALL
SELECT video_id, extraction_time, 'like_count', prev_like_count, like_count FROM pairs
WHERE like_count < prev_like_count
UNION ALL
SELECT video_id, extraction_time, 'comment_count', prev_comment_count, comment_count FROM pairs
WHERE comment_count < prev_comment_count
"""

TITLE_CHANGE_LOG_SQL = _PAIRS + """
SELECT video_id, extraction_time AS changed_at, prev_title AS old_title, title AS new_title
FROM pairs WHERE title IS DISTINCT FROM prev_title
"""

VIDEO_PRESENCE_SPANS_SQL = APPLIED_SNAPSHOT_CTES + """,
r AS (
  SELECT channel_id, video_id, file_seq, last_seq, extraction_time,
    file_seq - row_number() OVER (PARTITION BY channel_id, video_id ORDER BY file_seq) AS grp
  FROM s
)
SELECT channel_id, video_id,
  CAST(row_number() OVER (PARTITION BY channel_id, video_id ORDER BY min(file_seq)) AS INTEGER) AS span_no,
  min(extraction_time) AS first_seen, max(extraction_time) AS last_seen,
  CAST(count(*) AS INTEGER) AS files, bool_or(file_seq = last_seq) AS open
FROM r GROUP BY channel_id, video_id, grp
"""

CHANNEL_DAILY_CHURN_SQL = APPLIED_SNAPSHOT_CTES + """,
nf AS (SELECT n.channel_id, n.extraction_time, n.file_name, n.file_seq, o.file_name AS prev_file
       FROM af n JOIN af o ON n.channel_id = o.channel_id AND o.file_seq = n.file_seq - 1)
SELECT nf.channel_id, nf.extraction_time,
  (SELECT count(*) FROM s x WHERE x.file_name = nf.file_name AND NOT EXISTS
     (SELECT 1 FROM s y WHERE y.file_name = nf.prev_file AND y.video_id = x.video_id)) AS inserted,
  (SELECT count(*) FROM s x WHERE x.file_name = nf.file_name AND NOT EXISTS
     (SELECT 1 FROM s y WHERE y.file_name = nf.prev_file AND y.video_id = x.video_id)
     AND EXISTS (SELECT 1 FROM s z WHERE z.channel_id = nf.channel_id AND z.file_seq < nf.file_seq
                 AND z.video_id = x.video_id)) AS returned,
  (SELECT count(*) FROM s y WHERE y.file_name = nf.prev_file AND NOT EXISTS
     (SELECT 1 FROM s x WHERE x.file_name = nf.file_name AND x.video_id = y.video_id)) AS deleted,
  (SELECT count(*) FROM s x WHERE x.file_name = nf.file_name AND EXISTS
     (SELECT 1 FROM s y WHERE y.file_name = nf.prev_file AND y.video_id = x.video_id)) AS kept
FROM nf
"""

FROZEN_DURATION_DRIFT_SQL = LIVE_RUNS_CTES + """
SELECT live.video_id, live.channel_id, fr.duration AS stored_duration,
  live.duration AS latest_duration
FROM live JOIN first_row fr ON fr.video_id = live.video_id AND fr.channel_id = live.channel_id
WHERE fr.duration IS DISTINCT FROM live.duration
"""

DELETED_VIDEOS_LOG_SQL = APPLIED_SNAPSHOT_CTES + """
SELECT o.channel_id, o.video_id, nf.extraction_time AS deleted_at, o.title AS last_title,
  o.view_count AS last_views,
  EXISTS (SELECT 1 FROM s z WHERE z.channel_id = o.channel_id AND z.video_id = o.video_id
          AND z.file_seq > nf.file_seq) AS returned
FROM s o JOIN af nf ON nf.channel_id = o.channel_id AND nf.file_seq = o.file_seq + 1
WHERE NOT EXISTS (SELECT 1 FROM s n WHERE n.file_name = nf.file_name AND n.video_id = o.video_id)
"""

CAPTURE_LAG_SQL = APPLIED_SNAPSHOT_CTES + f""",
firsts AS (
  SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY channel_id, video_id ORDER BY file_seq) = 1
)
SELECT channel_id, video_id, {iso_ts('published_at')} AS published_at,
  extraction_time AS first_seen,
  date_diff('microsecond', {iso_ts('published_at')}, extraction_time) / 3600000000.0 AS lag_hours
FROM firsts WHERE file_seq > 1 AND {iso_ts('published_at')} IS NOT NULL
"""

SNAPSHOT_FILE_AUDIT_SQL = APPLIED_SNAPSHOT_CTES + """,
st AS (
  SELECT file_name, count(*) AS entries, count(DISTINCT pos) AS distinct_entries,
    count(DISTINCT video_id) AS videos,
    count(DISTINCT pos) FILTER (WHERE video_id IS NOT NULL) AS with_id
  FROM snapshot_entries GROUP BY file_name
),
rp AS (
  SELECT file_name, row_number() OVER (PARTITION BY channel_id, extraction_time
                                       ORDER BY modified_at, file_name) > 1 AS replay
  FROM uf
)
SELECT f.file_name, (uf.file_name IS NOT NULL) AS usable,
  coalesce(st.entries, 0) AS entries, coalesce(st.distinct_entries, 0) AS distinct_entries,
  coalesce(st.videos, 0) AS videos, coalesce(st.with_id, 0) - coalesce(st.videos, 0) AS superseded,
  CASE WHEN uf.file_name IS NOT NULL THEN
    date_diff('microsecond', uf.extraction_time, uf.modified_at) / 3600000000.0 END AS delay_hours,
  coalesce(rp.replay, false) AS replay
FROM snapshot_files f LEFT JOIN uf USING (file_name) LEFT JOIN st USING (file_name)
LEFT JOIN rp USING (file_name)
"""

MISSING_SNAPSHOT_DAYS_SQL = APPLIED_SNAPSHOT_CTES + """,
d AS (SELECT DISTINCT channel_id, CAST(extraction_time AS DATE) AS day FROM uf),
b AS (SELECT channel_id, min(day) AS lo, max(day) AS hi FROM d GROUP BY channel_id),
cal AS (SELECT channel_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT channel_id, day FROM cal EXCEPT SELECT channel_id, day FROM d
"""

CHANNEL_HANDLE_HISTORY_SQL = APPLIED_SNAPSHOT_CTES + """
SELECT channel_id, channel_handle, min(extraction_time) AS first_seen,
  max(extraction_time) AS last_seen, count(*) AS files
FROM uf GROUP BY channel_id, channel_handle
"""

APPROX_DISTINCT_VIDEOS_SQL = APPLIED_SNAPSHOT_CTES + """
SELECT uf.channel_id, CAST(uf.extraction_time AS DATE) AS day,
  CAST(count(DISTINCT e.video_id) AS DOUBLE) AS videos_estimate
FROM snapshot_entries e JOIN uf USING (file_name)
WHERE e.video_id IS NOT NULL
GROUP BY 1, 2
"""


# ------------------------------------------------------ exported warehouse

_LATEST_STATS = """
ls AS (SELECT * FROM warehouse_stats WHERE video_id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY recorded_at DESC, id DESC) = 1)
"""

VIDEOS_LATEST_STATS_SQL = "WITH" + _LATEST_STATS + """
SELECT v.video_id, v.title, v.published_at, v.duration_readable, ls.view_count, ls.like_count,
  ls.comment_count, ls.recorded_at AS stats_date
FROM warehouse_videos v JOIN ls USING (video_id)
"""

VIDEO_STATS_HISTORY_SQL = """
SELECT s.video_id, v.title, v.channel_handle, s.view_count, s.like_count, s.comment_count,
  s.recorded_at, v.published_at
FROM warehouse_stats s JOIN warehouse_videos v USING (video_id)
"""

DURATION_DISTRIBUTION_SQL = """
SELECT duration_label, count(*) AS videos,
  100.0 * count(*) / (SELECT count(*) FROM warehouse_videos) AS pct
FROM warehouse_videos GROUP BY duration_label
"""

ENGAGEMENT_RATES_SQL = "WITH" + _LATEST_STATS + """
SELECT v.video_id, v.channel_id, ls.view_count,
  CASE WHEN ls.view_count > 0 THEN ls.like_count / ls.view_count END AS like_rate,
  CASE WHEN ls.view_count > 0 THEN ls.comment_count / ls.view_count END AS comment_rate
FROM warehouse_videos v JOIN ls USING (video_id)
"""

HISTORY_REPLAY_PAIRS_SQL = """
SELECT video_id, recorded_at, count(*) AS copies, list_sort(list(id)) AS ids,
  count(DISTINCT (view_count, like_count, comment_count)) = 1 AS identical
FROM warehouse_stats GROUP BY video_id, recorded_at HAVING count(*) >= 2
"""

HISTORY_COMPACTION_SQL = """
SELECT * FROM warehouse_stats s
WHERE id = (SELECT max(id) FROM warehouse_stats x
            WHERE x.video_id IS NOT DISTINCT FROM s.video_id AND x.recorded_at = s.recorded_at)
"""

ORPHAN_HISTORY_SQL = """
SELECT video_id, count(*) AS rows, min(recorded_at) AS first_recorded,
  max(recorded_at) AS last_recorded, arg_max(view_count, (recorded_at, id)) AS last_views
FROM warehouse_stats s
WHERE video_id IS NOT NULL AND video_id NOT IN (SELECT video_id FROM warehouse_videos)
GROUP BY video_id
"""

PUBLISH_CADENCE_WEEKLY_SQL = """
SELECT channel_id, CAST(date_trunc('week', published_at) AS DATE) AS week, count(*) AS videos,
  count(*) FILTER (WHERE duration_seconds < 60) AS shorts
FROM warehouse_videos WHERE published_at IS NOT NULL GROUP BY 1, 2
"""

CHANNEL_VIEW_ROLLUP_SQL = "WITH" + _LATEST_STATS + """,
j AS (SELECT v.channel_id, v.duration_label, ls.view_count FROM warehouse_videos v JOIN ls USING (video_id))
SELECT 0 AS level, channel_id, duration_label, count(*) AS videos,
  coalesce(sum(view_count), 0)::BIGINT AS views FROM j GROUP BY channel_id, duration_label
UNION ALL
SELECT 1, channel_id, NULL, count(*), coalesce(sum(view_count), 0)::BIGINT FROM j GROUP BY channel_id
UNION ALL
SELECT 2, NULL, NULL, count(*), coalesce(sum(view_count), 0)::BIGINT FROM j
"""

SHORTS_SHARE_BY_CHANNEL_SQL = """
SELECT channel_id, count(*) AS videos, count(duration_seconds) AS known,
  count(*) FILTER (WHERE duration_seconds < 60) AS shorts,
  CASE WHEN count(duration_seconds) > 0 THEN
    (count(*) FILTER (WHERE duration_seconds < 60)) / count(duration_seconds) END AS share,
  count(*) FILTER (WHERE duration_seconds IS NOT NULL AND duration_label IS DISTINCT FROM
    CASE WHEN duration_seconds < 60 THEN 'short' ELSE 'long' END) AS mislabeled
FROM warehouse_videos GROUP BY channel_id
"""

CHANNEL_SUMMARY_SQL = "WITH" + _LATEST_STATS + """
SELECT v.channel_id, max(v.channel_handle) AS channel_handle, count(*) AS videos,
  count(*) FILTER (WHERE v.duration_label = 'short') AS shorts,
  max(v.published_at) AS newest_published, count(ls.video_id) AS with_stats,
  coalesce(sum(ls.view_count), 0)::BIGINT AS views
FROM warehouse_videos v LEFT JOIN ls USING (video_id) GROUP BY v.channel_id
"""

EXPORT_HANDOVER_GAPS_SQL = APPLIED_SNAPSHOT_CTES + """,
ch AS (SELECT DISTINCT channel_id FROM af
       WHERE channel_id IN (SELECT channel_id FROM warehouse_videos)),
ex AS (SELECT DISTINCT channel_id, video_id FROM warehouse_videos WHERE channel_id IN (SELECT channel_id FROM ch)),
fs AS (SELECT channel_id, video_id FROM s WHERE file_seq = 1 AND channel_id IN (SELECT channel_id FROM ch))
SELECT channel_id, video_id, 'export_only' AS side FROM (SELECT * FROM ex EXCEPT SELECT * FROM fs)
UNION ALL
SELECT channel_id, video_id, 'snapshot_only' FROM (SELECT * FROM fs EXCEPT SELECT * FROM ex)
"""

WAREHOUSE_IMPORT_SQL = """
WITH v AS (SELECT * FROM warehouse_videos), h AS (SELECT * FROM warehouse_stats)
SELECT 'dimension' AS table_name, video_id AS row_key, 'not_null(video_id)' AS constraint_name FROM v WHERE video_id IS NULL
UNION ALL SELECT 'dimension', video_id, 'not_null(title)' FROM v WHERE title IS NULL
UNION ALL SELECT 'dimension', video_id, 'not_null(published_at)' FROM v WHERE published_at IS NULL
UNION ALL SELECT 'dimension', video_id, 'not_null(channel_id)' FROM v WHERE channel_id IS NULL
UNION ALL SELECT 'dimension', video_id, 'max_length(video_id)' FROM v WHERE length(video_id) > 50
UNION ALL SELECT 'dimension', video_id, 'max_length(duration)' FROM v WHERE length(duration) > 50
UNION ALL SELECT 'dimension', video_id, 'max_length(duration_readable)' FROM v WHERE length(duration_readable) > 20
UNION ALL SELECT 'dimension', video_id, 'max_length(duration_label)' FROM v WHERE length(duration_label) > 10
UNION ALL SELECT 'dimension', video_id, 'max_length(channel_id)' FROM v WHERE length(channel_id) > 50
UNION ALL SELECT 'dimension', video_id, 'max_length(channel_handle)' FROM v WHERE length(channel_handle) > 100
UNION ALL SELECT 'dimension', video_id, 'unique(video_id)' FROM v WHERE video_id IS NOT NULL GROUP BY video_id HAVING count(*) > 1
UNION ALL SELECT 'history', CAST(id AS VARCHAR), 'not_null(id)' FROM h WHERE id IS NULL
UNION ALL SELECT 'history', CAST(id AS VARCHAR), 'not_null(video_id)' FROM h WHERE video_id IS NULL
UNION ALL SELECT 'history', CAST(id AS VARCHAR), 'not_null(recorded_at)' FROM h WHERE recorded_at IS NULL
UNION ALL SELECT 'history', CAST(id AS VARCHAR), 'max_length(video_id)' FROM h WHERE length(video_id) > 50
UNION ALL SELECT 'history', CAST(id AS VARCHAR), 'unique(id)' FROM h WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'history', CAST(id AS VARCHAR), 'foreign_key(video_id)' FROM h
  WHERE video_id IS NOT NULL AND video_id NOT IN (SELECT video_id FROM v WHERE video_id IS NOT NULL)
"""

# ------------------------------------------------------------ quality checks
# "now" defaults to midnight after the table's newest load time.

_EXPORT_NOW = "(SELECT date_trunc('day', max(updated_at)) + INTERVAL 1 DAY FROM warehouse_videos)"
_HISTORY_NOW = "(SELECT date_trunc('day', max(created_at)) + INTERVAL 1 DAY FROM warehouse_stats)"


def _fresh(column: str, table: str, now: str) -> str:
    return (f"(SELECT CAST(floor(date_diff('microsecond', max({column}), {now}) / 1000000.0) AS BIGINT)"
            f" FROM {table})")


QUALITY_CHECKS_DIMENSION_SQL = f"""
WITH v AS (SELECT * FROM warehouse_videos),
m AS (
  SELECT 'dim01' AS check_id, 'row_count' AS kind, NULL AS column_name, (SELECT count(*) FROM v) AS value
  UNION ALL SELECT 'dim02', 'missing', 'video_id', (SELECT count(*) FROM v WHERE video_id IS NULL)
  UNION ALL SELECT 'dim03', 'missing', 'title', (SELECT count(*) FROM v WHERE title IS NULL)
  UNION ALL SELECT 'dim04', 'missing', 'published_at', (SELECT count(*) FROM v WHERE published_at IS NULL)
  UNION ALL SELECT 'dim05', 'missing', 'channel_id', (SELECT count(*) FROM v WHERE channel_id IS NULL)
  UNION ALL SELECT 'dim06', 'missing', 'duration_seconds', (SELECT count(*) FROM v WHERE duration_seconds IS NULL)
  UNION ALL SELECT 'dim07', 'missing', 'duration_label', (SELECT count(*) FROM v WHERE duration_label IS NULL)
  UNION ALL SELECT 'dim08', 'length', 'video_id', (SELECT count(*) FROM v WHERE length(video_id) <> 11)
  UNION ALL SELECT 'dim09', 'length', 'title', (SELECT count(*) FROM v WHERE length(title) < 1 OR length(title) > 500)
  UNION ALL SELECT 'dim10', 'valid_values', 'duration_label', (SELECT count(*) FROM v WHERE duration_label NOT IN ('short', 'long'))
  UNION ALL SELECT 'dim11', 'failed_rows', NULL, (SELECT count(*) FROM v WHERE duration_label = 'short' AND duration_seconds >= 60)
  UNION ALL SELECT 'dim12', 'failed_rows', NULL, (SELECT count(*) FROM v WHERE duration_label = 'long' AND duration_seconds < 60)
  UNION ALL SELECT 'dim13', 'failed_rows', NULL, (SELECT count(*) FROM v WHERE duration_seconds IS NULL)
  UNION ALL SELECT 'dim14', 'duplicates', 'video_id', (SELECT count(*) FROM (SELECT video_id FROM v WHERE video_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim15', 'freshness', 'created_at', {_fresh('created_at', 'v', _EXPORT_NOW)}
  UNION ALL SELECT 'dim16', 'freshness', 'updated_at', {_fresh('updated_at', 'v', _EXPORT_NOW)}
  UNION ALL SELECT 'dim17', 'failed_rows', NULL, (SELECT count(*) FROM v WHERE published_at > {_EXPORT_NOW})
)
SELECT check_id, 'dimension' AS table_name, kind, column_name, CAST(value AS BIGINT) AS value,
  CASE WHEN kind = 'row_count' THEN (CASE WHEN value > 0 THEN 'pass' ELSE 'fail' END)
       WHEN kind = 'freshness' THEN (CASE WHEN value < 86400 THEN 'pass' ELSE 'fail' END)
       ELSE (CASE WHEN value = 0 THEN 'pass' ELSE 'fail' END) END AS outcome
FROM m
"""

QUALITY_CHECKS_HISTORY_SQL = f"""
WITH h AS (SELECT * FROM warehouse_stats),
m AS (
  SELECT 'his01' AS check_id, 'row_count' AS kind, NULL AS column_name, (SELECT count(*) FROM h) AS value
  UNION ALL SELECT 'his02', 'missing', 'video_id', (SELECT count(*) FROM h WHERE video_id IS NULL)
  UNION ALL SELECT 'his03', 'missing', 'view_count', (SELECT count(*) FROM h WHERE view_count IS NULL)
  UNION ALL SELECT 'his04', 'missing', 'like_count', (SELECT count(*) FROM h WHERE like_count IS NULL)
  UNION ALL SELECT 'his05', 'missing', 'comment_count', (SELECT count(*) FROM h WHERE comment_count IS NULL)
  UNION ALL SELECT 'his06', 'missing', 'recorded_at', (SELECT count(*) FROM h WHERE recorded_at IS NULL)
  UNION ALL SELECT 'his07', 'valid_min', 'view_count', (SELECT count(*) FROM h WHERE view_count < 0)
  UNION ALL SELECT 'his08', 'valid_min', 'like_count', (SELECT count(*) FROM h WHERE like_count < 0)
  UNION ALL SELECT 'his09', 'valid_min', 'comment_count', (SELECT count(*) FROM h WHERE comment_count < 0)
  UNION ALL SELECT 'his10', 'failed_rows', NULL, (SELECT count(*) FROM h WHERE like_count > view_count)
  UNION ALL SELECT 'his11', 'failed_rows', NULL, (SELECT count(*) FROM h WHERE comment_count > view_count)
  UNION ALL SELECT 'his12', 'failed_rows', NULL, (SELECT count(*) FROM h WHERE recorded_at > {_HISTORY_NOW})
  UNION ALL SELECT 'his13', 'freshness', 'recorded_at', {_fresh('recorded_at', 'h', _HISTORY_NOW)}
  UNION ALL SELECT 'his14', 'freshness', 'created_at', {_fresh('created_at', 'h', _HISTORY_NOW)}
  UNION ALL SELECT 'his15', 'reference', 'video_id', (SELECT count(*) FROM h WHERE video_id IS NOT NULL
      AND video_id NOT IN (SELECT video_id FROM warehouse_videos WHERE video_id IS NOT NULL))
  UNION ALL SELECT 'his16', 'failed_rows', NULL, (SELECT count(*) FROM h WHERE view_count = 0 AND like_count > 0)
  UNION ALL SELECT 'his17', 'failed_rows', NULL, (SELECT count(*) FROM h WHERE view_count = 0 AND comment_count > 0)
)
SELECT check_id, 'history' AS table_name, kind, column_name, CAST(value AS BIGINT) AS value,
  CASE WHEN kind = 'row_count' THEN (CASE WHEN value > 0 THEN 'pass' ELSE 'fail' END)
       WHEN kind = 'freshness' THEN (CASE WHEN value < 86400 THEN 'pass' ELSE 'fail' END)
       ELSE (CASE WHEN value = 0 THEN 'pass' ELSE 'fail' END) END AS outcome
FROM m
"""

QUALITY_FAILED_ROWS_SQL = f"""
SELECT 'dim11' AS check_id, 'dimension' AS table_name, video_id AS row_key FROM warehouse_videos
  WHERE duration_label = 'short' AND duration_seconds >= 60
UNION ALL SELECT 'dim12', 'dimension', video_id FROM warehouse_videos
  WHERE duration_label = 'long' AND duration_seconds < 60
UNION ALL SELECT 'dim13', 'dimension', video_id FROM warehouse_videos WHERE duration_seconds IS NULL
UNION ALL SELECT 'dim17', 'dimension', video_id FROM warehouse_videos WHERE published_at > {_EXPORT_NOW}
UNION ALL SELECT 'his10', 'history', CAST(id AS VARCHAR) FROM warehouse_stats WHERE like_count > view_count
UNION ALL SELECT 'his11', 'history', CAST(id AS VARCHAR) FROM warehouse_stats WHERE comment_count > view_count
UNION ALL SELECT 'his12', 'history', CAST(id AS VARCHAR) FROM warehouse_stats WHERE recorded_at > {_EXPORT_NOW}
UNION ALL SELECT 'his16', 'history', CAST(id AS VARCHAR) FROM warehouse_stats WHERE view_count = 0 AND like_count > 0
UNION ALL SELECT 'his17', 'history', CAST(id AS VARCHAR) FROM warehouse_stats WHERE view_count = 0 AND comment_count > 0
"""

# ------------------------------------------------------------------ extract

CHANNEL_RESOLVE_SQL = """
SELECT response_id, channel_id, items[1].contentDetails.relatedPlaylists.uploads AS playlist_id,
  CAST(items[1].statistics.videoCount AS BIGINT) AS video_count, coalesce(len(items), 0) > 0 AS found
FROM channel_responses
"""

_NEWEST_RESPONSE = """
newest AS (
  SELECT channel_id, channel_handle, fetched_at AS run_start,
    CAST(items[1].statistics.videoCount AS BIGINT) AS declared
  FROM channel_responses
  QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY fetched_at DESC, response_id DESC) = 1
),
runs AS (SELECT * FROM newest WHERE declared IS NOT NULL OR channel_id IN
         (SELECT channel_id FROM channel_responses WHERE len(items) > 0
          QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY fetched_at DESC, response_id DESC) = 1))
"""

_WALK = """
pg AS (
  SELECT p.* FROM playlist_pages p WHERE channel_id IN (SELECT channel_id FROM runs)
  QUALIFY row_number() OVER (PARTITION BY channel_id, page_no ORDER BY response_id) = 1
),
ids AS (
  SELECT channel_id, vid AS video_id, min(page_no) AS first_page
  FROM (SELECT channel_id, page_no, unnest(items).contentDetails.videoId AS vid FROM pg)
  WHERE vid IS NOT NULL GROUP BY 1, 2
),
walk AS (
  SELECT pg.channel_id, pg.page_no, pg.next_page_token, runs.declared,
    (SELECT count(*) FROM ids WHERE ids.channel_id = pg.channel_id AND ids.first_page <= pg.page_no) AS seen
  FROM pg JOIN runs USING (channel_id)
),
stop AS (
  SELECT channel_id, coalesce(min(page_no) FILTER (WHERE seen >= declared OR next_page_token IS NULL),
                              max(page_no)) AS end_page
  FROM walk GROUP BY channel_id
),
walked AS (SELECT ids.channel_id, ids.video_id, CAST(ids.first_page AS INTEGER) AS first_page
           FROM ids JOIN stop USING (channel_id) WHERE ids.first_page <= stop.end_page)
"""

PLAYLIST_VIDEO_IDS_SQL = "WITH" + _NEWEST_RESPONSE + "," + _WALK + "SELECT * FROM walked"

ID_BATCHES_SQL = "WITH" + _NEWEST_RESPONSE + "," + _WALK + """,
n AS (SELECT channel_id, video_id,
        row_number() OVER (PARTITION BY channel_id ORDER BY video_id) AS k FROM walked)
SELECT channel_id, CAST((k - 1) // 50 + 1 AS INTEGER) AS batch_no,
  string_agg(video_id, ',' ORDER BY video_id) AS ids, CAST(count(*) AS INTEGER) AS size
FROM n GROUP BY 1, 2
"""

VIDEO_DETAILS_FLATTEN_SQL = f"""
WITH x AS (
  SELECT response_id, channel_id, unnest(items) AS it,
    unnest(range(0, len(items))) AS pos
  FROM detail_batches
)
SELECT response_id, CAST(pos AS INTEGER) AS pos, channel_id, it.id AS video_id,
  it.snippet.title AS title, it.snippet.publishedAt AS published_at,
  it.contentDetails.duration AS duration, {readable_sql('it.contentDetails.duration')} AS duration_readable,
  it.statistics.viewCount AS view_count, it.statistics.likeCount AS like_count,
  it.statistics.commentCount AS comment_count
FROM x
"""

_FOUND_RUNS = """
runs AS (
  SELECT channel_id, fetched_at AS run_start, CAST(items[1].statistics.videoCount AS BIGINT) AS declared
  FROM channel_responses WHERE len(items) > 0
  QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY fetched_at DESC, response_id DESC) = 1
),
listed AS (
  SELECT DISTINCT p.channel_id, vid AS video_id, page_no FROM
  (SELECT channel_id, page_no, fetched_at, unnest(items).contentDetails.videoId AS vid FROM playlist_pages) p
  JOIN runs r ON p.channel_id = r.channel_id AND p.fetched_at >= r.run_start WHERE vid IS NOT NULL
),
detailed AS (
  SELECT DISTINCT b.channel_id, vid AS video_id FROM
  (SELECT channel_id, fetched_at, unnest(items).id AS vid FROM detail_batches) b
  JOIN runs r ON b.channel_id = r.channel_id AND b.fetched_at >= r.run_start WHERE vid IS NOT NULL
)
"""

DECLARED_COUNT_RECONCILIATION_SQL = "WITH" + _FOUND_RUNS + """
SELECT r.channel_id, r.declared,
  (SELECT count(DISTINCT video_id) FROM listed l WHERE l.channel_id = r.channel_id) AS listed,
  (SELECT count(*) FROM detailed d WHERE d.channel_id = r.channel_id) AS detailed,
  (SELECT count(DISTINCT video_id) FROM listed l WHERE l.channel_id = r.channel_id
     AND NOT EXISTS (SELECT 1 FROM detailed d WHERE d.channel_id = l.channel_id
                     AND d.video_id = l.video_id)) AS undetailed
FROM runs r
"""

UNDETAILED_VIDEOS_SQL = "WITH" + _FOUND_RUNS + """
SELECT channel_id, video_id, CAST(min(page_no) AS INTEGER) AS first_page FROM listed l
WHERE NOT EXISTS (SELECT 1 FROM detailed d WHERE d.channel_id = l.channel_id AND d.video_id = l.video_id)
GROUP BY 1, 2
"""

# -------------------------------------------------------------------- loads

LOAD_SNAPSHOT_ARCHIVE_SQL = APPLIED_SNAPSHOT_CTES + """
SELECT af.file_name, af.channel_id, af.extraction_time,
  (SELECT count(*) FROM s n WHERE n.file_name = af.file_name) AS videos,
  (SELECT count(*) FROM s n WHERE n.file_name = af.file_name AND NOT EXISTS
     (SELECT 1 FROM s o JOIN af p ON o.file_name = p.file_name
      WHERE p.channel_id = af.channel_id AND p.file_seq = af.file_seq - 1 AND o.video_id = n.video_id)) AS inserted,
  (SELECT count(*) FROM s n WHERE n.file_name = af.file_name AND EXISTS
     (SELECT 1 FROM s o JOIN af p ON o.file_name = p.file_name
      WHERE p.channel_id = af.channel_id AND p.file_seq = af.file_seq - 1 AND o.video_id = n.video_id)) AS updated,
  (SELECT count(*) FROM s o JOIN af p ON o.file_name = p.file_name
   WHERE p.channel_id = af.channel_id AND p.file_seq = af.file_seq - 1 AND NOT EXISTS
     (SELECT 1 FROM s n WHERE n.file_name = af.file_name AND n.video_id = o.video_id)) AS deleted
FROM af
"""

LOAD_LATEST_SNAPSHOT_SQL = APPLIED_SNAPSHOT_CTES + f""",
pick AS (SELECT * FROM uf QUALIFY row_number() OVER (PARTITION BY channel_id
         ORDER BY modified_at DESC, file_name DESC) = 1)
SELECT snap.video_id, snap.title, {iso_ts('snap.published_at')} AS published_at, snap.duration,
  snap.duration_readable, CAST(coalesce(snap.view_count, '0') AS BIGINT) AS view_count,
  CAST(coalesce(snap.like_count, '0') AS BIGINT) AS like_count,
  CAST(coalesce(snap.comment_count, '0') AS BIGINT) AS comment_count,
  pick.channel_id, pick.channel_handle, pick.extraction_time AS extraction_date
FROM snap JOIN pick USING (file_name)
"""

# ------------------------------------------------------- more replay views

DIMENSION_STATE_SQL = LIVE_RUNS_CTES + f""",
st AS (
  SELECT live.video_id, live.title, {iso_ts('fr.published_at')} AS published_at, fr.duration,
    fr.duration_readable, {duration_seconds_sql('fr.duration')} AS secs, live.channel_id,
    fr.channel_handle, fr.extraction_time AS created_at, live.extraction_time AS updated_at
  FROM live JOIN first_row fr ON fr.video_id = live.video_id AND fr.channel_id = live.channel_id
)
SELECT video_id, title, published_at, duration, duration_readable,
  to_microseconds(CAST(round(secs * 1000000) AS BIGINT)) AS duration_seconds,
  CASE WHEN secs < 60 THEN 'short' ELSE 'long' END AS duration_label,
  channel_id, channel_handle, created_at, updated_at
FROM st
"""

QUALITY_CHECKS_STAGING_SQL = LIVE_RUNS_CTES + f""",
stg AS (
  SELECT live.video_id, live.title, {iso_ts('fr.published_at')} AS published_at, fr.duration,
    fr.duration_readable, live.view_count, live.like_count, live.comment_count, live.channel_id,
    fr.channel_handle, live.extraction_time AS extraction_date, fr.extraction_time AS created_at
  FROM live JOIN first_row fr ON fr.video_id = live.video_id AND fr.channel_id = live.channel_id
),
nw AS (SELECT date_trunc('day', max(extraction_date)) + INTERVAL 1 DAY AS now FROM stg),
m AS (
  SELECT 'stg01' AS check_id, 'row_count' AS kind, NULL AS column_name, (SELECT count(*) FROM stg) AS value
  UNION ALL SELECT 'stg02', 'missing', 'video_id', (SELECT count(*) FROM stg WHERE video_id IS NULL)
  UNION ALL SELECT 'stg03', 'missing', 'title', (SELECT count(*) FROM stg WHERE title IS NULL)
  UNION ALL SELECT 'stg04', 'missing', 'published_at', (SELECT count(*) FROM stg WHERE published_at IS NULL)
  UNION ALL SELECT 'stg05', 'missing', 'duration', (SELECT count(*) FROM stg WHERE duration IS NULL)
  UNION ALL SELECT 'stg06', 'missing', 'duration_readable', (SELECT count(*) FROM stg WHERE duration_readable IS NULL)
  UNION ALL SELECT 'stg07', 'missing', 'channel_id', (SELECT count(*) FROM stg WHERE channel_id IS NULL)
  UNION ALL SELECT 'stg08', 'missing', 'channel_handle', (SELECT count(*) FROM stg WHERE channel_handle IS NULL)
  UNION ALL SELECT 'stg09', 'missing', 'extraction_date', (SELECT count(*) FROM stg WHERE extraction_date IS NULL)
  UNION ALL SELECT 'stg10', 'length', 'video_id', (SELECT count(*) FROM stg WHERE length(video_id) <> 11)
  UNION ALL SELECT 'stg11', 'length', 'title', (SELECT count(*) FROM stg WHERE length(title) < 1 OR length(title) > 500)
  UNION ALL SELECT 'stg12', 'regex', 'duration', (SELECT count(*) FROM stg WHERE NOT regexp_matches(duration, '^P.*'))
  UNION ALL SELECT 'stg13', 'regex', 'duration_readable', (SELECT count(*) FROM stg WHERE NOT regexp_full_match(duration_readable, '[0-9]+:[0-9]{{2}}(:[0-9]{{2}})?'))
  UNION ALL SELECT 'stg14', 'length', 'channel_id', (SELECT count(*) FROM stg WHERE length(channel_id) < 10 OR length(channel_id) > 50)
  UNION ALL SELECT 'stg15', 'valid_min', 'view_count', (SELECT count(*) FROM stg WHERE view_count < 0)
  UNION ALL SELECT 'stg16', 'valid_min', 'like_count', (SELECT count(*) FROM stg WHERE like_count < 0)
  UNION ALL SELECT 'stg17', 'valid_min', 'comment_count', (SELECT count(*) FROM stg WHERE comment_count < 0)
  UNION ALL SELECT 'stg18', 'duplicates', 'video_id', (SELECT count(*) FROM (SELECT video_id FROM stg WHERE video_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg19', 'freshness', 'extraction_date', (SELECT CAST(floor(date_diff('microsecond', max(extraction_date), (SELECT now FROM nw)) / 1000000.0) AS BIGINT) FROM stg)
  UNION ALL SELECT 'stg20', 'freshness', 'created_at', (SELECT CAST(floor(date_diff('microsecond', max(created_at), (SELECT now FROM nw)) / 1000000.0) AS BIGINT) FROM stg)
)
SELECT check_id, 'staging' AS table_name, kind, column_name, CAST(value AS BIGINT) AS value,
  CASE WHEN kind = 'row_count' THEN (CASE WHEN value > 0 THEN 'pass' ELSE 'fail' END)
       WHEN kind = 'freshness' THEN (CASE WHEN value < 86400 THEN 'pass' ELSE 'fail' END)
       ELSE (CASE WHEN value = 0 THEN 'pass' ELSE 'fail' END) END AS outcome
FROM m
"""

STATS_AS_OF_SQL = f"""
SELECT video_id, view_count, like_count, comment_count, recorded_at FROM warehouse_stats
WHERE video_id IS NOT NULL AND recorded_at <= {_HISTORY_NOW}
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY recorded_at DESC, id DESC) = 1
"""

DAILY_STATS_GRID_SQL = f"""
WITH e AS (SELECT CAST({_HISTORY_NOW} - INTERVAL 1 DAY AS DATE) AS end_date),
s AS (SELECT * FROM warehouse_stats WHERE video_id IS NOT NULL
      AND CAST(recorded_at AS DATE) <= (SELECT end_date FROM e)),
f AS (SELECT video_id, min(CAST(recorded_at AS DATE)) AS first_day FROM s GROUP BY 1),
g AS (SELECT video_id, CAST(unnest(generate_series(first_day, (SELECT end_date FROM e), INTERVAL 1 DAY)) AS DATE) AS day FROM f)
SELECT g.video_id, g.day, x.view_count, x.like_count, x.comment_count, x.recorded_at AS source_time
FROM g JOIN LATERAL (
  SELECT * FROM s WHERE s.video_id = g.video_id AND CAST(s.recorded_at AS DATE) <= g.day
  ORDER BY recorded_at DESC, id DESC LIMIT 1) x ON true
"""

VIEW_TREND_SLOPES_SQL = f"""
WITH s AS (
  SELECT video_id, recorded_at, view_count FROM warehouse_stats
  WHERE video_id IS NOT NULL AND view_count IS NOT NULL AND recorded_at <= {_HISTORY_NOW}
  QUALIFY row_number() OVER (PARTITION BY video_id, recorded_at ORDER BY id DESC) = 1
)
SELECT video_id, count(*) AS points,
  regr_slope(CAST(view_count AS DOUBLE), date_diff('microsecond', TIMESTAMP '1970-01-01', recorded_at) / 86400000000.0) AS slope
FROM s GROUP BY video_id HAVING count(*) >= 2
"""

COUNTER_ANOMALIES_SQL = _PAIRS + """,
d AS (SELECT video_id, channel_id, extraction_time, view_count - prev_view_count AS delta
      FROM pairs WHERE view_count IS NOT NULL AND prev_view_count IS NOT NULL),
m AS (SELECT channel_id, extraction_time, median(delta) AS m FROM d GROUP BY 1, 2),
a AS (SELECT d.channel_id, d.extraction_time, median(abs(d.delta - m.m)) AS mad
      FROM d JOIN m USING (channel_id, extraction_time) GROUP BY 1, 2)
SELECT d.video_id, d.extraction_time, d.delta, CAST(m.m AS DOUBLE) AS m, CAST(a.mad AS DOUBLE) AS mad
FROM d JOIN m USING (channel_id, extraction_time) JOIN a USING (channel_id, extraction_time)
WHERE a.mad > 0 AND abs(d.delta - m.m) > 10 * a.mad
"""

ARCHIVE_ENVELOPES_SQL = APPLIED_SNAPSHOT_CTES + """,
d AS (SELECT DISTINCT ON (file_name, pos) * FROM snapshot_entries),
v AS (SELECT file_name, list({'pos': pos, 'video_id': video_id, 'title': title,
        'published_at': published_at, 'duration': duration, 'duration_readable': duration_readable,
        'view_count': view_count, 'like_count': like_count, 'comment_count': comment_count}
        ORDER BY pos) AS videos FROM d GROUP BY file_name)
SELECT uf.file_name, uf.channel_handle, uf.channel_id, uf.extraction_date, uf.total_videos,
  coalesce(v.videos, []) AS videos
FROM uf LEFT JOIN v USING (file_name)
"""

API_ARCHIVE_RECONCILIATION_SQL = APPLIED_SNAPSHOT_CTES + """,
items AS (
  SELECT channel_id, fetched_at, response_id, pos, it.id AS video_id, it.snippet.title AS title,
    it.snippet.publishedAt AS published_at, it.contentDetails.duration AS duration,
    it.statistics.viewCount AS view_count, it.statistics.likeCount AS like_count,
    it.statistics.commentCount AS comment_count
  FROM (SELECT channel_id, fetched_at, response_id, unnest(items) AS it,
          unnest(range(0, len(items))) AS pos FROM detail_batches)
  WHERE it.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY channel_id, it.id ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1
),
near AS (
  SELECT i.*, (SELECT u.file_name FROM uf u WHERE u.channel_id = i.channel_id
     ORDER BY abs(date_diff('microsecond', i.fetched_at, u.extraction_time)), u.extraction_time, u.file_name
     LIMIT 1) AS file_name
  FROM items i
),
j AS (SELECT near.*, snap.title AS a_title, snap.published_at AS a_published_at,
        snap.duration AS a_duration, snap.view_count AS a_view_count, snap.like_count AS a_like_count,
        snap.comment_count AS a_comment_count, snap.video_id IS NOT NULL AS found
      FROM near LEFT JOIN snap ON snap.file_name = near.file_name AND snap.video_id = near.video_id
      WHERE near.file_name IS NOT NULL)
SELECT video_id, file_name, 'missing' AS field, NULL AS api_value, NULL AS archive_value FROM j WHERE NOT found
UNION ALL SELECT video_id, file_name, 'title', title, a_title FROM j WHERE found AND title IS DISTINCT FROM a_title
UNION ALL SELECT video_id, file_name, 'published_at', published_at, a_published_at FROM j WHERE found AND published_at IS DISTINCT FROM a_published_at
UNION ALL SELECT video_id, file_name, 'duration', duration, a_duration FROM j WHERE found AND duration IS DISTINCT FROM a_duration
UNION ALL SELECT video_id, file_name, 'view_count', view_count, a_view_count FROM j WHERE found AND view_count IS DISTINCT FROM a_view_count
UNION ALL SELECT video_id, file_name, 'like_count', like_count, a_like_count FROM j WHERE found AND like_count IS DISTINCT FROM a_like_count
UNION ALL SELECT video_id, file_name, 'comment_count', comment_count, a_comment_count FROM j WHERE found AND comment_count IS DISTINCT FROM a_comment_count
"""

EXTRACT_CHANNEL_SNAPSHOTS_SQL = "WITH" + _NEWEST_RESPONSE + """,
pg AS (
  SELECT p.* FROM playlist_pages p JOIN runs r ON p.channel_id = r.channel_id AND p.fetched_at >= r.run_start
  QUALIFY row_number() OVER (PARTITION BY p.channel_id, p.page_no ORDER BY p.response_id) = 1
),""" + _WALK.split("),\n", 1)[1] + f""",
det AS (
  SELECT b.channel_id, b.fetched_at, b.response_id, x.pos, x.it
  FROM (SELECT channel_id, fetched_at, response_id, unnest(items) AS it, unnest(range(0, len(items))) AS pos
        FROM detail_batches) x
  JOIN detail_batches b ON b.response_id = x.response_id
  JOIN runs r ON b.channel_id = r.channel_id AND b.fetched_at >= r.run_start
  WHERE x.it.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY b.channel_id, x.it.id ORDER BY b.fetched_at DESC, b.response_id DESC, x.pos DESC) = 1
),
vids AS (
  SELECT d.channel_id, d.it.id AS video_id, d.it.snippet.title AS title,
    d.it.snippet.publishedAt AS published_at, d.it.contentDetails.duration AS duration,
    {readable_sql('d.it.contentDetails.duration')} AS duration_readable,
    d.it.statistics.viewCount AS view_count, d.it.statistics.likeCount AS like_count,
    d.it.statistics.commentCount AS comment_count
  FROM det d JOIN walked w ON w.channel_id = d.channel_id AND w.video_id = d.it.id
)
SELECT r.channel_id, r.channel_handle, count(v.video_id) AS total_videos,
  coalesce(list({{'video_id': v.video_id, 'title': v.title, 'published_at': v.published_at,
    'duration': v.duration, 'duration_readable': v.duration_readable, 'view_count': v.view_count,
    'like_count': v.like_count, 'comment_count': v.comment_count}} ORDER BY v.video_id)
    FILTER (WHERE v.video_id IS NOT NULL), []) AS videos
FROM runs r LEFT JOIN vids v USING (channel_id)
GROUP BY r.channel_id, r.channel_handle
"""

CHANNEL_WEEKLY_GROWTH_SQL = _PAIRS + """,
g AS (SELECT channel_id, CAST(date_trunc('week', extraction_time) AS DATE) AS week,
        sum(view_count - prev_view_count) AS vg, sum(like_count - prev_like_count) AS lg,
        sum(comment_count - prev_comment_count) AS cg
      FROM pairs GROUP BY 1, 2),
w AS (SELECT channel_id, CAST(date_trunc('week', extraction_time) AS DATE) AS week, count(*) AS snapshots
      FROM af GROUP BY 1, 2)
SELECT w.channel_id, w.week, w.snapshots, coalesce(g.vg, 0)::BIGINT AS view_growth,
  coalesce(g.lg, 0)::BIGINT AS like_growth, coalesce(g.cg, 0)::BIGINT AS comment_growth
FROM w LEFT JOIN g USING (channel_id, week)
"""
