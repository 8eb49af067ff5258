"""Named jobs of the library, for the command line and the test suite.

``JOBS`` maps a job name to a function ``(spark, root) -> DataFrame``;
``REFERENCE_SQL`` maps some of them to a DuckDB statement of their result.
"""

from __future__ import annotations

from reelhouse.plans import archive_jobs as archive
from reelhouse.plans import daily_runs, repair, statistics_refresh, warehouse_views
from reelhouse.plans import extract_jobs as extract
from reelhouse.plans import load_jobs as load
from reelhouse.plans import model_jobs as model
from reelhouse.plans import pipeline_jobs as pipeline
from reelhouse.plans import reference_sql as ref
from reelhouse.plans import replay_jobs as replay
from reelhouse.plans import warehouse_jobs as warehouse

JOBS = {
    "live_video_latest_stats": replay.live_video_latest_stats,
    "staging_state": replay.staging_state,
    "dimension_state": replay.dimension_state,
    "history_state": replay.history_state,
    "snapshot_rows": archive.snapshot_rows,
    "snapshot_dedup_last": archive.snapshot_dedup_last,
    "entry_counters": archive.entry_counters,
    "malformed_counters": archive.malformed_counters,
    "entry_timestamps": archive.entry_timestamps,
    "duration_enrich": archive.duration_enrich,
    "duration_readable_audit": archive.duration_readable_audit,
    "latest_snapshot_file": archive.latest_snapshot_file,
    "cross_channel_claims": archive.cross_channel_claims,
    "snapshot_diff": archive.snapshot_diff,
    "video_daily_deltas": archive.video_daily_deltas,
    "channel_daily_totals": archive.channel_daily_totals,
    "top_growth_videos": archive.top_growth_videos,
    "counter_regressions": archive.counter_regressions,
    "video_presence_spans": archive.video_presence_spans,
    "channel_daily_churn": archive.channel_daily_churn,
    "title_change_log": archive.title_change_log,
    "frozen_duration_drift": archive.frozen_duration_drift,
    "snapshot_file_audit": archive.snapshot_file_audit,
    "missing_snapshot_days": archive.missing_snapshot_days,
    "channel_handle_history": archive.channel_handle_history,
    "capture_lag": archive.capture_lag,
    "deleted_videos_log": archive.deleted_videos_log,
    "counter_anomalies": archive.counter_anomalies,
    "archive_envelopes": archive.archive_envelopes,
    "approx_distinct_videos": archive.approx_distinct_videos,
    "approx_view_quantiles": archive.approx_view_quantiles,
    "videos_latest_stats": warehouse.videos_latest_stats,
    "video_stats_history": warehouse.video_stats_history,
    "duration_distribution": warehouse.duration_distribution,
    "engagement_rates": warehouse.engagement_rates,
    "stats_as_of": warehouse.stats_as_of,
    "daily_stats_grid": warehouse.daily_stats_grid,
    "history_replay_pairs": warehouse.history_replay_pairs,
    "history_compaction": warehouse.history_compaction,
    "orphan_history": warehouse.orphan_history,
    "publish_cadence_weekly": warehouse.publish_cadence_weekly,
    "channel_view_rollup": warehouse.channel_view_rollup,
    "shorts_share_by_channel": warehouse.shorts_share_by_channel,
    "duplicate_titles_in_channel": warehouse.duplicate_titles_in_channel,
    "channel_summary": warehouse.channel_summary,
    "view_trend_slopes": warehouse.view_trend_slopes,
    "approx_title_token_top": warehouse.approx_title_token_top,
    "export_handover_gaps": warehouse.export_handover_gaps,
    "quality_checks_dimension": warehouse.quality_checks_dimension,
    "quality_checks_history": warehouse.quality_checks_history,
    "quality_checks_staging": warehouse.quality_checks_staging,
    "quality_failed_rows": warehouse.quality_failed_rows,
    "warehouse_import": warehouse.warehouse_import,
    "channel_resolve": extract.channel_resolve,
    "playlist_video_ids": extract.playlist_video_ids,
    "id_batches": extract.id_batches,
    "video_details_flatten": extract.video_details_flatten,
    "extract_channel_snapshots": extract.extract_channel_snapshots,
    "declared_count_reconciliation": extract.declared_count_reconciliation,
    "undetailed_videos": extract.undetailed_videos,
    "api_archive_reconciliation": extract.api_archive_reconciliation,
    "load_snapshot_archive": load.load_snapshot_archive,
    "load_latest_snapshot": load.load_latest_snapshot,
    "quality_scan": pipeline.quality_scan,
    "daily_refresh": pipeline.daily_refresh,
    "warehouse_export": pipeline.warehouse_export,
    "resume_from_export": pipeline.resume_from_export,
    "view_forecast_next_day": model.view_forecast_next_day,
    "engagement_clusters": model.engagement_clusters,
    "channel_weekly_growth": archive.channel_weekly_growth,
    "dimension_versions": archive.dimension_versions,
    "late_snapshot_backfill": repair.late_snapshot_backfill,
    "load_run_audit": daily_runs.load_run_audit,
    "loaded_warehouse_views": warehouse_views.loaded_warehouse_views,
    "statistics_refresh": statistics_refresh.statistics_refresh,
}

REFERENCE_SQL = {
    "live_video_latest_stats": ref.LIVE_VIDEO_LATEST_STATS_SQL,
    "staging_state": ref.STAGING_STATE_SQL,
    "history_state": ref.HISTORY_STATE_SQL,
    "snapshot_rows": ref.SNAPSHOT_ROWS_SQL,
    "snapshot_dedup_last": ref.SNAPSHOT_DEDUP_LAST_SQL,
    "entry_counters": ref.ENTRY_COUNTERS_SQL,
    "malformed_counters": ref.MALFORMED_COUNTERS_SQL,
    "entry_timestamps": ref.ENTRY_TIMESTAMPS_SQL,
    "duration_enrich": ref.DURATION_ENRICH_SQL,
    "duration_readable_audit": ref.DURATION_READABLE_AUDIT_SQL,
    "latest_snapshot_file": ref.LATEST_SNAPSHOT_FILE_SQL,
    "cross_channel_claims": ref.CROSS_CHANNEL_CLAIMS_SQL,
    "snapshot_diff": ref.SNAPSHOT_DIFF_SQL,
    "video_daily_deltas": ref.VIDEO_DAILY_DELTAS_SQL,
    "channel_daily_totals": ref.CHANNEL_DAILY_TOTALS_SQL,
    "top_growth_videos": ref.TOP_GROWTH_VIDEOS_SQL,
    "counter_regressions": ref.COUNTER_REGRESSIONS_SQL,
    "video_presence_spans": ref.VIDEO_PRESENCE_SPANS_SQL,
    "channel_daily_churn": ref.CHANNEL_DAILY_CHURN_SQL,
    "title_change_log": ref.TITLE_CHANGE_LOG_SQL,
    "frozen_duration_drift": ref.FROZEN_DURATION_DRIFT_SQL,
    "snapshot_file_audit": ref.SNAPSHOT_FILE_AUDIT_SQL,
    "missing_snapshot_days": ref.MISSING_SNAPSHOT_DAYS_SQL,
    "channel_handle_history": ref.CHANNEL_HANDLE_HISTORY_SQL,
    "capture_lag": ref.CAPTURE_LAG_SQL,
    "deleted_videos_log": ref.DELETED_VIDEOS_LOG_SQL,
    "approx_distinct_videos": ref.APPROX_DISTINCT_VIDEOS_SQL,
    "videos_latest_stats": ref.VIDEOS_LATEST_STATS_SQL,
    "video_stats_history": ref.VIDEO_STATS_HISTORY_SQL,
    "duration_distribution": ref.DURATION_DISTRIBUTION_SQL,
    "engagement_rates": ref.ENGAGEMENT_RATES_SQL,
    "history_replay_pairs": ref.HISTORY_REPLAY_PAIRS_SQL,
    "history_compaction": ref.HISTORY_COMPACTION_SQL,
    "orphan_history": ref.ORPHAN_HISTORY_SQL,
    "publish_cadence_weekly": ref.PUBLISH_CADENCE_WEEKLY_SQL,
    "channel_view_rollup": ref.CHANNEL_VIEW_ROLLUP_SQL,
    "shorts_share_by_channel": ref.SHORTS_SHARE_BY_CHANNEL_SQL,
    "channel_summary": ref.CHANNEL_SUMMARY_SQL,
    "export_handover_gaps": ref.EXPORT_HANDOVER_GAPS_SQL,
    "warehouse_import": ref.WAREHOUSE_IMPORT_SQL,
    "quality_checks_dimension": ref.QUALITY_CHECKS_DIMENSION_SQL,
    "quality_checks_history": ref.QUALITY_CHECKS_HISTORY_SQL,
    "quality_failed_rows": ref.QUALITY_FAILED_ROWS_SQL,
    "channel_resolve": ref.CHANNEL_RESOLVE_SQL,
    "playlist_video_ids": ref.PLAYLIST_VIDEO_IDS_SQL,
    "id_batches": ref.ID_BATCHES_SQL,
    "video_details_flatten": ref.VIDEO_DETAILS_FLATTEN_SQL,
    "declared_count_reconciliation": ref.DECLARED_COUNT_RECONCILIATION_SQL,
    "undetailed_videos": ref.UNDETAILED_VIDEOS_SQL,
    "load_snapshot_archive": ref.LOAD_SNAPSHOT_ARCHIVE_SQL,
    "load_latest_snapshot": ref.LOAD_LATEST_SNAPSHOT_SQL,
    "dimension_state": ref.DIMENSION_STATE_SQL,
    "quality_checks_staging": ref.QUALITY_CHECKS_STAGING_SQL,
    "stats_as_of": ref.STATS_AS_OF_SQL,
    "daily_stats_grid": ref.DAILY_STATS_GRID_SQL,
    "view_trend_slopes": ref.VIEW_TREND_SLOPES_SQL,
    "counter_anomalies": ref.COUNTER_ANOMALIES_SQL,
    "archive_envelopes": ref.ARCHIVE_ENVELOPES_SQL,
    "api_archive_reconciliation": ref.API_ARCHIVE_RECONCILIATION_SQL,
    "extract_channel_snapshots": ref.EXTRACT_CHANNEL_SNAPSHOTS_SQL,
    "channel_weekly_growth": ref.CHANNEL_WEEKLY_GROWTH_SQL,
}
