"""Named jobs: every job the package offers, as a function of (spark, tables_dir)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pacekeeper.plans import extract, load, refresh, register, repair, reports, snapshot, summaries
from pacekeeper.streaming import elt, notifications, raw_stream, summary_history, summary_stream

Job = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Job]:
    """Job name -> job. Jobs that write take an optional work folder as a third argument."""
    return {
        # summaries
        "weekly_summary": summaries.weekly_summary,
        "monthly_summary": summaries.monthly_summary,
        "weekly_summary_monday_start": summaries.weekly_summary_monday_start,
        "per_athlete_weekly_summary": summaries.per_athlete_weekly_summary,
        "per_athlete_monthly_summary": summaries.per_athlete_monthly_summary,
        "activity_metrics": summaries.activity_metrics,
        "calendar_periods": summaries.calendar_periods,
        "approx_distinct_ids_per_month": summaries.approx_distinct_ids_per_month,
        "moving_time_pace": summaries.moving_time_pace,
        "athlete_period_rank": summaries.athlete_period_rank,
        "refresh_summary": refresh.refresh_summary,
        "per_athlete_unified_summary": refresh.per_athlete_unified_summary,
        "incremental_summary_refresh": refresh.incremental_summary_refresh,
        # ingestion
        "extract_activities": extract.extract_activities,
        "staging_sink": extract.staging_sink,
        "durable_cursor": extract.durable_cursor,
        "valid_rejected_split": extract.valid_rejected_split,
        "load_staged_files": load.load_staged_files,
        "append_sink": load.append_sink,
        "stored_id_register": register.stored_id_register,
        "source_snapshot_upsert": snapshot.source_snapshot_upsert,
        "cursor_gap_repair": repair.cursor_gap_repair,
        "sync_source_changes": repair.sync_source_changes,
        # streams (run until caught up)
        "notification_stream_dedup": notifications.notification_stream_dedup,
        "notification_triggered_extract": notifications.notification_triggered_extract,
        "raw_stream_validate_flatten": raw_stream.raw_stream_validate_flatten,
        "summary_history": summary_history.summary_history,
        "streaming_unified_summary": summary_stream.streaming_unified_summary,
        "activity_elt_stream": elt.activity_elt_stream,
        # reports and audits
        **{name: getattr(reports, name) for name in (
            "duration_end_time", "nested_field_access", "required_violations",
            "rejection_counts_by_field", "flatten_activities", "raw_delivery_dedup",
            "current_cursor", "incremental_scan", "cursor_skipped_records",
            "high_water_mark_label", "conform_schema", "stored_ids", "insert_if_absent_load",
            "multi_file_first_wins", "staged_file_scan", "activity_table_read", "staging_view",
            "duplicate_ids_in_store", "conflicting_staged_versions", "staged_not_loaded",
            "label_collisions", "redelivered_files", "file_event_reconciliation",
            "source_edits_not_applied", "refresh_triggers", "failed_loads",
            "notification_dedup", "notification_fields", "notified_accounts",
            "upload_lag_by_athlete", "sport_mix_by_month", "activity_progress",
            "overlapping_recordings")},
    }
