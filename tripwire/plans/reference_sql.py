"""Reference SQL of the batch jobs, by job name, for tests against DuckDB."""

from __future__ import annotations

from tripwire.plans import behaviour, campaigns, nightly, per_device, quarantine, reports, rule_edits, rule_eval, split, summaries, summary_audit
from tripwire.streaming import jobs


def reference_sql() -> dict[str, str]:
    return {
        "sequence_patterns": behaviour.SEQUENCE_PATTERNS_SQL,
        "sequence_discovery": behaviour.SEQUENCE_DISCOVERY_SQL,
        "rule_backtest": rule_edits.RULE_BACKTEST_SQL,
        "summary_audit": summary_audit.SUMMARY_AUDIT_SQL,
        "nightly_campaign_run": nightly.NIGHTLY_CAMPAIGN_RUN_SQL,
        "match_cooldown": campaigns.MATCH_COOLDOWN_SQL,
        "campaign_conversion": campaigns.CAMPAIGN_CONVERSION_SQL,
        "reject_quarantine": quarantine.REJECT_QUARANTINE_SQL,
        "rule_match": rule_eval.RULE_MATCH_SQL,
        "shared_conditions": rule_eval.RULE_MATCH_SQL,
        "project_match": rule_eval.PROJECT_MATCH_SQL,
        "match_daily_summary": rule_eval.MATCH_DAILY_SUMMARY_SQL,
        "filter_trigger": rule_eval.FILTER_TRIGGER_SQL,
        "join_trigger_profile": rule_eval.JOIN_TRIGGER_PROFILE_SQL,
        "counts_at_trigger": rule_eval.COUNTS_AT_TRIGGER_SQL,
        "counts_trailing": rule_eval.COUNTS_TRAILING_SQL,
        "sequence_at_trigger": rule_eval.SEQUENCE_AT_TRIGGER_SQL,
        "sequence_trailing": rule_eval.SEQUENCE_TRAILING_SQL,
        "count_atom": per_device.COUNT_ATOM_SQL,
        "count_atoms": per_device.COUNT_ATOMS_SQL,
        "count_thresholds": per_device.COUNT_THRESHOLDS_SQL,
        "sequence_max_step": per_device.SEQUENCE_MAX_STEP_SQL,
        "sequence_max_step_all_time": per_device.SEQUENCE_MAX_STEP_ALL_TIME_SQL,
        "filter_atom": per_device.FILTER_ATOM_SQL,
        "filter_atom_in_range": per_device.FILTER_ATOM_IN_RANGE_SQL,
        "filter_any_step": per_device.FILTER_ANY_STEP_SQL,
        "filter_profile_tags": per_device.FILTER_PROFILE_TAGS_SQL,
        "audience_size": per_device.AUDIENCE_SIZE_SQL,
        "clean_history": reports.CLEAN_HISTORY_SQL,
        "device_activity_summary": reports.DEVICE_ACTIVITY_SUMMARY_SQL,
        "event_type_daily_volume": reports.EVENT_TYPE_DAILY_VOLUME_SQL,
        "profile_tag_distribution": reports.PROFILE_TAG_DISTRIBUTION_SQL,
        "profile_lookup": reports.PROFILE_LOOKUP_SQL,
        "scan_history": reports.SCAN_HISTORY_SQL,
        "ingest_json_events": reports.INGEST_JSON_EVENTS_SQL,
        "history_topic_reconcile": reports.HISTORY_TOPIC_RECONCILE_SQL,
        "late_event_report": reports.LATE_EVENT_REPORT_SQL,
        "reject_report": reports.REJECT_REPORT_SQL,
        "summary_expire": reports.SUMMARY_EXPIRE_SQL,
        "profile_upsert": reports.PROFILE_UPSERT_SQL,
        "rule_conditions": reports.RULE_CONDITIONS_SQL,
        "summary_refresh": summaries.SUMMARY_REFRESH_SQL,
        "counts_incremental": summaries.COUNTS_INCREMENTAL_SQL,
        "summary_coverage": summaries.SUMMARY_COVERAGE_SQL,
        "summary_upsert": summaries.SUMMARY_UPSERT_SQL,
        "sequence_incremental": summaries.SEQUENCE_INCREMENTAL_SQL,
        "rule_match_multi_property": rule_eval.RULE_MATCH_MULTI_PROPERTY_SQL,
        "rule_gate_funnel": rule_eval.RULE_GATE_FUNNEL_SQL,
        "join_trigger_history": rule_eval.JOIN_TRIGGER_HISTORY_SQL,
        "sequence_match": per_device.SEQUENCE_MATCH_SQL,
        "sequence_prefix_flags": per_device.SEQUENCE_PREFIX_FLAGS_SQL,
        "sequence_funnel_report": per_device.SEQUENCE_FUNNEL_REPORT_SQL,
        "cluster_history": reports.CLUSTER_HISTORY_SQL,
        "history_merge_topic": reports.HISTORY_MERGE_TOPIC_SQL,
        "source_jdbc_table": reports.SOURCE_JDBC_TABLE_SQL,
        "ingest_json_batches": reports.INGEST_JSON_BATCHES_SQL,
        "source_event_stream": jobs.SOURCE_EVENT_STREAM_SQL,
        "stream_to_history": jobs.STREAM_TO_HISTORY_SQL,
        "stream_rule_match": jobs.STREAM_RULE_MATCH_SQL,
        "sink_matches": jobs.STREAM_RULE_MATCH_SQL,
        "stream_match_totals": jobs.STREAM_MATCH_TOTALS_SQL,
        "stream_device_counts": jobs.STREAM_DEVICE_COUNTS_SQL,
        "stream_sequence_progress": jobs.STREAM_SEQUENCE_PROGRESS_SQL,
        "stream_recent_activity": jobs.STREAM_RECENT_ACTIVITY_SQL,
        "stream_rule_match_with_history": jobs.STREAM_RULE_MATCH_WITH_HISTORY_SQL,
        "condition_catalog": reports.CONDITION_CATALOG_SQL,
        "counts_history_plus_recent": split.COUNTS_HISTORY_PLUS_RECENT_SQL,
        "sequence_history_plus_recent": split.SEQUENCE_HISTORY_PLUS_RECENT_SQL,
    }
