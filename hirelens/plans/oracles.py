"""DuckDB SQL stating what each query returns, gathered from the reference-SQL modules.

Each statement reads the input tables registered as views under their table
names (job_postings, job_posting_observations, skill_dictionary, ...).
"""

from __future__ import annotations

from hirelens.operators import market_sql, marts_sql, quality_sql, reports_sql, staging_sql
from hirelens.sources import archive_sql, pages_sql

ORACLE_SQL: dict[str, str] = {
    "archive_read": archive_sql.ARCHIVE_READ_SQL,
    "quarantine_summary": archive_sql.QUARANTINE_SUMMARY_SQL,
    "request_plan": pages_sql.REQUEST_PLAN_SQL,
    "extract_summary": pages_sql.EXTRACT_SUMMARY_SQL,
    "load_skill_dictionary": staging_sql.LOAD_SKILL_DICTIONARY_SQL,
    "stage_postings": staging_sql.STAGE_POSTINGS_SQL,
    "stage_observations": staging_sql.STAGE_OBSERVATIONS_SQL,
    "normalize_postings": staging_sql.NORMALIZE_POSTINGS_SQL,
    "posting_groups": staging_sql.POSTING_GROUPS_SQL,
    "posting_skills": staging_sql.POSTING_SKILLS_SQL,
    "role_demand_daily": marts_sql.ROLE_DEMAND_DAILY_SQL,
    "skill_demand_daily": marts_sql.SKILL_DEMAND_DAILY_SQL,
    "skill_demand_summary": marts_sql.SKILL_DEMAND_SUMMARY_SQL,
    "skill_demand_dashboard": marts_sql.SKILL_DEMAND_DASHBOARD_SQL,
    "observation_summary": marts_sql.OBSERVATION_SUMMARY_SQL,
    "latest_observation": marts_sql.LATEST_OBSERVATION_SQL,
    "latest_postings": marts_sql.LATEST_POSTINGS_SQL,
    "overview_metrics": reports_sql.OVERVIEW_METRICS_SQL,
    "role_demand_latest": reports_sql.ROLE_DEMAND_LATEST_SQL,
    "role_demand_long": reports_sql.ROLE_DEMAND_LONG_SQL,
    "top_multilocation_groups": reports_sql.TOP_MULTILOCATION_GROUPS_SQL,
    "complete_extract_dates": reports_sql.COMPLETE_EXTRACT_DATES_SQL,
    "comparable_skill_demand": reports_sql.COMPARABLE_SKILL_DEMAND_SQL,
    "filter_skill_demand": reports_sql.FILTER_SKILL_DEMAND_SQL,
    "top_skills": reports_sql.TOP_SKILLS_SQL,
    "skill_trend": reports_sql.SKILL_TREND_SQL,
    "list_postings": reports_sql.LIST_POSTINGS_SQL,
    "search_postings": reports_sql.SEARCH_POSTINGS_SQL,
    "apply_display_labels": reports_sql.APPLY_DISPLAY_LABELS_SQL,
    "inflation_breakdown": reports_sql.INFLATION_BREAKDOWN_SQL,
    "skill_coverage": reports_sql.SKILL_COVERAGE_SQL,
    "profile_postings": quality_sql.PROFILE_POSTINGS_SQL,
    "duplicate_observations": quality_sql.DUPLICATE_OBSERVATIONS_SQL,
    "orphan_observations": quality_sql.ORPHAN_OBSERVATIONS_SQL,
    "profile_observations": quality_sql.PROFILE_OBSERVATIONS_SQL,
    "observation_counts": quality_sql.OBSERVATION_COUNTS_SQL,
    "run_coverage": quality_sql.RUN_COVERAGE_SQL,
    "check_not_null": quality_sql.CHECK_NOT_NULL_SQL,
    "check_unique": quality_sql.CHECK_UNIQUE_SQL,
    "check_accepted_values": quality_sql.CHECK_ACCEPTED_VALUES_SQL,
    "check_relationships": quality_sql.CHECK_RELATIONSHIPS_SQL,
    "check_dedup_bound": quality_sql.CHECK_DEDUP_BOUND_SQL,
    "source_freshness": quality_sql.SOURCE_FRESHNESS_SQL,
    "quality_report": quality_sql.QUALITY_REPORT_SQL,
}
