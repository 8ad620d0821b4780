"""Reference SQL (DuckDB) for the data-quality audits and checks, used by the tests."""

from __future__ import annotations

from hirelens.operators.marts_sql import SUMMARY_CTE
from hirelens.operators.staging_sql import SKILLS_CTE

PROFILE_POSTINGS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE job_id IS NULL) AS BIGINT) AS null_job_id,
       CAST(count(*) FILTER (WHERE source IS NULL) AS BIGINT) AS null_source,
       CAST(count(*) FILTER (WHERE raw_json IS NULL) AS BIGINT) AS null_raw_json,
       CAST(count(*) FILTER (WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL
                                   AND salary_min > salary_max) AS BIGINT) AS invalid_salary_range
FROM job_postings
"""

_DUPLICATES = """(SELECT CAST(count(*) AS BIGINT) FROM (
    SELECT 1 FROM job_posting_observations
    GROUP BY source, job_id, search_country, search_role, extract_date HAVING count(*) > 1))"""

_ORPHANS = """(SELECT CAST(count(*) AS BIGINT) FROM job_posting_observations o
    WHERE NOT EXISTS (SELECT 1 FROM job_postings p WHERE p.source = o.source AND p.job_id = o.job_id))"""

DUPLICATE_OBSERVATIONS_SQL = f"SELECT {_DUPLICATES} AS duplicate_groups"

ORPHAN_OBSERVATIONS_SQL = f"SELECT {_ORPHANS} AS orphan_rows"

PROFILE_OBSERVATIONS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE source IS NULL) AS BIGINT) AS null_source,
       CAST(count(*) FILTER (WHERE job_id IS NULL) AS BIGINT) AS null_job_id,
       CAST(count(*) FILTER (WHERE search_role IS NULL) AS BIGINT) AS null_search_role,
       CAST(count(*) FILTER (WHERE search_country IS NULL) AS BIGINT) AS null_search_country,
       CAST(count(*) FILTER (WHERE extract_date IS NULL) AS BIGINT) AS null_extract_date,
       {_ORPHANS} AS orphan_rows,
       {_DUPLICATES} AS duplicate_groups
FROM job_posting_observations
"""

OBSERVATION_COUNTS_SQL = """
SELECT extract_date, search_role, CAST(count(*) AS BIGINT) AS row_count
FROM job_posting_observations GROUP BY extract_date, search_role ORDER BY extract_date, search_role
"""

RUN_COVERAGE_SQL = """
SELECT search_country, search_role, extract_date, CAST(count(*) AS BIGINT) AS row_count
FROM job_posting_observations
WHERE extract_date = (SELECT max(extract_date) FROM job_posting_observations)
GROUP BY search_country, search_role, extract_date
"""

_NOT_NULL_ROWS = [
    ("job_postings", "source"), ("job_postings", "job_id"), ("job_postings", "raw_json"),
    ("job_postings", "loaded_at"), ("job_postings", "extract_date"),
    ("job_posting_observations", "source"), ("job_posting_observations", "job_id"),
    ("job_posting_observations", "search_country"), ("job_posting_observations", "search_role"),
    ("job_posting_observations", "extract_date"), ("job_posting_observations", "observed_at"),
]

_NOT_NULL_CTE = "not_null AS (\n" + "\nUNION ALL\n".join(
    f"  SELECT '{t}.{c}' AS check_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures FROM {t}"
    for t, c in _NOT_NULL_ROWS) + "\n)"

CHECK_NOT_NULL_SQL = "WITH " + _NOT_NULL_CTE + "\nSELECT * FROM not_null"

_UNIQUE_CTE = """
unique_fail AS (
  SELECT 'job_postings.job_id' AS check_name, job_id AS value, CAST(count(*) AS BIGINT) AS occurrences
  FROM job_postings WHERE job_id IS NOT NULL GROUP BY job_id HAVING count(*) > 1
  UNION ALL
  SELECT 'job_postings.source_job_id', source || '|' || job_id, CAST(count(*) AS BIGINT)
  FROM job_postings WHERE source || '|' || job_id IS NOT NULL GROUP BY source || '|' || job_id HAVING count(*) > 1
  UNION ALL
  SELECT 'observations.observation_id', oid, CAST(count(*) AS BIGINT) FROM (
    SELECT md5(concat_ws('|', source, job_id, search_country, search_role, CAST(extract_date AS VARCHAR))) AS oid
    FROM job_posting_observations) GROUP BY oid HAVING count(*) > 1
  UNION ALL
  SELECT 'skill_dictionary.skill', skill, CAST(count(*) AS BIGINT)
  FROM skill_dictionary WHERE skill IS NOT NULL GROUP BY skill HAVING count(*) > 1
)"""

CHECK_UNIQUE_SQL = "WITH " + _UNIQUE_CTE + "\nSELECT * FROM unique_fail"

_ACCEPTED_CTE = """
accepted_fail AS (
  SELECT 'job_postings.search_country' AS check_name, search_country AS value, CAST(count(*) AS BIGINT) AS occurrences
  FROM job_postings WHERE search_country IS NOT NULL
    AND search_country NOT IN (SELECT search_country FROM search_segments) GROUP BY search_country
  UNION ALL
  SELECT 'job_posting_observations.search_country', search_country, CAST(count(*) AS BIGINT)
  FROM job_posting_observations WHERE search_country IS NOT NULL
    AND search_country NOT IN (SELECT search_country FROM search_segments) GROUP BY search_country
  UNION ALL
  SELECT 'job_postings.search_role', search_role, CAST(count(*) AS BIGINT)
  FROM job_postings WHERE search_role IS NOT NULL
    AND search_role NOT IN (SELECT search_role FROM search_segments) GROUP BY search_role
  UNION ALL
  SELECT 'job_posting_observations.search_role', search_role, CAST(count(*) AS BIGINT)
  FROM job_posting_observations WHERE search_role IS NOT NULL
    AND search_role NOT IN (SELECT search_role FROM search_segments) GROUP BY search_role
  UNION ALL
  SELECT 'skill_dictionary.category', category, CAST(count(*) AS BIGINT)
  FROM skill_dictionary WHERE category IS NOT NULL
    AND category NOT IN (SELECT code FROM display_labels WHERE kind = 'category') GROUP BY category
)"""

CHECK_ACCEPTED_VALUES_SQL = "WITH " + _ACCEPTED_CTE + "\nSELECT * FROM accepted_fail"

_RELATIONSHIPS_BODY = """
relationships AS (
  SELECT 'observations.job_id' AS check_name, CAST(count(*) AS BIGINT) AS failures
  FROM job_posting_observations o WHERE o.job_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM job_postings p WHERE p.job_id = o.job_id)
  UNION ALL
  SELECT 'observations.source_job_id', CAST(count(*) AS BIGINT)
  FROM job_posting_observations o WHERE o.job_id IS NOT NULL AND o.source IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM job_postings p WHERE p.source = o.source AND p.job_id = o.job_id)
  UNION ALL
  SELECT 'posting_skills.skill', CAST(count(*) AS BIGINT)
  FROM skills k WHERE k.skill IS NOT NULL AND NOT EXISTS (SELECT 1 FROM skill_dictionary d WHERE d.skill = k.skill)
  UNION ALL
  SELECT 'posting_skills.job_id', CAST(count(*) AS BIGINT)
  FROM skills k WHERE k.job_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM job_postings p WHERE p.job_id = k.job_id)
)"""

CHECK_RELATIONSHIPS_SQL = "WITH " + SKILLS_CTE + "," + _RELATIONSHIPS_BODY + "\nSELECT * FROM relationships"

_DEDUP_CTE = SUMMARY_CTE + """,
dedup_bound AS (
  SELECT 'skill_demand_daily' AS check_name,
         CAST(count(*) FILTER (WHERE deduped_posting_group_count > posting_count) AS BIGINT) AS failures
  FROM skill_daily
  UNION ALL
  SELECT 'skill_demand_summary',
         CAST(count(*) FILTER (WHERE deduped_total_skill_mentions > total_skill_mentions) AS BIGINT)
  FROM summary
)"""

CHECK_DEDUP_BOUND_SQL = "WITH " + _DEDUP_CTE + "\nSELECT * FROM dedup_bound"

SOURCE_FRESHNESS_SQL = """
WITH newest AS (
  SELECT 'job_postings' AS table_name, max(loaded_at) AS max_ts FROM job_postings
  UNION ALL
  SELECT 'job_posting_observations', max(observed_at) FROM job_posting_observations
),
aged AS (
  SELECT table_name, max_ts,
         (epoch_us(TIMESTAMPTZ '2026-07-07 00:00:00+00') - epoch_us(max_ts)) / 3600000000.0 AS age_hours
  FROM newest
)
SELECT table_name, max_ts, age_hours,
       CASE WHEN max_ts IS NULL THEN 'error' WHEN age_hours <= 24 THEN 'pass'
            WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END AS status
FROM aged
"""

QUALITY_REPORT_SQL = ("WITH " + _DEDUP_CTE + ",\n" + _NOT_NULL_CTE + "," + _UNIQUE_CTE + "," + _ACCEPTED_CTE
                      + "," + _RELATIONSHIPS_BODY + """,
unique_names AS (SELECT * FROM (VALUES ('job_postings.job_id'), ('job_postings.source_job_id'),
    ('observations.observation_id'), ('skill_dictionary.skill')) t(check_name)),
accepted_names AS (SELECT * FROM (VALUES ('job_postings.search_country'),
    ('job_posting_observations.search_country'), ('job_postings.search_role'),
    ('job_posting_observations.search_role'), ('skill_dictionary.category')) t(check_name)),
every AS (
  SELECT 'not_null:' || check_name AS check_name, failures FROM not_null
  UNION ALL
  SELECT 'unique:' || n.check_name, CAST(count(u.value) AS BIGINT)
  FROM unique_names n LEFT JOIN unique_fail u ON u.check_name = n.check_name GROUP BY n.check_name
  UNION ALL
  SELECT 'accepted_values:' || n.check_name, CAST(count(a.value) AS BIGINT)
  FROM accepted_names n LEFT JOIN accepted_fail a ON a.check_name = n.check_name GROUP BY n.check_name
  UNION ALL
  SELECT 'relationships:' || check_name, failures FROM relationships
  UNION ALL
  SELECT 'dedup_bound:' || check_name, failures FROM dedup_bound
)
SELECT check_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM every
""")
