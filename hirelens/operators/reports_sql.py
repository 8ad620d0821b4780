"""Reference SQL (DuckDB) for the dashboard reports, used by the tests as an independent check."""

from __future__ import annotations

from hirelens.operators.marts_sql import (
    LATEST_POSTINGS_CTE,
    ROLE_DAILY_CTE,
    SKILL_DAILY_CTE,
    half_up_sql,
)
from hirelens.operators.staging_sql import GROUPS_CTE, SKILLS_CTE


def title_case_sql(x: str) -> str:
    """Python-style title case: a letter after a non-letter is upper-cased, other letters lower-cased."""
    return (f"list_aggregate(list_transform(range(1, length({x}) + 1), lambda i: CASE "
            f"WHEN i = 1 OR NOT regexp_matches(substr({x}, i - 1, 1), '^\\p{{L}}$') "
            f"THEN upper(substr({x}, i, 1)) ELSE lower(substr({x}, i, 1)) END), 'string_agg', '')")


OVERVIEW_METRICS_SQL = "WITH " + LATEST_POSTINGS_CTE + """
SELECT CAST(count(*) AS BIGINT) AS source_postings,
       CAST(count(DISTINCT posting_group_id) AS BIGINT) AS deduped_posting_groups,
       CAST(count(*) - count(DISTINCT posting_group_id) AS BIGINT) AS estimated_inflation,
       max(latest_extract_date) AS latest_extract_date
FROM latest_postings
"""

ROLE_LATEST_CTE = ROLE_DAILY_CTE + f""",
role_latest AS (
  SELECT extract_date, search_country, search_role, observed_posting_count, deduped_posting_group_count,
         observed_posting_count - deduped_posting_group_count AS estimated_inflation,
         CASE WHEN observed_posting_count = 0 THEN NULL
              ELSE {half_up_sql('100 * (observed_posting_count - deduped_posting_group_count)',
                                'observed_posting_count', 1)} END AS inflation_pct
  FROM role_daily
  WHERE extract_date = (SELECT max(extract_date) FROM role_daily)
)"""

ROLE_DEMAND_LATEST_SQL = "WITH " + ROLE_LATEST_CTE + """
SELECT * FROM role_latest ORDER BY estimated_inflation DESC, search_country, search_role
"""

ROLE_DEMAND_LONG_SQL = "WITH " + ROLE_LATEST_CTE + """,
labelled AS (
  SELECT (SELECT min(label) FROM display_labels WHERE kind = 'country' AND code = r.search_country)
           || ' / ' ||
         (SELECT min(label) FROM display_labels WHERE kind = 'role' AND code = r.search_role) AS segment,
         observed_posting_count, deduped_posting_group_count
  FROM role_latest r
)
SELECT segment, 'Source postings' AS metric, observed_posting_count AS posting_count FROM labelled
UNION ALL
SELECT segment, 'Estimated opportunities' AS metric, deduped_posting_group_count AS posting_count FROM labelled
"""

TOP_MULTILOCATION_GROUPS_SQL = "WITH " + GROUPS_CTE + """,
on_day AS (
  SELECT DISTINCT source, job_id, search_country, search_role, extract_date
  FROM job_posting_observations
  WHERE source IS NOT NULL AND job_id IS NOT NULL AND search_country IS NOT NULL
    AND search_role IS NOT NULL AND extract_date IS NOT NULL
    AND extract_date = (SELECT max(extract_date) FROM job_posting_observations)
),
per_group AS (
  SELECT o.search_country, o.search_role, g.posting_group_id, g.normalized_company_name,
         g.normalized_job_title, CAST(count(DISTINCT o.job_id) AS BIGINT) AS source_job_count,
         CAST(count(DISTINCT g.location) AS BIGINT) AS location_count
  FROM on_day o JOIN grp g ON o.source = g.source AND o.job_id = g.job_id
  GROUP BY ALL
)
SELECT search_country, search_role, normalized_company_name, normalized_job_title, source_job_count,
       location_count
FROM per_group
WHERE source_job_count > 1
ORDER BY source_job_count DESC, location_count DESC, search_country, search_role, posting_group_id
LIMIT 10
"""

COMPLETE_DATES_CTE = ROLE_DAILY_CTE + """,
per_date AS (
  SELECT extract_date, CAST(count(DISTINCT (search_country, search_role)) AS BIGINT) AS segment_count
  FROM role_daily GROUP BY extract_date
),
complete_dates AS (
  SELECT * FROM per_date WHERE segment_count = (SELECT max(segment_count) FROM per_date)
)"""

COMPLETE_EXTRACT_DATES_SQL = "WITH " + COMPLETE_DATES_CTE + "\nSELECT * FROM complete_dates"

# Skill facts need the skill models as well as the role facts for the complete dates.
_SKILL_AND_ROLE_CTE = SKILL_DAILY_CTE + """,
sightings_r AS (SELECT * FROM sightings),
role_daily AS (
  SELECT s.source, s.extract_date, s.search_country, s.search_role
  FROM sightings_r s GROUP BY ALL
),
per_date AS (
  SELECT extract_date, CAST(count(DISTINCT (search_country, search_role)) AS BIGINT) AS segment_count
  FROM role_daily GROUP BY extract_date
),
complete_dates AS (
  SELECT * FROM per_date WHERE segment_count = (SELECT max(segment_count) FROM per_date)
),
comparable AS (
  SELECT extract_date, search_country, search_role, skill, category, deduped_posting_group_count
  FROM skill_daily WHERE extract_date IN (SELECT extract_date FROM complete_dates)
),
filtered AS (
  SELECT * FROM comparable
  WHERE extract_date >= (SELECT max(extract_date) FROM comparable) - INTERVAL 30 DAY
    AND extract_date <= (SELECT max(extract_date) FROM comparable)
)"""

COMPARABLE_SKILL_DEMAND_SQL = "WITH " + _SKILL_AND_ROLE_CTE + """
SELECT * FROM comparable ORDER BY extract_date, search_country, search_role, skill
"""

FILTER_SKILL_DEMAND_SQL = "WITH " + _SKILL_AND_ROLE_CTE + "\nSELECT * FROM filtered"

_TOP_SKILLS_CTE = _SKILL_AND_ROLE_CTE + f""",
labelled AS (
  SELECT f.*, coalesce((SELECT min(label) FROM display_labels WHERE kind = 'skill' AND code = f.skill),
                       {title_case_sql('f.skill')}) AS skill_label,
         c.label AS category_label
  FROM filtered f
  JOIN (SELECT code, min(label) AS label FROM display_labels WHERE kind = 'category' GROUP BY code) c
    ON c.code = f.category
),
top AS (
  SELECT skill_label AS "Skill", category_label AS "Category",
         CAST(sum(deduped_posting_group_count) AS BIGINT) AS total_skill_mentions,
         CAST(count(DISTINCT extract_date) AS BIGINT) AS active_run_days,
         round_even(CAST(sum(deduped_posting_group_count) AS DOUBLE) / count(*) * 100, 0) / 100
           AS avg_mentions_per_run,
         max(extract_date) AS latest_extract_date
  FROM labelled GROUP BY skill_label, category_label
  ORDER BY total_skill_mentions DESC, "Skill", "Category"
  LIMIT 10
)"""

TOP_SKILLS_SQL = "WITH " + _TOP_SKILLS_CTE + "\nSELECT * FROM top"

SKILL_TREND_SQL = "WITH " + _TOP_SKILLS_CTE + """,
first_skill AS (
  SELECT min(l.skill) AS skill FROM labelled l
  JOIN (SELECT "Skill", "Category" FROM top ORDER BY total_skill_mentions DESC, "Skill", "Category" LIMIT 1) t
    ON l.skill_label = t."Skill" AND l.category_label = t."Category"
)
SELECT extract_date, CAST(sum(deduped_posting_group_count) AS BIGINT) AS deduped_posting_groups
FROM filtered WHERE skill = (SELECT skill FROM first_skill)
GROUP BY extract_date ORDER BY extract_date
"""

LIST_POSTINGS_SQL = "WITH " + LATEST_POSTINGS_CTE + """
SELECT job_title, company_name, location, search_country, search_role, posted_date, first_observed_date,
       latest_extract_date, times_observed, redirect_url
FROM latest_postings
ORDER BY latest_extract_date DESC, times_observed DESC, company_name NULLS LAST, job_title NULLS LAST,
         source, job_id
"""

SEARCH_POSTINGS_SQL = "WITH " + LATEST_POSTINGS_CTE + """
SELECT job_title, company_name, location, search_country, search_role, posted_date, first_observed_date,
       latest_extract_date, times_observed, redirect_url
FROM latest_postings
WHERE search_country = 'de'
  AND (coalesce(contains(upper(job_title), 'ENGINEER'), false)
       OR coalesce(contains(upper(company_name), 'ENGINEER'), false)
       OR coalesce(contains(upper(location), 'ENGINEER'), false))
ORDER BY latest_extract_date DESC, times_observed DESC, company_name NULLS LAST, job_title NULLS LAST,
         source, job_id
LIMIT 100
"""

APPLY_DISPLAY_LABELS_SQL = f"""
WITH codes AS (
  SELECT DISTINCT 'country' AS kind, search_country AS code FROM job_posting_observations WHERE search_country IS NOT NULL
  UNION SELECT DISTINCT 'role', search_role FROM job_posting_observations WHERE search_role IS NOT NULL
  UNION SELECT DISTINCT 'category', category FROM skill_dictionary WHERE category IS NOT NULL
  UNION SELECT DISTINCT 'skill', skill FROM skill_dictionary WHERE skill IS NOT NULL
)
SELECT c.kind, c.code,
       CASE WHEN c.kind = 'skill' THEN coalesce(l.label, {title_case_sql('c.code')}) ELSE l.label END AS label
FROM codes c
LEFT JOIN (SELECT kind, code, min(label) AS label FROM display_labels GROUP BY kind, code) l
  ON l.kind = c.kind AND l.code = c.code
"""

INFLATION_BREAKDOWN_SQL = "WITH " + LATEST_POSTINGS_CTE + """,
per_group AS (
  SELECT posting_group_id, count(*) AS j, greatest(count(DISTINCT location), 1) AS l
  FROM latest_postings GROUP BY posting_group_id
)
SELECT CAST(coalesce(sum(j - 1), 0) AS BIGINT) AS total_inflation,
       CAST(coalesce(sum(l - 1), 0) AS BIGINT) AS location_driven,
       CAST(coalesce(sum(j - l), 0) AS BIGINT) AS same_location
FROM per_group
"""

SKILL_COVERAGE_SQL = "WITH " + SKILLS_CTE + """
SELECT CAST(count(*) AS BIGINT) AS skill_matches,
       CAST(count(DISTINCT (source, job_id)) AS BIGINT) AS matched_postings,
       CAST(count(DISTINCT skill) AS BIGINT) AS matched_skills
FROM skills
"""
