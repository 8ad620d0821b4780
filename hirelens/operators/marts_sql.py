"""Reference SQL (DuckDB) for the facts and marts, used by the tests as an independent check."""

from __future__ import annotations

from hirelens.operators.staging_sql import GROUPS_CTE, SIGHTINGS_CTE, SKILLS_CTE


def half_up_sql(num: str, den: str, scale: int) -> str:
    """num / den rounded once, half away from zero, in exact integer arithmetic (non-negative)."""
    f = 10 ** scale
    return (f"CAST(CAST(((2 * {f} * ({num}) + ({den})) // (2 * ({den}))) AS DECIMAL(20,0)) "
            f"/ {f} AS DECIMAL(20,{scale}))")


ROLE_DAILY_CTE = GROUPS_CTE + "," + SIGHTINGS_CTE + """,
role_daily AS (
  SELECT md5(concat_ws('|', s.source, CAST(s.extract_date AS VARCHAR), s.search_country, s.search_role))
           AS role_demand_daily_id,
         s.source, s.extract_date, s.search_country, s.search_role,
         CAST(count(DISTINCT s.job_id) AS BIGINT) AS observed_posting_count,
         CAST(count(DISTINCT g.posting_group_id) AS BIGINT) AS deduped_posting_group_count
  FROM sightings s LEFT JOIN grp g ON s.source = g.source AND s.job_id = g.job_id
  GROUP BY s.source, s.extract_date, s.search_country, s.search_role
)"""

SKILL_DAILY_CTE = SKILLS_CTE + "," + SIGHTINGS_CTE + """,
skill_daily AS (
  SELECT md5(concat_ws('|', s.source, CAST(s.extract_date AS VARCHAR), s.search_country, s.search_role,
                       k.skill)) AS skill_demand_daily_id,
         s.source, s.extract_date, s.search_country, s.search_role, k.skill, k.category,
         CAST(count(DISTINCT s.job_id) AS BIGINT) AS posting_count,
         CAST(count(DISTINCT g.posting_group_id) AS BIGINT) AS deduped_posting_group_count
  FROM sightings s
  JOIN skills k ON s.source = k.source AND s.job_id = k.job_id
  LEFT JOIN grp g ON s.source = g.source AND s.job_id = g.job_id
  GROUP BY s.source, s.extract_date, s.search_country, s.search_role, k.skill, k.category
)"""

SUMMARY_CTE = SKILL_DAILY_CTE + f""",
summary AS (
  SELECT md5(concat_ws('|', source, search_country, search_role, skill)) AS country_role_skill_demand_id,
         source, search_country, search_role, skill, category,
         CAST(sum(posting_count) AS BIGINT) AS total_skill_mentions,
         CAST(sum(deduped_posting_group_count) AS BIGINT) AS deduped_total_skill_mentions,
         CAST(count(DISTINCT extract_date) AS BIGINT) AS active_run_days,
         {half_up_sql('sum(posting_count)', 'count(*)', 2)} AS avg_skill_mentions_per_run,
         {half_up_sql('sum(deduped_posting_group_count)', 'count(*)', 2)} AS deduped_avg_skill_mentions_per_run,
         max(extract_date) AS latest_extract_date
  FROM skill_daily
  GROUP BY source, search_country, search_role, skill, category
)"""

OBS_SUMMARY_CTE = SIGHTINGS_CTE + """,
obs_summary AS (
  SELECT source, job_id, min(extract_date) AS first_observed_date, max(extract_date) AS latest_extract_date,
         CAST(count(DISTINCT extract_date) AS BIGINT) AS times_observed
  FROM sightings GROUP BY source, job_id
)"""

LATEST_OBS_CTE = """
latest_obs AS (
  SELECT source, job_id, extract_date, search_country, search_role FROM (
    SELECT *, row_number() OVER (PARTITION BY source, job_id
                                 ORDER BY extract_date DESC, observed_at DESC, search_country, search_role) AS rn
    FROM job_posting_observations
    WHERE source IS NOT NULL AND job_id IS NOT NULL AND search_country IS NOT NULL
      AND search_role IS NOT NULL AND extract_date IS NOT NULL)
  WHERE rn = 1
)"""

LATEST_POSTINGS_CTE = GROUPS_CTE + "," + OBS_SUMMARY_CTE + "," + LATEST_OBS_CTE + """,
latest_postings AS (
  SELECT md5(concat_ws('|', g.source, g.job_id)) AS latest_posting_id, g.source, g.job_id,
         g.posting_group_id, g.job_title, g.company_name, g.location, g.country,
         l.search_country, l.search_role, g.normalized_company_name, g.normalized_job_title,
         g.posted_date, o.first_observed_date, o.latest_extract_date, o.times_observed, g.redirect_url
  FROM grp g
  JOIN obs_summary o ON g.source = o.source AND g.job_id = o.job_id
  JOIN latest_obs l ON g.source = l.source AND g.job_id = l.job_id
)"""

ROLE_DEMAND_DAILY_SQL = "WITH " + ROLE_DAILY_CTE + "\nSELECT * FROM role_daily"

SKILL_DEMAND_DAILY_SQL = "WITH " + SKILL_DAILY_CTE + "\nSELECT * FROM skill_daily"

SKILL_DEMAND_SUMMARY_SQL = "WITH " + SUMMARY_CTE + "\nSELECT * FROM summary"

SKILL_DEMAND_DASHBOARD_SQL = "WITH " + SUMMARY_CTE + """
SELECT country_role_skill_demand_id AS skill_demand_dashboard_id, source, search_country, search_role,
       skill, category, deduped_total_skill_mentions AS total_skill_mentions, active_run_days,
       deduped_avg_skill_mentions_per_run AS avg_skill_mentions_per_run, latest_extract_date
FROM summary
"""

OBSERVATION_SUMMARY_SQL = "WITH " + OBS_SUMMARY_CTE + "\nSELECT * FROM obs_summary"

LATEST_OBSERVATION_SQL = "WITH " + LATEST_OBS_CTE + "\nSELECT * FROM latest_obs"

LATEST_POSTINGS_SQL = "WITH " + LATEST_POSTINGS_CTE + "\nSELECT * FROM latest_postings"
