"""Reference SQL (DuckDB) for the market reports, used by the tests as an independent check."""

from __future__ import annotations

from hirelens.operators.staging_sql import GROUPS_CTE, SIGHTINGS_CTE, SKILLS_CTE

LOCATION_DEMAND_DAILY_SQL = "WITH " + GROUPS_CTE + "," + SIGHTINGS_CTE + """,
countries AS (SELECT DISTINCT ', ' || lower(label) AS ending FROM display_labels WHERE kind = 'country'),
placed AS (
  SELECT source, job_id, posting_group_id,
         coalesce((SELECT left(lower(g.location), length(g.location) - length(c.ending))
                   FROM countries c WHERE ends_with(lower(g.location), c.ending)), lower(g.location)) AS city
  FROM grp g
)
SELECT s.source, s.extract_date, s.search_country, s.search_role, p.city,
       count(DISTINCT s.job_id) AS posting_count, count(DISTINCT p.posting_group_id) AS deduped_posting_group_count
FROM sightings s JOIN placed p USING (source, job_id)
GROUP BY ALL
"""

SKILL_SALARIES_SQL = "WITH " + SKILLS_CTE + """,
offers AS (
  SELECT DISTINCT s.search_country, s.search_role, g.currency, s.skill, g.posting_group_id, g.salary_min, g.salary_max
  FROM skills s JOIN grp g USING (source, job_id)
  WHERE g.salary_min IS NOT NULL AND g.salary_max IS NOT NULL AND NOT g.salary_min > g.salary_max
)
SELECT search_country, search_role, currency, skill, count(*) AS offers,
       median((CAST(salary_min AS DOUBLE) + CAST(salary_max AS DOUBLE)) / 2) AS median_salary
FROM offers GROUP BY ALL
"""

SKILL_PAIRS_SQL = "WITH " + SKILLS_CTE + """,
asked AS (SELECT DISTINCT g.search_country, g.search_role, g.posting_group_id, s.skill
          FROM grp g JOIN skills s USING (source, job_id)),
jobs AS (SELECT search_country, search_role, count(DISTINCT posting_group_id) AS n FROM grp GROUP BY ALL),
single AS (SELECT search_country, search_role, skill, count(*) AS n FROM asked GROUP BY ALL),
pairs AS (
  SELECT a.search_country, a.search_role, a.skill AS skill_a, b.skill AS skill_b, count(*) AS opportunities
  FROM asked a JOIN asked b USING (search_country, search_role, posting_group_id)
  WHERE a.skill < b.skill GROUP BY ALL
)
SELECT p.search_country, p.search_role, skill_a, skill_b, opportunities,
       CAST(opportunities AS DOUBLE) * j.n / (a.n * b.n) AS lift
FROM pairs p JOIN jobs j USING (search_country, search_role)
JOIN single a ON (a.search_country, a.search_role, a.skill) = (p.search_country, p.search_role, skill_a)
JOIN single b ON (b.search_country, b.search_role, b.skill) = (p.search_country, p.search_role, skill_b)
"""

VACANCY_DURATIONS_SQL = "WITH " + GROUPS_CTE + "," + SIGHTINGS_CTE + """,
runs AS (SELECT source, search_country, search_role, min(extract_date) AS first_run, max(extract_date) AS last_run
         FROM sightings GROUP BY ALL),
vacancies AS (
  SELECT s.source, s.search_country, s.search_role, g.posting_group_id, min(s.extract_date) AS first, max(s.extract_date) AS last
  FROM sightings s JOIN grp g USING (source, job_id) GROUP BY ALL
),
known AS (
  SELECT source, search_country, search_role, CAST(last - first + 1 AS INTEGER) AS days_open, last < last_run AS closed
  FROM vacancies JOIN runs USING (source, search_country, search_role) WHERE first > first_run
),
steps AS (
  SELECT d.*, (SELECT count(*) FROM known k WHERE (k.source, k.search_country, k.search_role) = (d.source, d.search_country, d.search_role)
                 AND k.days_open >= d.days_open) AS at_risk
  FROM (SELECT source, search_country, search_role, days_open, count(*) FILTER (closed) AS closed FROM known GROUP BY ALL) d
)
SELECT source, search_country, search_role, days_open, at_risk, closed,
       (SELECT product(1 - e.closed / e.at_risk) FROM steps e
        WHERE (e.source, e.search_country, e.search_role) = (s.source, s.search_country, s.search_role) AND e.days_open <= s.days_open) AS share_open
FROM steps s
"""

WEEKLY_MARKET_REPORT_SQL = "WITH " + SKILLS_CTE + "," + SIGHTINGS_CTE + """,
seen AS (
  SELECT CAST(date_trunc('week', s.extract_date) AS DATE) AS week_start, s.*, g.posting_group_id
  FROM sightings s LEFT JOIN grp g USING (source, job_id)
),
begun AS (SELECT search_country, search_role, posting_group_id, min(week_start) AS first_week FROM seen GROUP BY ALL),
asked AS (
  SELECT n.week_start, n.search_country, n.search_role, k.skill, count(DISTINCT n.posting_group_id) AS jobs
  FROM seen n JOIN skills k USING (source, job_id) GROUP BY ALL
),
wanted AS (
  SELECT *, row_number() OVER (PARTITION BY week_start, search_country, search_role ORDER BY jobs DESC, skill) AS place FROM asked
)
SELECT n.week_start, n.search_country, n.search_role, count(DISTINCT n.extract_date) AS run_days,
       count(DISTINCT (n.source, n.job_id)) AS source_postings, count(DISTINCT n.posting_group_id) AS opportunities,
       count(DISTINCT n.posting_group_id) FILTER (b.first_week = n.week_start) AS new_opportunities,
       any_value(w.skill) AS top_skill
FROM seen n
LEFT JOIN begun b USING (search_country, search_role, posting_group_id)
LEFT JOIN wanted w ON (w.week_start, w.search_country, w.search_role, w.place) = (n.week_start, n.search_country, n.search_role, 1)
GROUP BY ALL
"""
