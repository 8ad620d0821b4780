"""Reference SQL (DuckDB) for the staging models, used by the tests as an independent check.

The CTE fragments here are shared by the SQL of the facts, marts and reports.
"""

from __future__ import annotations


def norm_sql(x: str) -> str:
    """ASCII fingerprint of a text column, as in ``expressions.norm``."""
    return f"trim(regexp_replace(lower(coalesce({x}, '')), '[^a-z0-9]+', ' ', 'g'), ' ')"


def utc_date_sql(ts: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({ts}) / 86400000000) AS INTEGER))"


def _stripped(c: str) -> str:
    return f"nullif(trim({c}, ' '), '') AS {c}"


STAGED_CTE = f"""
staged AS (
  SELECT source, job_id, {_stripped('job_title')}, {_stripped('company_name')}, {_stripped('location')},
         {_stripped('country')}, {_stripped('description')}, salary_min, salary_max,
         {_stripped('currency')}, {_stripped('contract_type')}, {_stripped('category')},
         {_stripped('redirect_url')}, created_at, {utc_date_sql('created_at')} AS posted_date,
         search_role, search_country, raw_json, loaded_at, extract_date
  FROM job_postings
)"""

CHOSEN_CTE = STAGED_CTE + """,
chosen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source, job_id
      ORDER BY loaded_at, raw_json IS NULL, raw_json, job_title NULLS FIRST, company_name NULLS FIRST,
               location NULLS FIRST, country NULLS FIRST, description NULLS FIRST,
               salary_min NULLS FIRST, salary_max NULLS FIRST, currency NULLS FIRST,
               contract_type NULLS FIRST, category NULLS FIRST, redirect_url NULLS FIRST,
               created_at NULLS FIRST, search_role NULLS FIRST, search_country NULLS FIRST,
               extract_date NULLS FIRST) AS rn
    FROM staged)
  WHERE rn = 1
)"""

GROUPS_CTE = CHOSEN_CTE + f""",
fingerprinted AS (
  SELECT *, {norm_sql('company_name')} AS normalized_company_name,
         {norm_sql('job_title')} AS normalized_job_title,
         md5({norm_sql('description')}) AS description_hash
  FROM chosen
),
grp AS (
  SELECT md5(concat_ws('|', source, search_country, normalized_company_name, normalized_job_title,
                       description_hash)) AS posting_group_id, *
  FROM fingerprinted
)"""

SKILLS_CTE = GROUPS_CTE + """,
dict AS (SELECT skill, category, lower(pattern) AS pattern FROM skill_dictionary),
skills AS (
  SELECT md5(concat_ws('|', c.source, c.job_id, d.skill)) AS job_skill_id, c.source, c.job_id,
         c.search_country, c.search_role, c.posted_date, c.extract_date, d.skill, d.category
  FROM chosen c
  JOIN dict d
    ON (' ' || regexp_replace(lower(c.description), '[^a-z0-9]+', ' ', 'g') || ' ') LIKE ('% ' || d.pattern || ' %')
  WHERE c.description IS NOT NULL
)"""

SIGHTINGS_CTE = """
sightings AS (
  SELECT DISTINCT source, job_id, search_country, search_role, extract_date
  FROM job_posting_observations
  WHERE source IS NOT NULL AND job_id IS NOT NULL AND search_country IS NOT NULL
    AND search_role IS NOT NULL AND extract_date IS NOT NULL
)"""

LOAD_SKILL_DICTIONARY_SQL = "SELECT skill, category, lower(pattern) AS pattern FROM skill_dictionary"

STAGE_POSTINGS_SQL = "WITH " + STAGED_CTE + "\nSELECT * FROM staged"

STAGE_OBSERVATIONS_SQL = """
SELECT md5(concat_ws('|', source, job_id, search_country, search_role, CAST(extract_date AS VARCHAR)))
         AS observation_id,
       source, job_id, search_role, search_country, extract_date, observed_at
FROM job_posting_observations
"""

NORMALIZE_POSTINGS_SQL = "WITH " + GROUPS_CTE + """
SELECT source, job_id, normalized_company_name, normalized_job_title, description_hash FROM grp
"""

POSTING_GROUPS_SQL = "WITH " + GROUPS_CTE + """
SELECT posting_group_id, source, job_id, search_country, search_role, job_title, company_name, location,
       normalized_company_name, normalized_job_title, description_hash, posted_date, extract_date
FROM grp
"""

POSTING_SKILLS_SQL = "WITH " + SKILLS_CTE + "\nSELECT * FROM skills"
