"""Reference SQL (DuckDB) for reading the archive, used by the tests."""

from __future__ import annotations

ARCHIVE_READ_SQL = """
SELECT search_country, search_role, extract_date, file_name, line_no,
       CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN json_extract_string(line, '$.id') END
         AS job_id,
       NOT coalesce(json_valid(line) AND json_type(line) = 'OBJECT', false) AS malformed
FROM archive_lines
WHERE NOT regexp_matches(line, '^\\s*$')
"""

# Quarantined lines per date and reason; the reasons follow the validation order.
QUARANTINE_SUMMARY_SQL = """
WITH parsed AS (
  SELECT extract_date, line,
         coalesce(json_valid(line) AND json_type(line) = 'OBJECT', false) AS ok
  FROM archive_lines WHERE NOT regexp_matches(line, '^\\s*$')
),
salaries AS (
  SELECT *,
    CASE WHEN ok THEN json_extract_string(line, '$.id') END AS id,
    CASE WHEN ok THEN json_extract(line, '$.salary_min') END AS smin_raw,
    CASE WHEN ok THEN json_extract(line, '$.salary_max') END AS smax_raw,
    CASE WHEN ok THEN json_extract_string(line, '$.created') END AS created
  FROM parsed
),
typed AS (
  SELECT *,
    round(TRY_CAST(trim(CAST(smin_raw AS VARCHAR), '"') AS DECIMAL(38,18)), 2) AS smin,
    round(TRY_CAST(trim(CAST(smax_raw AS VARCHAR), '"') AS DECIMAL(38,18)), 2) AS smax
  FROM salaries
),
reasons AS (
  SELECT extract_date,
    CASE WHEN NOT ok THEN 'malformed'
         WHEN id IS NULL OR id = '' THEN 'missing_job_id'
         WHEN (smin_raw IS NOT NULL AND CAST(smin_raw AS VARCHAR) <> 'null' AND (smin IS NULL OR abs(smin) >= 10000000000))
           OR (smax_raw IS NOT NULL AND CAST(smax_raw AS VARCHAR) <> 'null' AND (smax IS NULL OR abs(smax) >= 10000000000))
           THEN 'bad_salary'
         WHEN created IS NOT NULL AND TRY_CAST(created AS TIMESTAMPTZ) IS NULL THEN 'bad_created'
         WHEN smin IS NOT NULL AND smax IS NOT NULL AND smin > smax THEN 'salary_range'
    END AS reason
  FROM typed
)
SELECT extract_date, reason, CAST(count(*) AS BIGINT) AS line_count
FROM reasons WHERE reason IS NOT NULL GROUP BY extract_date, reason ORDER BY extract_date, reason
"""
