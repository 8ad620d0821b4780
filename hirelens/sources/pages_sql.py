"""Reference SQL (DuckDB) for request planning and page summaries, used by the tests."""

from __future__ import annotations

REQUEST_PLAN_SQL = """
SELECT search_country, search_role, search_phrase, CAST(p.page AS INTEGER) AS page,
       CAST(results_per_page AS INTEGER) AS results_per_page,
       search_country || '/search/' || CAST(p.page AS VARCHAR) AS request_path
FROM search_segments, LATERAL (SELECT unnest(generate_series(1, max_pages)) AS page) p
WHERE max_pages >= 1
"""

EXTRACT_SUMMARY_SQL = """
WITH counted AS (
  SELECT run_id, search_country, search_role, page,
         arg_max(body, fetched_at) AS body, max(fetched_at) AS fetched_at
  FROM api_pages GROUP BY run_id, search_country, search_role, page
),
per_page AS (
  SELECT *, coalesce(json_array_length(body, '$.results'), 0) AS n,
         TRY_CAST(json_extract_string(body, '$.count') AS BIGINT) AS api_count
  FROM counted
)
SELECT run_id, search_country, search_role,
       (DATE '1970-01-01' + CAST(floor(epoch_us(min(fetched_at)) / 86400000000) AS INTEGER)) AS extract_date,
       CAST(count(*) AS BIGINT) AS pages_fetched,
       CAST(sum(n) AS BIGINT) AS records_fetched,
       arg_min(api_count, page) FILTER (WHERE api_count IS NOT NULL) AS api_total
FROM per_page
GROUP BY run_id, search_country, search_role
"""
