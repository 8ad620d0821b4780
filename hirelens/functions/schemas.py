"""Explicit schemas. JSON is never parsed with schema inference."""

from __future__ import annotations

# The posting payload as the loader reads it. Leaf values are read as text so
# that a bad value (a salary of 'abc', a created of 'nonsense') can be told
# apart from an absent one; typed casts happen afterwards with try_cast.
PAYLOAD_SCHEMA = (
    "id string, title string, company struct<display_name: string>, "
    "location struct<display_name: string>, description string, "
    "salary_min string, salary_max string, salary_currency string, "
    "contract_type string, category struct<label: string>, "
    "redirect_url string, created string"
)

# A fetched page envelope; results stay JSON text so unknown keys survive.
PAGE_SCHEMA = "count string, results array<string>"

JOB_POSTINGS_DDL = (
    "source string, job_id string, job_title string, company_name string, "
    "location string, country string, description string, "
    "salary_min decimal(12,2), salary_max decimal(12,2), currency string, "
    "contract_type string, category string, redirect_url string, "
    "created_at timestamp, search_role string, search_country string, "
    "raw_json string, loaded_at timestamp, extract_date date"
)

JOB_POSTINGS_COLUMNS = [
    "source", "job_id", "job_title", "company_name", "location", "country",
    "description", "salary_min", "salary_max", "currency", "contract_type",
    "category", "redirect_url", "created_at", "search_role", "search_country",
    "raw_json", "loaded_at", "extract_date",
]

OBSERVATIONS_DDL = (
    "source string, job_id string, search_role string, search_country string, "
    "extract_date date, observed_at timestamp"
)

OBSERVATIONS_COLUMNS = ["source", "job_id", "search_role", "search_country",
                        "extract_date", "observed_at"]

SIGHTING_KEY = ["source", "job_id", "search_country", "search_role", "extract_date"]
POSTING_KEY = ["source", "job_id"]
SEGMENT = ["search_country", "search_role"]
LINE_KEY = ["search_country", "search_role", "extract_date", "file_name", "line_no"]
FILE_KEY = ["search_country", "search_role", "extract_date", "file_name"]
