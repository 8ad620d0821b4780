"""Checks must report failures on deliberately corrupted rows built in the test (made up)."""

import datetime as dt
from decimal import Decimal

from hirelens.operators import quality

POSTINGS_DDL = ("source string, job_id string, job_title string, company_name string, location string, "
                "country string, description string, salary_min decimal(12,2), salary_max decimal(12,2), "
                "currency string, contract_type string, category string, redirect_url string, "
                "created_at timestamp, search_role string, search_country string, raw_json string, "
                "loaded_at timestamp, extract_date date")
OBS_DDL = ("source string, job_id string, search_role string, search_country string, extract_date date, "
           "observed_at timestamp")

D = dt.date(2026, 6, 1)
T = dt.datetime(2026, 6, 1, 7, 0)


def _posting(job_id, smin=None, smax=None, raw="{}", source="s", country="de"):
    return (source, job_id, "t", "c", "l", country, "d", smin, smax, None, None, None, None, None,
            "data_engineer", country, raw, T, D)


def test_failures_are_reported(spark):
    postings = spark.createDataFrame([
        _posting("1"), _posting("1"), _posting("2", Decimal("9"), Decimal("5")), _posting("3", raw=None),
        _posting("1", source="other"),
    ], POSTINGS_DDL)
    obs = spark.createDataFrame([
        ("s", "1", "data_engineer", "de", D, T), ("s", "1", "data_engineer", "de", D, T),
        ("s", "9", "data_engineer", "DE", D, T), ("s", "2", None, "de", D, T),
    ], OBS_DDL)
    segs = spark.createDataFrame([("de", "data_engineer", "data engineer", 1, 2, 50)],
                                 "search_country string, search_role string, search_phrase string, run_order int, "
                                 "max_pages int, results_per_page int")
    labels = spark.createDataFrame([("category", "language", "Languages")], "kind string, code string, label string")
    dictionary = spark.createDataFrame([("python", "language", "python"), ("nlp", "ml", "nlp")],
                                       "skill string, category string, pattern string")
    assert tuple(quality.profile_postings(postings).first()) == (5, 0, 0, 1, 1)
    assert tuple(quality.profile_observations(obs, postings).first()) == (4, 0, 0, 1, 0, 0, 1, 1)
    not_null = {r[0]: r[1] for r in quality.check_not_null(postings, obs).collect()}
    assert not_null["job_postings.raw_json"] == 1 and not_null["job_posting_observations.search_role"] == 1
    unique = {(r[0], r[1]): r[2] for r in quality.check_unique(postings, obs, dictionary).collect()}
    assert unique[("job_postings.job_id", "1")] == 3 and unique[("job_postings.source_job_id", "s|1")] == 2
    accepted = {(r[0], r[1]): r[2] for r in quality.check_accepted_values(postings, obs, dictionary, segs, labels).collect()}
    assert accepted == {("job_posting_observations.search_country", "DE"): 1, ("skill_dictionary.category", "ml"): 1}
    skills = spark.createDataFrame([("x", "s", "9", "python"), ("y", "s", "1", "rust")],
                                   "job_skill_id string, source string, job_id string, skill string")
    rel = {r[0]: r[1] for r in quality.check_relationships(postings, obs, skills, dictionary).collect()}
    assert rel == {"observations.job_id": 1, "observations.source_job_id": 1,
                   "posting_skills.skill": 1, "posting_skills.job_id": 1}


def test_freshness_thresholds(spark):
    now = dt.datetime(2026, 7, 7, tzinfo=dt.timezone.utc)
    for hours, status in [(24, "pass"), (25, "warn"), (48, "warn"), (49, "error")]:
        stamp = (now - dt.timedelta(hours=hours)).replace(tzinfo=None)
        postings = spark.createDataFrame([_posting("1")[:17] + (stamp, D)], POSTINGS_DDL)
        obs = spark.createDataFrame([("s", "1", "r", "de", D, stamp)], OBS_DDL)
        rows = {r["table_name"]: r for r in quality.source_freshness(postings, obs, now).collect()}
        assert rows["job_postings"]["status"] == status, hours
        assert abs(rows["job_posting_observations"]["age_hours"] - hours) < 1e-6
    empty = spark.createDataFrame([], POSTINGS_DDL)
    rows = {r["table_name"]: r for r in quality.source_freshness(empty, obs, now).collect()}
    assert rows["job_postings"]["status"] == "error" and rows["job_postings"]["max_ts"] is None


def test_display_helpers(spark):
    from hirelens.operators import reports
    labels = spark.createDataFrame([("country", "de", "Germany"), ("role", "ai_engineer", "AI Engineer")],
                                   "kind string, code string, label string")
    assert [tuple(r) for r in reports.codes_for_labels(labels, "role").collect()] == [("AI Engineer", "ai_engineer")]
    groups = spark.createDataFrame([("de", "data_engineer", "m ller gmbh", "b2b data engineer", 3, 2)],
                                   "search_country string, search_role string, normalized_company_name string, "
                                   "normalized_job_title string, source_job_count long, location_count long")
    row = reports.display_multilocation_groups(groups).first()
    assert (row["company"], row["job_title"]) == ("M Ller Gmbh", "B2B Data Engineer")
