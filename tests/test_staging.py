"""Which row of a posting counts, and which skills a description mentions (all ads are made up)."""

import datetime as dt

from hirelens.functions.schemas import JOB_POSTINGS_COLUMNS, JOB_POSTINGS_DDL
from hirelens.operators import staging

EARLY, LATE = dt.datetime(2026, 3, 2, 6), dt.datetime(2026, 3, 3, 6)


def postings(spark, *rows):
    blank = dict.fromkeys(JOB_POSTINGS_COLUMNS)
    full = [blank | {"source": "s", "search_country": "de", "search_role": "r", "extract_date": dt.date(2026, 3, 2), "loaded_at": EARLY} | row for row in rows]
    return spark.createDataFrame([tuple(row[c] for c in JOB_POSTINGS_COLUMNS) for row in full], JOB_POSTINGS_DDL)


def test_the_earliest_row_counts_and_then_the_smallest_payload(spark):
    table = postings(
        spark,
        {"job_id": "once", "job_title": "A"},
        {"job_id": "later", "job_title": "new", "loaded_at": LATE}, {"job_id": "later", "job_title": "old"},
        {"job_id": "tied", "job_title": "second", "raw_json": "{b}"}, {"job_id": "tied", "job_title": "first", "raw_json": "{a}"},
        {"job_id": "tied", "job_title": "a", "raw_json": None}, {"job_id": "tied", "job_title": "0", "raw_json": "{0}", "loaded_at": LATE},
        {"job_id": "copied", "job_title": "same"}, {"job_id": "copied", "job_title": "same"},
        {"job_id": "swapped", "job_title": "x", "location": None, "raw_json": "{2}"}, {"job_id": "swapped", "job_title": None, "location": "x", "raw_json": "{1}"})
    found = {r["job_id"]: (r["job_title"], r["location"]) for r in staging.first_postings(table, ["job_title", "location"]).collect()}
    assert found == {"once": ("A", None), "later": ("old", None), "tied": ("first", None), "copied": ("same", None), "swapped": (None, "x")}


def test_patterns_of_every_form(spark):
    patterns = ["sql", "Power BI", "machine learning", "c++", "ci/cd", "sql_server", "_", "go%", "deep % nets", "learning"]
    dictionary = spark.createDataFrame([(p, "c", p) for p in patterns], "skill string, category string, pattern string")
    texts = {
        "1": ("SQL, power-bi & C++ (CI/CD)", {"sql", "Power BI", "_"}),  # 'c' is a word of one sign
        "2": ("sql server", {"sql", "sql_server"}),
        "3": ("mysql nosqlserver", set()),
        "4": ("Machine\nLearning machine learning", {"machine learning", "learning"}),
        "5": ("deep neural nets", {"deep % nets"}),
        "6": ("golang here", {"go%"}),
        "7": ("  ", set()),
        "8": (None, set()),
        "9": ("machine for learning power", {"learning"}),
    }
    table = postings(spark, *({"job_id": i, "description": text} for i, (text, _) in texts.items()), {"job_id": "2", "description": "sql server"},
                     {"job_id": "2", "description": "learning", "loaded_at": LATE})
    found = [(r["job_id"], r["skill"]) for r in staging.posting_skills(table, dictionary).collect()]
    assert sorted(found) == sorted((i, skill) for i, (_, skills) in texts.items() for skill in skills)
