"""Loader rules on small archives built in the test (payloads are made up)."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from hirelens.operators import versions
from hirelens.sources import archive

LINE_DDL = ("search_country string, search_role string, extract_date date, file_name string, "
            "line_no int, line string, archived_at timestamp")
SEGMENTS_DDL = ("search_country string, search_role string, search_phrase string, run_order int, "
                "max_pages int, results_per_page int")


def _lines(spark, rows):
    out = []
    for country, role, day, name, texts in rows:
        for i, text in enumerate(texts, start=1):
            out.append((country, role, dt.date.fromisoformat(day), name, i, text,
                        dt.datetime.fromisoformat(day + "T06:00:00")))
    return spark.createDataFrame(out, LINE_DDL)


@pytest.fixture(scope="module")
def segments(spark):
    return spark.createDataFrame([("de", "data_engineer", "data engineer", 1, 2, 50),
                                  ("gb", "data_engineer", "data engineer", 2, 2, 50)], SEGMENTS_DDL)


def test_mapping_and_rejections(spark):
    texts = [
        json.dumps({"id": 123, "salary_min": "10.005", "salary_max": 20, "created": "2026-06-03T10:00:00+02:00"}),
        json.dumps({"title": "no id"}),
        json.dumps({"id": "a", "salary_min": 9, "salary_max": 5}),
        json.dumps({"id": "b", "salary_max": 1e12}),
        json.dumps({"id": "c", "created": "nonsense"}),
        json.dumps({"id": "d", "salary_min": "abc"}),
        '{"id": "e", "title": "cut',
        "   ",
        json.dumps({"id": ""}),
    ]
    lines = _lines(spark, [("de", "data_engineer", "2026-06-03", "f.jsonl", texts)])
    mapped = {r["line_no"]: r for r in archive.map_postings(lines).collect()}
    assert mapped[1]["job_id"] == "123"
    assert mapped[1]["salary_min"] == Decimal("10.01")
    assert mapped[1]["created_at"] == dt.datetime(2026, 6, 3, 8, 0)
    assert mapped[4]["salary_max"] is None
    reasons = {r["line_no"]: r["reject_reason"] for r in archive.validate_postings(lines).collect()}
    assert reasons == {1: None, 2: "missing_job_id", 3: "salary_range", 4: "bad_salary", 5: "bad_created",
                       6: "bad_salary", 9: "missing_job_id"}
    quarantined = {r["line_no"]: r["reason"] for r in archive.quarantine_lines(lines).collect()}
    assert quarantined == {2: "missing_job_id", 3: "salary_range", 4: "bad_salary", 5: "bad_created",
                           6: "bad_salary", 7: "malformed", 9: "missing_job_id"}
    read = {r["line_no"]: r["malformed"] for r in archive.archive_read(lines).collect()}
    assert 8 not in read and read[7] is True and read[1] is False


def test_strict_json_and_iso_instants(spark):
    # Deliberately broken payloads, made up for the test.
    lines = {'{"id":"1","id":"2"}': (False, None), '{"id":"1"}] junk': (True, None), "{'id':'1'}": (True, None), '{"id":"1"} {"id":"2"}': (True, None),
             '{"id":"1"},0] {}': (True, None), '{"id":"1","created":"12:30"}': (False, "bad_created"), '{"id":"1","created":"2026"}': (False, "bad_created"),
             '{"id":"1","created":"2026-7-1 1:2:3"}': (False, "bad_created"), ' {"id":"1","created":"2026-07-01T10:00:00+02:00"} ': (False, None)}
    rows = [("de", "r", dt.date(2026, 7, 1), "f", i, line, dt.datetime(2026, 7, 1)) for i, line in enumerate(lines, 1)]
    frame = spark.createDataFrame(rows, "search_country string, search_role string, extract_date date, file_name string, line_no int, line string, archived_at timestamp")
    found = {r["line"]: (r["malformed"], r["reject_reason"]) for r in archive.map_parsed(archive.parse_lines(frame)).collect()}
    assert found == lines


@pytest.mark.parametrize("query", [archive.quarantine_summary, archive.quarantine_lines, versions.archived_content])
def test_each_line_is_parsed_once(spark, capsys, query):
    query(_lines(spark, [("de", "data_engineer", "2026-06-01", "a.jsonl", ["{}"])])).explain()
    assert capsys.readouterr().out.count("from_json(StructField(id,") == 1
