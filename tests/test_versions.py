"""Versions of ads, weekly report pages, and the refresh over the full history."""

import datetime as dt
import json
import os
from itertools import groupby

from pyspark.sql import functions as F

from hirelens.operators import versions
from hirelens.plans import building, queries
from hirelens.session import new_workspace
from hirelens.sources.versions import VersionedTables

LINE_DDL = "search_country string, search_role string, extract_date date, file_name string, line_no int, line string, archived_at timestamp"

# Made-up ads: (day, file, job, title, lowest salary). Job a is edited and returns to its first title.
ADS = [
    (1, "f1", "a", "Cook", 10), (2, "f1", "a", " Cook ", 10), (3, "f1", "a", "Chef", 10), (3, "f2", "a", "ignored", 10),
    (5, "f1", "a", "Cook", 10), (6, "f1", "a", "Cook", 12), (1, "f1", "b", None, None), (9, "f1", "b", None, None), (4, "f1", "b", "", None),
]


def _lines(spark, ads):
    rows = [("de", "cook", dt.date(2026, 1, day), name, i + 1, json.dumps({"id": job, "title": title, "salary_min": low}), dt.datetime(2026, 1, day))
            for i, (day, name, job, title, low) in enumerate(ads)]
    return spark.createDataFrame([*rows, ("de", "cook", dt.date(2026, 1, 1), "f1", 99, "{broken", dt.datetime(2026, 1, 1))], LINE_DDL)


def _found(frame):
    return sorted((r["job_id"], r["version"], r["first_date"].day, r["last_date"].day, r["job_title"], r["salary_min"] and int(r["salary_min"]), r["changed"])
                  for r in frame.collect())


EXPECTED = [("a", 1, 1, 2, "Cook", 10, None), ("a", 2, 3, 3, "Chef", 10, "job_title"), ("a", 3, 5, 5, "Cook", 10, "job_title"),
            ("a", 4, 6, 6, "Cook", 12, "salary_min"), ("b", 1, 1, 9, None, None, None)]


def test_versions_of_ads(spark):
    tables = VersionedTables(spark, new_workspace(spark, "versions"))
    assert _found(versions.update_versions(tables, versions.archived_content(_lines(spark, ADS)))) == EXPECTED


def test_late_files_change_stored_versions(spark):
    tables = VersionedTables(spark, new_workspace(spark, "versions"))
    late = [ad for ad in ADS if ad[0] in (2, 3)]
    for part in ([ad for ad in ADS if ad not in late], late, late, []):
        found = versions.update_versions(tables, versions.archived_content(_lines(spark, part)))
    assert _found(found) == EXPECTED


def test_texts_are_exchanged_once(spark, capsys):
    archived = versions.archived_content(_lines(spark, ADS))
    for content in (archived, archived.union(archived.withColumn("source", F.lit("partnerfeed")))):
        versions.content_versions(content).explain()
        assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_versions_follow_the_daily_content(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    t = queries.Tables(spark, root)
    content = versions.catalog_content(t.job_postings).unionByName(versions.archived_content(t.archive_lines))
    daily = {}
    for r in content.collect():
        key = (r["source"], r["job_id"], r["extract_date"])
        place = tuple((v is not None, v) for v in r["place"])
        daily[key] = min(daily.get(key, (place, None)), (place, tuple(r[c] for c in versions.CONTENT)), key=lambda p: (p[0], p[1] is None))
    expected = set()
    for posting, dates in groupby(sorted(daily), key=lambda k: k[:2]):
        for number, (said, same) in enumerate(groupby(dates, key=lambda k: daily[k][1]), 1):
            same = [k[2] for k in same]
            expected.add((*posting, number, same[0], same[-1], *said))
    found = queries.posting_versions(spark, root).drop("changed").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_full_history_keeps_old_dates_and_repeats_nothing(spark, data_dir):
    root, store = os.path.join(data_dir, "sf0.001"), new_workspace(spark, "full-history")
    first = building.full_history_refresh(spark, root, store)
    key = ["source", "extract_date", "search_country", "search_role"]
    t = queries.Tables(spark, root)
    begin = min(t.archive_lines.agg(F.min("extract_date")).first()[0], t.api_pages.agg(F.min("fetched_at").cast("date")).first()[0])
    old = [f.where(F.col("extract_date") < F.lit(begin)).select(*key, "observed_posting_count") for f in (first, queries.role_demand_daily(spark, root))]
    assert old[0].count() and not old[0].exceptAll(old[1]).count() and not old[1].exceptAll(old[0]).count()
    newest = t.api_pages.agg(F.max("fetched_at").cast("date")).first()[0]
    assert first.agg(F.max("extract_date")).first()[0] >= newest
    again = building.full_history_refresh(spark, root, store)
    assert first.count() == again.count() and not first.exceptAll(again).count()
