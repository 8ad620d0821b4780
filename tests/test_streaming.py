"""Streams stopped and restarted from their checkpoints end with the batch results.

Payloads and sightings here are made up for the test.
"""

import datetime as dt
import json
import os
from hirelens.operators.quality import observation_counts
from hirelens.session import new_workspace
from hirelens.sources.archive import explode_file_text, files_with_lines
from hirelens.streaming import counts

OBS_DDL = ("source string, job_id string, search_role string, search_country string, extract_date date, "
           "observed_at timestamp")


def _obs(spark, rows):
    return spark.createDataFrame(
        [("s", j, role, "de", dt.date.fromisoformat(d), dt.datetime.fromisoformat(ts)) for j, role, d, ts in rows],
        OBS_DDL)


def test_counts_survive_restart_and_take_late_rows(spark):
    ws = new_workspace(spark, "test-counts")
    first = _obs(spark, [("1", "a", "2026-06-01", "2026-06-01T07:00:00"), ("2", "a", "2026-06-01", "2026-06-01T07:00:01")])
    late = _obs(spark, [("3", "a", "2026-06-01", "2026-06-03T07:00:00"), ("4", None, "2026-06-02", "2026-06-03T07:00:01")])
    first.write.mode("append").parquet(f"{ws}/in")
    counts.stream_observation_counts(spark, f"{ws}/in", f"{ws}/ck", f"{ws}/out").awaitTermination()
    assert {(r[0], r[1]): r[2] for r in counts.read_counts(spark, f"{ws}/out").collect()} == {
        (dt.date(2026, 6, 1), "a"): 2}
    late.write.mode("append").parquet(f"{ws}/in")
    counts.stream_observation_counts(spark, f"{ws}/in", f"{ws}/ck", f"{ws}/out").awaitTermination()
    got = sorted(map(tuple, counts.read_counts(spark, f"{ws}/out").collect()), key=repr)
    want = sorted(map(tuple, observation_counts(first.unionByName(late)).collect()), key=repr)
    assert got == want


def _write_file(path, payloads, mtime):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(payloads) + "\n")
    os.utime(path, (mtime, mtime))


def test_lines_of_a_file_end_with_either_newline(spark):
    texts = ["a\r\nb\n", "a\n\nb", "a\n\n", "\r\n", "", "a\r"]
    files = spark.createDataFrame([(str(i), text, 0) for i, text in enumerate(texts)], "file_name string, value string, archived_at int")
    lines = sorted((r["file_name"], r["line_no"], r["line"]) for r in explode_file_text(files).collect())
    assert lines == [("0", 1, "a"), ("0", 2, "b"), ("1", 1, "a"), ("1", 2, ""), ("1", 3, "b"), ("2", 1, "a"), ("5", 1, "a\r")]
    assert {r["file_name"] for r in files_with_lines(files).collect()} == {name for name, _, _ in lines}
