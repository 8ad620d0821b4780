"""Shards along the curve (all rows are made up)."""

import datetime as dt
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hirelens.llm.sharding import assign_shards, hilbert_index, write_shards
from hirelens.session import new_workspace

DDL = "doc_id long, text string, lang string, source string, size string, shard string, slot string"


@pytest.mark.parametrize(("axes", "bits"), [(2, 3), (3, 2), (4, 2)])
def test_the_curve_visits_every_cell_and_only_steps_to_neighbours(spark, axes, bits):
    cells = spark.range(1 << axes * bits).select(*(F.shiftright("id", bits * a).bitwiseAND((1 << bits) - 1).cast("int").alias(f"x{a}") for a in range(axes)))
    visited = sorted((r["at"], r[:axes]) for r in cells.withColumn("at", hilbert_index([F.col(f"x{a}") for a in range(axes)], bits)).collect())
    assert [at for at, _ in visited] == list(range(1 << axes * bits))
    assert all(sum(abs(p - q) for p, q in zip(a, b, strict=True)) == 1 for (_, a), (_, b) in zip(visited, visited[1:], strict=False))


def shards_of(result):
    found = defaultdict(list)
    for row in result.collect():
        found[row["shard"]].append(row["slot"])
    return found


def test_every_row_gets_its_own_place(spark):
    rows = [(i, "copy" if i % 3 else f"text {i} é", "en" if i % 3 else None, "hot" if i % 5 else f"s{i}", "x", "y", "z") for i in range(500)]
    rows += [(7, "copy", "en", "hot", "x", "y", "z")] * 40 + [(None, None, None, None, None, None, None), (901, "", "en", "", "", "", ""), (902, "long " * 50_000, "de", "s1", "", "", "")]
    documents = spark.createDataFrame(rows, DDL)
    result = assign_shards(documents, shards=7)
    found = shards_of(result)
    assert sorted(found) == list(range(7))
    assert max(map(len, found.values())) - min(map(len, found.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in found.values())
    expected = sorted((i is not None, i or 0, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert sorted((r["doc_id"] is not None, r["doc_id"] or 0, r["size"], r["text_crc32"]) for r in result.collect()) == expected


def test_few_rows_and_no_rows(spark):
    documents = spark.createDataFrame([(1, "a", "en", "s", "", "", ""), (2, "b", "en", "s", "", "", "")], DDL)
    assert sorted(len(slots) for slots in shards_of(assign_shards(documents, shards=5)).values()) == [1, 1]
    assert assign_shards(documents.limit(0)).count() == 0


def test_a_reader_skips_most_shards_in_every_dimension(spark):
    rows = [(i, "w" * (i % 40), f"l{i % 8}", dt.date(2026, 1, 1) + dt.timedelta(i * 7 % 64)) for i in range(4096)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, day date")
    path = new_workspace(spark, "shards")
    ranges = write_shards(documents, path, ("lang", "day"), shards=64).collect()
    assert sum(r["rows"] for r in ranges) == len(rows)
    one_language = sum(r["min_lang"] <= "l3" <= r["max_lang"] for r in ranges)
    one_day = sum(r["min_day"] <= dt.date(2026, 2, 1) <= r["max_day"] for r in ranges)
    assert one_language <= 24 and one_day <= 24
    written = spark.read.parquet(path)
    assert sorted(written.select("doc_id", "text", "lang", "day").collect()) == sorted(documents.collect())


def test_no_python_in_the_plan(spark):
    documents = spark.createDataFrame([(1, "a", "en", "s", "", "", "")], DDL)
    plan = assign_shards(documents)._jdf.queryExecution().toString()
    assert "Python" not in plan and "InArrow" not in plan and "InPandas" not in plan
