"""Each query with reference SQL must return the same rows as DuckDB running that SQL."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from hirelens.plans import extracting, loading, queries
from hirelens.plans.oracles import ORACLE_SQL

TABLES = ["job_postings", "job_posting_observations", "skill_dictionary", "search_segments",
          "display_labels", "archive_lines", "api_pages"]


def _job(name):
    for module in (queries, loading, extracting):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, tables, name):
    root, con = tables
    rel = con.sql(ORACLE_SQL[name])
    expected = _rows(rel.fetchall())
    df = _job(name)(spark, root)
    assert df.columns == rel.columns
    assert _rows(df.collect()) == expected


@pytest.mark.parametrize("name,exact,pairs", [
    ("approx_role_demand_daily", "role_demand_daily",
     [("est_observed_postings", "observed_posting_count"), ("est_deduped_groups", "deduped_posting_group_count")]),
    ("approx_skill_demand_daily", "skill_demand_daily",
     [("est_posting_count", "posting_count"), ("est_deduped_groups", "deduped_posting_group_count")]),
])
def test_estimates_within_ten_percent(spark, data_dir, name, exact, pairs):
    root = os.path.join(data_dir, "sf0.01")
    keys = ["source", "extract_date", "search_country", "search_role"] + (
        ["skill"] if "skill" in name else [])
    est = {tuple(r[k] for k in keys): r for r in queries.__dict__[name](spark, root).collect()}
    ref = {tuple(r[k] for k in keys): r for r in queries.__dict__[exact](spark, root).collect()}
    assert est.keys() == ref.keys()
    for key, row in ref.items():
        for e, x in pairs:
            assert abs(est[key][e] - row[x]) <= 0.1 * row[x], (key, e)
