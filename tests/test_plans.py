"""Plan-level properties: work stays in the JVM, scans read only what they need."""

import os

import pytest

from hirelens.operators import staging
from hirelens.plans import building, queries
from hirelens.session import new_workspace
from hirelens.sources import archive
from hirelens.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", ["role_demand_daily", "skill_demand_daily", "latest_postings",
                                  "top_skills", "quality_report", "posting_skills"])
def test_no_python_in_model_plans(spark, root, name):
    plan = _plan(getattr(queries, name)(spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, (name, node)


def test_sighting_scan_reads_only_key_columns(spark, root):
    plan = _plan(queries.role_demand_daily(spark, root))
    obs_scans = [line for line in plan.splitlines() if "job_posting_observations" in line and "ReadSchema" in line]
    assert obs_scans
    for line in obs_scans:
        read_schema = line.split("ReadSchema:")[1]
        assert "observed_at" not in read_schema


def test_archive_date_filter_is_pushed_to_the_scan(spark, root):
    lines = Tables(spark, root).archive_lines
    plan = _plan(archive.archive_read(lines, date_from="2026-07-01", date_to="2026-07-31"))
    scan = [line for line in plan.splitlines() if "archive_lines" in line and "PushedFilters" in line]
    assert scan and "extract_date" in scan[0].split("PushedFilters:")[1]


def exchanged_columns(plan: str) -> str:
    """What is dealt out between tasks: each exchange with the lines below it that feed it."""
    lines = plan.splitlines()
    return "\n".join(" ".join(lines[i:i + 3]) for i, line in enumerate(lines) if "Exchange" in line)


def test_models_do_not_shuffle_payloads_or_descriptions(spark, root, monkeypatch):
    plans = []
    stored = staging.stored

    def noted(df, purpose):
        plans.append(_plan(df))
        return stored(df, purpose)

    monkeypatch.setattr(staging, "stored", noted)
    plans.append(_plan(queries.role_demand_daily(spark, root)))
    assert len(plans) == 2
    for plan in plans:
        assert "raw_json" not in plan
        assert "description" not in exchanged_columns(plan)


def test_a_window_is_passed_to_the_scan_of_the_stored_fact(spark, root):
    published = new_workspace(spark, "published")
    building.publish_tables(spark, root, published)
    plan = queries.filter_skill_demand(spark, root, published)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    fact = plan[plan.index("fct_skill_demand_daily"):]
    assert "GreaterThanOrEqual(extract_date,ScalarSubquery" in fact[:fact.index("ReadSchema")]
