"""Model build and publishing over the small test tables."""

import os

import pytest

from hirelens.operators import reports
from hirelens.plans import building, queries
from hirelens.session import new_workspace
from hirelens.sources.tables import Tables
from hirelens.sources.versions import VersionedTables


def test_build_both_modes(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    full = {r[0]: r[2] for r in building.transform_build(spark, root).collect()}
    assert [name for name, _ in building.BUILD_ORDER] == list(full)
    assert all(v is not None for v in full.values())
    assert full["fct_role_demand_daily"] == queries.role_demand_daily(spark, root).count()
    strict = {r[0]: r[2] for r in building.transform_build(spark, root, skip_failed_dependants=True).collect()}
    assert strict["skill_dictionary"] == full["skill_dictionary"]
    for name, count in strict.items():
        assert count is None or count == full[name]


def test_publish_counts_match_queries(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    published = {r[0]: r[1] for r in building.publish_tables(spark, root).collect()}
    assert published["mart_latest_postings"] == queries.latest_postings(spark, root).count()
    assert published["fct_skill_demand_daily"] == queries.skill_demand_daily(spark, root).count()


REPORTS = ["overview_metrics", "role_demand_latest", "role_demand_long", "top_multilocation_groups", "complete_extract_dates",
           "comparable_skill_demand", "filter_skill_demand", "top_skills", "skill_trend", "list_postings", "search_postings",
           "inflation_breakdown", "skill_coverage"]


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


@pytest.fixture(scope="module")
def published(spark, data_dir):
    folder = new_workspace(spark, "published")
    building.publish_tables(spark, os.path.join(data_dir, "odd"), folder)
    return folder


@pytest.mark.parametrize("name", REPORTS)
def test_reports_from_published_tables(spark, data_dir, published, name):
    root, report = os.path.join(data_dir, "odd"), getattr(queries, name)
    assert rows(report(spark, root, published)) == rows(report(spark, root))


def test_readers_keep_their_build_until_the_next_is_complete(spark):
    tables = VersionedTables(spark, new_workspace(spark, "versions"))
    with pytest.raises(LookupError):
        tables.current()
    first, second = tables.begin(), tables.begin()
    first.write("t", spark.range(3))
    tables.publish(first)
    reader = tables.current()
    second.write("t", spark.range(5))
    assert tables.current().read("t").count() == 3  # not published yet
    tables.publish(second)
    assert (reader.read("t").count(), tables.current().read("t").count()) == (3, 5)
    assert second.rows == {"t": 5}


def test_dashboard_selections(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    selections = rows(building.dashboard_refresh(spark, root))
    models = queries.Models(spark, root)
    labels = Tables(spark, root).display_labels
    for country, role, window in (("All", "All", "Last 30 days"), ("de", "All", "All available data"), ("All", "data_engineer", "Last 30 days")):
        filtered = models.filtered(None if country == "All" else country, None if role == "All" else role, window == "Last 30 days")
        expected = rows(reports.top_skills(filtered, labels))
        assert [r[3:] for r in selections if r[:3] == (country, role, window)] == expected and expected


def test_checks_of_stored_models(spark, data_dir):
    found = {r["check_name"]: r for r in building.check_models(spark, os.path.join(data_dir, "odd")).collect()}
    assert len(found) == 85
    kinds = [name.split(":")[0] for name in found]
    assert [kinds.count(k) for k in ("not_null", "unique", "accepted_values", "relationships")] == [58, 8, 12, 7]
    untitled = queries.latest_postings(spark, os.path.join(data_dir, "odd")).where("job_title is null").count()
    assert found["not_null:mart_latest_postings.job_title"]["failures"] == untitled


def test_a_day_on_top_of_the_states_equals_a_rebuild(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    folder = new_workspace(spark, "states")
    expected = rows(queries.latest_postings(spark, root))
    assert rows(building.daily_latest_postings(spark, root, folder)) == expected
    # The same day again, and all days at once, change nothing.
    t = Tables(spark, root)
    assert rows(building.advance_latest_postings(spark, VersionedTables(spark, folder), t.job_postings, t.observations)) == expected
