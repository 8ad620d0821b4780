"""Whole jobs: publish the derived tables, build every model, run the daily cycle.

Every build stores its tables in a folder of its own, and readers follow the
latest complete one (see ``sources.versions``), also while the next is being
built. All writes go to a target folder; by default a fresh folder under the
cluster's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import load as loader
from hirelens.operators import marts, quality, reports, staging, states
from hirelens.plans.queries import Models, PublishedModels
from hirelens.session import checkpointed, new_workspace
from hirelens.sources import archive, pages
from hirelens.sources.tables import Tables, table_path
from hirelens.sources.versions import TableBuild, VersionedTables

# The six derived tables that reports read, in build order.
PUBLISHED_TABLES = [
    "int_job_posting_groups",
    "fct_role_demand_daily",
    "fct_skill_demand_daily",
    "mart_latest_postings",
    "mart_country_role_skill_demand",
    "mart_skill_demand_dashboard",
]


BUILD_ORDER = [
    ("skill_dictionary", "seed"),
    ("stg_job_postings", "view"),
    ("stg_job_posting_observations", "view"),
    ("int_job_posting_groups", "table"),
    ("int_job_posting_skills", "view"),
    ("fct_role_demand_daily", "table"),
    ("fct_skill_demand_daily", "table"),
    ("mart_latest_postings", "table"),
    ("mart_country_role_skill_demand", "table"),
    ("mart_skill_demand_dashboard", "table"),
]


_VIEWS_OVER_INPUT = ("stg_job_postings", "stg_job_posting_observations")


def build_models(models: Models, build: TableBuild, skip: set[str] | frozenset[str] = frozenset()) -> dict[str, DataFrame]:
    """Build the models in dependency order; they are stored and read back.

    Returns the frame of each relation built, by name. The staging views only
    rename and clean input columns, so they stay lazy. The posting skills are
    stored too, since facts, reports and checks read them. Relations in ``skip`` are not built; callers skip every dependant of a
    skipped relation too.
    """
    out: dict[str, DataFrame] = {}

    def add(name: str, make) -> DataFrame | None:
        if name in skip:
            return None
        out[name] = make() if name in _VIEWS_OVER_INPUT else build.write(name, make())
        return out[name]

    add("skill_dictionary", lambda: staging.load_skill_dictionary(models.t.skill_dictionary))
    add("stg_job_postings", lambda: staging.stage_postings(models.postings))
    add("stg_job_posting_observations", lambda: staging.stage_observations(models.observations))
    # One choice of the first row per posting feeds the groups, the skills and the latest postings.
    if "int_job_posting_groups" not in skip:
        models.first([*staging.GROUP_COLUMNS, "country", "redirect_url"])
    groups = add("int_job_posting_groups", models.groups)
    skills = add("int_job_posting_skills", models.skills)
    add("fct_role_demand_daily", models.role_daily)
    skill_daily = add("fct_skill_demand_daily", lambda: marts.skill_demand_daily(models.observations, skills, groups))
    add("mart_latest_postings", models.latest)
    summary = add("mart_country_role_skill_demand", lambda: marts.skill_demand_summary(skill_daily))
    add("mart_skill_demand_dashboard", lambda: marts.skill_demand_dashboard(summary))
    return out


def publish(spark: SparkSession, tables_dir: str, target: str, postings: DataFrame | None = None,
            observations: DataFrame | None = None) -> TableBuild:
    """Build all tables that reports read under ``target``, and let readers take them once they are complete.

    They include the sightings of the latest run date, so that no report needs
    the raw tables.
    """
    models, tables = Models(spark, tables_dir, postings, observations), VersionedTables(spark, target)
    build = tables.begin()
    build_models(models, build)
    build.write("latest_sightings", models.latest_sightings())
    tables.publish(build)
    return build


def publish_tables(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Store the six derived tables; readers of ``target`` then follow them. One row per stored table."""
    build = publish(spark, tables_dir, target or new_workspace(spark, "published"))
    return spark.createDataFrame([(name, build.rows[name]) for name in PUBLISHED_TABLES], "table_name string, row_count bigint")


def advance_latest_postings(spark: SparkSession, tables: VersionedTables, postings: DataFrame, observations: DataFrame) -> DataFrame:
    """Add newly loaded postings and sightings to the stored states, and return the mart of latest postings.

    Reads the given rows and the states of the build published before; the
    first call starts from the rows alone. Repeating a call changes nothing.
    """
    build, rows, seen = tables.begin(), states.posting_states(postings), states.sighting_states(observations)
    if tables.has_build():
        known = tables.current()
        rows, seen = states.merge_postings(known.read("postings"), rows), states.merge_sightings(known.read("sightings"), seen)
    mart = build.write("mart_latest_postings", states.latest_postings(build.write("postings", rows), build.write("sightings", seen)))
    tables.publish(build)
    return mart


def daily_latest_postings(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Latest postings as a daily job keeps them: the states up to the last run day, then that day on top."""
    t, tables = Tables(spark, tables_dir), VersionedTables(spark, target or new_workspace(spark, "latest-postings"))
    last = t.observations.agg(F.max("extract_date")).first()[0]
    newest = F.coalesce(F.col("extract_date") >= F.lit(last), F.lit(False))
    advance_latest_postings(spark, tables, t.job_postings.where(~newest), t.observations.where(~newest))
    return advance_latest_postings(spark, tables, t.job_postings.where(newest), t.observations.where(newest))


def check_models(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish the models, then run the checks declared on them against the stored tables."""
    target = target or new_workspace(spark, "checked")
    publish(spark, tables_dir, target)
    stored, t = VersionedTables(spark, target).current(), Tables(spark, tables_dir)
    return quality.check_models({name: stored.read(name) for name in quality.CHECKED_MODELS}, t.job_postings, t.skill_dictionary, t.search_segments)


def dashboard_refresh(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish the derived tables and prepare every report of the dashboard from them.

    Stores the reports under ``target`` as a build of their own, and returns
    the top skills for each country, role and time window a viewer can select.
    """
    target = target or new_workspace(spark, "dashboard")
    publish(spark, tables_dir, target)
    labels = Tables(spark, tables_dir).display_labels
    models = PublishedModels(spark, tables_dir, target)
    prepared = VersionedTables(spark, f"{target}/reports")
    build = prepared.begin()
    build.write("overview_metrics", reports.overview_metrics(models.latest()))
    build.write("role_demand_latest", reports.role_demand_latest(models.role_daily()))
    build.write("top_multilocation_groups", reports.top_multilocation_groups(models.latest_sightings(), models.groups()))
    build.write("list_postings", reports.list_postings(models.latest()))
    selected = build.write("selected_skill_demand", reports.selectable_skill_demand(models.comparable(), labels))
    top = build.write("top_skills", reports.top_skills_by_selection(selected, labels))
    build.write("skill_trends", reports.skill_trend_by_selection(selected, top, labels))
    prepared.publish(build)
    return prepared.current().read("top_skills").drop("rank")


def transform_build(spark: SparkSession, tables_dir: str, target: str | None = None,
                    postings: DataFrame | None = None, observations: DataFrame | None = None,
                    as_of: dt.datetime | str | None = None, skip_failed_dependants: bool = False) -> DataFrame:
    """Check freshness, build every model in dependency order, then run every declared check.

    Returns one row per relation with its materialization and row count. The
    freshness result, the check report and a build log are stored beside the
    tables. A relation downstream of a failing check is marked ``skipped`` in
    the log; with ``skip_failed_dependants`` the checks run first on the
    models computed in place and such relations are not built at all (their
    row count is NULL).
    """
    tables = VersionedTables(spark, target or new_workspace(spark, "build"))
    build, models = tables.begin(), Models(spark, tables_dir, postings, observations)
    build.write("_source_freshness", quality.source_freshness(models.postings, models.observations, as_of))

    def failing_checks(skills: DataFrame, daily: DataFrame) -> set[str]:
        checks = build.write("_checks", quality.quality_report(
            models.postings, models.observations, models.t.skill_dictionary, models.t.search_segments,
            models.t.display_labels, skills, daily, marts.skill_demand_summary(daily)))
        # At most one row per declared check reaches the driver.
        return {r["check_name"] for r in checks.filter(F.col("status") == "fail").select("check_name").collect()}

    if skip_failed_dependants:
        failing = failing_checks(models.skills(), checkpointed(models.skill_daily()))
        built = build_models(models, build, skip={name for name, _ in BUILD_ORDER if any(_depends_on(name, c) for c in failing)})
    else:
        built = build_models(models, build)
        failing = failing_checks(built["int_job_posting_skills"], built["fct_skill_demand_daily"])
    rows = []
    for name, kind in BUILD_ORDER:
        count = None if name not in built else built[name].count() if name in _VIEWS_OVER_INPUT else build.rows[name]
        skipped = count is None or any(_depends_on(name, c) for c in failing)
        rows.append((name, kind, count, "skipped" if skipped else "built"))
    log = spark.createDataFrame(rows, "relation string, materialization string, row_count bigint, status string")
    build.write("_build_log", log)
    tables.publish(build)
    return log.select("relation", "materialization", "row_count")


# Which relations each check's table feeds (the check's own table excluded).
_DOWNSTREAM = {
    "job_postings": ["stg_job_postings", "int_job_posting_groups", "int_job_posting_skills",
                     "fct_role_demand_daily", "fct_skill_demand_daily", "mart_latest_postings",
                     "mart_country_role_skill_demand", "mart_skill_demand_dashboard"],
    "job_posting_observations": ["stg_job_posting_observations", "fct_role_demand_daily",
                                 "fct_skill_demand_daily", "mart_latest_postings",
                                 "mart_country_role_skill_demand", "mart_skill_demand_dashboard"],
    "observations": ["fct_role_demand_daily", "fct_skill_demand_daily", "mart_latest_postings",
                     "mart_country_role_skill_demand", "mart_skill_demand_dashboard"],
    "skill_dictionary": ["int_job_posting_skills", "fct_skill_demand_daily",
                         "mart_country_role_skill_demand", "mart_skill_demand_dashboard"],
    "posting_skills": ["fct_skill_demand_daily", "mart_country_role_skill_demand",
                       "mart_skill_demand_dashboard"],
    "skill_demand_daily": ["mart_country_role_skill_demand", "mart_skill_demand_dashboard"],
    "skill_demand_summary": ["mart_skill_demand_dashboard"],
}


def _depends_on(relation: str, check_name: str) -> bool:
    table = check_name.split(":", 1)[-1].split(".")[0]
    return relation in _DOWNSTREAM.get(table, [])


def nightly_refresh(spark: SparkSession, tables_dir: str, run_id: int | None = None,
                    store: str | None = None) -> DataFrame:
    """The daily cycle: extract the latest run's pages, archive, load strictly, then build.

    The run's planned pages are archived, the archive files of that run are
    loaded in strict mode onto the catalog and history, freshness is checked
    and every model is rebuilt over the updated tables, followed by all
    checks. Returns the build report.
    """
    t = Tables(spark, tables_dir)
    store = store or new_workspace(spark, "nightly")
    fetched = t.api_pages
    if run_id is None:
        run_id = fetched.agg(F.max("run_id")).first()[0]
    plan = pages.request_plan(t.search_segments).select("search_country", "search_role", "page")
    planned = (fetched.filter(F.col("run_id") == F.lit(run_id))
               .join(plan, ["search_country", "search_role", "page"], "left_semi"))
    summary = pages.extract_summary(planned)
    root = f"{store}/archive"
    archive.archive_write(pages.unpack_pages(planned), summary, root)
    files = archive.archive_files(spark.read.format("text").option("wholetext", True).load(root))
    lines = archive.explode_file_text(files.filter(F.col("run_id") == F.lit(run_id)).drop("run_id"))
    catalog = loader.Catalog(spark, f"{store}/catalog",
                             posting_paths=[table_path(tables_dir, "job_postings")],
                             observation_paths=[table_path(tables_dir, "job_posting_observations")])
    # Strict daily load: files in run order, stopping at the first bad file.
    for (day,) in lines.select("extract_date").distinct().orderBy("extract_date").collect():
        failed = [row["file_name"] for row in loader.load_run(spark, lines, t.search_segments, catalog, day, echo=False).collect()
                  if row["status"] == "failed"]
        if failed:
            raise RuntimeError(f"the load of {day} stopped at {failed[0]}; the models were not rebuilt")
    return transform_build(spark, tables_dir, f"{store}/models", catalog.postings(), catalog.observations())


def full_history_refresh(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Bring history, archive and fetched pages into one catalog, and rebuild the published tables from it.

    The archive is loaded first, then the payloads of all fetched pages, which
    are archived before that. What cannot be loaded is set aside with its
    reason. A later call with the same ``store`` inserts only what is missing.
    Returns the role demand over all run dates.
    """
    t, store = Tables(spark, tables_dir), store or new_workspace(spark, "full-history")
    catalog = loader.Catalog(spark, f"{store}/catalog", posting_paths=[table_path(tables_dir, "job_postings")],
                             observation_paths=[table_path(tables_dir, "job_posting_observations")])
    loader.load_archive(spark, t.archive_lines, t.search_segments, catalog)
    root, runs = f"{store}/archive", pages.extract_summary(t.api_pages)
    archive.archive_write(pages.unpack_pages(t.api_pages), runs, root)
    loader.load_archive(spark, archive.archived_runs(spark, root), t.search_segments, catalog)
    build = publish(spark, tables_dir, f"{store}/published", catalog.postings(), catalog.observations())
    return build.read("fct_role_demand_daily")
