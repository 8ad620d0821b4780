"""One job per named report or model, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the input tables as ``<name>.parquet``. Every job reads
the whole tables it needs and returns a lazy DataFrame; nothing is collected.
The shared intermediate results (first postings, groups, skills, daily
facts) are composed here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.schemas import SIGHTING_KEY
from hirelens.operators import marts, quality, reports, staging, versions
from hirelens.session import checkpointed, new_workspace, stored
from hirelens.sources.tables import Tables
from hirelens.sources.versions import VersionedTables

# The run-to-check settings of the reports that take parameters.
SEARCH_DEFAULT_COUNTRY = "de"
SEARCH_DEFAULT_TERM = " Engineer "
FRESHNESS_AS_OF = "2026-07-07T00:00:00Z"


class Models:
    """Lazily composed models over one folder of input tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, postings: DataFrame | None = None,
                 observations: DataFrame | None = None):
        self.t = Tables(spark, tables_dir)
        self._postings = postings
        self._observations = observations
        self._comparable: DataFrame | None = None
        self._first: list[DataFrame] = []

    @property
    def postings(self) -> DataFrame:
        """The posting catalog (the stored table unless another frame was given)."""
        return self._postings if self._postings is not None else self.t.job_postings

    @property
    def observations(self) -> DataFrame:
        """The sighting history (the stored table unless another frame was given)."""
        return self._observations if self._observations is not None else self.t.observations

    def first(self, columns: list[str]) -> DataFrame:
        """First postings with at least the given columns, chosen once and then read by all models."""
        for known in self._first:
            if set(columns) <= set(known.columns):
                return known
        self._first.append(staging.first_postings(self.postings, columns))
        return self._first[-1]

    def groups(self) -> DataFrame:
        return self.first(staging.GROUP_COLUMNS).select(*staging.GROUP_COLUMNS)

    def group_ids(self) -> DataFrame:
        """Only the group of each posting, for facts that need nothing else of it."""
        return self.first(["posting_group_id"])

    def skills(self) -> DataFrame:
        return staging.skills_of(self.first(staging.SKILL_POSTING_COLUMNS), self._mentions())

    def skills_with_groups(self) -> DataFrame:
        """Posting-skill pairs carrying the posting's group id."""
        return staging.skills_of(self.first([*staging.SKILL_POSTING_COLUMNS, "posting_group_id"]), self._mentions(), carry=["posting_group_id"])

    def _mentions(self) -> DataFrame:
        return staging.skill_mentions(self.postings, self.t.skill_dictionary)

    def role_daily(self) -> DataFrame:
        return marts.role_demand_daily(self.observations, self.group_ids())

    def skill_daily(self) -> DataFrame:
        return marts.skill_demand_daily(self.observations, self.skills_with_groups())

    def skill_summary(self) -> DataFrame:
        return marts.skill_demand_summary(self.skill_daily())

    def latest(self) -> DataFrame:
        return marts.latest_postings(self.first(marts.LATEST_POSTING_SOURCE), self.observations)

    def comparable(self) -> DataFrame:
        """Skill demand on complete dates, materialized once per job.

        Reports built on it read it several times (window anchor, top skills,
        trend); checkpointing to the shared checkpoint folder cuts the lineage
        so the facts behind it are computed once.
        """
        if self._comparable is None:
            self._comparable = checkpointed(reports.comparable_skill_demand(
                self.skill_daily(), reports.complete_extract_dates(self.role_daily())))
        return self._comparable

    def latest_sightings(self) -> DataFrame:
        """Distinct sightings on the latest run date, rows with missing keys included."""
        keys = self.observations.select(*SIGHTING_KEY)
        return keys.where(F.col("extract_date") == keys.agg(F.max("extract_date")).scalar()).distinct()

    def filtered(self, country: str | None = None, role: str | None = None, window: bool = True) -> DataFrame:
        return reports.filter_skill_demand(self.comparable(), country, role, window)


class PublishedModels(Models):
    """The same models, read from the tables that were last published in a folder.

    The build is looked up once, so all reports of one instance agree with
    each other even if a newer build appears meanwhile.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, published: str):
        super().__init__(spark, tables_dir)
        self._build = VersionedTables(spark, published).current()

    def groups(self) -> DataFrame:
        return self._build.read("int_job_posting_groups")

    def skills(self) -> DataFrame:
        return self._build.read("int_job_posting_skills")

    def role_daily(self) -> DataFrame:
        return self._build.read("fct_role_demand_daily")

    def skill_daily(self) -> DataFrame:
        return self._build.read("fct_skill_demand_daily")

    def skill_summary(self) -> DataFrame:
        return self._build.read("mart_country_role_skill_demand")

    def latest(self) -> DataFrame:
        return self._build.read("mart_latest_postings")

    def latest_sightings(self) -> DataFrame:
        return self._build.read("latest_sightings")

    def comparable(self) -> DataFrame:
        return reports.comparable_skill_demand(self.skill_daily(), reports.complete_extract_dates(self.role_daily()))


def _models(spark: SparkSession, tables_dir: str, published: str | None) -> Models:
    """Reports take their models from a folder of published tables, or else build them from the input tables."""
    return PublishedModels(spark, tables_dir, published) if published else Models(spark, tables_dir)


# Staging and intermediate models -------------------------------------------------

def load_skill_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.load_skill_dictionary(Tables(spark, tables_dir).skill_dictionary)


def stage_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_postings(Tables(spark, tables_dir).job_postings)


def stage_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_observations(Tables(spark, tables_dir).observations)


def normalize_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.normalize_postings(Tables(spark, tables_dir).job_postings)


def posting_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Models(spark, tables_dir).groups()


def posting_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Models(spark, tables_dir).skills()


# Facts and marts ------------------------------------------------------------------

def role_demand_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Models(spark, tables_dir).role_daily()


def skill_demand_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Models(spark, tables_dir).skill_daily()


def skill_demand_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Models(spark, tables_dir).skill_summary()


def skill_demand_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.skill_demand_dashboard(Models(spark, tables_dir).skill_summary())


def observation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.observation_summary(Tables(spark, tables_dir).observations)


def latest_observation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.latest_observation(Tables(spark, tables_dir).observations)


def latest_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Models(spark, tables_dir).latest()


def approx_role_demand_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = Models(spark, tables_dir)
    return marts.approx_role_demand_daily(m.observations, m.group_ids())


def approx_skill_demand_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = Models(spark, tables_dir)
    return marts.approx_skill_demand_daily(m.observations, m.skills_with_groups())


# Reports -------------------------------------------------------------------------

def overview_metrics(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    return reports.overview_metrics(_models(spark, tables_dir, published).latest())


def role_demand_latest(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    return reports.role_demand_latest(_models(spark, tables_dir, published).role_daily())


def role_demand_long(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    m = _models(spark, tables_dir, published)
    return reports.role_demand_long(reports.role_demand_latest(m.role_daily()), m.t.display_labels)


def top_multilocation_groups(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    m = _models(spark, tables_dir, published)
    return reports.top_multilocation_groups(m.latest_sightings(), m.groups())


def complete_extract_dates(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    return reports.complete_extract_dates(_models(spark, tables_dir, published).role_daily())


def comparable_skill_demand(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    return _models(spark, tables_dir, published).comparable()


def filter_skill_demand(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    return _models(spark, tables_dir, published).filtered()


def top_skills(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    m = _models(spark, tables_dir, published)
    return reports.top_skills(m.filtered(), m.t.display_labels)


def skill_trend(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    m = _models(spark, tables_dir, published)
    return reports.skill_trend(m.filtered(), None, m.t.display_labels)


def list_postings(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    return reports.list_postings(_models(spark, tables_dir, published).latest())


def search_postings(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    return reports.search_postings(_models(spark, tables_dir, published).latest(), country=SEARCH_DEFAULT_COUNTRY,
                                   role=None, term=SEARCH_DEFAULT_TERM)


def apply_display_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.apply_display_labels(t.observations, t.skill_dictionary, t.display_labels)


def inflation_breakdown(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    return reports.inflation_breakdown(_models(spark, tables_dir, published).latest())


def skill_coverage(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    return reports.skill_coverage(_models(spark, tables_dir, published).skills())


# Market questions ----------------------------------------------------------------


def posting_versions(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """All versions of each ad in the catalog and the archive, kept as a table in ``target``."""
    t, tables = Tables(spark, tables_dir), VersionedTables(spark, target or new_workspace(spark, "posting-versions"))
    return versions.update_versions(tables, versions.catalog_content(t.job_postings).unionByName(versions.archived_content(t.archive_lines)))


# Data quality ----------------------------------------------------------------------

def profile_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.profile_postings(Tables(spark, tables_dir).job_postings)


def duplicate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_observations(Tables(spark, tables_dir).observations)


def orphan_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.orphan_observations(t.observations, t.job_postings)


def profile_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.profile_observations(t.observations, t.job_postings)


def observation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.observation_counts(Tables(spark, tables_dir).observations)


def run_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.run_coverage(Tables(spark, tables_dir).observations)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.check_not_null(t.job_postings, t.observations)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.check_unique(t.job_postings, t.observations, t.skill_dictionary)


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.check_accepted_values(t.job_postings, t.observations, t.skill_dictionary,
                                         t.search_segments, t.display_labels)


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = Models(spark, tables_dir)
    return quality.check_relationships(m.t.job_postings, m.t.observations, m.skills(), m.t.skill_dictionary)


def check_dedup_bound(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = Models(spark, tables_dir)
    # Both checks read the daily facts; materialize them once.
    daily = checkpointed(m.skill_daily())
    return quality.check_dedup_bound(daily, marts.skill_demand_summary(daily))


def source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.source_freshness(t.job_postings, t.observations, as_of=FRESHNESS_AS_OF)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = Models(spark, tables_dir)
    # The daily facts feed two checks; materialize them once.
    daily = checkpointed(m.skill_daily())
    return quality.quality_report(m.t.job_postings, m.t.observations, m.t.skill_dictionary,
                                  m.t.search_segments, m.t.display_labels, m.skills(),
                                  daily, marts.skill_demand_summary(daily))
