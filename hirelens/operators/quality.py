"""Data-quality audits and declared checks.

Row-level checks on one table are evaluated together in a single aggregate
(one scan per table); value-level checks (uniqueness, accepted values,
references) are grouped aggregations or anti joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.expressions import mkid
from hirelens.functions.schemas import POSTING_KEY, SIGHTING_KEY
from hirelens.operators.checks import Checks, evaluate

# Declared not-null checks on the raw tables, in declaration order.
NOT_NULL_CHECKS = {
    "job_postings": ["source", "job_id", "raw_json", "loaded_at", "extract_date"],
    "job_posting_observations": ["source", "job_id", "search_country", "search_role",
                                 "extract_date", "observed_at"],
}

FRESHNESS_WARN_HOURS = 24.0
FRESHNESS_ERROR_HOURS = 48.0


def profile_postings(job_postings: DataFrame) -> DataFrame:
    """Row total, NULL key/payload counts and inverted salary ranges, in one scan."""
    return job_postings.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("job_id").isNull()).alias("null_job_id"),
        F.count_if(F.col("source").isNull()).alias("null_source"),
        F.count_if(F.col("raw_json").isNull()).alias("null_raw_json"),
        F.count_if(F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull()
                   & (F.col("salary_min") > F.col("salary_max"))).alias("invalid_salary_range"),
    )


def duplicate_observations(observations: DataFrame) -> DataFrame:
    """Number of five-column sighting keys held by more than one row (NULL equals NULL)."""
    per_key = observations.groupBy(*SIGHTING_KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.count_if(F.col("n") > 1).alias("duplicate_groups"))


def orphan_observations(observations: DataFrame, job_postings: DataFrame) -> DataFrame:
    """Observation rows with no posting of equal source and job_id."""
    keys = job_postings.select(*POSTING_KEY).dropna().distinct()
    orphans = observations.select(*POSTING_KEY).join(keys, POSTING_KEY, "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("orphan_rows"))


def profile_observations(observations: DataFrame, job_postings: DataFrame) -> DataFrame:
    """Row total, NULL counts of the key columns, orphans and duplicated keys in one row."""
    base = observations.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("source").isNull()).alias("null_source"),
        F.count_if(F.col("job_id").isNull()).alias("null_job_id"),
        F.count_if(F.col("search_role").isNull()).alias("null_search_role"),
        F.count_if(F.col("search_country").isNull()).alias("null_search_country"),
        F.count_if(F.col("extract_date").isNull()).alias("null_extract_date"),
    )
    # The two audits join the row as scalar subqueries (one value each).
    return base.select(
        "*",
        orphan_observations(observations, job_postings).scalar().alias("orphan_rows"),
        duplicate_observations(observations).scalar().alias("duplicate_groups"),
    )


def observation_counts(observations: DataFrame) -> DataFrame:
    """Rows per run date and role (NULL forms its own group), by date then role."""
    return (observations.groupBy("extract_date", "search_role")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy("extract_date", "search_role"))


def run_coverage(observations: DataFrame, run_date: dt.date | str | None = None) -> DataFrame:
    """Rows per segment on one run date; by default the latest date in the table."""
    if run_date is None:
        day = observations.agg(F.max("extract_date").alias("_d"))
        on_day = observations.join(F.broadcast(day), F.col("extract_date") == F.col("_d"))
    else:
        on_day = observations.filter(F.col("extract_date") == F.lit(run_date).cast("date"))
    # Every kept row carries the same date, so grouping by it adds no split.
    return (on_day.groupBy("search_country", "search_role", "extract_date")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select("search_country", "search_role", "extract_date", "row_count"))


def check_not_null(job_postings: DataFrame, observations: DataFrame) -> DataFrame:
    """Failing rows per declared not-null check; one aggregate per table."""
    parts = []
    for table, frame in (("job_postings", job_postings), ("job_posting_observations", observations)):
        cols = NOT_NULL_CHECKS[table]
        counts = frame.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(counts.unpivot([], cols, "column", "failures")
                     .select(F.concat(F.lit(table + "."), F.col("column")).alias("check_name"),
                             F.col("failures").cast("long").alias("failures")))
    return parts[0].unionByName(parts[1])


def _repeats(check: str, values: DataFrame) -> DataFrame:
    return (values.filter(F.col("value").isNotNull())
            .groupBy("value").agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit(check).alias("check_name"), "value", "occurrences"))


def check_unique(job_postings: DataFrame, observations: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each non-NULL value that occurs in more than one row, per declared uniqueness check."""
    obs_id = mkid("source", "job_id", "search_country", "search_role", "extract_date")
    return (
        _repeats("job_postings.job_id", job_postings.select(F.col("job_id").alias("value")))
        .unionByName(_repeats("job_postings.source_job_id", job_postings.select(
            F.concat(F.col("source"), F.lit("|"), F.col("job_id")).alias("value"))))
        .unionByName(_repeats("observations.observation_id", observations.select(obs_id.alias("value"))))
        .unionByName(_repeats("skill_dictionary.skill", dictionary.select(F.col("skill").alias("value"))))
    )


def _outside(check: str, values: DataFrame, accepted: DataFrame) -> DataFrame:
    return (values.filter(F.col("value").isNotNull())
            .join(accepted, "value", "left_anti")
            .groupBy("value").agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(check).alias("check_name"), "value", "occurrences"))


def check_accepted_values(job_postings: DataFrame, observations: DataFrame, dictionary: DataFrame,
                          segments: DataFrame, labels: DataFrame) -> DataFrame:
    """Each distinct non-NULL value outside its accepted list, with the rows holding it."""
    countries = segments.select(F.col("search_country").alias("value")).distinct()
    roles = segments.select(F.col("search_role").alias("value")).distinct()
    categories = labels.filter(F.col("kind") == "category").select(F.col("code").alias("value")).distinct()
    return (
        _outside("job_postings.search_country", job_postings.select(F.col("search_country").alias("value")), countries)
        .unionByName(_outside("job_posting_observations.search_country",
                              observations.select(F.col("search_country").alias("value")), countries))
        .unionByName(_outside("job_postings.search_role",
                              job_postings.select(F.col("search_role").alias("value")), roles))
        .unionByName(_outside("job_posting_observations.search_role",
                              observations.select(F.col("search_role").alias("value")), roles))
        .unionByName(_outside("skill_dictionary.category",
                              dictionary.select(F.col("category").alias("value")), categories))
    )


def check_relationships(job_postings: DataFrame, observations: DataFrame, skills: DataFrame,
                        dictionary: DataFrame) -> DataFrame:
    """Child rows with a non-NULL value and no parent, per declared reference check."""
    posting_ids = job_postings.select("job_id").dropna().distinct()
    posting_keys = job_postings.select(*POSTING_KEY).dropna().distinct()
    skill_codes = dictionary.select("skill").dropna().distinct()

    def failures(name: str, child: DataFrame, parent: DataFrame, on: list[str]) -> DataFrame:
        return (child.dropna(subset=on).join(parent, on, "left_anti")
                .agg(F.count(F.lit(1)).alias("failures"))
                .select(F.lit(name).alias("check_name"), "failures"))

    return (
        failures("observations.job_id", observations.select("job_id"), posting_ids, ["job_id"])
        .unionByName(failures("observations.source_job_id", observations.select(*POSTING_KEY),
                              posting_keys, POSTING_KEY))
        .unionByName(failures("posting_skills.skill", skills.select("skill"), skill_codes, ["skill"]))
        .unionByName(failures("posting_skills.job_id", skills.select("job_id"), posting_ids, ["job_id"]))
    )


def check_dedup_bound(skill_daily: DataFrame, summary: DataFrame) -> DataFrame:
    """Rows whose deduplicated count exceeds the count it was deduplicated from."""
    daily = skill_daily.agg(F.count_if(F.col("deduped_posting_group_count") > F.col("posting_count"))
                            .alias("failures")).select(F.lit("skill_demand_daily").alias("check_name"), "failures")
    rolled = summary.agg(F.count_if(F.col("deduped_total_skill_mentions") > F.col("total_skill_mentions"))
                         .alias("failures")).select(F.lit("skill_demand_summary").alias("check_name"), "failures")
    return daily.unionByName(rolled)


def source_freshness(job_postings: DataFrame, observations: DataFrame,
                     as_of: dt.datetime | str | None = None) -> DataFrame:
    """Age of the newest load stamp per raw table: pass up to 24 h, warn up to 48 h, else error.

    ``as_of`` is an instant (default: now): an aware datetime, or text with an
    explicit offset such as '2026-07-07T00:00:00Z'. An empty table, or one
    with only NULL stamps, is an error.
    """
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc)
    ref = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else F.lit(as_of)
    newest = (job_postings.agg(F.max("loaded_at").alias("max_ts"))
              .select(F.lit("job_postings").alias("table_name"), "max_ts")
              .unionByName(observations.agg(F.max("observed_at").alias("max_ts"))
                           .select(F.lit("job_posting_observations").alias("table_name"), "max_ts")))
    age = (F.unix_micros(ref.cast("timestamp")) - F.unix_micros("max_ts")) / F.lit(3_600_000_000.0)
    return newest.select(
        "table_name", "max_ts", age.alias("age_hours"),
        F.when(F.col("max_ts").isNull(), "error")
        .when(age <= FRESHNESS_WARN_HOURS, "pass")
        .when(age <= FRESHNESS_ERROR_HOURS, "warn")
        .otherwise("error").alias("status"),
    )


def quality_report(job_postings: DataFrame, observations: DataFrame, dictionary: DataFrame,
                   segments: DataFrame, labels: DataFrame, skills: DataFrame,
                   skill_daily: DataFrame, summary: DataFrame) -> DataFrame:
    """Every declared check in one report, with failure count and pass/fail status.

    Unique and accepted-value checks count failing values; the others count
    failing rows. Checks that pass still get their row. Each table is read once.
    """
    posting_key = F.concat(F.col("source"), F.lit("|"), F.col("job_id"))
    segment = {"search_country": "search_segments.search_country", "search_role": "search_segments.search_role"}
    more_groups, more_mentions = (F.col("deduped_posting_group_count") > F.col("posting_count"),
                                  F.col("deduped_total_skill_mentions") > F.col("total_skill_mentions"))
    return evaluate([
        (job_postings, [Checks("job_postings", not_null=NOT_NULL_CHECKS["job_postings"], unique=["job_id", "source_job_id"],
                               accepted=segment, keys={"source_job_id": posting_key})]),
        (observations, [Checks("job_posting_observations", not_null=NOT_NULL_CHECKS["job_posting_observations"], accepted=segment),
                        Checks("observations", unique=["observation_id"], keys={"source_job_id": posting_key, "observation_id": mkid(*SIGHTING_KEY)},
                               references={"job_id": "job_postings.job_id", "source_job_id": "job_postings.source_job_id"})]),
        (dictionary, [Checks("skill_dictionary", unique=["skill"], accepted={"category": "display_labels.category"})]),
        (segments, [Checks("search_segments", parents=["search_country", "search_role"])]),
        (labels, [Checks("display_labels", parents=["category"], keys={"category": F.when(F.col("kind") == "category", F.col("code"))})]),
        (skills, [Checks("posting_skills", references={"skill": "skill_dictionary.skill", "job_id": "job_postings.job_id"})]),
        (skill_daily, [Checks("skill_demand_daily", forbidden={"dedup_bound:skill_demand_daily": more_groups})]),
        (summary, [Checks("skill_demand_summary", forbidden={"dedup_bound:skill_demand_summary": more_mentions})]),
    ])


# The columns of each stored model that must never be missing.
_ID_COLUMNS = {
    "int_job_posting_groups": ["posting_group_id", "source", "job_id", "search_country", "search_role", "extract_date"],
    "int_job_posting_skills": ["job_skill_id", "job_id", "skill", "category"],
    "mart_latest_postings": ["latest_posting_id", "source", "job_id", "posting_group_id", "job_title", "search_country",
                             "search_role", "first_observed_date", "latest_extract_date", "times_observed"],
}
CHECKED_MODELS = [*_ID_COLUMNS, "fct_role_demand_daily", "fct_skill_demand_daily", "mart_country_role_skill_demand",
                  "mart_skill_demand_dashboard"]


def check_models(models: dict[str, DataFrame], job_postings: DataFrame, dictionary: DataFrame, segments: DataFrame) -> DataFrame:
    """The checks declared on the stored models: missing values, repeated ids, unknown codes and broken references.

    ``models`` holds the relations of ``CHECKED_MODELS`` by name. Facts and
    skill marts must be complete in every column. Each model is read once.
    """
    def declared(name: str, frame: DataFrame) -> Checks:
        complete = _ID_COLUMNS.get(name, frame.columns)
        # Groups share their id; what may occur only once there is the posting.
        ids = {"int_job_posting_groups": ["job_id"], "mart_latest_postings": ["latest_posting_id", "job_id"]}.get(name, frame.columns[:1])
        parents = {"skill": "skill_dictionary.skill", "job_id": "job_postings.job_id"}
        return Checks(name, not_null=complete, unique=ids,
                      accepted={c: f"search_segments.{c}" for c in ("search_country", "search_role") if c in complete},
                      references={c: parent for c, parent in parents.items() if c in complete})

    return evaluate([*((models[name], [declared(name, models[name])]) for name in CHECKED_MODELS),
                     (job_postings, [Checks("job_postings", parents=["job_id"])]), (dictionary, [Checks("skill_dictionary", parents=["skill"])]),
                     (segments, [Checks("search_segments", parents=["search_country", "search_role"])])])
