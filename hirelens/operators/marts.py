"""Daily facts and marts over the sighting history.

Sightings are the observation rows with no NULL key column, each distinct
(source, job_id, search_country, search_role, extract_date) counting once.
Exact distinct counts are computed as two grouped aggregations (first per
group id, then per fact row) so both combine map-side; only the
``approx_*`` variants estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.expressions import mkid, ratio_half_up
from hirelens.functions.schemas import POSTING_KEY, SIGHTING_KEY

DAY_KEY = ["source", "extract_date", "search_country", "search_role"]


def sightings(observations: DataFrame) -> DataFrame:
    """Distinct sighting keys (rows with a NULL key column ignored).

    De-duplication is an aggregation that combines map-side, so a group of
    exact copies, however large, collapses before any exchange; only then is
    the result shuffled by (source, job_id) for the joins.
    """
    keyed = observations.select(*SIGHTING_KEY).dropna(subset=SIGHTING_KEY)
    return keyed.dropDuplicates(SIGHTING_KEY)


def role_demand_daily(observations: DataFrame, groups: DataFrame) -> DataFrame:
    """Per source, run date and segment: postings seen and distinct posting groups.

    A sighting whose posting is unknown counts as a posting seen but adds no group.
    """
    s = sightings(observations)
    g = groups.select(*POSTING_KEY, "posting_group_id")
    joined = s.join(g, POSTING_KEY, "left")
    per_group = joined.groupBy(*DAY_KEY, "posting_group_id").agg(F.count(F.lit(1)).alias("jobs"))
    daily = per_group.groupBy(*DAY_KEY).agg(
        F.sum("jobs").cast("long").alias("observed_posting_count"),
        F.count("posting_group_id").alias("deduped_posting_group_count"),
    )
    return daily.select(
        mkid("source", "extract_date", "search_country", "search_role").alias("role_demand_daily_id"),
        *DAY_KEY, "observed_posting_count", "deduped_posting_group_count",
    )


def _skills_with_groups(skills: DataFrame, groups: DataFrame | None) -> DataFrame:
    """One row per posting and skill with the posting's group id.

    Skills tagged on fingerprinted postings already carry the group id; other
    skill frames are joined to the groups once.
    """
    if "posting_group_id" in skills.columns:
        return skills.select(*POSTING_KEY, "skill", "category", "posting_group_id")
    if groups is None:
        raise ValueError("skills without posting_group_id need the posting groups")
    return (skills.select(*POSTING_KEY, "skill", "category")
            .join(groups.select(*POSTING_KEY, "posting_group_id"), POSTING_KEY, "left"))


def skill_demand_daily(observations: DataFrame, skills: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Per source, run date, segment and skill: postings seen mentioning it and distinct groups.

    Date and segment are the sighting's. Skills and group ids both come from
    the posting side (one row per posting and skill), and the sightings are
    joined to that once.
    """
    s = sightings(observations)
    joined = s.join(_skills_with_groups(skills, groups), POSTING_KEY)
    key = DAY_KEY + ["skill", "category"]
    per_group = joined.groupBy(*key, "posting_group_id").agg(F.count(F.lit(1)).alias("jobs"))
    daily = per_group.groupBy(*key).agg(
        F.sum("jobs").cast("long").alias("posting_count"),
        F.count("posting_group_id").alias("deduped_posting_group_count"),
    )
    return daily.select(
        mkid("source", "extract_date", "search_country", "search_role", "skill").alias("skill_demand_daily_id"),
        *key, "posting_count", "deduped_posting_group_count",
    )


def skill_demand_summary(skill_daily: DataFrame) -> DataFrame:
    """Roll daily skill demand up over all run dates per source, segment and skill.

    Mentions are posting-days. Daily rows are unique per date within a summary
    row, so the number of rows is also the number of active run days. Averages
    are exact and rounded once, half away from zero.
    """
    key = ["source", "search_country", "search_role", "skill", "category"]
    agg = skill_daily.groupBy(*key).agg(
        F.sum("posting_count").cast("long").alias("total_skill_mentions"),
        F.sum("deduped_posting_group_count").cast("long").alias("deduped_total_skill_mentions"),
        F.count(F.lit(1)).alias("daily_rows"),
        F.max("extract_date").alias("latest_extract_date"),
    )
    return agg.select(
        mkid("source", "search_country", "search_role", "skill").alias("country_role_skill_demand_id"),
        *key, "total_skill_mentions", "deduped_total_skill_mentions",
        F.col("daily_rows").alias("active_run_days"),
        ratio_half_up("total_skill_mentions", "daily_rows", 2).alias("avg_skill_mentions_per_run"),
        ratio_half_up("deduped_total_skill_mentions", "daily_rows", 2).alias("deduped_avg_skill_mentions_per_run"),
        "latest_extract_date",
    )


def skill_demand_dashboard(summary: DataFrame) -> DataFrame:
    """Only the deduplicated measures of the summary, under the dashboard's names."""
    return summary.select(
        F.col("country_role_skill_demand_id").alias("skill_demand_dashboard_id"),
        "source", "search_country", "search_role", "skill", "category",
        F.col("deduped_total_skill_mentions").alias("total_skill_mentions"),
        "active_run_days",
        F.col("deduped_avg_skill_mentions_per_run").alias("avg_skill_mentions_per_run"),
        "latest_extract_date",
    )


def sighting_rank() -> Column:
    """Smallest for a posting's latest sighting: latest date, then later load, then codes ascending."""
    return F.struct(
        (-F.unix_date("extract_date")).alias("neg_day"),
        (-F.unix_micros("observed_at")).alias("neg_ts"),
        F.col("search_country"),
        F.col("search_role"),
    )


def posting_lifetimes(observations: DataFrame) -> DataFrame:
    """One pass per posting: first/latest date, distinct dates and the latest sighting.

    The latest sighting is the smallest (-date, -observed_at, country, role)
    struct, i.e. latest date, then the later-loaded segment, then codes
    ascending. Raw rows (not de-duplicated) feed the ranking so observed_at is
    available; repeats cannot change a minimum, and every aggregate here
    combines map-side, so copies of one sighting never gather in one task.
    """
    keyed = observations.select(*SIGHTING_KEY, "observed_at").dropna(subset=SIGHTING_KEY)
    agg = keyed.groupBy(*POSTING_KEY).agg(
        F.min("extract_date").alias("first_observed_date"),
        F.max("extract_date").alias("latest_extract_date"),
        F.count_distinct("extract_date").alias("times_observed"),
        F.min(sighting_rank()).alias("latest"),
    )
    return agg.select(
        *POSTING_KEY, "first_observed_date", "latest_extract_date", "times_observed",
        F.col("latest_extract_date").alias("latest_sighting_date"),
        F.col("latest.search_country").alias("latest_search_country"),
        F.col("latest.search_role").alias("latest_search_role"),
    )


def observation_summary(observations: DataFrame) -> DataFrame:
    """Per posting seen: first and latest date and the number of distinct dates."""
    keyed = observations.select(*SIGHTING_KEY).dropna(subset=SIGHTING_KEY)
    return keyed.groupBy(*POSTING_KEY).agg(
        F.min("extract_date").alias("first_observed_date"),
        F.max("extract_date").alias("latest_extract_date"),
        F.count_distinct("extract_date").alias("times_observed"),
    )


def latest_observation(observations: DataFrame) -> DataFrame:
    """Per posting, its most recent sighting (date, then later load, then codes ascending)."""
    keyed = observations.select(*SIGHTING_KEY, "observed_at").dropna(subset=SIGHTING_KEY)
    agg = keyed.groupBy(*POSTING_KEY).agg(F.min(sighting_rank()).alias("r"))
    return agg.select(
        *POSTING_KEY,
        F.date_from_unix_date(-F.col("r.neg_day")).alias("extract_date"),
        F.col("r.search_country").alias("search_country"),
        F.col("r.search_role").alias("search_role"),
    )


LATEST_POSTINGS_COLUMNS = [
    "latest_posting_id", "source", "job_id", "posting_group_id", "job_title",
    "company_name", "location", "country", "search_country", "search_role",
    "normalized_company_name", "normalized_job_title", "posted_date",
    "first_observed_date", "latest_extract_date", "times_observed", "redirect_url",
]


# What the mart takes from the postings themselves.
LATEST_POSTING_SOURCE = ["posting_group_id", "job_title", "company_name", "location", "country",
                         "normalized_company_name", "normalized_job_title", "posted_date", "redirect_url"]


def latest_postings(first_postings: DataFrame, observations: DataFrame) -> DataFrame:
    """Every posting seen at least once, with its group, lifetime and latest segment.

    ``first_postings`` is one row per posting with the columns of
    ``LATEST_POSTING_SOURCE``. Lifetime and latest sighting come from one
    aggregation per posting.
    """
    return latest_postings_of(first_postings, posting_lifetimes(observations))


def latest_postings_of(first_postings: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """The mart's rows, given each posting's lifetime and latest segment."""
    joined = first_postings.select(*POSTING_KEY, *LATEST_POSTING_SOURCE).join(lifetimes, POSTING_KEY)
    return joined.select(
        mkid("source", "job_id").alias("latest_posting_id"),
        "source", "job_id", "posting_group_id", "job_title", "company_name", "location", "country",
        F.col("latest_search_country").alias("search_country"),
        F.col("latest_search_role").alias("search_role"),
        "normalized_company_name", "normalized_job_title", "posted_date",
        "first_observed_date", "latest_extract_date", "times_observed", "redirect_url",
    )


def _estimate(column: str) -> Column:
    """Distinct values by a sketch of 2^12 registers, exact for groups of a few values."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, 12)), F.lit(0)).cast("double")


def approx_role_demand_daily(observations: DataFrame, groups: DataFrame) -> DataFrame:
    """Role demand per day with HyperLogLog distinct estimates (no de-duplication pass)."""
    keyed = observations.select(*SIGHTING_KEY).dropna(subset=SIGHTING_KEY)
    joined = keyed.join(groups.select(*POSTING_KEY, "posting_group_id"), POSTING_KEY, "left")
    return joined.groupBy(*DAY_KEY).agg(
        _estimate("job_id").alias("est_observed_postings"),
        _estimate("posting_group_id").alias("est_deduped_groups"),
    )


def approx_skill_demand_daily(observations: DataFrame, skills: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Skill demand per day with HyperLogLog distinct estimates."""
    keyed = observations.select(*SIGHTING_KEY).dropna(subset=SIGHTING_KEY)
    joined = keyed.join(_skills_with_groups(skills, groups), POSTING_KEY)
    return joined.groupBy(*DAY_KEY, "skill", "category").agg(
        _estimate("job_id").alias("est_posting_count"),
        _estimate("posting_group_id").alias("est_deduped_groups"),
    )
