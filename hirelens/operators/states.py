"""Per-posting states from which the latest-postings mart follows, a run day at a time.

A posting's state is what its ad said first, the run dates on which it was seen,
and its latest sighting. States of different days merge: the earliest row, the
union of the dates and the latest sighting. So a new day needs only that day and
the states so far, and days may come late or twice. A state has at most one
entry per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.schemas import POSTING_KEY, SIGHTING_KEY
from hirelens.operators import marts, staging


def sighting_states(observations: DataFrame) -> DataFrame:
    """Per posting seen: its run dates and its latest sighting."""
    keyed = observations.select(*SIGHTING_KEY, "observed_at").dropna(subset=SIGHTING_KEY)
    return keyed.groupBy(*POSTING_KEY).agg(F.collect_set("extract_date").alias("dates"), F.min(marts.sighting_rank()).alias("latest"))


def posting_states(job_postings: DataFrame) -> DataFrame:
    """Per posting: what the mart takes from its earliest row, and when that was loaded."""
    return staging.first_postings(job_postings, ["loaded_at", *marts.LATEST_POSTING_SOURCE])


def merge_sightings(known: DataFrame, new: DataFrame) -> DataFrame:
    return known.unionByName(new).groupBy(*POSTING_KEY).agg(
        F.array_distinct(F.flatten(F.collect_list("dates"))).alias("dates"), F.min("latest").alias("latest"))


def merge_postings(known: DataFrame, new: DataFrame) -> DataFrame:
    """Known postings stay as they are unless the new row was loaded earlier."""
    columns = ["loaded_at", *marts.LATEST_POSTING_SOURCE]
    ranked = known.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    first = ranked.groupBy(*POSTING_KEY).agg(F.min(F.struct("loaded_at", "_new", *columns[1:])).alias("first"))
    return first.select(*POSTING_KEY, *(F.col(f"first.{c}").alias(c) for c in columns))


def latest_postings(postings: DataFrame, sightings: DataFrame) -> DataFrame:
    """The mart of all postings seen, from their states."""
    lifetimes = sightings.select(
        *POSTING_KEY, F.array_min("dates").alias("first_observed_date"), F.array_max("dates").alias("latest_extract_date"),
        F.size("dates").cast("long").alias("times_observed"), F.col("latest.search_country").alias("latest_search_country"),
        F.col("latest.search_role").alias("latest_search_role"))
    return marts.latest_postings_of(postings, lifetimes)
