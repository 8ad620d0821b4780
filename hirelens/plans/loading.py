"""Archive reading and loading jobs, each taking ``(spark, tables_dir)``.

The input tables are treated as read-only: every load writes into a fresh
store under the cluster's checkpoint folder and reads the existing catalog
and history from ``tables_dir`` alongside its own appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.schemas import JOB_POSTINGS_COLUMNS, OBSERVATIONS_COLUMNS
from hirelens.operators import load as loader
from hirelens.session import new_workspace
from hirelens.sources import archive
from hirelens.sources.tables import Tables, table_path


def catalog_over(spark: SparkSession, tables_dir: str, purpose: str) -> loader.Catalog:
    """A catalog reading the stored tables, appending into a new store of its own."""
    return loader.Catalog(
        spark, new_workspace(spark, purpose),
        posting_paths=[table_path(tables_dir, "job_postings")],
        observation_paths=[table_path(tables_dir, "job_posting_observations")],
    )


def archive_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.archive_read(Tables(spark, tables_dir).archive_lines)


def map_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.map_postings(Tables(spark, tables_dir).archive_lines)


def validate_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.validate_postings(Tables(spark, tables_dir).archive_lines)


def quarantine_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the unloadable lines with their reasons and return what was written."""
    out = new_workspace(spark, "quarantine") + "/quarantine"
    archive.quarantine_lines(Tables(spark, tables_dir).archive_lines).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.quarantine_summary(Tables(spark, tables_dir).archive_lines)


def _load_whole_archive(spark: SparkSession, tables_dir: str, purpose: str,
                        date_from=None, date_to=None):
    t = Tables(spark, tables_dir)
    catalog = catalog_over(spark, tables_dir, purpose)
    before = catalog.postings()
    lines = archive.select_lines(t.archive_lines, date_from, date_to)
    result = loader.load_archive(spark, lines, t.search_segments, catalog)
    return before, result


def load_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, result = _load_whole_archive(spark, tables_dir, "load")
    return result.inserted_postings().select(*JOB_POSTINGS_COLUMNS)


def load_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, result = _load_whole_archive(spark, tables_dir, "load")
    return result.inserted_observations().select(*OBSERVATIONS_COLUMNS)


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, result = _load_whole_archive(spark, tables_dir, "load")
    return result.summary()


def load_with_quarantine(spark: SparkSession, tables_dir: str, date_from=None, date_to=None) -> DataFrame:
    """Load the archive (optionally one date range) and return the merged catalog."""
    before, result = _load_whole_archive(spark, tables_dir, "load", date_from, date_to)
    return loader.catalog_after_load(before, result)


def load_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict daily load of the earliest archive date."""
    t = Tables(spark, tables_dir)
    lines = t.archive_lines
    first_day = lines.agg(F.min("extract_date")).first()[0]
    catalog = catalog_over(spark, tables_dir, "load-run")
    return loader.load_run(spark, lines, t.search_segments, catalog, first_day)


def ordered_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    catalog = catalog_over(spark, tables_dir, "backfill")
    return loader.ordered_backfill(spark, t.archive_lines, t.search_segments, catalog)


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the archive date by date, and return the history of those loads."""
    t = Tables(spark, tables_dir)
    catalog = catalog_over(spark, tables_dir, "backfill")
    loader.ordered_backfill(spark, t.archive_lines, t.search_segments, catalog)
    return loader.backfill_history(catalog)
