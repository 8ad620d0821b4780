"""Extraction jobs: plan requests, unpack fetched pages, archive payloads.

Each job takes ``(spark, tables_dir)``; jobs that write put their files in a
fresh folder under the cluster's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.session import new_workspace, stored
from hirelens.sources import archive, pages
from hirelens.sources.tables import Tables


def request_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.request_plan(Tables(spark, tables_dir).search_segments)


def fetch_run(spark: SparkSession, tables_dir: str, fetch: Callable[[Any, float], tuple[int, str | None]], run_id: int,
              requests: DataFrame | None = None, concurrency: int = 4) -> DataFrame:
    """Fetch every planned page with the given transport (there is no built-in network client), and store the pages.

    ``requests`` may hand the transport further columns of each request.
    """
    planned = request_plan(spark, tables_dir) if requests is None else requests
    return stored(pages.fetch_pages(planned, fetch, run_id, concurrency), "fetched-pages")


def unpack_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.unpack_pages(Tables(spark, tables_dir).api_pages)


def extract_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.extract_summary(Tables(spark, tables_dir).api_pages)


def _planned_pages(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    plan = pages.request_plan(t.search_segments).select("search_country", "search_role", "page")
    fetched = t.api_pages
    if run_id is not None:
        fetched = fetched.filter(F.col("run_id") == F.lit(run_id))
    return fetched.join(plan, ["search_country", "search_role", "page"], "left_semi")


def archive_write(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Archive every run's payloads and return the written lines as read back."""
    fetched = Tables(spark, tables_dir).api_pages
    root = root or new_workspace(spark, "archive") + "/archive"
    runs = pages.extract_summary(fetched)
    archive.archive_write(pages.unpack_pages(fetched), runs, root)
    return archive.archive_readback(spark, root, runs)


def extract_run(spark: SparkSession, tables_dir: str, run_id: int | None = None,
                root: str | None = None) -> DataFrame:
    """Daily extraction: planned pages only, archive their payloads, report per-segment totals."""
    planned = _planned_pages(spark, tables_dir, run_id)
    summary = pages.extract_summary(planned)
    root = root or new_workspace(spark, "extract") + "/archive"
    archive.archive_write(pages.unpack_pages(planned), summary, root)
    return summary.select("run_id", "search_country", "search_role", "extract_date",
                          "pages_fetched", "records_fetched", "api_total")
