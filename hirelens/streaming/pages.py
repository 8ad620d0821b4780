"""Continuous unpacking of fetched pages.

Fetches are read as a stream in landing order. Each micro-batch records the
version (fetch time and status) of every page it holds and unpacks the
successful fetches, each into its own batch folder (rewritten, not appended,
if the batch is replayed). The current result keeps, per page, only the rows
of its latest fetch, so a refetch replaces the rows of an earlier one; a
page whose latest fetch failed is reported when the result is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.sources.pages import PAGE_KEY, UNPACKED_COLUMNS, unpack_counted

API_PAGES_DDL = ("run_id long, search_country string, search_role string, page int, "
                 "results_per_page int, fetched_at timestamp, http_status int, body string")


def stream_unpack_pages(spark: SparkSession, source_dir: str, checkpoint: str, store: str,
                        max_files_per_trigger: int = 1, available_now: bool = True):
    """Start the continuous unpack; returns the streaming query."""
    fetches = (spark.readStream.schema(API_PAGES_DDL)
               .option("maxFilesPerTrigger", max_files_per_trigger)
               .parquet(source_dir))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(PAGE_KEY + ["fetched_at"])
        batch.select(*PAGE_KEY, "fetched_at", "http_status").write.mode("overwrite").parquet(
            f"{store}/versions/batch_id={batch_id}")
        ok = batch.filter(F.col("http_status") == 200).select(*PAGE_KEY, "fetched_at", "body")
        unpack_counted(ok, keep_fetch_time=True).write.mode("overwrite").parquet(
            f"{store}/unpacked/batch_id={batch_id}")

    writer = (fetches.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_unpacked(spark: SparkSession, store: str) -> DataFrame:
    """Rows of each page's latest fetch; fails when a page's latest fetch did not succeed."""
    versions = spark.read.parquet(f"{store}/versions")
    latest = versions.groupBy(*PAGE_KEY).agg(F.max(F.struct("fetched_at", "http_status")).alias("v"))
    status = F.col("v.http_status")
    checked = latest.select(
        *PAGE_KEY,
        F.when(status == 200, F.col("v.fetched_at")).otherwise(F.raise_error(F.concat(
            F.lit("latest fetch failed with status "), status.cast("string"), F.lit(" for run "),
            F.col("run_id").cast("string"), F.lit(" page "), F.col("page").cast("string")))).alias("fetch_ts"))
    rows = spark.read.parquet(f"{store}/unpacked")
    return (rows.join(checked, PAGE_KEY + ["fetch_ts"])
            .dropDuplicates(PAGE_KEY + ["position"])
            .select(*UNPACKED_COLUMNS))
