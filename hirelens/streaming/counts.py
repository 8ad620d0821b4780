"""Running sighting counts per run date and role, kept current as sightings land.

A streaming aggregation with no watermark: no group is ever closed, so a
late sighting for an old date updates that date's count. The state lives in
the checkpoint, so a restart neither loses nor double-counts rows. The
result (one row per date and role, bounded by the calendar) is rewritten in
full after each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.schemas import OBSERVATIONS_DDL


def stream_observation_counts(spark: SparkSession, source_dir: str, checkpoint: str, output_dir: str,
                              max_files_per_trigger: int = 1, available_now: bool = True):
    """Start the running count; returns the streaming query. Results land in ``output_dir``."""
    sightings = (spark.readStream.schema(OBSERVATIONS_DDL)
                 .option("maxFilesPerTrigger", max_files_per_trigger)
                 .parquet(source_dir))
    counts = sightings.groupBy("extract_date", "search_role").agg(F.count(F.lit(1)).alias("row_count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_dir)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    return (spark.read.parquet(output_dir)
            .select("extract_date", "search_role", F.col("row_count").cast("long").alias("row_count"))
            .orderBy("extract_date", "search_role"))
