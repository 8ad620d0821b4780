"""Access to the stored tables.

Tables live as Parquet under one folder, one ``<name>.parquet`` entry per
table (a file or a folder of part files). Readers only name the columns they
use, so the scans prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a frame read in fewer partitions than the cluster has cores.

    A small or single-row-group input arrives in one partition; CPU-heavy
    per-row work (JSON parsing) would then run on one core. Large inputs
    arrive in many splits and pass through unchanged, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


class Tables:
    """The project's input tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __call__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def job_postings(self) -> DataFrame:
        return self("job_postings")

    @property
    def observations(self) -> DataFrame:
        return self("job_posting_observations")

    @property
    def skill_dictionary(self) -> DataFrame:
        return self("skill_dictionary")

    @property
    def search_segments(self) -> DataFrame:
        return self("search_segments")

    @property
    def display_labels(self) -> DataFrame:
        return self("display_labels")

    @property
    def archive_lines(self) -> DataFrame:
        return self("archive_lines")

    @property
    def api_pages(self) -> DataFrame:
        return self("api_pages")
