"""Intermediate tables, and how much text Python tasks receive at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.session import new_workspace


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor repeats single tasks and no earlier stage, and a step that is
    used twice runs once.
    """
    path = new_workspace(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def limit_batches(spark: SparkSession, megabytes: int = 4) -> None:
    """Hand texts to Python tasks in batches of a few megabytes.

    Spark counts rows by default. Ten thousand long documents would fill a
    task's memory, and ten thousand short ones hardly use it.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(megabytes << 20))
