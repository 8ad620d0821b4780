"""Sets of stored tables that are rebuilt while others read them.

Every build writes its tables into a folder of its own. Once all of them are
complete, a small entry beside them names the build, and from then on readers
take it. Who has begun to read an earlier build stays with it. Nothing is ever
overwritten; old builds can be removed once nobody reads them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_ENTRY_DDL = "published_at timestamp"


class TableBuild:
    """The tables of one build, by name."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark, self.name = spark, name
        self.path = f"{folder}/builds/{name}"
        self.rows: dict[str, int] = {}

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Store a table and read it back; ``rows`` keeps how many rows it has.

        Rows with a run date lie in date order within each file, so that a
        reader of some dates skips most row groups.
        """
        seen = Observation(f"stored {table}")
        ordered = df.sortWithinPartitions("extract_date") if "extract_date" in df.columns else df
        ordered.observe(seen, F.count(F.lit(1)).alias("n")).write.parquet(f"{self.path}/{table}")
        self.rows[table] = int(seen.get["n"])
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{table}")


class VersionedTables:
    """All builds under one folder, and which of them readers follow."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def begin(self) -> TableBuild:
        return TableBuild(self.spark, self.folder, uuid.uuid4().hex)

    def publish(self, build: TableBuild) -> None:
        """Let readers take this build from now on."""
        entry = [(dt.datetime.now(dt.timezone.utc),)]
        self.spark.createDataFrame(entry, _ENTRY_DDL).coalesce(1).write.parquet(f"{self.folder}/published/build={build.name}")

    def has_build(self) -> bool:
        try:
            self.current()
        except LookupError:
            return False
        return True

    def current(self) -> TableBuild:
        """The build published last; raises LookupError if there is none."""
        # Reading a folder that is missing fails, so an empty entry is put there first.
        self.spark.createDataFrame([], _ENTRY_DDL).write.mode("ignore").parquet(f"{self.folder}/published/build=none")
        entries = self.spark.read.schema("published_at timestamp, build string").parquet(f"{self.folder}/published")
        latest = entries.agg(F.max_by("build", F.struct("published_at", "build"))).first()[0]
        if latest is None:
            raise LookupError(f"no build has been published in {self.folder}")
        return TableBuild(self.spark, self.folder, latest)
