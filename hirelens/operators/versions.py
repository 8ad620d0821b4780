"""What each ad said over time.

The catalog keeps what an ad said first. The archive holds it as it was on
every run date, so edits show: a new title, another salary. Neighbouring run
dates with equal content form one version. Each version is stored with its
dates, which lets files that land late split or join versions afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.expressions import strip_spaces
from hirelens.functions.schemas import POSTING_KEY
from hirelens.operators.staging import first_postings
from hirelens.sources.archive import map_parsed, parse_lines
from hirelens.sources.tables import spread
from hirelens.sources.versions import VersionedTables

CONTENT = ["job_title", "company_name", "description", "salary_min", "salary_max"]
VERSION_COLUMNS = [*POSTING_KEY, "version", "first_date", "last_date", *CONTENT, "changed"]
#: Which content counts where one date has several: the catalog's, then the first archive line.
_PLACE = ["search_country", "search_role", "file_name", "line_no"]


def _place(archived: bool) -> Column:
    parts = [F.col(c) for c in _PLACE] if archived else [F.lit(None).cast(t) for t in ("string", "string", "string", "int")]
    return F.struct(F.lit(archived).alias("archived"), *(p.alias(c) for p, c in zip(parts, _PLACE, strict=True))).alias("place")


def catalog_content(job_postings: DataFrame) -> DataFrame:
    """What the catalog says of each posting, on its run date."""
    return first_postings(job_postings, [*CONTENT, "extract_date"]).select(*POSTING_KEY, "extract_date", _place(False), *CONTENT)


def archived_content(lines: DataFrame) -> DataFrame:
    """What each archive line that can be loaded says of its posting."""
    texts = [strip_spaces(c).alias(c) for c in CONTENT[:3]]
    return map_parsed(parse_lines(spread(lines))).where("reason is null").select(*POSTING_KEY, "extract_date", _place(True), *texts, *CONTENT[3:])


def content_versions(content: DataFrame) -> DataFrame:
    """The versions in ``content``, with ``dates``: each run date and where its content was found."""
    # With a posting's rows in one place from the start, texts are exchanged and sorted by date only once.
    daily = content.repartition("job_id").groupBy(*POSTING_KEY, "extract_date").agg(F.min(F.struct("place", *CONTENT)).alias("c")).select(
        *POSTING_KEY, "extract_date", "c.*")
    # One row per run date, so a posting has no more of them than the calendar has days.
    by_date = Window.partitionBy(*POSTING_KEY).orderBy("extract_date")
    before = F.lag(F.struct(*CONTENT)).over(by_date)
    edits = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in CONTENT)))
    compared = daily.withColumn("before", before).withColumn("edits", F.when(F.col("before").isNotNull(), edits)).drop("before")
    begins = F.col("edits").isNull() | (F.size("edits") > 0)
    numbered = compared.withColumn("version", F.sum(begins.cast("int")).over(by_date).cast("int"))
    first = F.min_by(F.struct(*CONTENT, F.array_join("edits", ",").alias("changed")), "extract_date").alias("first")
    return numbered.groupBy(*POSTING_KEY, "version").agg(
        F.min("extract_date").alias("first_date"), F.max("extract_date").alias("last_date"), first,
        F.sort_array(F.collect_list(F.struct("extract_date", "place"))).alias("dates"),
    ).select(*VERSION_COLUMNS[:5], "first.*", "dates")


def update_versions(tables: VersionedTables, content: DataFrame) -> DataFrame:
    """Add newly landed content to the stored versions, and return them all.

    Content may land late and in any order; only the postings it speaks of are
    worked out again. Repeating a call changes nothing.
    """
    build = tables.begin()
    if not tables.has_build():
        result = content_versions(content)
    else:
        known, landed = tables.current().read("posting_versions"), build.write("landed_content", content)
        touched = landed.select(*POSTING_KEY).distinct()
        earlier = known.join(touched, POSTING_KEY, "left_semi").select(*POSTING_KEY, *CONTENT, F.inline("dates"))
        result = known.join(touched, POSTING_KEY, "left_anti").unionByName(content_versions(landed.unionByName(earlier)))
    written = build.write("posting_versions", result)
    tables.publish(build)
    return written.select(*VERSION_COLUMNS)
