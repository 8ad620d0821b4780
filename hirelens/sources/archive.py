"""The JSON-lines archive of posting payloads.

An archive line is one posting payload as JSON text, identified by its file
(search_country, search_role, extract_date, file_name) and its 1-based line
number. On disk the archive is a folder tree
``country=<c>/search_role=<r>/date=<yyyy-MM-dd>/<file>.jsonl``; as a table it
is ``archive_lines``. Both give the same columns, so every reader below works
on either.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.expressions import is_blank, is_one_json_object
from hirelens.functions.schemas import LINE_KEY, PAYLOAD_SCHEMA
from hirelens.session import stored

DEFAULT_SOURCE = "searchapi"

# Salaries must fit decimal(12,2): at most 10 integer digits after rounding.
SALARY_LIMIT = 10 ** 10

ARCHIVE_READ_COLUMNS = LINE_KEY + ["job_id", "malformed"]

MAPPED_COLUMNS = [
    "search_country", "search_role", "extract_date", "file_name", "line_no",
    "source", "job_id", "job_title", "company_name", "location", "country",
    "description", "salary_min", "salary_max", "currency", "contract_type",
    "category", "redirect_url", "created_at", "raw_json",
]


def select_lines(lines: DataFrame, date_from: dt.date | str | None = None,
                 date_to: dt.date | str | None = None,
                 segments: list[tuple[str, str]] | None = None) -> DataFrame:
    """Optional date-range and segment filters; they reach the scan as pushed filters."""
    df = lines
    if date_from is not None:
        df = df.filter(F.col("extract_date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        df = df.filter(F.col("extract_date") <= F.lit(date_to).cast("date"))
    if segments:
        cond = None
        for country, role in segments:
            c = (F.col("search_country") == country) & (F.col("search_role") == role)
            cond = c if cond is None else (cond | c)
        df = df.filter(cond)
    return df


def parse_lines(lines: DataFrame) -> DataFrame:
    """Non-blank archive lines with a malformed flag and the parsed payload struct ``p``.

    Each line is checked and parsed once, in a row of its own making. Filters
    and columns that come later read that row; they would otherwise parse the
    line again for each field they name.
    """
    checked = lines.filter(~is_blank("line")).select(*LINE_KEY, "line", is_one_json_object("line").alias("ok"))
    parsed = F.struct((~F.col("ok")).alias("malformed"), F.when(F.col("ok"), F.from_json("line", PAYLOAD_SCHEMA)).alias("p"))
    return checked.select(*LINE_KEY, "line", F.inline(F.array(parsed)))


def archive_read(lines: DataFrame, date_from: dt.date | str | None = None,
                 date_to: dt.date | str | None = None,
                 segments: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per selected non-blank line: its key, the payload id as text and a malformed flag."""
    parsed = parse_lines(select_lines(lines, date_from, date_to, segments))
    return parsed.select(*LINE_KEY, F.col("p.id").alias("job_id"), "malformed")


def _salary_text_is_bad(text_col: F.Column) -> F.Column:
    value = F.round(text_col.try_cast("decimal(38,18)"), 2)
    return text_col.isNotNull() & (value.isNull() | (F.abs(value) >= F.lit(SALARY_LIMIT)))


def _salary(text_col: F.Column) -> F.Column:
    value = F.round(text_col.try_cast("decimal(38,18)"), 2)
    return F.when(F.abs(value) < F.lit(SALARY_LIMIT), value.cast("decimal(12,2)"))


#: An ISO 8601 date, alone or with a time and an offset. Spark's cast takes shorter forms too,
#: and reads a time without a date as today's.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}([.]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"


def map_parsed(parsed: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Flatten parsed lines to the catalog's typed columns, keeping every non-blank line.

    Salaries are a JSON number or numeric text rounded half away from zero to
    2 decimals (NULL when absent, not numeric or over 10 integer digits);
    created is an ISO 8601 instant in UTC. ``reject_reason`` is the first
    rule a well-formed payload breaks (NULL when the catalog accepts it);
    ``reason`` is 'malformed' for a line that is not one JSON object, else
    ``reject_reason``. Mapped columns are NULL on malformed lines.
    """
    p = F.col("p")
    created_at = F.when(p["created"].rlike(ISO_INSTANT), p["created"].try_cast("timestamp"))
    salary_min = _salary(p["salary_min"])
    salary_max = _salary(p["salary_max"])
    inverted = salary_min.isNotNull() & salary_max.isNotNull() & (salary_min > salary_max)
    reject = (
        F.when(F.col("malformed"), F.lit(None).cast("string"))
        .when(p["id"].isNull() | (p["id"] == F.lit("")), "missing_job_id")
        .when(_salary_text_is_bad(p["salary_min"]) | _salary_text_is_bad(p["salary_max"]), "bad_salary")
        .when(p["created"].isNotNull() & created_at.isNull(), "bad_created")
        .when(inverted, "salary_range")
    )
    return parsed.select(
        *LINE_KEY, "line", "malformed",
        F.lit(source).alias("source"),
        p["id"].alias("job_id"),
        p["title"].alias("job_title"),
        p["company"]["display_name"].alias("company_name"),
        p["location"]["display_name"].alias("location"),
        F.col("search_country").alias("country"),
        p["description"].alias("description"),
        salary_min.alias("salary_min"),
        salary_max.alias("salary_max"),
        p["salary_currency"].alias("currency"),
        p["contract_type"].alias("contract_type"),
        p["category"]["label"].alias("category"),
        p["redirect_url"].alias("redirect_url"),
        created_at.alias("created_at"),
        F.col("line").alias("raw_json"),
        reject.alias("reject_reason"),
    ).withColumn("reason", F.when(F.col("malformed"), F.lit("malformed")).otherwise(F.col("reject_reason")))


def map_postings(lines: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Each well-formed archived payload flattened to the catalog's typed columns."""
    return map_parsed(parse_lines(lines), source).filter(~F.col("malformed")).select(*MAPPED_COLUMNS)


def validate_postings(lines: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Per mapped payload: NULL when accepted, else the first rule it breaks.

    Rules in order: missing_job_id, bad_salary, bad_created, salary_range.
    """
    return (map_parsed(parse_lines(lines), source).filter(~F.col("malformed"))
            .select(*LINE_KEY, "job_id", "reject_reason"))


def quarantine_from_mapped(mapped: DataFrame) -> DataFrame:
    """Malformed lines plus rejected payloads, each with its reason and original text."""
    return mapped.filter(F.col("reason").isNotNull()).select(*LINE_KEY, "reason", "line")


def quarantine_lines(lines: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Every non-blank line that cannot be loaded, with the reason and the line unchanged."""
    return quarantine_from_mapped(map_parsed(parse_lines(lines), source))


def read_archive_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read an on-disk archive into the ``archive_lines`` shape.

    Each file is read whole (a file holds one run's pages for one segment, a
    size bounded by the page limit) and split into numbered lines, so line
    numbers are exact without relying on split order. ``archived_at`` is the
    file's modification time.
    """
    return explode_file_text(archive_files(_whole_files(spark, root)))


def _whole_files(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Each file of an archive folder in one row.

    With the segments' folders as its roots Spark lists many of them in one
    job. Given the archive's root alone, it starts a job for each folder that
    holds many others.
    """
    reader = spark.read.format("text").option("wholetext", True).option("basePath", root)
    return (reader.schema(schema) if schema else reader).load(f"{root}/country=*/search_role=*")


def archive_files(files: DataFrame) -> DataFrame:
    """Whole-file rows of an archive folder with the folder values as columns."""
    extra = ["run_id"] if "run_id" in files.columns else []
    return files.select(
        F.col("country").cast("string").alias("search_country"),
        F.col("search_role").cast("string").alias("search_role"),
        F.col("date").cast("date").alias("extract_date"),
        *[F.col(c).cast("long").alias(c) for c in extra],
        F.regexp_extract(F.col("_metadata.file_path"), "([^/]+)$", 1).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("archived_at"),
        F.col("value"),
    )


def _file_body(text: Column) -> Column:
    """A file's text without the newline that ends its last line, nor an empty line at its end.

    Every step takes time in proportion to the text, which holds all lines of a file.
    """
    closing = F.when(text.endswith("\r\n\r\n"), 4)
    for end in ("\n\r\n", "\r\n\n", "\n\n", "\r\n", "\n"):
        closing = closing.when(text.endswith(end), len(end))
    return F.replace(F.left(text, F.length(text) - closing.otherwise(0)), F.lit("\r\n"), F.lit("\n"))


def files_with_lines(files: DataFrame) -> DataFrame:
    """The whole-file rows that ``explode_file_text`` finds lines in, without their text."""
    return files.filter(~F.col("value").isin("", "\n", "\r\n", "\n\n", "\n\r\n", "\r\n\n", "\r\n\r\n")).drop("value")


def explode_file_text(files: DataFrame) -> DataFrame:
    """Split whole-file text into (line_no, line) rows; a final newline ends the last line.

    An empty file (or one holding only its final newline) has no lines.
    """
    keep = [c for c in files.columns if c != "value"]
    return (files.select(*keep, _file_body(F.col("value")).alias("_body"))
            .filter(F.col("_body") != F.lit(""))
            .select(*keep, F.posexplode(F.split("_body", "\n")).alias("pos", "line"))
            .select(*[c for c in keep if c != "archived_at"],
                    (F.col("pos") + 1).cast("int").alias("line_no"), "line", "archived_at"))


def archive_write(unpacked: DataFrame, runs: DataFrame, root: str) -> None:
    """Write one JSON-lines file per run and segment, replacing only the runs being written.

    Files go to ``country=<c>/search_role=<r>/date=<yyyy-MM-dd>/run_id=<id>/``
    with one payload per line in page, then position order. ``runs`` lists
    (run_id, search_country, search_role, extract_date) of every run segment
    with a counted page, so a segment with no records still gets its (empty)
    file. Dynamic partition overwrite replaces exactly the written runs'
    folders. If a run was archived under another date before, its file there
    is replaced by an empty one, so that its payloads count once. A file's lines are gathered into one row: a run segment holds at
    most max_pages x results_per_page payloads, a bound set by the search
    configuration, not by the data volume.
    """
    seg = ["run_id", "search_country", "search_role"]
    ordered = F.array_sort(F.collect_list(F.struct("page", "position", "payload")))
    per_file = unpacked.groupBy(*seg).agg(
        F.array_join(F.transform(ordered, lambda x: x["payload"]), "\n").alias("value"))
    files = runs.select(*seg, "extract_date").join(per_file, seg, "left").select(
        F.col("search_country").alias("country"), "search_role",
        F.date_format("extract_date", "yyyy-MM-dd").alias("date"), "run_id",
        F.coalesce("value", F.lit("")).alias("value"))
    moved = _archived_runs(runs.sparkSession, root).join(files, ["country", "search_role", "run_id"], "left_semi").join(
        files, ["country", "search_role", "date", "run_id"], "left_anti")
    files = files.unionByName(moved.withColumn("value", F.lit("")))
    # Making the files takes longer than their texts, so they are dealt out by number, not by size.
    tasks = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (files.repartition(tasks, "country", "search_role", "run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("country", "search_role", "date", "run_id").text(root))


def _archived_runs(spark: SparkSession, root: str) -> DataFrame:
    """Where each run of an archive folder lies; nothing if there is no such folder yet."""
    places = "country string, search_role string, date string, run_id long"
    try:
        archived = _whole_files(spark, root, f"value string, {places}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], places)
    # Stored, since these folders are about to be overwritten.
    return stored(archived.select("country", "search_role", "date", "run_id"), "archived-runs")


def archive_readback(spark: SparkSession, root: str, runs: DataFrame) -> DataFrame:
    """The lines of the given runs' archive files as read back from disk."""
    files = archive_files(_whole_files(spark, root))
    chosen = files.join(runs.select("run_id", "search_country", "search_role").distinct(),
                        ["run_id", "search_country", "search_role"], "left_semi")
    lines = explode_file_text(chosen)
    return lines.select("search_country", "search_role", "extract_date", "run_id", "line_no",
                        F.from_json("line", "id string")["id"].alias("job_id"))


def archived_runs(spark: SparkSession, root: str) -> DataFrame:
    """All lines that ``archive_write`` has put under ``root``, with files named so that earlier runs come first."""
    files = archive_files(_whole_files(spark, root))
    by_run = F.format_string("run-%020d.jsonl", "run_id")
    return explode_file_text(files.withColumn("file_name", by_run).drop("run_id"))


def quarantine_summary(lines: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Per archive date and reason: how many lines could not be loaded, to watch feed quality."""
    return (quarantine_lines(lines, source)
            .groupBy("extract_date", "reason").agg(F.count(F.lit(1)).alias("line_count"))
            .orderBy("extract_date", "reason"))
