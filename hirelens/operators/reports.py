"""Dashboard reports as parameterized DataFrame functions.

Each widget of the dashboard becomes an argument. Global maxima (the latest
run date, the best segment coverage) are one-row aggregates joined back,
never an unpartitioned window or a collect. Ordering ties are broken
explicitly so that top-k results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.expressions import ratio_half_up, round_half_even_2, title_case
from hirelens.functions.schemas import POSTING_KEY, SIGHTING_KEY

LIST_COLUMNS = [
    "job_title", "company_name", "location", "search_country", "search_role",
    "posted_date", "first_observed_date", "latest_extract_date", "times_observed",
    "redirect_url",
]


def _latest_only(df: DataFrame, date_col: str = "extract_date") -> DataFrame:
    """Rows whose date equals the greatest date of the frame (a one-row aggregate joined back)."""
    latest = df.agg(F.max(date_col).alias("_latest"))
    return df.join(F.broadcast(latest), F.col(date_col) == F.col("_latest")).drop("_latest")


def overview_metrics(latest_postings: DataFrame) -> DataFrame:
    """Postings ever seen, distinct groups, their difference and the latest run date."""
    return latest_postings.agg(
        F.count(F.lit(1)).alias("source_postings"),
        F.count_distinct("posting_group_id").alias("deduped_posting_groups"),
        F.max("latest_extract_date").alias("latest_extract_date"),
    ).select(
        "source_postings", "deduped_posting_groups",
        (F.col("source_postings") - F.col("deduped_posting_groups")).alias("estimated_inflation"),
        "latest_extract_date",
    )


def role_demand_latest(role_daily: DataFrame) -> DataFrame:
    """Role demand on the latest run date (even if partial) with inflation count and percent."""
    latest = _latest_only(role_daily)
    inflation = F.col("observed_posting_count") - F.col("deduped_posting_group_count")
    return (latest.orderBy(F.desc(inflation), "search_country", "search_role", "source")
            .select(
                "extract_date", "search_country", "search_role",
                "observed_posting_count", "deduped_posting_group_count",
                inflation.alias("estimated_inflation"),
                ratio_half_up(inflation * F.lit(100), F.col("observed_posting_count"), 1)
                .cast("decimal(20,1)").alias("inflation_pct"),
            ))


def _label_lookup(labels: DataFrame, kind: str) -> DataFrame:
    return labels.filter(F.col("kind") == kind).select("code", "label").dropDuplicates(["code"])


def role_demand_long(demand_latest: DataFrame, labels: DataFrame) -> DataFrame:
    """Two rows per latest segment: 'Source postings' and 'Estimated opportunities'."""
    countries = (_label_lookup(labels, "country").withColumnsRenamed(
        {"code": "search_country", "label": "country_label"}))
    roles = (_label_lookup(labels, "role").withColumnsRenamed(
        {"code": "search_role", "label": "role_label"}))
    labelled = (demand_latest.join(countries, "search_country", "left")
                .join(roles, "search_role", "left"))
    segment = F.concat(F.col("country_label"), F.lit(" / "), F.col("role_label"))
    wide = labelled.select(segment.alias("segment"), "observed_posting_count", "deduped_posting_group_count")
    return wide.unpivot(
        ["segment"],
        ["observed_posting_count", "deduped_posting_group_count"],
        "measure", "posting_count",
    ).select(
        "segment",
        F.when(F.col("measure") == "observed_posting_count", F.lit("Source postings"))
        .otherwise(F.lit("Estimated opportunities")).alias("metric"),
        F.col("posting_count").cast("long").alias("posting_count"),
    )


def top_multilocation_groups(observations: DataFrame, groups: DataFrame, limit: int = 10) -> DataFrame:
    """The largest duplicate-ad groups seen on the latest observation date.

    Per sighting segment and group: distinct jobs and distinct non-NULL
    locations; groups with more than one job, top ``limit`` by jobs then locations.
    """
    latest_day = observations.agg(F.max("extract_date").alias("_d"))
    on_day = (observations.select(*SIGHTING_KEY).dropna(subset=SIGHTING_KEY)
              .join(F.broadcast(latest_day), F.col("extract_date") == F.col("_d"))
              .drop("_d").dropDuplicates(SIGHTING_KEY))
    joined = on_day.join(groups.select(*POSTING_KEY, "posting_group_id", "location",
                                       "normalized_company_name", "normalized_job_title"), POSTING_KEY)
    # The group id hashes both fingerprints, so they are constant within a group.
    agg = joined.groupBy("search_country", "search_role", "posting_group_id",
                         "normalized_company_name", "normalized_job_title").agg(
        F.count_distinct("job_id").alias("source_job_count"),
        F.count_distinct("location").alias("location_count"),
    )
    return (agg.filter(F.col("source_job_count") > 1)
            .orderBy(F.desc("source_job_count"), F.desc("location_count"),
                     "search_country", "search_role", "posting_group_id")
            .limit(limit)
            .select("search_country", "search_role", "normalized_company_name",
                    "normalized_job_title", "source_job_count", "location_count"))


def complete_extract_dates(role_daily: DataFrame) -> DataFrame:
    """Dates covering as many distinct segments as the best-covered date."""
    per_date = (role_daily.select("extract_date", "search_country", "search_role").distinct()
                .groupBy("extract_date").agg(F.count(F.lit(1)).alias("segment_count")))
    best = per_date.agg(F.max("segment_count").alias("_m"))
    return (per_date.join(F.broadcast(best), F.col("segment_count") == F.col("_m"))
            .select("extract_date", "segment_count"))


def comparable_skill_demand(skill_daily: DataFrame, complete_dates: DataFrame) -> DataFrame:
    """Daily deduplicated skill demand on complete run dates only."""
    dates = F.broadcast(complete_dates.select("extract_date"))
    return (skill_daily.join(dates, "extract_date", "left_semi")
            .select("extract_date", "search_country", "search_role", "skill", "category",
                    "deduped_posting_group_count")
            .orderBy("extract_date", "search_country", "search_role", "skill"))


def filter_skill_demand(comparable: DataFrame, country: str | None = None, role: str | None = None,
                        window: bool = True, window_days: int = 30) -> DataFrame:
    """Optional country/role filters, then the trailing window ending at the latest remaining date.

    The window is inclusive: ``window_days`` days before the anchor up to it.
    Its first day is found before the rows are read, so that the scan of a
    stored fact leaves out earlier dates.
    """
    df = comparable
    if country is not None:
        df = df.filter(F.col("search_country") == F.lit(country))
    if role is not None:
        df = df.filter(F.col("search_role") == F.lit(role))
    if window:
        df = df.where(F.col("extract_date") >= df.agg(F.date_sub(F.max("extract_date"), window_days)).scalar())
    return df.select("extract_date", "search_country", "search_role", "skill", "category",
                     "deduped_posting_group_count")


def skill_label(skill: Column, labels: DataFrame) -> tuple[DataFrame, Column]:
    """A lookup frame and the expression for a skill's label (override or title case)."""
    lookup = (_label_lookup(labels, "skill").withColumnsRenamed(
        {"code": "_skill_code", "label": "_skill_label"}))
    return lookup, F.coalesce(F.col("_skill_label"), title_case(skill))


def _with_labels(filtered: DataFrame, labels: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Add Skill and Category labels; rows whose category has no label are dropped.

    Label columns are built under private names first: column names resolve
    case-insensitively, so 'Category' would clash with 'category'.
    """
    skills, label_expr = skill_label(F.col("skill"), labels)
    cats = _label_lookup(labels, "category").withColumnsRenamed(
        {"code": "_cat_code", "label": "_cat_label"})
    return (filtered.join(skills, F.col("skill") == F.col("_skill_code"), "left")
            .withColumn("_skill_text", label_expr)
            .join(cats, F.col("category") == F.col("_cat_code"), "inner")
            .select("extract_date", "search_country", "search_role", *(carry or []),
                    F.col("skill").alias("skill_code"), "deduped_posting_group_count",
                    F.col("_skill_text").alias("Skill"), F.col("_cat_label").alias("Category")))


def _skill_totals(labelled: DataFrame, by: list[str]) -> DataFrame:
    """Mentions per label pair; the mean is per row, rounded like NumPy (half to even on the scaled double)."""
    agg = labelled.groupBy(*by, "Skill", "Category").agg(
        F.sum("deduped_posting_group_count").cast("long").alias("total_skill_mentions"),
        F.count_distinct("extract_date").alias("active_run_days"),
        F.count(F.lit(1)).alias("_rows"),
        F.max("extract_date").alias("latest_extract_date"),
    )
    return agg.select(
        *by, "Skill", "Category", "total_skill_mentions", "active_run_days",
        round_half_even_2(F.col("total_skill_mentions").cast("double") / F.col("_rows")).alias("avg_mentions_per_run"),
        "latest_extract_date",
    )


def top_skills(filtered: DataFrame, labels: DataFrame, limit: int = 10) -> DataFrame:
    """Most demanded skills in the filtered rows by deduplicated mentions.

    Grouped by label pair; a category without a label is dropped.
    """
    totals = _skill_totals(_with_labels(filtered, labels), [])
    return totals.orderBy(F.desc("total_skill_mentions"), F.asc("Skill"), F.asc("Category")).limit(limit)


# What a viewer can choose: one country or role, or this; and one of two time windows.
ANY = "All"
LAST_DAYS, ALL_DAYS = "Last 30 days", "All available data"
SELECTION = ["search_country", "search_role", "time_window"]


def selectable_skill_demand(comparable: DataFrame, labels: DataFrame, window_days: int = 30) -> DataFrame:
    """The rows of comparable skill demand behind each selection a viewer can make.

    Each row belongs to its own country and role, to all of them, and to both
    mixed; only countries and roles with a label can be selected. The trailing
    window ends at the latest date of its selection.
    """
    def codes(kind: str, column: str) -> DataFrame:
        return _label_lookup(labels, kind).select(F.col("code").alias(column), F.lit(True).alias(f"_{kind}"))

    known = comparable.join(codes("country", "search_country"), "search_country", "left").join(codes("role", "search_role"), "search_role", "left")
    for kind, column in (("country", "search_country"), ("role", "search_role")):
        known = known.withColumn(column, F.explode(F.when(F.col(f"_{kind}"), F.array(F.col(column), F.lit(ANY))).otherwise(F.array(F.lit(ANY)))))
    rows = known.select("search_country", "search_role", "extract_date", "skill", "category", "deduped_posting_group_count")
    latest = rows.groupBy("search_country", "search_role").agg(F.date_sub(F.max("extract_date"), window_days).alias("_since"))
    windows = F.when(F.col("extract_date") >= F.col("_since"), F.array(F.lit(LAST_DAYS), F.lit(ALL_DAYS))).otherwise(F.array(F.lit(ALL_DAYS)))
    return rows.join(latest, ["search_country", "search_role"]).withColumn("time_window", F.explode(windows)).drop("_since")


def top_skills_by_selection(selected: DataFrame, labels: DataFrame, limit: int = 10) -> DataFrame:
    """What ``top_skills`` gives for each selection, with its rank there."""
    # A selection has at most one row per skill by now, so ranking them is small work.
    rank = F.row_number().over(Window.partitionBy(*SELECTION).orderBy(F.desc("total_skill_mentions"), "Skill", "Category"))
    return _skill_totals(_with_labels(selected, labels, ["time_window"]), SELECTION).withColumn("rank", rank).where(F.col("rank") <= limit)


def skill_trend_by_selection(selected: DataFrame, top: DataFrame, labels: DataFrame) -> DataFrame:
    """Daily demand for the leading skill of each selection."""
    leading = top.where("rank = 1").select(*SELECTION, "Skill", "Category")
    return (_with_labels(selected, labels, ["time_window"]).join(leading, [*SELECTION, "Skill", "Category"])
            .groupBy(*SELECTION, "Skill", "extract_date")
            .agg(F.sum("deduped_posting_group_count").cast("long").alias("deduped_posting_groups")))


def default_trend_skill(filtered: DataFrame, labels: DataFrame) -> DataFrame:
    """One row: the code of the skill whose label leads ``top_skills`` (may be empty)."""
    top1 = top_skills(filtered, labels, limit=1).select("Skill", "Category")
    labelled = _with_labels(filtered, labels).select("skill_code", "Skill", "Category").distinct()
    return (labelled.join(top1, ["Skill", "Category"])
            .agg(F.min("skill_code").alias("skill")).filter(F.col("skill").isNotNull()))


def skill_trend(filtered: DataFrame, skill: str | None = None, labels: DataFrame | None = None) -> DataFrame:
    """Daily sum of deduplicated counts for one skill over the filtered rows, in date order.

    With no skill given, the skill leading ``top_skills`` is used.
    """
    if skill is not None:
        rows = filtered.filter(F.col("skill") == F.lit(skill))
    else:
        if labels is None:
            raise ValueError("labels are needed to choose the default skill")
        chosen = F.broadcast(default_trend_skill(filtered, labels))
        rows = filtered.join(chosen, "skill", "left_semi")
    return (rows.groupBy("extract_date")
            .agg(F.sum("deduped_posting_group_count").cast("long").alias("deduped_posting_groups"))
            .orderBy("extract_date"))


def _list_order(df: DataFrame) -> DataFrame:
    return df.orderBy(
        F.desc("latest_extract_date"), F.desc("times_observed"),
        F.asc_nulls_last("company_name"), F.asc_nulls_last("job_title"),
        F.asc("source"), F.asc("job_id"),
    )


def list_postings(latest_postings: DataFrame) -> DataFrame:
    """Every posting ever seen, most recently and most often seen first."""
    return _list_order(latest_postings).select(*LIST_COLUMNS)


def search_postings(latest_postings: DataFrame, country: str | None = None, role: str | None = None,
                    term: str | None = None, limit: int = 100) -> DataFrame:
    """Postings whose title, company or location contains ``term`` (case-insensitive, literal).

    The term is stripped of surrounding white space; a blank term filters
    nothing. Upper-casing uses full Unicode rules on both sides ('ß' matches 'SS').
    """
    df = latest_postings
    if country is not None:
        df = df.filter(F.col("search_country") == F.lit(country))
    if role is not None:
        df = df.filter(F.col("search_role") == F.lit(role))
    needle = (term or "").strip()
    if needle:
        up = F.upper(F.lit(needle))
        hit = None
        for c in ("job_title", "company_name", "location"):
            h = F.coalesce(F.contains(F.upper(F.col(c)), up), F.lit(False))
            hit = h if hit is None else (hit | h)
        df = df.filter(hit)
    return _list_order(df).limit(limit).select(*LIST_COLUMNS)


def apply_display_labels(observations: DataFrame, dictionary: DataFrame, labels: DataFrame) -> DataFrame:
    """Label for every code the reports show: countries, roles, categories and skills."""
    def coded(kind: str, df: DataFrame, column: str) -> DataFrame:
        return (df.select(F.col(column).alias("code")).filter(F.col("code").isNotNull()).distinct()
                .select(F.lit(kind).alias("kind"), "code"))

    codes = (coded("country", observations, "search_country")
             .unionByName(coded("role", observations, "search_role"))
             .unionByName(coded("category", dictionary, "category"))
             .unionByName(coded("skill", dictionary, "skill")))
    lookup = (labels.select("kind", "code", "label").dropDuplicates(["kind", "code"]))
    joined = codes.join(lookup, ["kind", "code"], "left")
    return joined.select(
        "kind", "code",
        F.when(F.col("kind") == "skill", F.coalesce(F.col("label"), title_case(F.col("code"))))
        .otherwise(F.col("label")).alias("label"),
    )


def inflation_breakdown(latest_postings: DataFrame) -> DataFrame:
    """Split inflation into extra postings in other cities and repeats in the same city."""
    per_group = latest_postings.groupBy("posting_group_id").agg(
        F.count(F.lit(1)).alias("j"),
        F.greatest(F.count_distinct("location"), F.lit(1)).alias("l"),
    )
    return per_group.agg(
        F.sum(F.col("j") - 1).cast("long").alias("total_inflation"),
        F.sum(F.col("l") - 1).cast("long").alias("location_driven"),
        F.sum(F.col("j") - F.col("l")).cast("long").alias("same_location"),
    ).select(
        F.coalesce("total_inflation", F.lit(0)).cast("long").alias("total_inflation"),
        F.coalesce("location_driven", F.lit(0)).cast("long").alias("location_driven"),
        F.coalesce("same_location", F.lit(0)).cast("long").alias("same_location"),
    )


def skill_coverage(skills: DataFrame) -> DataFrame:
    """Skill matches, postings with any match and skills ever matched."""
    return skills.agg(
        F.count(F.lit(1)).alias("skill_matches"),
        F.count_distinct("source", "job_id").alias("matched_postings"),
        F.count_distinct("skill").alias("matched_skills"),
    )


def codes_for_labels(labels: DataFrame, kind: str) -> DataFrame:
    """Label -> code lookup for one kind, for turning a chosen label back into a filter code."""
    return (labels.filter(F.col("kind") == F.lit(kind)).select("label", "code")
            .dropDuplicates(["label", "code"]))


def display_multilocation_groups(groups_report: DataFrame) -> DataFrame:
    """The duplicate-ad groups report with company and title title-cased for display."""
    return groups_report.select(
        "search_country", "search_role",
        title_case(F.col("normalized_company_name")).alias("company"),
        title_case(F.col("normalized_job_title")).alias("job_title"),
        "source_job_count", "location_count",
    )
