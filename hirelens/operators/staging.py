"""Staging, fingerprints, posting groups and skill tagging.

These are the models every fact and report builds on:

* ``stage_postings`` / ``stage_observations`` - cleaned raw tables.
* ``first_postings`` - one staged row per (source, job_id).
* ``normalize_postings`` - ASCII fingerprints of company, title, description.
* ``posting_groups`` - postings taken to be one real job advertised several
  times (same company, title and description in one country).
* ``posting_skills`` - dictionary skills a description mentions as whole words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hirelens.functions.expressions import (
    ascii_fingerprint_body,
    mkid,
    norm,
    strip_spaces,
    utc_date,
)
from hirelens.functions.schemas import POSTING_KEY
from hirelens.session import stored

# Text columns of the catalog that staging trims and turns from '' to NULL.
STAGED_TEXT_COLUMNS = [
    "job_title", "company_name", "location", "country", "description",
    "currency", "contract_type", "category", "redirect_url",
]

STAGED_POSTING_COLUMNS = [
    "source", "job_id", "job_title", "company_name", "location", "country",
    "description", "salary_min", "salary_max", "currency", "contract_type",
    "category", "redirect_url", "created_at", "posted_date", "search_role",
    "search_country", "raw_json", "loaded_at", "extract_date",
]

GROUP_COLUMNS = [
    "posting_group_id", "source", "job_id", "search_country", "search_role",
    "job_title", "company_name", "location", "normalized_company_name",
    "normalized_job_title", "description_hash", "posted_date", "extract_date",
]

SKILL_COLUMNS = [
    "job_skill_id", "source", "job_id", "search_country", "search_role",
    "posted_date", "extract_date", "skill", "category",
]

# A dictionary word that can stand for its pattern in the index: no LIKE wildcards, no other signs.
INDEX_WORD = "^[a-z0-9]+$"


def load_skill_dictionary(dictionary: DataFrame) -> DataFrame:
    """The skill dictionary with patterns lower-cased (Unicode) and otherwise unchanged."""
    return dictionary.select("skill", "category", F.lower("pattern").alias("pattern"))


def stage_postings(job_postings: DataFrame) -> DataFrame:
    """Trim U+0020 from nine text columns ('' becomes NULL) and add the UTC posted_date."""
    cols = []
    for c in STAGED_POSTING_COLUMNS:
        if c in STAGED_TEXT_COLUMNS:
            cols.append(strip_spaces(c).alias(c))
        elif c == "posted_date":
            cols.append(utc_date("created_at").alias("posted_date"))
        else:
            cols.append(F.col(c))
    return job_postings.select(*cols)


def stage_observations(observations: DataFrame) -> DataFrame:
    """Add observation_id, the hash of the sighting's natural key; rows are kept as they are."""
    return observations.select(
        mkid("source", "job_id", "search_country", "search_role", "extract_date").alias("observation_id"),
        "source", "job_id", "search_role", "search_country", "extract_date", "observed_at",
    )


def with_fingerprints(staged: DataFrame) -> DataFrame:
    """Add the three fingerprints and the group id to staged postings."""
    return (
        staged
        .withColumn("normalized_company_name", norm("company_name"))
        .withColumn("normalized_job_title", norm("job_title"))
        .withColumn("description_hash", F.md5(norm("description")))
        .withColumn("posting_group_id", mkid(
            "source", "search_country", "normalized_company_name",
            "normalized_job_title", "description_hash"))
    )


def first_postings(job_postings: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (source, job_id) with the given staged or fingerprint columns.

    Where a posting's rows differ, the earliest loaded_at wins, then the
    smallest raw_json (NULL last); the remaining columns only break exact ties
    so the choice is deterministic.

    Only the asked columns travel: a grouped minimum finds the earliest row,
    and a checksum of the asked columns tells whether rows loaded at the same
    instant differ in any of them. Payload texts are read and compared for
    those postings alone, which are hardly any, and not at all if there are none.
    The choice is stored in the shared checkpoint folder.
    """
    staged = with_fingerprints(stage_postings(job_postings))
    asked = [c for c in columns if c not in POSTING_KEY]
    checksum = F.xxhash64(*asked, *(F.col(c).isNull() for c in asked))
    rows = staged.select(*POSTING_KEY, *asked, F.coalesce(F.unix_micros("loaded_at"), F.lit(-2**62)).alias("_at"), checksum.alias("_sum"))
    earliest = rows.groupBy(*POSTING_KEY).agg(
        F.min(F.struct("_at", "_sum", *asked)).alias("first"), F.max(F.struct((-F.col("_at")).alias("at"), "_sum")).alias("last"))
    seen = Observation("tied postings")
    found = stored(earliest.select(*POSTING_KEY, *(F.col(f"first.{c}").alias(c) for c in asked),
                                   (F.col("first._sum") != F.col("last._sum")).alias("_tied"))
                   .observe(seen, F.count_if("_tied").alias("n")), "first-postings")
    clear = found.where("not _tied").drop("_tied")
    if not seen.get["n"]:
        return clear
    # Stored by itself, so that Spark knows how few keys there are and sends them to the postings.
    tied = stored(found.where("_tied").select(*POSTING_KEY), "tied-postings")
    rest = [c for c in STAGED_POSTING_COLUMNS if c not in POSTING_KEY + ["loaded_at", "raw_json"]]
    order = F.struct("loaded_at", F.col("raw_json").isNull().alias("_no_payload"), "raw_json", *rest, *(c for c in asked if c not in rest))
    compared = (staged.join(tied.select(*(F.col(c).alias(f"_{c}") for c in POSTING_KEY)),
                            [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in POSTING_KEY], "left_semi")
                .groupBy(*POSTING_KEY).agg(F.min(order).alias("first")))
    return clear.unionByName(compared.select(*POSTING_KEY, *(F.col(f"first.{c}").alias(c) for c in asked)))


def normalize_postings(job_postings: DataFrame) -> DataFrame:
    """Per posting: ASCII fingerprints of company and title, and the MD5 of the description's."""
    return first_postings(job_postings, ["normalized_company_name", "normalized_job_title", "description_hash"])


def posting_groups(job_postings: DataFrame) -> DataFrame:
    """Assign every posting a group id: hash of source, its first-seen country and the fingerprints.

    Location and role are left out, so one ad in many cities forms one group.
    """
    return first_postings(job_postings, GROUP_COLUMNS).select(*GROUP_COLUMNS)


def skill_mentions(job_postings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The skills that each description mentions: (source, job_id, description_hash, skill, category).

    The dictionary is an inverted index. Each pattern is filed under its longest
    word, which few descriptions hold; a pattern without a whole word (because
    of LIKE wildcards) is filed under the empty word, which all of them get. The
    distinct words of a description look up the patterns that may match, and
    only those are compared with its text.
    """
    words = F.transform(F.filter(F.split("pattern", " "), lambda w: w.rlike(INDEX_WORD)),
                        lambda w: F.struct(F.length(w).alias("length"), w.alias("word")))
    index = load_skill_dictionary(dictionary).withColumn("word", F.coalesce(F.array_max(words)["word"], F.lit("")))
    texts = stage_postings(job_postings).where("description is not null").select(
        *POSTING_KEY, F.md5(norm("description")).alias("description_hash"),
        F.concat(F.lit(" "), ascii_fingerprint_body("description"), F.lit(" ")).alias("text"))
    looked_up = texts.withColumn("word", F.explode(F.array_union(F.split(F.trim("text"), " "), F.array(F.lit(""))))).join(index, "word")
    literal = ~F.col("pattern").rlike(r"[%_\\]")
    mentioned = F.when(literal, F.contains("text", F.concat(F.lit(" "), "pattern", F.lit(" ")))).otherwise(
        F.like("text", F.concat(F.lit("% "), "pattern", F.lit(" %"))))
    return looked_up.where(mentioned).select(*POSTING_KEY, "description_hash", "skill", "category").distinct()


def skills_of(postings: DataFrame, mentions: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Posting-skill pairs for first postings, from the skills that descriptions mention.

    ``carry`` names extra posting columns (such as ``posting_group_id``) kept
    on each pair, so facts needing both skills and groups avoid a join.
    """
    return postings.join(mentions, [*POSTING_KEY, "description_hash"]).select(
        mkid("source", "job_id", "skill").alias("job_skill_id"),
        "source", "job_id", "search_country", "search_role", "posted_date", "extract_date",
        "skill", "category", *(carry or []),
    )


SKILL_POSTING_COLUMNS = ["description_hash", "search_country", "search_role", "posted_date", "extract_date"]


def posting_skills(job_postings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Dictionary skills each posting's description mentions as whole words.

    The description is lower-cased, each run of characters other than a-z/0-9
    becomes a space and the text is padded with one space at each end; an
    entry matches when that text is LIKE '% pattern %'. One row per posting and
    entry however often the phrase occurs; NULL descriptions are skipped.
    """
    return skills_of(first_postings(job_postings, SKILL_POSTING_COLUMNS), skill_mentions(job_postings, dictionary))
