"""Personal data in whole texts, with DataFrame functions only.

E-mail and IP addresses, card and phone numbers have forms that can be checked.
Other personal data can't be told by form alone: a long run of letters and
digits is a credential or a part number, eleven digits starting with 0 are a
phone number or an article. Several weak labelers vote on each such candidate:
its form, a gazetteer of words before it, and its context.
Expectation-maximisation works out, for each kind, how far each labeler can be
trusted, from how they agree over the whole corpus. The resulting probabilities
train the classifier that decides, which also looks at the candidate itself.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import reduce
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hirelens.sources.tables import table_path

#: Possessive repeats and look-behinds find what the plain patterns find, but
#: look at each character once. \G lets a match follow directly on another.
#: Shorter runs of digits can't be cards.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Every match holds this, so texts without it need no search.
_CONTAINS = {"email": "@", "phone": "+"}
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Monsieur", "Madame", "Signor", "Signora", "Sr", "Sra")


@dataclass(frozen=True)
class Candidates:
    """Strings that may be personal data of one kind, and what speaks for it."""

    pattern: str
    form: str
    gazetteer: tuple[str, ...]
    context: str


CANDIDATES = {
    "identity": Candidates(
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![A-Za-z0-9_-])", r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
        ("ssn", "security", "security number", "identity", "id", "tax", "passport"), r"(?:^|[^0-9\s-]\s*)$"),
    "national_phone": Candidates(
        r"\(?0[0-9]{1,5}\)?(?:[\x20/-]?[0-9]){5,10}+(?![A-Za-z0-9_-])", r"^(?:[^0-9]*[0-9]){9,12}$",
        ("tel", "telephone", "telefon", "phone", "call", "mobile", "mobil", "fax", "cell"), r"[:(]\s*$"),
    "name": Candidates(
        rf"(?:{'|'.join(TITLES)})\b\.?(?:\x20\p{{Lu}}[\p{{L}}'-]*+\.?){{1,3}}+", r"\p{Lu}[\p{L}'-]{2,}$",
        ("dear", "contact", "with", "by", "from", "to", "and"), r"(?:^|[\p{Ll},;:(]\s+)$"),
    # 16 or more letters, digits, - and _, one a digit.
    "secret": Candidates(
        r"(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+", r"^(?=.*[A-Za-z])(?=(?:[^0-9]*[0-9]){4})",
        ("token", "secret", "password", "passwd", "pwd", "key", "apikey", "bearer", "credential", "auth"), r"[=:]\s*[\"']?$"),
}
#: One search finds candidates of all kinds; where several match, the first kind counts.
_ANY = rf"(?:\G|(?<![A-Za-z0-9_+-]))(?:{'|'.join(c.pattern for c in CANDIDATES.values())})"
KINDS = (*PATTERNS, *CANDIDATES)

LABELERS = ("form", "gazetteer", "context")
#: What the classifier knows of a candidate besides the votes.
FEATURES = {"mixed_case": r"[a-z].*[A-Z]|[A-Z].*[a-z]", "mostly_digits": r"^(?:[^0-9]?[0-9])+[^0-9]?$"}
CONTEXT_CHARS = 24
#: Matches whose places are worked out together, so that texts with very many take time in proportion.
_TOGETHER = 256

_SPAN = "array<struct<start:bigint,end:bigint,value:string,before:string>>"
_DIGITS = r"[^0-9]"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, _DIGITS, "")
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _is_valid(kind: str):
    return lambda span: _valid(kind, span["value"])


def _is_kind(number: int):
    return lambda span: span["kind"] == number


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once and not in every step of a loop inside."""
    return F.transform(F.array(value), use)[0]


def _found(pattern: str, gaps: Column) -> Column:
    """Start, end and value of each match, in code points, and the end of the text between it and the one before."""
    parts = F.zip_with(gaps, F.regexp_extract_all("__text", F.lit(pattern), F.lit(0)), lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    zero = F.lit(0).cast("long").alias("at")

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), part["value"].alias("value"), F.right(part["gap"], F.lit(CONTEXT_CHARS)).alias("before"))
        return F.struct(end.alias("at"), F.when(part["value"].isNull(), state["spans"]).otherwise(F.array_append(state["spans"], span)).alias("spans"))

    def add_group(state: Column, group: Column) -> Column:
        moved = F.transform(group["spans"], lambda s: F.struct(
            (s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end"), s["value"].alias("value"), s["before"].alias("before")))
        return F.struct((state["at"] + group["at"]).alias("at"), F.array_append(state["groups"], moved).alias("groups"))

    def in_groups(all_parts: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(all_parts), F.lit(_TOGETHER))
        return F.transform(starts, lambda i: F.aggregate(F.slice(all_parts, i, _TOGETHER), F.struct(zero, F.array().cast(_SPAN).alias("spans")), add))

    return F.flatten(F.aggregate(_once(parts, in_groups), F.struct(zero, F.array().cast(f"array<{_SPAN}>").alias("groups")), add_group)["groups"])


def _with_spans(texts: DataFrame, name: str, pattern: str, contains: str | None = None) -> DataFrame:
    """Adds ``__name``: the pattern's matches in ``__text``."""
    gaps = F.split("__text", pattern, -1)
    texts = texts.withColumn("__gaps", F.when(F.contains("__text", F.lit(contains)), gaps) if contains else gaps)
    none = F.array().cast(_SPAN)
    return texts.withColumn(f"__{name}", F.when(F.size("__gaps") > 1, _found(pattern, F.col("__gaps"))).otherwise(none)).drop("__gaps")


def _kind_of(value: Column) -> Column:
    """Which of ``CANDIDATES`` a match belongs to."""
    kind = F.lit("secret")
    for name in ("name", "national_phone", "identity"):
        kind = F.when(value.rlike(f"^(?:{CANDIDATES[name].pattern})$"), name).otherwise(kind)
    return kind


def _inputs(kind: str, span: Column) -> list[Column]:
    """0 or 1 for the vote of each of ``LABELERS`` and for each of ``FEATURES``."""
    known = CANDIDATES[kind]
    votes = [span["value"].rlike(known.form), span["before"].rlike(rf"(?i)(?<![a-z])(?:[a-z]+_)?(?:{'|'.join(known.gazetteer)})[^a-z0-9]*$"),
             span["before"].rlike(known.context)]
    return [c.cast("int") for c in (*votes, *(span["value"].rlike(f) for f in FEATURES.values()))]


def estimate_reliability(patterns: dict[tuple[int, ...], int], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """Probability that candidates with these votes are real, by expectation-maximisation.

    ``patterns`` counts the candidates by votes. Each labeler has a rate of
    votes for real candidates and one for others; they start out better than
    chance, and a few imagined votes keep them away from certainty.
    """
    labelers = len(next(iter(patterns), ()))
    share, hit, slip = 0.5, [0.8] * labelers, [0.2] * labelers
    belief: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes in patterns:
            odds = log(share / (1 - share))
            odds += sum(log(h / s) if v else log((1 - h) / (1 - s)) for v, h, s in zip(votes, hit, slip, strict=True))
            belief[votes] = 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
        real = sum(n * belief[v] for v, n in patterns.items())
        other = sum(patterns.values()) - real
        share = (real + 1) / (real + other + 2)
        hit = [(sum(n * belief[v] for v, n in patterns.items() if v[i]) + 4) / (real + 5) for i in range(labelers)]
        slip = [(sum(n * (1 - belief[v]) for v, n in patterns.items() if v[i]) + 1) / (other + 5) for i in range(labelers)]
    return belief


def train_classifier(patterns: dict[tuple[int, ...], int], belief: dict[tuple[int, ...], float], rounds: int = 500) -> list[float]:
    """Weights of a logistic classifier (the last is the constant).

    ``patterns`` counts the candidates by votes and features; ``belief`` is by votes alone.
    """
    total = max(1, sum(patterns.values()))
    weights = [0.0] * (len(next(iter(patterns), ())) + 1)
    for _ in range(rounds):
        step = [-0.001 * w for w in weights]
        for votes, n in patterns.items():
            inputs = (*votes, 1)
            p = 1 / (1 + exp(-sum(w * x for w, x in zip(weights, inputs, strict=True))))
            for i, x in enumerate(inputs):
                step[i] += n / total * (belief[votes[:len(LABELERS)]] - p) * x
        weights = [w + 2 * s for w, s in zip(weights, step, strict=True)]
    return weights


def _texts(documents: DataFrame) -> DataFrame:
    return documents.withColumn("__text", F.coalesce("text", F.lit("")))


def fit_classifiers(documents: DataFrame) -> dict[str, list[float]]:
    """Train the classifier of each kind on all candidates of the corpus."""
    span, names = F.col("span"), [*LABELERS, *FEATURES]
    candidates = _with_spans(_texts(documents.select("text")), "open", _ANY).select(F.explode("__open").alias("span")).withColumn("kind", _kind_of(span["value"]))
    by_kind = [_inputs(kind, span) for kind in CANDIDATES]
    inputs = [F.coalesce(*(F.when(F.col("kind") == kind, own[i]) for kind, own in zip(CANDIDATES, by_kind, strict=True))).alias(name) for i, name in enumerate(names)]
    patterns: dict[str, dict[tuple[int, ...], int]] = {kind: {} for kind in CANDIDATES}
    # At most 2 ** len(names) rows for each kind.
    for row in candidates.select("kind", *inputs).groupBy("kind", *names).agg(F.count(F.lit(1)).alias("n")).collect():
        patterns[row["kind"]][tuple(row)[1:-1]] = row["n"]
    weights = {}
    for kind, counts in patterns.items():
        votes: Counter[tuple[int, ...]] = Counter()
        for values, n in counts.items():
            votes[values[:len(LABELERS)]] += n
        weights[kind] = train_classifier(counts, estimate_reliability(votes)) if counts else [0.0] * (len(names) + 1)
    return weights


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Adds ``pii``: an array of (``start``, ``kind``, ``end``) sorted by start.

    ``kind`` is a position in ``KINDS``; offsets are code points of the whole
    text, the end exclusive. Findings of ``CANDIDATES`` that overlap those of
    ``PATTERNS`` are left out. Null and empty texts have no findings; every row is searched by
    itself, so repeated rows and null ids change nothing. A column named
    ``pii`` is replaced.
    """
    weights = fit_classifiers(documents)
    found = _texts(documents)
    for kind, pattern in PATTERNS.items():
        found = _with_spans(found, kind, pattern, _CONTAINS.get(kind))
    found = _with_spans(found, "open", _ANY)

    def spans(kind: str, keep, column: str | None = None) -> Column:
        number = F.lit(KINDS.index(kind))
        return F.transform(F.filter(column or f"__{kind}", keep), lambda s: F.struct(s["start"].alias("start"), number.alias("kind"), s["end"].alias("end")))

    found = found.withColumn("__base", F.concat(*(spans(kind, _is_valid(kind)) for kind in PATTERNS)))

    def accepted(kind: str):
        def decide(span: Column) -> Column:
            score = reduce(lambda total, term: total + term, (w * v for w, v in zip(weights[kind], _inputs(kind, span), strict=False)), F.lit(weights[kind][-1]))
            return (_kind_of(span["value"]) == kind) & (score > 0) & ~F.exists("__base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))

        return decide

    others = [spans(kind, accepted(kind), "__open") for kind in CANDIDATES]
    return found.withColumn("pii", F.array_sort(F.concat("__base", *others))).select(*(c for c in documents.columns if c != "pii"), "pii")


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """Documents whose findings are replaced by their kind, as in ``<email>``.

    All other columns stay; ``n_chars``, where there is one, follows the text.
    """
    names = F.array(*(F.lit(f"<{kind}>") for kind in KINDS))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(state: Column, span: Column) -> Column:
        part = F.concat(F.substring("text", state["at"] + 1, span["start"] - state["at"]), F.element_at(names, span["kind"] + 1))
        apart = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(apart, F.array_append(state["parts"], part)).otherwise(state["parts"]).alias("parts"))

    masked = F.aggregate("pii", start, add, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring("text", s["at"] + 1, F.length("text"))))
    # A column of the caller's that is named like the findings steps aside.
    found = find_personal_data(documents.withColumnRenamed("pii", "__own_pii"))
    out = found.withColumn("text", F.when(F.size("pii") > 0, masked).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return out.select(*(F.col("__own_pii").alias(c) if c == "pii" else c for c in documents.columns))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was found in every document: counts by kind, and all places."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = find_personal_data(documents)
    counts = [F.size(F.filter("pii", _is_kind(i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)]
    base = F.filter("pii", lambda s: s["kind"] < len(PATTERNS))
    return found.select("doc_id", *counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("pii")).alias("spans"))
