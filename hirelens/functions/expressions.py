"""Column expressions shared by the models and reports.

Everything here builds Catalyst expressions, so it runs inside whole-stage
code generation on the executors; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by the text fingerprint; every other run becomes one space.
NON_ALNUM_RUN = "[^a-z0-9]+"

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_text(c: str | Column) -> Column:
    """Text form of a key part: dates as yyyy-MM-dd, everything else as stored."""
    return col(c).cast("string")


def mkid(*parts: str | Column) -> Column:
    """Lowercase hex MD5 of the non-NULL parts joined by '|'.

    A NULL part is skipped together with its separator, which is what
    ``concat_ws`` does; key columns of the models are never NULL, so there the
    result equals plain concatenation.
    """
    return F.md5(F.concat_ws("|", *[id_text(p) for p in parts]))


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only, then turn '' into NULL."""
    trimmed = F.trim(col(c))
    return F.when(trimmed == F.lit(""), F.lit(None).cast("string")).otherwise(trimmed)


def ascii_fingerprint_body(c: str | Column) -> Column:
    """Lower-case, then each run of characters other than a-z/0-9 becomes one space.

    Non-ASCII letters count as separators; nothing is folded.
    """
    return F.regexp_replace(F.lower(col(c)), NON_ALNUM_RUN, " ")


def norm(c: str | Column) -> Column:
    """Fingerprint of a text: NULL read as '', ASCII alphanumerics only, trimmed."""
    return F.trim(ascii_fingerprint_body(F.coalesce(col(c), F.lit(""))))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    micros = F.unix_micros(col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def ratio_half_up(num: str | Column, den: str | Column, scale: int) -> Column:
    """num / den rounded once, half away from zero, to ``scale`` decimals.

    Computed in exact integer arithmetic for non-negative inputs:
    floor((2 * num * 10^scale + den) / (2 * den)) / 10^scale. NULL when den is 0.
    """
    n = col(num).cast("long")
    d = col(den).cast("long")
    factor = 10 ** scale
    top = n * F.lit(2 * factor) + d
    bottom = d * F.lit(2)
    # Exact floor division of non-negative longs: (top - top mod bottom) / bottom.
    quotient = ((top - F.pmod(top, bottom)) / bottom).cast("long")
    q = F.when(d == 0, F.lit(None).cast("long")).otherwise(quotient)
    return (q.cast("decimal(38,0)") / F.lit(factor).cast("decimal(38,0)")).cast(f"decimal(20,{scale})")


def round_half_even_2(x: str | Column) -> Column:
    """Double rounded to 2 places the way NumPy does: rint(x * 100) / 100."""
    return F.rint(col(x).cast("double") * F.lit(100.0)) / F.lit(100.0)


def title_case(c: str | Column) -> Column:
    """Title case as Python's ``str.title``: each run of letters starts upper case.

    Digits, '_', spaces and punctuation end a run, so 'google_cloud' gives
    'Google_Cloud' and 'b2b 3d' gives 'B2B 3D'.
    """
    chars = F.split(col(c), "")
    letter = "\\p{L}"
    cased = F.transform(
        chars,
        lambda ch, i: F.when(
            (i == 0) | ~F.element_at(chars, i).rlike(letter),
            F.upper(ch),
        ).otherwise(F.lower(ch)),
    )
    return F.when(col(c).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


_CLOSING_MARK = "end of the archived line"


def is_one_json_object(line: str | Column) -> Column:
    """True when the text is exactly one JSON object (surrounding white space allowed).

    The text is put into an array before a closing mark. It is one value if the
    mark is the array's second and last element: trailing text ends the array
    early or adds elements. Spark's readers take single quotes unless told not
    to. Repeated keys are valid.
    """
    text = col(line)
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_CLOSING_MARK}"]'))
    one_value = (F.json_array_length(wrapped) == 2) & (F.get_json_object(wrapped, "$[1]") == _CLOSING_MARK)
    broken = F.from_json(text, "broken string", {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"})["broken"]
    starts_object = text.rlike("^\\s*\\{")
    return F.coalesce(starts_object & one_value & broken.isNull(), F.lit(False))


def is_blank(line: str | Column) -> Column:
    """True for text made only of white space (including the empty string).

    White space is Unicode white space plus the ASCII separators 0x1C-0x1F,
    the characters Python's ``str.strip`` removes.
    """
    return col(line).rlike("(?U)^[\\s\\x{1c}-\\x{1f}]*$")
