import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from hirelens.functions.expressions import (
    is_blank,
    is_one_json_object,
    mkid,
    norm,
    ratio_half_up,
    round_half_even_2,
    title_case,
    utc_date,
)


def test_norm_is_ascii_only(spark):
    rows = spark.createDataFrame(
        [("Müller & Söhne",), ("C++/C#",), ("Инженер",), (None,), ("  Data   Engineer (m/w/d) ",)], "t string")
    got = [r[0] for r in rows.select(norm("t")).collect()]
    assert got == ["m ller s hne", "c c", "", "", "data engineer m w d"]


def test_mkid_skips_null_parts(spark):
    df = spark.createDataFrame([("a", None, dt.date(2026, 6, 1))], "x string, y string, d date")
    got = df.select(mkid("x", "y", "d")).first()[0]
    import hashlib
    assert got == hashlib.md5(b"a|2026-06-01").hexdigest()


def test_half_up_ratios(spark):
    df = spark.createDataFrame([(9, 8), (202, 201), (1600, 16), (0, 5), (5, 0)], "n long, d long")
    two = [r[0] for r in df.select(ratio_half_up("n", "d", 2)).collect()]
    assert two[:4] == [Decimal("1.13"), Decimal("1.00"), Decimal("100.00"), Decimal("0.00")]
    assert two[4] is None
    pct = spark.createDataFrame([(100, 16)], "n long, d long").select(ratio_half_up("n", "d", 1)).first()[0]
    assert pct == Decimal("6.3")


def test_numpy_style_rounding(spark):
    df = spark.createDataFrame([(9.0 / 8,), (203.0 / 200,)], "x double")
    assert [r[0] for r in df.select(round_half_even_2("x")).collect()] == [1.12, 1.01]


def test_title_case_like_python(spark):
    words = ["bigquery", "google_cloud", "b2b 3d", "power bi", "c_plus_plus", "ci/cd", "x2y", ""]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(title_case("w")).collect()]
    assert got == [w.title() for w in words]


def test_json_object_detection(spark):
    lines = ['{"id": "1"}', ' {"id": 2} ', '{"id": "1"', '[1, 2]', '"text"', '{"a": 1} trailing',
             '{"a": 1}{"b": 2}', '{}', 'null']
    df = spark.createDataFrame([(x,) for x in lines], "l string")
    got = [r[0] for r in df.select(is_one_json_object("l")).collect()]
    assert got == [True, True, False, False, False, False, False, True, False]


def test_blank_lines(spark):
    df = spark.createDataFrame([("",), ("   ",), ("\t ",), (" x ",)], "l string")
    assert [r[0] for r in df.select(is_blank("l")).collect()] == [True, True, True, False]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 6, 3, 23, 30),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        lit = F.lit("2026-06-03 23:30:00+00:00").cast("timestamp")
        assert df.select(utc_date(lit)).first()[0] == dt.date(2026, 6, 3)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
