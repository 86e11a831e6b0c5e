"""Column functions on hand-written rows."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentwatch.functions import (
    compliance_category,
    format_measure,
    great_circle_m,
    growth_pct,
    lenient_double,
    lenient_int,
    license_number,
    license_type,
    name_key,
    name_pattern,
    parse_decimal_comma,
    parse_flag,
    parse_money,
    parse_period,
    short_license,
    strict_long,
    surrogate_key,
)
from rentwatch.functions.casts import lenient_date, strict_date


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_lenient_int_ranges(spark):
    vals = ["12", "-3", "+4", " 5", "1.0", "", None, "99999999999", "256"]
    assert one_col(spark, vals, lambda c: lenient_int(c, "int")) == [12, -3, 4, None, None, None, None, None, 256]
    assert one_col(spark, vals, lambda c: lenient_int(c, "tinyint", signed=False)) == [
        12, None, None, None, None, None, None, None, None,
    ]


def test_lenient_int_edges_of_64_bits(spark):
    vals = ["9223372036854775807", "9223372036854775808", "-9223372036854775808",
            "-9223372036854775809", "0000000000000000000000042", "4294967295", "4294967296"]
    assert one_col(spark, vals, lambda c: lenient_int(c, "bigint")) == [
        2**63 - 1, None, -(2**63), None, 42, 4294967295, 4294967296,
    ]
    assert one_col(spark, vals, lambda c: lenient_int(c, "uint32", signed=False)) == [
        None, None, None, None, 42, 4294967295, None,
    ]


def test_dates_keep_only_real_calendar_days(spark):
    vals = ["2024-02-29", "2025-02-29", "2025-04-31", "2025-13-01", "2025-1-01", "2025-01-01 ", "2025-01-01\n", None]
    assert one_col(spark, vals, lenient_date) == [dt.date(2024, 2, 29), None, None, None, None, None, None, None]
    assert one_col(spark, ["2025-06-30", None], strict_date) == [dt.date(2025, 6, 30), None]
    with pytest.raises(Exception):
        one_col(spark, ["2025-02-30"], strict_date)


def test_strict_long_fails_on_text(spark):
    assert one_col(spark, ["123", None], strict_long) == [123, None]
    with pytest.raises(Exception):
        one_col(spark, ["12a"], strict_long)


def test_parse_money_and_flag(spark):
    assert one_col(spark, ["$1,234.00", "", "-$5.50", None, "abc"], parse_money) == [
        Decimal("1234.00"), None, Decimal("5.50"), None, None,
    ]
    assert one_col(spark, ["t", "f", "T", None], parse_flag) == [True, False, False, None]


def test_decimal_comma_and_double(spark):
    assert one_col(spark, ["2,15", "41.3", "x", "2,1,5"], parse_decimal_comma) == [2.15, 41.3, None, None]
    assert one_col(spark, ["1e3", ".5", "nan", ""], lenient_double) == [1000.0, 0.5, None, None]


def test_parse_period_is_utc_date(spark):
    vals = ["t_Trimestre_2024-04-01T00:00:00Z", "t_Any_2016-01-01T00:00:00Z", "bad", "t_x_notadate"]
    assert one_col(spark, vals, parse_period) == [dt.date(2024, 4, 1), dt.date(2016, 1, 1), None, None]


def test_license_number_anchored_and_search(spark):
    vals = ["HUTB-002222", "HUTB002222", "HUTB- 002222", " HUTB-1", "x HUTB-7 y", "hutb-001", None]
    assert one_col(spark, vals, lambda c: license_number(c, anchored=True)) == [2222, 2222, None, None, None, None, None]
    assert one_col(spark, vals, lambda c: license_number(c, anchored=False)) == [2222, 2222, None, 1, 7, None, None]


def test_license_type_order(spark):
    vals = ["HUTB-1 ESFCTU", "ESFCTU123", "ESFCNT9", "Exempt", "", None, " ", "junk"]
    df = spark.createDataFrame([(v,) for v in vals], "license string")
    num = license_number(F.col("license"), anchored=False)
    got = [r[0] for r in df.select(license_type(F.col("license"), num)).collect()]
    assert got == ["hutb", "registro_nacional_turistico", "registro_nacional_no_turistico",
                   "exempt", "sin_licencia", "sin_licencia", "otra", "otra"]


def test_compliance_rules(spark):
    rows = [
        ("hutb", 12, True, True, "HUTB-12", 1),
        ("hutb", 12, True, None, "HUTB-12", 1),
        ("otra", None, None, None, "Regional registration number<br />HB-004", 2),
        ("otra", None, None, None, "Regional registration number<br />XX-004", 40),
        ("hutb", 0, False, None, "HUTB-000000", 40),
        ("hutb", 80000, False, None, "HUTB-080000", 1),
        ("sin_licencia", None, None, None, "", 31),
        ("hutb", 500, False, None, "HUTB-500", 1),
        ("sin_licencia", None, None, None, None, None),
    ]
    df = spark.createDataFrame(
        rows, "t string, n bigint, reg boolean, same boolean, license string, mn int"
    )
    got = [r[0] for r in df.select(compliance_category("t", "n", "reg", "same", "license", "mn")).collect()]
    assert got == [
        "Licencia turística válida",
        "HUTB no registrado en BCN / otra dirección",
        "Licencia turística válida",
        "Temporada (31+ noches)",
        "HUTB inexistente",
        "HUTB inexistente",
        "Temporada (31+ noches)",
        "HUTB no registrado en BCN / otra dirección",
        "Corta estancia sin licencia turística",
    ]


def test_great_circle_and_growth(spark):
    df = spark.createDataFrame([(2.0, 41.0, 2.0, 42.0, 100.0, 121.0)], "a double, b double, c double, d double, x double, y double")
    r = df.select(great_circle_m("a", "b", "c", "d").alias("m"), growth_pct("x", "y").alias("g")).first()
    assert abs(r.m - 111_195.08) < 1.0
    assert abs(r.g - 10.0) < 1e-9
    zero = spark.createDataFrame([(0.0, 5.0)], "x double, y double").select(growth_pct("x", "y")).first()[0]
    assert zero is None


def test_short_license_and_format(spark):
    vals = [
        "Spain - National registration number<br />ESFCTU000008<br /><br />Barcelona - Regional registration number<br />HUTB-001234",
        "",
        None,
        "registration number only",
        "a<b & 'c'",
    ]
    assert one_col(spark, vals, short_license) == [
        "ESFCTU000008 · HUTB-001234", "—", "—", "", "a&lt;b &amp; &#x27;c&#x27;",
    ]
    assert one_col(spark, [1234.5, None], lambda c: format_measure(c, " $"), "double") == ["1,234 $", "—"]


def test_name_keys(spark):
    names = ["la Font d’Orvell", "La Font dOrvell", "Sant Mart? de Prov", None]
    assert one_col(spark, names, name_key) == ["lafontdorvell", "lafontdorvell", "santmartdeprov", None]
    assert one_col(spark, names[2:3], name_pattern) == ["^santmart.deprov\\z"]


def test_surrogate_key_treats_null_as_empty(spark):
    df = spark.createDataFrame([(None, "x"), ("", "x"), ("a", "bc"), ("ab", "c")], "a string, b string")
    keys = [r[0] for r in df.select(surrogate_key("a", "b")).collect()]
    assert keys[0] == keys[1]
    assert len({keys[1], keys[2], keys[3]}) == 3


_CAST_TEXT = st.text(alphabet="0123456789+-.eE \n", max_size=22)


def _py_int(text, lo, hi, signed):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+" if signed else r"[0-9]+", text):
        return None
    v = int(text)
    return v if lo <= v <= hi else None


def _py_double(text):
    if text is None or not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    return float(text)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), _CAST_TEXT), min_size=1, max_size=300))
def test_lenient_casts_match_plain_python(spark, texts):
    for kind, (lo, hi), signed in (("int", (-(2**31), 2**31 - 1), True), ("uint32", (0, 2**32 - 1), False),
                                   ("bigint", (-(2**63), 2**63 - 1), True)):
        got = one_col(spark, texts, lambda c: lenient_int(c, kind, signed=signed))
        assert got == [_py_int(t, lo, hi, signed) for t in texts], kind
    assert one_col(spark, texts, lenient_double) == [_py_double(t) for t in texts]


def test_date_parts_at_year_ends_and_sundays(spark):
    from rentwatch.functions.domain import date_parts

    days = [dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 2, 29), dt.date(2026, 6, 28), None]
    found = spark.createDataFrame([(d,) for d in days], "day date").select("day", *[c.alias(n) for n, c in date_parts("day").items()])
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {
        d: (d.year, (d.month + 2) // 3, dt.date(d.year, (d.month - 1) // 3 * 3 + 1, 1), d.month, d.isoweekday()) if d else (None,) * 5
        for d in days
    }
