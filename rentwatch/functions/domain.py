"""Domain formulas over columns: licences, compliance, distance, growth, display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentwatch.config import (
    CAT_NO_LICENCE,
    CAT_NONEXISTENT,
    CAT_SEASONAL,
    CAT_UNREGISTERED,
    CAT_VALID,
    DEFAULT_MARKET,
    REGIONAL_PREFIXES,
    Market,
)
from rentwatch.functions.casts import lenient_int


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def license_number(c, anchored: bool) -> Column:
    """Tourist licence number: the digits after ``HUTB`` and an optional hyphen.

    ``anchored=True`` (registry) requires the whole text to be the licence, with
    no trimming; otherwise (listing text) the first occurrence anywhere counts.
    Matching is case-sensitive. Digits beyond the unsigned 32-bit range give NULL.
    """
    pattern = r"^HUTB-?([0-9]+)\z" if anchored else r"HUTB-?([0-9]+)"
    digits = F.regexp_extract(_col(c), pattern, 1)
    return lenient_int(F.nullif(digits, F.lit("")), "uint32", signed=False)


def license_type(license_col, hutb_num) -> Column:
    """Six-way class of a declared licence text; the first matching rule wins."""
    lic = _col(license_col)
    return (
        F.when(_col(hutb_num).isNotNull(), "hutb")
        .when(lic.contains("ESFCTU"), "registro_nacional_turistico")
        .when(lic.contains("ESFCNT"), "registro_nacional_no_turistico")
        .when(F.lower(lic).contains("exempt"), "exempt")
        .when(lic.isNull() | (lic == ""), "sin_licencia")
        .otherwise("otra")
    )


def compliance_category(
    license_type_col,
    hutb_num,
    hutb_en_registro,
    hutb_mismo_barrio,
    license_col,
    minimum_nights,
    market: Market = DEFAULT_MARKET,
) -> Column:
    """Five-way compliance category; a NULL condition counts as false."""
    is_hutb = F.coalesce(_col(license_type_col) == "hutb", F.lit(False))
    regional = r"Regional registration number<br />(" + "|".join(REGIONAL_PREFIXES) + r")-?[0-9]"
    num = _col(hutb_num)
    return (
        F.when(
            is_hutb
            & F.coalesce(_col(hutb_en_registro), F.lit(False))
            & F.coalesce(_col(hutb_mismo_barrio), F.lit(False)),
            CAT_VALID,
        )
        .when(~is_hutb & F.coalesce(_col(license_col).rlike(regional), F.lit(False)), CAT_VALID)
        .when(is_hutb & ((num == 0) | (num > market.max_valid_hutb)), CAT_NONEXISTENT)
        .when(
            ~is_hutb & F.coalesce(_col(minimum_nights) >= market.seasonal_min_nights, F.lit(False)),
            CAT_SEASONAL,
        )
        .when(is_hutb, CAT_UNREGISTERED)
        .otherwise(CAT_NO_LICENCE)
    )


def great_circle_m(lon1, lat1, lon2, lat2, radius_m: float = DEFAULT_MARKET.earth_radius_m) -> Column:
    """Haversine distance in metres; longitude first. NULL if any input is NULL."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius_m) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def growth_pct(a, b, years: float = 2.0) -> Column:
    """Annualised growth ``((b / a) ^ (1 / years) - 1) * 100``; NULL if an end is NULL or 0."""
    a, b = _col(a).cast("double"), _col(b).cast("double")
    ratio = F.try_divide(b, F.nullif(a, F.lit(0.0)))
    return F.when(b != 0, (F.pow(ratio, F.lit(1.0 / years)) - 1) * 100)


def parse_period(c) -> Column:
    """Third ``_`` token of a rent period id as a UTC date, NULL when unreadable.

    ``t_Trimestre_2024-04-01T00:00:00Z`` gives 2024-04-01. The date is taken from
    epoch seconds, so it does not depend on the session time zone.
    """
    tok = F.split_part(_col(c), F.lit("_"), F.lit(3))
    ts = F.try_to_timestamp(F.nullif(tok, F.lit("")))
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def date_parts(c) -> dict[str, Column]:
    """Calendar attributes of a date: year, quarter, quarter start, month, ISO weekday."""
    c = _col(c)
    return {
        "date_year": F.year(c),
        "quarter_of_year": F.quarter(c),
        "quarter_start_date": F.trunc(c, "quarter"),
        "date_month": F.month(c),
        "day_of_week": F.weekday(c) + 1,
    }


def surrogate_key(*cols) -> Column:
    """Deterministic 64-bit key of the given columns, NULL read as ``''``."""
    return F.xxhash64(*[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


def html_escape(c) -> Column:
    """Escape ``& < > " '`` as HTML entities (the ampersand first)."""
    c = _col(c)
    for raw, ent in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        c = F.replace(c, F.lit(raw), F.lit(ent))
    return c


def short_license(c, max_len: int = 90) -> Column:
    """Display form of a licence declaration without labels or markup.

    Parts split on ``<br />``; empty parts and "registration number" labels are
    dropped; the rest joined with `` · ``, HTML-escaped and cut to ``max_len``.
    """
    c = _col(c)
    parts = F.filter(
        F.split(c, "<br />", -1), lambda p: (p != "") & ~p.contains("registration number")
    )
    text = F.substring(html_escape(F.array_join(parts, " · ")), 1, max_len)
    return F.when(c.isNull() | (c == ""), F.lit("—")).otherwise(text)


def format_measure(c, suffix: str = "") -> Column:
    """Whole number with ``,`` thousands separators and a unit; ``—`` for NULL."""
    c = _col(c)
    return F.when(c.isNull(), F.lit("—")).otherwise(
        F.concat(F.format_number(c.cast("double"), 0), F.lit(suffix))
    )
