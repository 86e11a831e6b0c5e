"""Strict and lenient casts of raw text.

Raw feeds keep every cell as text. Identifiers and dates that a row cannot
exist without use *strict* casts, which fail the job on bad text. Everything
else uses *lenient* casts, which turn anything unreadable into NULL. Both are
written out explicitly so the result does not depend on the session's ANSI
setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_RANGES = {
    "tinyint": (0, 255),  # unsigned 8-bit
    "smallint": (0, 65_535),  # unsigned 16-bit
    "uint32": (0, 4_294_967_295),
    "int": (-(2**31), 2**31 - 1),
    "bigint": (-(2**63), 2**63 - 1),
}

# Whole-text patterns. They end in \z, not $: Java's $ also matches before a
# trailing newline, which the casts would then trim away.
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
_DIGITS = r"^[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _or_fail(c: Column, value: Column, kind: str, message: str) -> Column:
    """``value``, read from the text ``c``; the job fails where there is text but no value."""
    return F.coalesce(value, F.when(c.isNotNull(), F.raise_error(F.concat(F.lit(message), c)).cast(kind)))


def _is_whole(c: Column, number: Column, signed: bool) -> Column:
    """Whether text is digits. Most numbers are written as they print, which is cheaper to see than a pattern."""
    as_printed = number.cast("string") == c
    if signed:
        return as_printed | c.rlike(_SIGNED_DIGITS)
    return (as_printed & (number >= 0)) | c.rlike(_DIGITS)


def strict_long(c, what: str = "id") -> Column:
    """Digits only, as a 64-bit integer; any other non-NULL text fails the job."""
    c = _col(c)
    v = c.try_cast("bigint")
    return _or_fail(c, F.when(_is_whole(c, v, signed=False), v), "bigint", f"not an integer {what}: ")


def strict_date(c, what: str = "date") -> Column:
    """``YYYY-MM-DD`` as a date; any other non-NULL text fails the job."""
    c = _col(c)
    # Behind the pattern check a plain cast reads exactly the valid calendar
    # dates (2025-02-30 stays NULL) and is cheaper than a formatted parse.
    return _or_fail(c, F.when(c.rlike(_ISO_DATE), c.try_cast("date")), "date", f"not a {what}: ")


def lenient_int(c, kind: str = "int", signed: bool = True) -> Column:
    """Optionally signed digits within the range of ``kind``, else NULL.

    ``kind`` is one of ``tinyint``/``smallint``/``uint32`` (unsigned ranges),
    ``int`` or ``bigint``. Unsigned kinds reject a minus sign by range.
    """
    c = _col(c)
    lo, hi = _INT_RANGES[kind]
    target = "int" if kind in ("tinyint", "smallint", "int") else "bigint"
    # Text beyond 64 bits fails the bigint cast (NULL), so the range guard
    # sees only values that fit; narrower kinds are then cut down by range.
    wide = c.try_cast("bigint")
    ok = wide.between(lo, hi) & _is_whole(c, wide, signed)
    return F.when(ok, wide.cast(target)).otherwise(F.lit(None).cast(target))


def lenient_double(c) -> Column:
    """Decimal text (optionally signed, optional exponent) as double, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL), c.try_cast("double")).otherwise(F.lit(None).cast("double"))


def lenient_date(c) -> Column:
    """``YYYY-MM-DD`` as a date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), c.try_cast("date")).otherwise(
        F.lit(None).cast("date")
    )


def parse_money(c) -> Column:
    """Keep digits and dots, then decimal(18,2): ``$1,234.00`` is 1234.00; nothing left is NULL."""
    cleaned = F.regexp_replace(_col(c), r"[^0-9.]", "")
    return F.when(cleaned != "", cleaned.try_cast("decimal(18,2)")).otherwise(
        F.lit(None).cast("decimal(18,2)")
    )


def parse_flag(c) -> Column:
    """True only for ``t``; other text false; NULL stays NULL."""
    return _col(c) == F.lit("t")


def parse_decimal_comma(c) -> Column:
    """First ``,`` becomes ``.``, then a lenient double."""
    c = _col(c)
    return lenient_double(F.regexp_replace(c, r"^([^,]*),", "$1."))
