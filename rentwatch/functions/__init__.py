"""Column functions: typed parsing of raw text and small domain formulas.

All are ``Column -> Column`` built from Spark's native functions so they stay
inside whole-stage code generation. The one exception is :func:`name_key`,
which needs Unicode decomposition and runs as an Arrow-batched pandas UDF on
distinct names only.
"""

from rentwatch.functions.casts import (
    lenient_date,
    lenient_double,
    lenient_int,
    parse_decimal_comma,
    parse_flag,
    parse_money,
    strict_date,
    strict_long,
)
from rentwatch.functions.days import day_bit, day_block
from rentwatch.functions.domain import (
    compliance_category,
    date_parts,
    format_measure,
    great_circle_m,
    growth_pct,
    html_escape,
    license_number,
    license_type,
    parse_period,
    short_license,
    surrogate_key,
)
from rentwatch.functions.names import name_key, name_pattern

__all__ = [
    "compliance_category",
    "date_parts",
    "day_bit",
    "day_block",
    "format_measure",
    "great_circle_m",
    "growth_pct",
    "html_escape",
    "lenient_date",
    "lenient_double",
    "lenient_int",
    "license_number",
    "license_type",
    "name_key",
    "name_pattern",
    "parse_decimal_comma",
    "parse_flag",
    "parse_money",
    "parse_period",
    "short_license",
    "strict_date",
    "strict_long",
    "surrogate_key",
]
