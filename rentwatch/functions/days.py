"""Sets of days packed into numbers: 64 consecutive days are the bits of one bigint.

Tables with a row per day can then be grouped and compared by block instead of by day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_block(c: Column | str) -> Column:
    """The block of 64 days that a date lies in; NULL for NULL."""
    return F.shiftright(F.unix_date(c), 6)


def day_bit(c: Column | str) -> Column:
    """A bigint with only the bit of the date's place in its block; NULL, a block of its own, has the first."""
    place = F.coalesce(F.unix_date(c).bitwiseAND(F.lit(63)), F.lit(0))
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
