"""Accent-insensitive neighbourhood name keys.

Spark has no Unicode decomposition function, so NFKD runs in an Arrow-batched
pandas UDF. Callers apply it to *distinct* names only, which is a few hundred
values whatever the data size.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_NOT_LETTER = re.compile(r"[^A-Za-z]")
_NOT_LETTER_OR_DOT = re.compile(r"[^A-Za-z.]")


def _key(s: str | None, keep_dot: bool) -> str | None:
    if s is None:
        return None
    if keep_dot:
        s = s.replace("?", ".")
    s = unicodedata.normalize("NFKD", s)
    s = (_NOT_LETTER_OR_DOT if keep_dot else _NOT_LETTER).sub("", s)
    return s.lower()


@pandas_udf(StringType())
def _official_key(names: pd.Series) -> pd.Series:
    return names.map(lambda s: _key(s, keep_dot=False))


@pandas_udf(StringType())
def _wildcard_key(names: pd.Series) -> pd.Series:
    return names.map(lambda s: _key(s, keep_dot=True))


def name_key(c) -> Column:
    """NFKD, ASCII letters only, lower case: ``'la Font d’Orvell'`` → ``lafontdorvell``."""
    return _official_key(F.col(c) if isinstance(c, str) else c)


def name_pattern(c) -> Column:
    """Anchored regex for a name whose lost letters appear as ``?``.

    Each ``?`` becomes ``.`` (exactly one character), then the name is keyed as in
    :func:`name_key` with the dots kept.
    """
    key = _wildcard_key(F.col(c) if isinstance(c, str) else c)
    return F.concat(F.lit("^"), key, F.lit(r"\z"))
