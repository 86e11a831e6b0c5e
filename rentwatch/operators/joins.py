"""Join helpers shared by the models.

Lookups against the area crosswalk, its district roll-up, the property-type
dimension and the per-file register catalogue are joined to much larger
tables. Broadcasting them avoids shuffling the large side, but only while
they stay small: each is counted (up to a bound) before it is hinted, and a
side over the bound is left to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a lookup side may have and still be broadcast. A city's
# neighbourhood crosswalk has about a hundred rows and the register catalogue
# one row per landed file, so real lookups sit far below this.
SMALL_SIDE_ROWS = 50_000


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` hinted for broadcast if it has at most ``max_rows`` rows, else ``df`` as is.

    ``max_rows`` defaults to :data:`SMALL_SIDE_ROWS`, read at call time. The
    count stops after ``max_rows + 1`` rows, so checking costs one short job.
    A larger side joins by shuffle (adaptive execution may still switch it to
    a broadcast at run time if it turns out small after filtering).
    """
    if max_rows is None:
        max_rows = SMALL_SIDE_ROWS
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
