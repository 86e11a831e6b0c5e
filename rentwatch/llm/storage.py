"""Reading the corpus tables and keeping intermediate tables in shared storage."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rentwatch.sources.tables import Workspace

# Text handled at once inside a task, so that working arrays stay small.
SLICE_BYTES = 1 << 18
NO_ID = -(1 << 63)
# Bits of the filter that stands for a set of ids: 8 MB, whatever the size of the set.
FILTER_SLOTS = 1 << 26


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


class Scratch:
    """Tables of one run, written to a new folder below the session's checkpoint folder.

    Writing a table and reading it again cuts the lineage: executors that are
    lost later cost no more than their own tasks.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.space = Workspace.fresh(spark)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = self.space.path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def text_slices(column: pa.Array) -> Iterator[pa.Array]:
    """Cut a text column into runs of rows of about ``SLICE_BYTES``; NULL becomes empty text."""
    column = pc.fill_null(column, "")
    if not len(column):
        return
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64))
    lo = 0
    while lo < len(column):
        before = ends[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield column.slice(lo, hi - lo)
        lo = hi


def id_bucket_bounds(docs: DataFrame, buckets: int) -> np.ndarray:
    """Upper bounds of ``buckets`` ranges of doc_id that hold about as many rows each."""
    shares = [i / buckets for i in range(1, buckets)]
    if not shares:
        return np.array([], dtype=np.int64)
    key = F.coalesce(F.col("doc_id"), F.lit(NO_ID))
    found = docs.agg(F.percentile_approx(key, shares, max(10_000, 20 * buckets))).first()[0]
    return np.unique(np.array(found or [], dtype=np.int64))


def bucket_count(spark: SparkSession) -> int:
    """Several id ranges per shuffle partition, so that partitions come out even."""
    return 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_of(bounds: np.ndarray):
    """Column function: the number of a doc_id's range, ascending."""

    @pandas_udf("int")
    def bucket(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), side="left").astype(np.int32))

    return bucket


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept from training, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def mark_known(rows: DataFrame, ids: DataFrame, key: str, mark: str) -> DataFrame:
    """``rows`` with a boolean column ``mark``: false if a row's ``key`` is surely not among those of ``ids``.

    Narrows a large table before it is joined with a small part of its ids, which
    saves moving the rest of its rows. The filter has a fixed size; very many
    ids make it less selective, never wrong.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_SLOTS)) + 1
    filled = ids.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits")
    )
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    # At most FILTER_SLOTS / 32768 rows of 4 KB are broadcast.
    found = rows.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(filled), "_bucket", "left")
    return found.withColumn(mark, F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))).drop("_bucket", "_bits")
