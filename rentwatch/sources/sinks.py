"""Sinks: idempotent partition replacement and published, sorted tables.

A published table is a folder of versions (``v00001``, ``v00002``, ...). Each write
makes a new one, and readers take the newest that is complete, so a job can be
repeated or restarted at any time and never removes what an earlier run wrote.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Upper bound on rows per written file, so no output file grows without limit.
MAX_RECORDS_PER_FILE = 5_000_000
# Partitions that a task writes side by side before it sorts its rows instead.
OPEN_FILES = 8


def _folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def entries(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds, on any storage that Spark reads; none if it does not exist."""
    fs, folder = _folder(spark, path)
    return sorted(entry.getPath().getName() for entry in fs.listStatus(folder)) if fs.exists(folder) else []


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as Spark names the files in it."""
    fs, folder = _folder(spark, path)
    return fs.makeQualified(folder).toString()


def files_below(spark: SparkSession, path: str) -> list[str]:
    """All files in a folder at any depth, or the file itself, apart from those hidden by ``_`` or ``.``."""
    fs, folder = _folder(spark, path)
    root, found, listed = full_path(spark, path), [], fs.listFiles(folder, True)
    while listed.hasNext():
        name = listed.next().getPath().toString()
        if not any(part[:1] in ("_", ".") for part in name[len(root) :].strip("/").split("/")):
            found.append(name)
    return sorted(found)


def versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """The versions of a published table, and whether each is complete."""
    numbers = [int(n[1:]) for n in entries(spark, path) if re.fullmatch(r"v[0-9]{5,}", n)]
    fs, _ = _folder(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return {n: fs.exists(marker(version_path(path, n), "_SUCCESS")) for n in numbers}


def version_path(path: str, number: int) -> str:
    return f"{path}/v{number:05d}"


def newest_version(spark: SparkSession, path: str) -> int | None:
    """The number of the newest complete version, if there is one."""
    return max((n for n, complete in versions(spark, path).items() if complete), default=None)


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str] = ()
) -> None:
    """Write ``df`` replacing only the partitions it holds rows for.

    Dynamic partition overwrite makes a reload of one snapshot replace that
    snapshot's folder whole and leave every other partition untouched, so a
    rerun over the same input leaves the stored table unchanged.

    There is deliberately no shuffle on the partition column: one snapshot can
    hold a large share of all rows, and hashing on it would put that share in
    one task. Each task writes its own rows as they come, with a file open for each
    partition it meets; only beyond :data:`OPEN_FILES` of them, or for ``sort_by``, are
    its rows sorted, as that takes memory for all of them. ``maxRecordsPerFile`` bounds file size.
    """
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *[c for c in sort_by if c not in partition_by])
    with _setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)):
        (
            df.write.mode("overwrite")
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(path)
        )


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run with one session setting changed."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def replace_partition(df: DataFrame, path: str, column: str, value: str) -> None:
    """Write ``df`` as the whole partition ``column=value``, also if it has no rows. Other partitions stay.

    ``value`` names a folder, so it may only hold letters, digits, ``_`` and ``-``.
    """
    if not re.fullmatch(r"[\w-]+", value):
        raise ValueError(f"{value!r} cannot name a partition; use letters, digits, _ and -")
    if df.isEmpty():
        df.write.mode("overwrite").parquet(f"{path}/{column}={value}")
    else:
        replace_partitions(df.withColumn(column, F.lit(value)), path, [column])


def replace_files(rows: DataFrame, files: DataFrame, path: str, date: str = "snapshot_date") -> None:
    """Replace what a table partitioned by ``date`` holds of ``files`` (path) by ``rows``, which carry their ``path``.

    A file that comes again under another date leaves nothing under its old one, and
    rows of other files stay. Only partitions that hold rows of ``files`` are rewritten.
    """
    spark, emptied = rows.sparkSession, []
    if is_stored(spark, path):
        stored = read_table(spark, path).select(*rows.columns)
        dates = stored.join(files, "path", "left_semi").select(date)
        touched = rows.select(date).unionByName(dates).distinct().checkpoint(eager=True)
        kept = stored.join(touched, date, "left_semi").join(files, "path", "left_anti")
        rows = kept.unionByName(rows).checkpoint(eager=True)
        emptied = [r[0] for r in touched.join(rows, date, "left_anti").collect()]
    replace_partitions(rows, path, [date])
    for day in emptied:
        rows.drop(date).limit(0).write.mode("overwrite").parquet(f"{path}/{date}={day}")


def publish(
    df: DataFrame,
    path: str,
    sort_by: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    check: Callable[[DataFrame], None] | None = None,
) -> str:
    """Write a model as a new version of a table, range-partitioned and sorted on ``sort_by``; return its folder.

    Sorting on write clusters rows by the usual filter columns so Parquet
    min/max statistics skip row groups at read time. ``check`` reads the written
    rows before anyone else does: if it raises, the version stays incomplete
    and readers keep the one before.
    """
    out, spark = df, df.sparkSession
    if sort_by:
        order = [*partition_by, *[c for c in sort_by if c not in partition_by]]
        out = out.repartitionByRange(*sort_by).sortWithinPartitions(*order)
    target = version_path(path, max(versions(spark, path), default=0) + 1)
    writer = out.write.mode("errorifexists").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if check:
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    if check:
        check(spark.read.schema(df.schema).parquet(target))
        fs, marker = _folder(spark, f"{target}/_SUCCESS")
        fs.create(marker).close()
    return target


def earlier_versions(spark: SparkSession, path: str, keep: int = 2) -> list[str]:
    """Folders of a published table that nothing reads any more, but for the ``keep`` newest complete versions.

    The library removes no stored data; these are safe to delete or archive.
    """
    found = versions(spark, path)
    kept = sorted(n for n, complete in found.items() if complete)[-keep:]
    return [version_path(path, n) for n in sorted(found) if kept and n < kept[0]]


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds a table: a complete version, or committed partitions.

    A write that failed leaves at most folders that begin with ``_`` or ``.``, or an
    incomplete version.
    """
    names = [n for n in entries(spark, path) if n[0] not in "_."]
    return newest_version(spark, path) is not None or any("=" in n for n in names)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored table: its newest complete version if it was published."""
    newest = newest_version(spark, path)
    return spark.read.parquet(path if newest is None else version_path(path, newest))


def partition_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per partition key, the report a load returns."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
