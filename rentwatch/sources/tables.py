"""Raw feed tables and the workspace where built tables are stored.

Raw feeds are Parquet tables named after the feed (``listing_snapshots``,
``calendar_days``, ``registry_files``, ``rent_cubes``, ``dwelling_counts``,
``area_crosswalk``, ``area_shapes``, ``area_feature_files``) inside one folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEEDS = (
    "listing_snapshots",
    "calendar_days",
    "registry_files",
    "rent_cubes",
    "dwelling_counts",
    "area_crosswalk",
    "area_shapes",
    "area_feature_files",
)


# Feeds that a market may lack, and the columns of their empty tables.
OPTIONAL_FEEDS = {
    "rent_cubes": "file_name string, stat_id string, _snapshot_date date, _loaded_at timestamp, payload string",
}


def read_feed(spark: SparkSession, folder: str, name: str, path: str | None = None) -> DataFrame:
    """Read one raw feed table from ``folder``, or from ``path``; ``mergeSchema`` admits drifting columns."""
    path = path or os.path.join(folder, f"{name}.parquet")
    return spark.read.option("mergeSchema", "true").parquet(path)


def read_reference_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A small hand-kept CSV with a header, as the columns that ``schema`` names.

    Text stays as written, blank cells as ``''`` (NULL in columns of another type);
    header names match in any case and order. Cells that do not fit their type fail the read.
    """
    df = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).fillna("")
    df = df.toDF(*[c.lower() for c in df.columns])
    fields = [f.split() for f in schema.split(",")]
    cell = lambda name, kind: df[name] if kind == "string" else F.nullif(df[name], F.lit("")).cast(kind)
    return df.select(*[cell(name, kind).alias(name) for name, kind in fields])


@dataclass(frozen=True)
class Feeds:
    """The raw feeds of one market, read lazily from a folder.

    ``paths`` names tables kept elsewhere; a feed whose path is None has no rows.
    """

    spark: SparkSession
    folder: str
    paths: Mapping[str, str | None] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEEDS:
            path = self.paths.get(name, "")
            if path is None:
                return self.spark.createDataFrame([], OPTIONAL_FEEDS[name])
            return read_feed(self.spark, self.folder, name, path)
        raise AttributeError(name)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stored tables: the session's ``spark.checkpoint.dir``.

    When a local session names none, a fresh local folder is created and
    registered as the checkpoint directory. A cluster session must name a
    shared folder: executors may be lost, and a folder on one machine would
    not survive that.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="rentwatch-")
        spark.sparkContext.setCheckpointDir(root)
    return root


@dataclass(frozen=True)
class Workspace:
    """Folder holding the stored tables of one pipeline run."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Workspace":
        return cls(os.path.join(checkpoint_root(spark), "rentwatch", f"run-{uuid.uuid4().hex}"))

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)
