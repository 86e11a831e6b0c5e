"""The stored listing history: closed versions apart from open ones.

Applying a scrape changes open versions only, so each step writes the open ones
anew and adds those it closed; what was closed before is never written again.
A rebuild starts a new folder (``g00001``, ``g00002``, ...). A step counts once
its table of open versions is complete, so readers never see half of one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwatch.sources.sinks import entries, is_stored, newest_version, publish, read_table, replace_partitions, versions
from rentwatch.sources.tables import Workspace

_ORDER = ["listing_id", "valid_from"]


@dataclass(frozen=True)
class HistoryStore:
    ws: Workspace

    @property
    def path(self) -> str:
        return self.ws.path("listing_history")

    def _rebuilds(self, spark: SparkSession) -> list[str]:
        return [f"{self.path}/{n}" for n in entries(spark, self.path) if re.fullmatch(r"g[0-9]{5,}", n)]

    def current(self, spark: SparkSession) -> str | None:
        """The folder of the newest rebuild that is complete."""
        complete = [r for r in self._rebuilds(spark) if newest_version(spark, f"{r}/open") is not None]
        return complete[-1] if complete else None

    def open_versions(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, f"{self.current(spark)}/open")

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The whole history, if there is one."""
        folder = self.current(spark)
        if folder is None:
            return None
        opened = read_table(spark, f"{folder}/open")
        if not is_stored(spark, f"{folder}/closed"):
            return opened
        steps = [n for n, complete in versions(spark, f"{folder}/open").items() if complete]
        closed = spark.read.parquet(f"{folder}/closed").where(F.col("step").isin(steps))
        return opened.unionByName(closed.select(opened.columns))

    def rebuild(self, history: DataFrame) -> None:
        """Store a whole history."""
        self._write(history, f"{self.path}/g{len(self._rebuilds(history.sparkSession)) + 1:05d}")

    def advance(self, step: DataFrame) -> None:
        """Store what became of the open versions: those now closed are added, the others replace the open ones."""
        self._write(step, self.current(step.sparkSession))

    def _write(self, step: DataFrame, folder: str) -> None:
        number = max(versions(step.sparkSession, f"{folder}/open"), default=0) + 1
        step = step.persist(StorageLevel.DISK_ONLY)
        closed = step.where("valid_to is not null").withColumn("step", F.lit(number))
        replace_partitions(closed, f"{folder}/closed", ["step"], sort_by=_ORDER)
        publish(step.where("valid_to is null"), f"{folder}/open", sort_by=_ORDER)
        step.unpersist()
