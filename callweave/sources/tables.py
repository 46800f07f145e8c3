"""Access to the input tables of a rebuild.

The call database exports three tables (``cdr``, ``cdr_next``,
``cdr_tar_part``); the spool side provides the sensor list, the file listing
of the spool roots, the members of the per-minute RTP and SIP archives and
the loose, already extracted SIP captures.  All are read lazily as Parquet
so that Catalyst can push filters and column pruning into each scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callweave.config import RunWindow

TABLE_NAMES = (
    "sensors",
    "cdr",
    "cdr_next",
    "cdr_tar_part",
    "rtp_chunks",
    "sip_chunks",
    "loose_sip",
    "archive_listing",
)

# The most ranges of archive paths in one scan's filter.
MAX_RANGES = 8


@dataclass
class CallTables:
    """Lazily opened input tables of one data folder (or explicit DataFrames)."""

    spark: SparkSession
    folder: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.folder is None:
                raise KeyError(f"table {name} was not given and no folder is set")
            self.frames[name] = self.spark.read.parquet(os.path.join(self.folder, f"{name}.parquet"))
        return self.frames[name]

    def with_table(self, name: str, df: DataFrame) -> "CallTables":
        frames = dict(self.frames)
        frames[name] = df
        return CallTables(self.spark, self.folder, frames)

    def within(self, window: RunWindow) -> "CallTables":
        """These tables with only the archive members that the window's sensors and minutes can need.

        Archive paths sort by time below a sensor's spool root. Each root gives
        one range of paths, which the Parquet scans use to skip row groups. A
        run over more than ``MAX_RANGES`` roots needs most of the paths between
        its first and its last archive, so it gets one range: a long filter
        would cost more in every plan than it saves.
        """
        minutes = window.minutes()
        sensors = self.sensors.where(F.col("spool_root").isNotNull())
        if window.sensors is not None:
            sensors = sensors.where(F.col("id_sensor").isin(list(window.sensors)))
        roots = sorted({r.spool_root for r in sensors.select("spool_root").collect()})
        # The character after '/' is '0', so a range ends behind the last minute's folder.
        ranges = [(f"{root}/{minutes[0]:%Y-%m-%d/%H/%M}/", f"{root}/{minutes[-1]:%Y-%m-%d/%H/%M}0") for root in roots]
        if len(ranges) > MAX_RANGES:
            ranges = [(min(first for first, _ in ranges), max(end for _, end in ranges))]
        path = F.col("archive_path")
        needed = reduce(Column.__or__, [(path >= first) & (path < end) for first, end in ranges], F.lit(False))
        pruned = {name: self.table(name).where(needed) for name in ("rtp_chunks", "sip_chunks")}
        return CallTables(self.spark, self.folder, {**self.frames, **pruned})

    @property
    def cdr(self) -> DataFrame:
        return self.table("cdr")

    @property
    def cdr_next(self) -> DataFrame:
        return self.table("cdr_next")

    @property
    def cdr_tar_part(self) -> DataFrame:
        return self.table("cdr_tar_part")

    @property
    def sensors(self) -> DataFrame:
        return self.table("sensors")

    @property
    def archive_listing(self) -> DataFrame:
        return self.table("archive_listing")

    @property
    def rtp_chunks(self) -> DataFrame:
        return self.table("rtp_chunks")

    @property
    def sip_chunks(self) -> DataFrame:
        return self.table("sip_chunks")

    @property
    def loose_sip(self) -> DataFrame:
        return self.table("loose_sip")


def load_tables(spark: SparkSession, folder: str) -> CallTables:
    """Open the tables stored as ``<folder>/<name>.parquet``."""
    return CallTables(spark, folder)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a table to ``path``, a folder of the caller's own run, and read it back, cutting the lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet.

    The check goes through Spark's own file system access, so it holds for
    any folder URI the session can reach (HDFS, object stores, mounts).
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
