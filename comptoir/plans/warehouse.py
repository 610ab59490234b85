"""Folder layout of one warehouse, and versioned tables.

A warehouse holds bronze, silver, gold and published layers under one root
URI (any path Spark can write: HDFS, object store or a local folder).

Tables are replaced by adding versions, never by deleting: each write goes
to a new folder ``<table>/version=<stamp>`` and readers take the latest
version whose write committed (the folder holds Spark's ``_SUCCESS``
marker).  A reader therefore never sees a half-written table, a failed
write leaves the previous version in place, and a rerun simply adds a
newer version.  Old versions stay until an operator expires them.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION_PREFIX = "version="
# Purchase and customer lines take much less space with it than with Spark's default.
PARQUET_OPTIONS = {"compression": "zstd"}


@dataclass(frozen=True)
class Warehouse:
    root: str

    def bronze(self, table: str) -> str:
        return f"{self.root}/bronze/{table}"

    def silver(self, table: str) -> str:
        return f"{self.root}/silver/{table}"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    def published(self, collection: str) -> str:
        return f"{self.root}/published/{collection}"

    @property
    def metadata(self) -> str:
        return f"{self.root}/published/_metadata"

    def export(self, name: str) -> str:
        return f"{self.root}/exports/{name}"

    def state(self, name: str) -> str:
        return f"{self.root}/state/{name}"


def new_stamp() -> str:
    """A folder-name stamp that sorts in creation order."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def new_version_path(base: str) -> str:
    return f"{base}/{VERSION_PREFIX}{new_stamp()}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, base: str) -> list[str]:
    """Paths of the committed versions under ``base``, oldest first."""
    fs, _ = _fs(spark, base)
    jvm = spark.sparkContext._jvm
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{base}/{VERSION_PREFIX}*/_SUCCESS"))
    if not found:
        return []
    return sorted(f"{base}/{s.getPath().getParent().getName()}" for s in found)


def latest_version(spark: SparkSession, base: str) -> str | None:
    versions = committed_versions(spark, base)
    return versions[-1] if versions else None


def version_name(path: str) -> str:
    """The name of the version stored at ``path``."""
    return path.rsplit(VERSION_PREFIX, 1)[1]


def notes_path(base: str) -> str:
    return f"{base}_notes"


def write_noted(df: DataFrame, base: str, notes: DataFrame) -> str:
    """Write ``df`` as a new version of the table at ``base`` with ``notes`` on
    what it holds; returns its path.

    The notes are written first and count only if the version is committed, so
    a version never shows without its notes."""
    path = new_version_path(base)
    notes.coalesce(1).write.mode("errorifexists").parquet(f"{notes_path(base)}/{VERSION_PREFIX}{version_name(path)}")
    df.write.mode("errorifexists").options(**PARQUET_OPTIONS).parquet(path)
    return path


def read_notes(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """The notes on all committed versions of the table at ``base``, with their ``version``."""
    committed = {version_name(path) for path in committed_versions(spark, base)}
    noted = [path for path in committed_versions(spark, notes_path(base)) if version_name(path) in committed]
    if not noted:
        return spark.createDataFrame([], f"{schema}, version string")
    return spark.read.schema(f"{schema}, version string").option("basePath", notes_path(base)).parquet(*noted)


def write_version(df: DataFrame, base: str, fmt: str = "parquet",
                  options: dict[str, str] | None = None,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``base``; returns its path."""
    path = new_version_path(base)
    # The folder is new; data sources of one's own know no other mode for that.
    given = {**(PARQUET_OPTIONS if fmt == "parquet" else {}), **(options or {})}
    writer = df.write.mode("append").format(fmt).options(**given)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_counted(df: DataFrame, base: str, fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> tuple[int, str]:
    """Write ``df`` as a new version of the table at ``base``; returns its number of
    rows, counted while they are written, and the version's path."""
    rows = Observation()
    path = write_version(df.observe(rows, F.count(F.lit(1)).alias("n")), base, fmt, options)
    return rows.get["n"], path


def read_latest(spark: SparkSession, base: str, fmt: str = "parquet",
                schema: StructType | None = None,
                options: dict[str, str] | None = None) -> DataFrame:
    """The latest committed version of the table at ``base``."""
    path = latest_version(spark, base)
    if path is None:
        raise FileNotFoundError(f"no committed version under {base}")
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def has_finished_write(spark: SparkSession, pattern: str) -> bool:
    """Whether a folder that matches the glob ``pattern`` holds a finished write."""
    fs, marker = _fs(spark, f"{pattern}/_SUCCESS")
    return bool(fs.globStatus(marker))
