"""Tables whose rows belong to source files and are replaced file by file.

Each write adds a version that holds all rows of some files, and a note of these
files (see :func:`comptoir.plans.warehouse.write_noted`).  A file's rows count in
its latest version only, so landing a file again replaces exactly its rows, also
when it has none left, and all other files keep theirs untouched.  A version
without a note holds the whole table and replaces everything before it.

Readers open only versions that still count for some file, and drop replaced
files by a join with the list of them, which is short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.plans.warehouse import committed_versions, read_notes, version_name, write_noted

NOTE = "src_file string, tag string"


def replace_files(rows: DataFrame, files: DataFrame, base: str) -> str:
    """Make ``rows`` the rows of ``files`` in the table at ``base``.

    ``files`` has each file once (``src_file``) with a ``tag`` that tells its
    content, such as the object store's etag; a file without rows loses the rows it
    had.  Returns the new version's name."""
    return version_name(write_noted(rows, base, files.select("src_file", F.col("tag").cast("string"))))


def landed_files(spark: SparkSession, base: str, until: str | None = None) -> DataFrame:
    """(``src_file``, ``tag``, ``version``, ``landings``): the latest landing of each
    file and how often it has landed, as of version ``until`` (default: now)."""
    notes = read_notes(spark, base, NOTE)
    if until is not None:
        notes = notes.where(F.col("version") <= until)
    return (notes.groupBy("src_file").agg(F.max(F.struct("version", "tag")).alias("last"), F.count(F.lit(1)).alias("landings"))
            .select("src_file", "last.tag", "last.version", "landings"))


def read_landed(spark: SparkSession, base: str, schema: str, until: str | None = None) -> DataFrame:
    """The current rows of the table at ``base``, or those as of version ``until``.

    ``schema`` names the table's columns and their types."""
    versions = [version_name(path) for path in committed_versions(spark, base)]
    if until is not None:
        versions = [v for v in versions if v <= until]
    # Names of versions reach the driver, one per write, as the folder listing does.
    noted = {r.version for r in read_notes(spark, base, NOTE).select("version").distinct().collect()}
    whole = max((v for v in versions if v not in noted), default="")
    latest = landed_files(spark, base, until).where(F.col("version") > whole)
    live = {r.version for r in latest.select("version").distinct().collect()} | ({whole} if whole else set())
    if not live:
        return spark.createDataFrame([], schema)
    rows = (spark.read.schema(f"{schema}, version string").option("basePath", base)
            .parquet(*[f"{base}/version={v}" for v in sorted(live)]))
    replaced = (latest.where((F.col("landings") > 1) | F.lit(bool(whole)))
                .select(F.col("src_file").alias("_file"), F.col("version").alias("_newer")))
    return rows.join(replaced, (F.col("src_file") == F.col("_file")) & (F.col("version") < F.col("_newer")),
                     "left_anti").drop("version")
