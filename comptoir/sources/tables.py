"""Readers for the landed tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers select only the columns a job needs, so the Parquet scan reads no
other column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CLIENT_FIELDS = ("id_client", "nom", "email", "date_inscription", "pays")
PURCHASE_FIELDS = ("id_achat", "id_client", "date_achat", "montant", "produit")
LINE_FIELDS = ("src_file", "src_line", "landed_at")

CLIENT_LINES = "clients_csv"
PURCHASE_LINES = "achats_csv"
SOURCE_OBJECTS = "source_objects"
# Larger purchase tables are dealt out by line, so many stored bytes to a task.  Lines take
# some ten times as much memory as on disk.
DEAL_FROM = 256 << 20
DEAL_BYTES = 16 << 20
UPLOADS = {"achats": "achats_uploads", "clients": "clients_uploads"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def client_lines(spark: SparkSession, data_dir: str, with_landing: bool = False) -> DataFrame:
    """Landed customer file lines: five text fields plus file and line."""
    cols = CLIENT_FIELDS + (LINE_FIELDS if with_landing else LINE_FIELDS[:2])
    return read_table(spark, data_dir, CLIENT_LINES, cols)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files in a folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


def purchase_lines(spark: SparkSession, data_dir: str, with_landing: bool = False) -> DataFrame:
    """Landed purchase file lines: five text fields plus file and line.

    Lines are parsed where they are read.  Only a table of fewer files than the
    cluster has cores is first dealt out by line, so that all cores parse, and so is a
    large table: the removal of lines that landed twice holds all lines of a task in
    memory, and their number must not grow with the table.
    """
    cols = PURCHASE_FIELDS + (LINE_FIELDS if with_landing else LINE_FIELDS[:2])
    lines = read_table(spark, data_dir, PURCHASE_LINES, cols)
    size = stored_bytes(spark, table_path(data_dir, PURCHASE_LINES))
    if size > DEAL_FROM:
        parts = max(size // DEAL_BYTES, int(spark.conf.get("spark.sql.shuffle.partitions")))
        return lines.repartition(parts, "src_file", "src_line")
    if len(lines.inputFiles()) < spark.sparkContext.defaultParallelism:
        return lines.repartition("src_file", "src_line")
    return lines


def source_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing of the ``sources`` and ``bronze`` buckets."""
    return read_table(spark, data_dir, SOURCE_OBJECTS)


def uploaded_lines(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Lines of uploaded files that have yet to land in full, per bronze table."""
    return {table: read_table(spark, data_dir, name) for table, name in UPLOADS.items()}
