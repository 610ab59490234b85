"""The silver job: clean landed lines into the silver tables.

Writes, each as a new version of its table (see
:mod:`comptoir.plans.warehouse`): ``achats`` and ``clients``,
the two quarantine tables listing dropped or partly unreadable lines, and
``date_rejects``, the kept purchase lines whose date could not be read,
which a strict gold build refuses to run over.

:func:`update_silver` brings silver up to date with bronze after files have landed or
were repaired.  Purchases are cleaned line by line, so it cleans only the files
that changed.  Which line of a customer counts depends on all customer files,
so customers are cleaned anew.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.operators import cleaning
from comptoir.plans.bronze import read_bronze
from comptoir.plans.landed import landed_files, read_landed, replace_files
from comptoir.plans.warehouse import Warehouse, read_latest, write_counted, write_noted, write_version
from comptoir.session import materialize

FRESHNESS = "_landed_until"
ACHATS_SCHEMA = ("src_file string, src_line long, id_achat long, id_client long, date_achat date, "
                 "montant decimal(18,2), produit string")


def build_silver(spark: SparkSession, wh: Warehouse, purchase_lines: DataFrame,
                 client_lines: DataFrame, checks: bool = True) -> DataFrame:
    """Clean both line tables into ``wh``'s silver layer; returns the row
    count of each table written.

    The parsed lines feed several outputs.  They are written once to the shared
    folder and read from there, so no executor has to hold them.  Without
    ``checks`` only ``achats`` and ``clients`` are written, straight from the lines.
    """
    if checks:
        purchases = materialize(cleaning.purchase_line_table(purchase_lines), "purchase-lines")
        clients = materialize(cleaning.client_line_table(client_lines), "client-lines")
        by_id, by_email = cleaning.client_passes(clients)
        by_id, by_email = materialize(by_id, "clients-by-id"), materialize(by_email, "clients-by-email")
        outputs = {
            "achats": cleaning.silver_from_line_table(purchases),
            "clients": cleaning.finish_clients(by_email),
            "quarantine_achats": cleaning.quarantine_from_line_table(purchases),
            "quarantine_clients": cleaning.quarantine_from_client_passes(clients, by_id, by_email),
            "date_rejects": cleaning.date_rejects_from_line_table(purchases),
        }
    else:
        outputs = {"achats": cleaning.silver_achats(purchase_lines), "clients": cleaning.silver_clients(client_lines)}
    counts = [(name, write_counted(df, wh.silver(name))[0]) for name, df in outputs.items()]
    _note_freshness(wh, purchase_lines, client_lines)
    return spark.createDataFrame(counts, "table_name string, nb_lignes long")


def _note_freshness(wh: Warehouse, purchase_lines: DataFrame, client_lines: DataFrame) -> None:
    """Record the latest landing time of each table's lines."""
    landed = [lines.agg(F.lit(name).alias("table_name"), (F.max("landed_at") if "landed_at" in lines.columns
                                                          else F.lit(None)).cast("timestamp").alias("landed_until"))
              for name, lines in (("achats", purchase_lines), ("clients", client_lines))]
    write_version(landed[0].unionByName(landed[1]), wh.silver(FRESHNESS))


def landed_until(spark: SparkSession, wh: Warehouse, name: str) -> datetime | None:
    """The latest landing time among all lines behind silver table ``name``."""
    return read_silver(spark, wh, FRESHNESS).where(F.col("table_name") == name).first().landed_until


def read_silver(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    """The current state of silver table ``name``."""
    if name == "achats":
        return read_landed(spark, wh.silver(name), ACHATS_SCHEMA)
    return read_latest(spark, wh.silver(name))


def changed_files(spark: SparkSession, wh: Warehouse, table: str) -> DataFrame:
    """(``src_file``, ``tag``) of the files of ``table`` whose latest bronze landing,
    named by ``tag``, silver hasn't taken in yet."""
    landed = landed_files(spark, wh.bronze(table)).select("src_file", F.col("version").alias("tag"))
    return landed.join(landed_files(spark, wh.silver(table)), ["src_file", "tag"], "left_anti")


def update_silver(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Bring ``achats`` and ``clients`` up to date with bronze; returns the files that
    had changed (``table_name``, ``src_file``).  Without changes nothing is written."""
    changed = {table: materialize(changed_files(spark, wh, table), "changed-files") for table in ("achats", "clients")}
    if not changed["achats"].isEmpty():
        lines = read_bronze(spark, wh, "achats").join(changed["achats"], "src_file", "left_semi")
        replace_files(cleaning.silver_achats(lines), changed["achats"], wh.silver("achats"))
    if not changed["clients"].isEmpty():
        landed = landed_files(spark, wh.bronze("clients")).select("src_file", F.col("version").alias("tag"))
        write_noted(cleaning.silver_clients(read_bronze(spark, wh, "clients")), wh.silver("clients"), landed)
    if not (changed["achats"].isEmpty() and changed["clients"].isEmpty()):
        _note_freshness(wh, *[read_bronze(spark, wh, table, with_landing=True) for table in ("achats", "clients")])
    return (changed["achats"].select(F.lit("achats").alias("table_name"), "src_file")
            .unionByName(changed["clients"].select(F.lit("clients").alias("table_name"), "src_file")))
