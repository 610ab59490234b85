"""Publishing gold tables as document collections, and the metadata the
serving side reads.

A collection is a folder of document files (JSON Lines by default), one flat document
per gold row with a repeatable ``_id`` and the load time ``last_updated``.  Each
publication adds a complete new version of every collection.  Its metadata, which
names these versions and their format, is written last: readers follow it and switch
to all collections at once, so they never see two publications mixed.

:func:`document_changes` tells what differs between two publications, and
:func:`apply_changes` publishes just that.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from comptoir.functions.documents import JSON_OPTIONS, document_id, document_text, to_documents
from comptoir.plans.gold import SAVED_TABLES, read_build_log, read_gold
from comptoir.plans.warehouse import (VERSION_PREFIX, Warehouse, committed_versions, read_latest, version_name,
                                      write_counted, write_version)

_STR, _DBL, _LONG, _TS = StringType(), DoubleType(), LongType(), TimestampType()

# Field types of each published collection, for schema-on-read.
COLLECTION_FIELDS = {
    "clients_by_year_country": [("annee_inscription", IntegerType()), ("pays", _STR),
                                ("nb_clients", _LONG)],
    "ca_by_year_country": [("annee", _STR), ("pays", _STR), ("chiffre_affaires", _DBL)],
    "ca_by_month_country": [("mois", _STR), ("pays", _STR), ("chiffre_affaires", _DBL)],
    "ca_by_day_country": [("jour", _STR), ("pays", _STR), ("chiffre_affaires", _DBL)],
    "clients_growth_by_year": [("annee_inscription", IntegerType()), ("pays", _STR),
                               ("nb_clients", _LONG), ("taux_croissance", _DBL)],
    "ca_growth_by_year": [("annee", _STR), ("chiffre_affaires", _DBL),
                          ("taux_croissance", _DBL)],
    "distribution_global": [("total_ventes", _LONG), ("total_chiffre_affaires", _DBL),
                            ("min_depense", _DBL), ("max_depense", _DBL)],
}

METADATA_SCHEMA = StructType([
    StructField("table", _STR), StructField("nb_documents", _LONG),
    StructField("last_updated", _TS), StructField("gold_built_at", _TS),
    StructField("refresh_lag_s", _DBL),
])
STORED_SCHEMA = StructType([*METADATA_SCHEMA, StructField("stored", _STR), StructField("format", _STR)])


def collection_schema(collection: str) -> StructType:
    fields = [StructField("_id", _STR)]
    fields += [StructField(n, t) for n, t in COLLECTION_FIELDS[collection]]
    fields.append(StructField("last_updated", _TS))
    return StructType(fields)


def utc(ts: datetime) -> datetime:
    return ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)


def publish(spark: SparkSession, wh: Warehouse, as_of: datetime | None = None,
            gold_built_at: datetime | None = None,
            collections: tuple[str, ...] = SAVED_TABLES, fmt: str = "json") -> DataFrame:
    """Publish the saved gold tables of ``wh``; returns the metadata rows.

    ``as_of`` stamps every document (default: now); ``gold_built_at`` is the
    time the gold tables were built, from which the refresh lag is measured
    (default: the time in the build log).  ``fmt`` is any format that Spark writes in
    this session, such as ``parquet`` or the ``bson`` of
    :mod:`comptoir.sources.bson_files`.
    """
    as_of = utc(as_of or datetime.now(timezone.utc))
    stamp = F.lit(as_of).cast("timestamp")
    documents = {name: to_documents(read_gold(spark, wh, name).select(*_fields(name)), name, stamp) for name in collections}
    return _publish(spark, wh, documents, as_of, gold_built_at, fmt)


def _fields(collection: str) -> list[str]:
    return [name for name, _ in COLLECTION_FIELDS[collection]]


def _publish(spark: SparkSession, wh: Warehouse, documents: dict[str, DataFrame], as_of: datetime,
             gold_built_at: datetime | None, fmt: str) -> DataFrame:
    """Write each collection, then the metadata that makes them current."""
    if gold_built_at is None:
        gold_built_at = read_build_log(spark, wh).first().built_at.astimezone(timezone.utc)
    written = []
    for name, docs in documents.items():
        count, path = write_counted(docs, wh.published(name), fmt, JSON_OPTIONS)
        written.append((name, count, version_name(path), fmt))
    write_version(refresh_metadata(spark, written, gold_built_at, as_of), wh.metadata, "json", JSON_OPTIONS)
    return read_metadata(spark, wh)


def publications(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The metadata rows of every publication, with the collection's ``stored``
    version, its ``format``, and whether it is ``current``: the one that readers get."""
    rows = (spark.read.schema(StructType([*STORED_SCHEMA, StructField("version", _STR)])).options(**JSON_OPTIONS)
            .option("basePath", wh.metadata).json(committed_versions(spark, wh.metadata)))
    latest = F.max("version").over(Window.partitionBy("table"))
    return rows.withColumn("current", F.col("version") == latest)


def published_versions(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Per collection and load time: its documents and whether it is what readers get
    (``courante``) or superseded (``remplacee``).  The folders of superseded
    publications are ``published/<collection>/version=<stored>`` of
    :func:`publications`; removing them is left to the operator."""
    return (publications(spark, wh).groupBy(F.col("table").alias("collection"), F.col("last_updated").alias("as_of"))
            .agg(F.max(F.struct("version", "nb_documents", "current")).alias("last"))
            .select("collection", "as_of", "last.nb_documents", F.when(F.col("last.current"), "courante").otherwise("remplacee").alias("statut")))


def read_collection(spark: SparkSession, wh: Warehouse, collection: str, as_of: datetime | None = None) -> DataFrame:
    """All documents of a published collection, typed; of the publication with load
    time ``as_of``, if given."""
    rows = publications(spark, wh).where(F.col("table") == collection)
    rows = rows.where("current") if as_of is None else rows.where(F.col("last_updated") == F.lit(utc(as_of)))
    last = rows.orderBy(F.desc("version")).first()
    if last is None:
        raise FileNotFoundError(f"{collection} has not been published")
    return (spark.read.format(last.format).options(**JSON_OPTIONS).schema(collection_schema(collection))
            .load(f"{wh.published(collection)}/{VERSION_PREFIX}{last.stored}"))


def _keyed(collection: str, docs: DataFrame) -> DataFrame:
    """Documents with the period and country that identify them (empty texts, where
    the collection has no such field)."""
    fields = _fields(collection)
    period = next((c for c in ("annee_inscription", "annee", "mois", "jour") if c in fields), None)
    return docs.select("*", (F.col(period).cast("string") if period else F.lit("")).alias("_period"),
                       (F.col("pays") if "pays" in fields else F.lit("")).alias("_country"))


def document_changes(spark: SparkSession, wh: Warehouse, before: datetime, after: datetime,
                     collections: tuple[str, ...] = SAVED_TABLES) -> DataFrame:
    """What has to be inserted, updated and deleted to get from the publication of
    ``before`` to that of ``after``; load times alone are no change."""
    parts = []
    for name in collections:
        fields = _fields(name)
        old, new = (_keyed(name, read_collection(spark, wh, name, t)).select(
            F.col("_period").alias(f"{side}_period"), F.col("_country").alias(f"{side}_country"), F.struct(*fields).alias(side),
            F.struct(*fields, "last_updated").alias(f"{side}_document")) for side, t in (("old", before), ("new", after)))
        same = F.col("old_period").eqNullSafe(F.col("new_period")) & F.col("old_country").eqNullSafe(F.col("new_country"))
        kind = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
        parts.append(old.join(new, same, "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(
            F.lit(name).alias("collection"), F.coalesce("new_period", "old_period").alias("periode"),
            F.coalesce("new_country", "old_country").alias("pays"), kind.alias("operation"),
            F.to_json("new_document", JSON_OPTIONS).alias("document")))
    return reduce(DataFrame.unionByName, parts)


def apply_changes(spark: SparkSession, wh: Warehouse, changes: DataFrame, as_of: datetime, fmt: str = "json",
                  collections: tuple[str, ...] = SAVED_TABLES) -> DataFrame:
    """Publish the current collections with ``changes`` made to them; returns the
    metadata rows.  Documents without a change keep their load time, and making the
    same changes again gives the same documents."""
    documents = {}
    for name in collections:
        own = changes.where(F.col("collection") == name)
        same = F.col("_period").eqNullSafe(F.col("periode")) & F.col("_country").eqNullSafe(F.col("pays_"))
        columns = collection_schema(name).names
        kept = _keyed(name, read_collection(spark, wh, name)).join(
            own.select("periode", F.col("pays").alias("pays_")), same, "left_anti").select(*columns)
        put = own.where(F.col("operation") != "delete").select(
            F.from_json("document", collection_schema(name), JSON_OPTIONS).alias("d")).select("d.*")
        documents[name] = kept.unionByName(put.withColumn("_id", document_id(name, _fields(name))).select(*columns))
    return _publish(spark, wh, documents, utc(as_of), None, fmt)


def refresh_metadata(spark: SparkSession, written: list[tuple[str, int, str, str]], gold_built_at: datetime,
                     as_of: datetime) -> DataFrame:
    """Per published collection: document count, load time, gold build time
    and the lag between them in seconds.  ``as_of`` is the load time, which an
    empty collection has too."""
    built, loaded = (F.lit(utc(t)).cast("timestamp") for t in (gold_built_at, as_of))
    return spark.createDataFrame(written, "table string, nb_documents long, stored string, format string").select(
        "table", "nb_documents", loaded.alias("last_updated"), built.alias("gold_built_at"),
        ((F.unix_micros(loaded) - F.unix_micros(built)) / F.lit(1e6)).alias("refresh_lag_s"), "stored", "format")


def read_metadata(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_latest(spark, wh.metadata, "json", METADATA_SCHEMA, JSON_OPTIONS)


def published_documents(spark: SparkSession, wh: Warehouse,
                        collections: tuple[str, ...] = SAVED_TABLES) -> DataFrame:
    """Every published document as (collection, doc_id, document text)."""
    parts = []
    for name in collections:
        docs = read_collection(spark, wh, name)
        fields = [n for n, _ in COLLECTION_FIELDS[name]] + ["last_updated"]
        parts.append(docs.select(F.lit(name).alias("collection"), F.col("_id").alias("doc_id"),
                                 document_text(fields).alias("document")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
