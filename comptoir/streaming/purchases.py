"""Purchase lines as a stream.

Landed purchase lines arrive as Parquet files.  A file may land again, whole
or repaired, days later, and an older file may be listed after newer ones:
nothing is dropped for lateness, and every line counts once.  Each micro-batch
is merged into a stored state that knows which lines it holds (see
:mod:`comptoir.plans.incremental`); a watermark would have to forget them.

Progress lives in the stream's checkpoint folder and the lines with their
partial totals in the state folder, so a stopped query resumes where it
stopped, and a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from comptoir.functions.dates import period_label
from comptoir.plans.incremental import IncrementalPurchases, IncrementalTotals
from comptoir.sources.tables import PURCHASE_FIELDS

LANDED_PURCHASE_SCHEMA = StructType(
    [StructField(f, StringType()) for f in PURCHASE_FIELDS]
    + [StructField("src_file", StringType()), StructField("src_line", LongType()),
       StructField("landed_at", TimestampNTZType())])

FILES_PER_BATCH = 100
LATE_AFTER_DAYS = 35  # a line is late when it lands more than this many days after its date


def merge_landed(spark: SparkSession, landing_dir: str, state: IncrementalPurchases | IncrementalTotals,
                 checkpoint: str, files_per_batch: int) -> None:
    """Merge all files under ``landing_dir`` that the stream has not read yet
    into ``state``, oldest first."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch, f"{checkpoint}#{batch_id}")

    landed = (spark.readStream.schema(LANDED_PURCHASE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(f"{landing_dir.rstrip('/')}/*/*.parquet"))
    (landed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def _exact_total(column: str):
    return F.coalesce(F.sum(column), F.lit(0)).cast("double")


def run_silver_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                      files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Append clean purchase lines to the silver state at ``out_dir`` as files
    land; returns the silver table."""
    state = IncrementalPurchases(spark, out_dir)
    merge_landed(spark, landing_dir, state, checkpoint, files_per_batch)
    return state.table()


def run_revenue_day_country_stream(spark: SparkSession, landing_dir: str, clients: DataFrame,
                                   out_dir: str, checkpoint: str,
                                   files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Revenue per day and country; a purchase counts on its own date however
    late it lands.  Purchases are summed per day and customer before they meet
    the clean customers, so a customer with very many purchases is one row a day."""
    def per_customer_day(lines: DataFrame) -> DataFrame:
        dated = lines.where(F.col("date_achat").isNotNull() & F.col("id_client").isNotNull())
        return dated.groupBy("date_achat", "id_client").agg(F.sum("montant").alias("total"))

    state = IncrementalTotals(spark, out_dir, per_customer_day, ("id_client", "date_achat", "montant"))
    merge_landed(spark, landing_dir, state, checkpoint, files_per_batch)
    days = state.partials().groupBy("date_achat", "id_client").agg(F.sum("total").alias("total"))
    return (days.join(clients.where(F.col("pays").isNotNull()).select("id_client", "pays"), "id_client")
            .groupBy("date_achat", "pays").agg(_exact_total("total").alias("chiffre_affaires"))
            .select(period_label(F.col("date_achat"), "day").alias("jour"), "pays", "chiffre_affaires"))


def run_distribution_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                            files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """One-row purchase summary: count, total, min and max amount."""
    state = IncrementalTotals(spark, out_dir, lambda lines: lines.agg(
        F.count(F.lit(1)).alias("n"), F.sum("montant").alias("total"),
        F.min("montant").alias("low"), F.max("montant").alias("high")), ("montant",))
    merge_landed(spark, landing_dir, state, checkpoint, files_per_batch)
    return state.partials().agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_ventes"),
        _exact_total("total").alias("total_chiffre_affaires"),
        F.min("low").cast("double").alias("min_depense"), F.max("high").cast("double").alias("max_depense"))


def run_late_lines_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Per landing day (UTC): clean lines that first landed then, lines landed
    more than 35 days after their purchase date, and the largest delay."""
    delay = F.datediff(F.to_date("landed_at"), F.col("date_achat"))
    state = IncrementalTotals(spark, out_dir, lambda lines: lines.groupBy(
        F.to_date("landed_at").alias("jour_arrivee")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(delay > LATE_AFTER_DAYS, True)).alias("late"),
        F.max(delay).alias("longest")), ("date_achat",))
    merge_landed(spark, landing_dir, state, checkpoint, files_per_batch)
    return state.partials().groupBy("jour_arrivee").agg(
        F.sum("n").alias("nb_lignes"), F.sum("late").alias("nb_tardives"), F.max("longest").alias("retard_max"))


def run_monthly_on_time_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                               files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Per purchase month: revenue of lines landed before the first day of
    the second following month, and the count of lines landed after it.

    That day closes a month: lines that land later only raise the count, and no
    running total has to stay open for them."""
    month = F.trunc("date_achat", "month")
    on_time = F.col("landed_at") < F.add_months(month, 2).cast("timestamp_ntz")
    state = IncrementalTotals(spark, out_dir, lambda lines: lines.where(F.col("date_achat").isNotNull())
                              .groupBy(month.alias("month")).agg(
        F.sum(F.when(on_time, F.col("montant"))).alias("total"), F.count(F.when(~on_time, True)).alias("late")),
        ("date_achat", "montant"))
    merge_landed(spark, landing_dir, state, checkpoint, files_per_batch)
    return (state.partials().groupBy("month")
            .agg(_exact_total("total").alias("chiffre_affaires"), F.sum("late").alias("nb_tardives"))
            .select(period_label(F.col("month"), "month").alias("mois"), "chiffre_affaires", "nb_tardives"))
