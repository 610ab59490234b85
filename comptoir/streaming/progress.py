"""How far each purchase file has landed, from the stream of landed lines.

A file can land cut short, whole, several times, late, or several times in
one micro-batch.  What came is kept as one bitmap of line numbers per file and
landing time.  Bitmaps are merged by OR, which forgives repeats: a micro-batch that
is replayed after a stop adds nothing, so no record of finished batches is needed, and
nothing has to be forgotten or dropped for being late.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.streaming.purchases import FILES_PER_BATCH, LANDED_PURCHASE_SCHEMA

ARRIVALS = "src_file string, landed_at timestamp_ntz, part long, lines binary"


def arrivals(lines: DataFrame) -> DataFrame:
    """Landed lines as bitmaps of their line numbers.  A bitmap holds 32,768 numbers;
    longer files take several ``part`` s."""
    return lines.groupBy("src_file", "landed_at", F.bitmap_bucket_number("src_line").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("src_line")).alias("lines"))


def landing_progress(arrived: DataFrame, listing: DataFrame) -> DataFrame:
    """Per uploaded purchase file of the object-store ``listing``: lines expected and
    received, number of landings, and the landing time that made it complete."""
    merged = arrived.groupBy("src_file", "part", "landed_at").agg(F.bitmap_or_agg("lines").alias("lines"))
    in_part = Window.partitionBy("src_file", "part").orderBy("landed_at")
    so_far = merged.withColumn("seen", F.bitmap_count(F.bitmap_or_agg("lines").over(
        in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    new = so_far.withColumn("new", F.col("seen") - F.coalesce(F.lag("seen").over(in_part), F.lit(0)))
    landings = new.groupBy("src_file", "landed_at").agg(F.sum("new").alias("new"))
    landings = landings.withColumn("total", F.sum("new").over(Window.partitionBy("src_file").orderBy("landed_at")))
    wanted = listing.where((F.col("bucket") == "sources") & (F.col("table_name") == "achats")).select(
        "object_name", (F.col("n_lines") - 1).alias("lignes_attendues"))
    joined = wanted.join(landings, F.col("object_name") == F.col("src_file"), "left")
    return joined.groupBy("object_name", "lignes_attendues").agg(
        F.coalesce(F.max("total"), F.lit(0)).cast("bigint").alias("lignes_recues"), F.count("landed_at").alias("nb_arrivees"),
        F.min(F.when(F.col("total") >= F.col("lignes_attendues"), F.col("landed_at"))).alias("complet_le"))


def run_landing_progress_stream(spark: SparkSession, landing_dir: str, listing: DataFrame, out_dir: str,
                                checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Take in all files under ``landing_dir`` that the stream has not read yet;
    returns the progress of every uploaded purchase file."""
    def keep(batch: DataFrame, batch_id: int) -> None:
        arrivals(batch).write.parquet(f"{out_dir}/batch={batch_id}/attempt={uuid.uuid4().hex}")

    landed = (spark.readStream.schema(LANDED_PURCHASE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(f"{landing_dir.rstrip('/')}/*/*.parquet"))
    (landed.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return landing_progress(spark.read.schema(ARRIVALS).parquet(out_dir), listing)
