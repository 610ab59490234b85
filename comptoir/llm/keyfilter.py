"""A cheap filter before a join on hashed keys.

A join shuffles all rows of both sides.  Where few rows of a large side find a
partner, most of the others can be dropped where they are read: the keys of the
small side set bits in a bitmap of fixed size, which every task gets.  Different keys
can share a bit, so the join still decides; the more keys there are, the more
rows pass for nothing, and none is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size of the bitmap.  It is stored as rows of 64 bits, a million at most.
KEY_BITS = 1 << 26


def likely_among(rows: DataFrame, key: Column, keys: DataFrame, other: Column) -> DataFrame:
    """The ``rows`` whose hash ``key`` may be one of the hashes ``other`` of ``keys``."""
    bit = F.pmod(other, F.lit(KEY_BITS))
    words = (keys.select(F.shiftright(bit, 6).alias("_word"), F.pmod(bit, F.lit(64)).cast("int").alias("_place"))
             .groupBy("_word").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_place"))).alias("_bits")))
    own = F.pmod(key, F.lit(KEY_BITS))
    found = rows.withColumn("_bit", own).join(F.broadcast(words), F.shiftright("_bit", 6) == F.col("_word"))
    is_set = F.call_function("shiftright", F.col("_bits"), F.pmod("_bit", F.lit(64)).cast("int")).bitwiseAND(F.lit(1)) == 1
    return found.where(is_set).select(*rows.columns)
