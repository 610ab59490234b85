"""Connected components of a graph given as a table of links.

Every round rewires the links so that nodes hang closer to the smallest node
of their component: first each node passes its larger neighbours on to the
smallest one it knows ("large star"), then its smaller ones ("small star").
The number of rounds grows with the logarithm of the longest chain, and the
number of links never exceeds the input's plus one per node.  All steps are
joins and grouped minima, so a node linked to a third of all others is reduced
before the shuffle, and no pairs of its neighbours are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.session import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(``node``, ``component``) for each node with a link to another one.

    ``component`` is the smallest node reachable, itself included.  Links have
    no direction; repeated ones, those of a node with itself and those with a
    null end are ignored.
    """
    pairs = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    pairs, before = materialize(pairs, "components"), None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == before:
            return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
                pairs.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
        before = state
        around = pairs.unionByName(pairs.select(F.col("hi").alias("lo"), F.col("lo").alias("hi")))
        least = around.groupBy("lo").agg(F.least(F.min("hi"), F.first("lo")).alias("least"))
        up = (pairs.join(least, "lo").select("hi", F.col("least").alias("lo")).distinct())
        least = up.groupBy("hi").agg(F.min("lo").alias("least"))
        down = (up.join(least, "hi").where(F.col("lo") != F.col("least"))
                .select(F.col("lo").alias("hi"), F.col("least").alias("lo")))
        pairs = materialize(down.unionByName(least.withColumnRenamed("least", "lo")).distinct(), "components")
