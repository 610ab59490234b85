"""Customer identity groups: ids linked through shared e-mail addresses.

Every id is linked to the smallest id of each of its addresses, which connects
the same ids as linking all users of an address with each other, without
forming those pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.operators.components import connected_components
from comptoir.session import materialize


def email_key(c):
    """Address compared without case or surrounding spaces."""
    return F.lower(F.trim(c))


def customer_identity_groups(candidates: DataFrame) -> DataFrame:
    """One row per customer id: ``groupe`` is the smallest id linked to it
    through shared addresses, ``taille`` the number of ids in that group."""
    uses = materialize(
        candidates.select("id_client", email_key(F.col("email")).alias("_k")).distinct(), "identity-uses")
    first = uses.groupBy("_k").agg(F.min("id_client").alias("_first"))
    parts = connected_components(uses.join(first, "_k"), "id_client", "_first")
    labels = (uses.select("id_client").distinct().join(parts, F.col("id_client") == F.col("node"), "left")
              .select("id_client", F.coalesce("component", "id_client").alias("groupe")))
    sizes = labels.groupBy("groupe").agg(F.count(F.lit(1)).alias("taille"))
    return labels.join(sizes, "groupe", "inner").select("id_client", "groupe", "taille")
