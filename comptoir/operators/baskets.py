"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.text import product_key
from comptoir.operators.cleaning import SILVER_ACHATS_SQL
from comptoir.session import materialize


def products_bought_together(achats: DataFrame, least_percent: int = 1) -> DataFrame:
    """Pairs of products that at least ``least_percent`` of all buyers bought both
    of, on any dates, whatever the spelling of their names.

    ``lift`` is how much more often than by chance the same customers buy both.

    A pair can't be bought by more customers than either product, so rare products are
    left out before pairs are formed.  That bounds the pairs per customer: few
    products can each have a given share of the buyers.
    """
    sold = achats.where(F.col("id_client").isNotNull() & F.col("produit").isNotNull())
    # Names are few next to purchases: only distinct ones are normalised.
    names = sold.select("id_client", "produit").distinct()
    bought = materialize(names.select("id_client", product_key(F.col("produit")).alias("cle")).distinct(), "baskets")
    buyers = bought.select(F.count_distinct("id_client")).scalar()
    popular = bought.groupBy("cle").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") * 100 >= buyers * least_percent)
    kept = bought.join(popular, "cle")
    a, b = (kept.select("id_client", F.col("cle").alias(f"produit_{side}"), F.col("n").alias(f"n_{side}")) for side in "ab")
    pairs = (a.join(b, "id_client").where(F.col("produit_a") < F.col("produit_b"))
             .groupBy("produit_a", "produit_b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("nb_clients"))
             .withColumn("n", buyers).where(F.col("nb_clients") * 100 >= F.col("n") * least_percent))
    chance = F.col("n_a").cast("double") * F.col("n_b")
    return pairs.select("produit_a", "produit_b", "nb_clients", (F.col("nb_clients").cast("double") * F.col("n") / chance).alias("lift"))


# --- expected-result SQL -------------------------------------------------------------

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH k AS (SELECT DISTINCT id_client, lower(nfc_normalize(trim(produit))) AS cle FROM ({SILVER_ACHATS_SQL}) s
           WHERE id_client IS NOT NULL AND produit IS NOT NULL),
n AS (SELECT COUNT(DISTINCT id_client) AS n FROM k), p AS (SELECT cle, COUNT(*) AS c FROM k GROUP BY cle),
t AS (SELECT a.cle AS produit_a, b.cle AS produit_b, COUNT(*) AS nb_clients
      FROM k a JOIN k b ON a.id_client = b.id_client AND a.cle < b.cle GROUP BY ALL)
SELECT produit_a, produit_b, nb_clients, CAST(nb_clients AS DOUBLE) * n / (CAST(pa.c AS DOUBLE) * pb.c) AS lift
FROM t JOIN p pa ON pa.cle = produit_a JOIN p pb ON pb.cle = produit_b, n WHERE 100 * nb_clients >= n"""
