"""Data-quality reports over the silver tables: unknown customers, purchases
before sign-up, reused purchase ids, shared addresses and amount outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.text import product_key
from comptoir.session import materialize
from comptoir.operators.cleaning import (CLIENT_CANDIDATES_SQL, LINE_KEY, SILVER_ACHATS_SQL,
                                         SILVER_CLIENTS_SQL)

ORPHAN_COLUMNS = ("src_file", "src_line", "id_achat", "id_client", "date_achat", "montant")


def orphan_purchases(achats: DataFrame, clients: DataFrame) -> DataFrame:
    """Purchases whose customer id is null or matches no clean customer.

    A left anti join keeps null keys, since null never matches.  A hot
    customer's partition is split by adaptive skew-join handling.
    """
    return (achats.join(clients.select("id_client"), "id_client", "left_anti")
            .select(*ORPHAN_COLUMNS))


def purchases_before_signup(achats: DataFrame, clients: DataFrame) -> DataFrame:
    """Purchases dated strictly before their customer's sign-up date.

    Purchase rows are the output, so they are joined as they are; a hot
    customer's partition is split by adaptive skew-join handling.
    """
    signups = clients.where(F.col("date_inscription").isNotNull()).select(
        "id_client", "date_inscription")
    dated = achats.where(F.col("date_achat").isNotNull() & F.col("id_client").isNotNull())
    return (dated.join(signups, "id_client", "inner")
            .where(F.col("date_achat") < F.col("date_inscription"))
            .select("src_file", "src_line", "id_achat", "id_client", "date_achat",
                    "date_inscription",
                    F.datediff("date_inscription", "date_achat").alias("jours_avant")))


def duplicate_purchase_ids(achats: DataFrame) -> DataFrame:
    """Purchase ids on two or more lines, and whether those lines agree.

    Struct ordering is total and treats null as equal to null, so the lines
    agree exactly when the smallest and largest value struct are equal.
    Both are map-side aggregates, safe for an id reused many times.
    """
    values = F.struct("id_client", "date_achat", "montant", "produit")
    return (achats.groupBy("id_achat")
            .agg(F.count(F.lit(1)).alias("nb_lignes"), F.min(values).alias("_lo"),
                 F.max(values).alias("_hi"))
            .where(F.col("nb_lignes") >= 2)
            .select("id_achat", "nb_lignes",
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("identiques")))


def shared_emails(candidates: DataFrame) -> DataFrame:
    """Addresses carried by two or more customer ids before de-duplication.

    ``candidates`` are customer lines with a parsed id and an e-mail.  Lines
    are first counted per (address, id), so an address used on very many
    lines is reduced map-side before the per-address count.
    """
    lines = candidates.select(*LINE_KEY, "email", "id_client").dropDuplicates(list(LINE_KEY))
    per_id = lines.groupBy("email", "id_client").agg(F.count(F.lit(1)).alias("_n"))
    return (per_id.groupBy("email")
            .agg(F.count(F.lit(1)).alias("nb_ids"), F.sum("_n").alias("nb_lignes"))
            .where(F.col("nb_ids") >= 2))


def amount_outliers(achats: DataFrame) -> DataFrame:
    """Purchases whose amount lies more than three interquartile ranges
    outside the nearest-rank quartiles of their product.

    ``percentile_disc`` keeps one count per distinct amount and merges those
    counts map-side, so a product holding a third of the purchases is not
    sorted in one task.  The per-product quartile table is joined back on the
    product key; adaptive execution broadcasts it when it is small.
    """
    # The keyed rows feed both sides of the join; writing them once runs the
    # cleaning and the Python normalisation once instead of twice.
    keyed = materialize(
        achats.where(F.col("montant").isNotNull() & F.col("produit").isNotNull())
        .select(*LINE_KEY, product_key(F.col("produit")).alias("produit_cle"), "montant"),
        "amount-outliers-keyed")
    # Compared as decimals: an amount exactly on a limit is not an outlier.
    quartiles = keyed.groupBy("produit_cle").agg(*[
        F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY montant)").cast("decimal(18,2)").alias(name)
        for name, share in (("q1", 0.25), ("q3", 0.75))])
    joined = keyed.join(quartiles, "produit_cle", "inner")
    iqr = F.col("q3") - F.col("q1")
    return (joined.where((F.col("montant") < F.col("q1") - 3 * iqr)
                         | (F.col("montant") > F.col("q3") + 3 * iqr))
            .select(*LINE_KEY, "produit_cle", "montant",
                    "q1", "q3"))


# --- expected-result SQL -------------------------------------------------------------

ORPHAN_PURCHASES_SQL = f"""
SELECT src_file, src_line, id_achat, id_client, date_achat, montant
FROM ({SILVER_ACHATS_SQL}) sa
WHERE id_client IS NULL
   OR id_client NOT IN (SELECT id_client FROM ({SILVER_CLIENTS_SQL}) sc)"""

PURCHASES_BEFORE_SIGNUP_SQL = f"""
SELECT sa.src_file, sa.src_line, sa.id_achat, sa.id_client, sa.date_achat, sc.date_inscription,
       CAST(sc.date_inscription - sa.date_achat AS INTEGER) AS jours_avant
FROM ({SILVER_ACHATS_SQL}) sa JOIN ({SILVER_CLIENTS_SQL}) sc ON sa.id_client = sc.id_client
WHERE sa.date_achat < sc.date_inscription"""

DUPLICATE_PURCHASE_IDS_SQL = f"""
SELECT id_achat, COUNT(*) AS nb_lignes,
       COUNT(DISTINCT (id_client, date_achat, montant, produit)) = 1 AS identiques
FROM ({SILVER_ACHATS_SQL}) sa GROUP BY id_achat HAVING COUNT(*) >= 2"""

SHARED_EMAILS_SQL = f"""
SELECT email, COUNT(DISTINCT id_client) AS nb_ids,
       COUNT(DISTINCT (src_file, src_line)) AS nb_lignes
FROM ({CLIENT_CANDIDATES_SQL}) c GROUP BY email HAVING COUNT(DISTINCT id_client) >= 2"""

AMOUNT_OUTLIERS_SQL = f"""
WITH k AS (SELECT src_file, src_line, lower(nfc_normalize(trim(produit))) AS produit_cle, montant
           FROM ({SILVER_ACHATS_SQL}) sa WHERE montant IS NOT NULL AND produit IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY produit_cle ORDER BY montant) AS pos,
             COUNT(*) OVER (PARTITION BY produit_cle) AS n FROM k),
qs AS (SELECT produit_cle,
              MIN(CASE WHEN pos = CAST(ceil(0.25 * n) AS BIGINT) THEN montant END) AS q1,
              MIN(CASE WHEN pos = CAST(ceil(0.75 * n) AS BIGINT) THEN montant END) AS q3
       FROM r GROUP BY produit_cle)
SELECT k.src_file, k.src_line, k.produit_cle, k.montant, qs.q1, qs.q3
FROM k JOIN qs USING (produit_cle)
WHERE k.montant < qs.q1 - 3 * (qs.q3 - qs.q1) OR k.montant > qs.q3 + 3 * (qs.q3 - qs.q1)"""
