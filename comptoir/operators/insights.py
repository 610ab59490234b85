"""Business analyses on top of the silver tables and the revenue tables:
customer spend, top customers, country league tables and shares, sign-up
cohorts, linear revenue trends and approximate dashboard aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.dates import month_index, period_label
from comptoir.operators import sqltext as q
from comptoir.operators.cleaning import SILVER_ACHATS_SQL, SILVER_CLIENTS_SQL
from comptoir.operators.revenue import CA_BY_MONTH_COUNTRY_SQL, SILVER_CTE_SQL

TREND_ORIGIN_MONTH = "2023-01"  # month 0 of the trend's time axis
TREND_HORIZON = 3  # months forecast past the latest month present


def _zero():
    return F.lit(0).cast("decimal(28,2)")


def customer_spend_summary(achats: DataFrame, clients: DataFrame) -> DataFrame:
    """Per clean customer: purchase count, total spend, first and last date.

    Purchases are aggregated per customer map-side before the join, so the
    join sees one row per customer however skewed the purchases are.
    """
    per_customer = (achats.where(F.col("id_client").isNotNull()).groupBy("id_client")
                    .agg(F.count(F.lit(1)).alias("nb_achats"), F.sum("montant").alias("_spend"),
                         F.min("date_achat").alias("premier_achat"),
                         F.max("date_achat").alias("dernier_achat")))
    joined = clients.select("id_client", "pays").join(per_customer, "id_client", "left")
    return joined.select(
        "id_client", "pays",
        F.coalesce(F.col("nb_achats"), F.lit(0).cast("bigint")).alias("nb_achats"),
        F.coalesce(F.col("_spend"), _zero()).cast("double").alias("depense_totale"),
        "premier_achat", "dernier_achat")


def top_customers_by_revenue(achats: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customer ids with the highest total amount, ranked.

    Ties go to the smaller id.  ``orderBy(...).limit(n)`` runs as a per-task
    top-n followed by one merge of at most ``n`` rows per task.
    """
    per_customer = (achats.where(F.col("id_client").isNotNull()).groupBy("id_client")
                    .agg(F.coalesce(F.sum("montant"), _zero()).alias("_ca"),
                         F.count(F.lit(1)).alias("nb_achats")))
    top = per_customer.orderBy(F.desc("_ca"), F.asc("id_client")).limit(n)
    w = Window.orderBy(F.desc("_ca"), F.asc("id_client"))
    return top.select(F.row_number().over(w).alias("rang"), "id_client",
                      F.col("_ca").cast("double").alias("chiffre_affaires"), "nb_achats")


def country_rank_by_month(month_country: DataFrame) -> DataFrame:
    """Rank countries by revenue within each month (ties by country name)."""
    w = Window.partitionBy("mois").orderBy(F.desc("chiffre_affaires"), F.asc("pays"))
    return month_country.withColumn("rang", F.row_number().over(w))


def country_revenue_share(year_country_exact: DataFrame) -> DataFrame:
    """Each country's share of its year's revenue.

    ``year_country_exact`` has ``annee``, ``pays`` and the exact decimal
    revenue ``_ca``; the yearly total is an exact sum too.
    """
    w = Window.partitionBy("annee")
    total = F.sum("_ca").over(w)
    return year_country_exact.select(
        "annee", "pays", F.col("_ca").cast("double").alias("chiffre_affaires"),
        F.try_divide(F.col("_ca").cast("double"), total.cast("double")).alias("part"))


def signup_cohort_revenue(achats: DataFrame, clients: DataFrame) -> DataFrame:
    """Active buyers and revenue per (sign-up month, purchase month).

    Purchases are reduced to one row per (customer, purchase month) before
    the join; each such row then counts one active customer in its cohort.
    """
    per_customer_month = (
        achats.where(F.col("date_achat").isNotNull() & F.col("id_client").isNotNull())
        .groupBy("id_client", F.trunc("date_achat", "month").alias("_mois"))
        .agg(F.sum("montant").alias("_ca")))
    signups = clients.where(F.col("date_inscription").isNotNull()).select(
        "id_client", F.trunc("date_inscription", "month").alias("_cohorte"))
    joined = per_customer_month.join(signups, "id_client", "inner")
    agg = joined.groupBy("_cohorte", "_mois").agg(
        F.count(F.lit(1)).alias("nb_clients_actifs"),
        F.coalesce(F.sum("_ca"), _zero()).alias("_ca"))
    return agg.select(
        period_label(F.col("_cohorte"), "month").alias("cohorte"),
        period_label(F.col("_mois"), "month").alias("mois"),
        (month_index(F.col("_mois")) - month_index(F.col("_cohorte"))).cast("int").alias(
            "ecart_mois"),
        "nb_clients_actifs",
        F.col("_ca").cast("double").alias("chiffre_affaires"))


def monthly_revenue_trend(month_country_exact: DataFrame) -> DataFrame:
    """Least-squares line per country through its monthly revenue, and the
    forecast for the three months after the latest month present.

    ``month_country_exact`` has ``_start`` (first day of the month), ``pays``
    and the exact revenue ``_ca``.  The fit needs only five sums per country,
    computed exactly (integers and decimals) and combined in double at the end.
    """
    origin_year, origin_month = (int(x) for x in TREND_ORIGIN_MONTH.split("-"))
    t = (month_index(F.col("_start")) - (origin_year * 12 + origin_month - 1)).cast("bigint")
    pts = month_country_exact.select("pays", t.alias("t"), F.col("_ca").alias("y"))
    sums = pts.groupBy("pays").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum(F.col("t") * F.col("t")).alias(
            "stt"),
        F.sum("y").alias("sy"), F.sum(F.col("y") * F.col("t").cast("decimal(20,0)")).alias("sty"))
    denom = (F.col("n") * F.col("stt") - F.col("st") * F.col("st")).cast("double")
    numer = (F.col("n").cast("decimal(20,0)") * F.col("sty")
             - F.col("st").cast("decimal(20,0)") * F.col("sy")).cast("double")
    slope = numer / denom
    fitted = sums.where(F.col("n") >= 2).select(
        "pays", slope.alias("b"),
        ((F.col("sy").cast("double") - slope * F.col("st").cast("double"))
         / F.col("n").cast("double")).alias("a"))
    latest = month_country_exact.select(F.max("_start")).scalar()
    horizon = F.explode(F.sequence(F.lit(1), F.lit(TREND_HORIZON))).alias("h")
    ahead = fitted.select("pays", "a", "b", horizon)
    month = F.add_months(latest, F.col("h"))
    tt = (month_index(month) - (origin_year * 12 + origin_month - 1)).cast("double")
    return ahead.select("pays", period_label(month, "month").alias("mois"),
                        (F.col("a") + F.col("b") * tt).alias("prevision"),
                        F.col("b").alias("pente"))


def approx_buyers_by_month_country(achats: DataFrame, clients: DataFrame,
                                   rsd: float | None = None) -> DataFrame:
    """Distinct buying customers per (month, country), for dashboards.

    Purchases are first reduced to distinct (month, customer) pairs, map-side
    and then by one shuffle; this takes the heavy customer down to one row
    per month before the join to customers, which the country needs anyway.
    Once pairs are distinct, counting them per group is exact and cheaper
    than merging sketches, so that is the default.  With ``rsd`` the count
    is a HyperLogLog++ estimate of that relative standard deviation instead.
    """
    pairs = (achats.where(F.col("date_achat").isNotNull() & F.col("id_client").isNotNull())
             .select(F.trunc("date_achat", "month").alias("_start"), "id_client").distinct())
    joined = pairs.join(clients.select("id_client", "pays"), "id_client", "inner").where(
        F.col("pays").isNotNull())
    count = (F.count(F.lit(1)) if rsd is None
             else F.approx_count_distinct("id_client", rsd))
    agg = joined.groupBy("_start", "pays").agg(count.alias("_n"))
    return agg.select(period_label(F.col("_start"), "month").alias("mois"), "pays",
                      F.col("_n").cast("double").alias("nb_acheteurs"))


def approx_amount_percentiles(achats: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per year.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges summaries map-side; ``accuracy`` bounds the rank error to
    ``n / accuracy``.
    """
    rows = achats.where(F.col("date_achat").isNotNull() & F.col("montant").isNotNull())
    agg = rows.groupBy(F.trunc("date_achat", "year").alias("_start")).agg(
        F.count(F.lit(1)).alias("nb"),
        F.percentile_approx(F.col("montant").cast("double"), [0.5, 0.9, 0.99], accuracy).alias(
            "_p"))
    return agg.select(period_label(F.col("_start"), "year").alias("annee"), "nb",
                      F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
                      F.col("_p")[2].alias("p99"))


def approx_heavy_buyers(achats: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Customer ids holding at least ``threshold`` of all purchase lines.

    Lines are counted per id with a map-side aggregate, so the heavy ids are
    reduced before the shuffle; the total is a scalar subquery.  Shares are
    exact, which meets any tolerance asked of an estimate.
    """
    with_id = achats.where(F.col("id_client").isNotNull())
    total = with_id.select(F.count(F.lit(1))).scalar()
    per_id = with_id.groupBy("id_client").agg(F.count(F.lit(1)).alias("_n"))
    share = F.col("_n").cast("double") / total.cast("double")
    return per_id.select("id_client", share.alias("part")).where(F.col("part") >= threshold)


# --- expected-result SQL -------------------------------------------------------------

CUSTOMER_SPEND_SUMMARY_SQL = f"""
SELECT sc.id_client, sc.pays, COUNT(sa.id_client) AS nb_achats,
       CAST(COALESCE(SUM(sa.montant), 0) AS DOUBLE) AS depense_totale,
       MIN(sa.date_achat) AS premier_achat, MAX(sa.date_achat) AS dernier_achat
FROM ({SILVER_CLIENTS_SQL}) sc LEFT JOIN ({SILVER_ACHATS_SQL}) sa ON sa.id_client = sc.id_client
GROUP BY sc.id_client, sc.pays"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ca DESC, id_client) AS INTEGER) AS rang, id_client,
       CAST(ca AS DOUBLE) AS chiffre_affaires, nb_achats
FROM (SELECT id_client, COALESCE(SUM(montant), 0) AS ca, COUNT(*) AS nb_achats
      FROM ({SILVER_ACHATS_SQL}) sa WHERE id_client IS NOT NULL GROUP BY id_client) t
ORDER BY ca DESC, id_client LIMIT 100"""

COUNTRY_RANK_BY_MONTH_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY mois ORDER BY chiffre_affaires DESC, pays)
          AS INTEGER) AS rang
FROM ({CA_BY_MONTH_COUNTRY_SQL}) m"""

COUNTRY_REVENUE_SHARE_SQL = SILVER_CTE_SQL + f"""
, yc AS (SELECT {q.label('date_achat', 'year')} AS annee, pays, COALESCE(SUM(montant), 0) AS ca
         FROM awc WHERE date_achat IS NOT NULL AND pays IS NOT NULL GROUP BY 1, 2)
SELECT annee, pays, CAST(ca AS DOUBLE) AS chiffre_affaires,
       CAST(ca AS DOUBLE) / NULLIF(CAST(SUM(ca) OVER (PARTITION BY annee) AS DOUBLE), 0) AS part
FROM yc"""

SIGNUP_COHORT_REVENUE_SQL = f"""
SELECT strftime(sc.date_inscription, '%Y-%m') AS cohorte, strftime(sa.date_achat, '%Y-%m') AS mois,
       CAST((year(sa.date_achat) * 12 + month(sa.date_achat))
            - (year(sc.date_inscription) * 12 + month(sc.date_inscription)) AS INTEGER)
           AS ecart_mois,
       COUNT(DISTINCT sa.id_client) AS nb_clients_actifs,
       CAST(COALESCE(SUM(sa.montant), 0) AS DOUBLE) AS chiffre_affaires
FROM ({SILVER_ACHATS_SQL}) sa JOIN ({SILVER_CLIENTS_SQL}) sc ON sa.id_client = sc.id_client
WHERE sa.date_achat IS NOT NULL AND sc.date_inscription IS NOT NULL
GROUP BY 1, 2, 3"""

MONTHLY_REVENUE_TREND_SQL = SILVER_CTE_SQL + f"""
, mc AS (SELECT date_trunc('month', date_achat) AS m, pays, COALESCE(SUM(montant), 0) AS y
         FROM awc WHERE date_achat IS NOT NULL AND pays IS NOT NULL GROUP BY 1, 2),
pts AS (SELECT pays, CAST((year(m) * 12 + month(m)) - (2023 * 12 + 1) AS BIGINT) AS t, y FROM mc),
s AS (SELECT pays, COUNT(*) AS n, SUM(t) AS st, SUM(t * t) AS stt, SUM(y) AS sy,
             SUM(y * t) AS sty FROM pts GROUP BY pays HAVING COUNT(*) >= 2),
f AS (SELECT pays, CAST(n * sty - st * sy AS DOUBLE) / CAST(n * stt - st * st AS DOUBLE) AS b,
             n, st, sy FROM s),
fa AS (SELECT pays, b, (CAST(sy AS DOUBLE) - b * CAST(st AS DOUBLE)) / CAST(n AS DOUBLE) AS a
       FROM f),
latest AS (SELECT MAX(m) AS lm FROM mc)
SELECT pays, strftime(lm + to_months(h), '%Y-%m') AS mois,
       a + b * CAST((year(lm + to_months(h)) * 12 + month(lm + to_months(h)))
                    - (2023 * 12 + 1) AS DOUBLE) AS prevision,
       b AS pente
FROM fa, latest, range(1, 4) r(h)"""

APPROX_BUYERS_EXACT_SQL = SILVER_CTE_SQL + f"""
SELECT {q.label('date_achat', 'month')} AS mois, pays,
       CAST(COUNT(DISTINCT id_client) AS DOUBLE) AS nb_acheteurs
FROM awc WHERE date_achat IS NOT NULL AND id_client IS NOT NULL AND pays IS NOT NULL
GROUP BY 1, 2"""
