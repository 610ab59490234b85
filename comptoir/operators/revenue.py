"""Revenue: the purchase-to-country join, the shared day-by-country
aggregate, the period and period-by-country tables and the global summary.

Scale notes.  Purchases are the fact table and one customer can hold a large
share of them, so a join of raw purchase rows with customers would send that
customer's rows to one task.  Revenue tables therefore aggregate purchases
per (period, customer) first, map-side, and join the much smaller result;
the hot customer contributes one row per period.  Revenue per period alone
needs no join at all: silver customer ids are unique, so the left join never
repeats or drops a purchase.  Sums are exact ``decimal`` sums, cast to double
last, so they do not depend on row order or partitioning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.dates import GRAINS, REVENUE_PERIOD_COLUMN, period_label, period_start
from comptoir.operators import sqltext as q
from comptoir.operators.cleaning import (CLIENT_LINES_SQL, PARSED_PURCHASES_SQL, SILVER_ACHATS_COLUMNS,
                                         SILVER_ACHATS_SQL, SILVER_CLIENTS_SQL)



def _zero():
    return F.lit(0).cast("decimal(28,2)")


def achats_with_country(achats: DataFrame, clients: DataFrame) -> DataFrame:
    """Each purchase with its customer's country (null when unknown).

    Every purchase row is kept, so this join cannot be pre-aggregated.  Spark
    broadcasts the customer side when its measured size allows; otherwise the
    sort-merge join's partition of a hot customer is split by adaptive
    execution's skew handling (``spark.sql.adaptive.skewJoin.enabled``) into
    several tasks that each read a slice of it against the one customer row.
    """
    countries = clients.select("id_client", "pays")
    return achats.join(countries, "id_client", "left").select(*SILVER_ACHATS_COLUMNS, "pays")


def _exact_sum(c: str = "montant"):
    return F.coalesce(F.sum(c), _zero())


def revenue_day_country(achats: DataFrame, clients: DataFrame) -> DataFrame:
    """Exact revenue per (day, country), purchases without a country kept
    under a null country.  Every revenue table can be rolled up from it."""
    per_customer_day = (
        achats.where(F.col("date_achat").isNotNull())
        .groupBy("date_achat", "id_client")
        .agg(F.sum("montant").alias("_ca"), F.count(F.lit(1)).alias("_n"),
             F.count("montant").alias("_nm")))
    joined = per_customer_day.join(clients.select("id_client", "pays"), "id_client", "left")
    return joined.groupBy(F.col("date_achat").alias("jour"), "pays").agg(
        F.coalesce(F.sum("_ca"), _zero()).cast("decimal(28,2)").alias("chiffre_affaires"),
        F.sum("_n").alias("nb_achats"),
        F.sum("_nm").alias("nb_montants"))


def revenue_by_period(achats: DataFrame, grain: str) -> DataFrame:
    """Revenue per period of ``grain``, purchases without a customer included."""
    start = period_start(F.col("date_achat"), grain)
    agg = (achats.where(F.col("date_achat").isNotNull())
           .groupBy(start.alias("_start")).agg(_exact_sum().alias("_ca")))
    return agg.select(period_label(F.col("_start"), grain).alias(REVENUE_PERIOD_COLUMN[grain]),
                      F.col("_ca").cast("double").alias("chiffre_affaires"))


def revenue_by_period_country_exact(achats: DataFrame, clients: DataFrame,
                                    grain: str) -> DataFrame:
    """Exact decimal revenue ``_ca`` per period start ``_start`` and country;
    purchases with no known country drop out."""
    start = period_start(F.col("date_achat"), grain)
    per_customer = (achats.where(F.col("date_achat").isNotNull() & F.col("id_client").isNotNull())
                    .groupBy(start.alias("_start"), "id_client")
                    .agg(F.sum("montant").alias("_ca")))
    joined = per_customer.join(clients.select("id_client", "pays"), "id_client", "inner")
    return (joined.where(F.col("pays").isNotNull())
            .groupBy("_start", "pays").agg(F.coalesce(F.sum("_ca"), _zero()).alias("_ca")))


def revenue_by_period_country(achats: DataFrame, clients: DataFrame, grain: str) -> DataFrame:
    """Revenue per period of ``grain`` and customer country; purchases with no
    known country drop out."""
    agg = revenue_by_period_country_exact(achats, clients, grain)
    return agg.select(period_label(F.col("_start"), grain).alias(REVENUE_PERIOD_COLUMN[grain]),
                      "pays", F.col("_ca").cast("double").alias("chiffre_affaires"))


def rollup_exact(base: DataFrame, grain: str, by_country: bool) -> DataFrame:
    """Exact decimal revenue per period (and country) from the day-by-country
    aggregate, keyed by the period's first day ``_start``."""
    df = base.where(F.col("pays").isNotNull()) if by_country else base
    keys = [period_start(F.col("jour"), grain).alias("_start")] + (["pays"] if by_country else [])
    return df.groupBy(*keys).agg(F.sum("chiffre_affaires").alias("_ca"))


def rollup_revenue(base: DataFrame, grain: str, by_country: bool) -> DataFrame:
    """A revenue table of ``grain`` rolled up from the day-by-country aggregate."""
    exact = rollup_exact(base, grain, by_country)
    return exact.select(period_label(F.col("_start"), grain).alias(REVENUE_PERIOD_COLUMN[grain]),
                        *(["pays"] if by_country else []),
                        F.col("_ca").cast("double").alias("chiffre_affaires"))


def distribution_global(achats: DataFrame) -> DataFrame:
    """One row: purchase count, exact total, smallest and largest amount."""
    return achats.agg(
        F.count(F.lit(1)).alias("total_ventes"),
        _exact_sum().cast("double").alias("total_chiffre_affaires"),
        F.min("montant").cast("double").alias("min_depense"),
        F.max("montant").cast("double").alias("max_depense"))


def _roll_up(daily: DataFrame, *keys: str) -> DataFrame:
    """Daily revenue ``_ca`` summed to the periods of every grain."""
    periods = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), period_start(F.col("jour"), g).alias("_start"))
                                  for g in GRAINS])).alias("_p")
    return (daily.select(periods, "_ca", *keys)
            .groupBy(F.col("_p.grain").alias("grain"), F.col("_p._start").alias("_start"), *keys)
            .agg(F.sum("_ca").alias("_ca")))


def revenue_reconciliation(achats: DataFrame, base: DataFrame) -> DataFrame:
    """Per grain: total of the period table, total of the period-by-country
    table, revenue without a country and the gap, all from exact sums.

    The period side is summed from the purchases alone, the country side from
    the day-by-country aggregate ``base``: a purchase that the join with
    customers lost or repeated, or a faulty roll-up, shows as a gap.
    """
    daily = (achats.where(F.col("date_achat").isNotNull())
             .groupBy(F.col("date_achat").alias("jour")).agg(F.sum("montant").alias("_ca")))
    by_country = _roll_up(base.withColumnRenamed("chiffre_affaires", "_ca"), "pays")
    kind = F.when(F.col("pays").isNull(), "sans_pays").otherwise("pays")
    # Every grain has a row, also without purchases.
    none = base.sparkSession.createDataFrame([(g, "", None) for g in GRAINS], "grain string, _kind string, _ca decimal(28,2)")
    stacked = (none.unionByName(by_country.select("grain", kind.alias("_kind"), "_ca"))
               .unionByName(_roll_up(daily).select("grain", F.lit("periodes").alias("_kind"), "_ca")))
    sums = stacked.groupBy("grain").agg(*[
        F.coalesce(F.sum(F.when(F.col("_kind") == k, F.col("_ca"))), _zero()).alias(k)
        for k in ("periodes", "pays", "sans_pays")])
    return sums.select(
        "grain",
        F.col("periodes").cast("double").alias("total_periodes"),
        F.col("pays").cast("double").alias("total_pays"),
        F.col("sans_pays").cast("double").alias("sans_pays"),
        (F.col("periodes") - F.col("pays") - F.col("sans_pays")).cast("double").alias("ecart"))


def customer_days(achats: DataFrame) -> DataFrame:
    """Purchases summed per day and customer id: exact revenue, purchases, and
    those with a readable amount."""
    return (achats.where(F.col("date_achat").isNotNull()).groupBy(F.col("date_achat").alias("jour"), "id_client")
            .agg(_exact_sum().cast("decimal(28,2)").alias("chiffre_affaires"),
                 F.count(F.lit(1)).alias("nb_achats"), F.count("montant").alias("nb_montants")))


BASE_SUMS = {"chiffre_affaires": "decimal(28,2)", "nb_achats": "bigint", "nb_montants": "bigint"}


def signed(rows: DataFrame, sign: int) -> DataFrame:
    """``rows`` with their sums added (1) or taken back (-1)."""
    return rows.withColumns({c: (F.col(c) * F.lit(sign)).cast(kind) for c, kind in BASE_SUMS.items()})


def add_up(parts: list[DataFrame], *keys: str) -> DataFrame:
    """The sums of all ``parts`` per ``keys``."""
    return reduce(DataFrame.unionByName, parts).groupBy(*keys).agg(
        *[F.sum(c).cast(kind).alias(c) for c, kind in BASE_SUMS.items()])


def restated_base(base: DataFrame, taken_back: DataFrame, added: DataFrame, history: DataFrame,
                  clients_before: DataFrame, clients: DataFrame) -> DataFrame:
    """The day-by-country aggregate ``base`` after some purchases changed and some
    customers moved.

    ``taken_back`` and ``added`` are the purchases of the changed files as they were
    and as they are.  ``history`` has all purchases as they were; it is read only if a
    customer's country appeared, changed or vanished, and then takes that customer's
    past from the old country to the new one.
    """
    here, before = clients.select("id_client", "pays"), clients_before.select("id_client", F.col("pays").alias("_before"))
    change = add_up([customer_days(added), signed(customer_days(taken_back), -1)], "jour", "id_client")
    parts = [base, change.join(here, "id_client", "left").drop("id_client")]
    moved = (here.join(before, "id_client", "full").where(~F.col("pays").eqNullSafe(F.col("_before"))))
    if not moved.isEmpty():
        past = customer_days(history.join(moved, "id_client", "left_semi")).join(moved, "id_client")
        parts += [signed(past, -1).drop("id_client", "pays").withColumnRenamed("_before", "pays"),
                  past.drop("id_client", "_before")]
    return add_up(parts, "jour", "pays").where(F.col("nb_achats") > 0)


def changed_revenue(before: DataFrame, after: DataFrame) -> DataFrame:
    """The daily country figures that differ between two day-by-country aggregates,
    compared as exact sums; ``ecart`` counts a missing figure as zero."""
    old, new = (base.where(F.col("pays").isNotNull()).select("jour", "pays", F.col("chiffre_affaires").alias(name))
                for base, name in ((before, "ancien"), (after, "nouveau")))
    gap = F.coalesce("nouveau", _zero()) - F.coalesce("ancien", _zero())
    return (old.join(new, ["jour", "pays"], "full").where(~F.col("ancien").eqNullSafe(F.col("nouveau")))
            .select(period_label(F.col("jour"), "day").alias("jour"), "pays", F.col("ancien").cast("double").alias("ancien"),
                    F.col("nouveau").cast("double").alias("nouveau"), gap.cast("double").alias("ecart")))


def uncleaned_revenue_gap(purchase_lines: DataFrame, client_lines: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Yearly country revenue as it comes out without cleaning (``brut``), next to
    the ``cleaned`` table of :func:`revenue_by_period_country` (``net``).

    Without cleaning, a purchase counts once for each customer line with its id,
    and a missing id matches every other missing id (``sans_id``).  No such pair is
    formed: amounts are summed per year and id, customer lines counted per id and
    country, and the sums multiplied by the counts.  Both sides have few rows for
    the missing id, however many lines lack one.

    The lines are parsed ones, each once: see
    :func:`comptoir.operators.cleaning.purchase_line_table`.
    """
    spent = (purchase_lines.where(F.col("date_achat").isNotNull())
             .groupBy(period_start(F.col("date_achat"), "year").alias("_start"), "id_client")
             .agg(_exact_sum().alias("_ca")))
    times = (client_lines.where(F.col("pays").isNotNull()).groupBy(F.col("id_client").alias("_id"), "pays")
             .agg(F.count(F.lit(1)).alias("_n")))
    pairs = (spent.join(times, F.col("id_client").eqNullSafe(F.col("_id")))
             .withColumn("_ca", (F.col("_ca") * F.col("_n").cast("decimal(18,0)")).cast("decimal(38,2)")))
    raw = pairs.groupBy(period_label(F.col("_start"), "year").alias("annee"), "pays").agg(
        F.sum("_ca").alias("brut"), F.coalesce(F.sum(F.when(F.col("id_client").isNull(), F.col("_ca"))), _zero()).alias("sans_id"))
    both = raw.join(cleaned.withColumnRenamed("chiffre_affaires", "net"), ["annee", "pays"], "full")
    # Sums of cents fit a double's integers far beyond any revenue, so the gap is taken exactly.
    net = F.coalesce(F.col("net").cast("decimal(38,2)"), _zero())
    return both.select("annee", "pays", F.col("brut").cast("double").alias("brut"), F.col("sans_id").cast("double").alias("sans_id"),
                       "net", (F.coalesce("brut", _zero()) - net).cast("double").alias("ecart"))


# --- expected-result SQL -------------------------------------------------------------

SILVER_CTE_SQL = f"""WITH sa AS ({SILVER_ACHATS_SQL}),
sc AS ({SILVER_CLIENTS_SQL}),
awc AS (SELECT sa.src_file, sa.src_line, sa.id_achat, sa.id_client, sa.date_achat, sa.montant,
               sa.produit, sc.pays
        FROM sa LEFT JOIN sc ON sa.id_client = sc.id_client)
"""

ACHATS_WITH_COUNTRY_SQL = SILVER_CTE_SQL + "SELECT * FROM awc"

REVENUE_DAY_COUNTRY_BASE_SQL = SILVER_CTE_SQL + """
SELECT date_achat AS jour, pays,
       CAST(COALESCE(SUM(montant), 0) AS DECIMAL(28,2)) AS chiffre_affaires,
       COUNT(*) AS nb_achats, COUNT(montant) AS nb_montants
FROM awc WHERE date_achat IS NOT NULL GROUP BY date_achat, pays"""


def revenue_sql(grain: str, by_country: bool) -> str:
    col = REVENUE_PERIOD_COLUMN[grain]
    where = "date_achat IS NOT NULL" + (" AND pays IS NOT NULL" if by_country else "")
    keys = f"{q.label('date_achat', grain)} AS {col}" + (", pays" if by_country else "")
    group = "1, 2" if by_country else "1"
    return SILVER_CTE_SQL + f"""
SELECT {keys}, CAST(COALESCE(SUM(montant), 0) AS DOUBLE) AS chiffre_affaires
FROM awc WHERE {where} GROUP BY {group}"""


CA_BY_YEAR_SQL = revenue_sql("year", False)
CA_BY_MONTH_SQL = revenue_sql("month", False)
CA_BY_WEEK_SQL = revenue_sql("week", False)
CA_BY_DAY_SQL = revenue_sql("day", False)
CA_BY_YEAR_COUNTRY_SQL = revenue_sql("year", True)
CA_BY_MONTH_COUNTRY_SQL = revenue_sql("month", True)
CA_BY_WEEK_COUNTRY_SQL = revenue_sql("week", True)
CA_BY_DAY_COUNTRY_SQL = revenue_sql("day", True)

DISTRIBUTION_GLOBAL_SQL = f"""
SELECT COUNT(*) AS total_ventes,
       CAST(COALESCE(SUM(montant), 0) AS DOUBLE) AS total_chiffre_affaires,
       CAST(MIN(montant) AS DOUBLE) AS min_depense, CAST(MAX(montant) AS DOUBLE) AS max_depense
FROM ({SILVER_ACHATS_SQL}) sa"""


# Without cleaning: every purchase line with every customer line of the same id.
UNCLEANED_REVENUE_GAP_SQL = f"""
WITH net AS ({CA_BY_YEAR_COUNTRY_SQL}),
raw AS (
  SELECT strftime(p.date_achat, '%Y') AS annee, c.pays, COALESCE(SUM(p.montant), 0) AS brut,
         COALESCE(SUM(p.montant) FILTER (WHERE p.id_client IS NULL), 0) AS sans_id
  FROM ({PARSED_PURCHASES_SQL}) p JOIN ({CLIENT_LINES_SQL}) c ON p.id_client IS NOT DISTINCT FROM c.id_client
  WHERE p.date_achat IS NOT NULL AND c.pays IS NOT NULL GROUP BY 1, 2)
SELECT annee, pays, CAST(brut AS DOUBLE) AS brut, CAST(sans_id AS DOUBLE) AS sans_id, chiffre_affaires AS net,
       CAST(COALESCE(brut, 0) - COALESCE(CAST(chiffre_affaires AS DECIMAL(28,2)), 0) AS DOUBLE) AS ecart
FROM raw FULL JOIN net USING (annee, pays)"""


def _reconciliation_sql() -> str:
    parts = []
    for grain in GRAINS:
        lab = q.label("date_achat", grain)
        parts.append(f"""
SELECT '{grain}' AS grain,
  (SELECT SUM(ca) FROM (SELECT {lab} p, COALESCE(SUM(montant), 0) ca FROM awc
                        WHERE date_achat IS NOT NULL GROUP BY 1)) AS tp,
  (SELECT SUM(ca) FROM (SELECT {lab} p, pays, COALESCE(SUM(montant), 0) ca FROM awc
                        WHERE date_achat IS NOT NULL AND pays IS NOT NULL GROUP BY 1, 2)) AS tc,
  (SELECT COALESCE(SUM(montant), 0) FROM awc
   WHERE date_achat IS NOT NULL AND pays IS NULL) AS sp""")
    union = " UNION ALL ".join(parts)
    return SILVER_CTE_SQL + f"""
SELECT grain, CAST(tp AS DOUBLE) AS total_periodes, CAST(tc AS DOUBLE) AS total_pays,
       CAST(sp AS DOUBLE) AS sans_pays, CAST(tp - tc - sp AS DOUBLE) AS ecart
FROM ({union}) r"""


REVENUE_RECONCILIATION_SQL = _reconciliation_sql()
