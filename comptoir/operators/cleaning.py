"""Silver cleaning of the landed customer and purchase lines.

Purchases: missing-value tokens become null, lines without a readable
purchase id are dropped (blank lines with them), ids, dates and amounts are
parsed leniently, and a line landed twice is kept once.  Repeated purchase
ids stay: they are not business duplicates.

Customers: the same token handling, then lines without an id or an e-mail
are dropped, and the first line in file order, ``(src_file, src_line)``,
wins for each id and then, among those winners, for each e-mail.

"First" is found with a grouped ``min`` over a struct led by the file-order
key.  Unlike a window, this aggregates map-side, so a customer id or address
that fills a third of the table is reduced before it is shuffled, and the
result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.functions.dates import is_unreadable_date, parse_date_lenient
from comptoir.functions.numbers import parse_amount, parse_integral_id
from comptoir.functions.text import all_null, null_missing_tokens
from comptoir.operators import sqltext as q
from comptoir.sources.tables import CLIENT_FIELDS, PURCHASE_FIELDS

LINE_KEY = ("src_file", "src_line")
SILVER_ACHATS_COLUMNS = ("src_file", "src_line", "id_achat", "id_client", "date_achat",
                         "montant", "produit")
SILVER_CLIENTS_COLUMNS = ("id_client", "nom", "email", "date_inscription", "pays")


def first_in_file_order(df: DataFrame, key: str, order: tuple[str, ...] = LINE_KEY) -> DataFrame:
    """Keep, for each value of ``key``, the row that comes first in ``order``.

    Rows with a null ``key`` form one group like any other value; callers
    filter them out first when they should not compete.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    first = F.min(F.struct(*order, *rest)).alias("_first")
    return df.groupBy(key).agg(first).select(
        *[F.col(f"_first.{c}").alias(c) if c != key else F.col(key) for c in df.columns])


# --- purchases ---------------------------------------------------------------

def purchase_line_table(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct landed purchase line: the parsed fields, ``reason``, the
    first problem found, if any (blank, no_id, bad_client_id, bad_date or
    bad_amount), and ``unreadable_date``, the date's text if it can't be read.

    Silver purchases, the quarantine list and the unreadable-date list are
    all filters of this table, so a job that writes the three parses the raw
    text once.  The text of the fields that were parsed is neither shuffled nor stored.
    """
    t = null_missing_tokens(lines, PURCHASE_FIELDS)
    parsed = t.select(
        *LINE_KEY, *keep,
        *[F.col(c).alias(f"{c}_txt") for c in PURCHASE_FIELDS],
        parse_integral_id(F.col("id_achat")).alias("id_achat"),
        parse_integral_id(F.col("id_client")).alias("id_client"),
        parse_date_lenient(F.col("date_achat")).alias("date_achat"),
        parse_amount(F.col("montant")).alias("montant"),
        F.col("produit"))
    reason = (
        F.when(all_null([f"{c}_txt" for c in PURCHASE_FIELDS]), "blank")
        .when(F.col("id_achat").isNull(), "no_id")
        .when(F.col("id_client_txt").isNotNull() & F.col("id_client").isNull(), "bad_client_id")
        .when(is_unreadable_date(F.col("date_achat_txt")), "bad_date")
        .when(F.col("montant_txt").isNotNull() & F.col("montant").isNull(), "bad_amount"))
    unreadable = F.when(is_unreadable_date(F.col("date_achat_txt")), F.col("date_achat_txt"))
    return parsed.select(*LINE_KEY, *keep, *PURCHASE_FIELDS, reason.alias("reason"),
                         unreadable.alias("unreadable_date")).dropDuplicates(list(LINE_KEY))


def silver_from_line_table(table: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return table.where(F.col("id_achat").isNotNull()).select(*SILVER_ACHATS_COLUMNS, *keep)


def quarantine_from_line_table(table: DataFrame) -> DataFrame:
    return table.where(F.col("reason").isNotNull()).select(
        *LINE_KEY, "reason", (~F.col("reason").isin("blank", "no_id")).alias("kept"))


def date_rejects_from_line_table(table: DataFrame) -> DataFrame:
    return table.where(F.col("id_achat").isNotNull() & F.col("unreadable_date").isNotNull()).select(
        *LINE_KEY, F.col("unreadable_date").alias("date_text"))


def typed_purchases(lines: DataFrame, keep: tuple[str, ...] = (), strict: bool = False) -> DataFrame:
    """Typed purchase rows: one per landed line with a purchase id, copies included.

    ``keep`` names extra line columns to carry along, such as ``landed_at``.
    By default an unreadable id, customer id or amount becomes null (and a
    line without a readable purchase id is dropped); with ``strict`` the
    query fails on the first such value instead, naming its file and line.
    """
    t = null_missing_tokens(lines, PURCHASE_FIELDS)
    if strict:
        unreadable = (
            (F.col("id_achat").isNotNull() & parse_integral_id(F.col("id_achat")).isNull())
            | (F.col("id_client").isNotNull() & parse_integral_id(F.col("id_client")).isNull())
            | (F.col("montant").isNotNull() & parse_amount(F.col("montant")).isNull()))
        where = F.concat(F.lit("unreadable id or amount at "), F.col("src_file"), F.lit(":"),
                         F.col("src_line").cast("string"))
        t = t.where(F.when(unreadable, F.raise_error(where)).isNull())
    parsed = t.select(
        *LINE_KEY,
        parse_integral_id(F.col("id_achat")).alias("id_achat"),
        parse_integral_id(F.col("id_client")).alias("id_client"),
        parse_date_lenient(F.col("date_achat")).alias("date_achat"),
        parse_amount(F.col("montant")).alias("montant"),
        F.col("produit"),
        *keep,
    )
    # A blank line has no purchase id, so this filter drops it as well.
    return parsed.where(F.col("id_achat").isNotNull())


def silver_achats(lines: DataFrame, keep: tuple[str, ...] = (), strict: bool = False) -> DataFrame:
    """As ``typed_purchases``, with one row per distinct landed line."""
    return typed_purchases(lines, keep, strict).dropDuplicates(list(LINE_KEY))


def purchase_quarantine(lines: DataFrame) -> DataFrame:
    """Distinct purchase lines that silver drops or cannot fully read.

    ``reason`` is the first of blank, no_id, bad_client_id, bad_date and
    bad_amount; ``kept`` tells whether the line still reaches silver.
    """
    return quarantine_from_line_table(purchase_line_table(lines))


def unreadable_purchase_dates(lines: DataFrame) -> DataFrame:
    """Kept purchase lines whose date text is present but unreadable."""
    return date_rejects_from_line_table(purchase_line_table(lines))


# --- customers ---------------------------------------------------------------

def client_candidates(lines: DataFrame) -> DataFrame:
    """Customer lines after token handling with a parsed id, keeping only
    those with both an id and an e-mail (blank lines included in the drop)."""
    t = null_missing_tokens(lines, CLIENT_FIELDS)
    t = t.withColumn("id_client", parse_integral_id(F.col("id_client")))
    return t.where(F.col("id_client").isNotNull() & F.col("email").isNotNull())


def _first_by_id_then_email(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    by_id = first_in_file_order(candidates, "id_client")
    by_email = first_in_file_order(by_id, "email")
    return by_id, by_email


def finish_clients(winners: DataFrame) -> DataFrame:
    """Typed silver columns from first-wins customer lines."""
    return winners.select(
        "id_client", "nom", "email",
        parse_date_lenient(F.col("date_inscription")).alias("date_inscription"),
        "pays")


def silver_clients(lines: DataFrame) -> DataFrame:
    """One typed row per customer, first line wins by id then by e-mail."""
    _, winners = _first_by_id_then_email(
        client_candidates(lines).select(*LINE_KEY, *CLIENT_FIELDS))
    return finish_clients(winners)


def client_line_table(lines: DataFrame) -> DataFrame:
    """One row per distinct landed customer line after token handling, with
    the parsed id and a ``blank`` flag."""
    t = null_missing_tokens(lines.select(*LINE_KEY, *CLIENT_FIELDS), CLIENT_FIELDS)
    return (t.withColumn("blank", all_null(CLIENT_FIELDS))
            .withColumn("id_client", parse_integral_id(F.col("id_client")))
            .dropDuplicates(list(LINE_KEY)))


def client_passes(line_table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first-wins passes over a customer line table: winners by id, then
    the final winners by e-mail among them."""
    candidates = line_table.where(
        F.col("id_client").isNotNull() & F.col("email").isNotNull()).drop("blank")
    return _first_by_id_then_email(candidates)


def quarantine_from_client_passes(line_table: DataFrame, by_id: DataFrame,
                                  by_email: DataFrame) -> DataFrame:
    """Lines of ``line_table`` that did not survive the passes, with why."""
    survived_id = by_id.select(*LINE_KEY, F.lit(True).alias("_by_id"))
    survived_email = by_email.select(*LINE_KEY, F.lit(True).alias("_by_email"))
    joined = (line_table.join(survived_id, list(LINE_KEY), "left")
              .join(survived_email, list(LINE_KEY), "left"))
    reason: Column = (
        F.when(F.col("blank"), "blank")
        .when(F.col("id_client").isNull(), "no_id")
        .when(F.col("email").isNull(), "no_email")
        .when(F.col("_by_id").isNull(), "dup_id")
        .when(F.col("_by_email").isNull(), "dup_email")
    )
    return (joined.select(*LINE_KEY, "id_client", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def client_quarantine(lines: DataFrame) -> DataFrame:
    """Every distinct customer line that silver drops, with the reason."""
    table = client_line_table(lines)
    by_id, by_email = client_passes(table)
    return quarantine_from_client_passes(table, by_id, by_email)


# --- expected-result SQL -------------------------------------------------------------

PURCHASE_LINES_SQL = f"""
SELECT DISTINCT src_file, src_line, landed_at,
       {q.tok('id_achat')} AS id_achat_t, {q.tok('id_client')} AS id_client_t,
       {q.tok('date_achat')} AS date_achat_t, {q.tok('montant')} AS montant_t,
       {q.tok('produit')} AS produit_t
FROM achats_csv"""

PARSED_PURCHASES_SQL = f"""
SELECT *, {q.integral_id('id_achat_t')} AS id_achat, {q.integral_id('id_client_t')} AS id_client,
       {q.lenient_date('date_achat_t')} AS date_achat, {q.amount('montant_t')} AS montant,
       produit_t AS produit
FROM ({PURCHASE_LINES_SQL}) pl"""

SILVER_ACHATS_SQL = f"""
SELECT src_file, src_line, id_achat, id_client, date_achat, montant, produit
FROM ({PARSED_PURCHASES_SQL}) pp WHERE id_achat IS NOT NULL"""

QUARANTINE_ACHATS_SQL = f"""
SELECT src_file, src_line, reason, reason NOT IN ('blank', 'no_id') AS kept FROM (
  SELECT src_file, src_line, CASE
    WHEN id_achat_t IS NULL AND id_client_t IS NULL AND date_achat_t IS NULL
         AND montant_t IS NULL AND produit_t IS NULL THEN 'blank'
    WHEN id_achat IS NULL THEN 'no_id'
    WHEN id_client_t IS NOT NULL AND id_client IS NULL THEN 'bad_client_id'
    WHEN date_achat_t IS NOT NULL AND date_achat IS NULL THEN 'bad_date'
    WHEN montant_t IS NOT NULL AND montant IS NULL THEN 'bad_amount'
  END AS reason FROM ({PARSED_PURCHASES_SQL}) pp) r
WHERE reason IS NOT NULL"""

STRICT_DATE_VALIDATION_SQL = f"""
SELECT src_file, src_line, date_achat_t AS date_text FROM ({PARSED_PURCHASES_SQL}) pp
WHERE id_achat IS NOT NULL AND date_achat_t IS NOT NULL AND date_achat IS NULL"""

CLIENT_LINES_SQL = f"""
SELECT src_file, src_line, id_client_t, {q.integral_id('id_client_t')} AS id_client,
       nom, email, date_inscription_t, pays FROM (
  SELECT DISTINCT src_file, src_line, {q.tok('id_client')} AS id_client_t, {q.tok('nom')} AS nom,
         {q.tok('email')} AS email, {q.tok('date_inscription')} AS date_inscription_t,
         {q.tok('pays')} AS pays
  FROM clients_csv) cl"""

CLIENT_CANDIDATES_SQL = f"""
SELECT * FROM ({CLIENT_LINES_SQL}) c WHERE id_client IS NOT NULL AND email IS NOT NULL"""

_CLIENT_PASSES_SQL = f"""
WITH d1 AS (SELECT * FROM ({CLIENT_CANDIDATES_SQL}) c
            QUALIFY row_number() OVER (PARTITION BY id_client ORDER BY src_file, src_line) = 1),
     d2 AS (SELECT * FROM d1
            QUALIFY row_number() OVER (PARTITION BY email ORDER BY src_file, src_line) = 1)"""

SILVER_CLIENTS_SQL = f"""{_CLIENT_PASSES_SQL}
SELECT id_client, nom, email, {q.lenient_date('date_inscription_t')} AS date_inscription, pays
FROM d2"""

QUARANTINE_CLIENTS_SQL = f"""{_CLIENT_PASSES_SQL}
SELECT src_file, src_line, id_client, reason FROM (
  SELECT l.src_file, l.src_line, l.id_client, CASE
    WHEN l.id_client_t IS NULL AND l.nom IS NULL AND l.email IS NULL
         AND l.date_inscription_t IS NULL AND l.pays IS NULL THEN 'blank'
    WHEN l.id_client IS NULL THEN 'no_id'
    WHEN l.email IS NULL THEN 'no_email'
    WHEN d1.src_file IS NULL THEN 'dup_id'
    WHEN d2.src_file IS NULL THEN 'dup_email'
  END AS reason
  FROM ({CLIENT_LINES_SQL}) l
  LEFT JOIN d1 ON l.src_file = d1.src_file AND l.src_line = d1.src_line
  LEFT JOIN d2 ON l.src_file = d2.src_file AND l.src_line = d2.src_line) r
WHERE reason IS NOT NULL"""
