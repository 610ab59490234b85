"""Every version of a customer that landings brought, with the time for which it held.

Silver keeps only a customer's first line.  Here each landing says how the customer
stood then (its first line of that landing), and a landing that says something new
opens a version.  The stored history is enough to go on from: a later landing
joins it like the versions already there.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.dates import parse_date_lenient
from comptoir.operators import sqltext as q
from comptoir.operators.cleaning import CLIENT_CANDIDATES_SQL, LINE_KEY, client_candidates

FIELDS = ("nom", "email", "date_inscription", "pays")


def landed_customers(lines: DataFrame) -> DataFrame:
    """(``id_client``, ``valide_du``, fields): what each landing says of a customer.

    A grouped minimum, so that an id on very many lines is reduced before the shuffle."""
    said = client_candidates(lines).withColumn("date_inscription", parse_date_lenient(F.col("date_inscription")))
    first = F.min(F.struct(*LINE_KEY, *FIELDS)).alias("_first")
    return said.groupBy("id_client", F.col("landed_at").alias("valide_du")).agg(first).select(
        "id_client", "valide_du", *[F.col(f"_first.{c}").alias(c) for c in FIELDS])


def versions(said: DataFrame) -> DataFrame:
    """The history that follows from what was said of customers: a version opens
    where the fields differ from the ones before, and ends where the next one opens."""
    in_time = Window.partitionBy("id_client").orderBy("valide_du")
    fields = F.struct(*FIELDS)
    before = F.lag(fields).over(in_time)
    opened = said.withColumn("_new", before.isNull() | ~fields.eqNullSafe(before)).where("_new")
    return opened.select("id_client", "valide_du", F.lead("valide_du").over(in_time).alias("valide_au"), *FIELDS)


def customer_history(lines: DataFrame) -> DataFrame:
    """The history of all customers from their landed lines (with ``landed_at``)."""
    return versions(landed_customers(lines))


def with_landing(history: DataFrame, lines: DataFrame) -> DataFrame:
    """``history`` after later landings, without the lines behind it.

    The landings must be later than all those before; what came earlier may have
    confirmed a version at a time that the history doesn't hold."""
    return versions(history.drop("valide_au").unionByName(landed_customers(lines)))


def customers_at(history: DataFrame, moment: datetime) -> DataFrame:
    """The customers as they stood at ``moment``."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valide_du") <= at) & (F.col("valide_au").isNull() | (F.col("valide_au") > at))).select("id_client", *FIELDS)


# --- expected-result SQL -------------------------------------------------------------

CUSTOMER_HISTORY_SQL = f"""
WITH c AS (SELECT c.*, l.landed_at, {q.lenient_date('date_inscription_t')} AS date_inscription
           FROM ({CLIENT_CANDIDATES_SQL}) c
           JOIN (SELECT DISTINCT src_file, src_line, landed_at FROM clients_csv) l USING (src_file, src_line)),
s AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY id_client, landed_at ORDER BY src_file, src_line) = 1),
o AS (SELECT *, lag((nom, email, date_inscription, pays)) OVER w AS before, row_number() OVER w AS k FROM s
      WINDOW w AS (PARTITION BY id_client ORDER BY landed_at)),
v AS (SELECT * FROM o WHERE k = 1 OR (nom, email, date_inscription, pays) IS DISTINCT FROM before)
SELECT id_client, landed_at AS valide_du, lead(landed_at) OVER (PARTITION BY id_client ORDER BY landed_at) AS valide_au,
       nom, email, date_inscription, pays FROM v"""
