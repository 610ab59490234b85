"""Incremental maintenance of the silver tables and the daily country
revenue table as batches of landed files arrive.

Every stored table lives under one state folder.  Each applied batch gets
the next sequence number; each attempt at applying it writes into new
folders named after that number and a fresh attempt id, and the batch is
recorded in the ledger, with its attempt, last.  A batch that stopped
half-way is not in the ledger and is simply applied again under a new
attempt; a batch already in the ledger is skipped.  Readers only look at
the folders of recorded attempts, and nothing is ever overwritten.

Landings can be many and small, and a write has a fixed cost.  ``apply_landings``
therefore merges all that wait in one pass.  Each landing is still a batch of its
own: it has its own entry in the ledger, and as stored rows carry the landing
that brought them, ``table(until)`` gives the table as it was after any landing.

* Purchases: each batch appends the clean lines that no earlier batch holds,
  by file and line number.  A file that was cut short adds its missing lines
  when it lands again, and a file that lands again whole adds nothing.  A small
  table of the files seen so far tells which files of a batch landed before; only
  these are compared with stored lines, and only with those of their buckets.
* Totals: each batch appends a small partial aggregate of its new lines, and
  readers merge the partials.
* Customers: first-wins by id then by e-mail is not monotone (an earlier
  line landing late can displace a winner and bring back a customer its
  e-mail had hidden), so the state is the per-id winner table.  Each batch
  merges its lines into it with the same grouped ``min`` the full build
  uses, and the e-mail pass runs again over the winners: work grows with
  the number of customers, never with the number of landed lines.  Earlier
  winners stay in the table, so that it tells the winner after any landing.
* Daily revenue per country: the state is the per-(day, customer) purchase
  aggregate, appended per batch.  A batch adds its own purchases under the
  customers' current countries and moves the whole history of every
  customer whose country changed, so the result always equals a full
  rebuild; groups left without purchases are removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.dates import period_label
from comptoir.operators import cleaning
from comptoir.plans.warehouse import has_finished_write
from comptoir.sources.tables import CLIENT_FIELDS

# Customer-day history and purchase lines are partitioned into buckets of
# customer id and of source file, so a batch reads only the buckets it touches.
# A bucket can hold many files: their number does not limit how many tasks write.
HISTORY_BUCKETS = 64
# The lines of a file are merged in runs of this many, so that a large file takes several tasks.
RUN_LINES = 1 << 18

FIELDS = {"id_achat": "long", "id_client": "long", "date_achat": "date", "montant": "decimal(18,2)", "produit": "string"}
SEEN_FILE = "src_file string, bucket int"
CUSTOMER_DAY = "date_achat date, id_client long, landed_at timestamp_ntz, _ca decimal(28,2), _n long, bucket int"


def _bucket(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(HISTORY_BUCKETS)).cast("int")


def landing_key(landed_at: datetime) -> str:
    """The batch key of a landing."""
    return landed_at.isoformat()


def with_landing(lines: DataFrame) -> DataFrame:
    """``lines`` with a landing time, which is null if they came without one."""
    landed = F.col("landed_at") if "landed_at" in lines.columns else F.lit(None)
    return lines.withColumn("landed_at", landed.cast("timestamp_ntz"))


class BatchLedger:
    """Applied batches: one small row per batch, kept in its own folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def table(self) -> DataFrame:
        """(``batch_key``, ``batch_seq``, ``attempt``) of every recorded batch."""
        if not has_finished_write(self.spark, f"{self.path}/*/*"):
            return self.spark.range(0).select(F.lit("").alias("batch_key"), F.lit(0).alias("batch_seq"), F.lit("").alias("attempt"))
        return self.spark.read.schema("batch_key string, batch_seq int, attempt string").parquet(self.path)

    def entries(self) -> dict[str, tuple[int, str]]:
        """batch key -> (sequence number, attempt id) of every recorded batch."""
        if not has_finished_write(self.spark, f"{self.path}/*/*"):
            return {}
        return {r.batch_key: (r.batch_seq, r.attempt) for r in self.table().collect()}

    def record(self, seq: int, keys: list[str], attempt: str) -> None:
        # Made from a literal, so that a merge starts no Python workers.
        rows = self.spark.range(1).select(F.explode(F.lit(keys)).alias("batch_key"))
        rows.coalesce(1).write.mode("errorifexists").parquet(
            f"{self.path}/batch_seq={seq}/attempt={attempt}")


class _State:
    """Folders of one state root, addressed by batch and attempt."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.ledger = BatchLedger(spark, f"{self.root}/ledger")

    def path(self, table: str, seq: int, attempt: str) -> str:
        return f"{self.root}/{table}/batch_seq={seq}/attempt={attempt}"

    def write(self, df: DataFrame, table: str, seq: int, attempt: str,
              partition_by: list[str] | None = None) -> str:
        path = self.path(table, seq, attempt)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def recorded(self, table: str, schema: str) -> DataFrame:
        """The rows of ``table`` that recorded batches wrote."""
        path = f"{self.root}/{table}"
        if not has_finished_write(self.spark, f"{path}/*/*"):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, batch_seq int, attempt string").parquet(path)
        return rows.join(self.ledger.table(), ["batch_seq", "attempt"], "left_semi").drop("batch_seq", "attempt")

    @staticmethod
    def next_batch(entries: dict[str, tuple[int, str]]) -> tuple[int, str]:
        # Attempt ids start with a letter so that folder names are never read
        # back as numbers.
        return max((s for s, _ in entries.values()), default=0) + 1, "a" + uuid.uuid4().hex

    def waiting(self, *tables: DataFrame) -> tuple[list[str], list[DataFrame]]:
        """The batch keys of all landings in ``tables`` that are not recorded yet,
        oldest first, and the rows of these landings."""
        recorded = self.ledger.entries()
        # One value per landing reaches the driver, as in the ledger.
        landings = sorted({r.landed_at for t in tables for r in t.select("landed_at").distinct().collect()})
        new = [t for t in landings if landing_key(t) not in recorded]
        if len(new) == len(landings):
            return [landing_key(t) for t in new], list(tables)
        wanted = self.spark.createDataFrame([(t,) for t in new], "landed_at timestamp_ntz")
        return [landing_key(t) for t in new], [t.join(F.broadcast(wanted), "landed_at", "left_semi") for t in tables]


class _PurchaseState(_State):
    """State that takes every landed purchase line once, and keeps ``fields`` of it."""

    fields = FIELDS

    @property
    def stored_line(self) -> str:
        """The schema of a stored line."""
        fields = "".join(f"{name} {kind}, " for name, kind in self.fields.items())
        return f"src_file string, src_line long, {fields}landed_at timestamp_ntz, bucket int"

    def add_lines(self, batch_lines: DataFrame, seq: int, attempt: str) -> DataFrame:
        """Store the clean lines of a batch that no recorded batch holds, and
        return them as stored.  A line that landed several times within the
        batch keeps its earliest landing time."""
        files = self.spark.read.schema(SEEN_FILE).parquet(self.write(
            batch_lines.select("src_file").distinct().withColumn("bucket", _bucket(F.col("src_file"))).coalesce(1),
            "files", seq, attempt))
        again = files.join(self.recorded("files", SEEN_FILE), ["src_file", "bucket"], "left_semi")
        # At most HISTORY_BUCKETS numbers reach the driver; none, if all files are new.
        touched = [r.bucket for r in again.select("bucket").distinct().collect()]
        lines = cleaning.typed_purchases(with_landing(batch_lines), keep=("landed_at",)).select(
            *cleaning.LINE_KEY, *self.fields, "landed_at", F.lit(True).alias("_new"))
        if touched:
            # Of the stored lines only those of files that land again take part, and only their places.
            stored = self.recorded("lines", self.stored_line).where(F.col("bucket").isin(touched)).join(again, ["src_file", "bucket"], "left_semi")
            lines = lines.unionByName(stored.select(*cleaning.LINE_KEY, F.lit(False).alias("_new")), allowMissingColumns=True)
        # Dealt out by runs of a file's lines, as they are stored, all copies of a line are together:
        # one shuffle and one sort find the first.  Copies differ in their landing time only.
        new = (lines.withColumn("_run", F.floor(F.col("src_line") / RUN_LINES)).repartition("src_file", "_run")
               .groupBy("src_file", "_run", "src_line").agg(F.min(F.struct("_new", "landed_at", *self.fields)).alias("_first"))
               .where(F.col("_first._new")).select(*cleaning.LINE_KEY, "_first.*").drop("_new"))
        path = self.write(new.withColumn("bucket", _bucket(F.col("src_file"))), "lines", seq, attempt, partition_by=["bucket"])
        return self.spark.read.schema(self.stored_line).parquet(path)


class IncrementalPurchases(_PurchaseState):
    """The silver purchase table, appended batch by batch."""

    def apply(self, batch_lines: DataFrame, batch_key: str) -> bool:
        """Merge one batch of landed purchase lines; False if already applied."""
        if batch_key in self.ledger.entries():
            return False
        self._merge(batch_lines, [batch_key])
        return True

    def apply_landings(self, lines: DataFrame) -> int:
        """Merge every landing in ``lines`` that is not applied yet; returns their number."""
        keys, (lines,) = self.waiting(lines)
        if keys:
            self._merge(lines, keys)
        return len(keys)

    def _merge(self, lines: DataFrame, keys: list[str]) -> None:
        seq, attempt = self.next_batch(self.ledger.entries())
        self.add_lines(lines, seq, attempt)
        self.ledger.record(seq, keys, attempt)

    def table(self, until: datetime | None = None) -> DataFrame:
        """The silver purchase table as of the last applied batch, or after the landing ``until``."""
        lines = self.recorded("lines", self.stored_line)
        if until is not None:
            lines = lines.where(F.col("landed_at") <= F.lit(until).cast("timestamp_ntz"))
        return lines.select(*cleaning.SILVER_ACHATS_COLUMNS)


class IncrementalTotals(_PurchaseState):
    """Totals over clean purchase lines.  ``partial`` aggregates the new lines
    of a batch; its results are stored side by side for readers to merge.

    Of each line only its place, its landing time and the ``fields`` that ``partial``
    needs are sorted and stored (all, if none are named)."""

    def __init__(self, spark: SparkSession, root: str, partial: Callable[[DataFrame], DataFrame],
                 fields: tuple[str, ...] = tuple(FIELDS)):
        super().__init__(spark, root)
        self.partial, self.fields = partial, {name: FIELDS[name] for name in fields}

    def apply(self, batch_lines: DataFrame, batch_key: str) -> bool:
        """Add one batch of landed purchase lines; False if already applied."""
        entries = self.ledger.entries()
        if batch_key in entries:
            return False
        seq, attempt = self.next_batch(entries)
        self.write(self.partial(self.add_lines(batch_lines, seq, attempt)), "partials", seq, attempt)
        self.ledger.record(seq, [batch_key], attempt)
        return True

    def partials(self) -> DataFrame:
        """The partial aggregates of all applied batches."""
        empty = self.partial(self.spark.createDataFrame([], self.stored_line))
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in empty.schema)
        return self.recorded("partials", schema)


def winners_over_time(candidates: DataFrame) -> DataFrame:
    """The customer lines that were the first of their id, in file order, after some landing."""
    place = F.struct(*cleaning.LINE_KEY)
    # A landing's lines of one id are reduced before they are shuffled.
    rest = [c for c in CLIENT_FIELDS if c != "id_client"]
    firsts = (candidates.groupBy("id_client", "landed_at").agg(F.min(F.struct(*cleaning.LINE_KEY, *rest)).alias("first"))
              .select("id_client", "landed_at", "first.*"))
    earlier = Window.partitionBy("id_client").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    return (firsts.withColumn("_before", F.min(place).over(earlier))
            .where(F.col("_before").isNull() | (place < F.col("_before"))).drop("_before"))


class IncrementalClients(_State):
    """The silver customer table, kept equal to a full rebuild per batch."""

    def _last(self, entries) -> tuple[int, str] | None:
        return max(entries.values(), default=None)

    def apply(self, batch_lines: DataFrame, batch_key: str) -> bool:
        """Merge one batch of landed customer lines; False if already applied."""
        if batch_key in self.ledger.entries():
            return False
        self._merge(batch_lines, [batch_key])
        return True

    def apply_landings(self, lines: DataFrame) -> int:
        """Merge every landing in ``lines`` that is not applied yet; returns their number."""
        keys, (lines,) = self.waiting(lines)
        if keys:
            self._merge(lines, keys)
        return len(keys)

    def _merge(self, lines: DataFrame, keys: list[str]) -> None:
        entries = self.ledger.entries()
        seq, attempt = self.next_batch(entries)
        candidates = cleaning.client_candidates(with_landing(lines)).select(
            *cleaning.LINE_KEY, *CLIENT_FIELDS, "landed_at")
        last = self._last(entries)
        if last is not None:
            previous = self.spark.read.parquet(self.path("by_id", *last))
            candidates = candidates.unionByName(previous)
        by_id = self.spark.read.parquet(self.write(winners_over_time(candidates), "by_id", seq, attempt))
        self.write(self._silver(by_id), "silver", seq, attempt)
        self.ledger.record(seq, keys, attempt)

    @staticmethod
    def _silver(winners: DataFrame) -> DataFrame:
        by_id = cleaning.first_in_file_order(winners.drop("landed_at"), "id_client")
        return cleaning.finish_clients(cleaning.first_in_file_order(by_id, "email"))

    def table_at(self, entry: tuple[int, str] | None) -> DataFrame:
        if entry is None:
            return self.spark.createDataFrame(
                [], "id_client long, nom string, email string, date_inscription date, "
                    "pays string")
        return self.spark.read.parquet(self.path("silver", *entry))

    def table(self, until: datetime | None = None) -> DataFrame:
        """The silver customer table as of the last applied batch, or after the landing ``until``."""
        last = self._last(self.ledger.entries())
        if until is None or last is None:
            return self.table_at(last)
        winners = self.spark.read.parquet(self.path("by_id", *last))
        return self._silver(winners.where(F.col("landed_at") <= F.lit(until).cast("timestamp_ntz")))


class IncrementalDailyCountryRevenue(_PurchaseState):
    """Revenue per day and country kept current as purchase and customer
    files land."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.clients = IncrementalClients(spark, f"{self.root}/clients")

    def apply(self, purchase_lines: DataFrame, client_lines: DataFrame, batch_key: str) -> bool:
        """Merge one batch of landed lines of both kinds; False if already applied."""
        if batch_key in self.ledger.entries():
            return False
        before = self._clients_before()
        self.clients.apply(client_lines, batch_key)
        self._merge(purchase_lines, before, [batch_key])
        return True

    def apply_landings(self, purchase_lines: DataFrame, client_lines: DataFrame) -> int:
        """Merge every landing of either kind that is not applied yet; returns their number."""
        keys, (purchase_lines, client_lines) = self.waiting(purchase_lines, client_lines)
        if keys:
            before = self._clients_before()
            self.clients.apply_landings(client_lines)
            self._merge(purchase_lines, before, keys)
        return len(keys)

    def _clients_before(self) -> DataFrame:
        """The customers that the stored revenue was computed with.  After a stop
        the customer table can be ahead of it."""
        last = max(self.ledger.entries().values(), default=None)
        if last is None:
            return self.clients.table_at(None)
        used = self.spark.read.schema("client_seq int, client_attempt string").parquet(self.path("clients_used", *last)).first()
        return self.clients.table_at((used.client_seq, used.client_attempt) if used.client_seq else None)

    def _merge(self, purchase_lines: DataFrame, before: DataFrame, keys: list[str]) -> None:
        entries = self.ledger.entries()
        seq, attempt = self.next_batch(entries)
        used = max(self.clients.ledger.entries().values(), default=None)
        self.write(self.spark.createDataFrame([used or (None, None)], "client_seq int, client_attempt string").coalesce(1),
                   "clients_used", seq, attempt)
        after = self.clients.table_at(used)

        new_days = self._new_customer_days(purchase_lines, seq, attempt)
        history = self.recorded("days", CUSTOMER_DAY)

        b = before.select("id_client", F.col("pays").alias("_before"))
        a = after.select("id_client", F.col("pays").alias("_after"))
        moved = (b.join(a, "id_client", "full")
                 .where(~F.col("_before").eqNullSafe(F.col("_after")))
                 .select("id_client", _bucket(F.col("id_client")).alias("bucket")))

        moved_history = history.join(moved, ["bucket", "id_client"], "left_semi")
        parts = [self._contribution(new_days, after, 1), self._contribution(moved_history, before, -1),
                 self._contribution(moved_history, after, 1)]
        last = max(entries.values(), default=None)
        if last is not None:
            parts.append(self.spark.read.parquet(self.path("result", *last)))
        stacked = parts[0]
        for p in parts[1:]:
            stacked = stacked.unionByName(p)
        self.write(self._revenue(stacked), "result", seq, attempt)
        self.ledger.record(seq, keys, attempt)

    @staticmethod
    def _revenue(parts: DataFrame) -> DataFrame:
        """Exact sums per day and country; groups without purchases go."""
        return (parts.groupBy("date_achat", "pays")
                .agg(F.sum("_ca").cast("decimal(28,2)").alias("_ca"),
                     F.sum("_n").alias("_n"))
                .where(F.col("_n") > 0))

    def _new_customer_days(self, purchase_lines: DataFrame, seq: int, attempt: str) -> DataFrame:
        lines = self.add_lines(purchase_lines, seq, attempt)
        days = (lines.where(F.col("date_achat").isNotNull() & F.col("id_client").isNotNull())
                .groupBy("date_achat", "id_client", "landed_at")
                .agg(F.coalesce(F.sum("montant"), F.lit(0).cast("decimal(28,2)")).alias("_ca"),
                     F.count(F.lit(1)).alias("_n")))
        path = self.write(days.withColumn("bucket", _bucket(F.col("id_client"))).repartition("bucket"),
                          "days", seq, attempt, partition_by=["bucket"])
        return self.spark.read.schema(CUSTOMER_DAY).parquet(path)

    @staticmethod
    def _contribution(days: DataFrame, clients: DataFrame, sign: int) -> DataFrame:
        joined = days.join(clients.select("id_client", "pays"), "id_client", "inner").where(
            F.col("pays").isNotNull())
        return joined.select("date_achat", "pays",
                             (F.col("_ca") * F.lit(sign)).cast("decimal(28,2)").alias("_ca"),
                             (F.col("_n") * F.lit(sign)).cast("bigint").alias("_n"))

    def table(self, until: datetime | None = None) -> DataFrame:
        """``ca_by_day_country`` as of the last applied batch, or after the landing ``until``."""
        last = max(self.ledger.entries().values(), default=None)
        if last is None:
            return self.spark.createDataFrame([], "jour string, pays string, "
                                                  "chiffre_affaires double")
        if until is None:
            result = self.spark.read.parquet(self.path("result", *last))
        else:
            days = self.recorded("days", CUSTOMER_DAY).where(F.col("landed_at") <= F.lit(until).cast("timestamp_ntz"))
            result = self._revenue(self._contribution(days, self.clients.table(until), 1))
        return result.select(period_label(F.col("date_achat"), "day").alias("jour"), "pays",
                             F.col("_ca").cast("double").alias("chiffre_affaires"))
