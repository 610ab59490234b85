"""Personal data in texts: checked formats plus what boosted trees add.

Four strict patterns with checks (e-mail address, IPv4 address, payment card,
international phone number) find the certain cases.  High-recall generators
propose every other token with an at sign and every run of digits as a
candidate.  Gradient-boosted trees score a candidate by its format and its
surroundings, not by the check that certain cases pass, so numbers written a
little differently are found too.  The trees learn from the strict matches: a
candidate that overlaps one is positive.  All candidates take part: those of equal
features and class are one row with their number as its weight.  A candidate is added when its score
reaches a threshold: on rows that training did not see, ``PRECISION`` of the
candidates above it were positive, and most of those at any score above it.

Everything that touches the texts is SQL functions: the fitted trees are
themselves turned into a column expression.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.session import materialize

KINDS = ("email", "ip", "card", "phone")

# A start is tried only where the previous match ended or a run begins, and
# loops never give back what they took: same matches, in linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a pattern to be worth trying.
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}
AT_MOST_255 = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"

# A letter right after the digits is taken along: it tells identifiers from numbers.
CANDIDATES = r"[^\s@]{1,64}@[^\s@]+|[+(]?[0-9](?:[0-9().\x20-]*[0-9])?[A-Za-z]?"
FEATURES = ("digits", "length", "dots", "marks", "letters", "at_signs", "after_letter")
PRECISION = 0.98
SPAN = "struct<start:int,stop:int,piece:string,before:string>"


def located(text: Column, pattern: str) -> Column:
    """All matches of a pattern, leftmost first and not overlapping: their
    start and stop in characters, the match, and the character before it."""
    zipped = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("piece"),
                          F.split(text, pattern, -1).alias("gap"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.char_length(x["gap"])
        stop = start + F.coalesce(F.char_length(x["piece"]), F.lit(0))
        span = F.struct(start.alias("start"), stop.alias("stop"), x["piece"].alias("piece"),
                        F.right(x["gap"], F.lit(1)).alias("before"))
        return F.struct(stop.alias("at"),
                        F.when(x["piece"].isNull(), done["spans"])
                        .otherwise(F.concat(done["spans"], F.array(span))).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    return F.aggregate(zipped, nothing, step, lambda done: done["spans"])


def digits(piece: Column) -> Column:
    return F.regexp_replace(piece, "[^0-9]", "")


def passes(kind: str, piece: Column) -> Column:
    n = F.length(digits(piece))
    return {"email": F.lit(True), "ip": piece.rlike(AT_MOST_255),
            "card": n.between(12, 19) & F.call_function("luhn_check", digits(piece)), "phone": n.between(9, 15)}[kind]


def certain_spans(text: Column, kind: str) -> Column:
    """The strict matches of one kind that pass its check."""
    none = F.array().cast(f"array<{SPAN}>")
    tried = F.contains(text, F.lit(NEEDED[kind])) & (F.lit(kind == "email") | text.rlike("[0-9]"))
    return F.when(tried, F.filter(located(text, PATTERNS[kind]), lambda s: passes(kind, s["piece"]))).otherwise(none)


def features(span: Column) -> dict[str, Column]:
    piece = span["piece"]

    def count(chars: str) -> Column:
        return F.length(F.regexp_replace(piece, f"[^{chars}]", ""))

    values = {"digits": count("0-9"), "length": F.char_length(piece), "dots": count("."),
              "marks": count(r"\x20()-"), "letters": count("A-Za-z"), "at_signs": count("@"),
              "after_letter": span["before"].rlike(r"\p{L}").cast("int")}
    return {name: value.cast("double") for name, value in values.items()}


def trees_as_column(model: GBTClassificationModel, values: dict[str, Column]) -> Column:
    """The boosted trees' score as an expression over the features."""

    def node(lines: list[str]) -> Column:
        line = lines.pop(0).strip()
        if line.startswith("Predict:"):
            return F.lit(float(line.split(":")[1]))
        at, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = node(lines)
        lines.pop(0)  # the matching "Else"
        return F.when(values[FEATURES[int(at)]] <= float(limit), low).otherwise(node(lines))

    trees = [node(tree.toDebugString.splitlines()[1:]) * weight
             for tree, weight in zip(model.trees, model.treeWeights)]
    return reduce(Column.__add__, trees)


def with_kind(n: int) -> Callable[[Column], Column]:
    return lambda span: F.struct(F.lit(n).alias("kind"), span.alias("span"))


def overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["stop"]) & (b["start"] < a["stop"])


def fit_selector(found: DataFrame) -> tuple[GBTClassificationModel, float] | None:
    """Boosted trees and the score from which a candidate counts; nothing if
    candidates of only one class exist or no threshold is precise enough."""
    rows = found.select("_key", F.explode("candidates").alias("c"), "certain")
    # Digits within a longer word belong to identifiers, even if they pass a check.
    free = (F.col("at_signs") > 0) | ((F.col("letters") == 0) & (F.col("after_letter") == 0))
    labelled = rows.select(
        F.xxhash64("_key", F.col("c")["start"]).alias("order"), *[v.alias(k) for k, v in features(F.col("c")).items()],
        F.exists("certain", lambda s: overlaps(s["span"], F.col("c"))).alias("hit"),
    ).withColumn("label", (F.col("hit") & free).cast("double"))
    held_out = (F.pmod("order", F.lit(4)) == 0).alias("held_out")
    weighted = labelled.groupBy(*FEATURES, "label", held_out).agg(F.count(F.lit(1)).cast("double").alias("n"))
    weighted = materialize(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(weighted), "pii")
    training = weighted.where(~F.col("held_out"))
    if training.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=8, maxDepth=5, seed=7, cacheNodeIds=False, weightCol="n").fit(training)
    held = model.transform(weighted.where("held_out"))
    by_score = (held.groupBy(F.round(vector_to_array("rawPrediction")[1], 2).alias("score"))
                .agg(F.sum(F.col("label") * F.col("n")).alias("hits"), F.sum("n").alias("n")).orderBy(F.desc("score")).collect())
    hits = rows = 0
    threshold = None
    for row in by_score:
        if row.hits < row.n / 2:  # from here down most candidates are negative
            break
        hits, rows = hits + row.hits, rows + row.n
        if hits >= PRECISION * rows:
            threshold = row.score
    return None if threshold is None else (model, threshold)


def joined(spans: Column) -> Column:
    """``kind:start:stop`` of each span, comma-joined, by start and then kind."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["span"]["start"], s["kind"], s["span"]["stop"])))
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, the number of certain spans of each kind
    (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), ``base`` (the certain
    spans as ``kind:start:stop``, comma-joined) and ``spans`` (those and the
    added ones).  Positions count characters; stops are exclusive.  Null and
    empty texts have no spans.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    each = docs.select(F.col(key).alias("_key"), body.alias("_text")).select(
        "_key", *[certain_spans(F.col("_text"), kind).alias(kind) for kind in KINDS],
        F.when(F.col("_text").rlike("[0-9@]"), located(F.col("_text"), CANDIDATES))
        .otherwise(F.array().cast(f"array<{SPAN}>")).alias("candidates"))
    tagged = [F.transform(kind, with_kind(n)) for n, kind in enumerate(KINDS)]
    found = materialize(each.select("_key", "candidates", F.concat(*tagged).alias("certain")), "pii")
    fitted = fit_selector(found)
    added = F.array().cast("array<struct<kind:int,span:" + SPAN + ">>")
    if fitted:
        model, threshold = fitted

        def wanted(c: Column) -> Column:
            return ~F.exists("certain", lambda s: overlaps(s["span"], c))

        def chosen(x: Column) -> Column:
            return trees_as_column(model, {name: x["traits"][name] for name in FEATURES}) >= threshold

        def with_traits(c: Column) -> Column:
            return F.struct(c.alias("span"), F.struct(*[v.alias(k) for k, v in features(c).items()]).alias("traits"))

        def kind_of(c: Column) -> Column:
            return (F.when(F.contains(c["piece"], F.lit("@")), 0).when(c["piece"].rlike(r"^[0-9]+(\.[0-9]+){3}$"), 1)
                    .when(F.length(digits(c["piece"])) >= 12, 2).otherwise(3))

        described = F.transform(F.filter("candidates", wanted), with_traits)
        added = F.transform(F.filter(described, chosen),
                            lambda x: F.struct(kind_of(x["span"]).alias("kind"), x["span"].alias("span")))
    kinds = F.transform("certain", lambda s: s["kind"])
    counts = [(F.size("certain") - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{kind}")
              for n, kind in enumerate(KINDS)]
    return found.select(F.col("_key").alias(key), *counts, joined(F.col("certain")).alias("base"),
                        joined(F.concat("certain", added)).alias("spans"))
