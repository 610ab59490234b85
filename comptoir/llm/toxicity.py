"""Toxicity scores from two class-conditional Kneser-Ney models.

Both models predict each letter from the four before it: one is counted on
toxic documents, the other on ordinary ones.  Short letter sequences, not
whole words, let inflected and misspelt insults share their evidence.  Where a
class has not seen a sequence it backs off to lower orders that both classes
share, estimated from continuation counts (in how many contexts a sequence
occurs, not how often), so an expression that is rare in both says nothing.

A document's evidence is the toxic minus the ordinary log-likelihood, divided
by length.  It is taken over every window of ``WINDOW`` letters and the
strongest window counts, so that one insult weighs the same in a short text
and in a very long one.  A logistic curve turns the evidence into a
probability.

Letters are folded to 32 symbols, hence a model has at most 32^5 entries
whatever the corpus; that bounds what is collected and broadcast.  Counts cover
every labelled training document.

To be counted, a text must meet its label, hence a shuffle.  A bitmap of hashed
label keys, of fixed size, first drops most texts that have no label.  Different
keys can share a bit, so the join still decides; the more labels there are, the
more texts pass for nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.llm.bytetext import Slab, free_unused, slabs, squeezed
from comptoir.llm.tables import text_bytes
from comptoir.session import materialize

ORDER = 5
SYMBOLS = 32
DISCOUNT = 0.75
WINDOW = 16
# Scored training documents of each class that the logistic curve is fitted on.
CALIBRATION_ROWS = 20_000
# Size of the bitmap of labelled keys, in bits (8 MB), and of the pieces it is built in.
KEY_BITS = 1 << 26
PIECE_BITS = 1 << 15

# a-z (either case) are 1-26, bytes of non-ASCII letters 27-31, the rest separates.
FOLDED = np.zeros(256, np.uint8)
FOLDED[97:123] = FOLDED[65:91] = np.arange(1, 27)
FOLDED[128:] = 27 + np.arange(128) % 5


def sequences(symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``ORDER``-letter sequence that starts at each symbol, as a number,
    and which of them lie within one document."""
    padded = np.concatenate([symbols, np.zeros(ORDER, np.uint8)]).astype(np.int32)
    keys = np.zeros(len(symbols), np.int32)
    for j in range(ORDER):
        keys = keys * SYMBOLS + padded[j:j + len(symbols)]
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(symbols))
    return keys, left >= ORDER


def key_bit(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(KEY_BITS))


def labelled_bits(labelled: DataFrame) -> np.ndarray:
    """The bitmap in which the bit of every labelled key is set."""
    pieces = (labelled.select(key_bit("_key").alias("bit"))
              .groupBy(F.floor(F.col("bit") / PIECE_BITS).alias("piece"))
              .agg(F.bitmap_construct_agg(F.col("bit") % PIECE_BITS).alias("bits")))
    bitmap = np.zeros((KEY_BITS // PIECE_BITS, PIECE_BITS // 8), np.uint8)
    for piece, bits in pieces.collect():
        bitmap[piece] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def packed_texts(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Texts that may have a label, compressed for the join with it."""
    shared = docs.sparkSession.sparkContext.broadcast(labelled_bits(labelled))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=3)
        for batch in batches:
            bit = np.asarray(batch.column("_bit"))
            batch = batch.filter(pa.array((shared.value[bit >> 3] >> (bit & 7) & 1).astype(bool)))
            texts = batch.column("_text").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("_key"), pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary()),
                 pa.array([len(t) for t in texts], pa.int64())], ["_key", "_packed", "_size"])
            del texts
            free_unused()

    kind = docs.schema["_key"].dataType.simpleString()
    return (docs.select("_key", "_text", key_bit("_key").alias("_bit"))
            .mapInArrow(pack, f"_key {kind}, _packed binary, _size long"))


def unpacked_texts(batch: pa.RecordBatch) -> pa.Array:
    codec = pa.Codec("zstd")
    return pa.array([codec.decompress(t, size, asbytes=True) for t, size in
                     zip(batch.column("_packed").to_pylist(), batch.column("_size").to_pylist())], pa.binary())


def sequence_counts(labelled: DataFrame) -> DataFrame:
    """(``sequence``, ``toxic``, ``ordinary``): how often each letter sequence
    occurs in documents of each class, from packed texts and ``_toxic``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: list[list[tuple[np.ndarray, np.ndarray]]] = [[], []]

        def merged(parts):
            keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            return [(keys, np.bincount(where, np.concatenate([n for _, n in parts]), len(keys)))]

        # Few texts at a time, since they grow several times when they are unpacked.
        for batch in (b.slice(at, 1024) for b in batches for at in range(0, len(b), 1024)):
            toxic = np.asarray(batch.column("_toxic"))
            for slab in slabs(unpacked_texts(batch), 2 << 20):
                symbols, bounds = squeezed(slab, FOLDED)
                keys, whole = sequences(symbols, bounds)
                is_toxic = np.repeat(toxic[slab.rows], np.diff(bounds))
                for label in (0, 1):
                    got = np.unique(keys[whole & (is_toxic == label)], return_counts=True)
                    totals[label].append(got)
                    if len(totals[label]) > 4:
                        totals[label] = merged(totals[label])
        for label, parts in enumerate(totals):
            if parts:
                (keys, n), = merged(parts)
                zero = np.zeros(len(keys), np.int64)
                counts = n.astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "sequence": keys.astype(np.int32), "toxic": counts if label else zero,
                    "ordinary": zero if label else counts})

    partial = labelled.select("_packed", "_size", "_toxic").mapInArrow(
        count, "sequence int, toxic long, ordinary long")
    return partial.groupBy("sequence").agg(F.sum("toxic").alias("toxic"),
                                           F.sum("ordinary").alias("ordinary"))


def smoothed(rows: np.ndarray, backoff: np.ndarray) -> np.ndarray:
    """Interpolated Kneser-Ney: discounted counts of the next letter (one row
    per context) plus the freed mass spread as the backoff model says."""
    total = np.maximum(rows.sum(1, keepdims=True), 1)
    seen = (rows > 0).sum(1, keepdims=True)
    return np.where(seen > 0, np.maximum(rows - DISCOUNT, 0) / total + DISCOUNT * seen / total * backoff,
                    backoff)


def log_ratios(sequence: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log P(letter | toxic, context) - log P(letter | ordinary, context), with
    one row per context that occurs, and the row of each context.  Row 0 is
    all zero and serves contexts that neither class has seen."""
    shared = np.full((1, SYMBOLS), 1 / SYMBOLS)
    for order in range(1, ORDER):
        longer = np.unique(sequence % SYMBOLS ** (order + 1))  # distinct sequences one letter longer
        rows = np.bincount(longer % SYMBOLS ** order, minlength=SYMBOLS ** order).reshape(-1, SYMBOLS)
        shared = smoothed(rows, shared[np.arange(len(rows)) % len(shared)])
    contexts, at = np.unique(sequence // SYMBOLS, return_inverse=True)
    logs = []
    for counts in (toxic, ordinary):
        rows = np.zeros((len(contexts), SYMBOLS))
        rows[at, sequence % SYMBOLS] = counts
        logs.append(np.log(smoothed(rows, shared[contexts % len(shared)])))
    index = np.zeros(SYMBOLS ** (ORDER - 1), np.int32)
    index[contexts] = np.arange(1, len(contexts) + 1)
    return np.concatenate([np.zeros((1, SYMBOLS)), logs[0] - logs[1]]).astype(np.float32), index


def window_evidence(slab: Slab, ratios: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Each document's largest mean log-ratio over ``WINDOW`` letters."""
    symbols, bounds = squeezed(slab, FOLDED)
    keys, whole = sequences(symbols, bounds)
    gain = np.where(whole, ratios[index[keys // SYMBOLS], keys % SYMBOLS], 0)
    sums = np.concatenate([[0.0], np.cumsum(gain, dtype=np.float64)])
    start = np.arange(len(symbols))
    end = np.minimum(start + WINDOW, np.repeat(bounds[1:], np.diff(bounds)))
    return np.maximum.reduceat((sums[end] - sums[start]) / WINDOW, bounds[:-1])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-5) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, both classes weighing the same."""
    if len(np.unique(y)) < 2:
        return 0.0, 0.0 if len(y) == 0 else (-10.0 if y[0] == 0 else 10.0)
    weight = np.where(y == 1, 0.5 / (y == 1).mean(), 0.5 / (y == 0).mean()) / len(y)
    features = np.stack([x, np.ones(len(x))], 1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        gradient = features.T @ (weight * (p - y)) + ridge * beta * [1, 0]
        hessian = (features * (weight * p * (1 - p) + 1e-9)[:, None]).T @ features + np.diag([ridge, 1e-9])
        step = np.linalg.solve(hessian, gradient)
        beta -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def toxicity_scores(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                    label: str = "toxic") -> DataFrame:
    """(``key``, ``score``, ``predicted``) for every row of ``docs``.

    ``labels`` holds (``key``, ``label``) of the rows to learn from, 1 for
    toxic; rows with a null label or key are ignored.  Null and empty texts
    have no evidence and get the score of evidence zero.  Without labelled rows of both
    classes every document gets the label seen (0.5, if there is none).
    """
    kind = docs.schema[key].dataType.simpleString()
    labelled = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
                .groupBy(F.col(key).cast(kind).alias("_key")).agg((F.max(label) > 0).cast("int").alias("_toxic")))
    texts = docs.select(F.col(key).alias("_key"), text_bytes(text).alias("_text"))
    model = sequence_counts(packed_texts(texts, labelled).join(labelled, "_key")).toArrow()
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(
        log_ratios(*(np.asarray(model[c]) for c in ("sequence", "toxic", "ordinary"))))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios, index = shared.value
        for batch in batches:
            found = [window_evidence(slab, ratios, index) for slab in slabs(batch.column("_text"), 2 << 20)]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_key"), pa.array(np.concatenate(found))], ["_key", "_evidence"])

    weighed = materialize(texts.mapInArrow(weigh, f"_key {kind}, _evidence double"), "toxicity")
    ranked = weighed.join(labelled, "_key")
    fitted = [ranked.where(F.col("_toxic") == value).orderBy(F.xxhash64("_key")).limit(CALIBRATION_ROWS)
              for value in (0, 1)]
    sample = fitted[0].unionByName(fitted[1]).select("_evidence", "_toxic").toArrow()
    slope, intercept = fit_logistic(np.asarray(sample["_evidence"], float), np.asarray(sample["_toxic"], float))
    score = 1 / (1 + F.exp(-(F.lit(slope) * F.col("_evidence") + F.lit(intercept))))
    return (weighed.select(F.col("_key").alias(key), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
