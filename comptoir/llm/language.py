"""Language identification by sparse multinomial logistic regression.

A text becomes the TF-IDF vector of its character n-grams (one to three
characters, lower case, hashed to ``BUCKETS`` features, length one).  One
weight vector per language is trained with follow-the-regularised-leader: its
L1 penalty keeps the weights of uninformative n-grams at exactly zero, its L2
penalty keeps the others small.  A temperature fitted on rows that training did
not see makes the probabilities honest.

Document frequencies cover every row that may be learnt from.  The weights are
trained on a bounded sample, ``SAMPLE_PER_LANGUAGE`` documents of each
language, so the driver's work does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1 << 16
LONGEST_NGRAM = 3
SAMPLE_PER_LANGUAGE = 500
UNKNOWN = "und"


def ngram_buckets(text: str) -> np.ndarray:
    """The feature of each character n-gram of a text, repeats included."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    points = np.where((points < 65) | ((points > 90) & (points < 97)), np.uint64(32), points)  # digits, signs, spaces
    key, found = np.zeros(len(points), np.uint64), []
    for n in range(1, LONGEST_NGRAM + 1):
        if len(points) < n:
            break
        key = key[:len(points) - n + 1] * np.uint64(0x1F0A4B3D5C7) + points[n - 1:] + np.uint64(n)
        found.append((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48))
    return np.concatenate(found).astype(np.int64) if found else np.zeros(0, np.int64)


def tfidf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features that occur in a text and their weights, of length one."""
    counts = np.bincount(ngram_buckets(text), minlength=BUCKETS)
    at = np.flatnonzero(counts)
    weights = np.log1p(counts[at]) * idf[at]
    norm = np.sqrt(weights @ weights)
    return at, weights / norm if norm else weights


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many rows of ``_text`` each feature occurs, and the number of rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(BUCKETS + 1, np.int64), np.zeros(BUCKETS, bool)
        for batch in batches:
            for text in batch.column("_text").to_pylist():
                rows[ngram_buckets(text)] = True
                at = np.flatnonzero(rows)
                total[at] += 1
                rows[at] = False
                total[BUCKETS] += 1  # the last entry counts rows
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"feature": at.astype(np.int32), "n": total[at]})

    got = (texts.select("_text").mapInArrow(count, "feature int, n long")
           .groupBy("feature").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(BUCKETS + 1, np.int64)
    total[np.asarray(got["feature"], np.int64)] = np.asarray(got["n"], np.int64)
    return total[:BUCKETS], int(total[BUCKETS])


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int,
               epochs: int = 4, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02,
               l2: float = 0.1) -> np.ndarray:
    """Weights (feature by class) by follow-the-regularised-leader: each
    coordinate keeps its summed gradients and squared gradients, from which
    its weight under both penalties follows in closed form."""
    z, squares = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(at):
        pull = z[at]
        return -(np.sign(pull) * np.maximum(np.abs(pull) - l1, 0)) / ((beta + np.sqrt(squares[at])) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            now = weights(at)
            miss = softmax(x @ now)
            miss[labels[i]] -= 1
            gradient = x[:, None] * miss
            rate = (np.sqrt(squares[at] + gradient ** 2) - np.sqrt(squares[at])) / alpha
            z[at] += gradient - rate * now
            squares[at] += gradient ** 2
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores that makes the true labels likeliest."""
    if len(scores) == 0:
        return 1.0
    grid = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def predict_language(docs: DataFrame, learn: DataFrame, key: str = "doc_id", text: str = "text",
                     label: str = "lang") -> DataFrame:
    """(``key``, ``lang_pred``, ``score``) for every row of ``docs``.

    ``learn`` holds rows (``key``, ``text``, ``label``) to learn from; those
    with a null text or label are ignored.  A null text, or one without a
    letter, is ``und`` with score 0, and so is every text if there is nothing
    to learn from.  Equal scores go to the language first in the alphabet.
    """
    spark = docs.sparkSession
    usable = (learn.where(F.col(text).isNotNull() & F.col(label).isNotNull())
              .select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.col(label).alias("_label")))
    frequency, rows = document_frequencies(usable)
    idf = np.log((1 + rows) / (1 + frequency)) + 1
    first = Window.partitionBy("_label").orderBy(F.xxhash64("_key"), "_key")
    chosen = (usable.select("_key", "_label").withColumn("_n", F.row_number().over(first))
              .where(F.col("_n") <= SAMPLE_PER_LANGUAGE).select("_key"))

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, body in zip(batch.column("_label").to_pylist(), batch.column("_text").to_pylist()):
                at, x = tfidf(body, idf)
                yield pa.RecordBatch.from_pydict({
                    "_label": [name], "at": [at.astype(np.int32).tobytes()], "x": [x.astype(np.float32).tobytes()]})

    sample = (usable.join(F.broadcast(chosen), "_key", "left_semi")
              .select("_label", "_text").mapInArrow(featurise, "_label string, at binary, x binary")
              .toArrow().to_pylist())
    sample.sort(key=lambda r: (r["_label"], r["at"]))
    names = sorted({r["_label"] for r in sample})
    vectors = [(np.frombuffer(r["at"], np.int32), np.frombuffer(r["x"], np.float32).astype(float)) for r in sample]
    labels = np.array([names.index(r["_label"]) for r in sample], int)
    held = np.arange(len(sample)) % 5 == 4
    trained = np.flatnonzero(~held)
    weights = train_ftrl([vectors[i] for i in trained], labels[trained], len(names)) if names else np.zeros((BUCKETS, 1))
    temperature = fit_temperature(np.array([vectors[i][1] @ weights[vectors[i][0]] for i in np.flatnonzero(held)]),
                                  labels[held])
    shared = spark.sparkContext.broadcast((idf, weights / temperature, names))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, weights, names = shared.value
        for batch in batches:
            found, sure = [], []
            for body in batch.column("_text").to_pylist():
                if body is None or not names:
                    found.append(UNKNOWN)
                    sure.append(0.0)
                    continue
                at, x = tfidf(body, idf)
                chance = softmax(x @ weights[at])
                found.append(names[int(chance.argmax())])
                sure.append(float(chance.max()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_key"), pa.array(found, pa.string()), pa.array(sure, pa.float64())],
                ["_key", "lang_pred", "score"])

    readable = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("_key"), readable.alias("_text"))
            .mapInArrow(predict, f"_key {kind}, lang_pred string, score double")
            .withColumnRenamed("_key", key))
