"""Document quality from its lines, by a linear-chain conditional random field.

Each line is good or bad.  What speaks for either is how the line looks (its
letters, capitals, digits, symbols, word lengths and repeats), how the lines next
to it look, and whether those are bad themselves: junk comes in runs.  Forward and
backward sums over the chain give each line's probability of being bad.  A
document's evidence is their mean, weighted by length, and a logistic curve turns
that into the probability that the document is good.

Labels exist for documents only.  At first every line takes its document's label.
Then the lines of bad documents are labelled anew: those that the model takes for
good become good, but the worst one stays bad.

The model is fitted on runs of at most ``RUN_LINES`` lines from ``TRAINING_DOCS``
labelled documents.  Scores cover whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.bytetext import Slab, mixed, prefix_hashes, slabs, span_hashes, word_spans
from comptoir.llm.tables import text_bytes
from comptoir.llm.toxicity import fit_logistic

TRAINING_DOCS = 4000
RUN_LINES = 64
ROUNDS = 3
STEPS = 120
RIDGE = 1e-3
LOOKS = 12  # numbers that describe a line

# Kinds of bytes: capitals, digits, white space, marks found in prose, other symbols.
KINDS = np.zeros((256, 5), bool)
KINDS[65:91, 0] = True
KINDS[48:58, 1] = True
KINDS[[32, 9, 11, 12, 13], 2] = True
KINDS[[ord(c) for c in ".,;:'\"-?()"], 3] = True
KINDS[33:127, 4] = True
KINDS[97:123, 4] = False
KINDS[:, 4] &= ~KINDS[:, :4].any(1)
END_OF_SENTENCE = np.isin(np.arange(256), [ord(c) for c in ".?!:\""])


def lines_of(slab: Slab) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line, and the index of each document's first line,
    closed by the number of lines.  An empty text has one empty line."""
    breaks = np.flatnonzero(slab.data == 10)
    n_lines = np.diff(np.searchsorted(breaks, slab.bounds)) + 1
    first = np.concatenate([[0], np.cumsum(n_lines)])
    starts = np.zeros(first[-1], np.int64)
    opens = np.zeros(first[-1], bool)
    opens[first[:-1]] = True
    starts[opens], starts[~opens] = slab.bounds[:-1], breaks + 1
    ends = np.empty_like(starts)
    ends[first[1:] - 1] = slab.bounds[1:]
    inner = np.ones(len(ends), bool)
    inner[first[1:] - 1] = False
    ends[inner] = breaks
    return starts, ends, first


def looks(slab: Slab, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What each line looks like, as numbers from 0 to about 1."""
    size = ends - starts
    some = np.maximum(size, 1)
    columns = []
    for kind in KINDS.T:
        before = np.concatenate([[0], np.cumsum(kind[slab.data], dtype=np.int64)])
        columns.append((before[ends] - before[starts]) / some)
    words, closes, _ = word_spans(slab.data, slab.bounds, KINDS[:, 2] | (np.arange(256) == 10))
    line = np.searchsorted(starts, words, "right") - 1
    n_words = np.bincount(line, minlength=len(starts))
    sums = prefix_hashes(slab.data)
    text = span_hashes(*sums, words, closes)
    again = np.zeros(len(words), bool)
    again[1:] = (text[1:] == text[:-1]) & (line[1:] == line[:-1])
    with np.errstate(over="ignore"):
        _, new = np.unique(mixed(text + line.astype(np.uint64)), return_index=True)
        doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
        _, new_line = np.unique(mixed(span_hashes(*sums, starts, ends) + doc.astype(np.uint64)), return_index=True)
    repeated = np.ones(len(starts))
    repeated[new_line] = 0
    some_words = np.maximum(n_words, 1)
    last = np.where(size > 0, slab.data[np.maximum(ends - 1, 0)] if len(slab.data) else 0, 0)
    return np.stack([
        *columns, np.log1p(size) / 8, np.minimum(np.bincount(line, closes - words, len(starts)) / some_words / 20, 2),
        np.bincount(line, again, len(starts)) / some_words,
        1 - np.bincount(line[new], minlength=len(starts)) / some_words * (n_words > 0) - (n_words == 0),
        repeated * (size > 0), END_OF_SENTENCE[last], size == 0], 1).astype(np.float32)


def with_neighbours(own: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's looks, those of the lines before and after it in its document, and a constant."""
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.concatenate([own, before, after, np.ones((len(own), 1), np.float32)], 1)


def running_products(steps: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For each line the product of the 2 x 2 matrices from its document's first
    line on, up to a factor.  Spans of 1, 2, 4, ... lines are joined, so that a long
    document needs few rounds."""
    total, reach = steps.copy(), 1
    while True:
        on = np.flatnonzero(place >= reach)
        if len(on) == 0:
            return total
        joined = total[on - reach] @ total[on]
        total[on] = joined / joined.max(axis=(1, 2), keepdims=True)
        reach *= 2


def chances(score: np.ndarray, turn: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each line is bad, and of each (state of the line before,
    state) pair, by forward and backward sums; zero for the pairs of first lines.

    ``score`` is what speaks for bad in each line, ``turn`` what speaks for each pair."""
    place = np.arange(len(score)) - np.repeat(first[:-1], np.diff(first))
    left = np.repeat(first[1:], np.diff(first)) - 1 - np.arange(len(score))
    states = np.stack([np.ones(len(score)), np.exp(np.clip(score, -30, 30))], 1)
    steps = np.exp(turn)[None] * states[:, None, :]
    forward = np.where((place == 0)[:, None, None], states[:, None, :], steps)
    forward = running_products(forward, place)[:, 0]
    after = np.tile(np.ones((2, 2)), (len(score), 1, 1))
    after[:-1][left[:-1] > 0] = steps[1:][left[:-1] > 0].transpose(0, 2, 1)
    backward = running_products(after[::-1], left[::-1])[::-1, 0]
    both = forward * backward
    pairs = np.zeros((len(score), 2, 2))
    on = np.flatnonzero(place > 0)
    pairs[on] = forward[on - 1][:, :, None] * steps[on] * backward[on][:, None, :]
    pairs[on] /= pairs[on].sum(axis=(1, 2), keepdims=True)
    return both[:, 1] / both.sum(1), pairs


def fit(lines: np.ndarray, first: np.ndarray, bad: np.ndarray, weights: np.ndarray, turn: np.ndarray):
    """Weights of the lines' looks and of the pairs that make the labels ``bad``
    likeliest.  Steps grow while the slope keeps its sign and shrink when it turns."""
    inner = np.ones(len(lines), bool)
    inner[first[:-1]] = False
    inner = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (bad[inner - 1], bad[inner]), 1)
    at = np.concatenate([weights, turn.ravel()])
    step, before = np.full(len(at), 0.05), np.zeros(len(at))
    for _ in range(STEPS):
        chance, pairs = chances(lines @ at[:-4], at[-4:].reshape(2, 2), first)
        slope = np.concatenate([(bad - chance) @ lines, (seen - pairs.sum(0)).ravel()]) / len(lines) - RIDGE * at
        step = np.clip(step * np.where(slope * before > 0, 1.2, np.where(slope * before < 0, 0.5, 1)), 1e-4, 1)
        at += step * np.sign(slope)
        before = slope
    return at[:-4], at[-4:].reshape(2, 2)


def evidence(chance: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each document's share of bad text: its lines' chances, weighted by length."""
    return np.add.reduceat(chance * size, first[:-1]) / np.add.reduceat(size, first[:-1])


def learnt(sample: pa.Table) -> tuple:
    """The model: weights of looks and pairs, and the slope and intercept of the curve."""
    n_lines = np.asarray(sample["n_lines"], np.int64)
    good = np.asarray(sample["good"])
    first = np.concatenate([[0], np.cumsum(n_lines)])
    if len(n_lines) == 0:
        return np.zeros(3 * LOOKS + 1), np.zeros((2, 2)), 0.0, 0.0
    lines = np.frombuffer(b"".join(sample["lines"].to_pylist()), np.float32).reshape(first[-1], -1).astype(np.float64)
    size = np.frombuffer(b"".join(sample["sizes"].to_pylist()), np.int64)
    doc = np.repeat(np.arange(len(n_lines)), n_lines)
    weights, turn, chance = np.zeros(lines.shape[1]), np.zeros((2, 2)), np.ones(len(lines))
    for _ in range(ROUNDS):
        worst = np.maximum.reduceat(chance, first[:-1])
        bad = ((good[doc] == 0) & ((chance >= 0.5) | (chance == worst[doc]))).astype(np.int64)
        weights, turn = fit(lines, first, bad, weights, turn)
        chance, _ = chances(lines @ weights, turn, first)
    return weights, turn, *fit_logistic(-evidence(chance, size, first), good)


def document_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                     label: str = "quality", keep_from: float = 0.3) -> DataFrame:
    """(``key``, ``score``, ``predicted``, ``n_lines``, ``n_bad_lines``) for every row of ``docs``.

    ``labels`` holds (``key``, ``label``) of the rows to learn from, 1 for good ones;
    rows with a null label or key are ignored, and of a repeated key the highest
    label counts.  ``predicted`` is 1 from a score of ``keep_from`` on.  A null or empty
    text is one empty line.  If labels of one class are missing, every document
    gets the label seen (0.5, if there is none).
    """
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("_key"), text_bytes(text).alias("_text"))
    # A bounded number of rows, hence small enough to send to every executor.
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(key).cast(kind).alias("_key")).agg((F.max(label) > 0).cast("int").alias("good"))
              .orderBy(F.xxhash64("_key"), "_key").limit(TRAINING_DOCS))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = batch.column("good")
            where = np.asarray(batch.column("at")).astype(np.float64) / 2.0 ** 32
            for slab in slabs(batch.column("_text")):
                starts, ends, first = lines_of(slab)
                lines = with_neighbours(looks(slab, starts, ends, first), first)
                begin = first[:-1] + (where[slab.rows] * np.maximum(np.diff(first) - RUN_LINES + 1, 1)).astype(np.int64)
                end = np.minimum(begin + RUN_LINES, first[1:])
                yield pa.RecordBatch.from_arrays([
                    good.slice(slab.rows.start, len(begin)), pa.array(end - begin),
                    pa.array([lines[b:e].tobytes() for b, e in zip(begin, end)], pa.binary()),
                    pa.array([(ends[b:e] - starts[b:e] + 1).tobytes() for b, e in zip(begin, end)], pa.binary())],
                    ["good", "n_lines", "lines", "sizes"])

    sample = (texts.join(F.broadcast(chosen), "_key").select("_text", "good", F.crc32(F.col("_key").cast("string").cast("binary")).alias("at"))
              .mapInArrow(describe, "good int, n_lines long, lines binary, sizes binary"))
    shared = docs.sparkSession.sparkContext.broadcast(learnt(sample.toArrow()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, turn, slope, intercept = shared.value
        for batch in batches:
            for slab in slabs(batch.column("_text")):
                starts, ends, first = lines_of(slab)
                chance, _ = chances(with_neighbours(looks(slab, starts, ends, first), first) @ weights, turn, first)
                share = evidence(chance, ends - starts + 1, first)
                value = 1 / (1 + np.exp(-np.clip(intercept - slope * share, -700, 700)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_key").slice(slab.rows.start, len(share)), pa.array(value),
                     pa.array((value >= keep_from).astype(np.int32)), pa.array(np.diff(first)),
                     pa.array(np.add.reduceat((chance >= 0.5).astype(np.int64), first[:-1]))],
                    ["_key", "score", "predicted", "n_lines", "n_bad_lines"])

    return texts.mapInArrow(score, f"_key {kind}, score double, predicted int, n_lines long, n_bad_lines long"
                            ).withColumnRenamed("_key", key)
