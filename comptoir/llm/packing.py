"""Packing documents into training sequences by minimum bin slack.

Each document is tokenised and closed with an end id, then cut at multiples of
the sequence length; only its last piece is shorter.  Which lengths share a
sequence is decided on the histogram of piece lengths, at most one entry per
possible length however many documents there are: the longest remaining piece opens
a sequence, and a subset-sum over the other lengths (a bitset of reachable
sums) finds the multiset that fills the rest closest to capacity.  That pattern
is repeated as often as the counts allow, so a few thousand patterns place any
number of pieces.

Pieces take their places in the patterns by rank among the pieces of their
length.  The rank is the count in earlier partitions plus the place within the
own one, so no length, however common, is gathered in one task.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.llm.bytetext import free_unused
from comptoir.llm.wordcache import WordCache
from comptoir.session import materialize

END_ID = 1
# The vocabulary is matched within words, except where a text holds these signs:
# Python parts words there, the tokenizer does not.
UNUSUAL = {0x1C, 0x1D, 0x1E, 0x1F}

_caches: dict[str, tuple] = {}


def token_ids(texts: list[str], tokenizer_file: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, without special tokens, and each text's bounds."""
    if tokenizer_file not in _caches:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)

        def encode(words: list[str]) -> list[list[int]]:
            return [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

        _caches[tokenizer_file] = WordCache(encode), encode
    cache, encode = _caches[tokenizer_file]
    unusual = {i for i, text in enumerate(texts) if any(chr(c) in text for c in UNUSUAL)}
    ids, bounds = cache.lookup([[] if i in unusual else text.split() for i, text in enumerate(texts)])
    if unusual:
        parts = [np.array(encode([text])[0], np.uint32) if i in unusual else ids[bounds[i]:bounds[i + 1]]
                 for i, text in enumerate(texts)]
        ids, bounds = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    return ids, bounds


def cut_pieces(docs: DataFrame, key: str, text: str, tokenizer_file: str, capacity: int) -> DataFrame:
    """One row per piece, with its partition and its place among that
    partition's pieces of the same length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, met = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 512):
                chunk = batch.slice(at, 512)
                ids, bounds = token_ids(chunk.column("_text").to_pylist(), tokenizer_file)
                rows = []
                for i in range(len(chunk)):
                    own = np.append(ids[bounds[i]:bounds[i + 1]], END_ID).astype("<u4")
                    for start in range(0, len(own), capacity):
                        piece = own[start:start + capacity]
                        rows.append((i, start, len(piece), zlib.crc32(piece.tobytes()), len(own), met[len(piece)]))
                        met[len(piece)] += 1
                i, *columns = map(np.array, zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("_key").take(pa.array(i)), *(pa.array(c.astype(np.int64)) for c in columns),
                     pa.array(np.full(len(i), part, np.int32))],
                    ["_key", "start", "length", "ids_crc32", "doc_tokens", "place", "part"])
        # The next job in this worker may need the memory.
        _caches.clear()
        free_unused()

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text")).mapInArrow(
        cut, f"_key {kind}, start long, length long, ids_crc32 long, doc_tokens long, place long, part int")


def fullest_fill(counts: np.ndarray, room: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum comes as close
    to ``room`` as the remaining ``counts`` allow, without exceeding it."""
    reachable, steps, within = 1, [], (1 << (room + 1)) - 1
    for length in np.flatnonzero(counts[:room + 1])[::-1].tolist():
        left, times = min(int(counts[length]), room // length), 1
        while left and not reachable >> room & 1:
            times = min(times, left)
            steps.append((length, times, reachable))
            reachable |= (reachable << (length * times)) & within
            left, times = left - times, times * 2
        if reachable >> room & 1:
            break
    total, taken = reachable.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            taken[length] = taken.get(length, 0) + times
    return taken


def sequence_patterns(counts: np.ndarray) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: rows (length, from rank, to rank,
    first sequence, pieces of this length per sequence, offset of the first)."""
    capacity, counts = len(counts) - 1, counts.copy()
    used, sequence, slots = np.zeros(capacity + 1, np.int64), 0, []
    for length in range(capacity, 0, -1):
        while counts[length]:
            counts[length] -= 1
            pattern = fullest_fill(counts, capacity - length)
            counts[length] += 1
            pattern[length] = pattern.get(length, 0) + 1
            repeats = min(int(counts[size]) // n for size, n in pattern.items())
            offset = 0
            for size, n in pattern.items():
                slots.append((size, int(used[size]), int(used[size]) + n * repeats, sequence, n, offset))
                used[size] += n * repeats
                counts[size] -= n * repeats
                offset += size * n
            sequence += repeats
    return slots


def pack_documents(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                   capacity: int = 2048) -> DataFrame:
    """One row per piece: ``key``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.

    A null or empty text is the end id alone.  Every id lies in one piece.
    """
    spark = docs.sparkSession
    pieces = materialize(cut_pieces(docs, key, text, tokenizer_file, capacity), "packing")
    per_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    slots = spark.createDataFrame(
        sequence_patterns(counts),
        "length long, from_rank long, to_rank long, first_sequence long, times long, first_offset long")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = (pieces.join(before, ["length", "part"])
              .withColumn("rank", F.col("before") + F.col("place")).alias("p"))
    # At most a few rows for each length up to the capacity.
    fits = ((F.col("p.length") == F.col("s.length")) & (F.col("rank") >= F.col("from_rank"))
            & (F.col("rank") < F.col("to_rank")))
    within = F.col("rank") - F.col("from_rank")
    return ranked.join(F.broadcast(slots).alias("s"), fits).select(
        F.col("_key").alias(key), "start", "p.length", "ids_crc32", "doc_tokens",
        (F.col("first_sequence") + F.floor(within / F.col("times"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + within % F.col("times") * F.col("p.length")).alias("offset"))
