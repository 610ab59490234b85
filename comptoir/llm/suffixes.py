"""Removal of long byte strings that occur more than once in a corpus.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts
somewhere else.  Within a task such strings are found with a suffix array,
built by two-stage sorting: only suffixes smaller than their successor are
sorted directly, the others follow from them by scanning the buckets of equal
first bytes.  Neighbours in the array that have ``LENGTH`` bytes in common are repeats.

To spread the work, equal strings must meet in one task.  Of every run of
``LENGTH`` bytes the ``ANCHOR``-byte substring with the smallest hash is chosen, so
equal strings choose the same one, their anchor.  An anchor's surroundings, as
far as a string around it can reach, go to the task of that anchor if it occurs
again.  Equal surroundings are sent once with a mark that all in them is
repeated; if an anchor has no others, nothing needs sorting.

An anchor in a very common passage can have more surroundings than a task holds.
They are dealt out in parts, each with a suffix array of its own.  Of each different string
a part hands on the hash and one place, and strings that several parts hand on are repeats too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.llm.bytetext import mixed, prefix_hashes, slabs, span_hashes
from comptoir.llm.tables import text_bytes
from comptoir.session import materialize

LENGTH = 200
ANCHOR = 100
REACH = LENGTH - ANCHOR
# Surroundings of different anchors are sorted together up to this many bytes.
TOGETHER = 1 << 20
# An anchor with more different surroundings than this is dealt out in parts of about this many.
PART = 4096


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash, place, document and hashed surroundings of each anchor in a slab."""
    none = tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.uint64))
    if len(data) < LENGTH:
        return none
    sums, back = prefix_hashes(data)
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = span_hashes(sums, back, at, at + ANCHOR) | np.uint64(1)
    least = sliding(hashes, REACH + 1, np.minimum)  # of the string that starts at each byte
    ends = np.repeat(bounds[1:], np.diff(bounds))
    least[np.arange(len(least)) + LENGTH > ends[:len(least)]] = 0  # it would leave the document
    rim = np.zeros(REACH, np.uint64)
    chosen = np.flatnonzero(hashes == sliding(np.concatenate([rim, least, rim]), REACH + 1, np.maximum)[:len(hashes)])
    doc = np.searchsorted(bounds, chosen, "right") - 1
    low, high = np.maximum(chosen - REACH, bounds[doc]), np.minimum(chosen + LENGTH, bounds[doc + 1])
    with np.errstate(over="ignore"):
        around = mixed(span_hashes(sums, back, low, high) + (chosen - low).astype(np.uint64))
    return hashes[chosen], chosen - bounds[doc], doc, around


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix, in order of their first ``LENGTH`` bytes at least."""
    n = len(text)
    # A suffix is smaller than its successor if its first byte is smaller than the next different one.
    change = np.flatnonzero(np.diff(text.astype(np.int16)))
    rises = np.zeros(n, bool)
    following = np.searchsorted(change, np.arange(n))
    inner = following < len(change)
    rises[inner] = text[change[following[inner]]] < text[change[following[inner]] + 1]
    raw = text.tobytes()
    direct = np.flatnonzero(rises)
    direct = np.array(sorted(direct.tolist(), key=lambda i: raw[i:i + LENGTH]), np.int64)
    direct = np.split(direct, np.searchsorted(text[direct], np.arange(1, 256)))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))  # its successor, the empty suffix, comes first
    result = []

    def before(suffixes: np.ndarray) -> np.ndarray:
        """The suffixes one byte longer that are not sorted directly, in the same order."""
        longer = suffixes[suffixes > 0] - 1
        return longer[~rises[longer]]

    for byte in range(256):
        ready = np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, np.int64)
        bucket = [ready]
        while len(ready):
            ready = before(ready)
            ready = ready[text[ready] == byte]
            bucket.append(ready)
        bucket = np.concatenate([*bucket, direct[byte]])
        result.append(bucket)
        longer = before(bucket)
        longer = longer[text[longer] > byte]
        longer = longer[np.argsort(text[longer], kind="stable")]
        values, first = np.unique(text[longer], return_index=True)
        for value, part in zip(values, np.split(longer, first[1:])):
            induced[value].append(part)
    return np.concatenate(result)


def common_neighbours(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix but the first: has it ``LENGTH`` bytes in common with the one before?"""
    padded = np.concatenate([text, np.zeros(LENGTH + 8, np.uint8)])
    words = np.zeros(len(padded) - 7, np.uint64)
    for i in range(8):
        words |= padded[i:len(words) + i].astype(np.uint64) << np.uint64(8 * i)
    same = np.arange(1, len(order))
    for step in range(0, LENGTH, 8):
        same = same[words[order[same] + step] == words[order[same - 1] + step]]
    equal = np.zeros(len(order), bool)
    equal[same] = True
    return equal[1:]


def repeated_places(pieces: list[bytes], places: np.ndarray, twice: np.ndarray,
                    parted: np.ndarray) -> tuple[list[np.ndarray], tuple[np.ndarray, ...]]:
    """For each piece, where in it a string starts that occurs at another place too.
    ``places`` are positions in the corpus; pieces may overlap.  ``twice`` marks
    pieces that occur again as they are.

    Also, for each different string in the ``parted`` pieces: one piece that it is in, where it starts
    there, whether it is known to be repeated, and the hashes of its halves."""
    text = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    ends = np.repeat(np.cumsum(sizes), sizes)
    piece = np.repeat(np.arange(len(pieces)), sizes)
    inside = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = suffix_array(text)
    run = np.concatenate([[0], np.cumsum(~common_neighbours(text, order))])
    whole = order + LENGTH <= ends[order]
    order, run = order[whole], run[whole]
    if len(order) == 0:
        return [np.zeros(0, np.int64)] * len(pieces), tuple(np.zeros(0, t) for t in (np.int64, np.int64, bool, np.uint64, np.uint64))
    place = places[piece[order]] + inside[order]
    first = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]]))
    several = (np.minimum.reduceat(place, first) != np.maximum.reduceat(place, first)) | np.logical_or.reduceat(
        twice[piece[order]], first)
    repeated = np.repeat(several, np.diff(np.append(first, len(order))))
    found = np.sort(order[repeated])
    handed = np.flatnonzero(parted[piece[order]])
    handed = handed[np.unique(run[handed], return_index=True)[1]]
    at = order[handed]
    sums, back = prefix_hashes(text) if len(at) else (np.zeros(1, np.uint64),) * 2
    halves = [span_hashes(sums, back, at + i, at + i + LENGTH // 2) for i in (0, LENGTH // 2)]
    return (np.split(inside[found], np.searchsorted(piece[found], np.arange(1, len(pieces)))),
            (piece[at], inside[at], repeated[handed], *halves))


def joined_runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte runs that strings of ``LENGTH`` bytes at ascending ``starts`` cover."""
    gap = np.flatnonzero(np.diff(starts) > LENGTH)
    return starts[np.concatenate([[0], gap + 1])], starts[np.append(gap, len(starts) - 1)] + LENGTH


def repeated_runs(texts: DataFrame) -> DataFrame:
    """(``doc``, ``low``, ``high``): byte runs to remove from ``text``; they may overlap."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab in slabs(batch.column("text"), 2 << 20):
                anchor, at, doc, around = anchors(slab.data, slab.bounds)
                size = slab.lengths[doc]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(around.view(np.int64)),
                     batch.column("doc").slice(slab.rows.start).take(pa.array(doc)), pa.array(at.astype(np.int32)),
                     pa.array(np.maximum(at - REACH, 0).astype(np.int32)),
                     pa.array(np.minimum(at + LENGTH, size).astype(np.int32))],
                    ["anchor", "around", "doc", "at", "low", "high"])

    kind = texts.schema["doc"].dataType.simpleString()
    every = texts.mapInArrow(choose, f"anchor long, around long, doc {kind}, at int, low int, high int")
    own, alike = Window.partitionBy("anchor"), Window.partitionBy("anchor", "around")
    again = materialize(
        every.withColumn("all", F.count(F.lit(1)).over(own)).where(F.col("all") > 1)
        .withColumn("nth", F.row_number().over(alike.orderBy("doc", "at")))
        .withColumn("alike", F.count(F.lit(1)).over(alike)), "suffixes")
    different = again.where((F.col("nth") == 1) & (F.col("alike") < F.col("all")))
    # At most one row for each PART of all surroundings.
    large = (different.where(F.col("all") > PART).groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts"))
             .where(F.col("parts") > 1))
    part = F.pmod(F.xxhash64("doc", "at"), F.col("parts")).cast("int")
    wanted = (different.join(F.broadcast(large), "anchor", "left")
              .groupBy("doc").agg(F.collect_list(F.struct("anchor", part.alias("part"), "low", "high", (F.col("alike") > 1).alias("twice"))).alias("cuts")))
    pieces = (texts.join(wanted, "doc").select("doc", "text", F.explode("cuts").alias("cut"))
              .select("doc", *[F.col("cut")[c].alias(c) for c in ("anchor", "part", "low", "twice")],
                      F.substring(F.col("text"), F.col("cut")["low"] + 1, F.col("cut")["high"] - F.col("cut")["low"]).alias("piece")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        size = 0

        def found() -> Iterator[pa.RecordBatch]:
            numbers: dict = {}
            docs = np.array([numbers.setdefault(row["doc"], len(numbers)) for row in held], np.int64)
            lows = np.array([row["low"] for row in held], np.int64)
            starts, (piece, inside, known, *halves) = repeated_places(
                [row["piece"] for row in held], (docs << 32) + lows, np.array([row["twice"] for row in held]),
                np.array([row["part"] is not None for row in held]))
            rows = [(row["doc"], row["low"] + int(a), row["low"] + int(b)) for row, s in zip(held, starts)
                    if len(s) and not row["twice"] for a, b in zip(*joined_runs(s))]
            columns = list(zip(*rows)) or [(), (), ()]
            names = ["doc", "low", "high", "known", "head", "tail"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], kind_), *(pa.array(c, pa.int32()) for c in columns[1:]), pa.nulls(len(rows), pa.bool_()),
                 *[pa.nulls(len(rows), pa.int64())] * 2], names)
            if len(piece):
                low = (lows[piece] + inside).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["doc"] for row in held], kind_).take(pa.array(piece)), pa.array(low), pa.array(low + np.int32(LENGTH)),
                     pa.array(known), *(pa.array(half.view(np.int64)) for half in halves)], names)

        for batch in batches:
            kind_ = batch.schema.field("doc").type
            for row in batch.to_pylist():
                if size > TOGETHER and (row["anchor"], row["part"]) != (held[-1]["anchor"], held[-1]["part"]):
                    yield from found()
                    held, size = [], 0
                held.append(row)
                size += len(row["piece"])
        if held:
            yield from found()

    sorted_out = materialize(pieces.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
                             .mapInArrow(search, f"doc {kind}, low int, high int, known boolean, head long, tail long"), "suffixes")
    # A part hands each string on once, so a string has no more rows than its anchor has parts.
    across = (sorted_out.where(F.col("known").isNotNull()).groupBy("head", "tail")
              .agg(F.collect_set(F.struct("doc", "low", "high")).alias("places"), F.max("known").alias("known"))
              .where(F.col("known") | (F.size("places") > 1)).select(F.explode("places").alias("place")).select("place.*"))
    return (again.where(F.col("alike") > 1).select("doc", "low", "high")
            .unionByName(sorted_out.where(F.col("known").isNull()).select("doc", "low", "high")).unionByName(across))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept``) for every row:
    the size of the text in UTF-8, the bytes and the maximal runs removed, and
    the remaining bytes end to end.  Null texts count as empty.  Keys are unique.
    """
    texts = docs.select(F.col(key).alias("doc"), text_bytes(text).alias("text"))
    runs = (repeated_runs(texts).groupBy("doc").agg(F.array_sort(F.collect_set(F.struct("low", "high"))).alias("runs"))
            .select("doc", F.transform("runs", lambda r: r["low"]).alias("lows"), F.transform("runs", lambda r: r["high"]).alias("highs")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for body, lows, highs in zip(*(batch.column(c).to_pylist() for c in ("text", "lows", "highs"))):
                parts, end, gone, runs = [], 0, 0, 0
                for low, high in zip(lows or (), highs or ()):
                    if low > end or runs == 0:
                        parts.append(body[end:low])
                        runs += 1
                        end = low
                    gone += max(high - end, 0)
                    end = max(end, high)
                parts.append(body[end:])
                for column, value in zip((sizes, removed, spans, kept), (len(body), gone, runs, b"".join(parts))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)), pa.array(kept, pa.binary())],
                ["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema[key].dataType.simpleString()
    return (texts.join(runs, "doc", "left").mapInArrow(cut, f"doc {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("doc", key))
