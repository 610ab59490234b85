"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is set when it is set in more than half of the XXH64 hashes
of a document's word shingles, so near copies differ in few bits.

Finding all fingerprints within ``max_distance`` bits would take every pair.
Instead each fingerprint is embedded as the number of set bits in each of its
32 two-bit segments.  The Manhattan distance of two such count vectors never
exceeds the bit distance, and the counts are coarse, so they make a grid: cut
into ``max_distance + 3`` groups of segments, two vectors within the distance
agree completely in at least three groups.  Fingerprints therefore meet in the
grid cell of every choice of three groups, are held to the Manhattan bound, and
the survivors are checked exactly.  No link is missed.

The counts are kept in unary (0, 1, 2 as 00, 01, 11), which turns the Manhattan
distance into the number of differing bits, so all of it runs as plain column
arithmetic.  Documents with equal fingerprints are one row in the search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.llm.tables import text_bytes
from comptoir.operators.components import connected_components
from comptoir.session import materialize

SEED = 42
SEGMENTS = 32
LOW_BITS = 0x5555555555555555
AGREEING = 3


def fingerprint(text: bytes, shingle: int) -> bytes:
    """Eight bytes, most significant first; zero for a text without words."""
    words = text.lower().split()  # on bytes, both follow ASCII only
    if not words:
        return bytes(8)
    spans = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(span), SEED) for span in spans], ">u8").view(np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(hashes[i:i + 65536], axis=1).sum(0, dtype=np.int64) for i in range(0, len(hashes), 65536))
    return np.packbits(2 * ones > len(hashes)).tobytes()


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(``key``, ``bits`` long) for every row; a null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            joined = b"".join(fingerprint(x.as_py(), shingle) for x in batch.column("_text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_key"), pa.array(np.frombuffer(joined, ">i8").astype(np.int64))], ["_key", "bits"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("_key"), text_bytes(text).alias("_text"))
            .mapInArrow(compute, f"_key {kind}, bits long").withColumnRenamed("_key", key))


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def unary_counts(bits: Column) -> Column:
    """The set bits of each two-bit segment, counted in unary."""
    low, high = bits.bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(LOW_BITS))
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def cell_masks(max_distance: int) -> list[int]:
    """The segments that make up a cell, for every choice of agreeing groups."""
    groups = np.array_split(np.arange(SEGMENTS), max_distance + AGREEING)
    return [signed(reduce(int.__or__, (3 << (2 * int(s)) for g in chosen for s in g)))
            for chosen in combinations(groups, AGREEING)]


def close_fingerprints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """(``a``, ``b``) for all ``bits`` at most ``max_distance`` apart, ``a`` < ``b``."""
    masks = cell_masks(max_distance)
    placed = (distinct.select("bits", unary_counts(F.col("bits")).alias("counts"))
              .select("bits", "counts", F.posexplode(F.array(*[F.col("counts").bitwiseAND(F.lit(m)) for m in masks]))
                      .alias("grid", "cell")))
    a, b = placed.alias("a"), placed.alias("b")
    near = ((F.col("a.grid") == F.col("b.grid")) & (F.col("a.cell") == F.col("b.cell"))
            & (F.col("a.bits") < F.col("b.bits"))
            & (F.bit_count(F.col("a.counts").bitwiseXOR(F.col("b.counts"))) <= max_distance)
            & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= max_distance))
    return a.join(b, near).select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b"))


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                   max_distance: int = 3) -> DataFrame:
    """(``key``, ``fingerprint``, ``component_id``) for every row of ``docs``.

    ``fingerprint`` is written as 16 hexadecimal digits.  ``component_id`` is
    the smallest key that can be reached over fingerprints at most
    ``max_distance`` bits apart, the row's own included.  Null and empty texts
    have the fingerprint zero and link like any other.
    """
    prints = materialize(fingerprints(docs, key, text, shingle), "simhash")
    distinct = prints.groupBy("bits").agg(F.min(key).alias("first"))
    parts = connected_components(close_fingerprints(distinct, max_distance), "a", "b")
    linked = distinct.join(parts, F.col("bits") == F.col("node")).select("bits", "first", "component")
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    regrouped = linked.join(smallest, "component").select("bits", "smallest")
    ids = (distinct.join(regrouped, "bits", "left")
           .select("bits", F.coalesce("smallest", "first").alias("component_id")))
    return (prints.join(ids, "bits")
            .select(key, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))
