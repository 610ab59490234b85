"""Benchmark items leaked into documents, found by edit distance.

An edit distance is too slow to try everywhere, so places worth trying are found
by seeds: strings of a few letters that an item and a document share.  A seed says
where the item would begin.  A copy keeps many seeds that agree on this up to the
letters added or dropped, while other text shares few.  All letters of the item and of the
document start a seed, so neither the other items nor where words begin matter.

How long an item's seeds are and how many a copy must keep follows from its length:
edits are drawn at random up to the limit, and ``RECALL`` of such copies keep that many.
Places with enough seeds are checked exactly: the item counts as leaked if
some passage is within ``1 - SIMILARITY`` edits per letter.

Case, punctuation and white space are ignored.  The benchmark is broadcast in
blocks of ``BLOCK_ITEMS`` items, one pass over the documents for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.bytetext import MIX, Slab, slabs, squeezed
from comptoir.llm.tables import text_bytes

SIMILARITY = 0.8
LEAST_WORDS = 5
RECALL = 0.995
# Longer seeds are rarer in other text; an item has the longest of which enough survive.
SEEDS = (7, 6, 5, 4, 3)
ENOUGH = 4
TRIALS = 2000
# Passages checked side by side.
TOGETHER = 2048
BLOCK_ITEMS = 5000

# Letters and digits in lower case; everything else separates.
FOLDED = np.zeros(256, np.uint8)
FOLDED[48:58], FOLDED[97:123], FOLDED[128:] = np.arange(48, 58), np.arange(97, 123), np.arange(128, 256)
FOLDED[65:91] = FOLDED[97:123]


def allowed_edits(size: int) -> int:
    return int(size * (1 - SIMILARITY) + 1e-9)


@cache
def seeds_kept(size: int) -> tuple[int, int]:
    """For an item of ``size`` letters: the length of its seeds, and how many of
    them ``RECALL`` of the copies with as many edits as allowed keep at least."""
    places = np.random.default_rng(size).random((TRIALS, size)).argsort(1)[:, :allowed_edits(size)]
    edited = np.zeros((TRIALS, size + 1), np.int32)
    np.put_along_axis(edited, places + 1, 1, 1)
    before = edited.cumsum(1)
    for length in SEEDS:
        kept = np.sort((before[:, length:] == before[:, :-length]).sum(1))
        least = int(kept[int(TRIALS * (1 - RECALL))])
        if least >= ENOUGH:
            break
    return length, max(least, 1)


def seeds(letters: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` letters from each place on, as one number."""
    found = np.zeros(max(len(letters) - length + 1, 0), np.uint64)
    for i in range(length):
        found = found << np.uint64(8) | letters[i:i + len(found)]
    return found


def slots(found: np.ndarray) -> np.ndarray:
    return (found * MIX) >> np.uint64(42)


def least_edits(items: list[bytes], texts: list[bytes]) -> np.ndarray:
    """The fewest edits that turn each item into some passage of the text beside it.

    A column of the distance table is kept as the bits where it rises and where it
    falls, 64 rows a number.  Items end at the last bit; rows in front of a shorter one match
    every letter and cost nothing.
    """
    blocks = -(-max(map(len, items)) // 64)
    rows = 64 * blocks
    numbers: dict[bytes, int] = {}
    which = np.array([numbers.setdefault(item, len(numbers)) for item in items])
    same = np.zeros((256, blocks, len(numbers)), np.uint64)
    rise = np.zeros((blocks, len(numbers)), np.uint64)
    for item, n in numbers.items():
        pad = rows - len(item)
        at = np.arange(pad, rows)
        bit = np.uint64(1) << (at % 64).astype(np.uint64)
        np.bitwise_or.at(same, (np.frombuffer(item, np.uint8), at // 64, n), bit)
        np.bitwise_or.at(rise, (at // 64, n), bit)
    same |= ~rise
    up, down = rise[:, which], np.zeros((blocks, len(items)), np.uint64)
    edits = np.array([len(item) for item in items])
    fewest = edits.copy()
    sizes = np.array([len(text) for text in texts])
    letters = np.zeros((sizes.max(), len(texts)), np.uint8)
    for i, text in enumerate(texts):
        letters[:len(text), i] = np.frombuffer(text, np.uint8)
    one, top = np.uint64(1), np.uint64(63)
    for step, letter in enumerate(letters):
        more = less = np.zeros(len(items), np.uint64)
        for block in range(blocks):
            match, u, d = same[letter, block, which], up[block], down[block]
            still = match | d
            match |= less
            diagonal = (((match & u) + u) ^ u) | match
            rises, falls = d | ~(diagonal | u), u & diagonal
            above, below = rises >> top, falls >> top
            rises, falls = rises << one | more, falls << one | less
            up[block], down[block] = falls | ~(still | rises), rises & still
            more, less = above, below
        edits += more.astype(np.int64) - less.astype(np.int64)
        fewest = np.where(step < sizes, np.minimum(fewest, edits), fewest)
    return fewest


class Seeds(NamedTuple):
    """Sorted seeds of one length, with the item and the offset in it."""

    length: int
    keys: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    maybe: np.ndarray


class Index(NamedTuple):
    seeds: list[Seeds]
    texts: list[bytes]
    ids: list
    allowed: np.ndarray
    least: np.ndarray


def build_index(ids: list, texts: pa.Array) -> Index | None:
    kept, kept_ids, least = [], [], []
    parts: dict[int, list[tuple]] = {}
    for key, slab in zip(ids, (s for i in range(len(texts)) for s in slabs(texts.slice(i, 1)))):
        letters, _ = squeezed(slab, FOLDED)
        letters = letters[1:len(letters) - (letters[-1] == 0)]  # no separators around it
        if len(letters) == 0 or np.count_nonzero(letters == 0) + 1 < LEAST_WORDS:
            continue
        length, enough = seeds_kept(len(letters))
        found = seeds(letters, length)
        parts.setdefault(length, []).append((found, np.full(len(found), len(kept)), np.arange(len(found))))
        kept.append(letters.tobytes())
        kept_ids.append(key)
        least.append(enough)
    if not kept:
        return None
    tables = []
    for length, found in parts.items():
        keys, item, offset = map(np.concatenate, zip(*found))
        order = np.argsort(keys)
        maybe = np.zeros(1 << 22, bool)
        maybe[slots(keys)] = True
        tables.append(Seeds(length, keys[order], item[order], offset[order], maybe))
    return Index(tables, kept, kept_ids, np.array([allowed_edits(len(t)) for t in kept]), np.array(least))


def likely_places(letters: np.ndarray, bounds: np.ndarray, table: Seeds, index: Index) -> Iterator[tuple[int, int, int]]:
    """(document, item, place) where the item may begin, up to twice the
    allowed edits further on.

    Seeds are counted in strips of places.  Each strip overlaps half of the next, so
    the seeds of a copy, which differ by its edits at most, lie in one strip together.
    """
    found = seeds(letters, table.length)
    place = np.flatnonzero(table.maybe[slots(found)])
    hit = found[place]
    low, high = np.searchsorted(table.keys, hit, "left"), np.searchsorted(table.keys, hit, "right")
    times = high - low
    entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
    doc = np.repeat(np.searchsorted(bounds, place, "right") - 1, times)
    item = table.item[entry]
    width = index.allowed[item] + 1
    # An item may begin before the slab does, if its first letters are missing.
    longest = max(map(len, index.texts))
    strip = (np.repeat(place, times) - table.offset[entry] + longest) // width + 1
    strips = len(letters) + longest + 2
    group = (doc * len(index.texts) + item) * strips + strip
    group, count = np.unique(group, return_counts=True)
    both = np.zeros(len(group), np.int64)
    both[:-1] = np.where(np.diff(group) == 1, count[1:], 0)
    both += count
    # A strip without seeds of its own in its first half is the other half of the one before.
    chosen = group[both >= index.least[group // strips % len(index.texts)]]
    owner, strip = np.divmod(chosen, strips)
    doc, item = np.divmod(owner, len(index.texts))
    yield from zip(doc.tolist(), item.tolist(), ((strip - 1) * (index.allowed[item] + 1) - longest).tolist())


def leaks(slab: Slab, index: Index) -> Iterator[tuple[int, int, int]]:
    """(document, item, fewest edits) for the items found in a slab's documents."""
    letters, bounds = squeezed(slab, FOLDED)
    places = [place for table in index.seeds for place in likely_places(letters, bounds, table, index)]
    places.sort(key=lambda place: len(index.texts[place[1]]))
    found: dict[tuple[int, int], int] = {}
    for part in (places[i:i + TOGETHER] for i in range(0, len(places), TOGETHER)):
        passages = []
        for d, i, at in part:
            allowed = int(index.allowed[i])
            end = min(at + len(index.texts[i]) + 3 * allowed + 2, bounds[d + 1])
            passages.append(letters[max(at - allowed, bounds[d]):max(end, 0)].tobytes())
        for (d, i, _), edits in zip(part, least_edits([index.texts[i] for _, i, _ in part], passages).tolist()):
            if edits <= index.allowed[i]:
                found[d, i] = min(edits, found.get((d, i), edits))
    for (d, i), edits in found.items():
        yield d, i, edits


def leaked_items(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                 item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """(``key``, ``item_key``, ``edits``, ``similarity``) for every benchmark
    item found in a document.

    Null texts hold nothing.  Items with a null text or of fewer than ``LEAST_WORDS``
    words are common phrases and are never reported.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_key).alias("id"), text_bytes(item_text).alias("text"))
    blocks = -(-items.count() // BLOCK_ITEMS)
    texts = docs.select(F.col(key).alias("_key"), text_bytes(text).alias("_text"))
    doc_kind, item_kind = (d.schema[k].dataType.simpleString() for d, k in ((docs, key), (benchmark, item_key)))
    schema = f"{key} {doc_kind}, {item_key} {item_kind}, edits int, similarity double"
    found = [spark.createDataFrame([], schema)]
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        built = build_index(part["id"].to_pylist(), part["text"].combine_chunks()) if len(part) else None
        if built is None:
            continue
        shared = spark.sparkContext.broadcast(built)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                for slab in slabs(batch.column("_text"), 2 << 20):
                    rows = list(leaks(slab, index))
                    if rows:
                        d, i, edits = map(list, zip(*rows))
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("_key").slice(slab.rows.start).take(pa.array(d)),
                             pa.array([index.ids[x] for x in i]), pa.array(edits, pa.int32()),
                             pa.array([1 - e / len(index.texts[x]) for e, x in zip(edits, i)])],
                            [key, item_key, "edits", "similarity"])

        found.append(texts.mapInArrow(search, schema))
    return reduce(DataFrame.unionByName, found)
