"""Ranked search for the documents that best match each of a set of texts.

The index is split by word.  Every word that an item asks for belongs to an
owner, which holds its posting lists, one for each block of documents.  Items
travel in bundles: a bundle visits the owners one after the other and carries,
for each block, the scores that its items have collected so far.  Each owner
adds what its words contribute; after the last one the best documents of a block
are picked, and then the best of all blocks.

Owners are visited from rare words to common ones.  The scores that travel stay
few that way: the words that nearly every document holds come last, and what
they add is ranked where it is computed.

Scores follow BM25 in whole numbers, so they don't depend on how the work is
dealt out: a rare word weighs more than a common one, repeating a word adds ever
less, and long documents need more repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.llm.bytetext import LOWER, prefix_hashes, slabs, span_hashes, span_texts, word_spans
from comptoir.llm.tables import text_bytes
from comptoir.session import materialize

# Everything in ASCII but letters and digits.
SEPARATORS = np.ones(256, bool)
SEPARATORS[48:58] = SEPARATORS[65:91] = SEPARATORS[97:123] = SEPARATORS[128:] = False

# A block holds documents of so many bytes, or so many documents; a bundle about so
# many items.  Together they bound the scores that a task holds at once.
BLOCK_BYTES = 4 << 20
BLOCK_DOCS = 4096
BUNDLE_ITEMS = 512

# The words of an owner occur in less than this share of the documents.
OWNERS = (0.02, 0.1, 0.3, 1.01)

# Most words of the documents are in no item.  A bitmap of hashed item words, of
# fixed size, drops nearly all of them where they are read.
WORD_BITS = 1 << 23
PIECE_BITS = 1 << 15


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def posting_lists(texts: DataFrame, wanted: np.ndarray | None) -> DataFrame:
    """Texts as blocks of posting lists: (``block``, ``word``, ``at``, ``n``): where
    in its block ``word`` occurs and how often.  One more row for each block,
    without a word, has the ``keys`` of its texts and their numbers of words ``n``.

    ``wanted`` is the bitmap of the words to list (all, if none is given)."""
    kind = texts.schema["_key"].dataType.simpleString()
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 36
        for batch in batches:
            for first in range(0, len(batch), BLOCK_DOCS):
                part = batch.slice(first, BLOCK_DOCS)
                for slab in slabs(part.column("_text"), BLOCK_BYTES):
                    keys = part.column("_key").slice(slab.rows.start, slab.rows.stop - slab.rows.start)
                    # Texts take their places in the order of their keys, which settles equal scores.
                    order = np.asarray(pc.sort_indices(keys))
                    place = np.empty(len(order), np.int64)
                    place[order] = np.arange(len(order))
                    data = LOWER[slab.data]
                    starts, ends, ordinal = word_spans(data, slab.bounds, SEPARATORS)
                    n_words = np.diff(ordinal)
                    at = np.repeat(place, n_words)
                    word = span_hashes(*prefix_hashes(data), starts, ends)
                    if shared.value is not None:
                        bit = word & np.uint64(WORD_BITS - 1)
                        known = np.flatnonzero(shared.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                        starts, ends, at, word = starts[known], ends[known], at[known], word[known]
                    _, pointer, number = np.unique(word, return_index=True, return_inverse=True)
                    in_text, n = np.unique(number * len(order) + at, return_counts=True)
                    bounds = np.searchsorted(in_text // len(order), np.arange(len(pointer) + 1))
                    nothing = np.zeros(1, np.int64)
                    words = pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(pointer), block)), span_texts(data, starts[pointer], ends[pointer]),
                         pa.array(word[pointer].view(np.int64)), lists((in_text % len(order)).astype(np.int32), bounds),
                         lists(n.astype(np.int64), bounds), pa.ListArray.from_arrays(
                             pa.array(np.zeros(len(pointer) + 1), pa.int32()), keys.slice(0, 0))],
                        ["block", "word", "hash", "at", "n", "keys"])
                    texts = pa.RecordBatch.from_arrays(
                        [pa.array([block]), pa.array([None], pa.string()), pa.array([None], pa.int64()),
                         lists(nothing[:0].astype(np.int32), np.zeros(2)), lists(n_words[order], np.array([0, len(order)])),
                         pa.ListArray.from_arrays(pa.array([0, len(order)], pa.int32()), keys.take(pa.array(order)))],
                        words.schema.names)
                    yield texts
                    if len(pointer):
                        yield words
                    block += 1

    return texts.select("_key", "_text").mapInArrow(
        index, f"block long, word string, hash long, at array<int>, n array<long>, keys array<{kind}>")


def word_bitmap(words: DataFrame) -> np.ndarray:
    """The bitmap in which the bit of every ``hash`` is set."""
    bit = F.col("hash").bitwiseAND(F.lit(WORD_BITS - 1))
    pieces = words.where("word IS NOT NULL").groupBy(F.floor(bit / PIECE_BITS).alias("piece")).agg(
        F.bitmap_construct_agg(bit % PIECE_BITS).alias("bits"))
    bitmap = np.zeros((WORD_BITS // PIECE_BITS, PIECE_BITS // 8), np.uint8)
    for piece, bits in pieces.collect():
        bitmap[piece] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def visit(state: pa.Table, words: pa.Table) -> np.ndarray:
    """The scores of a bundle's items (rows) for the texts of a block (columns)
    after an owner has added its ``words``."""
    length = state["length"].combine_chunks().flatten().to_numpy()
    scores = np.zeros((state["n_items"][0].as_py(), len(length)), np.int64)
    place, at, score = (state[c].combine_chunks().flatten().to_numpy() for c in ("place", "at", "score"))
    scores[place, at] = score
    columns = [words[c].combine_chunks() for c in ("at", "n", "places", "times")]
    weight = words["weight"].to_numpy()
    flat = [c.flatten().to_numpy() for c in columns]
    ends = [np.asarray(c.offsets) for c in columns]
    for i in range(len(words)):
        at, n, places, times = (values[e[i] - e[0]:e[i + 1] - e[0]] for values, e in zip(flat, ends))
        gain = weight[i] * (1_000_000_000 * n // (1000 * n + 12 * length[at]))
        scores[places[:, None], at] += times[:, None] * gain
    return scores


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", item: str = "item_id",
                     text: str = "text") -> DataFrame:
    """(``item``, ``rank``, ``key``, ``score``): the ``k`` documents that match each item best.

    Words are runs of ASCII letters (in lower case), digits and non-ASCII
    characters.  Documents without any word of an item are not listed for it, so an
    item can have fewer than ``k`` rows or none; so do null and empty texts.  Equal
    scores rank by key, a null key last.  Document rows with the same key are
    ranked each on its own.  Items with the same id are one item: different texts
    are joined, equal ones count once.
    """
    asked = items.select(F.col(item).alias("_key"), text_bytes(text).alias("_text")).distinct()
    asked = materialize(posting_lists(asked, None), "search")
    index = materialize(posting_lists(docs.select(F.col(key).alias("_key"), text_bytes(text).alias("_text")),
                                      word_bitmap(asked)), "search")

    # Items in bundles, each with its place there.
    who = asked.where("word IS NULL").select(F.explode("keys").alias("item")).distinct()
    bundles = max(1, -(-who.count() // BUNDLE_ITEMS))
    bundle = F.pmod(F.xxhash64("item"), F.lit(bundles))
    who = materialize(who.select("item", bundle.alias("bundle")).withColumn(
        "place", F.row_number().over(Window.partitionBy("bundle").orderBy("item")) - 1), "search")
    keys = asked.where("word IS NULL").select("block", F.posexplode("keys").alias("at", "of"))
    item_words = (asked.where("word IS NOT NULL").select("block", "word", F.explode(F.arrays_zip("at", "n")).alias("e"))
                  .select("block", "word", "e.at", "e.n").join(keys, ["block", "at"])
                  .join(who, F.col("of").eqNullSafe(F.col("item")))
                  .groupBy("word", "bundle", "place").agg(F.sum("n").alias("n")))

    # Every word's weight and owner.
    totals = index.where("word IS NULL").agg(
        F.sum(F.size(F.filter("n", lambda n: n > 0))).alias("docs"), F.sum(F.aggregate("n", F.lit(0).cast("long"), lambda a, b: a + b)).alias("words")).first()
    n_docs, n_words = totals.docs or 0, totals.words or 0
    found_in = index.where("word IS NOT NULL").groupBy("word").agg(F.sum(F.size("at")).alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1))).cast("long")
    owner = sum((F.col("df") >= F.lit(share * n_docs)).cast("int") for share in OWNERS)
    wanted = materialize(
        item_words.groupBy("word", "bundle").agg(F.collect_list(F.struct("place", "n")).alias("e"))
        .join(found_in, "word").select("word", "bundle", F.col("e.place").alias("places"), F.col("e.n").alias("times"),
                                       weight.alias("weight"), owner.alias("owner")), "search")

    # A document's length, 100 for one of average length, and no scores yet.
    length = F.transform("n", lambda n: F.lit(75).cast("long") + F.call_function(
        "div", n.cast("decimal(19,0)") * F.lit(25 * n_docs).cast("decimal(19,0)"), F.lit(max(n_words, 1)).cast("decimal(19,0)")))
    sizes = who.groupBy("bundle").agg(F.count(F.lit(1)).cast("int").alias("n_items"))
    state = (index.where("word IS NULL").select("block", "keys", length.alias("length"))
             .withColumn("bundle", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(bundles - 1).cast("long"))))
             .join(sizes, "bundle").select("bundle", "block", "n_items", "keys", "length", *[
                 F.array().cast(t).alias(c) for c, t in (("place", "array<int>"), ("at", "array<int>"), ("score", "array<long>"))]))
    kind = docs.schema[key].dataType.simpleString()
    carried = f"bundle long, block long, n_items int, keys array<{kind}>, length array<long>, place array<int>, at array<int>, score array<long>"

    def carry_on(state: pa.Table, words: pa.Table) -> pa.Table:
        scores = visit(state, words)
        place, at = np.nonzero(scores)
        ends = np.array([0, len(at)])
        columns = {"place": place.astype(np.int32), "at": at.astype(np.int32), "score": scores[place, at]}
        return state.select(["bundle", "block", "n_items", "keys", "length"]).append_column(
            "place", lists(columns["place"], ends)).append_column("at", lists(columns["at"], ends)).append_column(
            "score", lists(columns["score"], ends))

    def finish(state: pa.Table, words: pa.Table) -> pa.Table:
        scores = visit(state, words)
        best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        place = np.repeat(np.arange(len(scores)), best.shape[1])
        at = best.ravel()
        score = scores[place, at]
        place, at, score = place[score > 0], at[score > 0], score[score > 0]
        keys = state["keys"].combine_chunks().flatten().take(pa.array(at))
        return pa.table({"bundle": pa.array(np.full(len(at), state["bundle"][0].as_py())),
                         "place": pa.array(place.astype(np.int32)), "key": keys, "score": score})

    for i in range(len(OWNERS)):
        owned = index.join(wanted.where(F.col("owner") == i), "word").select(
            "bundle", F.col("block").alias("block"), "at", "n", "places", "times", "weight")
        last = i == len(OWNERS) - 1
        state = state.groupBy("bundle", "block").cogroup(owned.groupBy("bundle", "block")).applyInArrow(
            finish if last else carry_on, f"bundle long, place int, key {kind}, score long" if last else carried)
    order = Window.partitionBy("bundle", "place").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    best = state.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(who, ["bundle", "place"]).select(
        F.col("item").alias(item), "rank", F.col("key").alias(key), "score")
