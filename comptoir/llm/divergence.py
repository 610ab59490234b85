"""How far the sources of a language differ in their vocabulary.

Words are counted without a dictionary.  Each task makes a pointer to the start
of every word in its Arrow buffers and sorts the pointers by the bytes they
point at, eight bytes at a time: only words that agree so far are compared
further.  Runs of equal words then give each word's documents and occurrences
per source.  Spark adds up these runs over all tasks.

Words in enough documents of a language are kept, and each source gives each of
them a smoothed share.  Two sources differ by the sum of ``(p - q)² / (p + q)``
over the kept words (the triangular discrimination of the two shares), and the
words with the largest terms against the language as a whole show what is
peculiar to a source.  Shares are integers in billionths, so results don't
depend on how the work is dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.llm.bytetext import LOWER, Slab, slabs, span_texts, word_spans
from comptoir.llm.tables import text_bytes
from comptoir.session import materialize

# Everything in ASCII but letters.
SEPARATORS = np.ones(256, bool)
SEPARATORS[65:91] = SEPARATORS[97:123] = SEPARATORS[128:] = False

# Bytes of text sorted at once, and kept words of one language compared at once.
SLICE = 8 << 20
BLOCK_WORDS = 2048

# The first 0 to 8 bytes of a big-endian number.
LEADING = np.array([0] + [(1 << 64) - (1 << 8 * (8 - n)) for n in range(1, 9)], np.uint64)


def word_numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each word; words have the same number if their bytes are equal."""
    eight = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(8, np.uint8)]), 8)
    number, used = np.zeros(len(starts), np.int64), 0
    going, depth = np.arange(len(starts)), 0
    while len(going):
        at = starts[going] + depth
        key = eight[at].view(">u8")[:, 0].astype(np.uint64) & LEADING[np.minimum(ends[going] - at, 8)]
        order = np.lexsort((key, number[going])) if depth else np.argsort(key)
        going, key = going[order], key[order]
        new = np.ones(len(going) + 1, bool)
        new[1:-1] = (key[1:] != key[:-1]) | (number[going[1:]] != number[going[:-1]])
        number[going] = used + np.cumsum(new[:-1])
        used += np.count_nonzero(new[:-1])
        depth += 8
        # A word that is alone with its first bytes needs no further look.
        going = going[(ends[going] - starts[going] > depth) & ~(new[:-1] & new[1:])]
    return number


def slice_counts(slab: Slab, group: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Per word and ``group`` of documents in the slab: the word, the group, its
    occurrences and the documents that hold it."""
    data = LOWER[slab.data]
    starts, ends, first = word_spans(data, slab.bounds, SEPARATORS)
    if len(starts) == 0:
        return pa.array([], pa.string()), *[np.zeros(0, np.int64)] * 3
    number = word_numbers(data, starts, ends)
    pointer = np.zeros(number.max() + 1, np.int64)
    pointer[number] = np.arange(len(number))
    n_docs, n_groups = len(slab.bounds) - 1, int(group.max()) + 1
    in_doc, times = np.unique(number * n_docs + np.repeat(np.arange(n_docs), np.diff(first)), return_counts=True)
    keys, at = np.unique(in_doc // n_docs * n_groups + group[in_doc % n_docs], return_inverse=True)
    word = pointer[keys // n_groups]
    occurrences = np.bincount(at, times, len(keys)).astype(np.int64)
    return span_texts(data, starts[word], ends[word]), keys % n_groups, occurrences, np.bincount(at, minlength=len(keys))


def word_counts(docs: DataFrame) -> DataFrame:
    """(``lang``, ``source``, ``word``, ``n``, ``n_docs``) from ``_text``, ``lang`` and ``source``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = pa.Table.from_batches([batch.select(["lang", "source"])])
            names = kinds.group_by(["lang", "source"]).aggregate([])
            code = {pair: i for i, pair in enumerate(zip(*(names[c].to_pylist() for c in ("lang", "source"))))}
            group = np.array([code[p] for p in zip(*(kinds[c].to_pylist() for c in ("lang", "source")))], np.int64)
            for slab in slabs(batch.column("_text"), SLICE):
                word, of, n, n_docs = slice_counts(slab, group[slab.rows])
                lang, source = (names[c].combine_chunks().take(pa.array(of)) for c in ("lang", "source"))
                yield pa.RecordBatch.from_arrays([lang, source, word, pa.array(n), pa.array(n_docs)],
                                                 ["lang", "source", "word", "n", "n_docs"])

    partial = docs.mapInArrow(count, "lang string, source string, word string, n long, n_docs long")
    return partial.groupBy("lang", "word", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def billionths(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 part / whole), three digits at a time so that no number overflows."""
    digits = np.zeros(np.broadcast(part, whole).shape, np.int64)
    for _ in range(3):
        quotient, part = np.divmod(part * 1000, whole)
        digits = digits * 1000 + quotient
    return digits + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def compare_block(words: pa.Table, sources: pa.Table, top: int) -> pa.Table:
    """What one block of a language's kept words adds to the gap between each
    two ``sources``, and its ``top`` words for each source."""
    lang = sources["lang"][0].as_py()
    names = sources["source"].to_pylist()
    row = {name: i for i, name in enumerate(names)}
    texts = words["word"].to_pylist()
    order = np.array(sorted(range(len(texts)), key=lambda i: texts[i].encode()), np.int64)
    column = np.empty(len(texts), np.int64)
    column[order] = np.arange(len(texts))
    counts = np.zeros((len(names), len(texts)), np.int64)
    entries = words["entries"].combine_chunks()
    flat = entries.flatten()
    sizes = np.diff(np.asarray(entries.offsets))
    counts[[row[s] for s in flat.field("source").to_pylist()], np.repeat(column, sizes)] = np.asarray(flat.field("n"))
    smoothing = 2 * np.asarray(sources["n_words"])[:, None]
    p = billionths(counts + 2, np.asarray(sources["total"])[:, None] + smoothing) if texts else counts
    # All sources together are the language.
    q = billionths(counts.sum(0) + 2, sources["lang_total"][0].as_py() + smoothing[0]) if texts else counts.sum(0)
    found: dict[str, list] = {"source": [], "part": [], "item": [], "value": []}

    def add(source: str, part: str, items: list[str], values: np.ndarray) -> None:
        found["source"] += [source] * len(items)
        found["part"] += [part] * len(items)
        found["item"] += items
        found["value"] += values.tolist()

    for i, name in enumerate(names):
        sums = gap(p[i], p).sum(1)
        add(name, "pair", names[:i] + names[i + 1:], np.delete(sums, i))
        peculiar = np.flatnonzero((counts[i] > 0) & (p[i] > q))
        value = gap(p[i, peculiar], q[peculiar])
        best = np.argsort(-value, kind="stable")[:top]
        add(name, "term", [texts[order[j]] for j in peculiar[best]], value[best])
    return pa.table({"lang": [lang] * len(found["item"]), **found}, pa.schema([
        ("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())]))


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      least_docs: int = 10, top: int = 10) -> DataFrame:
    """(``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``): for each
    source of each language its gap to every other source (part ``pair``, the
    widest first), and the ``top`` words that set it apart from the language
    (part ``term``).

    Words are runs of ASCII letters (in lower case) and non-ASCII characters.
    Those in at least ``least_docs`` documents of a language are kept.  Null texts,
    languages and sources count as empty ones, every row as a document of its own
    even if it repeats another, and equal values rank by the item's UTF-8 bytes.
    """
    texts = docs.select(text_bytes(text).alias("_text"), *[
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"))])
    kept = materialize(
        word_counts(texts).groupBy("lang", "word")
        .agg(F.sum("n_docs").alias("n_docs"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("entries"))
        .where(F.col("n_docs") >= least_docs).select("lang", "word", "entries"), "divergence")
    per_source = (kept.select("lang", F.explode("entries").alias("e"))
                  .groupBy("lang", F.col("e.source").alias("source")).agg(F.sum("e.n").alias("total")))
    per_lang = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_words"), F.sum(
        F.aggregate("entries", F.lit(0).cast("long"), lambda sum, e: sum + e["n"])).alias("lang_total"))
    sources = (texts.select("lang", "source").distinct().join(per_source, ["lang", "source"], "left")
               .join(per_lang, "lang", "left").na.fill(0))
    blocks = max(1, -(-kept.count() // BLOCK_WORDS))
    placed = kept.withColumn("block", F.pmod(F.xxhash64("word"), F.lit(blocks)))
    everywhere = sources.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = placed.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block")).applyInArrow(
        lambda words, sources: compare_block(words, sources, top),
        "lang string, source string, part string, item string, value long")
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    by_value = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (summed.withColumn("rank", F.row_number().over(by_value))
            .where((F.col("part") == "pair") | (F.col("rank") <= top)))
