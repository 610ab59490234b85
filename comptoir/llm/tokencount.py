"""Token counts under a unigram model, sharing the work of common prefixes.

A word's tokens are the segmentation into vocabulary pieces with the highest
total score.  The forward scores of a word depend on its prefixes only, so the
distinct words of a batch are put in a trie and each trie node is scored once;
the node where a word ends holds its number of tokens.  Visiting the words in
sorted order walks the trie depth first, which is why the path from the root is
all that has to be kept.

The public vocabulary file ranks its pieces but has no probabilities.  A piece's
score is Zipf's law for its rank, -log(rank + 1).  Characters outside the vocabulary
cost one byte piece per UTF-8 byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.wordcache import WordCache

WORD_START = "▁"

_caches: dict[str, WordCache] = {}


def piece_scores(model_file: str) -> tuple[dict[str, float], float]:
    """Score of each ordinary piece of a vocabulary file, and of a byte piece."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in ids
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    return {piece: -math.log(rank + 1) for rank, piece in enumerate(pieces)}, -math.log(len(pieces) + 1)


def count_tokens(words: list[str], scores: dict[str, float], byte_score: float) -> list[int]:
    """The number of tokens of each word, by forward scores over their trie.
    Equal scores go to the segmentation whose last piece is longer."""
    longest = max(map(len, scores), default=1)
    get, counts = scores.get, [0] * len(words)
    best, tokens = [0.0], [0]  # for each node on the path: its forward score and tokens
    before = ""
    for at in sorted(range(len(words)), key=words.__getitem__):
        word = WORD_START + words[at]
        shared = 0
        for a, b in zip(before, word):
            if a != b:
                break
            shared += 1
        del best[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "surrogatepass"))
            top, n = best[end - 1] + size * byte_score, tokens[end - 1] + size
            for start in range(end - 1, max(end - longest, 0) - 1, -1):
                score = get(word[start:end])
                if score is not None and best[start] + score >= top:
                    top, n = best[start] + score, tokens[start] + 1
            best.append(top)
            tokens.append(n)
        counts[at], before = tokens[-1], word
    return counts


def token_counts(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``n_words``, ``n_tokens``) for every row; null and empty texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_file not in _caches:
            scores, byte_score = piece_scores(model_file)
            _caches[model_file] = WordCache(lambda words: [[n] for n in count_tokens(words, scores, byte_score)])
        for batch in batches:
            for at in range(0, len(batch), 512):
                chunk = batch.slice(at, 512)
                values, bounds = _caches[model_file].lookup([t.split() for t in chunk.column("_text").to_pylist()])
                sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("_key"), pa.array(np.diff(bounds)), pa.array(np.diff(sums[bounds]))],
                    ["_key", "n_words", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
            .mapInArrow(count, f"_key {kind}, n_words long, n_tokens long").withColumnRenamed("_key", key))
