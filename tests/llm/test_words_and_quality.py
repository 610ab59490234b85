"""Source vocabulary, ranked search and document quality against brute force or
held-out labels, on rows made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from comptoir.llm import divergence, quality, search

LOWER = {i: i + 32 for i in range(65, 91)}
LETTERS = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LETTERS_AND_DIGITS = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def expected_divergence(rows, least, top):
    counts, held, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in [[x or "" for x in r] for r in rows]:
        found = [w.translate(LOWER) for w in LETTERS.findall(text)]
        sources[lang].add(source)
        counts[lang, source].update(found)
        held[lang].update(set(found))
    out = []
    for lang, names in sources.items():
        kept = [w for w, n in held[lang].items() if n >= least]

        def shares(c):
            total = sum(c[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10**9 * (c[w] + 2) // total for w in kept}

        q = shares(sum((counts[lang, s] for s in names), Counter()))
        p = {s: shares(counts[lang, s]) for s in names}
        for s in names:
            pairs = [(-sum((p[s][w] - p[o][w]) ** 2 // (p[s][w] + p[o][w]) for w in kept), o.encode(), o) for o in names - {s}]
            terms = [(-((p[s][w] - q[w]) ** 2 // (p[s][w] + q[w])), w.encode(), w)
                     for w in kept if counts[lang, s][w] and p[s][w] > q[w]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -value, i + 1) for i, (value, _, item) in enumerate(ranked)]
    return sorted(out)


def test_source_divergence_matches_brute_force(spark):
    rng = random.Random(5)
    # Long words share their first 8 and 16 letters; one has several letters of more than a byte.
    vocabulary = ["a", "Ab", "abcdefgh", "abcdefghijklmnop", "abcdefghijklmnoq", "abcdefghi", "été", "ÉTÉ", "日本語", "x" * 5000]
    rows = [(" ".join(rng.choices(vocabulary[i % 3:], k=rng.randint(0, 30))), rng.choice(["en", "fr", None]),
             rng.choice(["s1", "s2", "s3", ""])) for i in range(200)]
    rows += [rows[0]] * 5 + [(None, "en", "silent"), ("", "tlh", "alone"), ("12 3-4\n", "tlh", None), ("abc-" * 100_000, "en", "s1")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    got = divergence.source_divergence(docs.selectExpr("*", "1 AS word", "2 AS n", "3 AS block"), least_docs=5, top=3)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == expected_divergence(rows, 5, 3)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


@pytest.mark.parametrize("part, whole", [(2, 3), (5, 5), (10**13, 3 * 10**13 + 1)])
def test_billionths_of_large_counts(part, whole):
    assert divergence.billionths(np.array([part]), np.array([whole])).tolist() == [1 + 10**9 * part // whole]


def expected_ranking(docs, items, k):
    words = {i: Counter(w.translate(LOWER) for w in LETTERS_AND_DIGITS.findall(t or "")) for i, (_, t) in enumerate(docs)}
    n_docs, n_words = sum(1 for c in words.values() if c), sum(sum(c.values()) for c in words.values())
    df = Counter(w for c in words.values() for w in c)
    asked = defaultdict(Counter)
    for item, text in set(items):
        asked[item].update(w.translate(LOWER) for w in LETTERS_AND_DIGITS.findall(text or ""))
    out = []
    for item, query in asked.items():
        scores = []
        for i, c in words.items():
            length = 75 + 25 * sum(c.values()) * n_docs // max(n_words, 1)
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
                        * (10**9 * c[w] // (1000 * c[w] + 12 * length)) for w, n in query.items() if c[w])
            if score:
                scores.append((-score, docs[i][0]))
        out += [(item, rank + 1, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k])]
    return out


def test_ranked_documents_match_brute_force(spark, monkeypatch):
    # Small blocks and bundles, so that the scores travel between several of each.
    monkeypatch.setattr(search, "BLOCK_DOCS", 16)
    monkeypatch.setattr(search, "BUNDLE_ITEMS", 4)
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "42"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]

    def text(n):
        return " ".join(rng.choices(vocabulary, weights, k=n))

    docs = [(i, text(rng.randint(0, 40))) for i in rng.sample(range(1000), 150)]
    docs += [(1000 + i, docs[0][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "w1 " * 50_000), (2000, "w2")]
    items = [(i, text(8)) for i in range(11)] + [(20, None), (21, "unheard of"), (22, "w1 W1 w1"), (22, "w1 W1 w1"), (22, "w5")]
    d = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS word", "1 AS item", "2 AS score")
    q = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "'x' AS place", "1 AS key")
    got = search.ranked_documents(d, q, k=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(expected_ranking(docs, items, 7))
    assert search.ranked_documents(d.limit(0), q).count() == search.ranked_documents(d, q.limit(0)).count() == 0


def test_chances_match_all_labellings():
    rng = np.random.default_rng(7)
    score, turn, first = rng.normal(size=9), rng.normal(size=(2, 2)), np.array([0, 1, 6, 9])
    chance, pairs = quality.chances(score, turn, first)
    for a, b in zip(first[:-1], first[1:]):
        total, bad, both = 0.0, np.zeros(b - a), np.zeros((b - a, 2, 2))
        for labels in range(1 << (b - a)):
            y = [labels >> i & 1 for i in range(b - a)]
            weight = math.exp(sum(s * v for s, v in zip(score[a:b], y)) + sum(turn[u, v] for u, v in zip(y, y[1:])))
            total += weight
            bad += weight * np.array(y)
            for i in range(1, b - a):
                both[i, y[i - 1], y[i]] += weight
        assert np.allclose(chance[a:b], bad / total) and np.allclose(pairs[a:b], both / total)


def test_quality_on_held_out_documents(spark):
    rng = random.Random(8)

    def line(bad):
        found = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.randint(3, 12))]
        return " | ".join(w.upper() + "!!" for w in found) if bad else " ".join(found) + "."

    def text(bad):
        return "\n".join(line(bad and i % 3 < 2) for i in range(rng.randint(2, 9)))

    rows = [(i, text(i % 5 == 0)) for i in range(500)]
    odd = [(900, None), (901, ""), (902, "\n\n"), (903, line(False) * 20_000), (904, "\n".join([line(True)] * 3000)), (None, "No key.")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string").selectExpr("*", "1 AS good", "2 AS _line", "3 AS score")
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(300)] + [(None, 1), (5, None), (7, 1), (5000, 0)],
                                   "doc_id int, quality int")
    found = quality.document_quality(docs, labels).collect()
    got = {r.doc_id: r for r in found}
    assert len(found) == 506 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    assert np.mean([got[i].predicted == int(i % 5 != 0) for i in range(300, 500)]) > 0.97
    assert got[903].predicted == 1 and got[904].predicted == 0 and got[904].n_bad_lines == got[904].n_lines == 3000
    assert {r.score for r in quality.document_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert all(r.predicted == 1 for r in quality.document_quality(docs, labels.where("quality = 1")).collect())
    assert quality.document_quality(docs.limit(0), labels).count() == 0
