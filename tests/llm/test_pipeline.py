"""The corpus pipeline on a small folder of tables made up here: what each stage takes out."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(150)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n)) + "."

    # "zukblat" is an invented insult; item 0 of the benchmark stands in document 902.
    item, shared, original = prose(30), prose(20), [prose(25) for _ in range(6)]
    rows = [(i, "\n".join(prose(15) for _ in range(4)) + (" zukblat zukblats" if i < 40 else "")) for i in range(300)]
    rows += [(900, f"{prose(30)}\n{shared}"), (901, f"{prose(30)}\n{shared}"), (902, f"{prose(12)} {item} {prose(12)}"),
             (903, " ".join(original)), (904, " ".join(original) + " more"), (905, None), (906, "")]
    tables = {
        "documents": spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows],
                                           "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(i, 1, int(i < 40)) for i in range(300)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(0, item), (1, prose(30))], "item_id long, text string")}
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    docs, texts = tables["documents"], {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == tables["documents"].columns
        texts[name] = {r.doc_id: r.text for r in docs.collect()}
    toxic, lines, copies, leaks = texts.values()
    insulting = set(range(40)) & set(toxic)
    assert len(insulting) <= 5 and len(set(toxic) - insulting) >= 0.95 * (len(rows) - 40)
    assert set(range(900, 907)) <= set(toxic)
    assert lines.keys() == toxic.keys() and lines[900] == toxic[900] and lines[901] == toxic[901].split("\n")[0]
    # The shortened copy is empty now, like the texts that were so before: one of them stays.
    empty = {i for i, t in lines.items() if not t}
    assert set(lines) - set(copies) == empty - {min(empty)}
    assert set(copies) - set(leaks) == {902}

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(leaks)
    filled = {}
    for r in packed:
        filled[r.sequence_id] = filled.get(r.sequence_id, 0) + r.length
    assert max(filled.values()) <= 2048 and sum(filled.values()) == sum(r.doc_tokens for r in packed if r.start == 0)
