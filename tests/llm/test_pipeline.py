"""The pipeline's stages on small documents made up here, whose columns carry
names that the operators use as well."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, predicted string, n_lines string, n_dropped string, size string, taken string, kept string, component_id string"
SHARED = "This passage of more than forty characters stands in many documents."


def made_up_documents(spark, folder):
    rng = np.random.default_rng(3)
    neutral = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    rows, marks = [], []
    for i in range(240):
        words = [*map(str, rng.choice(neutral, 30)), *(["fnordish"] * (i % 4 == 0))]
        text = " ".join(words) + (f"\n{SHARED}" if i % 5 == 1 else "")
        rows.append((i, text))
        marks.append((i, int(i % 4 == 0)))
    rows += [(300 + i, rows[1][1]) for i in range(3)] + [(400, None), (401, "")]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or ""), *"abcdefgh") for i, t in rows], DOCS)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(marks, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return docs


def test_stages_keep_the_columns_and_do_their_work(spark, scratch_dir):
    docs = made_up_documents(spark, scratch_dir)
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["toxicity"](spark, docs, scratch_dir)
    left = {r.doc_id for r in clean.collect()}
    assert left == {i for i in (r.doc_id for r in docs.collect()) if i >= 240 or i % 4}
    single = stages["line dedup"](spark, docs, scratch_dir)
    assert [r.doc_id for r in single.collect() if SHARED in r.text] == [302]
    assert all(r.n_chars == len(r.text) for r in single.collect())
    apart = stages["near-duplicate documents"](spark, docs, scratch_dir)
    assert docs.count() - apart.count() == 3 and not apart.where("doc_id between 300 and 302").count()
    mixed = stages["source mix"](spark, docs, scratch_dir)
    for frame in (clean, single, apart, mixed):
        assert frame.columns == docs.columns
        assert {tuple(r)[5:] for r in frame.collect()} == {tuple("abcdefgh")}


def test_the_whole_pipeline(spark, scratch_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    made_up_documents(spark, scratch_dir)
    found = corpus_pipeline.run(spark, scratch_dir).collect()
    assert len(found) > 150 and all(r.n_tokens * 4 == len(r.ids) for r in found)
    assert not any(r.doc_id % 4 == 0 for r in found if r.doc_id < 240)
