"""Every stage of the corpus pipeline on a small table of made-up documents."""

from __future__ import annotations

import os
import random
from array import array

import pytest

import corpus_pipeline as pipeline
from trellis.llm.byte_bpe import decode_tokens
from trellis.llm.queries import tokenizer_ranks

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rng = random.Random(4)
    good = [f"word{i}" for i in range(300)]
    texts = [" ".join(rng.choices(good, k=80)) for _ in range(120)]
    texts += ["#$% " * 5 + " ".join(rng.choices(["zz9", "qq$", "||", "<<>"], k=60)) for _ in range(80)]
    texts += [None, "", texts[3], texts[5] + " end"]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(os.path.join(folder, "documents.parquet"))
    labels = [(i, int(i < 120), int(i % 10 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder


def test_stages_keep_clean_text_and_remove_copies(spark, tables):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    kept = []
    for _, stage in pipeline.STAGES[:4]:
        docs = stage(spark, docs, tables)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        kept.append([r["doc_id"] for r in docs.collect()])
    good, cut, apart, mixed = kept
    assert set(range(120)) <= set(good) and not set(good) & set(range(120, 200))
    assert set(range(120)) <= set(cut) and 202 not in cut
    assert sorted(apart) == list(range(120))
    # Clean documents are never thinned out.
    assert {i for i in range(120) if i % 10} <= set(mixed) <= set(range(120))
    encoded = pipeline.encode(spark, docs, tables)
    decoded = decode_tokens(encoded, tokenizer_ranks()).collect()
    assert {r["doc_id"]: r["decoded"].decode() for r in decoded} == {i: texts[i] for i in set(mixed)}
    assert all(r["n_tokens"] == len(array("I", r["tokens"])) for r in encoded.collect())


def test_stages_accept_empty_tables(spark, tables):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
