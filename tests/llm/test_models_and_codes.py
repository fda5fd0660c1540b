"""Scores, shards, neighbours, token ids and mixing rates."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from trellis.llm import byte_bpe, queries
from trellis.llm.byte_bpe import PIECES, PrefixTable, Vocabulary, decode_tokens, encode_texts
from trellis.llm.language_id import identify_languages, train_language_model
from trellis.llm.quality_rules import quality_rules
from trellis.llm.sharding import shard_by_bytes, write_shards
from trellis.llm.source_mixing import mixing_rates, word_evidence
from trellis.llm.vector_search import nearest_vectors

DOCS = "doc_id long, text string"


def test_token_ids_match_the_tokenizer_library(spark):
    ranks = queries.tokenizer_ranks()
    library = tiktoken.Encoding("own", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    parts = ["the", " ", "  ", "\n", "é", "日本", "😀", "'ll", "123", "!?", "\x1c", " ", "ing", "<|endoftext|>"]
    texts = [None, "", "a" * 3000] + ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    for row in decode_tokens(encode_texts(docs, ranks), ranks).collect():
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["tokens"], "<u4").tolist() == library.encode_ordinary(text)
        assert row["decoded"].decode() == text


def kept_encoders(spark):
    """Names of the encoders that worker processes hold."""
    def encoders(batches):
        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array(list(byte_bpe._encoders), pa.string())], ["name"])

    # Many small tasks, so that every worker process has one.
    rows = spark.range(0, 64, 1, 64).mapInArrow(encoders, "name string").distinct().collect()
    return {row["name"] for row in rows}


def test_tasks_free_their_encoder_unless_words_are_kept(spark):
    docs, ranks = spark.createDataFrame([(1, "some words")], DOCS), queries.tokenizer_ranks()
    before = kept_encoders(spark)
    kept = encode_texts(docs, ranks).collect()
    known = kept_encoders(spark)
    assert known - before
    assert encode_texts(docs, ranks, keep_words=False).collect() == kept
    assert kept_encoders(spark) <= known


def test_document_tokens_leave_no_encoder_in_worker_processes(spark, tmp_path):
    # More rows than are encoded at a time.
    n = 1_201
    (spark.range(0, n, 1, 1).selectExpr("id AS doc_id", "repeat('a ', cast(id % 7 AS int)) AS text")
     .write.parquet(f"{tmp_path}/documents.parquet"))
    before = kept_encoders(spark)
    rows = queries.document_tokens(spark, str(tmp_path)).collect()
    assert kept_encoders(spark) <= before
    assert sorted(row["doc_id"] for row in rows) == list(range(n))
    texts = [hashlib.sha256(b"a " * (row["doc_id"] % 7)).hexdigest() for row in rows]
    assert [row["decoded_sha256"] for row in rows] == texts


def test_prefix_tables_follow_appends_and_edits():
    vocabulary, rng = Vocabulary(queries.tokenizer_ranks()), random.Random(2)
    for _ in range(200):
        data = bytes(rng.choices(b"theing rtioans", k=rng.randrange(1, 150)))
        table = PrefixTable(vocabulary, data)
        table.tokens()
        start = rng.randrange(len(data))
        table.replace(start, start + 2, b"ion")
        table.append(b"ing")
        assert table.tokens() == PrefixTable(vocabulary, data[:start] + b"ion" + data[start + 2:] + b"ing").tokens()


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = np.concatenate((rng.normal(size=(900, 8)), np.tile([1.0] + [0.0] * 7, (60, 1)))).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [None] * 8), (None, [1.0] * 8), (2004, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest_vectors(df, df.where("vec_id % 20 = 0"), 20, shard_vectors=300).collect()
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append((r["vec_id"], round(r["score"], 9)))
    for q in range(0, 960, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        best = sorted((i for i in range(960) if i != q), key=lambda i: (-round(scores[i], 9), i))[:20]
        assert found[q] == [(i, round(scores[i], 9)) for i in best]
    assert set(found) == set(range(0, 960, 20))


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(6)
    texts = [None, ""] + ["é" * rng.randrange(400) for _ in range(3000)] + ["the same text"] * 1500
    rows = shard_by_bytes(spark.createDataFrame(list(enumerate(texts)), DOCS), 6).collect()
    assert all(r["size"] == len((texts[r["doc_id"]] or "").encode()) + 8 for r in rows) and len(rows) == len(texts)
    size = Counter()
    for r in rows:
        size[r["shard"]] += r["size"]
    assert len(size) == 6 and max(size.values()) < 1.03 * min(size.values())
    for shard in size:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert shard_by_bytes(spark.createDataFrame([], DOCS), 6).count() == 0


def test_shards_hold_whole_rows(spark, scratch):
    rows = [(i, None if i == 5 else f"text {i % 70} é", f"source {i}") for i in range(400)]
    path = os.path.join(scratch, "shards")
    got = write_shards(spark.createDataFrame(rows, f"{DOCS}, part string"), 4, path)
    assert sorted(tuple(r)[:3] for r in got.select("doc_id", "text", "part").collect()) == rows
    for shard in range(4):
        part = spark.read.parquet(os.path.join(path, f"shard={shard}")).collect()
        assert part and sorted(r["slot"] for r in part) == list(range(len(part)))


def test_every_trusted_text_is_counted(spark, monkeypatch):
    counted = []

    def ratios(trusted, corpus):
        counted.extend((int(trusted.sum()), int(corpus.sum())))
        return np.zeros(len(corpus))

    monkeypatch.setattr("trellis.llm.quality_rules.log_ratios", ratios)
    docs = spark.range(20_500).select(F.col("id").alias("doc_id"), F.lit("two words").alias("text"))
    quality_rules(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert counted == [3 * 20_500] * 2


def test_text_statistics(spark):
    texts = [None, "a b c d e f a b c d e x", "été #1\n\nété #1\n  \n  \n<&>", "w " * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    got = [tuple(r)[:7] for r in quality_rules(docs, labels).orderBy("doc_id").collect()]
    assert got == [(0, 0, 0, 0, 0, 0, True), (1, 12, 12, 0, 0, 10, True), (2, 5, 13, 5, 1, 0, True),
                   (3, 30, 30, 0, 0, 30, True)]


def test_languages_of_texts_that_training_has_not_seen(spark, mid_dir):
    docs = queries.read(spark, mid_dir, "documents")
    got = queries.document_languages(spark, mid_dir).where("held_out").join(docs, "doc_id")
    assert got.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97
    model = train_language_model(docs)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], DOCS)
    assert {tuple(r) for r in identify_languages(odd, model).collect()} == {(i, "und", 0.0) for i in (1, 2, 3)}


def test_words_back_off_to_their_longest_known_ngrams(spark):
    train = spark.createDataFrame([(1, "anna anna bob", "x"), (2, "bob otto", "y"), (3, None, "x"), (4, "anna", None)],
                                  f"{DOCS}, lang string")
    model = train_language_model(train)
    words = {"anna": (2, 0), "bob": (1, 1), "otto": (0, 1)}
    grams = {n: Counter() for n in range(1, 5)}
    for word, counts in words.items():
        for n in grams:
            for i in range(len(word) + 3 - n):
                for lang, count in enumerate(counts):
                    grams[n][f" {word} "[i:i + n], lang] += count

    def logs(counts, lang):
        known = {gram for gram, _ in counts}
        whole = sum(counts[gram, lang] + 0.5 for gram in known)
        return {gram: np.log((counts[gram, lang] + 0.5) / whole) for gram in known}

    def score(word, lang):
        if word in words:
            return logs(Counter({(w, i): c for w, counts in words.items() for i, c in enumerate(counts)}), lang)[word]
        for n in (4, 3, 2, 1):
            known = logs(grams[n], lang)
            found = [known[g] for i in range(len(word) + 3 - n) if (g := f" {word} "[i:i + n]) in known]
            if found:
                return np.mean(found)
        return 0.0

    texts = ["anna otto", "annab Bob", "zzz bo", "ot ot anna " * 5000, "q"]
    got = identify_languages(spark.createDataFrame(list(enumerate(texts)), DOCS), model).collect()
    for row in got:
        x, y = (sum(score(word, lang) for word in texts[row["doc_id"]].lower().split()) for lang in (0, 1))
        assert row["lang_pred"] == ("x" if x >= y else "y")
        assert row["score"] == pytest.approx(1 / (1 + np.exp(-abs(x - y))))
    assert len(got) == len(texts)
    empty = train_language_model(train.where("false"))
    assert {tuple(r)[1:] for r in identify_languages(train, empty).collect()} == {("und", 0.0)}


def test_every_distinctive_word_counts_for_domains(spark):
    # 12,000 words, each in 40 texts of one domain only.
    docs = spark.range(4_000).select(F.col("id").alias("doc_id"), F.expr(
        "array_join(transform(sequence(0, 119), i -> concat('w', (id % 2) * 6000 + (id div 2 * 120 + i) % 6000)), ' ')"
    ).alias("text"))
    domains = docs.select("doc_id", F.when(F.col("doc_id") % 2 == 0, "a").otherwise("b").alias("domain"))
    evidence, shares = word_evidence(docs, domains, ["a", "b"], "doc_id", "text")
    assert evidence.count() == 12_000 and shares == {"a": 0.5, "b": 0.5}
    rates = mixing_rates(docs, domains, {"a": 0.75, "b": 0.25}).collect()
    assert {(r["doc_id"] % 2, round(r["rate"], 2)) for r in rates} == {(0, 1.5), (1, 0.5)}


@pytest.mark.skipif(not os.environ.get("TEST_DATA_DIR"), reason="TEST_DATA_DIR is not set")
def test_quality_and_mixing(spark, mid_dir):
    labels = queries.read(spark, mid_dir, "labels")
    scored = queries.document_quality(spark, mid_dir).where("held_out").join(labels, "doc_id")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.9
    rates = queries.document_mixing_rates(spark, mid_dir)
    row = rates.agg(F.sum("tokens"), *(F.sum(F.col("rate") * F.col("tokens") * F.col("domains")[d])
                                       for d in queries.DOMAIN_WEIGHTS), F.min("rate")).first()
    for total, share in zip(row[1:4], queries.DOMAIN_WEIGHTS.values()):
        assert total / row[0] == pytest.approx(share, abs=0.005)
    assert row[4] >= 0
