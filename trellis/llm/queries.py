"""Corpus preparation over a folder of tables: one function of (spark,
tables_dir) for each operator, with the parameters meant for production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.llm.byte_bpe import decode_tokens, encode_texts, read_ranks
from trellis.llm.hard_negatives import hard_negatives
from trellis.llm.jaccard_join import near_duplicates
from trellis.llm.language_id import identify_languages, train_language_model
from trellis.llm.line_dedup import remove_repeated_lines
from trellis.llm.paragraph_dedup import repeated_passages
from trellis.llm.phrases import collocations
from trellis.llm.quality_classifier import KEEP_SCORE, quality_score, train_quality_model
from trellis.llm.quality_rules import quality_rules
from trellis.llm.sharding import shard_by_bytes
from trellis.llm.simhash import simhash_duplicates
from trellis.llm.source_mixing import mixing_rates
from trellis.llm.vector_search import nearest_vectors
from trellis.sources.tables import table_path

SHARDS = 24
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
DOMAIN_WEIGHTS = {"clean": 0.9, "rough": 0.05, "toxic": 0.05}


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_domains(labels: DataFrame) -> DataFrame:
    """``toxic``, ``rough`` (low quality) or ``clean`` for each labelled document."""
    domain = (F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "rough")
              .when(F.col("quality") == 1, "clean"))
    return labels.select("doc_id", domain.alias("domain"))


def tokenizer_ranks(folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the multilingual vocabulary in ``folder`` (or TOKENIZER_DIR)."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without the later copies of runs of three lines or 50 words, or of
    whole documents."""
    return remove_repeated_lines(read(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24 shards of near equal bytes."""
    return shard_by_bytes(read(spark, tables_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen a quarter."""
    docs = read(spark, tables_dir, "documents")
    model = train_language_model(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it reads like trusted text."""
    return quality_rules(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document (word 5-grams, Jaccard
    similarity of 0.8 or more)."""
    return near_duplicates(read(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, by a model that has not seen a
    quarter of the labels."""
    docs = read(spark, tables_dir, "documents")
    weights = train_quality_model(docs, read(spark, tables_dir, "labels").where(~held_out()))
    scored = docs.select("doc_id", quality_score(spark, weights, "text").alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text
    that they decode to."""
    ranks = tokenizer_ranks()
    encoded = encode_texts(read(spark, tables_dir, "documents"), ranks, keep_words=False)
    decoded = decode_tokens(encoded, ranks)
    return decoded.select("doc_id", F.floor(F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                          F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def document_mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document for 90% clean, 5% rough and 5% toxic tokens."""
    return mixing_rates(read(spark, tables_dir, "documents"), document_domains(read(spark, tables_dir, "labels")),
                        DOMAIN_WEIGHTS)


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place of a long paragraph that documents repeat."""
    return repeated_passages(read(spark, tables_dir, "documents"))


def near_duplicate_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the component of documents
    whose fingerprints differ in two bits or fewer."""
    return simhash_duplicates(read(spark, tables_dir, "documents"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(read(spark, tables_dir, "documents"))


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten hard negatives for each of the five positives of every hundredth vector.

    A seventh of the labels is moved on by one first: such wrong labels put rows of
    another class right beside an anchor, as in noisy training data."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, label=moved)
