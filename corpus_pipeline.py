"""A text corpus from raw documents to token ids, stage by stage.

Every stage takes the documents that the one before it kept, and its decisions
take effect: low-quality documents go, repeated runs of lines are cut out, one
document of each group of near duplicates stays, documents are repeated or
thinned out to meet the domain weights, and what is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.llm.byte_bpe import encode_texts
from trellis.llm.jaccard_join import near_duplicates
from trellis.llm.line_dedup import remove_repeated_lines
from trellis.llm.quality_classifier import KEEP_SCORE, quality_score, train_quality_model
from trellis.llm.queries import document_domains, held_out, read, tokenizer_ranks
from trellis.llm.scratch import stored
from trellis.llm.source_mixing import mix, mixing_rates

# The quality classifier has taken out rough documents; none are sought after that.
DOMAIN_WEIGHTS = {"clean": 0.95, "toxic": 0.05}


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = read(spark, sf_dir, "labels").where(~held_out())
    return docs.where(quality_score(spark, train_quality_model(docs, labels), "text") >= KEEP_SCORE)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out runs of lines that an earlier document has. A document of which
    nothing is left, a copy, goes; a null text or one that was blank before
    holds nothing either."""
    cut = remove_repeated_lines(docs).where(F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate component."""
    others = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that domains have their token shares. A
    document that is more likely clean than not is used at least once."""
    domains = document_domains(read(spark, sf_dir, "labels"))
    rates = mixing_rates(docs, domains, DOMAIN_WEIGHTS)
    once = F.when(F.col("domains")["clean"] >= 0.5, 1).otherwise(0)
    return mix(docs, rates.withColumn("copies", F.greatest("copies", once)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``tokens`` (little-endian 32-bit ids) and ``n_tokens``."""
    return encode_texts(docs, tokenizer_ranks(), keep_words=False).withColumn(
        "n_tokens", F.floor(F.octet_length("tokens") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("mixing to target weights", mix_domains),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is
    written and read again before the next one starts."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
