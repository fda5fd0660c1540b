"""Mixing documents to target domain weights, with soft domain membership.

A naive Bayes classifier learned from a table of labelled documents gives every
document a probability for each domain. A document then has a rate: how often
it is used. The rates are found by projected gradient steps on a least-squares
problem: the tokens that each domain can be expected to have should match its
target, and no rate may be negative. A step needs only the domains' totals, one
aggregation over the table of probabilities.

All work on data is done by DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.llm.labelled import labelled_sample, texts_of
from trellis.llm.scratch import stored, unused_name

MAX_TRAINING_TEXTS = 20_000
LEAST_EVIDENCE = 8.0
SMOOTHING = 2.0
MOST_STEPS = 50
TOLERANCE = 1e-3
SPACES = r"[ \t-\r]+"


def _words(text: Column) -> Column:
    """Words of a text; one null if there is none, so that its row stays."""
    return F.explode_outer(F.array_remove(F.split(text, SPACES), ""))


def word_evidence(docs: DataFrame, domains: DataFrame, names: list[str], doc_id: str, text: str,
                  max_texts: int = MAX_TRAINING_TEXTS) -> tuple[DataFrame, dict[str, float]]:
    """The words that tell domains apart, with what each adds to the log
    likelihood of each domain, and the log share of each domain.

    At most ``max_texts`` labelled texts are read. Words stay if their frequencies
    differ more surely than ``LEAST_EVIDENCE``; others say nothing."""
    sample = labelled_sample(domains.where(F.col("domain").isin(names)), "doc_id", "domain", max_texts)
    texts = texts_of(docs, doc_id, text, sample)
    counts = stored(texts.select("label", _words(F.col("text")).alias("word")).where("word is not null")
                    .groupBy("word").pivot("label", names).count().na.fill(0), "domain-words")
    sizes = {row["label"]: row["n"] for row in texts.groupBy("label").agg(F.count("*").alias("n")).collect()}
    totals = counts.agg(*(F.sum(F.col(f"`{name}`")).alias(name) for name in names)).first()
    all_words = float(sum(total or 0 for total in totals)) or 1.0
    everywhere = sum(F.col(f"`{name}`") for name in names)
    # Observed over expected occurrences; the constant makes rare words say little.
    logs = [F.log((F.col(f"`{name}`") + SMOOTHING) / (everywhere * ((total or 0) / all_words) + SMOOTHING))
            for name, total in zip(names, totals)]
    surely = sum(log * F.col(f"`{name}`") for name, log in zip(names, logs))
    evidence = (counts.select("word", surely.alias("surely"), *(log.alias(f"log_{i}") for i, log in enumerate(logs)))
                .where(F.col("surely") >= LEAST_EVIDENCE).drop("surely"))
    seen = sum(sizes.values()) + len(names)
    return evidence, {name: (sizes.get(name, 0) + 1) / seen for name in names}


def domain_posteriors(docs: DataFrame, domains: DataFrame, names: list[str], doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``doc_id``, ``tokens`` (its words) and the probabilities ``p_0``, ``p_1`` ... of
    the named domains for every document. Rows that repeat an id count as one
    document; a text without known words has the domains' overall shares."""
    evidence, shares = word_evidence(docs, domains, names, doc_id, text)
    # Words of at most MAX_TRAINING_TEXTS texts: broadcast, so that the words of all documents needn't be shuffled.
    evidence = stored(evidence, "domain-evidence")
    ids = range(len(names))
    sums = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), _words(F.col(text)).alias("word"))
            .join(F.broadcast(evidence), "word", "left").groupBy("doc_id")
            .agg(F.count("word").alias("tokens"), *(F.coalesce(F.sum(f"log_{i}"), F.lit(0.0)).alias(f"s_{i}") for i in ids)))
    logs = [F.col(f"s_{i}") + F.log(F.lit(shares[name])) for i, name in enumerate(names)]
    top = F.greatest(*logs) if len(logs) > 1 else logs[0]
    parts = sums.select("doc_id", "tokens", *(F.exp(log - top).alias(f"e_{i}") for i, log in enumerate(logs)))
    whole = sum(F.col(f"e_{i}") for i in ids)
    return parts.select("doc_id", "tokens", *((F.col(f"e_{i}") / whole).alias(f"p_{i}") for i in ids))


def fit_rates(posteriors: DataFrame, targets: list[float]) -> Column:
    """The rate of each document, as a column of the table of posteriors.

    Rates start at 1. Each step subtracts from a document's rate what its
    domains have too much, relative to their present size, and cuts the result
    at 0. This is a gradient step with documents weighted by their tokens, short
    enough to converge. ``targets`` are token totals; a domain that no document
    can belong to stays short of its target."""
    ids = range(len(targets))
    rate = F.lit(1.0)
    present = None
    for _ in range(MOST_STEPS):
        row = posteriors.agg(*(F.sum(rate * F.col("tokens") * F.col(f"p_{i}")) for i in ids)).first()
        totals = [total or 0.0 for total in row]
        present = present or totals
        excess = [total - target for total, target in zip(totals, targets)]
        reachable = [abs(e) for e, size in zip(excess, present) if size > 0]
        if not reachable or max(reachable) <= TOLERANCE * sum(targets):
            break
        change = sum(F.col(f"p_{i}") * (excess[i] / present[i]) for i in ids if present[i] > 0)
        rate = F.greatest(rate - change, F.lit(0.0))
    return rate


def mixing_rates(docs: DataFrame, domains: DataFrame, weights: Mapping[str, float], doc_id: str = "doc_id",
                 text: str = "text", seed: int = 0) -> DataFrame:
    """How often to use every document, so that domains get their token shares.

    ``domains`` labels some documents: ``doc_id`` and ``domain``. ``weights`` gives
    each domain's share of the tokens; the tokens of all documents together stay
    the same. Returns ``doc_id``, ``tokens``, a map ``domains`` of probabilities, the
    ``rate``, and ``copies``: the rate rounded up or down by a draw that depends on
    the id, so that on average it is met. An empty text has no tokens and takes
    the rate of its probabilities; rows without an id count as one document.
    """
    names = sorted(weights)
    posteriors = stored(domain_posteriors(docs, domains, names, doc_id, text), "domain-posteriors")
    total = posteriors.agg(F.sum("tokens")).first()[0] or 0
    whole = sum(weights.values())
    rate = fit_rates(posteriors, [total * weights[name] / whole for name in names])
    shown = F.create_map(*(part for i, name in enumerate(names) for part in (F.lit(name), F.col(f"p_{i}"))))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    return (posteriors.select("doc_id", "tokens", shown.alias("domains"), rate.alias("rate"))
            .withColumn("copies", F.floor(F.col("rate") + draw).cast("int")))


def mix(docs: DataFrame, rates: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with every row repeated ``copies`` times, as ``rates`` has it."""
    owner, copies = unused_name(docs, "rate_doc_id"), unused_name(docs, "copies")
    times = rates.select(F.col("doc_id").alias(owner), F.col("copies").alias(copies))
    repeated = docs.join(times, F.col(doc_id).cast("long").eqNullSafe(F.col(owner))).where(F.col(copies) > 0)
    again = unused_name(repeated, "again")
    return (repeated.withColumn(again, F.explode(F.sequence(F.lit(1), F.col(copies))))
            .select(*(F.col(f"`{c}`") for c in docs.columns)))
