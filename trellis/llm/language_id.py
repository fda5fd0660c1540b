"""Language identification by words, with shorter n-grams for unknown words.

A word that the training texts hold is scored by its log frequency in each
language. An unknown word falls back to its character n-grams: the longest
ones that are known for it, down to single letters. A text's language has the
largest sum over its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.llm.labelled import labelled_sample, texts_of
from trellis.llm.scratch import stored
from trellis.session import ship_package

MAX_TRAINING_TEXTS = 20_000
LONGEST_NGRAM = 4
REMEMBERED_WORDS = 100_000
UNKNOWN = "und"
LETTERS = regex.compile(r"\p{L}+")


class LanguageModel:
    """Log frequencies in each language: a row of ``logs`` for every word and n-gram."""

    def __init__(self, languages: list[str], words: pd.DataFrame, grams: pd.DataFrame):
        """The tables count each token (their index) in each of ``languages``."""
        self.languages = languages
        self.logs = np.zeros((0, len(languages)))
        self.words = self._add(words)
        self.grams = {}
        for n in range(1, LONGEST_NGRAM + 1):
            self.grams.update(self._add(grams[grams.index.str.len() == n]))

    def _add(self, counts: pd.DataFrame) -> dict[str, int]:
        """The row of every token, after adding its logs."""
        first = len(self.logs)
        smoothed = counts.to_numpy(dtype=float) + 0.5
        self.logs = np.concatenate((self.logs, np.log(smoothed / smoothed.sum(axis=0))))
        return dict(zip(counts.index, range(first, len(self.logs))))

    def unknown_word(self, word: str) -> np.ndarray:
        """The mean over the word's known n-grams of the greatest length that has
        any; 0 for all languages if even its letters are new."""
        marked = f" {word} "
        for n in range(LONGEST_NGRAM, 0, -1):
            found = [row for i in range(len(marked) - n + 1) if (row := self.grams.get(marked[i:i + n])) is not None]
            if found:
                return self.logs[found].mean(axis=0)
        return np.zeros(len(self.languages))

    def best(self, text: str | None, unknown_word: Callable[[str], np.ndarray]) -> tuple[str, float]:
        """The likeliest language of a text and its probability."""
        words = LETTERS.findall(text.lower()) if text else []
        if not words or not self.languages:
            return UNKNOWN, 0.0
        rows = list(map(self.words.get, words))
        total = self.logs[np.array([row for row in rows if row is not None], dtype=int)].sum(axis=0)
        for word, row in zip(words, rows):
            if row is None:
                total += unknown_word(word)
        return self.languages[int(np.argmax(total))], float(1 / np.exp(total - total.max()).sum())


def _ngrams(word: Column) -> Column:
    """All n-grams of a word with up to ``LONGEST_NGRAM`` characters."""

    def of_length(n: int) -> Column:
        starts = F.when(F.length(word) >= n, F.sequence(F.lit(1), F.length(word) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda start: F.substring(word, start, F.lit(n)))

    return F.flatten(F.array(*map(of_length, range(1, LONGEST_NGRAM + 1))))


def train_language_model(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                         max_texts: int = MAX_TRAINING_TEXTS) -> LanguageModel:
    """Learn every word and n-gram of at most ``max_texts`` rows of ``docs`` that have
    a language. That bound also bounds the model, which every task holds."""
    sample = labelled_sample(docs, doc_id, lang, max_texts)
    words = (texts_of(docs, doc_id, text, sample)
             .select("label", F.explode(F.expr(r"regexp_extract_all(lower(text), '(\\p{L}+)', 1)")).alias("word"))
             .groupBy("label", "word").agg(F.count("*").alias("n")))
    words = stored(words, "language-words")
    marked = F.concat(F.lit(" "), "word", F.lit(" "))
    grams = words.select("label", "n", F.explode(_ngrams(F.concat(F.lit(" "), "word", F.lit(" ")))).alias("gram"))
    languages = [row[0] for row in words.select("label").distinct().orderBy("label").collect()]

    def counts(rows: DataFrame, name: str) -> pd.DataFrame:
        return rows.groupBy(name).pivot("label", languages).sum("n").na.fill(0).toArrow().to_pandas().set_index(name)

    return LanguageModel(languages, counts(words, "word"), counts(grams, "gram"))


def identify_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and its probability ``score`` for every row, from
    the whole text. A text that is null or has no letter is ``und`` with 0. Of equally
    likely languages, the first by name wins. Repeated rows each get their result,
    and other columns are ignored."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        unknown_word = lru_cache(REMEMBERED_WORDS)(model.unknown_word)
        for batch in batches:
            found = [model.best(value.as_py(), unknown_word) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(identify, "doc_id long, lang_pred string, score double")
