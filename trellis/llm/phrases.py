"""Phrases whose words belong together, from exact n-gram counts.

Words get 64-bit ids, and an n-gram is packed as the ids of its words. Every task
counts packed n-grams in counting quotient filters: an invertible permutation
turns an n-gram's first id into a number that all of its words decide. The top bits
of that number, the quotient, say where in the filter the n-gram stands, and the
other bits and ids are stored in full. So nothing is lost, and filters of several
tasks are merged in their sorted order. Only n-grams that can be frequent are
counted: both shorter ones inside must have been frequent a level before.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trellis.llm.bitmap import key_bitmap, may_hold
from trellis.llm.scratch import stored
from trellis.llm.wordhash import Chunk, chunks, hash_spans, lower_case, mix, runs
from trellis.session import ship_package

MOST_WORDS = 5
LEAST_COUNT = 100
INSIDE_PERCENT = 100
TOP = 2000
QUOTIENT_BITS = 16
# Entries that a task holds before it hands its filter on.
TASK_ENTRIES = 1 << 20

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_OUTSIDE = _BREAK.copy()
_OUTSIDE[[0x09, 0x20]] = True
_WORD_BREAKS = r"[.,;:!?\x09-\x0D\x20]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NEXT = np.uint64(0xD6E8FEB86659FD93)
_INVERSES = [np.uint64(pow(c, -1, 1 << 64)) for c in (0xC4CEB9FE1A85EC53, 0xFF51AFD7ED558CCD)]


def _unmix(h: np.ndarray) -> np.ndarray:
    """The number that ``mix`` makes ``h`` of."""
    for factor in _INVERSES:
        h = (h ^ (h >> np.uint64(33))) * factor
    return h ^ (h >> np.uint64(33))


def _gram_hash(ids: np.ndarray) -> np.ndarray:
    """One number for each column of word ids."""
    total = np.zeros(ids.shape[1], np.uint64)
    for row in ids:
        total = total * _NEXT + row
    return mix(total)


class QuotientFilter(NamedTuple):
    """Exact counters of packed n-grams, in the order of their permuted first id.

    ``filled`` tells how many n-grams each quotient has, ``low`` the rest of their
    permuted ids, and ``others`` the ids of their further words."""

    filled: np.ndarray
    low: np.ndarray
    others: np.ndarray
    n: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, n: np.ndarray) -> QuotientFilter:
        """Count n-grams given as columns of word ids, ``n`` times each."""
        return cls._sorted(np.concatenate((mix(ids[:1] + _gram_hash(ids[1:])), ids[1:])), n)

    @classmethod
    def _sorted(cls, permuted: np.ndarray, n: np.ndarray) -> QuotientFilter:
        order = np.argsort(permuted[0], kind="stable")
        first = permuted[0][order]
        permuted, n = permuted[:, order], n[order]
        tied = first[1:] == first[:-1]
        new = np.append(True, (permuted[:, 1:] != permuted[:, :-1]).any(axis=0))[:len(n)]
        if (tied & new[1:]).any():
            # Different n-grams with one permuted id: the other ids have to sort them.
            order = np.lexsort(permuted[::-1])
            permuted, n = permuted[:, order], n[order]
            new = np.append(True, (permuted[:, 1:] != permuted[:, :-1]).any(axis=0))
        start = np.flatnonzero(new)
        permuted = permuted[:, start]
        quotient = (permuted[0] >> np.uint64(64 - QUOTIENT_BITS)).astype(np.int64)
        return cls(np.bincount(quotient, minlength=1 << QUOTIENT_BITS).astype(np.uint32),
                   permuted[0] & np.uint64((1 << 64 - QUOTIENT_BITS) - 1), permuted[1:],
                   np.add.reduceat(n, start) if len(start) else n)

    def _permuted(self) -> np.ndarray:
        quotient = np.repeat(np.arange(1 << QUOTIENT_BITS, dtype=np.uint64), self.filled)
        return np.concatenate(((quotient << np.uint64(64 - QUOTIENT_BITS) | self.low)[None], self.others))

    def ids(self) -> np.ndarray:
        """The n-grams again, as columns of word ids."""
        permuted = self._permuted()
        return np.concatenate((_unmix(permuted[:1]) - _gram_hash(permuted[1:]), permuted[1:]))

    @staticmethod
    def merge(filters: list[QuotientFilter]) -> QuotientFilter:
        """Add up several filters; the stable sort merges their sorted runs."""
        return QuotientFilter._sorted(np.concatenate([f._permuted() for f in filters], axis=1),
                                      np.concatenate([f.n for f in filters]))

    def slices(self, number: int) -> Iterator[tuple[int, bytes]]:
        """Cut into ``number`` ranges of quotients, packed: six bytes of the permuted id
        remain, as the quotient follows from the place."""
        ends = np.cumsum(self.filled.astype(np.int64))
        cuts = np.arange(number + 1) * (1 << QUOTIENT_BITS) // number
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            own = slice(ends[a - 1] if a else 0, ends[b - 1])
            if own.stop > own.start:
                low = self.low[own].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :(64 - QUOTIENT_BITS) // 8]
                yield i, b"".join((self.filled[a:b].tobytes(), self.n[own].tobytes(), low.tobytes(),
                                   self.others[:, own].tobytes()))

    @staticmethod
    def unpack(packed: bytes, part: int, number: int, size: int) -> QuotientFilter:
        """One of the slices of a filter of ``size``-grams, as a filter."""
        a, b = (i * (1 << QUOTIENT_BITS) // number for i in (part, part + 1))
        filled = np.zeros(1 << QUOTIENT_BITS, np.uint32)
        filled[a:b] = np.frombuffer(packed, np.uint32, b - a)
        entries, at = int(filled.sum()), 4 * (b - a)
        n = np.frombuffer(packed, np.int64, entries, at)
        width, at = (64 - QUOTIENT_BITS) // 8, at + 8 * entries
        low = np.zeros((entries, 8), np.uint8)
        low[:, :width] = np.frombuffer(packed, np.uint8, entries * width, at).reshape(-1, width)
        others = np.frombuffer(packed, np.uint8, offset=at + entries * width).tobytes()
        return QuotientFilter(filled, low.view("<u8").reshape(-1),
                              np.frombuffer(others, np.uint64).reshape(size - 1, entries), n)


def _word_ids(data: np.ndarray, start: np.ndarray, end: np.ndarray, lang: np.ndarray, salt: int) -> np.ndarray:
    """Ids of lower-case words; the same word of another language has another id."""
    hashed = hash_spans(data, start, end)
    if salt:
        hashed = hashed + hash_spans(data, start, end, 1) * np.uint64(salt)
    return mix(hashed + mix(lang))


def vocabulary(docs: DataFrame, least: int) -> tuple[DataFrame, int]:
    """``lang``, ``word``, ``id`` and count ``n`` of all words, and the salt of the ids.

    No word with a count of ``least`` shares its id with any other word; if one
    did, all ids would be made anew with the next salt."""
    words = (docs.select("lang", F.explode(F.split(F.translate("text", _CAPITALS, _CAPITALS.lower()), _WORD_BREAKS))
                         .alias("word"))
             .where("word <> ''").groupBy("lang", "word").agg(F.count("*").alias("n")))
    words = stored(words, "phrase-words")
    for salt in count():
        @F.arrow_udf("long")
        def ids(word: pa.Array, lang: pa.Array) -> pa.Array:
            made = [_word_ids(chunk.data, chunk.offsets[:-1], chunk.offsets[1:],
                              lang.slice(chunk.first, chunk.n_docs).to_numpy().view(np.uint64), salt)
                    for chunk in chunks(word)]
            return pa.array(np.concatenate([np.zeros(0, np.uint64), *made]).view(np.int64))

        known = words.withColumn("id", ids("word", F.xxhash64("lang")))
        shared = known.groupBy("id").agg(F.count("*").alias("words"), F.max("n").alias("most"))
        if shared.where((F.col("words") > 1) & (F.col("most") >= least)).isEmpty():
            return known, salt


def _frequent_ngrams(docs: DataFrame, size: int, shorter: DataFrame, least: int, salt: int) -> DataFrame:
    """``ids``, ``gram`` (their hash) and count ``n`` of all runs of ``size`` words that
    occur ``least`` times. ``shorter`` has the runs of one word less."""
    spark = docs.sparkSession
    frequent = spark.sparkContext.broadcast(key_bitmap(shorter, F.col("gram")))
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def ngrams(chunk: Chunk, lang: np.ndarray) -> np.ndarray:
        start, end, doc = runs(chunk, _OUTSIDE[chunk.data])
        ids = _word_ids(lower_case(chunk.data), start, end, lang[doc], salt)
        piece = np.cumsum(_BREAK[chunk.data])[start] + doc
        inner = len(ids) - size + 2
        if inner < 2:
            return np.zeros((size, 0), np.uint64)
        known = may_hold(frequent.value, _gram_hash(np.stack([ids[k:k + inner] for k in range(size - 1)])))
        at = np.flatnonzero(known[:-1] & known[1:] & (piece[:inner - 1] == piece[size - 1:]))
        return np.stack([ids[at + k] for k in range(size)])

    def count_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []

        def handed_on() -> pa.RecordBatch:
            parts = list(QuotientFilter.merge(held).slices(slices))
            return pa.RecordBatch.from_arrays([pa.array([i for i, _ in parts], pa.int32()),
                                               pa.array([packed for _, packed in parts], pa.binary())],
                                              ["slice", "filter"])

        for batch in batches:
            langs = batch.column(0).to_numpy().view(np.uint64)
            for chunk in chunks(batch.column(1)):
                found = ngrams(chunk, langs[chunk.first:chunk.first + chunk.n_docs])
                held.append(QuotientFilter.of(found, np.ones(found.shape[1], np.int64)))
                if len(held) > 16 or sum(len(f.n) for f in held) > TASK_ENTRIES:
                    held = [QuotientFilter.merge(held)]
                    if len(held[0].n) > TASK_ENTRIES // 2:
                        yield handed_on()
                        held = []
        if held:
            yield handed_on()

    def merge_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, []

        def finished() -> pa.RecordBatch:
            total = QuotientFilter.merge(held)
            often = total.n >= least
            ids = total.ids()[:, often]
            return pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(pa.array(np.arange(ids.shape[1] + 1) * size, pa.int32()),
                                         pa.array(ids.T.reshape(-1).view(np.int64))),
                pa.array(_gram_hash(ids).view(np.int64)), pa.array(total.n[often])], ["ids", "gram", "n"])

        for batch in batches:
            for own, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                if own != part and held:
                    yield finished()
                    held = []
                part = own
                held.append(QuotientFilter.unpack(packed.as_py(), own, slices, size))
                if len(held) > 64:
                    held = [QuotientFilter.merge(held)]
        if held:
            yield finished()

    return (docs.select(F.xxhash64("lang"), "text").mapInArrow(count_task, "slice int, filter binary")
            .repartition("slice").sortWithinPartitions("slice")
            .mapInArrow(merge_task, "ids array<long>, gram long, n long"))


def _lowest_cuts(phrases: DataFrame, grams: DataFrame) -> DataFrame:
    """Add ``l``, ``r`` and ``score`` of the cut of each phrase with the lowest score."""
    size = F.size("ids")
    cut = F.explode(F.sequence(F.lit(1), size - 1)).alias("k")
    parts = phrases.select("*", cut).withColumns({
        "head": F.expr("slice(ids, 1, k)"), "tail": F.expr("slice(ids, k + 1, size(ids) - k)")})
    for side, name in (("head", "l"), ("tail", "r")):
        parts = parts.join(grams.select(F.col("ids").alias(side), F.col("n").alias(name)), side)
    big = {c: F.col(c).cast("decimal(19,0)") for c in "anlr"}
    score = F.expr("(1000 * a * n) div (l * r)")
    scored = parts.select("ids", "k", F.struct(*(F.col(c) for c in "alrn")).alias("counts"),
                          *(big[c].alias(c) for c in "anlr")).withColumn("score", score)
    least = scored.groupBy("ids").agg(F.min(F.struct("score", "k", "counts")).alias("least"))
    return least.select("ids", "least.counts.*", "least.score")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT,
                 inside_percent: int = INSIDE_PERCENT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, its count ``a``,
    the counts ``l`` and ``r`` of the two parts of its weakest cut, the number of
    words ``n`` of the language, and ``score``, 1000 times how much oftener the parts
    stand together than they would by chance.

    Phrases have two to five words without ``.,;:!?`` or a line break between them, A-Z read as
    a-z, and occur at least ``least`` times. One that stands inside a longer phrase
    with ``inside_percent`` of its own count is left out. A null language is ``und``;
    null and blank texts have no words; repeated rows count again. Ties go to the more frequent phrase,
    then by bytes. Other columns are ignored, and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    words, salt = vocabulary(docs, least)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    words = stored(words.where(F.col("n") >= least), "frequent-words")

    @F.arrow_udf("long")
    def gram(ids: pa.Array) -> pa.Array:
        return pa.array(_gram_hash(ids.to_numpy().view(np.uint64)[None]).view(np.int64))

    levels = [words.select(F.array("id").alias("ids"), gram("id").alias("gram"), "n")]
    for size in range(2, MOST_WORDS + 1):
        levels.append(stored(_frequent_ngrams(docs, size, levels[-1], least, salt), f"phrases-of-{size}"))
    grams = levels[0]
    for level in levels[1:]:
        grams = grams.unionByName(level)

    longer = [level.select(F.explode(F.array(F.expr("slice(ids, 1, size(ids) - 1)"),
                                             F.expr("slice(ids, 2, size(ids) - 1)"))).alias("ids"), "n")
              for level in levels[2:]]
    around = longer[0]
    for level in longer[1:]:
        around = around.unionByName(level)
    # Every longer phrase around one is at most as frequent as those in between, so the next size tells.
    around = around.groupBy("ids").agg(F.max("n").alias("around"))
    phrases = (grams.where(F.size("ids") > 1).join(around, "ids", "left")
               .where(F.col("around").isNull() | (100 * F.col("around") < inside_percent * F.col("n"))))
    spelled = (phrases.select("ids", F.posexplode("ids").alias("place", "id"))
               .join(words.select("id", "word", "lang"), "id").groupBy("ids")
               .agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
               .select("ids", "lang", F.array_join("words.word", " ").alias("phrase")))
    counted = (phrases.select("ids", F.col("n").alias("a")).join(spelled, "ids").join(totals, "lang"))
    scored = _lowest_cuts(counted.select("ids", "a", "n"), grams).join(spelled, "ids")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
