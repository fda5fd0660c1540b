"""Phrase mining, SimHash and hard negatives against brute force, on made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from trellis.llm.hard_negatives import Candidates, hard_negatives
from trellis.llm.phrases import QuotientFilter, collocations
from trellis.llm.simhash import simhash_duplicates

FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def _best_phrases(rows, least, top):
    counts = {}
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 6):
                counts.setdefault(lang or "und", Counter()).update(
                    tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= often[p[i:j]]}
        best = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * total // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, left, right, total, -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(best)[:top])]
    return sorted(found)


def test_phrases_match_counting_everything(spark):
    rng = random.Random(9)
    words = ["New", "york", "city", "Été", "b", "c\t", "d.", "e,", "f\n", "  g"]
    rows = [(rng.choice(["en", "fr", None, "und"]), " ".join(rng.choices(words, k=rng.randrange(60)))) for _ in range(300)]
    rows += [("en", None), ("en", ""), (None, " .,\n"), ("fr", "one two " * 5000), ("en", "x" * 100_000)] + rows[:20]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "lang string, text string, ids int")
    for least, top in ((12, 2000), (30, 5)):
        assert sorted(map(tuple, collocations(docs, least=least, top=top).collect())) == _best_phrases(rows, least, top)
    assert collocations(docs.limit(0)).collect() == []


def test_quotient_filters_keep_every_ngram():
    rng = np.random.default_rng(4)
    want, filters = Counter(), []
    for _ in range(5):
        # Few different ids, so that n-grams repeat, and the largest and smallest.
        ids = rng.choice(np.array([0, 1, 2, 1 << 63, (1 << 64) - 1], np.uint64), (3, 400))
        want.update(map(tuple, ids.T.tolist()))
        filters.append(QuotientFilter.of(ids, np.ones(400, np.int64)))
    merged = QuotientFilter.merge(filters)
    assert dict(zip(map(tuple, merged.ids().T.tolist()), merged.n.tolist())) == want
    parts = [QuotientFilter.unpack(packed, i, 7, 3) for i, packed in merged.slices(7)]
    assert sum((list(map(tuple, p.ids().T.tolist())) for p in parts), []) == list(map(tuple, merged.ids().T.tolist()))
    assert QuotientFilter.merge(parts).n.tolist() == merged.n.tolist()


def _simhash(text):
    words = (text or "").translate(FOLD)
    words = re.findall(r"[^\x20\x09-\x0D]+", words)
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_links_match_all_pairs(spark):
    rng = random.Random(2)
    base = [f"w{rng.randrange(500)}" for _ in range(600)]
    texts = [None, "", " \n", "one", "ONE", "É", "one two", "long " * 70_000]
    for _ in range(120):
        words = list(base)
        for at in rng.sample(range(600), rng.randrange(12)):
            words[at] = f"x{rng.randrange(10_000)}"
        texts.append(" ".join(words))
    texts += texts[10:14]
    prints = [_simhash(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(component[j] for j, other in enumerate(prints) if (own ^ other).bit_count() <= 2)
                     for own in prints]
    assert len(set(component[8:])) < 110
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, fingerprint int")
    got = sorted(map(tuple, simhash_duplicates(docs).collect()))
    assert got == [(i, f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, component))]
    assert simhash_duplicates(docs.limit(0)).collect() == []


def _negatives(rows, anchors):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, label, v in rows:
        near = sorted((-sum(map(int.__mul__, v, w)), j, other) for j, other, w in rows if j != i and len(v) == len(w))
        for score, positive, _ in [n for n in near if n[2] == label][:5] if i in anchors else []:
            fitting = [n for n in near if n[2] != label and -30 * score <= -100 * n[0] <= -90 * score][:10]
            found += [(i, positive, k + 1, j, -score, -s) for k, (s, j, _) in enumerate(fitting)]
    return sorted(found)


def test_hard_negatives_match_all_pairs(spark):
    rng = random.Random(8)
    spots = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, rng.randrange(3), [x + rng.gauss(0, .3) for x in rng.choice(spots)]) for i in range(600)]
    rows += [(i, i % 3, spots[0]) for i in range(600, 700)]
    rows += [(700, 1, None), (701, None, spots[0]), (702, 1, [None] * 6), (703, 1, [math.nan] * 6), (None, 1, spots[0]),
             (704, 1, [0.0] * 6), (705, 2, [1e6] * 6), (706, 2, [-1e6] * 6), (707, 2, []), (710, 9, spots[1]),
             (720, 1, [1.0, 2.0]), (721, 1, [1.0, 2.0]), (722, 2, [.5, 1.0])]
    table = spark.createDataFrame([(*row, 0) for row in rows], "vec_id int, label int, embedding array<double>, v int")
    want = _negatives(rows, set(range(0, 730, 10)))
    for shard_vectors in (50, 50_000):
        got = hard_negatives(table, F.col("vec_id") % 10 == 0, shard_vectors=shard_vectors)
        assert sorted(map(tuple, got.collect())) == want
    assert hard_negatives(table.limit(0), F.lit(True)).collect() == []


def test_a_shared_list_is_left_early():
    rng = np.random.default_rng(1)
    spots = rng.normal(size=(40, 8)) * 300
    vectors = np.floor(np.repeat(spots, 500, axis=0) + rng.normal(size=(20_000, 8)) * 10)
    shard = Candidates(np.arange(20_000), np.zeros(20_000, np.int64), vectors)
    order, bound = shard.shared_list(vectors[:50])
    scores = vectors[:50] @ vectors.T
    length = np.linalg.norm(vectors[:50], axis=1)
    assert (scores[:, order] <= bound * length[:, None]).all()
    tenth = np.sort(scores, axis=1)[:, -10]
    assert (bound * length[:, None] >= tenth[:, None]).sum(axis=1).max() < 10_000
