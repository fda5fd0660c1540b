"""Line, document and passage deduplication against brute force."""

from __future__ import annotations

import random
import re

from trellis.llm.components import connected_components
from trellis.llm.jaccard_join import near_duplicates
from trellis.llm.line_dedup import remove_repeated_lines
from trellis.llm.paragraph_dedup import repeated_passages
from trellis.llm.quality_rules import quality_rules

SCHEMA = "doc_id long, text string, ranges string"
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def _table(spark, texts):
    # The third column has a name that the operators use inside.
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], SCHEMA)


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def _smallest_reachable(nodes, linked):
    label = dict.fromkeys(nodes)
    for start in sorted(nodes):
        if label[start] is None:
            todo = [start]
            while todo:
                node = todo.pop()
                if label[node] is None:
                    label[node] = start
                    todo += [other for other in nodes if label[other] is None and linked(node, other)]
    return label


def test_components_of_random_links(spark):
    rng = random.Random(3)
    links = {(rng.randrange(60), rng.randrange(60)) for _ in range(45)} | {(i, i + 1) for i in range(100, 140)}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    want = _smallest_reachable(nodes, lambda a, b: (a, b) in links or (b, a) in links)
    got = connected_components(spark.createDataFrame(list(links), "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted(want.items())


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(400)}" for _ in range(120)]
    texts = [None, "", " \n\t", "one two", "One TWO", "one two three", "é É", "É É"]
    for _ in range(60):
        words = list(base)
        for at in rng.sample(range(120), rng.randrange(8)):
            words[at] = f"x{rng.randrange(10_000)}"
        texts.append(" ".join(words))
    texts += texts[10:14] + [" ".join(f"long{i % 977}" for i in range(30_000))] * 2
    sets = [_shingles(t) for t in texts]

    def linked(a, b):
        shared = len(sets[a] & sets[b])
        return bool(sets[a] and sets[b]) and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared)

    want = _smallest_reachable(range(len(texts)), linked)
    got = near_duplicates(_table(spark, texts)).collect()
    assert sorted(map(tuple, got)) == [(i, len(sets[i]), want[i]) for i in range(len(texts))]
    assert near_duplicates(_table(spark, texts).limit(0)).count() == 0


def _without_repeated_runs(texts, run=3):
    """Cut every window of lines, and every shorter whole document, that stands earlier, in plain Python."""
    seen, out = {}, []
    for doc, text in enumerate(texts):
        if text is None:
            out.append(None)
            continue
        rows = text.split("\n")
        full = [i for i, row in enumerate(rows) if row.strip(" \t\n\v\f\r")]
        gone = set()
        size = min(run, len(full))
        for at in range(len(full) - size + 1 if full else 0):
            window = full[at:at + size]
            first = seen.setdefault(tuple(rows[i] for i in window), (doc, window[-1], at))
            if first[::2] != (doc, at):
                start = max(window[0], first[1] + 1) if first[0] == doc else window[0]
                gone |= set(range(start, window[-1] + 1))
        out.append("\n".join(row for i, row in enumerate(rows) if i not in gone))
    return out


def test_repeated_lines_match_plain_search(spark):
    rng = random.Random(7)
    texts = [None, "", "a\nb\nc", "a\n\nb\nc\nd", "a\na\na\na\na\na", "b\nc\n", "\n\n a\nb\nc\n"]
    texts += ["\n".join(rng.choice("abcdefgh ") for _ in range(rng.randrange(1, 25))) for _ in range(80)]
    got = remove_repeated_lines(_table(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == _without_repeated_runs(texts)
    assert {r["ranges"] for r in got} == {"kept"}
    assert remove_repeated_lines(_table(spark, texts).limit(0)).count() == 0


def test_repeats_of_one_or_two_lines(spark):
    long, half = " ".join(f"a{i}" for i in range(50)), " ".join(f"b{i}" for i in range(25))
    texts = ["one line", "one\n\ntwo", f"x\n{long}\ny", f"{half}\n{half} \nz", "one line", "one\n\ntwo", f"u\n{long}",
             f"v\n{half}\n{half} ", "one line\nmore", f"{half}\nw"]
    got = [r["text"] for r in remove_repeated_lines(_table(spark, texts)).orderBy("doc_id").collect()]
    assert got == texts[:4] + ["", "", "u", "v"] + texts[8:]


def test_passages_that_documents_repeat(spark):
    rng = random.Random(11)

    def passage():
        return [f"p{rng.randrange(5000)}" for _ in range(70)]

    shared, near = passage(), None
    near = list(shared)
    near[30] = "changed"
    texts = [" ".join(passage()) for _ in range(30)]
    texts += [f"own words\n{' '.join(shared)}\nmore", " ".join(shared), f"é\n\n{' '.join(near)}", None, "", "short " * 5]
    got = {(r["doc_id"], r["line"]): r for r in repeated_passages(_table(spark, texts)).collect()}
    assert set(got) == {(30, 1), (31, 0), (32, 2)}
    assert len({r["passage_id"] for r in got.values()}) == 1
    assert [got[k]["removed"] for k in sorted(got)] == [False, True, True]
    row = got[32, 2]
    assert texts[32].encode()[row["start"]:row["start"] + row["length"]].decode() == " ".join(near)


def test_passages_inside_lines_and_over_several_lines(spark):
    rng = random.Random(13)

    def some(n):
        return [f"q{rng.randrange(100_000)}" for _ in range(n)]

    shared, part = some(90), some(40)
    broken = " ".join(shared[:30]) + "\n" + " ".join(shared[30:60]) + "\n\n" + " ".join(shared[60:])
    texts = [" ".join(some(200) + shared + some(150)), " ".join(some(7)) + " " + broken + " " + " ".join(some(60)),
             " ".join(some(50) + shared[10:75] + some(50)), " ".join(some(80) + part + some(30)),
             "é\n" + " ".join(some(30) + part + some(80)), " ".join(some(300)), " ".join(shared[:39] + some(90)),
             "again " * 500, None]
    rows = repeated_passages(_table(spark, texts)).collect()
    got = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(got) + 1 and set(got) == {0, 1, 2, 3, 4, 7}
    found = {d: texts[d].encode()[r["start"]:r["start"] + r["length"]].decode().split() for d, r in got.items()}
    assert found[0] == found[1] == shared and found[2] == shared[10:75] and found[3] == found[4] == part
    assert got[0]["passage_id"] == got[1]["passage_id"] == got[2]["passage_id"] != got[3]["passage_id"]
    assert [got[d]["removed"] for d in range(5)] == [False, True, True, False, True]
    assert [got[d]["occurrences"] for d in range(5)] == [3, 3, 3, 2, 2] and got[4]["line"] == 1


def test_long_words_that_differ_in_many_places_stay_apart(spark):
    # Two made-up texts whose letters balance each other out in any sum of bytes
    # times powers of one number.
    letters = ["ab"[bin(i).count("1") % 2] for i in range(2048)]
    texts = ["".join(letters), "".join("ab"[c == "a"] for c in letters)]
    docs = _table(spark, texts)
    assert [row["component_id"] for row in near_duplicates(docs).orderBy("doc_id").collect()] == [0, 1]
    assert [row["text"] for row in remove_repeated_lines(docs).orderBy("doc_id").collect()] == texts
    counted = quality_rules(_table(spark, ["\n".join(texts)]), spark.createDataFrame([(5, 1)], "doc_id long, quality int"))
    assert counted.first()["n_dup_lines"] == 0
