"""Duplicate detection against plain brute force, on small rows with the odd cases among them."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pandas as pd
import pytest
import xxhash

from ledgerlens.llm import exact_dedup, line_dedup, sentence_dedup, simhash_dedup, vector_dedup
from ledgerlens.llm.components import connected_components

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()
DOCS = "doc_id long, text string, _own long, digest string"


def _groups(n, linked):
    """Least reachable number per number, by plain search."""
    label = list(range(n))
    for i in range(n):
        if label[i] == i:
            todo = [i]
            while todo:
                k = todo.pop()
                for j in range(n):
                    if label[j] == j and j > i and linked(k, j):
                        label[j] = i
                        todo.append(j)
    return label


def _texts():
    """Random texts with exact and slightly changed copies, odd texts last; all made up for the tests."""
    rng = random.Random(1)
    texts = [" ".join(rng.choices(WORDS, k=120)) for _ in range(12)]
    for t in texts[:4]:
        for _ in range(6):
            words = t.split()
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    return [*texts, *texts[:3], texts[0].upper(), texts[0].replace(" ", "\t\n"), "", None, " \n", "one", "ONE", "É", "é",
            " ".join(WORDS) * 3000]


def test_components_ignore_loops_repeats_and_nulls(spark):
    edges = [(5, 3), (3, 5), (3, 9), (9, 1), (7, 7), (20, 21), (21, 22), (22, 20), (None, 4)]
    got = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {r.node: r.component for r in got} == {1: 1, 3: 1, 5: 1, 9: 1, 20: 20, 21: 20, 22: 20}
    assert len(got) == 7
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_exact_groups(spark):
    texts = _texts()
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)]
    got = exact_dedup.duplicate_groups(spark.createDataFrame(rows, DOCS).repartition(5)).collect()
    same = {}
    for i, t in enumerate(texts):
        same.setdefault(hashlib.sha256((t or "").encode().lower()).hexdigest(), []).append(i)
    assert len(got) == len(texts)
    for r in got:
        group = same[r.text_sha256]
        assert r.doc_id in group and (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))


def test_exact_groups_of_odd_tables(spark):
    rows = [(None, "a", 0, ""), (None, "a", 0, ""), (None, "b", 0, ""), (1, "b", 0, ""), (1, "b", 0, "")]
    got = sorted(exact_dedup.duplicate_groups(spark.createDataFrame(rows, DOCS)).collect(), key=str)
    assert [(r.doc_id, r.keep_id, r.kept) for r in got if r.group_size == 2] == [(None, None, True)] * 2
    assert sorted((str(r.doc_id), r.kept) for r in got if r.group_size == 3) == [("1", True), ("1", True), ("None", False)]
    assert exact_dedup.duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def _plain_fingerprint(text, size):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("block", [simhash_dedup.BLOCK, 3])
def test_near_duplicates_by_fingerprint(spark, monkeypatch, block):
    monkeypatch.setattr(simhash_dedup, "BLOCK", block)  # three: most variants are split into blocks
    texts = _texts()[:-1] + ["x y " * 2000]
    rows = [(100 + i, t, 0, "x") for i, t in enumerate(texts)]
    marks = [_plain_fingerprint(t, 4) for t in texts]
    label = _groups(len(texts), lambda i, j: (marks[i] ^ marks[j]).bit_count() <= 4)
    got = simhash_dedup.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        100 + i: (f"{m:016x}", 100 + k) for i, (m, k) in enumerate(zip(marks, label))
    }
    assert len(set(label)) < len(label) - 8


def test_no_pair_within_reach_is_missed(spark):
    rng = random.Random(2)
    marks = [rng.getrandbits(64) for _ in range(60)]
    for m in marks[:60]:
        marks.append(m ^ sum(1 << b for b in rng.sample(range(64), 4)))
    signed = [m - (1 << 64) if m >> 63 else m for m in marks]
    links = simhash_dedup.near_links(spark.createDataFrame([(m,) for m in set(signed)], "bits long"), 4).collect()
    assert {frozenset(r) for r in links} == {frozenset(x) for x in zip(signed[:60], signed[60:])}


def test_vectors_by_cosine(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 25)  # several cells and blocks
    rng = np.random.default_rng(3)
    x = rng.normal(size=(120, 16))
    x[40:80] = x[:40] + rng.normal(size=(40, 16)) * 0.2
    x[80:100] = x[0] + rng.normal(size=(20, 16)) * 0.15
    x[100] = x[101] = x[102] * 2
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(x)]
    rows += [(200, None), (201, []), (202, [0.0] * 16), (203, [None] + [1.0] * 15), (204, [float("nan")] * 16), (205, [float("inf")] * 16)]
    got = {r.vec_id: r for r in vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    y = x.astype(np.float32).astype(float)
    y /= np.linalg.norm(y, axis=1)[:, None]
    near = y @ y.T >= 0.9
    label = _groups(len(x), lambda i, j: near[i, j])
    for i in range(len(x)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum() - 1, label[i], label[i] == i)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(200, 206))
    assert vector_dedup.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_blocks_of_vectors_grow_with_the_table_and_keep_links_at_the_limit():
    assert vector_dedup._block_rows(50_000, 64) == 4096
    assert 600_000 / vector_dedup._block_rows(600_000, 64) < 40  # each is copied to all others
    rng = np.random.default_rng(4)
    x = np.linalg.qr(rng.normal(size=(64, 64)))[0]
    cosines = 0.9 + np.array([-1e-3, -1e-9, 1e-9, 1e-3])  # single precision cannot tell the middle two apart
    y = np.array([c * x[0] + np.sqrt(1 - c * c) * x[k + 1] for k, c in enumerate(cosines)])
    rows = pd.DataFrame({"block": 0, "node": range(5), "copies": 1, "unit": [v.tobytes() for v in [x[0], *y]]})
    block = vector_dedup._Block(vector_dedup._pack(rows)["vectors"][0])
    pairs = {frozenset(block.ids[[i, j]].tolist()) for p in vector_dedup._linked(block, block, 0.9) for i, j in zip(*p) if i != j}
    assert {p for p in pairs if 0 in p} == {frozenset((0, 3)), frozenset((0, 4))}


def test_repeated_passages_go_from_all_but_the_first_place(spark):
    passage = "The first sentence has some words. The second one has a few more words. And here the third one ends."
    rows = [(3, f"Before it all. {passage} After it all.", 0, ""), (1, f"{passage}\nOnly here.", 0, ""), (2, f"{passage} {passage}", 0, ""),
            (4, None, 0, ""), (5, "", 0, ""), (6, "Yes. No. Yes. No. Yes. No.", 0, ""), (7, "a clean text without any end", 0, "")]
    got = {r.doc_id: r for r in sentence_dedup.without_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[1].text == rows[1][1] and got[1].n_removed == 0
    assert got[2].text == "" and got[2].n_removed == 6
    assert got[3].text == "Before it all. After it all." and got[3].n_removed == 3
    assert (got[4].text, got[5].text, got[6].text, got[7].text) == (None, "", rows[5][1], rows[6][1])
    assert sentence_dedup.without_repeats(spark.createDataFrame([], DOCS)).count() == 0


def _covering_runs(words: list[int], sizes: list[int], run: int) -> set[tuple[int, int]]:
    """The shortest run that counts from every sentence on and up to every sentence, by trying all of them."""
    n = len(words)
    ahead, back = {}, {}
    for p in range(n):
        for q in range(p + run, n + 1):
            if sum(words[p:q]) >= sentence_dedup.MIN_WORDS or sum(sizes[p:q]) >= sentence_dedup.MIN_BYTES:
                ahead[p], back[q] = min(q, ahead.get(p, q)), max(p, back.get(q, p))
    return set(ahead.items()) | {(p, q) for q, p in back.items()}


@pytest.mark.parametrize("run", [1, 3])
def test_passages_against_all_runs(spark, run):
    """Random texts of few sentences; repeated ids and texts, a longer text and odd ones among them."""
    rng = random.Random(run)
    some = [" ".join(rng.choices(WORDS, k=rng.choice([1, 2, 4, 7]))) + rng.choice([".", "!", "\n"]) for _ in range(30)]
    texts = [" ".join(rng.choices(some, k=rng.randrange(12))) for _ in range(60)]
    rows = [(i // 2 if i > 50 else i, t) for i, t in enumerate(texts)] + [(70, None), (71, ""), (72, texts[3]), (72, texts[3]), (73, " ".join(texts[:20]))]
    got = sentence_dedup.without_repeats(spark.createDataFrame([(*r, 0, "") for r in rows], DOCS).repartition(3), run).collect()
    cut = [(i, t, [x.tolist() for x in sentence_dedup.sentences((t or "").encode())]) for i, t in rows]
    runs = [(i, t, s, e, [(tuple(t[a:b] for a, b in zip(s[p:q], e[p:q])), p, q)
                          for p, q in sorted(_covering_runs(w, [b - a for a, b in zip(s, e)], run))]) for i, t, (s, e, w) in cut]
    first = {}
    for i, *_, found in runs:
        for text, *_ in found:
            first[text] = min(i, first.get(text, i))
    want = []
    for i, t, s, e, found in runs:
        gone, seen = set(), set()
        for text, p, q in found:
            if text in seen or first[text] != i:
                gone |= set(range(p, q))
            seen.add(text)
        edges = [0, *s[1:], len(t or "")]
        want.append((i, len(s), len(gone), t and "".join(t[a:b] for k, (a, b) in enumerate(zip(edges, edges[1:])) if k not in gone or not s)))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_passages_of_very_short_sentences(spark):
    """Made-up texts of sentences and lines that have one word each."""
    shouts = " ".join(f"{a}{b}!!" for a in "ABCDEFG" for b in "abcde")
    dense = "\n".join(["今天天气很好我们去公园", "明天可能会下雨所以在家", "后天他们要坐火车去北京", "大家都觉得这样安排很好"])
    rows = [(1, f"Start.\n{shouts}", 0, ""), (2, f"Other start.\n{shouts}", 0, ""), (3, f"Start.\n{dense}", 0, ""), (4, f"Other start.\n{dense}", 0, "")]
    got = {r.doc_id: r.text for r in sentence_dedup.without_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: rows[0][1], 2: "Other start.\n", 3: rows[2][1], 4: "Other start.\n"}


def test_one_long_sentence_is_a_passage_too(spark):
    words = " ".join(f"word{i}" for i in range(60))
    rows = [(1, f"Start.\n{words}.", 0, ""), (2, f"Other start.\n{words}.", 0, "")]
    got = {r.doc_id: r.text for r in sentence_dedup.without_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: rows[0][1], 2: "Other start.\n"}


def test_a_passage_that_begins_within_a_sentence(spark):
    """Random words around the same 50 words, or 70 characters without spaces, at another offset in every text."""
    rng = random.Random(4)
    shared = [f"w{rng.randrange(10**6)}" for _ in range(50)]
    dense = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(70))
    rows = []
    for i in range(40):
        around = [f"v{rng.randrange(10**9)}" for _ in range(30 + i)]
        rows.append((i, " ".join([*around[:i], *shared, *around[i:]]), 0, ""))
        rows.append((100 + i, "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(i)) + dense, 0, ""))
    got = {r.doc_id: r for r in sentence_dedup.without_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    for i, text, *_ in rows:
        assert (got[i].n_removed >= 3) == (i % 100 > 0)
        assert all(w in got[i].text for w in text.split() if w[0] == "v")


@pytest.mark.parametrize("run", [1, 2, 3, 5])
def test_repeated_lines_against_all_windows(spark, run):
    rng = random.Random(run)
    texts = ["\n".join(rng.choices("abcd", k=rng.randrange(1, 14))) for _ in range(25)] + ["", "\n\n\n", None]
    got = line_dedup.without_repeated_lines(spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], DOCS), run).collect()
    seen, want = set(), {}
    for i, t in enumerate(texts):
        lines, gone = [] if t is None else t.split("\n"), set()
        for p in range(len(lines) - run + 1):
            window = tuple(lines[p:p + run])
            if window in seen:
                gone |= set(range(p, p + run))
            seen.add(window)
        want[i] = (len(lines), sorted(gone), None if t is None else "\n".join(x for k, x in enumerate(lines) if k not in gone))
    assert {r.doc_id: (r.n_lines, r.removed, r.text) for r in got} == want


def test_a_long_line_goes_without_its_neighbours(spark):
    notice = "All rights reserved by the owners of this site"
    dense = "本网站的全部内容未经书面许可不得转载"
    rows = [(1, f"one\n{notice}\ntwo\n{dense}\n---", 0, ""), (2, f"three\n{notice}\nfour\n{dense}\nfive", 0, ""),
            (3, f"{notice}\ntwo\n" + "- " * 40, 0, ""), (4, "- " * 40 + "\none", 0, "")]
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: rows[0][1], 2: "three\nfour\nfive", 3: "- " * 40, 4: rows[3][1]}
