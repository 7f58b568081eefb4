"""Collocations equal those found by counting every phrase.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerlens.llm.collocations import collocations


def brute_force(rows, top: int, least: int, share: int) -> set[tuple]:
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + m]) for m in (1, 2, 3, 4) for i in range(len(words) - m + 1))
    phrases = {k: a for k, a in f.items() if len(k) > 2 and a >= least}
    gone = {(k[0], *k[i:j]) for k, longer in phrases.items() for i in range(1, len(k)) for j in range(i + 2, len(k) + 1)
            if j - i < len(k) - 1 and 100 * longer >= share * phrases[(k[0], *k[i:j])]}
    best = {}
    for (lang, *w), a in phrases.items():
        if (lang, *w) not in gone:
            cuts = [(f[(lang, *w[:k])], f[(lang, *w[k:])]) for k in range(1, len(w))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            best.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), left, right))
    return {(lang, i, p.decode(), -a, x, y, n[lang], -s) for lang, found in best.items()
            for i, (s, a, p, x, y) in enumerate(sorted(found)[:top], 1)}


def made_up_texts(seed: int):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(40)] + ["É", "The", "the", "\x00", "a-b", "中文"]
    fixed = [" ".join(rng.choices(words, k=rng.randint(2, 6))) for _ in range(12)]
    for _ in range(400):
        parts = [rng.choice(fixed) if rng.random() < 0.4 else rng.choice(words[:1 + int(rng.expovariate(0.1)) % 46]) for _ in range(rng.randrange(60))]
        yield rng.choice(["en", "en", "de", "", None]), "".join(p + rng.choice([" ", " ", "\t", "  ", ", ", ".", "\n", "\r"]) for p in parts)
    yield from [("en", None), ("en", ""), ("xx", "one two"), ("en", "over and over " * 3000), *[("de", "A copy, repeated")] * 40]


@pytest.mark.parametrize("top, least, share, seed", [(5, 5, 80, 1), (2000, 3, 80, 2), (40, 4, 50, 3)])
def test_equals_brute_force(spark, top, least, share, seed):
    rows = list(made_up_texts(seed))
    docs = spark.createDataFrame([(lang, text, 7) for lang, text in rows], "lang string, text string, phrase int").repartition(3)
    got = [tuple(r) for r in collocations(docs, top=top, least=least, share=share).collect()]
    want = brute_force(rows, top, least, share)
    assert len(got) == len(set(got)) and set(got) == want, (sorted(set(got) - want)[:5], sorted(want - set(got))[:5])


def test_no_rows_and_no_frequent_phrase(spark):
    docs = spark.createDataFrame([("en", "rare words only")], "lang string, text string")
    assert collocations(docs).count() == collocations(docs.where("false")).count() == 0
