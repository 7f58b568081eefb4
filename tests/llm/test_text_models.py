"""Tokens, mixing, licences and the trained scores."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from ledgerlens.llm import byte_bpe, jobs, language_id, license_scan, quality, source_mix
from ledgerlens.llm.learning import held_out
from ledgerlens.llm.license_rules import BASE_PHRASES, rules

DOCS = "doc_id long, text string, lang string, source string, ids string"


def _docs(spark, texts, lang=None, source=None):
    return spark.createDataFrame([(i, t, lang and lang[i], source and source[i], "x") for i, t in enumerate(texts)], DOCS)


@pytest.mark.parametrize("chunk", [40, 1 << 16])
def test_tokens_are_those_of_the_library_and_decode_to_the_text(spark, chunk):
    rng = random.Random(4)
    pieces = ["It's", "we'll", " ", "  ", "\n", "\n \n", "naïve", "日本語", "١٢٣", "🙂", "a1b2", "--", "\x1c", " ", "x" * 90, "don't stop"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 60))) for _ in range(40)] + ["", None, "y" * 500, " " * 300 + "z", "<|endoftext|>"]
    ranks = jobs.token_ranks()
    encoding = byte_bpe._encoding(ranks, byte_bpe.SPLIT_PATTERN)
    ids = byte_bpe.encode(_docs(spark, texts), ranks, chunk_chars=chunk)
    got = ids.select("doc_id", "ids", byte_bpe.decode(ids["ids"], ranks).alias("data"), byte_bpe.id_digest(ids["ids"]).alias("digest")).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for r in got:
        text = texts[r.doc_id] or ""
        assert r.ids == encoding.encode_ordinary(text)
        assert bytes(r.data) == text.encode() and r.digest == hashlib.sha256(np.array(r.ids, "<u4").tobytes()).hexdigest()


def test_highest_quotients_one_seat_at_a_time():
    rng = np.random.default_rng(5)
    for seats in (0, 1, 7, 100):
        votes = rng.integers(0, 50, 9).astype(float)
        won = np.zeros(9, int)
        for _ in range(seats):
            won[np.argmax(votes / (2 * won + 1))] += 1
        assert source_mix.highest_quotients(votes, seats).tolist() == won.tolist()
    assert source_mix.highest_quotients(np.zeros(3), 5).tolist() == [0, 0, 0]


def test_targets_never_exceed_the_repeats():
    assert source_mix.targets(np.array([100, 100, 100]), np.array([5, 2, 1]), 3).tolist() == [187.5, 75, 37.5]
    got = source_mix.targets(np.array([10, 500, 90]), np.array([5, 2, 1]), 3)
    assert got[0] == 30 and abs(got.sum() - 600) < 1e-9 and abs(got[1] - 2 * got[2]) < 1e-9 and got[2] <= 270


@pytest.mark.parametrize("rows", [source_mix.SHARD_ROWS, 20])
def test_a_mix_meets_its_targets(spark, monkeypatch, rows):
    monkeypatch.setattr(source_mix, "SHARD_ROWS", rows)
    rng = random.Random(6)
    sources = [rng.choice(["b", "b", "b", "a", "é", "Z", None]) for _ in range(300)]
    texts = ["w " * rng.randrange(0, 80) for _ in sources[:-1]] + [None]
    docs = _docs(spark, texts, source=sources)
    got = {r.doc_id: r for r in source_mix.mix(docs).collect()}
    assert got == {r.doc_id: r for r in source_mix.mix(docs.repartition(7)).collect()}
    assert all(r.size == len((texts[i] or "").split()) and 0 <= r.taken <= 3 * r.size for i, r in got.items())
    for source in set(sources):
        own = [got[i] for i, s in enumerate(sources) if s == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2
    assert source_mix.mix(_docs(spark, [None, ""])).agg({"taken": "sum"}).first()[0] == 0
    assert source_mix.mix(_docs(spark, [])).count() == 0


def test_blocks_are_chosen_by_seed(spark, monkeypatch):
    """Where no source is small, blocks have their full size, lie across documents and follow the seed."""
    monkeypatch.setattr(source_mix, "LEAST_BLOCKS", 20)
    rng = random.Random(8)
    sizes = [rng.randrange(0, 400) for _ in range(60)]
    got = {r.doc_id: r for r in source_mix.mix(_docs(spark, ["w " * n for n in sizes], source=["a", "b", "c"] * 20)).collect()}
    targets = source_mix.targets(np.array([sum(sizes[k::3]) for k in range(3)]), np.array([5.0, 2, 1]), 3)
    block = source_mix.block_size(targets)
    assert block == source_mix.BLOCK_WORDS
    for k in range(3):
        own = [got[i] for i in range(k, 60, 3)]
        assert own[0].target == pytest.approx(targets[k]) and abs(sum(r.taken for r in own) - targets[k]) <= 1.5 * block
        assert all(r.taken <= 3 * r.size for r in own)
        rounds = min(r.taken // r.size for r in own if r.size)
        parts = [r.taken - rounds * r.size for r in own]
        assert any(0 < p < r.size for p, r in zip(parts, own))  # blocks lie across documents
    again = {r.doc_id: r.taken for r in source_mix.mix(_docs(spark, ["w " * n for n in sizes], source=["a", "b", "c"] * 20), seed=5).collect()}
    assert again != {i: r.taken for i, r in got.items()}


def test_each_block_has_one_place_and_its_words_count_once():
    blocks = np.array([0, 1, 2, 7, 12, 60, 97])
    start, stride = source_mix.seeded_order(blocks, 3)
    for n, first, step in zip(blocks.tolist(), start.tolist(), stride.tolist()):
        assert sorted((first + k * step) % n for k in range(n)) == list(range(n))


def test_a_small_source_keeps_its_share_beside_a_large_one(spark):
    texts = ["w " * 1_000_000] * 6 + ["only five words of text"]
    got = {r.doc_id: r for r in source_mix.mix(_docs(spark, texts, source=["a"] * 6 + ["b"])).collect()}
    assert (got[6].target, got[6].taken) == (15, 15)
    assert sum(r.taken for r in got.values()) == 6_000_005


def test_licence_mentions(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0.", "cc-by CC BY\tcc.by ccby", "released under the GNU GPL v3",
        "MIT license mit LICENSE; mit license", "This is the GNU General Public License version 3", "no mention here", "", None, "!!!",
        "Kind mit Kicense", "SPDX-License-Identifier: MPL 2.0", "mit license " * 3000,
    ]
    got = {r.doc_id: r for r in license_scan.licenses(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = {(p, label) for phrase, label in BASE_PHRASES.items() for p in range(len(words))
                  if words[p:p + len(phrase.split())] == phrase.split()}
        starts = sorted(p for p, _ in places)
        assert (got[i].n_words, got[i].n_base) == (len(words), len(places))
        assert (got[i].first_word, got[i].last_word) == ((starts[0], starts[-1]) if starts else (None, None))
        assert got[i].base_labels == ",".join(sorted({label for _, label in places}))
        assert set(got[i].base_labels.split(",")) - {""} <= set(got[i].labels.split(","))
        assert 0 <= got[i].score <= 1 and (got[i].score > 0) == bool(got[i].labels)
    assert got[0].labels == "apache,apache-2.0" and got[2].labels == "gpl-3.0" and got[10].labels == "mpl-2.0"
    assert len(rules()) > 200
    assert license_scan.licenses(_docs(spark, [])).count() == 0


def test_licences_by_their_own_words_and_addresses(spark):
    texts = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted": "bsd",
        "Neither the name of the owner nor the names of its\n * contributors may be used to endorse or promote products": "bsd-3-clause",
        "https://creativecommons.org/licenses/by/4.0/": "cc-by",
        "see creativecommons.org/licenses/by-nc-sa/3.0": "cc-by-nc-sa",
        "http://creativecommons.org/publicdomain/zero/1.0/": "cc0",
        "http://www.gnu.org/copyleft/gpl.html": "gpl",
        "http://mozilla.org/MPL/2.0/": "mpl-2.0",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "Released under the FreeBSD license": "bsd-2-clause",
        "Permission was granted to use the redistribution centre": "",
    }
    got = {r.doc_id: r.labels for r in license_scan.licenses(_docs(spark, list(texts))).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_language_of_held_out_texts(spark):
    rng = random.Random(7)
    syllables = {"xx": ["ka", "to", "ri", "mu"], "yy": ["schl", "ein", "ung", "ber"], "zz": ["ção", "eau", "oux", "é"]}
    langs = [rng.choice(list(syllables)) for _ in range(240)]
    texts = [" ".join("".join(rng.choices(syllables[x], k=3)) for _ in range(rng.randrange(5, 60))) for x in langs]
    docs = _docs(spark, [*texts, "", None, "12 !?"], lang=[*langs, None, "xx", None])
    got = {r.doc_id: r for r in language_id.identify(docs, language_id.learn(docs)).collect()}
    unseen = [i for i in range(240) if got[i].held_out]
    assert len(unseen) > 50 and sum(got[i].lang_pred == langs[i] for i in unseen) >= 0.95 * len(unseen)
    assert {got[i].lang_pred for i in (240, 241, 242)} == {"und"} and all(0 <= r.score <= 1 for r in got.values())
    assert language_id.learn(docs.limit(0)) is None
    assert language_id.identify(docs, None).where("lang_pred <> 'und'").count() == 0


def test_gradients_agree_with_differences():
    rng = np.random.default_rng(8)
    x, y = rng.integers(0, 256, (5, 6)), rng.integers(0, 2, 6)
    n = language_id.HIDDEN
    w = {"output": (2, 2 * n), "offset": (2, 1)} | {
        f"{k}_{s}": v for s in "fb" for k, v in (("inputs", (3 * n, 256)), ("state", (3 * n, n)), ("bias", (n, 1)))}
    w = {k: rng.normal(size=s).astype(np.float32) * 0.5 for k, s in w.items()}
    g = language_id._gradients(x, y, w)

    def loss():
        p, _ = language_id._labels(x, w)
        return -np.log(p[:, y, np.arange(len(y))].astype(float)).mean()

    for name in w:
        k = np.unravel_index(np.abs(g[name]).argmax(), g[name].shape)
        old = w[name][k]
        w[name][k] = old + 1e-2
        up = loss()
        w[name][k] = old - 1e-2
        assert abs((up - loss()) / 2e-2 - g[name][k]) < 2e-3
        w[name][k] = old


def test_quality_of_held_out_texts(spark):
    rng = random.Random(9)
    good = [i % 3 != 0 for i in range(300)]
    texts = [" ".join(rng.choices(["plain", "words", "of", "text"], k=30)) if g else " ".join(rng.choices(["$$$", "||", "BUY"], k=30)) for g in good]
    docs = _docs(spark, [*texts, "", None])
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)] + [(None, 1), (5, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.rate(docs, quality.learn(docs, labels)).collect()}
    assert all(got[i].predicted == good[i] for i in range(300) if got[i].held_out)
    assert got[300].score == got[301].score and all(0 <= r.score <= 1 for r in got.values())
    assert quality.learn(docs, labels.limit(0)) is None


def test_the_held_out_third(spark):
    import zlib

    got = spark.range(50).select("id", held_out("id").alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.id).encode()) % 3 == 1) for r in got)


def test_jobs_return_one_row_per_document(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    n = jobs.documents(spark, tables).count()
    for job in (jobs.duplicate_documents, jobs.near_duplicate_documents, jobs.document_licenses, jobs.source_mixture,
                jobs.documents_without_repeated_lines, jobs.documents_without_repeated_passages, jobs.document_tokens):
        assert job(spark, tables).count() == n
