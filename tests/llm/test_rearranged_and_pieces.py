"""Fill-in-middle texts restore exactly; piece ids equal the library's.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from ledgerlens.llm import fill_in_middle, jobs, piece_bpe

PARTS = [" ", "  ", "\n", "\t", "a", "b", "the", "ing", "▁", "é", "ß", "中", "国", "🙂", "\x00", "<s>", "<0x0A>", "<unk>", "12", ".",
         "'s", "‍", "aaaa", "====", "²", "<P", "P>", "\r\n", " " * 17]


def odd_texts(n: int) -> list[str | None]:
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(30))) for _ in range(n)]
    return [*texts, None, "", " ", "\n", "one line", "x" * 70_000, " " * 5001, "ab\n" * 30_000, "with <S> inside\n", texts[0], texts[0]]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i if i % 50 else None, t, t) for i, t in enumerate(odd_texts(1500))]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def expected_middle(doc_id, text: str, percent: int, percent_spm: int) -> tuple:
    """The rules stated with string pieces instead of exchanges in place."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = [int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", text, None, None
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    p, m, s = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    form, out = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < percent_spm else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return len(lines), form, out, len(p), len(m)


@pytest.mark.parametrize("percent, percent_spm", [(100, 50), (60, 0)])
def test_middles_follow_the_rules_and_restore(odd, percent, percent_spm):
    out = fill_in_middle.fill_in_middle(odd, percent=percent, percent_spm=percent_spm)
    rows = out.withColumn("again", fill_in_middle.restore("text", "form")).collect()
    want = [(r.doc_id, r.text or "", *expected_middle(r.doc_id, r.text or "", percent, percent_spm)) for r in odd.collect()]
    got = [(r.doc_id, r.again, r.n, r.form, r.text, r.prefix_chars, r.middle_chars) for r in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {r.form for r in rows} == ({"plain", "psm", "spm"} if percent_spm else {"plain", "psm"})


def test_piece_ids_equal_the_library(odd):
    model = jobs.piece_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = piece_bpe.encode(odd, model).select(
        "doc_id", "ids", piece_bpe.listed("ids").alias("listed"), piece_bpe.decode(F.col("ids"), model).alias("text")).collect()
    want = [(r.doc_id, library.encode(r.text or "")) for r in odd.collect()]
    assert sorted(((r.doc_id, r.ids) for r in rows), key=repr) == sorted(want, key=repr)
    assert all(r.listed == ",".join(map(str, r.ids)) and r.text == library.decode(r.ids) for r in rows)


def test_words_in_use_stay_remembered(monkeypatch):
    monkeypatch.setattr(piece_bpe, "REMEMBERED", 4)
    pieces, searched = piece_bpe.Pieces(jobs.piece_model()), []
    search = pieces.pieces
    monkeypatch.setattr(pieces, "pieces", lambda stretch: searched.append(stretch) or search(stretch))
    for i in range(40):
        text = f"often x{i}y"
        assert pieces.encode(text) == np.array(pieces.library.encode(text), np.int32).tobytes()
    assert searched.count("▁often") == 1


@pytest.mark.parametrize("letters", ["ab", "aehinorst", "=-_/", "etaoinshrdlu ETAOIN.,"])
def test_pieces_of_stretches_that_need_steps_back(letters):
    pieces, rng = piece_bpe.Pieces(jobs.piece_model()), random.Random(3)
    for size in [*range(1, 70)] * 4 + [3000, 20_000]:
        text = "".join(rng.choices(letters, k=size))
        assert pieces.encode(text) == np.array(pieces.library.encode(text), np.int32).tobytes()


def test_empty_tables(odd):
    none = odd.where("false")
    assert fill_in_middle.fill_in_middle(none).count() == 0
    assert piece_bpe.encode(none, jobs.piece_model()).count() == 0
