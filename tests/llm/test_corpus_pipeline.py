"""Stages of the corpus pipeline on small tables; all texts are made up for the tests."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
import tiktoken

import corpus_pipeline
from ledgerlens.llm import byte_bpe, jobs
from ledgerlens.session import checkpoint_root

DOCS = "doc_id long, text string, lang string, source string"


def test_one_row_stays_of_every_group(spark):
    one, two = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(60))
    rows = [(1, one), (1, one), (2, one), (2, two), (3, two), (3, two), (None, one), (None, "c"), (None, "c")]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], DOCS).repartition(3)
    for stage, want in ((corpus_pipeline.drop_exact_duplicates, {(2, one), (3, two), (None, "c")}),
                        (corpus_pipeline.drop_near_duplicates, {(1, one), (2, two), (None, "c")})):
        got = stage(spark, docs, "")
        assert got.columns == docs.columns
        kept = [(r.doc_id, r.text) for r in got.collect()]
        assert len(kept) == 3 and set(kept) == want


def test_texts_stay_when_no_language_can_be_learned(spark):
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(["plain words", "é", "12 !?", "", None])], DOCS)
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {0, 1}


@pytest.mark.parametrize("few", [0, 50_000])
def test_stored_rows_keep_clashing_columns(spark, tmp_path, monkeypatch, few):
    """Stored tables are told apart by file and place; columns named like helpers keep their values."""
    monkeypatch.setattr(corpus_pipeline, "FEW_COPIES", few)
    texts = [" ".join(f"{w}{i}" for i in range(40)) for w in "abc"]
    rows = [(i % 5 if i else None, texts[i % 3], "en", "s", i, "k", "t") for i in range(12)] + [(20, None, "en", "s", 20, "k", "t"), (21, "", "en", "s", 21, "k", "t")]
    spark.createDataFrame(rows, DOCS + ", row int, key string, times string").repartition(3).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    given = {tuple(r) for r in docs.collect()}
    for stage in (corpus_pipeline.drop_exact_duplicates, corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources):
        got = stage(spark, docs, "")
        assert got.columns == docs.columns and {tuple(r) for r in got.collect()} <= given
        assert stage(spark, docs.where("false"), "").count() == 0
        if stage is not corpus_pipeline.mix_sources:
            assert got.count() == 4


def test_learned_languages_and_mix(spark):
    rng = random.Random(2)
    words = {"en": "the of and to in that with for was his".split(), "de": "der die und das nicht mit von für auch wird".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=80)), lang, lang) for i, lang in enumerate(["en", "de"] * 60)]
    docs = spark.createDataFrame(rows + [(500, "12 34", "en", "en"), (501, None, "de", "de")], DOCS)
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == set(range(120))
    taken = corpus_pipeline.mix_sources(spark, docs, "").groupBy("source").count().collect()
    assert {r.source: r["count"] for r in taken}["de"] > 2 * {r.source: r["count"] for r in taken}["en"]  # weights 5 and 2


def test_tokens_equal_the_library(spark):
    docs = spark.createDataFrame([(1, "Some text, 12 words?", "en", "s"), (1, None, "en", "s"), (None, "", None, None)], DOCS)
    ranks = jobs.token_ranks()
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe._tokens(ranks), special_tokens={})
    got = corpus_pipeline.encode_tokens(spark, docs, "").collect()
    want = [(r.doc_id, library.encode_ordinary(r.text or "")) for r in docs.collect()]
    assert sorted(((r.doc_id, r.ids) for r in got), key=repr) == sorted(want, key=repr) and all(r.n_tokens == len(r.ids) for r in got)


def test_whole_run_leaves_only_its_result(spark, small):
    state = Path(checkpoint_root(spark))
    before = set(state.glob("corpus-*/*"))
    got = corpus_pipeline.run(spark, small)
    assert got.columns == ["doc_id", "n_tokens", "ids"] and 0 < got.count()
    assert {p.name for p in set(state.glob("corpus-*/*")) - before} == {corpus_pipeline.STAGES[-1][0]}
