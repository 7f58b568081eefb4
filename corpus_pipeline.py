"""From raw documents to training tokens, in five stages.

Every stage reads what its predecessor kept and returns the columns of
``documents``; the last one returns token ids.  ``run`` writes each stage's
result to the session's shared checkpoint folder and reads it again, so a
stage works on stored rows and a lost executor never reaches back further.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import byte_bpe, exact_dedup, jobs, language_id, simhash_dedup, source_mix
from ledgerlens.llm.components import light_batches, saved
from ledgerlens.session import state_path
from ledgerlens.sources.sinks import remove_own


FEW_COPIES = 50_000  # names of so many rows, some 10 MB, are sent to every task


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose text has a language; null texts and texts without a letter go.

    Where no language can be learned, every text with a letter stays.  Repeated
    rows stay, an empty table stays empty, and columns of any name are kept.
    """
    light_batches(spark)
    net = language_id.learn(docs)
    if net is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.language(F.col("text"), net)
    return docs.where(found["lang"] != language_id.UNKNOWN)


def _named(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells all rows apart, also those with equal ids, and that column's name.

    Rows of a stored table are named by file and place, so its texts need not
    be stored again; any other table is stored first.
    """
    light_batches(docs.sparkSession)
    name = "row"
    while name in docs.columns:
        name += "_"
    try:
        return docs.withColumn(name, F.struct("_metadata.file_path", "_metadata.row_index")), name
    except AnalysisException:  # not read from files
        return saved(docs.withColumn(name, F.struct(F.monotonically_increasing_id().alias("n")))), name


def _without(rows: DataFrame, name: str, copies: DataFrame) -> DataFrame:
    """The rows whose name is not in the struct column ``doc_id`` of ``copies``.

    A few copies go to every task, which leaves the texts where they are; more
    are joined by a shuffle.
    """
    gone = saved(copies.select(F.col("doc_id.row").alias(name)))
    return rows.join(F.broadcast(gone) if gone.count() <= FEW_COPIES else gone, name, "left_anti").drop(name)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of every group of equal texts, the one with the largest id.

    Null texts count as empty, so one of all null and empty texts stays.  Rows
    that repeat an id and its text count as copies too.  An empty table stays
    empty; columns of any name are kept as they are.
    """
    rows, name = _named(docs)
    groups = exact_dedup.duplicate_groups(rows.select(F.struct("doc_id", F.col(name).alias("row")).alias("key"), "text"), id_col="key")
    return _without(rows, name, groups.where("NOT kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, that of the least id, of every group with fingerprints 4 or fewer bits apart.

    Texts without words, null ones too, share a fingerprint, so one of them
    stays; so does one of repeated rows.  A row without an id stays only when no
    row of its group has one.  An empty table stays empty; columns of any name
    are kept as they are.
    """
    rows, name = _named(docs)
    key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", F.col(name).alias("row"))
    groups = simhash_dedup.near_duplicates(rows.select(key.alias("key"), "text"), words_per_shingle=4, max_bits=4, id_col="key")
    return _without(rows, name, groups.where("NOT doc_id <=> component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix takes them: left out, once, or up to three times.

    A document that the mix takes in part stays whole with that part as its
    chance, drawn from its id, so that a source's words stay near its target.
    Texts without words, null ones too, have nothing to take and go.
    Documents without a source form a source of their own, and rows that share
    an id are taken equally often.  An empty table stays empty; columns of any
    name are kept as they are.
    """
    draw = "pmod(xxhash64(doc_id, 'draw'), 1000003) / 1000003D"
    times = source_mix.mix(docs).selectExpr("doc_id", f"CAST(floor(taken / greatest(size, 1) + {draw}) AS INT) AS times").where("times > 0")
    times = times.groupBy("doc_id").agg(F.max("times").alias("times"))
    both = docs.alias("d").join(times.alias("k"), F.expr("d.doc_id <=> k.doc_id"))
    return both.selectExpr("explode(array_repeat(struct(d.*), k.times)) AS taken").select("taken.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the token ids of every document.

    Null and empty texts have no tokens; repeated rows stay, an empty table gives
    an empty result, and other columns are left out.
    """
    light_batches(spark)
    return byte_bpe.encode(docs, jobs.token_ranks()).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The stages applied to ``documents`` in order; only the last one's result stays stored."""
    folder = state_path(spark, f"corpus-{uuid.uuid4().hex}")
    docs, before = jobs.documents(spark, tables), None
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if before:
            remove_own(spark, before)
        before = f"{folder}/{name}"
    return docs
