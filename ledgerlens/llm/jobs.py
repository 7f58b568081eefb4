"""The operators of this package applied to the tables of one folder, one job each.

``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding) lie in the folder as ``<name>.parquet``.
Tokenisation reads its ranks from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    byte_bpe, collocations as phrases, exact_dedup, fill_in_middle, language_id, license_scan, line_dedup, piece_bpe, quality,
    sentence_dedup, simhash_dedup, source_mix, vector_dedup,
)
from ledgerlens.llm.components import light_batches
from ledgerlens.sources.catalog import ParquetCatalog


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """The table of texts; sets the session to hand few of them to Python at once."""
    light_batches(spark)
    return ParquetCatalog(spark, tables).read("documents")


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Links, component and representative of every vector at a cosine of 0.9."""
    return vector_dedup.near_vectors(ParquetCatalog(spark, tables).read("embeddings"), cosine=0.9)


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without passages that occur earlier in the corpus."""
    return sentence_dedup.without_repeats(documents(spark, tables))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without runs of lines that occur earlier in the corpus."""
    return line_dedup.without_repeated_lines(documents(spark, tables))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from ``labels``."""
    docs = documents(spark, tables)
    return quality.rate(docs, quality.learn(docs, ParquetCatalog(spark, tables).read("labels")))


def token_ranks(folder: str | None = None) -> bytes:
    """The rank file of the 50k byte-level vocabulary in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the bytes they decode to."""
    ranks = token_ranks()
    return byte_bpe.encode(documents(spark, tables), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        byte_bpe.id_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and component of every document, linked at 4 or fewer differing bits."""
    return simhash_dedup.near_duplicates(documents(spark, tables), words_per_shingle=4, max_bits=4)


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of equal texts of every document, and which of them stays."""
    return exact_dedup.duplicate_groups(documents(spark, tables))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mix by source weights 5, 2, 1 takes."""
    return source_mix.mix(documents(spark, tables), weights=(5, 2, 1), max_repeats=3)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned from ``lang``."""
    docs = documents(spark, tables)
    return language_id.identify(docs, language_id.learn(docs))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence mentions of every document."""
    return license_scan.licenses(documents(spark, tables))


def documents_for_infilling(spark: SparkSession, tables: str) -> DataFrame:
    """How every document is rearranged to learn filling in a middle, with digests of the output and of the restored text."""
    return fill_in_middle.fill_in_middle(documents(spark, tables)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restore("text", "form"), 256).alias("restored_sha256"),
    )


def piece_model(folder: str | None = None) -> bytes:
    """The 32k SentencePiece model file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Number of SentencePiece ids of every document, with digests of the ids and of the text they decode to."""
    model = piece_model()
    return piece_bpe.encode(documents(spark, tables), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(piece_bpe.listed("ids"), 256).alias("ids_sha256"),
        F.sha2(piece_bpe.decode(F.col("ids"), model), 256).alias("decoded_sha256"),
    )


def collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 phrases of every language whose words belong together most."""
    return phrases.collocations(documents(spark, tables))
