"""Predefined queries for the corpus operators, each with the signature `(spark, data_dir) -> DataFrame`.

`data_dir` contains `documents.parquet`, `labels.parquet` and `benchmark.parquet`, as files or directories.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changetide.llm.class_ngrams import score_documents, train_class_model
from changetide.llm.decontamination import with_contamination
from changetide.llm.fuzzy_lines import deduplicate_lines
from changetide.llm.language import train_language_model, with_language
from changetide.llm.minhash import MinHash, near_duplicate_groups
from changetide.llm.quality import train_quality_model, with_quality
from changetide.llm.sentence_pieces import PieceModel, encode_documents
from changetide.llm.sharding import assign_shards, stored_size
from changetide.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from `data_dir` with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def load_piece_model(model_dir: str | None = None) -> PieceModel:
    """The model `piece_bpe_32k.model` in `folder`, which defaults to the environment's `TOKENIZER_DIR`."""
    return PieceModel(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the `doc_id` string modulo `num_folds` equals `fold`. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by word bigram Jaccard similarity, with a threshold of 0.8."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir), MinHash(shingle_words=2)
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return encode_documents(docs, load_piece_model(), decode=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(btrim(to_json(ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return deduplicate_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based bigram model, holding out one seventh from training."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", in_fold(7, 2).alias("held_out"), "text"
    )
    model = train_class_model(docs.filter("NOT held_out"))
    scored = score_documents(docs, model).withColumn(
        "train_tokens", F.lit(model.train_tokens).cast("long")
    )
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    score_cols = ["base_score", "score", "perplexity"]
    return scored.select("doc_id", "held_out", *count_cols, *score_cols)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using only positive labels, holding out one fifth from training."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", in_fold(5, 0).alias("held_out"), "text"
    )
    positive_labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~in_fold(5, 0))
        .filter("quality = 1")
    )
    return with_quality(
        docs, train_quality_model(docs.filter("NOT held_out"), positive_labels)
    ).drop("text")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, holding out one third from training."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", in_fold(3, 1).alias("held_out"), "text", "lang"
    )
    return with_language(
        docs.drop("lang"), train_language_model(docs.filter("NOT held_out"))
    ).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching items."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return with_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size, with a text checksum for verification."""
    manifest = read_corpus_table(spark, data_dir).select(
        "doc_id",
        stored_size().alias("size"),
        F.expr("crc32(coalesce(text, '')) AS text_crc32"),
    )
    return assign_shards(
        manifest, 16, F.col("size"), ["doc_id", "text_crc32"]
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


BALANCED_SHARDS_SQL = """
WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents),
placed AS (
    SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * 16 // (2 * sum(size) OVER ()))::INTEGER AS shard
    FROM sized)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot FROM placed
"""
