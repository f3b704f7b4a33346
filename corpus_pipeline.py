"""Corpus pipeline: language filtering, line deduplication, near-duplicate removal, decontamination and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data folder, and processes the full
output of the previous stage. All but the last preserve their input columns, including any extra ones.
Every stage accepts an empty table, and texts of any length are processed without truncation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changetide.llm.decontamination import with_contamination
from changetide.llm.frames import temp_column_name
from changetide.llm.fuzzy_lines import deduplicate_lines
from changetide.llm.language import UNDETERMINED, train_language_model, with_language
from changetide.llm.minhash import drop_near_duplicates
from changetide.llm.queries import load_piece_model, read_corpus_table
from changetide.llm.sentence_pieces import encode_documents
from changetide.workspace import new_folder_path

# Minimum margin of the top language score over chance level, as a fraction of the range from chance to 1.
LANGUAGE_MARGIN = 0.1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the `lang` labels and drop documents that match none of those languages.

    Null texts and texts without letters are dropped. Null labels are allowed, but if all are null, no language
    is learned and every document is dropped. Duplicate rows are either all kept or all dropped.
    """
    model = train_language_model(docs)
    chance_score = model.blind_guess
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= chance_score + LANGUAGE_MARGIN * (1 - chance_score)
    )
    return _apply_preserving_columns(
        docs,
        ["lang_pred", "score"],
        lambda df: with_language(df, model).filter(is_known),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence. Update `n_chars` and drop documents that become blank.

    Documents with no lines removed, including null and empty texts, are unchanged. Rows with the same id
    and text are treated as one document; the next stage deduplicates them.
    """

    def deduplicate_and_update_length(df: DataFrame) -> DataFrame:
        deduplicated_df = deduplicate_lines(df, drop_emptied=True)
        return deduplicated_df.withColumn(
            "n_chars", F.expr("if(n_removed > 0, length(text), n_chars)")
        )

    return _apply_preserving_columns(
        docs, ["n_lines", "n_removed"], deduplicate_and_update_length
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates (five-word shingle similarity >= 0.8), keeping the lowest id per group.

    Null ids sort last. Null texts and texts without words never match as near-duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains at least 80% of a benchmark item's five-word shingles, or all of a shorter item.

    Null and empty texts are kept.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    added_cols = ["contaminated", "item_ids", "containment"]
    return _apply_preserving_columns(
        docs,
        added_cols,
        lambda df: with_contamination(df, benchmark).filter("NOT contaminated"),
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with token `ids` and `n_tokens`, and set `lossless` if the ids decode to the original text.

    Null text is treated as empty and yields no ids. Existing columns with these names, or named `decoded`, are replaced.
    """
    hash_col = temp_column_name()
    hashed_docs = docs.withColumn(hash_col, F.xxhash64(F.coalesce("text", F.lit(""))))
    metrics = {
        "n_tokens": F.size("ids").cast("long"),
        "lossless": F.xxhash64("decoded") == F.col(hash_col),
    }
    return (
        encode_documents(hashed_docs, load_piece_model(), decode=True)
        .withColumns(metrics)
        .drop(hash_col, "decoded")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output as Parquet to the shared folder."""
    docs = read_corpus_table(spark, sf_dir)
    folder = new_folder_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{name}")
    return docs


def _apply_preserving_columns(
    docs: DataFrame, added_cols: list[str], step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `step` and drop the columns it adds. Input columns with the same names are preserved under temporary names."""
    temp_names = {
        name: temp_column_name() for name in docs.columns if name.lower() in added_cols
    }
    result = step(docs.withColumnsRenamed(temp_names)).drop(*added_cols)
    return result.withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )
