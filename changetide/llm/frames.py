"""Column expressions and DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changetide.operators.ordered import top_n_per_key


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would re-evaluate it per element in an array function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def word_hashes(text: Column | str) -> Column:
    """Return a 64-bit hash of each lowercased word (a sequence of letters, accents, digits and underscores)."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))),
        F.lit(r"\p{javaUnicodeIdentifierPart}+"),
        0,
    )
    return F.transform(words, lambda word: F.xxhash64(word))


def document_key() -> Column:
    """Build a sortable document key: `doc_id` with nulls last, then a text hash to distinguish duplicate ids."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnumbered"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("number"),
        F.xxhash64("text").alias("digest"),
    )


def doc_id_from_key(key_col: str) -> Column:
    """Extract the `doc_id` from the `document_key` struct in `key_col`."""
    return F.when(~F.col(f"{key_col}.unnumbered"), F.col(f"{key_col}.number"))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a top-level column."""
    temp_col = temp_column_name()
    with_struct = docs.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_by_document_key(
    docs: DataFrame, lookup: DataFrame, broadcast: bool
) -> tuple[DataFrame, str]:
    """Left join `docs` to the key/value table `lookup`, returning the result and the added value column's name.

    `lookup` must have at most one row per `document_key`. With `broadcast`, the texts are not shuffled.
    """
    key_col = temp_column_name()
    value_col = temp_column_name()
    lookup = lookup.toDF(key_col, value_col)
    return (
        docs.join(
            F.broadcast(lookup) if broadcast else lookup,
            document_key() == F.col(key_col),
            "left",
        ).drop(key_col),
        value_col,
    )


def bounded_sample(
    df: DataFrame, key_cols: list[str], limit: int, by: str | None = None
) -> DataFrame:
    """Return a deterministic sample of at most `limit` rows, deduplicated on `key_cols`, with their sampling `rank`.

    If `by` is given, stratify on that column: each stratum gets an equal share of the limit and is ranked separately.
    """
    uniform_hash = F.shiftrightunsigned(F.xxhash64(*key_cols), 11) / float(2**53)
    df = df.withColumns(
        {"draw": uniform_hash, "stratum": F.col(by) if by else F.lit("")}
    )
    strata = df.groupBy("stratum").agg(F.approx_count_distinct("draw")).take(limit + 1)
    if len(strata) > limit:
        raise ValueError(f"a sample of {limit} rows cannot hold every value of {by}")
    stratum_limit = limit // max(len(strata), 1)
    # Downsample first so that little more than the final sample is shuffled.
    fractions = F.create_map(
        *[
            F.lit(item)
            for value, size in strata
            for item in (value, (1.3 * stratum_limit + 30) / size)
        ]
    )
    downsampled = (
        df.filter(F.col("draw") < fractions[F.col("stratum")]) if strata else df
    )
    return top_n_per_key(
        downsampled.dropDuplicates(["stratum", "draw"]),
        ["stratum"],
        ["draw"],
        stratum_limit,
    ).drop("stratum", "draw")
