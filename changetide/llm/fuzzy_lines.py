"""Fuzzy line deduplication across a corpus, using only DataFrame operations.

Each line is normalised to its lowercased words. Its SimHash has four blocks, and each distinct word
contributes to the bits of one block. Lines become a candidate pair if two blocks match exactly.

Block matching only guarantees a collision for lines that differ by one word. The shingle buckets from
`word_runs` provide full recall: any two similar lines share one, so a line with no collision there has
no near duplicate. Blocks built from few words collide for many unrelated lines. These oversized buckets
are dropped and their lines are matched by shingles alone, which loses no similar pair. Candidates are
verified by word-level edit similarity.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changetide.llm.frames import (
    document_key,
    let,
    with_struct_fields,
    join_by_document_key,
    word_hashes,
)
from changetide.llm.grouping import LARGE_BUCKET_THRESHOLD, similar_groups
from changetide.llm.likeness import EditSimilarity
from changetide.llm.word_runs import build_shingle_buckets, word_codes
from changetide.operators.joins import fits_broadcast, lookup_join, skew_join
from changetide.workspace import (
    ScratchSpace,
    input_sized_tasks,
    materialize,
    eager_shuffle_cleanup,
    prefer_shuffled_hash_joins,
)

_SIMHASH_BLOCKS = 4
# Boundaries that split the 64-bit hash space into four equal ranges, one per block.
_HASH_BOUNDARIES = (-(2**62), 0, 2**62)


def with_simhash(lines: DataFrame, block_bits: int = 16) -> DataFrame:
    """Add the four SimHash `blocks` of each row's `words`, an array of hashes."""
    if block_bits not in range(8, 49, 8):
        raise ValueError("block_bits must be a multiple of 8, up to 48")

    def compute_block(hashes: Column) -> Column:
        narrow_lane_result, wide_lane_result = (
            _majority_bits(hashes, block_bits // 8, lane_bits) for lane_bits in (8, 32)
        )
        return F.when(F.size(hashes) < 128, narrow_lane_result).otherwise(
            wide_lane_result
        )

    # Sorting uses codegen, which makes it several times cheaper than one filter per block.
    delimited = lines.withColumn(
        "fenced", F.sort_array(F.array_union("words", F.lit(list(_HASH_BOUNDARIES))))
    )
    delimited = delimited.withColumn(
        "cuts",
        F.array(
            *[
                F.array_position("fenced", boundary).cast("int")
                for boundary in _HASH_BOUNDARIES
            ]
        ),
    )
    offsets = [
        F.lit(0),
        *[F.col("cuts")[index] for index in range(len(_HASH_BOUNDARIES))],
        F.size("fenced") + 1,
    ]
    sizes = [end - start - 1 for start, end in pairwise(offsets)]
    hashes_by_block = F.array(
        *[F.slice("fenced", offset + 1, size) for offset, size in zip(offsets, sizes)]
    )
    return delimited.withColumn(
        "blocks", F.transform(hashes_by_block, compute_block)
    ).drop("fenced", "cuts")


def _majority_bits(hashes: Column, bits_per_byte: int, lane_bits: int) -> Column:
    """Compute the bitwise majority of `hashes` for the low `bits_per_byte` bits of each byte.

    One sum counts several bit positions at once, in lanes of `lane_bits` bits. Each lane is initialised
    so that its second-highest bit is set as soon as the count exceeds half the number of hashes.
    """
    lane_mask = sum(1 << offset for offset in range(0, 64, lane_bits))
    initial_counts = (2 ** (lane_bits - 2) - 1 - F.shiftright(F.size(hashes), 1)).cast(
        "long"
    ) * lane_mask

    def compute_majority(shift: int) -> Column:
        counts = F.aggregate(
            hashes,
            initial_counts,
            lambda acc, x: acc + F.shiftright(x, shift).bitwiseAND(lane_mask),
        )
        return F.shiftleft(
            F.shiftright(counts, lane_bits - 2).bitwiseAND(lane_mask), shift
        )

    shifts = [
        byte + bit for byte in range(0, lane_bits, 8) for bit in range(bits_per_byte)
    ]
    return reduce(lambda acc, x: acc.bitwiseOR(x), map(compute_majority, shifts))


def deduplicate_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    block_bits: int = 16,
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove near-duplicate lines from `text`, keeping the first occurrence in each connected component.

    Adds `n_lines` (the original line count) and `n_removed`. Occurrences are ordered by `doc_id`, nulls
    last, then by line number. Lines are split on line feeds and compared without truncation. Lines with
    no words are always kept, null text stays null, and a text that loses every line becomes empty.
    With `drop_emptied`, documents left blank by deduplication are dropped. Rows with the same id and text
    count as one document and get the same result. The components match those of an all-pairs comparison.

    Above a few hundred million distinct lines, raise `block_bits` so that unrelated lines rarely collide.
    """
    joined, line_numbers_col = _with_line_numbers(
        docs, _find_duplicate_lines(docs, EditSimilarity(threshold), block_bits)
    )
    duplicate_indices = F.col(line_numbers_col)

    def build_result(text: Column, n_lines: Column, n_removed: Column) -> Column:
        counts = n_lines.cast("long").alias("n_lines"), n_removed.cast("long").alias(
            "n_removed"
        )
        return F.struct(text.alias("text"), *counts)

    def remove_duplicates(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), duplicate_indices
        )
        text = F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )
        return build_result(text, F.size(lines), F.size(duplicate_indices))

    newline_count = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"))
    )
    unchanged = build_result(
        F.col("text"),
        F.when(F.col("text") != "", newline_count + 1).otherwise(0),
        F.lit(0),
    )
    result = F.when(duplicate_indices.isNull(), unchanged).otherwise(
        let(F.split("text", "\n"), remove_duplicates)
    )
    # The generator blocks predicate pushdown, so filtering on the new text does not compute it twice.
    deduplicated = with_struct_fields(joined, F.explode_outer(F.array(result))).drop(
        line_numbers_col
    )
    return (
        deduplicated.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
        if drop_emptied
        else deduplicated
    )


def _with_line_numbers(docs: DataFrame, positions: DataFrame) -> tuple[DataFrame, str]:
    """Return `docs` with each document's line numbers from the materialized `positions`, and that column's name."""
    return join_by_document_key(
        docs,
        positions.groupBy("doc").agg(F.collect_set("number")),
        fits_broadcast(positions),
    )


def _line_tokens_at(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Return `id` and `tokens` at the materialized `positions`, one line per id. Other documents are not split."""
    joined, line_numbers_col = _with_line_numbers(
        docs.select("doc_id", "text"), positions
    )
    selected_lines = let(
        F.split("text", "\n"),
        lambda lines: F.transform(line_numbers_col, lambda index: lines[index]),
    )
    distinct_lines = (
        joined.filter(F.col(line_numbers_col).isNotNull())
        .select(F.explode(selected_lines).alias("line"))
        .distinct()
    )
    return distinct_lines.select(word_hashes("line").alias("tokens")).select(
        F.xxhash64("tokens").alias("id"), "tokens"
    )


def _simhash_buckets(items: DataFrame, block_bits: int) -> DataFrame:
    """Return each line's `id` with one `bucket` per pair of SimHash blocks."""
    bucket_keys = [
        F.expr(f"xxhash64({a}, {b}, blocks[{a}], blocks[{b}])")
        for a, b in combinations(range(_SIMHASH_BLOCKS), 2)
    ]
    hashed = with_simhash(items.selectExpr("id", "tokens AS words"), block_bits)
    return hashed.select("id", F.explode(F.array(*bucket_keys)).alias("bucket"))


def _drop_oversized_buckets(members: DataFrame) -> DataFrame:
    """Filter the materialized `members` to non-singleton buckets small enough for pairwise comparison."""
    small_buckets = (
        members.groupBy("bucket")
        .count()
        .filter(F.col("count").between(2, LARGE_BUCKET_THRESHOLD))
        .select("bucket")
    )
    return skew_join(members, small_buckets, ["bucket"], "left_semi").select(
        "id", "bucket"
    )


def _filter_size_compatible(
    members: DataFrame, similarity: EditSimilarity
) -> DataFrame:
    """Keep the materialized `members` whose bucket has another line close enough in length to be similar."""
    size = F.col("size")
    size_window = Window.partitionBy("bucket").orderBy("size")
    has_compatible_size = similarity.reaches(
        F.lag(size).over(size_window), size
    ) | similarity.reaches(size, F.lead(size).over(size_window))
    compatible_sizes = (
        members.groupBy("bucket", "size")
        .count()
        .withColumn("near", has_compatible_size)
        .filter("count > 1 OR near")
    )
    return skew_join(members, compatible_sizes, ["bucket", "size"], "left_semi").select(
        "id", "bucket"
    )


def _index_lines(
    docs: DataFrame, similarity: EditSimilarity, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Materialize two tables: the `place` and `id` of each repeated or candidate line, and the shingle buckets."""
    keyed = docs.select(document_key().alias("doc"), "text")
    lines = keyed.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    tokenized = lines.select(
        F.struct("doc", "number").alias("place"), word_hashes("line").alias("words")
    )
    feature_cols = {
        "id": F.xxhash64("words"),
        "size": F.size("words"),
        "codes": word_codes("words"),
    }
    encoded = scratch.store(tokenized.withColumns(feature_cols).drop("words"))
    non_empty = encoded.filter("size > 0")
    distinct_lines = scratch.store(non_empty.groupBy(*feature_cols).count())
    occurrences = scratch.store(non_empty.select("place", "id"))
    scratch.release(encoded)
    shingle_buckets = scratch.store(
        _filter_size_compatible(
            build_shingle_buckets(distinct_lines, similarity, scratch), similarity
        )
    )
    candidate_ids = scratch.store(
        distinct_lines.filter("count > 1")
        .select("id")
        .union(shingle_buckets.select("id"))
        .distinct()
    )
    scratch.release(distinct_lines)
    return (
        scratch.store(lookup_join(occurrences, candidate_ids, ["id"], "left_semi")),
        shingle_buckets,
    )


def _find_duplicate_lines(
    docs: DataFrame, similarity: EditSimilarity, block_bits: int
) -> DataFrame:
    """Return the `doc` key and line `number` of every line that is not the first occurrence in its group."""
    spark = docs.sparkSession
    with (
        eager_shuffle_cleanup(spark),
        prefer_shuffled_hash_joins(spark),
        input_sized_tasks(spark),
        ScratchSpace(spark, hashes=True) as scratch,
    ):
        occurrences, shingle_buckets = _index_lines(docs, similarity, scratch)
        distinct_lines = scratch.store(
            occurrences.groupBy("id").agg(
                F.expr("min(place) place"), F.expr("count(*) uses")
            )
        )
        candidate_positions = scratch.store(
            distinct_lines.join(shingle_buckets, "id", "left_semi").select("place.*")
        )
        items = scratch.store(_line_tokens_at(docs, candidate_positions))
        simhash_buckets = scratch.store(_simhash_buckets(items, block_bits))
        members = scratch.store(
            _drop_oversized_buckets(simhash_buckets).union(shingle_buckets)
        )
        groups = similar_groups(
            members, lambda ids: lookup_join(items, ids, ["id"]), similarity, scratch
        )
        grouped = lookup_join(distinct_lines, groups, ["id"], "left")
        duplicates = grouped.filter("uses > 1 OR group IS NOT NULL").withColumn(
            "group", F.coalesce("group", "id")
        )
        first_occurrences = skew_join(
            duplicates,
            duplicates.groupBy("group").agg(F.min("place").alias("first")),
            ["group"],
        )
        first_occurrences = scratch.store(
            first_occurrences.filter("uses > 1 OR place <> first").select("id", "first")
        )
        return materialize(
            lookup_join(occurrences, first_occurrences, ["id"])
            .filter("place <> first")
            .select("place.*")
        )
