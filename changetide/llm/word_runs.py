"""Build candidate buckets for similar lines by prefix filtering on word shingles.

An edit changes at most `width` shingles, so similar lines have a known minimum overlap. Shingles are
ordered globally from rarest to most frequent, and each line emits a prefix long enough that any two
similar lines emit a common shingle. Shingles unique to one line sort first and need no bucket, so
most lines are not assigned to any bucket.

With one shingle per word, the shingles are several times larger than the text. They are therefore
counted one hash slice at a time, and only shared shingles are kept. Shuffling and sorting one row per
shingle would be dominated by per-row overhead, so each shingle and its line number are packed into a
64-bit `entry`, and entries are shuffled and sorted in arrays of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changetide.llm.likeness import EditSimilarity
from changetide.workspace import ScratchSpace, in_memory_aggregation

# These constants only affect performance. Similar lines share a bucket regardless of their values.
_WIDTH = 4
_MOST_SLICES, _SMALLEST_SLICE = 2, 4_000_000
_SAMPLED_RUNS, _FREQUENT_IN_SAMPLE = 1_000_000, 16
_RUNS_IN_ARRAY = 1 << 17
# Bit layout of a shared shingle's entry, from high to low: line slot within the block, rarity, hash.
_SLOT_BITS, _RARITY_BITS, _HASH_BITS = 13, 11, 39
_BUCKET_BITS = _RARITY_BITS + _HASH_BITS


def word_codes(hashes: Column | str) -> Column:
    """Encode each word hash as two bytes. Collisions can add candidate pairs but never cause false negatives."""
    return F.unhex(
        F.array_join(
            F.transform(
                hashes, lambda word_hash: F.hex(F.pmod(word_hash, 0xF000) + 0x1000)
            ),
            "",
        )
    )


def build_shingle_buckets(
    lines: DataFrame, similarity: EditSimilarity, scratch: ScratchSpace
) -> DataFrame:
    """Assign lines to candidate buckets and return a materialized table of `id`, `size` and `bucket`.

    `lines` must be a materialized table of distinct lines with `id`, `size` and `codes` columns.
    """
    width = _shingle_width(similarity)
    shingle_count = F.col("size") + width - 1
    total, line_count = lines.select(
        F.greatest(F.sum(shingle_count), F.lit(1)), F.count("*")
    ).first()
    slice_count = min(_MOST_SLICES, math.ceil(total / _SMALLEST_SLICE))
    array_count = math.ceil(total / slice_count / _RUNS_IN_ARRAY)
    block_size = max(1, min(_RUNS_IN_ARRAY * line_count // total, 1 << _SLOT_BITS))
    with ScratchSpace(
        lines.sparkSession, hashes=True
    ) as staging, in_memory_aggregation(lines.sparkSession, total):
        lines = _with_row_numbers(lines, staging).withColumn(
            "unbroken", shingle_count - similarity.slack(F.col("size") * width)
        )
        eligible_lines = lines.filter(
            similarity.reaches(F.col("size"), F.col("size") + 1)
        )
        frequent = F.broadcast(
            staging.store(_frequent_shingles(eligible_lines, width, total))
        )
        slices = (
            df.join(frequent, "run", "left")
            for df in _split_by_hash(_line_shingles(eligible_lines, width), slice_count)
        )
        shared_slices = (
            _shared_shingles(df, array_count, line_count.bit_length()) for df in slices
        )
        entries = staging.together(
            [staging.store(_block_entries(df, block_size)) for df in shared_slices]
        )
        return scratch.store(_prefix_buckets(entries, lines, block_size))


def _shingle_width(similarity: EditSimilarity) -> int:
    """Return the largest width, up to `_WIDTH`, at which the edits `similarity` allows cannot change every shingle."""
    return max(
        width
        for width in range(1, _WIDTH + 1)
        if width * (similarity.whole - similarity.parts) < similarity.whole
    )


def _with_row_numbers(lines: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add a contiguous, 0-based `number` to the materialized `lines`.

    The number is derived from the file name and row index, so it is deterministic.
    """
    indexed = lines.selectExpr(
        "*", "_metadata.file_name AS file", "_metadata.row_index AS row"
    )
    offset = F.sum("count").over(Window.orderBy("file")) - F.col("count")
    file_offsets = scratch.store(
        indexed.groupBy("file").count().select("file", offset.alias("earlier"))
    )
    return indexed.join(F.broadcast(file_offsets), "file").selectExpr(
        *lines.columns, "earlier + row AS number"
    )


def _split_by_hash(shingles: DataFrame, slice_count: int) -> Iterator[DataFrame]:
    """Split `shingles` evenly into `slice_count` slices by hash."""
    return (
        shingles.filter(F.pmod("run", F.lit(slice_count)) == index)
        for index in range(slice_count)
    )


def _line_shingles(lines: DataFrame, width: int) -> DataFrame:
    """Return one row per shingle, with its line `number` and its hash in `run`.

    Lines are padded at both ends so that every word appears in `width` shingles.
    """
    padding = F.lit(bytes(2 * (width - 1)))
    padded = lines.select(
        "number", "size", F.concat(padding, "codes", padding).alias("codes")
    )
    starts = padded.selectExpr(
        "number", "codes", f"explode(sequence(1, size + {width - 1})) AS start"
    )
    return starts.selectExpr(
        "number", f"xxhash64(substring(codes, 2 * start - 1, {2 * width})) AS run"
    )


def _frequent_shingles(lines: DataFrame, width: int, total: int) -> DataFrame:
    """Sample the lines to find the few shingles frequent enough to skew an array.

    The frequency `estimate` is used only for salting and ordering.
    """
    stride = math.ceil(min(total / _SAMPLED_RUNS, _RUNS_IN_ARRAY / _FREQUENT_IN_SAMPLE))
    counts = (
        _line_shingles(lines.filter(F.pmod("id", F.lit(stride)) == 0), width)
        .groupBy("run")
        .count()
    )
    return counts.filter(F.col("count") >= _FREQUENT_IN_SAMPLE).selectExpr(
        "run", f"count * {stride} AS estimate"
    )


def _shared_shingles(
    shingles: DataFrame, array_count: int, line_bits: int
) -> DataFrame:
    """Return shingles that occur in multiple lines or have an `estimate`, with their frequency in `uses`.

    Each `run` is rekeyed by the lines that contain it, so the shingles shared by near-duplicates collapse
    into one bucket. The line number replaces the low bits of the hash, which can add candidate pairs but
    never causes false negatives.
    """
    line_mask = (1 << line_bits) - 1
    salted_key = f"pmod((run >> 8) + coalesce(number % (estimate div {_RUNS_IN_ARRAY} + 1), 0), {array_count}) AS part"
    entries = shingles.selectExpr(
        salted_key, "estimate", f"(run & ~{line_mask}L) | number AS entry"
    )
    exploded = _collect_sorted_entries(entries, "part", "estimate").selectExpr(
        "*", "posexplode(entries) AS (at, entry)"
    )
    matches_prev, matches_next = (
        f"((entry ^ get(entries, at {sign} 1)) >> {line_bits} <=> 0)" for sign in "-+"
    )
    group_starts = exploded.filter(
        f"({matches_next} OR estimate IS NOT NULL) AND NOT {matches_prev}"
    )
    counted = group_starts.withColumn(
        "uses", _count_entries_below(F.col("entry").bitwiseOR(line_mask))
    )
    first_line = f"entry & {line_mask}"
    last_line = f"entries[at + uses - 1] & {line_mask}"
    rekeyed = counted.selectExpr(
        "*",
        f"if(estimate IS NULL, xxhash64({first_line}, {last_line}, uses), entry & ~{line_mask}L) AS run",
    )
    group_entries = f"slice(entries, at + 1, if(estimate IS NULL AND {first_line} = {last_line}, 0, uses))"
    occurrences = rekeyed.selectExpr(
        "run", "coalesce(estimate, uses) AS uses", f"explode({group_entries}) AS owner"
    )
    return occurrences.selectExpr(f"owner & {line_mask} AS number", "run", "uses")


def _count_entries_below(upper_bound: Column) -> Column:
    """Count the sorted `entries` below `upper_bound`, starting at index `at`, in time proportional to the count."""
    probes = [
        F.when(F.get("entries", F.col("at") + 4**power) > upper_bound, 4**power)
        for power in range(1, 8)
    ]
    search_range = F.slice(
        "entries", F.col("at") + 1, F.coalesce(*probes, F.size("entries"))
    )
    return (
        F.array_position(
            F.sort_array(F.concat(search_range, F.array(upper_bound))), upper_bound
        ).cast("int")
        - 1
    )


def _collect_sorted_entries(entries: DataFrame, *keys: str) -> DataFrame:
    """Group `entries` by `keys` and collect each group into an ascending array."""
    return entries.groupBy(*keys).agg(
        F.sort_array(F.collect_list("entry")).alias("entries")
    )


def _block_entries(shared_shingles: DataFrame, block_size: int) -> DataFrame:
    """Pack each shared shingle into an `entry` in its `block` of lines. Entries sort by line, then rarest first."""
    slot = f"(number % {block_size}) << {_BUCKET_BITS}"
    rarity = f"floor(32 * log2(uses)) << {_HASH_BITS}"
    entry = f"({slot}) | ({rarity}) | (run >>> {64 - _HASH_BITS})"
    return shared_shingles.selectExpr(
        f"number div {block_size} AS block", f"{entry} AS entry"
    )


def _prefix_buckets(entries: DataFrame, lines: DataFrame, block_size: int) -> DataFrame:
    """Return the buckets in each line's prefix.

    A shingle can be the first one shared with a similar line only if enough shingles follow it to reach
    the minimum overlap.
    """
    slots = F.sort_array(
        F.collect_list(F.struct("number", "id", "size", "unbroken"))
    ).alias("slots")
    blocks = lines.groupBy(F.expr(f"number div {block_size} AS block")).agg(slots)
    exploded = (
        _collect_sorted_entries(entries, "block")
        .join(blocks, "block")
        .selectExpr("*", "posexplode(entries) AS (at, entry)")
    )
    line = f"slots[int(entry >> {_BUCKET_BITS})]"
    in_prefix = (
        f"(entry ^ get(entries, at + {line}.unbroken - 1)) >> {_BUCKET_BITS} = 0"
    )
    prefix_entries = exploded.filter("NOT entry <=> get(entries, at - 1)").filter(
        in_prefix
    )
    bucket = f"xxhash64(entry & {(1 << _BUCKET_BITS) - 1})"
    return prefix_entries.selectExpr(
        f"{line}.id AS id", f"{line}.size AS size", f"{bucket} AS bucket"
    )
