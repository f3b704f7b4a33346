"""Detect benchmark contamination in documents with a size-partitioned MinHash containment search.

An item is contained in a document if enough of its word shingles occur there. The Jaccard similarity
of such a pair is tiny, so sketches are not compared with each other. Instead, an item's smallest
shingle hashes (its bottom-k MinHash sketch) are matched against the document's hashes. Items are
partitioned by size, and each partition's sketches are longer than the number of shingles that its
largest item may miss. A contained item therefore always produces hits, so there are no false negatives.
Candidates are verified against the full shingle sets. An item shorter than the shingle width becomes a
single shingle of its own length, and documents are also searched at each such width.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetide.llm.batches import (
    TokenizedBatch,
    map_text_batches,
    filter_segments,
    to_list_array,
    offsets_to_segment_ids,
    shingle_sets,
    split_words,
    to_struct_array,
    normalize_texts,
)
from changetide.llm.frames import document_key, doc_id_from_key, join_by_document_key
from changetide.llm.likeness import Threshold
from changetide.operators.joins import fits_broadcast, skew_join
from changetide.workspace import ScratchSpace, materialize

# Extra hashes per sketch beyond those allowed to be missing. Only pairs with this many hits are verified.
_GUARANTEED_HITS = 3


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    screen_bits: int = 26,
) -> DataFrame:
    """Return the `doc_id` and `item_id` pairs where the `containment` of the item's `text` is at least `threshold`.

    Full texts are searched, ignoring case, punctuation and whitespace. An item with fewer than `shingle_words`
    words matches only if all of them occur consecutively. Null texts and texts with no words never match.
    Duplicate rows count once, null ids are preserved, and other columns are ignored.

    Tasks hold a bitmap filter of `2 ** screen_bits` bits instead of the benchmark. Its size does not affect the
    result, but should be on the order of a thousand bits per item to avoid shuffling clean documents.
    """
    leaks = _compute_leaks(
        docs, benchmark, shingle_words, Threshold(threshold), screen_bits
    )
    return leaks.select(
        doc_id_from_key("doc").alias("doc_id"), "item_id", "containment"
    )


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    screen_bits: int = 26,
) -> DataFrame:
    """Add `find_leaks` results to every row: `contaminated`, `item_ids` and the maximum `containment` (0 if none)."""
    leaks = _compute_leaks(
        docs, benchmark, shingle_words, Threshold(threshold), screen_bits
    )
    summary = F.expr(
        "struct(sort_array(collect_set(item_id)) AS items, max(containment) AS best)"
    )
    joined, summary_col = join_by_document_key(
        docs, leaks.groupBy("doc").agg(summary), fits_broadcast(leaks)
    )
    return joined.withColumns(
        {
            "contaminated": F.col(summary_col).isNotNull(),
            "item_ids": F.coalesce(F.col(summary_col)["items"], F.array()),
            "containment": F.coalesce(F.col(summary_col)["best"], F.lit(0.0)),
        }
    ).drop(summary_col)


def _compute_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int,
    threshold: Threshold,
    screen_bits: int,
) -> DataFrame:
    with ScratchSpace(docs.sparkSession) as scratch:
        items = scratch.store(_sketch_items(benchmark, width, threshold))
        index = items.selectExpr("item", "size", "needed", "explode(sketch) AS hash")
        widths = [row.width for row in items.select("width").distinct().collect()] or [
            width
        ]
        probe = partial(
            _probe_bitmap_filter,
            widths=widths,
            screen=_build_bitmap_filter(index, screen_bits),
        )
        probe_result = map_text_batches(probe, "hits array<long>, shingles array<long>")
        probed_docs = docs.select(
            document_key().alias("doc"), probe_result.alias("found")
        ).select("doc", "found.*")
        candidate_docs = scratch.store(
            probed_docs.filter("size(hits) > 0").dropDuplicates(["doc"])
        )
        hits = skew_join(
            candidate_docs.selectExpr("doc", "explode(hits) AS hash"), index, ["hash"]
        )
        candidate_pairs = (
            hits.groupBy("doc", "item", "needed")
            .count()
            .filter("count >= needed")
            .select("doc", "item")
        )
        pairs = skew_join(
            candidate_pairs, items.select("item", "item_id", "size", "wanted"), ["item"]
        )
        overlap = F.size(F.array_intersect("shingles", "wanted"))
        verified = skew_join(pairs, candidate_docs, ["doc"]).filter(
            threshold.reaches(overlap, F.col("size"))
        )
        return materialize(
            verified.select(
                "doc", "item_id", (overlap / F.col("size")).alias("containment")
            )
        )


def _sketch_items(benchmark: DataFrame, width: int, threshold: Threshold) -> DataFrame:
    """Compute each item's shingles (`wanted`), their `width`, a partition-sized `sketch` and its `needed` hit count."""
    shingles = map_text_batches(
        partial(_item_shingles, width=width), "wanted array<long>, width long"
    )
    items = benchmark.select("item_id", "text").distinct()
    return (
        items.select(
            F.xxhash64("item_id", "text").alias("item"),
            "item_id",
            shingles.alias("shingles"),
        )
        .select("item", "item_id", "shingles.*")
        .selectExpr("*", "bigint(size(wanted)) AS size")
        .filter("size > 0")
        .selectExpr("*", "shiftleft(1L, length(bin(size - 1))) AS partition_bound")
        .withColumn(
            "sketch",
            F.slice(
                "wanted",
                1,
                threshold.slack(F.col("partition_bound")) + _GUARANTEED_HITS,
            ),
        )
        .withColumn("needed", F.size("sketch") - threshold.slack(F.col("size")))
    )


def _build_bitmap_filter(index: DataFrame, hash_bits: int) -> np.ndarray:
    """Build a fixed-size bitmap with a bit set for each sketch hash, indexed by its low `hash_bits` bits."""
    bit_positions = index.selectExpr(f"hash & {2**hash_bits - 1} AS place")
    blocks = bit_positions.groupBy(F.expr("shiftright(place, 6)")).agg(
        F.expr("bit_or(shiftleft(1L, int(place & 63)))")
    )
    block_indices, block_values = (
        column.to_numpy() for column in blocks.toArrow().columns
    )
    bitmap = np.zeros(2 ** (hash_bits - 6), np.int64)
    bitmap[block_indices] = block_values
    return bitmap


def _multi_width_shingles(
    words: TokenizedBatch, masks_by_width: dict[int, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingles for every width whose mask selects it, and their offsets."""
    shingles_per_width = []
    for width, text_mask in masks_by_width.items():
        hashes, offsets = shingle_sets(words, width)
        shingles_per_width.append(
            filter_segments(hashes, offsets, np.repeat(text_mask, np.diff(offsets)))
        )
    hashes, offsets = zip(*shingles_per_width)
    text_order = np.argsort(
        np.concatenate([offsets_to_segment_ids(part) for part in offsets]),
        kind="stable",
    )
    return np.concatenate(hashes)[text_order], sum(offsets)


def _item_shingles(texts: pa.Array, width: int) -> pa.StructArray:
    """Return each item's shingles and shingle width, which is capped at the item's word count."""
    words = split_words(normalize_texts(texts))
    widths = np.minimum(np.diff(words.bounds), width)
    shingles = _multi_width_shingles(
        words,
        {
            item_width: widths == item_width
            for item_width in {width, *widths.tolist()} - {0}
        },
    )
    return to_struct_array(wanted=to_list_array(*shingles), width=widths)


def _probe_bitmap_filter(
    texts: pa.Array, widths: list[int], screen: np.ndarray
) -> pa.StructArray:
    """Return each text's hashes that match the `screen` bitmap and, if any match, all of its shingles."""
    words = split_words(normalize_texts(texts))
    hashes, offsets = _multi_width_shingles(
        words, {width: np.diff(words.bounds) >= width for width in widths}
    )
    hit_mask = screen[(hashes >> 6) & (len(screen) - 1)] >> (hashes & 63) & 1
    hits, hit_offsets = filter_segments(hashes, offsets, hit_mask)
    candidate_mask = np.repeat(np.diff(hit_offsets) > 0, np.diff(offsets))
    return to_struct_array(
        hits=to_list_array(hits, hit_offsets),
        shingles=to_list_array(*filter_segments(hashes, offsets, candidate_mask)),
    )
