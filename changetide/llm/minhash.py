"""Near-duplicate document detection with b-bit MinHash (Li and König, 2010).

LSH banding on the full MinHash values assigns similar documents to the same bucket. Documents that
share a bucket get a signature: the low bits of their MinHash values, packed into a few longs. Counting
signature mismatches estimates a pair's similarity, and pairs that may meet the threshold are verified
on their full shingle sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changetide.llm.batches import (
    HASH_MULTIPLIER,
    map_text_batches,
    to_list_array,
    matrix_to_list_array,
    mix64,
    shingle_sets,
    split_words,
    to_struct_array,
)
from changetide.llm.frames import document_key, doc_id_from_key, join_by_document_key
from changetide.llm.grouping import similar_groups
from changetide.llm.likeness import JaccardSimilarity
from changetide.operators.joins import fits_broadcast, lookup_join, skew_join
from changetide.workspace import ScratchSpace, materialize

# A pair is rejected only if its estimate is more than this many standard errors below the threshold.
_MARGIN = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash settings and sketching. With the defaults, the false negative rate at the threshold is 1 in 100,000.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A document is represented by its
    set of shingles of `shingle_words` words; a shorter document is a single shingle.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 352
    band_rows: int = 7
    bits: int = 2

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and all permutations' bits must fill whole longs"
            )

    def shingles(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's full set of shingle hashes."""
        return to_list_array(
            *shingle_sets(split_words(pc.ascii_lower(texts)), self.shingle_words)
        )

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return the digest `id`, `size`, LSH band keys and packed signature of each text's shingle set."""
        shingles = self.shingles(texts)
        hashes = shingles.values.to_numpy()
        offsets = shingles.offsets.to_numpy()
        sizes = np.diff(offsets).astype(np.int64)
        non_empty = sizes > 0
        starts = offsets[:-1][sizes > 0]
        digests = np.zeros(len(texts), np.int64)
        min_hashes = np.zeros((len(texts), self.permutations), np.uint64)
        digests[non_empty] = np.add.reduceat(hashes, starts)
        min_hashes[non_empty] = self._minima(hashes, starts)
        return to_struct_array(
            id=digests,
            size=sizes,
            bands=self._band_keys(min_hashes),
            sketch=self._pack(min_hashes),
        )

    def estimate(self, sketch: Column, other_sketch: Column) -> Column:
        """Estimate Jaccard similarity from two packed signatures, correcting for chance collisions."""
        low_bit_mask = (
            sum(1 << offset for offset in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatches(index: int) -> Column:
            difference = sketch[index].bitwiseXOR(other_sketch[index])
            mismatch_bits = reduce(
                lambda a, b: a.bitwiseOR(b),
                [F.shiftright(difference, bit) for bit in range(self.bits)],
            )
            return F.bit_count(mismatch_bits.bitwiseAND(low_bit_mask))

        match_rate = (
            1
            - sum(map(count_mismatches, range(self.permutations * self.bits // 64)))
            / self.permutations
        )
        return (match_rate - self._chance) / (1 - self._chance)

    def may_match(self, sketch: Column, other_sketch: Column) -> Column:
        """Check whether the estimated similarity meets the threshold, allowing for the error margin."""
        match_rate = self._chance + (1 - self._chance) * self.threshold
        standard_error = math.sqrt(
            match_rate * (1 - match_rate) / self.permutations
        ) / (1 - self._chance)
        return (
            self.estimate(sketch, other_sketch)
            >= self.threshold - _MARGIN * standard_error
        )

    @property
    def _chance(self) -> float:
        return 0.5**self.bits

    def _minima(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute each set's minimum under each permutation, rehashed so that its low bits are uniform."""
        seeds = mix64(mix64(np.arange(1, self.permutations + 1, dtype=np.uint64)))
        values = hashes.astype(np.uint32) | np.uint32(1)
        permuted = np.empty_like(values)
        min_hashes = np.empty((self.permutations, len(starts)), np.uint32)
        for multiplier, row in zip(seeds.astype(np.uint32) | np.uint32(1), min_hashes):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        return mix64(min_hashes.T + seeds)

    def _band_keys(self, min_hashes: np.ndarray) -> pa.ListArray:
        n_bands = self.permutations // self.band_rows
        keys = np.zeros((len(min_hashes), n_bands), np.uint64)
        for row in range(self.band_rows):
            keys = (
                keys * HASH_MULTIPLIER
                + min_hashes[:, row * n_bands : (row + 1) * n_bands]
            )
        return matrix_to_list_array(keys.view(np.int64))

    def _pack(self, min_hashes: np.ndarray) -> pa.ListArray:
        low_bits = (min_hashes & np.uint64(2**self.bits - 1)).reshape(
            len(min_hashes), -1, 64 // self.bits
        )
        packed = np.bitwise_or.reduce(
            low_bits << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        )
        return matrix_to_list_array(packed.view(np.int64))


def sketch_column(minhash: MinHash) -> Column:
    """Return a struct column with the `MinHash.sketches` of each document's text."""
    return map_text_batches(
        minhash.sketches, "id long, size long, bands array<long>, sketch array<long>"
    )


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the lowest id in its connected component) and `kept`.

    Texts are compared without truncation. Text that is null or has no words is never matched and is
    always kept. Null ids sort last. If several texts in a group share its lowest id, only one is
    kept; rows with the same id and text get the same result. Other columns are ignored.
    """
    return _assign_duplicate_groups(docs, minhash).select(
        doc_id_from_key("doc").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        doc_id_from_key("keeper").alias("component_id"),
        F.expr("doc = keeper AS kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that `near_duplicate_groups` keeps, with all columns, deduplicated on `doc_id` and `text`."""
    keep_flags = (
        _assign_duplicate_groups(docs, minhash)
        .groupBy("doc")
        .agg(F.expr("every(doc = keeper) AS kept"), F.count("*"))
    )
    duplicates = materialize(
        keep_flags.toDF("doc", "kept", "rows")
        .filter("NOT kept OR rows > 1")
        .drop("rows")
    )
    joined, keep_col = join_by_document_key(
        docs, duplicates, fits_broadcast(duplicates)
    )
    deduplicated = joined.filter(F.col(keep_col).isNull())
    if not duplicates.filter("kept").isEmpty():
        deduplicated = deduplicated.union(
            joined.filter(F.col(keep_col)).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.drop(keep_col)


def _assign_duplicate_groups(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's `doc` key, shingle set `size` and `keeper`, the key of its group's canonical document."""
    texts = docs.select(document_key().alias("doc"), "text")
    with ScratchSpace(docs.sparkSession) as scratch:
        sketched = texts.select("doc", sketch_column(minhash).alias("set"))
        sketches = scratch.store(
            sketched.select("doc", "set.id", "set.size", "set.bands")
        )
        # Pick one representative per shingle set, so any number of exact duplicates collapses to one item.
        representatives = scratch.store(
            sketches.filter("size > 0").groupBy("id").agg(F.min("doc").alias("doc"))
        )

        def load_items(ids: DataFrame) -> DataFrame:
            candidate_keys = scratch.store(lookup_join(representatives, ids, ["id"]))
            candidate_docs = lookup_join(texts, candidate_keys, ["doc"]).dropDuplicates(
                ["id"]
            )
            tokens = map_text_batches(minhash.shingles, "array<long>")
            return candidate_docs.select(
                "id",
                tokens.alias("tokens"),
                sketch_column(minhash)["sketch"].alias("sketch"),
            )

        members = lookup_join(
            sketches, representatives, ["doc"], "left_semi"
        ).selectExpr("id", "explode(bands) AS bucket")
        groups = similar_groups(
            members,
            load_items,
            JaccardSimilarity(minhash.threshold),
            scratch,
            minhash.may_match,
        )
        grouped = representatives.join(groups, "id", "left").selectExpr(
            "id", "doc", "coalesce(group, id) AS group"
        )
        canonical_docs = skew_join(
            grouped,
            grouped.groupBy("group").agg(F.min("doc").alias("keeper")),
            ["group"],
        )
        assignments = skew_join(
            sketches, canonical_docs.select("id", "keeper"), ["id"], "left"
        )
        return materialize(
            assignments.selectExpr("doc", "size", "coalesce(keeper, doc) AS keeper")
        )
