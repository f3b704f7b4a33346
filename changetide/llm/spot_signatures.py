"""SpotSigs fingerprinting (Theobald, Siddharth and Paepcke, 2008), using only DataFrame operations.

Stop words indicate natural-language text. Each stop word and the chain of content words after it form a
signature, and a text's fingerprint is its set of signatures. Sets are compared by Jaccard similarity,
which can only reach the threshold if they are in the same or adjacent length partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changetide.llm.frames import let, word_hashes
from changetide.llm.grouping import build_prefix_index, similar_groups
from changetide.llm.likeness import JaccardSimilarity
from changetide.operators.joins import lookup_join, skew_join
from changetide.workspace import ScratchSpace, materialize

# Articles, prepositions, conjunctions and auxiliary verbs of English, German, French and Spanish.
COMMON_WORDS = tuple(
    (
        "a an and are as at be by for from had has have in is it of on or that the this to was were will with "
        "auf das dem den der des die ein eine für im ist mit nicht sich sind und von war zu "
        "au dans de du en est et la le les pas pour que qui sont sur un une "
        "al con del el es las los no para por se son una y"
    ).split()
)


@dataclass(frozen=True)
class SpotSigs:
    """Signature extractor that takes `chain` content words after each anchor, with a stride of `distance`.

    A content word also acts as an anchor if none of the preceding `gap` words is in `anchors`. This fallback
    distinguishes lists, tables and other languages, and gives every text with a word at least one signature.
    """

    anchors: Sequence[str] = COMMON_WORDS
    chain: int = 2
    distance: int = 1
    gap: int = 12

    def signatures(self, text: Column | str) -> Column:
        """Return the sorted, distinct 48-bit signatures of the full text; empty if it is null or has no words.

        Case, punctuation and whitespace are ignored.
        """
        return let(word_hashes(text), self._of_words)

    def _of_words(self, words: Column) -> Column:
        anchor_hashes = [F.xxhash64(F.lit(anchor.lower())) for anchor in self.anchors]
        # Encode anchor positions as negative numbers so that each word is looked up only once.
        signed_positions = F.transform(
            words,
            lambda word, pos: F.when(word.isin(anchor_hashes), -pos - 1).otherwise(pos),
        )

        def build_signatures(positions: Column) -> Column:
            anchor_positions = F.filter(positions, lambda pos: pos < 0)
            content_positions = F.filter(positions, lambda pos: pos >= 0)
            return let(
                content_positions,
                lambda bound_positions: self._chains(
                    words, anchor_positions, bound_positions
                ),
            )

        return F.sort_array(F.array_distinct(let(signed_positions, build_signatures)))

    def _chains(
        self, words: Column, anchor_positions: Column, content_positions: Column
    ) -> Column:
        def hash_chain(pos: Column, chain_start: Column) -> Column:
            """Hash the word at `pos` with its chain. `chain_start` counts the content words up to and including `pos`."""
            offsets = [self.distance * i - 1 for i in range(1, self.chain + 1)]
            chain_words = [
                F.get(words, F.get(content_positions, chain_start + offset))
                for offset in offsets
            ]
            return F.shiftrightunsigned(F.xxhash64(words[pos], *chain_words), 16)

        def build_fallback_signature(pos: Column, idx: Column) -> Column:
            lookback_pos = F.coalesce(
                F.get(content_positions, idx - self.gap), idx - self.gap
            )
            return F.when(pos - lookback_pos == self.gap, hash_chain(pos, idx + 1))

        anchor_signatures = F.transform(
            anchor_positions,
            lambda signed_pos, idx: hash_chain(-1 - signed_pos, -1 - signed_pos - idx),
        )
        return F.concat(
            anchor_signatures,
            F.array_compact(F.transform(content_positions, build_fallback_signature)),
        )


def fingerprint_text(signatures: Column | str) -> Column:
    """Format a set of signatures as a comma-separated hexadecimal string."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), ","
    )


def length_partition(size: Column, threshold: float) -> Column:
    """Bucket set sizes so that sets whose Jaccard similarity reaches `threshold` are at most one partition apart."""
    return F.floor(F.log(F.greatest(size, F.lit(1))) / math.log(1.01 / threshold))


def pruned_jaccard(left: Column, right: Column, threshold: float = 0.1) -> Column:
    """Return the Jaccard similarity of two sets, or 0 if their length partitions rule out reaching `threshold`.

    Two empty sets have a similarity of 1.
    """
    total_size = F.size(left) + F.size(right)
    is_pruned = (
        F.abs(
            length_partition(F.size(left), threshold)
            - length_partition(F.size(right), threshold)
        )
        > 1
    )
    jaccard = let(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (total_size - overlap),
    )
    return F.when(total_size == 0, 1.0).when(is_pruned, 0.0).otherwise(jaccard)


def with_fingerprints(docs: DataFrame, spot_sigs: SpotSigs = SpotSigs()) -> DataFrame:
    """Add each text's `signatures` and their string form, `fingerprint`. All rows are preserved."""
    doc_signatures = docs.withColumn("signatures", spot_sigs.signatures("text"))
    return doc_signatures.withColumn("fingerprint", fingerprint_text("signatures"))


def matching_groups(
    docs: DataFrame, threshold: float = 0.8, spot_sigs: SpotSigs = SpotSigs()
) -> DataFrame:
    """Return each row's `doc_id`, `n_signatures` and `group_id`, the lowest id connected by similar fingerprints.

    The search is exact. Similar sets are at most one length partition apart and share one of their
    rarest signatures, so only those are indexed. Texts without words never match, and a group's id is
    null only if all its `doc_id` values are null. Other columns are ignored.
    """
    similarity = JaccardSimilarity(threshold)
    doc_signatures = docs.select("doc_id", spot_sigs.signatures("text").alias("tokens"))
    with ScratchSpace(docs.sparkSession) as scratch:
        doc_signatures = scratch.store(
            doc_signatures.selectExpr(
                "*", "xxhash64(tokens) AS id", "bigint(size(tokens)) AS size"
            )
        )
        distinct_sets = scratch.store(
            doc_signatures.dropDuplicates(["id"]).selectExpr(
                "id", "id AS group", "size", "tokens"
            )
        )
        partition = length_partition(F.col("size"), threshold)
        buckets = F.array(
            F.xxhash64("bucket", partition), F.xxhash64("bucket", partition + 1)
        )
        bucket_members = scratch.store(
            build_prefix_index(distinct_sets, similarity).select(
                "id", F.explode(buckets).alias("bucket")
            )
        )

        def load_signatures(ids: DataFrame) -> DataFrame:
            return lookup_join(distinct_sets.select("id", "tokens"), ids, ["id"])

        grouped = skew_join(
            doc_signatures,
            similar_groups(bucket_members, load_signatures, similarity, scratch),
            ["id"],
            "left",
        )
        grouped = grouped.selectExpr("doc_id", "size", "coalesce(group, id) AS group")
        labelled = skew_join(
            grouped,
            grouped.groupBy("group").agg(F.min("doc_id").alias("lowest")),
            ["group"],
        )
        labelled = labelled.selectExpr(
            "doc_id", "size AS n_signatures", "if(size > 0, lowest, doc_id) AS group_id"
        )
        return materialize(labelled)
