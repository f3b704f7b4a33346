"""Exact similarity predicates for arrays of token hashes, and the pruning bounds derived from them."""

from __future__ import annotations

from abc import ABC, abstractmethod
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from changetide.llm.frames import let


class Threshold:
    """A minimum ratio, compared in integer arithmetic so that values exactly at the threshold pass."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("a similarity threshold must be above 0 and at most 1")
        self.parts, self.whole = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )

    def reaches(self, count: Column, total: Column) -> Column:
        """Check whether the ratio of `count` to `total` meets the threshold."""
        return count.cast("long") * self.whole >= total.cast("long") * self.parts

    def slack(self, total: Column) -> Column:
        """Return the largest shortfall from `total` that still meets the threshold."""
        return F.call_function(
            "div", total.cast("long") * (self.whole - self.parts), F.lit(self.whole)
        ).cast("int")


class SimilarityMeasure(Threshold, ABC):
    """Base class for a similarity measure with a threshold."""

    # Whether there are few distinct tokens relative to total occurrences, as with words.
    small_vocabulary = False

    @abstractmethod
    def allows(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether arrays of these sizes can meet the threshold with at most `overlap` tokens in common."""

    @abstractmethod
    def confirms(self, tokens: Column, other_tokens: Column) -> Column:
        """Check whether two token arrays meet the similarity threshold."""


class JaccardSimilarity(SimilarityMeasure):
    """The size of two sets' intersection divided by the size of their union."""

    def allows(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return self.reaches(overlap, size + other_size - overlap)

    def confirms(self, tokens: Column, other_tokens: Column) -> Column:
        overlap = F.size(F.array_intersect(tokens, other_tokens))
        total_size = F.size(tokens) + F.size(other_tokens)
        return (
            overlap.cast("long") * (self.whole + self.parts)
            >= total_size.cast("long") * self.parts
        )


class EditSimilarity(SimilarityMeasure):
    """One minus the token-level Levenshtein distance normalised by the length of the longer sequence."""

    small_vocabulary = True

    def allows(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return self.reaches(overlap, F.greatest(size, other_size))

    def confirms(self, tokens: Column, other_tokens: Column) -> Column:
        max_size = F.greatest(F.size(tokens), F.size(other_tokens))
        max_edits = self.slack(max_size)
        # Edit distance takes quadratic time, so compute it only when both linear-time bounds are inconclusive.
        return (
            F.when(
                max_size - F.size(tokens) + F.size(F.array_except(tokens, other_tokens))
                > max_edits,
                False,
            )
            .when(
                max_size - _min_unchanged_tokens(tokens, other_tokens) <= max_edits,
                True,
            )
            .otherwise(
                F.call_function(
                    "levenshtein",
                    _tokens_to_chars(tokens),
                    _tokens_to_chars(other_tokens),
                    max_edits,
                )
                >= 0
            )
        )


def _min_unchanged_tokens(tokens: Column, other_tokens: Column) -> Column:
    """Return a lower bound on unedited tokens, from positional matches or the common prefix and suffix."""

    def compare_elementwise(left: Column, right: Column) -> Column:
        return F.zip_with(
            left, right, lambda token, other_token: token.eqNullSafe(other_token)
        )

    def count_unchanged(forward_matches: Column) -> Column:
        backward_matches = compare_elementwise(
            F.reverse(tokens), F.reverse(other_tokens)
        )
        prefix_suffix_length = (
            F.array_position(forward_matches, False)
            + F.array_position(backward_matches, False)
            - 2
        )
        return F.greatest(
            F.size(F.array_remove(forward_matches, False)),
            F.least(prefix_suffix_length, F.size(tokens), F.size(other_tokens)),
        )

    return let(compare_elementwise(tokens, other_tokens), count_unchanged)


def _tokens_to_chars(tokens: Column) -> Column:
    """Encode each token as one of about a million characters, because `levenshtein` only accepts strings."""
    hex_code_points = F.transform(
        tokens, lambda token: F.lpad(F.hex(token.bitwiseAND(0xFFFFF) + 0x10000), 8, "0")
    )
    return F.decode(F.unhex(F.array_join(hex_code_points, "")), "UTF-32")
