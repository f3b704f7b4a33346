"""Column expressions for parsing wiki markup in edit summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LINK_PATTERN = r"\[\[([^\[\]|#]*+)[^\[\]]*+\]\]"
_MEMBERSHIP_PATTERN = r"(?s)\A\[\[:(.+)\]\] (?:joined|left) this category\z"
_RENAME_PATTERN = r"\Arenamed \[\[([^\[\]]++)\]\] to \[\[([^\[\]]++)\]\]"
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*+"


def link_targets(comment_col: str) -> Column:
    """Extract each `[[link]]` target, dropping labels and anchors and replacing underscores with spaces."""
    targets = F.regexp_extract_all(
        F.translate(comment_col, "_", " "), F.lit(_LINK_PATTERN), 1
    )
    return F.array_remove(F.transform(targets, lambda target: F.trim(target)), "")


def category_member(comment_col: str) -> Column:
    """Extract the page that joined or left a category, or an empty string for any other summary."""
    return F.regexp_extract(comment_col, _MEMBERSHIP_PATTERN, 1)


def is_category_removal(comment_col: str) -> Column:
    """Check whether a membership summary reports a page's removal from the category."""
    return F.col(comment_col).endswith("]] left this category")


def renamed_from(comment_col: str) -> Column:
    """Extract the old title from a rename summary, or an empty string for any other summary."""
    return F.regexp_extract(comment_col, _RENAME_PATTERN, 1)


def renamed_to(comment_col: str) -> Column:
    """Extract the new title from a rename summary, or an empty string for any other summary."""
    return F.regexp_extract(comment_col, _RENAME_PATTERN, 2)


def extract_words(comment_col: str) -> Column:
    """Extract the lowercased words of a summary in any script. A null summary yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(comment_col, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )
