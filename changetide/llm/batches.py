"""Vectorized text processing on flat NumPy arrays, for steps that run in Python workers.

A batch of texts is represented as one array of bytes, characters, words or shingles, plus an offsets
array: text `i` spans the elements from `offsets[i]` up to, but excluding, `offsets[i + 1]`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Process texts in slices of roughly this many bytes, so the flat arrays fit in the CPU cache.
SLICE_SIZE = 1 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ASCII_NON_ALNUM_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded words: `codes` index the batch's `vocabulary`, and `bounds` holds per-text offsets."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array


def sanitize_text(text: Column | str) -> Column:
    """Make `text` safe to read in Python by converting nulls to empty strings and replacing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str = "text"
) -> Column:
    """Apply `func` to slices of whole texts in an Arrow UDF. It must return one value per text."""

    @F.arrow_udf(result_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in slice_by_size(pc.binary_length(texts))
            ]
        )

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF in filters on its result.
    return apply_to_slices.asNondeterministic()(sanitize_text(text))


def slice_by_size(sizes: pa.Array, target_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split rows into slices whose `sizes` total about `target_size`. A slice may exceed it by its last row."""
    slice_ids = sizes_to_offsets(sizes.to_numpy())[:-1] // target_size
    split_points = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(split_points))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def filter_segments(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the elements selected by `mask` and their updated offsets."""
    indices = np.flatnonzero(mask)
    return values[indices], np.searchsorted(indices, offsets)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Wrap segments of UTF-8 bytes as an Arrow string array without copying the data."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes, and the per-text offsets."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' Unicode code points and the per-text offsets."""
    utf32_bytes = utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace everything except letters, combining marks and digits with spaces."""
    data, offsets = utf8_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " ")
    )
    return to_string_array(_ASCII_NON_ALNUM_TO_SPACE.take(data), offsets)


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Split texts on ASCII whitespace and dictionary-encode the non-empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = np.flatnonzero(pc.binary_length(tokens).to_numpy())
    encoded = tokens.take(non_empty).dictionary_encode()
    return TokenizedBatch(
        encoded.indices.to_numpy(),
        np.searchsorted(non_empty, token_lists.offsets.to_numpy()),
        encoded.dictionary,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mixer, so that every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def shingle_sets(words: TokenizedBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted signed 64-bit hashes, and their offsets.

    A text with fewer than `width` words yields a single shingle, and one with no words yields none.
    """
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.codes]
    remaining_words = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(
        len(word_hashes)
    )
    hashes = word_hashes.copy()
    for step in range(1, width):
        hashes *= HASH_MULTIPLIER
        hashes[:-step] += word_hashes[step:] * (remaining_words[:-step] > step)
    is_text_start = np.zeros(len(hashes) + 1, bool)
    is_text_start[words.bounds] = True
    hashes, offsets = filter_segments(
        mix64(hashes).view(np.int64),
        words.bounds,
        (remaining_words >= width) | is_text_start[:-1],
    )
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets] = True
    return filter_segments(hashes, offsets, is_first_occurrence[:-1])
