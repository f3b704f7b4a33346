"""Language-independent document statistics for distinguishing prose from low-quality text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changetide.llm.batches import (
    TokenizedBatch,
    code_points,
    offsets_to_segment_ids,
    split_words,
)

# Order matters: each character is assigned to the first class it matches.
_CHARACTER_CLASSES = (
    r"\p{Lu}",
    r"[\pL\pM]",
    r"\pN",
    r"\n",
    r"[\s\pZ]",
    r"[.?。]",
    r"[,;:、，]",
    r"\pP",
    r"(?s).",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: character class ratios, word count, word shapes and repetition ratios."""
    words = split_words(texts)
    return np.column_stack(
        [
            _character_class_ratios(texts),
            *_word_shape_features(words),
            *_repetition_features(words),
        ]
    ).astype(np.float32)


def _character_class_ratios(texts: pa.Array) -> np.ndarray:
    codepoints, offsets = code_points(texts)
    codepoint_counts = np.bincount(codepoints)
    alphabet = np.flatnonzero(codepoint_counts)
    characters = pa.array(map(chr, alphabet), pa.string())
    matches = [
        pc.match_substring_regex(characters, pattern).to_numpy(zero_copy_only=False)
        for pattern in _CHARACTER_CLASSES
    ]
    class_ids = np.zeros(len(codepoint_counts), np.int8)
    class_ids[alphabet] = np.argmax(matches, axis=0)
    num_classes = len(_CHARACTER_CLASSES)
    class_counts = np.bincount(
        offsets_to_segment_ids(offsets) * num_classes + class_ids[codepoints],
        minlength=len(texts) * num_classes,
    )
    return (
        class_counts.reshape(-1, num_classes) / np.maximum(np.diff(offsets), 1)[:, None]
    )


def _word_shape_features(words: TokenizedBatch) -> list[np.ndarray]:
    text_ids = offsets_to_segment_ids(words.bounds)
    word_counts = np.diff(words.bounds)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    predicates = (
        pc.utf8_is_alpha,
        pc.utf8_is_lower,
        pc.utf8_is_title,
        pc.utf8_is_upper,
    )
    features = [lengths, lengths <= 1, lengths <= 3, lengths > 20]
    features += [
        predicate(words.vocabulary).to_numpy(zero_copy_only=False)
        for predicate in predicates
    ]
    means = [
        np.bincount(text_ids, feature[words.codes], len(word_counts))
        / np.maximum(word_counts, 1)
        for feature in features
    ]
    return [np.log1p(word_counts), *means]


def _repetition_features(words: TokenizedBatch) -> list[np.ndarray]:
    """Return repetition ratios for all words, the most frequent word, consecutive words and bigrams."""
    text_ids = offsets_to_segment_ids(words.bounds)
    word_counts = np.diff(words.bounds)
    num_texts = len(word_counts)
    vocab_size = max(len(words.vocabulary), 1)
    word_keys = text_ids * vocab_size + words.codes
    unigram_keys, unigram_counts = np.unique(word_keys, return_counts=True)
    top_word_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(top_word_repeats, unigram_keys // vocab_size, unigram_counts - 1)
    bigram_keys, bigram_counts = np.unique(
        (word_keys[:-1] * vocab_size + words.codes[1:])[text_ids[:-1] == text_ids[1:]],
        return_counts=True,
    )
    repeat_counts = [
        np.bincount(unigram_keys // vocab_size, unigram_counts - 1, num_texts),
        top_word_repeats,
        np.bincount(text_ids[1:], word_keys[1:] == word_keys[:-1], num_texts),
        np.bincount(bigram_keys // vocab_size**2, bigram_counts - 1, num_texts),
    ]
    return [counts / np.maximum(word_counts, 1) for counts in repeat_counts]
