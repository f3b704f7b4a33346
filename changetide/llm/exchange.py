"""The exchange algorithm for word clustering (Kneser and Ney, 1993)."""

from __future__ import annotations

import numpy as np


def count_class_bigrams(
    unit_bigrams: np.ndarray, unit_classes: np.ndarray, classes: int
) -> np.ndarray:
    """Aggregate unit bigram counts into a matrix of class bigram counts."""
    rows = np.array(
        [
            unit_bigrams[unit_classes == class_id].sum(axis=0)
            for class_id in range(classes)
        ]
    )
    return rows @ np.eye(classes)[unit_classes]


def exchange_classes(
    unit_bigrams: np.ndarray, classes: int, max_iterations: int
) -> np.ndarray:
    """Assign a class to each unit, given a square bigram count matrix with matching row and column sums.

    Each iteration moves every unit in turn to the class that maximizes the corpus likelihood under a class
    bigram model, so the likelihood never decreases. Class 0 is reserved for unit 0, the end-of-text token.
    """
    unit_counts = unit_bigrams.sum(axis=1)
    units_by_frequency = 1 + np.argsort(-unit_counts[1:], kind="stable")
    unit_classes = np.zeros(len(unit_bigrams), np.int64)
    unit_classes[units_by_frequency] = 1 + np.arange(len(units_by_frequency)) % (
        classes - 1
    )
    class_bigrams = count_class_bigrams(unit_bigrams, unit_classes, classes)
    for _ in range(max_iterations):
        previous_classes = unit_classes.copy()
        for unit in units_by_frequency[unit_counts[units_by_frequency] > 0]:
            unit_classes[unit] = _reassign_unit(
                unit, unit_bigrams, unit_classes, class_bigrams
            )
        if np.array_equal(previous_classes, unit_classes):
            break
    return unit_classes


def best_classes(
    neighbour_counts: np.ndarray, old_classes: np.ndarray, class_bigrams: np.ndarray
) -> np.ndarray:
    """Return each word's maximum-likelihood class, assuming all other words keep their current classes.

    Each row of `neighbour_counts` holds a word's successor counts by class, then its predecessor counts (both
    excluding itself), then its self-loop count. `class_bigrams` includes these counts and is not modified.
    """
    n_classes = len(class_bigrams)
    word_ids = np.arange(len(old_classes))
    outgoing, incoming, self_loops = np.split(
        neighbour_counts, [n_classes, 2 * n_classes], axis=1
    )
    is_old_class = np.eye(n_classes)[old_classes]

    def compute_gain(counts: np.ndarray, delta: np.ndarray) -> np.ndarray:
        return _x_log_x(counts + delta) - _x_log_x(counts)

    word_counts = outgoing.sum(axis=1, keepdims=True) + self_loops
    within_class = outgoing + incoming + self_loops
    total_gains = compute_gain(
        class_bigrams.diagonal() - is_old_class * within_class, within_class
    ) - 2 * compute_gain(
        class_bigrams.sum(axis=1) - is_old_class * word_counts, word_counts
    )
    for edge_counts, reverse_counts, bigrams_by_neighbour in (
        (outgoing, incoming, class_bigrams.T),
        (incoming, outgoing, class_bigrams),
    ):
        word_idx, class_idx = np.nonzero(edge_counts)
        entries, delta, counts = (
            np.arange(len(word_idx)),
            edge_counts[word_idx, class_idx],
            bigrams_by_neighbour[class_idx],
        )
        counts[entries, old_classes[word_idx]] -= delta
        is_same_class = class_idx == old_classes[word_idx]
        counts[is_same_class] -= reverse_counts[word_idx[is_same_class]]
        gains = compute_gain(counts, delta[:, None])
        gains[entries, class_idx] = 0
        total_gains += np.add.reduceat(gains, np.searchsorted(word_idx, word_ids))
    return 1 + total_gains[:, 1:].argmax(axis=1)


def _reassign_unit(
    unit: int,
    unit_bigrams: np.ndarray,
    unit_classes: np.ndarray,
    class_bigrams: np.ndarray,
) -> int:
    """Move a unit's counts to its best class, updating `class_bigrams` in place, and return that class."""
    old_class = unit_classes[unit]
    self_loops = unit_bigrams[unit, unit]
    outgoing, incoming = (
        np.bincount(unit_classes, counts, len(class_bigrams))
        for counts in (unit_bigrams[unit], unit_bigrams[:, unit])
    )
    unit_count = outgoing.sum()
    outgoing[old_class] -= self_loops
    incoming[old_class] -= self_loops

    def update_counts(class_id: int, sign: int) -> None:
        class_bigrams[class_id] += sign * outgoing
        class_bigrams[:, class_id] += sign * incoming
        class_bigrams[class_id, class_id] += sign * self_loops

    update_counts(old_class, -1)
    baseline = _x_log_x(class_bigrams)
    class_counts = class_bigrams.sum(axis=1)
    gains = (
        _x_log_x(class_bigrams + outgoing)
        - baseline
        + _x_log_x(class_bigrams.T + incoming)
        - baseline.T
    )
    np.fill_diagonal(
        gains,
        _x_log_x(class_bigrams.diagonal() + outgoing + incoming + self_loops)
        - baseline.diagonal(),
    )
    total_gains = gains.sum(axis=1) - 2 * (
        _x_log_x(class_counts + unit_count) - _x_log_x(class_counts)
    )
    best_class = 1 + int(np.argmax(total_gains[1:]))
    update_counts(best_class, 1)
    return best_class


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
