"""A class-based bigram language model (Brown et al., 1992).

A token's probability is P(class | previous class) * P(token | class). Texts are tokenized by
lowercasing A to Z, splitting on ASCII whitespace and appending one end token.

Counts for the full training vocabulary are stored in a distributed table. Clustering first runs on
*units*: each frequent word is its own unit, and the remaining words are hashed into buckets by suffix.
This keeps the unit bigram matrix at a fixed size while still covering the whole corpus. A distributed
exchange pass then reassigns each remaining word to its own best class. Out-of-vocabulary (OOV) words
take the class of their suffix bucket.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetide.llm.batches import (
    TokenizedBatch,
    sizes_to_offsets,
    map_text_batches,
    filter_segments,
    to_list_array,
    slice_by_size,
    split_words,
    to_struct_array,
    sanitize_text,
)
from changetide.llm.exchange import best_classes, count_class_bigrams, exchange_classes
from changetide.llm.frames import temp_column_name
from changetide.operators.joins import skew_join
from changetide.workspace import (
    ScratchSpace,
    bounded_arrow_batches,
    materialize,
    eager_shuffle_cleanup,
)

# End-of-text token. It cannot collide with a word, because words contain no whitespace.
END = "\n"
_ENDING_LENGTH = 3
# Longer words are excluded from the lookup table sent to tasks, which bounds its size in bytes.
_LONGEST_LISTED = 100
# Tasks read and count roughly this many bytes of whole texts at a time, which bounds their memory usage.
_BATCH_SIZE = 4 << 20
_SUMS = "known long, base double, score double, classes array<smallint>, unlisted array<string>"


@dataclass(frozen=True)
class UnitIndexer:
    """Maps tokens to unit ids: first the `frequent` tokens, starting with `END`, then the suffix buckets."""

    frequent: pa.Array
    ending_groups: int

    def __len__(self) -> int:
        return len(self.frequent) + self.ending_groups

    def of(self, tokens: pa.Array) -> np.ndarray:
        """Return the unit id of each token, including OOV tokens."""
        suffixes = pc.utf8_slice_codeunits(tokens, -_ENDING_LENGTH).dictionary_encode()
        suffix_hashes = np.array(
            [zlib.crc32(suffix.encode()) for suffix in suffixes.dictionary.to_pylist()],
            np.int64,
        )
        bucket_ids = (
            len(self.frequent)
            + suffix_hashes[suffixes.indices.to_numpy()] % self.ending_groups
        )
        frequent_ids = pc.index_in(tokens, self.frequent).fill_null(-1).to_numpy()
        return np.where(frequent_ids >= 0, frequent_ids, bucket_ids)

    def count_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count unit bigrams per slice, keyed by flat matrix index. Each text is treated as following `END`."""
        for tokens in _tokenize_batches(batches):
            unit_ids = self.of(tokens.vocabulary)[tokens.codes]
            cells, counts = np.unique(
                np.roll(unit_ids, 1) * len(self) + unit_ids, return_counts=True
            )
            yield from pa.table({"cell": cells, "uses": counts}).to_batches(100_000)


@dataclass(frozen=True)
class Scorer:
    """Model state sent to tasks: the unit classes and a lookup table of the most frequent (`listed`) tokens."""

    units: UnitIndexer
    class_of: np.ndarray
    listed: pa.Array
    listed_uses: np.ndarray
    listed_classes: np.ndarray
    smoothing: float

    def sums(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's partial sums and `classes`, treating tokens missing from the lookup table as OOV.

        Those tokens are returned in `unlisted`, and their class ids are flagged with a bitwise NOT.
        """
        codes, offsets, vocabulary = _tokenize(texts)
        vocab_indices = pc.index_in(self.listed, vocabulary).fill_null(-1).to_numpy()
        counts = np.zeros(len(vocabulary) + 1)
        token_classes = np.append(~self.class_of[self.units.of(vocabulary)], 0)
        counts[vocab_indices], token_classes[vocab_indices] = (
            self.listed_uses,
            self.listed_classes,
        )
        class_ids = token_classes.astype(np.int16)[codes]
        unlisted_codes, unlisted_offsets = filter_segments(
            codes, offsets, class_ids < 0
        )
        return to_struct_array(
            known=np.add.reduceat((counts > 0)[codes], offsets[:-1]),
            base=np.add.reduceat(np.log10(counts + 1)[codes], offsets[:-1]),
            score=np.add.reduceat(
                np.log10(counts + self.smoothing)[codes], offsets[:-1]
            ),
            classes=to_list_array(class_ids, offsets),
            unlisted=to_list_array(vocabulary.take(unlisted_codes), unlisted_offsets),
        )


@dataclass(frozen=True)
class ClassModel:
    """A trained model: a `scorer`, a vocabulary table (`token`, `uses`, `class`), and total and distinct token counts.

    `log_steps` holds log10(transition probability / smoothed total of the destination class).
    """

    scorer: Scorer
    vocabulary: DataFrame
    train_tokens: int
    vocabulary_size: int
    log_steps: np.ndarray


def train_class_model(
    docs: DataFrame,
    classes: int = 64,
    frequent_words: int = 2047,
    ending_groups: int = 1024,
    max_iterations: int = 6,
    smoothing: float = 0.5,
    listed_words: int = 200_000,
) -> ClassModel:
    """Train on the full text of `docs`, counting each row once and clustering words into `classes` classes.

    `smoothing` is added to each word's count, and each class reserves the same amount for OOV words. Transitions
    are smoothed towards the class priors. Tasks hold a lookup table of at most `listed_words` words and the rest
    are resolved with a join, which does not affect scores. Empty input yields a model with an empty vocabulary.
    """
    spark = docs.sparkSession
    texts = docs.select(sanitize_text("text").alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token string, uses long")
    with bounded_arrow_batches(spark, _BATCH_SIZE), eager_shuffle_cleanup(
        spark
    ), ScratchSpace(spark) as scratch:
        token_counts = scratch.store(
            partial_counts.groupBy("token").agg(F.sum("uses").alias("uses"))
        )
        frequent_tokens = _most_frequent_words(token_counts, frequent_words)[
            "token"
        ].combine_chunks()
        indexer = UnitIndexer(
            pa.concat_arrays([pa.array([END]), frequent_tokens]), ending_groups
        )

        cell_counts = (
            texts.mapInArrow(indexer.count_pairs, "cell long, uses long")
            .groupBy("cell")
            .sum("uses")
        )
        unit_bigrams = _to_dense(cell_counts, len(indexer) ** 2).reshape(
            len(indexer), -1
        )
        unit_classes = exchange_classes(unit_bigrams, classes, max_iterations)
        vocabulary = materialize(
            _assign_word_classes(
                texts,
                indexer,
                unit_classes,
                count_class_bigrams(unit_bigrams, unit_classes, classes),
            )
        )

        lookup_table = _most_frequent_words(vocabulary, listed_words)
        scorer = Scorer(
            indexer,
            unit_classes,
            pa.concat_arrays([pa.array([END]), lookup_table["token"].combine_chunks()]),
            np.concatenate([[unit_bigrams[0].sum()], lookup_table["uses"].to_numpy()]),
            np.concatenate([[0], lookup_table["class"].to_numpy()]),
            smoothing,
        )
        partial_sums = texts.select(
            F.monotonically_increasing_id(), map_text_batches(scorer.sums, _SUMS)
        ).toDF("row", "sums")
        sequences = _add_unlisted_tokens(
            scratch.store(partial_sums), "row", "sums", "rest", vocabulary, smoothing
        )
        cell_counts = sequences.select("sums.classes", "rest.found").mapInArrow(
            partial(_count_class_pairs, classes=classes), "cell long, uses long"
        )
        class_bigrams = _to_dense(
            cell_counts.groupBy("cell").sum("uses"), classes**2
        ).reshape(classes, -1)

    class_counts = class_bigrams.sum(axis=1)
    vocab_sizes = _to_dense(vocabulary.groupBy("class").count(), classes)
    priors = (class_counts + 1) / (class_counts.sum() + classes)
    transitions = (class_bigrams + smoothing * classes * priors) / (
        class_counts[:, None] + smoothing * classes
    )
    # Each class reserves one extra outcome for OOV words, except the end token's class, which has none.
    smoothed_totals = class_counts + smoothing * np.concatenate(
        [[1], vocab_sizes[1:] + 1]
    )
    return ClassModel(
        scorer,
        vocabulary,
        int(class_counts.sum()),
        int(vocab_sizes.sum()),
        np.log10(transitions / smoothed_totals),
    )


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score each document, replacing `text` with `n_tokens`, `n_known`, `base_score`, `score` and `perplexity`.

    `score` is the log10 probability of the full text under the model, and `base_score` is the same under an
    add-one smoothed unigram baseline. Null or empty text is scored as just the end token. Every row is
    preserved and scored independently, regardless of its id.
    """
    log_transitions = model.log_steps

    @F.arrow_udf("double")
    def score_transitions(
        flagged_classes: pa.Array, resolved_classes: pa.Array
    ) -> pa.Array:
        sequences = _class_sequences(flagged_classes, resolved_classes)
        totals = [
            np.add.reduceat(log_transitions[np.roll(ids, 1), ids], offsets[:-1])
            for ids, offsets in sequences
        ]
        return pa.array(np.concatenate(totals))

    row_id_col, sums_col, unlisted_col, transition_col = (
        temp_column_name() for _ in range(4)
    )
    partial_sums = docs.withColumns(
        {
            row_id_col: F.monotonically_increasing_id(),
            sums_col: map_text_batches(model.scorer.sums, _SUMS),
        }
    )
    with bounded_arrow_batches(docs.sparkSession, _BATCH_SIZE):
        partial_sums = materialize(partial_sums.drop("text"))
    scored = _add_unlisted_tokens(
        partial_sums,
        row_id_col,
        sums_col,
        unlisted_col,
        model.vocabulary,
        model.scorer.smoothing,
    )
    scored = scored.withColumn(
        transition_col,
        score_transitions(F.col(sums_col)["classes"], F.col(unlisted_col)["found"]),
    )
    n_known, base_sum, log_count_sum = (
        F.col(sums_col)[name] + F.zeroifnull(F.col(unlisted_col)[name])
        for name in ("known", "base", "score")
    )
    n_tokens = F.size(F.col(sums_col)["classes"]).cast("long")
    score = log_count_sum + F.col(transition_col)
    score_columns = {
        "n_tokens": n_tokens,
        "n_known": n_known,
        "base_score": base_sum
        - n_tokens * math.log10(model.train_tokens + model.vocabulary_size + 1),
        "score": score,
        "perplexity": F.pow(10.0, -score / n_tokens),
    }
    return scored.withColumns(score_columns).drop(
        row_id_col, sums_col, unlisted_col, transition_col
    )


def _add_unlisted_tokens(
    df: DataFrame,
    row_id_col: str,
    sums: str,
    output_col: str,
    vocabulary: DataFrame,
    smoothing: float,
) -> DataFrame:
    """Join unlisted tokens to `vocabulary`, adding their `sums` corrections, positions and classes as `output_col`."""
    unlisted_tokens = df.select(
        row_id_col, F.posexplode(F.col(sums)["unlisted"]).alias("place", "token")
    )
    corrections = F.struct(
        F.count("*").alias("known"),
        F.sum(F.log10(F.col("uses") + 1)).alias("base"),
        F.sum(F.log10(F.col("uses") / smoothing + 1)).alias("score"),
        F.expr("collect_list(shiftleft(bigint(place), 16) + class)").alias("found"),
    )
    return df.join(
        skew_join(unlisted_tokens, vocabulary, ["token"])
        .groupBy(row_id_col)
        .agg(corrections.alias(output_col)),
        row_id_col,
        "left",
    )


def _class_sequences(
    flagged_classes: pa.Array, resolved_classes: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield class ids and offsets for each slice of texts, filling in `resolved_classes` for unlisted tokens."""
    for row_slice in slice_by_size(pc.list_value_length(flagged_classes)):
        class_ids = flagged_classes[row_slice].flatten().to_numpy().astype(np.int64)
        offsets = sizes_to_offsets(
            pc.list_value_length(flagged_classes[row_slice]).to_numpy()
        )
        unlisted = np.flatnonzero(class_ids < 0)
        class_ids[unlisted] = ~class_ids[unlisted]
        packed = resolved_classes[row_slice].flatten().to_numpy()
        sizes = (
            pc.list_value_length(resolved_classes[row_slice]).fill_null(0).to_numpy()
        )
        class_ids[
            unlisted[
                np.repeat(np.searchsorted(unlisted, offsets[:-1]), sizes)
                + (packed >> 16)
            ]
        ] = (packed & 0xFFFF)
        yield class_ids, offsets


def _count_class_pairs(
    batches: Iterator[pa.RecordBatch], classes: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(classes**2, np.int64)
    for batch in batches:
        for class_ids, _ in _class_sequences(*batch.columns):
            counts += np.bincount(
                np.roll(class_ids, 1) * classes + class_ids, minlength=len(counts)
            )
    yield pa.record_batch({"cell": np.arange(len(counts)), "uses": counts})


def _assign_word_classes(
    texts: DataFrame, indexer: UnitIndexer, unit_classes: np.ndarray, table: np.ndarray
) -> DataFrame:
    """Return each `token` with its `uses` and `class`: the unit's class for frequent words, otherwise the best one."""
    n_classes, width = len(table), 2 * len(table) + 1

    def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield sparse `best_classes` input rows per slice, packing each nonzero cell as `count * width + column`."""
        for codes, _, vocabulary in _tokenize_batches(batches):
            class_ids = unit_classes[indexer.of(vocabulary)][codes]
            row_starts = codes.astype(np.int64) * width
            is_self_loop = codes == np.roll(codes, -1)
            outgoing_cells = row_starts + np.where(
                is_self_loop, width - 1, np.roll(class_ids, -1)
            )
            incoming_cells = (row_starts + n_classes + np.roll(class_ids, 1))[
                ~np.roll(is_self_loop, 1)
            ]
            cells, counts = np.unique(
                np.concatenate([outgoing_cells, incoming_cells]), return_counts=True
            )
            offsets = np.searchsorted(cells, np.arange(len(vocabulary) + 1) * width)
            yield pa.record_batch(
                {
                    "token": vocabulary,
                    "cells": to_list_array(counts * width + cells % width, offsets),
                }
            )

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, neighbour_counts in _sum_cells_by_token(batches, width):
            unit_ids = indexer.of(tokens)
            token_classes = unit_classes[unit_ids]
            is_rare = unit_ids >= len(indexer.frequent)
            token_classes[is_rare] = best_classes(
                neighbour_counts[is_rare], token_classes[is_rare], table
            )
            counts = (
                neighbour_counts[:, :n_classes].sum(axis=1) + neighbour_counts[:, -1]
            )
            yield pa.record_batch(
                {
                    "token": tokens,
                    "uses": counts.astype(np.int64),
                    "class": token_classes,
                }
            )

    partial_counts = texts.mapInArrow(
        count_neighbours, "token string, cells array<long>"
    )
    sorted_counts = partial_counts.repartition("token").sortWithinPartitions("token")
    return sorted_counts.mapInArrow(
        assign_classes, "token string, uses long, class long"
    )


def _sum_cells_by_token(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield tokens with their summed `cells`. Input rows must be sorted by token."""
    last_token = pa.array([], pa.string())
    carry = np.zeros((0, width))
    for rows in (
        batch.slice(start, 4096)
        for batch in batches
        for start in range(0, len(batch), 4096)
    ):
        encoded = pa.concat_arrays(
            [last_token, rows["token"].cast(pa.string())]
        ).dictionary_encode()
        token_ids = np.repeat(
            encoded.indices.to_numpy()[len(last_token) :],
            pc.list_value_length(rows["cells"]).to_numpy(),
        )
        counts, columns = np.divmod(rows["cells"].flatten().to_numpy(), width)
        tokens = encoded.dictionary
        sums = np.bincount(
            token_ids * width + columns, counts, len(tokens) * width
        ).reshape(-1, width)
        sums[: len(last_token)] += carry
        # Carry the last token over, since its rows may continue in the next slice.
        last_token, carry = tokens[-1:], sums[-1:]
        yield tokens[:-1], sums[:-1]
    yield last_token, carry


def _tokenize(texts: pa.Array) -> TokenizedBatch:
    codes, offsets, vocabulary = split_words(pc.ascii_lower(texts))
    terminated_codes = np.insert(codes, offsets[1:], len(vocabulary))
    return TokenizedBatch(
        terminated_codes,
        offsets + np.arange(len(offsets)),
        pa.concat_arrays([vocabulary, pa.array([END])]),
    )


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenizedBatch]:
    for batch in batches:
        texts = batch["text"].cast(pa.string())
        yield from (
            _tokenize(texts[row_slice])
            for row_slice in slice_by_size(pc.binary_length(texts), _BATCH_SIZE)
        )
    # Workers are reused across tasks, so release Arrow's freed buffers to make the memory available to later steps.
    pa.default_memory_pool().release_unused()


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens in _tokenize_batches(batches):
        yield pa.record_batch(
            {"token": tokens.vocabulary, "uses": np.bincount(tokens.codes)}
        )


def _most_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return the top `limit` words by count, breaking ties alphabetically. A histogram avoids sorting the long tail."""
    words = vocabulary.filter(
        (F.col("token") != END) & (F.octet_length("token") <= _LONGEST_LISTED)
    )
    min_count, n_candidates = 1, 0
    for bit_length, count in sorted(
        words.groupBy(F.length(F.bin("uses"))).count().collect(), reverse=True
    ):
        min_count = 2 ** (bit_length - 1)
        n_candidates = n_candidates + count
        if n_candidates >= limit:
            break
    top_words = (
        words.filter(F.col("uses") >= min_count)
        .orderBy(F.desc("uses"), "token")
        .limit(limit)
        .toArrow()
    )
    return top_words.set_column(0, "token", top_words["token"].cast(pa.string()))


def _to_dense(counts: DataFrame, size: int) -> np.ndarray:
    """Collect (index, value) rows into a dense array of length `size`."""
    dense = np.zeros(size)
    for batch in counts.toArrow().to_batches():
        dense[batch[0].to_numpy()] = batch[1].to_numpy()
    return dense
