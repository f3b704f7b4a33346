"""Language identification by kernel ridge regression on a string kernel.

Uses the blended-spectrum presence kernel: the number of character n-grams, up to a maximum length,
shared by two texts, with cosine normalisation. The Nyström method restricts the solution
to the span of a few landmark texts, and a one-vs-rest regression is fitted for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetide.llm.batches import (
    code_points,
    map_text_batches,
    list_array_to_matrix,
    offsets_to_segment_ids,
    matrix_to_list_array,
    slice_by_size,
    to_struct_array,
    sanitize_text,
    normalize_texts,
)
from changetide.llm.frames import bounded_sample, with_struct_fields
from changetide.workspace import ScratchSpace

UNDETERMINED = "und"
_LETTER = r"\p{L}"
_MATMUL_BATCH_SIZE = 64


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes n-grams of 1 to `longest` characters into `2 ** bits` features, ignoring case and punctuation."""

    longest: int = 4
    bits: int = 15

    def presence(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield boolean n-gram presence matrices in small batches, with one row per text."""
        padded = pc.binary_join_element_wise(
            " ", normalize_texts(texts), " " * self.longest, ""
        )
        for start in range(0, len(texts), _MATMUL_BATCH_SIZE):
            chars, offsets = code_points(padded[start : start + _MATMUL_BATCH_SIZE])
            features = np.zeros((len(offsets) - 1, 2**self.bits), bool)
            # N-grams may end in the trailing padding but not start there, so none crosses into the next text.
            is_valid_start = np.ones(len(chars), bool)
            is_valid_start[
                (offsets[1:, None] - np.arange(1, self.longest + 1)).ravel()
            ] = False
            row_offsets = offsets_to_segment_ids(offsets)[is_valid_start] << self.bits
            ngram_hashes = np.zeros(len(chars), np.uint32)
            for shift in range(self.longest):
                ngram_hashes = (
                    ngram_hashes ^ (ngram_hashes >> 15) ^ np.roll(chars, -shift)
                ) * np.uint32(0x9E3779B1)
                features.ravel()[
                    row_offsets + (ngram_hashes[is_valid_start] >> (32 - self.bits))
                ] = True
            yield features

    def packed(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's presence vector, bit-packed into a list of longs."""
        return matrix_to_list_array(
            np.vstack(
                [np.packbits(features, axis=1) for features in self.presence(texts)]
            ).view(np.int64)
        )

    def products(self, texts: pa.Array, matrix: np.ndarray) -> np.ndarray:
        """Multiply each text's L2-normalised presence vector by `matrix`."""
        return np.vstack(
            [
                features.astype(np.float32) @ matrix / _row_norms(features)
                for features in self.presence(texts)
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one `weights` column per language: the coefficient-weighted sum of landmark vectors.

    The kernel is an inner product of presence vectors, so one product with `weights` equals the weighted
    sum of a text's kernel values with all landmarks.
    """

    spectrum: CharNgramHasher
    languages: tuple[str, ...]
    weights: np.ndarray

    @property
    def blind_guess(self) -> float:
        """The chance-level score of a text that matches no language. A one-language model counts as two classes."""
        return 1 / max(len(self.languages), 2)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language and its score for each text."""
        if not self.languages:
            return to_struct_array(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
            )
        raw_scores = self.spectrum.products(texts, self.weights)
        # The one-hot targets sum to 1, so spread any residual in the predictions evenly across languages.
        scores = np.clip(
            raw_scores.max(axis=1) + (1 - raw_scores.sum(axis=1)) * self.blind_guess,
            0,
            1,
        ).round(5)
        has_letter = pc.match_substring_regex(texts, _LETTER)
        predictions = pa.array(self.languages).take(raw_scores.argmax(axis=1))
        return to_struct_array(
            lang_pred=pc.if_else(has_letter, predictions, UNDETERMINED),
            score=pc.if_else(has_letter, scores, 0.0),
        )


def train_language_model(
    labelled_docs: DataFrame,
    examples: int = 8000,
    landmarks: int = 256,
    ridge: float = 0.01,
    spectrum: CharNgramHasher = CharNgramHasher(),
) -> LanguageModel:
    """Train on the `text` and `lang` of at most `examples` distinct, untruncated texts, with equal quotas per language.

    About `landmarks` of them are used as landmarks, at least one per language. Rows with a null `lang`
    or no letters are ignored; if no rows remain, the model predicts `und` for every text.
    """
    spark = labelled_docs.sparkSession
    valid_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    ).select("lang", "text")
    with ScratchSpace(spark) as scratch:
        sampled_docs = bounded_sample(valid_docs, ["text"], examples, by="lang")
        training_docs = scratch.store(sampled_docs.repartition(-(-examples // 1000)))
        languages = sorted(
            row.lang
            for row in training_docs.filter("rank = 1").select("lang").collect()
        )
        if not languages:
            return LanguageModel(
                spectrum, (), np.zeros((2**spectrum.bits, 0), np.float32)
            )
        landmark_docs = training_docs.filter(
            F.col("rank") <= max(landmarks // len(languages), 1)
        )
        packed = landmark_docs.select(
            "lang",
            "rank",
            map_text_batches(spectrum.packed, "array<long>").alias("row"),
        ).toArrow()
        packed = list_array_to_matrix(
            packed.sort_by([("lang", "ascending"), ("rank", "ascending")])["row"]
        )
        compute_moments = partial(
            _kernel_moments, spectrum=spectrum, landmarks=packed, languages=languages
        )
        partition_sums = training_docs.select(
            "lang", sanitize_text("text").alias("text")
        ).mapInArrow(compute_moments, "sums binary")
        moments = sum(
            np.frombuffer(row.sums) for row in partition_sums.collect()
        ).reshape(len(packed), -1)
    basis = _normalized_rows(packed)
    coefficients = _fit_nystroem_ridge(moments, (basis @ basis.T).astype(float), ridge)
    return LanguageModel(
        spectrum, tuple(languages), basis.T @ coefficients.astype(np.float32)
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score` from 0 to 1, based only on each row's full text.

    Text that is null or has no letters is `und` with score 0. Text that matches no language scores
    close to the model's `blind_guess`, and ties are broken alphabetically. No rows are dropped.
    """
    return with_struct_fields(
        docs, map_text_batches(model.predict, "lang_pred string, score double")
    )


def _kernel_moments(
    batches: Iterator[pa.RecordBatch],
    spectrum: CharNgramHasher,
    landmarks: np.ndarray,
    languages: list[str],
) -> Iterator[pa.RecordBatch]:
    """Accumulate `K.T @ [K, Y]` over a partition, for the text-landmark kernel matrix K and one-hot targets Y."""
    basis = _normalized_rows(landmarks).T
    sums = np.zeros((len(landmarks), len(landmarks) + len(languages)))
    for batch in batches:
        for chunk in slice_by_size(pc.binary_length(batch["text"])):
            kernel = spectrum.products(batch["text"][chunk].cast(pa.string()), basis)
            targets = np.array(batch["lang"][chunk].to_pylist())[:, None] == np.array(
                languages
            )
            sums += kernel.T @ np.hstack([kernel, targets])
    yield pa.record_batch({"sums": [sums.tobytes()]})


def _fit_nystroem_ridge(
    moments: np.ndarray, landmark_kernel: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve for the ridge coefficients per landmark and language, given the `_kernel_moments` of all examples."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    above_tolerance = eigenvalues > 1e-6 * eigenvalues.max()
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    landmark_moments, target_moments = np.hsplit(whitening.T @ moments, [len(moments)])
    return whitening @ np.linalg.solve(
        landmark_moments @ whitening + ridge * np.eye(len(target_moments)),
        target_moments,
    )


def _row_norms(features: np.ndarray) -> np.ndarray:
    return np.sqrt([[np.count_nonzero(row)] for row in features])


def _normalized_rows(packed: np.ndarray) -> np.ndarray:
    features = np.unpackbits(packed.view(np.uint8), axis=1)
    return features / _row_norms(features).astype(np.float32)
