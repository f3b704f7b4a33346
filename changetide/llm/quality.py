"""A text quality classifier trained with positive-unlabelled (PU) learning, without negative examples.

Unlabelled web text is a mixture of positive (high-quality) and negative examples. Given the class prior,
the negative risk is the loss on the unlabelled data minus the prior-weighted loss on the positives.
Training minimises the unbiased risk with that term constrained to be non-negative (Kiryo et al., 2017).
The prior comes from best-bin estimation (Garg et al., 2021).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetide.llm.batches import (
    map_text_batches,
    list_array_to_matrix,
    matrix_to_list_array,
)
from changetide.llm.frames import bounded_sample
from changetide.llm.text_statistics import text_statistics
from changetide.workspace import materialize

# Knot quantiles for the piecewise linear features. They are denser in the tails, where low-quality text falls.
_KNOT_QUANTILES = (
    0.002,
    0.01,
    0.03,
    0.06,
    0.12,
    0.25,
    0.5,
    0.75,
    0.88,
    0.94,
    0.97,
    0.99,
    0.998,
)
_STEPS = 300
_STEP_SIZE = 0.05
_WEIGHT_DECAY = 3e-4

LossGradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over piecewise linear text statistics. Without `weights`, every text scores the `prior`."""

    prior: float
    knots: np.ndarray | None = None
    weights: np.ndarray | None = None

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality."""
        if self.weights is None:
            return pa.repeat(self.prior, len(texts))
        return pa.array(
            _sigmoid(
                _piecewise_linear_features(text_statistics(texts), self.knots)
                @ self.weights.astype(float)
            ).round(9)
        )


def train_quality_model(
    unlabelled: DataFrame, trusted_ids: DataFrame, examples: int = 20_000
) -> QualityModel:
    """Train on up to `examples` unlabelled documents and up to `examples` positives listed in `trusted_ids`.

    Null, duplicate and unknown `doc_id` values in `trusted_ids` are ignored. If there are no trusted
    documents, the model scores every text 0.5.
    """
    docs = unlabelled.select("doc_id", "text")
    sampled_ids = bounded_sample(
        trusted_ids.select("doc_id").dropna(), ["doc_id"], examples
    )
    trusted_docs = materialize(
        docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
    )
    if trusted_docs.isEmpty():
        return QualityModel(0.5)
    return fit_quality_model(
        _sample_statistics(trusted_docs, examples), _sample_statistics(docs, examples)
    )


def fit_quality_model(positive: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Fit a model by minimising the non-negative PU risk. Each matrix has one row of statistics per example."""
    knots = np.quantile(unlabelled, _KNOT_QUANTILES, axis=0).T.astype(np.float32)
    positive = _piecewise_linear_features(positive, knots)
    unlabelled = _piecewise_linear_features(unlabelled, knots)
    prior = _estimate_prior(positive, unlabelled)

    def loss_gradients(
        positive_logits: np.ndarray, unlabelled_logits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        negative_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - prior * np.logaddexp(0, positive_logits).mean()
        )
        if negative_risk < 0:
            # A risk below zero indicates overfitting, so correct it with a gradient ascent step.
            return prior * _sigmoid(positive_logits), -_sigmoid(unlabelled_logits)
        return np.full_like(positive_logits, -prior), _sigmoid(unlabelled_logits)

    return QualityModel(prior, knots, _fit_adam(positive, unlabelled, loss_gradients))


def with_quality(
    docs: DataFrame, model: QualityModel, cutoff: float = 0.3
) -> DataFrame:
    """Add a quality `score` in [0, 1] and a `predicted` label: 1 if `score >= cutoff`, else 0.

    The score depends only on the row's full text. Null text is treated as empty. All rows are preserved.
    """
    scored = docs.withColumn("score", map_text_batches(model.score, "double"))
    return scored.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def _sample_statistics(docs: DataFrame, examples: int) -> np.ndarray:
    sample = bounded_sample(docs, ["doc_id", "text"], examples).repartition(
        -(-examples // 2500)
    )
    statistics = map_text_batches(
        lambda texts: matrix_to_list_array(text_statistics(texts)), "array<float>"
    )
    return list_array_to_matrix(
        sample.select("rank", statistics.alias("row")).toArrow().sort_by("rank")["row"]
    )


def _estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the class prior, the fraction of positives in the unlabelled data.

    A positive-versus-unlabelled classifier is trained on half of the examples. Only positives score above
    a high enough threshold, so the ratio of the held-out fractions above it gives the prior. The threshold
    minimises an upper confidence bound on that ratio. Two standard errors are subtracted because an
    overestimate stalls training early, whereas an underestimate only lowers all scores slightly.
    """
    if min(len(positive), len(unlabelled)) < 2:
        return 0.5
    weights = _fit_adam(
        positive[::2],
        unlabelled[::2],
        lambda pos_logits, unl_logits: (_sigmoid(pos_logits) - 1, _sigmoid(unl_logits)),
    )
    pos_scores = np.sort(positive[1::2] @ weights)
    unl_scores = np.sort(unlabelled[1::2] @ weights)
    pos_tail, unl_tail = (
        1 - np.searchsorted(scores, pos_scores) / len(scores)
        for scores in (pos_scores, unl_scores)
    )
    uncertainty = sum(
        np.sqrt(np.log(40) / (2 * len(scores))) for scores in (pos_scores, unl_scores)
    )
    best_idx = np.argmin((unl_tail + uncertainty) / pos_tail)
    prior = min(unl_tail[best_idx] / pos_tail[best_idx], 0.99)
    return float(max(prior - 2 * np.sqrt(prior * (1 - prior) / len(unl_scores)), 0.01))


def _fit_adam(
    positive: np.ndarray, unlabelled: np.ndarray, loss_gradients: LossGradientFn
) -> np.ndarray:
    """Fit weights with Adam. `loss_gradients` returns per-example gradients with respect to both samples' logits."""
    weights, first_moment, second_moment = np.zeros((3, positive.shape[1]), np.float32)
    for step in range(1, _STEPS + 1):
        positive_grad, unlabelled_grad = loss_gradients(
            positive @ weights, unlabelled @ weights
        )
        gradient = positive_grad @ positive / len(
            positive
        ) + unlabelled_grad @ unlabelled / len(unlabelled)
        gradient[1:] += _WEIGHT_DECAY * weights[1:]
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= _STEP_SIZE * (1 - step / _STEPS) * direction
    return weights


def _piecewise_linear_features(statistics: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Build an intercept and one ramp feature per statistic and knot interval, centred on the median."""
    widths = np.maximum(np.diff(knots), 1e-6)

    def compute_ramps(values: np.ndarray) -> np.ndarray:
        return np.clip((values[..., None] - knots[:, :-1]) / widths, 0, 1)

    ramps = compute_ramps(statistics) - compute_ramps(
        knots[:, len(_KNOT_QUANTILES) // 2]
    )
    return np.column_stack(
        [np.ones(len(statistics), np.float32), ramps.reshape(len(statistics), -1)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
