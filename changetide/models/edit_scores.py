"""Bot detection and revert risk classifiers for individual edits.

Both are logistic regressions on hashed categorical features: strings such as "minor=true" in the `traits`
column. Feature hashing needs no vocabulary, so model size is independent of the amount of history.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changetide.analytics.reverts import complete_edits, with_reverted
from changetide.functions.summaries import extract_words
from changetide.models.holdout import EvaluationResult, in_last_week
from changetide.operators.changes import content_changes
from changetide.workspace import materialize, materialize_measuring

_NUM_HASHED_FEATURES = 2**14
_SCORE_BINS = 1000
# Anonymous users have an IPv4 or IPv6 address as their username.
_IS_ANONYMOUS_SQL = "user RLIKE '^([0-9]{1,3}([.][0-9]{1,3}){3}|[0-9A-Fa-f]{0,4}(:[0-9A-Fa-f]{0,4}){2,7})$'"


def score_bots(changes: DataFrame) -> EvaluationResult:
    """Predict the probability that each edit in the last week was made by a bot.

    The model is trained on earlier edits, using content features only.
    """
    is_holdout = in_last_week(changes)
    edits = content_changes(changes).filter("bot IS NOT NULL")
    edits = edits.withColumn(
        "traits",
        F.concat(
            _categorical_features(kind="type", wiki="wiki"), extract_words("comment")
        ),
    )
    scored = _fit_and_score(edits.filter(~is_holdout), edits.filter(is_holdout), "bot")
    scored = materialize(
        scored.selectExpr("meta.id AS event_id", "arrival_ts", "bot", "score")
    )
    return EvaluationResult("bot classifier", scored, ranking_metrics(scored, "bot"))


def score_revert_risk(changes: DataFrame) -> EvaluationResult:
    """Predict the revert probability of each edit in the last week, using features known at arrival time.

    To avoid label leakage, training labels use only reverts that arrived before the last week.
    """
    is_holdout = in_last_week(changes)
    features = _categorical_features(
        guest=_IS_ANONYMOUS_SQL,
        bot="bot",
        user="user",
        page="to_json(array(wiki, title))",
    )
    edits = complete_edits(changes.withColumn("traits", features), keep=("traits",))
    train_df = edits.filter(~is_holdout)
    scored = _fit_and_score(
        with_reverted(train_df, train_df),
        with_reverted(edits.filter(is_holdout), edits),
        "reverted",
    )
    scored = materialize(
        scored.select("wiki", "revision", "arrival_ts", "reverted", "score")
    )
    return EvaluationResult("revert risk", scored, ranking_metrics(scored, "reverted"))


def _categorical_features(**extra_features: str) -> Column:
    length_delta = "(double(length.new) - coalesce(length.old, 0))"
    features = {
        "minor": "minor",
        "patrolled": "patrolled",
        "namespace": "namespace",
        "growth": f"sign({length_delta}) * ceil(log(4, abs({length_delta}) + 1))",
        "summary_length": "ceil(log2(char_length(comment) + 1))",
        "opening": "lower(substring_index(comment, ' ', 1))",
        "shouting": "comment = upper(comment) AND comment <> lower(comment)",
        "digits": "comment RLIKE '[0-9]'",
        "links": "contains(comment, '[[')",
    } | extra_features
    token_exprs = (
        f"concat_ws('=', '{name}', string({sql}))" for name, sql in features.items()
    )
    return F.expr(f"array({', '.join(token_exprs)})")


def _fit_and_score(
    train_df: DataFrame, test_df: DataFrame, label_col: str
) -> DataFrame:
    """Fit a logistic regression on `train_df` and add a `score` column to `test_df`.

    If either class is missing from the training data, all rows get the same score.
    """
    hashing_tf = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
        binary=True,
    )
    examples = hashing_tf.transform(train_df).selectExpr(
        "features", f"double({label_col}) AS label"
    )
    examples, stats = materialize_measuring(
        examples, rows="count(*)", positives="count_if(label = 1)"
    )
    if stats["positives"] in (0, stats["rows"]):
        return test_df.withColumn(
            "score", F.lit((stats["positives"] + 1) / (stats["rows"] + 2))
        )
    # L2 regularization acts as a fixed prior on each weight, so its effect shrinks as the training set grows.
    estimator = LogisticRegression(
        regParam=2 / stats["rows"], standardization=False, maxIter=20, tol=1e-3
    )
    scored = estimator.fit(examples).transform(hashing_tf.transform(test_df))
    return scored.select(
        *test_df.columns, vector_to_array("probability")[1].alias("score")
    )


def ranking_metrics(scored: DataFrame, label_col: str) -> dict[str, float | None]:
    """Compute class counts and ROC AUC from a fixed-size histogram of the scores."""
    bins = scored.groupBy(F.expr(f"int(score * {_SCORE_BINS})")).agg(
        F.count_if(label_col), F.count_if(~F.col(label_col))
    )
    positives = negatives = concordant_pairs = 0
    for _, bin_positives, bin_negatives in sorted(bins.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return {"positives": positives, "negatives": negatives, "area_under_roc": auc}
