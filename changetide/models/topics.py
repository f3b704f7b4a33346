"""Topic modeling of edit summaries with latent Dirichlet allocation (LDA)."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changetide.functions.summaries import extract_words
from changetide.models.holdout import EvaluationResult
from changetide.operators.changes import content_changes
from changetide.sinks.tables import create_empty_df
from changetide.workspace import materialize, materialize_measuring

_COLUMNS = "wiki string, topic int, top_words string, summaries bigint, share double"
_WORDS_SHOWN = 6
_WORDS_PER_TASK = 1_000_000


def summary_topics(
    changes: DataFrame, topics: int = 8, num_buckets: int = 2**16, passes: int = 10
) -> EvaluationResult:
    """Fit an LDA model on edit summaries and return one row per wiki and topic.

    Each row has the topic's top words, the number of `summaries` in which it is the dominant topic, and
    its `share` of the wiki's total topic weight.

    Words are hashed into `num_buckets` buckets, so the model has a fixed size and no word is dropped. Each
    bucket is labeled with its most frequent word. Identical summaries are deduplicated per wiki for
    training so that bot templates do not dominate, but the output counts every occurrence. The `focus`
    metric is the mean weight of a summary's dominant topic, which is 1 / `topics` for an uninformative model.
    """
    documents = (
        content_changes(changes)
        .filter("wiki IS NOT NULL")
        .groupBy("wiki", extract_words("comment").alias("words"))
        .agg(F.expr("count(*) AS uses"))
        .filter("size(words) > 0")
    )
    documents, stats = materialize_measuring(documents, words="sum(size(words))")
    if not stats["words"]:
        return EvaluationResult(
            "summary topics",
            create_empty_df(changes.sparkSession, StructType.fromDDL(_COLUMNS)),
            {"focus": None},
        )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_buckets
    )
    # Inference is CPU-bound, so use every core even for small inputs.
    num_partitions = max(
        changes.sparkSession.sparkContext.defaultParallelism,
        stats["words"] // _WORDS_PER_TASK,
    )
    features_df = materialize(
        hashing_tf.transform(
            documents.repartition(num_partitions, "wiki", "words")
        ).drop("words")
    )
    # Most buckets may be empty, so keep the per-bucket prior small enough not to outweigh the observed words.
    lda = LDA(
        k=topics,
        maxIter=passes,
        subsamplingRate=1.0,
        learningOffset=1.0,
        topicConcentration=0.01,
        seed=0,
    )
    model = lda.fit(features_df)
    word_by_bucket = _most_frequent_word_by_bucket(documents, hashing_tf)
    topic_labels = _distinctive_words(
        model.topicsMatrix().toArray()[list(word_by_bucket)],
        list(word_by_bucket.values()),
    )
    wiki_topics = (
        model.transform(features_df)
        .select("wiki", "uses", vector_to_array("topicDistribution").alias("mix"))
        .withColumn("leading", F.expr("array_position(mix, array_max(mix)) - 1"))
        .selectExpr("wiki", "uses", "leading", "posexplode(mix) AS (topic, part)")
        .groupBy("wiki", "topic")
        .agg(
            F.expr("sum(if(topic = leading, uses, 0)) AS summaries"),
            F.expr("sum(part * uses) AS weight"),
            F.expr("sum(if(topic = leading, part * uses, 0)) AS leading_weight"),
        )
        .withColumn(
            "share", F.col("weight") / F.sum("weight").over(Window.partitionBy("wiki"))
        )
    )
    wiki_topics, metrics = materialize_measuring(
        wiki_topics, focus="sum(leading_weight) / sum(weight)"
    )
    top_words = F.lit(topic_labels)[F.col("topic")].alias("top_words")
    return EvaluationResult(
        "summary topics",
        wiki_topics.select("wiki", "topic", top_words, "summaries", "share"),
        metrics,
    )


def _most_frequent_word_by_bucket(
    documents: DataFrame, hashing_tf: HashingTF
) -> dict[int, str]:
    """Map each non-empty hash bucket to its most frequent word."""
    word_counts = documents.selectExpr("explode(words) AS word").groupBy("word").count()
    hashed = hashing_tf.transform(word_counts.withColumn("words", F.array("word")))
    bucket = F.unwrap_udt("features")["indices"][0]
    return dict(
        sorted(
            hashed.groupBy(bucket)
            .agg(F.expr("min(struct(-count, word)).word"))
            .collect()
        )
    )


def _distinctive_words(weights: np.ndarray, vocabulary: list[str]) -> list[str]:
    """Return each topic's top words, favoring those that are more frequent in it than in the other topics."""
    word_probs = weights / weights.sum(axis=0)
    scores = word_probs * np.log(word_probs / word_probs.mean(axis=1, keepdims=True))
    return [
        " ".join(
            vocabulary[index] for index in np.argsort(-topic_scores)[:_WORDS_SHOWN]
        )
        for topic_scores in scores.T
    ]
