"""Learning quality from good examples alone. The debris here is made up for the tests."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from changetide.llm.quality import fit_quality_model, train_quality_model, with_quality
from changetide.llm.queries import quality_scores
from tests.llm.corpora import (
    LONG_TEXT,
    make_documents_df,
    preserves_other_columns,
    generate_text,
)
from tests.support import make_df, read_stored_rows


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_estimates_class_prior(prior):
    rng = np.random.default_rng(1)
    positive, unlabelled = rng.normal(size=(2, 6000, 3)).astype(np.float32)
    unlabelled[rng.random(6000) > prior, 0] += 4
    assert fit_quality_model(positive, unlabelled).prior == pytest.approx(
        prior, abs=0.04
    )


def test_held_out_recall_on_sample_corpus(spark, sample_dir):
    scored = {row.doc_id: row for row in quality_scores(spark, sample_dir).collect()}
    for doc_id, row in scored.items():
        assert row.held_out == (
            zlib.crc32(str(doc_id).encode()) % 5 == 0
        ) and row.predicted == (row.score >= 0.3)
    labelled_rows = [
        (label["quality"], scored[label["doc_id"]])
        for label in read_stored_rows(sample_dir, "labels")
    ]
    for quality, min_recall in ((0, 0.8), (1, 0.95)):
        is_correct = [
            row.predicted == quality
            for label, row in labelled_rows
            if row.held_out and label == quality
        ]
        assert np.mean(is_correct) > min_recall


def test_scores_edge_case_rows_on_full_text(spark):
    spam = " BUY!!! $$$"
    rows = [
        (
            doc_id,
            generate_text(doc_id, 50 + doc_id) if doc_id % 4 else spam * (20 + doc_id),
        )
        for doc_id in range(400)
    ]
    positive_ids_df = make_df(
        spark,
        "doc_id bigint",
        [(None,), (-1,), (1,), *((doc_id,) for doc_id in range(1, 400, 2))],
    )
    model = train_quality_model(
        make_documents_df(spark, [*rows, (None, None)]), positive_ids_df, examples=300
    )
    edge_cases = [
        (1, None),
        (2, ""),
        (3, generate_text("new", 200)),
        (None, generate_text("new", 200)),
        (4, LONG_TEXT),
        (4, LONG_TEXT),
    ]
    edge_cases += [(5, generate_text("new", 200) + spam * 9000)]
    scored = with_quality(
        make_documents_df(spark, edge_cases).withColumn("score", F.lit("mine")), model
    ).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert (
        len(scored) == 7
        and preserves_other_columns(scored)
        and all(0 <= score <= 1 for score in scores.values())
    )
    assert (
        scores[1] == scores[2] and scores[3] == scores[None] > 0.5 and scores[5] < 0.3
    )


def test_empty_training_set(spark):
    model = train_quality_model(
        make_documents_df(spark, []), make_df(spark, "doc_id bigint", [])
    )
    assert with_quality(make_documents_df(spark, []), model).collect() == []
    assert (
        with_quality(make_documents_df(spark, [(1, "text")]), model).first().score
        == 0.5
    )
