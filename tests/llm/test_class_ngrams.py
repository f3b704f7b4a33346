"""Test the class bigram model against a pure Python reference implementation."""

import math
import tracemalloc
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from changetide.llm import class_ngrams
from changetide.llm.class_ngrams import (
    END,
    UnitIndexer,
    score_documents,
    train_class_model,
)
from changetide.llm.exchange import count_class_bigrams, exchange_classes
from changetide.llm.queries import class_model_scores
from changetide.workspace import BATCH_BYTES_SETTING, ScratchSpace
from tests.llm.corpora import (
    LONG_TEXT,
    ascii_words,
    make_documents_df,
    preserves_other_columns,
    generate_text,
)


def tokenize(text):
    return [*ascii_words(text), END]


def test_exchange_recovers_true_classes_with_non_decreasing_likelihood():
    rng = np.random.default_rng(1)
    true_classes = rng.permutation(30).reshape(3, 10) + 1
    sequence = np.array(
        [[0, *(rng.choice(members) for members in true_classes)] for _ in range(2000)]
    ).ravel()
    bigram_counts = np.zeros((31, 31))
    np.add.at(bigram_counts, (np.roll(sequence, 1), sequence), 1)

    def log_likelihood(assignments):
        class_bigrams = count_class_bigrams(bigram_counts, assignments, 4)
        class_counts = np.maximum(class_bigrams.sum(axis=1), 1)
        return (
            class_bigrams
            * np.log(
                np.maximum(class_bigrams, 1) / np.outer(class_counts, class_counts)
            )
        ).sum()

    history = [exchange_classes(bigram_counts, 4, sweeps) for sweeps in range(5)]
    assert all(
        current >= previous
        for previous, current in pairwise(map(log_likelihood, history))
    )
    assert sorted(tuple(set(history[-1][members])) for members in true_classes) == [
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("listed_words", [2, 1000])
def test_scores_combine_transition_and_emission_probabilities(spark, listed_words):
    train_texts = [
        None,
        "",
        "Twice É",
        "Twice É",
        "x" * 500,
        *(generate_text(i % 20, i) for i in range(40)),
    ]
    model = train_class_model(
        make_documents_df(spark, enumerate(train_texts)),
        classes=5,
        frequent_words=6,
        ending_groups=8,
        listed_words=listed_words,
    )
    rows = [
        *enumerate(train_texts),
        (None, "unseen the words"),
        (1, "the"),
        (1, "the"),
        (99, LONG_TEXT),
    ]
    all_tokens = sorted({token for _, text in rows for token in tokenize(text)})
    class_of = dict(
        zip(
            all_tokens,
            model.scorer.class_of[model.scorer.units.of(pa.array(all_tokens))].tolist(),
        )
    )
    class_of |= dict(model.vocabulary.select("token", "class").collect())
    token_counts = Counter(token for text in train_texts for token in tokenize(text))
    class_counts = Counter(map(class_of.get, token_counts.elements()))
    class_vocab_sizes = Counter(map(class_of.get, token_counts))
    class_bigrams = Counter(
        pair
        for text in train_texts
        for pair in pairwise(map(class_of.get, [END, *tokenize(text)]))
    )

    def bigram_probability(prev_token, token):
        src, dst = class_of[prev_token], class_of[token]
        transition = (
            class_bigrams[src, dst]
            + 2.5 * (class_counts[dst] + 1) / (token_counts.total() + 5)
        ) / (class_counts[src] + 2.5)
        return transition * (
            1
            if token == END
            else (token_counts[token] + 0.5)
            / (class_counts[dst] + 0.5 * (class_vocab_sizes[dst] + 1))
        )

    oov_by_class = {
        class_of[token]: token for token in all_tokens if token not in token_counts
    }
    assert sum(
        bigram_probability("the", token)
        for token in [*token_counts, *oov_by_class.values()]
    ) == pytest.approx(1, abs=0.01)
    docs = make_documents_df(spark, rows).withColumns(
        {"copy": F.col("text"), "score": F.lit("mine")}
    )
    scored = score_documents(docs, model).collect()
    assert len(scored) == len(rows) and preserves_other_columns(scored)
    for row in scored:
        expected = sum(
            math.log10(bigram_probability(*pair))
            for pair in pairwise([END, *tokenize(row.copy)])
        )
        assert (row.score, row.perplexity) == pytest.approx(
            (expected, 10 ** (-expected / row.n_tokens))
        )


def test_assigns_each_rare_word_to_its_maximum_likelihood_class(spark):
    rng = np.random.default_rng(2)
    texts = [
        " ".join(f"w{word_id}" for word_id in rng.zipf(1.3, 30) % 60) for _ in range(40)
    ]
    model = train_class_model(
        make_documents_df(spark, enumerate(texts)),
        classes=6,
        frequent_words=3,
        ending_groups=4,
    )
    tokens, _, final_classes = zip(*model.vocabulary.collect())
    sequence = np.array(
        [tokens.index(token) for text in texts for token in tokenize(text)]
    )
    bigram_counts = np.zeros((len(tokens), len(tokens)))
    np.add.at(bigram_counts, (np.roll(sequence, 1), sequence), 1)
    unit_ids = model.scorer.units.of(pa.array(tokens))
    initial_classes = model.scorer.class_of[unit_ids]

    def log_likelihood(word_id, class_id):
        class_bigrams = count_class_bigrams(
            bigram_counts,
            np.where(np.arange(len(tokens)) == word_id, class_id, initial_classes),
            6,
        )
        class_counts = np.maximum(class_bigrams.sum(axis=1), 1)
        return (
            class_bigrams
            * np.log(
                np.maximum(class_bigrams, 1) / np.outer(class_counts, class_counts)
            )
        ).sum()

    assert (initial_classes != final_classes).any() and (
        initial_classes == final_classes
    )[unit_ids < 4].all()
    for word_id in np.flatnonzero(unit_ids >= 4):
        assert (
            log_likelihood(word_id, final_classes[word_id])
            >= max(log_likelihood(word_id, class_id) for class_id in range(1, 6)) - 1e-8
        )


def test_sample_corpus_counts_are_exact_and_model_beats_unigram_baseline(
    spark, sample_dir, sample_texts
):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in sample_texts
    }
    token_counts = Counter(
        token
        for doc_id, text in sample_texts.items()
        if not held_out[doc_id]
        for token in tokenize(text)
    )
    total_tokens = token_counts.total()
    scored = class_model_scores(spark, sample_dir).collect()
    assert len(scored) == len(sample_texts)
    for row in scored:
        counts = [token_counts[token] for token in tokenize(sample_texts[row.doc_id])]
        assert row[1:5] == (
            held_out[row.doc_id],
            len(counts),
            sum(map(bool, counts)),
            total_tokens,
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((n + 1) / (total_tokens + len(token_counts) + 1))
                for n in counts
            )
        )
    assert np.mean([row.score > row.base_score for row in scored if row.held_out]) > 0.9


def test_counts_bigrams_without_allocating_dense_matrix():
    indexer = UnitIndexer(pa.array([END, "a", "b"]), 3069)
    batch = pa.record_batch({"text": ["a b a b", ""]})
    tracemalloc.start()
    try:
        (counts_batch,) = indexer.count_pairs(iter([batch]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    bigram_counts = {
        divmod(row["cell"], len(indexer)): row["uses"]
        for row in counts_batch.to_pylist()
    }
    assert (
        bigram_counts == {(0, 0): 1, (0, 1): 1, (1, 2): 2, (2, 1): 1, (2, 0): 1}
        and peak_bytes < 1 << 20
    )


def test_training_reads_large_partition_in_small_batches(spark, monkeypatch):
    def count_with_size_limit(batches):
        for batch in batches:
            if batch.nbytes > 5 << 20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from original_count_tokens(iter([batch]))

    original_count_tokens = class_ngrams._count_tokens
    original_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING)
    monkeypatch.setattr(class_ngrams, "_count_tokens", count_with_size_limit)
    docs = spark.range(0, 1200, 1, 1).selectExpr(
        "repeat(lpad(id, 99, 'w') || ' ', 100) AS text"
    )
    model = train_class_model(docs, classes=4, frequent_words=6, ending_groups=8)
    assert (model.train_tokens, model.vocabulary_size) == (1200 * 101, 1201)
    assert spark.conf.get(BATCH_BYTES_SETTING) == original_batch_bytes


def test_disk_usage_after_training_is_below_five_percent_of_text_size(spark, disk_use):
    words_expr = "transform(sequence(1, 200), place -> lpad(pmod(xxhash64(id, place), 1000), 9, 'w'))"
    docs = spark.range(0, 2000, 1, 8).selectExpr(
        f"array_join({words_expr}, ' ') AS text"
    )
    model = train_class_model(
        docs, classes=8, frequent_words=200, ending_groups=8, listed_words=2
    )
    with ScratchSpace(spark) as scratch:
        scratch.store(spark.range(1))
    assert model.vocabulary.count() == 1001 and disk_use[-1] < 2000 * 200 * 10 / 20


def test_empty_input(spark):
    model = train_class_model(make_documents_df(spark, []))
    assert (
        model.train_tokens,
        score_documents(make_documents_df(spark, []), model).collect(),
    ) == (0, [])
    row = score_documents(make_documents_df(spark, [(1, "a b")]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0
