"""Language identification. The languages of the small corpus are made up for the tests."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from changetide.llm.frames import bounded_sample
from changetide.llm.language import CharNgramHasher, train_language_model, with_language
from changetide.llm.queries import predicted_languages
from tests.llm.corpora import make_documents_df, preserves_other_columns
from tests.support import row_multiset, make_df, read_stored_rows

SYLLABLES = {
    "one": ["ka", "lo", "mi", "tu"],
    "two": ["ak", "ol", "ist", "ur"],
    "три": ["жа", "бо", "ды", "фу"],
}


def generate_language_text(language, seed, num_words):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


def test_kernel_counts_shared_ngrams_independently_of_batch_contents():
    texts = ["Abracadabra!", "cadabra, abba", "", "ёж"]
    padded = [
        " " + text.lower().replace("!", " ").replace(",", " ") + "   " for text in texts
    ]
    ngrams = [
        {text[start : start + n] for start in range(len(text) - 3) for n in (1, 2, 3)}
        for text in padded
    ]
    features = np.vstack(
        list(CharNgramHasher(longest=3, bits=20).presence(pa.array(texts)))
    ).astype(int)
    assert (features @ features.T).tolist() == [
        [len(a & b) for b in ngrams] for a in ngrams
    ]


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(sample_dir, "documents")
    }
    rows = predicted_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_edge_case_rows_and_rare_language(spark):
    class_sizes = {"one": 300, "two": 40, "три": 3}
    train_rows = [
        (lang, generate_language_text(lang, seed, 3 + seed % 40))
        for lang, size in class_sizes.items()
        for seed in range(size)
    ]
    train_rows += [
        (None, "unlabelled"),
        ("none", None),
        ("digits", "123"),
        *[train_rows[0]] * 500,
    ]
    model = train_language_model(
        make_df(spark, "lang string, text string", train_rows),
        examples=90,
        landmarks=30,
    )
    assert model.languages == tuple(class_sizes)
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 + 3", "und"),
        *((generate_language_text(lang, -9, 8).upper(), lang) for lang in class_sizes),
    ]
    cases += [cases[-1], ("1 " * 500_000 + generate_language_text("two", 1, 30), "two")]
    docs = make_documents_df(
        spark, [*((None, text) for text, _ in cases), (1, "χψω")]
    ).withColumn("score", F.lit("mine"))
    rows = with_language(docs, model).collect()
    assert row_multiset(
        [(row.text, row.lang_pred) for row in rows if row.doc_id is None]
    ) == row_multiset(cases)
    assert preserves_other_columns(rows) and all(
        (row.score == 0) == (row.lang_pred == "und") for row in rows
    )
    assert all(
        (0.5 < row.score <= 1) == (row.doc_id is None) for row in rows if row.score
    )


def test_samples_are_bounded_per_class_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr("id", "if(id < 4, 'rare', 'common') AS kind")
    samples = [
        row_multiset(
            bounded_sample(df.repartition(num_partitions), ["id"], 100, by="kind")
        )
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and row_multiset(
        [row[1:2] for row in samples[0]]
    ) == {("rare",): 4, ("common",): 50}
    with pytest.raises(ValueError, match="cannot hold"):
        bounded_sample(df, ["id"], 100, by="id")


def test_empty_training_set(spark):
    model = train_language_model(make_df(spark, "lang string, text string", []))
    assert with_language(make_documents_df(spark, []), model).collect() == []
    assert (
        with_language(make_documents_df(spark, [(1, "text")]), model).first().lang_pred
        == "und"
    )
