"""Test MinHash near-duplicate clustering against brute-force pairwise comparison."""

import pytest
from pyspark.sql import functions as F

from changetide.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    near_duplicate_groups,
    sketch_column,
)
from changetide.llm.queries import near_duplicates
from tests.llm.corpora import (
    LONG_TEXT,
    NO_BROADCASTS,
    ascii_words,
    make_documents_df,
    replace_words,
    jaccard_reaches,
    preserves_other_columns,
    brute_force_components,
    generate_text,
    shingles,
)
from tests.support import row_multiset, make_df, settings


def brute_force_clusters(texts, width):
    shingle_sets = {
        doc_id: shingles(ascii_words(text), width) for doc_id, text in texts.items()
    }
    cluster_ids = brute_force_components(shingle_sets, jaccard_reaches)
    return row_multiset(
        [
            (
                doc_id,
                len(shingle_sets[doc_id]),
                cluster_ids[doc_id],
                cluster_ids[doc_id] == doc_id,
            )
            for doc_id in shingle_sets
        ]
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    assert row_multiset(near_duplicates(spark, sample_dir)) == brute_force_clusters(
        sample_texts, 2
    )


def test_transitive_matches_borderline_pairs_large_clusters_and_edge_cases(spark):
    def make_range_text(start, end):
        return " ".join(f"n{i}" for i in range(start, end))

    texts = [
        None,
        None,
        "",
        " \t\n",
        "One",
        "one\x0b",
        "É",
        "é",
        "a b",
        "a b",
        "a a a a",
        "a a",
    ]
    texts += [
        make_range_text(0, 101),
        make_range_text(0, 81),
        make_range_text(500, 601),
        make_range_text(500, 580),
    ]
    texts += [make_range_text(1000 + 8 * step, 1100 + 8 * step) for step in range(12)]
    texts += [
        replace_words(generate_text("copied", 120), seed, seed % 9)
        for seed in range(200)
    ]
    texts += [
        f"{generate_text('passage', 80)} {generate_text(seed, 25)}"
        for seed in range(100)
    ]
    texts += [LONG_TEXT, replace_words(LONG_TEXT, 0, 50), LONG_TEXT[:900_000]]
    with settings(spark, NO_BROADCASTS):
        actual = row_multiset(
            near_duplicate_groups(
                make_documents_df(spark, enumerate(texts)), MinHash(shingle_words=2)
            )
        )
    assert actual == brute_force_clusters(dict(enumerate(texts)), 2)


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 200) for seed in "abc")
    rows = [
        (None, text_a),
        (9, replace_words(text_a, 0, 1)),
        (4, text_b),
        (4, text_b),
        (4, text_c),
        (5, None),
        (None, "alone"),
    ]
    docs = make_documents_df(spark, rows)
    result = drop_near_duplicates(docs).collect()
    assert row_multiset([row[:2] for row in result]) == row_multiset(
        [rows[1], *rows[3:]]
    )
    assert preserves_other_columns(result) and list(result[0].asDict()) == docs.columns


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_jaccard_estimate_corrects_for_random_collisions(spark, bits):
    minhash = MinHash(shingle_words=1, permutations=1024, bits=bits)
    texts = [
        (start, " ".join(map(str, range(start, start + 600))))
        for start in (0, 60, 200, 600)
    ]
    sketches = dict(
        make_documents_df(spark, texts)
        .select("doc_id", sketch_column(minhash).sketch)
        .collect()
    )
    pairs_df = make_df(
        spark,
        "a array<bigint>, b array<bigint>",
        [(sketches[0], sketches[start]) for start, _ in texts],
    )
    estimates = [
        row[0]
        for row in pairs_df.select(minhash.estimate(F.col("a"), F.col("b"))).collect()
    ]
    assert len(sketches[0]) == 16 * bits and estimates == pytest.approx(
        [1, 540 / 660, 0.5, 0], abs=0.09
    )


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
