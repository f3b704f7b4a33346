"""Test spot signatures against a pure-Python reference implementation."""

import pytest
from pyspark.sql import functions as F

from changetide.llm.spot_signatures import (
    SpotSigs,
    matching_groups,
    pruned_jaccard,
    with_fingerprints,
)
from tests.llm.corpora import (
    LONG_TEXT,
    make_documents_df,
    replace_words,
    jaccard_reaches,
    preserves_other_columns,
    brute_force_components,
    plain_words,
    generate_text,
)
from tests.support import row_multiset, make_df


def plain_signatures(text, spots=SpotSigs()):
    words = plain_words(text)
    anchors = set(spots.anchors)
    signatures = set()
    content_index = 0
    content_words = [word for word in words if word not in anchors]
    for index, word in enumerate(words):
        content_index += word not in anchors
        if word in anchors or anchors.isdisjoint(
            words[max(index - spots.gap, 0) : index]
        ):
            next_words = content_words[
                content_index : content_index + spots.chain * spots.distance
            ]
            signatures.add((word, *next_words[spots.distance - 1 :: spots.distance]))
    return signatures


@pytest.mark.parametrize(
    "spots", [SpotSigs(), SpotSigs(anchors=("the", "is"), chain=3, distance=2, gap=4)]
)
def test_signature_jaccard_similarity_matches_reference(spark, spots):
    text = generate_text(1, 300)
    table = " | ".join(f"cell{i}" for i in range(50))
    pairs = [(text, replace_words(text, 0, edits)) for edits in (0, 1, 30, 200)]
    pairs += [
        (table, f"{table} the end"),
        ("The cat; of the HAT", "the cat of the hat."),
        ("the", "the end"),
    ]
    pairs += [(LONG_TEXT, LONG_TEXT[:-1000] + text)]
    first = spots.signatures("first")
    second = spots.signatures("second")
    signatures_df = make_df(spark, "first string, second string", pairs).select(
        first.alias("a"), second.alias("b")
    )
    signature_sets = [
        (plain_signatures(a, spots), plain_signatures(b, spots)) for a, b in pairs
    ]
    expected = [(len(a), len(a & b) / len(a | b)) for a, b in signature_sets]
    assert row_multiset(
        signatures_df.select(F.size("a"), pruned_jaccard(F.col("a"), F.col("b")))
    ) == row_multiset(expected)


def test_prunes_only_pairs_below_threshold(spark):
    pairs_df = spark.range(200 * 200).selectExpr(
        "sequence(0, id % 200) AS a", "sequence(0, id div 200) AS b"
    )
    exact = F.least(F.size("a"), F.size("b")) / F.greatest(F.size("a"), F.size("b"))
    scores_df = pairs_df.select(
        exact.alias("exact"),
        pruned_jaccard(F.col("a"), F.col("b"), 0.5).alias("pruned"),
    )
    assert (
        scores_df.filter("pruned <> exact AND (pruned > 0 OR exact >= 0.5)").count()
        == 0
    )
    assert scores_df.filter("pruned = 0").count() > 10_000


def test_fingerprints_handle_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "word"),
        (4, "word"),
        (4, "word"),
        (5, "другое"),
    ]
    fingerprints_df = with_fingerprints(
        make_documents_df(spark, rows).withColumn("fingerprint", F.lit(0))
    )
    result = fingerprints_df.withColumn(
        "likeness", pruned_jaccard(F.col("signatures"), F.col("signatures"))
    ).collect()
    fingerprints = {row.doc_id: row.fingerprint for row in result}
    assert (
        fingerprints[1]
        == fingerprints[2]
        == fingerprints[3]
        == ""
        != fingerprints[None]
        == fingerprints[4]
        != fingerprints[5]
    )
    assert [row.likeness for row in result] == [1] * 7 and preserves_other_columns(
        result
    )


def test_matching_finds_every_pair_over_the_threshold(spark):
    texts = [
        None,
        "",
        *(
            replace_words(generate_text("copied", 150), seed, seed % 25)
            for seed in range(80)
        ),
    ]
    texts += [
        generate_text("growing", word_count)
        for word_count in (40, 50, 65, 85, 110, 300)
    ]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(seed, 60)}"
        for seed in range(60)
    ]
    signatures = dict(enumerate(map(plain_signatures, texts)))
    component_ids = brute_force_components(
        signatures, lambda a, b: jaccard_reaches(a, b, 70)
    )
    groups_df = matching_groups(
        make_documents_df(spark, [*enumerate(texts), (None, texts[2])]), threshold=0.7
    )
    assert row_multiset(groups_df) == row_multiset(
        [
            *((key, len(signatures[key]), component_ids[key]) for key in signatures),
            (None, len(signatures[2]), 2),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        with_fingerprints(make_documents_df(spark, [])).collect()
        == matching_groups(make_documents_df(spark, [])).collect()
        == []
    )
