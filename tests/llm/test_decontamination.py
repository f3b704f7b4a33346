"""Test benchmark contamination detection against a brute-force check of all document-item pairs."""

import pytest
from pyspark.sql import functions as F

from changetide.llm.decontamination import find_leaks, with_contamination
from changetide.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    LONG_TEXT,
    NO_BROADCASTS,
    make_documents_df,
    replace_words,
    preserves_other_columns,
    plain_words,
    generate_text,
    shingles,
)
from tests.support import row_multiset, make_df, settings, read_stored_rows


def brute_force_overlaps(docs, items):
    def extract_shingles(text):
        words = plain_words(text)
        return set().union(
            *(shingles(words, width) for width in widths if len(words) >= width)
        )

    shingled_items = [
        (item_id, shingles(words, 5))
        for item_id, text in set(items)
        if (words := plain_words(text))
    ]
    widths = {len(shingle) for _, item_set in shingled_items for shingle in item_set}
    shingled_docs = ((doc_id, extract_shingles(text)) for doc_id, text in set(docs))
    overlaps = (
        (doc_id, item_id, len(item_set & doc_set), len(item_set))
        for doc_id, doc_set in shingled_docs
        for item_id, item_set in shingled_items
    )
    return [
        (doc_id, item_id, overlap / size)
        for doc_id, item_id, overlap, size in overlaps
        if 5 * overlap >= 4 * size
    ]


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id bigint, text string", items).withColumn(
        "size", F.lit("mine")
    )


@pytest.mark.parametrize("screen_bits", [6, 26])
def test_finds_all_contained_items_in_every_size_partition(spark, screen_bits):
    items = [
        (length, generate_text(length, length))
        for length in (1, 4, 5, 6, 9, 14, 20, 21, 36, 37, 54, 200, 3000)
    ]
    items += [(None, generate_text("unnumbered", 30)), items[5], (-1, None), (-2, "")]
    texts = [
        None,
        "",
        f"{LONG_TEXT} {items[5][1]}",
        f"“{items[6][1].upper().replace(' ', ',  ')}”",
    ]
    for _, item_text in items[:-2]:
        words = item_text.split()
        prefixes = [
            " ".join(words[: len(words) * percent // 100])
            for percent in range(76, 101, 2)
        ]
        texts += [
            f"{generate_text(snippet, 40)} {snippet} {generate_text(0, 9)}"
            for snippet in [*prefixes, replace_words(item_text, 0, 1)]
        ]
    docs = [*enumerate(texts), (None, texts[3]), (3, texts[3])]
    with settings(spark, NO_BROADCASTS):
        actual = find_leaks(
            make_documents_df(spark, docs),
            make_benchmark_df(spark, items),
            screen_bits=screen_bits,
        )
    expected = brute_force_overlaps(docs, items)
    assert row_multiset(actual) == row_multiset(expected) and any(
        containment == 0.8 for *_, containment in expected
    )


def test_items_shorter_than_a_shingle_require_full_match(spark):
    items = [
        (1, "amber"),
        (2, "blue heron"),
        (3, "cold north wind"),
        (4, "dry old oak leaf"),
        (5, "?!"),
    ]
    rows = [
        (item_id, f"{generate_text(item_id, 20)} {text.upper()}, {generate_text(0, 9)}")
        for item_id, text in items
    ]
    rows += [
        (6, "Blue heron."),
        (7, "a blue heron"),
        (8, "heron blue"),
        (9, "dry old oak"),
        (10, "ambergris"),
    ]
    actual = find_leaks(make_documents_df(spark, rows), make_benchmark_df(spark, items))
    assert row_multiset(actual) == row_multiset(
        [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0), (4, 4, 1.0), (6, 2, 1.0), (7, 2, 1.0)]
    )


def test_flags_rows_independently_with_null_or_duplicate_ids(spark):
    items = [(item_id, generate_text(item_id, 20)) for item_id in (1, 2)]
    rows = [
        (1, f"{items[1][1]} {items[0][1]}"),
        (1, "clean"),
        (None, items[0][1]),
        (None, items[0][1]),
        (2, None),
    ]
    docs = make_documents_df(spark, rows).withColumn("contaminated", F.lit("mine"))
    result = with_contamination(docs, make_benchmark_df(spark, items)).collect()
    assert preserves_other_columns(result)
    assert row_multiset(
        [
            (row.doc_id, row.contaminated, row.item_ids, row.containment)
            for row in result
        ]
    ) == row_multiset(
        [
            (1, True, [1, 2], 1),
            (1, False, [], 0),
            (None, True, [1], 1),
            (None, True, [1], 1),
            (2, False, [], 0),
        ]
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    items = [
        (row["item_id"], row["text"])
        for row in read_stored_rows(sample_dir, "benchmark")
    ]
    leaks = brute_force_overlaps(sample_texts.items(), items)
    expected = {
        doc_id: sorted(
            item_id for leak_doc_id, item_id, _ in leaks if leak_doc_id == doc_id
        )
        for doc_id in sample_texts
    }
    actual = benchmark_contamination(spark, sample_dir).collect()
    assert leaks and {row.doc_id: row.item_ids for row in actual} == expected


def test_empty_tables(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        with_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        not with_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        )
        .first()
        .contaminated
    )
