"""Test fuzzy line deduplication."""

from random import Random

import pytest
from pyspark.sql import functions as F

from changetide.llm.fuzzy_lines import deduplicate_lines, with_simhash
from changetide.llm.grouping import LARGE_BUCKET_THRESHOLD, similar_groups
from changetide.llm.queries import deduplicated_lines
from tests.llm.corpora import (
    LONG_TEXT,
    NO_BROADCASTS,
    make_documents_df,
    replace_words,
    preserves_other_columns,
    brute_force_components,
    plain_words,
    generate_text,
)
from tests.support import row_multiset, make_df, settings


@pytest.mark.parametrize("block_bits", [16, 40])
def test_simhash_blocks_match_bitwise_majority(spark, block_bits):
    rng = Random(1)
    bits = [8 * byte + bit for byte in range(8) for bit in range(block_bits // 8)]
    lines = [
        [rng.randrange(-(2**63), 2**63) for _ in range(size)]
        for size in (0, 1, 2, 9, 500, 520, 5000)
    ]
    lines += [
        [-1 - (i << 7 & 0x80) - (i >> 1 << 14) for i in range(size)]
        for size in (127, 128)
    ]

    def compute_block(hashes, block_index):
        block_hashes = {
            word_hash for word_hash in hashes if (word_hash >> 62) + 2 == block_index
        }
        return sum(
            1 << bit
            for bit in bits
            if 2 * sum(word_hash >> bit & 1 for word_hash in block_hashes)
            > len(block_hashes)
        )

    hashes_df = make_df(
        spark, "words array<bigint>", [(line + line[:3],) for line in lines]
    )
    actual = [row.blocks for row in with_simhash(hashes_df, block_bits).collect()]
    assert actual == [
        [compute_block(line, block_index) for block_index in range(4)] for line in lines
    ]


def test_keeps_first_line_of_each_connected_component(spark):
    rng = Random(2)
    chains = [[generate_text(i, 5 + 3 * i)] for i in range(40)]
    for chain in chains:
        for step in range(rng.randrange(8)):
            chain.append(replace_words(chain[-1], (chain[0], step), 1))
    chains.append(
        [
            generate_text("hot", 30),
            *(replace_words(generate_text("hot", 30), seed, 1) for seed in range(300)),
        ]
    )
    lines = [
        (group_id, line) for group_id, chain in enumerate(chains) for line in chain
    ]
    lines += [
        (group_id, f"  {line.upper().replace(' ', ', ')}!")
        for group_id, line in lines[::7]
    ]
    # Reordered words have the same SimHash but fail the edit similarity check.
    lines += [
        (-group_id, " ".join(reversed(chains[group_id][0].split())))
        for group_id in range(5, 15)
    ]
    rng.shuffle(lines)
    rows, expected, seen_groups = [], [], set()
    for start in range(0, len(lines), 6):
        doc_lines, retained_lines = lines[start : start + 6], []
        for group_id, line in doc_lines:
            retained_lines += [] if group_id in seen_groups else [line]
            seen_groups.add(group_id)
        rows.append((start, "\n".join(line for _, line in doc_lines)))
        expected.append(
            (
                start,
                "\n".join(retained_lines),
                len(doc_lines),
                len(doc_lines) - len(retained_lines),
            )
        )
    with settings(spark, NO_BROADCASTS):
        result = deduplicate_lines(make_documents_df(spark, rows))
        assert row_multiset(
            result.select("doc_id", "text", "n_lines", "n_removed")
        ) == row_multiset(expected)


def test_detects_near_duplicate_with_single_edit_at_any_position(spark):
    rows = []
    for size in (5, 6, 9, 16, 40):
        for position in range(size):
            for num_deleted, inserted in ((1, ["new"]), (0, ["new"]), (1, [])):
                words = [f"w{len(rows)}x{i}" for i in range(size)]
                rows.append(
                    (
                        len(rows),
                        " ".join(
                            [
                                *words,
                                "\n",
                                *words[:position],
                                *inserted,
                                *words[position + num_deleted :],
                            ]
                        ),
                    )
                )
    assert row_multiset(
        deduplicate_lines(make_documents_df(spark, rows)).select("n_lines", "n_removed")
    ) == {(2, 1): len(rows)}


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("percent", [80, 50])
def test_groups_match_brute_force(spark, percent):
    rng, lines = Random(percent), []
    for size in (*range(1, 17), 20, 40, 147):
        max_edits = size * (100 - percent) // 100
        for num_edits in (max_edits, max_edits + 1, size * (100 - percent) // percent):
            for edit_types in ([(1, 1)], [(0, 1)], [(1, 0)], [(1, 1), (0, 1), (1, 0)]):
                words = generate_text(len(lines), size).split()
                lines.append(list(words))
                # Evenly spaced edits leave the fewest n-grams intact.
                for step in reversed(range(num_edits)):
                    position, (num_deleted, num_inserted) = (2 * step + 1) * size // (
                        2 * num_edits
                    ), rng.choice(edit_types)
                    words[position : position + num_deleted] = [
                        f"x{len(lines)}x{step}"
                    ] * num_inserted
                lines.append(words)
    lines += [rng.choices("abc", k=rng.randrange(3, 12)) for _ in range(80)]

    def is_similar(left, right):
        max_edits = max(len(left), len(right)) * (100 - percent) // 100
        lower_bound = max(len(set(left) - set(right)), len(set(right) - set(left)))
        return (
            bool(left)
            and lower_bound <= max_edits
            and edit_distance(left, right) <= max_edits
        )

    expected = set(brute_force_components(dict(enumerate(lines)), is_similar).values())
    result = deduplicate_lines(
        make_documents_df(spark, enumerate(map(" ".join, lines))), percent / 100
    )
    assert {row.doc_id for row in result.collect() if not row.n_removed} == expected


def test_deduplicates_short_templates_with_varying_prefix_and_suffix(spark):
    lines = [
        f"day{i} {generate_text(size, size - 2)} visit{i}"
        for size in (10, 12, 14)
        for i in range(300)
    ]
    result = deduplicate_lines(
        make_documents_df(spark, enumerate(lines)), drop_emptied=True
    )
    assert sorted(row.doc_id for row in result.collect()) == [0, 300, 600]


def test_deduplicates_short_lines_without_oversized_buckets(spark, monkeypatch):
    def record_bucket_sizes(members, *args):
        bucket_sizes.extend(
            row["count"] for row in members.groupBy("bucket").count().collect()
        )
        return similar_groups(members, *args)

    bucket_sizes = []
    lines = [" ".join(f"w{i}x{position}" for position in range(5)) for i in range(1000)]
    monkeypatch.setattr(
        "changetide.llm.fuzzy_lines.similar_groups", record_bucket_sizes
    )
    docs = make_documents_df(
        spark, enumerate(f"{line}\n{replace_words(line, line, 1)}" for line in lines)
    )
    assert row_multiset(
        deduplicate_lines(docs).select("doc_id", "text")
    ) == row_multiset(list(enumerate(lines)))
    assert max(bucket_sizes) <= LARGE_BUCKET_THRESHOLD


def test_length_filter_prunes_candidates_before_comparison(spark, monkeypatch):
    def record_candidate_count(members, *args):
        candidate_counts.append(members.select("id").distinct().count())
        return similar_groups(members, *args)

    size_pairs = [(40, 50), (40, 51), (40, 100)]
    candidate_counts = []
    lines = [
        generate_text(seed, size)
        for seed, pair in enumerate(size_pairs)
        for size in pair
    ]
    monkeypatch.setattr(
        "changetide.llm.fuzzy_lines.similar_groups", record_candidate_count
    )
    result = deduplicate_lines(make_documents_df(spark, enumerate(lines)))
    assert [row.doc_id for row in result.collect() if row.n_removed] == [
        1
    ] and candidate_counts == [2]


def test_small_candidate_set_uses_single_partition(spark, monkeypatch):
    def record_partition_count(members, *args):
        partition_counts.append(members.rdd.getNumPartitions())
        return similar_groups(members, *args)

    partition_counts = []
    lines = [generate_text(seed, 30) for seed in range(20)]
    monkeypatch.setattr(
        "changetide.llm.fuzzy_lines.similar_groups", record_partition_count
    )
    docs = make_documents_df(
        spark, enumerate(f"{line}\n{replace_words(line, line, 1)}" for line in lines)
    )
    with settings(spark, {"spark.sql.leafNodeDefaultParallelism": 64}):
        assert row_multiset(
            deduplicate_lines(docs).select("doc_id", "text")
        ) == row_multiset(list(enumerate(lines)))
    assert partition_counts == [1]


def test_edge_case_rows(spark):
    cases = [
        (None, "menu\nnobody's own", "nobody's own"),
        (1, None, None),
        (2, "", ""),
        (
            3,
            "Menu\n\n---\nmenu\n\n---\none two three four\n",
            "Menu\n\n---\n\n---\none two three four\n",
        ),
        (4, "one two three five\r\nMENU.", "one two three five\r"),
        (5, "twice", "twice"),
        (5, "twice", "twice"),
        (6, LONG_TEXT, LONG_TEXT),
        (7, f"own\n{LONG_TEXT}", "own"),
    ]
    docs = make_documents_df(
        spark, [*(case[:2] for case in cases), (8, "twice\n\nmenu")]
    ).withColumn("n_lines", F.lit("mine"))
    result = deduplicate_lines(docs, drop_emptied=True).collect()
    assert row_multiset([row[:2] for row in result]) == row_multiset(
        [(doc_id, text) for doc_id, _, text in cases]
    )
    assert preserves_other_columns(result) and sum(row.n_removed for row in result) == 4


def test_sample_corpus_retains_no_duplicates_and_drops_only_similar_lines(
    spark, sample_dir, sample_texts
):
    def tokenize_lines(texts):
        return [
            words
            for text in texts
            for line in text.split("\n")
            if (words := tuple(plain_words(line)))
        ]

    retained_lines = tokenize_lines(
        row.text for row in deduplicated_lines(spark, sample_dir).collect()
    )
    word_sets = {line: set(line) for line in tokenize_lines(sample_texts.values())}
    removed_lines = word_sets.keys() - set(retained_lines)
    assert removed_lines and len(retained_lines) == len(set(retained_lines))
    for line in removed_lines:
        assert (
            sum(
                5 * len(word_sets[line] - other) <= 1.25 * len(line)
                for other in word_sets.values()
            )
            > 1
        )


def test_empty_input(spark):
    assert deduplicate_lines(make_documents_df(spark, [])).collect() == []
