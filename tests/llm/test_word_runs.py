"""Buckets by runs of words. All lines are made up for the tests."""

from collections import defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from changetide.llm import word_runs
from changetide.llm.frames import word_hashes
from changetide.llm.likeness import EditSimilarity
from changetide.workspace import (
    SHUFFLE_CLEANUP_SETTING,
    ScratchSpace,
    input_sized_tasks,
    eager_shuffle_cleanup,
)
from tests.llm.corpora import replace_words, generate_text
from tests.llm.test_fuzzy_lines import edit_distance
from tests.support import make_df, settings


def get_buckets(spark, texts):
    words_df = make_df(spark, "id bigint, text string", enumerate(texts)).select(
        "id", word_hashes("text").alias("words")
    )
    lines_df = words_df.select(
        "id",
        F.size("words").alias("size"),
        word_runs.word_codes("words").alias("codes"),
    )
    buckets = defaultdict(set)
    with ScratchSpace(spark) as scratch:
        for row in word_runs.build_shingle_buckets(
            scratch.store(lines_df), EditSimilarity(0.8), scratch
        ).collect():
            buckets[row.id].add(row.bucket)
    return buckets


def test_all_similar_line_pairs_share_a_bucket_across_slices(spark, sliced):
    rng = Random(3)
    lines = [rng.choices("abc", k=rng.randrange(3, 12)) for _ in range(200)]
    lines += [
        f"day{i} {generate_text('template', 8)} visit{i}".split() for i in range(60)
    ]
    for size in range(4, 26):
        words = generate_text(size, size).split()
        with_substitutions = [
            f"x{size}" if index % 5 == 4 else word for index, word in enumerate(words)
        ]
        with_insertions = [
            token
            for index, word in enumerate(words)
            for token in [f"y{size}"] * (index % 4 == 3) + [word]
        ]
        lines += [words, with_substitutions, with_insertions]
    buckets = get_buckets(spark, map(" ".join, lines))
    similar_pair_count = 0
    for (first_id, first), (second_id, second) in combinations(enumerate(lines), 2):
        max_edits = max(len(first), len(second)) // 5
        if (
            max_edits
            and len(set(first) - set(second)) <= max_edits
            and edit_distance(first, second) <= max_edits
        ):
            similar_pair_count += 1
            assert buckets[first_id] & buckets[second_id], (first, second)
    assert similar_pair_count > 1800


def test_near_duplicates_share_one_bucket_and_unrelated_lines_have_none(spark):
    buckets = get_buckets(
        spark,
        [
            generate_text(0, 300),
            replace_words(generate_text(0, 300), 0, 3),
            generate_text(1, 300),
            generate_text(2, 300),
        ],
    )
    assert (
        buckets.keys() == {0, 1} and buckets[0] == buckets[1] and len(buckets[0]) == 1
    )


def test_near_duplicates_share_a_bucket_regardless_of_array_size(
    spark, sliced, monkeypatch
):
    monkeypatch.setattr(word_runs, "_RUNS_IN_ARRAY", 100)
    texts = [generate_text(size, size) for size in (*range(5, 60), 500)]
    buckets = get_buckets(
        spark,
        [
            *texts,
            *(replace_words(text, text, len(text.split()) // 5) for text in texts),
            "too short",
        ],
    )
    assert buckets.keys() == set(range(2 * len(texts)))
    assert all(
        buckets[line_id] & buckets[line_id + len(texts)]
        for line_id in range(len(texts))
    )


def test_shuffle_size_is_under_ten_bytes_per_shingle(spark, sliced, disk_use):
    assert not get_buckets(spark, [generate_text(seed, 200) for seed in range(2000)])
    # Allow two extra bytes per word for its stored code.
    assert disk_use[-1] < (10 + 2) * 2000 * 200


def test_counts_shared_shingles_exactly_without_window_function(spark):
    sizes = [1, 2, 3, 4, 5, 16, 17, 4**7, 4**7 + 1]
    rows = [
        (line_id, (size - 10) << 20, None) for size in sizes for line_id in range(size)
    ]
    rows += [(3, 99 << 20, None)] * 6 + [
        (line_id, 98 << 20, 10**6) for line_id in range(7)
    ]
    shared_df = word_runs._shared_shingles(
        make_df(spark, "number long, run long, estimate long", rows), 5, 15
    )
    actual = (
        shared_df.groupBy("run", "uses")
        .agg(F.sort_array(F.collect_list("number")))
        .collect()
    )
    expected = [
        *((size, list(range(size))) for size in sizes[1:]),
        (10**6, list(range(7))),
    ]
    assert sorted(row[1:] for row in actual) == expected
    assert "Window" not in shared_df._jdf.queryExecution().optimizedPlan().toString()


def test_bucketing_preserves_session_config(spark):
    custom_conf = {
        "spark.sql.files.maxPartitionBytes": "1g",
        "spark.sql.files.maxRecordsPerFile": "0",
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "7",
        "spark.sql.codegen.wholeStage": "false",
    }
    with settings(spark, custom_conf):
        assert get_buckets(
            spark, [generate_text(0, 30), replace_words(generate_text(0, 30), 0, 1)]
        ).keys() == {0, 1}
        assert {name: spark.conf.get(name) for name in custom_conf} == custom_conf


def test_input_sized_tasks_scales_partition_count_and_restores_config(spark):
    def count_partitions(num_rows):
        return (
            spark.range(num_rows)
            .select(F.xxhash64("id").alias("hash"))
            .repartition("hash")
            .rdd.getNumPartitions()
        )

    with settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m"}
    ), input_sized_tasks(spark):
        assert count_partitions(300_000) == 1 and count_partitions(3_000_000) == 8
    assert spark.conf.get("spark.sql.files.minPartitionNum") is None
    assert (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.parallelismFirst")
        == "true"
    )


def test_restores_shuffle_cleanup_setting_after_failure(spark):
    with pytest.raises(KeyError), eager_shuffle_cleanup(spark):
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
        raise KeyError
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
