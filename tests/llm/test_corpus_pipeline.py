"""The pipeline's stages on a corpus with planted cases, all made up for the tests."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    LONG_TEXT,
    make_documents_df,
    replace_words,
    preserves_other_columns,
    generate_text,
)
from tests.support import row_multiset, make_df

ITEM = generate_text("item", 30)
BANNER = generate_text("banner", 12)
CONFLICTING_INPUT_COLUMNS = ["score", "lang_pred", "n_removed", "contaminated"]


def write_data_folder(spark, folder, rows):
    extra_columns = {
        "lang": F.when(~F.col("doc_id").isin(1, 23), "xx"),
        "n_chars": F.length("text").cast("long"),
    }
    docs = make_documents_df(spark, rows).withColumns(
        extra_columns | {name: F.lit("mine") for name in CONFLICTING_INPUT_COLUMNS}
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    make_df(spark, "item_id bigint, text string", [(1, ITEM)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def stage_tables(spark, tmp_path_factory):
    """Run the pipeline and return the input rows of each stage, followed by the final output."""
    rows = [(doc_id, f"{BANNER}\n{generate_text(doc_id, 100)}") for doc_id in range(20)]
    rows += [(20, None), (21, ""), (22, "1234 ..."), (23, "χψω")]
    rows += [(24, rows[3][1]), (25, replace_words(generate_text(4, 100), 0, 1))]
    rows += [
        (26, generate_text(5, 100).replace(" of ", "\nof ")),
        rows[6],
        (27, f"{generate_text(27, 300)} {ITEM}"),
    ]
    rows += [(28, LONG_TEXT), (None, generate_text("unnumbered", 100))]
    stage_inputs = []

    def capture_input(stage):
        def wrapper(session, docs, sf_dir):
            stage_inputs.append(docs.collect())
            return stage(session, docs, sf_dir)

        return wrapper

    with mock.patch.object(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(f)) for name, f in corpus_pipeline.STAGES],
    ):
        result = corpus_pipeline.run(
            spark, write_data_folder(spark, tmp_path_factory.mktemp("corpus"), rows)
        )
    return [*stage_inputs, result.collect()]


@pytest.mark.parametrize(
    "stage, dropped",
    [(0, [20, 21, 22, 23]), (1, [24, 25]), (2, [6, 26]), (3, [27]), (4, [])],
)
def test_each_stage_drops_only_expected_documents(stage_tables, stage, dropped):
    input_ids, output_ids = (
        row_multiset([(row.doc_id,) for row in rows])
        for rows in stage_tables[stage : stage + 2]
    )
    assert input_ids == output_ids + row_multiset([(doc_id,) for doc_id in dropped])


def test_columns_pass_through_unchanged(stage_tables):
    for rows in stage_tables:
        assert preserves_other_columns(rows) and all(
            row[name] == "mine" for row in rows for name in CONFLICTING_INPUT_COLUMNS
        )
    for rows in stage_tables[1:-1]:
        assert list(rows[0].asDict()) == list(stage_tables[0][0].asDict())
        assert all(row.n_chars == len(row.text) for row in rows)


def test_encodes_text_after_line_deduplication(stage_tables, piece_library):
    encoded = {row.doc_id: row for row in stage_tables[-1]}
    assert encoded[0].ids == piece_library.encode(f"{BANNER}\n{generate_text(0, 100)}")
    assert encoded[1].ids == piece_library.encode(generate_text(1, 100))
    assert all(
        row.lossless and row.n_tokens == len(row.ids) for row in encoded.values()
    )


def test_line_deduplication_disk_usage_is_below_twice_text_size(
    spark, sliced, disk_use
):
    rows = [
        (doc_id, "\n".join(generate_text((doc_id, line), 60) for line in range(20)))
        for doc_id in range(500)
    ]
    docs = make_df(spark, "doc_id bigint, text string", rows).withColumn(
        "n_chars", F.length("text")
    )
    assert row_multiset(
        corpus_pipeline.remove_repeated_lines(spark, docs, "").select("doc_id", "text")
    ) == row_multiset(rows)
    assert 0 < max(disk_use) < 2 * sum(len(text) for _, text in rows)


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).collect()
        == []
    )
