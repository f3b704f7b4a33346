"""Test shard assignment against a global cumulative sum over all rows."""

import zlib

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from changetide.llm.queries import BALANCED_SHARDS_SQL, balanced_shards
from changetide.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import LONG_TEXT, make_documents_df, preserves_other_columns
from tests.support import row_multiset, settings

MANY_PARTITIONS = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 13,
}


def test_sample_corpus_shards_match_duckdb_and_are_balanced(
    spark, sample_dir, sample_texts
):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{sample_dir}/documents.parquet")
        )
        expected = connection.sql(BALANCED_SHARDS_SQL).fetchall()
    with settings(spark, MANY_PARTITIONS):
        rows = balanced_shards(spark, sample_dir).collect()
    assert row_multiset(
        [(row.doc_id, row.size, row.shard, row.slot) for row in rows]
    ) == row_multiset(expected)
    assert all(
        row.text_crc32 == zlib.crc32(sample_texts[row.doc_id].encode()) for row in rows
    )
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(16)
    ]
    assert max(abs(size - sum(shard_sizes) / 16) for size in shard_sizes) <= max(
        row.size for row in rows
    )


def test_splits_identical_rows_evenly_across_shards(spark):
    with settings(spark, MANY_PARTITIONS):
        assignments = row_multiset(
            assign_shards(make_documents_df(spark, [(7, "same")] * 1000), 4).select(
                "shard", "slot"
            )
        )
    assert assignments == row_multiset(
        [(shard, slot) for shard in range(4) for slot in range(250)]
    )


def test_edge_case_rows(spark):
    docs = make_documents_df(
        spark, [(None, "é"), (1, None), (2, ""), (3, LONG_TEXT), (2**63 - 1, "x")]
    )
    rows = assign_shards(
        docs.withColumns({"shard": F.lit("mine"), "size": F.lit("mine")}), 5
    ).collect()
    assert preserves_other_columns(rows)
    assert row_multiset(
        [(row.doc_id, row.size, row.shard, row.slot) for row in rows]
    ) == row_multiset(
        [
            (None, 3, 0, 0),
            (1, 1, 0, 1),
            (2, 1, 0, 2),
            (3, len(LONG_TEXT) + 1, 2, 0),
            (2**63 - 1, 2, 4, 0),
        ]
    )
    assert assign_shards(make_documents_df(spark, []), 5).collect() == []


def test_written_shards_preserve_document_order(spark, tmp_path):
    with settings(spark, MANY_PARTITIONS):
        write_shards(
            spark.range(300).selectExpr("id AS doc_id", "repeat('x', int(id)) AS text"),
            f"{tmp_path}/out",
            3,
        )
    files = sorted((tmp_path / "out").glob("shard=*/*.parquet"))
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == list(range(300))
