"""Encoding and decoding against the sentencepiece library. The corrupted texts are made up for the tests."""

from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changetide.llm.queries import token_round_trip
from changetide.llm.sentence_pieces import decode_documents, encode_documents
from tests.llm.corpora import LONG_TEXT, make_documents_df, preserves_other_columns
from tests.support import row_multiset, make_df

FRAGMENTS = [
    " ",
    "  ",
    " " * 15,
    "▁",
    "\n",
    "\r",
    "\x00",
    "a",
    "the",
    "ing",
    "=",
    "--",
    "é",
    "梦",
    "🧿",
    "<s>",
    "<0x41>",
]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_batch_encoding_and_decoding_match_sentencepiece(
    piece_model, piece_library, texts
):
    encoded = piece_model.encode(pa.array(["skipped", *texts])[1:])
    assert encoded.to_pylist() == piece_library.encode(texts)
    assert piece_model.decode(encoded).to_pylist() == [
        piece_library.decode(ids) for ids in encoded.to_pylist()
    ]


def test_long_runs_and_merge_ties_match_sentencepiece(piece_model, piece_library):
    rng = Random(1)
    texts = [
        f"{fragment * count}x"
        for fragment in (" ", "a", "=", "ab", "梦")
        for count in (*range(40), 255, 258, 20_000)
    ]
    texts += [
        "".join(rng.choices("etaoinshr", k=length)) for length in (250, 300, 30_000)
    ]
    assert piece_model.encode(pa.array(texts)).to_pylist() == piece_library.encode(
        texts
    )


def test_decodes_arbitrary_sequences_and_rejects_out_of_range_ids(
    piece_model, piece_library
):
    rng = Random(2)
    sequences = [
        [rng.randrange(3, 500) for _ in range(rng.randrange(1, 9))] for _ in range(2000)
    ]
    sequences += [[1, 264, 2], [0, 264], [1, 2], [264, 1, 264], [35, 264]]
    decoded = piece_model.decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == piece_library.decode(sequences)
    with pytest.raises(ValueError, match="ids must be"):
        piece_model.decode(pa.array([[32_000]]))


def test_edge_case_rows_round_trip(spark, piece_model):
    rows = [
        (1, None),
        (2, ""),
        (None, " two  words "),
        (3, "twice"),
        (3, "twice"),
        (4, LONG_TEXT),
    ]
    encoded = encode_documents(
        make_documents_df(spark, rows).withColumn("ids", F.lit("mine")), piece_model
    )
    decoded = decode_documents(encoded, piece_model).collect()
    assert row_multiset([(row.doc_id, row.text) for row in decoded]) == row_multiset(
        [(doc_id, text or "") for doc_id, text in rows]
    )
    assert preserves_other_columns(decoded)
    assert encode_documents(make_documents_df(spark, []), piece_model).collect() == []


def test_null_token_ids_and_invalid_utf8(spark, piece_model):
    null_ids_df = make_df(spark, "ids array<bigint>", [(None,), ([None, 264],)])
    assert row_multiset(decode_documents(null_ids_df, piece_model)) == row_multiset(
        [("",), ("a",)]
    )
    invalid_utf8_df = spark.sql("SELECT string(X'61FF') AS text")
    assert (
        encode_documents(invalid_utf8_df, piece_model, decode=True).first().decoded
        == "a�"
    )


def test_sample_corpus_matches_sentencepiece(
    spark, sample_dir, sample_texts, piece_library
):
    def compute_digests(ids):
        return [
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), piece_library.decode(ids))
        ]

    encoded = zip(sample_texts, piece_library.encode(list(sample_texts.values())))
    assert row_multiset(token_round_trip(spark, sample_dir)) == row_multiset(
        [(doc_id, len(ids), *compute_digests(ids)) for doc_id, ids in encoded]
    )
