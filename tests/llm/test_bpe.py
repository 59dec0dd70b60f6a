import random

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, physical_plan
from tripmill.errors import ArgumentError, MissingInputError
from tripmill.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tripmill.llm.tokens.bpe import decode_documents, encode_documents
from tripmill.llm.tokens.tokenizer import read_tokenizer

FRAGMENTS = [
    *" \n\t.,'a7é! \x85\x1c ́語😀",
    "  ",
    "the",
    ".\nÄß",
    "'s",
    "<|endoftext|>",
]


def make_edge_case_texts():
    rng = random.Random(1)
    return EDGE_CASE_TEXTS + [
        "".join(rng.choices(FRAGMENTS, k=25)) for _ in range(2000)
    ]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))


@pytest.mark.parametrize(
    "block_word_bytes", [1 << 20, 1], ids=["one block", "many blocks"]
)
def test_encode_matches_reference_tokenizer_and_round_trips(
    spark, configure, library, block_word_bytes
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 300)
    texts = make_edge_case_texts()
    df = with_conflicting_columns(documents(spark, texts))
    encoded_df = encode_documents(df, BYTE_TOKENIZER, block_word_bytes)
    rows_by_id = index_by_id(
        decode_documents(encoded_df, BYTE_TOKENIZER, keep_ids=True)
    )
    for doc_id, text in enumerate(texts):
        assert (
            rows_by_id[doc_id]["ids"]
            == library.encode(text or "", add_special_tokens=False).ids
        )
        assert rows_by_id[doc_id]["text"] == (text or "")


def test_decode_of_arbitrary_ids_matches_reference_tokenizer_without_shuffle(
    spark, library
):
    rng = random.Random(2)
    id_lists = [rng.choices([*range(90, 260), 50256, 60000], k=12) for _ in range(300)]
    id_lists += [[], [15496] * 300_000, list(range(50_257)), [0]]
    df = create_df(spark, "doc_id long, ids array<int>", enumerate(id_lists)).coalesce(
        1
    )
    decoded_df = decode_documents(df, BYTE_TOKENIZER)
    assert "Exchange hashpartitioning" not in physical_plan(decoded_df)
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert_rows_equal(decoded_df, enumerate(expected))


def test_null_arrays_and_null_token_ids_decode_to_empty_string(spark):
    df = create_df(
        spark, "doc_id long, ids array<int>", [(1, None), (2, [64, None, 65])]
    )
    decoded_df = decode_documents(df, BYTE_TOKENIZER, keep_ids=True)
    assert_rows_equal(decoded_df, [(1, [], ""), (2, [64, None, 65], "ab")])


def test_packed_ids_are_little_endian_with_all_bits_set_for_null(spark):
    df = create_df(
        spark, "doc_id long, ids array<int>", [(1, None), (2, [15496, None])]
    )
    decoded_df = decode_documents(df, BYTE_TOKENIZER, keep_ids=True, packed=True)
    assert_rows_equal(
        decoded_df.selectExpr("hex(ids)", "text"),
        [("", ""), ("883C0000FFFFFFFF", "Hello")],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "a"), (1, "a"), (None, "a"), (None, "")]]
)
def test_round_trip_preserves_all_rows(spark, library, rows):
    encoded_df = encode_documents(
        create_df(spark, DOCUMENT_SCHEMA, rows), BYTE_TOKENIZER
    )
    expected = [
        (doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    assert_rows_equal(
        decode_documents(encoded_df, BYTE_TOKENIZER, keep_ids=True), expected
    )


def test_rejects_unsupported_and_missing_tokenizers(spark):
    with pytest.raises(ArgumentError):
        encode_documents(documents(spark, ["a"]), WORD_TOKENIZER)
    with pytest.raises(MissingInputError):
        encode_documents(documents(spark, ["a"]), "absent.json")
