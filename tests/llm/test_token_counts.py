import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import substring_index
from tokenizers import Tokenizer

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df
from tripmill.llm.queries import BYTE_TOKENIZER
from tripmill.llm.tokens.counts import count_tokens, summarise_counts
from tripmill.llm.tokens.flat_files import write_token_files
from tripmill.llm.tokens.tokenizer import read_tokenizer

END_ID = 50256


def with_file_names(df):
    return df.withColumn("file", substring_index("file", "/", -1))


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1), ("<u4", 3), ("<u2", 1000)]
)
def test_counts_documents_across_block_boundaries(
    spark, tmp_path, id_type, block_tokens
):
    files = {
        "a": [END_ID, 1, 2, END_ID, END_ID, *[7] * 20, END_ID],
        "b": [1, END_ID, 2, 3, 4, 5],
        # The bytes of these two adjacent ids contain END_ID at an unaligned offset.
        "c": [0x5000, 0x00C4],
        "d": [],
    }
    for name, ids in files.items():
        np.array(ids, id_type).tofile(tmp_path / name)
    counts_df = with_file_names(
        count_tokens(spark, str(tmp_path), END_ID, id_type, block_tokens)
    )
    file_a_rows = [
        ("a", *span, True) for span in [(0, 0, 0), (1, 1, 2), (2, 4, 0), (3, 5, 20)]
    ]
    assert_rows_equal(
        counts_df,
        [
            *file_a_rows,
            ("b", 0, 0, 1, True),
            ("b", 1, 2, 4, False),
            ("c", 0, 0, 2, False),
        ],
    )
    expected_totals = [
        ("a", 4, 22, 20),
        ("b", 2, 5, 4),
        ("c", 1, 2, 2),
        (None, 7, 29, 20),
    ]
    assert_rows_equal(summarise_counts(counts_df), expected_totals)


def test_counts_from_written_files_match_reference_tokenizer(spark, tmp_path):
    tokenizer = Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))
    tokenizer.encode_special_tokens = True
    rows = [*enumerate(EDGE_CASE_TEXTS), (50, "twice"), (50, "twice"), (None, "no id")]
    df = with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows)).repartition(
        3
    )
    written_df = write_token_files(
        df, str(tmp_path), BYTE_TOKENIZER, END_ID, special_as_text=True
    )
    counts_df = with_file_names(
        count_tokens(spark, str(tmp_path), END_ID, block_tokens=5000)
    )
    doc_offsets_df = with_file_names(written_df.select("doc_id", "file", "offset"))
    result_df = counts_df.join(doc_offsets_df, ["file", "offset"], "full").select(
        "doc_id", "n_tokens"
    )
    assert_rows_equal(
        result_df,
        [(doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in rows],
    )


def test_empty_input_produces_no_files_or_counts(spark, tmp_path):
    assert_rows_equal(
        write_token_files(documents(spark, []), str(tmp_path), BYTE_TOKENIZER, END_ID),
        [],
    )
    assert_rows_equal(count_tokens(spark, str(tmp_path), END_ID), [])


def test_ignores_temp_file_left_by_failed_task(spark, tmp_path):
    np.array([1, END_ID], "<u2").tofile(tmp_path / "_draft-lost")
    write_token_files(
        documents(spark, ["a b c"]), str(tmp_path), BYTE_TOKENIZER, END_ID
    )
    assert_rows_equal(
        count_tokens(spark, str(tmp_path), END_ID).select("n_tokens"), [(3,)]
    )


def test_raises_on_file_truncated_mid_token_id(spark, tmp_path):
    (tmp_path / "torn").write_bytes(b"\x01\x00\x02")
    with pytest.raises(PythonException, match="whole ids"):
        count_tokens(spark, str(tmp_path), END_ID)
