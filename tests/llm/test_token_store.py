from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.llm.test_bpe import make_edge_case_texts
from tests.support import assert_rows_equal, create_df
from tripmill.errors import ArgumentError, MissingInputError
from tripmill.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tripmill.llm.tokens.flat_files import CachingEncoder
from tripmill.llm.tokens.perfect_hash import compute_buckets, find_pilots, compute_slots
from tripmill.llm.tokens.store import TokenStore, write_token_store
from tripmill.llm.tokens.tokenizer import read_tokenizer

END_ID = 2
TEXTS = {
    **{-(2**63): "lowest", 2**63 - 1: "highest"},
    **{7 * i - 20: text for i, text in enumerate(EDGE_CASE_TEXTS)},
    **{1000 - 3 * i: f"Text number {i} # here." for i in range(200)},
}


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens") / "a store"
    docs_df = with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, TEXTS.items()))
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_token_store(
        session.createDataFrame(docs_df.toArrow()),
        str(store_dir),
        WORD_TOKENIZER,
        END_ID,
        20,
    )
    return store_dir


def read_shard_ids(folder, dtype="<u2"):
    shards = sorted((folder / "shards").glob("part-*"))
    return [
        token_id for shard in shards for token_id in np.fromfile(shard, dtype).tolist()
    ]


@pytest.mark.parametrize("n_keys", [1, 2, 3, 10, 50_000])
def test_hash_is_minimal_and_perfect(n_keys):
    keys = np.arange(n_keys, dtype=np.uint64) * 1000
    slots = compute_slots(
        keys, find_pilots(keys)[compute_buckets(keys, n_keys)], n_keys
    )
    assert sorted(slots) == list(range(n_keys))


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("file", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_cached_word_encoding_matches_full_text_encoding(file, special_as_text):
    tokenizer = Tokenizer.from_str(read_tokenizer(file))
    tokenizer.encode_special_tokens = special_as_text
    encoder = CachingEncoder(read_tokenizer(file), special_as_text, cache_bytes=50_000)
    assert encoder.works_by_word
    texts = [text or "" for text in make_edge_case_texts()]
    for start in range(0, len(texts), 400):
        batch = texts[start : start + 400]
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(batch, add_special_tokens=False)
        ]
        assert encoder.encode(pa.array(batch)).to_pylist() == expected


def test_encoder_falls_back_to_full_text_when_tokens_span_words():
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a b.": 1}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Split("\n", "removed")
    encoder = CachingEncoder(tokenizer.to_str(), special_as_text=False)
    assert encoder.encode(pa.array(["a b.\nc d"])).to_pylist() == [[1, 0]]


def test_shards_contain_raw_token_ids_in_key_order(folder, encode):
    assert len(list((folder / "shards").iterdir())) > 1
    assert read_shard_ids(folder) == [
        token_id for key in sorted(TEXTS) for token_id in encode(TEXTS[key])
    ]


def test_fetch_returns_all_indexed_documents(spark, folder, encode):
    store = TokenStore.open(spark, str(folder))
    token_ids = [encode(TEXTS[key]) for key in sorted(TEXTS)]
    offsets = accumulate(map(len, token_ids), initial=0)
    assert_rows_equal(
        store.fetch(store.keys(spark)), zip(sorted(TEXTS), offsets, token_ids)
    )


def test_lookup_finds_existing_keys_and_ignores_unknown_keys(spark, folder, encode):
    store = TokenStore.open(spark, str(folder))
    assert all(store.get(key).tolist() == encode(text) for key, text in TEXTS.items())
    assert all(store.get(key) is None for key in range(2000, 2200))
    keys_df = create_df(
        spark, "doc_id long", [(1000,), (1000,), (994,), (999,), (None,)]
    )
    expected = [(key, encode(TEXTS[key])) for key in (1000, 994)]
    assert_rows_equal(store.fetch(keys_df).select("doc_id", "ids"), expected)


def test_writes_duplicate_and_null_doc_ids_and_32_bit_token_ids(
    spark, tmp_path, encode
):
    docs_df = create_df(spark, DOCUMENT_SCHEMA, [(5, "a"), (5, "a"), (None, "b")])
    store = write_token_store(docs_df, str(tmp_path), WORD_TOKENIZER, 70_000)
    a_id, b_id = encode("a")[0], encode("b")[0]
    assert read_shard_ids(tmp_path, "<u4") == [b_id, 70_000, a_id, 70_000, a_id, 70_000]
    assert_rows_equal(
        store.fetch(spark.range(50).toDF("doc_id")), [(5, 2, [a_id, 70_000])]
    )
    with pytest.raises(ArgumentError, match="not empty"):
        write_token_store(docs_df, str(tmp_path), WORD_TOKENIZER, END_ID)


def test_missing_store_raises_and_empty_store_returns_no_rows(spark, tmp_path):
    with pytest.raises(MissingInputError):
        TokenStore.open(spark, str(tmp_path))
    store = write_token_store(
        documents(spark, []), str(tmp_path), WORD_TOKENIZER, END_ID
    )
    assert store.get(0) is None
    assert_rows_equal(store.fetch(store.keys(spark)), [])
