"""Predefined corpus queries. Each applies one operator to a full table in a dataset directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    sha1,
    sha2,
    size,
    to_json,
    transform,
    when,
)

from tripmill.llm import (
    decontamination,
    exact_dedup,
    language_id,
    near_dedup,
    pii,
    toxicity,
    warc,
)
from tripmill.llm.tokens import bpe
from tripmill.llm.tokens.store import write_token_store
from tripmill.llm.toxicity.classifier import THRESHOLD, ToxicityModel
from tripmill.session import new_scratch_path
from tripmill.sources.frames import dataset_path, read_dataset

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 2


def is_held_out() -> Column:
    """Return true for the deterministic 25% holdout split, which must not be used for training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on the dataset's labels, excluding the holdout split."""
    labels = read_dataset(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.fit_toxicity_model(
        read_dataset(spark, data_dir, "documents"), labels
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the non-holdout documents."""
    documents = read_dataset(spark, data_dir, "documents")
    model = language_id.train_language_model(documents.filter(~is_held_out()))
    predictions = language_id.identify_languages(documents, model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "code_bits"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is retained."""
    return near_dedup.find_near_duplicates(read_dataset(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    encoded = bpe.encode_documents(
        read_dataset(spark, data_dir, "documents"), BYTE_TOKENIZER
    )
    return bpe.decode_documents(
        encoded, BYTE_TOKENIZER, keep_ids=True, packed=True
    ).select(
        "doc_id",
        expr("length(ids) div 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store, then fetch each document by index and return its offset and checksum."""
    documents = read_dataset(spark, data_dir, "documents")
    store = write_token_store(
        documents, new_scratch_path(spark), WORD_TOKENIZER, STORE_END_ID
    )
    return store.fetch(store.keys(spark), packed=True).select(
        "doc_id",
        "start",
        expr("length(ids) div 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and the benchmark items matched."""
    contamination = decontamination.find_contamination(
        read_dataset(spark, data_dir, "documents"),
        read_dataset(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and summarise each page's record."""
    folder = new_scratch_path(spark)
    warc.write_warc(read_dataset(spark, data_dir, "pages"), folder)
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = warc.read_warc(spark, folder).withColumns(payload_cols)
    records = records.select(
        "page_id", "record_type", "record_id", "refers_to", *payload_cols
    )
    return warc.resolve_revisits(records, "page_id", *payload_cols).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the labelled examples that support it."""
    model = toxicity_model(spark, data_dir)
    return toxicity.score_toxicity(
        read_dataset(spark, data_dir, "documents"), model
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        to_json("evidence").alias("evidence"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    groups = exact_dedup.deduplicate_files(
        spark, dataset_path(data_dir, "documents")
    ).groups()
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base PII kinds."""
    base_kinds = [recogniser.kind for recogniser in pii.BASE_RECOGNISERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(labels, ",")

    return pii.detect_pii(read_dataset(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        array_max("spans.score").alias("top_score"),
    )
