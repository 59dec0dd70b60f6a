"""Five-stage pipeline from raw documents to token ids, with each stage materialised as Parquet.

Every stage takes the SparkSession, the output of the previous stage, and the dataset directory
containing the labels and the benchmark. All stages but the last preserve the input schema. See
each operator for how it handles null and empty texts, duplicate rows and null ids.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from tripmill.llm.decontamination import drop_contaminated
from tripmill.llm.exact_dedup import drop_exact_duplicates
from tripmill.llm.near_dedup import drop_near_duplicates
from tripmill.llm.queries import BYTE_TOKENIZER, toxicity_model
from tripmill.llm.runtime import stored
from tripmill.llm.tokens.bpe import decode_documents, encode_documents
from tripmill.llm.toxicity import drop_toxic
from tripmill.session import build_session
from tripmill.sources.frames import read_dataset


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model built from the dataset's labelled examples."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and the SHA-256 of the decoded text. Null text has no tokens."""
    encoded_df = encode_documents(docs, BYTE_TOKENIZER)
    return decode_documents(encoded_df, BYTE_TOKENIZER, keep_ids=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter a dataset's documents and produce token ids for those that pass all stages."""
    docs = read_dataset(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "data", help="dataset folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output, compression="zstd")


if __name__ == "__main__":
    main()
