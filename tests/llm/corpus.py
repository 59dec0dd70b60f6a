"""Small test corpora and helpers. All texts here are synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "It's one,  two.\n\n 3rd   Été, b... \t we'll x.y,z ΣΑΣ 語 ! a  ",
    "nul\x00inside \x1c\x85  wide　space   é ́ 😀's. 𑼄's, �",
    "a  <|endoftext|> b<|endoftext|>.<|startoftext|> <|endof",
    "y" * 20_000,
    " ".join(f"w{i % 977}" for i in range(60_000)),
]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "kept",
    "score",
    "row",
    "found",
    "digest",
    "locator",
    "content",
    "ids",
    "a.b",
)


def documents(
    spark: SparkSession, texts: Iterable[str | None], tasks: int = 3
) -> DataFrame:
    """Create a documents DataFrame with ``tasks`` partitions and sequential ids starting at 0."""
    return create_df(spark, DOCUMENT_SCHEMA, enumerate(texts)).repartition(
        tasks, "doc_id"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Prepend a literal column for each conflicting name, with the name as its value."""
    return df.select(*[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES], "*")


def random_words(count: int, seed: int) -> list[str]:
    """Generate random seven-letter words that are unique in practice."""
    rng = random.Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(count)]


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    """Collect rows as dictionaries indexed by the ``key`` column, which must be unique."""
    records = df.toArrow().to_pylist()
    records_by_key = {record[key]: record for record in records}
    assert len(records_by_key) == len(records)
    return records_by_key
