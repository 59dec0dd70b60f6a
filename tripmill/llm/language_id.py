"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with counts of their successor bytes. A byte is encoded
in the longest known context. If it was never seen in that context, an escape is encoded and the
model backs off to the next shorter context, excluding the bytes already ruled out. A context's
escape count is its number of distinct successors (method C). Counts are not updated during
scoring, and the predicted language is the one that encodes the text in the fewest bits.

An *n-gram* is a context plus its next byte, packed into one integer: a leading 1 that marks the
length, followed by the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    shiftright,
    transform,
    when,
)

from tripmill.errors import ArgumentError
from tripmill.llm.arrays import search_sorted_keys, run_offsets, struct_array
from tripmill.llm.runtime import map_texts, ship_library, sanitised_text
from tripmill.llm.words import iter_text_batches, get_text_buffers
from tripmill.session import checkpointed

UNDETERMINED = "und"
MAX_ORDER = 6

_LENGTH_MARKERS = np.array([1 << 8 * num_bytes for num_bytes in range(MAX_ORDER + 2)])
_ROOT_CONTEXT = 1
_CHUNK_BYTES = 2 << 20
_PREDICTION_TYPE = "struct<lang: string, score: double, code_bits: double>"


@dataclass(frozen=True)
class ContextTree:
    """Static PPM model for one language: the cost in bits of each known n-gram and each escape."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> ContextTree:
        """Build the tree from sorted n-grams, which must include all of their own suffixes."""
        offsets = run_offsets(ngrams >> 8)
        starts = offsets[:-1]
        num_successors = np.diff(offsets)
        contexts = ngrams[starts] >> 8
        weights = np.add.reduceat(counts, starts) + num_successors
        # The escape cost also accounts for excluding the context's successors from the next
        # shorter context. After an escape from the root, all unseen bytes are equally likely.
        excluded_counts = np.add.reduceat(
            counts[np.searchsorted(ngrams, _drop_first_byte(ngrams))], starts
        )
        backoff_weights = weights[
            np.searchsorted(contexts, _drop_first_byte(contexts[1:]))
        ]
        exclusion_factors = np.append(
            256 - num_successors[0], 1 - excluded_counts[1:] / backoff_weights
        )
        gram_bits = np.log2(np.repeat(weights, num_successors) / counts)
        return cls(
            ngrams,
            gram_bits,
            contexts,
            np.log2(weights / num_successors * exclusion_factors),
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the number of bits needed to encode the last byte of each n-gram."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        while len(pending):
            indices, ngram_found = search_sorted_keys(self.grams, ngrams)
            bits[pending[ngram_found]] += self.gram_bits[indices[ngram_found]]
            pending = pending[~ngram_found]
            ngrams = ngrams[~ngram_found]
            indices, context_found = search_sorted_keys(self.contexts, ngrams >> 8)
            bits[pending[context_found]] += self.escape_bits[indices[context_found]]
            can_back_off = ngrams >> 8 != _ROOT_CONTEXT
            pending = pending[can_back_off]
            ngrams = _drop_first_byte(ngrams[can_back_off])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, with contexts of up to ``order`` bytes."""

    order: int
    trees: Mapping[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (row) in each language (column)."""
        ngrams, offsets = _extract_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        non_empty = np.flatnonzero(np.diff(offsets))
        bits = np.zeros((len(texts), len(self.trees)))
        for lang_index, tree in enumerate(self.trees.values()):
            bits_per_byte = tree.code_lengths(unique_ngrams)[indices]
            bits[non_empty, lang_index] = np.add.reduceat(
                bits_per_byte, offsets[non_empty]
            )
        return bits


def train_language_model(
    examples: DataFrame, order: int = 3, max_grams: int = 2_000_000
) -> LanguageModel:
    """Train a model by counting the byte n-grams in the ``text`` of ``examples``, per ``lang``.

    Rows without a language or text are ignored, and duplicate rows are counted each time. To bound
    the model size, if the trees would hold more than ``max_grams`` n-grams, the rarest contexts are
    pruned and back off to their suffixes. The trees are therefore deep only where data is plentiful.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ArgumentError(f"The order must be from 0 to {MAX_ORDER}, not {order}.")
    ship_library(examples.sparkSession)
    longest_ngrams_df = (
        examples.filter(col("lang").isNotNull())
        .select("lang", sanitised_text().alias("text"))
        .mapInArrow(
            partial(_count_ngrams, order=order), "lang string, gram long, n long"
        )
    )
    markers = F.filter(
        lit(_LENGTH_MARKERS[1:].tolist()), lambda marker: marker <= col("gram")
    )
    suffixes = explode(transform(markers, lambda marker: col("gram") % marker + marker))
    counts_df = _sum_counts(_sum_counts(longest_ngrams_df).withColumn("gram", suffixes))
    table = _prune_ngrams(counts_df, max_grams).toArrow().sort_by("gram")
    trees = {}
    for language in sorted(table["lang"].unique().to_pylist()):
        lang_table = table.filter(pc.field("lang") == language)
        trees[language] = ContextTree.from_counts(
            lang_table["gram"].to_numpy(), lang_table["n"].to_numpy()
        )
    return LanguageModel(order, trees)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and the prediction's ``code_bits`` per input row.

    The score is the predicted language's posterior probability under a uniform prior. Ties go to
    the language that sorts first. The result is ``und`` with score 0 for texts with no letters, and
    for all texts if the model has no languages.
    """
    spark = documents.sparkSession
    if model.trees:
        broadcast_model = spark.sparkContext.broadcast(model)
        prediction = map_texts(
            spark,
            lambda texts: _predict_language(broadcast_model.value, texts),
            _PREDICTION_TYPE,
            _CHUNK_BYTES,
        )
    else:
        prediction = lit(None).cast(_PREDICTION_TYPE)
    has_letter = sanitised_text().rlike(r"\p{L}")
    return documents.select(
        "doc_id", when(has_letter, prediction).alias("best")
    ).select(
        "doc_id",
        coalesce("best.lang", lit(UNDETERMINED)).alias("lang_pred"),
        coalesce("best.score", lit(0.0)).alias("score"),
        "best.code_bits",
    )


def _predict_language(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    bits = model.code_lengths(texts)
    min_bits = bits.min(axis=1)
    return struct_array(
        lang=pa.array(list(model.trees)).take(bits.argmin(axis=1)),
        score=1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
        code_bits=min_bits,
    )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's longest n-gram (truncated at the start of a text) and the text offsets."""
    data, offsets = get_text_buffers(texts)
    trailing_windows = np.ndarray(
        len(data), ">i8", bytes(7) + data.tobytes(), strides=(1,)
    )
    ngrams = _ngram_suffix(trailing_windows, _LENGTH_MARKERS[order + 1])
    for position in range(order):
        indices = offsets[:-1][np.diff(offsets) > position] + position
        ngrams[indices] = _ngram_suffix(ngrams[indices], _LENGTH_MARKERS[position + 1])
    return ngrams, offsets


def _ngram_suffix(ngrams: np.ndarray, length_marker: np.ndarray) -> np.ndarray:
    return ngrams & (length_marker - 1) | length_marker


def _drop_first_byte(ngrams: np.ndarray) -> np.ndarray:
    return _ngram_suffix(
        ngrams, _LENGTH_MARKERS[np.searchsorted(_LENGTH_MARKERS, ngrams, "right") - 2]
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            chunk_counts = [
                pc.value_counts(_extract_ngrams(chunk, order)[0])
                for chunk in iter_text_batches(texts)
            ]
            table = pa.Table.from_struct_array(pa.concat_arrays(chunk_counts))
            table = table.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            languages = pa.repeat(language, len(table))
            columns = {
                "lang": languages,
                "gram": table["values"],
                "n": table["counts_sum"],
            }
            yield from pa.table(columns).to_batches()


def _sum_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _prune_ngrams(counts_df: DataFrame, max_grams: int) -> DataFrame:
    """Keep the n-grams of root contexts and of the most frequent contexts within ``max_grams``.

    A context is never more frequent than its suffix, so the pruned result is still a tree.
    """
    context = shiftright("gram", 8)
    context_count = F.sum("n").over(Window.partitionBy("lang", context))
    counts_df = checkpointed(
        counts_df.withColumn("grade", floor(log2(context_count) * 8))
    )
    histogram = sorted(counts_df.groupBy("grade").count().collect(), reverse=True)
    cumulative_sizes = np.cumsum([size for _, size in histogram])
    cutoff = next(
        (
            bucket
            for (bucket, _), size in zip(histogram, cumulative_sizes)
            if size > max_grams
        ),
        -1,
    )
    return counts_df.filter((col("grade") > cutoff) | (context == _ROOT_CONTEXT)).drop(
        "grade"
    )
