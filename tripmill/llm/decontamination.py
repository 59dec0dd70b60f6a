"""Detect and remove benchmark contamination in a training corpus.

The benchmark's word n-grams are broadcast as a hash set. Each task looks up every n-gram in its
documents and verifies hash matches by comparing the actual words, so documents are never shuffled.
A benchmark too large for one broadcast is processed in multiple passes.

A *benchmark* has one row per item, with ``item_id`` and ``text`` columns. An n-gram (window) is
``width`` consecutive words of an item, or the whole item if it is shorter. Words are runs of ASCII
letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    col,
    concat,
    greatest,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
    zip_with,
)

from tripmill.errors import ArgumentError
from tripmill.llm.arrays import (
    HashSet,
    list_array,
    find_segment_indices,
    concat_ranges,
    run_offsets,
    struct_array,
)
from tripmill.llm.runtime import map_texts, stored
from tripmill.llm.words import TokenizedTexts, window_hashes

WINDOW_WORDS = 10
# Maximum benchmark text per broadcast. Its n-gram index uses about twenty times as much memory.
MAX_BENCHMARK_BYTES = 8 << 20

_WORD_BYTE_PATTERN = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_SPANS_TYPE = (
    "array<struct<first_word: long, end_word: long, start_byte: long, end_byte: long>>"
)
_CONTAMINATION_TYPE = (
    f"struct<n_words: long, spans: {_SPANS_TYPE}, item_ids: array<string>>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    max_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for each input row.

    ``n_hit`` counts contaminated words: those covered by a matching benchmark n-gram. ``spans`` are
    the runs of contaminated words, as end-exclusive word and UTF-8 byte offsets. ``item_ids`` are
    the distinct IDs of the matching benchmark items, as sorted strings. Null text has no words,
    and items without words have no n-grams. Items with a null ID still match but are not listed.
    """
    scanned_df = _scan_documents(
        documents.select("doc_id", "text"), benchmark, width, max_bytes
    )
    n_hit = aggregate(
        "found.spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return scanned_df.select(
        "row.doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        "found.spans",
        sort_array(array_distinct(array_compact("found.item_ids"))).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    max_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram. Rows with null or empty text are kept."""
    scanned_df = _scan_documents(documents, benchmark, width, max_bytes)
    return scanned_df.filter(size("found.spans") == 0).select("row.*")


def remove_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    max_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Remove contaminated spans from each document, keeping all rows. Null text stays null."""
    text_bytes = make_valid_utf8("row.text").cast("binary")
    starts = array_prepend("found.spans.end_byte", 0)
    ends = array_append("found.spans.start_byte", length(text_bytes))
    clean_segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(text_bytes, start + 1, end - start).cast("string"),
    )
    clean_text = when(text_bytes.isNotNull(), array_join(clean_segments, ""))
    scanned_df = _scan_documents(documents, benchmark, width, max_bytes)
    return scanned_df.select(
        col("row").withField("text", clean_text).alias("row")
    ).select("row.*")


@dataclass(frozen=True)
class _WindowIndex:
    """Inverted index from the distinct n-grams of one width, sorted by hash, to benchmark items."""

    hash_set: HashSet
    word_ids: np.ndarray
    items: np.ndarray
    item_offsets: np.ndarray

    @classmethod
    def collect(
        cls, hashes: np.ndarray, word_ids: np.ndarray, items: np.ndarray
    ) -> _WindowIndex:
        order = np.lexsort([items, *word_ids.T, hashes])
        order = order[run_offsets(items[order], *word_ids[order].T)[:-1]]
        item_offsets = run_offsets(*word_ids[order].T)
        first_indices = order[item_offsets[:-1]]
        return cls(
            HashSet(hashes[first_indices]),
            word_ids[first_indices],
            items[order],
            item_offsets,
        )

    def occurrences(
        self, words: TokenizedTexts, word_hashes: np.ndarray, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and n-gram ID of each verified match."""
        width = self.word_ids.shape[1]
        hashes = window_hashes(word_hashes, width)
        starts, ngram_ids = self.hash_set.find(hashes)
        candidate_counts = (
            np.searchsorted(self.hash_set.hashes, hashes[starts], "right") - ngram_ids
        )
        starts = np.repeat(starts, candidate_counts)
        ngram_ids = concat_ranges(ngram_ids, candidate_counts)
        is_match = find_segment_indices(words.offsets, starts) == find_segment_indices(
            words.offsets, starts + width - 1
        )
        for offset in range(width):
            expected = vocabulary.take(self.word_ids[ngram_ids, offset])
            is_match &= np.asarray(pc.equal(words.spellings(starts + offset), expected))
        return starts[is_match], ngram_ids[is_match]


class _BenchmarkIndex:
    """N-gram indexes for a chunk of benchmark items, keyed by n-gram width."""

    def __init__(self, items: list[tuple[str | None, str]], width: int) -> None:
        self.item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        words = TokenizedTexts.split(
            pa.array([text for _, text in items], pa.string()), _WORD_BYTE_PATTERN
        )
        encoded = words.spellings(np.arange(len(words.starts))).dictionary_encode()
        self.vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        word_counts = np.diff(words.offsets)
        hashes = words.hashes()
        widths = np.minimum(word_counts, width)
        self.by_width = {}
        for ngram_width in np.unique(widths[widths > 0]).tolist():
            item_indices = np.flatnonzero(widths == ngram_width)
            starts = concat_ranges(
                words.offsets[item_indices], word_counts[item_indices] - ngram_width + 1
            )
            self.by_width[ngram_width] = _WindowIndex.collect(
                window_hashes(hashes, ngram_width)[starts],
                word_ids[starts[:, None] + np.arange(ngram_width)],
                find_segment_indices(words.offsets, starts),
            )

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, contaminated spans and matching item IDs for each text."""
        words = TokenizedTexts.split(texts, _WORD_BYTE_PATTERN)
        hashes = words.hashes()
        is_hit = np.zeros(len(hashes), bool)
        text_item_pairs = [np.empty((0, 2), np.int64)]
        for width, index in self.by_width.items():
            starts, ngram_ids = index.occurrences(words, hashes, self.vocabulary)
            is_hit[starts[:, None] + np.arange(width)] = True
            matches = np.unique(
                np.column_stack(
                    [find_segment_indices(words.offsets, starts), ngram_ids]
                ),
                axis=0,
            )
            item_starts = index.item_offsets[matches[:, 1]]
            item_counts = index.item_offsets[matches[:, 1] + 1] - item_starts
            items = index.items[concat_ranges(item_starts, item_counts)]
            text_item_pairs.append(
                np.column_stack([np.repeat(matches[:, 0], item_counts), items])
            )
        text_indices, item_indices = np.unique(
            np.concatenate(text_item_pairs), axis=0
        ).T
        item_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return struct_array(
            n_words=np.diff(words.offsets),
            spans=_build_hit_spans(words, is_hit),
            item_ids=list_array(self.item_ids.take(item_indices), item_offsets),
        )


def _build_hit_spans(words: TokenizedTexts, is_hit: np.ndarray) -> pa.ListArray:
    hits = np.flatnonzero(is_hit)
    span_offsets = run_offsets(
        hits - np.arange(len(hits)), find_segment_indices(words.offsets, hits)
    )
    first_words = hits[span_offsets[:-1]]
    last_words = hits[span_offsets[1:] - 1]
    text_indices = find_segment_indices(words.offsets, first_words)
    spans = struct_array(
        first_word=first_words - words.offsets[text_indices],
        end_word=last_words + 1 - words.offsets[text_indices],
        start_byte=words.starts[first_words] - words.text_offsets[text_indices],
        end_byte=words.ends[last_words] - words.text_offsets[text_indices],
    )
    return list_array(spans, np.searchsorted(first_words, words.offsets))


def _scan_documents(
    documents: DataFrame, benchmark: DataFrame, width: int, max_bytes: int
) -> DataFrame:
    """Return each input row as a ``row`` struct, with its contamination results in ``found``."""
    if width < 1:
        raise ArgumentError("A window needs at least one word.")
    spark = documents.sparkSession

    def build_scan_column(items: list[tuple[str | None, str]]) -> Column:
        broadcast_index = spark.sparkContext.broadcast(_BenchmarkIndex(items, width))
        return map_texts(
            spark, lambda texts: broadcast_index.value.scan(texts), _CONTAMINATION_TYPE
        )

    chunks = _chunk_benchmark(benchmark, max_bytes)
    scanned_df = documents.select(
        struct("*").alias("row"), build_scan_column(next(chunks)).alias("found")
    )
    for items in chunks:
        rescanned_df = (
            stored(scanned_df)
            .select("*", "row.text")
            .withColumn("more", build_scan_column(items))
        )
        merged_results = struct(
            "found.n_words",
            _merge_spans(concat("found.spans", "more.spans")).alias("spans"),
            concat("found.item_ids", "more.item_ids").alias("item_ids"),
        )
        scanned_df = rescanned_df.select("row", merged_results.alias("found"))
    return scanned_df


def _chunk_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[list[tuple]]:
    """Yield benchmark items in chunks of at most ``max_bytes`` of text.

    An oversized item gets its own chunk. At least one chunk is always yielded.
    """
    items_df = benchmark.filter(col("text") != "").select(
        col("item_id").cast("string"), make_valid_utf8("text"), octet_length("text")
    )
    chunk, chunk_bytes = [], 0
    for item_id, text, item_bytes in items_df.toLocalIterator():
        if chunk and chunk_bytes + item_bytes > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, text))
        chunk_bytes += item_bytes
    yield chunk


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent."""

    def merge_or_append(acc: Column, span: Column) -> Column:
        last_span = try_element_at(acc, lit(-1))
        extended_span = last_span
        for field in ("end_word", "end_byte"):
            extended_span = extended_span.withField(
                field, greatest(last_span[field], span[field])
            )
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended_span)
        should_merge = span.first_word <= last_span.end_word
        return when(should_merge, merged).otherwise(array_append(acc, span))

    return aggregate(sort_array(spans), array().cast(_SPANS_TYPE), merge_or_append)
