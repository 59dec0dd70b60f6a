"""Term extraction, vocabulary selection and TF-IDF vectorisation.

A text's terms are its lower-cased words and their stems: the first 4 to 12 bytes of a longer word.
Stems let different inflections of an insult match. Every word also counts towards
``WILDCARD_TERM``, so that vectors distinguish a single match in a long text from a text with many
matches. Terms are stored as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, zeroifnull

from tripmill.llm.arrays import (
    GOLDEN_RATIO_64,
    HashSet,
    distinct_per_segment,
    sizes_to_offsets,
    find_segment_indices,
    concat_ranges,
)
from tripmill.llm.runtime import ship_library, sanitised_text
from tripmill.llm.words import TokenizedTexts, iter_text_batches

STEM_BYTES = range(4, 13)
WILDCARD_TERM = np.uint64(0)

_WORD_BYTE_PATTERN = rb"[0-9a-z\x80-\xFF]"
_NON_ASCII_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}\x00-\x7F]"


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR layout, each with an L2 norm of 1 or 0."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """The selected terms, indexed in hash order, and their IDF weights."""

    terms: HashSet
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseVectors:
        """Return L2-normalised ``sqrt(tf) * idf`` vectors; zero without a discriminative term."""
        text_ids, terms, counts = _count_known_terms(texts, self.terms)
        has_match = np.bincount(text_ids)[text_ids] > 1
        text_ids = text_ids[has_match]
        terms = terms[has_match]
        counts = counts[has_match]
        weights = np.sqrt(counts) * self.idf[terms]
        weights /= np.sqrt(np.bincount(text_ids, weights**2))[text_ids]
        return SparseVectors(
            terms, weights, np.searchsorted(text_ids, np.arange(len(texts) + 1))
        )


def select_discriminative_terms(
    examples: DataFrame,
    n_toxic: int,
    n_clean: int,
    min_evidence: float,
    min_lift: float,
) -> DataFrame:
    """Return ``term``, ``evidence`` and ``n_examples`` for terms associated with toxic examples.

    A few insults in a long text barely affect cosine similarity over all words, which would match
    texts by topic instead. A term is kept if it is at least ``min_lift`` times as frequent in toxic
    examples as in clean ones, and its log-likelihood ratio (G) is at least ``min_evidence``.
    """
    ship_library(examples.sparkSession)
    counts = (
        examples.select("toxic", sanitised_text().alias("text"))
        .mapInArrow(_count_document_frequencies, "term long, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    toxic, clean = col("toxic"), col("clean")
    alt_log_likelihood = _log_likelihood(toxic, n_toxic) + _log_likelihood(
        clean, n_clean
    )
    g_statistic = 2 * (
        alt_log_likelihood - _log_likelihood(toxic + clean, n_toxic + n_clean)
    )
    has_lift = toxic * n_clean >= min_lift * clean * n_toxic
    return counts.filter(has_lift & (g_statistic >= min_evidence)).select(
        "term", g_statistic.alias("evidence"), (toxic + clean).alias("n_examples")
    )


def build_idf_vocabulary(term_hashes: np.ndarray, documents: DataFrame) -> Vocabulary:
    """Build a vocabulary of ``term_hashes`` with smoothed IDF weights over all ``documents``."""
    spark = documents.sparkSession
    ship_library(spark)
    terms = HashSet(np.union1d(term_hashes.view(np.uint64), [WILDCARD_TERM]))
    broadcast_terms = spark.sparkContext.broadcast(terms)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(broadcast_terms.value.hashes), np.int64)
        for batch in batches:
            for texts in iter_text_batches(batch["text"]):
                np.add.at(
                    doc_freqs, _count_known_terms(texts, broadcast_terms.value)[1], 1
                )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
        )

    counts = documents.select(sanitised_text().alias("text")).mapInArrow(
        count_doc_freqs, "term long, n long"
    )
    table = counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    doc_freqs = np.bincount(
        table["term"].to_numpy(), table["n"].to_numpy(), len(terms.hashes)
    )
    return Vocabulary(terms, 1 + np.log((1 + documents.count()) / (1 + doc_freqs)))


def _words(texts: pa.Array) -> TokenizedTexts:
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    return TokenizedTexts.split(normalised, _WORD_BYTE_PATTERN)


def _hash_terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash followed by its stem hashes, and the offsets delimiting the texts."""
    counts = 1 + np.clip(words.sizes - STEM_BYTES.start, 0, len(STEM_BYTES))
    word_offsets = sizes_to_offsets(counts)
    ends = concat_ranges(words.starts + STEM_BYTES.start - 1, counts)
    ends[word_offsets[:-1]] = words.ends
    hashes = replace(words, starts=np.repeat(words.starts, counts), ends=ends).hashes()
    # Salt whole-word hashes so they do not collide with a stem that has the same bytes.
    hashes[word_offsets[:-1]] += GOLDEN_RATIO_64
    return hashes, word_offsets[words.offsets]


def _count_known_terms(
    texts: pa.Array, known_terms: HashSet
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term index and count of each known term in each text."""
    words = _words(texts)
    hashes, offsets = _hash_terms(words)
    positions, terms = known_terms.find(hashes)
    # WILDCARD_TERM sorts before all other terms, so its index is 0.
    non_empty = np.flatnonzero(n_words := np.diff(words.offsets))
    pairs = np.append(
        find_segment_indices(offsets, positions) << 32 | terms, non_empty << 32
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    counts[pairs & 0xFFFFFFFF == 0] = n_words[non_empty]
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in (0, 1):
            texts = batch["text"].filter(pc.equal(batch["toxic"], label))
            for chunk in iter_text_batches(texts, 16 << 20):
                hashes = [
                    distinct_per_segment(*_hash_terms(_words(subchunk)))[0]
                    for subchunk in iter_text_batches(chunk)
                ]
                terms, n = np.unique(
                    np.concatenate(hashes).view(np.int64), return_counts=True
                )
                yield pa.record_batch(
                    {"term": terms, "toxic": n * label, "clean": n * (1 - label)}
                )


def _log_likelihood(successes: Column, trials: int) -> Column:
    """Return the binomial log-likelihood of ``successes`` at the observed success rate."""
    parts = [n * log(n / max(trials, 1)) for n in (successes, trials - successes)]
    return zeroifnull(parts[0]) + zeroifnull(parts[1])
