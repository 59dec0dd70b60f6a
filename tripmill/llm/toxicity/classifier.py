"""Fit the k-NN toxicity classifier and score documents with it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, get, size, xxhash64

from tripmill.errors import ArgumentError
from tripmill.llm.arrays import list_array, sizes_to_offsets, struct_array
from tripmill.llm.runtime import map_texts, sanitised_text
from tripmill.llm.toxicity.block_max import BlockMaxIndex
from tripmill.llm.toxicity.terms import (
    SparseVectors,
    Vocabulary,
    select_discriminative_terms,
    build_idf_vocabulary,
)
from tripmill.operators.combine import broadcast_if_small

THRESHOLD = 0.3

# Neighbours are weighted by squared cosine similarity. This prior weight is always added to the
# clean class, so that a few distant neighbours have little effect.
_PRIOR_WEIGHT = 0.5
_VOTE_BINS = 1000
_EVIDENCE_TYPE = "array<struct<example_id: long, cosine: double, toxic: int>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed training examples and the logistic calibration that maps votes to probabilities."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    intercept: float = 0.0
    slope: float = 0.0

    def vote(self, neighbour_indices: np.ndarray, cosines: np.ndarray) -> float:
        """Return the weighted fraction of toxic neighbours, smoothed by the prior."""
        weights = cosines**2
        return (
            weights @ self.labels[neighbour_indices] / (weights.sum() + _PRIOR_WEIGHT)
        )

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's toxicity score, with its nearest neighbours as evidence."""
        terms, weights, offsets = self.vocabulary.vectors(texts)
        empty_result = np.empty(0, np.int64), np.empty(0)
        results = [
            (
                self.index.nearest(
                    terms[start:end], weights[start:end], self.neighbours
                )
                if end > start
                else empty_result
            )
            for start, end in pairwise(offsets.tolist())
        ]
        votes = np.array([self.vote(*neighbours) for neighbours in results])
        indices, cosines = map(np.concatenate, zip(*results))
        evidence = struct_array(
            example_id=self.example_ids[indices],
            cosine=cosines,
            toxic=self.labels[indices],
        )
        return struct_array(
            score=_sigmoid(self.intercept + self.slope * votes),
            evidence=list_array(
                evidence, sizes_to_offsets(np.array([len(hits) for hits, _ in results]))
            ),
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    neighbours: int = 10,
    max_examples: int = 200_000,
    max_terms: int = 100_000,
    max_postings: int = 2_000_000,
    min_evidence: float = 10.83,
    min_lift: float = 4.0,
) -> ToxicityModel:
    """Fit a k-NN model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The model is broadcast, so its size is capped: at most ``max_examples`` labelled ids are
    sampled, and the most discriminative terms are selected until there are ``max_terms`` of them
    or they occur ``max_postings`` times in the examples. IDF weights are computed over all
    ``documents``. The default ``min_evidence`` is the G-test critical value for p = 0.001.

    Null labels and ids are ignored. Examples are deduplicated by id and by text, and are toxic if
    any of their labels is. If there are no discriminative terms, every text's score is the toxic
    fraction of the examples; if there are no toxic examples, it is 0.
    """
    if neighbours < 1:
        raise ArgumentError("At least one neighbour must vote.")
    sampled_labels = _sample_examples(documents, labels, max_examples)
    examples = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    class_counts = dict(sampled_labels.groupBy("toxic").count().collect())
    n_toxic = class_counts.get(1, 0)
    n_clean = class_counts.get(0, 0)

    terms = select_discriminative_terms(
        examples, n_toxic, n_clean, min_evidence, min_lift
    )
    terms = terms.sort(desc("evidence"), "term").limit(max_terms).toArrow()
    within_budget = np.cumsum(terms["n_examples"].to_numpy()) <= max_postings
    vocabulary = build_idf_vocabulary(
        terms["term"].to_numpy()[within_budget], documents
    )

    table = _vectorise_examples(examples, vocabulary)
    example_terms = table["terms"].combine_chunks()
    weights = table["weights"].combine_chunks()
    offsets = sizes_to_offsets(example_terms.value_lengths().to_numpy())
    vectors = SparseVectors(
        example_terms.flatten().to_numpy(), weights.flatten().to_numpy(), offsets
    )
    index = BlockMaxIndex(vectors, len(vocabulary.idf))
    ids = table["doc_id"].to_numpy()
    toxic = table["toxic"].to_numpy()
    model = ToxicityModel(vocabulary, index, ids, toxic, neighbours)
    if not n_toxic:
        return replace(model, intercept=-np.inf)

    histograms = _leave_one_out_histograms(examples, model, vectors)
    # Examples with no discriminative terms are not indexed, so count them in the zero-vote bin.
    histograms[:, 0] += np.array([n_clean, n_toxic]) - histograms.sum(axis=1)
    intercept, slope = _fit_platt_scaling(*histograms)
    return replace(model, intercept=intercept, slope=slope)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and the nearest examples for each input row.

    ``evidence`` lists each neighbour's id, cosine similarity and label, nearest first. A text with
    no discriminative terms (e.g. null or empty) has no neighbours and is scored as a zero vote.
    """
    predictions = documents.select(
        "doc_id", _prediction_column(documents, model).alias("judgement")
    )
    return predictions.select("doc_id", "judgement.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep only the rows whose ``score_toxicity`` score is below ``threshold``."""
    return documents.filter(_prediction_column(documents, model).score < threshold)


def _prediction_column(documents: DataFrame, model: ToxicityModel) -> Column:
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    result_type = f"struct<score: double, evidence: {_EVIDENCE_TYPE}>"
    return map_texts(
        spark, lambda texts: broadcast_model.value.judge(texts), result_type
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``toxic`` for a sample, deduplicated by text."""
    sample = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(col("toxic").cast("boolean").cast("int")).alias("toxic"))
        .sort(xxhash64("doc_id"))
        .limit(max_examples)
    )
    return broadcast_if_small(
        documents.select("doc_id", "text")
        .join(broadcast_if_small(sample), "doc_id")
        .groupBy(xxhash64(sanitised_text()).alias("text_hash"))
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )


def _vectorise_examples(examples: DataFrame, vocabulary: Vocabulary) -> pa.Table:
    """Vectorise the examples that have discriminative terms, sorted by the density of those terms.

    The order depends only on the texts, so tie-breaking between neighbours is deterministic.
    """
    spark = examples.sparkSession
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)

    def vectorise(texts: pa.Array) -> pa.Array:
        terms, weights, offsets = broadcast_vocabulary.value.vectors(texts)
        return struct_array(
            terms=list_array(terms, offsets), weights=list_array(weights, offsets)
        )

    vector = map_texts(
        spark, vectorise, "struct<terms: array<long>, weights: array<double>>"
    )
    vectors = (
        examples.select(
            col("doc_id").cast("long"), "toxic", "text_hash", vector.alias("vector")
        )
        .select("doc_id", "toxic", "text_hash", "vector.*")
        .filter(size("terms") > 0)
        .dropDuplicates(["text_hash"])
        .withColumn("any_word_weight", get("weights", 0))
    )
    return vectors.toArrow().sort_by(
        [("any_word_weight", "ascending"), ("text_hash", "ascending")]
    )


def _leave_one_out_histograms(
    examples: DataFrame, model: ToxicityModel, vectors: SparseVectors
) -> np.ndarray:
    """Return histograms of leave-one-out votes for clean (row 0) and toxic (row 1) examples."""
    spark = examples.sparkSession
    broadcast_state = spark.sparkContext.broadcast((model, vectors))

    def compute_vote_bins(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model, (terms, weights, offsets) = broadcast_state.value
        for batch in batches:
            example_indices, bins = batch["id"].to_numpy(), []
            for i in example_indices:
                span = slice(offsets[i], offsets[i + 1])
                hits, cosines = model.index.nearest(
                    terms[span], weights[span], model.neighbours + 1
                )
                others = np.flatnonzero(hits != i)[: model.neighbours]
                bins.append(
                    round(model.vote(hits[others], cosines[others]) * _VOTE_BINS)
                )
            yield pa.record_batch(
                {"toxic": model.labels[example_indices], "step": bins}
            )

    histograms = np.zeros((2, _VOTE_BINS + 1))
    binned_votes = spark.range(len(model.labels)).mapInArrow(
        compute_vote_bins, "toxic int, step long"
    )
    for toxic, vote_bin, count in (
        binned_votes.groupBy("toxic", "step").count().collect()
    ):
        histograms[toxic, vote_bin] = count
    return histograms


def _fit_platt_scaling(clean: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Fit an increasing sigmoid to the vote histograms with damped Newton steps (Platt, 1999)."""
    totals = clean + toxic
    # Label smoothing keeps the coefficients finite when the classes are perfectly separable.
    targets = toxic * (toxic.sum() + 1) / (toxic.sum() + 2) + clean / (clean.sum() + 2)
    features = np.column_stack([np.ones(len(totals)), np.linspace(0, 1, len(totals))])
    baseline_coefs = np.array([np.log(targets.sum() / (totals - targets).sum()), 0.0])
    coefs = baseline_coefs.copy()
    for _ in range(100):
        probs = _sigmoid(features @ coefs)
        gradient = features.T @ (totals * probs - targets)
        hessian = features.T * (totals * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + 1e-9 * np.eye(2), gradient)
        coefs -= step / max(1, np.abs(step).max())
    return tuple(coefs if coefs[1] > 0 else baseline_coefs)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
