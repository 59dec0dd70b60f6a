"""Group documents into clusters of near duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    broadcast,
    col,
    explode,
    expr,
    first,
    size,
)

from tripmill.errors import ArgumentError
from tripmill.llm.near_dedup import crowds, forest, minhash
from tripmill.llm.near_dedup.components import merged, empty_labels, with_component
from tripmill.llm.runtime import materialize_and_count
from tripmill.operators.combine import MAX_BROADCAST_ROWS
from tripmill.operators.groups import with_group_aggregates
from tripmill.session import checkpointed

# More neighbours reduce the work left for the exact similarity join without affecting the result.
_NEIGHBOURS_PER_DOCUMENT = 2
_SIGNATURES_PER_TASK = 20_000
_ASSIGNMENTS_PER_TASK = 100_000


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 75, trees: int = 32
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``percent``
    percent. Each connected component is identified by its smallest id, and that document is kept.
    Every match is verified on the full sets. A match is missed only if the pair shares no region in
    any tree: with the defaults, 5 per million pairs exactly at the threshold, and far fewer above it.

    A text with no words has an empty set and matches nothing. Rows with the same id are treated as
    one document. A row with a null id matches nothing, has no component and is kept.
    """
    if shingle_words < 1 or trees < 1 or not 0 < percent <= 100:
        raise ArgumentError(
            "Shingle words and trees must be positive, and percent from 1 to 100."
        )
    sketches_df = checkpointed(minhash.sketches(documents, shingle_words, trees))
    is_eligible = (col("n_shingles") > 0) & col("doc_id").isNotNull()

    # Index only one representative of the documents with identical shingle sets.
    grouped_by_digest = sketches_df.filter(is_eligible).groupBy("digest")
    signatures_df = grouped_by_digest.agg(F.min("doc_id"), first("signature")).drop(
        "digest"
    )
    signatures_df, _ = materialize_and_count(
        signatures_df.toDF("doc_id", "signature"), _SIGNATURES_PER_TASK
    )
    assignments_df, _ = materialize_and_count(
        forest.assign_leaves(signatures_df, trees), _ASSIGNMENTS_PER_TASK
    )
    shingle_sets_df = checkpointed(
        minhash.build_shingle_sets(
            _filter_by_doc_id(documents, assignments_df), shingle_words
        )
    )
    labels = _find_components(assignments_df, shingle_sets_df, percent)

    digests_df = sketches_df.drop("signature")
    eligible_df, _ = materialize_and_count(
        with_component(digests_df.filter(is_eligible), labels)
    )
    eligible_df = with_group_aggregates(
        eligible_df, ["digest"], component_id=F.min("component_id")
    )
    result_df = eligible_df.unionByName(
        digests_df.filter(~is_eligible).withColumn("component_id", col("doc_id"))
    )
    is_kept = col("doc_id").eqNullSafe(col("component_id"))
    return result_df.select(
        "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 75, trees: int = 32
) -> DataFrame:
    """Return the rows of the documents that ``find_near_duplicates`` keeps: one id per component."""
    components_df = find_near_duplicates(documents, shingle_words, percent, trees)
    return _filter_by_doc_id(documents, components_df.filter(~col("kept")), "left_anti")


def _find_components(
    assignments_df: DataFrame, shingle_sets_df: DataFrame, percent: int
) -> DataFrame:
    """Merge verified forest neighbours, then resolve regions that still span multiple components."""
    neighbours_df, _ = materialize_and_count(
        forest.find_nearest_neighbours(assignments_df, _NEIGHBOURS_PER_DOCUMENT)
    )
    labels = merged(
        empty_labels(assignments_df.sparkSession),
        _verify_pairs(neighbours_df, shingle_sets_df, percent),
    )

    unresolved_df = _filter_by_doc_id(
        shingle_sets_df, crowds.find_unresolved_documents(assignments_df, labels)
    )
    postings, _ = materialize_and_count(
        crowds.build_prefix_postings(unresolved_df, labels, percent)
    )
    checked_df = neighbours_df
    for generate_pairs in (crowds.hub_pairs, crowds.remaining_pairs):
        pairs_df, pair_count = materialize_and_count(
            generate_pairs(postings, labels).join(
                checked_df, ["low", "high"], "left_anti"
            )
        )
        if pair_count:
            labels = merged(labels, _verify_pairs(pairs_df, shingle_sets_df, percent))
            checked_df = checked_df.union(pairs_df)
    return labels


def _verify_pairs(
    pairs_df: DataFrame, shingle_sets_df: DataFrame, percent: int
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    shingle_sets_df = _filter_by_doc_id(
        shingle_sets_df, pairs_df.select(explode(array("low", "high")).alias("doc_id"))
    )
    # A hub is the low id of many pairs. Join that side last to avoid shuffling its set once per pair.
    joined_df = pairs_df.join(shingle_sets_df.toDF("high", "high_set"), "high")
    joined_df = joined_df.join(shingle_sets_df.toDF("low", "low_set"), "low")
    intersection_size = size(array_intersect("low_set", "high_set")).cast("long")
    total_size = size("low_set").cast("long") + size("high_set")
    edges_df = joined_df.filter(
        (100 + percent) * intersection_size >= percent * total_size
    ).select("low", "high")
    return materialize_and_count(edges_df)[0]


def _filter_by_doc_id(
    df: DataFrame, lookup_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows whose ``doc_id`` is in ``lookup_df``, or exclude them with ``left_anti``."""
    ids_df, id_count = materialize_and_count(lookup_df.select("doc_id").distinct())
    ids_df = broadcast(ids_df) if id_count <= MAX_BROADCAST_ROWS else ids_df
    return df.alias("rows").join(
        ids_df.alias("ids"), expr("rows.doc_id = ids.doc_id"), how
    )
