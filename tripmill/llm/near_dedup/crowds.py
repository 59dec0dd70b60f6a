"""Exact similarity join for LSH forest regions that still span multiple components.

A region can be huge, for example when a third of the corpus quotes one passage, so its pairs are
never enumerated. Prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008) prunes nearly all
of them with no false negatives: with shingles ordered rarest first, two similar sets must share a
prefix shingle, and the number of shingles remaining in either set bounds their overlap.

A *posting* records that a ``shingle`` is in the prefix of a ``doc_id`` whose set has a given
``size``. Its ``reach`` is the size of the largest set that could still meet the threshold if this
were their first common shingle.

Aggregates are materialised before they are joined back, because adaptive query execution (AQE)
splits a skewed key only when both sides of the join come directly from a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    posexplode,
    size,
    sort_array,
    struct,
)

from tripmill.llm.near_dedup.components import ordered_pairs, with_component
from tripmill.llm.runtime import materialize_and_count


def find_unresolved_documents(
    assignments_df: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the ``doc_id`` of each document that shares a region with another component."""
    members_df = with_component(
        assignments_df.select("tree", "region", "doc_id"), labels
    )
    mixed_df = _materialize(
        members_df.groupBy("tree", "region")
        .agg(_has_multiple_components())
        .filter("is_mixed")
    )
    return (
        members_df.join(mixed_df, ["tree", "region"], "left_semi")
        .select("doc_id")
        .distinct()
    )


def build_prefix_postings(
    shingle_sets_df: DataFrame, labels: DataFrame, percent: int
) -> DataFrame:
    """Build postings that cover the first common shingle of every similar cross-component pair.

    Shingles found in only one component cannot produce such a pair, and are treated as sorting
    before all others.
    """
    doc_shingles_df = with_component(shingle_sets_df, labels).select(
        "doc_id",
        "component_id",
        size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    frequencies_df = doc_shingles_df.groupBy("shingle").agg(
        count("*").alias("holders"), _has_multiple_components()
    )
    ranked_df = (
        doc_shingles_df.join(_materialize(frequencies_df.filter("is_mixed")), "shingle")
        .groupBy("doc_id", "size")
        .agg(sort_array(collect_list(struct("holders", "shingle"))).alias("ranked"))
        .withColumn("n_shared", size("ranked").cast("long"))
        .filter(100 * col("n_shared") >= percent * col("size"))
    )
    prefix_length = col("n_shared") - ceil(col("size") * percent / 100) + 1
    prefix = posexplode(F.slice("ranked.shingle", 1, prefix_length.cast("int")))
    max_overlap = col("n_shared") - col("position")
    max_match_size = floor(max_overlap * (100 + percent) / percent) - col("size")
    return ranked_df.select(
        "doc_id", "size", "n_shared", prefix.alias("position", "shingle")
    ).select("shingle", "doc_id", "size", max_match_size.alias("reach"))


def hub_pairs(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Pair each posting with its shingle's likeliest match, which connects most large clusters."""
    members_df = _label_postings(postings, labels)
    hubs_df = members_df.groupBy("shingle").agg(F.max("member").alias("other"))
    return _filter_candidate_pairs(members_df, hubs_df)


def remaining_pairs(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return all cross-component pairs that pass the prefix and positional filters.

    At least one document in each pair is outside its shingle's largest component, which avoids a
    self-join of a large cluster that is already connected.
    """
    bounds_df = postings.groupBy("shingle").agg(
        F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
    )
    within_bounds = (col("size") <= col("most_reach")) & (
        col("reach") >= col("least_size")
    )
    eligible_df = postings.join(_materialize(bounds_df), "shingle").filter(
        within_bounds
    )
    members_df = _materialize(_label_postings(eligible_df, labels))
    largest_component_df = (
        members_df.groupBy("shingle", "member.component_id")
        .count()
        .groupBy("shingle")
        .agg(F.max(struct("count", "component_id")).component_id.alias("largest"))
    )
    others_df = members_df.join(_materialize(largest_component_df), "shingle").filter(
        "member.component_id != largest"
    )
    return _filter_candidate_pairs(
        members_df, others_df.select("shingle", col("member").alias("other"))
    )


def _materialize(df: DataFrame) -> DataFrame:
    return materialize_and_count(df)[0]


def _has_multiple_components() -> Column:
    return (F.min("component_id") != F.max("component_id")).alias("is_mixed")


def _label_postings(postings: DataFrame, labels: DataFrame) -> DataFrame:
    slack = (col("reach") - col("size")).alias("slack")
    member = struct(slack, "doc_id", "component_id", "size", "reach")
    return with_component(postings, labels).select("shingle", member.alias("member"))


def _filter_candidate_pairs(members_df: DataFrame, others_df: DataFrame) -> DataFrame:
    pairs_df = members_df.join(_materialize(others_df), "shingle").filter(
        "member.component_id != other.component_id"
        " AND member.size <= other.reach AND other.size <= member.reach"
    )
    return ordered_pairs(pairs_df, "member.doc_id", "other.doc_id")
