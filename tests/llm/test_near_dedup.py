import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows
from tripmill.llm.near_dedup import (
    crowds,
    drop_near_duplicates,
    find_near_duplicates,
    forest,
)
from tripmill.llm.near_dedup.components import merged, empty_labels
from tripmill.llm.near_dedup.minhash import build_shingle_sets, sketches


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force_similar_pairs(texts):
    pairs = combinations(enumerate(map(shingles, texts)), 2)
    return {
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 75 * len(a | b)
    }


def brute_force_groups(texts):
    labels = list(range(len(texts)))
    for pair in brute_force_similar_pairs(texts):
        low, high = sorted(labels[node] for node in pair)
        labels = [low if label == high else label for label in labels]
    return [
        (i, len(shingles(texts[i])), label, i == label)
        for i, label in enumerate(labels)
    ]


def make_near_threshold_texts():
    """Generate shuffled groups of texts with Jaccard similarities above and below the threshold."""
    rng = random.Random(2)
    base_words = random_words(60, 1)
    shared_prefix = random_words(50, 2)
    chain_words = random_words(400, 3)
    texts = [chain_words[start : start + 60] for start in range(0, 340, 8)]
    for i in range(120):
        edited = list(base_words)
        for _ in range(rng.randint(1, 3)):
            edited[rng.randrange(60)] = rng.choice(["p", "q"])
        texts += [edited, shared_prefix + random_words(rng.randint(3, 30), 100 + i)]
    rng.shuffle(texts)
    return list(map(" ".join, texts))


def test_matches_brute_force_on_chains_dense_clusters_and_edge_cases(spark):
    short_texts = [
        "a b",
        "A\tb",
        "a b c",
        "é",
        "É",
        "a b c d e",
        "a b c d",
        None,
        "",
        "a a a a a a a",
    ]
    texts = [
        *make_near_threshold_texts(),
        *EDGE_CASE_TEXTS,
        *short_texts,
        EDGE_CASE_TEXTS[-1] + " more",
        "a a a a a",
    ]
    assert_rows_equal(
        find_near_duplicates(documents(spark, texts)), brute_force_groups(texts)
    )


def test_similarity_threshold_is_inclusive(spark):
    words_a = random_words(104, 1)
    words_b = random_words(104, 2)
    texts = map(" ".join, [words_a, words_a[:79], words_b, words_b[:78]])
    groups_df = find_near_duplicates(documents(spark, texts))
    assert_rows_equal(
        groups_df,
        [(0, 100, 0, True), (1, 75, 0, False), (2, 100, 2, True), (3, 74, 3, True)],
    )


def test_prefix_filter_finds_all_similar_pairs_with_few_false_positives(spark):
    texts = make_near_threshold_texts()
    empty_labels_df = empty_labels(spark)
    postings_df = crowds.build_prefix_postings(
        build_shingle_sets(documents(spark, texts), 5), empty_labels_df, 75
    ).cache()
    candidates = set(
        collect_sorted_rows(crowds.remaining_pairs(postings_df, empty_labels_df))
    )
    similar_pairs = brute_force_similar_pairs(texts)
    assert similar_pairs <= candidates
    assert len(candidates) < 5 * len(similar_pairs)


def test_lsh_forest_splits_dense_regions_deeper_than_sparse_ones(spark):
    common_words = random_words(80, 1)
    rare_words = random_words(80, 2)
    texts = [[*common_words, *random_words(12, seed)] for seed in range(10, 210)] + [
        rare_words,
        [*rare_words, "x"],
    ]
    signatures_df = sketches(documents(spark, map(" ".join, texts)), 5, 8)
    leaves_df = forest.assign_leaves(signatures_df, 8)
    max_depth_df = leaves_df.groupBy(col("doc_id") >= 200).agg(F.max("depth"))
    assert_rows_equal(max_depth_df, [(False, 12), (True, 4)])


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_of_shuffled_path_and_star_graphs(spark, seed):
    path = random.Random(seed).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *[(leaf, 99) for leaf in range(50, 60)]]
    labels_df = merged(
        empty_labels(spark), create_df(spark, "low long, high long", map(sorted, edges))
    )
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 50) for node in (*range(51, 60), 99)
    ]
    assert_rows_equal(labels_df, expected)


def test_drop_near_duplicates_keeps_one_id_per_group_and_all_null_ids(spark):
    text = " ".join(random_words(50, 1))
    expected = [(-3, text), (-3, text), (None, text), (8, None), (9, None)]
    df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [*expected, (4, f"{text} tail"), (4, f"{text} tail"), (5, text)],
    )
    df = with_conflicting_columns(df)
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert_rows_equal(
        deduped_df, [(*CONFLICTING_COLUMN_NAMES, *row) for row in expected]
    )


def test_empty_input(spark):
    assert_rows_equal(drop_near_duplicates(documents(spark, [])), [])
