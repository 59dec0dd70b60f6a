import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    index_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, physical_plan
from tripmill.llm import decontamination
from tripmill.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)

TEN_WORDS = "one two three four five six seven eight nine ten"


def benchmark(spark, *items):
    return create_df(spark, "item_id long, text string", items)


def brute_force_contamination(text, items, width):
    def split_words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    words = split_words(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(text)) for item_id, text in items
    ):
        n = min(width, len(item_words))
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
        } - {()}
        for start in range(len(words) - n + 1):
            if tuple(words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                matched_item_ids.add(str(item_id))
    return len(words), len(hit_positions), sorted(matched_item_ids - {"None"})


@pytest.mark.parametrize("max_bytes", [1 << 20, 90], ids=["one pass", "several passes"])
def test_matches_brute_force(spark, max_bytes):
    rng = random.Random(5)

    def random_text(length):
        words = rng.choices(["a", "A", "b", "é", "É", "7"], k=length)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [
        (item_id, random_text(length))
        for item_id, length in enumerate([2, 3, 4, 9, 12, 15, 7], 7)
    ]
    items += [
        (8, items[0][1]),
        (None, random_text(4)),
        (20, None),
        (21, "..."),
        (22, "w5 w6 w7 w8 w9"),
    ]
    texts = [random_text(rng.randrange(40)) for _ in range(150)] + EDGE_CASE_TEXTS
    df = with_conflicting_columns(documents(spark, texts))
    rows_by_id = index_by_id(
        find_contamination(df, benchmark(spark, *items), 4, max_bytes)
    )
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        assert (
            row["n_words"],
            row["n_hit"],
            row["item_ids"],
        ) == brute_force_contamination(text, items, 4)


def test_ngrams_do_not_cross_document_boundaries(spark):
    df = documents(
        spark, ["one two three four five", "six seven eight nine ten"], tasks=1
    )
    assert (
        find_contamination(df, benchmark(spark, (1, TEN_WORDS)))
        .filter("n_hit > 0")
        .isEmpty()
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    def colliding_hashes(hashes, width):
        return np.zeros(max(len(hashes) - width + 1, 0), np.uint64)

    monkeypatch.setattr(decontamination, "window_hashes", colliding_hashes)
    index = decontamination._BenchmarkIndex([("1", "a b"), ("2", "c d")], 2)
    results = index.scan(pa.array(["a d", "x c d"])).to_pylist()
    assert [row["item_ids"] for row in results] == [[], ["2"]]


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark):
    clean_rows = [
        (1, TEN_WORDS[:-4]),
        (1, TEN_WORDS[:-4]),
        (None, "x"),
        (3, None),
        (4, ""),
    ]
    df = with_conflicting_columns(
        create_df(
            spark, DOCUMENT_SCHEMA, [*clean_rows, (5, f"So: {TEN_WORDS.upper()}!")]
        )
    )
    clean_df = drop_contaminated(df, benchmark(spark, (1, f"{TEN_WORDS} eleven")))
    assert clean_df.columns == df.columns
    assert "Exchange" not in physical_plan(clean_df)
    assert_rows_equal(
        clean_df, [(*CONFLICTING_COLUMN_NAMES, *row) for row in clean_rows]
    )


def test_remove_contaminated_spans_preserves_surrounding_text(spark):
    df = documents(
        spark, [f"Éa [{TEN_WORDS}] ü, Short ITEM.", "clean", None, TEN_WORDS]
    )
    clean_df = remove_contaminated_spans(
        df, benchmark(spark, (1, TEN_WORDS), (2, "short item"))
    )
    assert_rows_equal(clean_df, [(0, "Éa [] ü, ."), (1, "clean"), (2, None), (3, "")])


def test_empty_inputs(spark):
    assert_rows_equal(
        find_contamination(documents(spark, []), benchmark(spark, (1, TEN_WORDS))), []
    )
    assert_rows_equal(
        find_contamination(documents(spark, [TEN_WORDS]), benchmark(spark)),
        [(0, 10, 0, [], [])],
    )
