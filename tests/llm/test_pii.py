"""PII detection and masking tests. All addresses and numbers in this module are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df
from tripmill.llm import pii

CARD_NUMBER = "4111 1111 1111 1111"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.+- ()é07",
    "b@c.d",
    "1.2.",
    "256",
    "0000",
    CARD_NUMBER,
    "+49 30",
    " order version ",
]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    """Compute the expected base recogniser spans using naive backtracking regexes."""

    def is_valid(kind, match):
        digits = [int(char) for char in reversed(match) if char.isdigit()]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def detect_spans(text):
    spans = (span for recogniser in pii.RECOGNISERS for span in recogniser.spans(text))
    return [(span.kind, text[span.start : span.end], span.score) for span in spans]


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_patterns(text):
    spans = [
        span[:3]
        for recogniser in pii.BASE_RECOGNISERS
        for span in recogniser.spans(text)
    ]
    assert spans == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f"paid {CARD_NUMBER}.", [("card", CARD_NUMBER, 0.8)]),
        (f"Visa {CARD_NUMBER}", [("card", CARD_NUMBER, 1.0)]),
        (f"tracking {CARD_NUMBER}", [("card", CARD_NUMBER, 0.6)]),
        ("card 4111 1111 1111 1112", []),
        ("version 1.2.3.4", [("ip", "1.2.3.4", 0.5)]),
        ("300.1.2.3.4", []),
        ("a@b.c_d@e.f", [("email", "a@b.c", 0.9), ("email", "_d@e.f", 0.9)]),
        (
            "to GB82 WEST 1234 5698 7654 32",
            [("iban", "GB82 WEST 1234 5698 7654 32", 0.9)],
        ),
        ("to GB83WEST12345698765432", []),
        ("SSN: 219-09-9999", [("ssn", "219-09-9999", 0.7)]),
        ("part 219-09-9999", []),
        ("SSN: 000-09-9999", []),
        ("amex 378282246310005", [("short_card", "378282246310005", 0.7)]),
        ("call (030) 555-0142 now", [("local_phone", "(030) 555-0142", 0.6)]),
        ("call about order 5550142", []),
        ("call +1 (202) 555-0142", [("phone", "+1 (202) 555-0142", 1.0)]),
    ],
)
def test_validates_checksums_and_adjusts_scores_by_context(text, expected):
    assert detect_spans(text) == expected


@pytest.mark.parametrize("unit", ["a", "1", "1.", "1 ", "+1 ", "a@", "(", "AB12"])
def test_long_near_matches_avoid_catastrophic_backtracking(unit):
    start_time = time.process_time()
    detect_spans(unit * 100_000 + "@")
    assert time.process_time() - start_time < 10


def test_offsets_are_in_code_points_and_edge_case_texts_have_no_spans(spark):
    df = with_conflicting_columns(
        documents(spark, ["😀é a@b.example", *EDGE_CASE_TEXTS])
    )
    rows_by_id = index_by_id(pii.detect_pii(df))
    assert rows_by_id.pop(0)["spans"] == [
        {"kind": "email", "start": 3, "end": 14, "score": 0.9}
    ]
    assert [row["spans"] for row in rows_by_id.values()] == [[]] * len(EDGE_CASE_TEXTS)


def test_mask_pii_merges_overlapping_spans_and_preserves_all_rows(spark):
    duplicate_row = (1, "ask x@10.0.0.1.example or +1 202 555 0142.")
    masked_df = pii.mask_pii(
        create_df(spark, DOCUMENT_SCHEMA, [duplicate_row, duplicate_row, (None, None)])
    )
    assert_rows_equal(masked_df, [(1, "ask [EMAIL] or [PHONE].")] * 2 + [(None, "")])


def test_empty_input(spark):
    assert_rows_equal(pii.detect_pii(documents(spark, [])), [])
