"""Detection and masking of personally identifiable information (PII).

For each PII type, a regular expression finds candidate spans, a checksum or range check validates
them, and nearby context words raise or lower their scores. Every pattern runs in linear time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tripmill.llm.runtime import map_texts

CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2
MIN_SCORE = 0.5

# Context words suggesting that a number is a non-personal identifier rather than PII.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build dummy invoice isbn order sample serial sku tracking version".split()
)
_CARD_CONTEXT_WORDS = frozenset(
    "amex card carte credit debit karte mastercard tarjeta visa".split()
)
_PHONE_CONTEXT_WORDS = frozenset(
    "call fax mobile phone tel telefon teléfono telephone téléphone".split()
)

_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_SPAN_TYPE = pa.struct(
    {"kind": "string", "start": "int32", "end": "int32", "score": "float64"}
)


class Span(NamedTuple):
    """A PII match from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recogniser:
    """Rules for matching, validating and scoring one type of PII.

    The pattern's first capture group is the span; a match without it only skips text. The pattern
    runs only on texts that match the ``trigger`` prefilter. If the base ``score`` is below
    ``MIN_SCORE``, a span is reported only when one of the context words in ``cues`` is nearby.
    """

    kind: str
    pattern: str
    is_valid: Callable[[str], bool]
    score: float
    cues: frozenset[str]
    trigger: str = "[0-9]"

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the leftmost valid matches that score at least ``MIN_SCORE``.

        Substrings of a rejected match are not retried.
        """
        for match in re.finditer(self.pattern, text):
            if match[1] and self.is_valid(match[1]):
                start, end = match.span(1)
                before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
                after = text[end : end + CONTEXT_CHARACTERS]
                context_words = _LETTERS_PATTERN.findall(f"{before} {after}".lower())
                score = self.score + CONTEXT_BONUS * (
                    not self.cues.isdisjoint(context_words)
                )
                score = round(
                    min(score, 1)
                    - NEGATIVE_CONTEXT_PENALTY
                    * (not _NEGATIVE_CONTEXT_WORDS.isdisjoint(context_words)),
                    2,
                )
                if score >= MIN_SCORE:
                    yield Span(self.kind, start, end, score)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits end in a valid Luhn check digit."""
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, digits[-1::-2] + doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Return whether an IBAN has a valid length and correct mod-97 check digits."""
    compact = account.replace(" ", "")
    values = (str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int("".join(values)) % 97 == 1


def _make_digit_validator(
    min_digits: int, max_digits: int, check: Callable[[str], bool] = bool
) -> Callable[[str], bool]:
    def is_valid(match: str) -> bool:
        digits = re.sub("[^0-9]", "", match)
        return min_digits <= len(digits) <= max_digits and check(digits)

    return is_valid


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_social_security_number(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# These base scores are high enough that negative context never takes them below MIN_SCORE.
BASE_RECOGNISERS = (
    Recogniser(
        "email",
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++",
        bool,
        0.9,
        frozenset("contact correo courriel email mail".split()),
        trigger="@",
    ),
    Recogniser(
        "ip",
        r"([0-9]++(?:\.[0-9]++){3})|[0-9]++",
        _is_ip_address,
        0.7,
        frozenset("address client host ip login server".split()),
    ),
    Recogniser(
        "card",
        r"([0-9](?:[ -]?[0-9])++)",
        _make_digit_validator(16, 19, passes_luhn),
        0.8,
        _CARD_CONTEXT_WORDS,
    ),
    Recogniser(
        "phone",
        r"(\+[0-9][ ().0-9-]+[0-9])",
        _make_digit_validator(8, 15),
        0.7,
        _PHONE_CONTEXT_WORDS,
    ),
)

RECOGNISERS = (
    *BASE_RECOGNISERS,
    Recogniser(
        "iban",
        r"\b([A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?))\b",
        passes_mod_97,
        0.9,
        frozenset("account bank compte cuenta iban konto".split()),
    ),
    Recogniser(
        "ssn",
        r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
        _is_social_security_number,
        0.4,
        frozenset("security social ssn".split()),
    ),
    Recogniser(
        "short_card",
        r"([0-9](?:[ -]?[0-9])++)",
        _make_digit_validator(13, 15, passes_luhn),
        0.4,
        _CARD_CONTEXT_WORDS,
    ),
    Recogniser(
        "local_phone",
        r"\+[ ().0-9-]++|(\(?[0-9][ ().0-9-]+[0-9])",
        _make_digit_validator(7, 11),
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def detect_pii(
    documents: DataFrame, recognisers: Sequence[Recogniser] = RECOGNISERS
) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` (kind, start, end, score) for each input row.

    Spans are ordered by recogniser and then by start offset. Spans of different kinds may overlap.
    A null or empty text has no spans.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans = [_find_spans(text, recognisers) for text in texts.to_pylist()]
        return pa.array(spans, pa.list_(_SPAN_TYPE))

    return_type = "array<struct<kind: string, start: int, end: int, score: double>>"
    spans = map_texts(documents.sparkSession, detect_batch, return_type)
    return documents.select("doc_id", spans.alias("spans"))


def mask_pii(
    documents: DataFrame, recognisers: Sequence[Recogniser] = RECOGNISERS
) -> DataFrame:
    """Replace each PII span in the documents with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, named after the first span. A null text
    becomes an empty string.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _mask_spans(text, _find_spans(text, recognisers))
                for text in texts.to_pylist()
            ]
        )

    return documents.withColumn(
        "text", map_texts(documents.sparkSession, mask_batch, "string")
    )


def _find_spans(text: str, recognisers: Sequence[Recogniser]) -> list[Span]:
    triggers = {recogniser.trigger for recogniser in recognisers}
    matched_triggers = {trigger for trigger in triggers if re.search(trigger, text)}
    return [
        span
        for recogniser in recognisers
        if recogniser.trigger in matched_triggers
        for span in recogniser.spans(text)
    ]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, last_end = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= last_end:
            parts += [text[last_end : span.start], f"[{span.kind.upper()}]"]
        last_end = max(last_end, span.end)
    return "".join(parts) + text[last_end:]
