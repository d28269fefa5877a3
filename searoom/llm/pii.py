"""Detect and redact personally identifiable information (PII).

Regex patterns with validators detect email addresses, IPv4 addresses, card numbers and international phone numbers.
The tagger adds free-form entities such as names and street addresses. Both run in a single pass, without a shuffle.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.llm.pii_tagger import PiiTagger
from searoom.llm.rows import annotate, wrap_rows_in_struct
from searoom.llm.spans import replace_spans
from searoom.llm.texts import TextBatch

PATTERN_KINDS = ("email", "ip", "card", "phone")

# Every pattern match contains a digit or an @, so texts with neither can skip the regex search.
_IS_DIGIT_OR_AT_SIGN = bytes(byte in b"0123456789@" for byte in range(256))
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``kind, start, end`` for the leftmost, non-overlapping matches of each kind that pass validation."""
    search_start = 0
    # Scanning backward from each @ takes linear time, whereas a regex would retry from every letter of a long word.
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        search_start = domain.start()
        if start < domain.start():
            search_start = domain.end()
            yield "email", start, domain.end()
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _combine_spans(
    pattern_spans: list[tuple], tagger_spans: list[tuple]
) -> list[tuple]:
    """Return all pattern spans, plus the tagger spans that are not contained in any of them."""
    pattern_spans = sorted(pattern_spans, key=lambda span: span[1])
    starts = [span[1] for span in pattern_spans]
    max_ends = [0, *accumulate((span[2] for span in pattern_spans), max)]
    extra_spans = [
        (kind, start, end, False)
        for kind, start, end in tagger_spans
        if max_ends[bisect_left(starts, start + 1)] < end
    ]
    return sorted(
        [*((*span, True) for span in pattern_spans), *extra_spans],
        key=lambda span: span[1],
    )


def _detect_spans(tagger: PiiTagger, texts: TextBatch) -> tuple[list]:
    candidate_indices = np.unique(
        texts.text_numbers(np.flatnonzero(texts.codes(_IS_DIGIT_OR_AT_SIGN)))
    ).tolist()
    pattern_spans = {
        text_idx: list(find_pattern_spans(texts.string(text_idx)))
        for text_idx in candidate_indices
    }
    tagger_spans: dict[int, list[tuple]] = {}
    for text_idx, *span in tagger.spans(texts):
        tagger_spans.setdefault(text_idx, []).append(span)
    spans = [[]] * len(texts)
    for text_idx in pattern_spans.keys() | tagger_spans.keys():
        spans[text_idx] = _combine_spans(
            pattern_spans.get(text_idx, []), tagger_spans.get(text_idx, [])
        )
    return (spans,)


def find_personal_data(
    docs: DataFrame, tagger: PiiTagger, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and PII ``spans`` (``kind, start, end, by_pattern``) per row, including duplicates.

    Spans are sorted by start offset, with ties in ``PATTERN_KINDS`` order followed by tagger spans. Spans of different
    kinds may overlap. Null or empty text has no spans.
    """
    output_ddl = (
        "spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT, by_pattern: BOOLEAN>>"
    )
    return annotate(docs, partial(_detect_spans, tagger), output_ddl, keep)


def redact_personal_data(
    docs: DataFrame, tagger: PiiTagger, placeholder: str = "[PII]"
) -> DataFrame:
    """Replace each PII span with ``placeholder``. All rows, other columns and null texts are preserved."""
    redacted_row = F.col("row").withField(
        "text", replace_spans(F.col("row.text"), F.col("spans"), placeholder)
    )
    return (
        find_personal_data(wrap_rows_in_struct(docs, "text"), tagger, ["row"])
        .select(redacted_row.alias("row"))
        .select("row.*")
    )
