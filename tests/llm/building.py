"""Builders for synthetic test text and document tables."""

import random
from collections import Counter
from itertools import accumulate, product

from pyspark.sql import functions as F

from tests.building import create_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "size",
    "spans",
    "score",
    "fingerprint",
    "n_words",
    "origin",
    "kept",
    "block",
    "count",
    "a.b",
)

_SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sha", "té", "vo", "wi", "zu")
_WORDS = [
    "".join(parts)
    for length in (1, 2, 3, 4)
    for parts in product(_SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(2, len(_WORDS) + 2)))


def words(count, seed):
    return random.Random(seed).choices(_WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=count)


def generate_text(count, seed):
    """Generate ``count`` random words, split into sentences and lines."""
    rng = random.Random(seed)
    text = ""
    is_sentence_start = True
    for word in words(count, seed):
        separator = rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        text = text + (word.title() if is_sentence_start else word) + separator
        is_sentence_start = "." in separator
    return text.rstrip()


def replace_every_nth_word(text, n):
    """Return ``text`` with every nth word replaced."""
    return " ".join(
        "changed" if i % n == n // 2 else word for i, word in enumerate(text.split())
    )


def make_edge_case_rows():
    """Build ``(doc_id, text)`` rows with null, empty, blank and very long texts, duplicate rows and ids, and a null id."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "﻿😀 Éa b\x00c d"),
        (904, "x" * 70_000),
        (905, generate_text(170_000, 905)),
        *[(906, generate_text(80, 906))] * 3,
        (907, generate_text(70, 907)),
        (907, generate_text(90, 908)),
        (None, generate_text(60, 909)),
        (-(2**63), generate_text(60, 910)),
    ]


def create_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text, ...)`` tuples and add each of ``CONFLICTING_COLUMNS``."""
    return create_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def tally(df, *columns):
    """Count the rows for each distinct combination of values in ``columns``."""
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_extra_columns_preserved(rows):
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
