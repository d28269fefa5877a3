"""Test tokenization, offset conversion and span operations against plain Python references."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from searoom.llm.spans import covered_length, replace_spans, prefix_scan
from searoom.llm.texts import IS_ALPHANUMERIC, IS_NOT_WHITESPACE, TextBatch
from tests.building import create_df

TEXTS = st.lists(
    st.none() | st.text("aB9 \n\t.é😀\x00\x1f\xa0_", max_size=40), max_size=6
)


@pytest.mark.parametrize(
    "alphabet, pattern",
    [
        (IS_NOT_WHITESPACE, r"[^\x20\x09-\x0D]+"),
        (IS_ALPHANUMERIC, r"[0-9A-Za-z\x80-\U0010ffff]+"),
    ],
    ids=["blank", "letters"],
)
@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenization_matches_reference_regex(alphabet, pattern, texts):
    batch = TextBatch.of(texts)
    words = batch.words(alphabet)
    matches = [list(re.finditer(pattern, text or "")) for text in texts]
    expected_words = [match[0] for text_matches in matches for match in text_matches]
    assert words.counts.tolist() == list(map(len, matches))
    spans = batch.code_points(np.stack([words.starts, words.ends])).T.tolist()
    assert spans == [
        list(match.span()) for text_matches in matches for match in text_matches
    ]
    assert words.joined().data.decode() == "".join(
        f"{word} " for word in expected_words
    )
    assert (
        len(set(words.hashes()))
        == len(set(expected_words))
        == len(set(zip(words.hashes(), expected_words)))
    )


def test_spans_are_merged_counted_and_replaced(spark):
    rng = random.Random(1)
    text = "﻿a😀b﻿é\x00cdefghij"
    cases = [
        [tuple(sorted(rng.sample(range(len(text) + 1), 2))) for _ in range(i % 5)]
        for i in range(60)
    ]
    df = create_df(
        spark,
        [(text, spans) for spans in cases],
        "text STRING, spans ARRAY<STRUCT<start: INT, end: INT>>",
    )
    spans = F.col("spans")
    results = df.select(
        replace_spans(F.col("text"), spans, "#"),
        covered_length(spans),
        prefix_scan(spans["end"]),
    ).collect()
    for case_spans, (replaced, n_covered, prefix_sums) in zip(
        cases, results, strict=True
    ):
        masked = "".join(
            "#" if any(start <= pos < end for start, end in case_spans) else char
            for pos, char in enumerate(text)
        )
        assert (replaced, n_covered) == (re.sub("#+", "#", masked), masked.count("#"))
        assert prefix_sums == np.cumsum([end for _, end in case_spans]).tolist()


def test_converts_code_point_offsets_to_byte_offsets():
    texts = ["é😀 a", "", "plain", "語é"]
    batch = TextBatch.of(texts)
    for i, text in enumerate(texts):
        byte_offsets = batch.positions(
            np.full(len(text) + 1, i), np.arange(len(text) + 1)
        )
        assert [
            batch.data[start:end].decode()
            for start, end in zip(byte_offsets, byte_offsets[1:])
        ] == list(text)
