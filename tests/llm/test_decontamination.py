"""Tests for decontamination, checked against a brute-force n-gram lookup in pure Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from searoom.llm import decontamination
from searoom.llm.decontamination import (
    NgramIndex,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from searoom.llm.texts import TextBatch
from tests.building import create_df
from tests.llm.building import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
QUESTION = "What is the capital of the land that lies north of Spain?"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_overlap(text, items):
    ngram_index = defaultdict(set)
    words = tokenize(text)
    hit_positions = set()
    hit_item_ids = set()
    for item_id, item_words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(item_words) - 9, bool(item_words))):
            ngram_index[tuple(item_words[start : start + 10])].add(item_id)
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if matched_ids := ngram_index.get(tuple(words[start : start + length])):
                hit_positions.update(range(start, start + length))
                hit_item_ids |= matched_ids
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(hit_item_ids, key=lambda item_id: (item_id is None, item_id))),
    )


@pytest.mark.parametrize("part_bytes", [decontamination.PART_BYTES, 900])
def test_hit_counts_and_item_ids_match_reference(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    rng = random.Random(6)
    items = [
        (item_id, generate_text(length, 50 + item_id))
        for item_id, length in enumerate([4, 9, 10, 11, 30, 60])
    ]
    items += [
        (10, items[4][1]),
        items[3],
        (11, None),
        (12, "?!"),
        (None, "Unique"),
        (13, "across texts"),
    ]
    rows = [
        (
            doc_id,
            f"{generate_text(20, doc_id)} {' -- '.join(text.split()[rng.randint(0, 2) :])} {rng.choice(items[:6])[1].title()}",
        )
        for doc_id, (_, text) in enumerate(items[:6] * 5)
    ]
    rows += [
        (40, "UNIQUE"),
        (41, "unique ends across"),
        (42, "texts go on"),
        (43, items[5][1] * 3),
        *make_edge_case_rows(),
    ]
    actual = find_contamination(
        create_documents_df(spark, rows), create_df(spark, items, BENCHMARK_SCHEMA)
    ).collect()
    expected = Counter(
        (doc_id, *reference_overlap(text, items)) for doc_id, text in rows
    )
    assert Counter((*row[:3], tuple(row.item_ids)) for row in actual) == expected
    assert all(row.n_hit == sum(span.words for span in row.spans) for row in actual)


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        decontamination, "hash_windows", lambda hashes, length: np.zeros_like(hashes)
    )
    ngram_index = NgramIndex.of(
        pa.table({"item_id": [1, 2], "text": ["red fox", "blue jay"]}), 10
    )
    assert list(
        ngram_index.hits(TextBatch.of(["a red hen and a blue jay"]).words())
    ) == [(5, 2, {2})]


def test_removes_contaminated_spans_or_documents(spark):
    docs_df = create_documents_df(
        spark, [(1, f"😀 Quiz: {QUESTION.upper()} Paris."), *make_edge_case_rows()]
    )
    benchmark_df = create_df(spark, [(1, QUESTION)], BENCHMARK_SCHEMA)
    cleaned_rows = remove_contaminated_spans(docs_df, benchmark_df).collect()
    filtered_rows = drop_contaminated(docs_df, benchmark_df).collect()
    assert Counter(row[:2] for row in cleaned_rows) == Counter(
        [(1, "😀 Quiz: ? Paris."), *make_edge_case_rows()]
    )
    assert Counter(row[:2] for row in filtered_rows) == Counter(make_edge_case_rows())
    assert_extra_columns_preserved(cleaned_rows + filtered_rows)
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(
        cleaned_rows
    )
