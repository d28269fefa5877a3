"""Tests for source mixing, checked against a pure Python reference for redistributing the word budget."""

import re
from collections import Counter

import pytest

from searoom.llm.mixing import MixConfig, build_mix, plan_mix
from tests.comparing import executed_plan
from tests.llm.building import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

RECIPE = MixConfig(weights=(1, 2, 3))
SOURCES = ["big"] * 12 + ["", "Z", "é", "😀", "￮", None, "mid", "mid", "mid"]
ROWS = [
    *(
        (
            doc_id,
            generate_text(5 + doc_id % 37, doc_id),
            None,
            SOURCES[doc_id % len(SOURCES)],
        )
        for doc_id in range(200)
    ),
    (300, None, None, "wordless"),
    (301, "lone", None, "tiny"),
]


def size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_redistributed_targets(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += size(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: 1 + i % 3 for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if words_per_weight * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        targets, weights = targets | capped, {
            source: weights[source] for source in weights if source not in capped
        }


@pytest.fixture(scope="module")
def plan(spark):
    plan_df = plan_mix(create_documents_df(spark, ROWS), RECIPE)
    assert not re.search("Python|Arrow", executed_plan(plan_df))
    return {row.doc_id: row for row in plan_df.collect()}


def test_each_source_meets_target_word_count(plan):
    targets = reference_redistributed_targets(ROWS)
    sampled_words = Counter()
    truncated_docs = Counter()
    for doc_id, text, _, source in ROWS:
        assert (plan[doc_id].size, plan[doc_id].target) == (
            size(text),
            pytest.approx(targets[source]),
        )
        assert plan[doc_id].taken <= 3 * size(text)
        sampled_words[source] += plan[doc_id].taken
        truncated_docs[source] += plan[doc_id].taken % max(size(text), 1) > 0
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert (
        sampled_words["tiny"],
        sampled_words["wordless"],
        max(truncated_docs.values()),
    ) == (3, 0, 1)
    assert {0, 1, 2, 3} <= {row.taken / row.size for row in plan.values() if row.size}


def test_mix_matches_plan_regardless_of_row_order(spark, plan, cramped):
    rows = build_mix(
        create_documents_df(spark, ROWS[::-1]).repartition(5), RECIPE
    ).collect()
    texts = {doc_id: text for doc_id, text, *_ in ROWS}
    sampled_words = Counter()
    for row in rows:
        assert size(row.text) == row.taken and texts[row.doc_id].startswith(row.text)
        sampled_words[row.doc_id] += row.taken
    assert sampled_words == Counter({doc_id: row.taken for doc_id, row in plan.items()})
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    assert_extra_columns_preserved(rows)


def test_named_weights_with_edge_case_and_duplicate_rows(spark):
    edge_case_rows = [(*row, None, None) for row in make_edge_case_rows()]
    rows = [
        *edge_case_rows,
        *[(1, generate_text(50_000, 1), None, "copies")] * 4,
        (2, "not asked for", None, "other"),
    ]
    plan_rows = plan_mix(
        create_documents_df(spark, rows),
        MixConfig({None: 3, "copies": 1, "absent": 9}, share=0.5),
    ).collect()
    word_budget = sum(size(row[1]) for row in rows) / 2
    duplicate_allocations = [row.taken for row in plan_rows if row.doc_id == 1]
    assert Counter(row[:2] for row in plan_rows) == Counter(
        (row[0], size(row[1])) for row in rows
    )
    assert duplicate_allocations == [round(word_budget / 4) // 4] * 4
    assert sum(row.taken for row in plan_rows if row.doc_id != 1) == pytest.approx(
        3 * word_budget / 4, abs=0.5
    )
    assert [row.taken for row in plan_rows if row.doc_id == 2] == [0]


def test_mix_config_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixConfig({"web": -1})
