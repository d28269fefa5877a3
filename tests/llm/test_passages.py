"""Tests for compact windows and passage deduplication, checked against brute-force comparison of word windows."""

import random
import re
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from searoom.llm import passages as passage_search
from searoom.llm.passages import (
    compact_windows,
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.llm.building import (
    assert_extra_columns_preserved,
    create_documents_df,
    replace_every_nth_word,
    make_edge_case_rows,
    words,
)


def generate_passage(count, seed):
    return " ".join(words(count, seed))


def shingles(text):
    tokens = text.encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)}


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 6), max_size=40), st.integers(1, 8))
def test_each_long_subsequence_has_one_window_rooted_at_its_min_hash(hashes, width):
    nodes = compact_windows(
        np.array(hashes, np.int64), np.array([0]), np.array([len(hashes)]), width
    ).T.tolist()
    for start in range(len(hashes)):
        for end in range(start + width, len(hashes) + 1):
            roots = [
                root for low, root, high in nodes if low <= start <= root < end <= high
            ]
            assert [hashes[root] for root in roots] == [min(hashes[start:end])]


@pytest.fixture(scope="module")
def texts():
    fragmented_passage = words(60, 7)
    injected_passages = {
        **{doc_id: generate_passage(50, 1) for doc_id in range(10, 50)},
        **{
            doc_id: generate_passage(50 + doc_id // 2, doc_id // 2)
            for doc_id in range(100, 140)
        },
        **dict.fromkeys((200, 201), generate_passage(49, 2)),
        210: generate_passage(400, 3),
        211: replace_every_nth_word(generate_passage(400, 3), 60),
        220: generate_passage(400, 4),
        221: replace_every_nth_word(generate_passage(400, 4), 12),
        230: f"{generate_passage(100, 5)} {generate_passage(60, 8)} {generate_passage(100, 6)}",
        231: f"{generate_passage(100, 5)} {generate_passage(100, 6)}",
        240: " ".join([generate_passage(70, 9)] * 3),
        **dict.fromkeys((250, 251), "again " * 200),
        260: f"{'tick ' * 90}{generate_passage(70, 13)} {'tick ' * 30}{'tock ' * 30}",
        261: "tick " * 40 + "tock " * 40,
        # Every shingle of this passage first appears in a document that contains only a short fragment of it.
        **{300 + i: " ".join(fragmented_passage[i : i + 12]) for i in range(49)},
        **dict.fromkeys((400, 401), " ".join(fragmented_passage)),
    }
    padded_texts = {
        doc_id: f"{generate_passage(60, -doc_id)} é{doc_id} {text} 😀{doc_id} {generate_passage(60, 1000 + doc_id)}"
        for doc_id, text in injected_passages.items()
    }
    return padded_texts | dict.fromkeys((500, 501), generate_passage(50, 12))


@pytest.fixture(scope="module")
def found(spark, texts):
    return find_repeated_passages(create_documents_df(spark, texts.items())).collect()


def test_matches_cover_all_exact_duplicates_of_earlier_passages(texts, found):
    covered_offsets = defaultdict(set)
    first_doc_by_window = {}
    duplicate_count = 0
    for row in found:
        covered_offsets[row.doc_id].update(range(row.start, row.end))
    for doc_id, text in sorted(texts.items()):
        tokens = list(re.finditer(r"\S+", text))
        for window in (tokens[i : i + 50] for i in range(len(tokens) - 49)):
            if (
                first_doc_by_window.setdefault(
                    tuple(word[0] for word in window), doc_id
                )
                < doc_id
            ):
                duplicate_count += 1
                assert covered_offsets[doc_id].issuperset(
                    range(window[0].start(), window[-1].end())
                ), doc_id
    assert duplicate_count > 1000


def test_matches_meet_length_and_similarity_thresholds(texts, found):
    for row in found:
        passage = texts[row.doc_id][row.start : row.end]
        passage_shingles = shingles(passage)
        source_shingles = shingles(
            texts[row.source_id][row.source_start : row.source_end]
        )
        assert row.source_id < row.doc_id and len(passage.split()) >= 50
        assert (
            0.8
            <= row.similarity
            == pytest.approx(
                len(passage_shingles & source_shingles)
                / len(passage_shingles | source_shingles)
            )
        )
    max_match_length = Counter(
        {
            row.doc_id: row.end - row.start
            for row in sorted(found, key=lambda row: row.end - row.start)
        }
    )
    assert max_match_length[211] > 0.95 * len(generate_passage(400, 3))
    assert max_match_length[201] == max_match_length[221] == max_match_length[240] == 0
    assert sum(row.doc_id < 50 for row in found) == 39


def surround_with_filler(doc_id, text):
    return f"{generate_passage(60, -doc_id)} é{doc_id} {text} 😀{doc_id} {generate_passage(60, 100_000 + doc_id)}"


def get_removed_offsets(spark, texts):
    removed_offsets = defaultdict(set)
    for row in find_repeated_passages(
        create_documents_df(spark, texts.items())
    ).collect():
        removed_offsets[row.doc_id].update(range(row.start, row.end))
    return removed_offsets


def get_passage_offsets(passage, text):
    return set(range(text.index(passage), text.index(passage) + len(passage)))


def test_finds_exact_duplicates_when_first_copy_is_truncated(spark):
    # Synthetic data: in each group of three documents, the first is truncated mid-passage.
    texts, passages = {}, {}
    for doc_id in range(1000, 1090, 3):
        prefix, passage = generate_passage(80, 10_000 + doc_id), words(
            52, 20_000 + doc_id
        )
        passages[doc_id + 2] = full_passage = " ".join(passage)
        texts |= {
            doc_id: f"{prefix} {' '.join(passage[:45])}",
            doc_id + 1: f"{prefix} {full_passage}",
            doc_id + 2: surround_with_filler(doc_id, full_passage),
        }
    removed_offsets = get_removed_offsets(spark, texts)
    assert [
        doc_id
        for doc_id, passage in passages.items()
        if not get_passage_offsets(passage, texts[doc_id]) <= removed_offsets[doc_id]
    ] == []
    assert all(
        removed_offsets[doc_id - 1] == set(range(len(texts[doc_id - 2])))
        for doc_id in passages
    )


def reference_near_duplicates(texts):
    """Yield by brute force each near-duplicate of an earlier document's window with the same first and last five words."""
    windows_by_boundary = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        tokens = list(re.finditer(r"\S+", text))
        for window in (tokens[i : i + 50] for i in range(len(tokens) - 49)):
            start, end = window[0].start(), window[-1].end()
            window_shingles, candidates = (
                shingles(text[start:end]),
                windows_by_boundary[
                    tuple(word[0] for word in window[:5] + window[-5:])
                ],
            )
            if any(
                source_id < doc_id
                and len(window_shingles & source_shingles)
                >= 0.8 * len(window_shingles | source_shingles)
                for source_id, source_shingles in candidates
            ):
                yield doc_id, set(range(start, end))
            candidates.append((doc_id, window_shingles))


def test_finds_near_duplicates_despite_earlier_fragments_and_variants(spark):
    # Synthetic data: fragments of a passage, followed by variants that each change one more word.
    texts = {}
    for base_id in range(1000, 2000, 100):
        passage = words(8, 30_000) + words(52, 30_000 + base_id)
        texts |= {
            base_id
            + i: surround_with_filler(base_id + i, " ".join(passage[i : i + 12]))
            for i in range(49)
        }
        for doc_id, position in enumerate((30, 20, 40, 25, 35, 15), base_id + 50):
            passage[position] = f"changed{doc_id}"
            texts[doc_id] = surround_with_filler(doc_id, " ".join(passage))
    removed_offsets = get_removed_offsets(spark, texts)
    expected = list(reference_near_duplicates(texts))
    duplicate_doc_ids = {doc_id for doc_id, _ in expected}
    assert len(duplicate_doc_ids) == 50
    assert sum(
        offsets <= removed_offsets[doc_id] for doc_id, offsets in expected
    ) >= 0.97 * len(expected)
    assert {
        doc_id for doc_id, offsets in removed_offsets.items() if offsets
    } <= duplicate_doc_ids


def test_preserves_first_occurrence_and_edge_case_rows(spark, cramped):
    shared_passage = generate_passage(70, 11)
    rows = [
        (1, f"First: {shared_passage}"),
        *[(2, f"😀 {shared_passage.replace(' ', '\n')} end")] * 2,
        (None, shared_passage),
        *make_edge_case_rows(),
    ]
    cleaned_rows = remove_repeated_passages(create_documents_df(spark, rows)).collect()
    assert Counter(row[:2] for row in cleaned_rows) == Counter(
        [rows[0], *[(2, "😀  end")] * 2, (None, ""), *make_edge_case_rows()]
    )
    assert_extra_columns_preserved(cleaned_rows)


def make_skewed_bucket_texts(kind):
    # Synthetic data: junk made of repeated words, or copies of one passage that each have a few words changed.
    rng, texts = random.Random(3), []
    for doc_id in range(300):
        if kind == "junk":
            tokens = [
                word
                for word in ("a", *rng.choices("abcdefgh", k=4))
                for _ in range(rng.randint(12, 18))
            ]
        else:
            tokens = words(80, 14)
            for position in rng.sample(range(80), rng.randint(2, 5)):
                tokens[position] = rng.choice(
                    [
                        "",
                        "often",
                        f"changed{doc_id}",
                        f"added{doc_id} {tokens[position]}",
                    ]
                )
        texts.append(" ".join(tokens))
    return texts


def find_matched_word_positions(texts):
    empty_spans = pa.array(
        [[]] * len(texts), pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    )
    keys = [{"id": doc_id} for doc_id in range(len(texts))]
    zeros = [0] * len(texts)
    nodes = pa.table(
        {"hash": zeros, "key": keys, "start": zeros, "text": texts, "cut": empty_spans}
    )
    matches = passage_search._search(
        passage_search.DEFAULT_MATCH_CONFIG, nodes
    ).to_pylist()
    return {
        (row["key"]["id"], position)
        for row in matches
        for position, word in enumerate(re.finditer(r"\S+", texts[row["key"]["id"]]))
        if row["start"] <= word.start() < row["end"]
    }


@pytest.mark.parametrize("kind", ["junk", "variants"])
def test_skewed_bucket_has_bounded_comparisons_per_document(kind):
    texts = make_skewed_bucket_texts(kind)
    with mock.patch.object(
        passage_search, "_similar_ranges", wraps=passage_search._similar_ranges
    ) as compare_spy:
        assert find_matched_word_positions(texts)
    assert compare_spy.call_count < 4 * len(texts)


@pytest.mark.parametrize("kind", ["junk", "variants"])
def test_bucket_search_matches_all_pairs_comparison(kind, monkeypatch):
    monkeypatch.setattr(passage_search, "SEARCH_BLOCK_ROWS", 8)
    texts = make_skewed_bucket_texts(kind)[:100]
    match_config = passage_search.DEFAULT_MATCH_CONFIG
    shingled = passage_search._ShingledTexts(
        passage_search.TextBatch.of(texts), match_config
    )
    expected = {
        (doc_id, position)
        for doc_id in range(len(texts))
        for source_id in range(doc_id)
        for _, low, high, *_ in passage_search._similar_ranges(
            shingled.only(doc_id), shingled.only(source_id), match_config
        )
        for position in range(low, high + match_config.shingle_words - 1)
    }
    assert expected and find_matched_word_positions(texts) == expected


@pytest.mark.parametrize("kind", ["junk", "variants"])
def test_skewed_bucket_compares_bounded_pairs_in_batches(kind):
    texts = make_skewed_bucket_texts(kind)
    with mock.patch.object(
        passage_search, "_similar_ranges", wraps=passage_search._similar_ranges
    ) as compare_spy:
        assert find_matched_word_positions(texts)
    pair_count = sum(len(call.args[0].low) for call in compare_spy.call_args_list)
    assert 5 * compare_spy.call_count < pair_count < 4 * len(texts)


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 7), min_size=1, max_size=14)] * 2)
def test_aligned_source_span_maximizes_shingle_matches_minus_mismatches(
    doc_hashes, source_hashes
):
    pairs = passage_search._TextPairs(
        *(
            passage_search._Shingles.of_one(np.uint64(hashes))
            for hashes in (doc_hashes, source_hashes)
        )
    )
    spans = [
        (low, high)
        for high in range(len(doc_hashes) + 1)
        for low in range(high)
        if set(doc_hashes[low:high]) & set(source_hashes)
    ]
    assume(spans)
    bounds = np.array(spans).T
    for (low, high), *alignment in zip(
        spans, *pairs.counterparts(*bounds, *pairs.surroundings(*bounds))
    ):
        span_shingles = set(doc_hashes[low:high])
        candidates = (
            slice(start, end)
            for end in range(len(source_hashes) + 1)
            for start in range(end)
        )
        best_span = max(
            candidates,
            key=lambda candidate, span_shingles=span_shingles: sum(
                1 if shingle in span_shingles else -1
                for shingle in source_hashes[candidate]
            ),
        )
        source_shingles = set(source_hashes[best_span])
        assert alignment == [
            best_span.start,
            best_span.stop,
            len(span_shingles & source_shingles) / len(span_shingles | source_shingles),
        ]


def test_duplicate_rows_do_not_produce_duplicate_matches(spark):
    rows = [
        (doc_id, surround_with_filler(doc_id, generate_passage(70, 15)))
        for doc_id in (1, 2)
    ] * 12
    assert [
        (row.doc_id, row.source_id)
        for row in find_repeated_passages(create_documents_df(spark, rows)).collect()
    ] == [(2, 1)]


def test_exact_duplicates_add_no_candidates_and_joins_do_not_fan_out_text(
    spark, monkeypatch
):
    # Synthetic data: many exact duplicates of one text, followed by a document that quotes it.
    duplicate_text = generate_passage(200, 16)
    docs_df = create_documents_df(
        spark,
        [
            *((doc_id, duplicate_text) for doc_id in range(40)),
            (40, surround_with_filler(40, duplicate_text)),
        ],
    )
    original_join, joined_dfs = type(docs_df).join, []

    def record_join(*args):
        joined_dfs.append(original_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(type(docs_df), "join", record_join)
    monkeypatch.setattr(passage_search, "release", mock.Mock())
    with mock.patch.object(
        passage_search, "_searched", wraps=passage_search._searched
    ) as search_spy:
        assert {row.doc_id for row in find_repeated_passages(docs_df).collect()} == set(
            range(1, 41)
        )
    assert (
        max(
            df.where(df.text == surround_with_filler(40, duplicate_text)).count()
            for df in joined_dfs
            if "text" in df.columns
        )
        == 1
    )
    assert search_spy.call_args.args[0].select("key").distinct().count() == 2


def test_hash_skew_handling_does_not_change_matches(
    spark, texts, found, cramped, monkeypatch
):
    monkeypatch.setattr(passage_search, "HASH_SLICE_ROWS", 3)
    assert Counter(
        find_repeated_passages(create_documents_df(spark, texts.items())).collect()
    ) == Counter(found)
