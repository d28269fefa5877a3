"""Test the Kneser-Ney model and the quality rules against plain Python reference implementations."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from searoom.llm import kneser_ney
from searoom.llm.hash_arrays import HashArray
from searoom.llm.kneser_ney import KneserNeyModel
from searoom.llm.quality_rules import drop_low_quality, evaluate_quality
from tests.llm.building import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    words,
)


class ReferenceNgramModel:
    def __init__(self, texts, min_counts):
        self.order = len(min_counts)
        self.min_counts = min_counts
        self.after, self.discounts = defaultdict(dict), {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(self.order, 0, -1):
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            count_freqs, estimates = Counter(counts.values()), [0]
            if all(count_freqs[count] for count in (1, 2, 3, 4)):
                base_discount = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
                estimates = [
                    count
                    - (count + 1)
                    * base_discount
                    * count_freqs[count + 1]
                    / count_freqs[count]
                    for count in (1, 2, 3)
                ]
            self.discounts[n] = estimates if min(estimates) > 0 else [0.5, 1, 1.5]
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        padded = [None] * (self.order - 1) + text.split()
        return [tuple(padded[i : i + self.order]) for i in range(len(text.split()))]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.after[()]) + 1)
        next_word_counts = self.after[ngram[:-1]]
        lower_order_prob = self.probability(ngram[1:])
        discounted_probs = {
            word: (count - self.discounts[len(ngram)][min(count, 3) - 1])
            / sum(next_word_counts.values())
            for word, count in next_word_counts.items()
            if count >= self.min_counts[len(ngram) - 1]
        }
        return (
            discounted_probs.get(ngram[-1], 0)
            + (1 - sum(discounted_probs.values())) * lower_order_prob
        )

    def perplexity(self, text):
        return math.exp(
            -np.mean([math.log(self.probability(ngram)) for ngram in self.grams(text)])
        )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(0, 2**64 - 1), st.tuples(*[st.integers(0, 2**61)] * 2), min_size=1
    )
)
def test_unpack_sums_counts_across_packed_batches(entries):
    table = HashArray.summed(
        np.array(list(entries), np.uint64), np.array(list(entries.values()))
    )
    packed = table.pack(("grams", 2), (table.keys % np.uint64(3)).view(np.int64))
    merged = HashArray.unpack(pa.Table.from_batches([packed, packed]))
    assert (
        merged.keys.tolist() == sorted(entries)
        and merged.counts.tolist() == (2 * table.counts).tolist()
    )


@pytest.mark.parametrize(
    "min_counts, broadcast_bytes",
    [((1, 1, 1), 1 << 20), ((2, 4), 1 << 20), ((1, 2, 2), 0)],
)
def test_perplexities_match_reference_model(
    spark, monkeypatch, min_counts, broadcast_bytes
):
    limits = {
        "BROADCAST_BYTES": broadcast_bytes,
        "SHARD_TEXT_BYTES": 3000,
        "BLOCK_TEXT_BYTES": 3000,
        "TALLY_WORDS": 1,
    }
    for name, value in limits.items():
        monkeypatch.setattr(kneser_ney, name, value)
    rows = [
        (doc_id, " ".join(word[:4] for word in words(1 + 3 * doc_id, doc_id)))
        for doc_id in range(40)
    ]
    model = KneserNeyModel.count(
        create_documents_df(spark, [*rows, (50, None), (51, "")]), min_counts
    )
    reference_model = ReferenceNgramModel([text for _, text in rows], min_counts)

    rows.append((60, "ka never seen lo mi"))
    expected = {doc_id: reference_model.perplexity(text) for doc_id, text in rows} | {
        61: None
    }
    assert dict(
        model.score(create_documents_df(spark, [*rows, (61, None)])).collect()
    ) == pytest.approx(expected)


def reference_quality_metrics(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return *counts, len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens)


@pytest.fixture(scope="module")
def corpus():
    """Return clean rows in two languages, including one heavily duplicated text, and synthetic low-quality rows."""
    rng = random.Random(7)
    clean = [
        (doc_id, generate_text(150 + doc_id, doc_id), "en") for doc_id in range(150)
    ]
    clean += [
        (doc_id, " ".join(rng.choices(words(60, 0), k=200)), "simple")
        for doc_id in range(150, 200)
    ]
    clean += [(doc_id, generate_text(200, 200), "en") for doc_id in range(200, 500)]
    borderline_text = f"a b c d e {generate_text(40, 601)} a b c d e"
    clean += [(600, generate_text(10, 600), "en"), (601, borderline_text, "en")]
    low_quality = [
        generate_text(9, 700),
        borderline_text.replace(
            generate_text(40, 601), " ".join(generate_text(40, 601).split()[1:])
        ),
        " ".join(f"{word}#{rng.randrange(999)}<>" for word in words(300, 702)),
        " | ".join(words(300, 703)),
        "Buy now\n\n \nBuy now\n \nBuy now \n" * 9,
    ]
    return clean, [(700 + i, text, "en") for i, text in enumerate(low_quality)] + [
        (710, generate_text(200, 710), "simple")
    ]


def test_metrics_match_reference_and_only_low_quality_rows_are_rejected(spark, corpus):
    clean, low_quality = corpus
    rows = [*clean, *low_quality, *make_edge_case_rows()]
    results = evaluate_quality(create_documents_df(spark, rows)).collect()
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    expected = Counter(
        (row[0], *reference_quality_metrics(row[1] or "")) for row in rows
    )
    assert (
        Counter(tuple(row[column] for column in columns) for row in results) == expected
    )

    by_id = {row.doc_id: row for row in results}
    assert [row[0] for row in clean + low_quality if not by_id[row[0]].kept] == [
        row[0] for row in low_quality
    ]
    assert not any(by_id[doc_id].base_failed for doc_id in (702, 703, 710))
    assert (
        by_id[702].perplexity > by_id[702].max_perplexity
        and by_id[703].perplexity < by_id[703].min_perplexity
    )


def test_drops_low_quality_rows_sharing_an_id_with_valid_rows(spark, corpus):
    clean, low_quality = corpus
    clean = [*clean, clean[0], (None, generate_text(300, 800), "en")]
    filtered_rows = drop_low_quality(
        create_documents_df(
            spark, [*clean, *low_quality, (0, "short", "en"), (None, None, None)]
        )
    ).collect()
    assert Counter(row[:3] for row in filtered_rows) == Counter(clean)
    assert_extra_columns_preserved(filtered_rows)
