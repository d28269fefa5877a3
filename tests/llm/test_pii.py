"""Test the CRF against brute-force enumeration and PII detection on held-out text. All PII is synthetic."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from searoom.llm.crf import ChainCrf
from searoom.llm.pii import find_personal_data, find_pattern_spans, redact_personal_data
from searoom.llm.pii_examples import generate_synthetic_example, generate_seed_examples
from searoom.llm.pii_tagger import PiiTagger
from searoom.llm.texts import TextBatch
from tests.llm.building import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

LENGTHS = np.array([3, 1, 5, 2, 4])


def make_random_crf(seed, background=0.0):
    rng = np.random.default_rng(seed)
    crf = ChainCrf(rng.normal(size=(8, 3)), rng.normal(size=(3, 3)))
    crf.weights[0, 0] += background
    return (
        crf,
        rng.integers(8, size=(LENGTHS.sum(), 2)),
        rng.integers(3, size=LENGTHS.sum()),
    )


def path_scores(crf, features):
    """Return the score of every possible label path for one sequence."""
    return {
        path: sum(crf.weights[row, label].sum() for row, label in zip(features, path))
        + sum(crf.transitions[transition] for transition in zip((0, *path), (*path, 0)))
        for path in product(range(3), repeat=len(features))
    }


def split_sequences(values):
    return np.split(values, np.cumsum(LENGTHS)[:-1])


@pytest.mark.parametrize("seed, background", list(product(range(5), [0.0, 9.0])))
def test_viterbi_finds_highest_scoring_path(seed, background):
    crf, features, _ = make_random_crf(seed, background)
    best_paths = [
        max(scores, key=scores.get)
        for scores in (path_scores(crf, seq) for seq in split_sequences(features))
    ]
    assert crf.decode(features, LENGTHS).tolist() == [
        label for path in best_paths for label in path
    ]


def test_crf_gradients_match_finite_differences():
    crf, features, labels = make_random_crf(0)

    def loss():
        scored = zip(
            (path_scores(crf, seq) for seq in split_sequences(features)),
            split_sequences(labels),
        )
        return sum(
            np.logaddexp.reduce(list(scores.values())) - scores[tuple(path)]
            for scores, path in scored
        )

    for param, gradient in zip(
        vars(crf).values(), crf.gradients(features, labels, LENGTHS)
    ):
        for index in np.ndindex(param.shape):
            base_loss = loss()
            param[index] += 1e-6
            assert (loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-3
            )


def reference_pii_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(match):
        return (
            sum(
                int(char)
                for i, digit in enumerate(extract_digits(match)[::-1])
                for char in str(digit << i % 2)
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(match),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    matches = (
        (kind, match)
        for kind, (pattern, _) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if rules[kind][1](match[0])
    ]


def test_linear_time_patterns_match_reference_regexes():
    rng, kinds = random.Random(8), set()
    fragments = [
        "0",
        "255",
        "256",
        "0017",
        "4111",
        ".",
        ".",
        "1.",
        "@",
        "a",
        "b.c",
        " ",
        "-",
        "+",
        "+4",
        "(",
        "é",
        "٣",
    ]
    for text in ("".join(rng.choices(fragments, k=80)) for _ in range(1500)):
        assert list(find_pattern_spans(text)) == reference_pii_spans(text)
        kinds.update(kind for kind, *_ in find_pattern_spans(text))
    assert len(kinds) == 4
    assert list(find_pattern_spans(f"{'a' * 300_000} @ {'9' * 300_000}.1.1.1")) == []


@pytest.fixture(scope="module")
def tagger(spark):
    corpus_df = create_documents_df(
        spark,
        [
            *enumerate(generate_text(90, seed) for seed in range(900)),
            *make_edge_case_rows(),
        ],
    )
    return PiiTagger.train(generate_seed_examples(corpus_df))


def test_tagger_has_high_precision_and_recall_on_held_out_examples(tagger):
    rng = random.Random(99)
    examples = [
        generate_synthetic_example(generate_text(30, 5000 + seed), rng)
        for seed in range(1500)
    ]
    expected = {
        (i, *span.values())
        for i, example in enumerate(examples)
        for span in example["spans"]
    }
    predicted = set(
        tagger.spans(TextBatch.of([example["text"] for example in examples]))
    )
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_tagger_supplements_patterns_and_preserves_clean_text(spark, tagger):
    letter = (
        "😀 Dear Ingrid Olsen, you were born on 03/04/1985 and live at 12 Harbour Street.\n"
        "Call (555) 010-4477 or write to i.olsen@example.org about 4111 1111 1111 1111 from 10.0.0.1"
    )
    docs_df = create_documents_df(spark, [(1, letter), *make_edge_case_rows()])
    (spans,) = (
        row.spans for row in find_personal_data(docs_df, tagger).collect() if row.spans
    )
    assert [
        (span.kind, letter[span.start : span.end], span.by_pattern) for span in spans
    ] == [
        ("name", "Ingrid Olsen", False),
        ("birth_date", "03/04/1985", False),
        ("address", "12 Harbour Street", False),
        ("phone", "(555) 010-4477", False),
        ("email", "i.olsen@example.org", True),
        ("card", "4111 1111 1111 1111", True),
        ("ip", "10.0.0.1", True),
    ]
    redacted = "😀 Dear #, you were born on # and live at #.\nCall # or write to # about # from #"
    rows = redact_personal_data(docs_df, tagger, "#").collect()
    assert Counter(row[:2] for row in rows) == Counter(
        [(1, redacted), *make_edge_case_rows()]
    )
    assert_extra_columns_preserved(rows)


def test_tagger_trained_without_examples_returns_no_spans(spark):
    tagger = PiiTagger.train(
        generate_seed_examples(create_documents_df(spark, []), count=0)
    )
    assert list(tagger.spans(TextBatch.of(["Dear Ingrid Olsen", None]))) == []
