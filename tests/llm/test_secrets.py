"""Test secret detection against a plain Python reference. All credentials are synthetic."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from searoom.llm.secrets import find_secrets, max_window_entropy, redact_secrets
from tests.building import create_df
from tests.comparing import executed_plan
from tests.llm.building import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
)

RANDOM_KEY = "q7Zr2LxV9bKp4TnW8yHs3GdM6"


def reference_secret_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_detects_known_patterns_with_code_point_offsets(spark):
    rng = random.Random(2)
    fragments = [
        "ToKen",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        "AKIA",
        "Q7Z5R2L",
        "0a1b2c3d",
        "0a1b",
        "😀",
        "é ",
        "\n",
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=300))) for doc_id in range(40)]
    rows += [
        (50, "token: password = abcdefghijklmnop"),
        (51, "0123456789abcdef " * 3000),
        *make_edge_case_rows(),
    ]
    secrets_df = find_secrets(create_documents_df(spark, rows))
    actual = Counter(
        (doc_id, tuple(tuple(s) for s in spans if s.kind != "entropy"))
        for doc_id, spans in secrets_df.collect()
    )
    assert actual == Counter(
        (doc_id, reference_secret_spans(text or "")) for doc_id, text in rows
    )
    assert {span[0] for _, spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert not re.search("Python|Arrow|Exchange", executed_plan(secrets_df))


def test_incremental_entropy_matches_per_window_recomputation(spark):
    def entropy(window):
        return -sum(
            count / 20 * math.log2(count / 20) for count in Counter(window).values()
        )

    rng = random.Random(3)
    tokens = [
        "".join(rng.choices(string.hexdigits[: rng.randint(1, 22)], k=length))
        for length in range(18, 70)
    ]
    results = (
        create_df(spark, zip(tokens), "run STRING")
        .select(max_window_entropy(F.col("run"), string.hexdigits, 20))
        .collect()
    )
    expected = [
        max((entropy(token[i : i + 20]) for i in range(len(token) - 19)), default=None)
        for token in tokens
    ]
    assert [max_entropy for (max_entropy,) in results] == pytest.approx(
        expected, abs=1e-9
    )


def test_flags_high_entropy_strings_unless_allowlisted(spark):
    secrets = [
        RANDOM_KEY,
        "A" * 300 + RANDOM_KEY + "A" * 300,
        "9F3A71C0E5B82D46A1F7C9",
        "MZXW6YTBOI4DQK7RN2PLC5",
    ]
    non_secrets = [
        "3f2b8c1e-7a4d-4e9b-b5c6-0d1e2f3a4b5c",
        f"sha512-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        "AbstractWidgetFactoryBuilderImpl",
        "docs/2021/12/quick-brown-fox_jumps/v2",
        "aB1" * 10,
    ]
    docs_df = create_documents_df(
        spark, list(enumerate(f"é {token}." for token in secrets + non_secrets))
    )
    assert [list(map(tuple, row.spans)) for row in find_secrets(docs_df).collect()] == [
        *([("entropy", 2, 2 + len(token))] for token in secrets),
        *([] for _ in non_secrets),
    ]
    assert [
        row.doc_id
        for row in find_secrets(docs_df, ["^(q7|[^s])"])
        .where("size(spans) > 0")
        .collect()
    ] == [5]


def test_lowercase_and_uppercase_keys_have_equal_recall(spark):
    # These keys are randomly generated, not real credentials.
    rng = random.Random(4)
    keys = [
        "".join(rng.choices(string.ascii_lowercase + string.digits, k=20))
        for _ in range(1000)
    ]
    docs_df = create_documents_df(
        spark,
        [
            (case_id, text)
            for key in keys
            for case_id, text in enumerate((key, key.upper()))
        ],
    )
    detection_counts = Counter(
        case_id
        for case_id, spans in find_secrets(docs_df).collect()
        if any(s.kind == "entropy" for s in spans)
    )
    assert detection_counts[0] == detection_counts[1] > 900


def test_redaction_preserves_rows_and_non_secret_data(spark):
    row_with_secrets = (1, f'😀 token = "0a1b2c3d4e5f6a7b8c9d" and {RANDOM_KEY}')
    rows = redact_secrets(
        create_documents_df(spark, [row_with_secrets, *make_edge_case_rows()])
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        [(1, '😀 [SECRET]" and [SECRET]'), *make_edge_case_rows()]
    )
    assert_extra_columns_preserved(rows)
