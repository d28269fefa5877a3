"""Tests for licence detection on injected notices, with mentions checked against a pure Python reference."""

import random
import re
from collections import Counter

from searoom.llm.licence_templates import MENTION_LABELS, TEMPLATES
from searoom.llm.licences import find_licences
from tests.llm.building import create_documents_df, make_edge_case_rows, generate_text


def test_finds_all_mentions_at_correct_word_positions(spark):
    def reference_mentions(text):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        phrases = [(phrase.split(), label) for phrase, label in MENTION_LABELS.items()]
        mentions = (
            (i, label)
            for i in range(len(words))
            for phrase, label in phrases
            if words[i : i + len(phrase)] == phrase
        )
        return len(words), tuple(mentions)

    rng = random.Random(9)
    fragments = [
        "CC",
        "by",
        "MIT",
        "License",
        "apache",
        "GNU general\nPUBLIC",
        "é",
        " ",
        " ",
        " ",
        "-",
        "_",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=400))) for doc_id in range(30)
    ] + [(40, "cc"), (41, "by"), *make_edge_case_rows()]
    results = find_licences(create_documents_df(spark, rows)).collect()
    actual = Counter(
        (row.doc_id, row.n_words, tuple(map(tuple, row.mentions))) for row in results
    )
    assert actual == Counter(
        (doc_id, *reference_mentions(text)) for doc_id, text in rows
    )
    assert {mention.label for row in results for mention in row.mentions} == set(
        MENTION_LABELS.values()
    )
    assert not any(row.licences for row in results if not row.mentions)


def test_licence_match_requires_aligned_words_and_all_key_phrases(spark):
    mit_text = TEMPLATES[0].text
    cases = [(template.text, [template.label]) for template in TEMPLATES]
    cases += [
        (
            mit_text.upper()
            .replace("\n", "\n * ")
            .replace("ANY PERSON", "EACH AND EVERY PERSON"),
            ["mit"],
        ),
        (mit_text.replace("free of charge", "for a fee"), []),
        (f" {generate_text(40, 1)} ".join(mit_text.split(",")), []),
        (f"{mit_text}\n\nAll rights reserved.", ["all-rights-reserved", "mit"]),
        ("Licensed under the Apache License, Version 1.1", []),
    ]
    rows = [
        (n, f"{generate_text(n % 3 * 40, n)}\n{text}\n{generate_text(n % 2 * 40, -n)}")
        for n, (text, _) in enumerate(cases)
    ]
    results = (
        find_licences(create_documents_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert [[licence.label for licence in row.licences] for row in results] == [
        labels for _, labels in cases
    ]
    assert {row.licences[0].score for row in results[: len(TEMPLATES)]} == {1.0}
    assert 0.9 < results[len(TEMPLATES)].licences[0].score < 1
