"""Test the attention network against numerical gradients and the classifier on held-out documents."""

import numpy as np
import pytest

from searoom.llm.attention import AttentionNetwork
from searoom.llm.quality_classifier import (
    PASSAGE_WORDS,
    encode_passages,
    train_classifier,
)
from searoom.llm.texts import TextBatch
from tests.building import create_df
from tests.llm.building import create_documents_df, make_edge_case_rows, words


def test_cross_entropy_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    instances = rng.normal(size=(9, 4))
    bag_sizes = np.array([1, 5, 3])
    labels = np.array([1.0, 0.0, 0.5])
    network = AttentionNetwork.fit(instances, bag_sizes, labels, steps=5)

    def loss():
        scores = network.forward(instances, bag_sizes).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for param, gradient in zip(
        vars(network).values(),
        network.gradients(instances, bag_sizes, labels),
        strict=True,
    ):
        direction = rng.normal(size=param.shape)
        base_loss = loss()
        param += 1e-7 * direction
        assert (loss() - base_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-2
        )


def test_passage_encoding_is_independent_of_batching():
    texts = [text for _, text in make_edge_case_rows()]
    features, passage_counts = encode_passages(TextBatch.of(texts))
    assert np.array_equal(
        features,
        np.vstack([encode_passages(TextBatch.of([text]))[0] for text in texts]),
    )
    assert passage_counts.tolist() == [
        max(1, -(-len((text or "").encode().split()) // PASSAGE_WORDS))
        for text in texts
    ]


def test_attention_identifies_corrupted_passage_from_document_labels(spark):
    def make_document(doc_id):
        """Generate eight passages, corrupting one of them if the document ID is odd."""
        indexed_words = enumerate(words(8 * PASSAGE_WORDS, doc_id))
        return " ".join(
            f"{word}$$" if doc_id % 2 and i // PASSAGE_WORDS == doc_id % 7 else word
            for i, word in indexed_words
        )

    docs_df = create_documents_df(
        spark,
        [
            *((doc_id, make_document(doc_id)) for doc_id in range(400)),
            *make_edge_case_rows(),
        ],
    )
    label_rows = [
        *((doc_id, 1 - doc_id % 2) for doc_id in range(300)),
        (0, 1),
        (1, None),
        (None, 1),
        (5000, 0),
        (906, 1),
        (907, 1),
    ]
    labels_df = create_df(spark, label_rows, "doc_id BIGINT, label INT")
    scored = (
        train_classifier(
            docs_df, labels_df, max_documents=280, max_passages=2000, steps=300
        )
        .score(docs_df)
        .collect()
    )

    held_out = [row for row in scored if row.doc_id in range(300, 400)]
    assert [row.score >= 0.5 for row in held_out] == [
        row.doc_id % 2 == 0 for row in held_out
    ]
    assert all(row.key_passage == row.doc_id % 7 for row in held_out if row.doc_id % 2)
    assert len(scored) == 400 + len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert {
        row.score
        for row in train_classifier(docs_df, labels_df.limit(0))
        .score(docs_df)
        .collect()
    } == {0.5}
