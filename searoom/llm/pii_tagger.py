"""Tag PII with a conditional random field (CRF) over word shape and context features."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searoom.llm.arrays import sizes_to_segment_ids, lookup_indices, find_runs
from searoom.llm.crf import ChainCrf
from searoom.llm.texts import TextBatch, hash_slices

# Each template is an (attribute, relative token offset) pair. "shape" is a word shape such as "Xx" or "ddd-dddd",
# "outline" also collapses runs of digits, and "gap" is the character after the token.
FEATURE_TEMPLATES = (
    *(("word", offset) for offset in (-3, -2, -1, 0, 1, 2)),
    *(
        (attribute, offset)
        for attribute in ("shape", "outline")
        for offset in (-1, 0, 1)
    ),
    *(("gap", offset) for offset in (-1, 0)),
)
# Rarer training values are treated as out-of-vocabulary, so the model learns to handle unseen values.
MIN_OCCURRENCES = 5

_CONTEXT_RADIUS = max(abs(offset) for _, offset in FEATURE_TEMPLATES)
_SPACE, _DIGIT = ord(" "), ord("d")
_SHAPE_CLASSES = {
    **dict.fromkeys(range(128, 256), "x"),
    **dict.fromkeys(string.ascii_lowercase.encode(), "x"),
    **dict.fromkeys(string.ascii_uppercase.encode(), "X"),
    **dict.fromkeys(string.digits.encode(), "d"),
    **dict.fromkeys((string.whitespace + ',;:!?"<>=|{}*#').encode(), " "),
}
_SHAPE_TABLE = "".join(
    _SHAPE_CLASSES.get(byte, chr(byte)) for byte in range(256)
).encode()


class _Tokens:
    """Tokens and their attributes for a batch of texts. Each line is one sequence."""

    def __init__(self, texts: TextBatch) -> None:
        shapes = texts.codes(_SHAPE_TABLE).copy()
        shapes[:-1][(shapes[:-1] == ord(".")) & (shapes[1:] == _SPACE)] = _SPACE
        self.starts, self.ends = find_runs(shapes != _SPACE)
        is_run_start = np.diff(shapes, prepend=np.uint8(_SPACE)) != 0
        self.attributes = {
            "word": hash_slices(texts.data.lower(), self.starts, self.ends),
            "shape": self._hashes(shapes[is_run_start | (shapes == _DIGIT)]),
            "outline": self._hashes(shapes[is_run_start]),
            "gap": texts.codes()[self.ends],
        }
        lengths = np.diff(
            np.searchsorted(self.starts, np.flatnonzero(texts.codes() == ord("\n"))),
            prepend=0,
        )
        self.lengths = lengths[lengths > 0]

    @staticmethod
    def _hashes(shapes: np.ndarray) -> np.ndarray:
        return hash_slices(shapes.tobytes(), *find_runs(shapes != _SPACE))

    def features(self, vocab: dict[str, np.ndarray]) -> tuple[np.ndarray, int]:
        """Return the feature index for each token and template, and the total number of features.

        Each template has one index per vocabulary value, one for unknown values, and one for padding beyond the line.
        """
        positions = np.arange(len(self.starts)) + _CONTEXT_RADIUS * (
            sizes_to_segment_ids(self.lengths) + 1
        )
        padded = {}
        for name, values in self.attributes.items():
            padded[name] = np.full(
                len(positions) + _CONTEXT_RADIUS * (len(self.lengths) + 1),
                len(vocab[name]) + 1,
            )
            padded[name][positions] = lookup_indices(vocab[name], values)
        features = np.empty((len(FEATURE_TEMPLATES), len(positions)), np.int32)
        num_features = 0
        for row, (name, offset) in zip(features, FEATURE_TEMPLATES):
            row[:] = padded[name][positions + offset] + num_features
            num_features += len(vocab[name]) + 2
        return features.T, num_features


@dataclass(frozen=True)
class PiiTagger:
    """A trained CRF, its vocabulary for each attribute, and the entity kinds for labels 1 and above."""

    field: ChainCrf
    known: dict[str, np.ndarray]
    kinds: list[str]

    @staticmethod
    def train(
        examples: DataFrame,
        max_examples: int = 20_000,
        max_chars: int = 4_000_000,
        steps: int = 600,
    ) -> PiiTagger:
        """Train a tagger on ``text, spans`` rows, where each span has ``kind, start, end``.

        Samples the first ``max_examples`` rows in hash order, up to a total of ``max_chars`` characters. Null spans
        mean the text contains no PII. If there are no spans at all, the tagger detects nothing.
        """
        sampled_df = examples.select(
            "text", "spans", F.xxhash64("text", "spans").alias("draw")
        )
        sampled_df = (
            sampled_df.where(F.length("text") <= max_chars)
            .orderBy("draw")
            .limit(max_examples)
        )
        cumulative_window = Window.orderBy("draw").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sample = (
            sampled_df.withColumn(
                "fits", F.sum(F.length("text")).over(cumulative_window) <= max_chars
            )
            .where("fits")
            .toArrow()
        )
        spans = [text_spans or [] for text_spans in sample["spans"].to_pylist()]
        return PiiTagger.fit(
            TextBatch.of(sample["text"].combine_chunks()), spans, steps
        )

    @staticmethod
    def fit(texts: TextBatch, spans: list[list[dict]], steps: int) -> PiiTagger:
        """Fit a tagger on an in-memory sample. A token is labelled with the kind of a span that overlaps it."""
        tokens = _Tokens(texts)
        kinds = sorted({span["kind"] for text_spans in spans for span in text_spans})
        token_offsets = np.searchsorted(tokens.starts, texts.offsets)
        starts = texts.code_points(tokens.starts)
        ends = texts.code_points(tokens.ends)
        labels = np.zeros(len(starts), np.int64)
        for low, high, text_spans in zip(token_offsets, token_offsets[1:], spans):
            for span in text_spans:
                overlapping = (starts[low:high] < span["end"]) & (
                    ends[low:high] > span["start"]
                )
                labels[low:high][overlapping] = kinds.index(span["kind"]) + 1

        value_counts = {
            name: np.unique(values, return_counts=True)
            for name, values in tokens.attributes.items()
        }
        vocab = {
            name: values[counts >= MIN_OCCURRENCES]
            for name, (values, counts) in value_counts.items()
        }
        features, num_features = tokens.features(vocab)
        return PiiTagger(
            ChainCrf.fit(
                features, labels, tokens.lengths, (num_features, len(kinds) + 1), steps
            ),
            vocab,
            kinds,
        )

    def spans(self, texts: TextBatch) -> Iterator[tuple[int, str, int, int]]:
        """Return ``text index, kind, start, end`` for each run of tokens in a line with the same entity label."""
        tokens = _Tokens(texts)
        labels = self.field.decode(tokens.features(self.known)[0], tokens.lengths)
        run_keys = labels + (len(self.kinds) + 1) * sizes_to_segment_ids(tokens.lengths)
        first_tokens = np.flatnonzero(
            (labels > 0) & (np.diff(run_keys, prepend=-1) != 0)
        )
        last_tokens = np.flatnonzero((labels > 0) & (np.diff(run_keys, append=-1) != 0))
        starts, ends = texts.code_points(
            np.stack([tokens.starts[first_tokens], tokens.ends[last_tokens]])
        ).tolist()
        kinds = (self.kinds[label - 1] for label in labels[first_tokens])
        return zip(
            texts.text_numbers(tokens.starts[first_tokens]).tolist(),
            kinds,
            starts,
            ends,
        )
