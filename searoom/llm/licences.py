"""Detect licences using a positional index of their rarest words.

Spark computes the document frequency of each template word. Each template's words with the highest inverse document
frequency (IDF) are indexed with their positions. Every occurrence of an indexed word in a document then votes for
the template start position it implies. Candidates with enough votes are checked for the template's key phrases and
scored by sequence alignment. The index size depends only on the templates, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.llm.arrays import concat_ranges
from searoom.llm.licence_templates import MENTION_LABELS, TEMPLATES, LicenceTemplate
from searoom.llm.rows import annotate, iter_chunks
from searoom.llm.texts import IS_ALPHANUMERIC, TextBatch, WordSlices

MIN_SCORE = 0.7
# Index the rarer half of each template's words, but at least this many.
MIN_POSTINGS = 4
# Maximum distance, in words, that insertions and deletions may shift a word from its template position.
SLACK_WORDS = 4

_FILTER_SLOTS = 1 << 18


def _words(texts: TextBatch) -> WordSlices:
    return texts.lowered().words(IS_ALPHANUMERIC)


def _hashes(phrase: str) -> np.ndarray:
    return _words(TextBatch.of([phrase])).hashes()


class _PositionalIndex:
    """Positional index of a text batch, restricted to the word hashes in ``vocabulary``."""

    def __init__(self, texts: TextBatch, vocabulary: np.ndarray) -> None:
        self.words = _words(texts)
        self.hashes = self.words.hashes()
        prefilter = np.zeros(_FILTER_SLOTS, bool)
        prefilter[vocabulary % _FILTER_SLOTS] = True
        positions = np.flatnonzero(
            prefilter[self.hashes.view(np.int64) & (_FILTER_SLOTS - 1)]
        )
        positions = positions[np.isin(self.hashes[positions], vocabulary)]
        self.places = positions[np.argsort(self.hashes[positions], kind="stable")]
        self._sorted = self.hashes[self.places]

    def of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the given word hashes, grouped by word, and each word's occurrence count."""
        low, high = (
            np.searchsorted(self._sorted, hashes, side) for side in ("left", "right")
        )
        return self.places[concat_ranges(low, high - low)], high - low

    def of_phrase(self, phrase: np.ndarray) -> np.ndarray:
        """Return the start positions of exact ``phrase`` matches that lie within a single text."""
        positions = self.words.with_room(self.of(phrase[:1])[0], len(phrase))
        return positions[
            (self.hashes[positions[:, None] + np.arange(len(phrase))] == phrase).all(
                axis=1
            )
        ]


@dataclass(frozen=True)
class _IndexedTemplate:
    """A template's word hashes, their normalised IDF weights, and the positions of its indexed words."""

    label: str
    hashes: np.ndarray
    shares: np.ndarray
    posted: np.ndarray
    key_phrases: list[bytes]

    def starts(self, text_index: _PositionalIndex) -> Iterator[tuple[int, int]]:
        """Return (text ID, start position) candidates supported by at least half the postings, within ``SLACK_WORDS``."""
        positions, counts = text_index.of(self.hashes[self.posted])
        if 2 * np.count_nonzero(counts) < len(self.posted):
            return iter(())
        text_ids = text_index.words.text_numbers(positions)
        starts = positions - np.repeat(self.posted, counts)
        # Add a per-text offset so that votes from different texts never fall in the same window.
        votes = starts + text_ids * (len(self.hashes) + SLACK_WORDS)
        (candidates, first_indices), votes = np.unique(
            votes, return_index=True
        ), np.sort(votes)
        support = np.searchsorted(
            votes, candidates + SLACK_WORDS, "right"
        ) - np.searchsorted(votes, candidates - SLACK_WORDS)
        accepted = first_indices[2 * support >= len(self.posted)]
        return zip(text_ids[accepted].tolist(), starts[accepted].tolist())

    def score(self, region: bytes) -> float:
        """Return the IDF-weighted fraction of the template that aligns with the word hashes in ``region``."""
        matcher = SequenceMatcher(
            None,
            self.hashes.tolist(),
            np.frombuffer(region, np.uint64).tolist(),
            autojunk=False,
        )
        return round(
            sum(
                self.shares[start : start + size].sum()
                for start, _, size in matcher.get_matching_blocks()
            ),
            6,
        )

    def matches(self, text_index: _PositionalIndex) -> Iterator[tuple[int, float]]:
        """Yield (text ID, score) for each candidate region that contains all key phrases."""
        offsets = text_index.words.first
        cached_score = cache(self.score)
        for text_id, start in self.starts(text_index):
            low = start - 2 * SLACK_WORDS
            high = start + len(self.hashes) + 2 * SLACK_WORDS
            region = text_index.hashes[
                max(low, offsets[text_id]) : min(high, offsets[text_id + 1])
            ].tobytes()
            if all(phrase in region for phrase in self.key_phrases):
                yield text_id, cached_score(region)


def _document_frequencies(
    docs: DataFrame, vocabulary: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the document frequency of each word in the sorted ``vocabulary``, and the total row count."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for chunk in iter_chunks(batches):
            text_index = _PositionalIndex(TextBatch.of(chunk["text"]), vocabulary)
            word_ids = np.searchsorted(vocabulary, text_index.hashes[text_index.places])
            pairs = np.unique(
                text_index.words.text_numbers(text_index.places) * len(counts)
                + word_ids
            )
            counts += np.bincount(pairs % len(counts), minlength=len(counts))
            counts[-1] += len(chunk)
        yield pa.record_batch({"entry": np.arange(len(counts)), "rows": counts})

    counts = np.zeros(len(vocabulary) + 1, np.int64)
    partial_counts = docs.select("text").mapInArrow(
        count_partition, "entry BIGINT, rows BIGINT"
    )
    for word_id, num_docs in (
        partial_counts.groupBy("entry").agg(F.sum("rows")).collect()
    ):
        counts[word_id] = num_docs
    return counts[:-1], counts[-1]


@dataclass(frozen=True)
class LicenceIndex:
    """Indexed licence templates, plus the phrases to report as mentions wherever they occur."""

    vocabulary: np.ndarray
    entries: list[_IndexedTemplate]
    mentions: list[tuple[np.ndarray, str]]

    @staticmethod
    def build(
        docs: DataFrame,
        templates: Sequence[LicenceTemplate] = TEMPLATES,
        mentions: Mapping[str, str] = MENTION_LABELS,
    ) -> LicenceIndex:
        """Index ``templates`` using IDF computed over all rows of ``docs`` and the templates themselves."""
        template_hashes = [_hashes(template.text) for template in templates]
        phrases = [(_hashes(phrase), label) for phrase, label in mentions.items()]
        vocabulary = np.unique(
            np.concatenate([*template_hashes, *(phrase for phrase, _ in phrases)])
        )
        frequencies, num_docs = _document_frequencies(docs, vocabulary)
        frequencies = frequencies + sum(
            np.isin(vocabulary, hashes) for hashes in template_hashes
        )
        idf = np.log1p((num_docs + len(templates)) / np.maximum(frequencies, 1))

        def index_template(
            template: LicenceTemplate, hashes: np.ndarray
        ) -> _IndexedTemplate:
            weights = idf[np.searchsorted(vocabulary, hashes)]
            indexed_positions = np.argsort(-weights, kind="stable")[
                : max(MIN_POSTINGS, len(hashes) // 2)
            ]
            key_phrases = [_hashes(phrase).tobytes() for phrase in template.key_phrases]
            return _IndexedTemplate(
                template.label,
                hashes,
                weights / weights.sum(),
                indexed_positions,
                key_phrases,
            )

        return LicenceIndex(
            vocabulary, list(map(index_template, templates, template_hashes)), phrases
        )

    def scan(self, texts: TextBatch, min_score: float) -> tuple:
        """Compute the :func:`find_licences` output columns for a batch of texts."""
        text_index = _PositionalIndex(texts, self.vocabulary)
        mentions = [[] for _ in range(len(texts))]
        scores = [{} for _ in range(len(texts))]
        for phrase, label in self.mentions:
            positions = text_index.of_phrase(phrase)
            for text_id, position in zip(
                text_index.words.text_numbers(positions), positions
            ):
                mentions[text_id].append(
                    (position - text_index.words.first[text_id], label)
                )
        for template in self.entries:
            for text_id, score in template.matches(text_index):
                if score >= max(min_score, scores[text_id].get(template.label, 0)):
                    scores[text_id][template.label] = score
        return (
            text_index.words.counts,
            list(map(sorted, mentions)),
            [sorted(by_label.items()) for by_label in scores],
        )


def find_licences(
    docs: DataFrame,
    index: LicenceIndex | None = None,
    min_score: float = MIN_SCORE,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns plus ``n_words``, ``mentions`` and ``licences`` for every row, including duplicates.

    Words are alphanumeric runs with A-Z lowercased; non-ASCII characters count as letters. Each mention holds the
    ``word`` offset where an indexed phrase starts, and its ``label``. Each licence holds a ``label`` and its best
    template ``score``, which must be at least ``min_score``. Both arrays are sorted, and are empty for null or empty
    text. If ``index`` is omitted, one is built from the default templates and ``docs``.
    """
    index = index or LicenceIndex.build(docs)
    schema = """
        n_words BIGINT, mentions ARRAY<STRUCT<word: BIGINT, label: STRING>>,
        licences ARRAY<STRUCT<label: STRING, score: DOUBLE>>"""
    return annotate(docs, lambda texts: index.scan(texts, min_score), schema, keep)
