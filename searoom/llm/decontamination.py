"""Detect and remove benchmark contamination in training documents.

The hashes of the benchmark's word n-grams are broadcast as an index. Every document n-gram is looked up in it, and
each match is verified word by word to rule out hash collisions. The lookup does not shuffle the documents. A benchmark
too large for one broadcast is split into shards, which are scanned sequentially.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.llm.arrays import depth, concat_ranges, find_runs
from searoom.llm.rows import annotate, wrap_rows_in_struct
from searoom.llm.spans import replace_spans
from searoom.llm.texts import IS_ALPHANUMERIC, TextBatch, WordSlices, hash_windows
from searoom.operators.joins import lookup_join
from searoom.workspace import materialize, get_metric

WINDOW_WORDS = 10
# Bytes of benchmark text per broadcast. For prose, the index is about nine times this size.
PART_BYTES = 8 << 20


def _words(texts: TextBatch) -> WordSlices:
    return texts.lowered().words(IS_ALPHANUMERIC)


def _get_ngram(words: WordSlices, start: int, length: int) -> tuple[bytes, ...]:
    return tuple(map(words.spelling, range(start, start + length)))


@dataclass(frozen=True)
class NgramIndex:
    """An index of benchmark n-grams, sorted by hash. ``occupied`` marks non-empty hash buckets to prefilter lookups."""

    hashes: np.ndarray
    occupied: np.ndarray
    places: np.ndarray
    lengths: np.ndarray
    item_ids: list
    item_words: dict

    @staticmethod
    def of(items: pa.Table, ngram_size: int) -> NgramIndex:
        """Index ``item_id, text`` rows. An item shorter than ``ngram_size`` is one n-gram; one without words has none."""
        words = _words(TextBatch.of(items["text"].combine_chunks()))
        lengths = np.minimum(words.counts, ngram_size)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        positions = concat_ranges(words.first[:-1], counts)
        word_hashes = words.hashes()
        hashes = np.zeros(len(positions), np.uint64)
        for length in np.unique(lengths).tolist():
            mask = np.repeat(lengths == length, counts)
            hashes[mask] = hash_windows(word_hashes, length)[positions[mask]]
        occupied = np.zeros(1 << max(20, (8 * len(hashes)).bit_length()), bool)
        occupied[hashes & np.uint64(len(occupied) - 1)] = True
        order = np.argsort(hashes)
        return NgramIndex(
            hashes[order],
            occupied,
            positions[order],
            lengths,
            items["item_id"].to_pylist(),
            vars(words),
        )

    def hits(self, words: WordSlices) -> Iterator[tuple[int, int, frozenset]]:
        """Yield ``(position, length, item_ids)`` for each occurrence of an indexed n-gram in ``words``."""
        item_words = WordSlices(**self.item_words)
        word_hashes = words.hashes()
        match_cache: dict[tuple[bytes, ...], frozenset] = {}
        for length in np.unique(self.lengths[self.lengths > 0]).tolist():
            hashes = hash_windows(word_hashes, length)
            positions = np.flatnonzero(
                self.occupied[hashes.view(np.int64) & (len(self.occupied) - 1)]
            )
            positions = words.with_room(positions, length)
            left, right = (
                np.searchsorted(self.hashes, hashes[positions], side)
                for side in ("left", "right")
            )
            for position, start, end in np.column_stack([positions, left, right])[
                left < right
            ].tolist():
                ngram = _get_ngram(words, position, length)
                if ngram not in match_cache:
                    candidates = zip(
                        self.places[start:end],
                        item_words.text_numbers(self.places[start:end]),
                    )
                    matches = (
                        item
                        for offset, item in candidates
                        if _get_ngram(item_words, offset, self.lengths[item]) == ngram
                    )
                    match_cache[ngram] = frozenset(
                        self.item_ids[item] for item in matches
                    )
                if match_cache[ngram]:
                    yield position, length, match_cache[ngram]


def _match_ngrams(
    index: NgramIndex, texts: TextBatch, prior_matches: pa.Array | None = None
) -> tuple:
    words = _words(texts)
    hits = list(index.hits(words))
    for doc_index, prior in enumerate(
        [] if prior_matches is None else prior_matches.to_pylist()
    ):
        for span in prior["spans"] if prior else []:
            hits.append(
                (
                    words.first[doc_index] + span["word"],
                    span["words"],
                    frozenset(prior["item_ids"]),
                )
            )
    starts, lengths = np.array([hit[:2] for hit in hits], np.int64).reshape(-1, 2).T
    is_hit = depth(starts, starts + lengths, len(words)) > 0

    id_sets_by_doc: dict[int, set[frozenset]] = defaultdict(set)
    for doc_index, hit in zip(words.text_numbers(starts).tolist(), hits):
        id_sets_by_doc[doc_index].add(hit[2])
    item_ids = [[]] * len(texts)
    spans = [[]] * len(texts)
    hit_positions = np.flatnonzero(is_hit)
    char_starts, char_ends = texts.code_points(
        np.stack([words.starts[hit_positions], words.ends[hit_positions]])
    )
    for doc_index, id_sets in id_sets_by_doc.items():
        item_ids[doc_index] = sorted(
            frozenset().union(*id_sets), key=lambda item_id: (item_id is None, item_id)
        )
        run_starts, run_ends = find_runs(
            is_hit[words.first[doc_index] : words.first[doc_index + 1]]
        )
        ranks = np.searchsorted(hit_positions, words.first[doc_index] + run_starts)
        spans[doc_index] = list(
            zip(
                char_starts[ranks],
                char_ends[ranks + run_ends - run_starts - 1],
                run_starts,
                run_ends - run_starts,
            )
        )
    return words.counts, words.sum_by_text(is_hit), item_ids, spans


def _scan_contamination(
    docs: DataFrame,
    items: DataFrame,
    ngram_size: int,
    keep: Sequence[str],
    *extra_inputs: str,
) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        vars(NgramIndex.of(items.toArrow(), ngram_size))
    )
    output_schema = f"""
        n_words BIGINT, n_hit BIGINT, item_ids ARRAY<{items.schema["item_id"].dataType.simpleString()}>,
        spans ARRAY<STRUCT<start: INT, end: INT, word: INT, words: INT>>"""
    return annotate(
        docs,
        lambda *batch: _match_ngrams(NgramIndex(**broadcast_index.value), *batch),
        output_schema,
        keep,
        extra_inputs,
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Find benchmark overlap in each row, returning the ``keep`` columns plus ``n_words, n_hit, item_ids, spans``.

    Words are runs of letters and digits, with A-Z lowercased; all non-ASCII characters count as letters. A word is a
    hit if it is part of an n-gram shared with an item in ``benchmark`` (``item_id, text``). ``item_ids`` lists the
    distinct matching items, sorted with nulls last. Each span is a run of hits, with its ``start`` and ``end`` text
    offsets, first ``word`` index and number of ``words``. Null text on either side has no words and never matches.
    """
    items = materialize(benchmark.select("item_id", "text").distinct())
    n_shards = math.ceil(get_metric(items, "bytes") / PART_BYTES)
    if n_shards <= 1:
        return _scan_contamination(docs, items, ngram_size, keep)

    *shards, last_shard = (
        items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard_id)
        for shard_id in range(n_shards)
    )
    keyed_docs = docs.select(
        *dict.fromkeys([*keep, "text"]),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("_digest"),
    )
    shard_matches = [
        materialize(
            _scan_contamination(keyed_docs, shard, ngram_size, ["_digest"])
            .where("n_hit > 0")
            .distinct()
        )
        for shard in shards
    ]
    merged_matches = F.struct(
        *(F.flatten(F.collect_list(name)).alias(name) for name in ("item_ids", "spans"))
    )
    prior_matches = (
        reduce(DataFrame.union, shard_matches)
        .groupBy("_digest")
        .agg(merged_matches.alias("_earlier"))
    )
    return _scan_contamination(
        lookup_join(keyed_docs, prior_matches, ["_digest"], how="left"),
        last_shard,
        ngram_size,
        keep,
        "_earlier",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that overlap the benchmark, preserving all columns. Rows with null or empty text are kept."""
    return (
        find_contamination(
            wrap_rows_in_struct(docs, "text"), benchmark, ngram_size, ["row"]
        )
        .where("n_hit = 0")
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove contaminated spans from each text, preserving all rows and columns. Null text stays null."""
    annotated = find_contamination(
        wrap_rows_in_struct(docs, "text"), benchmark, ngram_size, ["row"]
    )
    cleaned_row = F.col("row").withField(
        "text", replace_spans(F.col("row.text"), F.col("spans"))
    )
    return annotated.select(cleaned_row.alias("row")).select("row.*")
