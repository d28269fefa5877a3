"""Detect exact and near-duplicate passages across documents, and keep only the first occurrence of each.

Uses compact windows (Peng, Wang and Deng, SIGMOD 2023). Each document is tokenized into word shingles, whose hashes
form a Cartesian tree. Every subsequence that lies within a node's range and includes its root has that root as its
min-hash, so the few nodes that are at least as wide as a passage represent all subsequences.

1. Link each node to the first node in the corpus with the same min-hash. A passage shared by n documents then produces
   n links rather than n squared.
2. Run an interval join across the hash functions to keep the candidates where enough links overlap.
3. Fetch both excerpts of each candidate, and accept a passage if its shingles meet the Jaccard similarity threshold.
4. The first document with a min-hash may contain only a fragment of the passage. Where all hash functions have a link,
   each window with no exact match in the source is therefore compared with all other such windows.
5. For each node from step 2 that still has words not covered by a passage, search the other earlier nodes with the
   same min-hash until those words are covered or the nodes are exhausted. An inverted shingle index restricts the
   search to nodes with enough shingles in common.

An exact duplicate matches on all min-hashes. A passage right at the length and similarity thresholds matches on two of
four with 97% probability, and longer passages have more chances to match.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from searoom.llm.arrays import (
    GOLDEN_GAMMA,
    depth,
    sizes_to_offsets,
    sizes_to_segment_ids,
    lookup_indices,
    concat_ranges,
    find_runs,
    mix64,
)
from searoom.llm.rows import (
    CHUNK_BYTES,
    annotate,
    wrap_rows_in_struct,
    iter_chunks,
    row_key,
    build_output_batch,
)
from searoom.llm.spans import covered_length, merge_spans, replace_spans
from searoom.llm.texts import TextBatch, hash_windows
from searoom.operators.joins import (
    apply_bloom_filter,
    lookup_join,
    spread_join,
    spread_out,
)
from searoom.workspace import materialize, get_metric, release

# Skew threshold: windows with the same hash are shuffled to a single task only up to this many rows.
HASH_SLICE_ROWS = 2000
# Block size for scanning earlier nodes with the same min-hash. An index is used if they exceed one block.
SEARCH_BLOCK_ROWS = 256
# Maximum number of nodes searched at once, and of sources compared per node in each round.
MAX_SEARCH_NODES = 64
SOURCES_PER_ROUND = 8
# Approximate number of shingles per comparison batch. A longer range is never split.
COMPARISON_BATCH_SHINGLES = 1 << 16

_EPSILON = 1e-6
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
_WINDOW_COLUMNS = {
    **dict.fromkeys(("hash", "fingerprint"), "BIGINT"),
    **dict.fromkeys(("function", "first", "last", "start", "end"), "INT"),
}
_SPAN_COLUMNS = ("key", "start", "end")
_SOURCE_SPAN_COLUMNS = ("source", "source_start", "source_end")
_PASSAGE_COLUMNS = (
    "start INT, end INT, source_start INT, source_end INT, similarity DOUBLE"
)


@dataclass(frozen=True)
class MatchConfig:
    """Passage matching thresholds. A candidate must match on at least ``min_hashes`` of ``hashes`` min-hashes."""

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    hashes: int = 4
    min_hashes: int = 2

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words < self.min_words
            and 1 <= self.min_hashes <= self.hashes
        ):
            raise ValueError(
                "a passage must be longer than a shingle, and no more hashes can agree than there are"
            )
        if not 0 < self.min_similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")

    @property
    def min_shingles(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def min_shared(self) -> int:
        """Minimum number of shingles a source range needs to match a passage."""
        return max(1, math.ceil(self.min_similarity * self.min_shingles - _EPSILON))


DEFAULT_MATCH_CONFIG = MatchConfig()


def _sliding_extrema(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum of each sliding window of ``width`` values."""
    current_width = 1
    while step := min(current_width, width - current_width):
        values = reducer(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _local_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the positions of hashes that are the minimum of at least one sliding window of size ``width``."""
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    window_minima = np.pad(
        _sliding_extrema(np.minimum, hashes, width), width - 1, "edge"
    )
    return np.flatnonzero(_sliding_extrema(np.maximum, window_minima, width) == hashes)


def compact_windows(
    hashes: np.ndarray, low: np.ndarray, high: np.ndarray, width: int
) -> np.ndarray:
    """Build Cartesian trees over half-open ranges and return rows ``low, root, high`` of nodes at least ``width`` wide.

    All trees are built together, level by level. Ties are broken by taking the middle minimum as the root, which keeps
    trees shallow for repetitive text. Only local minima can be roots of wide nodes, so other positions are skipped.
    """
    levels = [np.zeros((3, 0), np.int64)]
    roots = _local_minima(hashes, width)
    while (is_wide := high - low >= width).any():
        low, high = low[is_wide], high[is_wide]
        root_starts = roots.searchsorted(low)
        sizes = roots.searchsorted(high) - root_starts
        positions = roots[concat_ranges(root_starts, sizes)]
        offsets = sizes_to_offsets(sizes)
        values = hashes[positions]
        minima = np.flatnonzero(
            values == np.repeat(np.minimum.reduceat(values, offsets[:-1]), sizes)
        )
        minima_offsets = np.searchsorted(minima, offsets)
        root = positions[minima[(minima_offsets[:-1] + minima_offsets[1:]) // 2]]
        levels.append(np.stack([low, root, high]))
        low = np.column_stack([low, root + 1]).ravel()
        high = np.column_stack([root, high]).ravel()
    return np.hstack(levels)


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """For each row of the sorted columns, return the index of the first row with the same values."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)


class _Shingles:
    """Shingle ``hashes`` for a batch of texts. Text ``i`` occupies the range ``[low[i], high[i])``."""

    def __init__(self, hashes: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        self.hashes = hashes
        self.low = low
        self.high = high

    @staticmethod
    def of_one(hashes: np.ndarray) -> _Shingles:
        """Create a batch from the shingle hashes of a single text."""
        return _Shingles(hashes, np.array([0]), np.array([len(hashes)]))

    def only(self, text_id: int) -> _Shingles:
        """Return the shingles of one text, with positions relative to its start."""
        return _Shingles.of_one(self.hashes[self.low[text_id] : self.high[text_id]])

    def take(self, text_ids: np.ndarray, padding: int) -> tuple[_Shingles, np.ndarray]:
        """Return the selected texts' shingles and original positions, with ``padding`` word slots after each text."""
        sizes = self.high[text_ids] - self.low[text_ids] + padding
        positions = concat_ranges(self.low[text_ids], sizes)
        offsets = sizes_to_offsets(sizes)
        return (
            _Shingles(self.hashes[positions], offsets[:-1], offsets[1:] - padding),
            positions,
        )

    def fingerprints(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Compute an order-sensitive, position-independent rolling hash of each half-open shingle range."""
        powers, inverses = (
            np.full(len(self.hashes), base).cumprod()
            for base in (GOLDEN_GAMMA, _GOLDEN_GAMMA_INVERSE)
        )
        prefix_sums = np.append(np.uint64(0), np.cumsum(self.hashes * powers))
        return mix64((prefix_sums[high] - prefix_sums[low]) * inverses[low]).view(
            np.int64
        )

    def grouped(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and group-salted hashes of all complete shingles, sorted by hash and then position."""
        positions = concat_ranges(self.low, self.high - self.low)
        salted = self.hashes[positions] + np.repeat(
            groups.view(np.uint64) * GOLDEN_GAMMA, self.high - self.low
        )
        # Presorting the high bits packed with the row index is much faster, and leaves the stable sort little work.
        mask = np.uint64((1 << len(positions).bit_length()) - 1)
        order = (
            np.sort(salted & ~mask | np.arange(len(positions), dtype=np.uint64)) & mask
        ).view(np.int64)
        positions = positions[order]
        salted = salted[order]
        order = np.argsort(salted, kind="stable")
        return positions[order], salted[order]


class _ShingledTexts(_Shingles):
    """Tokenized texts with the hash of the shingle starting at each word, and each word's code point offsets."""

    def __init__(self, texts: TextBatch, matching: MatchConfig) -> None:
        words = texts.lowered().words()
        low = words.first[:-1]
        high = np.maximum(low, words.first[1:] - matching.shingle_words + 1)
        super().__init__(
            hash_windows(words.hashes(), matching.shingle_words), low, high
        )
        self._texts = texts
        self._words = words
        self._overhang = matching.shingle_words - 2

    def words_outside(self, spans: pa.ListArray) -> np.ndarray:
        """Return a mask of words that start outside their text's spans. It is all false for a text with null spans."""
        text_ids = spans.value_parent_indices().to_numpy()
        flat_spans = spans.flatten()
        char_offsets = np.stack(
            [flat_spans.field(name).to_numpy() for name in ("start", "end")]
        ).clip(0)
        bounds = np.minimum(
            self._texts.positions(text_ids, char_offsets),
            self._texts.offsets[text_ids + 1],
        )
        is_outside = (
            depth(*self._words.starts.searchsorted(bounds), len(self._words)) == 0
        )
        return is_outside & np.repeat(
            spans.is_valid().to_numpy(zero_copy_only=False), self._words.counts
        )

    def extents(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Convert half-open shingle ranges to rows ``start, end`` of code point offsets within their texts."""
        return self._texts.code_points(
            np.stack([self._words.starts[low], self._words.ends[high + self._overhang]])
        )


def _compute_window_arrays(matching: MatchConfig, texts: TextBatch) -> list[pa.Array]:
    """Compute each text's compact windows, as one list array per window column.

    Each node has a min-hash, the ``first`` and ``last`` start position of a minimum-length passage, and the span those
    passages cover. ``fingerprint`` hashes all shingles in that span, and ``function`` is the hash function's index.
    """
    shingled = _ShingledTexts(texts, matching)
    width = matching.min_shingles
    node_arrays = []
    for function_id in range(matching.hashes):
        hashes = mix64(shingled.hashes + np.uint64(function_id)).view(np.int64)
        low, root, high = compact_windows(hashes, shingled.low, shingled.high, width)
        first = np.maximum(low, root - width + 1)
        last = np.minimum(root, high - width)
        node_arrays.append(
            np.stack([hashes[root], first, last, np.full(len(root), function_id)])
        )
    nodes = np.hstack(node_arrays)
    hashes, first, last, function_ids = nodes[:, np.argsort(nodes[1], kind="stable")]
    offsets = np.append(np.searchsorted(first, shingled.low), len(first))
    text_starts = np.repeat(shingled.low, np.diff(offsets))
    int_columns = (
        function_ids,
        first - text_starts,
        last - text_starts,
        *shingled.extents(first, last + width),
    )
    columns = (
        hashes,
        shingled.fingerprints(first, last + width),
        *(column.astype(np.int32) for column in int_columns),
    )
    return [
        pa.ListArray.from_arrays(offsets.astype(np.int32), column) for column in columns
    ]


class _ShingleIndex:
    """Inverted index from each text's ``distinct`` shingles to posting lists in ``places``, split at ``offsets``."""

    def __init__(self, shingles: _Shingles) -> None:
        self.places, salted = shingles.grouped(np.arange(len(shingles.low)))
        is_run_start = np.ones(len(salted) + 1, bool)
        is_run_start[1:-1] = salted[1:] != salted[:-1]
        self.offsets = np.flatnonzero(is_run_start)
        duplicates = np.flatnonzero(~is_run_start)
        self.distinct = salted[self.offsets[:-1]]
        self.spelling = shingles.hashes.tobytes()
        # For each position, the previous occurrence of the same shingle in the same text, or -1.
        self.previous = np.full(len(shingles.hashes), -1)
        self.previous[self.places[duplicates]] = self.places[duplicates - 1]

    def labelled(self, shingle_ids: np.ndarray) -> np.ndarray:
        """Label each position with its shingle's index in ``shingle_ids``, or ``len(shingle_ids)`` if absent."""
        labels = np.full(len(self.distinct), len(shingle_ids))
        by_position = np.full(len(self.previous), len(shingle_ids))
        labels[shingle_ids] = np.arange(len(shingle_ids))
        by_position[self.places] = np.repeat(labels, np.diff(self.offsets))
        return by_position

    def ends(self, shingle_ids: np.ndarray) -> list[np.ndarray]:
        """Return arrays of the given shingles' first and last positions, each ending in a -1 sentinel."""
        return [
            np.append(self.places[rows], -1)
            for rows in (self.offsets[shingle_ids], self.offsets[shingle_ids + 1] - 1)
        ]


class _TextPairs:
    """Texts paired by index. A shingle in ``own`` is ``matched`` if the paired text in ``other`` also contains it."""

    def __init__(self, own: _Shingles, other: _Shingles) -> None:
        self._own = _ShingleIndex(own)
        self._other = _ShingleIndex(other)
        other_ids = lookup_indices(self._other.distinct, self._own.distinct)
        own_ids = np.flatnonzero(other_ids < len(self._other.distinct))
        self._labels, self._other_labels = self._own.labelled(
            own_ids
        ), self._other.labelled(other_ids[own_ids])
        self._ends, self._other_ends = self._own.ends(own_ids), self._other.ends(
            other_ids[own_ids]
        )
        self._other_ends[0][-1] = len(other.hashes)
        self.matched = self._labels < len(own_ids)

    @cached_property
    def _by_label(self) -> np.ndarray:
        """Sorted composite keys of the matched shingles: label in the upper 32 bits, position in the lower."""
        positions = self._own.places[self.matched[self._own.places]]
        return (self._labels[positions] << 32) + positions

    def _held(
        self, other_positions: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Check whether each shingle at ``other_positions`` occurs in the corresponding half-open range of ``own``."""
        labels = self._other_labels[other_positions]
        first, last = (ends[labels] for ends in self._ends)
        in_range = (first < high) & (last >= low)
        spanning = np.flatnonzero((first < low) & (last >= high))
        if len(spanning):
            prefixes = labels[spanning] << 32
            in_range[spanning] = (
                self._by_label[self._by_label.searchsorted(prefixes + low[spanning])]
                < prefixes + high[spanning]
            )
        return in_range

    def surroundings(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each range, return half-open search bounds that enclose all its shingle matches in the other text."""
        labels = self._labels[concat_ranges(low, high - low)]
        offsets = sizes_to_offsets(high - low)[:-1]
        first, last = (ends[labels] for ends in self._other_ends)
        return (
            np.minimum.reduceat(first, offsets),
            np.maximum.reduceat(last, offsets) + 1,
        )

    def verbatim(self, *bounds: np.ndarray) -> list[int]:
        """Return the position of each range's first exact match within its search bounds, or -1."""
        own = self._own.spelling
        other = self._other.spelling
        byte_offsets = (
            other.find(own[low:high], *limits)
            for low, high, *limits in (8 * np.column_stack(bounds)).tolist()
        )
        return [-1 if offset % 8 else offset // 8 for offset in byte_offsets]

    def counterparts(
        self, low: np.ndarray, high: np.ndarray, origin: np.ndarray, limit: np.ndarray
    ) -> tuple:
        """Return ``start, end`` and the Jaccard similarity of each range's best match within ``[origin, limit)``.

        The best match is the first maximum-sum subarray, scoring +1 for shingles in the range and -1 for all others.
        """
        sizes = limit - origin
        positions = concat_ranges(origin, sizes)
        offsets = sizes_to_offsets(sizes)[:-1]
        rows = sizes_to_segment_ids(sizes)
        is_shared = self._held(positions, low[rows], high[rows])
        scores = 2 * is_shared - 1
        # Offset each row far below the previous one to reset the running minimum.
        prefix_sums = np.cumsum(scores) - rows * (len(positions) + 1)
        running_min = np.minimum.accumulate(prefix_sums - scores)
        peaks = np.flatnonzero(
            prefix_sums - running_min
            == np.maximum.reduceat(prefix_sums - running_min, offsets)[rows]
        )
        last = peaks[peaks.searchsorted(offsets)]
        start = positions[np.searchsorted(-running_min, -running_min[last])]
        end = positions[last] + 1
        is_first = (
            (self._other.previous[positions] < start[rows])
            & (start[rows] <= positions)
            & (positions < end[rows])
        )
        own_is_first = self._own.previous[concat_ranges(low, high - low)] < np.repeat(
            low, high - low
        )
        own_distinct = np.add.reduceat(own_is_first, sizes_to_offsets(high - low)[:-1])
        return (
            start,
            end,
            np.add.reduceat(is_first & is_shared, offsets)
            / (own_distinct + np.add.reduceat(is_first & ~is_shared, offsets)),
        )


def _batch_by_size(rows: np.ndarray, sizes: np.ndarray, size: int) -> list[np.ndarray]:
    """Split ``rows`` into non-empty batches whose ``sizes`` sum to approximately ``size``."""
    return (
        np.split(
            rows, np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // size)) + 1
        )
        if len(rows)
        else []
    )


def _similar_ranges(
    own: _Shingles,
    other: _Shingles,
    matching: MatchConfig,
    wanted: np.ndarray | None = None,
) -> list:
    """Return ``text_id, low, high, other_low, other_high, similarity`` for passages shared by texts paired by index.

    Results are in descending position order. A run of candidate starts that fails verification is bisected, and all
    runs at one level are compared together. If given, ``wanted`` limits the search to passages with a flagged word.
    """
    width = matching.min_shingles
    min_matches = matching.min_similarity * matching.min_shingles
    pairs, is_candidate, passages = (
        _TextPairs(own, other),
        np.zeros(len(own.hashes), bool),
        [],
    )
    hits = np.flatnonzero(pairs.matched)
    hit_sums = sizes_to_offsets(pairs.matched)
    starts = concat_ranges(own.low, own.high - own.low - width + 1)
    is_candidate[starts] = hit_sums[starts + width] - hit_sums[starts] >= min_matches
    wanted_sums = (
        np.arange(len(own.hashes) + matching.shingle_words)
        if wanted is None
        else sizes_to_offsets(wanted)
    )
    first, stop = find_runs(is_candidate)
    while len(first):
        low, high = hits[hit_sums[first]], hits[hit_sums[stop - 1 + width] - 1] + 1
        is_eligible = (high - low >= width) & (
            wanted_sums[high + matching.shingle_words - 1] > wanted_sums[low]
        )
        first, stop, low, high = (
            column[is_eligible] for column in (first, stop, low, high)
        )
        origin, limit = pairs.surroundings(low, high)
        start = np.full(len(low), -1)
        all_matched = hit_sums[high] - hit_sums[low] == high - low
        start[all_matched] = pairs.verbatim(
            low[all_matched], high[all_matched], origin[all_matched], limit[all_matched]
        )
        end = start + high - low
        similarity = np.ones(len(low))
        inexact = np.flatnonzero(start < 0)
        for idx in _batch_by_size(
            inexact, (high - low + limit - origin)[inexact], COMPARISON_BATCH_SHINGLES
        ):
            start[idx], end[idx], similarity[idx] = pairs.counterparts(
                low[idx], high[idx], origin[idx], limit[idx]
            )
        is_similar = (similarity >= matching.min_similarity) & (
            end - start >= min_matches
        )
        columns = (
            first,
            own.low.searchsorted(low, "right") - 1,
            low,
            high,
            start,
            end,
            similarity,
        )
        passages += zip(*(column[is_similar].tolist() for column in columns))
        needs_split = ~is_similar & (stop - first > 1)
        first, middle, stop = (
            first[needs_split],
            (first + stop)[needs_split] // 2,
            stop[needs_split],
        )
        first, stop = np.concatenate([first, middle]), np.concatenate([middle, stop])
    return [passage[1:] for passage in sorted(passages, reverse=True)]


def _to_list_array(list_ids: np.ndarray, count: int, **fields: np.ndarray) -> pa.Array:
    """Build an Arrow array of ``count`` lists of structs. The fields must be sorted by ``list_ids``."""
    arrays = (
        values if name in ("hash", "similarity") else values.astype(np.int32)
        for name, values in fields.items()
    )
    offsets = np.searchsorted(list_ids, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(arrays), list(fields))
    )


def _hash_full_windows(
    shingled: _ShingledTexts, text_mask: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, position and hash of each sliding window of ``width`` shingles in the selected texts."""
    counts = np.maximum(shingled.high - shingled.low - width + 1, 0) * text_mask
    positions = concat_ranges(shingled.low, counts)
    return (
        sizes_to_segment_ids(counts),
        positions,
        shingled.fingerprints(positions, positions + width),
    )


def _verify_candidate_chunk(
    matching: MatchConfig, chunk: pa.RecordBatch
) -> tuple[pa.Array, pa.Array]:
    """Return each candidate's verified passages and, if it is ``unanimous``, the windows missing from its source."""
    own, other = (
        _ShingledTexts(TextBatch.of(chunk[name]), matching)
        for name in ("text", "source_text")
    )
    matches = np.array(sorted(_similar_ranges(own, other, matching))).reshape(-1, 6).T
    text_ids, low, high, other_low, other_high = matches[:5].astype(np.int64)
    own_offsets, other_offsets = (
        chunk[name].to_numpy() for name in ("start", "source_start")
    )
    start, end = own_offsets[text_ids] + own.extents(low, high)
    source_spans = other_offsets[text_ids] + other.extents(other_low, other_high)
    passages = _to_list_array(
        text_ids,
        len(chunk),
        start=start,
        end=end,
        source_start=source_spans[0],
        source_end=source_spans[1],
        similarity=matches[5],
    )

    all_hashes_linked = chunk["unanimous"].to_numpy(zero_copy_only=False)
    width = matching.min_shingles
    text_ids, positions, hashes = _hash_full_windows(own, all_hashes_linked, width)
    other_text_ids, _, other_hashes = _hash_full_windows(
        other, all_hashes_linked, width
    )
    order = np.argsort(hashes + text_ids)
    match_indices = lookup_indices(
        np.sort(other_hashes + other_text_ids), (hashes + text_ids)[order]
    )
    unmatched = np.sort(order[match_indices == len(other_hashes)])
    text_ids = text_ids[unmatched]
    positions = positions[unmatched]
    hashes = hashes[unmatched]
    start, end = own_offsets[text_ids] + own.extents(positions, positions + width)
    return passages, _to_list_array(
        text_ids, len(chunk), hash=hashes, start=start, end=end
    )


def _filter_windows_by_misses(
    matched: np.ndarray,
    repeat_gaps: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    width: int,
    similarity: float,
) -> np.ndarray:
    """Return the start positions of windows whose Jaccard upper bound is at least ``similarity``.

    The bound uses the window's distinct misses and the distinct ``matched`` shingles of its whole text.
    ``repeat_gaps`` is the distance to each shingle's previous occurrence in its text, or 0. Similarity counts distinct
    shingles, so a repetitive text tolerates few misses regardless of how many positions match.
    """
    starts = concat_ranges(low, high - low - width + 1)
    misses = np.flatnonzero(~matched)
    windows_per_miss = np.where(
        repeat_gaps[misses] > 0, np.minimum(repeat_gaps[misses], width), width
    )
    miss_counts = depth(
        np.maximum(misses + 1 - windows_per_miss, 0), misses + 1, len(matched)
    )[starts]
    distinct_sums = sizes_to_offsets(matched & (repeat_gaps == 0))
    shared_counts = np.repeat(
        distinct_sums[high] - distinct_sums[low], high - low - width + 1
    )
    return starts[shared_counts / (shared_counts + miss_counts) >= similarity]


def _candidate_word_ranges(
    matched: np.ndarray,
    repeat_gaps: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    matching: MatchConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return half-open word ranges that could contain a passage if the source has at most the ``matched`` shingles."""
    width = matching.min_shingles
    is_candidate = np.zeros(len(matched), bool)
    hits = np.flatnonzero(matched)
    hit_sums = sizes_to_offsets(matched)
    starts = _filter_windows_by_misses(
        matched, repeat_gaps, low, high, width, matching.min_similarity
    )
    is_candidate[starts] = (
        hit_sums[starts + width] - hit_sums[starts] >= matching.min_similarity * width
    )
    first, stop = find_runs(is_candidate)
    low = hits[hit_sums[first]]
    high = hits[hit_sums[stop - 1 + width] - 1] + 1
    is_wide = high - low >= width
    return low[is_wide], high[is_wide] + matching.shingle_words - 1


def _filter_similar_sources(
    sources: np.ndarray,
    places: np.ndarray,
    unshared_sums: np.ndarray,
    wanted: np.ndarray,
    matching: MatchConfig,
) -> np.ndarray:
    """Return the sources that may be similar enough around a ``wanted`` word. The text must have no repeated shingles.

    The inputs describe each shingle the ``sources`` share with the text, in source order: ``places`` is its position in
    the text, and ``unshared_sums`` is the running count of distinct unshared shingles. When both orders agree, the
    intersection and union sizes between any two shared shingles are differences of prefix sums. A source whose order
    differs always passes the filter.
    """
    similarity = matching.min_similarity
    lag = matching.min_shared - 1
    candidates = [sources[1:][(np.diff(sources) == 0) & (np.diff(places) <= 0)]]
    # Offset each source far below the previous one to reset the running minimum.
    scores = (
        np.arange(len(places))
        - similarity * (places + unshared_sums)
        - sources * 8 * matching.min_shingles
    )
    for first, stop in zip(*find_runs(wanted)):
        start_scores = np.minimum.accumulate(
            scores + similarity * np.maximum(places - stop + 1, 0)
        )
        end_scores = (
            scores
            - similarity * np.maximum(first - places - matching.shingle_words + 1, 0)
        )[lag:]
        candidates.append(
            sources[lag:][
                end_scores + 1 - similarity + _EPSILON
                >= start_scores[: len(end_scores)]
            ]
        )
    return np.concatenate(candidates)


class _MinHashBuckets:
    """Node excerpts sorted by min-hash and position. Node ``i`` has candidate sources ``[first[i], stop[i])``."""

    def __init__(
        self,
        shingles: _Shingles,
        first: np.ndarray,
        stop: np.ndarray,
        matching: MatchConfig,
    ) -> None:
        self._shingles = shingles
        self._first = first
        self._stop = stop
        self._matching = matching
        self._sizes = shingles.high - shingles.low
        positions, salted = shingles.grouped(first)
        node_ids = sizes_to_segment_ids(
            np.diff(shingles.low, append=len(shingles.hashes))
        )[positions]
        # Deduplicate nodes with identical shingles within a bucket: only the first is needed as a source.
        self._fingerprints = shingles.fingerprints(shingles.low, shingles.high)
        self._original = np.zeros(len(first), bool)
        self._original[np.unique(self._fingerprints + first, return_index=True)[1]] = (
            True
        )
        # For each shingle, _holder is the first node of an earlier document that contains it, or -1, and _echo is the
        # distance to its previous occurrence in the same node.
        self._holder, self._echo = np.full((2, len(shingles.hashes)), -1)
        run_starts = _run_starts(salted)
        first_nodes = node_ids[run_starts]
        self._holder[positions] = np.where(
            first_nodes < stop[node_ids], first_nodes, -1
        )
        self._echo[positions] = np.diff(positions, prepend=0) * (
            positions != positions[_run_starts(salted, node_ids)]
        )
        self._by_shingle = positions, node_ids, run_starts

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray]:
        """Inverted index: concatenated posting lists of nodes per shingle, and each position's range of earlier nodes.

        Nodes that differ only in shingles no other node has are equivalent, so only the first is indexed.
        """
        (positions, node_ids, run_starts), count = self._by_shingle, len(
            self._shingles.hashes
        )
        repeat_gaps = self._echo[positions]
        is_shared = np.bincount(run_starts, repeat_gaps == 0)[run_starts] > 1
        first_shared = np.full(len(self._sizes), count)
        signatures = self._first.astype(np.uint64)
        np.minimum.at(first_shared, node_ids[is_shared], positions[is_shared])
        for mask, values in (
            (is_shared, self._shingles.hashes),
            (repeat_gaps > 0, self._echo.view(np.uint64)),
        ):
            distances = (positions[mask] - first_shared[node_ids[mask]]).view(np.uint64)
            np.add.at(
                signatures,
                node_ids[mask],
                mix64(values[positions[mask]] + mix64(distances)),
            )
        is_indexed = np.isin(node_ids, np.unique(signatures, return_index=True)[1]) & (
            repeat_gaps == 0
        )
        offsets = sizes_to_offsets(is_indexed)
        bounds = np.zeros((2, count), np.int64)
        bounds[0, positions], bounds[1, positions] = offsets[run_starts], offsets[:-1]
        return node_ids[is_indexed], bounds

    def _reaches(self, node_id: int, match_masks: np.ndarray) -> np.ndarray:
        """Return rows ``mask_index, low, high`` of a node's candidate word ranges for each mask of matched shingles."""
        (num_masks, size), node_start = match_masks.shape, self._shingles.low[node_id]
        offsets = np.arange(num_masks) * size
        repeat_gaps = np.tile(self._echo[node_start : node_start + size], num_masks)
        low, high = _candidate_word_ranges(
            match_masks.ravel(), repeat_gaps, offsets, offsets + size, self._matching
        )
        return np.stack([low // size, low % size, low % size + high - low])

    def _earlier(self, node_id: int, wanted: np.ndarray) -> Iterator[np.ndarray]:
        """Yield earlier nodes in ascending blocks, pruning some that share too few shingles to cover a ``wanted`` word.

        Uses prefix filtering: if the node's most frequent shingles are not enough, a source must contain a rarer one.
        """
        if self._stop[node_id] - self._first[node_id] <= SEARCH_BLOCK_ROWS:
            yield np.arange(self._first[node_id], self._stop[node_id])
            return
        (postings, bounds), node_start = self._index, self._shingles.low[node_id]
        _, positions, shingle_ids = np.unique(
            self._shingles.only(node_id).hashes, return_index=True, return_inverse=True
        )
        first, stop = bounds[:, node_start + positions]
        frequency_rank = np.argsort(np.argsort(first - stop))
        cutoffs, low, high = self._reaches(
            node_id, frequency_rank[shingle_ids] <= np.arange(len(positions))[:, None]
        )
        while True:
            wanted_sums = sizes_to_offsets(wanted)
            is_rare = frequency_rank >= cutoffs[
                wanted_sums[high] > wanted_sums[low]
            ].min(initial=len(positions))
            sizes = np.minimum(stop - first, SEARCH_BLOCK_ROWS) * is_rare
            heads = postings[concat_ranges(first, sizes)]
            block = np.unique(heads[heads < self._stop[node_id]])[:SEARCH_BLOCK_ROWS]
            if not len(block):
                return
            yield block
            first = first + np.bincount(
                sizes_to_segment_ids(sizes)[heads <= block[-1]], minlength=len(first)
            )

    def _sources(self, node_id: int, wanted: np.ndarray) -> Iterator[int]:
        """Lazily yield earlier nodes that may cover a word still flagged in ``wanted`` when they are reached."""
        shingles = self._shingles
        matching = self._matching
        own = slice(shingles.low[node_id], shingles.high[node_id])
        distinct, own_positions, own_ids = np.unique(
            shingles.hashes[own], return_index=True, return_inverse=True
        )
        first_nodes = np.unique(self._holder[own][self._holder[own] >= 0])
        seen = set()
        blocks = (
            self._earlier(node_id, wanted)
            if len(first_nodes) < self._stop[node_id] - self._first[node_id]
            else ()
        )
        # Start with the nodes where each shingle first occurs, since they usually cover all remaining words.
        blocks = (
            block[
                self._original[block]
                & (lookup_indices(first_nodes, block) == len(first_nodes))
            ]
            for block in blocks
        )
        for block in filter(len, chain([first_nodes], blocks)):
            sizes = self._sizes[block]
            positions = concat_ranges(shingles.low[block], sizes)
            offsets = sizes_to_offsets(sizes)
            rows = sizes_to_segment_ids(sizes)
            shingle_ids = lookup_indices(distinct, shingles.hashes[positions])
            repeat_gaps = self._echo[positions]
            is_shared = shingle_ids < len(distinct)
            is_candidate = np.zeros(len(block), bool)
            if len(distinct) == len(own_ids):
                unshared_sums = np.cumsum(~is_shared & (repeat_gaps == 0))[is_shared]
                is_candidate[
                    _filter_similar_sources(
                        rows[is_shared],
                        own_positions[shingle_ids[is_shared]],
                        unshared_sums,
                        wanted,
                        matching,
                    )
                ] = True
            else:
                thresholds = matching.min_shared, matching.min_similarity
                is_candidate[
                    rows[
                        _filter_windows_by_misses(
                            is_shared,
                            repeat_gaps,
                            offsets[:-1],
                            offsets[1:],
                            *thresholds,
                        )
                    ]
                ] = True
            if not is_candidate.any():
                continue
            has_shingle = np.zeros((len(block), len(distinct) + 1), bool)
            has_shingle[rows, shingle_ids] = True
            ranges = self._reaches(node_id, has_shingle[is_candidate][:, own_ids])
            wanted_sums = sizes_to_offsets(wanted)
            ranges[0] = np.flatnonzero(is_candidate)[ranges[0]]
            for row, start, end in ranges.T[
                wanted_sums[ranges[2]] > wanted_sums[ranges[1]]
            ].tolist():
                if wanted[start:end].any():
                    # Nodes that differ only in the values of their unshared shingles are equivalent.
                    hits = offsets[row] + np.flatnonzero(
                        is_shared[offsets[row] : offsets[row + 1]]
                    )
                    signature = (
                        shingle_ids[hits[0] : hits[-1] + 1].tobytes(),
                        repeat_gaps[hits[0] : hits[-1] + 1].tobytes(),
                    )
                    if signature not in seen:
                        seen.add(signature)
                        yield block[row]
            if not wanted.any():
                return

    def _settle(
        self, pairs: list[tuple[int, int]], wanted: np.ndarray
    ) -> Iterator[tuple]:
        """Compare node-source pairs in order, yield passages covering ``wanted`` words, and clear those in place."""
        # Reverse the pairs because _similar_ranges returns passages in descending order.
        (node_ids, sources), padding = (
            np.array(pairs[::-1]).T,
            self._matching.shingle_words - 1,
        )
        (own, own_positions), (other, other_positions) = self._shingles.take(
            node_ids, padding
        ), self._shingles.take(sources, 0)
        for pair, low, high, start, end, similarity in _similar_ranges(
            own, other, self._matching, wanted[own_positions]
        ):
            low = own_positions[low]
            high = own_positions[high - 1] + 1
            start = other_positions[start]
            end = other_positions[end - 1] + 1
            if wanted[low : high + padding].any():
                wanted[low : high + padding] = False
                yield node_ids[pair], sources[pair], low, high, start, end, similarity

    def passages(self, wanted: np.ndarray) -> Iterator[tuple]:
        """Yield ``node_id, source, low, high, source_low, source_high, similarity`` per passage with ``wanted`` words."""
        shingles = self._shingles
        padding = self._matching.shingle_words - 1
        ranges = _candidate_word_ranges(
            self._holder >= 0, self._echo, shingles.low, shingles.high, self._matching
        )
        wanted = wanted & (depth(*ranges, len(wanted)) > 0)

        def get_uncovered_mask(node_id: int) -> np.ndarray:
            return wanted[shingles.low[node_id] : shingles.high[node_id] + padding]

        # Search only once for nodes of the same document with identical shingles and uncovered words.
        node_groups: dict[tuple, list[int]] = {}
        for node_id in np.flatnonzero(np.logical_or.reduceat(wanted, shingles.low)):
            group_key = (
                self._stop[node_id],
                self._fingerprints[node_id],
                get_uncovered_mask(node_id).tobytes(),
            )
            node_groups.setdefault(group_key, []).append(node_id)
        group_members = {node_ids[0]: node_ids for node_ids in node_groups.values()}
        pending = (
            (node_id, self._sources(node_id, get_uncovered_mask(node_id)), 0)
            for node_id in group_members
        )
        active = []
        while active := [*active, *islice(pending, MAX_SEARCH_NODES - len(active))]:
            pairs, unfinished = [], []
            for node_id, sources, num_tried in active:
                # Grow the batch gradually, since comparisons after the source that resolves a node are wasted.
                batch_size = min(1 + num_tried // 4, SOURCES_PER_ROUND)
                batch = [(node_id, source) for source in islice(sources, batch_size)]
                pairs += batch
                if len(batch) == batch_size:
                    unfinished.append((node_id, sources, num_tried + batch_size))
            for node_id, source, low, high, *rest in (
                self._settle(pairs, wanted) if pairs else ()
            ):
                for member_id in group_members[node_id]:
                    shift = shingles.low[member_id] - shingles.low[node_id]
                    yield member_id, source, low + shift, high + shift, *rest
            active = unfinished


def _search(matching: MatchConfig, nodes: pa.Table) -> pa.Table:
    """Find passages covering words outside each node's ``cut`` spans. ``nodes`` must hold complete min-hash buckets."""
    sort_keys = [nodes["hash"], *nodes["key"].flatten(), nodes["start"]]
    sort_keys = [column.to_numpy() for column in sort_keys]
    order = np.lexsort(sort_keys[::-1])
    hashes, *keys, offsets = (column[order] for column in sort_keys)
    key, text, covered_spans = (
        nodes[name].take(order).combine_chunks() for name in ("key", "text", "cut")
    )
    shingled = _ShingledTexts(TextBatch.of(text), matching)
    buckets = _MinHashBuckets(
        shingled, _run_starts(hashes), _run_starts(hashes, *keys), matching
    )
    matches = (
        np.array(list(buckets.passages(shingled.words_outside(covered_spans))))
        .reshape(-1, 7)
        .T
    )
    node_ids, sources, low, high, other_low, other_high = matches[:6].astype(np.int64)
    spans = (offsets[node_ids] + shingled.extents(low, high)).astype(np.int32)
    source_spans = (offsets[sources] + shingled.extents(other_low, other_high)).astype(
        np.int32
    )
    names = [
        "key",
        "source",
        *_SPAN_COLUMNS[1:],
        *_SOURCE_SPAN_COLUMNS[1:],
        "similarity",
    ]
    return pa.table(
        [key.take(node_ids), key.take(sources), *spans, *source_spans, matches[6]],
        names=names,
    )


def _extract_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode ``places`` into one row per span, with ``text`` sliced from the span's start to its end."""
    for chunk in iter_chunks(batches):
        texts, spans = TextBatch.of(chunk["text"]), chunk["places"].flatten()
        char_offsets = np.stack(
            [spans.field(name).to_numpy() for name in _SPAN_COLUMNS[1:]]
        )
        bounds = texts.positions(
            sizes_to_segment_ids(chunk["places"].value_lengths().to_numpy()),
            char_offsets,
        )
        for rows in _batch_by_size(
            np.arange(len(spans)), bounds[1] - bounds[0], CHUNK_BYTES
        ):
            excerpts = pa.array(
                [
                    texts.data[start:end]
                    for start, end in zip(*bounds[:, rows].tolist())
                ],
                pa.binary(),
            )
            columns = [*spans.take(rows).flatten(), excerpts.view(pa.string())]
            yield pa.record_batch(
                columns, names=[*(field.name for field in spans.type), "text"]
            )


def _find_shared_hashes(df: DataFrame, id_col: str, hashes_col: str) -> DataFrame:
    """Materialize each ``hash`` in ``hashes_col`` that occurs under multiple ``id_col`` values, with its ``count``."""
    hash_counts = df.select(id_col, F.explode(hashes_col).alias("hash")).groupBy("hash")
    hash_counts = hash_counts.agg(
        F.count("*").alias("count"), (F.min(id_col) < F.max(id_col)).alias("recurs")
    )
    return materialize(hash_counts.where("recurs").drop("recurs"))


def _assign_document_keys(window_arrays: DataFrame) -> DataFrame:
    """Materialize each ``document`` with its first ``row``, ``copies`` count and order-preserving surrogate ``key``."""
    documents = window_arrays.groupBy("document").agg(
        F.min("row").alias("row"), F.count("*").alias("copies")
    )
    return materialize(
        documents.orderBy("document").withColumn("key", F.monotonically_increasing_id())
    )


def _find_shared_windows(
    texts: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the compact windows whose min-hash occurs in multiple rows, those hashes, and the document keys.

    The windows may include Bloom filter false positives. All results are materialized, and no text is shuffled.
    """
    schema = ", ".join(
        f"{name} ARRAY<{data_type}>" for name, data_type in _WINDOW_COLUMNS.items()
    )
    window_arrays = annotate(
        texts, partial(_compute_window_arrays, matching), schema, ["document"]
    )
    window_arrays = materialize(
        window_arrays.withColumn("row", F.monotonically_increasing_id())
    )
    shared_hashes = _find_shared_hashes(window_arrays, "row", "hash")
    keys = _assign_document_keys(window_arrays)
    deduplicated = window_arrays.drop("document").join(keys.hint("merge"), "row")
    windows = deduplicated.select(
        "key", "copies", *_WINDOW_COLUMNS, F.posexplode("hash")
    )
    windows = windows.select(
        "key",
        "copies",
        *(F.col(name)[F.col("pos")].alias(name) for name in _WINDOW_COLUMNS),
    )
    shared_windows = materialize(apply_bloom_filter(windows, shared_hashes, ["hash"]))
    release(window_arrays)
    return shared_windows, shared_hashes, keys


def _link_to_first_occurrence(
    windows: DataFrame, shared_hashes: DataFrame
) -> DataFrame:
    """Link each materialized window to the span of the first window with its ``hash``, and drop that first window.

    ``crowded`` marks hashes with more than two occurrences. For hot hashes, the first occurrence comes from a lookup
    join, which avoids shuffling all their windows to one partition.
    """
    hot_hashes = materialize(shared_hashes.where(F.col("count") > HASH_SLICE_ROWS))
    aggregates = {"origin": F.min(F.struct(*_SPAN_COLUMNS)), "count": F.sum("copies")}
    hot_lookup = apply_bloom_filter(windows, hot_hashes, ["hash"]).groupBy("hash")
    hot_lookup = hot_lookup.agg(*(agg.alias(name) for name, agg in aggregates.items()))
    window_spec = Window.partitionBy(
        F.when(F.isnull("count"), F.col("hash")).otherwise(F.xxhash64("hash", "key"))
    )
    source_cols = (
        F.col("origin")[name].alias(alias)
        for name, alias in zip(_SPAN_COLUMNS, _SOURCE_SPAN_COLUMNS)
    )
    return (
        lookup_join(windows, hot_lookup, ["hash"], how="left")
        .withColumns(
            {
                name: F.coalesce(name, agg.over(window_spec))
                for name, agg in aggregates.items()
            }
        )
        .select(*windows.columns, *source_cols, F.expr("count > 2 AS crowded"))
        .where("key != source OR start != source_start")
    )


def _filter_by_hash_overlap(links: DataFrame, matching: MatchConfig) -> DataFrame:
    """Keep links where at least ``min_hashes`` hash functions overlap, sweeping over each document's interval starts.

    ``depth`` counts the hash functions whose latest interval covers a start. ``unanimous`` marks links where all do.
    """
    ascending = Window.partitionBy("key").orderBy("first")
    descending = Window.partitionBy("key").orderBy(F.desc("first"))

    def covers_start(function_id: int) -> Column:
        max_last = F.max(F.when(F.col("function") == function_id, F.col("last"))).over(
            ascending
        )
        return F.when(max_last >= F.col("first"), 1).otherwise(0)

    def has_min_depth(min_depth: int) -> Column:
        next_start = F.min(F.when(F.col("depth") >= min_depth, F.col("first"))).over(
            descending
        )
        return F.coalesce(next_start <= F.col("last"), F.lit(False))

    return (
        links.withColumn("depth", sum(map(covers_start, range(matching.hashes))))
        .withColumns(
            {
                "enough": has_min_depth(matching.min_hashes),
                "unanimous": has_min_depth(matching.hashes),
            }
        )
        .where("enough")
    )


def _merge_overlapping_links(links: DataFrame) -> DataFrame:
    """Merge links between the same pair of documents when their spans overlap in both documents."""
    window_spec = Window.partitionBy("key", "source").orderBy(
        "start", "end", "source_start", "source_end"
    )
    running_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    overlaps_previous = (
        (
            F.col("start")
            <= F.max("end").over(window_spec.rowsBetween(Window.unboundedPreceding, -1))
        )
        & (F.col("source_start") <= F.lag("source_end").over(window_spec))
        & (F.col("source_end") >= F.lag("source_start").over(window_spec))
    )
    return (
        links.withColumn("opens", F.when(overlaps_previous, 0).otherwise(1))
        .withColumn("chain", F.sum("opens").over(running_frame))
        .groupBy("key", "source", "chain")
        .agg(
            *(F.min(name).alias(name) for name in ("start", "source_start")),
            *(F.max(name).alias(name) for name in ("end", "source_end", "unanimous")),
        )
        .select(*_SPAN_COLUMNS, *_SOURCE_SPAN_COLUMNS, "unanimous")
    )


def _with_excerpt(places: DataFrame, texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Add the excerpt ``text`` to each materialized span in ``places``.

    Spans are collected into one row per document for the join. Documents with none are filtered out before the shuffle.
    """
    required_docs = materialize(
        keys.select("key", "document").join(
            places.select("key").distinct().hint("merge"), "key"
        )
    )
    texts = apply_bloom_filter(texts, required_docs, ["document"])
    doc_spans = places.groupBy("key").agg(
        F.collect_list(F.struct(*places.columns)).alias("places")
    )
    joined = doc_spans.join(required_docs.hint("merge"), "key").join(
        texts.dropDuplicates(["document"]).hint("merge"), "document"
    )
    return joined.select("places", "text").mapInArrow(
        _extract_excerpts, StructType([*places.schema, texts.schema["text"]])
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, keys: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Verify candidates and materialize ``key, source, passages, windows``. Texts with no candidate are not shuffled."""
    sources = candidates.select(*_SOURCE_SPAN_COLUMNS).distinct().toDF(*_SPAN_COLUMNS)
    spans = materialize(candidates.unionByName(sources, allowMissingColumns=True))
    excerpts = materialize(_with_excerpt(spans, texts, keys))
    sources = (
        excerpts.where("source IS NULL")
        .select(*_SPAN_COLUMNS, "text")
        .toDF(*_SOURCE_SPAN_COLUMNS, "source_text")
    )
    pairs = spread_join(
        excerpts.where("source IS NOT NULL"), sources, _SOURCE_SPAN_COLUMNS
    )
    pairs = pairs.withColumn(
        "source_text", F.expr("if(key = source, NULL, source_text)")
    )
    added_fields = StructType.fromDDL(
        """passages ARRAY<STRUCT<start: INT, end: INT, source_start: INT, source_end: INT, similarity: DOUBLE>>,
           windows ARRAY<STRUCT<hash: BIGINT, start: INT, end: INT>>"""
    )
    schema = to_arrow_schema(added_fields)
    key_cols = ["key", "source"]

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            build_output_batch(
                chunk, key_cols, schema, _verify_candidate_chunk(matching, chunk)
            )
            for chunk in iter_chunks(batches)
        )

    verified = materialize(
        pairs.mapInArrow(
            verify_batches, StructType([*pairs.select(*key_cols).schema, *added_fields])
        )
    )
    release(spans, excerpts)
    return verified


def _find_verbatim_passages(verified: DataFrame) -> DataFrame:
    """Find exact-match passages from windows missing in a candidate's source but present in an earlier candidate."""
    # Use the document key so that overlapping candidates of one document do not count as sharing a hash.
    shared_hashes = _find_shared_hashes(verified, "key", "windows.hash")
    windows = apply_bloom_filter(
        verified.select("key", F.inline("windows")), shared_hashes, ["hash"]
    )
    links = _link_to_first_occurrence(
        materialize(windows).withColumn("copies", F.lit(1)), shared_hashes
    )
    links = links.where("key != source").withColumn("unanimous", F.lit(True))
    return (
        _merge_overlapping_links(links)
        .drop("unanimous")
        .withColumn("similarity", F.lit(1.0))
    )


def _find_unresolved_nodes(links: DataFrame, passages: DataFrame) -> DataFrame:
    """Return nodes with untried sources that ``passages`` do not fully cover, with their covered spans in ``cut``."""
    spans = passages.groupBy("key").agg(
        merge_spans(F.collect_set(F.struct("start", "end"))).alias("cut")
    )
    covered_spans_sql = """transform(filter(cut, span -> span.start < end AND span.end > start),
                       span -> struct(span.start - start AS start, span.end - start AS end))"""
    return (
        links.where("crowded")
        .join(spans.hint("merge"), "key", "left")
        .where(
            "cut IS NULL OR NOT exists(cut, span -> span.start <= start AND span.end >= end)"
        )
        .select(
            "hash",
            *_SPAN_COLUMNS,
            F.coalesce(F.expr(covered_spans_sql), F.array()).alias("cut"),
        )
    )


def _collect_bucket_members(unresolved: DataFrame, windows: DataFrame) -> DataFrame:
    """Materialize the unresolved nodes and their min-hash buckets, with total excerpt length as the ``chars`` metric.

    Other bucket members with identical shingles are equivalent, so only the first is kept.
    """
    by_fingerprint = apply_bloom_filter(windows, unresolved, ["hash"]).groupBy(
        F.xxhash64("hash", "fingerprint")
    )
    sources = by_fingerprint.agg(
        F.min(F.struct(*_SPAN_COLUMNS, "hash")).alias("first")
    ).select("first.*")
    nodes = unresolved.unionByName(sources, allowMissingColumns=True).groupBy(
        "hash", *_SPAN_COLUMNS
    )
    return materialize(
        nodes.agg(F.max("cut").alias("cut")), chars="coalesce(sum(end - start), 0)"
    )


def _searched(
    nodes: DataFrame, texts: DataFrame, keys: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Find more passages for unresolved nodes. Each min-hash bucket is searched in one task to avoid a self-join."""
    partition_id = F.pmod(
        F.xxhash64("hash"), F.lit(get_metric(nodes, "chars") // CHUNK_BYTES + 1)
    )
    grouped = spread_out(
        _with_excerpt(nodes, texts, keys).drop("end").withColumn("part", partition_id),
        "part",
    ).groupBy("part")
    schema = StructType(
        [
            *nodes.selectExpr("key", "key AS source").schema,
            *StructType.fromDDL(_PASSAGE_COLUMNS),
        ]
    )
    return grouped.applyInArrow(
        lambda nodes: _search(matching, nodes).cast(to_arrow_schema(schema)), schema
    ).distinct()


def _resolve_document_keys(passages: DataFrame, keys: DataFrame) -> DataFrame:
    """Replace the surrogate keys in ``key`` and ``source`` with the original document keys."""
    for name in ("key", "source"):
        documents = keys.select("key", "document").toDF(name, "document")
        passages = (
            lookup_join(passages, documents, [name])
            .withColumn(name, F.col("document"))
            .drop("document")
        )
    return passages


def _find_passages(docs: DataFrame, matching: MatchConfig) -> DataFrame:
    texts = docs.select(row_key("text").alias("document"), "text")
    windows, shared_hashes, keys = _find_shared_windows(texts, matching)
    links = _filter_by_hash_overlap(
        _link_to_first_occurrence(windows, shared_hashes), matching
    )
    links = materialize(
        links.select(
            "hash", *_SPAN_COLUMNS, *_SOURCE_SPAN_COLUMNS, "unanimous", "crowded"
        )
    )
    release(shared_hashes)
    verified = _verify_candidates(
        materialize(_merge_overlapping_links(links)), texts, keys, matching
    )
    passages = materialize(
        verified.select("key", "source", F.inline("passages")).unionByName(
            _find_verbatim_passages(verified)
        )
    )
    unresolved = materialize(_find_unresolved_nodes(links, passages))
    release(verified, links)
    nodes = _collect_bucket_members(unresolved, windows)
    release(unresolved, windows)
    return _resolve_document_keys(
        materialize(passages.unionByName(_searched(nodes, texts, keys, matching))), keys
    )


def find_repeated_passages(
    docs: DataFrame, matching: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Return ``doc_id, start, end, source_id, source_start, source_end, similarity`` for each repeated passage.

    The source is always an earlier document, ordered by id (nulls last) and then by text hash. Words are split on
    whitespace, and only A to Z are lowercased. Passages within a document may overlap. Repeats within a single
    document are not reported, and rows with the same id and text count as one document. Texts that are null or
    shorter than the minimum passage length produce no passages.
    """
    return _find_passages(docs, matching).selectExpr(
        "if(key.unnamed, NULL, key.id) AS doc_id",
        "start",
        "end",
        "if(source.unnamed, NULL, source.id) AS source_id",
        "source_start",
        "source_end",
        "similarity",
    )


def _with_passages(docs: DataFrame, matching: MatchConfig) -> DataFrame:
    """Annotate each ``row`` with ``repeats`` (duplicate spans), ``shares`` (those plus source spans) and source ids."""
    passages = materialize(_find_passages(docs, matching))
    # A document can be the source of any number of passages. Grouping by start offset bounds its span count.
    source_spans = (
        passages.groupBy("source", "source_start")
        .agg(F.max("source_end"))
        .toDF(*_SPAN_COLUMNS)
    )
    span = F.struct("start", "end")
    is_repeat = F.isnotnull("source")
    collect_exprs = {
        "repeats": F.when(is_repeat, span),
        "shares": span,
        "source_ids": F.when(~F.col("source.unnamed"), F.col("source.id")),
    }
    all_spans = passages.unionByName(source_spans, allowMissingColumns=True)
    doc_spans = all_spans.groupBy("key").agg(
        *(F.collect_set(value).alias(name) for name, value in collect_exprs.items())
    )
    doc_spans, rows = materialize(doc_spans), wrap_rows_in_struct(docs, row_key("text"))
    candidates, unmatched = (
        apply_bloom_filter(rows, doc_spans, ["key"], how)
        for how in ("left_semi", "left_anti")
    )
    rows = candidates.join(doc_spans.hint("merge"), "key", "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    return rows.withColumns(
        {name: F.coalesce(name, F.array()) for name in collect_exprs}
    )


def remove_repeated_passages(
    docs: DataFrame, matching: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages` from ``text``.

    All rows and columns of ``docs`` are preserved, and null texts stay null.
    """
    cleaned = F.col("row").withField(
        "text", replace_spans(F.col("row.text"), F.col("repeats"))
    )
    return _with_passages(docs, matching).select(cleaned.alias("row")).select("row.*")


def summarise_passages(
    docs: DataFrame, matching: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Summarise the effect of :func:`remove_repeated_passages` on each row.

    ``has_repeat`` and ``shared_chars`` include first occurrences. ``n_removed`` and ``removed_chars`` are the count and
    total length of the removed spans, ``source_ids`` lists their source documents, and ``text`` is the remaining text.
    """
    return _with_passages(docs.select("doc_id", "text"), matching).select(
        "row.doc_id",
        (F.size("shares") > 0).alias("has_repeat"),
        covered_length(F.col("shares")).alias("shared_chars"),
        F.size(merge_spans(F.col("repeats"))).cast("long").alias("n_removed"),
        covered_length(F.col("repeats")).alias("removed_chars"),
        F.sort_array("source_ids").alias("source_ids"),
        replace_spans(F.col("row.text"), F.col("repeats")).alias("text"),
    )
