"""Texts and their words as flat NumPy arrays, to avoid allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from searoom.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    find_runs,
    mix64,
)

# Lookup tables of word bytes: anything but ASCII whitespace, or ASCII alphanumerics plus all non-ASCII bytes.
IS_NOT_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
IS_ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each slice of ``data``, reading eight bytes at a time."""
    lanes = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    sizes = ends - starts
    hashes = (
        mix64(lanes[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_slices = np.flatnonzero(sizes > 8)
    extra_lanes = (sizes[long_slices] - 1) // 8
    lane_indices = concat_ranges(1, extra_lanes)
    offsets = np.repeat(starts[long_slices], extra_lanes) + 8 * lane_indices
    tails = (
        lanes[offsets]
        & _LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_slices], extra_lanes) - offsets, 8)
        ]
    )
    hashes[long_slices] += np.add.reduceat(
        mix64(mix64(tails) + lane_indices.astype(np.uint64)),
        sizes_to_offsets(extra_lanes)[:-1],
    )
    return hashes


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window that starts at each index. Windows are truncated at the end of the array."""
    windows = hashes.copy()
    for step in range(1, window_size):
        windows *= GOLDEN_GAMMA
        windows[:-step] += hashes[step:]
    return mix64(windows)


@dataclass(frozen=True)
class WordSlices:
    """The words of a text batch as slices of ``data``. Text ``i`` contains words ``first[i]:first[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        return hash_slices(self.data, self.starts, self.ends)

    def text_numbers(self, word_indices: np.ndarray | None = None) -> np.ndarray:
        """Return the text index of every word, or only of the words at ``word_indices``."""
        return (
            sizes_to_segment_ids(self.counts)
            if word_indices is None
            else np.searchsorted(self.first, word_indices, "right") - 1
        )

    def with_room(self, word_indices: np.ndarray, num_words: int) -> np.ndarray:
        """Filter ``word_indices`` to those that start a window of ``num_words`` words within a single text."""
        return word_indices[
            word_indices + num_words <= self.first[self.text_numbers(word_indices) + 1]
        ]

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word ``values`` for each text."""
        sums = np.zeros(len(self.counts), np.result_type(values, np.int64))
        has_words = self.counts > 0
        sums[has_words] = np.add.reduceat(
            values, self.first[:-1][has_words], dtype=sums.dtype
        )
        return sums

    def joined(self) -> WordSlices:
        """Repack the words with a single space after each, so that multi-word slices have normalised separators."""
        sizes = self.ends - self.starts + 1
        offsets = sizes_to_offsets(sizes)
        data = np.frombuffer(self.data, np.uint8)[concat_ranges(self.starts, sizes)]
        data[offsets[1:] - 1] = ord(" ")
        return WordSlices(data.tobytes(), offsets[:-1], offsets[1:] - 1, self.first)

    def spelling(self, word_index: int, num_words: int = 1) -> bytes:
        """Return the bytes of ``num_words`` words starting at ``word_index``, including the separators between them."""
        return self.data[
            self.starts[word_index] : self.ends[word_index + num_words - 1]
        ]


@dataclass(frozen=True)
class TextBatch:
    """A batch of UTF-8 texts, each followed by a line feed. Text ``i`` starts at byte ``offsets[i]`` of ``data``."""

    data: bytes
    offsets: np.ndarray

    @staticmethod
    def of(values: pa.Array | Sequence[str | None]) -> TextBatch:
        """Build a batch from strings or bytes. Nulls become empty texts."""
        values = (
            values if isinstance(values, pa.Array) else pa.array(values, pa.string())
        )
        empty, line_feed = (
            pa.scalar(value, pa.large_binary()) for value in (b"", b"\n")
        )
        terminated = pc.binary_join_element_wise(
            values.cast(pa.large_binary()).fill_null(empty), empty, line_feed
        )
        offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
        return TextBatch(
            (
                terminated.buffers()[2][: offsets[-1]].to_pybytes()
                if len(terminated)
                else b""
            ),
            offsets,
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def string(self, text_index: int) -> str:
        """Decode the text at ``text_index``."""
        return self.data[
            self.offsets[text_index] : self.offsets[text_index + 1] - 1
        ].decode(errors="replace")

    def codes(self, lookup_table: bytes | None = None) -> np.ndarray:
        """Return the bytes as an array, optionally translated through a 256-entry ``lookup_table``."""
        return np.frombuffer(
            self.data.translate(lookup_table) if lookup_table else self.data, np.uint8
        )

    def lowered(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased. Offsets are unchanged."""
        return TextBatch(self.data.lower(), self.offsets)

    def words(self, is_word_byte: bytes = IS_NOT_WHITESPACE) -> WordSlices:
        """Tokenise into maximal runs of the bytes flagged by ``is_word_byte``, which must not flag the line feed."""
        starts, ends = find_runs(self.codes(is_word_byte).view(bool))
        return WordSlices(
            self.data, starts, ends, np.searchsorted(starts, self.offsets)
        )

    def text_numbers(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def code_points(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets from the start of their text."""
        continuations = np.flatnonzero(self.codes() >> 6 == 2)
        starts = self.offsets[self.text_numbers(positions)]
        return (
            positions
            - starts
            - np.searchsorted(continuations, positions)
            + np.searchsorted(continuations, starts)
        )

    def positions(
        self, text_indices: np.ndarray, code_points: np.ndarray
    ) -> np.ndarray:
        """Convert code point offsets within the texts at ``text_indices`` to byte positions in ``data``."""
        continuations = np.flatnonzero(self.codes() >> 6 == 2)
        batch_code_points = (
            self.offsets - np.searchsorted(continuations, self.offsets)
        )[text_indices] + code_points
        return batch_code_points + np.searchsorted(
            continuations - np.arange(len(continuations)), batch_code_points, "right"
        )
