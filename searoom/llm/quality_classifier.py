"""Score document quality from passages, using multiple-instance learning on document-level labels.

Each document is a bag of passages. The attention layer learns how to weight them, so a low-quality section is not
averaged out in a long text. Passages are encoded in Spark; only a bounded sample is collected for training.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searoom.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, concat_ranges
from searoom.llm.attention import AttentionNetwork
from searoom.llm.rows import annotate
from searoom.llm.texts import TextBatch, hash_windows
from searoom.operators.joins import lookup_join
from searoom.workspace import materialize

PASSAGE_WORDS = 64
WORD_BUCKETS = 128
MAX_WORD_LENGTH = 16

# Byte classes whose proportions are used as passage features. All remaining bytes share one extra class.
_BYTE_CLASSES = (
    *(
        group.encode()
        for group in (
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
            " ",
            "\n",
        )
    ),
    bytes(range(128, 256)),
    *(char.encode() for char in string.punctuation),
)
_BYTE_CLASS_TABLE = bytes(
    next(
        (class_id for class_id, group in enumerate(_BYTE_CLASSES) if byte in group),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_REPEAT_NGRAM_SIZES = (1, 2, 3)
_NUM_FEATURES = (
    len(_BYTE_CLASSES)
    + 1
    + MAX_WORD_LENGTH
    + len(_REPEAT_NGRAM_SIZES)
    + 1
    + WORD_BUCKETS
)


def _class_proportions(
    passage_ids: np.ndarray, class_ids: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    counts = (
        np.bincount(passage_ids * shape[1] + class_ids, minlength=shape[0] * shape[1])
        .reshape(shape)
        .astype(np.float32)
    )
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _count_duplicate_hashes(
    passage_ids: np.ndarray, hashes: np.ndarray, num_passages: int
) -> np.ndarray:
    """Count the duplicate hashes in each passage, excluding first occurrences."""
    keys = np.sort(passage_ids << 32 | (hashes >> np.uint64(32)).view(np.int64))
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=num_passages)


def encode_passages(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage feature matrix and the number of passages in each text.

    Texts are split evenly into passages of at most ``PASSAGE_WORDS`` words; a text with no words yields one passage.
    Features are the square roots of the proportions of byte classes, word lengths, repeated n-grams and hashed words.
    """
    words = texts.lowered().words()
    bag_sizes = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_indices = sizes_to_segment_ids(bag_sizes)
    positions = concat_ranges(0, bag_sizes)
    num_passages = int(bag_sizes.sum())
    first_word = (
        words.first[text_indices]
        + positions * words.counts[text_indices] // bag_sizes[text_indices]
    )
    first_byte = np.where(
        positions > 0,
        np.append(words.starts, 0)[first_word],
        texts.offsets[text_indices],
    )
    passage_lengths = np.diff(first_word, append=len(words))
    word_passage_ids = sizes_to_segment_ids(passage_lengths)
    byte_passage_ids = sizes_to_segment_ids(np.diff(first_byte, append=len(texts.data)))
    hashes = words.hashes()

    def compute_repeat_ratio(ngram_size: int) -> np.ndarray:
        ngram_starts = np.flatnonzero(
            word_passage_ids[: max(0, len(words) - ngram_size + 1)]
            == word_passage_ids[ngram_size - 1 :]
        )
        return _count_duplicate_hashes(
            word_passage_ids[ngram_starts],
            hash_windows(hashes, ngram_size)[ngram_starts],
            num_passages,
        ) / np.maximum(passage_lengths, 1)

    features = [
        _class_proportions(
            byte_passage_ids,
            texts.codes(_BYTE_CLASS_TABLE),
            (num_passages, len(_BYTE_CLASSES) + 1),
        ),
        _class_proportions(
            word_passage_ids,
            np.minimum(words.ends - words.starts, MAX_WORD_LENGTH) - 1,
            (num_passages, MAX_WORD_LENGTH),
        ),
        np.column_stack(
            [
                *map(compute_repeat_ratio, _REPEAT_NGRAM_SIZES),
                passage_lengths / PASSAGE_WORDS,
            ]
        ),
        _class_proportions(
            word_passage_ids,
            (hashes % np.uint64(WORD_BUCKETS)).view(np.int64),
            (num_passages, WORD_BUCKETS),
        ),
    ]
    return np.sqrt(np.hstack(features, dtype=np.float32)), bag_sizes


def _pack_passage_features(texts: TextBatch) -> tuple[np.ndarray, list[bytes]]:
    features, bag_sizes = encode_passages(texts)
    return bag_sizes, [
        bag.tobytes()
        for bag in np.split(features.astype(np.float16), np.cumsum(bag_sizes)[:-1])
    ]


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_passages: int
) -> DataFrame:
    """Sample labelled documents in hash order up to the size limits, returning ``draw, label, n_passages, features``."""
    mean_labels = (
        labels.where("label BETWEEN 0 AND 1")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    candidates = mean_labels.join(
        docs.select("doc_id").distinct(), "doc_id"
    ).withColumn("draw", F.xxhash64("doc_id"))
    sampled_df = lookup_join(
        docs.select("doc_id", "text"),
        candidates.orderBy("draw").limit(max_documents),
        ["doc_id"],
    )
    bags = annotate(
        sampled_df,
        _pack_passage_features,
        "n_passages BIGINT, features BINARY",
        ["draw", "label"],
    )
    bags = bags.where(F.col("n_passages") <= max_passages).groupBy("draw", "label")
    largest_bag = F.max(F.struct("n_passages", "features")).alias("bag")
    bags = materialize(bags.agg(largest_bag).select("draw", "label", "bag.*"))
    cumulative_passages = F.sum("n_passages").over(Window.orderBy("draw"))
    within_limit_df = bags.select("draw", cumulative_passages.alias("so_far")).where(
        F.col("so_far") <= max_passages
    )
    return lookup_join(bags, within_limit_df, ["draw"], how="left_semi")


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted attention network, with the centre and scale used to standardize its input features."""

    network: AttentionNetwork
    centre: np.ndarray
    scale: np.ndarray

    def _scores(self, texts: TextBatch) -> tuple[np.ndarray, ...]:
        features, bag_sizes = encode_passages(texts)
        output = self.network.forward((features - self.centre) / self.scale, bag_sizes)
        starts = sizes_to_offsets(bag_sizes)[:-1]
        return (
            output.scores,
            bag_sizes,
            np.lexsort((-output.attention, sizes_to_segment_ids(bag_sizes)))[starts]
            - starts,
        )

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return each row's ``keep`` columns and a ``score`` from 0 to 1 that depends only on its text.

        ``key_passage`` is the zero-based index, out of ``n_passages``, of the passage with the highest attention
        weight; ties resolve to the first. Null or blank text is scored as a single passage with no words.
        """
        return annotate(
            docs,
            self._scores,
            "score DOUBLE, n_passages BIGINT, key_passage BIGINT",
            keep,
        )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    max_passages: int = 60_000,
    steps: int = 1000,
) -> QualityClassifier:
    """Train a classifier on ``docs`` and their ``labels`` (``doc_id, label``, where 1 is good and 0 is bad).

    Samples up to ``max_documents`` whole documents, with at most ``max_passages`` passages in total. For duplicate
    ids, labels are averaged and the text with the most passages is used. Null, out-of-range and unmatched labels are
    ignored. If no labels remain, the classifier scores every document 0.5.
    """
    sample = (
        _sample_training_data(docs, labels, max_documents, max_passages)
        .toArrow()
        .sort_by("draw")
    )
    features = np.frombuffer(
        b"".join(sample["features"].to_pylist()), np.float16
    ).reshape(-1, _NUM_FEATURES)
    features = features.astype(np.float32)
    centre = np.zeros(_NUM_FEATURES, np.float32)
    scale = np.ones(_NUM_FEATURES, np.float32)
    if len(features):
        centre = features.mean(axis=0)
        # Leave the hashed word features unscaled; there are so many that they would otherwise dominate the rest.
        scale[:-WORD_BUCKETS] = features[:, :-WORD_BUCKETS].std(axis=0) + 0.02
    features -= centre
    features /= scale
    network = AttentionNetwork.fit(
        features, sample["n_passages"].to_numpy(), sample["label"].to_numpy(), steps
    )
    return QualityClassifier(network, centre, scale)
