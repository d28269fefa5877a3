"""Filter out documents that are too short, too repetitive, or outside the perplexity band for their language.

All languages share one model, so foreign-language quotations and wrong language labels do not look like low quality.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.llm.arrays import GOLDEN_GAMMA, depth
from searoom.llm.kneser_ney import KneserNeyModel
from searoom.llm.rows import wrap_rows_in_struct, row_key
from searoom.llm.texts import IS_NOT_WHITESPACE, TextBatch, hash_slices, hash_windows
from searoom.operators.joins import lookup_join
from searoom.workspace import materialize

REPEAT_WINDOW_WORDS = 5

_MAD_SCALE = 0.6745
_IS_SYMBOL = bytes(byte in b"#*$%&|<>" for byte in range(256))
_IS_WORD_CHAR_START = bytes(
    IS_NOT_WHITESPACE[byte] and byte >> 6 != 2 for byte in range(256)
)
_IS_NOT_NEWLINE = bytes(byte != ord("\n") for byte in range(256))
_METRICS_SCHEMA = """
    n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    monotony DOUBLE, sketch BIGINT"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter.

    Bands are defined in bits per word (log perplexity), as a number of standard deviations below and above each
    language's median. The deviation combines the between-document spread, estimated from the language's quartiles and
    floored at ``min_spread_bits``, with the standard error of a mean over n words, ``word_spread_bits / sqrt(n)``.

    A model trained on the corpus itself also gives low perplexity to duplicates, which are left to deduplication.
    A text below its band is therefore dropped only if its monotony (the probability that two of its words are equal)
    is at least ``min_monotony``. Prose scores about 0.01. Set it to 0 for a model trained on a different corpus.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    deviations_below: float = 1.0
    deviations_above: float = 3.0
    min_spread_bits: float = 0.4
    word_spread_bits: float = 6.0
    min_monotony: float = 0.04


DEFAULT_THRESHOLDS = QualityThresholds()


def _count_occurrences(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Count the occurrences of each hash within its own text."""
    keys = hashes + text_indices.view(np.uint64) * GOLDEN_GAMMA
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse]


def _compute_metrics(texts: TextBatch) -> tuple[np.ndarray, ...]:
    words = texts.words()
    hashes = words.hashes()
    text_indices = words.text_numbers()
    word_chars, symbol_counts = (
        np.add.reduceat(texts.codes(table), texts.offsets[:-1], dtype=np.int64)
        for table in (_IS_WORD_CHAR_START, _IS_SYMBOL)
    )

    lines = texts.words(_IS_NOT_NEWLINE)
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    line_occurrences = _count_occurrences(
        hash_windows(hash_slices(texts.data, lines.starts, lines.ends), 1),
        lines.text_numbers(),
    )
    duplicate_line_counts = np.rint(
        lines.sum_by_text(has_words * (1 - 1 / line_occurrences))
    ).astype(np.int64)

    ngram_starts = np.flatnonzero(
        np.arange(len(words)) + REPEAT_WINDOW_WORDS <= words.first[text_indices + 1]
    )
    ngram_hashes = hash_windows(hashes, REPEAT_WINDOW_WORDS)[ngram_starts]
    repeat_starts = ngram_starts[
        _count_occurrences(ngram_hashes, text_indices[ngram_starts]) > 1
    ]
    repeated_word_counts = words.sum_by_text(
        depth(repeat_starts, repeat_starts + REPEAT_WINDOW_WORDS, len(words)) > 0
    )

    equal_pairs = words.sum_by_text(
        _count_occurrences(hash_windows(hashes, 1), text_indices) - 1
    )
    monotony = equal_pairs / np.maximum(words.counts * (words.counts - 1), 1)
    minhash = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(minhash, text_indices[ngram_starts], ngram_hashes.view(np.int64))
    return (
        words.counts,
        word_chars,
        symbol_counts,
        duplicate_line_counts,
        repeated_word_counts,
        monotony,
        minhash,
    )


def _compute_perplexity_bands(
    metrics_df: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Compute ``lang, median, spread`` in bits per word from all documents that pass the other rules.

    Texts with the same MinHash sketch are counted once, so large groups of duplicates cannot skew the band.
    Values are rounded to bound the size of the percentile aggregation state.
    """
    bits = F.round(F.log2(F.max("perplexity")), 2).alias("bits")
    deduplicated_df = (
        metrics_df.where("NOT base_failed").groupBy("lang", "sketch").agg(bits)
    )
    quartiles = deduplicated_df.groupBy("lang").agg(
        F.percentile("bits", [0.5, 0.75]).alias("quartiles")
    )
    median = F.col("quartiles")[0]
    upper_quartile = F.col("quartiles")[1]
    spread = F.greatest(
        (upper_quartile - median) / _MAD_SCALE, F.lit(thresholds.min_spread_bits)
    )
    return quartiles.select("lang", median.alias("median"), spread.alias("spread"))


def _apply_quality_rules(
    docs: DataFrame,
    id_col: Column,
    thresholds: QualityThresholds,
    model: KneserNeyModel | None,
) -> DataFrame:
    docs = docs.select(id_col, F.coalesce("lang", F.lit("")).alias("lang"), "text")
    metrics_df = (model or KneserNeyModel.count(docs)).score(
        docs, docs.columns[:2], _compute_metrics, _METRICS_SCHEMA
    )
    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_percent * F.col("n_words")
    metrics_df = materialize(
        metrics_df.withColumn(
            "base_failed", (F.col("n_words") < thresholds.min_words) | too_repetitive
        )
    )

    stddev = F.hypot(
        "spread", F.try_divide(F.lit(thresholds.word_spread_bits), F.sqrt("n_words"))
    )
    band_columns = {
        "min_perplexity": F.pow(
            2, F.col("median") - thresholds.deviations_below * stddev
        ),
        "max_perplexity": F.pow(
            2, F.col("median") + thresholds.deviations_above * stddev
        ),
    }
    too_predictable = F.expr("perplexity < min_perplexity") & (
        F.col("monotony") >= thresholds.min_monotony
    )
    is_outlier = F.coalesce(
        too_predictable | F.expr("perplexity > max_perplexity"), F.lit(False)
    )
    return (
        lookup_join(
            metrics_df,
            _compute_perplexity_bands(metrics_df, thresholds),
            ["lang"],
            how="left",
        )
        .withColumns(band_columns)
        .withColumn("kept", ~F.col("base_failed") & ~is_outlier)
        .drop("lang", "sketch", "median", "spread")
    )


def evaluate_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
    model: KneserNeyModel | None = None,
) -> DataFrame:
    """Return the quality metrics, perplexity band and ``kept`` flag for each ``doc_id, lang, text`` row.

    Words are whitespace-delimited. ``word_chars`` counts their code points, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words covered by a
    repeated 5-gram. ``base_failed`` flags text that is too short or too repetitive, which includes null or blank text.
    If ``model`` is omitted, one is trained on all of ``docs``, including duplicate rows. Rows without a language share
    one band. Band bounds are inclusive, and a null perplexity is treated as within the band.
    """
    return _apply_quality_rules(docs, F.col("doc_id"), thresholds, model)


def drop_low_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
    model: KneserNeyModel | None = None,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns. Duplicates are kept or dropped together."""
    key = row_key("text", "lang")
    rejected_keys = (
        _apply_quality_rules(docs, key, thresholds, model)
        .where("NOT kept")
        .select("key")
        .distinct()
    )
    return lookup_join(
        wrap_rows_in_struct(docs, key), rejected_keys, ["key"], how="left_anti"
    ).select("row.*")
