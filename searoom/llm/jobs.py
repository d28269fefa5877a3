"""Jobs that run each operator with default settings on the tables in a data directory and report per document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searoom.llm import (
    decontamination,
    licences,
    mixing,
    passages,
    pii,
    quality_rules,
    secrets,
    simhash,
)
from searoom.llm.pii_examples import generate_seed_examples
from searoom.llm.pii_tagger import PiiTagger
from searoom.llm.quality_classifier import train_classifier
from searoom.llm.spans import format_spans
from searoom.llm.tables import read_table

DEFAULT_MIX = mixing.MixConfig(weights=(1, 2, 3), share=1.0, max_epochs=3)


def _build_span_report(
    detections: DataFrame, pattern_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Report per-kind counts and a digest of the pattern-matched spans, plus a list of all spans."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detections.withColumn("base", pattern_spans).select(
        "doc_id",
        *map(count_spans, kinds),
        F.sha2(format_spans(F.col("base")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document using patterns and a tagger trained on synthetic examples."""
    docs = read_table(spark, data_dir, "documents")
    detections = pii.find_personal_data(
        docs, PiiTagger.train(generate_seed_examples(docs))
    )
    return _build_span_report(
        detections,
        F.filter("spans", lambda span: span["by_pattern"]),
        pii.PATTERN_KINDS,
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence family mentions and their positions, matched licences and highest score."""
    return licences.find_licences(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        _join_distinct_labels(F.col("mentions.label")).alias("base_labels"),
        _join_distinct_labels(F.concat("mentions.label", "licences.label")).alias(
            "labels"
        ),
        F.coalesce(F.array_max("licences.score"), F.lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and score each document. A third of ids are held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~is_held_out)
        .withColumnRenamed("quality", "label")
    )
    scored = train_classifier(docs, labels).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted,
        "n_passages",
        "key_passage",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, cycling source weights 1, 2, 3."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), DEFAULT_MIX)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document: credential assignments, access keys, long hex and other high-entropy strings."""
    kinds = [pattern.kind for pattern in secrets.SECRET_PATTERNS]
    detections = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(
        detections, F.filter("spans", lambda span: span["kind"].isin(kinds)), kinds
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's length and repetition metrics, perplexity and its bounds, and whether it is kept."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = quality_rules.evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "perplexity",
        "min_perplexity",
        "max_perplexity",
        "monotony",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, with a digest of the matching item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            _join_distinct_labels(F.col("item_ids").cast("array<string>")), 256
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and report how much of each document is shared and removed."""
    return passages.summarise_passages(read_table(spark, data_dir, "documents"))
