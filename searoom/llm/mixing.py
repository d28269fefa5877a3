"""Mix sources to target weights with word-level precision, using only Spark SQL functions.

Each source's word budget is split into full epochs and a remainder. To fill the remainder, documents are sorted by
hash, and a distributed prefix sum of their word counts finds the document that exhausts the budget. Only that
cutoff, one row per source, is joined back, so the sort shuffles keys and word counts but no text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searoom.llm.rows import wrap_rows_in_struct
from searoom.operators.joins import lookup_join
from searoom.session import get_fixed_partition_count
from searoom.workspace import materialize, get_metric

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    ``weights`` maps sources to weights; unlisted sources get zero. A sequence is instead assigned round-robin to the
    sources, sorted by code point with nulls last. The target size is ``share`` times the corpus word count. Each
    source is capped at ``max_epochs``, and any shortfall is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1,)
    share: float = 1.0
    max_epochs: float = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def _with_exclusive_prefix_sums(
    materialized_df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    *value_cols: str,
) -> DataFrame:
    """Add ``<column>_before`` for each value column: its sum over the preceding rows in the group.

    Rows are range-partitioned so that a large group is spread across many tasks. Only each partition's total is
    propagated, as an offset for later partitions.
    """
    partitioned = materialized_df.repartitionByRange(
        get_fixed_partition_count(materialized_df.sparkSession), *group_cols, *order
    )
    partitioned = materialize(partitioned.withColumn("range", F.spark_partition_id()))

    def sum_preceding(
        column: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    keys = [*group_cols, "range"]
    totals = partitioned.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in value_cols)
    )
    offsets = totals.select(
        *keys,
        *(
            sum_preceding(column, group_cols, ["range"]).alias(f"{column}_before")
            for column in value_cols
        ),
    )
    prefix_sums = {
        f"{column}_before": F.col(f"{column}_before")
        + sum_preceding(column, keys, order)
        for column in value_cols
    }
    return (
        lookup_join(partitioned, offsets, keys).withColumns(prefix_sums).drop("range")
    )


def _with_source_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        weight_rows = [
            ((name is None, name or ""), float(weight))
            for name, weight in config.weights.items()
        ]
        schema = "origin STRUCT<unnamed: BOOLEAN, name: STRING>, weight DOUBLE"
        weight_lookup = sources.sparkSession.createDataFrame(weight_rows, schema)
        return lookup_join(sources, weight_lookup, ["origin"], how="left").fillna(
            0.0, ["weight"]
        )
    weight_array = F.lit([float(weight) for weight in config.weights])
    ranked = _with_exclusive_prefix_sums(
        sources.withColumn("sources", F.lit(1)), [], ["origin"], "sources"
    )
    return ranked.select(
        *sources.columns,
        weight_array[F.col("sources_before") % len(config.weights)].alias("weight"),
    )


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``origin, source_size, target, epochs, remainder`` for each source.

    Targets are allocated by water-filling: ``min(limit, weight * scale)`` with a shared scale. Sources saturate in
    ``limit / weight`` order, and the scale is the highest remaining budget per unit weight after saturating any prefix.
    """
    sources = materialize(
        doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size")),
        words="sum(source_size)",
    )
    total_budget = float(config.share * (get_metric(sources, "words") or 0))
    with_limits = _with_source_weights(sources, config).withColumn(
        "limit", F.col("source_size") * float(config.max_epochs)
    )
    sources = materialize(with_limits, weight="sum(weight)")
    active_sources = sources.where("weight > 0").withColumn(
        "full_at", F.col("limit") / F.col("weight")
    )
    candidate_scale = F.try_divide(
        total_budget - F.col("limit_before"),
        (get_metric(sources, "weight") or 0) - F.col("weight_before"),
    )
    scale = (
        _with_exclusive_prefix_sums(
            active_sources, [], ["full_at", "origin"], "limit", "weight"
        )
        .agg(F.max(candidate_scale))
        .first()[0]
        or 0.0
    )
    return (
        sources.withColumn("target", F.least("limit", F.col("weight") * scale))
        .withColumn("budget", F.least(F.round("target").cast("long"), F.floor("limit")))
        .selectExpr(
            "origin",
            "source_size",
            "target",
            "budget DIV greatest(source_size, 1) AS epochs",
            "budget % greatest(source_size, 1) AS remainder",
        )
    )


def _compute_cutoffs(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return source targets with the ``cut_key`` where the last epoch ends and the ``cut_words`` sampled at that key."""
    targets = materialize(_compute_source_targets(doc_sizes, config))
    key_totals = doc_sizes.groupBy("origin", "key").agg(
        F.sum("size").alias("words"), F.count("*").alias("copies")
    )
    with_offsets = lookup_join(
        _with_exclusive_prefix_sums(key_totals, ["origin"], ["key"], "words"),
        targets,
        ["origin"],
    )
    cutoffs = with_offsets.where(
        "words_before <= remainder AND remainder < words_before + words"
    ).selectExpr(
        "origin", "key AS cut_key", "(remainder - words_before) DIV copies AS cut_words"
    )
    return targets.join(cutoffs, "origin", "left")


def _sampling_columns(config: MixConfig) -> list[Column]:
    """Return columns for a non-null source join key, a seeded pseudorandom sort key, and the word count."""
    source_key = F.struct(
        F.isnull("source").alias("unnamed"),
        F.coalesce("source", F.lit("")).alias("name"),
    )
    doc_hash = F.xxhash64(F.lit(config.seed), "doc_id", "text")
    sort_key = F.struct(
        doc_hash.alias("draw"), F.coalesce("doc_id", F.lit(0)).alias("id")
    )
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(_WORD_PATTERN)
    ).cast("long")
    return [source_key.alias("origin"), sort_key.alias("key"), word_count.alias("size")]


def _with_last_epoch_words(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    last_words_sql = (
        "CASE WHEN key < cut_key THEN size WHEN key = cut_key THEN cut_words ELSE 0 END"
    )
    return lookup_join(df, cutoffs, ["origin"]).withColumn(
        "last_words", F.expr(last_words_sql)
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampling plan as ``doc_id, size, source_size, target, taken`` for every row.

    ``size`` is the row's word count and ``taken`` is the number of words sampled from it across all epochs.
    Per source, ``taken`` sums to the rounded target. Null is treated as its own source, and null text has no words.
    Rows with the same ID and text are sampled identically, so a cutoff on n duplicates may be up to n - 1 words short.
    The result is independent of row order and partitioning.
    """
    doc_sizes = materialize(docs.select("doc_id", *_sampling_columns(config)))
    plan = _with_last_epoch_words(doc_sizes, _compute_cutoffs(doc_sizes, config))
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "epochs * size + last_words AS taken"
    )


def build_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the corpus described by :func:`plan_mix`: each row once per sampled ``epoch``, with word count ``taken``.

    The text at a source's cutoff is truncated after its last sampled word. Rows without words are dropped. All columns
    pass through, except that existing ``epoch`` and ``taken`` columns are overwritten.
    """
    cutoffs = _compute_cutoffs(
        materialize(docs.select(*_sampling_columns(config))), config
    )
    words_per_epoch = F.expr(
        "filter(array_append(array_repeat(size, int(epochs)), last_words), words -> words > 0)"
    )
    exploded = _with_last_epoch_words(
        wrap_rows_in_struct(docs, *_sampling_columns(config)), cutoffs
    ).select("row", "size", F.posexplode(words_per_epoch).alias("epoch", "taken"))
    truncated = F.array_join(
        F.slice(F.split("row.text", _WORD_END_PATTERN), 1, F.col("taken").cast("int")),
        "",
    )
    row = F.col("row").withField(
        "text",
        F.when(F.col("taken") < F.col("size"), truncated).otherwise(F.col("row.text")),
    )
    row = row.withField("epoch", F.col("epoch")).withField("taken", F.col("taken"))
    return exploded.select(row.alias("row")).select("row.*")
