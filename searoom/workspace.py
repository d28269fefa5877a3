"""Intermediate results, kept where they outlive any executor: below ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from searoom.sources.folders import Folder

_stats_cache: WeakKeyDictionary[DataFrame, dict[str, Any]] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The application's own folder below ``spark.checkpoint.dir``.

    Where the setting is missing, a session on a single machine gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(
            checkpoint_dir or Path(tempfile.mkdtemp(prefix="searoom-")).as_uri()
        )
    return sc.getCheckpointDir()


def new_output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for results that persist after the application exits."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def new_scratch_folder(spark: SparkSession, name: str) -> str:
    """Like :func:`new_output_folder`, but for temporary data that is deleted when the application exits."""
    return f"{Folder(spark, get_shared_folder(spark)).temporary('scratch')}/{name}"


def _is_variable_size(dtype: DataType) -> bool:
    """Return whether the size estimated by :func:`_size_in_bytes_sql` varies between values of this type."""
    if isinstance(dtype, StructType):
        return any(_is_variable_size(field.dataType) for field in dtype)
    return isinstance(dtype, StringType | ArrayType)


def _size_in_bytes_sql(expr: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates how many bytes ``expr`` occupies in a row."""
    if isinstance(dtype, StringType):
        return f"16 + coalesce(octet_length({expr}), 0)"
    if isinstance(dtype, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _size_in_bytes_sql(f"{expr}.`{field.name}`", field.dataType)
                    for field in dtype
                ),
            ]
        )
    if isinstance(dtype, ArrayType) and not _is_variable_size(dtype.elementType):
        return f"coalesce(24L + array_size({expr}) * bigint({_size_in_bytes_sql('item', dtype.elementType)}), 8)"
    if isinstance(dtype, ArrayType):
        return f"coalesce(aggregate({expr}, 24L, (bytes, item) -> bytes + {_size_in_bytes_sql('item', dtype.elementType)}), 8)"
    return "8"


def materialize(df: DataFrame, **aggregates: str) -> DataFrame:
    """Eagerly checkpoint ``df`` and truncate its lineage. Use this for results that are read more than once.

    Row count and size are collected during the write, so :func:`get_metric` does not trigger a Spark job.
    ``aggregates`` are SQL expressions for additional metrics. If there are none, an already materialized DataFrame is
    returned unchanged.
    """
    if df in _stats_cache and not aggregates:
        return df
    get_shared_folder(df.sparkSession)
    row_size = " + ".join(
        [
            "16",
            *(
                _size_in_bytes_sql(f"`{field.name}`", field.dataType)
                for field in df.schema
            ),
        ]
    )
    aggregates |= {"rows": "count(*)", "bytes": f"coalesce(sum({row_size}), 0)"}
    observed_df = df.observe(
        "measures", *(F.expr(f"{sql} AS `{name}`") for name, sql in aggregates.items())
    )
    materialized_df = observed_df.checkpoint()
    execution = observed_df._jdf.queryExecution()
    # An Observation would wait for the listener bus, which may drop events on a busy cluster.
    metrics = execution.observedMetrics().apply("measures")
    _stats_cache[materialized_df] = {
        name: metrics.get(index) for index, name in enumerate(aggregates)
    }
    # Upstream shuffle files are unused after checkpointing, but would otherwise remain until garbage collection.
    execution.executedPlan().execute().cleanShuffleDependencies(False)
    return materialized_df


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the checkpoint files written by :func:`materialize`. The DataFrames must not be read afterwards."""
    for df in materialized_dfs:
        del _stats_cache[df]
        sc = df.sparkSession.sparkContext
        checkpoint_file = (
            df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        path = sc._jvm.org.apache.hadoop.fs.Path(checkpoint_file)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def get_metric(materialized_df: DataFrame, name: str) -> Any:
    """Return a metric collected by :func:`materialize`: ``rows``, uncompressed ``bytes`` or a custom aggregate."""
    return _stats_cache[materialized_df][name]


def is_reported(observation: Observation) -> bool:
    """Return whether a completed action's metrics arrive within a short timeout. A busy cluster may drop them."""
    return observation._jo.getRowOrEmpty().isDefined()


def rename_materialized(materialized_df: DataFrame, *column_names: str) -> DataFrame:
    """Rename a materialized DataFrame's columns, preserving its metrics and materialized status."""
    renamed_df = materialized_df.toDF(*column_names)
    _stats_cache[renamed_df] = _stats_cache[materialized_df]
    return renamed_df


def propagate_size_bound(
    derived_df: DataFrame, source_df: DataFrame, factor: int
) -> DataFrame:
    """Record that ``derived_df``, a cheap view of ``source_df``, is at most ``factor`` times as large.

    If the source is materialized, the view is treated as materialized too. It uses the upper bound as its size and is
    not checkpointed again.
    """
    if source_df in _stats_cache:
        _stats_cache[derived_df] = {
            name: factor * get_metric(source_df, name) for name in ("rows", "bytes")
        }
    return derived_df
