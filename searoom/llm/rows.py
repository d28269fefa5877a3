"""Helpers for applying NumPy annotators to a DataFrame's text column and filtering rows by the results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from searoom.llm.arrays import sizes_to_offsets
from searoom.llm.texts import TextBatch

# Approximate text size per annotator call, which keeps intermediate arrays small. A longer text is never split.
CHUNK_BYTES = 1 << 20

# Takes a batch of texts and returns columns with one value per text.
ChunkAnnotator = Callable[..., Sequence]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into non-empty chunks, each with about ``CHUNK_BYTES`` of data in ``column``."""
    for batch in batches:
        byte_offsets = sizes_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        boundaries = [
            *np.unique(byte_offsets // CHUNK_BYTES, return_index=True)[1],
            len(batch),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def build_output_batch(
    chunk: pa.RecordBatch, keep: Sequence[str], schema: pa.Schema, values: Sequence
) -> pa.RecordBatch:
    """Build a batch of the chunk's ``keep`` columns followed by ``values``, named and typed by ``schema``."""
    new_columns = [
        pa.array(column, field.type)
        for field, column in zip(schema, values, strict=True)
    ]
    return pa.record_batch(
        [*(chunk[name] for name in keep), *new_columns], names=[*keep, *schema.names]
    )


def annotate(
    docs: DataFrame,
    annotator: ChunkAnnotator,
    output_ddl: str,
    keep: Sequence[str] = ("doc_id",),
    input_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``keep`` columns, followed by the ``annotator`` results described by ``output_ddl``.

    The annotator is called with each chunk's :class:`TextBatch`, followed by an Arrow array for each of ``input_cols``.
    """
    annotation_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(annotation_schema)

    def annotate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield build_output_batch(
                chunk,
                keep,
                arrow_schema,
                annotator(
                    TextBatch.of(chunk["text"]), *(chunk[name] for name in input_cols)
                ),
            )

    input_df = docs.select(*dict.fromkeys([*keep, *input_cols, "text"]))
    return input_df.mapInArrow(
        annotate_partition,
        StructType([*input_df.select(*keep).schema, *annotation_schema]),
    )


def wrap_rows_in_struct(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest each row in a ``row`` struct so helper ``columns`` can be added without name collisions."""
    return docs.select(F.struct("*").alias("row"), *columns)


def row_key(*content_cols: str) -> Column:
    """Build a ``key`` from ``doc_id`` and a content hash to distinguish rows sharing an id. Sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.xxhash64(*content_cols).alias("content"),
    ).alias("key")
