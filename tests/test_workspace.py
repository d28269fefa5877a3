"""Test materialization and cleanup of intermediate results."""

from searoom.sources.folders import Folder
from searoom.workspace import materialize, get_metric, release, get_shared_folder


def test_delete_materialized_removes_files_and_preserves_derived_dataframes(spark):
    folder = Folder(spark, get_shared_folder(spark))
    existing_entries = set(folder.names())
    numbers_df = materialize(spark.range(10))
    (new_entry,) = set(folder.names()) - existing_entries
    even_df = materialize(numbers_df.where("id % 2 = 0"))
    release(numbers_df)
    assert not folder.exists(new_entry)
    assert even_df.count() == 5


def test_array_byte_size_is_estimated_from_elements(spark):
    expected_sizes = {
        "array(1, 2, 3)": 24 + 3 * 8,
        "array(struct(1, 2), NULL)": 24 + 2 * 32,
        "array(struct('abc', 2))": 24 + 16 + 19 + 8,
        "CAST(NULL AS ARRAY<INT>)": 8,
    }
    for expr, size in expected_sizes.items():
        assert (
            get_metric(
                materialize(spark.range(1).selectExpr(f"{expr} AS items")), "bytes"
            )
            == 16 + size
        )
