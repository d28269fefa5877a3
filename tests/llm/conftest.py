"""Shared Spark settings for the text operator tests."""

import pytest

from searoom.session import with_settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with with_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "3",
        },
    ):
        yield
