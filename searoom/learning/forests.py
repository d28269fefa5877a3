"""Random forests over named numeric columns, handling missing feature values and classes absent from training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.workspace import materialize

# Replaces null and NaN features. It is below every valid value, so a tree can split on missingness.
MISSING_SENTINEL = -1000.0
FOREST_PARAMS = {"numTrees": 60, "maxDepth": 8, "minInstancesPerNode": 2, "seed": 17}


def _with_feature_vector(df: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
    values = ", ".join(
        f"nanvl(coalesce(double({name}), {MISSING_SENTINEL}D), {MISSING_SENTINEL}D)"
        for name in feature_columns
    )
    return df.withColumn("features", array_to_vector(F.expr(f"array({values})")))


class ForestClassifier:
    """A random forest classifier fitted to the rows of ``training_df`` whose ``label_column`` is not null."""

    def __init__(
        self, training_df: DataFrame, feature_columns: Sequence[str], label_column: str
    ) -> None:
        self.features = list(feature_columns)
        training_df = materialize(
            training_df.where(F.isnotnull(label_column)).select(
                F.col(label_column).alias("_class"), *feature_columns
            )
        )
        self.classes = sorted(
            value for (value,) in training_df.select("_class").distinct().collect()
        )
        self.model: RandomForestClassificationModel | None = None
        if len(self.classes) > 1:
            # Set the class count in the metadata, since Spark rejects more than 100 classes when inferring it.
            label_metadata = {
                "ml_attr": {"type": "nominal", "num_vals": len(self.classes)}
            }
            label_index = F.array_position(F.lit(self.classes), F.col("_class")) - 1.0
            indexed_df = training_df.select(
                "*", label_index.alias("label", metadata=label_metadata)
            )
            self.model = RandomForestClassifier(**FOREST_PARAMS).fit(
                _with_feature_vector(indexed_df, feature_columns)
            )

    def with_probability(
        self, df: DataFrame, target_class: object, output_column: str
    ) -> DataFrame:
        """Add the probability of ``target_class``: always 0 if it was unseen in training, or 1 if it was the only class."""
        if self.model is None or target_class not in self.classes:
            return df.withColumn(
                output_column, F.lit(float(target_class in self.classes))
            )
        scored = self.model.transform(_with_feature_vector(df, self.features))
        return scored.select(
            *df.columns,
            vector_to_array("probability")[self.classes.index(target_class)].alias(
                output_column
            ),
        )

    def with_prediction(
        self, df: DataFrame, default: object, output_column: str
    ) -> DataFrame:
        """Add the predicted class, or ``default`` if there were no labelled training rows."""
        if self.model is None:
            return df.withColumn(
                output_column, F.lit(self.classes[0] if self.classes else default)
            )
        scored = self.model.transform(_with_feature_vector(df, self.features))
        return scored.select(
            *df.columns,
            F.lit(self.classes)[F.col("prediction").cast("int")].alias(output_column),
        )
