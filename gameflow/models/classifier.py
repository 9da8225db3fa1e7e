"""Logistic regression over plain numeric columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Classifier:
    """A trained model and the SQL expressions that compute its features."""

    features: Sequence[str]
    model: LogisticRegressionModel

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add a ``probabilities`` array column with one entry per class."""
        scored = self.model.transform(
            df.withColumn("features", _assemble_features(self.features))
        )
        return scored.select(
            *df.columns, vector_to_array("probability").alias("probabilities")
        )


def train(
    training_data: DataFrame, features: Sequence[str], label: str, classes: int
) -> Classifier:
    """Fit a classifier to ``label``, a SQL expression with values from 0 to ``classes - 1``.

    One pseudo-observation with all-zero features is added per class. Like add-one smoothing, this
    gives every class a nonzero probability, even if it is absent from the training data.
    """
    observed = training_data.select(
        _assemble_features(features), F.expr(f"double({label}) AS label")
    )
    prior = training_data.sparkSession.range(
        0, max(classes, 2), numPartitions=1
    ).select(_assemble_features(["0"] * len(features)), F.expr("double(id) AS label"))
    estimator = LogisticRegression(regParam=0.001, tol=1e-5, maxIter=50)
    return Classifier(features, estimator.fit(observed.unionByName(prior)))


def _assemble_features(features: Sequence[str]) -> Column:
    values = ", ".join(f"double({feature})" for feature in features)
    return array_to_vector(F.expr(f"array({values})")).alias("features")
