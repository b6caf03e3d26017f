"""Linear baseline model: class-balanced multinomial logistic regression using MLlib."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbwatch.functions.numbers import translate
from kerbwatch.functions.severity import N_CLASSES
from kerbwatch.models.inputs import INPUTS_COLUMN
from kerbwatch.operators.sampling import class_weights
from kerbwatch.settings import LogisticSettings

# Tells MLlib that there are three classes, even if one is absent from the training data.
LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": N_CLASSES}}

# Each iteration runs a Spark job, so scheduling overhead would dominate smaller tasks.
ROWS_PER_TASK = 20_000
MIN_TASKS = 4


@dataclass(frozen=True)
class Logistic:
    """A fitted logistic regression model with the same interface as the tree ensembles."""

    model: LogisticRegressionModel

    def add_probabilities(self, df: DataFrame) -> DataFrame:
        """Score the ``inputs`` array and add a ``probabilities`` array with one value per class."""
        scored_df = self.model.transform(
            df.withColumn("input_vector", array_to_vector(INPUTS_COLUMN))
        )
        return scored_df.select(
            *df.columns, vector_to_array("probability").alias("probabilities")
        )

    def importances(self) -> list[float]:
        """Return each feature's mean absolute coefficient across classes."""
        return np.abs(self.model.coefficientMatrix.toArray()).mean(axis=0).tolist()

    def save(self, folder: str) -> None:
        """Save the model in MLlib format."""
        self.model.save(f"{folder}/regression")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(
            LogisticRegressionModel.read().session(spark).load(f"{folder}/regression")
        )


def fit_logistic(df: DataFrame, settings: LogisticSettings) -> Logistic:
    """Fit a model on ``label`` and ``inputs``, regularising the unstandardised coefficients."""
    class_stats = class_weights(df).collect()
    n_rows = sum(row.class_count for row in class_stats)
    weights = {row.label: row.class_weight for row in class_stats}
    train_df = df.select(
        col("label").cast("double").alias("label", metadata=LABEL_METADATA),
        translate(col("label"), weights).alias("weight"),
        array_to_vector(INPUTS_COLUMN).alias("input_vector"),
    )
    # The penalty is defined for the summed loss but MLlib uses the mean, so divide by the row count.
    estimator = LogisticRegression(
        family="multinomial",
        featuresCol="input_vector",
        weightCol="weight",
        maxIter=settings.max_iterations,
        regParam=settings.penalty / n_rows,
        standardization=False,
    )
    return Logistic(
        estimator.fit(train_df.coalesce(max(MIN_TASKS, n_rows // ROWS_PER_TASK)))
    )
