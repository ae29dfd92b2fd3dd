"""Shared utilities for supervised models: the holdout split and logistic regression."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, lit, pmod, xxhash64

HELD_OUT_ONE_IN = 5


def is_held_out(key_col: str, label_col: str) -> Column:
    """Flag about 20% of labelled rows as holdout, based on the key's hash. Their labels are for evaluation only."""
    return col(label_col).isNotNull() & (
        pmod(xxhash64(key_col), lit(HELD_OUT_ONE_IN)) == 0
    )


def fit_logistic(
    examples: DataFrame, classes: int, features: int
) -> LogisticRegressionModel:
    """Fit a logistic regression on the ``features`` vector and the ``label`` class index.

    One all-zero example per class acts as a weak prior, so fitting succeeds even if a class has no examples.
    """
    zero_vector = array_to_vector(array_repeat(lit(0.0), features))
    prior = examples.sparkSession.range(classes, numPartitions=1).select(
        zero_vector, "id"
    )
    training_df = examples.select("features", "label").union(prior)
    return LogisticRegression(regParam=0.003, maxIter=30, tol=1e-4).fit(training_df)


def with_probabilities(classifier: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Replace the ``features`` vector with a ``probabilities`` array that has one entry per class."""
    scored = classifier.transform(df)
    return scored.select(
        *df.drop("features").columns,
        vector_to_array("probability").alias("probabilities")
    )
