"""Classify users by their activity distribution across shop and web categories."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    lit,
    sqrt,
    transform,
)

from visitmart.learning.training import fit_logistic, with_probabilities
from visitmart.operators import wide
from visitmart.sources import files
from visitmart.workspace import cached, materialize


def build_category_features(
    counts: DataFrame, users: DataFrame, columns: Sequence[str], key: str = "uid"
) -> DataFrame:
    """Add a ``features`` vector to ``users`` with the square root of their activity share in each of ``columns``.

    Normalizing to shares makes a single log record comparable to a shared account; the square root dampens dominant
    categories. A final feature holds a pseudocount of one, whose share is larger for users with little activity.
    """
    packed = wide.pack_cells(counts, columns, users, key).withColumn(
        "total", wide.cell_total() + 1
    )
    indices = array_append(coalesce("cells.position", array()), len(columns))
    sqrt_shares = transform(
        array_append(coalesce("cells.n", array()), 1), lambda n: sqrt(n / col("total"))
    )
    return packed.withColumn(
        "features", wide.to_sparse_vector(len(columns) + 1, indices, sqrt_shares)
    ).drop("cells", "total")


def build_user_features(
    hits: DataFrame, users: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Build features for ``users`` over all categories in ``hits``.

    Return the DataFrame, materialized for training and scoring, and the category column names.
    """
    with cached(wide.count_cells(hits)) as counts:
        columns = wide.feature_names(counts)
        return materialize(build_category_features(counts, users, columns)), columns


@dataclass(frozen=True)
class CategoryModel:
    """Logistic regression on the features that :func:`build_category_features` computes for ``columns``."""

    columns: Sequence[str]
    classifier: LogisticRegressionModel

    @classmethod
    def fit(
        cls,
        user_features: DataFrame,
        columns: Sequence[str],
        label_col: str,
        classes: Sequence[str],
    ) -> "CategoryModel":
        """Train on the users whose ``label_col`` value is one of ``classes``."""
        label_index = array_position(lit(list(classes)), col(label_col)) - 1
        examples = user_features.select("features", label_index.alias("label")).filter(
            "label >= 0"
        )
        return cls(columns, fit_logistic(examples, len(classes), len(columns) + 1))

    def score(self, user_features: DataFrame) -> DataFrame:
        """Score users, replacing ``features`` with class ``probabilities``."""
        return with_probabilities(self.classifier, user_features)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model atomically to a new directory."""
        with files.publishing(spark, path) as staging_dir:
            self.classifier.save(f"{staging_dir}/classifier")
            files.write_text(
                spark, f"{staging_dir}/columns.json", json.dumps(list(self.columns))
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryModel":
        classifier = LogisticRegressionModel.load(f"{path}/classifier")
        return cls(
            json.loads(files.read_text(spark, f"{path}/columns.json")), classifier
        )
