"""A persisted logistic regression model over named numeric feature columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGULARISATION = 0.01

# One low-weight synthetic example per class keeps the fit defined on single-class or empty data.
_PRIOR_WEIGHT = 0.01


@dataclass(frozen=True)
class BinaryClassifier:
    """Predicts the probability of a binary label. Feature columns must be non-null."""

    path: str
    features: Sequence[str]

    def _with_vector(self, df: DataFrame) -> DataFrame:
        return df.withColumn("features", array_to_vector(F.array(*self.features)))

    def train(
        self, examples: DataFrame, label_col: str, weight_expr: str = "1"
    ) -> None:
        """Fit to a boolean label column and save the model, overwriting any existing one."""
        weighted = examples.selectExpr(
            *self.features,
            f"double({label_col}) AS label",
            f"double({weight_expr}) AS weight",
        )
        prior = examples.sparkSession.range(0, 2, numPartitions=1).select(
            *[F.lit(0.0) for _ in self.features], "id", F.lit(_PRIOR_WEIGHT)
        )
        regression = LogisticRegression(
            regParam=REGULARISATION, weightCol="weight", tol=1e-5
        )
        regression.fit(
            self._with_vector(weighted.union(prior))
        ).write().overwrite().save(self.path)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the positive-class ``probability`` predicted by the saved model."""
        scored = LogisticRegressionModel.load(self.path).transform(
            self._with_vector(df)
        )
        return scored.select(
            *df.columns, vector_to_array("probability")[1].alias("probability")
        )
