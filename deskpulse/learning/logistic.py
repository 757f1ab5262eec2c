"""Logistic regression with weights stored by feature name, so operations leads can interpret the model."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from deskpulse.learning.holdout import MODEL_DECIMALS


@dataclass(frozen=True)
class LogisticModel:
    """Models log odds as an intercept plus weighted features. Features are passed as a name-to-SQL mapping."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Mapping[str, str],
        label: str,
        weight: str = "1",
        ridge: float = 1e-3,
    ) -> "LogisticModel":
        """Fit the model with MLlib. ``weight`` is SQL for the number of observations each row represents.

        One all-zero pseudo-observation per class is added, so fitting succeeds even on empty training data.
        """
        features_sql = ", ".join(f"DOUBLE({feature})" for feature in features.values())
        observations = df.selectExpr(
            f"array({features_sql}) AS x",
            f"DOUBLE({label}) AS label",
            f"DOUBLE({weight}) AS weight",
        )
        pseudo_observations = df.sparkSession.sql(
            f"SELECT array_repeat(0D, {len(features)}), explode(array(0D, 1D)), 1D"
        )
        train_df = observations.union(pseudo_observations).withColumn(
            "features", array_to_vector("x")
        )
        mllib_model = LogisticRegression(
            weightCol="weight", regParam=ridge, tol=1e-5
        ).fit(train_df)
        coefficients = [
            round(value, MODEL_DECIMALS)
            for value in mllib_model.coefficients.toArray().tolist()
        ]
        return cls(
            round(mllib_model.intercept, MODEL_DECIMALS),
            dict(zip(features, coefficients)),
        )

    def probability(self, features: Mapping[str, str]) -> Column:
        """Return the predicted probability as a native SQL expression, keeping scoring in whole-stage codegen."""
        terms = " + ".join(
            f"{weight}D * DOUBLE({features[name]})"
            for name, weight in self.weights.items()
        )
        return expr(f"1 / (1 + exp(-({self.intercept}D + {terms})))")
