"""Logistic regression, fitted with Spark ML and scored as a SQL expression."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from marginlens.sources.scratch import checkpointed

# Clip the log odds to keep every probability strictly between 0 and 1.
_MAX_LOG_ODDS = 15


@dataclass(frozen=True)
class Logistic:
    """A fitted model whose log odds are ``intercept`` plus the weighted sum of the feature columns."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], label: str
    ) -> "Logistic":
        """Fit on the non-constant features. Use the smoothed base rate if there are none or a class is missing."""
        rows = checkpointed(examples.selectExpr(*features, f"double({label}) AS label"))
        positives, negatives, *has_variance = rows.selectExpr(
            "count_if(label = 1)",
            "count_if(label = 0)",
            *(f"min({name}) < max({name})" for name in features),
        ).first()
        varying_features = [
            name for name, varies in zip(features, has_variance) if varies
        ]
        if not (positives and negatives and varying_features):
            return cls(math.log((positives + 1) / (negatives + 1)), {})
        vectors = rows.select(
            "label", array_to_vector(array(*varying_features)).alias("features")
        )
        model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(vectors)
        return cls(
            model.intercept, dict(zip(varying_features, map(float, model.coefficients)))
        )

    def probability(self) -> str:
        """Return a SQL expression for the predicted probability."""
        terms = (f"{weight}D * {name}" for name, weight in sorted(self.weights.items()))
        log_odds = " + ".join([f"{self.intercept}D", *terms])
        return f"1 / (1 + exp(-greatest(least({log_odds}, {_MAX_LOG_ODDS}), -{_MAX_LOG_ODDS})))"
