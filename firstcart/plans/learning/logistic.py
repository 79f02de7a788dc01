"""Logistic regression on bucketized features, trained on aggregated counts."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, exp, expr, lit

from firstcart.storage.folders import materialized

# The prior standard deviation of each level's effect on the log-odds.
_EFFECT_SCALE = 0.3


@dataclass(frozen=True)
class Factor:
    """A categorical feature whose ``level`` is an integer from 0 to ``levels - 1``."""

    level: Column
    levels: int

    @classmethod
    def banded(cls, value: Column, bin_edges: Sequence[float]) -> "Factor":
        """Bucketize a non-null ``value``, using ascending ``bin_edges`` as inclusive lower bounds."""
        return cls(
            sum((value >= edge).cast("int") for edge in bin_edges), len(bin_edges) + 1
        )

    def crossed(self, other: "Factor") -> "Factor":
        """Return the feature cross, with one level per combination of the two factors' levels."""
        return Factor(
            self.level * other.levels + other.level, self.levels * other.levels
        )


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with an intercept and a log-odds coefficient for each factor level."""

    intercept: float
    effects: Mapping[str, list[float]]

    def chance(self, factors: Mapping[str, Factor]) -> Column:
        """Return the predicted probability as a native column expression."""
        terms = [
            lit(effects)[factors[name].level] for name, effects in self.effects.items()
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def fit_logistic(
    examples: DataFrame, factors: Mapping[str, Factor], label_col: str
) -> LogisticModel:
    """Fit a logistic regression on all ``examples`` to predict the boolean column ``label_col``.

    Examples with the same levels and label are aggregated into one weighted row, so the solver's
    input size is bounded by the number of level combinations. The solver reads these rows in a
    fixed order, which makes the model deterministic across runs and clusters.
    """
    level_cols = [factor.level.alias(name) for name, factor in factors.items()]
    counts = examples.groupBy(
        *level_cols, col(label_col).cast("double").alias("label")
    ).count()
    with materialized(
        counts.repartition(1).sortWithinPartitions(counts.columns), "counts"
    ) as train_df:
        class_counts = dict(train_df.groupBy("label").sum("count").collect())
        if len(class_counts) < 2:
            # Without both classes, fall back to an intercept-only model of the smoothed base rate.
            return LogisticModel(
                math.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)),
                {},
            )
        estimator = LogisticRegression(
            weightCol="count",
            regParam=1 / (sum(class_counts.values()) * _EFFECT_SCALE**2),
            standardization=False,
            tol=1e-5,
        )
        model = estimator.fit(
            train_df.coalesce(1).withColumn("features", _one_hot_encode(factors))
        )
    coefficients = iter(model.coefficients.toArray().tolist())
    effects = {
        name: list(islice(coefficients, factor.levels))
        for name, factor in factors.items()
    }
    return LogisticModel(model.intercept, effects)


def _one_hot_encode(factors: Mapping[str, Factor]) -> Column:
    """One-hot encode the columns named after ``factors`` into a single feature vector."""
    one_hot_arrays = [
        expr(
            f"transform(sequence(0, {factor.levels - 1}), level -> double(level = `{name}`))"
        )
        for name, factor in factors.items()
    ]
    return array_to_vector(concat(*one_hot_arrays))
