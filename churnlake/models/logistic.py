"""L2-regularised logistic regression of the churn label on standardised terms."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import accumulate, product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.errors import LakeError
from churnlake.models.inputs import (
    CONTRACT_FEATURE,
    HOUSEHOLD_FEATURES,
    CategoricalFeature,
    Feature,
    NumericFeature,
    get_term_names,
    value_key,
)
from churnlake.models.newton import Objective, minimise
from churnlake.models.training import TrainingSet, compute_scale_factors
from churnlake.operators.lookup import LookupTable
from churnlake.schemas import MEASURE_COLUMNS
from churnlake.sources.small_tables import create_local_dataframe
from churnlake.sources.storage import Location, JsonStateStore

GOLD_FEATURES = (
    *HOUSEHOLD_FEATURES,
    *map(NumericFeature, MEASURE_COLUMNS),
    CONTRACT_FEATURE,
)
L2_PENALTY = 0.01


@dataclass(frozen=True)
class LogisticModel:
    """Scoring parameters: each term's training mean, standard deviation and weight.

    If the training data is missing a class, the model is not fitted and predicts the base rate.
    `value_effects` is an optional persisted lookup table (`value_key`, `value_effect`) of log-odds
    contributions for additional categorical values.
    """

    inputs: list[Feature]
    means: list[float]
    deviations: list[float]
    weights: list[float]
    intercept: float
    is_fitted: bool
    value_effects: DataFrame | None = field(default=None, compare=False)

    def parameters(self) -> list[list[float]]:
        """Return the parameters for each feature's `effect`."""
        slopes = self.weights * compute_scale_factors(np.array(self.deviations))
        end_offsets = list(accumulate(len(feature.terms) for feature in self.inputs))
        per_feature = zip(
            self.inputs,
            np.split(np.array(self.means), end_offsets),
            np.split(slopes, end_offsets),
        )
        return [
            feature.parameters(means, slopes) for feature, means, slopes in per_feature
        ]

    def prepared(self, rows: DataFrame) -> DataFrame:
        """Join `value_effects`, if set, to add the columns `effects` and `probability` require."""
        if self.value_effects is not None:
            lookup = LookupTable(self.value_effects, ["value_key"])
            for name in (
                feature.column
                for feature in self.inputs
                if isinstance(feature, CategoricalFeature)
            ):
                joined_df = lookup.join(
                    rows.select("*", value_key(F.lit(name), F.col(name))), "left"
                )
                rows = joined_df.drop("value_key").withColumnRenamed(
                    "value_effect", f"{name}_effect"
                )
        return rows

    def effects(self) -> list[Column]:
        """Return each feature's log-odds contribution, relative to the training mean."""
        effects = [
            feature.effect(F.lit(params))
            for feature, params in zip(self.inputs, self.parameters())
        ]
        for index, feature in enumerate(self.inputs):
            if self.value_effects is not None and isinstance(
                feature, CategoricalFeature
            ):
                effects[index] += F.zeroifnull(f"{feature.column}_effect")
        return effects

    def probability(self) -> Column:
        """Return the churn probability, which is never null or NaN for any input."""
        return probability(log_odds(F.lit(self.intercept), self.effects()))

    def odds_ratios(self, spark: SparkSession) -> DataFrame:
        """Return the odds ratio per standard deviation of each term."""
        term_weights = zip(
            [*get_term_names(self.inputs), "intercept"], [*self.weights, self.intercept]
        )
        ratios = [
            (term, math.exp(weight)) for term, weight in term_weights if self.is_fitted
        ]
        return create_local_dataframe(spark, ratios, "term string, odds_ratio double")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to JSON as the current version in `folder`, keeping earlier versions."""
        state = asdict(replace(self, value_effects=None))
        if self.value_effects is not None:
            state["value_effects"] = f"value-effects-{uuid.uuid4().hex}"
            self.value_effects.write.parquet(f"{folder}/{state['value_effects']}")
        JsonStateStore(Location(spark, folder)).save(state)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LogisticModel:
        state = JsonStateStore(Location(spark, folder)).load()
        if state is None:
            raise LakeError(f"no model has been saved in {folder}")
        inputs = [
            (CategoricalFeature if "values" in spec else NumericFeature)(**spec)
            for spec in state["inputs"]
        ]
        if state.get("value_effects"):
            state["value_effects"] = spark.read.parquet(
                f"{folder}/{state['value_effects']}"
            )
        return cls(**{**state, "inputs": inputs})


def log_odds(intercept: Column, effects: Sequence[Column]) -> Column:
    """Add the effects to the intercept; use the intercept alone if opposing overflows give NaN."""
    return F.nanvl(sum(effects, intercept), intercept)


def probability(logit: Column) -> Column:
    """Convert log odds to a probability with the sigmoid function."""
    return 1 / (1 + F.exp(-logit))


def fit_logistic(
    rows: DataFrame,
    inputs: Sequence[Feature] = GOLD_FEATURES,
    penalty: float = L2_PENALTY,
) -> LogisticModel:
    """Minimise the mean log loss of `label` plus `penalty` / 2 times the squared weights."""
    with TrainingSet.of(rows, inputs) as training_set:
        return fit_logistic_grid(training_set, [penalty])[0, penalty]


def fit_logistic_grid(
    training_set: TrainingSet, penalties: Sequence[float]
) -> dict[tuple[int, float], LogisticModel]:
    """Fit one model per training subset and penalty, sharing each pass over the data."""
    if min(penalties) <= 0:
        raise ValueError("a penalty must be positive")
    churned = training_set.churned
    retained = training_set.sizes - training_set.churned
    # Laplace smoothing keeps the base rate away from 0 and 1.
    base_log_odds = np.log((churned + 1) / (retained + 1))
    solutions = {
        (subset, penalty): np.append(
            base_log_odds[subset], np.zeros(training_set.width)
        )
        for subset, penalty in product(range(len(base_log_odds)), penalties)
    }
    two_class_subsets = np.flatnonzero(churned * retained).tolist()
    keys_to_fit = list(product(two_class_subsets, penalties))
    initial_weights = np.array([solutions[key] for key in keys_to_fit])
    l2_penalties = np.array(
        [[0.0] + [penalty] * training_set.width for _, penalty in keys_to_fit]
    )
    objective = _build_log_loss_objective(
        training_set, np.array([subset for subset, _ in keys_to_fit])
    )
    solutions.update(
        zip(keys_to_fit, minimise(objective, initial_weights, l2_penalties))
    )
    return {
        (subset, penalty): LogisticModel(
            inputs=list(training_set.inputs),
            means=training_set.means[subset].tolist(),
            deviations=training_set.deviations[subset].tolist(),
            weights=solution[1:].tolist(),
            intercept=float(solution[0]),
            is_fitted=(subset, penalty) in keys_to_fit,
        )
        for (subset, penalty), solution in solutions.items()
    }


def _build_log_loss_objective(
    training_set: TrainingSet, model_subsets: np.ndarray
) -> Objective:
    """Build a mean log loss objective that evaluates model i on subset `model_subsets[i]`."""

    def objective(weights):
        num_models, width = weights.shape
        shape = (num_models, 1 + width + width * width)

        def aggregate_batch(subset, outcomes, x):
            sums, labels = np.zeros(shape), outcomes[0]
            for model_index in np.flatnonzero(model_subsets == subset):
                logits = weights[model_index] @ x
                softplus = np.maximum(logits, 0) + np.log1p(np.exp(-np.abs(logits)))
                probs = np.exp(logits - softplus)
                sums[model_index, 0] = softplus.sum() - labels @ logits
                sums[model_index, 1 : 1 + width] = x @ (probs - labels)
                sums[model_index, 1 + width :] = (
                    (x * (probs * (1 - probs))) @ x.T
                ).ravel()
            return sums

        means = (
            training_set.total(aggregate_batch, shape).sum(axis=0)
            / training_set.sizes[model_subsets, None]
        )
        return (
            means[:, 0],
            means[:, 1 : 1 + width],
            means[:, 1 + width :].reshape(-1, width, width),
        )

    return objective
