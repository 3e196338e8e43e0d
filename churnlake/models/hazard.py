"""Cox proportional hazards model of each feature's effect on time to churn."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.models.inputs import (
    CONTRACT_FEATURE,
    HOUSEHOLD_FEATURES,
    NumericFeature,
    get_term_names,
)
from churnlake.models.newton import minimise
from churnlake.models.training import TrainingSet
from churnlake.sources.scratch import cached
from churnlake.sources.small_tables import create_local_dataframe

HAZARD_INPUTS = (
    *HOUSEHOLD_FEATURES,
    NumericFeature("monthlycharges"),
    CONTRACT_FEATURE,
)
# Tenure is a 32-bit integer, so this bounds both the size of a range and the number of ranges.
RANGE_MONTHS = 1 << 16


def estimate_hazard_ratios(gold_df: DataFrame, penalty: float = 0.01) -> DataFrame:
    """Estimate the churn hazard ratio per standard deviation of each term.

    Churned rows are events at their tenure; other rows are right-censored. Ties use Breslow's
    method. The weights minimise the mean negative log partial likelihood plus an L2 penalty.
    """
    with TrainingSet.of(
        gold_df, HAZARD_INPUTS, outcomes=["label", "tenure"]
    ) as training_set:

        def objective(trial_weights):
            sums = _partial_likelihood(training_set, trial_weights[0])
            return tuple(np.array([value]) / training_set.sizes[0] for value in sums)

        weights = np.zeros((1, training_set.width))
        if training_set.churned[0]:
            weights = minimise(objective, weights, np.full_like(weights, penalty))
    ratios = list(zip(get_term_names(HAZARD_INPUTS), np.exp(weights[0]).tolist()))
    return create_local_dataframe(
        gold_df.sparkSession, ratios, "term string, hazard_ratio double"
    )


def _partial_likelihood(
    training_set: TrainingSet, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss, gradient and Hessian in one pass, regardless of tenure cardinality.

    Risk sets are nested: a row at risk in one month is at risk in all earlier months. Each tenure
    range therefore computes suffix sums over its months, offset by the total of all later ranges.
    """
    width = 1 + len(weights)

    def sum_by_month(_, outcomes, x):
        """Sum risk * x * x' per tenure, stacked on top of the sum of x over its churned rows."""
        months, month_indices = np.unique(outcomes[1], return_inverse=True)
        factors = np.vstack([x * np.exp(weights @ x[1:]), outcomes[0]])
        sums = np.array(
            [
                np.bincount(month_indices, factor * term)
                for factor in factors
                for term in x
            ]
        )
        cell_indices, month_positions = np.indices(sums.shape).reshape(2, -1)
        return pa.record_batch(
            {
                "month": months[month_positions],
                "cell": cell_indices,
                "value": sums.ravel(),
            }
        )

    def aggregate_range(table: pa.Table) -> pa.Table:
        months, month_indices = np.unique(
            table["month"].to_numpy(), return_inverse=True
        )
        sums = np.zeros((len(months), width + 1, width))
        sums.reshape(len(months), -1)[month_indices, table["cell"].to_numpy()] = table[
            "value"
        ].to_numpy()
        has_events = sums[:, width, 0] > 0
        event_counts = sums[has_events, width, 0]
        event_term_sums = sums[:, width, 1:].sum(axis=0)
        risk_set_sums = np.cumsum(sums[::-1, :width], axis=0)[::-1][has_events]
        risk = risk_set_sums[:, 0, 0]
        mean = risk_set_sums[:, 0, 1:] / risk[:, None]
        covariance = (
            risk_set_sums[:, 1:, 1:] / risk[:, None, None]
            - mean[:, :, None] * mean[:, None, :]
        )
        loss = event_counts @ np.log(risk) - event_term_sums @ weights
        partials = [
            [loss],
            event_counts @ mean - event_term_sums,
            np.tensordot(event_counts, covariance, 1).ravel(),
        ]
        return pa.table({"parts": [np.concatenate(partials)]})

    monthly_df = (
        training_set.by_batch(sum_by_month, "month double, cell bigint, value double")
        .groupBy(F.floor(F.col("month") / RANGE_MONTHS).alias("range"), "month", "cell")
        .agg(F.sum("value").alias("value"))
    )
    with cached(monthly_df):
        by_range = monthly_df.unionByName(
            _carry_over_risk_sets(monthly_df, width * width)
        ).groupBy("range")
        partials_df = by_range.applyInArrow(
            aggregate_range, "parts array<double>"
        ).select(F.posexplode("parts"))
        sums = np.array(
            [
                total
                for _, total in sorted(partials_df.groupBy("pos").sum("col").collect())
            ]
        )
    return sums[0], sums[1:width], sums[width:].reshape(width - 1, width - 1)


def _carry_over_risk_sets(monthly_df: DataFrame, num_risk_cells: int) -> DataFrame:
    """Return, per range, the risk sums of all later ranges as a sentinel month with no events."""
    window = Window.partitionBy("cell").orderBy(F.desc("range"))
    later_total = F.sum(F.sum("value")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        monthly_df.groupBy("range", "cell")
        .agg(F.zeroifnull(later_total).alias("value"))
        .filter(F.col("cell") < num_risk_cells)
        .withColumn("month", F.lit(float("inf")))
    )
