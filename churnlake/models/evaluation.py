"""Evaluation of churn models on held-out customers."""

from collections.abc import Mapping, Sequence
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions.evaluation import evaluate_fields_once
from churnlake.functions.numbers import total
from churnlake.models.logistic import (
    GOLD_FEATURES,
    LogisticModel,
    fit_logistic_grid,
    log_odds,
)
from churnlake.models.training import TrainingSet
from churnlake.operators.counts import churn_counts, sum_churn_counts
from churnlake.operators.ordered import OrderedGroups
from churnlake.sources.small_tables import create_local_dataframe

L2_PENALTIES = (0.001, 0.01, 0.1)
THRESHOLD_PERCENTS = tuple(range(5, 100, 5))

_FOLD_SCHEMA = (
    "penalty double, fold_no int, train_rows bigint, test_rows bigint, auc double, "
    "log_loss double, chosen boolean"
)


def assign_fold(customerid: Column, num_folds: int) -> Column:
    """Hash the customer ID to a 1-based fold number, so a customer's rows share a fold."""
    return (F.pmod(F.xxhash64(customerid), F.lit(num_folds)) + 1).cast("int")


def compute_classification_metrics(
    scored_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute churn counts, `auc` and `log_loss` per group from `log_odds` and `label`.

    The AUC is exact. Tied scores are aggregated and the distinct scores are range-partitioned,
    so no group has to fit in a single task.
    """
    score = F.col("log_odds")
    loss = (
        F.greatest(score, F.lit(0.0))
        + F.log1p(F.exp(-F.abs(score)))
        - F.col("label") * score
    )
    by_score_df = scored_df.groupBy(*group_keys, score).agg(
        *churn_counts(), F.sum(loss).alias("loss")
    )

    churned = F.col("churned_rows")
    retained = F.col("row_count") - F.col("churned_rows")
    ranked = OrderedGroups.of(by_score_df, group_keys, ["log_odds"]).with_total_before(
        "stayed_lower", retained
    )
    # Mann-Whitney U: a churned row counts 1 per lower-scoring retained row and 0.5 per tie.
    return (
        ranked.rows.withColumn("wins", churned * (F.col("stayed_lower") + retained / 2))
        .groupBy(*group_keys)
        .agg(
            *sum_churn_counts(),
            F.try_divide(
                F.sum("wins"), F.sum(churned).cast("double") * F.sum(retained)
            ).alias("auc"),
            (F.sum("loss") / F.sum("row_count")).alias("log_loss"),
        )
    )


def cross_validate(
    gold_df: DataFrame, penalties: Sequence[float] = L2_PENALTIES, num_folds: int = 5
) -> DataFrame:
    """Return the logistic model's held-out AUC and log loss for each penalty and fold.

    Both are null if the training or test split is missing a class. `chosen` marks the penalty
    with the lowest mean log loss; ties go to the largest penalty.
    """
    df = gold_df.withColumn("fold_no", assign_fold(gold_df.customerid, num_folds))
    fold_numbers = range(1, num_folds + 1)
    with TrainingSet.of(
        df, GOLD_FEATURES, fold=df.fold_no, held_out=fold_numbers
    ) as training_set:
        models_by_subset = fit_logistic_grid(training_set, penalties)
    models = {
        (penalty, fold_numbers[subset]): model
        for (subset, penalty), model in models_by_subset.items()
    }

    results = compute_classification_metrics(
        _score_out_of_fold(df, models), ["penalty", "fold_no"]
    ).collect()
    fold_sizes = {result.fold_no: result.row_count for result in results}
    metrics = {
        (result.penalty, result.fold_no): (result.auc, result.log_loss)
        for result in results
        if result.auc is not None and models[result.penalty, result.fold_no].is_fitted
    }

    def mean_loss(penalty: float) -> float:
        return fmean(
            [loss for (p, _), (_, loss) in metrics.items() if p == penalty] or [0.0]
        )

    best_penalty = min(
        penalties, key=lambda penalty: (round(mean_loss(penalty), 12), -penalty)
    )
    report_rows = [
        (
            penalty,
            fold_no,
            sum(fold_sizes.values()) - fold_sizes.get(fold_no, 0),
            fold_sizes.get(fold_no, 0),
            *metrics.get((penalty, fold_no), (None, None)),
            penalty == best_penalty,
        )
        for penalty, fold_no in sorted(models)
    ]
    return create_local_dataframe(gold_df.sparkSession, report_rows, _FOLD_SCHEMA)


def _score_out_of_fold(
    df: DataFrame, models: Mapping[tuple[float, int], LogisticModel]
) -> DataFrame:
    """Compute `log_odds` per row and penalty, using the model that held out the row's fold."""
    models_df = create_local_dataframe(
        df.sparkSession,
        [(*key, model.intercept, model.parameters()) for key, model in models.items()],
        "penalty double, fold_no int, intercept double, parameters array<array<double>>",
    )
    effects = [
        feature.effect(F.get("parameters", index))
        for index, feature in enumerate(GOLD_FEATURES)
    ]
    required_fields = F.struct(
        "fold_no", "label", *(feature.column for feature in GOLD_FEATURES)
    )
    joined_df = df.select(evaluate_fields_once(required_fields)).join(
        F.broadcast(models_df), "fold_no"
    )
    return joined_df.select(
        "penalty",
        "fold_no",
        "label",
        log_odds(F.col("intercept"), effects).alias("log_odds"),
    )


def compute_campaign_gains(
    scored_df: DataFrame, threshold_percents: Sequence[int] = THRESHOLD_PERCENTS
) -> DataFrame:
    """Compute campaign reach, precision, recall and lift at each `churn_probability` threshold."""
    percent = F.floor(F.col("churn_probability") * 100).alias("percent")
    by_percent_df = scored_df.groupBy(percent).agg(*churn_counts())
    # A placeholder row with null counts keeps every threshold in the output for empty input.
    placeholder_df = scored_df.sparkSession.range(1).toDF("percent")
    is_flagged = F.col("percent") >= F.col("threshold_percent")
    precision = F.try_divide("flagged_churned", "flagged_rows")
    return (
        by_percent_df.unionByName(placeholder_df, allowMissingColumns=True)
        .withColumn("threshold_percent", F.explode(F.lit(list(threshold_percents))))
        .groupBy("threshold_percent")
        .agg(
            total(F.when(is_flagged, F.col("row_count"))).alias("flagged_rows"),
            total(F.when(is_flagged, F.col("churned_rows"))).alias("flagged_churned"),
            *sum_churn_counts(),
        )
        .withColumns(
            {
                "precision_rate": precision,
                "recall_rate": F.try_divide("flagged_churned", "churned_rows"),
                "lift": F.try_divide(
                    precision, F.try_divide("churned_rows", "row_count")
                ),
            }
        )
        .drop("row_count", "churned_rows")
    )


def compute_calibration(scored_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare predicted and observed churn in equal-width bins of `churn_probability`.

    `z_score` is observed minus expected churners, in standard deviations. An absolute value
    above about 3 suggests that the bin is poorly calibrated.
    """
    probability = F.col("churn_probability")
    label = F.col("label")
    bin_no = F.least(F.floor(probability * num_bins) + 1, F.lit(num_bins)).cast("int")
    return scored_df.groupBy(bin_no.alias("band_no")).agg(
        *churn_counts(),
        F.avg(probability).alias("predicted_rate"),
        F.avg(label).alias("churn_rate"),
        F.try_divide(
            F.sum(label - probability), F.sqrt(F.sum(probability * (1 - probability)))
        ).alias("z_score"),
    )
