"""Near-term churn forecasting and backtesting.

The churn label records past churn rather than upcoming churn. The forecast is therefore trained on
the horizon ending at its as-of time: customers active at the start, labelled by subsequent churn.
"""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.functions.numbers import total
from churnlake.functions.times import timestamp_ntz_literal
from churnlake.incremental.history import get_features_as_of, filter_updates_as_of
from churnlake.models.evaluation import compute_classification_metrics
from churnlake.models.inputs import NumericFeature
from churnlake.models.logistic import GOLD_FEATURES, fit_logistic, log_odds, probability
from churnlake.operators.curation import feature
from churnlake.operators.winners import last_per_key
from churnlake.schemas import GOLD_COLUMNS
from churnlake.sources.scratch import materialize

log = logging.getLogger(__name__)

FORECAST_FEATURES = (*GOLD_FEATURES, NumericFeature("was_updated"))
L2_PENALTY = 0.001


def backtest(
    gold_df: DataFrame, updates_df: DataFrame, as_of: datetime, horizon: timedelta
) -> DataFrame:
    """Return `leave_probability` and `left_in_horizon` for each customer active at `as_of`.

    `updates_df` holds curated rows from the update feed. Only those known before `as_of` affect
    the forecast. Logs the expected and actual churn counts and the ROC AUC.
    """
    train_df = _label_churn_outcomes(
        gold_df, filter_updates_as_of(updates_df, as_of), as_of - horizon, horizon
    )
    model = fit_logistic(train_df, FORECAST_FEATURES, L2_PENALTY)
    score = log_odds(F.lit(model.intercept), model.effects()).alias("log_odds")
    scored_df = materialize(
        _label_churn_outcomes(gold_df, updates_df, as_of, horizon).select(
            "customerid", score, "label"
        )
    )
    churn_probability = probability(F.col("log_odds"))
    metrics = compute_classification_metrics(scored_df, []).first()
    expected_churners = scored_df.agg(total(churn_probability)).first()[0]
    log.info(
        "forecast %.0f leavers, saw %d; AUC %s",
        expected_churners,
        metrics.churned_rows,
        metrics.auc,
    )
    return scored_df.select(
        "customerid",
        churn_probability.alias("leave_probability"),
        F.col("label").alias("left_in_horizon"),
    )


def _label_churn_outcomes(
    gold_df: DataFrame, updates_df: DataFrame, start: datetime, horizon: timedelta
) -> DataFrame:
    """Return one row per customer active at `start`, with `label` marking churn within the horizon.

    Customers with multiple rows are deduplicated to the row with the longest tenure.
    """
    snapshot_df = get_features_as_of(gold_df, updates_df, start)
    # Order by label first so that a customer with any churned row is treated as inactive.
    order_columns = list(dict.fromkeys(["label", "tenure", *GOLD_COLUMNS]))
    customers_df = last_per_key(snapshot_df, ["customerid"], order_columns)
    changed_at = F.col("changed_at")
    in_horizon = (changed_at >= timestamp_ntz_literal(start)) & (
        changed_at < timestamp_ntz_literal(start + horizon)
    )
    churned = F.max(feature("label")).alias("left")
    outcomes_df = updates_df.filter(in_horizon).groupBy("customerid").agg(churned)
    active_df = customers_df.filter(F.col("label") == 0).join(
        outcomes_df, "customerid", "left"
    )
    return active_df.withColumns(
        {"label": F.zeroifnull("left"), "was_updated": F.col("update_id").isNotNull()}
    )
