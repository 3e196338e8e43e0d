"""A churn model over all curated attributes, with reason codes for high-risk customers."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions.evaluation import evaluate_once
from churnlake.models.inputs import (
    CategoricalFeature,
    NumericFeature,
    get_term_names,
    value_key,
)
from churnlake.models.logistic import LogisticModel, fit_logistic, log_odds, probability
from churnlake.operators.counts import unpivot_attributes
from churnlake.operators.curation import feature
from churnlake.operators.winners import last_per_key
from churnlake.schemas import ATTRIBUTE_COLUMNS, MEASURE_COLUMNS
from churnlake.session import CODEGEN_SETTINGS, default_settings
from churnlake.sources.scratch import materialize

L2_PENALTY = 0.003

_NUMERIC_FEATURES = (
    *map(NumericFeature, ("seniorcitizen", *MEASURE_COLUMNS)),
    *(NumericFeature(name, logarithm=True) for name in MEASURE_COLUMNS),
)
_TEXT_ATTRIBUTES = tuple(name for name in ATTRIBUTE_COLUMNS if name != "seniorcitizen")


def fit_attribute_model(
    curated: DataFrame,
    penalty: float = L2_PENALTY,
    min_frequency: float = 0.01,
    pseudo_count: int = 100,
) -> LogisticModel:
    """Fit a logistic regression on the numeric features, their logs, and all attribute values.

    Values that occur in at least a `min_frequency` fraction of rows are fitted jointly with the
    numeric features. Each rare value, and null, then gets its own effect from its observed churn
    rate relative to that fit's prediction. To limit noise, the observed rate is smoothed towards
    the predicted rate with `pseudo_count` pseudo-observations.
    """
    labelled = curated.withColumn("label", feature("label"))
    categorical_features = _build_categorical_features(curated, min_frequency)
    model = fit_logistic(labelled, (*_NUMERIC_FEATURES, *categorical_features), penalty)
    if not model.is_fitted:
        return model
    with default_settings(curated.sparkSession, CODEGEN_SETTINGS):
        scored = labelled.withColumn("chance", evaluate_once(model.probability()))
        effects = materialize(
            _estimate_rare_value_effects(scored, categorical_features, pseudo_count)
        )
    return replace(model, value_effects=effects)


def _build_categorical_features(
    curated: DataFrame, min_frequency: float
) -> list[CategoricalFeature]:
    """Build a feature per text attribute from its common values (at most 1 / `min_frequency`)."""
    values = unpivot_attributes(curated, [])
    counts = materialize(values.groupBy("attribute_name", "attribute_value").count())
    row_count = counts.agg(F.sum("count")).scalar() / len(ATTRIBUTE_COLUMNS)
    common_values = sorted(
        counts.filter(F.col("count") >= min_frequency * row_count).dropna().collect()
    )
    return [
        CategoricalFeature(
            column,
            {
                f"{name}={value}": value
                for name, value, _ in common_values
                if name == column
            },
        )
        for column in _TEXT_ATTRIBUTES
    ]


def _estimate_rare_value_effects(
    scored: DataFrame, categorical_features: list[CategoricalFeature], pseudo_count: int
) -> DataFrame:
    def logit(rate: Column) -> Column:
        return F.log(rate + 1e-9) - F.log(1 - rate + 1e-9)

    name = F.col("attribute_name")
    value = F.col("attribute_value")
    expected_rate = F.avg("chance")
    smoothed_rate = (F.sum("label") + pseudo_count * expected_rate) / (
        F.count("*") + pseudo_count
    )
    is_common = F.concat(name, F.lit("="), value).isin(
        get_term_names(categorical_features)
    )
    return (
        unpivot_attributes(scored, ["label", "chance"])
        .groupBy(name, value)
        .agg((logit(smoothed_rate) - logit(expected_rate)).alias("value_effect"))
        .filter(name.isin(*_TEXT_ATTRIBUTES) & ~is_common.eqNullSafe(True))
        .select(value_key(name, value), "value_effect")
    )


def reason_codes(
    curated: DataFrame,
    model: LogisticModel,
    min_probability: float = 0.5,
    max_reasons: int = 3,
) -> DataFrame:
    """Return the attributes that most increase churn risk for each active, high-risk customer.

    Customers with multiple rows are scored on their highest-risk row. `odds_factor` is the churn
    odds ratio for the attribute's value relative to the average customer. Tenure and charges
    contribute to the score but are not reported as reasons.
    """
    effects = [F.col("effects")[i] for i in range(len(model.inputs))]
    candidates = [
        F.struct(
            effect.alias("effect"),
            F.lit(model_input.column).alias("attribute_name"),
            F.col(model_input.column).cast("string").alias("attribute_value"),
        )
        for model_input, effect in zip(model.inputs, effects)
        if model_input.column in ATTRIBUTE_COLUMNS
    ]
    top_effects = F.slice(F.sort_array(F.array(*candidates), asc=False), 1, max_reasons)
    has_churned = F.col("label") == 1
    reasons = F.when(~has_churned, top_effects).alias("why")
    churned_or_high_risk = (
        model.prepared(curated)
        .withColumn("label", feature("label"))
        .withColumn("effects", evaluate_once(F.array(*model.effects())))
        .withColumn(
            "churn_probability", probability(log_odds(F.lit(model.intercept), effects))
        )
        .filter(has_churned | (F.col("churn_probability") >= min_probability))
        .select("customerid", "label", "churn_probability", reasons)
    )
    # Churned rows take precedence when deduplicating, so any customer with one is filtered out.
    customers = last_per_key(
        churned_or_high_risk, ["customerid"], ["label", "churn_probability", "why"]
    )
    with default_settings(curated.sparkSession, CODEGEN_SETTINGS):
        at_risk = materialize(customers.filter(~has_churned))
    return (
        at_risk.select("*", F.posexplode("why").alias("place", "reason"))
        .filter(F.col("reason.effect") > 0)
        .select(
            "customerid",
            "churn_probability",
            (F.col("place") + 1).alias("reason_no"),
            "reason.attribute_name",
            "reason.attribute_value",
            F.exp("reason.effect").alias("odds_factor"),
        )
    )
