"""Model features: how columns are encoded for training and contribute to the score."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlake.functions.numbers import finite_or_null


@dataclass(frozen=True)
class NumericFeature:
    """A numeric column or its signed logarithm. Null and non-finite values are mean-imputed."""

    column: str
    logarithm: bool = False

    @property
    def terms(self) -> list[str]:
        return [f"log_{self.column}" if self.logarithm else self.column]

    def encoded(self) -> Column:
        """Return the term as a double, or null if it is not finite."""
        value = finite_or_null(F.col(self.column).cast("double"))
        return F.signum(value) * F.log1p(F.abs(value)) if self.logarithm else value

    def parameters(self, means: np.ndarray, slopes: np.ndarray) -> list[float]:
        """Return the parameters for `effect`: the term's mean and its slope per unit."""
        return [*means.tolist(), *slopes.tolist()]

    def effect(self, parameters: Column) -> Column:
        """Return the feature's contribution to the score, relative to the training mean."""
        return F.coalesce((self.encoded() - parameters[0]) * parameters[1], F.lit(0.0))


@dataclass(frozen=True)
class CategoricalFeature:
    """A one-hot encoded string column with a named term per category; unlisted values are all 0."""

    column: str
    values: Mapping[str, str]

    @property
    def terms(self) -> list[str]:
        return list(self.values)

    def encoded(self) -> Column:
        """Return the 1-based category index (0 if unlisted), a compact encoding of all terms."""
        if not self.values:
            return F.lit(0).cast("smallint")
        index_by_value = {
            value: index for index, value in enumerate(self.values.values(), start=1)
        }
        cases = map(F.lit, chain.from_iterable(index_by_value.items()))
        return F.call_function("decode", F.col(self.column), *cases, F.lit(0)).cast(
            "smallint"
        )

    def parameters(self, means: np.ndarray, slopes: np.ndarray) -> list[float]:
        """Return the parameters for `effect`: the contribution of each category index."""
        return (np.append(0.0, slopes) - means @ slopes).tolist()

    def effect(self, parameters: Column) -> Column:
        """Return the feature's contribution to the score, relative to the training mean."""
        return F.get(parameters, self.encoded())


Feature = NumericFeature | CategoricalFeature

HOUSEHOLD_FEATURES = tuple(
    map(
        NumericFeature, ("gender_bin", "seniorcitizen", "partner_bin", "dependents_bin")
    )
)
CONTRACT_FEATURE = CategoricalFeature(
    "contract", {"one_year": "One year", "two_year": "Two year"}
)


def value_key(column_name: Column, value: Column) -> Column:
    """Hash a column name and its string value, which may be null, into a fixed-size join key."""
    return F.unhex(F.md5(F.to_json(F.array(column_name, value)))).alias("value_key")


def get_term_names(features: Sequence[Feature]) -> list[str]:
    return [term for feature in features for term in feature.terms]
