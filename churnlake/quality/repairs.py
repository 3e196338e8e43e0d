"""Repairs for unambiguous formatting errors that would otherwise cause data loss.

The default curated load leaves strings unchanged. To apply these repairs instead, load with
`curated --tables churnlake.quality.repairs:REPAIRED_TABLES`.
"""

from collections.abc import Sequence
from string import digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions.evaluation import evaluate_fields_once
from churnlake.functions.text import normalize_text, strip
from churnlake.operators.curation import NUMERIC_PARSERS, lowercase_columns, to_curated
from churnlake.plans.layers import CuratedTableConfig
from churnlake.schemas import CONTRACT_PARTITION_COLUMNS, EXPECTED_VALUES

# Lowercase synonyms mapped to their canonical values.
SYNONYMS = {"y": "Yes", "sí": "Yes", "n": "No", "f": "Female", "m": "Male"}

# Full-width digits and the no-break space, and their ASCII equivalents.
_UNICODE_LOOKALIKES = "".join(map(chr, [*range(0xFF10, 0xFF1A), 0xA0]))
_ASCII_REPLACEMENTS = digits + " "
# "1,234" is ambiguous, so neither pattern matches it.
_DECIMAL_COMMA = r"\A-?[0-9]+,[0-9]{1,2}\z"
_GROUPED_THOUSANDS = r"\A-?[0-9]{1,3}(?:,[0-9]{3})++\.[0-9]+\z"


def to_repaired(rows: DataFrame, validate: bool = True) -> DataFrame:
    """Normalize categorical and numeric strings, then apply `to_curated`."""
    repair_exprs = {
        name: _normalize_category(F.col(name), expected_values)
        for name, expected_values in EXPECTED_VALUES.items()
    }
    repair_exprs |= {
        name: _normalize_numeric_text(F.col(name)) for name in NUMERIC_PARSERS
    }
    repaired_df = lowercase_columns(rows).withColumns(repair_exprs)
    return to_curated(repaired_df.select(evaluate_fields_once(F.struct("*"))), validate)


REPAIRED_TABLES = (
    CuratedTableConfig("customers", CONTRACT_PARTITION_COLUMNS, to_repaired),
)


def _normalize_category(text: Column, expected_values: Sequence[str]) -> Column:
    """Map case, whitespace and synonym variants to canonical values; leave the rest unchanged."""
    canonical_values = {value.lower(): value for value in expected_values}
    canonical_values |= {
        synonym: value
        for synonym, value in SYNONYMS.items()
        if value in expected_values
    }
    lookup = F.map_from_arrays(
        F.lit(list(canonical_values)), F.lit(list(canonical_values.values()))
    )
    return F.coalesce(
        F.when(
            ~text.isin(*expected_values), F.try_element_at(lookup, normalize_text(text))
        ),
        text,
    )


def _normalize_numeric_text(text: Column) -> Column:
    """Normalize to ASCII digits and a decimal point, without dollar sign or thousands separators."""
    cleaned = F.regexp_replace(
        strip(F.translate(text, _UNICODE_LOOKALIKES, _ASCII_REPLACEMENTS)),
        r"\A\$(?=[0-9])",
        "",
    )
    return (
        F.when(text.rlike(r"\A[0-9.]*+\z"), text)
        .when(cleaned.rlike(_DECIMAL_COMMA), F.translate(cleaned, ",", "."))
        .when(cleaned.rlike(_GROUPED_THOUSANDS), F.translate(cleaned, ",", ""))
        .otherwise(cleaned)
    )
