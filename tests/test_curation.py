"""Tests for type casting, data quality rules and feature engineering."""

import math
import random

import pytest
from pyspark.sql import functions as F

from churnlake.functions.numbers import to_amount_billed, to_double, to_int
from churnlake.operators.curation import conform, rejection_reason, to_curated, to_gold
from churnlake.sources.record_schema import parse_record_schema
from churnlake.sources.small_tables import create_local_dataframe
from tests.support import (
    assert_rows_equal,
    make_customer,
    make_raw_df,
    collect_sorted_rows,
    session_settings,
)

INTEGER_CASES = {
    **{
        "12": 12,
        "12.5": 12,
        "0012": 12,
        "+5": 5,
        "5.": 5,
        "-5.9": -5,
        " 7 ": 7,
        "\t8\n": 8,
    },
    **{"-0.9": 0, ".5": 0, "-.5": 0, ".": 0, "-2147483648": -(2**31)},
    **dict.fromkeys(
        [None, "", " ", "-", "1e3", "ten", "2147483648", "1.2.3", "1 2", "１２"]
    ),
}
DECIMAL_CASES = {
    **{"29.85": 29.85, " -3 ": -3.0, "1.25E2": 125.0, ".5": 0.5, "5.": 5.0, "7d": 7.0},
    **{"NaN": math.nan, "nan": math.nan, "-inf": -math.inf, "+INFINITY": math.inf},
    **dict.fromkeys([None, "", " ", ".", "29,85", "$20", "1,234.50", "\xa0", "-NaN"]),
}
AMOUNT_CASES = {**DECIMAL_CASES, "": 0.0, " ": 0.0, "\t\n": 0.0}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("read", "cases"),
    [
        (to_int, INTEGER_CASES),
        (to_double, DECIMAL_CASES),
        (to_amount_billed, AMOUNT_CASES),
    ],
)
def test_numeric_parsing_is_lenient(spark, read, cases, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        input_df = create_local_dataframe(
            spark, [(text,) for text in cases], "text string"
        )
        assert_rows_equal(input_df.select("text", read(input_df.text)), cases.items())


def test_numeric_parsing_matches_non_ansi_spark_casts(spark):
    rng = random.Random(3)
    rows = [
        ("".join(rng.choices("0129..+-e d\t", k=rng.randrange(7))),)
        for _ in range(20_000)
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        text_col = F.col("text")
        int_matches = to_int(text_col).eqNullSafe(text_col.cast("int"))
        double_matches = to_double(text_col).eqNullSafe(text_col.cast("double"))
        mismatches_df = create_local_dataframe(spark, rows, "text string").filter(
            ~(int_matches & double_matches)
        )
        assert collect_sorted_rows(mismatches_df) == []


def test_each_row_is_valid_or_has_rejection_reason(spark):
    tenure_by_id = {
        "": "0",
        "cut": "-0.9",
        None: "5",
        "none": None,
        "word": "ten",
        "below": "-1",
    }
    raw_df = make_raw_df(
        spark,
        [
            make_customer(customer_id, tenure=tenure)
            for customer_id, tenure in tenure_by_id.items()
        ],
    )
    assert collect_sorted_rows(to_curated(raw_df), "customerid") == [("",), ("cut",)]
    assert to_curated(raw_df, validate=False).count() == len(tenure_by_id)
    assert dict(raw_df.select("customerid", rejection_reason()).collect()) == {
        "": None,
        "cut": None,
        None: "null_customerid",
        "none": "null_tenure",
        "word": "unreadable_tenure",
        "below": "negative_tenure",
    }


def test_binary_flags_require_exact_match(spark):
    exact_match = make_customer(
        "A", gender="Female", partner="Yes", dependents="Yes", churn="Yes"
    )
    near_match = make_customer(
        "B", gender="female", partner="Yes ", dependents=None, churn="Y", contract=""
    )
    assert_rows_equal(
        to_gold(to_curated(make_raw_df(spark, [exact_match, near_match]))),
        [
            ("A", 1, 0, 1, 1, 10, 20.0, 200.0, 1, "Month-to-month"),
            ("B", 0, 0, 0, 0, 10, 20.0, 200.0, 0, None),
        ],
    )


def test_conform_applies_schema_names_order_and_types(spark):
    record_schema = parse_record_schema(
        """{"type": "record", "name": "short", "fields": [
            {"name": "TotalCharges", "type": ["null", "double"]},
            {"name": "Region", "type": "int"},
            {"name": "TENURE", "type": ["long", "null"]}]}"""
    )
    raw_df = make_raw_df(
        spark, [make_customer("A", tenure="3000000000.5", totalcharges=" ")]
    )
    conformed_df = conform(raw_df, record_schema)
    assert conformed_df.columns == ["totalcharges", "region", "tenure", "contract"]
    assert collect_sorted_rows(conformed_df) == [
        (None, None, 3_000_000_000, "Month-to-month")
    ]


@pytest.mark.parametrize(
    "text",
    [
        '"int"',
        '{"type": "record", "fields": [{"name": "a", "type": ["int", "string"]}]}',
    ],
)
def test_rejects_unsupported_record_schemas(text):
    with pytest.raises(ValueError):
        parse_record_schema(text)
