"""Column names and types of the customer record in each layer."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The columns of a customer file, spelled and ordered as in its header line.
SOURCE_HEADER = (
    "customerID",
    "gender",
    "SeniorCitizen",
    "Partner",
    "Dependents",
    "tenure",
    "PhoneService",
    "MultipleLines",
    "InternetService",
    "OnlineSecurity",
    "OnlineBackup",
    "DeviceProtection",
    "TechSupport",
    "StreamingTV",
    "StreamingMovies",
    "Contract",
    "PaperlessBilling",
    "PaymentMethod",
    "MonthlyCharges",
    "TotalCharges",
    "Churn",
)
SOURCE_COLUMNS = tuple(name.lower() for name in SOURCE_HEADER)
# Alternative header names seen in source files, mapped to their canonical column names.
HEADER_ALIASES = {"tenuremonths": "tenure"}

CONTRACT_PARTITION_COLUMNS = ("contract",)
# The partition column comes last in the landing layer and all downstream layers.
LAYER_COLUMNS = (
    *(name for name in SOURCE_COLUMNS if name not in CONTRACT_PARTITION_COLUMNS),
    *CONTRACT_PARTITION_COLUMNS,
)
CHARGE_COLUMNS = ("monthlycharges", "totalcharges")
MEASURE_COLUMNS = ("tenure", *CHARGE_COLUMNS)
ATTRIBUTE_COLUMNS = tuple(
    name
    for name in SOURCE_COLUMNS
    if name not in ("customerid", *MEASURE_COLUMNS, "churn")
)
# Add-on services that require internet service.
ADD_ON_COLUMNS = (
    "onlinesecurity",
    "onlinebackup",
    "deviceprotection",
    "techsupport",
    "streamingtv",
    "streamingmovies",
)

_YES_OR_NO = ("Yes", "No")
# The expected values of each categorical column.
EXPECTED_VALUES = {
    "gender": ("Female", "Male"),
    "partner": _YES_OR_NO,
    "dependents": _YES_OR_NO,
    "phoneservice": _YES_OR_NO,
    "multiplelines": (*_YES_OR_NO, "No phone service"),
    "internetservice": ("DSL", "Fiber optic", "No"),
    **dict.fromkeys(ADD_ON_COLUMNS, (*_YES_OR_NO, "No internet service")),
    "contract": ("Month-to-month", "One year", "Two year"),
    "paperlessbilling": _YES_OR_NO,
    "paymentmethod": (
        "Bank transfer (automatic)",
        "Credit card (automatic)",
        "Electronic check",
        "Mailed check",
    ),
    "churn": _YES_OR_NO,
}


def text_schema(names: Iterable[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in names])


SOURCE_SCHEMA = text_schema(SOURCE_HEADER)

# The columns of the feature table and their types.
GOLD_TYPES = {
    "customerid": StringType(),
    "gender_bin": IntegerType(),
    "seniorcitizen": IntegerType(),
    "partner_bin": IntegerType(),
    "dependents_bin": IntegerType(),
    "tenure": IntegerType(),
    "monthlycharges": DoubleType(),
    "totalcharges": DoubleType(),
    "label": IntegerType(),
    "contract": StringType(),
}
GOLD_COLUMNS = tuple(GOLD_TYPES)
GOLD_SCHEMA = StructType(
    [StructField(name, data_type) for name, data_type in GOLD_TYPES.items()]
)

# An update is a full customer record plus an update ID and change and receipt timestamps.
UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        *text_schema(SOURCE_COLUMNS),
    ]
)
# Sort keys that order a customer's updates from oldest to latest; a null `changed_at` sorts first.
UPDATE_ORDER = ("changed_at", "update_id")
