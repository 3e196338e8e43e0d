"""DuckDB reference queries that define the expected output of the lake jobs."""

from churnlake.schemas import GOLD_COLUMNS, LAYER_COLUMNS, SOURCE_COLUMNS
from churnlake.sql import (
    CHURN_COUNTS,
    GOLD_SELECT_LIST,
    LAYER_SELECT_LIST,
    SOURCE_SELECT_LIST,
    as_double,
    as_int,
    statement,
    trim_whitespace,
)

_EXPORT_PROJECTION = f"""* REPLACE (nullif({trim_whitespace("customerid")}, '') AS customerid,
    nullif({trim_whitespace("contract")}, '') AS contract)"""

WORKLOAD_LOAD = statement(f"SELECT {SOURCE_SELECT_LIST} FROM source_records")

LANDING_LOAD = (
    "SELECT * EXCLUDE (contract), nullif(contract, '') AS contract FROM customers_raw"
)

CONFIGURED_LANDING_LOAD = f"""
    SELECT 'updates' AS table_name, update_id, changed_at, received_at, {LAYER_SELECT_LIST}
    FROM customer_updates
    UNION ALL SELECT 'customers', NULL, NULL, NULL, * FROM ({LANDING_LOAD})
"""

SCHEMA_CONFORM = f"""
    SELECT * REPLACE ({as_int("seniorcitizen")} AS seniorcitizen, {as_int("tenure")} AS tenure,
        {as_double("monthlycharges")} AS monthlycharges)
    FROM ({LANDING_LOAD})
"""

CURATED_LOAD = statement(f"SELECT {LAYER_SELECT_LIST} FROM valid_customers")

CURATED_LOAD_UNVALIDATED = statement(f"SELECT {LAYER_SELECT_LIST} FROM typed_customers")

CONFIGURED_TABLES_LOAD = statement(f"""
    SELECT table_name, contract, {CHURN_COUNTS},
        count(*) - count(totalcharges) AS null_totalcharges, sum(tenure)::BIGINT AS tenure_months
    FROM (SELECT 'customers' AS table_name, * FROM valid_customers
        UNION ALL BY NAME SELECT 'updates' AS table_name, * FROM typed_updates WHERE passes)
    GROUP BY table_name, contract
""")

CONTRACT_PARTITION_READ = statement(
    f"SELECT {LAYER_SELECT_LIST} FROM valid_customers WHERE contract = 'Month-to-month'"
)

FUNCTIONAL_LOAD = statement(f"SELECT {GOLD_SELECT_LIST} FROM valid_customers")

GOLD_PARTITION_OVERWRITE = statement(f"""
    WITH delivery AS (
        SELECT {GOLD_SELECT_LIST} FROM typed_updates WHERE passes AND contract IN ('One year', 'Two year'))
    SELECT * FROM delivery
    UNION ALL SELECT {GOLD_SELECT_LIST} FROM valid_customers ANTI JOIN delivery USING (contract)
""")

PARTITION_REPAIR = statement(
    f"SELECT contract, {CHURN_COUNTS} FROM valid_customers GROUP BY contract"
)

_DELIMITED_PROJECTION = ", ".join(
    rf"nullif(translate({name}, chr(10) || chr(13), '  '), '\N') AS {name}"
    for name in SOURCE_COLUMNS
)
DELIMITED_TEXT_EXPORT = f"SELECT {_DELIMITED_PROJECTION} FROM customers_raw"

GOLD_CSV_EXPORT = statement(
    f"SELECT {_EXPORT_PROJECTION} FROM (SELECT {GOLD_SELECT_LIST} FROM valid_customers)"
)

DOCUMENT_STORE_LOAD = statement(f"SELECT {GOLD_SELECT_LIST} FROM export_records")

_INFERRED_TYPE_EXPRS = ", ".join(f"""CASE WHEN {name} IS NULL THEN 'null'
        WHEN bool_and(regexp_full_match({name}, '[+-]?[0-9]+')
            AND try_cast({name} AS BIGINT) NOTNULL) FILTER ({name} NOTNULL) OVER () THEN 'integer'
        WHEN count({as_double(name)}) OVER () = count({name}) OVER () THEN 'decimal'
        ELSE 'string' END AS {name}_kind""" for name in GOLD_COLUMNS)
_STORED_PROJECTION = ", ".join(
    (
        f"if({name}_kind = 'integer', try_cast({name} AS BIGINT)::VARCHAR, {name}) AS {name}"
        if name in ("customerid", "contract")
        else f"if({name}_kind = 'string', NULL, {as_double(name)}) AS {name}"
    )
    for name in GOLD_COLUMNS
)
DOCUMENT_STORE_LOAD_INFERRED = statement(f"""
    SELECT {_STORED_PROJECTION},
        concat_ws(',', {", ".join(f"{name}_kind" for name in GOLD_COLUMNS)}) AS field_types
    FROM (SELECT *, {_INFERRED_TYPE_EXPRS} FROM export_texts)
""")

GOLD_DOCUMENT_EXPORT = FUNCTIONAL_LOAD

DOCUMENT_FIELD_PROJECTION = statement(
    "SELECT customerid, monthlycharges, cltv FROM document_fields"
)

LAKE_FULL_RUN = statement(
    f"SELECT {_EXPORT_PROJECTION} FROM (SELECT {GOLD_SELECT_LIST} FROM typed_source WHERE passes)"
)

LAKE_RESUME_AFTER_STOP = statement(f"""
    SELECT unnest(['workload', 'landing']) AS layer, {CHURN_COUNTS} FROM typed_source
    UNION ALL
    SELECT unnest(['curated', 'functional', 'csv', 'documents']), {CHURN_COUNTS}
    FROM typed_source WHERE passes
""")

_LANDED_SOURCE = (
    "(SELECT * REPLACE (nullif(contract, '') AS contract) FROM source_records)"
)
LAKE_CATALOG_PUBLISH = statement(
    " UNION ALL ".join(
        f"""SELECT '{layer}' AS layer, '{table}' AS table_name, {position} AS column_no,
            '{name}' AS column_name,
            CASE typeof(any_value({name})) WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE 'double' END AS column_type,
            count(*) AS row_count, count(*) - count({name}) AS null_count
        FROM {from_clause}"""
        for layer, table, columns, from_clause in [
            ("workload", "customers", SOURCE_COLUMNS, "source_records"),
            ("landing", "customers", LAYER_COLUMNS, _LANDED_SOURCE),
            ("curated", "customers", LAYER_COLUMNS, "typed_source WHERE passes"),
            ("functional", "master_churn", GOLD_COLUMNS, "typed_source WHERE passes"),
        ]
        for position, name in enumerate(columns, start=1)
    )
)
