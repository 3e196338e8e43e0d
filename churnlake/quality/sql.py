"""DuckDB SQL reference queries that define the expected output of the data quality reports."""

from string import ascii_lowercase, ascii_uppercase

from churnlake.quality.records import DASHES
from churnlake.quality.repairs import SYNONYMS
from churnlake.schemas import (
    ADD_ON_COLUMNS,
    GOLD_COLUMNS,
    HEADER_ALIASES,
    SOURCE_COLUMNS,
    EXPECTED_VALUES,
)
from churnlake.sql import (
    LAYER_SELECT_LIST,
    QUOTED_FIELD,
    as_double,
    as_int,
    unpivot_columns,
    split_fields,
    statement,
    trim_whitespace,
    select_typed_rows,
    unquote_field,
)

_FIELD_PATTERN = f'(?:{QUOTED_FIELD}|[^|"]*)'

SOURCE_LINE_QUARANTINE = f"""
    WITH counted AS (
        SELECT *, if(regexp_full_match(line_text, '{_FIELD_PATTERN}(?:[|]{_FIELD_PATTERN})*'),
                len({split_fields("line_text", "|")})::INTEGER, NULL) AS field_count,
            any_value(line_text) FILTER (line_no = 1) OVER (PARTITION BY file_id) AS header
        FROM source_lines)
    SELECT file_id, line_no,
        CASE WHEN field_count IS NULL THEN 'bad_quotes'
            WHEN line_text = header THEN 'repeated_header'
            WHEN field_count < 21 THEN 'too_few_fields'
            WHEN field_count > 21 THEN 'too_many_fields' END AS problem,
        field_count, line_text
    FROM counted
    WHERE line_no <> 1 AND {trim_whitespace("line_text")} <> '' AND problem IS NOT NULL
"""

_HEADER_NAME = trim_whitespace(
    f"""replace({unquote_field("fields[position]")}, '"', '')"""
)
SOURCE_HEADER_CHECK = f"""
    WITH files AS (
        SELECT file_id, count(*) FILTER (line_no <> 1 AND filled) AS record_count,
            coalesce(any_value({split_fields("line_text", "|")}) FILTER (line_no = 1 AND filled),
                []) AS fields
        FROM (SELECT *, {trim_whitespace("line_text")} <> '' AS filled FROM source_lines)
        GROUP BY file_id),
    compared AS (
        SELECT *, list_filter(range(1, greatest(len(fields), 21) + 1), lambda position:
            (lower({_HEADER_NAME}) = {list(SOURCE_COLUMNS)}[position]) IS NOT TRUE) AS wrong
        FROM files)
    SELECT file_id, len(fields)::INTEGER AS header_fields, len(wrong)::INTEGER AS wrong_positions,
        wrong[1]::INTEGER AS first_wrong_position, record_count
    FROM compared
"""

_HAS_UNEXPECTED_VALUE = " OR ".join(
    f"{name} NOT IN {values}" for name, values in EXPECTED_VALUES.items()
)
SOURCE_FILE_FAULTS = statement(f"""
    WITH files AS (
        SELECT file_id, count(*) AS record_count, count(*) FILTER (NOT passes) AS rejected_rows,
            count(*) FILTER (passes AND ({_HAS_UNEXPECTED_VALUE})) AS unusual_rows
        FROM typed_source GROUP BY file_id),
    rates AS (
        SELECT *, (rejected_rows + unusual_rows) / record_count AS fault_rate,
            (SELECT sum(rejected_rows + unusual_rows) / sum(record_count) FROM files others
                WHERE others.file_id <> files.file_id) AS others_fault_rate
        FROM files)
    SELECT *, (rejected_rows + unusual_rows > 2 * others_fault_rate * record_count
        + 3 * sqrt(2 * others_fault_rate * record_count + 1)) IS TRUE AS is_suspect
    FROM rates
""")

_HEADER_NAMES_BY_COLUMN = {
    name: [name, *(alias for alias, column in HEADER_ALIASES.items() if column == name)]
    for name in SOURCE_COLUMNS
}
_FIELDS_BY_NAME = ", ".join(f"""fields[if(names IS NULL, {default_position}, coalesce(
        {", ".join(f"list_position(names, '{header_name}')" for header_name in _HEADER_NAMES_BY_COLUMN[name])}
    ))] AS {name}""" for default_position, name in enumerate(SOURCE_COLUMNS, start=1))
_FIELD_VALUES = ", ".join(
    rf"nullif({unquote_field(name)}, '\N') AS {name}" for name in SOURCE_COLUMNS
)
SOURCE_RECORDS_BY_HEADER = f"""
    WITH split AS (
        SELECT file_id, line_no, {split_fields("line_text", "|")} AS fields
        FROM source_lines WHERE {trim_whitespace("line_text")} <> ''),
    headers AS (
        SELECT file_id, list_transform(range(1, len(fields) + 1), lambda position:
            lower({_HEADER_NAME})) AS names
        FROM split WHERE line_no = 1)
    SELECT file_id, line_no, {_FIELD_VALUES}
    FROM (SELECT file_id, line_no, {_FIELDS_BY_NAME} FROM split LEFT JOIN headers USING (file_id))
    WHERE line_no <> 1
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count,
        count(*) - count(value) AS null_count,
        count(*) FILTER ({trim_whitespace("value")} = '') AS blank_count,
        count(DISTINCT value) AS distinct_count, max(length(value))::INTEGER AS max_length,
        first(value ORDER BY frequency DESC, value) AS top_value,
        coalesce(max(frequency), 0) AS top_count
    FROM (SELECT {name} AS value, count({name}) OVER (PARTITION BY {name}) AS frequency
        FROM customers_raw)""" for name in SOURCE_COLUMNS
)

_NUMERIC_COLUMNS = ("seniorcitizen", "tenure", "monthlycharges", "totalcharges")
CAST_LOSS_REPORT = f"""
    WITH numbers AS (
        SELECT column_name, value, column_name IN ('seniorcitizen', 'tenure') AS is_whole,
            if(is_whole, {as_int("value")}, {as_double("value")}) AS number,
            customerid IS NOT NULL AND {as_int("tenure")} >= 0 AS passes
        FROM ({unpivot_columns("customers_raw", _NUMERIC_COLUMNS)}))
    SELECT column_name,
        CASE WHEN value IS NULL THEN 'null'
            WHEN {trim_whitespace("value")} = ''
                THEN if(column_name = 'totalcharges', 'blank_to_zero', 'blank_to_null')
            WHEN number IS NULL THEN 'unreadable'
            WHEN NOT isfinite(number) THEN 'not_finite'
            WHEN is_whole AND regexp_matches(split_part(value, '.', 2), '[1-9]') THEN 'truncated'
            ELSE 'ok' END AS outcome,
        count(*) AS row_count, count(*) FILTER (passes) AS curated_rows
    FROM numbers GROUP BY ALL
"""

FLAG_COERCION_REPORT = statement(f"""
    SELECT column_name, value AS raw_value, count(*) AS row_count,
        (lower({trim_whitespace("value")}) = if(column_name = 'gender', 'female', 'yes')) IS TRUE
            AS near_positive
    FROM ({unpivot_columns("valid_customers", ("gender", "partner", "dependents", "churn"))})
    WHERE if(column_name = 'gender', value IN ('Female', 'Male'), value IN ('Yes', 'No'))
        IS NOT TRUE
    GROUP BY column_name, value
""")

CSV_SCHEMA_INFERENCE = statement(
    " UNION ALL ".join(
        f"""SELECT {position} AS column_no, '{name}' AS column_name,
            CASE WHEN count(value) = 0 THEN 'string'
                WHEN count(try_cast(digits AS INTEGER)) = count(value) THEN 'int'
                WHEN count(try_cast(digits AS BIGINT)) = count(value) THEN 'bigint'
                WHEN count({as_double("value")}) = count(value) THEN 'double'
                ELSE 'string' END AS inferred_type,
            count(value) AS value_count, count(*) - count(value) AS null_count
        FROM (SELECT {name} AS value, regexp_extract({name}, '^[+-]?[0-9]+$') AS digits
            FROM export_texts)""" for position, name in enumerate(GOLD_COLUMNS, start=1)
    )
)

SCHEMA_VIOLATION_REPORT = f"""
    WITH entries AS (
        SELECT schema_id, unnest(fields) AS entry, generate_subscripts(fields, 1) AS field_no
        FROM (SELECT schema_id, try_cast(schema_json AS JSON) AS record,
            record -> '$.fields[*]' AS fields FROM record_schemas)
        WHERE (record ->> '$.type') = 'record'),
    fields AS (
        SELECT schema_id, field_no, entry ->> '$.name' AS field_name,
            json_type(entry, '$.type') = 'ARRAY' AS is_union,
            list_transform(
                if(is_union, json_extract(entry, '$.type[*]'), [json_extract(entry, '$.type')]),
                lambda kind: coalesce(kind ->> '$.type', kind ->> '$')) AS kinds
        FROM entries),
    counts AS (
        SELECT column_name, count(value) AS filled, count({as_int("value")}) AS ints,
            count({as_double("value")}) AS doubles
        FROM ({unpivot_columns("customers_raw", SOURCE_COLUMNS)}) GROUP BY column_name)
    SELECT schema_id, field_no::INTEGER AS field_no, field_name,
        list_filter(kinds, lambda kind: kind <> 'null' OR NOT is_union)[1] AS field_type,
        list_contains(kinds, 'null') AS nullable,
        lower(field_name) IN {SOURCE_COLUMNS} AS column_found,
        if(nullable, 0, (SELECT count(*) FROM customers_raw) - coalesce(filled, 0))
            AS null_violations,
        coalesce(filled - CASE field_type WHEN 'int' THEN ints WHEN 'double' THEN doubles END, 0)
            AS type_violations
    FROM fields LEFT JOIN counts ON column_name = lower(field_name)
"""

CURATED_QUARANTINE = f"""
    SELECT *, CASE WHEN customerid IS NULL THEN 'null_customerid'
        WHEN tenure IS NULL THEN 'null_tenure'
        WHEN {as_int("tenure")} IS NULL THEN 'unreadable_tenure'
        WHEN {as_int("tenure")} < 0 THEN 'negative_tenure' END AS reason
    FROM customers_raw WHERE reason IS NOT NULL
"""


def _normalize_category_sql(name: str) -> str:
    expected = EXPECTED_VALUES[name]
    replacements = {**{value.lower(): value for value in expected}, **SYNONYMS}
    cases = " ".join(
        f"WHEN '{variant}' THEN '{canonical}'"
        for variant, canonical in replacements.items()
        if canonical in expected
    )
    lowered = (
        f"translate({trim_whitespace(name)}, '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return f"CASE {lowered} {cases} ELSE {name} END AS {name}"


def _normalize_numeric_text_sql(name: str) -> str:
    text = trim_whitespace(
        f"translate({name}, '０１２３４５６７８９' || chr(160), '0123456789 ')"
    )
    text = rf"regexp_replace({text}, '^[$]([0-9])', '\1')"
    return rf"""if(regexp_full_match({text}, '-?[0-9]{{1,3}}(,[0-9]{{3}})+[.][0-9]+'),
        replace({text}, ',', ''),
        regexp_replace({text}, '^(-?[0-9]+),([0-9][0-9]?)$', '\1.\2')) AS {name}"""


_REPAIR_EXPRS = ", ".join(
    [
        *map(_normalize_category_sql, EXPECTED_VALUES),
        *map(_normalize_numeric_text_sql, _NUMERIC_COLUMNS),
    ]
)
CURATED_LOAD_REPAIRED = f"""
    WITH repaired AS (SELECT * REPLACE ({_REPAIR_EXPRS}) FROM customers_raw)
    SELECT {LAYER_SELECT_LIST} FROM ({select_typed_rows("repaired")}) WHERE passes
"""

DUPLICATE_CUSTOMER_REPORT = statement(f"""
    SELECT customerid, count(*) AS row_count, count(DISTINCT ({LAYER_SELECT_LIST})) AS version_count,
        count(DISTINCT coalesce(contract, '')) AS contract_count,
        count(DISTINCT label) > 1 AS label_conflict
    FROM valid_customers GROUP BY customerid HAVING count(*) > 1
""")

CUSTOMER_ID_VARIANTS = statement(f"""
    SELECT translate({trim_whitespace("customerid")}, '{ascii_uppercase}{DASHES}',
            '{ascii_lowercase}{"-" * len(DASHES)}') AS plain_id,
        customerid, count(*) - count(update_id) AS curated_rows, count(update_id) AS update_rows,
        count(*) OVER (PARTITION BY plain_id) AS spelling_count
    FROM (FROM valid_customers UNION ALL BY NAME FROM typed_updates WHERE passes)
    GROUP BY customerid QUALIFY spelling_count > 1
""")

CROSS_FIELD_CHECK = statement(f"""
    SELECT * FROM (
        SELECT customerid, contract, tenure, unnest([
            if(phoneservice = 'No' AND multiplelines = 'Yes', 'lines_without_phone', NULL),
            if(internetservice = 'No' AND 'Yes' IN ({", ".join(ADD_ON_COLUMNS)}),
                'addon_without_internet', NULL),
            if(monthly < 0 OR billed < 0, 'negative_charge', NULL),
            if(tenure > 0 AND billed = 0, 'unbilled_tenure', NULL),
            if(tenure > 0 AND monthly > 0 AND billed > 0
                AND billed NOT BETWEEN tenure * monthly / 2 AND tenure * monthly * 2,
                'total_mismatch', NULL)]) AS rule_name
        FROM (SELECT *, if(isfinite(monthlycharges), monthlycharges, NULL) AS monthly,
            if(isfinite(totalcharges), totalcharges, NULL) AS billed FROM valid_customers))
    WHERE rule_name IS NOT NULL
""")

LAYER_COUNT_RECONCILE = statement("""
    SELECT contract, count(*) AS workload_rows, count(*) AS landing_rows,
        count(*) - count(customerid) AS rejected_id,
        count(customerid) FILTER (NOT passes) AS rejected_tenure,
        count(*) FILTER (passes) AS curated_rows, count(*) FILTER (passes) AS gold_rows,
        true AS balanced
    FROM typed_source GROUP BY contract
""")

DOCUMENT_FIELD_CENSUS = statement("""
    SELECT field_name, json_type, count(*) AS document_count,
        count(*) / (SELECT count(*) FROM churn_documents) AS document_share
    FROM document_members GROUP BY field_name, json_type
""")

STORE_EXPORT_DIFF = statement("""
    WITH exported AS (
        SELECT nullif(customerid, '') AS id, count(*) AS n, count(*) FILTER (label = 1) AS churned
        FROM export_records GROUP BY id),
    stored AS (
        SELECT nullif(customerid, '') AS id, count(*) AS n, count(*) FILTER (label = 1) AS churned
        FROM document_fields GROUP BY id)
    SELECT coalesce(e.id, s.id) AS customerid,
        CASE WHEN s.n IS NULL THEN 'missing_in_store' WHEN e.n IS NULL THEN 'extra_in_store'
            WHEN e.n <> s.n THEN 'count_differs' WHEN e.churned <> s.churned THEN 'label_differs'
        END AS status,
        coalesce(e.n, 0) AS export_rows, coalesce(s.n, 0) AS store_rows,
        coalesce(e.churned, 0) AS export_churned, coalesce(s.churned, 0) AS store_churned
    FROM exported e FULL JOIN stored s ON e.id IS NOT DISTINCT FROM s.id
    WHERE status IS NOT NULL
""")
