"""Row sets shared by the DuckDB statements that specify the queries' results.

Each package's `sql` module states in plain SQL what its queries must return, written for clarity
rather than scale. No job uses these statements: the tests run them on a second engine and compare.
"""

import re

from churnlake.schemas import (
    ATTRIBUTE_COLUMNS,
    GOLD_COLUMNS,
    LAYER_COLUMNS,
    SOURCE_COLUMNS,
)

SOURCE_SELECT_LIST = ", ".join(SOURCE_COLUMNS)
LAYER_SELECT_LIST = ", ".join(LAYER_COLUMNS)
GOLD_SELECT_LIST = ", ".join(GOLD_COLUMNS)
QUOTED_FIELD = r'"(?:[^"\\]|\\.)*"'
LATEST_FIRST_WINDOW = (
    "PARTITION BY customerid ORDER BY changed_at DESC NULLS LAST, update_id DESC"
)
CHURN_COUNTS = "count(*) AS row_count, count(*) FILTER (label = 1) AS churned_rows"


def trim_whitespace(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def as_int(text: str) -> str:
    text = trim_whitespace(text)
    return f"""CASE WHEN regexp_full_match({text}, '[+-]?[.][0-9]*') THEN 0
        WHEN regexp_full_match({text}, '[+-]?[0-9]+([.][0-9]*)?')
        THEN try_cast(split_part({text}, '.', 1) AS INTEGER) END"""


def as_double(text: str) -> str:
    text = f"translate({trim_whitespace(text)}, 'ADEFINTY', 'adefinty')"
    return f"""CASE WHEN regexp_full_match({text}, 'nan|[+-]?inf(inity)?')
        THEN try_cast(ltrim({text}, '+') AS DOUBLE)
        WHEN regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?[df]?')
        THEN try_cast(rtrim({text}, 'df') AS DOUBLE) END"""


def split_fields(line: str, separator: str) -> str:
    """The list of a line's fields, each still in its quotes."""
    pattern = f"({QUOTED_FIELD}|[^{separator}]*)[{separator}]"
    return f"regexp_extract_all({line} || '{separator}', '{pattern}', 1)"


def unquote_field(field: str) -> str:
    """A field's value; an empty field without quotes is null."""
    return rf"""CASE WHEN regexp_full_match({field}, '{QUOTED_FIELD}')
        THEN regexp_replace(({field})[2:-2], '\\(["\\])', '\1', 'g') ELSE nullif({field}, '') END"""


def unpivot_columns(rows: str, columns: tuple[str, ...], kind: str = "VARCHAR") -> str:
    """The rows once per column, with that column's `column_name` and `value`."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {name}::{kind} AS value, * FROM {rows}"
        for name in columns
    )


def _parse_records(
    lines: str, separator: str, columns: tuple[str, ...], null: str
) -> str:
    values = ", ".join(
        f"nullif({unquote_field(f'fields[{position}]')}, '{null}') AS {name}"
        for position, name in enumerate(columns, start=1)
    )
    return f"""SELECT file_id, line_no, {values}
        FROM (SELECT *, {split_fields("line_text", separator)} AS fields FROM {lines})
        WHERE line_no <> 1 AND {trim_whitespace("line_text")} <> ''"""


def select_typed_rows(rows: str) -> str:
    """Text rows with their numbers typed, their binary features, and whether they pass."""
    return f"""SELECT *, coalesce(customerid IS NOT NULL AND tenure >= 0, false) AS passes,
            if(gender = 'Female', 1, 0) AS gender_bin, if(partner = 'Yes', 1, 0) AS partner_bin,
            if(dependents = 'Yes', 1, 0) AS dependents_bin, if(churn = 'Yes', 1, 0) AS label
        FROM (SELECT * REPLACE (
            {as_int("seniorcitizen")} AS seniorcitizen,
            {as_int("tenure")} AS tenure,
            {as_double("monthlycharges")} AS monthlycharges,
            if({trim_whitespace("totalcharges")} = '', 0, {as_double("totalcharges")}) AS totalcharges,
            nullif(contract, '') AS contract) FROM {rows})"""


def _extract_document_field(name: str, json_type: str, kind: str) -> str:
    return f"""(any_value(content) FILTER (field_name = '{name}' AND json_type = '{json_type}')
        ->> '$')::{kind} AS {name.lower()}"""


# Each row set may use those before it.
_SHARED_CTES = {
    "source_records": _parse_records("source_lines", "|", SOURCE_COLUMNS, r"\N"),
    "export_texts": _parse_records("export_lines", ",", GOLD_COLUMNS, ""),
    "export_records": f"""SELECT * REPLACE (
            {as_int("gender_bin")} AS gender_bin, {as_int("seniorcitizen")} AS seniorcitizen,
            {as_int("partner_bin")} AS partner_bin, {as_int("dependents_bin")} AS dependents_bin,
            {as_int("tenure")} AS tenure, {as_double("monthlycharges")} AS monthlycharges,
            {as_double("totalcharges")} AS totalcharges, {as_int("label")} AS label)
        FROM export_texts""",
    "typed_source": select_typed_rows("source_records"),
    "typed_customers": select_typed_rows("customers_raw"),
    "typed_updates": select_typed_rows("customer_updates"),
    "valid_customers": "SELECT * FROM typed_customers WHERE passes",
    "valid_updates": "SELECT DISTINCT ON (update_id) * FROM typed_updates WHERE passes",
    "latest_updates": f"SELECT * FROM valid_updates QUALIFY row_number() OVER ({LATEST_FIRST_WINDOW}) = 1",
    "attribute_values": unpivot_columns("valid_customers", ATTRIBUTE_COLUMNS),
    "document_members": """SELECT doc_id, member.key AS field_name, member.value AS content,
            CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS json_type
        FROM (SELECT doc_id, try_cast(doc_json AS JSON) AS document FROM churn_documents),
            json_each(document) AS member
        WHERE json_type(document) = 'OBJECT'
        QUALIFY row_number() OVER (PARTITION BY doc_id, member.key ORDER BY member.id DESC) = 1""",
    "document_fields": f"""SELECT doc_id,
            {_extract_document_field("customerid", "string", "VARCHAR")},
            {_extract_document_field("contract", "string", "VARCHAR")},
            {_extract_document_field("monthlycharges", "number", "DOUBLE")},
            {_extract_document_field("label", "number", "DOUBLE")},
            {_extract_document_field("CLTV", "number", "DOUBLE")}
        FROM churn_documents LEFT JOIN document_members USING (doc_id) GROUP BY doc_id""",
}


def statement(query: str) -> str:
    """The query, preceded by the definitions of the shared row sets that it uses."""
    definitions = []
    for name, body in reversed(_SHARED_CTES.items()):
        if re.search(rf"\b{name}\b", " ".join([query, *definitions])):
            definitions.insert(0, f"{name} AS ({body})")
    return (
        f"WITH {', '.join(definitions)} SELECT * FROM ({query})"
        if definitions
        else query
    )
