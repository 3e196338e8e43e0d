"""Small, deliberately corrupted test tables. All values are synthetic."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from churnlake.schemas import (
    ADD_ON_COLUMNS,
    GOLD_COLUMNS,
    SOURCE_COLUMNS,
    SOURCE_HEADER,
)

_SOURCE_FIELDS = [(name, pa.string()) for name in SOURCE_COLUMNS]
_LINE_FIELDS = [
    ("file_id", pa.int64()),
    ("line_no", pa.int64()),
    ("line_text", pa.string()),
]
_TIMESTAMP_TYPE = pa.timestamp("us")
SCHEMAS = {
    "source_lines": pa.schema(_LINE_FIELDS),
    "customers_raw": pa.schema(_SOURCE_FIELDS),
    "customer_updates": pa.schema(
        [
            ("update_id", pa.int64()),
            ("changed_at", _TIMESTAMP_TYPE),
            ("received_at", _TIMESTAMP_TYPE),
            *_SOURCE_FIELDS,
        ]
    ),
    "export_lines": pa.schema(_LINE_FIELDS),
    "churn_documents": pa.schema([("doc_id", pa.string()), ("doc_json", pa.string())]),
    "record_schemas": pa.schema(
        [("schema_id", pa.int64()), ("schema_json", pa.string())]
    ),
}

HEADER_LINE = "|".join(SOURCE_HEADER)
EDGE_CASE_IDS = [None, "", " ", " A1 ", "a1", "007", "x|y", 'q,"r"', "#7"]
EDGE_CASE_IDS += ["é–😀", "￮", "b\\", '"', "a\\|"]
EDGE_CASE_INTS = [
    None,
    "",
    " ",
    " 7 ",
    "\t8",
    "+5",
    "-1",
    "12.5",
    "12.0",
    "-0.9",
    ".5",
    ".",
    "1e3",
]
EDGE_CASE_INTS += ["2147483647", "2147483648", "１２", "\x0112", "ten", "0012"]
EDGE_CASE_DECIMALS = [
    None,
    "",
    " \t",
    "\xa0",
    " 9.5 ",
    "-3.25",
    "NaN",
    "nan",
    "-NaN",
    "Infinity",
    "-inf",
]
EDGE_CASE_DECIMALS += ["1.25E2", "7d", "1e999", "29,85", "$20", "0", "-0.0", ".5", "5."]
EDGE_CASE_CATEGORIES = [None, "", "yes", "YES", "Yes ", " female", "Sí", "\\N"]
EDGE_CASE_CONTRACTS = [
    None,
    "",
    " ",
    "One year ",
    "one year",
    "12",
    "012",
    "3/6: 50%, x=y",
    "it's ${a}",
]
# Values that are invalid as partition directory names or resemble reserved placeholders.
PARTITION_UNSAFE_CONTRACTS = [
    "a note: é/" * 600,
    "__HIVE_DEFAULT_PARTITION__",
    "__SHA256__0",
    "nul\0",
]
EDGE_CASE_PAYMENT_METHODS = [
    None,
    "Cash | agent",
    'Voucher "gift"',
    "Kiosk\\prepaid",
    '\\"|\\\\',
]
EDGE_CASE_PAYMENT_METHODS += ["支払い| " * 2000]
EDGE_CASE_DOCUMENTS = [
    "",
    "{}",
    " { } ",
    "null",
    "plain text\non two lines",
    '[{"customerid":"A1","label":1}]',
    '{"customerid":"A2","label":1} and more',
    '{"customerid":"A3","label":1',
    "{'customerid':'A4'}",
    '{"customerid":"old","customerid":"A5","label":"1","label":1.0,"CLTV":1e2}',
    '{\n "customerid" : "A6",\n "cltv": 5, "Label": 1, "nested": {"label": 1, "label": 2}\n}',
    '{"customerid":"\\u0041\\u0037","label":true,"monthlycharges":"9.5","CLTV":"high"}',
    '{"customerid":7,"label":10e-1,"CLTV":12345678901234567890123,"tags":["|",1.50,null]}',
    '{"_text":"a field","_id":"inner","a.b":1,"":null,"customerid":"|1|"}',
]
EDGE_CASE_AVRO_SCHEMAS = [
    "not a schema",
    '{"type":"enum","name":"e","fields":[{"name":"tenure","type":"int"}]}',
    '{"type":"record","name":"none","fields":[]}',
    json.dumps(
        {
            "type": "record",
            "name": "strict",
            "fields": [
                {"name": "customerID", "type": "string"},
                {"name": "TENURE", "type": ["null", "int"]},
                {"name": "tenure", "type": "double"},
                {"name": "TotalCharges", "type": ["double", "null"]},
                {"name": "SeniorCitizen", "type": {"type": "int"}},
                {"name": "Partner", "type": "boolean"},
                {"name": "gender", "type": "null"},
                {"name": "Region", "type": "int"},
                {"name": "Branch", "type": ["string", "null"]},
            ],
        }
    ),
]


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for each table, skewed so that about a third share one customer ID."""
    rng = random.Random(seed)
    customers = [_generate_customer(rng) for _ in range(400)]
    customers += [*customers[:20], (None,) * len(SOURCE_COLUMNS)]
    customers.append(("line\r\nbreak", "Male", "0", "No", "No", "3", *customers[0][6:]))
    updates = [
        _generate_update(rng, update_id)
        for update_id in rng.sample(range(10**12, 10**12 + 500), 500)
    ]
    documents = EDGE_CASE_DOCUMENTS + [_generate_document(rng) for _ in range(150)]
    return {
        "source_lines": _generate_source_lines(rng),
        "customers_raw": customers,
        "customer_updates": updates + rng.choices(updates, k=40),
        "export_lines": _generate_export_lines(rng),
        "churn_documents": [(f"{n:024x}", text) for n, text in enumerate(documents)],
        "record_schemas": list(enumerate(EDGE_CASE_AVRO_SCHEMAS, start=1)),
    }


def write_data_dir(
    data_dir, rows_by_table: dict[str, list[tuple]], num_parts: int = 2
) -> str:
    """Write each table as a directory of Parquet part files and return the data directory path."""
    for table_name in SCHEMAS:
        for part in range(num_parts):
            rows = rows_by_table.get(table_name, [])[part::num_parts]
            write_parquet_file(
                data_dir / f"{table_name}.parquet" / f"part-{part}.parquet",
                table_name,
                rows,
            )
    return str(data_dir)


def write_parquet_file(path, table_name: str, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(SCHEMAS[table_name].names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, SCHEMAS[table_name]), path)


def _generate_customer(rng: random.Random) -> tuple:
    def sample_value(valid_values, edge_cases):
        return rng.choice(edge_cases if rng.random() < 0.25 else valid_values)

    tenure = rng.randrange(80)
    monthly_charges = rng.choice([20.0, 20.0, 55.5, rng.randrange(9000) / 100])
    flag_columns = (
        "partner",
        "dependents",
        "phoneservice",
        "multiplelines",
        "paperlessbilling",
    )
    record = {
        **{
            name: sample_value(["Yes", "No"], EDGE_CASE_CATEGORIES)
            for name in (*flag_columns, *ADD_ON_COLUMNS, "churn")
        },
        "customerid": _id(rng),
        "gender": sample_value(["Female", "Male"], EDGE_CASE_CATEGORIES),
        "seniorcitizen": sample_value(["0", "1"], EDGE_CASE_INTS),
        "tenure": sample_value([str(tenure)], EDGE_CASE_INTS),
        "internetservice": sample_value(
            ["DSL", "Fiber optic", "No"], EDGE_CASE_CATEGORIES
        ),
        "contract": sample_value(
            ["Month-to-month"] * 3 + ["One year", "Two year"], EDGE_CASE_CONTRACTS
        ),
        "paymentmethod": sample_value(
            ["Mailed check", "Electronic check"], EDGE_CASE_PAYMENT_METHODS
        ),
        "monthlycharges": sample_value([str(monthly_charges)], EDGE_CASE_DECIMALS),
        "totalcharges": sample_value(
            [str(monthly_charges * tenure * rng.choice([0.5, 1, 2, 3]))],
            EDGE_CASE_DECIMALS,
        ),
    }
    return tuple(record[name] for name in SOURCE_COLUMNS)


def _id(rng: random.Random) -> str | None:
    return rng.choices(
        ["BUSY", f"A{rng.randrange(150)}", rng.choice(EDGE_CASE_IDS)], [3, 5, 1]
    )[0]


def _generate_update(rng: random.Random, update_id: int) -> tuple:
    # The first two timestamps fall around a daylight saving time transition.
    fixed_timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 5),
        datetime(2025, 7, 1),
    ]
    random_timestamp = datetime(2025, 1, 1) + timedelta(
        microseconds=rng.randrange(3 * 10**13)
    )
    changed_at = rng.choice(
        [rng.choice(fixed_timestamps), random_timestamp, random_timestamp]
    )
    week = timedelta(days=7)
    microsecond = timedelta(microseconds=1)
    lag = rng.choice(
        [
            timedelta(0),
            timedelta(hours=3),
            -microsecond,
            week,
            week + microsecond,
            6 * week,
        ]
    )
    return (
        update_id,
        changed_at if rng.random() < 0.9 else None,
        changed_at + lag,
        *_generate_customer(rng),
    )


def _format_field(
    rng: random.Random, value: str | None, separator: str, null_markers: list[str]
) -> str:
    if value is None:
        return rng.choice(null_markers)
    if value == "" or separator in value or '"' in value or rng.random() < 0.1:
        return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
    return value


def _join_and_maybe_corrupt(
    rng: random.Random, fields: list[str], separator: str, header: str
) -> str:
    line = separator.join(fields)
    malformed_lines = [
        separator.join(fields[:7]),
        line + separator,
        line + separator * 2 + "x",
    ]
    return (
        rng.choice([*malformed_lines, "", " \t", header])
        if rng.random() < 0.2
        else line
    )


def _generate_source_lines(rng: random.Random) -> list[tuple]:
    headers = [
        HEADER_LINE,
        "|".join(f'" {name.upper()} "' for name in SOURCE_HEADER),
        HEADER_LINE.replace("Partner|Dependents", "Dependents|Partner") + "|Branch|",
        HEADER_LINE.replace("gender", "\\N").removesuffix("|Churn"),
        " ",
        None,
    ]
    lines = [(-1, 1, HEADER_LINE)]
    for file_id, header in enumerate(headers, start=2**40):
        if header is not None:
            lines.append((file_id, 1, header))
        for line_no in range(2, 60):
            fields = [
                _format_field(rng, value, "|", ["", "\\N", '"\\N"'])
                for value in _generate_customer(rng)
            ]
            lines.append(
                (
                    file_id,
                    line_no,
                    _join_and_maybe_corrupt(rng, fields, "|", rng.choice(headers[:3])),
                )
            )
    return lines


def _generate_export_lines(rng: random.Random) -> list[tuple]:
    header = ",".join(GOLD_COLUMNS)
    lines = []
    for file_id in (2**40, 5):
        lines.append((file_id, 1, header))
        for line_no in range(2, 120):
            record = dict(zip(SOURCE_COLUMNS, _generate_customer(rng)))
            record.update(
                gender_bin=rng.choice(["0", "+1"]),
                partner_bin=rng.choice(["0", "3000000000"]),
                dependents_bin=None,
                label=rng.choice(["0", "1", "1.0", " 1", None]),
                customerid=rng.choice([record["customerid"]] * 9 + ["\\N"]),
            )
            fields = [
                _format_field(rng, record[name], ",", [""]) for name in GOLD_COLUMNS
            ]
            lines.append(
                (file_id, line_no, _join_and_maybe_corrupt(rng, fields, ",", ",,"))
            )
    return lines


def _generate_document(rng: random.Random) -> str:
    fields = {
        "customerid": _id(rng),
        "label": rng.choice([0, 1, 1.0, "1", True, None]),
        "monthlycharges": rng.choice([20, 55.25, "55.25", None]),
        "contract": rng.choice(["One year", "", 12, None]),
        "CLTV": rng.choice([1234.5, [1], {"value": 1}]),
    }
    return json.dumps(
        dict(rng.sample(list(fields.items()), 4)), ensure_ascii=rng.random() < 0.5
    )
