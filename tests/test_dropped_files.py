"""Test ingestion of CSV and JSON Lines file drops. The malformed lines are synthetic."""

import csv
import json
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from salestrata.layers import bronze
from salestrata.plans import landing
from salestrata.schemas import DELIVERY_SCHEMA, DROPPED_FILES_SCHEMA
from salestrata.sources.dropped_files import decode_csv, decode_json_lines
from tests.support import assert_same_rows

HEADER = ",".join(DELIVERY_SCHEMA)
NULL_ROW = (None,) * len(DELIVERY_SCHEMA)
INTEGER_BIT_WIDTHS = {"customer_id": 64, "product_id": 64, "quantity": 32}

CSV_LINES = {
    "t,1,2,2024/01/01,-3,4.50, Ohio ": ("t", 1, 2, "2024/01/01", -3, 4.5, " Ohio "),
    '"t","1","",,007,5,"a,""b"" \\"': ("t", 1, None, None, 7, 5.0, 'a,"b" \\'),
    f"#t,{2**63 - 1},{-(2**63)},x,0,-0.5,null": (
        "#t",
        2**63 - 1,
        -(2**63),
        "x",
        0,
        -0.5,
        "null",
    ),
    't,,,,,,""""': ("t", None, None, None, None, None, '"'),
    f't,,,,,,"{"long, " * 20_000}"': (
        "t",
        None,
        None,
        None,
        None,
        None,
        "long, " * 20_000,
    ),
    "t,1,2,x,3,4": None,
    "t,1,2,x,3,4,Ohio,": None,
    ",1,2,x,3,4,Ohio": None,
    '"",1,2,x,3,4,Ohio': None,
    f"t,{2**63},2,x,3,4,Ohio": None,
    f"t,1,2,x,{2**31},4,Ohio": None,
    "t,1,2,x,2.0,4,Ohio": None,
    "t,1,2,x,٣,4,Ohio": None,
    "t,1,2,x,3,$4,Ohio": None,
    "t,1,2,x,3,4d,Ohio": None,
    't,1,2,x,3,"4,5",Ohio': None,
    't,1,2,x,3,4,"cut off': None,
    " ": None,
    HEADER: None,
}

JSON_LINES = {
    '{"transaction_id":"t","price":1e2,"quantity":-3}': (
        "t",
        None,
        None,
        None,
        -3,
        100.0,
        None,
    ),
    '{"transaction_id":"","extra":{"a":[1]},"Price":2}': ("", *NULL_ROW[1:]),
    r' {"customer_location":"é\n\"","transaction_id":"t"} ': (
        "t",
        *NULL_ROW[2:],
        'é\n"',
    ),
    f'{{"transaction_id":"t","price":{10**30}}}': (
        "t",
        None,
        None,
        None,
        None,
        1e30,
        None,
    ),
    '{"transaction_id":"t","corrupt":"no","seal":1}': ("t", *NULL_ROW[1:]),
    '{"transaction_id":null}': None,
    '{"Transaction_ID":"t"}': None,
    '{"transaction_id":"t","quantity":2.0}': None,
    '{"transaction_id":"t","quantity":1e1}': None,
    '{"transaction_id":"t","quantity":"2"}': None,
    '{"transaction_id":"t","quantity":""}': None,
    '{"transaction_id":"t","quantity":true}': None,
    '{"transaction_id":"t","price":"2.5"}': None,
    f'{{"transaction_id":"t","quantity":{2**31}}}': None,
    f'{{"transaction_id":"t","customer_id":{2**63}}}': None,
    '{"transaction_id":"t"': None,
    '{"transaction_id":"t"} and more': None,
    '{"transaction_id":"t"},{"transaction_id":"u"}': None,
    '{"transaction_id":"t"}{"transaction_id":"u"}': None,
    '{"transaction_id":"t"}],"more":[1': None,
    '[{"transaction_id":"t"}]': None,
    "{'transaction_id':'t'}": None,
    "null": None,
}


def outcome(file_name: str, line: str, values: tuple | None) -> tuple:
    if values is None:
        return (file_name, "rejected", *NULL_ROW, line)
    return (file_name, "loaded", *values, None)


def test_decode_csv_loads_valid_lines_and_rejects_malformed(frame):
    files_df = frame(
        [("a.csv", "\r\n".join(["", HEADER, "", *CSV_LINES]))], DROPPED_FILES_SCHEMA
    )
    assert_same_rows(
        decode_csv(files_df), [outcome("a.csv", *case) for case in CSV_LINES.items()]
    )


def test_decode_json_loads_valid_lines_and_rejects_malformed(frame):
    files_df = frame(
        [("a.jsonl", "\n\n".join(JSON_LINES) + "\r\n")], DROPPED_FILES_SCHEMA
    )
    expected = [outcome("a.jsonl", *case) for case in JSON_LINES.items()]
    assert_same_rows(decode_json_lines(files_df), expected)


def test_csv_ingestion_is_idempotent_for_loaded_and_rejected_data(warehouse, frame):
    reversed_header = ",".join(reversed(DELIVERY_SCHEMA)).upper()
    files = [
        ("a.csv", f"{reversed_header}\nOhio,4.5,3,x,2,1,t\nshort"),
        ("b.csv", "price\n1\n2"),
    ]
    load_ts = datetime(2024, 7, 15)
    for _ in range(2):
        bronze.land_csv_files(warehouse, frame(files, DROPPED_FILES_SCHEMA), load_ts)

    assert_same_rows(
        warehouse.table(bronze.TABLE).read(),
        [("t", 1, 2, "x", 3, 4.5, "Ohio", load_ts)],
    )
    rejected_lines_df = warehouse.table(bronze.REJECTED_LINES_TABLE).read()
    assert_same_rows(rejected_lines_df, [("a.csv", "short", load_ts)])
    rejected_files_df = warehouse.table(bronze.REJECTED_FILES_TABLE).read()
    assert_same_rows(
        rejected_files_df.select("file_name", "data_lines"), [("b.csv", 2)]
    )


def coerce_to_schema(record) -> tuple | None:
    if not isinstance(record, dict) or record.get("transaction_id") is None:
        return None
    for name, bits in INTEGER_BIT_WIDTHS.items():
        value = record.get(name)
        if value is not None and not (
            type(value) is int and -1 <= value >> (bits - 1) <= 0
        ):
            return None
    price = record.get("price")
    if price is not None and type(price) not in (int, float):
        return None
    coerced = {**record, "price": None if price is None else float(price)}
    return tuple(coerced.get(name) for name in DELIVERY_SCHEMA)


def plain_csv(lines: list[str]) -> list[tuple]:
    def parse_field(name: str, text: str):
        if DELIVERY_SCHEMA[name] != "string" and re.fullmatch(
            r"-?[0-9]+(\.[0-9]*)?", text
        ):
            return float(text) if "." in text else int(text)
        return text or None

    def parse_record(line: str) -> dict | None:
        try:
            fields = zip(header, next(csv.reader([line], strict=True)), strict=True)
            return {name: parse_field(name, text) for name, text in fields}
        except (csv.Error, ValueError):
            return None

    header = lines[0].lower().split(",") if lines else []
    has_valid_header = sorted(header) == sorted(DELIVERY_SCHEMA)
    return [(line, parse_record(line)) for line in lines[1:] if has_valid_header]


def plain_json(lines: list[str]) -> list[tuple]:
    def parse_record(line: str):
        try:
            return json.loads(line)
        except ValueError:
            return None

    return [(line, parse_record(line)) for line in lines]


@pytest.mark.parametrize(
    "plan, ending, decode",
    [
        (landing.bronze_load_csv, ".csv", plain_csv),
        (landing.bronze_load_json, ".jsonl", plain_json),
    ],
)
def test_sample_file_ingestion_matches_python_reference_parser(
    spark, data_root, plan, ending, decode
):
    data_dir = data_root / "sf0.1"
    expected = [
        outcome(file["file_name"], line, coerce_to_schema(record))
        for file in pq.read_table(data_dir / "dropped_files.parquet").to_pylist()
        if file["file_name"].endswith(ending)
        for line, record in decode(
            [line for line in re.split("\r?\n", file["file_text"]) if line]
        )
    ]
    assert {row[1] for row in expected} == {"loaded", "rejected"}
    assert_same_rows(plan(spark, str(data_dir)), expected)
