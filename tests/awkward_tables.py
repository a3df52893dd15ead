"""Small input tables covering edge cases. All values, including invalid ones, are synthetic.

The data satisfies only the source guarantees: IDs and ingestion timestamps are non-null, and rows
that share both are exact duplicates. It is skewed towards one customer, one product and one group
of duplicates.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from salestrata.sources.inputs import INPUT_SCHEMAS, input_path

HEAVY_CUSTOMER, HEAVY_PRODUCT = 7, 3

KNOWN_LOCATIONS = ["Ohio", "ohio", "New York", "Québec", "Iowa", "𠮷田"]
LOCATIONS = [
    *KNOWN_LOCATIONS * 3,
    *(
        None,
        "",
        " ",
        " Ohio ",
        "OHIO",
        "Ohia",
        "Oiwa",
        "\tOhio",
        "Québec",
        "QUÉBEC",
        "田",
    ),
    *('say "hi", twice', '""', "two\nlines", "two\r\nlines", "ends\r", "back\\slash\\"),
    *("null", "#1"),
    "pasted note " * 400,
]
UNPARSEABLE_TIMESTAMPS = [
    *(
        None,
        "",
        "soon",
        "2024-02-30 10:00:00",
        "2023/02/29",
        "2024-3-4 01:02:03",
        "2024-03-04",
    ),
    *(
        "2024-03-04 24:00:00",
        "2024-03-04 23:59:60",
        "2024-03-04T10:11:12",
        "13/01/2024 10:11",
    ),
    *(
        " 2024/03/04",
        "2024/03/04\n",
        "٢٠٢٤/٠٣/٠٤",
        "04-Mrz-2024 10:11:12",
        "04-March-2024 10:11",
    ),
]
PRICES = [
    None,
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -4.5,
    0.145,
    2.675,
    1.005,
    98765.43,
]
QUANTITIES = [1, 1, 1, 1, 2, 2, 3, 3, 5, 60, 0, -2, None]

_TIME_FORMATS = ["%Y-%m-%d %H:%M:%S", "%m/%d/%Y %H:%M", "%Y/%m/%d", "%d-%b-%Y %H:%M:%S"]
# Covers a year boundary, a leap day and New York's DST gap (02:00 to 03:00).
_DAYS = [
    *(datetime(2023, 12, day) for day in (24, 30, 31)),
    *(datetime(2024, 1, day) for day in (1, 8, 29)),
    datetime(2024, 2, 29),
    datetime(2024, 3, 10),
    *(datetime(2024, 5, day) for day in (1, 28)),
    datetime(2024, 6, 4),
]
_TIMES_OF_DAY = [timedelta(), timedelta(hours=2, minutes=30), timedelta(seconds=86_399)]
_OPEN_END = datetime(9999, 12, 31)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def as_arrow(rows: list[tuple], schema: dict[str, str]) -> pa.Table:
    columns = {
        name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(schema.items())
    }
    return pa.table(columns)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            as_arrow(tables.get(name, []), schema), input_path(str(folder), name)
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    landed_rows = _generate_landed_transactions(rng)
    return {
        "landed_transactions": landed_rows,
        "incoming_transactions": _generate_incoming_transactions(rng, landed_rows),
        "dropped_files": _generate_dropped_files(),
        "customer_versions": _generate_customer_versions(rng),
        "customer_updates": _generate_customer_updates(rng),
        "report_filters": _generate_filters(rng),
        "known_locations": [(name,) for name in KNOWN_LOCATIONS],
    }


def _random_customer_id(rng: random.Random) -> int:
    other_ids = [*range(-2, 40), 2**63 - 1, 2**63 - 2, -(2**63)]
    return HEAVY_CUSTOMER if rng.random() < 0.35 else rng.choice(other_ids)


def _random_product_id(rng: random.Random) -> int:
    return HEAVY_PRODUCT if rng.random() < 0.35 else rng.choice([*range(25), 2**63 - 1])


def _or_null(rng: random.Random, value, null_rate: float = 0.06):
    return None if rng.random() < null_rate else value


def _random_timestamp(rng: random.Random) -> datetime:
    time_of_day = rng.choice([*_TIMES_OF_DAY, timedelta(seconds=rng.randrange(86_400))])
    return rng.choice(_DAYS) + time_of_day


def _random_sale(rng: random.Random, transaction_id: str) -> tuple:
    raw_timestamp = _random_timestamp(rng).strftime(rng.choice(_TIME_FORMATS))
    raw_timestamp = rng.choice(
        [raw_timestamp, raw_timestamp.upper(), raw_timestamp.lower()]
    )
    return (
        transaction_id,
        _or_null(rng, _random_customer_id(rng)),
        _or_null(rng, _random_product_id(rng)),
        rng.choice(UNPARSEABLE_TIMESTAMPS) if rng.random() < 0.12 else raw_timestamp,
        2**31 - 1 if rng.random() < 0.01 else rng.choice(QUANTITIES),
        rng.choice(PRICES) if rng.random() < 0.3 else round(rng.uniform(9, 12), 2),
        rng.choice(LOCATIONS),
    )


def _generate_landed_transactions(rng: random.Random) -> list[tuple]:
    ids = ["", " ", "a", "A", "a ", 'x,"y"\n', "é", "￿", "😀"]
    ids += [f"{rng.getrandbits(32):08x}" for _ in range(450)]
    # The last two ingestion times are equal to and later than that of the pending delivery.
    ingestion_times = [
        day + timedelta(days=1, hours=2, microseconds=1) for day in _DAYS
    ]
    ingestion_times += [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 7, 15),
        datetime(2024, 8, 1),
    ]
    rows = []
    for transaction_id in ids:
        sale = _random_sale(rng, transaction_id)
        for ingestion_time in rng.sample(ingestion_times, rng.choice([1, 1, 1, 2, 3])):
            rows += [(*sale, ingestion_time)] * rng.choice([1, 1, 1, 1, 2])
            sale = rng.choice([sale, _random_sale(rng, transaction_id)])
    rows += [
        ("never priced", 1, 900, "2024/01/01", 1, None, "Ohio", ingestion_times[0])
    ]
    rows += [
        ("heavy copy", 1, 1, "2024/01/01", 2, 10.5, "Ohio", ingestion_times[1])
    ] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_incoming_transactions(
    rng: random.Random, landed_rows: list[tuple]
) -> list[tuple]:
    resent_ids = rng.sample(sorted({row[0] for row in landed_rows}), 50)
    landed_by_id = {row[0]: row[:-1] for row in landed_rows}
    rows = [landed_by_id[transaction_id] for transaction_id in resent_ids[:25]]
    rows += [_random_sale(rng, transaction_id) for transaction_id in resent_ids[25:]]
    rows += [_random_sale(rng, f"new {i}") for i in range(8)]
    rows += [
        ("new buyer 1", 500, 900, "2024/07/01", 1, 3.0, "Iowa"),
        ("new buyer 2", 500, 901, "2024/07/01", -1, None, None),
        ("new buyer 3", 500, 901, None, 1, None, "Ohio"),
        ("before the calendar", 1, 1, "2023/12/01", 1, None, "Ohio"),
    ]
    return rows + rows[::7]


def _generate_customer_versions(rng: random.Random) -> list[tuple]:
    version_keys = {
        (_random_customer_id(rng), _random_timestamp(rng)) for _ in range(150)
    }
    version_keys |= {
        (HEAVY_CUSTOMER, _random_timestamp(rng) + timedelta(microseconds=n))
        for n in range(80)
    }
    rows = []
    for customer_id, start in sorted(version_keys):
        end_times = [
            _random_timestamp(rng),
            start,
            start + timedelta(hours=1),
            start + timedelta(days=9),
        ]
        end = rng.choice(
            end_times
            if customer_id == HEAVY_CUSTOMER
            else [*end_times, _OPEN_END, _OPEN_END]
        )
        is_current = (end == _OPEN_END) != (rng.random() < 0.15)
        rows.append((customer_id, rng.choice(LOCATIONS[:20]), start, end, is_current))
    rng.shuffle(rows)
    return rows


def _generate_customer_updates(rng: random.Random) -> list[tuple]:
    ingestion_times = [
        datetime(2024, 7, 22) + timedelta(weeks=week) for week in range(6)
    ]
    recent_times = [datetime(2024, 7, 15) + timedelta(days=day) for day in range(9)]
    rows = [
        (
            rng.choice(
                [
                    _random_customer_id(rng),
                    _random_customer_id(rng),
                    rng.randrange(100, 110),
                ]
            ),
            _or_null(rng, rng.choice(KNOWN_LOCATIONS[:3]), 0.15),
            rng.choice([_random_timestamp(rng), rng.choice(recent_times)]),
            rng.choice(ingestion_times),
        )
        for _ in range(300)
    ]
    return rows + rows[::9]


def _generate_filters(rng: random.Random) -> list[tuple]:
    days = [
        *(day.date() for day in _DAYS),
        date(1, 1, 1),
        date(2024, 4, 1),
        date(9999, 12, 31),
    ]
    return [
        (
            filter_id,
            _or_null(rng, rng.choice(days), 0.3),
            _or_null(rng, rng.choice(days), 0.3),
            _or_null(rng, _random_customer_id(rng), 0.5),
            _or_null(rng, _random_product_id(rng), 0.5),
        )
        for filter_id in range(150)
    ]


def _generate_dropped_files() -> list[tuple]:
    header = ",".join(INPUT_SCHEMAS["incoming_transactions"])
    return [
        ("plain.csv", f"{header}\nt1,1,2,2024/01/01,3,4.5,Ohio\n\nt2,1,2"),
        ("capitals.csv", f"\r\n{header.upper()}\r\n"),
        ("twice.csv", f"{header},price\n"),
        ("drifted.csv", '"transaction_id", price,,İ,note,note\nx\n'),
        ("empty.csv", ""),
        ("other.CSV", header),
        (
            "lines.jsonl",
            '{"transaction_id": "t3", "price": 1}\n{"transaction_id": "t4"',
        ),
    ]
