"""Synthetic input tables sampled from small pools of edge-case values.

The low cardinality naturally produces ties, conflicts and exact boundary values.
"""

import random
from datetime import timedelta

from tests.support import utc
from tillhouse.functions.units import MIB
from tillhouse.sources.schemas import DOUBLE, STORE_SALES

START = utc("2024-11-20")
ONE_MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EMAILS = [
    "ann@shop.example",
    " ANN@shop.example ",
    "\tann@shop.example",
    "ЯНА@shop.example",
]
EMAILS += [
    "яна@shop.example\u00a0",
    "",
    "  ",
    None,
    *(f"c{n}@shop.example" for n in range(9)),
]
LABELS = [
    "Дом",
    " ДОМ ",
    "Сад",
    "",
    " ",
    None,
    'a,"b"\\',
    "two\nlines",
    "\r\n",
    "#1",
    "\\N",
    "😀",
]
ORDER_DATES = [
    "2024-03-10 02:30:00",
    " 2024-03-10 ",
    "2024-02-29 23:59:59",
    "2024-03-10",
] * 3
ORDER_DATES += [
    "2023-02-29",
    "2024-03-10 24:00:00",
    "2024-3-1",
    "10.03.2024",
    "2024-03-10\n",
]
ORDER_DATES += ["2024-03-10T12:00:00", "2024-03-10 12:00:60", "today", "", None]
SECONDS = [0.0005, 0.1235, 0.145, 1.005, 2.675, 2.675, 31.0, 0.0, None]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table except the stores table."""
    rng = random.Random(seed)
    sales = [_random_sale(rng, sale_id) for sale_id in range(-3, 1500)]
    corrections = [
        _random_correction(rng, correction_id, rng.choice(sales[:90]))
        for correction_id in range(300)
    ]
    keys = sorted({_random_object_key(rng) for _ in range(400)})
    return {
        "raw_sales": sales[30:] + rng.choices(sales[30:], k=200) + [sales[40]] * 300,
        "sale_corrections": corrections + rng.choices(corrections, k=30),
        "store_sales": [
            line
            for ticket_number in range(250)
            for line in _random_ticket_lines(rng, ticket_number)
        ],
        "store_orders": [_random_order(rng) for _ in range(600)],
        "bench_trials": [_random_trial(rng, trial_id) for trial_id in range(600)],
        "lake_objects": [
            _random_object(rng, key) for key in keys if rng.random() < 0.9
        ],
        "table_files": [_random_table_file(rng, rng.choice(keys)) for _ in range(500)],
    }


def _random_sale(rng: random.Random, sale_id: int) -> dict:
    time_of_day = rng.choice(
        [0 * ONE_MICROSECOND, HOUR / 2, HOUR + ONE_MICROSECOND, DAY - ONE_MICROSECOND]
    )
    sale_ts = START + rng.randrange(80) * DAY + time_of_day
    lag = rng.choice(
        [
            -ONE_MICROSECOND,
            0 * ONE_MICROSECOND,
            HOUR,
            HOUR + ONE_MICROSECOND,
            DAY,
            DAY + ONE_MICROSECOND,
            40 * DAY,
        ]
    )
    return {
        "sale_id": sale_id,
        "store_id": rng.choice([1, 1, 1, 2, 3, 4, 99, None]),
        "item_id": rng.choice([*range(14), None]),
        "quantity": rng.choice([1, 1, 1, 1, 2, 3, 90_000, 0, -1, None]),
        "unit_price": rng.choice(
            [0.01, 1.45, 1.45, 1.15, 8.2, 10.0, 99_999.99, 0.0, -1.0, None]
        ),
        "discount_pct": rng.choice([0.0, 0.1, 0.1, 0.005, 0.125, 0.3, None]),
        "sale_ts": rng.choice([sale_ts] * 12 + [None]),
        "customer_email": rng.choice(EMAILS),
        "received_ts": sale_ts + lag,
    }


def _random_correction(rng: random.Random, correction_id: int, sale: dict) -> dict:
    delay = rng.choice(
        [
            -ONE_MICROSECOND,
            0 * ONE_MICROSECOND,
            HOUR - ONE_MICROSECOND,
            DAY,
            DAY + ONE_MICROSECOND,
        ]
    )
    return _random_sale(rng, sale["sale_id"]) | {
        "correction_id": correction_id,
        "change_type": rng.choice(
            ["upsert", "upsert", "delete", "delete", "DELETE", None]
        ),
        "changed_ts": (sale["sale_ts"] or START) + delay,
    }


def _random_ticket_lines(rng: random.Random, ticket_number: int) -> list[dict]:
    amount_columns = [field.name for field in STORE_SALES if field.dataType == DOUBLE]
    customer = rng.choice([*range(60), 2**60, 2**60 + 1, None])
    address = rng.choice([0, 0, rng.randrange(150), None])
    items = (
        range(300)
        if ticket_number == 0
        else rng.sample(range(-2, 18), rng.randint(1, 6))
    )
    return [
        {
            "ss_ticket_number": ticket_number,
            "ss_item_sk": item,
            "ss_sold_date_sk": rng.choice([2460310, 2460311, 2460342, 2460500, None]),
            "ss_customer_sk": customer,
            "ss_addr_sk": address,
            "ss_store_sk": rng.choice([1, 4, 99, None]),
            "ss_quantity": rng.choice([1, 3, None]),
            **{
                name: rng.choice([0.0, -0.0, 0.1, 0.29, 0.3, -0.2, None])
                for name in amount_columns
            },
        }
        for item in items
    ]


def _random_order(rng: random.Random) -> dict:
    return {
        "order_id": rng.randrange(-10, 200),
        "store_id": rng.choice([1, 99, None]),
        "region": rng.choice(LABELS[:6]),
        "category": rng.choice(LABELS),
        "price": rng.choice([0.1, 0.1, 1.15, 12_345_678.91, 0.0, -2.5, None]),
        "qty": rng.choice([1, 3, 3, 0, None]),
        "order_date": rng.choice(ORDER_DATES),
        "is_promo": rng.choice([True, False, None]),
    }


def _random_trial(rng: random.Random, trial_id: int) -> dict:
    codecs = ["none", "UNCOMPRESSED", "gzip", " ZLIB", "zstd", "brotli", "", None]
    return {
        "trial_id": trial_id,
        "run_id": rng.randrange(12),
        "file_format": rng.choice(
            ["parquet", " PARQUET ", "orc", "Orc", "avro", " ", None]
        ),
        "codec": rng.choice(codecs),
        "row_count": rng.choice([10, 999, 10**6, 10**12, 0, None]),
        "size_bytes": rng.choice([200, 201, 50_000, 150_000, 10**17, 0, None]),
        "file_count": rng.choice([1, None]),
        "write_s": rng.choice(SECONDS),
        "agg_s": rng.choice(
            [None, *(rng.choices(SECONDS, k=size) for size in (0, 2, 3, 3, 4))]
        ),
    }


def _random_object_key(rng: random.Random) -> str:
    prefix = rng.choice(
        ["", "tables/", "tables/a/", "tables/a/я б/", "tables//", "Tables/", "/"]
    )
    suffix = rng.choice([".parquet", ".parquet", ".orc", ".ORC", ".crc", "/"])
    return f"{prefix}{rng.choice(['', '.', '_', '😀', 'ｚ'])}{rng.randrange(4)}{suffix}"


def _random_file_size(rng: random.Random) -> int:
    return rng.choice([0, 50_000, 32 * MIB - 1, 32 * MIB - 1, 32 * MIB - 1, 32 * MIB])


def _random_object(rng: random.Random, key: str) -> dict:
    age = rng.choice([0 * ONE_MICROSECOND, 72 * HOUR, 72 * HOUR + ONE_MICROSECOND])
    return {
        "object_key": key,
        "size_bytes": _random_file_size(rng),
        "modified_ts": START - age,
    }


def _random_table_file(rng: random.Random, key: str) -> dict:
    return {
        "file_path": rng.choice(["s3://shop/", "s3://shop/", "s3a://other/", ""]) + key,
        "table_name": rng.choice(["a", "a", "A"]),
        "file_format": "PARQUET",
        "record_count": rng.randrange(3),
        "file_size_in_bytes": _random_file_size(rng),
    }
