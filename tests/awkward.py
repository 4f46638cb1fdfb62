"""A small edge-case dataset that is far dirtier than real data: nulls, ties, gaps and hot keys.

All text, names and addresses are synthetic.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from starwharf.schemas import (
    CLEAN_BY_NAME,
    CLEAN_COLUMNS,
    RAW_COLUMNS,
    REDUNDANT_COLUMNS,
    ColumnKind,
)
from tests.support import csv_bytes, write_dataset, line, make_feed_message, raw_row

_MISSING_VALUES = [None, "", " ", "nan"]
_LABELS = [
    " o'ték-on-SEA (2ND) ",
    "NORTH",
    "north\t",
    "a\xa0b",
    "NaN",
    *_MISSING_VALUES,
]
_RAW_VALUES_BY_KIND = {
    ColumnKind.INTEGER: [
        "2",
        "007",
        " 7 ",
        "-3",
        "17.0",
        "9223372036854775808",
        *_MISSING_VALUES,
    ],
    ColumnKind.FLAG: ["1", "+1", "2147483648", "yes", *_MISSING_VALUES],
    ColumnKind.NUMBER: [
        "5",
        "0",
        "-12.5",
        "1e2",
        ".5",
        "0.123456785",
        "1,204.50",
        "1e10",
        *_MISSING_VALUES,
    ],
    ColumnKind.DATE: [
        "9/9/2023 0:00",
        "10/10/2023 23:59",
        " 01/02/2023 09:05",
        "2/29/2024 1:00",
        "2/30/2023 9:05",
        "2023-01-05",
        *_MISSING_VALUES,
    ],
}
_AMOUNTS = [0, -40.5, 0.01, 0.5, 2.5, 199.99, 50000]
_TYPED_VALUES_BY_COLUMN = {
    **dict.fromkeys(["customer_id", "product_id"], [2, 3, 4, 5, None]),
    **dict.fromkeys(["customer_key", "product_key", "geo_key"], [2, 3, 4, 7, 99, None]),
    **dict.fromkeys(["days_ship_real", "days_ship_sched"], [0, 2.5, 4, 6, None]),
    **dict.fromkeys(
        ["order_item_total", "quantity", "discount", "profit"], [*_AMOUNTS, None]
    ),
    **{
        c.name: ["Air", "air", "Air\t", "Édge", "", None]
        for c in CLEAN_COLUMNS
        if c.is_label
    },
    "late_delivery_risk": [1, 1, 2, None],
    "sales": _AMOUNTS,
}
# Covers a year boundary, a leap day, and a full year with no order lines.
_ORDER_DATES = [
    "2021-11-30",
    "2021-12-31",
    "2022-01-01",
    "2022-01-03",
    "2024-02-29",
    "2024-05-31",
]


def write_edge_case_dataset(data_dir: Path, num_rows: int = 400) -> str:
    rng = Random(5)
    raw_rows = [_random_raw_row(rng, num_rows) for _ in range(num_rows)]
    messages = [
        _random_feed_message(rng, feed_id, num_rows) for feed_id in range(num_rows)
    ]
    return write_dataset(
        data_dir,
        order_exports=_build_export_files(raw_rows),
        orders_raw=raw_rows + raw_rows[::9],
        order_feed=messages + messages[::9],
        order_lines=[
            _random_order_line(rng, item_id)
            for item_id in [None, *range(num_rows // 2, num_rows + 99)]
        ]
        + [
            line(3, order_date="2023-06-06"),
            line(num_rows + 99, order_date="2023-08-08"),
        ],
        fact_lines=[_random_order_line(rng, item_id) for item_id in range(num_rows)],
    )


def _random_skewed_id(rng: Random, upper_bound: int) -> int:
    """Return a random id, skewed so that about a third of draws are the hot key 1."""
    return 1 if rng.random() < 1 / 3 else rng.randrange(upper_bound)


def _random_raw_row(rng: Random, num_rows: int) -> dict:
    column_kinds = {column.source: column.kind for column in CLEAN_COLUMNS}
    column_kinds |= {
        redundant: CLEAN_BY_NAME[name].kind
        for redundant, name in REDUNDANT_COLUMNS.items()
    }
    ids = {
        name: str(_random_skewed_id(rng, 60)) for name in ("order_id", "customer_id")
    }
    overrides = {
        name: rng.choice(_RAW_VALUES_BY_KIND.get(kind, _LABELS))
        for name, kind in column_kinds.items()
        if rng.random() < (0.6 if name.startswith("shipping") else 0.2)
    }
    email = rng.choice(["(hidden)", f"Buyer{rng.randrange(num_rows * 3)}@example.com"])
    return raw_row(
        _random_skewed_id(rng, num_rows), **(ids | overrides), customer_email=email
    )


def _random_feed_message(rng: Random, feed_id: int, num_rows: int) -> dict:
    sent_at = datetime(2023, 1, 5) + timedelta(hours=6 * rng.randrange(60))
    delay = timedelta(seconds=rng.choice([0, 1.5, -0.5, 86_400, 86_400.5, 1_000_000]))
    envelope = make_feed_message(
        feed_id, str(sent_at), None, received_at=str(sent_at + delay)
    )
    return envelope | _random_raw_row(rng, num_rows)


def _random_order_line(rng: Random, item_id: int | None) -> dict:
    order_date = date.fromisoformat(rng.choice(_ORDER_DATES))
    shipping_date = rng.choice(
        [None, *[order_date + timedelta(days) for days in (-2, 0, 1, 5, 40)]]
    )
    overrides = {
        name: rng.choice(values)
        for name, values in _TYPED_VALUES_BY_COLUMN.items()
        if rng.random() < 0.5
    }
    order_id = _random_skewed_id(rng, 5000)
    return line(
        item_id,
        order_id=order_id,
        order_date=order_date,
        shipping_date=shipping_date,
        **overrides,
    )


def _build_export_files(raw_rows: list[dict]) -> list[tuple]:
    contents = {
        "plain.csv": csv_bytes(raw_rows[:150]),
        "plain again.csv": csv_bytes(raw_rows[:150]),
        "_crlf+blank lines.csv": csv_bytes(raw_rows[150:200]).replace(
            b"\n", b"\r\n\r\n"
        ),
        "../reversed 100%.csv": csv_bytes(raw_rows[200:250], RAW_COLUMNS[::-1]),
        ".narrow[1].csv": csv_bytes(raw_rows[250:300], RAW_COLUMNS[1:]),
        "twice:é.csv": csv_bytes(raw_rows[300:], ("SALES", *RAW_COLUMNS[1:])),
        "header only.csv": csv_bytes([]),
        "empty.csv": b"",
    }
    return [
        (name, f"2023-02-0{1 + index // 2}", content)
        for index, (name, content) in enumerate(contents.items())
    ]
