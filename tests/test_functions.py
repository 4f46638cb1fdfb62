"""Tests for column-level parsing and calculations. The malformed values are synthetic."""

from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import groupby, product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starwharf.functions import csv_text, raw_text
from starwharf.functions.line_facts import derived_columns
from starwharf.functions.numbers import percentage, rounded_mean, whole_units
from starwharf.schemas import ColumnKind
from tests.support import create_dataframe, line, collect_in_order, table

MISSING_VALUE_CASES = dict.fromkeys([None, "", "   ", "nan", " nan "])
PARSE_CASES_BY_KIND = {
    ColumnKind.INTEGER: {
        "007": 7,
        "+7": 7,
        "-0": 0,
        "\t 12\r\n": 12,
        "0" * 30 + "1": 1,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            ["9223372036854775808", "17.0", "1e3", "1 2", "7L", "\xa07", "7\0", "٧"]
        ),
    },
    ColumnKind.FLAG: {
        "1": 1,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "true": None,
    },
    ColumnKind.NUMBER: {
        "12": 12,
        "5.": 5,
        "-.5": -0.5,
        " 1.25E+2\t": 125,
        "0.123456785": 0.12345679,
        "-0.123456785": -0.12345679,
        "0." + "3" * 60: 0.33333333,
        "0" * 50 + "4": 4,
        "5e-9": 1e-8,
        "1e-999999999": 0,
        "9999999999.5": 9999999999.5,
        **dict.fromkeys(
            ["1e10", "9999999999.999999995", "1e999999999", "1,204.50", "$3"]
        ),
        **dict.fromkeys(
            [".", "1e", "NaN", "Infinity", "1d", "0x10", "1" * 200_000 + "x"]
        ),
    },
    ColumnKind.DATE: {
        "1/5/2018 9:05": "2018-01-05",
        " 01/05/2018 09:05\t": "2018-01-05",
        "2/29/2024 23:59": "2024-02-29",
        **dict.fromkeys(
            ["2/29/2023 0:00", "2/30/2018 9:05", "13/1/2018 9:05", "0/1/2018 9:05"]
        ),
        **dict.fromkeys(["1/5/2018 24:00", "1/5/2018 9:60", "1/5/2018", "1/5/18 9:05"]),
        **dict.fromkeys(["2018-01-05", "1/5/2018 9:05:00"]),
    },
    ColumnKind.LABEL: {"  mIxed ": "mIxed", "a\t": "a\t", "\xa0": "\xa0", "NaN": "NaN"},
    ColumnKind.UPPER_LABEL: {" são-tomé ": "SÃO-TOMÉ"},
    ColumnKind.TITLE_LABEL: {
        "USA o'neil ST-JOHN (usa)": "Usa O'Neil St-John (Usa)",
        "o'ték-on-SEA (2ND)": "O'Ték-On-Sea (2nd)",
        "  a ": "A",
        "a\tb\xa0c  d": "A\tB\xa0C  D",
        "élan_vital": "Élan_Vital",
    },
}


def evaluate_columns(inputs, *columns):
    return collect_in_order(
        create_dataframe("text string", [(text,) for text in inputs]).select(
            "text", *columns
        )
    )


@pytest.mark.parametrize("kind", ColumnKind)
def test_strings_are_parsed_by_column_kind(kind):
    expected = PARSE_CASES_BY_KIND[kind] | MISSING_VALUE_CASES
    assert dict(evaluate_columns(expected, raw_text.parse_as(kind, "text"))) == expected
    assert (
        dict(evaluate_columns(expected, raw_text.parse_all_as(kind, ["text"])[0]))
        == expected
    )


@pytest.mark.parametrize(
    "kind", [ColumnKind.INTEGER, ColumnKind.FLAG, ColumnKind.NUMBER, ColumnKind.DATE]
)
def test_is_readable_is_consistent_with_parse_as(kind):
    date_strings = [
        f"{month}/{day}/2023 0:00" for month, day in product(range(14), range(33))
    ]
    inputs = [
        *date_strings,
        *MISSING_VALUE_CASES,
        *[text for cases in PARSE_CASES_BY_KIND.values() for text in cases],
    ]
    actual = evaluate_columns(
        inputs, raw_text.is_readable(kind, "text"), raw_text.parse_as(kind, "text")
    )
    assert [
        text
        for text, is_parseable, value in actual
        if is_parseable != (value is not None)
    ] == []


def test_title_case_capitalizes_each_alphanumeric_sequence():
    rng = Random(1)
    inputs = [
        "x" + "".join(rng.choices("aZéÑ2 '-(\t\xa0\0$\\", k=12)) + "y"
        for _ in range(300)
    ]

    def to_title_case(text):
        return "".join(
            "".join(chars).capitalize() for _, chars in groupby(text, str.isalnum)
        )

    actual = evaluate_columns(inputs, raw_text.parse_as(ColumnKind.TITLE_LABEL, "text"))
    assert actual == [(text, to_title_case(text)) for text in inputs]


def test_row_hashes_match_only_for_equivalent_rows():
    equivalent_rows = [(None, "x"), ("nan", "x"), (" ", "x")]
    distinct_rows = [
        ("x", None),
        ("a", "bc"),
        ("ab", "c"),
        ("aÿ", "b"),
        ("a", "ÿb"),
        (None, "x "),
    ]
    input_df = create_dataframe("a string, b string", equivalent_rows + distinct_rows)
    hashes = collect_in_order(input_df.select(F.hex(raw_text.hash_row(["a", "b"]))))
    assert len(set(hashes[: len(equivalent_rows)])) == 1
    assert len(set(hashes)) == 1 + len(distinct_rows)


def test_header_names_are_converted_to_snake_case():
    expected = {
        "Days for shipping (real)": "days_for_shipping_real",
        "order date (DateOrders)": "order_date_dateorders",
        "__Late_delivery__risk ": "late_delivery_risk",
        "Año": "a_o",
        "?": "",
    }
    assert (
        dict(evaluate_columns(expected, csv_text.snake_case(col("text")))) == expected
    )


@pytest.mark.parametrize(
    ("values", "column", "expected"),
    [
        ({}, "delivery_days", 3),
        ({"shipping_date": None}, "delivery_days", 0),
        ({"shipping_date": "2023-01-01"}, "delivery_days", 0),
        ({"days_ship_real": 5}, "is_late", True),
        ({"days_ship_real": 4}, "is_late", False),
        ({"days_ship_sched": None}, "is_late", False),
        ({"profit": 57.01, "order_item_total": 200}, "profit_margin", 0.2851),
        ({"profit": -57.01, "order_item_total": 200}, "profit_margin", -0.2851),
        ({"order_item_total": 0}, "profit_margin", 0),
        ({"order_item_total": -1}, "profit_margin", 0),
        ({"order_item_total": None}, "profit_margin", 0),
        ({"profit": None}, "profit_margin", None),
    ],
)
def test_derived_columns(values, column, expected):
    lines_df = table("order_lines", [line(1, **values)]).withColumns(derived_columns())
    assert collect_in_order(lines_df, column) == [(expected,)]


@pytest.mark.parametrize("places", [0, 1, 2])
def test_mean_is_rounded_once_half_away_from_zero(places):
    rng = Random(places)
    cases = [
        (Decimal(rng.randint(-999, 999)) / 100, rng.randint(1, 8)) for _ in range(300)
    ]
    cases.append((Decimal("12345678901234567890123.45"), 10**12 + 1))
    totals_df = create_dataframe("total decimal(28,2), n bigint", cases)
    actual = totals_df.select(rounded_mean(col("total"), col("n"), places)).collect()
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        assert [mean for (mean,) in actual] == [
            round(total / n, places) for total, n in cases
        ]


def test_percentages_and_whole_units():
    input_df = create_dataframe(
        "part bigint, n bigint, x decimal(9,2)", [(57, 2000, -2.5), (0, 0, 0.49)]
    )
    result_df = input_df.select(
        percentage(col("part"), col("n")), whole_units(col("x"))
    )
    assert collect_in_order(result_df) == [(2.9, -3), (None, 0)]
