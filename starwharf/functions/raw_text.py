"""Parse raw-layer strings into integers, decimals, dates and labels.

Missing or unparseable values become null and never fail a job. Each cast is guarded by a regex,
because Spark's casts are more lenient than the export format and slow to reject invalid input.

The parsers take a column name and build a SQL string. They are applied to dozens of columns at
once, and one parsed expression is far cheaper to plan than a tree of ``Column`` calls.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from starwharf.functions.literals import quoted
from starwharf.schemas import CLEAN_BY_NAME, ColumnKind

# Strings that represent a missing value in exports, after trimming spaces.
NULL_MARKERS = ("", "nan")

# The patterns are unambiguous, so matching takes linear time even on very long input.
_MANTISSA_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
_PLAIN_NUMBER_PATTERN = rf"\A\s*{_MANTISSA_PATTERN}\s*\z"
_ANY_NUMBER_PATTERN = rf"\A\s*{_MANTISSA_PATTERN}(?:[eE][+-]?\d+)?\s*\z"
_DATETIME_PATTERN = (
    r"\A\s*(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (?:[01]?\d|2[0-3]):[0-5]\d\s*\z"
)
_NON_SPACE_SEPARATOR_PATTERN = r"[^\p{L}\p{N} ]"
_SENTINEL_SPACE = r"\u0000 "

# Common formats that are guaranteed to parse, so validation can skip the cast.
_FAST_PATH_PATTERNS = {
    ColumnKind.INTEGER: r"\A\d{1,18}+\z",
    ColumnKind.FLAG: r"\A\d\z",
    ColumnKind.NUMBER: r"\A-?+\d{1,9}+(?:\.\d++)?+\z",
    ColumnKind.DATE: r"\A(?:[1-9]|1[0-2])/(?:[1-9]|1\d|2[0-8])/20\d\d (?:1?\d|2[0-3]):[0-5]\d\z",
}


def is_present(column: str) -> Column:
    """Return true unless the value is null, blank or ``nan``. The result is never null."""
    return expr(_is_present(quoted(column)))


def null_if_missing(column: str) -> Column:
    """Replace missing values with null, leaving all other values unchanged."""
    text = quoted(column)
    return expr(f"CASE WHEN {_is_present(text)} THEN {text} END")


def is_number(column: str) -> Column:
    """Return whether the value has a numeric format, regardless of magnitude."""
    text = quoted(column)
    return expr(f"{_may_be_numeric(text)} AND {text} RLIKE r'{_ANY_NUMBER_PATTERN}'")


def is_integer(column: str) -> Column:
    """Return whether the value parses as a 64-bit integer."""
    text = quoted(column)
    may_be_integer = f"{_may_be_numeric(text)} AND NOT contains({text}, '.')"
    return expr(f"{may_be_integer} AND {_parse_integer(text)} IS NOT NULL")


def is_readable(kind: ColumnKind, column: str) -> Column:
    """Return whether the value parses as the given numeric or date kind. Never returns null."""
    text = quoted(column)
    parse_succeeds = f"{_PARSERS[kind](text)} IS NOT NULL"
    return expr(
        f"if({text} RLIKE r'{_FAST_PATH_PATTERNS[kind]}', true, {parse_succeeds})"
    )


def parse_as(kind: ColumnKind, column: str) -> Column:
    """Parse a raw string column as the given kind."""
    return expr(_PARSERS[kind](quoted(column)))


def parse_all_as(kind: ColumnKind, columns: Sequence[str]) -> Column:
    """Parse several raw string columns as the same kind and return them as an array."""
    columns_sql = ", ".join(map(quoted, columns))
    return expr(f"transform(array({columns_sql}), cell -> {_PARSERS[kind]('cell')})")


def clean_column(name: str) -> Column:
    """Parse the clean column ``name`` from its raw source column."""
    column = CLEAN_BY_NAME[name]
    return expr(f"{_PARSERS[column.kind](column.source)} AS {name}")


def is_parseable(name: str) -> Column:
    """Return whether the clean column ``name`` would be non-null, skipping the cast if possible."""
    column = CLEAN_BY_NAME[name]
    return is_readable(column.kind, column.source)


def hash_row(columns: Sequence[str]) -> Column:
    """Compute the SHA-256 of a row's raw values, treating all missing values as equal."""
    columns_sql = ", ".join(map(quoted, columns))
    values = (
        f"transform(array({columns_sql}), cell -> if({_is_present('cell')}, cell, ''))"
    )
    # The delimiter 0xFF never occurs in UTF-8, so distinct rows cannot produce the same hash input.
    return expr(f"unhex(sha2(array_join({values}, string(X'FF')), 256))")


def get_source_columns(*names: str) -> list[str]:
    """Return the raw source column names for the given clean columns."""
    return [CLEAN_BY_NAME[name].source for name in names]


def _is_present(text: str) -> str:
    return f"({text} IS NOT NULL AND trim({text}) NOT IN {NULL_MARKERS})"


def _may_be_numeric(text: str) -> str:
    """Build a cheap prefilter: whitespace, signs, '.' and digits sort before ':', letters after."""
    return f"{text} < ':'"


def _parse_integer(text: str, sql_type: str = "BIGINT") -> str:
    """Parse digits with an optional sign: ``007`` becomes 7, while ``17.0`` becomes null."""
    return f"CASE WHEN {text} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({text} AS {sql_type}) END"


def _parse_number(text: str) -> str:
    """Parse decimal or scientific notation, rounding half away from zero to 8 decimal places.

    Scientific notation is range-checked first, because expanding an exponent such as e-999999999
    would stall the task.
    """
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    return f"""try_cast(
        CASE WHEN {text} RLIKE r'{_PLAIN_NUMBER_PATTERN}' THEN {text}
             WHEN {text} RLIKE r'{_ANY_NUMBER_PATTERN}' THEN
                 CASE WHEN {magnitude} < 1e-9 THEN '0' WHEN {magnitude} < 1e11 THEN {text} END
        END AS DECIMAL(18, 8))"""


def _parse_date(text: str) -> str:
    """Parse ``M/D/YYYY H:MM`` into a date, or null if either the date or the time is invalid."""
    iso_date = f"regexp_replace({text}, r'{_DATETIME_PATTERN}', '$3-$1-$2')"
    return f"CASE WHEN {text} RLIKE r'{_DATETIME_PATTERN}' THEN try_cast({iso_date} AS DATE) END"


def _parse_label(text: str) -> str:
    """Trim leading and trailing spaces. Tabs and non-breaking spaces are preserved."""
    return f"CASE WHEN {_is_present(text)} THEN trim({text}) END"


def _parse_title_label(text: str) -> str:
    """Title-case each alphanumeric token: ``o'neil (2ND)`` becomes ``O'Neil (2nd)``.

    ``initcap`` only treats spaces as word boundaries, so a sentinel and a space are inserted after
    each non-space separator and removed afterwards. The sentinel is itself a separator, so any
    sentinel already in the input is preserved.
    """
    with_sentinels = f"regexp_replace({_parse_label(text)}, r'{_NON_SPACE_SEPARATOR_PATTERN}', '$0{_SENTINEL_SPACE}')"
    return f"replace(initcap({with_sentinels}), '{_SENTINEL_SPACE}')"


_PARSERS: dict[ColumnKind, Callable[[str], str]] = {
    ColumnKind.INTEGER: _parse_integer,
    ColumnKind.FLAG: lambda text: _parse_integer(text, "INT"),
    ColumnKind.NUMBER: _parse_number,
    ColumnKind.DATE: _parse_date,
    ColumnKind.LABEL: _parse_label,
    ColumnKind.UPPER_LABEL: lambda text: f"upper({_parse_label(text)})",
    ColumnKind.TITLE_LABEL: _parse_title_label,
}
