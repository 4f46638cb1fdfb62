"""DuckDB SQL reference implementations of the bronze layer jobs, used in tests."""

from starwharf.schemas import RAW_COLUMNS

_FIELDS = r"""regexp_extract_all(record || ',', '((?:[^,"]|"[^"]*")*),', 1)"""

# One row per file, with its header names and its data records as lists of still-quoted fields.
FILES = rf"""(
    WITH decoded AS (
        SELECT *, array_to_string(
            [chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(content), '..')], ''
        ) AS text
        FROM order_exports
    ), cut AS (
        SELECT *, [
            regexp_replace(record, '\r$', '')
            FOR record IN regexp_extract_all(coalesce(text, ''), '(?:[^"\n]|"[^"]*")+')
        ] AS records
        FROM decoded
    ), split AS (
        SELECT *, [{_FIELDS} FOR record IN records IF record <> ''] AS parsed FROM cut
    )
    SELECT file_name, received_at, content, parsed[2:] AS body, [
        lower(array_to_string(regexp_extract_all(name, '[[:alnum:]]+'), '_'))
        FOR name IN coalesce(parsed[1], [])
    ] AS names
    FROM split
)"""

RECORDS = f"""(
    SELECT file_name, names, [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), nullif(field, ''))
        FOR field IN quoted
    ] AS fields
    FROM (SELECT file_name, names, unnest(body) AS quoted FROM {FILES})
)"""

_COLUMNS_BY_NAME = [
    f"nullif(fields[list_position(names, '{c}')], '') AS {c}" for c in RAW_COLUMNS
]
_COLUMNS_BY_POSITION = [
    f"fields[{pos}] AS {name}" for pos, name in enumerate(RAW_COLUMNS, start=1)
]

BRONZE_PROFILE_AND_LOAD = f"""
SELECT {", ".join(_COLUMNS_BY_NAME)}
FROM {RECORDS}
WHERE len(fields) = len(names) AND list_unique(names) = len(names)
"""

BRONZE_DECLARED_LOAD = f"""
SELECT {", ".join(_COLUMNS_BY_POSITION)} FROM {RECORDS} WHERE len(fields) = {len(RAW_COLUMNS)}
"""

EXPORT_FILE_AUDIT = f"""
SELECT file_name,
    coalesce(array_to_string(names, ','), '') AS clean_header,
    len([c FOR c IN declared IF NOT list_contains(names, c)])::INTEGER AS absent_columns,
    list_unique([n FOR n IN names IF NOT list_contains(declared, n)])::INTEGER AS unknown_columns,
    list_unique(names) < len(names) AS has_collision,
    len(body) AS record_count,
    len([r FOR r IN body IF len(r) <> len(names)]) AS malformed_records,
    nullif(first(file_name) OVER same_bytes, file_name) AS copy_of
FROM (SELECT *, {list(RAW_COLUMNS)} AS declared FROM {FILES})
WINDOW same_bytes AS (PARTITION BY content ORDER BY received_at, file_name)
"""
