"""Reference SQL (DuckDB) over landing_lines: delivered lines parsed as text.

A data line is a line after the first of its file that is not blank; its
fields split on commas outside '"' quotes, with the quotes removed. These
state what the line checks return and, composed, what a load of the landing
folder returns.
"""

from tripmart.schemas import RAW_TYPES, TRIP_COLUMNS

# A plain decimal number, and the delivered time layout (as in functions.parsing).
NUMBER_REGEX = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# file_name, line_no and the list of fields of every data line.
DATA_LINE_FIELDS_SQL = """
SELECT file_name, line_no,
       list_transform(regexp_extract_all(',' || l, ',("(?:[^"]|"")*"|[^,]*)', 1),
                      lambda x: regexp_replace(x, '^"(.*)"$', '\\1')) AS fs
FROM (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS l FROM landing_lines) d
WHERE line_no > 1 AND trim(l) <> ''
"""

_NUMERIC = [i for i, c in enumerate(TRIP_COLUMNS) if RAW_TYPES[c] in ("int", "double")]


def _bad_number(i: int) -> str:
    x = f"fs[{i + 1}]"
    return (f"(coalesce({x}, '') <> '' AND NOT ((regexp_matches(trim({x}), '{NUMBER_REGEX}') "
            f"AND isfinite(TRY_CAST(trim({x}) AS DOUBLE))) OR lower(trim({x})) = 'nan'))")


def _bad_time(i: int) -> str:
    x = f"fs[{i + 1}]"
    return (f"(coalesce({x}, '') <> '' AND NOT coalesce(regexp_matches({x}, '{TIME_REGEX}') "
            f"AND TRY_CAST({x} AS TIMESTAMP) IS NOT NULL, false))")


# Status of every data line: the first failing check.
LINE_STATUS_SQL = f"""
SELECT file_name, line_no,
       CASE WHEN len(fs) <> 20 THEN 'field_count'
            WHEN {' OR '.join(_bad_time(i) for i in (1, 2))} THEN 'bad_time'
            WHEN {' OR '.join(_bad_number(i) for i in _NUMERIC)} THEN 'bad_number'
            ELSE 'ok' END AS status
FROM ({DATA_LINE_FIELDS_SQL}) f
"""

# Per file and pickup day of the second field: landing time and data lines.
FILE_DAYS_SQL = f"""
SELECT f.file_name,
       CASE WHEN regexp_matches(fs[2], '{TIME_REGEX}') THEN CAST(TRY_CAST(fs[2] AS TIMESTAMP) AS DATE) END AS pickup_date,
       max(l.landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS data_rows
FROM ({DATA_LINE_FIELDS_SQL}) f JOIN (SELECT DISTINCT file_name, landed_at FROM landing_lines) l USING (file_name)
GROUP BY 1, 2
"""

# The 20 text columns of every data line, and the file it came from.
RAW_TEXT_SQL = ("SELECT " + ", ".join(f"nullif(fs[{i + 1}], '') AS {c}" for i, c in enumerate(TRIP_COLUMNS))
                + f", file_name AS source_file FROM ({DATA_LINE_FIELDS_SQL}) f")


def _typed(c: str) -> str:
    kind = RAW_TYPES[c]
    if kind == "timestamp_ntz":
        return f"CASE WHEN regexp_matches({c}, '{TIME_REGEX}') THEN TRY_CAST({c} AS TIMESTAMP) END AS {c}"
    if kind == "string":
        return c
    number = (f"CASE WHEN regexp_matches(trim({c}), '{NUMBER_REGEX}') AND isfinite(TRY_CAST(trim({c}) AS DOUBLE)) "
              f"THEN TRY_CAST(trim({c}) AS DOUBLE) END")
    if kind == "int":
        return f"TRY_CAST(trunc({number}) AS INTEGER) AS {c}"
    return f"{number} AS {c}"


# Typed raw rows of every data line: bad numbers and times become NULL.
RAW_TYPED_SQL = "SELECT " + ", ".join(_typed(c) for c in TRIP_COLUMNS) + f" FROM ({RAW_TEXT_SQL}) r"

# The typed raw rows with the file each came from.
RAW_TYPED_WITH_FILE_SQL = ("SELECT " + ", ".join(_typed(c) for c in TRIP_COLUMNS)
                           + f", source_file FROM ({RAW_TEXT_SQL}) r")
