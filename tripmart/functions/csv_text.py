"""Splitting one delivered CSV line held as text, without reading files.

Used to check and profile lines before (or instead of) a file scan. Commas
inside '"' quotes do not split, and the quotes around a field are removed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma, then one field: a quoted run, in which a doubled quote stands for one
# quote and commas don't split, or a run without commas. With a comma put before
# the line, every field has its own and no match is empty.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def strip_line_end(line) -> Column:
    """The line without a line-ending carriage return."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(line, "\r$", "")


def csv_fields(line) -> Column:
    """ARRAY<STRING> of the line's fields, quotes removed; an empty field is ''."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), strip_line_end(line)), F.lit(_FIELD), 1)
    return F.transform(raw, lambda f: F.when(f.rlike('(?s)^".*"$'), F.replace(
        F.regexp_replace(f, '(?s)^"(.*)"$', "$1"), F.lit('""'), F.lit('"'))).otherwise(f))
