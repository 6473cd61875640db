"""Splitting comma-separated text into fields with built-in string functions.

A field is either quoted (it starts with a double quote, runs to the
matching quote, may contain commas, and a doubled quote inside stands for
one quote) or plain (everything up to the next comma, spaces included).
Splitting runs as a Java regular expression inside the JVM, so no row
crosses into Python. The expressions are written as SQL text so that a
whole field rule is built with one call; use them with ``F.expr``.
"""

from __future__ import annotations

# One field and the separator after it: a quoted field, or any run of
# non-commas. Each match consumes its comma, so an empty leading field is
# not skipped; the last match may add one empty field at the end, beyond
# every named column. The quoted form never gives characters back, so fields
# of any length match without deep recursion.
FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*)(?:,|$)'

_SPLIT = "regexp_extract_all({line}, '{pattern}', 1)"
_UNQUOTE = (
    "nullif(CASE WHEN length({f}) >= 2 AND startswith({f}, '\"') AND endswith({f}, '\"') "
    "THEN replace(substring({f}, 2, length({f}) - 2), '\"\"', '\"') ELSE {f} END, '')"
)


def _sql_literal(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def split_fields_sql(line: str) -> str:
    return _SPLIT.format(line=line, pattern=_sql_literal(FIELD))


def unquote_sql(field: str) -> str:
    """SQL text: a quoted field's inner text with doubled quotes undone; plain fields unchanged; empty is NULL."""
    return _UNQUOTE.format(f=field)
