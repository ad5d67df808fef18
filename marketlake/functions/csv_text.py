"""Column expressions for parsing RFC 4180 CSV text in the JVM.

Spark's CSV reader applies one column order to a whole directory and cannot distinguish missing
fields from empty ones. Each delivered file has its own header, and records with the wrong field
count must be detected, so the files are parsed with these expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.text import as_column

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z|\A{BYTE_ORDER_MARK}){_FIELD}(?:,{_FIELD})*+"
_CLOSED_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,\n]*+'


def has_unclosed_quote(lines: Column) -> Column:
    """Check whether newline-terminated text ends inside a quoted field.

    A quote opens a quoted field only as the field's first character. Elsewhere it is a literal.
    """
    return lines.contains('"') & ~lines.rlike(rf"\A(?:{_CLOSED_FIELD}[,\n])*+\z")


def first_record_length(lines: Column) -> Column:
    """Count characters up to and including the first unquoted newline. Null if there is none."""
    return F.length(
        F.regexp_substr(lines, F.lit(rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\n"))
    )


def header_record(text: Column | str) -> Column:
    """Return the first record, skipping empty lines and any BOM, or null if there is none."""
    return F.regexp_substr(text, F.lit(_RECORD))


def data_records(text: Column | str) -> Column:
    """Return the raw records after the header, without line terminators."""
    records = F.regexp_extract_all(text, F.lit(_RECORD), 0)
    return F.filter(records, lambda _, index: index > 0)


def data_record_count(text: Column | str) -> Column:
    """Count the records after the header. Return 0 for empty or null text."""
    return F.greatest(F.regexp_count(text, F.lit(_RECORD)) - 1, F.lit(0)).cast("bigint")


def fields_of(record: Column | str) -> Column:
    """Split a record into unquoted fields, preserving whitespace."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), as_column(record)), F.lit(f",({_FIELD})")
    )
    return F.transform(raw_fields, _unquote)


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
