"""String helpers for blank values, labels and column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a name as a Spark identifier so that dots, hyphens and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def is_not_blank(value: Column | str) -> Column:
    """Return false for null, empty or space-only values. Tabs are non-blank. Never returns null."""
    value = as_column(value)
    return value.isNotNull() & (F.trim(value.cast("string")) != "")


def blank_reason(value: Column | str) -> Column:
    """Classify a blank value as `null`, `empty` or `spaces`. Return null if it is not blank."""
    text = as_column(value).cast("string")
    return (
        F.when(text.isNull(), "null")
        .when(text == "", "empty")
        .when(F.trim(text) == "", "spaces")
    )


def short_label(text: Column | str, length: int = 12) -> Column:
    """Truncate an id for use as a chart axis label."""
    return F.substring(text, 1, length)


def clean_name(name: str) -> str:
    """Normalize a column name: trim whitespace, lowercase, and replace spaces with underscores."""
    return name.strip().lower().replace(" ", "_")


def clean_name_of(name: Column) -> Column:
    """Apply the `clean_name` normalization to column values, such as CSV header fields."""
    stripped = F.regexp_replace(name, r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z", "")
    return F.translate(F.lower(stripped), " ", "_")
