"""Column expressions for parsing and classifying object store keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.text import as_column


def is_data_file(key: Column | str, size_bytes: Column | str) -> Column:
    """Return false for empty files, directory markers and hidden paths (`_` or `.` prefix)."""
    return (as_column(size_bytes) > 0) & ~as_column(key).endswith("/") & ~is_hidden(key)


def is_hidden(key: Column | str) -> Column:
    """Check whether any key segment starts with `_` or `.`, as in markers and temporary uploads."""
    absolute_path = F.concat(F.lit("/"), key)
    return absolute_path.contains("/_") | absolute_path.contains("/.")


def folder_at(key: Column | str, depth: int) -> Column:
    """Return the directory name at zero-based `depth`, or null if the key is not that deep."""
    segments = F.split(key, "/", depth + 2)
    return F.when(F.size(segments) == depth + 2, F.get(segments, depth))


def decode_uri(uri: Column | str) -> Column:
    """Percent-decode a path from Spark's file metadata, preserving literal `+` characters."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
