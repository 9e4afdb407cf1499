"""Text rules shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def entity_code(code: Column | str) -> Column:
    """Business unit of a cost center: its code up to the first '-' (the whole code if none)."""
    c = F.col(code) if isinstance(code, str) else code
    return F.substring_index(c, "-", 1)


def in_date(as_of: Column, start: Column, end: Column) -> Column:
    """Business-date validity, inclusive at both ends; NULL ends are open."""
    return (start.isNull() | (start <= as_of)) & (end.isNull() | (end >= as_of))


def sha256_hex(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts joined by '|'."""
    return F.sha2(F.concat_ws("|", *parts), 256)


def ntz(value) -> Column:
    """A wall-clock timestamp literal (timestamp_ntz), independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
