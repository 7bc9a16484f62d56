"""Hashed surrogate keys: lower-case hex SHA-256 of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(value: str | Column) -> Column:
    c = F.col(value) if isinstance(value, str) else value
    return F.sha2(c.cast("string"), 256)


def composite_key(*parts: str | Column) -> Column:
    """SHA-256 of the parts joined by '_'; null parts are skipped."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.sha2(F.concat_ws("_", *[c.cast("string") for c in cols]), 256)
