"""Lenient numeric reading of text and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def is_decimal_text(text: Column) -> Column:
    """True when trimmed text is a plain decimal number; null for null input."""
    return F.trim(text).rlike(DECIMAL_PATTERN)


def decimal_value(text: Column) -> Column:
    """Trimmed decimal text as a double, null for anything else."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def truncated_int(value: Column, is_text: bool = False) -> Column:
    """Value truncated toward zero to an int; text is read as a decimal first.

    Out-of-range values give null instead of failing under ANSI mode.
    """
    v = decimal_value(value) if is_text else value.cast("double")
    return v.try_cast("int")


def shortest_text(value: Column) -> Column:
    """A number as text: whole numbers without a fraction, others in shortest plain form.

    The shortest digits come from the double's own text; a scientific form
    such as '5.0E-4' is rewritten in plain decimals ('0.0005').
    """
    d = value.cast("double")
    whole = (d == F.floor(d)) & (F.abs(d) < 1e15)
    text = d.cast("string")
    plain = F.regexp_replace(F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", "")
    return (F.when(whole, d.cast("bigint").cast("string"))
            .when(text.contains("E"), plain)
            .otherwise(text))
