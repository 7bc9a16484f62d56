"""Schema contracts of the raw feeds: exact layouts, prefix layouts and name cleaning."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from gridlake.config import GENERATION_PREFIX, GRID_REQUIRED, WEATHER_COLUMNS


class SchemaError(ValueError):
    """A feed does not have the columns its contract requires."""


@dataclass
class SchemaCheck:
    valid: bool
    missing: list[str] = field(default_factory=list)
    extra: list[str] = field(default_factory=list)


def exact_layout(columns: list[str], expected: list[str] = WEATHER_COLUMNS) -> SchemaCheck:
    """Exactly ``expected``, in that order."""
    missing = sorted(set(expected) - set(columns))
    extra = sorted(set(columns) - set(expected))
    return SchemaCheck(list(columns) == list(expected), missing, extra)


def prefix_layout(columns: list[str], required: list[str] = GRID_REQUIRED,
                  prefix: str = GENERATION_PREFIX) -> SchemaCheck:
    """All ``required`` names, at least one ``prefix`` name and nothing else, in any order."""
    missing = sorted(set(required) - set(columns))
    extra = sorted({c for c in columns if c not in required and not c.startswith(prefix)})
    has_prefix = any(c.startswith(prefix) for c in columns)
    return SchemaCheck(not missing and not extra and has_prefix, missing, extra)


def require(check: SchemaCheck, what: str) -> None:
    if not check.valid:
        raise SchemaError(f"{what}: missing={check.missing} extra={check.extra}")


_DROPPED_CHARS = re.compile(r"[(){};,=\t\n]")


def sanitized_name(name: str) -> str:
    """Space becomes '_'; ( ) { } ; , = tab and newline are removed; all else is kept."""
    return _DROPPED_CHARS.sub("", name.replace(" ", "_"))


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its sanitized name, refusing names that collide."""
    names = [sanitized_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise SchemaError(f"columns {seen[new]!r} and {old!r} both sanitize to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def select_by_prefix(columns: list[str], prefix: str, exclude: tuple[str, ...] = ()) -> list[str]:
    return [c for c in columns if c.startswith(prefix) and c not in exclude]
