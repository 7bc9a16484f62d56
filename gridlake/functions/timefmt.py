"""Time parsing and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlake.config import KEY_TIME_FORMAT, TIME_FORMAT


#: Text in TIME_FORMAT with a numeric offset, which arithmetic reads alike and several times as fast.
PLAIN_TIME = (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
              r"[+-](0[0-9]|1[0-7]):[0-5][0-9]\z")


def _plain_time(text: Column) -> Column:
    """The instant of text that matches PLAIN_TIME; a day that doesn't exist gives null."""
    def number(position: int) -> Column:
        return F.substring(text, position, 2).try_cast("int")

    day = F.unix_date(F.substring(text, 1, 10).try_cast("date")).cast("long")
    offset = (number(21) * 60 + number(24)) * F.when(F.substring(text, 20, 1) == "-", -60).otherwise(60)
    return F.timestamp_seconds(day * 86400 + number(12) * 3600 + number(15) * 60 + number(18) - offset)


def parse_hour(text: str | Column, fmt: str = TIME_FORMAT) -> Column:
    """Read delivered time text as an instant; anything not in ``fmt`` gives null."""
    c = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_timestamp(c, F.lit(fmt))
    return F.when(c.rlike(PLAIN_TIME), _plain_time(c)).otherwise(parsed) if fmt == TIME_FORMAT else parsed


def key_text(ts: str | Column) -> Column:
    """The hour written as 'yyyy-MM-dd HH:mm:ss' in the session zone (UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, KEY_TIME_FORMAT)


def season(ts: str | Column) -> Column:
    """Meteorological-style season by month and day.

    winter 21 Dec - 20 Mar, spring 21 Mar - 20 Jun, summer 21 Jun - 20 Sep, else autumn.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    md = F.month(c) * 100 + F.dayofmonth(c)
    return (F.when((md >= 1221) | (md <= 320), "winter")
            .when(md <= 620, "spring")
            .when(md <= 920, "summer")
            .otherwise("autumn"))


def calendar_columns(ts: str = "time") -> dict[str, Column]:
    """Calendar parts of an hour: weekday 1 is Sunday, week is the ISO week of the year."""
    c = F.col(ts)
    return {
        "hour": F.hour(c),
        "day": F.dayofmonth(c),
        "week_day": F.dayofweek(c),
        "week_number_of_month": F.weekofyear(c),
        "month": F.month(c),
        "day_month_year": F.date_format(c, "d-M-yyyy"),
        "season": season(c),
        "year": F.year(c),
    }


def epoch_seconds(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(c)


def month_key(ts: str | Column) -> Column:
    """yyyymm as an integer, the partition key of time-partitioned tables."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.year(c) * 100 + F.month(c)
