"""Derived business columns of the curated layer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed exactly as a decimal so that totals do not depend on row order;
# the sum of such decimals has ten digits of headroom.
MONEY_TYPE = "decimal(28,6)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _as_datetime(value: str | dt.date | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def as_of_timestamp(value: str | dt.date | dt.datetime) -> Column:
    """The run time as a zone-less TIMESTAMP literal."""
    stamp = _as_datetime(value).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(stamp).cast("timestamp_ntz")


def as_of_date(value: str | dt.date | dt.datetime) -> Column:
    """The calendar date of the run time as a DATE literal."""
    return F.lit(_as_datetime(value).date().isoformat()).cast("date")


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Calendar days from start to end (time of day ignored); NULL in, NULL out."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("int")


def elapsed_years(start: str | Column, end: str | Column) -> Column:
    """Whole years as floor(days / 365.25); negative when end precedes start."""
    return F.floor(elapsed_days(start, end) / F.lit(365.25)).cast("int")


def full_name(first: str | Column, last: str | Column) -> Column:
    """First and last name joined by a blank; NULL parts skipped, all NULL gives ''."""
    return F.concat_ws(" ", _col(first), _col(last))


def full_address(*parts: str | Column) -> Column:
    """Address parts joined by ', '; NULL parts skipped, empty strings kept."""
    return F.concat_ws(", ", *[_col(p) for p in parts])


def exact_flag(c: str | Column, value: str) -> Column:
    """True on exact, case- and blank-sensitive equality; NULL stays NULL."""
    return _col(c) == F.lit(value)


def is_valid_amount(c: str | Column) -> Column:
    """An amount that is neither NULL nor NaN."""
    amount = _col(c)
    return amount.isNotNull() & ~F.isnan(amount)


def money_sum(c: str | Column) -> Column:
    """Sum of valid amounts as DOUBLE; NULL when there is none.

    Whole millionths are summed exactly. What an amount has beyond them, or
    all of one too large for the decimal, is summed as a double.
    """
    amount = _col(c)
    valid = F.when(is_valid_amount(amount), amount)
    exact = valid.try_cast(MONEY_TYPE)
    rest = valid - F.coalesce(exact.cast("double"), F.lit(0.0))
    return F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.sum(rest)


def money_mean(c: str | Column) -> Column:
    """money_sum divided by the number of valid amounts."""
    amount = _col(c)
    return money_sum(amount) / F.count(F.when(is_valid_amount(amount), F.lit(1)))


def text_is_blank(c: str | Column) -> Column:
    """NULL, or text that is empty once blanks are trimmed."""
    text = _col(c)
    return text.isNull() | (F.trim(text) == F.lit(""))
