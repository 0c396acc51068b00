"""Typing of raw feed text with built-in, codegen-friendly expressions.

Malformed text becomes NULL instead of failing the job, so ANSI mode can stay
on for everything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

# A date is y-M-d with a four-digit year and one- or two-digit month and day,
# optionally followed by 'T' or a blank and a time of day.
DATE_TEXT = r"^(\d{4}-\d{1,2}-\d{1,2})(?:[T ](?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?)?\z"

# A decimal number: optional sign, digits with an optional point, optional exponent.
AMOUNT_TEXT = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def feed_date(c: str | Column) -> Column:
    """Feed text to DATE; anything that does not name a real day gives NULL."""
    text = _col(c)
    day = F.regexp_extract(text, DATE_TEXT, 1)
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(day, "yyyy-M-d"))


def feed_amount(c: str | Column) -> Column:
    """Feed text to DOUBLE after trimming blanks.

    Sign, decimal point and exponent are allowed and the text 'NaN' gives NaN;
    thousands separators, currency signs, 'n/a' and empty text give NULL.
    """
    text = F.trim(_col(c))
    return (
        F.when(text == F.lit("NaN"), F.lit(float("nan")))
        .when(text.rlike(AMOUNT_TEXT), text.try_cast("double"))
    )


def instant_order_key(c: str | Column, data_type: DataType) -> Column:
    """A BIGINT that orders timestamps exactly, independent of the session zone.

    Zone-less timestamps are decomposed into day and time-of-day fields, which
    do not depend on the session time zone; zoned ones use epoch microseconds.
    """
    ts = _col(c)
    if isinstance(data_type, TimestampType):
        return F.unix_micros(ts)
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        F.unix_date(F.to_date(ts)).cast("long") * F.lit(MICROS_PER_DAY)
        + F.hour(ts).cast("long") * F.lit(3_600_000_000)
        + F.minute(ts).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )
