"""Parse numbers and dates from dirty data. Invalid values become null, with or without ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
_DECIMAL_PATTERN = r"^[ +.-]*\d[-+.0123456789eE ]*\z"
_DATE_PATTERN = r"^ *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"


def finite(value: Column) -> Column:
    """Replace NaN and infinite doubles with null."""
    # Modulo infinity preserves finite numbers and turns the rest into NaN, so `value` is evaluated only once.
    return F.nanvl(value % math.inf, F.lit(None))


def to_number(text: Column) -> Column:
    """Parse a finite decimal in ASCII digits as a double, ignoring surrounding spaces. Return null if invalid."""
    # The cast validates the syntax, but also accepts tabs, "1.5f" and hexadecimal. It throws a costly
    # exception internally on invalid input, so the regex also filters out values with no digits, such as "-".
    return finite(F.when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double"))


def to_day(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date, ignoring surrounding spaces. Return null if invalid."""
    return F.when(text.rlike(_DATE_PATTERN), text).try_cast("date")


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def relative_change(value: Column, base: Column) -> Column:
    """Return ``(value - base) / base``, or null if the base is null or zero."""
    return F.try_divide(value - base, base)


def rounded_percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half to even at two decimals, or null if ``total`` is 0."""
    return F.rint(F.try_divide(part, total) * 100 * 100) / 100
