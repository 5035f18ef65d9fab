"""Small shared column helpers: time buckets, UTC calendar values, rounded means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(value, divisor: int) -> Column:
    """Integer floor division of a BIGINT column by a positive constant, exact for negatives too."""
    v = as_col(value)
    return ((v - F.pmod(v, F.lit(divisor))) / F.lit(divisor)).cast("long")


def utc_date(epoch_seconds) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(floor_div(epoch_seconds, SECONDS_PER_DAY).cast("int"))


def hour_start(epoch_seconds) -> Column:
    """Epoch seconds truncated to the start of the UTC hour."""
    v = as_col(epoch_seconds)
    return v - F.pmod(v, F.lit(SECONDS_PER_HOUR))


def week_start(date_col) -> Column:
    """The Monday on or before a date."""
    return F.trunc(as_col(date_col), "week")


def delay_hours(click_ts="clickTs", visit_ts="visitTs") -> Column:
    """Signed fractional hours from click to visit, as a double."""
    return (as_col(visit_ts) - as_col(click_ts)) / F.lit(float(SECONDS_PER_HOUR))


def rounded_mean_hours(delay_seconds_sum, pairs) -> Column:
    """Mean delay in hours, rounded half up to two decimals only at the end.

    Computed from the exact integer sum of delay seconds S and the pair count n
    as floor((S + 18 n) / (36 n)) / 100, so the result does not depend on the
    order in which partial sums of doubles were added. Requires S >= 0.
    """
    s = as_col(delay_seconds_sum).cast("long")
    n = as_col(pairs).cast("long")
    numerator = s + n * F.lit(18)
    denominator = n * F.lit(36)
    # The difference is an exact multiple of the denominator, so the decimal
    # quotient is an exact integer even where a double would round.
    exact_multiple = (numerator - F.pmod(numerator, denominator)).cast("decimal(38,0)")
    quotient = (exact_multiple / denominator.cast("decimal(38,0)")).cast("long")
    return F.when(n > 0, quotient / F.lit(100.0))
