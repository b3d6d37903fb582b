"""Aggregate and numeric helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as a decimal so totals do not depend on the order in which
# partitions are combined; six places keep every cent and fraction of one.
MONEY_SUM_TYPE = "decimal(38,6)"


def no_nan(c: Column) -> Column:
    """NaN becomes NULL, so it is skipped by aggregates and never compares true."""
    return F.when(~F.isnan(c), c)


def money_sum(c: Column) -> Column:
    """Order-independent sum of a double column; NULL when every value is NULL.

    Values are summed exactly as decimals; if a value or the total does not fit
    the decimal, the plain double sum is returned instead, so nothing is dropped.
    """
    exact = c.try_cast(MONEY_SUM_TYPE)
    fits = F.count(exact) == F.count(c)
    return F.coalesce(F.when(fits, F.try_sum(exact).cast("double")), F.sum(c))


def money_total(c: Column) -> Column:
    """Like :func:`money_sum`, but an empty or all-NULL sum is 0."""
    return F.coalesce(money_sum(c), F.lit(0.0))


def count_total(c: Column) -> Column:
    """Sum of an integer column where an empty sum is 0."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def round_half_even(c: Column, places: int) -> Column:
    """Round the binary value half to even: scale, round to the nearest integer, unscale."""
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def share(part: Column, whole: Column) -> Column:
    """part / whole as a double; NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def sell_through(tickets: Column, capacity: Column) -> Column:
    """Tickets over capacity, capped at 1.

    Capacity 0 gives 1.0, or NULL when the tickets add up to none; a NULL
    capacity gives NULL. There is no lower cap.
    """
    t = tickets.cast("double")
    return (
        F.when(capacity.isNull(), F.lit(None).cast("double"))
        .when(capacity == 0,
              F.when(t != 0, F.lit(1.0)))
        .otherwise(F.least(F.try_divide(t, capacity), F.lit(1.0)))
    )
