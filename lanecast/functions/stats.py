"""Aggregates whose result must not depend on how the rows are partitioned."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_seconds(minutes_col: str) -> Column:
    """Return the exact sum, in seconds, of a column of durations in minutes."""
    return F.sum(F.rint(F.col(minutes_col) * 60).cast("bigint"))


def mean_minutes(sum_seconds: Column, count: Column) -> Column:
    """Return the mean of ``count`` durations totaling ``sum_seconds``, in minutes to one decimal.

    Decimal arithmetic rounds exact halves away from zero, which a floating-point mean sometimes
    gets wrong. The result is null if there are no durations.
    """
    return F.round(F.try_divide(sum_seconds.cast("decimal(20,0)"), count * 60), 1).cast(
        "double"
    )


def mean_duration(minutes_col: str) -> Column:
    """Return the mean of the non-null durations in a column; see :func:`mean_minutes`."""
    return mean_minutes(total_seconds(minutes_col), F.count(minutes_col))


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant.

    ``corr`` fails on a constant column in ANSI mode, and merging partial aggregates can give such
    a column a tiny non-zero variance, so constant columns are detected by comparing min and max.
    """
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
