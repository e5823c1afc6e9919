"""Economic measures. Undefined results are null, never an error, infinity or NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    greatest,
    isnan,
    least,
    lit,
    regr_count,
    signum,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from panelkit.functions.columns import ColumnOrName, as_column


def percent_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Compute the percentage change from ``base`` to ``value``."""
    return (try_divide(value, base) - 1.0) * 100.0


def deflate(value: ColumnOrName, deflator: ColumnOrName) -> Column:
    """Convert a nominal value to real terms by dividing by ``deflator``, without rebasing."""
    return try_divide(value, deflator)


def percent_to_fraction(percent: ColumnOrName) -> Column:
    """Convert a percentage to a fraction."""
    return as_column(percent) / 100.0


def _complete_pairs(x: ColumnOrName, y: ColumnOrName) -> tuple[Column, Column]:
    x, y = as_column(x), as_column(y)
    return when(y.isNotNull(), x), when(x.isNotNull(), y)


def _has_variance(values: Column) -> Column:
    # Merging partial aggregates can leave a constant column with a variance just above zero.
    return F.min(values) < F.max(values)


def pair_count(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate function: count the rows where both values are non-null."""
    return regr_count(y, x)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate function: return the Pearson correlation of non-null pairs; null if either is constant."""
    x, y = _complete_pairs(x, y)
    corr = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    clipped = when(F.abs(corr) > 1.0, signum(corr)).otherwise(corr)
    return when(_has_variance(x) & _has_variance(y) & ~isnan(corr), clipped)


def linear_fit(x: ColumnOrName, y: ColumnOrName) -> tuple[Column, Column]:
    """Aggregate function: return the slope and intercept of the least-squares regression of ``y`` on ``x``."""
    x, y = _complete_pairs(x, y)
    slope = when(_has_variance(x), try_divide(covar_pop(x, y), var_pop(x)))
    return slope, avg(y) - slope * avg(x)


def clip(value: ColumnOrName, limit: float) -> Column:
    """Clip the value to ``[-limit, limit]``, preserving nulls."""
    value = as_column(value)
    return when(value.isNotNull(), least(greatest(value, lit(-limit)), lit(limit)))
