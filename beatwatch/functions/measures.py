"""Rates and correlations that return null instead of raising when undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatwatch.functions.fields import as_column


def percentage(part: Column | str, total: Column | str) -> Column:
    """Compute `part / total * 100` in doubles. Dividing first matters: 23/160 rounds to 14.37."""
    return F.try_divide(part, total) * 100


def arrest_rate(
    arrests: Column | str = "total_arrests", crimes: Column | str = "total_crimes"
) -> Column:
    """Compute the arrest percentage used in reports, rounded half-up to two decimal places."""
    return F.round(percentage(arrests, crimes), 2)


def to_wide_decimal(count: Column | str) -> Column:
    """Cast a count to a wide decimal so that products of counts neither round nor overflow."""
    return as_column(count).cast("decimal(19,0)")


def pearson(x: str, y: str) -> Column:
    """Return a Pearson correlation aggregate over non-null pairs, rounded to four decimal places.

    The result is null if either column is constant. This is checked with min and max, because
    floating-point error can give a constant column a tiny non-zero variance.
    """
    non_null_filter = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    both_vary = " AND ".join(
        f"min({name}) {non_null_filter} < max({name}) {non_null_filter}"
        for name in (x, y)
    )
    coefficient = (
        f"try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))"
    )
    return F.expr(f"if({both_vary}, round({coefficient}, 4), NULL)")
