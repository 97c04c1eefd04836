"""Exact monetary arithmetic. Amounts stay decimal from ingestion to reporting, so sums do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(38,2)"


def line_total() -> Column:
    """Compute an order line's `total_price` as price plus freight, multiplied by `order_item_id`.

    The multiplier is the line number, not a quantity; the monthly report is defined that way.
    """
    return ((F.col("price") + F.col("freight_value")) * F.col("order_item_id")).cast(
        "decimal(22,2)"
    )


def total(amount: Column | str) -> Column:
    """Return the exact sum, or null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def amount_or_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum, or 0 if there are no non-null values."""
    return amount_or_zero(F.sum(amount))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide amounts or counts without rounding, returning null if the denominator is 0.

    Whole cents convert to doubles losslessly, so equal ratios produce identical doubles and ties are preserved.
    """
    cents = [
        (value.cast("decimal(34,2)") * 100).cast("double")
        for value in (numerator, denominator)
    ]
    return F.try_divide(*cents)
