"""Order status and date expressions. Timestamps are timezone-naive, so the session time zone has no effect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_timestamp"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"


def is_delivered() -> Column:
    """Check whether the status is exactly 'delivered' (case-sensitive, without trimming whitespace)."""
    return F.col("order_status") == "delivered"


def day_of(timestamp_column: str) -> Column:
    return F.col(timestamp_column).cast("date")


def month_of(timestamp_column: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(day_of(timestamp_column), "month")


def days_between(start: str, end: str) -> Column:
    """Return the signed number of calendar days from `start` to `end`, ignoring the time of day."""
    return F.datediff(day_of(end), day_of(start))


def start_of_day(iso_date: str) -> Column:
    """Return midnight on an ISO date. Comparing it with an uncast timestamp column allows predicate pushdown."""
    return F.lit(iso_date).cast("timestamp_ntz")
