"""Statistics for the monthly partitions of the orders table. `PlainTable.compact` handles small-file compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.lifecycle import PURCHASED_AT, month_of


def summarize_monthly_partitions(orders: DataFrame) -> DataFrame:
    """Return the row count, order count, purchase time range and file count for each month.

    `orders` must be read directly from its data files for `input_file_name` to work.
    """
    return (
        orders.withColumn("file", F.input_file_name())
        .groupBy(month_of(PURCHASED_AT).alias("year_month"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.min(PURCHASED_AT).alias("first_purchase"),
            F.max(PURCHASED_AT).alias("last_purchase"),
            F.count_distinct("file").cast("int").alias("file_count"),
        )
    )
