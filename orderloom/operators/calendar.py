"""Gap filling for sparse time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    series: DataFrame,
    period_col: str,
    unit: str,
    measure_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Fill each series with a row for every 'day' or 'month' between the global minimum and maximum `period_col`.

    Added rows have a null `measure_col`. The input must be aggregated to one row per period for a few series, so its
    size is bounded by the date range. Each row is exploded over the gap after it, which avoids a calendar table join.
    """
    period = F.col(period_col)
    step = F.expr(f"INTERVAL 1 {unit}")
    series_window = Window.partitionBy(*by).orderBy(period_col)
    global_window = Window.partitionBy()
    start = F.when(
        F.lag(period).over(series_window).isNull(), F.min(period).over(global_window)
    ).otherwise(period)
    end = F.coalesce(
        F.lead(period).over(series_window) - step, F.max(period).over(global_window)
    )
    exploded = series.withColumn("span", F.sequence(start, end, step)).withColumn(
        "covered", F.explode("span")
    )
    value = F.when(F.col("covered") == period, F.col(measure_col))
    return exploded.select(
        *by, F.col("covered").alias(period_col), value.alias(measure_col)
    )
