"""Sorting for small reports, and running totals over tables of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.workspace import materialize


def sort_into_single_partition(report: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort an aggregated report into a single partition so it can be written as one file.

    Unlike `orderBy`, this does not run the last stage twice to sample range bounds.
    """
    return report.repartition(1).sortWithinPartitions(*order_by)


def top_k(df: DataFrame, measure_col: str, tiebreak_col: str, k: int) -> DataFrame:
    """Return the top `k` rows by descending `measure_col`, then ascending `tiebreak_col`, with nulls last."""
    return df.orderBy(
        F.desc_nulls_last(measure_col), F.asc_nulls_last(tiebreak_col)
    ).limit(k)


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], measures: Mapping[str, Column]
) -> DataFrame:
    """Add each measure's inclusive running total as `<name>` and its grand total as `<name>_overall`.

    An unpartitioned window would sort the whole table in one task. Instead, the rows are range-partitioned and
    summed within each partition, so only one subtotal per partition passes through a single task.
    `order_by` must uniquely order the rows, and measures must not be null.
    """
    # Range bounds are nondeterministic, so materialize the partitioned rows before reading them twice.
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "range_id", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges").withColumns(dict(measures))

    offset_window = Window.orderBy("range_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    global_window = Window.orderBy("range_id").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy("range_id")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            "range_id",
            *[
                F.coalesce(F.sum(name).over(offset_window), F.lit(0)).alias(
                    f"{name}_before"
                )
                for name in measures
            ],
            *[
                F.sum(name).over(global_window).alias(f"{name}_overall")
                for name in measures
            ],
        )
    )

    partition_window = (
        Window.partitionBy("range_id")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums = partitioned.withColumns(
        {name: F.sum(name).over(partition_window) for name in measures}
    )
    # The offsets are safe to broadcast: one row per shuffle partition, regardless of table size.
    return partial_sums.join(F.broadcast(offsets), "range_id").select(
        *df.columns,
        *[(F.col(f"{name}_before") + F.col(name)).alias(name) for name in measures],
        *[f"{name}_overall" for name in measures],
    )
