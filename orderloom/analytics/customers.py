"""Customer analytics. Customers are identified by `customer_unique_id`, which can span several `customer_id` values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.lifecycle import PURCHASED_AT, day_of, month_of
from orderloom.functions.money import sum_or_zero
from orderloom.functions.sketches import id_sketch
from orderloom.operators.ordering import running_totals
from orderloom.operators.skew import salted_join
from orderloom.workspace import materialize


def get_customer_purchases(
    orders: DataFrame, customers: DataFrame, *order_columns: str
) -> DataFrame:
    """Return each order's purchase timestamp, `order_columns` and customer columns.

    Orders with a null purchase timestamp or no matching customer are dropped.
    """
    purchases = orders.filter(F.col(PURCHASED_AT).isNotNull()).select(
        "customer_id", PURCHASED_AT, *order_columns
    )
    return salted_join(purchases, customers, "customer_id")


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute active customers and retention per monthly cohort, 0, 1, 2, ... months after the first purchase."""
    # The set size is bounded by the number of calendar months, regardless of a customer's order count.
    active_months = F.collect_set(month_of(PURCHASED_AT)).alias("months")
    customer_months = (
        get_customer_purchases(orders, customers)
        .groupBy("customer_unique_id")
        .agg(active_months)
    )
    activity = customer_months.select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")
    )
    return (
        activity.groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_later"),
        )
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def compute_rfm(orders: DataFrame, customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per customer.

    Recency is the days from the customer's last purchase to the latest purchase overall. Spend sums line prices.
    """
    order_spend = lines.groupBy("order_id").agg(F.sum("price").alias("spend"))
    purchases = orders.filter(F.col(PURCHASED_AT).isNotNull()).join(
        order_spend, "order_id", "left"
    )
    purchases = purchases.withColumns(
        {"last_purchase": day_of(PURCHASED_AT), "order_count": F.lit(1)}
    )
    agg_exprs = [
        F.max("last_purchase").alias("last_purchase"),
        F.sum("order_count").alias("order_count"),
        sum_or_zero("spend").alias("spend"),
    ]
    partial_metrics = (
        purchases.groupBy("customer_id").agg(*agg_exprs).join(customers, "customer_id")
    )
    customer_metrics = materialize(
        partial_metrics.groupBy("customer_unique_id").agg(*agg_exprs), "people"
    )
    recency = F.datediff(
        customer_metrics.agg(F.max("last_purchase")).scalar(), "last_purchase"
    )
    return customer_metrics.select(
        "customer_unique_id", recency.alias("recency_days"), "order_count", "spend"
    )


def with_spend_quintile(rfm: DataFrame) -> DataFrame:
    """Add the exact `spend_quintile`, from 1 to 5. Ties get the same quintile.

    Only distinct spend values are ranked, and only each quintile's lower bound is attached to the customer rows.
    """
    cumulative_counts = running_totals(
        rfm.groupBy("spend").count(), ["spend"], {"people": F.col("count")}
    )
    quintile = F.expr("1 + 5 * (people - count) div people_overall")
    upper_quintiles = range(2, 6)
    lower_bounds = cumulative_counts.agg(
        F.array(
            *[F.min(F.when(quintile >= q, F.col("spend"))) for q in upper_quintiles]
        )
    ).scalar()
    candidate_quintiles = [
        F.when(F.col("spend") >= F.col("floors")[q - 2], q) for q in upper_quintiles
    ]
    spend_quintile = F.greatest(F.lit(1), *candidate_quintiles).alias("spend_quintile")
    return rfm.withColumn("floors", lower_bounds).select(*rfm.columns, spend_quintile)


def build_monthly_buyer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the exact `order_count` and a `buyers` HyperLogLog sketch (at most 16 KB) per state and month."""
    return (
        get_customer_purchases(orders, customers)
        .groupBy("customer_state", month_of(PURCHASED_AT).alias("year_month"))
        .agg(
            F.count("*").alias("order_count"),
            id_sketch("customer_unique_id").alias("buyers"),
        )
    )


def estimate_active_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct buyers per state using only `build_monthly_buyer_sketches` output."""
    cumulative_window = Window.partitionBy("customer_state").orderBy("year_month")
    return sketches.select(
        "customer_state",
        "year_month",
        "order_count",
        F.hll_sketch_estimate("buyers").alias("month_customers"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers").over(cumulative_window)).alias(
            "customers_to_date"
        ),
    )
