"""Cross-table audits. Each aggregates its inputs to one row per key before joining, to avoid skew from hot keys."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.lifecycle import (
    SHIPPED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    DELIVERED_AT,
    is_delivered,
    month_of,
)
from orderloom.functions.money import TOTAL_TYPE, sum_or_zero
from orderloom.functions.text import plain_spelling
from orderloom.operators.frames import union_all
from orderloom.reports.categories import product_totals
from orderloom.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Table,
)
from orderloom.sources.batches import parse_typed_records
from orderloom.sources.zones import Zone

# (child table, foreign key column, parent table)
FOREIGN_KEYS = (
    (ORDERS, "customer_id", CUSTOMERS),
    (ORDER_ITEMS, "order_id", ORDERS),
    (PAYMENTS, "order_id", ORDERS),
    (REVIEWS, "order_id", ORDERS),
    (ORDER_ITEMS, "product_id", PRODUCTS),
    (ORDER_ITEMS, "seller_id", SELLERS),
)

# Natural key of each fact table. The loads do not enforce uniqueness.
NATURAL_KEYS = {
    ORDERS: ["order_id"],
    ORDER_ITEMS: ["order_id", "order_item_id"],
    PAYMENTS: ["order_id", "payment_sequential"],
    REVIEWS: ["review_id", "order_id"],
}


def audit_orphan_keys(zone: Zone) -> DataFrame:
    """For each foreign key, count the rows where it is null or references a missing parent."""

    def audit_foreign_key(child: Table, column: str, parent: Table) -> DataFrame:
        parent_keys = (
            zone.read(parent).select(column).distinct().withColumn("known", F.lit(True))
        )
        is_orphan = F.col(column).isNotNull() & F.col("known").isNull()
        key_counts = (
            zone.read(child).groupBy(column).count().join(parent_keys, column, "left")
        )
        return key_counts.agg(
            F.lit(child.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col(column).isNull(), F.col("count"))).alias("null_rows"),
            F.sum(F.when(is_orphan, F.col("count"))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_values"),
        )

    return union_all(
        audit_foreign_key(*foreign_key) for foreign_key in FOREIGN_KEYS
    ).fillna(0)


def audit_stored_versions(zone: Zone) -> DataFrame:
    """For each insert-only fact table, count exact duplicate rows and natural keys with multiple versions."""

    def audit_table(table: Table, key_cols: list[str]) -> DataFrame:
        df = zone.read(table)
        version_counts = df.groupBy(*df.columns).count()
        key_stats = version_counts.groupBy(*key_cols).agg(
            F.count("*").alias("versions"), F.sum("count").alias("rows")
        )
        return key_stats.agg(
            F.lit(table.name).alias("table_name"),
            F.sum("rows").alias("row_count"),
            F.count("*").alias("key_count"),
            F.count_if(F.col("versions") > 1).alias("changed_keys"),
            F.sum(F.col("rows") - F.col("versions")).alias("repeated_rows"),
        )

    return union_all(
        audit_table(table, key_cols) for table, key_cols in NATURAL_KEYS.items()
    ).fillna(0)


def audit_translation_loss(
    lines: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Return totals for categories whose sales the reports drop (no translation) or overcount (several)."""
    category_totals = (
        products.join(product_totals(lines), "product_id", "left")
        .groupBy("product_category")
        .agg(
            F.count("*").alias("product_count"),
            F.sum("line_count").alias("line_count"),
            sum_or_zero("total_sales").alias("item_sales"),
        )
    )
    translations_by_category = translation.groupBy(
        F.col("product_category_name").alias("product_category")
    )
    return (
        category_totals.join(
            translations_by_category.agg(F.count("*").alias("translations")),
            "product_category",
            "left",
        )
        .fillna(0, ["translations", "line_count"])
        .filter(F.col("translations") != 1)
        .select(
            "product_category",
            "translations",
            "product_count",
            "line_count",
            "item_sales",
        )
    )


def reconcile_payments(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders whose payments do not match their line totals. Unioning the inputs avoids a full outer join."""
    entries = union_all(
        [
            lines.select(
                "order_id", F.lit(True).alias("is_line"), "price", "freight_value"
            ),
            payments.select("order_id", F.lit(False).alias("is_line"), "payment_value"),
        ]
    )
    billed = (sum_or_zero("price") + sum_or_zero("freight_value")).cast(TOTAL_TYPE)
    paid = sum_or_zero("payment_value")
    finding = (
        F.when(~F.bool_or("is_line"), "no_lines")
        .when(F.bool_and("is_line"), "no_payments")
        .when(paid > billed, "overpaid")
        .when(paid < billed, "underpaid")
    )
    amount_cols = [
        billed.alias("billed"),
        paid.alias("paid"),
        (paid - billed).cast(TOTAL_TYPE).alias("difference"),
    ]
    return (
        entries.groupBy("order_id")
        .agg(*amount_cols, finding.alias("finding"))
        .filter(F.col("finding").isNotNull())
    )


def profile_late_arrivals(orders: DataFrame, batch_records: DataFrame) -> DataFrame:
    """Count order records, distinct orders and first-seen orders per load date and purchase month."""
    order_arrivals = (
        parse_typed_records(batch_records, ORDERS)
        .filter(F.col("order_id").isNotNull())
        .groupBy(
            "order_id", "load_date", month_of(PURCHASED_AT).alias("purchase_month")
        )
        .count()
        .withColumn(
            "first_sent", F.min("load_date").over(Window.partitionBy("order_id"))
        )
        .join(orders.select("order_id", F.lit(True).alias("known")), "order_id", "left")
    )
    return order_arrivals.groupBy("load_date", "purchase_month").agg(
        F.sum("count").alias("record_count"),
        F.count("*").alias("order_count"),
        F.count_if(
            F.col("known").isNull() & (F.col("load_date") == F.col("first_sent"))
        ).alias("new_orders"),
    )


def audit_order_lifecycle(orders: DataFrame) -> DataFrame:
    """Count orders whose status or timestamps distort the delivery reports, by purchase month.

    Each month has one row per `finding` and affected `column_name`. An order can have multiple findings.
    """
    lifecycle_cols = [PURCHASED_AT, "order_approved_at", SHIPPED_AT, DELIVERED_AT]
    normalizes_to_delivered = plain_spelling("order_status").eqNullSafe("delivered")
    checks = {
        ("misspelt_delivered", "order_status"): normalizes_to_delivered
        & ~is_delivered(),
        ("received_but_not_delivered", "order_status"): ~normalizes_to_delivered
        & F.col(DELIVERED_AT).isNotNull(),
        **{
            ("missing_time", column): is_delivered() & F.col(column).isNull()
            for column in (*lifecycle_cols, ESTIMATED_DELIVERY_AT)
        },
        **{
            ("before_previous_step", column): F.col(column) < F.col(previous)
            for previous, column in pairwise(lifecycle_cols)
        },
    }
    findings = [
        F.struct(
            F.lit(finding).alias("finding"),
            F.lit(column).alias("column_name"),
            F.count_if(condition).alias("orders"),
        )
        for (finding, column), condition in checks.items()
    ]
    return (
        orders.groupBy(month_of(PURCHASED_AT).alias("year_month"))
        .agg(F.array(*findings).alias("findings"), F.count("*").alias("month_orders"))
        .select("year_month", F.inline("findings"), "month_orders")
        .filter(F.col("orders") > 0)
    )


def audit_city_spellings(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return order counts for city names that the city reports split (multiple spellings) or merge (multiple states).

    Spellings that differ only in case, whitespace or accents normalize to the same `plain_name`.
    """
    normalized_name_window = Window.partitionBy("plain_name")
    return (
        orders.groupBy("customer_id")
        .count()
        .join(customers.filter(F.col("customer_city").isNotNull()), "customer_id")
        .groupBy("customer_city", "customer_state")
        .agg(F.sum("count").alias("order_count"))
        .select(plain_spelling("customer_city").alias("plain_name"), "*")
        .withColumn(
            "is_split",
            F.min("customer_city").over(normalized_name_window)
            != F.max("customer_city").over(normalized_name_window),
        )
        .withColumn(
            "is_merged",
            F.count("customer_state").over(
                Window.partitionBy("plain_name", "customer_city")
            )
            > 1,
        )
        .filter(F.col("is_split") | F.col("is_merged"))
    )
