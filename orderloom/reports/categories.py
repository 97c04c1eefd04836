"""Sales and reviews by product category.

Order lines are pre-aggregated per product before the catalogue join, so best-sellers do not skew it.
Rankings then run on one row per English category, so their input size is bounded by the translation table.

Set `repeated_keys` if the orders or catalogue may contain many duplicate rows. It affects query plans, not results.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.lifecycle import PURCHASED_AT, start_of_day, month_of
from orderloom.functions.money import ratio, total
from orderloom.operators.frames import with_copies
from orderloom.operators.ordering import sort_into_single_partition, top_k
from orderloom.operators.skew import detect_hot_keys_by_column, salted_join

REPORT_START_DATE = "2017-01-01"

# Maps each monthly report column to the LIKE pattern of the categories it sums.
MONTHLY_CATEGORY_PATTERNS = {
    "health_beauty": "health_%",
    "watches_gifts": "watches_%",
    "bed_bath_table": "bed_bath_table",
    "sports_leisure": "sports_leisure",
    "computer_accessories": "computer_%",
}


def product_totals(lines: DataFrame) -> DataFrame:
    """Compute `line_count` and `total_sales` (price excluding freight) per product."""
    return lines.groupBy("product_id").agg(
        F.count("*").alias("line_count"), total("price").alias("total_sales")
    )


def merge_totals(totals: DataFrame, key: str) -> DataFrame:
    """Sum `line_count` and `total_sales` by `key`."""
    return totals.groupBy(key).agg(
        F.sum("line_count").alias("line_count"),
        total("total_sales").alias("total_sales"),
    )


def _count_listings(catalogue: DataFrame, repeated_keys: bool) -> DataFrame:
    return with_copies(
        catalogue.select("product_id", "category"), "listings", repeated_keys
    )


def aggregate_by_category(
    product_totals_df: DataFrame, catalogue: DataFrame, repeated_keys: bool = False
) -> DataFrame:
    """Roll up `product_totals` by category. Products count once per catalogue row; unmatched products are dropped."""
    joined_df = product_totals_df.join(
        _count_listings(catalogue, repeated_keys), "product_id"
    )
    weighted_measures = {
        measure: F.col(measure) * F.col("listings")
        for measure in ("line_count", "total_sales")
    }
    return merge_totals(joined_df.withColumns(weighted_measures), "category")


def category_totals(
    lines: DataFrame, catalogue: DataFrame, repeated_keys: bool = False
) -> DataFrame:
    """Compute `line_count` and `total_sales` per category, regardless of order status."""
    return aggregate_by_category(product_totals(lines), catalogue, repeated_keys)


def rank_by_sales(totals: DataFrame) -> DataFrame:
    """Rank categories by sales. Ties share a rank and leave a gap."""
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("total_sales")))
    return totals.select("category", "total_sales", rank.cast("bigint").alias("rank"))


def top_categories_with_others(
    totals: DataFrame, leaders: int = 15, upper_case: bool = False
) -> DataFrame:
    """Return categories with rank <= `leaders`, then an 'Others' row with the remaining sales (null if there are none).

    The dashboard variant deduplicates identical rows. The analyst variant (`upper_case`) keeps them, because
    names that differ only in case are different categories.
    """
    is_top = F.col("rank") <= leaders
    top_rows = F.collect_list(
        F.when(
            is_top, F.struct("category", "total_sales", F.lit(False).alias("is_rest"))
        )
    )
    others_row = F.struct(
        F.lit("Others").alias("category"),
        total(F.when(~is_top, F.col("total_sales"))).alias("total_sales"),
        F.lit(True).alias("is_rest"),
    )
    report_df = (
        rank_by_sales(totals)
        .agg(F.concat(top_rows, F.array(others_row)).alias("rows"))
        .select(F.inline("rows"))
    )
    if upper_case:
        report_df = report_df.withColumn("category", F.upper("category"))
    else:
        report_df = report_df.groupBy("category", "total_sales").agg(
            F.max("is_rest").alias("is_rest")
        )
    return report_df.orderBy(
        "is_rest", F.desc_nulls_last("total_sales"), F.asc_nulls_last("category")
    ).drop("is_rest")


def get_top_categories(totals: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` categories by sales with their `position`. Ties are broken by name."""
    position = F.row_number().over(
        Window.orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_last("category"))
    )
    return top_k(totals, "total_sales", "category", k).select(
        position.alias("position"), "category"
    )


def _get_purchase_months(orders: DataFrame, since: str) -> DataFrame:
    return orders.filter(F.col(PURCHASED_AT) >= start_of_day(since)).select(
        "order_id", month_of(PURCHASED_AT).alias("year_month")
    )


def leaders_by_month(
    orders: DataFrame,
    lines: DataFrame,
    catalogue: DataFrame,
    totals: DataFrame,
    k: int = 5,
    since: str = REPORT_START_DATE,
    repeated_keys: bool = False,
) -> DataFrame:
    """Sum order line `total_price` per purchase month for each of the top `k` categories in `totals`.

    Lines are filtered to the products in those categories before they are joined to orders.
    """
    monthly_sales_df = aggregate_monthly_sales(
        orders,
        lines,
        get_top_category_listings(catalogue, totals, k, repeated_keys),
        since,
        repeated_keys,
    )
    return monthly_sales_df.select("category", "year_month", "total_sales")


def get_top_category_listings(
    catalogue: DataFrame, totals: DataFrame, k: int = 5, repeated_keys: bool = False
) -> DataFrame:
    """Return `product_id`, `category` and the `listings` count for products in the top `k` categories of `totals`."""
    top_categories_df = F.broadcast(top_k(totals, "total_sales", "category", k))
    return _count_listings(catalogue, repeated_keys).join(
        top_categories_df, "category", "left_semi"
    )


def aggregate_monthly_sales(
    orders: DataFrame,
    lines: DataFrame,
    listings_df: DataFrame,
    since: str,
    repeated_keys: bool,
) -> DataFrame:
    """Compute `total_sales`, `line_count` and `priced_lines` per category and month. Negative `listings` subtract."""
    purchase_months_df = _get_purchase_months(orders, since)
    hot_keys = detect_hot_keys_by_column(lines, ["product_id", "order_id"])
    sales_df = lines.select("order_id", "product_id", "total_price")
    matched_df = salted_join(
        sales_df, listings_df, "product_id", hot=hot_keys["product_id"]
    )
    weight = F.col("copies") * F.col("listings")
    return (
        salted_join(
            matched_df,
            with_copies(purchase_months_df, "copies", repeated_keys),
            "order_id",
            hot=hot_keys["order_id"],
        )
        .groupBy("category", "year_month")
        .agg(
            total(F.col("total_price") * weight).alias("total_sales"),
            F.sum(weight).alias("line_count"),
            F.sum(F.when(F.isnotnull("total_price"), weight)).alias("priced_lines"),
        )
    )


def top_categories_by_month_single_scan(
    orders: DataFrame,
    lines: DataFrame,
    catalogue: DataFrame,
    k: int = 5,
    since: str = REPORT_START_DATE,
) -> DataFrame:
    """Like `leaders_by_month`, but derive totals and monthly sales from one aggregate. Requires unique order IDs."""
    purchase_months_df = _get_purchase_months(orders, since)
    sum_exprs = [
        total("price").alias("price"),
        total("total_price").alias("total_price"),
    ]
    monthly_sales_df = (
        salted_join(
            lines.select("order_id", "product_id", "price", "total_price"),
            purchase_months_df,
            "order_id",
            "left",
        )
        .groupBy("product_id", "year_month")
        .agg(*sum_exprs)
        .join(catalogue, "product_id")
        .groupBy("category", "year_month")
        .agg(*sum_exprs)
    )
    position = F.dense_rank().over(
        Window.orderBy(F.desc_nulls_last("all_sales"), F.asc_nulls_last("category"))
    )
    return (
        monthly_sales_df.repartition(1)
        .withColumn("all_sales", F.sum("price").over(Window.partitionBy("category")))
        .withColumn("position", position)
        .filter(
            (F.col("position") <= k)
            & F.col("category").isNotNull()
            & F.col("year_month").isNotNull()
        )
        .select("category", "year_month", F.col("total_price").alias("total_sales"))
    )


def _pivot(
    monthly_sales_df: DataFrame, column_conditions: Mapping[str, Column]
) -> DataFrame:
    sum_exprs = [
        total(F.when(condition, F.col("total_sales")))
        for condition in column_conditions.values()
    ]
    pivoted_df = (
        monthly_sales_df.groupBy("year_month").agg(*sum_exprs)
        if sum_exprs
        else monthly_sales_df.select("year_month").distinct()
    )
    # Rename the columns last, since category names are arbitrary strings and may differ only in case.
    return sort_into_single_partition(pivoted_df, "year_month").toDF(
        "year_month", *column_conditions
    )


def pivot_by_pattern(
    monthly_sales_df: DataFrame,
    column_patterns: Mapping[str, str] = MONTHLY_CATEGORY_PATTERNS,
) -> DataFrame:
    """Pivot `leaders_by_month` to a row per month and a column per category pattern. Cells without sales are null."""
    return _pivot(
        monthly_sales_df,
        {
            name: F.col("category").like(pattern)
            for name, pattern in column_patterns.items()
        },
    )


def pivot_by_top_category(
    monthly_sales_df: DataFrame, totals: DataFrame, k: int = 5
) -> DataFrame:
    """Like `pivot_by_pattern`, but with a column per non-null category in the top `k`, by descending sales."""
    names = [
        row["category"] for row in top_k(totals, "total_sales", "category", k).collect()
    ]
    return _pivot(
        monthly_sales_df,
        {name: F.col("category") == name for name in names if name is not None},
    )


def top_categories_by_mean_price(
    lines: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` untranslated categories by mean price plus freight per order line."""
    line_total = F.col("price") + F.col("freight_value")
    product_totals_df = lines.groupBy("product_id").agg(
        F.sum(line_total).alias("charged"), F.count(line_total).alias("lines")
    )
    mean_prices_df = (
        product_totals_df.join(
            products.filter(F.col("product_category").isNotNull()), "product_id"
        )
        .groupBy("product_category")
        .agg(ratio(F.sum("charged"), F.sum("lines")).alias("avg_total_price"))
    )
    return top_k(mean_prices_df, "avg_total_price", "product_category", k)


def top_categories_by_review_count(
    reviews: DataFrame, lines: DataFrame, catalogue: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` categories by number of scored reviews. A review counts once for every line of its order."""
    order_reviews_df = reviews.groupBy("order_id").agg(
        F.count("review_score").alias("reviews")
    )
    category_reviews_df = (
        salted_join(
            lines.select("order_id", "product_id"), order_reviews_df, "order_id"
        )
        .groupBy("product_id")
        .agg(F.sum("reviews").alias("reviews"))
        .join(catalogue.filter(F.col("category").isNotNull()), "product_id")
        .groupBy("category")
        .agg(F.sum("reviews").alias("total_reviews"))
    )
    return top_k(category_reviews_df, "total_reviews", "category", k)
