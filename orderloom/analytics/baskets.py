"""Market basket analysis. A basket is an order's distinct products, regardless of order size or status."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.analytics.sales import with_category
from orderloom.operators.cooccurrence import find_frequent_pairs
from orderloom.operators.graphs import connected_components, page_rank
from orderloom.workspace import materialize, materialize_and_count


def basket_contents(lines: DataFrame) -> DataFrame:
    """Return the distinct order and product pairs as `(basket, item)` rows."""
    basket_items = (
        lines.filter(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .toDF("basket", "item")
    )
    return materialize(basket_items.distinct(), "baskets")


def find_product_pairs(lines: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two orders. A `lift` of 1 indicates independence."""
    basket_items = basket_contents(lines)
    basket_count = basket_items.agg(F.count_distinct("basket")).scalar()
    lift_denominator = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return find_frequent_pairs(basket_items).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("shared").alias("shared_orders"),
        (F.col("shared").cast("double") * basket_count / lift_denominator).alias(
            "lift"
        ),
    )


def group_product_families(
    lines: DataFrame, inverse_min_confidence: int = 10
) -> DataFrame:
    """Group products into connected components of strongly associated pairs.

    A pair must co-occur in at least two orders, and in at least 1 / `inverse_min_confidence` of each product's orders.
    """
    basket_items = basket_contents(lines)
    edges = find_frequent_pairs(basket_items).filter(
        F.col("shared") * inverse_min_confidence >= F.greatest("baskets_a", "baskets_b")
    )
    nodes = basket_items.select(F.col("item").alias("node"))
    components = connected_components(
        nodes, edges.select("item_a", "item_b").toDF("a", "b")
    )
    return components.toDF("product_id", "family_id", "family_size")


def compute_product_pagerank(lines: DataFrame) -> DataFrame:
    """Compute each product's PageRank in the graph of pairs that co-occur in at least two orders."""
    edges = (
        find_frequent_pairs(basket_contents(lines))
        .select("item_a", "item_b", "shared")
        .toDF("a", "b", "weight")
    )
    return page_rank(edges).withColumnRenamed("node", "product_id")


def find_frequent_category_sets(
    lines: DataFrame,
    products: DataFrame,
    min_orders: int = 5,
    min_support: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Find itemsets of untranslated categories, of any size, that meet both `min_orders` and `min_support`."""
    order_categories = (
        with_category(lines.select("order_id", "product_id"), products).groupBy(
            "order_id"
        )
        # The set size is bounded by the number of categories, regardless of an order's line count.
        .agg(F.collect_set("product_category").alias("items"))
    )
    baskets, basket_count = materialize_and_count(
        order_categories.select("items"), "category-baskets"
    )
    min_count = max(min_orders, math.ceil(min_support * basket_count))
    # FP-Growth uses ceil(support * count), so subtracting 0.5 yields `min_count` despite floating-point error.
    support = (min_count - 0.5) / max(basket_count, min_count)
    itemsets = (
        FPGrowth(minSupport=support)
        .fit(baskets.filter(F.lit(basket_count >= min_count)))
        .freqItemsets
    )
    return itemsets.select(
        F.array_join(F.sort_array("items"), "|").alias("categories"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("order_count"),
        F.try_divide("freq", F.lit(basket_count)).alias("support"),
    )
