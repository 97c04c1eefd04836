"""Item-to-item product recommendations based on co-purchases.

A product's score for a customer is its highest co-purchase probability with any product they have bought, falling back
to its share of all orders. To avoid a cross join of customers and products, each product has a ranked candidate list.
For a customer with n products, only the first n + k entries of any list can reach the top k, so this pruning is exact.

Most purchase histories are short. For these, the top entries of each list are joined as an array and merged in one row
per customer. Longer histories use a paginated join that can span many tasks. Both strategies give the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.analytics.baskets import basket_contents
from orderloom.analytics.customers import get_customer_purchases
from orderloom.operators.cooccurrence import find_frequent_pairs
from orderloom.operators.ordering import running_totals
from orderloom.operators.skew import (
    HotKeys,
    detect_hot_keys,
    detect_hot_keys_by_column,
    salted_join,
)
from orderloom.operators.unseen import prefilter_by_keys
from orderloom.session import shuffle_partitions
from orderloom.workspace import materialize, materialize_and_count

# Smoothing term added to a product's order count, so chance co-purchases of a rare product do not inflate scores.
PRIOR_ORDERS = 25
# Maximum order lines per customer for the array-merge strategy.
SHORT_HISTORY = 32

_BEST_SELLERS = "best-sellers"
_CO_PURCHASE_PREFIX = "with "
_PAGE_SIZE = 16
_LINES_PER_MERGE_TASK = 250_000


def purchase_history(
    orders: DataFrame, customers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return `(customer_unique_id, order_id, product_id)` for each line of `orders` with a non-null product."""
    customer_orders = get_customer_purchases(orders, customers, "order_id")
    purchases = salted_join(
        lines.select("order_id", "product_id").dropna(), customer_orders, "order_id"
    )
    return purchases.select("customer_unique_id", "order_id", "product_id")


def _co_purchase_list_key(product_col: str) -> Column:
    return F.concat(F.lit(_CO_PURCHASE_PREFIX), product_col).alias("list")


def _page_index(row_number_col: str) -> Column:
    return F.floor(F.col(row_number_col) / _PAGE_SIZE)


def _build_ranked_lists(history: DataFrame) -> DataFrame:
    """Build `(list, product_id, score)` entries with a global row `number`, ordered by list and descending score."""
    basket_items = basket_contents(history)
    directed_pairs = [
        F.struct(
            _co_purchase_list_key(f"item_{src}"),
            F.col(f"item_{dst}").alias("product_id"),
            (F.col("shared") / (F.col(f"baskets_{src}") + PRIOR_ORDERS)).alias("score"),
            F.col(f"baskets_{dst}").alias("count"),
        )
        for src, dst in ("ab", "ba")
    ]
    support = F.col("count") / (
        basket_items.agg(F.count_distinct("basket")).first()[0] or 1
    )
    # An entry scoring no higher than its product's support (share of all orders) is covered by the best-seller list.
    co_purchases = find_frequent_pairs(basket_items).select(
        F.inline(F.array(*directed_pairs))
    )
    co_purchases = co_purchases.filter(F.col("score") > support).drop("count")
    best_sellers = (
        basket_items.groupBy("item")
        .count()
        .select(F.lit(_BEST_SELLERS), "item", support)
    )
    entries = materialize(co_purchases.union(best_sellers), "entries")
    # A single list can span the whole catalogue, so number the entries globally instead of partitioning by list.
    numbered = running_totals(
        entries, ["list", F.desc("score"), "product_id"], {"number": F.lit(1)}
    )
    return materialize(numbered, "ranked-lists")


def _detect_hot_keys(purchases: DataFrame, row_count: int) -> tuple[HotKeys, HotKeys]:
    """The hot people and the hot lists, from one probe. A list is as hot as its product; all read the best-sellers."""
    join_keys = purchases.select(
        "customer_unique_id",
        _co_purchase_list_key("product_id"),
        F.lit(_BEST_SELLERS).alias("common_list"),
    )
    hot_keys = detect_hot_keys_by_column(join_keys, join_keys.columns, row_count)
    return hot_keys["customer_unique_id"], hot_keys["list"] | hot_keys["common_list"]


def recommend_products(
    history: DataFrame, k: int = 10, short_history: int = SHORT_HISTORY
) -> DataFrame:
    """Return each customer's top `k` products that only other customers have bought, ranked by `position`.

    `history` is the output of `purchase_history`.
    """
    customer_key = "customer_unique_id"
    history, line_count = materialize_and_count(history, "purchase-history")
    entries = _build_ranked_lists(history)
    purchases = history.select(customer_key, "product_id")
    is_paged = (F.col("count") > short_history) | F.isnull(customer_key)
    paged_customers, paged_count = materialize_and_count(
        purchases.groupBy(customer_key).count().filter(is_paged).select(customer_key),
        "people",
    )

    short_histories = purchases.dropna(subset=customer_key).join(
        paged_customers, customer_key, "left_anti"
    )
    hot_products = detect_hot_keys(purchases, "product_id", line_count)
    recommendations = _recommend_by_array_merge(
        short_histories, entries, k, short_history, line_count, hot_products
    )
    if not paged_count:
        return recommendations
    long_histories = prefilter_by_keys(
        purchases, paged_customers, paged_count
    ).distinct()
    long_histories = long_histories.join(
        paged_customers.toDF("paged"),
        F.col(customer_key).eqNullSafe(F.col("paged")),
        "left_semi",
    )
    return recommendations.unionByName(
        _recommend_by_pagination(long_histories, entries, k)
    )


def _recommend_by_array_merge(
    purchases: DataFrame,
    entries: DataFrame,
    k: int,
    max_products: int,
    line_count: int,
    hot_products: HotKeys,
) -> DataFrame:
    """The suggestions for people who own at most `most_owned` products. The best-sellers are never shuffled."""
    customer_key = "customer_unique_id"
    depth = F.col("depth")
    # Negate the score so that an ascending sort puts the best candidate first.
    candidate = F.struct((-F.col("score")).alias("sort_key"), "product_id")
    top_co_purchases = (
        entries.filter(F.col("list") != _BEST_SELLERS)
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("list").orderBy("number"))
        )
        .filter(F.col("place") <= max_products + k)
        .groupBy("list")
        .agg(F.sort_array(F.collect_list(candidate)).alias("head"))
        .select(
            F.substr("list", F.lit(len(_CO_PURCHASE_PREFIX) + 1)).alias("product_id"),
            "head",
        )
    )
    best_seller_rows = (
        entries.filter(F.col("list") == _BEST_SELLERS)
        .orderBy("number")
        .take(max_products + k)
    )
    sort_keys = F.lit([-row["score"] for row in best_seller_rows]).cast("array<double>")
    product_ids = F.lit([row["product_id"] for row in best_seller_rows])
    best_sellers = F.arrays_zip(sort_keys, product_ids).cast(
        "array<struct<sort_key: double, product_id: string>>"
    )

    customer_products = purchases.groupBy(customer_key).agg(
        F.collect_set("product_id").alias("owned")
    )
    list_lookups = customer_products.select(
        customer_key,
        (F.size("owned") + k).alias("depth"),
        F.explode("owned").alias("product_id"),
    )
    # The first `depth` best-sellers are enough to fill the top k, so lower-scoring candidates can be pruned.
    max_sort_key = F.coalesce(F.get(sort_keys, depth - 1), F.lit(0.0))
    candidates = F.filter(
        F.slice("head", 1, depth), lambda entry: entry["sort_key"] <= max_sort_key
    ).alias("offers")
    ranking = F.sort_array(
        F.concat("offers", F.slice(best_sellers, 1, F.size("owned") + k))
    )["product_id"]
    return (
        salted_join(list_lookups, top_co_purchases, "product_id", "left", hot_products)
        .select(customer_key, "product_id", candidates)
        # Repartition first: a partial aggregation before the shuffle would sort the wide rows in the join stage.
        .repartition(
            max(
                shuffle_partitions(purchases.sparkSession),
                line_count // _LINES_PER_MERGE_TASK,
            ),
            customer_key,
        )
        .groupBy(customer_key)
        .agg(
            F.collect_list("product_id").alias("owned"),
            F.flatten(F.collect_list("offers")).alias("offers"),
        )
        .select(
            customer_key, F.posexplode(F.slice(F.array_except(ranking, "owned"), 1, k))
        )
        .select(
            customer_key,
            (F.col("pos") + 1).alias("position"),
            F.col("col").alias("product_id"),
        )
    )


def _recommend_by_pagination(
    purchases: DataFrame, entries: DataFrame, k: int
) -> DataFrame:
    """Build recommendations for histories of any length. `purchases` must hold distinct customer-product pairs."""
    customer_key = "customer_unique_id"
    purchases, purchase_count = materialize_and_count(purchases, "owned")
    hot_customers, hot_lists = _detect_hot_keys(purchases, purchase_count)

    customer_depths = purchases.groupBy(customer_key).agg(
        (F.count("*") + k).alias("depth")
    )
    co_purchase_lookups = salted_join(
        purchases, customer_depths, customer_key, hot=hot_customers
    ).select(customer_key, "depth", _co_purchase_list_key("product_id"))
    list_lookups = co_purchase_lookups.unionByName(
        customer_depths.withColumn("list", F.lit(_BEST_SELLERS))
    )
    list_bounds = entries.groupBy("list").agg(
        F.min("number").alias("first"), F.max("number").alias("end")
    )
    first_pages = list_bounds.filter(F.col("list").isin(list(hot_lists))).select(
        "list", _page_index("first")
    )
    hot_pages = {
        page: hot_lists[name]
        for name, page in sorted(
            first_pages.collect(), key=lambda row: hot_lists[row[0]]
        )
    }
    # Pagination turns the range lookup of the first `depth` entries into an equi-join that skips the remaining pages.
    page_lookups = (
        salted_join(list_lookups, list_bounds, "list", hot=hot_lists)
        .withColumn("last", F.least(F.col("first") + F.col("depth") - 1, "end"))
        .select(
            customer_key,
            "first",
            "last",
            F.explode(F.sequence(_page_index("first"), _page_index("last"))).alias(
                "page"
            ),
        )
    )
    page_entries = salted_join(
        page_lookups,
        entries.withColumn("page", _page_index("number")),
        "page",
        hot=hot_pages,
    )
    candidates = page_entries.filter(
        F.col("number").between(F.col("first"), F.col("last"))
    ).select(customer_key, "product_id", "score")

    rank_window = Window.partitionBy(customer_key).orderBy(
        F.desc("score"), "product_id"
    )
    return (
        candidates.unionByName(purchases, allowMissingColumns=True)
        .groupBy(customer_key, "product_id")
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.isnull("score")).alias("is_owned"),
        )
        .filter(~F.col("is_owned"))
        .select(
            customer_key,
            F.row_number().over(rank_window).alias("position"),
            "product_id",
        )
        .filter(F.col("position") <= k)
    )
