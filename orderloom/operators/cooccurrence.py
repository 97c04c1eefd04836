"""Exact co-occurrence counts for item pairs in two or more baskets, without enumerating all pairs of a large basket.

A basket of n items has n^2 / 2 pairs, nearly all of which occur nowhere else. Each item is therefore expanded
through whichever side has the lower degree (Chiba and Nishizeki, "Arboricity and subgraph listing algorithms", 1985):

- An item is an *anchor* if its basket is small, or no larger than the number of baskets containing the item.
  Anchors are paired with every other item in the basket.
- Otherwise it is *rare* in a large basket. Two rare items can co-occur in two baskets only if they are
  paired elsewhere or lie in the intersection of two large baskets. Only those candidate pairs are looked up.

Nothing is capped or dropped: the threshold only selects between two exact strategies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import detect_hot_keys, salted_join
from orderloom.operators.unseen import prefilter_by_keys
from orderloom.workspace import materialize

SMALL_BASKET_THRESHOLD = 128

_PAIR_COLUMNS = ["item_a", "baskets_a", "item_b", "baskets_b"]


def find_frequent_pairs(
    basket_items: DataFrame, size_threshold: int = SMALL_BASKET_THRESHOLD
) -> DataFrame:
    """Return the pairs `item_a < item_b` whose co-occurrence count, `shared`, is at least two.

    `baskets_a` and `baskets_b` are the per-item basket counts. `basket_items` must hold distinct `(basket, item)`
    rows and is scanned several times.
    """
    repeated_items = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") > 1)
    )
    items = _with_basket_size(
        salted_join(basket_items, repeated_items, "item"), basket_items
    )
    is_anchor = F.col("size") <= F.greatest(F.lit(size_threshold), F.col("baskets"))
    items = materialize(items.withColumn("anchor", is_anchor), "basket-members")

    counts = (
        _generate_anchor_pairs(items, size_threshold)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("shared"))
    )
    rare_items = items.filter(~F.col("anchor"))
    if not rare_items.isEmpty():
        counts = materialize(counts, "anchored-pairs")
        candidates = counts.select(*_PAIR_COLUMNS).unionByName(
            _generate_anchor_pairs(_find_basket_overlaps(rare_items), size_threshold)
        )
        rare_pairs = _find_rare_pair_occurrences(candidates, rare_items).withColumn(
            "shared", F.lit(1)
        )
        counts = (
            counts.unionByName(rare_pairs)
            .groupBy(*_PAIR_COLUMNS)
            .agg(F.sum("shared").alias("shared"))
        )
    return counts.filter(F.col("shared") > 1)


def _with_basket_size(items: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Add each basket's `size`, counted in `basket_items`, and drop single-item baskets."""
    sizes = (
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    return salted_join(
        items, sizes, "basket", hot=detect_hot_keys(basket_items, "basket")
    )


def _generate_anchor_pairs(items: DataFrame, block_size: int) -> DataFrame:
    """Return one row per basket and pair that includes an anchor.

    Large baskets are split into blocks, each with its own join key.
    """
    num_blocks = F.ceil(F.col("size") / block_size)
    item = F.struct("item", "baskets")
    all_block_ids = F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block")
    block_id = F.pmod(F.xxhash64("item"), num_blocks).alias("block")
    anchors = items.filter("anchor").select("basket", all_block_ids, item.alias("one"))
    partners = items.select("basket", block_id, item.alias("other"), "anchor")
    return (
        anchors.join(partners, ["basket", "block"])
        .filter(~F.col("anchor") | (F.col("one.item") < F.col("other.item")))
        .select(
            F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")
        )
        .select("a.*", "b.*")
        .toDF(*_PAIR_COLUMNS)
    )


def _find_basket_overlaps(rare_items: DataFrame) -> DataFrame:
    """Return item groups that together cover every pair whose items are both rare in two baskets.

    A group is usually the intersection of two baskets, so all of its pairs belong in the result. A basket with many
    near-duplicates would repeat the same pairs in each intersection, so its intersections are merged into one group.
    """
    other_baskets = rare_items.select("item", F.col("basket").alias("other_basket"))
    overlaps = materialize(
        rare_items.join(other_baskets, "item").filter(
            F.col("basket") < F.col("other_basket")
        ),
        "overlaps",
    )
    overlap_pair_counts = (
        overlaps.groupBy("basket", "other_basket")
        .count()
        .groupBy("basket")
        .agg(F.sum(F.pow("count", 2)).alias("pairs"))
    )
    subgroup_key = F.when(F.col("pairs") <= F.pow("size", 2), F.col("other_basket"))
    # A hash collision only adds candidates, which are counted exactly afterwards.
    groups = salted_join(overlaps, overlap_pair_counts, "basket").select(
        F.xxhash64("basket", subgroup_key).alias("basket"), "item", "baskets"
    )
    groups = materialize(groups.distinct(), "overlap-groups")
    return _with_basket_size(groups, groups).withColumn("anchor", F.lit(True))


def _find_rare_pair_occurrences(
    candidates: DataFrame, rare_items: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and basket in which both items are rare, joining on the less frequent item."""
    a_is_rarer = F.col("baskets_a") <= F.col("baskets_b")
    probes = candidates.withColumns(
        {
            "item": F.when(a_is_rarer, F.col("item_a")).otherwise(F.col("item_b")),
            "partner": F.when(a_is_rarer, F.col("item_b")).otherwise(F.col("item_a")),
        }
    )
    partners = rare_items.select("basket", F.col("item").alias("partner"))
    return (
        prefilter_by_keys(probes, partners.select("partner"))
        .join(partners.select("partner"), "partner", "left_semi")
        .distinct()
        .join(rare_items.select("basket", "item"), "item")
        .join(partners, ["basket", "partner"], "left_semi")
        .select(*_PAIR_COLUMNS)
    )
