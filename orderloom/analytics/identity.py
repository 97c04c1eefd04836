"""Identity resolution for customer IDs linked by corrections, to avoid double counting customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.graphs import connected_components
from orderloom.operators.skew import salted_join
from orderloom.schema import CUSTOMERS
from orderloom.sources.batches import parse_typed_records
from orderloom.workspace import materialize


def resolve_identities(customers: DataFrame, batch_records: DataFrame) -> DataFrame:
    """Group the `customer_unique_id` values that share a `customer_id`, directly or transitively.

    Each value is linked only to the minimum value for its `customer_id`, which yields the same connected components
    as linking all pairs.
    """
    id_columns = ["customer_id", "customer_unique_id"]
    id_pairs = customers.select(*id_columns).unionByName(
        parse_typed_records(batch_records, CUSTOMERS).select(*id_columns)
    )
    valid_pairs = id_pairs.toDF("customer_id", "node").filter(
        (F.col("customer_id") != "") & (F.col("node") != "")
    )
    valid_pairs = materialize(valid_pairs, "sightings")
    reassigned_ids = (
        valid_pairs.groupBy("customer_id")
        .agg(F.min("node").alias("first"), F.max("node").alias("last"))
        .filter(F.col("first") != F.col("last"))
    )
    edges = (
        salted_join(valid_pairs, reassigned_ids, "customer_id")
        .select("first", "node")
        .toDF("a", "b")
    )
    return connected_components(valid_pairs.select("node"), edges).toDF(
        "customer_unique_id", "identity_id", "group_size"
    )
