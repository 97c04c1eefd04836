"""Fixed-size, mergeable sketches for approximate aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_sketch(column: str, precision: int = 14) -> Column:
    """Build a HyperLogLog sketch of non-null IDs, with a relative standard error of about 1.04 / sqrt(2^precision)."""
    # Prefix every ID because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.concat(F.lit("#"), column), precision)
