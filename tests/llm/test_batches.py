from __future__ import annotations

import os
import uuid

import pyarrow as pa

from orderloom.llm.batches import map_texts, cache_per_worker


def test_cached_value_is_built_once_per_worker_and_never_on_driver(spark):
    get_value = cache_per_worker(
        spark, lambda word: f"{word} {os.getpid()} {uuid.uuid4()}", "made"
    )
    df = spark.range(64, numPartitions=32).selectExpr("string(id) AS text")
    rows = (
        df.select(
            map_texts(
                lambda batch: pa.array([get_value()] * len(batch)), "text", "string"
            )
        )
        .distinct()
        .collect()
    )
    words, pids, _ = zip(*[row[0].split() for row in rows])
    assert (
        set(words) == {"made"}
        and len(set(pids)) == len(rows)
        and str(os.getpid()) not in pids
    )
