"""Helpers for processing Arrow batches in bounded-size chunks within Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Vectorized code uses tens of bytes of memory per byte of text, and runs fastest when that fits in the CPU cache.
SLICE_BYTES = 2**20

Built = TypeVar("Built")


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *inputs: Any
) -> Callable[[], Built]:
    """Return a getter that lazily computes `factory(*inputs)` and caches the result on each worker.

    Intended for objects much larger than their bounded `inputs`, since only the inputs are broadcast.
    Workers reuse a broadcast value across tasks, so the result is cached inside it.
    """
    broadcast = spark.sparkContext.broadcast({"inputs": inputs})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["inputs"])
        return cache["built"]

    return get_or_build


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split `sizes` into consecutive index ranges. A range's total size exceeds `limit` by at most its last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Iterate over `texts` in slices of about `limit` bytes, without splitting individual texts."""
    return (
        texts[start:stop]
        for start, stop in chunk_ranges(pc.binary_length(texts).to_numpy(), limit)
    )


def readable(text: Column | str) -> Column:
    """Sanitize text for Python code: replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, result_type: str
) -> Column:
    """Apply `func` to `readable(text)` in an Arrow UDF, one bounded-size slice at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter and projection that uses it.
    return F.arrow_udf(apply, result_type).asNondeterministic()(readable(text))


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of rows with equal `keys`. Keys must be numeric and non-null."""
    key_changes = [np.diff(batch[key].to_numpy()) != 0 for key in keys]
    return np.concatenate([[0], 1 + np.flatnonzero(np.any(key_changes, axis=0))])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `keys` so that no group spans multiple batches. Group sizes must be bounded."""
    pending_group = None
    for batch in batches:
        rows = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        last_group_start = find_group_starts(rows, keys)[-1]
        if last_group_start:
            yield rows[:last_group_start]
        pending_group = rows[last_group_start:]
    if pending_group:
        yield pending_group
