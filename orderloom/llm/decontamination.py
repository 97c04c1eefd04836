"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Every
n-gram of `window` words in a question or answer is a pattern, and a shorter passage is a single pattern. One automaton
holds all patterns and scans each document once, so scan time does not depend on the number of patterns.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    map_texts,
    lengths_to_offsets,
    cache_per_worker,
    readable,
)
from orderloom.llm.staging import stage
from orderloom.operators.frames import union_all

WINDOW_WORDS = 10
# An automaton uses up to about 500 bytes of memory per byte of benchmark text, in every Python worker.
AUTOMATON_TEXT_BYTES = 2**19

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS_TYPE = (
    f"array<struct<{', '.join(f'`{name}`: bigint' for name in _SPAN_FIELDS)}>>"
)
_MATCH_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "items": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64()))),
    }
)


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _to_automaton_string(words: Sequence[bytes]) -> str:
    """Join words into a string with one character per byte, padded with spaces so that only whole words match."""
    return f" {b' '.join(words).decode('latin-1')} "


def build_automaton(
    passages: Iterable[tuple[str | None, str]], window: int
) -> ahocorasick.Automaton:
    """Build an automaton from (item id, text) pairs. Each pattern maps to its word count and item ids."""
    item_ids_by_pattern = defaultdict(set)
    for item_id, text in passages:
        words = _split_words(text.encode())
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_pattern[
                _to_automaton_string(words[start : start + window])
            ].add(item_id)
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in item_ids_by_pattern.items():
        automaton.add_word(pattern, (pattern.count(" ") - 1, tuple(item_ids - {None})))
    automaton.make_automaton()
    return automaton


def _scan(automaton: ahocorasick.Automaton, text: bytes) -> dict:
    """Return a document's word count, matched item ids, and matched word spans with offsets into the original text."""
    words = _split_words(text)
    matches = (
        list(automaton.iter(_to_automaton_string(words))) if len(automaton) else []
    )
    if not matches:
        return {"n_words": len(words), "items": [], "spans": []}

    end_offsets, payloads = zip(*matches)
    ends = np.searchsorted(
        lengths_to_offsets([len(word) + 1 for word in words]), end_offsets
    )
    starts = ends - [length for length, _ in payloads]
    is_matched = (
        np.cumsum(
            np.bincount(starts, minlength=len(words) + 1)
            - np.bincount(ends, minlength=len(words) + 1)
        )
        > 0
    )
    word_ranges = (
        np.flatnonzero(np.diff(is_matched, prepend=False)).reshape(-1, 2).tolist()
    )
    char_spans = [word.span() for word in _WORD_PATTERN.finditer(text.decode())]
    return {
        "n_words": len(words),
        "items": sorted(
            {item_id for _, item_ids in set(payloads) for item_id in item_ids}
        ),
        "spans": [
            (first, end, char_spans[first][0], char_spans[end - 1][1])
            for first, end in word_ranges
        ],
    }


def _iter_match_columns(
    benchmark: DataFrame, fields: Sequence[str], window: int, shard_bytes: int
) -> Iterator[Column]:
    """Iterate over columns of matches in `text`, with one automaton per benchmark shard of about `shard_bytes`."""
    passage_col = F.explode(F.array(*map(readable, fields))).alias("passage")
    passages = benchmark.select(F.col("item_id").cast("string"), passage_col)
    num_shards = max(
        1,
        math.ceil(
            (passages.agg(F.sum(F.octet_length("passage"))).first()[0] or 0)
            / shard_bytes
        ),
    )

    def build_match_column(shard: int) -> Column:
        shard_passages = passages.filter(
            F.pmod(F.xxhash64("item_id", "passage"), F.lit(num_shards)) == shard
        )
        get_automaton = cache_per_worker(
            benchmark.sparkSession,
            build_automaton,
            shard_passages.distinct().collect(),
            window,
        )

        def scan_batch(texts: pa.Array) -> pa.Array:
            encoded = texts.cast(pa.large_binary()).to_pylist()
            return pa.array(
                [_scan(get_automaton(), text) for text in encoded], _MATCH_TYPE
            )

        return map_texts(
            scan_batch,
            "text",
            f"struct<n_words: bigint, items: array<string>, spans: {_SPANS_TYPE}>",
        )

    return map(build_match_column, range(num_shards))


def _merge_overlapping_spans(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end_word", span["end_word"]).withField(
            "end", span["end"]
        )
        preceding = F.slice(acc, 1, F.size(acc) - 1)
        return (
            F.when(span["end_word"] <= last["end_word"], acc)
            .when(
                span["first_word"] <= last["end_word"],
                F.array_append(preceding, extended),
            )
            .otherwise(F.array_append(acc, span))
        )

    return F.aggregate(F.array_sort(spans), F.array().cast(_SPANS_TYPE), merge_span)


def _merge_matches(docs: DataFrame, match_cols: Sequence[Column]) -> DataFrame:
    """Merge per-shard matches into the result a single automaton would give.

    Duplicate rows are counted and collapsed for the merge, then restored.
    """
    scans = union_all(
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("digest"),
            F.lit(shard).alias("part"),
            match_col.alias("found"),
        )
        for shard, match_col in enumerate(match_cols)
    )
    deduplicated = scans.groupBy("doc_id", "digest", "part").agg(
        F.first("found").alias("found"), F.count("*").alias("rows")
    )
    merged = deduplicated.groupBy("doc_id", "digest", "rows").agg(
        F.max("found.n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("found.items")))).alias(
            "items"
        ),
        _merge_overlapping_spans(F.flatten(F.collect_list("found.spans"))).alias(
            "spans"
        ),
    )
    return merged.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return the benchmark matches for each row of `docs`: `doc_id`, `n_words`, `n_hit`, `items` and `spans`.

    `benchmark` has `item_id` and the text columns named in `fields`, such as a question and an answer. `n_hit` counts
    the words covered by a pattern match. `items` lists the ids of the matched benchmark items, sorted as strings.
    `spans` are the maximal runs of matched words, given as word indices [`first_word`, `end_word`) and as code point
    offsets [`start`, `end`) into the original text.

    Null texts in either input have no words. An item with a null id still matches but is not listed in `items`.
    Duplicate rows and null ids in `docs` are preserved, other columns are ignored, and an empty benchmark matches
    nothing.

    Up to `automaton_text_bytes` of benchmark text needs one automaton, one scan and no shuffle. A larger benchmark
    is sharded, with one scan per shard, and gives the same result.
    """
    match_cols = list(
        _iter_match_columns(benchmark, fields, window, automaton_text_bytes)
    )
    if len(match_cols) == 1:
        matches = docs.select("doc_id", match_cols[0].alias("found")).select(
            "doc_id", "found.*"
        )
    else:
        matches = _merge_matches(docs, match_cols)
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return matches.select("doc_id", "n_words", n_hit.alias("n_hit"), "items", "spans")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return the rows of `docs` in which `find_contamination` finds no match, preserving all columns."""
    for shard, match_col in enumerate(
        _iter_match_columns(benchmark, fields, window, automaton_text_bytes)
    ):
        # Stage the remaining rows between shards so that an executor does not hold all automata in memory at once.
        remaining = stage(docs).rows if shard else docs
        docs = remaining.filter(F.size(match_col["spans"]) == 0)
    return docs
