from __future__ import annotations

import random
import re

import pytest

from orderloom.equivalent_sql import load_sql
from orderloom.llm import queries
from orderloom.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import run_corpus_sql, prose, table, with_conflicting_columns
from tests.support import assert_same_rows

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(text: str, items: list[tuple], ngram_size: int) -> tuple:
    def tokenize(text: str) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text),
        )

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        width = min(ngram_size, len(item_words))
        ngrams = [
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
            if width
        ]
        for start in (
            start
            for start in range(len(words))
            if words[start : start + width] in ngrams
        ):
            hit_positions.update(range(start, start + width))
            matched_ids.add(str(item_id))
    return len(words), len(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize("automaton_text_bytes", [10_000, 150])
def test_overlapping_matches_equal_brute_force(spark, automaton_text_bytes):
    rng = random.Random(0)

    def random_text(length: int) -> str:
        return "".join(
            rng.choice(["a", "A", "ab", "É", "é", "1\xa0"]) + rng.choice(" _\n,")
            for _ in range(length)
        )

    items = [(n, random_text(rng.randrange(3, 12))) for n in range(14)]
    docs = [(n, random_text(n)) for n in range(80)]
    args = (
        table(spark, docs),
        table(spark, items, ITEM_SCHEMA),
        ["text"],
        4,
        automaton_text_bytes,
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, 4)) for doc_id, text in docs
    ]
    assert_same_rows(find_contamination(*args).drop("spans"), expected)
    assert_same_rows(
        drop_contaminated(*args),
        [doc for doc, overlap in zip(docs, expected) if not overlap[2]],
    )


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 Quiz:  WHAT is—it, really?? Nobody knows. (Forty-two!) Forty-twofold."
    items_df = table(
        spark,
        [("q1", "what is—it really", "forty two")],
        "item_id string, question string, answer string",
    )
    (row,) = find_contamination(
        table(spark, [(1, text)]), items_df, ["question", "answer"]
    ).collect()
    assert [text[span["start"] : span["end"]] for span in row["spans"]] == [
        "WHAT is—it, really",
        "Forty-two",
    ]


def test_handles_edge_case_rows(spark):
    items_df = table(
        spark,
        [(1, None), (2, "?!"), (9, "key"), (10, "key"), (10, "key"), (None, "lock")],
        ITEM_SCHEMA,
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "lock"),
        (3, "a key"),
        (3, "a key"),
        (4, f"{prose(0, 300_000)} key"),
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    expected_matches = [(3, 2, 1, ["10", "9"])] * 2 + [(4, 300_001, 1, ["10", "9"])]
    result = find_contamination(docs_df, items_df).drop("spans")
    assert_same_rows(
        result, [(1, 0, 0, []), (2, 0, 0, []), (None, 1, 1, []), *expected_matches]
    )
    assert_same_rows(
        drop_contaminated(docs_df, items_df).select("doc_id", "`a.b`"),
        [(1, "mine"), (2, "mine")],
    )
    assert drop_contaminated(docs_df, table(spark, [], ITEM_SCHEMA)).count() == len(
        rows
    )
    assert find_contamination(table(spark, []), items_df).count() == 0


def test_scan_tolerates_invalid_utf8(spark):
    # The invalid byte is synthetic test data.
    docs_df = spark.sql(
        "SELECT 1L AS doc_id, concat(CAST(X'FF' AS STRING), ' key') AS text"
    )
    assert (
        find_contamination(docs_df, table(spark, [(1, "key")], ITEM_SCHEMA)).first()[
            "n_hit"
        ]
        == 1
    )


def test_query_matches_equivalent_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, load_sql("benchmark_overlap"))
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, sample_dir), expected)
