from __future__ import annotations

import random

import pytest

from orderloom.llm import queries
from orderloom.llm.license_notices import NOTICES
from orderloom.llm.licenses import ScanSettings, scan_licenses
from tests.llm.corpus import (
    run_corpus_sql,
    prose,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, get_query_plan


def test_each_notice_matches_only_its_own_license(spark):
    notices = [(name, text) for name, texts in NOTICES.items() for text in texts]
    docs = [
        (n, f"{prose(n, n)}\n# {text.upper()}\n{prose(-n, 40)}")
        for n, (_, text) in enumerate(notices)
    ]
    result = scan_licenses(table(spark, docs)).select("doc_id", "licenses")
    assert_same_rows(result, [(n, [name]) for n, (name, _) in enumerate(notices)])


def test_nested_notice_is_reported_only_if_it_also_appears_separately(spark):
    bsd2 = NOTICES["BSD-2-Clause"][1]
    bsd3 = NOTICES["BSD-3-Clause"][1]
    edited = bsd3.replace("the copyright holder", "Example").replace(" 1.", " *")
    both = ["BSD-2-Clause", "BSD-3-Clause"]
    pairs = [
        (bsd3, bsd2, both),
        (bsd2, bsd3, both),
        (edited, bsd2, both),
        (bsd2, edited, both),
    ]
    pairs += [
        (bsd3, bsd3, both[1:]),
        (bsd3, edited, both[1:]),
        (edited, bsd3, both[1:]),
        (bsd2, bsd2, both[:1]),
    ]
    cases = [
        (f"{prose(0, prefix_length)} {first} {prose(1, gap_length)} {second}", names)
        for first, second, names in pairs
        for prefix_length in range(0, 192, 24)
        for gap_length in (0, 10, 150, 1_000)
    ]
    result = (
        scan_licenses(table(spark, [(n, text) for n, (text, _) in enumerate(cases)]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row["licenses"] for row in result] == [names for _, names in cases]
    bsd2_match, bsd3_match = result[0]["matches"]
    assert (bsd3_match["first_word"], bsd3_match["end_word"]) == (
        0,
        bsd2_match["first_word"],
    )


def test_containment_of_edited_notices_matches_brute_force(spark):
    def get_shingles(tokens: list[str]) -> set[tuple]:
        return set(zip(tokens, tokens[1:], tokens[2:]))

    rng = random.Random(0)
    templates = {
        f"L{n}": words(n, length) for n, length in enumerate([3, 7, 19, 34, 35, 66, 90])
    }
    docs, expected = [], []
    for doc_id in range(300):
        name = rng.choice(list(templates))
        notice = list(templates[name])
        for _ in range(rng.randrange(5)):
            notice.insert(rng.randrange(len(notice)), "edit")
        tokens = (
            words(1_000 + doc_id, rng.randrange(200))
            + notice
            + words(2_000 + doc_id, rng.randrange(3))
        )
        docs.append((doc_id, " ".join(tokens)))
        containment = len(get_shingles(tokens) & get_shingles(templates[name])) / len(
            get_shingles(templates[name])
        )
        expected += [(doc_id, name, containment)] * (containment >= 0.8)

    result = scan_licenses(
        table(spark, docs),
        {name: [" ".join(tokens)] for name, tokens in templates.items()},
    )
    assert 100 < len(expected) < 280
    matches_df = result.selectExpr("doc_id", "inline(matches)")
    assert_same_rows(matches_df.select("doc_id", "license", "containment"), expected)


@pytest.mark.parametrize("size, window", [(1, 1), (3, 12), (33, 192)])
def test_uses_fewest_lsh_bands_that_meet_recall_target(size, window):
    settings = ScanSettings()
    similarity = settings.least_shared(size) / (
        window + size - settings.least_shared(size)
    )
    bands = settings.bands_for(size, window)
    assert (
        1 - (1 - similarity**2) ** bands
        >= 0.999
        > 1 - (1 - similarity**2) ** (bands - 1)
    )


def test_handles_edge_case_rows(spark):
    notice = "All rights reserved."
    docs = [
        (1, None),
        (2, ""),
        (None, notice),
        (3, notice),
        (3, notice),
        (3, "rights all reserved"),
    ]
    docs.append((4, f"{prose(0, 100_000)} under the MIT license. {notice}"))
    result = scan_licenses(with_conflicting_columns(table(spark, docs))).select(
        "doc_id", "licenses", "matches.first_word"
    )
    one_match = (["All-Rights-Reserved"], [0])
    two_matches = (4, ["All-Rights-Reserved", "MIT"], [100_004, 100_000])
    assert_same_rows(
        result,
        [
            (1, [], []),
            (2, [], []),
            (None, *one_match),
            (3, *one_match),
            (3, *one_match),
            (3, [], []),
            two_matches,
        ],
    )
    assert scan_licenses(table(spark, [])).count() == 0
    assert (
        scan_licenses(table(spark, [(1, "too short")]), {"L": ["too short"]}).first()[
            "licenses"
        ]
        == []
    )


def test_query_detects_licenses_without_python_udfs(spark, sample_dir):
    license_lines = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "MIT": "under the MIT License",
    }
    docs = run_corpus_sql(sample_dir, "SELECT doc_id, text FROM documents")
    expected = [
        (doc_id, ",".join(name for name, line in license_lines.items() if line in text))
        for doc_id, text in docs
    ]
    result = queries.document_licenses(spark, sample_dir)
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas", "RDD", "NestedLoop")
        if node in get_query_plan(result)
    ]
    assert_same_rows(result.select("doc_id", "licenses"), expected)
