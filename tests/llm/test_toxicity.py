from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from orderloom.llm import toxicity
from orderloom.llm.logistic import SparseBinaryMatrix
from orderloom.llm.tables import read_table
from orderloom.llm.toxicity import (
    drop_toxic,
    fit_chain,
    predict_out_of_fold,
    score_toxicity,
)
from tests.llm.corpus import prose, table, with_conflicting_columns
from tests.support import assert_same_rows

LABEL_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


def labelled_corpus(spark):
    """Build documents and labels with synthetic insults and threats. `toxic` means either, and is set on only 12 rows."""
    rng, docs, labels = random.Random(0), [], []
    for doc_id in range(600):
        is_insult = doc_id % 4 == 0
        is_threat = doc_id % 4 == 1
        toxic_words = [f"Grumf{rng.randrange(6)}!"] * is_insult + [
            f"zonk{rng.randrange(6)}"
        ] * is_threat
        docs.append((doc_id, " ".join([prose(doc_id, 30), *toxic_words])))
        labels.append(
            (
                doc_id,
                int(is_insult),
                int(is_threat),
                int(is_insult or is_threat) if doc_id < 12 else None,
            )
        )
    return table(spark, docs), table(spark, labels, LABEL_SCHEMA)


def test_chained_classifier_learns_from_earlier_predictions(spark):
    docs, labels = labelled_corpus(spark)

    def predict_toxic_ids(categories: list[str]) -> set[int]:
        scores = score_toxicity(docs, fit_chain(docs, labels, categories), ["toxic"])
        return {row["doc_id"] for row in scores.filter("is_toxic").collect()}

    expected_ids = {doc_id for doc_id in range(600) if doc_id % 4 < 2}
    assert (
        predict_toxic_ids(["insult", "threat", "toxic"])
        == expected_ids
        != predict_toxic_ids(["toxic"])
    )


def test_out_of_fold_predictions_have_no_label_leakage():
    rows = np.arange(120)
    sparse_features = SparseBinaryMatrix(rows, rows % 2, 120, 2)
    dense_features = np.ones((120, 1))
    folds = rows % 3
    labels = (rows % 2).astype(float)
    before = predict_out_of_fold(sparse_features, dense_features, labels, folds)
    after = predict_out_of_fold(
        sparse_features, dense_features, np.where(folds == 0, 1 - labels, labels), folds
    )
    assert ((before > 0.5) == labels).all()
    assert (before == after)[folds == 0].all() and (before != after)[folds != 0].all()


def test_held_out_accuracy(spark, large_dir):
    docs = read_table(spark, large_dir, "documents")
    labels = read_table(spark, large_dir, "labels")
    is_held_out = F.col("doc_id") % 4 == 0
    chain = fit_chain(docs, labels.filter(~is_held_out), ["quality", "toxic"])
    scored_df = score_toxicity(docs.filter(is_held_out), chain, ["toxic"]).join(
        labels, "doc_id"
    )
    rejection_rates = dict(
        scored_df.groupBy("toxic").agg(F.avg(F.col("is_toxic").cast("int"))).collect()
    )
    assert rejection_rates[1] > 0.75 and rejection_rates[0] < 0.005


def test_handles_edge_case_rows(spark):
    train_docs, labels = labelled_corpus(spark)
    edge_case_labels = table(
        spark,
        [(None, 1, 1, 1), (0, 0, None, None), (2, None, None, None), (-1, 1, 1, 1)],
        LABEL_SCHEMA,
    )
    chain = fit_chain(
        train_docs.union(table(spark, [(2, None), (None, "x")])),
        labels.union(edge_case_labels),
        ["insult"],
        500,
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "GRUMF1!"),
        (3, "GRUMF1!"),
        (None, "fine"),
        (4, f"{prose(0, 300_000)} grumf2!"),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    expected = [(1, False), (2, False), (3, True), (3, True), (None, False), (4, True)]
    assert_same_rows(
        score_toxicity(docs, chain, ["insult"]).select("doc_id", "is_toxic"), expected
    )
    non_toxic_df = drop_toxic(docs, chain, ["insult"])
    assert non_toxic_df.columns == docs.columns
    assert_same_rows(
        non_toxic_df.select("doc_id", "text"), [(1, None), (2, ""), (None, "fine")]
    )


def test_drops_nothing_without_positive_examples(spark):
    docs, labels = labelled_corpus(spark)
    for train_labels in (labels.filter("insult = 0"), labels.limit(0)):
        assert (
            drop_toxic(
                docs, fit_chain(docs, train_labels, ["threat", "insult"]), ["insult"]
            ).count()
            == 600
        )


def test_sample_respects_max_rows_with_duplicate_ids(spark, monkeypatch):
    sample_sizes = []
    original_fit = toxicity._fit_sample
    monkeypatch.setattr(
        toxicity,
        "_fit_sample",
        lambda sample, *args: sample_sizes.append(len(sample))
        or original_fit(sample, *args),
    )
    docs = spark.range(3_000).selectExpr("id % 10 AS doc_id", "'text ' || id AS text")
    fit_chain(
        docs,
        spark.range(10).selectExpr("id AS doc_id", "id % 2 AS toxic"),
        ["toxic"],
        max_rows=6,
    )
    assert sample_sizes == [6]
