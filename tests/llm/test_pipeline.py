from __future__ import annotations

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderloom.llm.run_folder import RunFolder
from orderloom.llm.token_files import read_token_files
from tests.llm.corpus import prose, table, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows


def write_corpus(
    spark, folder, docs: list[tuple], labels: list[tuple], items: list[tuple]
) -> str:
    tables = {
        "documents": with_conflicting_columns(
            table(spark, docs, "doc_id bigint, text string, source string")
        ),
        "labels": table(spark, labels, "doc_id bigint, quality int, toxic int"),
        "benchmark": table(spark, items, "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    # "grumf" is a made-up insult.
    texts = {
        doc_id: prose(doc_id, 60) + " grumf" * (doc_id < 30) for doc_id in range(150)
    }
    texts |= {
        200: texts[40],
        201: f"{texts[41]} more",
        202: f"{prose(202, 50)} {prose(999, 12)}",
        203: None,
        204: "",
    }
    docs = [
        (doc_id, text, [None, "a", "b"][doc_id % 3]) for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, None if doc_id % 7 else 1, int(doc_id < 30))
        for doc_id in range(10, 120)
    ]
    folder = write_corpus(
        spark, tmp_path, [*docs, docs[50]], labels, [(1, prose(999, 30))]
    )

    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], folder).write.parquet(f"{folder}/{name}")
        stage_dfs.append(spark.read.parquet(f"{folder}/{name}"))
        id_counts[name] = Counter(
            row["doc_id"] for row in stage_dfs[-1].select("doc_id").collect()
        )

    assert all(df.schema == stage_dfs[0].schema for df in stage_dfs[:-1])
    assert set(id_counts["toxicity"]) == set(texts) - set(range(30))
    assert id_counts["near_duplicates"] == Counter(
        set(id_counts["toxicity"]) - {200, 201}
    )
    assert id_counts["decontamination"] == Counter(
        set(id_counts["near_duplicates"]) - {202}
    )
    assert set(id_counts["mixing"]) <= set(id_counts["decontamination"]) and set(
        id_counts["mixing"].values()
    ) == {1, 2}
    assert id_counts["token_files"] == id_counts["mixing"]
    starts, lengths = zip(
        *stage_dfs[-1].orderBy("doc_id", "start").select("start", "n_tokens").collect()
    )
    assert list(starts) == list(accumulate(lengths[:-1], initial=0))


def test_interrupted_build_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    docs = [(doc_id, prose(doc_id % 20, 40), "a") for doc_id in range(25)]
    folder = write_corpus(spark, tmp_path, docs, [], [(1, prose(3, 12))])
    output = tmp_path / "corpus"
    stages = corpus_pipeline.STAGES
    failing_stages = [
        (name, lambda spark, df, folder: df.filter(F.raise_error("stopped").isNull()))
        for name, _ in stages
    ]

    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.build_corpus(spark, folder, str(output))
    assert {path.name for path in output.iterdir() if path.is_dir()} == {
        "toxicity",
        "near_duplicates",
    }

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    report_df = corpus_pipeline.build_corpus(spark, folder, str(output))
    monkeypatch.undo()
    expected = collect_rows(corpus_pipeline.run(spark, folder))
    assert [row["documents"] for row in report_df.collect()] == [
        25,
        20,
        19,
        len(expected),
        len(expected),
    ]
    tokens_df = read_token_files(spark, str(output / "token_files"))
    assert_same_rows(tokens_df.withColumn("ids", F.crc32("ids")), expected)


def test_rejects_folder_from_different_inputs_without_modifying_it(spark, tmp_path):
    source = tmp_path / "source"
    output = str(tmp_path / "output")
    source.write_text("first")
    RunFolder(spark, output, [str(source)]).finished(
        "numbers", spark.range(3).write.parquet
    )
    source.write_text("first and second")
    for existing_folder in (output, str(tmp_path)):
        with pytest.raises(FileExistsError):
            RunFolder(spark, existing_folder, [str(source)])
    assert spark.read.parquet(f"{output}/numbers").count() == 3


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.count() == 0
    )
