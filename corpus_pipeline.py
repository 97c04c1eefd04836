"""Convert raw documents to token files: filter toxicity, deduplicate, decontaminate, mix sources and tokenize.

Each stage takes a session, the previous stage's output, and the corpus tables folder, which contains the labels and
the benchmark. Every stage except the last preserves its input columns. See the operators in `orderloom.llm` for how
nulls, empty texts and duplicate rows are handled.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.run_folder import RunFolder
from orderloom.llm.staging import literal_table
from orderloom.llm.tables import read_table, table_path
from orderloom.llm.token_files import read_manifest
from orderloom.session import build_session
from orderloom.workspace import materialize

STAGES = [
    ("toxicity", queries.drop_toxic),
    ("near_duplicates", queries.drop_near_duplicates),
    ("decontamination", queries.drop_contaminated),
    ("mixing", queries.mix_sources),
    ("token_files", queries.encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return each encoded document's position, length and checksum.

    Each stage is materialized as Parquet in the shared workspace to avoid recomputation. Those files are deleted
    when the application ends; use `build_corpus` to persist the stage outputs.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def build_corpus(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write each stage's documents, and the final token files, to `<output>/<stage>`.

    Safe to rerun after a failure: completed stages are skipped. See `RunFolder` for which output folders are rejected.
    Returns one summary row per stage: `step`, `stage`, `documents` and `stored_bytes`.
    """
    run_folder = RunFolder(
        spark,
        output,
        [table_path(data_dir, name) for name in ("documents", "labels", "benchmark")],
    )
    *filter_stages, (encoding_stage_name, _) = STAGES

    def write_stage_output(stage: Callable, docs: DataFrame, path: str) -> None:
        stage(spark, docs, data_dir).write.parquet(path)

    docs, stage_stats = read_table(spark, data_dir, "documents"), []
    for step, (name, stage) in enumerate(filter_stages, 1):
        stage_output = run_folder.finished(
            name, partial(write_stage_output, stage, docs)
        )
        docs = spark.read.schema(docs.schema).parquet(stage_output.uri)
        stage_stats.append((step, name, docs.count(), stage_output.size()))

    token_output = run_folder.finished(
        encoding_stage_name, partial(queries.write_tokens, docs)
    )
    encoded_count = (
        read_manifest(spark, token_output.uri).agg(F.sum("documents")).first()[0] or 0
    )
    stage_stats.append(
        (len(STAGES), encoding_stage_name, encoded_count, token_output.size())
    )
    return literal_table(
        spark,
        stage_stats,
        "step int, stage string, documents bigint, stored_bytes bigint",
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder, or that of an interrupted run")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    build_corpus(build_session(), args.tables, args.output).show()


if __name__ == "__main__":
    main()
