"""Full-table queries that run each corpus operator with production settings, plus the corpus pipeline stages."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import (
    decontamination,
    jaccard_join,
    mixing,
    pivot_search,
    sharding,
    token_files,
    toxicity,
)
from orderloom.llm.extraction import extract_main_text
from orderloom.llm.licenses import scan_licenses
from orderloom.llm.reputation import ALLOW, BLOCK, classify_urls
from orderloom.llm.staging import literal_table
from orderloom.llm.tables import read_table
from orderloom.llm.urls import extract_path
from orderloom.workspace import create_temp_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
NUM_SHARDS = 8
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def _round_robin_weights(sources: Sequence[mixing.Source]) -> list[int]:
    return list(islice(cycle((3, 1, 2)), len(sources)))


MIX_CONFIG = mixing.MixConfig(
    _round_robin_weights, budget=1.5, max_epochs=2, shards=NUM_SHARDS
)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site templates and other boilerplate."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the containment score of the best-matching notice."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("licenses").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        F.array_max("matches.containment").alias("containment"),
    )


def write_tokens(docs: DataFrame, folder: str) -> None:
    """Write `docs` to `folder` as token files, loading the tokenizer from `$TOKENIZER_DIR`."""
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    token_files.write_token_files(docs, folder, tokenizer_path, END_OF_DOCUMENT_ID)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write `docs` as token files in the shared workspace, then read them back and summarize each document."""
    folder = create_temp_folder(spark, "tokens")
    write_tokens(docs, folder)
    tokenized_docs = token_files.read_token_files(spark, folder)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and return each stored document's offset, token count and checksum."""
    return encode_documents(spark, read_table(spark, data_dir, "documents"), data_dir)


def _label_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Join pages to labels on the document id at the end of the URL path, flagging toxic or low-quality ones as bad."""
    doc_id = (
        F.regexp_extract(extract_path("url"), r"/([0-9]+)(\.html|/)?\z", 1)
        .try_cast("bigint")
        .alias("doc_id")
    )
    labelled_pages = pages.select("url", doc_id).join(
        labels.select("doc_id", "quality", "toxic"), "doc_id"
    )
    return labelled_pages.select(
        "url", F.greatest(F.col("toxic") == 1, F.col("quality") == 0).alias("is_bad")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to host reputation."""
    pages = read_table(spark, data_dir, "pages")
    labels = read_table(spark, data_dir, "labels")
    rules = literal_table(spark, URL_RULES, "host string, path string, verdict string")
    return classify_urls(pages, _label_pages(pages, labels), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbors of every 20th embedding by quantized inner product, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", pivot_search.quantize("embedding", 64).alias("vector")
    )
    query_vectors = vectors.filter(F.col("vec_id") % 20 == 0)
    return pivot_search.search(
        pivot_search.build_index(vectors), query_vectors, k=20, skip_own=True
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_join.jaccard_join(read_table(spark, data_dir, "documents"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return jaccard_join.drop_near_duplicates(docs)


def _fit_toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.ClassifierChain:
    labels = read_table(spark, data_dir, "labels").withColumn(
        "low_quality", F.col("quality") == 0
    )
    return toxicity.fit_chain(
        read_table(spark, data_dir, "documents"), labels, ["low_quality", "toxic"]
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity label and probability with a classifier chain fitted on the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    chain = _fit_toxicity_chain(spark, data_dir)
    return toxicity.score_toxicity(docs, chain, reject_on=["toxic"]).select(
        "doc_id", "is_toxic", "p_toxic"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents predicted toxic by a classifier chain fitted on the labelled documents in `data_dir`."""
    return toxicity.drop_toxic(
        docs, _fit_toxicity_chain(spark, data_dir), reject_on=["toxic"]
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents in random order to eight shards of equal row count and return each document's position."""
    sharded = sharding.shuffle_into_shards(
        read_table(spark, data_dir, "documents"), NUM_SHARDS, is_file_scan=True
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharding.write_shards(
        sharded, f"{create_temp_folder(spark, 'shards')}/documents"
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target for a mix 1.5 times the corpus size."""
    mix_plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("shards")).alias("taken"),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents according to the source mix, so each appears zero, one or two times."""
    return mixing.mix_documents(docs, MIX_CONFIG)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarize the matched benchmark items."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain passages from the benchmark in `data_dir`."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )
