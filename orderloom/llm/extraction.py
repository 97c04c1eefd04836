"""Extract the main text of web pages using per-host wrapper induction.

A host's pages are hash-partitioned into cohorts of bounded size, and pages are aligned within each cohort (see
`wrappers`), so a heavily skewed host just produces more cohorts. Template detection uses counts over the whole host.
For hosts with multiple cohorts, page outlines are computed before the shuffle and only their hashes are aggregated,
so the HTML is parsed twice but shuffled only once.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import map_texts, readable
from orderloom.llm.dom import parse_page
from orderloom.llm.staging import join_skewed, stage
from orderloom.llm.urls import extract_host
from orderloom.llm.wrappers import (
    ARTICLE_VOTES,
    RECURRING_ARTICLES,
    TEMPLATE_SHARE,
    Repeats,
    extract_articles,
    fold,
    outline,
)

COHORT_PAGES = 32

_OUTLINE_FIELDS = ("layouts", "blocks", "marks", "places", "sizes")


def _compute_outlines(documents: pa.Array) -> pa.Array:
    outline_type = pa.struct([(name, pa.list_(pa.int64())) for name in _OUTLINE_FIELDS])
    return pa.array(
        [vars(outline(fold([parse_page(html)]))) for html in documents.to_pylist()],
        outline_type,
    )


def _with_votes(outlines: DataFrame) -> DataFrame:
    """Add a `votes` weight per page: `ARTICLE_VOTES` divided by the highest page count of any of its `marks`."""
    marks = outlines.withColumn("mark", F.explode("marks")).select(
        "lot", F.xxhash64("host", "mark").alias("mark")
    )
    shared_marks = stage(marks.groupBy("mark").count().filter(F.col("count") > 1))
    duplicate_counts = stage(
        join_skewed(marks, shared_marks, "mark")
        .groupBy("lot")
        .agg(F.max("count").alias("copies"))
    )
    votes = F.ceil(ARTICLE_VOTES / F.coalesce("copies", F.lit(1)))
    return join_skewed(outlines, duplicate_counts, "lot", "left").withColumn(
        "votes", votes
    )


def _find_host_repeats(pages: DataFrame) -> DataFrame:
    """Return each page's `recurring` blocks, `template` blocks and `sizes`.

    This is the distributed equivalent of `wrappers.find_repeats`, for hosts of any size.
    """
    page_key = ["host", "cohort", "lot"]

    def explode_layouts(df: DataFrame) -> DataFrame:
        return df.withColumn("layout", F.explode("layouts")).withColumn(
            "layout", F.xxhash64("host", "layout")
        )

    def explode_blocks(df: DataFrame) -> DataFrame:
        return explode_layouts(df).withColumn("block", F.explode("blocks"))

    def explode_positions(df: DataFrame) -> DataFrame:
        leaves = df.select(
            "*", F.inline(F.arrays_zip("places", "sizes")).alias("place", "size")
        )
        return leaves.withColumn("key", F.xxhash64("host", "place"))

    def find_frequent_keys(df: DataFrame, *keys: str) -> DataFrame:
        vote_totals = df.groupBy(*keys).agg(F.sum("votes").alias("votes"))
        return vote_totals.filter(F.col("votes") >= RECURRING_ARTICLES * ARTICLE_VOTES)

    outline_schema = ", ".join(f"{name} array<bigint>" for name in _OUTLINE_FIELDS)
    with_outlines = pages.select(
        *page_key, map_texts(_compute_outlines, "html", outline_schema).alias("outline")
    )
    outlines = stage(with_outlines.select(*page_key, "outline.*")).rows
    weighted = _with_votes(outlines)
    layout_totals = stage(
        find_frequent_keys(explode_layouts(weighted), "layout").withColumnRenamed(
            "votes", "total"
        )
    )
    block_key = F.xxhash64("layout", "block").alias("key")
    is_template = (F.col("votes") >= TEMPLATE_SHARE * F.col("total")).alias(
        "is_template"
    )
    recurring = join_skewed(
        find_frequent_keys(explode_blocks(weighted), "layout", "block"),
        layout_totals,
        "layout",
    ).select(block_key, is_template)
    mean_size = F.sum((F.col("size") * F.col("votes")).cast("decimal(20)")) / F.sum(
        "votes"
    )
    sizes = (
        explode_positions(weighted)
        .groupBy("key")
        .agg(mean_size.cast("double").alias("size"))
    )
    host_stats = stage(recurring.unionByName(sizes, allowMissingColumns=True))

    blocks = explode_blocks(outlines).select(*page_key, "block", block_key)
    positions = explode_positions(outlines).select(*page_key, "place", "key")
    page_stats = join_skewed(
        blocks.unionByName(positions, allowMissingColumns=True), host_stats, "key"
    )
    return page_stats.groupBy(*page_key).agg(
        F.collect_set("block").alias("recurring"),
        F.collect_set(F.when(F.col("is_template"), F.col("block"))).alias("template"),
        F.collect_set(
            F.when(F.col("place").isNotNull(), F.struct("place", "size"))
        ).alias("sizes"),
    )


def _row_to_repeats(row: dict) -> Repeats:
    sizes = {leaf["place"]: leaf["size"] for leaf in row["sizes"]}
    return Repeats(frozenset(row["recurring"]), frozenset(row["template"]), sizes)


def _extract_cohort(pages: pa.Table, repeats: pa.Table) -> pa.Table:
    pages = pages.sort_by("lot")
    documents = pages["html"].to_pylist()
    if not pages["host"][0].as_py():
        blocks = [extract_articles([html])[0] for html in documents]
    elif pages["is_split"][0].as_py():
        repeats_by_page = {
            row["lot"]: _row_to_repeats(row) for row in repeats.to_pylist()
        }
        blocks = extract_articles(
            documents,
            [
                repeats_by_page.get(page_hash, Repeats())
                for page_hash in pages["lot"].to_pylist()
            ],
        )
    else:
        blocks = extract_articles(documents)
    return pages.select(["page_id", "url", "rows"]).append_column(
        "blocks", pa.array(blocks, pa.list_(pa.string()))
    )


def extract_main_text(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Extract the article from each (`page_id`, `url`, `html`) row, returning `page_id`, `url`, `blocks` and `text`.

    `blocks` are in document order, with character references decoded and whitespace collapsed, and `text` joins them
    with single spaces. Pages are parsed in full, however long or malformed. Null HTML, or a page without an article,
    yields no blocks and empty text. A page that has no host, or is its host's only page, cannot be compared with
    others, so extraction relies on its markup and text weight alone. Duplicate rows and null ids are preserved, and
    other columns are ignored. The result does not depend on partitioning.
    """
    with_host = pages.select(
        "page_id",
        "url",
        extract_host("url").alias("host"),
        readable("html").alias("html"),
    )
    cohort_counts = with_host.groupBy("host").agg(
        F.ceil(F.count("*") / cohort_pages).alias("cohorts")
    )
    page_hash = F.xxhash64("page_id", "url", "html")
    with_cohort = join_skewed(
        with_host, stage(cohort_counts.filter(F.col("cohorts") > 1)), "host", "left"
    ).select(
        *with_host.columns,
        page_hash.alias("lot"),
        F.pmod(page_hash, F.coalesce("cohorts", F.lit(1))).alias("cohort"),
        F.col("cohorts").isNotNull().alias("is_split"),
    )
    repeats = _find_host_repeats(
        with_cohort.filter(F.col("is_split") & (F.col("host") != ""))
    )
    # Duplicate rows land in the same cohort, so count them there instead of sending every copy to Python.
    deduplicated = (
        with_cohort.repartition("host", "cohort")
        .groupBy(*with_cohort.columns)
        .agg(F.count("*").alias("rows"))
    )
    output_schema = f"{pages.select('page_id', 'url').schema.toNullable().toDDL()}, rows bigint, blocks array<string>"
    cohorts = deduplicated.groupBy("host", "cohort").cogroup(
        repeats.groupBy("host", "cohort")
    )
    extracted = cohorts.applyInArrow(_extract_cohort, output_schema)
    with_duplicates = extracted.withColumn(
        "row", F.explode(F.sequence(F.lit(1), "rows"))
    )
    return with_duplicates.select(
        "page_id", "url", "blocks", F.array_join("blocks", " ").alias("text")
    )
