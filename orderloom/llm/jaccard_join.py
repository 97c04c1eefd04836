"""Self-join documents on the Jaccard similarity of their word shingles and group them into duplicate classes.

Documents with the same words are deduplicated into one shingle set. `chosen_path` generates groups of candidate sets,
which are verified on their full shingle sets, so there are no false positives. To avoid materializing pairs, sets that
tend to share candidate groups are assigned to the same block of bounded size. Each set is then replicated to every
block pair formed by its own block and a block containing one of its candidates. Every pair of sets therefore belongs to
one block pair, where links are counted and local connected components are computed.

A near-duplicate group that spans multiple blocks is first compared against one member, its leader. Jaccard distance is
a metric, so by the triangle inequality all sets within half the maximum distance of the leader are linked to each
other. These sets form the group's core, whose links are counted without pairwise comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    find_group_starts,
    map_texts,
    readable,
    chunk_ranges,
    iter_text_slices,
    rebatch_by_group,
)
from orderloom.llm.chosen_path import (
    ChosenPathSettings,
    find_candidate_groups,
    merge_components,
    compute_signatures,
)
from orderloom.llm.staging import StagedTable, join_skewed, packed, stage
from orderloom.llm.words import hash_shingles, sorted_distinct
from orderloom.operators.frames import union_all
from orderloom.operators.graphs import connected_components
from orderloom.session import shuffle_partitions
from orderloom.workspace import scratch_folder

# Fixed cost per set, in shingles, so that blocks of short texts are also bounded in size.
_SET_OVERHEAD = 512
_MATRIX_CELLS = 2**22
_TEXT_BYTES_PER_BATCH = 2**21


@dataclass(frozen=True)
class JoinSettings(ChosenPathSettings):
    """Settings for the Jaccard join: `shingle_words` words per shingle and about `block_shingles` shingles per block."""

    shingle_words: int = 5
    block_shingles: int = 2**19


def _document_key_columns(name: str = "doc_id") -> list[Column]:
    """Return the id column and a text `digest` that distinguishes rows with the same id."""
    return [
        F.col("doc_id").cast("bigint").alias(name),
        F.xxhash64("text").alias("digest"),
    ]


def _summarize_text(settings: JoinSettings) -> Column:
    """Return a struct of a text's word `fingerprint`, number of `shingles` and `signature`, or null if it has no words."""
    width = settings.shingle_words
    seed = settings.seed
    summary_type = pa.struct(
        {"fingerprint": pa.string(), "shingles": pa.int64(), "signature": pa.binary()}
    )

    def summarize_batch(texts: pa.Array) -> pa.Array:
        sets = hash_shingles(texts, width)
        signatures = iter(
            compute_signatures([hashes for hashes in sets if len(hashes)], seed)
        )
        rows = [
            (
                (
                    xxhash.xxh128_hexdigest(hashes),
                    len(hashes),
                    next(signatures).tobytes(),
                )
                if len(hashes)
                else None
            )
            for hashes in sets
        ]
        return pa.array(rows, summary_type)

    return map_texts(
        summarize_batch,
        "text",
        "struct<fingerprint: string, shingles: bigint, signature: binary>",
    )


def _intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the sets indexed by `left` and by `right`."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_indices = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])[
        order
    ]
    shingles = shingles[order]
    equals_previous = np.concatenate([[False], shingles[1:] == shingles[:-1], [False]])
    is_shared = equals_previous[:-1] | equals_previous[1:]
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1

    intersections = np.zeros((len(left), len(right)))
    num_columns = columns.max(initial=-1) + 1
    chunk_size = max(1, _MATRIX_CELLS // len(sets))
    for offset in range(0, num_columns, chunk_size):
        start, stop = np.searchsorted(columns, [offset, offset + chunk_size])
        incidence = np.zeros(
            (len(sets), min(chunk_size, num_columns - offset)), np.float32
        )
        incidence[set_indices[start:stop], columns[start:stop] - offset] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections


def _verify_block_pairs(
    rows: pa.RecordBatch, width: int, threshold: float
) -> pa.RecordBatch:
    """Return each linked set's number of `links` and smallest connected id (`root`) within each block pair.

    `rows` must contain complete block pairs.
    """
    sets = [
        sorted_distinct(hashes)
        for texts in iter_text_slices(rows["text"])
        for hashes in hash_shingles(texts, width)
    ]
    ids, copies, block, low, high = (
        rows[name].to_numpy() for name in ("id", "copies", "block", "low", "high")
    )
    sizes = np.array([len(hashes) for hashes in sets])
    links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for start, stop in pairwise([*find_group_starts(rows, ["low", "high"]), len(ids)]):
        left, right = (
            np.flatnonzero(block[start:stop] == side[start]) for side in (low, high)
        )
        intersections = _intersection_sizes(sets[start:stop], left, right)
        is_link = (
            intersections
            / (sizes[start + left, None] + sizes[start + right] - intersections)
            >= threshold
        )
        is_link = np.triu(is_link, 1) if low[start] == high[start] else is_link
        links[start + left] += is_link @ copies[start + right]
        links[start + right] += copies[start + left] @ is_link
        left_matches, right_matches = np.nonzero(is_link)
        roots[start:stop] = start + merge_components(
            np.arange(stop - start), left[left_matches], right[right_matches]
        )
    return pa.record_batch({"id": ids, "root": ids[roots], "links": links}).filter(
        pa.array(links > 0)
    )


def _verified(sent: DataFrame, width: int, threshold: float) -> DataFrame:
    """Partition rows of `id`, `copies` and `text` by their (`block`, `partner`) pair and run `_verify_block_pairs`."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_group(batches, ["low", "high"]):
            starts = np.append(find_group_starts(rows, ["low", "high"]), len(rows))
            for first, last in chunk_ranges(
                np.add.reduceat(rows["size"].to_numpy(), starts[:-1]),
                _TEXT_BYTES_PER_BATCH,
            ):
                yield _verify_block_pairs(
                    rows[starts[first] : starts[last]], width, threshold
                )

    block_pair = [
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
    ]
    return (
        sent.select("id", "copies", "text", "block", *block_pair)
        .repartition(shuffle_partitions(sent.sparkSession), "low", "high")
        .sortWithinPartitions("low", "high", "id")
        .withColumn("size", F.octet_length("text"))
        .mapInArrow(verify_partition, "id bigint, root bigint, links bigint")
    )


def _find_candidates(
    docs: DataFrame, sets: DataFrame, settings: JoinSettings, staging_dir: str
) -> DataFrame:
    """Return the sets that have candidates, with their `text`, group `leaders` and largest group's leader (`home`)."""
    # The collected leaders stay small: a set has at most one per leaf bucket that it belongs to.
    primary_leader = F.max_by(
        "leader", F.struct("size", F.bitwise_not("leader"))
    ).alias("home")
    join_keys = ["id", "digest"]
    grouped = (
        find_candidate_groups(sets, settings, staging_dir)
        .groupBy("id")
        .agg(primary_leader, F.collect_set("leader").alias("leaders"))
    )
    candidates = stage(
        grouped.join(sets.select(*join_keys, "copies", "shingles"), "id"), staging_dir
    )
    texts = docs.select(*_document_key_columns("id"), readable("text").alias("text"))
    return stage(
        texts.join(candidates.join_side, join_keys).dropDuplicates(["id"]), staging_dir
    ).rows


def _assign_blocks(
    candidates: DataFrame, settings: JoinSettings, staging_dir: str
) -> tuple[DataFrame, bool]:
    """Assign each set a `block`, and also return whether any `home` group needs multiple blocks.

    `blocks` holds the block count for these oversized groups and is null otherwise.
    """
    keyed = candidates.withColumn("place", F.xxhash64("home", F.isnull("core")))
    num_blocks = F.ceil(
        F.sum(F.col("shingles") + _SET_OVERHEAD) / settings.block_shingles
    ).alias("blocks")
    oversized_groups = stage(
        keyed.groupBy("place").agg(num_blocks).filter(F.col("blocks") > 1), staging_dir
    )
    block = F.xxhash64(
        "place", F.pmod(F.xxhash64("id"), F.coalesce("blocks", F.lit(1)))
    )
    return (
        join_skewed(keyed, oversized_groups, "place", "left").withColumn(
            "block", block
        ),
        oversized_groups.count > 0,
    )


def _find_core_members(
    with_blocks: DataFrame, width: int, min_similarity: float
) -> DataFrame:
    """Return the ids of sets in oversized groups that have at least `min_similarity` to their group's leader."""
    oversized_members = with_blocks.filter(F.col("blocks").isNotNull())
    group_blocks = oversized_members.select(
        "home", F.col("block").alias("partner")
    ).distinct()
    # Pair the leader, as its own block, with each block of its group. Members have zero `copies`, so only links
    # to the leader are counted and only members are returned.
    leaders = group_blocks.join(
        with_blocks.select(F.col("id").alias("home"), "id", "text"), "home"
    )
    block_pair_rows = union_all(
        [
            leaders.withColumns({"block": F.col("home"), "copies": F.lit(1)}),
            oversized_members.withColumns(
                {"partner": F.col("home"), "copies": F.lit(0)}
            ),
        ]
    )
    return _verified(block_pair_rows, width, min_similarity).select("id")


def _find_candidate_blocks(with_blocks: DataFrame, staging_dir: str) -> DataFrame:
    """Return the blocks that contain each set's candidates, excluding the blocks of its own core."""
    members = with_blocks.select(
        "id", "block", "core", F.explode("leaders").alias("leader")
    )
    group_blocks = stage(
        members.select("leader", "core", "block").distinct(), staging_dir
    ).rows
    partner_blocks = group_blocks.toDF("leader", "other_core", "partner")
    join_key = F.xxhash64("leader", "core").alias("meeting")
    all_partners = group_blocks.drop("block").distinct().join(partner_blocks, "leader")
    eligible_partners = all_partners.filter(
        F.coalesce(F.col("core") != F.col("other_core"), F.lit(True))
    ).select(join_key, "partner")
    member_partners = join_skewed(
        members.select("id", join_key), stage(eligible_partners, staging_dir), "meeting"
    )
    return member_partners.groupBy("id").agg(F.collect_set("partner").alias("partners"))


def _compute_links(
    candidates: DataFrame,
    settings: JoinSettings,
    core_similarity: float,
    staging_dir: str,
) -> DataFrame:
    """Return each linked set's number of `links` to documents in other sets, and the `roots` it is connected to."""
    with_blocks, has_oversized_groups = _assign_blocks(
        candidates.withColumn("core", F.lit(None).cast("bigint")), settings, staging_dir
    )
    link_dfs = []
    if has_oversized_groups:
        core_members = _find_core_members(
            with_blocks, settings.shingle_words, core_similarity
        ).join(candidates, "id")
        cores = stage(
            core_members.select("id", "copies", F.col("home").alias("core")),
            staging_dir,
        ).rows
        core_totals = stage(
            cores.groupBy("core").agg(
                F.min("id").alias("root"), F.sum("copies").alias("all")
            ),
            staging_dir,
        )
        core_links = join_skewed(cores, core_totals, "core").withColumn(
            "links", F.col("all") - F.col("copies")
        )
        link_dfs.append(core_links.select("id", "root", "links"))
        with_blocks, _ = _assign_blocks(
            candidates.join(cores.drop("copies"), "id", "left"), settings, staging_dir
        )

    block_pair_rows = with_blocks.join(
        _find_candidate_blocks(with_blocks, staging_dir), "id"
    ).withColumn("partner", F.explode("partners"))
    link_dfs.append(
        _verified(block_pair_rows, settings.shingle_words, settings.threshold)
    )
    return (
        union_all(link_dfs)
        .groupBy("id")
        .agg(F.sum("links").alias("links"), F.collect_set("root").alias("roots"))
    )


def _assign_duplicate_classes(links: DataFrame, staging_dir: str) -> DataFrame:
    """Return `id`, `links` and `class_id`, running connected components only for classes that span block pairs."""
    linked = stage(
        links.withColumn("node", F.array_min("roots")),
        staging_dir,
        bridging=F.count_if(F.size("roots") > 1),
    )
    if not linked.measures["bridging"]:
        return linked.rows.select("id", "links", F.col("node").alias("class_id"))
    edges = linked.rows.filter(F.size("roots") > 1).select(
        F.col("node").alias("a"), F.explode("roots").alias("b")
    )
    components = stage(
        connected_components(edges.select(F.col("b").alias("node")), edges), staging_dir
    )
    merged = join_skewed(linked.rows, components, "node", "left")
    return merged.select(
        "id", "links", F.coalesce("component", "node").alias("class_id")
    )


def _run_similarity_join(
    docs: DataFrame, settings: JoinSettings, core_similarity: float, staging_dir: str
) -> DataFrame:
    """Return each id's `class_id`, `n_links`, number of `rows`, and the `digest` of its representative text.

    Sets with at least `core_similarity` to the leader of their oversized group are treated as all linked to each other.
    """
    summaries = docs.select(
        *_document_key_columns(), _summarize_text(settings).alias("set")
    )
    per_id = summaries.groupBy("doc_id").agg(
        F.count("*").alias("rows"),
        F.min("digest").alias("digest"),
        F.min_by("set", "digest").alias("set"),
    )
    comparable = per_id.withColumn(
        "set", F.when(F.col("doc_id").isNotNull(), F.col("set"))
    )
    documents = stage(
        comparable.select("doc_id", "rows", "digest", "set.*"), staging_dir
    ).rows

    representative = F.min(
        F.struct(F.col("doc_id").alias("id"), "digest", "shingles", "signature")
    ).alias("first")
    deduplicated = (
        documents.dropna(subset="fingerprint")
        .groupBy("fingerprint")
        .agg(representative, F.count("*").alias("copies"))
    )
    sets = stage(
        deduplicated.select("fingerprint", "copies", "first.*"), staging_dir
    ).rows

    classes = _assign_duplicate_classes(
        _compute_links(
            _find_candidates(docs, sets, settings, staging_dir),
            settings,
            core_similarity,
            staging_dir,
        ),
        staging_dir,
    )
    n_links = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    per_set = sets.join(classes, "id", "left").withColumn(
        "class_id", F.coalesce("class_id", "id")
    )
    linked_sets = stage(
        per_set.select("fingerprint", "class_id", n_links).filter(F.col("n_links") > 0),
        staging_dir,
    )
    all_docs = join_skewed(
        documents.drop("shingles", "signature"), linked_sets, "fingerprint", "left"
    )
    return all_docs.withColumn("class_id", F.coalesce("class_id", "doc_id")).fillna(
        0, "n_links"
    )


def jaccard_join(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Return one row per integer `doc_id` in `docs`, with its `class_id` and `n_links`.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least `settings.threshold`. Text is
    lowercased and split on ASCII whitespace, and a text shorter than a shingle forms a single shingle. `n_links` counts
    the other documents linked to a document, including exact duplicates. A class is a connected component of links,
    identified by its smallest id. Exact duplicates are always linked, and any other link is found with probability at
    least `settings.recall`.

    Null and blank texts have no links. Rows with the same id are treated as one document, using the text with the
    lowest hash. Rows with a null id are excluded from matching and produce one row with a null class. Other columns
    are ignored.

    Cost is linear in the number of exact duplicates and core members. All-pairs comparison is needed only where `n`
    sets are neither very similar nor clearly dissimilar. It runs in tasks of bounded size and shuffles each text
    `n / 1000` times.
    """
    with scratch_folder(docs.sparkSession, "jaccard-join") as staging_dir:
        joined = _run_similarity_join(
            docs, settings, (1 + settings.threshold) / 2, staging_dir
        )
        return stage(joined.select("doc_id", "class_id", "n_links")).rows


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row per `jaccard_join` class, the one with the smallest id. All columns and null-id rows are preserved."""
    with scratch_folder(docs.sparkSession, "jaccard-join") as staging_dir:
        # Link counts are not needed here, so every set linked to its group's leader can be part of the core.
        joined = _run_similarity_join(docs, settings, settings.threshold, staging_dir)
        flagged = joined.withColumn("stays", F.col("class_id") == F.col("doc_id"))
        affected = flagged.filter(
            F.col("doc_id").isNotNull() & (~F.col("stays") | (F.col("rows") > 1))
        )
        affected = stage(
            affected.select("doc_id", "digest", "stays"), repeated=F.count_if("stays")
        )

    keyed_rows = docs.select(packed(docs), *_document_key_columns())
    deduplicated = keyed_rows.join(
        affected.select("doc_id").join_side, "doc_id", "left_anti"
    ).select("row")
    if affected.measures["repeated"]:
        representatives = keyed_rows.join(
            affected.join_side.filter("stays"), ["doc_id", "digest"], "left_semi"
        )
        deduplicated = deduplicated.union(
            representatives.dropDuplicates(["doc_id"]).select("row")
        )
    return deduplicated.select("row.*")
