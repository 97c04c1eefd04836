"""License notice detection with MinHash LSH over sliding windows, using only built-in Spark functions.

Text is tokenized into lowercase alphanumeric words, and a shingle is `SHINGLE_WORDS` consecutive words. Templates are
grouped by `scale`, their shingle count rounded up to a power of two. Windows are 3 * `scale` long with a stride of
1.5 * `scale`, so a notice fits entirely in some window even if insertions have made it 50% longer. Each window keeps
only shingles that occur in a template of its scale, since no others can match. This bounds the window size and gives
a lower bound on its Jaccard similarity to any template it contains. The number of LSH bands is derived from that
worst case. Candidate pairs are then verified with an exact containment check.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.llm.license_notices import NOTICES
from orderloom.llm.staging import literal_table
from orderloom.session import shuffle_partitions

SHINGLE_WORDS = 3
# Templates are capped because they are broadcast, along with their shingles and band keys.
MAX_TEMPLATES = 5_000
MAX_TEMPLATE_CHARACTERS = 5_000_000
# When a window repeats a notice, an occurrence extends by at most this many words per additional matched shingle.
_WINDOW_SCALE_FACTOR = 4


@dataclass(frozen=True)
class ScanSettings:
    """Matching thresholds and LSH parameters.

    A window matches if it has at least the `containment` fraction of a template's shingles. LSH retrieves such a
    window with probability at least `min_collision`.
    """

    containment: float = 0.8
    min_collision: float = 0.999
    rows_per_band: int = 2

    def least_shared(self, template_size: int) -> int:
        return math.ceil(round(self.containment * template_size, 9))

    def bands_for(self, template_size: int, max_window_size: int) -> int:
        """Return the minimum number of bands that achieves `min_collision` for any window containing the template."""
        min_shared = self.least_shared(template_size)
        band_prob = (
            min_shared / (max_window_size + template_size - min_shared)
        ) ** self.rows_per_band
        return (
            1
            if band_prob == 1
            else math.ceil(math.log1p(-self.min_collision) / math.log1p(-band_prob))
        )


def _stride(scale: int) -> int:
    return math.ceil(1.5 * scale)


def _explode_shingles(df: DataFrame, *keys: str) -> DataFrame:
    """Return one row per shingle of `text`, with `keys`, the word `position` and the `shingle` hash.

    The plan compiles to a single loop over the words.
    """
    words = df.select(
        *keys,
        F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "").alias("words"),
    )
    # Use an outer generator so the optimizer does not infer a filter that would tokenize each text again.
    exploded = words.select("*", F.posexplode_outer("words").alias("position", "word"))
    position = F.col("position")
    shingle = F.xxhash64(
        "word",
        *[F.get("words", position + offset) for offset in range(1, SHINGLE_WORDS)],
    )
    return exploded.filter(position + SHINGLE_WORDS <= F.size("words")).select(
        *keys, position, shingle.alias("shingle")
    )


def _band_keys(settings: ScanSettings) -> Column:
    """Return an array of `bands` LSH keys for the `shingles` set."""

    def band_key(band: Column) -> Column:
        def min_hash(row: int) -> Column:
            return F.array_min(
                F.transform(
                    "shingles", lambda shingle: F.xxhash64(band, F.lit(row), shingle)
                )
            )

        return F.xxhash64("scale", *map(min_hash, range(settings.rows_per_band)))

    return F.transform(F.sequence(F.lit(1), "bands"), band_key)


def _build_template_index(
    spark: SparkSession, notices: Mapping[str, Sequence[str]], settings: ScanSettings
) -> tuple[DataFrame, DataFrame]:
    """Build the template table and the per-scale shingle vocabulary.

    Each template lists its distinct shingles in order. Vocabulary rows include their scale's window and band settings.
    """
    entries = [(name, text) for name, texts in notices.items() for text in texts]
    if (
        len(entries) > MAX_TEMPLATES
        or sum(len(text) for _, text in entries) > MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError("too many templates for one scan; scan for them in parts")
    texts = literal_table(
        spark, enumerate(text for _, text in entries), "template int, text string"
    )
    by_scale, lengths = defaultdict(dict), {}
    ordered_shingles = F.sort_array(F.collect_list(F.struct("position", "shingle")))[
        "shingle"
    ]
    for template, shingles in (
        _explode_shingles(texts, "template")
        .groupBy("template")
        .agg(ordered_shingles)
        .collect()
    ):
        by_scale[1 << (len(shingles) - 1).bit_length()][template] = list(
            dict.fromkeys(shingles)
        )
        lengths[template] = len(shingles)

    templates, scales = [], []
    for scale, group in by_scale.items():
        scale_vocab, sizes = sorted(set().union(*group.values())), [
            len(shingles) for shingles in group.values()
        ]
        bands = max(
            settings.bands_for(size, min(2 * _stride(scale), len(scale_vocab)))
            for size in sizes
        )
        scales.append(
            (
                scale,
                _stride(scale),
                bands,
                settings.least_shared(min(sizes)),
                scale_vocab,
            )
        )
        for template, shingles in group.items():
            templates.append(
                (
                    template,
                    entries[template][0],
                    scale,
                    bands,
                    lengths[template],
                    shingles,
                )
            )
    vocabulary = literal_table(
        spark,
        scales,
        "scale int, stride int, bands int, least int, shingle array<bigint>",
    )
    schema = "template int, license string, scale int, bands int, length int, shingles array<bigint>"
    return literal_table(spark, templates, schema), vocabulary.withColumn(
        "shingle", F.explode("shingle")
    )


def _find_candidate_windows(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return windows with enough in-vocabulary `shingles` to contain a template, with their positions in `places`."""
    known_shingles = _explode_shingles(texts, "text_key").join(
        F.broadcast(vocabulary), "shingle"
    )
    window_index = F.floor(F.col("position") / F.col("stride"))
    windowed = known_shingles.withColumn(
        "window", F.explode(F.array(window_index - 1, window_index))
    )
    keys = ["text_key", "scale", "bands", "least", "window"]
    # Pin the partition count, since band hashing costs far more than the small shuffle size suggests.
    return (
        windowed.repartition(shuffle_partitions(texts.sparkSession), *keys)
        .groupBy(*keys)
        .agg(F.collect_set(F.struct("position", "shingle")).alias("places"))
        .withColumn("shingles", F.array_distinct("places.shingle"))
        .filter(F.size("shingles") >= F.col("least"))
    )


def _verified(
    windows: DataFrame, templates: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Return window-template pairs that meet the containment threshold, with `shared` shingles sorted by position."""
    bands = templates.select("template", F.explode(_band_keys(settings)).alias("band"))
    candidates = (
        windows.select(
            "text_key", "places", F.explode_outer(_band_keys(settings)).alias("band")
        )
        .join(F.broadcast(bands), "band")
        .select("text_key", "places", "template")
        .distinct()
    )
    containment = F.size(F.array_distinct("shared.shingle")) / F.size("shingles")
    shared = F.filter(
        "places", lambda hit: F.array_contains("shingles", hit["shingle"])
    )
    return (
        candidates.join(F.broadcast(templates), "template")
        .withColumn("shared", F.sort_array(shared))
        .filter(containment >= settings.containment)
    )


def _optimizer_barrier(value: Column) -> Column:
    """Wrap `value` in a generator so the optimizer cannot inline it into a loop that uses it."""
    return F.explode_outer(F.array(value))


def _find_occurrences(verified: DataFrame, settings: ScanSettings) -> DataFrame:
    """Return each candidate notice span in the verified windows as a `match` and its score, `fits`.

    A window with more repeated shingles than its template may contain several notices. In that case, each run of
    shared shingles starts a span, which ends at the highest-scoring position. A span that wraps around to an earlier
    part of the template is heavily penalized, since it probably joins the end of one notice to the start of the next.
    """
    positions = F.col("shared.position")
    start = F.col("start")
    size = F.size("shingles")
    has_extra_repeats = (
        F.size("shared") - F.size(F.array_distinct("shared.shingle"))
        > F.col("length") - size
    )
    run_starts = F.array_except(
        positions, F.transform(positions, lambda position: position + 1)
    )
    starts = F.when(has_extra_repeats, run_starts).otherwise(F.slice(positions, 1, 1))
    first_hits = F.filter(
        "rest",
        lambda hit, index: F.array_position("rest.shingle", hit["shingle"])
        == index + 1,
    )
    prefix = F.slice(
        "shingles",
        1,
        F.array_position("shingles", F.get("rest.shingle", 0)).cast("int") - 1,
    )
    wraps_at = F.array_min(
        F.filter(first_hits, lambda hit: F.array_contains(prefix, hit["shingle"]))[
            "position"
        ]
    )

    def score_end(hit: Column, index: Column) -> Column:
        score = _WINDOW_SCALE_FACTOR * (index + 1) - (hit["position"] - start - index)
        score -= F.when(
            hit["position"] >= F.col("wraps_at"), _WINDOW_SCALE_FACTOR * size
        ).otherwise(0)
        return F.struct(
            score.alias("fits"),
            ((index + 1) / size).alias("containment"),
            hit["position"].alias("last"),
        )

    span_ends = F.filter(
        F.transform(first_hits, score_end),
        lambda end: end["containment"] >= settings.containment,
    )
    last_end = F.try_element_at(span_ends, F.lit(-1)).withField(
        "last", F.array_max(positions)
    )
    match = F.struct(
        "license",
        F.col("end.containment").alias("containment"),
        size.alias("template_shingles"),
        start.alias("first_word"),
        (F.col("end.last") + SHINGLE_WORDS).alias("end_word"),
    )
    return (
        verified.withColumn("start", F.explode(starts))
        .withColumn("rest", F.filter("shared", lambda hit: hit["position"] >= start))
        .filter(F.size(F.array_distinct("rest.shingle")) / size >= settings.containment)
        .withColumn("wraps_at", _optimizer_barrier(wraps_at))
        .withColumn(
            "end",
            _optimizer_barrier(
                F.when(has_extra_repeats, F.array_max(span_ends)).otherwise(last_end)
            ),
        )
        .select("text_key", "template", "end.fits", match.alias("match"))
    )


def _spans_overlap(left: Column, right: Column) -> Column:
    return (left["first_word"] < right["end_word"]) & (
        right["first_word"] < left["end_word"]
    )


def _suppress_overlapping_matches(matches: Column) -> Column:
    """Drop matches that overlap a higher-scoring one. Notices of related licenses differ by only a word or two."""

    def score(match: Column) -> Column:
        # Matched template shingles minus missing ones.
        return F.round((2 * match["containment"] - 1) * match["template_shingles"])

    def suppresses(other: Column, match: Column) -> Column:
        return _spans_overlap(other, match) & (score(other) > score(match))

    return F.filter(
        matches,
        lambda match: ~F.exists(matches, lambda other: suppresses(other, match)),
    )


def _resolve_matches(occurrences: DataFrame) -> DataFrame:
    """Return the best `match` per text and template.

    `is_unrivalled` is true if any occurrence of the template remains after overlap suppression.
    """
    # Group overlapping spans into passages so comparisons stay local, however many notices a text has.
    text_window = Window.partitionBy("text_key").orderBy("match.first_word")
    max_prev_end = F.max("match.end_word").over(
        text_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    passage_start = F.when(
        F.coalesce(max_prev_end, F.lit(0)) <= F.col("match.first_word"),
        F.col("match.first_word"),
    )
    sorted_by_score = F.sort_array(
        F.collect_set(F.struct((-F.col("fits")).alias("slack"), "template", "match"))
    )
    passages = (
        occurrences.withColumn("opening", passage_start)
        .withColumn("passage", F.max("opening").over(text_window))
        .groupBy("text_key", "passage")
        .agg(sorted_by_score.alias("found"))
    )

    def has_notice(notices: Column, x: Column) -> Column:
        return F.exists(
            notices,
            lambda y: (y["template"] == x["template"])
            & _spans_overlap(y["match"], x["match"]),
        )

    def add_if_new(acc: Column, x: Column) -> Column:
        return F.when(has_notice(acc, x), acc).otherwise(F.concat(acc, F.array(x)))

    match = F.col("one.match")
    is_unsuppressed = has_notice(F.col("winners"), F.col("one"))
    rank = F.struct(
        ~is_unsuppressed,
        -match["containment"],
        "one.slack",
        match["first_word"],
        match["end_word"],
    )
    return (
        passages.withColumn(
            "notices", F.aggregate("found", F.slice("found", 1, 1), add_if_new)
        )
        .withColumn(
            "unrivalled",
            _optimizer_barrier(_suppress_overlapping_matches(F.col("notices.match"))),
        )
        .withColumn(
            "winners",
            F.filter(
                "notices",
                lambda notice: F.array_contains("unrivalled", notice["match"]),
            ),
        )
        .select("text_key", "winners", F.explode("found").alias("one"))
        .groupBy("text_key", "one.template")
        .agg(
            F.min_by(match, rank).alias("match"),
            F.max(is_unsuppressed).alias("is_unrivalled"),
        )
    )


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return `doc_id`, the sorted names of detected `licenses` and all verified `matches` for each row of `docs`.

    `notices` maps each license to its template texts. Templates shorter than `SHINGLE_WORDS` words never match.
    A match has `license`, `containment`, `template_shingles`, `first_word` and `end_word`. It describes the template's
    best occurrence in the text, preferring those that count toward `licenses` and breaking ties by earliest position.
    Among overlapping occurrences, only the highest-scoring ones (including ties) count toward `licenses`.

    Null and empty texts have no matches. Duplicate rows and rows with null ids are preserved, and other columns are
    ignored. Only in-vocabulary shingles and ids are shuffled, never the text itself.
    """
    templates, vocabulary = _build_template_index(docs.sparkSession, notices, settings)
    texts = docs.select(
        F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("text_key"), "text"
    )
    verified = _verified(
        _find_candidate_windows(texts, vocabulary), templates, settings
    )
    matches_by_text = (
        _resolve_matches(_find_occurrences(verified, settings))
        .groupBy("text_key")
        .agg(
            F.array_sort(
                F.collect_set(F.when(F.col("is_unrivalled"), F.col("match.license")))
            ).alias("licenses"),
            F.array_sort(F.collect_list("match")).alias("matches"),
        )
    )
    licenses = F.coalesce("licenses", F.array())
    matches = F.coalesce("matches", F.array())
    joined = texts.select("text_key").join(matches_by_text, "text_key", "left")
    return joined.select(
        "text_key.doc_id", licenses.alias("licenses"), matches.alias("matches")
    )
