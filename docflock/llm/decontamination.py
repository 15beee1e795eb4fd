"""Benchmark contamination detection using only built-in DataFrame functions.

Each benchmark item is indexed by its anchor shingles (prefix filtering): enough of its
highest-weight shingles that any passage reaching the similarity threshold must contain one. Every
document shingle is joined against the anchors. Each candidate is then verified by computing the
exact weighted containment of the item's shingles in the surrounding passages.

Optionally, candidates come from SimHash fingerprints instead. Windows about as long as the items
slide over each document, and multi-index hashing on fingerprint blocks finds those within a
Hamming radius.

The corpus is never shuffled: the index is broadcast, and only candidate passages are exchanged.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docflock.llm.documents import (
    broadcast_if_small,
    with_row_key,
    materialize_and_release_shuffle,
)
from docflock.llm.expressions import (
    bind_once,
    quoted_col,
    running_totals,
    text_or_empty,
)
from docflock.operators.sizing import get_broadcast_limit

WORD_PATTERN = r"[A-Z\p{L}\p{N}\p{M}]+"

# Window sizes in words, keyed by their stride over documents. Each item uses the largest size for
# which any copy is guaranteed to contain a full window. The short stride is a fallback for items
# too short for the long stride, and costs nothing if there are none.
WINDOW_SIZES = {2: (4, 8), 7: (7, 14, 21, 28, 42, 56, 84, 112, 168, 252)}

# Document windows of at least this size advance two strides at a time.
_LONG_WINDOW = 42

# The 63 per-bit SimHash counters are packed into 9 longs, each holding 7 counters of 9 bits.
_COUNTER_BITS = 9
_COUNTERS = 7
_FINGERPRINT_BITS = _COUNTER_BITS * _COUNTERS
_COUNTER_LSB_MASK = sum(1 << (_COUNTER_BITS * counter) for counter in range(_COUNTERS))
_EVERY_THIRD_BIT_MASK = sum(1 << bit for bit in range(0, _FINGERPRINT_BITS, 3))
_MAX_COUNT = 2**_COUNTER_BITS - 1

_FRAME_WORDS = 512
_PROBES = 12
_ROW_BYTES = 64


@dataclass(frozen=True)
class MatchRules:
    """Criteria for matching a passage to a benchmark item.

    A passage matches if it contains at least ``min_similarity`` of the total weight of the item's
    distinct shingles of ``shingle_words`` words. Shingles are IDF-weighted: one that occurs in d of
    the N distinct items has weight ln(1 + N / d), so a prompt shared by many items contributes
    little. A passage is any span as long as the item, plus slack for inserted words: three times
    the number of words allowed to differ, rounded up.

    If ``exhaustive`` is false, only fingerprints within Hamming distance ``radius`` are candidates.
    This checks fewer passages when the items contain common phrases, but misses some edited copies.
    More ``blocks`` make the index smaller and less selective without changing the results.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 9
    blocks: int = 5
    exhaustive: bool = True

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.radius < 0
            or not 1 <= self.blocks <= _FINGERPRINT_BITS
        ):
            raise ValueError(
                "shingle_words must be positive, radius not negative, blocks in 1..63"
            )
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")

    @property
    def block_radius(self) -> int:
        """Per-block Hamming radius; fingerprints within ``radius`` meet it in at least one block."""
        return self.radius // self.blocks

    def block_bits(self, block: int) -> list[int]:
        return [1 << bit for bit in range(block, _FINGERPRINT_BITS, self.blocks)]

    def masks(self) -> list[int]:
        return [sum(self.block_bits(block)) for block in range(self.blocks)]

    def flips(self) -> list[tuple[int, int]]:
        """Return every ``(block mask, flip mask)`` pair that flips at most ``block_radius`` bits."""
        return [
            (mask, sum(flipped_bits))
            for block, mask in enumerate(self.masks())
            for num_flips in range(self.block_radius + 1)
            for flipped_bits in combinations(self.block_bits(block), num_flips)
        ]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    rules: MatchRules = MatchRules(),
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``similarity`` and ``start_word`` per document-item match.

    Words are case-insensitive runs of letters and digits. By default, every passage that satisfies
    ``rules`` is found, regardless of punctuation or where it was edited. If several passages match,
    the most similar is reported, with ties broken by earliest position.

    Null and empty texts never match, nor do items shorter than five words or than one shingle.
    Duplicate rows in either input are reported once.
    """
    items_df = _prepare_items(benchmark, item_id_col, item_text_col)
    matches_df = _find_matches(with_row_key(docs, id_col, text_col), items_df, rules)
    item_ids_df = broadcast_if_small(items_df.select("item", "item_id").distinct())
    return matches_df.join(item_ids_df, "item").select(
        F.col("key.id").alias("doc_id"), "item_id", "similarity", "start_word"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    rules: MatchRules = MatchRules(),
) -> DataFrame:
    """Drop the rows of ``docs`` in which ``find_contamination`` finds a benchmark item."""
    keyed_df = with_row_key(docs, id_col, text_col)
    matches_df = _find_matches(
        keyed_df, _prepare_items(benchmark, item_id_col, item_text_col), rules
    )
    return keyed_df.join(
        broadcast_if_small(matches_df.select("key")), "key", "left_anti"
    ).select("row.*")


def _hash_words(text: Column) -> Column:
    # Uppercasing, unlike lowercasing, also normalizes the German sharp s (U+00DF) to "SS".
    return F.transform(
        F.regexp_extract_all(F.upper(text), F.lit(WORD_PATTERN), 0),
        lambda w: F.xxhash64(w),
    )


def _prepare_items(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Hash each item's words. Items with the same words share an ``item`` key and are indexed once."""
    word_hashes = _hash_words(text_or_empty(text_col))
    items_df = benchmark.select(
        quoted_col(id_col).alias("item_id"), word_hashes.alias("words")
    )
    return materialize_and_release_shuffle(
        items_df.withColumn("item", F.xxhash64("words")), "items"
    )


def _find_matches(
    keyed_df: DataFrame, items_df: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return the materialized matches in ``keyed_df`` as ``(key, item, similarity, start_word)``.

    If the benchmark index is too large to broadcast, it is partitioned and the corpus is scanned
    once per partition.
    """
    length = F.size("words")
    window = F.coalesce(
        *(
            F.when(
                length >= size + stride * (1 + (size >= _LONG_WINDOW)) - 1,
                F.struct(F.lit(stride).alias("stride"), F.lit(size).alias("size")),
            )
            for stride, sizes in reversed(WINDOW_SIZES.items())
            for size in reversed(sizes)
        )
    )
    items_df = (
        items_df.select("item", "words", length.alias("length"), window.alias("window"))
        .filter(F.col("window").isNotNull() & (F.col("length") >= rules.shingle_words))
        .select("item", "words", "length", "window.*")
        .distinct()
    )
    if rules.exhaustive:
        items_df = items_df.withColumn("stride", F.lit(1))
        index_rows = F.col("length").cast("long")
    else:
        index_rows = (F.col("length") - F.col("size") + 1).cast("long") * len(
            rules.flips()
        )
    items_df = materialize_and_release_shuffle(
        items_df.withColumn("bytes", _ROW_BYTES * (index_rows + F.col("length"))),
        "items",
    )
    num_items, total_bytes = items_df.agg(F.count("*"), F.sum("bytes")).first()
    shingles_df = materialize_and_release_shuffle(
        _build_weighted_shingles(items_df, num_items, rules.shingle_words),
        "item-shingles",
    )

    broadcast_limit = get_broadcast_limit(keyed_df.sparkSession)
    num_partitions = max(
        1,
        min(num_items, math.ceil(1.25 * (total_bytes or 0) / max(1, broadcast_limit))),
    )
    items_df = items_df.withColumn("part", F.pmod("item", F.lit(num_partitions)))
    scans_df = items_df.groupBy("part", "stride").agg(
        F.sum("bytes"),
        F.max(_passage_length(rules)),
        F.sort_array(F.collect_set("size")),
    )
    words_df = keyed_df.select("key", _hash_words(F.col("text")).alias("words"))
    matches_df = keyed_df.limit(0).select(
        "key",
        F.lit(0).cast("long").alias("item"),
        F.lit(0.0).alias("similarity"),
        F.lit(0).alias("start_word"),
    )
    for partition, stride, index_bytes, max_passage_length, sizes in scans_df.collect():
        scan_items_df = items_df.filter(
            (F.col("part") == partition) & (F.col("stride") == stride)
        )
        maybe_broadcast = (
            F.broadcast if index_bytes <= broadcast_limit else lambda df: df
        )
        weights_df = shingles_df.join(scan_items_df, "item", "left_semi")
        if rules.exhaustive:
            doc_shingles_df = _explode_shingles(
                words_df, rules.shingle_words, 2 * max_passage_length
            )
            hits_df = doc_shingles_df.join(
                maybe_broadcast(
                    _select_anchor_shingles(scan_items_df, weights_df, rules)
                ),
                "shingle",
            )
        else:
            windows_df = _fingerprint_windows(
                words_df, F.lit(sizes), stride, max(sizes), 2 * max_passage_length
            )
            candidates_df = _find_candidates(
                windows_df,
                maybe_broadcast(_build_window_index(scan_items_df, sizes, rules)),
                rules,
            )
            hits_df = _prefilter_candidates(
                candidates_df, maybe_broadcast(weights_df), rules
            )
        verified_df = _verify_candidates(hits_df, maybe_broadcast(weights_df), rules)
        matches_df = matches_df.union(
            materialize_and_release_shuffle(verified_df, "contamination")
        )
    return matches_df


def _hash_shingle(start: Column, width: int) -> Column:
    return F.xxhash64(*(F.get("words", start + offset) for offset in range(width)))


def _build_weighted_shingles(items_df: DataFrame, count: int, width: int) -> DataFrame:
    """Return each item's distinct shingles with an integer IDF ``weight`` and the item's ``total``."""
    starts = F.explode(F.sequence(F.lit(0), F.col("length") - width))
    shingles_df = (
        items_df.select("item", "words", starts.alias("first"))
        .select("item", _hash_shingle(F.col("first"), width).alias("shingle"))
        .distinct()
    )
    weight = F.ceil(2**20 * F.log1p(count / F.count("*")))
    weighted_df = shingles_df.join(
        shingles_df.groupBy("shingle").agg(weight.alias("weight")), "shingle"
    )
    return weighted_df.join(
        weighted_df.groupBy("item").agg(F.sum("weight").alias("total")), "item"
    )


def _passage_length(rules: MatchRules) -> Column:
    """Return the passage length in words for an item of ``length`` words."""
    slack = F.floor(F.col("length") * (1 - rules.min_similarity)).cast("int") + 1
    return F.col("length") + 3 * slack


def _select_anchor_shingles(
    items_df: DataFrame, weights_df: DataFrame, rules: MatchRules
) -> DataFrame:
    """Drop each item's lowest-weight shingles, which together cannot reach ``min_similarity``."""
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("item").orderBy("weight", "shingle")
    )
    return (
        weights_df.withColumn("share", cumulative_weight / F.col("total"))
        .filter(F.col("share") >= rules.min_similarity)
        .join(items_df, "item")
        .select("shingle", "item", "length")
    )


def _explode_shingles(words_df: DataFrame, width: int, margin: int) -> DataFrame:
    """Return one row per word position with the ``shingle`` that starts there.

    To keep rows small, ``words`` is sliced to one frame of the text plus ``margin`` words on each
    side. ``base`` is the slice's offset in the text, and ``at`` the shingle's offset in the slice.
    """
    frame_offset = F.col("frame") - F.col("base")
    last_start = F.least(frame_offset + _FRAME_WORDS - 1, F.size("words") - width)
    return (
        words_df.withColumn(
            "frame",
            _explode_nonempty(
                F.sequence(F.lit(0), F.size("words"), F.lit(_FRAME_WORDS))
            ),
        )
        .withColumn("base", F.greatest(F.col("frame") - margin, F.lit(0)))
        .withColumn(
            "words", F.slice("words", F.col("base") + 1, _FRAME_WORDS + 2 * margin)
        )
        .withColumn(
            "at",
            _explode_nonempty(
                F.sequence(frame_offset, F.greatest(frame_offset, last_start))
            ),
        )
        .withColumn("shingle", _hash_shingle(F.col("at"), width))
    )


def _fingerprint_windows(
    words_df: DataFrame, sizes: Column, stride: int, largest: int, margin: int
) -> DataFrame:
    """Compute the SimHash ``fingerprint`` of each window of ``sizes`` words, every ``stride`` words.

    Texts are split into overlapping frames short enough not to overflow the packed counters. Each
    frame holds prefix sums of the bit counts, so a window of any size costs one subtraction.
    ``words`` is sliced to the frame plus ``margin`` words on each side. ``base`` is the slice's
    offset in the text, and ``at`` the window's offset in the slice.
    """
    steps_per_frame = (_MAX_COUNT - largest) // stride
    frame_stride = steps_per_frame * stride
    base = F.greatest(F.col("frame") - margin, F.lit(0))
    frames_df = (
        words_df.withColumn(
            "frame",
            _explode_nonempty(
                F.sequence(F.lit(0), F.size("words"), F.lit(frame_stride))
            ),
        )
        .withColumns({"base": base, "lead": F.col("frame") - base})
        .withColumn(
            "words",
            F.slice("words", F.col("base") + 1, frame_stride + largest + 2 * margin),
        )
        .withColumn(
            "counts",
            _cumulative_bit_counts(stride, steps_per_frame + largest // stride),
        )
    )
    steps_per_window = (F.col("size") / stride).cast("int")
    last_step = F.least(F.size("counts") - F.col("covered"), F.lit(steps_per_frame)) - 1
    step_increment = F.when(F.col("size") >= _LONG_WINDOW, min(stride, 2)).otherwise(1)
    start_counts, end_counts = (
        F.get("counts", F.col("step") + offset) for offset in (0, F.col("covered"))
    )
    return (
        frames_df.withColumn("size", _explode_nonempty(sizes))
        .withColumn("covered", steps_per_window)
        .filter(last_step >= 0)
        .withColumn(
            "step", _explode_nonempty(F.sequence(F.lit(0), last_step, step_increment))
        )
        .withColumns({"before": start_counts, "after": end_counts})
        .withColumns(
            {
                "fingerprint": _majority_bits(),
                "at": F.col("lead") + F.col("step") * stride,
            }
        )
    )


def _explode_nonempty(values: Column) -> Column:
    """Explode an array that is known to be non-empty.

    ``explode_outer`` stops Catalyst from inferring a filter that would evaluate the array twice.
    """
    return F.explode_outer(values)


def _cumulative_bit_counts(stride: int, num_steps: int) -> Column:
    """Return prefix sums of the per-bit counts of a frame's word hashes after 0, 1, 2, ... strides.

    The few hashes in each stride are first summed in 3-bit counters, which takes a third of the
    operations.
    """

    def count_bits_narrow(hashes: Column) -> Column:
        sums = (
            reduce(
                operator.add,
                (
                    F.shiftright(hashes[n], shift).bitwiseAND(_EVERY_THIRD_BIT_MASK)
                    for n in range(stride)
                ),
            )
            for shift in range(3)
        )
        return F.array(*sums)

    def widen_counters(narrow_counts: Column) -> Column:
        shifted_counts = (
            F.shiftright(narrow_counts[n % 3], n - n % 3) for n in range(_COUNTER_BITS)
        )
        return F.array(
            *(counts.bitwiseAND(7 * _COUNTER_LSB_MASK) for counts in shifted_counts)
        )

    def count_stride_bits(step: Column) -> Column:
        start = F.col("lead") + step * stride
        hashes = F.array(*(F.get("words", start + offset) for offset in range(stride)))
        return bind_once(bind_once(hashes, count_bits_narrow), widen_counters)

    def add_counts(left: Column, right: Column) -> Column:
        return F.zip_with(left, right, lambda a, b: a + b)

    num_full_steps = F.least(
        ((F.size("words") - F.col("lead")) / stride).cast("int"), F.lit(num_steps)
    )
    step_indices = F.when(
        num_full_steps > 0, F.sequence(F.lit(0), num_full_steps - 1)
    ).otherwise(F.array())
    zero = F.array_repeat(F.lit(0).cast("long"), _COUNTER_BITS)
    return running_totals(
        F.transform(step_indices, count_stride_bits), zero, add_counts, chunk=8
    )


def _majority_bits() -> Column:
    """Return the bits that are set in more than half of a window's word hashes.

    Adding a bias makes exactly those counters carry into their most significant bit.
    """
    msb = _COUNTER_BITS - 1
    bias = (2**msb - 1 - F.shiftright("size", 1)).cast("long") * _COUNTER_LSB_MASK
    bits = []
    for shift in range(_COUNTER_BITS):
        counts = F.get("after", shift) - F.get("before", shift)
        bits.append(
            F.shiftleft(
                F.shiftright(counts + bias, msb).bitwiseAND(_COUNTER_LSB_MASK), shift
            )
        )
    # Keep the result non-nullable. Otherwise a join would evaluate it again for a null check, and
    # the generated method would be too large for the JVM to compile.
    return F.coalesce(reduce(lambda left, right: left.bitwiseOR(right), bits), F.lit(0))


def _block_key(fingerprint: Column) -> Column:
    return F.xxhash64("size", "mask", fingerprint.bitwiseAND(F.col("mask"))).alias(
        "block_key"
    )


def _build_window_index(
    items_df: DataFrame, sizes: list[int], rules: MatchRules
) -> DataFrame:
    """Index every item window by each fingerprint block and its variants within ``block_radius``."""
    flips_sql = ", ".join(f"struct({mask}L, {flip}L)" for mask, flip in rules.flips())
    windows_df = _fingerprint_windows(
        items_df, F.array("size"), stride=1, largest=max(sizes), margin=0
    ).select(
        "item",
        "length",
        "size",
        (F.col("base") + F.col("at")).alias("offset"),
        F.col("fingerprint").alias("item_print"),
    )
    variants_df = windows_df.select(
        "*", F.inline(F.expr(f"array({flips_sql})")).alias("mask", "flip")
    )
    join_key = _block_key(F.col("item_print").bitwiseXOR(F.col("flip")))
    return variants_df.select(join_key, "item_print", "item", "length", "offset")


def _find_candidates(
    windows_df: DataFrame, index_df: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return window pairs within the Hamming radius, deduplicated by their first matching block."""
    masks = [F.lit(mask).cast("long") for mask in rules.masks()]
    differing_bits = F.col("fingerprint").bitwiseXOR(F.col("item_print"))
    first_mask = F.coalesce(
        *(
            F.when(
                F.bit_count(differing_bits.bitwiseAND(mask)) <= rules.block_radius, mask
            )
            for mask in masks
        )
    )
    return (
        windows_df.withColumn("mask", F.explode(F.array(*masks)))
        .withColumn("block_key", _block_key(F.col("fingerprint")))
        .join(index_df, "block_key")
        .filter(
            (F.bit_count(differing_bits) <= rules.radius)
            & (F.col("mask") == first_mask)
        )
    )


def _prefilter_candidates(
    candidates_df: DataFrame, weights_df: DataFrame, rules: MatchRules
) -> DataFrame:
    """Drop likely false positives, where no shingle sampled from the span belongs to the item."""
    start = F.col("at") - F.col("offset")
    span = F.col("length") - rules.shingle_words
    probes = F.sequence(start, start + span, (span / _PROBES).cast("int") + 1)
    return (
        candidates_df.withColumn("probe", _explode_nonempty(probes))
        .withColumn("shingle", _hash_shingle(F.col("probe"), rules.shingle_words))
        .join(weights_df, ["item", "shingle"], "left_semi")
    )


def _verify_candidates(
    hits_df: DataFrame, weights_df: DataFrame, rules: MatchRules
) -> DataFrame:
    """Score every passage around each hit and keep the best match per document and item.

    Hits tend to cluster, so their positions are bucketed into regions and deduplicated. Scoring
    uses a sweep line: a shingle counts towards the passages that contain it and start after its
    previous occurrence. Its weight is added at the first such start and subtracted after the last,
    so one running sum scores all passages.
    """
    hit_position = F.col("base") + F.col("at")
    passage_length = F.col("reach")
    position = F.col("place")
    region_start = F.greatest(
        hit_position - F.pmod(hit_position, passage_length) - passage_length, F.lit(0)
    )
    region_words = F.slice(
        "words", region_start - F.col("base") + 1, 3 * passage_length
    )
    last_start = F.greatest(F.size("words") - rules.shingle_words, F.lit(0))
    matched_shingles_df = (
        hits_df.withColumn("reach", _passage_length(rules))
        .select(
            "key",
            "item",
            "reach",
            region_start.alias("region"),
            region_words.alias("words"),
        )
        .distinct()
        .withColumn("place", _explode_nonempty(F.sequence(F.lit(0), last_start)))
        .withColumn("shingle", _hash_shingle(position, rules.shingle_words))
        .join(weights_df, ["item", "shingle"])
    )
    occurrence_window = Window.partitionBy("key", "item", "region", "shingle").orderBy(
        "place"
    )
    first_start = F.greatest(
        F.lag("place").over(occurrence_window) + 1,
        position + rules.shingle_words - passage_length,
    )
    weight_deltas = F.array(
        F.struct(F.col("since").alias("start"), F.col("weight").alias("change")),
        F.struct(position.alias("start"), (-F.col("weight")).alias("change")),
    )
    # The best passage starts at a shingle, so score it just before that weight is subtracted.
    preceding_window = (
        Window.partitionBy("key", "item", "region")
        .orderBy("start", F.desc("change"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_word = F.col("region") + F.col("start")
    return (
        matched_shingles_df.withColumn("since", first_start)
        .select("key", "item", "region", "total", F.inline(weight_deltas))
        .withColumn(
            "similarity", F.sum("change").over(preceding_window) / F.col("total")
        )
        .filter((F.col("change") < 0) & (F.col("similarity") >= rules.min_similarity))
        .groupBy("key", "item")
        .agg(
            F.max("similarity").alias("similarity"),
            F.min_by(start_word, F.struct(-F.col("similarity"), start_word)).alias(
                "start_word"
            ),
        )
    )
