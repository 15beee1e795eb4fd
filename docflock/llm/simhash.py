"""Near-duplicate detection using SimHash and exact, tiled Hamming distance comparison.

Fingerprints are deduplicated first, then packed into bounded-size tiles by population count
(popcount). The Hamming distance between two fingerprints is at least the difference between their
popcounts, so tiles whose popcounts differ by more than the radius are never compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflock.llm.components import connected_components
from docflock.llm.documents import (
    broadcast_if_small,
    with_row_key,
    materialize_and_release_shuffle,
    limit_arrow_batch_size,
)
from docflock.operators.sizing import join_lookup

FINGERPRINT_BITS = 64
HASH_SEED = 42

# Number of fingerprint pairs or shingles processed at a time; sized to fit the CPU cache.
_BLOCK_SIZE = 2**16


def find_near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    radius: int = 4,
    tile_rows: int = 2**16,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a 64-bit long) and ``component_id`` for each input row.

    Documents are linked if their fingerprints are within Hamming distance ``radius``, and
    ``component_id`` is the smallest id in the connected component. Null texts and texts without
    words have fingerprint zero and are linked like any other. A component containing only null ids
    has a null ``component_id``. ``tile_rows`` bounds the work and memory of each tile comparison
    and does not affect the result.
    """
    groups_df = _with_group_representatives(
        with_row_key(docs, id_col, text_col), shingle_words, radius, tile_rows
    )
    return groups_df.select(
        F.col("key.id").alias("doc_id"),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    radius: int = 4,
    tile_rows: int = 2**16,
) -> DataFrame:
    """Deduplicate ``docs``, keeping only the row with the smallest id in each near-duplicate group.

    Ties are broken by a hash of the text, then by the remaining columns.
    """
    keyed_df = with_row_key(docs, id_col, text_col)
    duplicate_keys_df = (
        _with_group_representatives(keyed_df, shingle_words, radius, tile_rows)
        .groupBy("key", (F.col("key") == F.col("leader")).alias("leads"))
        .count()
        .filter(~F.col("leads") | (F.col("count") > 1))
    )
    duplicate_keys_df = materialize_and_release_shuffle(duplicate_keys_df, "duplicates")
    deduplicated_df = keyed_df.join(
        broadcast_if_small(duplicate_keys_df), "key", "left_anti"
    ).select("row")
    tied_keys_df = duplicate_keys_df.filter("leads")
    if not tied_keys_df.isEmpty():
        tied_rows_df = keyed_df.join(
            broadcast_if_small(tied_keys_df), "key", "left_semi"
        )
        representatives_df = tied_rows_df.groupBy("key").agg(
            F.min_by("row", F.to_json("row")).alias("row")
        )
        deduplicated_df = deduplicated_df.union(representatives_df.select("row"))
    return deduplicated_df.select("row.*")


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash from the XXH64 hashes of its word shingles.

    A bit is set if it is set in more than half of the hashes. Words are split on ASCII whitespace,
    and only A-Z are lower-cased. A text with fewer than ``shingle_words`` words is a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _BLOCK_SIZE):
        bits = np.unpackbits(hashes[start : start + _BLOCK_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def link_fingerprints(
    fingerprints_df: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Return edges ``(a, b)`` that connect distinct fingerprints within Hamming distance ``radius``.

    Each pair of tiles emits only a spanning forest. This preserves the connected components exactly
    while avoiding a quadratic number of edges for large clusters of near-duplicates.
    """
    bucketed_df = fingerprints_df.select(
        "fingerprint",
        F.bit_count("fingerprint").alias("ones"),
        F.explode(
            _assign_lsh_buckets(fingerprints_df.count(), radius, tile_rows)
        ).alias("lane"),
    )
    join_keys = ["lane", "ones"]
    with_counts_df = join_lookup(
        bucketed_df,
        bucketed_df.groupBy(*join_keys).count(),
        join_keys,
        "count",
        ["fingerprint"],
    )
    salt = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("count") / tile_rows))
    tiles_df = with_counts_df.groupBy(*join_keys, salt.alias("part")).agg(
        F.collect_list("fingerprint").alias("prints")
    )
    tile_id = F.struct("ones", "part")
    probe_tiles_df = tiles_df.select(
        "lane",
        tile_id.alias("origin"),
        F.col("prints").alias("visiting"),
        F.explode(F.sequence("ones", F.col("ones") + radius)).alias("ones"),
    )
    num_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        probe_tiles_df.join(tiles_df, join_keys)
        .filter(F.col("origin") <= tile_id)
        .repartition(num_partitions, *join_keys, "part", "origin")
        .select("visiting", "prints")
        .mapInArrow(partial(_link_tiles, radius=radius), "a long, b long")
    )


def _with_group_representatives(
    keyed_df: DataFrame, shingle_words: int, radius: int, tile_rows: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader``, its group representative's key.

    The representative has the smallest key in the group, with null ids sorted last.
    """
    if shingle_words < 1 or tile_rows < 1 or not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(
            "shingle_words and tile_rows must be positive, and radius in 0..63"
        )
    limit_arrow_batch_size(keyed_df.sparkSession)

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprints_df = keyed_df.select(
        "key", simhash_udf(F.col("text").cast("binary")).alias("fingerprint")
    )
    fingerprints_df = materialize_and_release_shuffle(fingerprints_df, "fingerprints")
    sort_key = F.struct(F.col("key.id").isNull().alias("unnamed"), "key")
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("copies")
    )
    distinct_df = materialize_and_release_shuffle(distinct_df, "distinct-fingerprints")

    components_df = connected_components(
        link_fingerprints(distinct_df, radius, tile_rows)
    )
    members_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members_df = materialize_and_release_shuffle(
        members_df.withColumn("root", F.coalesce("root", "fingerprint")), "members"
    )
    groups_df = members_df.groupBy("root").agg(
        F.min("first")["key"].alias("leader"),
        F.count("*").alias("prints"),
        F.sum("copies").alias("documents"),
    )
    representative_lookup_df = join_lookup(
        members_df,
        groups_df.filter(F.col("documents") > 1),
        ["root"],
        "prints",
        ["fingerprint"],
    ).select("fingerprint", "leader", "copies")
    joined_df = join_lookup(
        fingerprints_df,
        representative_lookup_df,
        ["fingerprint"],
        "copies",
        ["key"],
        "left",
    )
    return joined_df.select(
        "key", "fingerprint", F.coalesce("leader", "key").alias("leader")
    )


def _assign_lsh_buckets(count: int, radius: int, tile_rows: int) -> Column:
    """Return a fingerprint's LSH bucket ids. Any two within ``radius`` share at least one bucket.

    With a single bucket, the work is quadratic in ``count``. When split into ``radius + m`` bands,
    fingerprints within the radius match on at least m of them. Bucketing on each combination of m
    bands therefore misses no pairs and keeps bucket sizes close to ``tile_rows``. The value of m is
    chosen to minimise the number of comparisons.
    """

    def count_buckets_per_table(matching_bands: int) -> int:
        key_bits = FINGERPRINT_BITS * matching_bands // max(1, radius + matching_bands)
        return max(1, min(count // tile_rows, 2**key_bits))

    matching_bands = min(
        range(4), key=lambda m: math.comb(radius + m, m) / count_buckets_per_table(m)
    )
    num_bands = radius + matching_bands
    num_buckets = count_buckets_per_table(matching_bands)
    bucket_ids = []
    for table_index, bands in enumerate(combinations(range(num_bands), matching_bands)):
        mask = sum(
            1 << bit
            for bit in range(FINGERPRINT_BITS - 1)
            if bands and bit % num_bands in bands
        )
        band_hash = F.xxhash64(F.col("fingerprint").bitwiseAND(mask))
        bucket_ids.append(
            table_index * num_buckets + F.pmod(band_hash, F.lit(num_buckets))
        )
    return F.array(*bucket_ids)


def _link_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left_tile, right_tile in zip(*batch.columns):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            nodes = np.union1d(left, right)
            roots = np.arange(len(nodes))
            for pairs in _find_near_pairs(
                left.view(np.uint64), right.view(np.uint64), radius
            ):
                _union_sets(
                    roots,
                    *(np.searchsorted(nodes, side.view(np.int64)) for side in pairs),
                )
            child_indices = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"a": nodes[child_indices], "b": nodes[roots[child_indices]]}
            )


def _find_near_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded-size batches of unequal fingerprint pairs within Hamming distance ``radius``.

    The popcount bound also applies to each 16-bit quarter of a fingerprint, which prunes most of
    the sub-tiles within a pair of tiles.
    """
    left_popcounts, left_subtile_ids = _quarter_popcounts(left)
    right_popcounts, right_subtile_ids = _quarter_popcounts(right)
    for subtile_id, popcounts in enumerate(left_popcounts):
        candidates = right[
            (np.abs(right_popcounts - popcounts).sum(axis=1) <= radius)[
                right_subtile_ids
            ]
        ]
        subtile = left[left_subtile_ids == subtile_id]
        step = max(1, _BLOCK_SIZE // max(1, len(candidates)))
        for start in range(0, len(subtile), step):
            distances = np.bitwise_count(
                subtile[start : start + step, None] ^ candidates
            )
            is_near = (distances <= radius) & (distances > 0)
            if is_near.any():
                rows, columns = np.nonzero(is_near)
                yield subtile[start + rows], candidates[columns]


def _quarter_popcounts(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 4-tuples of per-quarter popcounts and each fingerprint's index into them."""
    packed = np.bitwise_count(fingerprints.view(np.uint16)).view(np.uint32)
    distinct, subtile_ids = np.unique(packed, return_inverse=True)
    return distinct.view(np.int8).reshape(-1, 4), subtile_ids


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each node pair's sets in place; ``roots`` maps every node to its set's smallest node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
