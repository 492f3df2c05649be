"""Near-duplicate detection using SimHash and multi-index hashing.

Fingerprints are split into segments, each indexed in its own table. Two fingerprints within a small
Hamming distance must be even closer in at least one segment (Norouzi, Punjani and Fleet, "Fast
search in Hamming space with multi-index hashing", 2012). Each fingerprint therefore probes every
table with a small Hamming ball around its segment value, and candidate pairs are verified using
the full distance. There are no false negatives.
"""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemirror.llm.arrays import concat_ranges, slices_by_weight
from pagemirror.llm.classes import skew_safe_join, with_component_ids
from pagemirror.llm.frames import (
    DOCUMENT_KEY,
    shard_count,
    bind_shard_function,
    materialize,
    version,
)
from pagemirror.llm.text import lower_ascii, split_on_whitespace, text_or_empty

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# A key with more index entries or probes than this is considered hot and split into tiles.
ROWS_PER_TILE = 2048

_ROWS_PER_SHARD = 2**18
_PAIRS_PER_BLOCK = 2**21

# A rough estimate of how many distances can be checked in the time it takes to shuffle a probe.
_CHECKS_PER_PROBE = 100


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    n_segments: int | None = None,
) -> DataFrame:
    """Return the `doc_id`, `version`, `fingerprint` and `component_id` of each row.

    `component_id` is the smallest id in the connected component, where edges connect fingerprints
    within Hamming distance `max_distance`. Texts without words have fingerprint 0 and are clustered
    like any other. Rows with a null id get a fingerprint, but no edges and a null component.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    edges = find_hamming_edges(
        fingerprints.dropna().select("fingerprint"), max_distance, n_segments
    )
    return with_component_ids(fingerprints, "fingerprint", edges)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Compute each row's `fingerprint`: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased first. A text shorter than `shingle_words` forms a single shingle.
    """
    words, start = F.col("words"), F.col("start")
    last_start = F.greatest(F.size(words) - shingle_words, F.lit(0))
    shingle = F.concat_ws(" ", *(F.get(words, start + i) for i in range(shingle_words)))
    shingle_hashes = (
        docs.select(
            F.col("doc_id").cast("long"),
            version().alias("version"),
            F.xxhash64(text_or_empty()).alias("content"),
            F.spark_partition_id().alias("split"),
            split_on_whitespace(lower_ascii(text_or_empty())).alias("words"),
        )
        .withColumn("start", F.explode_outer(F.sequence(F.lit(0), last_start)))
        .withColumn("hash", F.when(F.size(words) > 0, F.xxhash64(shingle)).otherwise(0))
    )
    # Each sum packs the counters for two bit positions, one per 32-bit half. Partial aggregation
    # reduces each text to one row before the shuffle.
    lanes = [
        F.sum(F.shiftrightunsigned("hash", bit).bitwiseAND(2**32 + 1)).alias(
            f"lane{bit}"
        )
        for bit in range(32)
    ]
    # Also group by input partition, so that no single task has to re-emit all duplicates of a row.
    bit_counts = shingle_hashes.groupBy(*DOCUMENT_KEY, "content", "split").agg(
        F.count("*").alias("n_shingles"), F.count_if(start == 0).alias("n_rows"), *lanes
    )
    fingerprint = sum(
        F.shiftleft(_majority_bit(bit).cast("long"), bit) for bit in range(64)
    )
    row_fingerprint = F.explode(
        F.array_repeat(fingerprint, F.col("n_rows").cast("int"))
    )
    return bit_counts.select(*DOCUMENT_KEY, row_fingerprint.alias("fingerprint"))


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_segments: int | None = None,
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Return edges (`a`, `b`) that connect `fingerprint` values within `max_distance`.

    Each task returns only a spanning forest of its verified pairs. This preserves the connected
    components, while a large near-duplicate cluster yields about one edge per member. `n_segments`
    affects only performance and defaults to the result of `choose_segment_count`.
    """
    if n_segments is not None and not 2 <= n_segments <= 64:
        raise ValueError("a fingerprint has 2 to 64 segments")
    fingerprints = materialize(fingerprints.distinct())
    n_fingerprints = fingerprints.count()
    n_segments = n_segments or choose_segment_count(n_fingerprints, max_distance)
    hamming_balls = _hamming_balls(max_distance, n_segments)
    rows = _tile_hot_keys(
        _build_entries_and_probes(fingerprints, hamming_balls), rows_per_tile
    )
    n_rows = n_fingerprints * sum(
        len(flips) // 2 + 2 for flips in hamming_balls.values()
    )
    shard = F.pmod(
        "tile", F.lit(shard_count(fingerprints.sparkSession, n_rows, _ROWS_PER_SHARD))
    )
    verify = bind_shard_function(_build_spanning_forest, max_distance)
    return materialize(rows.groupBy(shard).applyInArrow(verify, "a bigint, b bigint"))


def choose_segment_count(n_fingerprints: int, max_distance: int = MAX_DISTANCE) -> int:
    """Choose 2 or 3 segments to minimize the estimated cost of probes and random collisions.

    At a distance of 4, 3 segments need 25 probes per fingerprint, with a collision rate of 1 in
    100,000. With 2 segments it is 280 probes and 1 in 15 million, which is cheaper beyond a few
    billion fingerprints.
    """

    def estimate_cost(n_segments: int) -> float:
        return sum(
            math.comb(len(bits), n_flips)
            * (_CHECKS_PER_PROBE + n_fingerprints / 2 ** len(bits))
            for bits, threshold in _build_segments(max_distance, n_segments)
            for n_flips in range(threshold)
        )

    return min(3, 2, key=estimate_cost)


def _majority_bit(bit: int) -> Column:
    n_set = F.shiftrightunsigned(f"lane{bit % 32}", bit // 32 * 32).bitwiseAND(
        2**32 - 1
    )
    return n_set * 2 > F.col("n_shingles")


def _build_segments(max_distance: int, n_segments: int) -> list[tuple[np.ndarray, int]]:
    """Return each segment's bit positions and exclusive Hamming distance threshold.

    The thresholds sum to more than `max_distance`, so any pair within that distance is below the
    threshold in at least one segment.
    """
    segments = np.array_split(np.arange(64), n_segments)
    return [
        (bits, len(range(i, max_distance + 1, n_segments)))
        for i, bits in enumerate(segments)
    ]


def _hamming_balls(max_distance: int, n_segments: int) -> dict[int, list[int]]:
    """Map each segment's mask to all XOR masks that flip fewer of its bits than its threshold."""
    hamming_balls = {}
    for bits, threshold in _build_segments(max_distance, n_segments):
        bit_masks = (np.int64(1) << bits).tolist()
        if threshold:
            flips = (combinations(bit_masks, n_bits) for n_bits in range(threshold))
            hamming_balls[sum(bit_masks)] = [
                sum(subset) for subsets in flips for subset in subsets
            ]
    return hamming_balls


def _build_entries_and_probes(
    fingerprints: DataFrame, hamming_balls: dict[int, list[int]]
) -> DataFrame:
    """Emit each fingerprint's index entry and probe rows per segment, with their join `key`.

    To avoid symmetric lookups, a segment value only probes values less than or equal to itself.
    """
    segments = [
        F.struct(F.lit(mask).cast("long"), F.lit(np.array(flips)), F.lit(is_probe))
        for mask, ball in hamming_balls.items()
        for is_probe, flips in ((False, [0]), (True, ball))
    ]
    specs = F.array(*segments).cast(
        "array<struct<mask long, flips array<long>, is_probe boolean>>"
    )
    segment_value = F.col("fingerprint").bitwiseAND(F.col("mask"))
    lookup_value = segment_value.bitwiseXOR(F.col("flip"))
    return (
        fingerprints.select("fingerprint", F.inline(specs))
        .withColumn("flip", F.explode("flips"))
        .where(lookup_value <= segment_value)
        .select(
            F.xxhash64("mask", lookup_value).alias("key"), "is_probe", "fingerprint"
        )
    )


def _tile_hot_keys(rows: DataFrame, rows_per_tile: int) -> DataFrame:
    """Salt hot keys into a grid of tiles, so that each probe-entry pair is in exactly one tile."""
    is_probe = F.col("is_probe")
    sides = {"entry_share": ~is_probe, "probe_share": is_probe}
    n_salts = [
        F.ceil(F.count_if(cond) / rows_per_tile).alias(name)
        for name, cond in sides.items()
    ]
    hot_keys = rows.groupBy("key").agg(*n_salts).where(F.greatest(*sides) > 1)
    rows = skew_safe_join(rows, hot_keys, "key", "fingerprint", "left").fillna(
        1, list(sides)
    )
    rows = rows.where(F.least(*sides) > 0)
    for name, is_salted_side in sides.items():
        row_salt = F.array(F.pmod(F.xxhash64("fingerprint"), name))
        salts = F.when(is_salted_side, row_salt).otherwise(
            F.sequence(F.lit(0), F.col(name) - 1)
        )
        rows = rows.withColumn(name, F.explode(salts))
    return rows.select(
        F.xxhash64("key", *sides).alias("tile"), "is_probe", "fingerprint"
    )


def _build_spanning_forest(max_distance: int, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("tile")
    tiles = rows["tile"].to_numpy()
    is_probe = rows["is_probe"].to_numpy()
    fingerprints, nodes = np.unique(rows["fingerprint"].to_numpy(), return_inverse=True)
    entries = nodes[~is_probe]
    probes = nodes[is_probe]
    bits = fingerprints.view(np.uint64)
    match_starts = tiles[~is_probe].searchsorted(tiles[is_probe])
    n_matches = tiles[~is_probe].searchsorted(tiles[is_probe], "right") - match_starts

    roots = np.arange(len(fingerprints))
    for block in slices_by_weight(n_matches, _PAIRS_PER_BLOCK):
        a = np.repeat(probes[block], n_matches[block])
        b = entries[concat_ranges(match_starts[block], n_matches[block])]
        within_distance = np.bitwise_count(bits[a] ^ bits[b]) <= max_distance
        roots = _union_roots(roots, a[within_distance], b[within_distance])
    is_non_root = fingerprints != fingerprints[roots]
    return pa.table(
        {"a": fingerprints[is_non_root], "b": fingerprints[roots][is_non_root]}
    )


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of each (`a`, `b`) pair with vectorized union-find, keeping the lower root."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
