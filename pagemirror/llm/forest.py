"""Approximate nearest neighbour search with a locality-sensitive hashing (LSH) forest.

Each tree is a sorted array of random-hyperplane hashes, one per vector. A search starts at the
longest prefix match in any tree, then shortens the prefix across all trees together and computes
distances to the new candidates (Bawa, Condie and Ganesan, "LSH Forest", 2005). It stops once any
closer vector would probably have been found (Aumüller et al., "PUFFINN", 2019), so recall does not
depend on dataset size or tuning.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemirror.llm.arrays import is_run_start, concat_ranges
from pagemirror.llm.frames import bind_shard_function, materialize, deduplicate_hot_keys

# Each 64-bit key holds the tree number in its first byte and the hash in the remaining bits.
HASH_BITS = 56

_MIN_SHARDS = 4
_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class ForestSettings:
    """Search settings. A task indexes `vectors_per_shard` vectors for `queries_per_block` queries."""

    recall: float = 0.95
    n_trees: int = 128
    vectors_per_shard: int = 2**15
    queries_per_block: int = 2**15

    def __post_init__(self):
        if not (0 < self.recall <= 1 and 1 <= self.n_trees <= 254):
            raise ValueError(
                "recall must be above 0 and 1 at most, with 1 to 254 trees"
            )


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the approximate `k` nearest neighbours as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns; other columns are ignored. The score is the
    exact Euclidean distance, with ties broken by the smaller id. A query never matches its own id
    or a vector of a different dimension, and returns all other vectors if there are at most `k`.
    Duplicate rows count once. Rows with a null id, or whose vector is null, zero or not entirely
    finite, are excluded.
    """
    queries = materialize(_filter_valid_vectors(queries))
    vectors = _filter_valid_vectors(vectors)
    n_blocks = queries.count() // settings.queries_per_block + 1
    n_shards = max(vectors.count() // settings.vectors_per_shard + 1, _MIN_SHARDS)
    index_df = vectors.withColumns(
        {"shard": _hash_bucket(n_shards), "block": _explode_buckets(n_blocks)}
    )
    query_df = queries.withColumns(
        {"shard": _explode_buckets(n_shards), "block": _hash_bucket(n_blocks)}
    )
    rank_cutoff = _shard_rank_cutoff(k, n_shards, settings.recall)
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        index_df.withColumn("is_query", F.lit(False))
        .union(query_df.withColumn("is_query", F.lit(True)))
        .groupBy("shard", "block", F.size("embedding"))
        .applyInArrow(
            bind_shard_function(_search_shard, settings, k, rank_cutoff),
            _CANDIDATE_SCHEMA,
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


class Forest:
    """LSH forest for one shard, stored as a single sorted key array with a sentinel at each end."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, n_trees: int):
        self._ids = ids
        self._vectors = vectors
        self._n_trees = n_trees
        self._centre = vectors.mean(axis=0)
        norms = np.linalg.norm(vectors - self._centre, axis=1)
        self._norm_range = norms.min(), norms.max()
        keys = self.keys(vectors)
        row_indices = keys.argsort(axis=1).astype(np.int32)
        sorted_keys = np.take_along_axis(keys, row_indices, axis=1).ravel()
        self._keys = np.concatenate([[np.uint64(0)], sorted_keys, [~np.uint64(0)]])
        self._rows = np.pad(row_indices.ravel(), 1)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Compute a key for each tree and vector: the tree number followed by the hash bits."""
        centred = (vectors - self._centre).astype(np.float32)
        keys = np.empty((self._n_trees, len(vectors), 8), np.uint8)
        for tree in range(self._n_trees):
            shape = (vectors.shape[1], HASH_BITS)
            hyperplanes = np.random.default_rng(tree).standard_normal(shape, np.float32)
            keys[tree, :, 0] = tree + 1
            keys[tree, :, 1:] = np.packbits(centred @ hyperplanes > 0, axis=1)
        return keys.view(">u8")[:, :, 0].astype(np.uint64)

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        keys: np.ndarray,
        k: int,
        rank: int,
        recall: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `k` nearest ids and distances, stopping once the top `rank` meet `recall`."""
        seen = self._ids == query_id
        query_norm = float(np.linalg.norm(query - self._centre))
        ids, distances = self._ids[:0], np.empty(0)
        low = high = self._keys.searchsorted(keys)
        while (depth := self._longest_match(keys, low, high)) >= 0:
            suffix_mask = np.uint64(2 ** (HASH_BITS - depth) - 1)
            new_low = self._keys.searchsorted(keys & ~suffix_mask)
            new_high = self._keys.searchsorted(keys | suffix_mask, "right")
            candidates = self._rows[
                concat_ranges(
                    np.r_[new_low, high], np.r_[low - new_low, new_high - high]
                )
            ]
            low, high = new_low, new_high

            new_rows = np.unique(candidates[~seen[candidates]])
            seen[new_rows] = True
            ids = np.append(ids, self._ids[new_rows])
            distances = np.append(
                distances, np.linalg.norm(self._vectors[new_rows] - query, axis=1)
            )
            top_k = np.lexsort((ids, distances))[:k]
            ids, distances = ids[top_k], distances[top_k]
            if (
                len(ids) == k
                and self._chance_seen(query_norm, distances[rank - 1], depth) >= recall
            ):
                break
        return ids, distances

    def _longest_match(
        self, keys: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> int:
        """Return the longest prefix match length just outside the ranges, or negative if none."""
        differences = np.minimum(self._keys[low - 1] ^ keys, self._keys[high] ^ keys)
        return HASH_BITS - int(differences.min()).bit_length()

    def _chance_seen(self, query_norm: float, distance: float, depth: int) -> float:
        """Return a lower bound on the collision probability for a vector within `distance`.

        A collision is a shared `depth`-bit prefix in at least one tree. A hyperplane separates two
        vectors with probability proportional to their angle, so the bound uses the largest angle
        that the shard's norms allow at that distance.
        """
        worst_norm = np.clip(
            math.sqrt(max(query_norm**2 - distance**2, 0)), *self._norm_range
        )
        denominator = 2 * query_norm * worst_norm
        cosine = (
            (query_norm**2 + worst_norm**2 - distance**2) / denominator
            if denominator
            else -1
        )
        bit_match_prob = 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
        return 1 - (1 - bit_match_prob**depth) ** self._n_trees


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(embedding, lambda x: x != 0)
    )
    projected = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return deduplicate_hot_keys(projected, "vec_id").where(is_valid)


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets))


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


def _shard_rank_cutoff(k: int, n_shards: int, recall: float) -> int:
    """Return a bound on the `k`th neighbour's rank within its shard, at confidence `recall`.

    Vectors are hash-partitioned, so each shard holds only a few of a query's nearest neighbours.
    """
    p = 1 / n_shards
    binomial_pmf = (
        math.comb(k - 1, n) * p**n * (1 - p) ** (k - 1 - n) for n in range(k - 1)
    )
    return 1 + sum(
        cumulative_prob < recall for cumulative_prob in accumulate(binomial_pmf)
    )


def _search_shard(
    settings: ForestSettings, k: int, rank: int, rows: pa.Table
) -> pa.Table:
    n_dims = len(rows["embedding"][0])
    ids, vectors = _deduplicate_vectors(
        rows.filter(pc.invert(rows["is_query"])), n_dims
    )
    query_ids, queries = _deduplicate_vectors(rows.filter(rows["is_query"]), n_dims)
    results = [(query_ids[:0], ids[:0], np.empty(0))]
    if len(ids) and len(query_ids):
        forest = Forest(ids, vectors, settings.n_trees)
        for query_id, query, keys in zip(query_ids, queries, forest.keys(queries).T):
            neighbour_ids, distances = forest.search(
                query_id, query, keys, k, rank, settings.recall
            )
            results.append(
                (np.full(len(neighbour_ids), query_id), neighbour_ids, distances)
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _deduplicate_vectors(rows: pa.Table, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Return unique ids and their vectors, keeping the vector with the lowest sum for each id."""
    ids = rows["vec_id"].to_numpy()
    vectors = (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, n_dims)
    )
    order = np.lexsort((vectors.sum(axis=1), ids))
    unique_indices = order[is_run_start(ids[order])]
    return ids[unique_indices], vectors[unique_indices]
