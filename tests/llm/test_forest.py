"""Test approximate nearest-neighbour search against brute-force results."""

import math

import numpy as np
import pytest

from pagemirror.llm import queries
from pagemirror.llm.forest import Forest, ForestSettings, find_nearest_neighbours
from pagemirror.llm.sql import EXACT_NEIGHBOURS_SQL
from pagemirror.runtime.frames import create_local_df
from tests.llm.corpora import fetch_sql_rows, with_clashing_columns


def embeddings(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "vec_id bigint, embedding array<double>")
    )


def clusters(rng, n_vectors: int) -> np.ndarray:
    return 100 + 5 * rng.normal(size=(40, 24))[rng.integers(40, size=n_vectors)]


@pytest.mark.parametrize("shape", ["sphere", "clusters", "mixed norms"])
def test_recall_with_many_shards_and_query_blocks(spark, shape):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(6000, 24))
    if shape == "sphere":
        points /= np.linalg.norm(points, axis=1, keepdims=True)
    elif shape == "clusters":
        points += clusters(rng, 6000)
    else:
        points *= rng.lognormal(size=(6000, 1))
    vectors_df = embeddings(spark, enumerate(points.tolist()))
    settings = ForestSettings(vectors_per_shard=1000, queries_per_block=25)
    actual = find_nearest_neighbours(
        vectors_df.where("vec_id < 60"), vectors_df, 10, settings
    ).collect()

    distances = np.linalg.norm(points[:60, None] - points, axis=2)
    exact = distances.argsort(axis=1)[:, 1:11]
    assert sorted(row[:2] for row in actual) == [
        (q, r) for q in range(60) for r in range(1, 11)
    ]
    assert all(
        row.score == pytest.approx(distances[row.query_id, row.vec_id])
        for row in actual
    )
    assert np.mean([row.vec_id in exact[row.query_id] for row in actual]) >= 0.95


def test_search_on_clustered_data_computes_few_distances(monkeypatch):
    rng = np.random.default_rng(1)
    points = clusters(rng, 8000) + rng.normal(size=(8000, 24))
    forest = Forest(np.arange(8000), points, n_trees=64)
    batch_sizes, norm = [], np.linalg.norm
    monkeypatch.setattr(
        np.linalg, "norm", lambda x, **kw: batch_sizes.append(len(x)) or norm(x, **kw)
    )
    forest.search(
        0, points[0], forest.keys(points[:1])[:, 0], k=10, rank=10, recall=0.95
    )
    assert sum(batch_sizes) < 400


def test_breaks_ties_by_id_and_ignores_invalid_or_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (7, [1.0, 3.0]),
        (5, [1.0, -3.0]),
        (5, [1.0, -3.0]),
        (9, [1.0, 0.0]),
    ]
    rows += [
        *enumerate(invalid_vectors, 100),
        (None, [1.0, 0.0]),
        (200, [1.0, 0.0, 0.0]),
    ]
    vectors_df = embeddings(spark, rows)
    queries_df = vectors_df.where("vec_id = 0 OR vec_id >= 100")
    neighbours_df = find_nearest_neighbours(queries_df.union(queries_df), vectors_df)
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 9, 0.0),
        (0, 2, 5, 3.0),
        (0, 3, 7, 3.0),
    ]


def test_returns_smallest_ids_among_identical_vectors(spark):
    vectors_df = embeddings(spark, [(i, [0.1, 0.2, 0.3]) for i in range(3000)])
    neighbours_df = find_nearest_neighbours(
        vectors_df.where("vec_id = 2"), vectors_df, k=4
    )
    assert [row.vec_id for row in sorted(neighbours_df.collect())] == [0, 1, 3, 4]


def test_empty_tables(spark):
    empty_df = embeddings(spark, [])
    single_df = embeddings(spark, [(1, [1.0])])
    assert (
        find_nearest_neighbours(empty_df, single_df).collect()
        == find_nearest_neighbours(single_df, empty_df).collect()
        == []
    )


def test_recall_on_sample_corpus(spark, sample_export):
    exact = {
        (q, v): score
        for q, _, v, score in fetch_sql_rows(sample_export, EXACT_NEIGHBOURS_SQL)
    }
    actual = queries.embedding_neighbours(spark, sample_export).collect()
    hits = [row for row in actual if (row.query_id, row.vec_id) in exact]
    assert len(actual) == len(exact) and len(hits) >= 0.95 * len(exact)
    assert all(
        row.score == pytest.approx(exact[row.query_id, row.vec_id], 1e-12)
        for row in hits
    )
