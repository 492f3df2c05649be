"""Test SimHash fingerprints and connected components against brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from pagemirror.llm import queries
from pagemirror.llm.classes import deduplicate_by_cluster
from pagemirror.llm.simhash import (
    choose_segment_count,
    find_hamming_edges,
    cluster_by_simhash,
)
from pagemirror.runtime.frames import create_local_df
from tests import brute_force
from tests.llm.corpora import (
    build_edge_case_rows,
    documents,
    kept_clashing_columns,
    random_prose,
    with_clashing_columns,
)


def simhash(text) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        f"{xxh64_intdigest(b' '.join(words[pos : pos + 4]), 42):064b}" for pos in starts
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def group_by_hamming_distance(fingerprints, max_distance=4) -> set[frozenset]:
    fingerprints = set(fingerprints)
    pairs = [
        {a, b}
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    return brute_force.components([*pairs, *({fp} for fp in fingerprints)])


def expected_classes(rows) -> Counter:
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    rows_with_id = [row for row in fingerprints if row[0] is not None]
    component_ids = {}
    for component in group_by_hamming_distance(fp for _, fp in rows_with_id):
        component_ids |= dict.fromkeys(
            component, min(doc_id for doc_id, fp in rows_with_id if fp in component)
        )
    return Counter(
        (doc_id, fp, None if doc_id is None else component_ids[fp])
        for doc_id, fp in fingerprints
    )


def test_handles_edit_chains_long_text_and_edge_case_rows(spark):
    rng = Random(0)
    words = random_prose(rng, 600).split()
    texts = [random_prose(rng, 50), "One two THREE", "one  two three\n"]
    for _ in range(30):
        words[rng.randrange(600)] = "edit"
        texts.append(" ".join(words))
    rows = build_edge_case_rows(
        [*texts, random_prose(rng, 70_000), "a b c d e", "a a a a a a b"]
    )
    actual = cluster_by_simhash(with_clashing_columns(documents(spark, rows))).collect()
    actual_unsigned = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    )
    assert actual_unsigned == expected_classes(rows)


@pytest.mark.parametrize("max_distance, n_segments", [(4, 3), (4, 2), (7, 5), (1, 4)])
def test_tiling_skewed_buckets_preserves_connectivity(spark, max_distance, n_segments):
    rng = Random(n_segments)

    def flip_bits(center: int, n_bits: int, n_high_bits: int) -> int:
        return center ^ sum(
            1 << bit for bit in rng.sample(range(64 - n_high_bits, 64), n_bits)
        )

    centers = [rng.getrandbits(64) for _ in range(150)]
    fingerprints = {
        *centers,
        *(flip_bits(fp, rng.randint(1, max_distance + 2), 64) for fp in centers),
    }
    fingerprints |= {flip_bits(centers[0], 4, 30) for _ in range(200)}
    df = create_local_df(
        spark, [(fp - 2**63,) for fp in fingerprints], "fingerprint bigint"
    )
    edges = find_hamming_edges(df, max_distance, n_segments, rows_per_tile=40).collect()
    node_sets = [{a + 2**63, b + 2**63} for a, b in edges] + [
        {fp} for fp in fingerprints
    ]
    assert brute_force.components(node_sets) == group_by_hamming_distance(
        fingerprints, max_distance
    )


def test_near_duplicates_do_not_produce_quadratic_edge_count(spark):
    fingerprints = [(1 << a | 1 << b,) for a, b in combinations(range(63), 2)]
    edges_df = find_hamming_edges(
        create_local_df(spark, fingerprints, "fingerprint bigint")
    )
    assert edges_df.count() < 10 * len(fingerprints)


def test_deduplication_keeps_one_row_per_cluster(spark):
    rng = Random(1)
    duplicate_text = random_prose(rng, 80)
    other_text = random_prose(rng, 80)
    rows = [
        (5, duplicate_text),
        (3, duplicate_text.upper()),
        (3, duplicate_text.upper()),
        (4, other_text),
        (None, other_text),
    ]
    docs = with_clashing_columns(documents(spark, [*rows, (8, None), (9, "")]))
    deduped_df = deduplicate_by_cluster(docs, cluster_by_simhash(docs))
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [3, 4, None, 8]
    )
    assert all(map(kept_clashing_columns, deduped_df.collect()))


def test_handles_empty_input(spark):
    assert cluster_by_simhash(documents(spark, [])).collect() == []


def test_components_match_brute_force_on_sample_corpus(spark, sample_export):
    rows = queries.read_table(spark, sample_export).select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in expected_classes(rows)
    ]
    assert sorted(queries.simhash_components(spark, sample_export).collect()) == sorted(
        expected
    )


def test_uses_wider_segments_when_collision_cost_exceeds_probe_cost():
    sizes = [0, 10**6, 10**9, 10**10, 10**11]
    assert [choose_segment_count(n_fingerprints) for n_fingerprints in sizes] == [
        3,
        3,
        3,
        2,
        2,
    ]
