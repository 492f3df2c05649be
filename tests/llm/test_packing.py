"""Test sequence packing with worked examples and a lossless round trip through assembly."""

from collections import defaultdict
from random import Random

from pagemirror.llm import queries
from pagemirror.llm.packing import assemble_sequences, pack_documents
from pagemirror.runtime.frames import create_local_df
from tests.llm.corpora import with_clashing_columns

# Sequence length 10 has the lowest cost per token and 20 the highest.
COSTS = {4: 5.0, 10: 10.0, 20: 30.0}


def lengths(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "doc_id bigint, n_tokens int")
    )


def collect_sequences(placements_df) -> list[tuple]:
    """Return each sequence's capacity and its (doc_id, n_tokens) chunks in position order."""
    chunks = defaultdict(list)
    for row in placements_df.dropna().sort("position").collect():
        assert row.position == sum(
            size for _, size in chunks[row.sequence_id, row.capacity]
        )
        chunks[row.sequence_id, row.capacity].append((row.doc_id, row.n_tokens))
    return sorted(
        (capacity, seq_chunks) for (_, capacity), seq_chunks in chunks.items()
    )


def test_uses_best_fit_across_capacities_and_opens_lowest_cost_bins(spark):
    rows = [(1, 13), (2, 8), (3, 8), (4, 7), (5, 6), (6, 2), (7, 2), (8, 2)]
    assert collect_sequences(pack_documents(lengths(spark, rows), COSTS)) == [
        (10, [(2, 8), (7, 2)]),
        (10, [(3, 8), (6, 2)]),
        (10, [(5, 6), (8, 2)]),
        (20, [(1, 13), (4, 7)]),
    ]


def test_bins_are_downsized_to_their_contents(spark):
    costs = {6: 7.0, 10: 10.0}
    placements_df = pack_documents(lengths(spark, [(1, 6), (2, 6), (3, 6)]), costs)
    assert collect_sequences(placements_df) == [
        (6, [(doc_id, 6)]) for doc_id in (1, 2, 3)
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(1, None), (2, 0), (3, -5), (None, 4), (4, 3), (4, 3), (5, 40)]
    result_df = pack_documents(lengths(spark, rows), COSTS).drop(
        "sequence_id", "position"
    )
    unplaced = [(doc_id, 0, 0, None) for doc_id in (1, 2, 3)]
    assert sorted(result_df.collect()) == [
        *unplaced,
        (4, 0, 3, 4),
        (5, 0, 20, 20),
        (5, 20, 20, 20),
    ]
    assert pack_documents(lengths(spark, [])).collect() == []


def test_multi_shard_round_trip_preserves_all_tokens(spark):
    rng = Random(0)
    sizes = [20_001, *(int(rng.lognormvariate(1.5, 1)) for _ in range(2000))]
    tokens = {
        i: list(range(i * 10**5, i * 10**5 + size)) for i, size in enumerate(sizes)
    }
    docs = create_local_df(spark, tokens.items(), "doc_id bigint, token_ids array<int>")
    placements_df = pack_documents(
        lengths(spark, enumerate(sizes)), COSTS, pieces_per_shard=500
    )
    restored, total_capacity = defaultdict(list), 0
    for row in assemble_sequences(placements_df, docs, pad_id=-1).collect():
        assert len(row.token_ids) == min(n for n in COSTS if n >= sum(row.lengths))
        remaining = row.token_ids
        for doc_id, length in zip(row.doc_ids, row.lengths):
            assert length == min(20, sizes[doc_id] - remaining[0] % 10**5)
            restored[doc_id] += remaining[:length]
            remaining = remaining[length:]
        assert set(remaining) <= {-1}
        total_capacity += len(row.token_ids)
    assert {i: sorted(restored[i]) for i in tokens} == tokens
    assert sum(sizes) / total_capacity > 0.98


def test_packs_sample_corpus_with_high_utilization(spark, sample_export):
    docs = queries.read_table(spark, sample_export).collect()
    packed = collect_sequences(queries.packed_sequences(spark, sample_export))
    n_words = sum(len(row.text.encode().split()) for row in docs)
    assert sum(size for _, chunks in packed for _, size in chunks) == n_words
    assert 0.99 < n_words / sum(capacity for capacity, _ in packed) <= 1
