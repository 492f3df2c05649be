"""Best-fit packing of documents into training sequences of several permitted lengths."""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemirror.llm.frames import bind_shard_function, materialize

# Training cost of each permitted sequence length, in tokens: a fixed overhead, a linear term and a
# quadratic attention term. A length of 1,024 has the lowest cost per token.
SEQUENCE_COSTS = {n: 64 + n + n**2 / 24_576 for n in (512, 1024, 2048, 4096, 8192)}

PIECES_PER_SHARD = 2**13

_PIECE_SCHEMA = "doc_id bigint, token_start bigint, n_tokens bigint"
_PLACEMENT_SCHEMA = (
    f"{_PIECE_SCHEMA}, sequence_id bigint, capacity bigint, position bigint"
)


def pack_documents(
    doc_lengths: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack documents (`doc_id`, `n_tokens`) into sequences of the lengths in `costs`.

    Returns one row per piece, a slice of `n_tokens` tokens from `token_start` in its document, with
    its `sequence_id`, the sequence's `capacity` and its `position` in the sequence. Only documents
    that exceed the maximum sequence length are split, and no tokens are dropped. Pieces are
    hash-partitioned into independently packed shards, which wastes about one sequence per shard.

    A document with a null or non-positive length yields one row with 0 tokens and no sequence.
    Rows are deduplicated, rows with a null id are dropped, and other columns are ignored.
    Pieces of equal length are packed in id order.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "sequence lengths must be positive, and there must be at least one"
        )
    max_length = max(costs)
    length = F.col("length")
    start = F.col("token_start")
    pieces = materialize(
        doc_lengths.where(F.col("doc_id").isNotNull())
        .select(
            F.col("doc_id").cast("long"),
            F.greatest("n_tokens", F.lit(0)).alias("length"),
        )
        .distinct()
        .withColumn("last", F.greatest(length - 1, F.lit(0)).cast("long"))
        .withColumn(
            "token_start", F.explode(F.sequence(F.lit(0), "last", F.lit(max_length)))
        )
        .select(
            "doc_id",
            start,
            F.least(length - start, F.lit(max_length)).alias("n_tokens"),
        )
    )
    n_shards = pieces.count() // pieces_per_shard + 1
    placements = (
        pieces.where("n_tokens > 0")
        .withColumn("shard", F.pmod(F.xxhash64(*pieces.columns), F.lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(bind_shard_function(_pack_shard, dict(costs)), _PLACEMENT_SCHEMA)
    )
    return placements.unionByName(
        pieces.where("n_tokens = 0"), allowMissingColumns=True
    )


def assemble_sequences(
    placements: DataFrame, docs: DataFrame, pad_id: int
) -> DataFrame:
    """Build one row per sequence with its pieces' `doc_ids` and `lengths`, and padded `token_ids`.

    `docs` provides the `doc_id` and `token_ids` of the packed documents.
    """
    start = (F.col("token_start") + 1).cast("int")
    length = F.col("n_tokens").cast("int")
    piece_token_ids = F.slice("token_ids", start, length).alias("token_ids")
    pieces = F.col("pieces")
    token_ids = F.flatten(pieces["token_ids"])
    padding = F.array_repeat(
        F.lit(pad_id), F.col("capacity").cast("int") - F.size(token_ids)
    )
    piece = F.struct("position", "doc_id", "n_tokens", piece_token_ids)
    return (
        placements.dropna(subset="sequence_id")
        .join(docs.select("doc_id", "token_ids").dropDuplicates(["doc_id"]), "doc_id")
        .groupBy("sequence_id", "capacity")
        .agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
        .select(
            "sequence_id",
            pieces["doc_id"].alias("doc_ids"),
            pieces["n_tokens"].alias("lengths"),
            F.concat(token_ids, padding).alias("token_ids"),
        )
    )


def _pack_shard(costs: dict[int, float], pieces: pa.Table) -> pa.Table:
    sort_keys = [
        ("n_tokens", "descending"),
        ("doc_id", "ascending"),
        ("token_start", "ascending"),
    ]
    pieces = pieces.sort_by(sort_keys)
    bins, positions, loads = _pack_best_fit(pieces["n_tokens"].to_pylist(), costs)
    capacities = np.array(
        [min((n for n in costs if n >= load), key=costs.get) for load in loads]
    )
    return pa.table(
        {
            **{name: pieces[name] for name in ("doc_id", "token_start", "n_tokens")},
            "sequence_id": pieces["shard"].to_numpy() << 32 | bins,
            "capacity": capacities[bins],
            "position": positions,
        }
    )


def _pack_best_fit(
    sizes: list[int], costs: dict[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Run best-fit bin packing and return each piece's bin and position, and each bin's load.

    Each piece goes to the bin it leaves with the least free space, regardless of capacity. If none
    fits, a new bin is opened with the capacity that minimizes cost per token, counting only the
    tokens that the remaining pieces could fill.
    """
    bins, positions, loads = [], [], []
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    remaining = sum(sizes)
    for size in sizes:
        best_fit_idx = bisect_left(free_sizes, size)
        if best_fit_idx < len(free_sizes):
            free = free_sizes[best_fit_idx]
            bin_id = bins_by_free_size[free].pop()
            if not bins_by_free_size[free]:
                del free_sizes[best_fit_idx]
        else:
            _, free = min(
                (cost / min(n, remaining), n) for n, cost in costs.items() if n >= size
            )
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        positions.append(loads[bin_id])
        loads[bin_id] += size
        remaining -= size
        if not bins_by_free_size[free - size]:
            insort(free_sizes, free - size)
        bins_by_free_size[free - size].append(bin_id)
    return bins, positions, loads
