"""Connected components by randomised contraction.

Implements Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local
contractions" (2018). Each iteration merges every node into the node with the lowest hash within
two hops. A star contracts in one iteration, and even a long path loses two thirds of its nodes.
"""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemirror.operators.skew import broadcast_or_salted_join
from pagemirror.runtime.frames import estimate_hash_table_bytes
from pagemirror.runtime.scratch import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component` representative.

    High-degree nodes don't cause skew: neighbours are aggregated before each shuffle and joins are
    broadcast or salted. Each iteration is materialised, so losing an executor repeats at most one.
    """
    merge_history = []
    edges = materialise(edges.select("a", "b").distinct())
    for seed in count():
        merge_history.append(materialise(_choose_merge_targets(edges, seed)))
        edges = materialise(_contract_graph(edges, merge_history[-1]))
        if edges.isEmpty():
            break

    labels = merge_history.pop()
    for targets in reversed(merge_history):
        labels = materialise(_propagate_labels(targets, labels))
    return labels


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash within two hops."""
    node_hash = partial(F.xxhash64, F.lit(seed))
    min_component = F.min_by("component", node_hash("component")).alias("component")
    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    ]
    directed_edges = edges.select(F.inline(F.array(*directions)))
    min_endpoint = F.when(
        node_hash("node") < node_hash("other"), F.col("node")
    ).otherwise(F.col("other"))
    one_hop = materialise(
        directed_edges.withColumn("component", min_endpoint)
        .groupBy("node")
        .agg(min_component)
    )
    candidates = broadcast_or_salted_join(
        directed_edges,
        one_hop,
        estimate_hash_table_bytes(one_hop),
        ["node"],
        spread_by=["other"],
    )
    return candidates.groupBy(F.col("other").alias("node")).agg(min_component)


def _contract_graph(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Replace endpoints with their merge targets, dropping self-loops and duplicate edges."""
    n_bytes = estimate_hash_table_bytes(targets)
    for endpoint, other in ("ab", "ba"):
        edges = broadcast_or_salted_join(
            edges,
            targets.toDF(endpoint, f"new_{endpoint}"),
            n_bytes,
            [endpoint],
            [other],
        )
    endpoints = F.col("new_a"), F.col("new_b")
    remaining = edges.where(endpoints[0] != endpoints[1])
    return remaining.select(
        F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b")
    ).distinct()


def _propagate_labels(targets: DataFrame, labels: DataFrame) -> DataFrame:
    """Propagate the labels of a contracted graph back to the nodes that were merged into it."""
    lookup = labels.toDF("component", "label")
    joined = broadcast_or_salted_join(
        targets,
        lookup,
        estimate_hash_table_bytes(lookup),
        ["component"],
        ["node"],
        "left",
    )
    return joined.select("node", F.coalesce("label", "component").alias("component"))
