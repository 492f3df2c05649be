"""Weighted PageRank on team memberships (see `operators.teams`), without building an edge list."""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pagemirror.operators.skew import salted_join
from pagemirror.runtime.scratch import materialise

MEMBERSHIPS_PER_SPLIT = 100_000
MAX_ITERATIONS = 200


def team_pagerank(
    seats: DataFrame,
    damping: float = 0.85,
    tolerance: float = 9e-4,
    seats_per_share: int = MEMBERSHIPS_PER_SPLIT,
) -> DataFrame:
    """Return each `node` and its `score`, with relative error guaranteed to be within `tolerance`.

    Teleportation and dangling nodes contribute the same amount to every node. Scaling that amount
    to 1 reduces the equations to `score = 1 + damping * received`. If every residual is within
    the tolerance, so is the relative error of every score.

    Each iteration is linear in the number of memberships (`seats`). Skewed nodes and teams are
    salted into splits of about `seats_per_share` memberships.
    """
    nodes = materialise(
        seats.groupBy("node").agg(
            F.sum(F.col("weight") * (F.col("team_size") - 1)).alias("strength"),
            F.ceil(F.count("*") / seats_per_share).alias("n_shares"),
        )
    )
    strength = F.col("strength")
    n_isolated, n_connected, mean_strength = nodes.agg(
        F.count_if(strength == 0),
        F.count_if(strength > 0),
        F.avg(F.nullif(strength, F.lit(0))),
    ).first()

    scores = nodes.where(strength == 0).select("node", F.lit(1.0).alias("score"))
    if n_connected:
        salted_memberships = materialise(
            salted_join(
                seats.where(F.col("team_size") > 1), nodes, ["node"], ["team_id"]
            )
            .withColumn("share", F.pmod(F.xxhash64("team_id"), "n_shares"))
            .withColumn("n_team_shares", F.ceil(F.col("team_size") / seats_per_share))
            .withColumn("team_share", F.pmod(F.xxhash64("node"), "n_team_shares"))
            .select("team_id", "team_share", "n_team_shares", "weight", "node", "share")
        )
        # Strength approximates the scores. The initial total is exact, and iterations preserve it.
        initial_score = 1 + strength * (damping / (1 - damping) / mean_strength)
        initial_state = nodes.where(strength > 0).withColumns(
            {"score": initial_score, "previous": initial_score}
        )
        scores = scores.unionByName(
            _iterate_until_converged(
                initial_state, salted_memberships, damping, tolerance
            )
        )
    total_score = n_isolated + n_connected / (1 - damping)
    return scores.withColumn("score", F.try_divide("score", F.lit(total_score)))


def _iterate_until_converged(
    state: DataFrame, seats: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    score = F.col("score")
    previous_score = F.col("previous")
    updated_score = F.col("due")
    for step_size in islice(_chebyshev_step_sizes(damping), MAX_ITERATIONS):
        residual_metrics = Observation()
        next_state = materialise(
            _with_incoming_contributions(state, seats)
            .withColumn("due", 1 + damping * F.col("received"))
            .observe(
                residual_metrics, F.max(F.abs(updated_score - score)).alias("worst")
            )
            .withColumns(
                {
                    "score": previous_score
                    + step_size * (updated_score - previous_score),
                    "previous": score,
                }
            )
        )
        if residual_metrics.get["worst"] <= tolerance:
            return next_state.select("node", updated_score.alias("score"))
        state = next_state.select(state.columns)
    raise ArithmeticError(
        f"scores are not within {tolerance} after {MAX_ITERATIONS} passes"
    )


def _with_incoming_contributions(state: DataFrame, seats: DataFrame) -> DataFrame:
    """Add `received`: the weighted sum of contributions from a node's teams, excluding its own."""
    outgoing = state.select(
        "node",
        F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1)).alias("share"),
        (F.col("score") / F.col("strength")).alias("offer"),
    )
    member_contributions = seats.join(outgoing, ["node", "share"])
    team_totals = (
        member_contributions.groupBy("team_id", "n_team_shares")
        .agg(F.sum("offer").alias("total"))
        .withColumn(
            "team_share", F.explode(F.sequence(F.lit(0), F.col("n_team_shares") - 1))
        )
    )
    incoming = member_contributions.join(team_totals, ["team_id", "team_share"]).select(
        "node", (F.col("weight") * (F.col("total") - F.col("offer"))).alias("received")
    )
    passthrough_columns = [
        F.max(name).alias(name) for name in state.columns if name != "node"
    ]
    return (
        incoming.unionByName(state, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("received").alias("received"), *passthrough_columns)
    )


def _chebyshev_step_sizes(damping: float) -> Iterator[float]:
    """Yield step sizes for Chebyshev acceleration (Golub and Varga, 1961).

    Valid because the graph is undirected. Needs under a third as many steps as power iteration.
    """
    yield 1.0
    step_size = 2.0
    while True:
        step_size = 1 / (1 - damping**2 * step_size / 4)
        yield step_size
