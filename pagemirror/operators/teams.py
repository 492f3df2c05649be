"""Graph operators on teams: each team is a clique whose edges have the team's `weight`.

A `team` is a sorted array of distinct ids. A team of k nodes implies O(k^2) edges, so these
operators work on the teams directly. Only `generate_team_pairs` expands the full edge list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemirror.operators.skew import salted_join, broadcast_or_salted_join
from pagemirror.runtime.frames import estimate_hash_table_bytes, get_shuffle_partitions
from pagemirror.runtime.scratch import materialise

NODES_PER_BLOCK = 256
MAX_SMALL_TEAM = 16


def generate_team_pairs(
    teams_df: DataFrame, nodes_per_block: int = NODES_PER_BLOCK
) -> DataFrame:
    """Return one row per team and edge (`a` < `b`), keeping the team's other columns.

    Each team is split into blocks, and the block pairs are repartitioned across all tasks. This
    limits the fan-out per row to `nodes_per_block` squared edges, regardless of team size.
    """
    passthrough_columns = [name for name in teams_df.columns if name != "team"]
    team_size = F.size("team")
    block_size = F.lit(nodes_per_block)
    block_pairs_df = (
        teams_df.where(team_size > 1)
        .withColumn("i", F.explode(F.sequence(F.lit(1), team_size, block_size)))
        .withColumn("j", F.explode(F.sequence("i", team_size, block_size)))
        .select(
            *passthrough_columns,
            F.slice("team", F.col("i"), block_size).alias("low"),
            F.slice("team", F.col("j"), block_size).alias("high"),
        )
        .repartition(get_shuffle_partitions(teams_df.sparkSession), "low", "high")
    )
    return (
        block_pairs_df.withColumn("a", F.explode("low"))
        .withColumn("b", F.explode("high"))
        .where(F.col("a") < F.col("b"))
        .select("a", "b", *passthrough_columns)
    )


def build_team_memberships(teams_df: DataFrame) -> DataFrame:
    """Materialize a row per distinct team and `node`, with `team_id`, `team_size` and `weight`."""
    team_id = F.unhex(F.md5(F.col("team").cast("string")))
    keyed_teams_df = teams_df.withColumns(
        {"team_id": team_id, "team_size": F.size("team")}
    )
    return materialise(
        keyed_teams_df.select(
            "team_id", "team_size", "weight", F.explode("team").alias("node")
        )
    )


def partner_counts(seats: DataFrame, max_small_team: int = MAX_SMALL_TEAM) -> DataFrame:
    """Return the exact number of distinct teammates of each `node` as `n_partners`.

    `seats` holds the team memberships. A node's `circle` is the union of its large teams' members.
    Nodes with the same large teams share a circle, which is computed once by ORing the teams'
    bitmaps, each row of which covers up to 32,768 members. A node's small teams then contribute
    only the members that are not already in its circle.
    """
    is_large = F.col("team_size") > max_small_team
    nodes_df = materialise(_assign_bitmap_positions(seats, is_large))
    memberships_df = materialise(
        broadcast_or_salted_join(
            seats, nodes_df, estimate_hash_table_bytes(nodes_df), ["node"], ["team_id"]
        )
    )
    circles_df = materialise(_build_circle_bitmaps(memberships_df.where(is_large)))

    small_memberships_df = memberships_df.where(~is_large)
    partners_df = small_memberships_df.select(
        "team_id", F.col("node").alias("partner"), "bucket", "bit"
    )
    pairs_df = small_memberships_df.select("team_id", "node", "circle").join(
        partners_df, "team_id"
    )
    bitmap_byte = F.conv(
        F.hex(F.substring("members", F.shiftright("bit", 3) + 1, F.lit(1))), 16, 10
    )
    is_in_circle = F.getbit(bitmap_byte.cast("int"), F.col("bit") % 8).eqNullSafe(1)
    small_team_counts_df = (
        salted_join(pairs_df, circles_df, ["circle", "bucket"], ["node"], how="left")
        .where(~is_in_circle)
        .groupBy("node")
        .agg(F.count_distinct("partner").alias("count"))
    )
    circle_sizes_df = circles_df.groupBy("circle").agg(
        F.sum(F.bitmap_count("members")).alias("count")
    )
    large_team_counts_df = salted_join(
        nodes_df, circle_sizes_df, ["circle"], ["node"]
    ).select(small_team_counts_df.columns)
    counts_df = small_team_counts_df.union(large_team_counts_df)
    return counts_df.groupBy("node").agg((F.sum("count") - 1).alias("n_partners"))


def _assign_bitmap_positions(seats: DataFrame, is_large: Column) -> DataFrame:
    """Assign each node a `circle` and a bitmap `bucket` and `bit`, clustering teammates together."""
    large_team_id = F.when(is_large, F.col("team_id"))
    team_hashes = [
        F.when(is_large, F.xxhash64("team_id", F.lit(seed))) for seed in (1, 2)
    ]
    circle_id = F.array(
        *(F.coalesce(F.bit_xor(team_hash), F.lit(0)) for team_hash in team_hashes)
    )
    return (
        seats.groupBy("node")
        .agg(
            circle_id.cast("string").alias("circle"),
            F.min(large_team_id).alias("first_team"),
        )
        .orderBy("first_team", "node")
        .withColumn("nr", F.monotonically_increasing_id() + 1)
        .select(
            "node",
            "circle",
            F.bitmap_bucket_number("nr").alias("bucket"),
            F.bitmap_bit_position("nr").cast("int").alias("bit"),
        )
    )


def _build_circle_bitmaps(large_memberships_df: DataFrame) -> DataFrame:
    """Build one `members` bitmap per circle and node bucket."""
    bitmap = F.bitmap_construct_agg("bit").alias("members")
    team_bitmaps_df = large_memberships_df.groupBy("team_id", "bucket").agg(bitmap)
    circle_teams_df = large_memberships_df.select("circle", "team_id").distinct()
    return (
        salted_join(circle_teams_df, team_bitmaps_df, ["team_id"], spread_by=["circle"])
        .groupBy("circle", "bucket")
        .agg(F.bitmap_or_agg("members").alias("members"))
    )
