"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemirror.runtime.frames import (
    MAX_BROADCAST_BYTES,
    join_null_safe,
    estimate_hash_table_bytes,
    get_shuffle_partitions,
)
from pagemirror.runtime.scratch import materialise


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a smaller `lookup_df`, salting the join key to spread hot keys across tasks.

    Adaptive query execution can't split a skewed join whose other side is an aggregate, as lookup
    tables usually are. Each key is therefore salted into as many buckets as there are shuffle
    partitions. Lookup rows are replicated only for salts that occur, so a rare key needs no extra
    copies. The salt is a hash of `spread_by`, which keeps it deterministic across task retries.

    The join is null-safe. `df` is scanned twice, first for only the `on` and `spread_by` columns.
    """
    salt = F.pmod(
        F.xxhash64(*spread_by), F.lit(get_shuffle_partitions(df.sparkSession))
    )
    salted_df = df.withColumn("_salt", salt)
    salted_lookup_df = join_null_safe(
        salted_df.select(*on, "_salt").distinct(), lookup_df, on
    )
    return join_null_safe(salted_df, salted_lookup_df, [*on, "_salt"], how).drop(
        "_salt"
    )


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    lookup_bytes: int,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast `lookup_df` to avoid a shuffle if `lookup_bytes` allows, else use `salted_join`."""
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        return join_null_safe(df, lookup_df.hint("broadcast"), on, how)
    return salted_join(df, lookup_df, on, spread_by, how)


def materialize_and_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Eagerly materialize `lookup_df`, estimate its size and call `broadcast_or_salted_join`."""
    lookup_df = materialise(lookup_df)
    return broadcast_or_salted_join(
        df, lookup_df, estimate_hash_table_bytes(lookup_df), on, spread_by, how
    )
