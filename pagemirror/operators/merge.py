"""Reconcile a target table with a snapshot of its source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHANGES = ("insert", "update", "delete")


def classify_changes(
    target: DataFrame, snapshot: DataFrame, key: str, delete_missing: bool = True
) -> DataFrame:
    """Return `change_type`, `old_hash`, `new_hash` and `is_edited` for each key on either side.

    Keys in the snapshot are 'insert', 'update' or 'unchanged'. Target-only keys are 'delete', or
    'kept' if `delete_missing` is false. `is_edited` flags unchanged keys whose target row still
    differs from the snapshot row, for example after a manual correction.

    Both sides must be unique on the key, so the join has no skew. Only hashes are shuffled.
    """
    columns = snapshot.columns
    digest = F.xxhash64(*columns, *map(F.isnull, columns))
    old_hash = F.col("old_hash")
    new_hash = F.col("new_hash")
    change_type = (
        F.when(old_hash.isNull(), "insert")
        .when(new_hash.isNull(), "delete" if delete_missing else "kept")
        .when(old_hash != new_hash, "update")
        .otherwise("unchanged")
    )
    is_edited = old_hash.eqNullSafe(new_hash) & (
        F.col("old_digest") != F.col("new_digest")
    )
    target_hashes = target.select(key, "row_hash", digest).toDF(
        key, "old_hash", "old_digest"
    )
    snapshot_hashes = snapshot.select(key, "row_hash", digest).toDF(
        key, "new_hash", "new_digest"
    )
    return target_hashes.join(snapshot_hashes, key, "full").select(
        key,
        change_type.alias("change_type"),
        old_hash,
        new_hash,
        is_edited.alias("is_edited"),
    )


def is_change() -> Column:
    return F.col("change_type").isin(*CHANGES)


def replace_keys(
    df: DataFrame, keys: DataFrame, replacements: DataFrame, key: str
) -> DataFrame:
    """Remove the rows of `df` that match `keys` and append `replacements`."""
    join_keys = keys.select(F.col(key).alias("_key"))
    unmatched_df = df.join(join_keys, F.col(key).eqNullSafe(F.col("_key")), "left_anti")
    return unmatched_df.unionByName(replacements)


def overlay_keys(
    df: DataFrame, source: DataFrame, keys: DataFrame, key: str
) -> DataFrame:
    """Upsert the rows for `keys` from `source` into `df`, deleting those missing from `source`."""
    return replace_keys(df, keys, source.join(keys, key, "left_semi"), key)


def preview_merges(
    target: DataFrame, snapshots: DataFrame, runs: DataFrame, key: str
) -> DataFrame:
    """Return dry-run change counts for merging each of `runs` into the same `target`.

    Snapshots may be unvalidated: a duplicate key counts once, and is unchanged only if all its
    rows are. Deletes are derived by subtraction, which avoids replicating `target` per run.
    """
    new_hash = F.coalesce("row_hash", F.lit(""))
    old_hash = F.col("old_hash")
    is_unchanged = (F.col("lowest") == old_hash) & (F.col("highest") == old_hash)
    change_counts = (
        snapshots.groupBy("run_id", key)
        .agg(F.min(new_hash).alias("lowest"), F.max(new_hash).alias("highest"))
        .join(target.select(key, F.col("row_hash").alias("old_hash")), key, "left")
        .groupBy("run_id")
        .agg(
            F.count_if(old_hash.isNull()).alias("n_inserted"),
            F.count_if(~is_unchanged).alias("n_updated"),
            F.count_if(is_unchanged).alias("n_unchanged"),
        )
    )
    n_target_rows = target.select(F.count("*")).scalar()
    return (
        runs.select("run_id")
        .join(change_counts, "run_id", "left")
        .fillna(0)
        .withColumn(
            "n_deleted", n_target_rows - F.col("n_updated") - F.col("n_unchanged")
        )
        .withColumn("delete_share", F.try_divide("n_deleted", n_target_rows))
    )
