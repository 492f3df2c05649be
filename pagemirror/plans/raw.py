"""The raw table: one row per key with the record's JSON text, kept in sync with the source."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pagemirror.config import PROJECTS, Layout
from pagemirror.errors import EmptySnapshotError, IncompleteSnapshotError
from pagemirror.operators import merge
from pagemirror.operators.gates import require_id_and_key
from pagemirror.operators.records import is_page_header, is_record
from pagemirror.operators.snapshots import LandedRuns, index_pages
from pagemirror.runs import Run
from pagemirror.runtime.frames import (
    broadcast_if_small,
    estimate_lookup_bytes,
    sum_or_zero,
)
from pagemirror.runtime.scratch import materialise
from pagemirror.sources.landing import PageStore
from pagemirror.sources.tables import Table
from pagemirror.sources.warehouse import Environment

log = logging.getLogger(__name__)

RUN_PROPERTY = "run_id"


@dataclass(frozen=True)
class MergeCounts:
    n_inserted: int = 0
    n_updated: int = 0
    n_deleted: int = 0


@dataclass(frozen=True)
class MergePlan:
    """A planned merge. `labels` has every key (see `classify_changes`), `changes` the changed keys."""

    counts: MergeCounts
    labels: DataFrame
    changes: DataFrame
    merged_rows: DataFrame


def plan_merge(
    target_df: DataFrame,
    snapshot_df: DataFrame,
    layout: Layout = PROJECTS,
    delete_absent: bool = True,
) -> MergePlan:
    """Compare keys and hashes, and choose the cheaper of two equivalent merge strategies.

    The default applies the changes to the target. With `delete_absent`, overlaying the target's
    edited rows on the snapshot gives the same result. Edits remain few even with billions of
    changes, and if the overlay keys are small enough to broadcast, no record text is shuffled.
    """
    key_column = layout.key_column
    labels_df = merge.classify_changes(
        target_df, snapshot_df, key_column, delete_absent
    )
    is_change = merge.is_change()
    is_edited = F.col("is_edited")
    observation = Observation()
    diff_df = materialise(
        labels_df.where(is_change | is_edited).observe(
            observation,
            *(
                F.count_if(F.col("change_type") == change_type).alias(change_type)
                for change_type in merge.CHANGES
            ),
            estimate_lookup_bytes(F.when(is_change, F.col(key_column))).alias(
                "change_bytes"
            ),
            estimate_lookup_bytes(F.when(is_edited, F.col(key_column))).alias(
                "edit_bytes"
            ),
        )
    )
    metrics = observation.get
    changes_df = diff_df.where(is_change)
    edits_df = diff_df.where(is_edited)
    if delete_absent and metrics["edit_bytes"] < metrics["change_bytes"]:
        overlay_keys_df = broadcast_if_small(edits_df, metrics["edit_bytes"])
        merged_df = merge.overlay_keys(
            snapshot_df, target_df, overlay_keys_df, key_column
        )
    else:
        overlay_keys_df = broadcast_if_small(changes_df, metrics["change_bytes"])
        merged_df = merge.overlay_keys(
            target_df, snapshot_df, overlay_keys_df, key_column
        )
    counts = MergeCounts(*(metrics[change_type] for change_type in merge.CHANGES))
    return MergePlan(
        counts, labels_df.drop("is_edited"), changes_df.drop("is_edited"), merged_df
    )


def merge_snapshot(
    table: Table,
    run_id: int,
    snapshot_df: DataFrame,
    layout: Layout = PROJECTS,
    delete_absent: bool = True,
) -> MergePlan:
    """Validate the snapshot's keys, then merge it into the table, creating the table if needed.

    Inserts, updates and deletes are committed atomically with the table's `run_id` property.
    Rows with an unchanged hash are left as stored. If nothing changed, no rows are written.
    """
    snapshot_df = require_id_and_key(snapshot_df.select(layout.raw_columns), layout)
    target_df = table.read_or_empty(layout.raw_schema).select(layout.raw_columns)
    plan = plan_merge(target_df, snapshot_df, layout, delete_absent)

    properties = {RUN_PROPERTY: str(run_id)}
    if not table.exists():
        table.replace(snapshot_df, properties)
    elif plan.counts == MergeCounts():
        table.set_properties(properties)
    else:
        table.replace(plan.merged_rows, properties)
    log.info("run %d merged into %s: %s", run_id, table.qualified_name, plan.counts)
    return plan


def refresh_raw(
    environment: Environment,
    run_id: int,
    pages: DataFrame,
    page_store: PageStore | None = None,
    delete_absent: bool = True,
    allow_empty: bool = False,
) -> MergePlan:
    """Merge the records from exactly the pages in a run's manifest into the raw table.

    `pages` has a `listing_id` and `page_nr` per row. Bodies are read from `page_store`, by default
    the environment's landing directory. Because a merge deletes absent keys, it is rejected if a
    listed page is missing or corrupt, or if there are no records and `allow_empty` is false.
    """
    layout = environment.layout
    manifest_df = pages.select("listing_id", "page_nr")
    bodies_df = (page_store or environment.landing).read_listed(run_id, manifest_df)
    index_df = materialise(index_pages(bodies_df, layout, keep=[layout.text_column]))
    _require_complete_snapshot(
        run_id, manifest_df, index_df.where(is_page_header()), allow_empty
    )
    snapshot_df = index_df.where(is_record())
    return merge_snapshot(
        environment.table("raw"), run_id, snapshot_df, layout, delete_absent
    )


def _require_complete_snapshot(
    run_id: int, manifest_df: DataFrame, headers_df: DataFrame, allow_empty: bool
) -> None:
    is_landed = F.col("run_id").isNotNull()
    listing_stats_df = (
        manifest_df.join(headers_df, manifest_df.columns, "left")
        .groupBy("listing_id")
        .agg(
            F.count_if(~is_landed).alias("missing"),
            F.count_if(is_landed & F.col("page_count").isNull()).alias("corrupt"),
            F.sum("n_records").alias("records"),
            (F.min("page_count") < F.max("page_count")).cast("int").alias("drifting"),
        )
        .drop("listing_id")
    )
    totals = listing_stats_df.agg(
        *(sum_or_zero(c).alias(c) for c in listing_stats_df.columns)
    ).first()
    if totals.missing or totals.corrupt:
        raise IncompleteSnapshotError(
            f"run {run_id} has {totals.missing} missing and {totals.corrupt} corrupt pages"
        )
    if not totals.records and not allow_empty:
        raise EmptySnapshotError(f"run {run_id} has no records")
    if totals.drifting:
        log.warning(
            "run %d: the page count of %d listings changed", run_id, totals.drifting
        )


def restore_raw(
    environment: Environment,
    landed_runs: LandedRuns,
    as_of: datetime,
    target_layer: str = "restored",
) -> Run | None:
    """Restore the raw table from the latest accepted run started by `as_of`, and return that run.

    Only the landed pages are needed, and they are revalidated. The result is written to a separate
    layer alongside the live table. If no run qualifies, nothing is written.
    """
    snapshot = landed_runs.where(lambda run: run.started_at <= as_of).last_accepted()
    if snapshot is None:
        return None
    environment.table(target_layer).replace(
        snapshot.rows, {RUN_PROPERTY: str(snapshot.run.run_id)}
    )
    return snapshot.run
