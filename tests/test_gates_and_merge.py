"""Tests for key validation and snapshot merges."""

import pytest
from pyspark.sql import functions as F

from pagemirror.errors import KeyValidationError
from pagemirror.operators.gates import (
    key_counts,
    require_non_null,
    require_id_and_key,
    require_unique_key,
)
from pagemirror.plans.raw import MergeCounts, merge_snapshot, plan_merge
from pagemirror.runtime import frames
from pagemirror.runtime.frames import create_local_df
from tests.builders import leader, raw_rows, record, collect_sorted_rows

BEFORE = [
    record("same"),
    record("edited", title="old"),
    record("gone"),
    record("moved", leader(1)),
]
AFTER = [
    record("same"),
    record("edited", title="new"),
    record("new"),
    record("moved", leader(2)),
]


def test_three_rows_with_same_key_count_as_one_duplicate_key(spark):
    keys = [(1, "a")] * 3 + [(1, "A"), (1, ""), (1, None), (1, None)]
    counts = key_counts(
        create_local_df(spark, keys, "n int, s string"), ["n", "s"]
    ).first()
    assert counts.asDict() == dict(
        n_rows=7, null_count=2, duplicate_count=1, duplicate_rows=3
    )


def test_validation_error_reports_column_with_null_and_duplicate_counts(spark):
    df = create_local_df(spark, [["a"], ["a"], [None], [None]], "code string")
    with pytest.raises(KeyValidationError, match="code: 2 null, 1 repeated"):
        require_unique_key(df, ["code"])


def test_require_non_null_rejects_nulls_but_allows_duplicates(spark):
    df = create_local_df(spark, [("", None), ("", "x")], "a string, b string")
    assert require_non_null(df, ["a"]) is df
    with pytest.raises(KeyValidationError, match="b: 1 null"):
        require_non_null(df, ["a", "b"])


def test_id_may_be_duplicated_but_not_null(spark):
    duplicate_id_df = raw_rows(spark, record("1", leader(1)), record("1", leader(2)))
    assert require_id_and_key(duplicate_id_df) is duplicate_id_df
    with pytest.raises(KeyValidationError, match="project_id: 1 null, 0 repeated"):
        require_id_and_key(raw_rows(spark, record(None)))


def test_merge_assigns_change_types_and_syncs_table_to_snapshot(spark, prod):
    raw_table = prod.table("raw")
    assert merge_snapshot(raw_table, 1, raw_rows(spark, *BEFORE)).counts == MergeCounts(
        n_inserted=4
    )
    result = merge_snapshot(raw_table, 2, raw_rows(spark, *AFTER))
    assert result.counts == MergeCounts(n_inserted=2, n_updated=1, n_deleted=2)
    assert dict(collect_sorted_rows(result.labels, "project_key", "change_type")) == {
        "same|||": "unchanged",
        "edited|||": "update",
        "gone|||": "delete",
        "new|||": "insert",
        "moved||1|": "delete",
        "moved||2|": "insert",
    }
    assert collect_sorted_rows(raw_table.read()) == collect_sorted_rows(
        raw_rows(spark, *AFTER)
    )


def test_merging_unchanged_snapshot_writes_no_rows(spark, prod):
    raw_table = prod.table("raw")
    merge_snapshot(raw_table, 1, raw_rows(spark, *AFTER))
    files = raw_table.read().inputFiles()
    assert merge_snapshot(raw_table, 2, raw_rows(spark, *AFTER)).counts == MergeCounts()
    assert raw_table.read().inputFiles() == files
    assert raw_table.properties()["run_id"] == "2"


@pytest.mark.parametrize("column", ["project", "project_id", "funding_scheme_id"])
def test_merge_preserves_target_row_when_hash_is_unchanged(spark, prod, column):
    raw_table = prod.table("raw")
    raw_table.replace(
        raw_rows(spark, *BEFORE).withColumn(column, F.lit("corrected by hand"))
    )
    merge_snapshot(raw_table, 1, raw_rows(spark, *AFTER))
    corrected_df = raw_table.read().where(F.col(column) == "corrected by hand")
    assert collect_sorted_rows(corrected_df, "project_key") == [("same|||",)]
    assert collect_sorted_rows(raw_table.read(), "row_hash") == collect_sorted_rows(
        raw_rows(spark, *AFTER), "row_hash"
    )


@pytest.mark.parametrize("max_bytes, is_shuffled", [(1000, False), (10, True)])
def test_merge_shuffles_payload_only_when_edited_keys_exceed_broadcast_limit(
    spark, monkeypatch, capsys, max_bytes, is_shuffled
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", max_bytes)
    edited_df = raw_rows(spark, record("same")).withColumn(
        "project", F.lit("corrected by hand")
    )
    new_records = [record(i) for i in range(100)]
    merged_df = plan_merge(
        edited_df, raw_rows(spark, record("same"), *new_records)
    ).merged_rows
    merged_df.explain()
    assert ("Exchange hashpartitioning" in capsys.readouterr().out) == is_shuffled
    assert collect_sorted_rows(merged_df, *edited_df.columns) == collect_sorted_rows(
        edited_df.union(raw_rows(spark, *new_records))
    )


def test_merge_only_upserts_when_deletes_are_disabled(spark, prod):
    raw_table = prod.table("raw")
    raw_table.replace(raw_rows(spark, *BEFORE))
    result = merge_snapshot(raw_table, 1, raw_rows(spark, *AFTER), delete_absent=False)
    assert result.counts == MergeCounts(n_inserted=2, n_updated=1)
    assert collect_sorted_rows(raw_table.read()) == collect_sorted_rows(
        raw_rows(spark, *AFTER, *BEFORE[2:])
    )


@pytest.mark.parametrize(
    "records, message",
    [
        ([record("twin"), record("twin")], "project_key: 0 null, 1 repeated"),
        ([record(None), record(None)], "project_id: 2 null, 0 repeated"),
    ],
)
def test_failed_validation_does_not_create_or_modify_table(
    spark, prod, records, message
):
    raw_table = prod.table("raw")
    with pytest.raises(KeyValidationError, match=message):
        merge_snapshot(raw_table, 1, raw_rows(spark, *records))
    assert not raw_table.exists()

    raw_table.replace(raw_rows(spark, record("twin")))
    with pytest.raises(KeyValidationError, match=message):
        merge_snapshot(raw_table, 2, raw_rows(spark, *records))
    assert collect_sorted_rows(raw_table.read(), "project_id") == [("twin",)]
