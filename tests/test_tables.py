"""Table writes are atomic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pagemirror.runtime.concurrency import map_concurrently
from pagemirror.runtime.frames import create_local_df
from pagemirror.runtime.paths import StoragePath
from pagemirror.runtime.scratch import materialise, scratch_folder, short_lived_scratch
from pagemirror.sources.landing import PageFiles
from pagemirror.sources.tables import RunTable, UpsertTable
from pagemirror.sources.warehouse import create_sandbox
from tests.builders import landed_page, collect_sorted_rows, table

RUN_TABLE_SCHEMA = "run_id bigint, id bigint"


def create_failing_df(spark):
    """Return a DataFrame whose last task fails after the others have written their output."""
    id_col = F.when(F.col("id") == 99, F.raise_error("made-up failure")).otherwise(
        F.col("id")
    )
    return spark.range(100, numPartitions=20).select(
        F.lit(1).alias("run_id"), id_col.alias("id")
    )


def test_failed_replace_preserves_rows_and_properties_and_can_be_retried(spark, prod):
    base_table = prod.table("base")
    base_table.replace(spark.range(2), {"note": "old"})
    with pytest.raises(Exception, match="made-up failure"):
        base_table.replace(create_failing_df(spark), {"note": "new"})
    assert collect_sorted_rows(base_table.read()) == [(0,), (1,)]
    assert base_table.properties()["note"] == "old"

    base_table.replace(spark.range(5, 6))
    assert collect_sorted_rows(base_table.read()) == [(5,)]
    assert base_table.properties()["note"] == "old"


def test_reads_have_snapshot_isolation(spark, prod):
    base_table = prod.table("base")
    base_table.replace(spark.range(1))
    snapshot_df = base_table.read()
    base_table.replace(spark.range(1).select(F.lit("another schema")))
    assert collect_sorted_rows(snapshot_df) == [(0,)]
    assert collect_sorted_rows(base_table.read()) == [("another schema",)]


def test_rows_and_properties_are_queryable_in_sql_by_table_name(spark, prod):
    base_table = prod.table("base")
    base_table.replace(spark.range(3), {"note": "it's a \\ test"})
    assert (
        spark.sql(f"SELECT count(*) FROM {base_table.qualified_name}").first()[0] == 3
    )
    property_df = spark.sql(f"SHOW TBLPROPERTIES {base_table.qualified_name} ('note')")
    assert property_df.first().value == "it's a \\ test"


def test_new_session_with_empty_catalog_finds_existing_table(spark, warehouse, prod):
    prod.table("base").replace(spark.range(1), {"note": "kept"})
    reopened_table = (
        create_sandbox(spark.newSession(), warehouse.root)
        .environment("prod")
        .table("base")
    )
    assert not spark.catalog.tableExists(reopened_table.qualified_name)
    assert reopened_table.properties()["note"] == "kept"
    assert collect_sorted_rows(reopened_table.read()) == [(0,)]


def test_environments_are_isolated_regardless_of_name(spark, tmp_path):
    warehouse = create_sandbox(spark, StoragePath(spark, tmp_path / "with space"))
    names = ["prod", "Prod", "../prod", ""]
    for i, name in enumerate(names):
        warehouse.environment(name).table("raw").replace(spark.range(i))
    counts = [warehouse.environment(name).table("raw").read().count() for name in names]
    assert counts == [0, 1, 2, 3]


def test_unpublished_table_cannot_be_read(prod):
    with pytest.raises(FileNotFoundError):
        prod.table("raw").read()


def test_append_is_idempotent_per_run_and_batch(spark, folder):
    run_table = RunTable(folder, RUN_TABLE_SCHEMA)
    run_table.append(create_local_df(spark, [(1, 10)], RUN_TABLE_SCHEMA), batch=0)
    assert run_table.append(
        create_local_df(spark, [(1, 10), (-2, 20)], RUN_TABLE_SCHEMA), batch=0
    ) == [-2, 1]
    run_table.append(create_local_df(spark, [(1, 11)], RUN_TABLE_SCHEMA), batch=1)
    assert collect_sorted_rows(run_table.read()) == [(-2, 20), (1, 10), (1, 11)]
    assert collect_sorted_rows(run_table.read([1, 3], batch=1)) == [(1, 11)]
    assert all("run_id=-2" in path for path in run_table.read([-2]).inputFiles())


def test_partial_output_of_failed_append_is_not_committed_by_next_append(spark, folder):
    run_table = RunTable(folder, RUN_TABLE_SCHEMA)
    with pytest.raises(Exception, match="made-up failure"):
        run_table.append(create_failing_df(spark))
    run_table.append(create_local_df(spark, [(1, 7)], RUN_TABLE_SCHEMA))
    assert collect_sorted_rows(run_table.read()) == [(1, 7)]


def test_upserts_keep_highest_version_per_key_across_compactions(spark, folder):
    schema = "key int, version int"
    upsert_table = UpsertTable(folder, schema, ["key"], precedence=["version"])
    batches = [[(1, 5), (2, 1)], [(1, 3)], [(2, 2)], [(3, 1)], [(2, 0), (3, 2)], []]
    expected = {}
    assert collect_sorted_rows(upsert_table.read(), "key", "version") == []
    for batch_id, rows in enumerate(batches):
        assert upsert_table.upsert(create_local_df(spark, rows, schema), batch_id)
        expected |= {key: max(version, expected.get(key, 0)) for key, version in rows}
        assert dict(collect_sorted_rows(upsert_table.read())) == expected
    commit_types = [name.partition(".")[2] for name in folder.names()]
    assert commit_types.count("full") > 1 and commit_types.count("update") > 1

    assert not upsert_table.upsert(
        create_local_df(spark, [(1, 9)], schema), len(batches) - 1
    )
    assert dict(collect_sorted_rows(upsert_table.read())) == expected


def test_page_files_are_written_once_and_read_as_whole_text(spark, tmp_path):
    page_files = PageFiles(StoragePath(spark, tmp_path / "with space"))
    bodies = {1: "{\n  é\n}", 2: "", 3: "unlisted"}
    first_batch = [landed_page(1, page_nr, body) for page_nr, body in bodies.items()]
    second_batch = [landed_page(1, 1, "too late"), landed_page(2, 4, "another run")]
    assert page_files.write(table(spark, "landed_pages", first_batch)) == 3
    assert page_files.write(table(spark, "landed_pages", second_batch)) == 1

    page_keys_df = create_local_df(
        spark, [(1, 1), (1, 2), (1, 4)], "listing_id bigint, page_nr int"
    )
    assert collect_sorted_rows(
        page_files.read_listed(1, page_keys_df), "page_nr", "body"
    ) == [(1, bodies[1]), (2, "")]


def test_intermediate_results_are_written_to_shared_checkpoint_dir(spark):
    materialised_df = materialise(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    root = Path(checkpoint_dir.removeprefix("file:"))
    files = [Path(uri.removeprefix("file:")) for uri in materialised_df.inputFiles()]
    assert files and all(file.is_relative_to(root) for file in files)


def test_short_lived_scratch_deletes_only_folders_created_in_its_scope(spark):
    outer_folder = scratch_folder(spark)
    with short_lived_scratch():
        scoped_folders = map_concurrently(spark, scratch_folder, [spark] * 2)
        assert all(folder.exists() for folder in scoped_folders)
    assert outer_folder.exists() and not any(
        folder.exists() for folder in scoped_folders
    )
