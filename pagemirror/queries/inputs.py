"""Export readers shared by the entry points."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pagemirror.config import PAGE_KEY, PROJECTS
from pagemirror.operators.fields import base_rows
from pagemirror.operators.snapshots import LandedRuns
from pagemirror.runtime.scratch import materialise
from pagemirror.sources.export import Export
from pagemirror.sources.warehouse import Environment, Warehouse


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return Export(spark, data_dir).read(table_name)


def read_base(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Build base rows from the exported raw table, with the identity columns and `fields`."""
    return base_rows(
        read_table(spark, data_dir, "raw_projects"), PROJECTS.only(*fields)
    )


def read_landed(spark: SparkSession, data_dir: str) -> LandedRuns:
    export = Export(spark, data_dir)
    return LandedRuns(
        export.runs(), export.read("listings"), export.read("landed_pages")
    )


def read_resumed_runs(spark: SparkSession, data_dir: str) -> LandedRuns:
    """Read unfinished runs with the pages they landed before and after being resumed."""
    landed = read_landed(spark, data_dir).where(lambda run: run.ended_at is None)
    resumed = read_table(spark, data_dir, "resumed_pages")
    # Pages are write-once. Duplicates are rare, so anti-joining on just their keys avoids
    # shuffling the page bodies.
    duplicates = materialise(
        resumed.select(PAGE_KEY).join(landed.pages, PAGE_KEY, "left_semi")
    )
    new_pages = resumed.join(duplicates, PAGE_KEY, "left_anti")
    return replace(landed, pages=landed.pages.unionByName(new_pages))


def create_environment_from_export(
    warehouse: Warehouse, name: str, data_dir: str
) -> Environment:
    """Create an environment whose raw table is initialised from the export.

    Published files are immutable, so the first version references the export without copying it.
    """
    environment = warehouse.environment(name)
    export_path = Export(warehouse.root.spark, data_dir).path("raw_projects")
    environment.table("raw").publish(export_path.qualified())
    return environment
