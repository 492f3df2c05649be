"""Quarantine and reject tables that show source owners which data to correct."""

from pyspark.sql import DataFrame

from pagemirror.operators.snapshots import LandedRuns
from pagemirror.reports import field_quality, key_quality
from pagemirror.runtime.paths import unique_name
from pagemirror.sources.tables import RunTable, Table
from pagemirror.sources.warehouse import Environment, Warehouse


def quarantine(warehouse: Warehouse, landed_runs: LandedRuns) -> DataFrame:
    """Quarantine records that fail validation, partitioned by run, and return the appended rows.

    Landed pages are not modified. Each call writes a new batch and preserves earlier batches.
    """
    invalid_df = key_quality.find_invalid_records(
        landed_runs.snapshots(keep=[landed_runs.layout.text_column])
    )
    table = RunTable(
        warehouse.root / "quarantine" / landed_runs.layout.table,
        invalid_df.schema.toDDL(),
    )
    batch = unique_name()
    return table.read(table.append(invalid_df, batch), batch)


def store_cast_rejects(environment: Environment, raw_df: DataFrame) -> Table:
    """Overwrite the `rejects` table with every value that fails to cast and its record key."""
    table = environment.table("rejects")
    table.replace(field_quality.find_rejected_values(raw_df, environment.layout))
    return table
