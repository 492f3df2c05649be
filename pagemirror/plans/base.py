"""The base table: raw records parsed into cleansed, typed columns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pagemirror.config import PROJECTS, Layout
from pagemirror.operators import fields, merge
from pagemirror.operators.gates import require_id_and_key
from pagemirror.plans.freshness import Clock, freshness_properties, utc_now
from pagemirror.sources.tables import Table
from pagemirror.sources.warehouse import Environment


@dataclass(frozen=True)
class BaseRefresh:
    """The refreshed table's row count and any cast failure counts per column."""

    n_rows: int
    cast_failures: dict[str, int]


def refresh_base(
    environment: Environment,
    source_layer: str = "raw",
    target_layer: str = "base",
    clock: Clock = utc_now,
) -> BaseRefresh:
    """Rebuild the target layer's typed table from the source layer's raw table."""
    raw_df = environment.table(source_layer).read()
    return rebuild_base(
        environment.table(target_layer), raw_df, environment.layout, clock
    )


def rebuild_base(
    table: Table, raw_df: DataFrame, layout: Layout = PROJECTS, clock: Clock = utc_now
) -> BaseRefresh:
    """Atomically replace `table` with base rows built from `raw_df` and record the refresh time.

    Validation runs on the cleansed id and key, so an id of "NA" fails. It reads only those two
    columns; the JSON is parsed once, during the write, which also counts cast failures.
    """
    require_id_and_key(
        fields.cleanse(raw_df.select(layout.id_field, layout.key_column)), layout
    )
    observation = Observation()
    cleansed_df = fields.cleanse(fields.extract_untyped_rows(raw_df, layout)).observe(
        observation,
        F.count("*").alias("_rows"),
        *fields.cast_failure_counts(layout.fields)
    )
    location = table.write_version(fields.cast_fields(cleansed_df, layout.fields))
    cast_failures = fields.warn_of_cast_failures(observation.get, layout.fields)
    table.publish(location, freshness_properties(clock))
    return BaseRefresh(observation.get["_rows"], cast_failures)


def patch_base(
    table: Table,
    changes_df: DataFrame,
    raw_df: DataFrame,
    layout: Layout = PROJECTS,
    clock: Clock = utc_now,
) -> None:
    """Incrementally apply a merge's changes to `table`, parsing only the changed rows of `raw_df`.

    The update is idempotent and equivalent to a full rebuild from the merged raw table. The new
    version and its refresh time are published only after the written rows pass validation.
    """
    key_column = layout.key_column
    upserts_df = fields.base_rows(
        raw_df.join(changes_df, key_column, "left_semi"), layout
    )
    patched_df = merge.replace_keys(
        table.read(), fields.cleanse(changes_df, [key_column]), upserts_df, key_column
    )
    location = table.write_version(patched_df)
    require_id_and_key(
        raw_df.sparkSession.read.schema(patched_df.schema).parquet(location), layout
    )
    table.publish(location, freshness_properties(clock))
