"""Field-level data quality reports on cleansing, type casting and unused source fields."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemirror.config import PROJECTS, ColumnSpec, Layout
from pagemirror.functions.cleansing import (
    cast_or_null,
    fails_cast,
    null_placeholder,
    value_state,
)
from pagemirror.functions.json_text import is_plain_path, top_level_fields
from pagemirror.operators import fields
from pagemirror.operators.skew import salted_join
from pagemirror.runtime.frames import create_local_df, unpivot_entries, sum_or_zero
from pagemirror.runtime.scratch import materialise

log = logging.getLogger(__name__)

VALUE_TYPES = ("string", "int", "date")

# Each spec adds to the query plan, so the number of specs must be capped.
MAX_SPECS = 10_000


def cast_failures(raw: DataFrame, layout: Layout = PROJECTS) -> DataFrame:
    """Count cast failures per typed column after cleansing. Failures are logged, never raised."""
    specs = fields.typed(layout.fields)
    counts = _extract_and_cleanse(raw, layout, specs).agg(
        F.count("*"), *fields.cast_failure_counts(specs)
    )
    failures = fields.warn_of_cast_failures(counts.first().asDict(), specs)
    rows = [(s.alias, s.dtype, failures[s.alias]) for s in specs if s.alias in failures]
    return create_local_df(
        raw.sparkSession, rows, "column_name string, dtype string, failures bigint"
    )


def find_rejected_values(raw: DataFrame, layout: Layout = PROJECTS) -> DataFrame:
    """Return one row per key and `column_name` whose `raw_value` fails to cast."""
    specs = fields.typed(layout.fields)

    def build_reject_entry(spec: ColumnSpec) -> dict[str, Column]:
        raw_value = F.col(spec.alias)
        return {"raw_value": F.when(fails_cast(raw_value, spec.dtype), raw_value)}

    entries = unpivot_entries(
        "column_name", {spec.alias: build_reject_entry(spec) for spec in specs}
    )
    values = _extract_and_cleanse(raw, layout, specs).select(layout.key_column, entries)
    return values.where(F.col("raw_value").isNotNull())


def _extract_and_cleanse(
    raw: DataFrame, layout: Layout, specs: Sequence[ColumnSpec]
) -> DataFrame:
    extracted = fields.extract_fields(raw, layout.text_column, specs)
    return fields.cleanse(extracted, [spec.alias for spec in specs])


def summarise_rejects(rejects: DataFrame, layout: Layout = PROJECTS) -> DataFrame:
    """Return the row count and lowest record key per column and distinct rejected value."""
    return rejects.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("n_rows"), F.min(layout.key_column).alias("first_key")
    )


def profile_columns(raw: DataFrame, layout: Layout = PROJECTS) -> DataFrame:
    """Count the missing, placeholder, uncastable, usable and distinct values of each field."""

    def build_profile_entry(spec: ColumnSpec) -> dict[str, Column]:
        raw_value = F.col(spec.alias)
        return {
            "state": value_state(raw_value, spec.dtype),
            "value": cast_or_null(raw_value, spec.dtype).cast("string"),
            "length": F.length(raw_value),
        }

    state = F.col("state")
    value = F.col("value")
    count = F.col("count")
    # Group long strings by their SHA-256 hash to avoid shuffling full project summaries.
    distinct_key = F.when(F.octet_length(value) < 64, value).otherwise(
        F.sha2(value, 256)
    )
    metric_states = {
        "n_missing": "missing",
        "n_placeholder": "placeholder",
        "n_uncastable": "uncastable",
        "n_usable": "ok",
    }
    profile = (
        fields.extract_untyped_rows(raw, layout)
        .select(
            unpivot_entries(
                "column_name", {s.alias: build_profile_entry(s) for s in layout.fields}
            )
        )
        .groupBy("column_name", state, F.when(state == "ok", distinct_key))
        .agg(F.count("*").alias("count"), F.max("length").alias("length"))
        .groupBy("column_name")
        .agg(
            *(
                sum_or_zero(F.when(state == s, count)).alias(name)
                for name, s in metric_states.items()
            ),
            F.count_if(state == "ok").alias("n_distinct"),
            F.max("length").alias("max_length"),
        )
    )
    all_columns = create_local_df(
        raw.sparkSession, zip(layout.field_names), "column_name string"
    )
    return all_columns.join(profile, "column_name", "left").fillna(
        0, [*metric_states, "n_distinct"]
    )


def find_spelling_variants(base: DataFrame, columns: list[str]) -> DataFrame:
    """Find values that differ from a more frequent one only in case, accents or surrounding spaces.

    Reports match strings exactly, so each `variant` is grouped separately from its `usual_value`.
    """
    normalised = F.collate(F.trim("variant"), "UNICODE_CI_AI").alias("folded")
    spellings = materialise(
        base.unpivot([], columns, "column_name", "variant")
        .dropna()
        .groupBy("column_name", "variant")
        .agg(F.count("*").alias("n_rows"))
    ).select("*", normalised)
    group_keys = ["column_name", "folded"]
    sort_key = F.struct(-F.col("n_rows"), "variant")
    canonical = spellings.groupBy(group_keys).agg(
        F.min_by("variant", sort_key).alias("usual_value")
    )
    return (
        salted_join(spellings, canonical, group_keys, spread_by=["variant"])
        .where(F.col("variant") != F.col("usual_value"))
        .select("column_name", "variant", "n_rows", "usual_value")
    )


def collect_valid_specs(spec_table: DataFrame) -> list[ColumnSpec]:
    """Collect the specs with a plain JSON path and a supported type. Log and skip the rest."""
    rows = spec_table.select("json_path", "alias", "dtype").take(MAX_SPECS + 1)
    if len(rows) > MAX_SPECS:
        raise ValueError(f"at most {MAX_SPECS} column specs can be applied at once")
    valid_specs = []
    for spec in (ColumnSpec(*row) for row in rows):
        if not is_plain_path(spec.json_path):
            log.warning(
                "spec %s skipped: unsupported path %r", spec.alias, spec.json_path
            )
        elif spec.dtype not in VALUE_TYPES:
            log.warning("spec %s skipped: unsupported type %r", spec.alias, spec.dtype)
        else:
            valid_specs.append(spec)
    return valid_specs


def extract_field_values(
    raw: DataFrame, specs: Sequence[ColumnSpec], layout: Layout = PROJECTS
) -> DataFrame:
    """Return the raw value, state and typed value for each key and spec with a non-null match.

    The output is in long format, with aliases as row values, so its schema is the same for any specs.
    """
    indexed_specs = [
        ColumnSpec(spec.json_path, f"_value{i}") for i, spec in enumerate(specs)
    ]
    raw_values = F.array(*(spec.alias for spec in indexed_specs)).cast("array<string>")
    raw_value = F.col("raw_value")

    def lookup_by_spec(values: list[str]) -> Column:
        return F.lit(values).cast("array<string>")[F.col("spec_nr")]

    dtype = lookup_by_spec([spec.dtype for spec in specs])
    state = F.coalesce(
        *(F.when(dtype == name, value_state(raw_value, name)) for name in VALUE_TYPES)
    )
    is_ok = F.col("value_state") == "ok"
    return (
        fields.extract_fields(raw, layout.text_column, indexed_specs)
        .select(
            layout.key_column, F.posexplode(raw_values).alias("spec_nr", "raw_value")
        )
        .where(raw_value.isNotNull())
        .withColumn("value_state", state)
        .select(
            layout.key_column,
            lookup_by_spec([spec.alias for spec in specs]).alias("alias"),
            "raw_value",
            "value_state",
            *(
                F.when(is_ok & (dtype == name), cast_or_null(raw_value, name)).alias(
                    f"{name}_value"
                )
                for name in VALUE_TYPES
            ),
        )
    )


def find_unextracted_fields(
    raw: DataFrame, spec_table: DataFrame, layout: Layout = PROJECTS
) -> DataFrame:
    """Find top-level fields not used by the key or any spec, and suggest a data type for each."""
    key_fields = [layout.id_field, *layout.key_fields]
    if layout.members:
        key_fields.append(layout.members.field)
    value = F.col("value")
    n_values = F.col("n_values")
    field_stats = (
        raw.select(F.explode(top_level_fields(F.col(layout.text_column))))
        .where(~F.col("key").isin(key_fields))
        .withColumn("value", null_placeholder(value))
        .groupBy(F.col("key").alias("field_name"))
        .agg(
            F.count("*").alias("n_records"),
            F.count(value).alias("n_values"),
            F.count(cast_or_null(value, "int")).alias("n_int"),
            F.count(cast_or_null(value, "date")).alias("n_date"),
        )
    )
    suggested_dtype = (
        F.when(n_values == 0, "string")
        .when(F.col("n_int") == n_values, "int")
        .when(F.col("n_date") == n_values, "date")
        .otherwise("string")
    )
    is_extracted = F.concat(F.lit("$."), "field_name") == F.col("json_path")
    unused_fields = field_stats.join(spec_table, is_extracted, "left_anti")
    return unused_fields.withColumn("suggested_dtype", suggested_dtype)
