"""Extract, cleanse and cast fields from JSON records according to column specs."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from pagemirror.config import PROJECTS, ColumnSpec, Layout
from pagemirror.functions.cleansing import cast_or_null, fails_cast, null_placeholder
from pagemirror.functions.json_text import (
    is_json,
    is_plain_path,
    parse_list,
    parse_strict,
    parse_json_path,
    extract_text_at_path,
)
from pagemirror.runtime.frames import quoted, with_column_evaluated_once

log = logging.getLogger(__name__)


def extract_fields(
    df: DataFrame, text_column: str, specs: Sequence[ColumnSpec]
) -> DataFrame:
    """Add one column per spec, named by its alias: an array for lists, else an untrimmed string.

    Strings yield their content and other values yield compact JSON. JSON null, missing fields and
    malformed JSON yield null. List fields also accept a single object or a JSON-encoded string.

    All top-level fields are extracted in one parse. A record is parsed again only if it contains
    the root of a nested path, or if a list field is not a plain array.
    """
    text = F.col(text_column)
    record = F.col("_record")
    field_types = _top_level_schema(specs)
    # JSON names are case-sensitive and Spark's are not, so the fields are renamed by position.
    aliases = {name: f"f{position}" for position, name in enumerate(field_types)}

    def extract_string(json_path: str) -> Column:
        if not is_plain_path(json_path):
            return F.get_json_object(text, json_path)
        root, *subpath = segments = parse_json_path(json_path)
        if root not in field_types:
            return F.when(is_json(text), extract_text_at_path(text, segments))
        if field_types[root] != StringType():
            return F.when(record.isNotNull(), extract_text_at_path(text, segments))
        root_value = record[aliases[root]]
        return (
            F.when(root_value.isNotNull(), extract_text_at_path(text, segments))
            if subpath
            else root_value
        )

    def extract_list(spec: ColumnSpec) -> Column:
        dtype = DataType.fromDDL(spec.dtype)
        name = spec.json_path.removeprefix("$.")
        fallback = parse_list(extract_string(spec.json_path), dtype)
        return (
            F.coalesce(record[aliases[name]], fallback)
            if field_types.get(name) == dtype
            else fallback
        )

    if field_types:
        json_schema = StructType(
            [StructField(name, dtype) for name, dtype in field_types.items()]
        )
        aliased_schema = StructType(
            [StructField(aliases[name], dtype) for name, dtype in field_types.items()]
        )
        df = with_column_evaluated_once(
            df, "_record", parse_strict(text, json_schema).cast(aliased_schema)
        )
    for spec in specs:
        if spec.is_list:
            df = with_column_evaluated_once(df, spec.alias, extract_list(spec))
    string_columns = {
        spec.alias: extract_string(spec.json_path) for spec in specs if not spec.is_list
    }
    return df.withColumns(string_columns).drop("_record")


def _top_level_schema(specs: Sequence[ColumnSpec]) -> dict[str, DataType]:
    """Map the specs' root fields to types: string, unless the field is only read as a list."""
    field_types = {}
    for spec in specs:
        segments = (
            parse_json_path(spec.json_path) if is_plain_path(spec.json_path) else [None]
        )
        if not isinstance(segments[0], str):
            continue
        if spec.is_list and len(segments) == 1:
            field_types.setdefault(segments[0], DataType.fromDDL(spec.dtype))
        else:
            field_types[segments[0]] = StringType()
    return field_types


def cleanse(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace placeholders with null in the given columns (default: all string columns)."""
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: null_placeholder(F.col(quoted(name))) for name in columns}
    )


def cast_fields(df: DataFrame, specs: Sequence[ColumnSpec]) -> DataFrame:
    """Cast each spec's column to its type. Invalid values become null; no rows are dropped."""
    return df.withColumns(
        {
            spec.alias: cast_or_null(F.col(quoted(spec.alias)), spec.dtype)
            for spec in typed(specs)
        }
    )


def typed(specs: Sequence[ColumnSpec]) -> list[ColumnSpec]:
    """Return the non-string, non-list specs, whose casts can fail."""
    return [spec for spec in specs if spec.dtype != "string" and not spec.is_list]


def cast_failure_counts(specs: Sequence[ColumnSpec]) -> list[Column]:
    """Return aggregates counting the values `cast_fields` would fail to cast, named by column."""
    return [
        F.count_if(fails_cast(F.col(quoted(spec.alias)), spec.dtype)).alias(spec.alias)
        for spec in typed(specs)
    ]


def warn_of_cast_failures(
    counts: Mapping[str, int], specs: Sequence[ColumnSpec]
) -> dict[str, int]:
    """Log one warning per column with a non-zero failure count, and return those counts."""
    failures = {spec: counts[spec.alias] for spec in typed(specs) if counts[spec.alias]}
    for spec, count in failures.items():
        log.warning(
            "%s: %d values are no valid %s and become null",
            spec.alias,
            count,
            spec.dtype,
        )
    return {spec.alias: count for spec, count in failures.items()}


def cleanse_and_cast(df: DataFrame, specs: Sequence[ColumnSpec]) -> DataFrame:
    """Cleanse and cast the extracted string columns, leaving other columns unchanged."""
    return cast_fields(
        cleanse(df, [spec.alias for spec in specs if not spec.is_list]), specs
    )


def extract_untyped_rows(raw_df: DataFrame, layout: Layout = PROJECTS) -> DataFrame:
    """Extract the base table's columns without cleansing or casting them."""
    return extract_fields(raw_df, layout.text_column, layout.fields).select(
        layout.base_columns
    )


def base_rows(raw_df: DataFrame, layout: Layout = PROJECTS) -> DataFrame:
    """Return one cleansed, typed row per raw row, without a shuffle."""
    return cast_fields(cleanse(extract_untyped_rows(raw_df, layout)), layout.fields)
