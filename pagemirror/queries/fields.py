"""Field extraction, cleansing and casting, with the related data quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemirror.config import PROJECTS, ColumnSpec
from pagemirror.functions.cleansing import fails_cast
from pagemirror.operators.fields import (
    cast_fields,
    cleanse,
    extract_fields,
    extract_untyped_rows,
    typed,
)
from pagemirror.operators.records import content_hash
from pagemirror.plans.rejects import store_cast_rejects
from pagemirror.queries.inputs import read_base, read_table
from pagemirror.reports import field_quality
from pagemirror.sources.export import Export
from pagemirror.sources.warehouse import create_sandbox

EVENT_FIELDS = (ColumnSpec("$.k", "k", "int"),)


def project_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each raw record's declared fields as strings, along with its identity columns."""
    return extract_untyped_rows(read_table(spark, data_dir, "raw_projects"))


def null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace sentinel values with nulls in the extracted fields and identity columns."""
    return cleanse(project_json_fields(spark, data_dir))


def lenient_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw record's year, dates and amount, returning null for unparseable values."""
    specs = typed(PROJECTS.fields)
    untyped = extract_fields(
        read_table(spark, data_dir, "raw_projects"), "project", specs
    )
    return cast_fields(untyped, specs).select(
        "project_key", *(spec.alias for spec in specs)
    )


def cast_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-sentinel values that fail to cast in each typed column."""
    return field_quality.cast_failures(read_table(spark, data_dir, "raw_projects"))


def cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write values that fail to cast to a rejects table and return a count per distinct value."""
    raw = read_table(spark, data_dir, "raw_projects")
    rejects = store_cast_rejects(create_sandbox(spark).environment("prod"), raw)
    return field_quality.summarise_rejects(rejects.read())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field's usable values, with the unusable ones broken down by reason."""
    return field_quality.profile_columns(read_table(spark, data_dir, "raw_projects"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map department and sub-department spelling variants to their most common spelling."""
    columns = ["department", "sub_department"]
    return field_quality.find_spelling_variants(
        read_base(spark, data_dir, *columns), columns
    )


def spec_driven_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, cleanse and cast the fields defined in the `column_specs` table."""
    export = Export(spark, data_dir)
    specs = field_quality.collect_valid_specs(export.read("column_specs"))
    return field_quality.extract_field_values(export.read("raw_projects"), specs)


def suggest_column_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source fields that have no column spec and suggest a type for each."""
    export = Export(spark, data_dir)
    raw = export.read("raw_projects")
    specs = export.read("column_specs")
    return field_quality.find_unextracted_fields(raw, specs)


def typed_event_props(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash, extract, cleanse and cast event `props`, reusing the operators with event specs."""
    events = extract_fields(
        read_table(spark, data_dir, "events"), "props", EVENT_FIELDS
    )
    cleansed = cleanse(events, ["k"]).withColumn(
        "k_failed", fails_cast(F.col("k"), "int")
    )
    return cast_fields(cleansed, EVENT_FIELDS).select(
        "event_id", content_hash("props").alias("row_hash"), "k", "k_failed"
    )
