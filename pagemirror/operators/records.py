"""Extract keyed records from pages. All transformations are narrow, so nothing is shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemirror.config import PROJECTS, ColumnSpec, Layout
from pagemirror.functions.members import is_leader, get_primary_leader
from pagemirror.operators.envelopes import parse_envelopes
from pagemirror.operators.fields import extract_fields


def content_hash(text: Column | str) -> Column:
    """Return the record hash used for change detection during a merge."""
    return F.md5(text)


def split_records(
    pages: DataFrame, layout: Layout = PROJECTS, keep_empty: bool = False
) -> DataFrame:
    """Explode valid pages into one row per record, with its `record_nr`, text and `row_hash`.

    Page columns other than `body` are preserved, along with the metadata from `parse_envelopes`.
    With `keep_empty`, an empty or invalid page produces one row with a null `record_nr`.
    """
    parsed_pages = parse_envelopes(pages, layout)
    passthrough_columns = [
        name for name in parsed_pages.columns if name not in ("body", "records")
    ]
    explode = F.posexplode_outer if keep_empty else F.posexplode
    text_column = layout.text_column
    return parsed_pages.select(
        *passthrough_columns, explode("records").alias("position", text_column)
    ).select(
        *passthrough_columns,
        (F.col("position") + 1).alias("record_nr"),
        text_column,
        content_hash(text_column).alias("row_hash"),
    )


def explode_members(records: DataFrame, layout: Layout = PROJECTS) -> DataFrame:
    """Explode keyed records into one row per member. Nulls are dropped, leaving numbering gaps."""
    rule = layout.members
    member = F.col("member")
    return (
        extract_fields(records, layout.text_column, [rule.spec])
        .select(layout.key_column, F.posexplode("members").alias("position", "member"))
        .where(member.isNotNull())
        .select(
            layout.key_column,
            (F.col("position") + 1).alias("member_nr"),
            member[rule.role_field].alias("member_role"),
            *(member[name].alias(name) for name in rule.id_fields),
            is_leader(member, rule).alias("is_leader"),
        )
    )


def id_specs(layout: Layout) -> list[ColumnSpec]:
    """Return column specs for the key parts that are top-level fields of the record."""
    return [
        ColumnSpec(f"$.{name}", name) for name in (layout.id_field, *layout.key_fields)
    ]


def with_record_key(
    records: DataFrame,
    layout: Layout = PROJECTS,
    extra_specs: Sequence[ColumnSpec] = (),
) -> DataFrame:
    """Add the composite key and its parts, extracting `extra_specs` as text in the same parse.

    The key is composite because unrelated records can share a natural id. Null parts become empty
    strings in the key, so it is never null. No records are validated or dropped here.
    """
    specs = [*id_specs(layout), *extra_specs]
    rule = layout.members
    if rule is None:
        extracted_df = extract_fields(records, layout.text_column, specs)
    else:
        leader = F.col("_leader")
        extracted_df = (
            extract_fields(records, layout.text_column, [*specs, rule.spec])
            .withColumn("_leader", get_primary_leader(F.col("members"), rule))
            .withColumns(
                {
                    alias: leader[field].cast("string")
                    for alias, field in rule.leader_columns.items()
                }
            )
            .drop("_leader")
        )
    key = F.array_join(
        F.array(*layout.key_parts), layout.key_separator, null_replacement=""
    )
    return extracted_df.withColumn(layout.key_column, key)


def extract_keyed_records(
    pages: DataFrame,
    layout: Layout = PROJECTS,
    extra_specs: Sequence[ColumnSpec] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Split pages into records (`split_records`) and add their keys (`with_record_key`)."""
    return with_record_key(
        split_records(pages, layout, keep_empty), layout, extra_specs
    )


def is_record() -> Column:
    """Return a predicate matching the rows of `keep_empty` output that contain a record."""
    return F.col("record_nr").isNotNull()


def is_page_header() -> Column:
    """Return a predicate matching exactly one row per page of `keep_empty` output."""
    return F.col("record_nr").isNull() | (F.col("record_nr") == 1)
