"""Source configuration: the page envelope, record keys and fields to extract.

Operators take a `Layout` instead of hard-coding field names. They default to `PROJECTS`, the
layout of the research-grant registers.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

LISTING_KEY = ["run_id", "listing_id"]
PAGE_KEY = [*LISTING_KEY, "page_nr"]
REQUEST_KEY = [*PAGE_KEY, "attempt"]
RECORD_KEY = [*PAGE_KEY, "record_nr"]


@dataclass(frozen=True)
class ColumnSpec:
    """A field to extract: its JSON path, column alias and Spark SQL type.

    The type must be castable from a string, or an `array<...>` for a nested list.
    """

    json_path: str
    alias: str
    dtype: str = "string"

    @property
    def is_list(self) -> bool:
        return self.dtype.startswith("array<")


@dataclass(frozen=True)
class Envelope:
    """A page's fields: `{<records>: [...], <meta>: {<page_count>: 12, <record_count>: 117}}`."""

    records: str
    meta: str = "meta"
    page_count: str = "pages"
    record_count: str = "count"


@dataclass(frozen=True)
class MemberRule:
    """A record's nested member list, and the role whose lowest ids are used in the record key."""

    field: str
    leader_role: str
    id_fields: tuple[str, ...]
    role_field: str = "role"

    @property
    def spec(self) -> ColumnSpec:
        """The `members` column spec. Ids that aren't 64-bit JSON integers parse as null."""
        ids_ddl = ", ".join(f"`{name}`: bigint" for name in self.id_fields)
        dtype = f"array<struct<`{self.role_field}`: string, {ids_ddl}>>"
        return ColumnSpec(f"$.{self.field}", "members", dtype)

    @property
    def leader_columns(self) -> dict[str, str]:
        """A mapping from each leader column name to its source member field."""
        return {f"leader_{name}": name for name in self.id_fields}


@dataclass(frozen=True)
class Layout:
    """Schema and key configuration for one record type.

    The natural id (`id_field`) is required but need not be unique. The composite key must be
    unique: the id, the `key_fields` and the primary leader's ids, joined by `key_separator`.
    """

    table: str
    envelope: Envelope
    text_column: str
    key_column: str
    id_field: str
    fields: tuple[ColumnSpec, ...]
    key_fields: tuple[str, ...] = ()
    members: MemberRule | None = None
    key_separator: str = "|"

    @property
    def key_parts(self) -> list[str]:
        """The columns that make up the composite key, in order."""
        leader_columns = self.members.leader_columns if self.members else ()
        return [self.id_field, *self.key_fields, *leader_columns]

    @property
    def identity_columns(self) -> list[str]:
        """The id and key columns copied from the raw table to the base table."""
        return [self.id_field, self.key_column, *self.key_parts[1:]]

    @property
    def field_names(self) -> list[str]:
        return [spec.alias for spec in self.fields]

    @property
    def raw_columns(self) -> list[str]:
        return [
            self.id_field,
            self.text_column,
            "row_hash",
            *self.key_parts[1:],
            self.key_column,
        ]

    @property
    def base_columns(self) -> list[str]:
        return [*self.identity_columns, *self.field_names]

    @property
    def raw_schema(self) -> str:
        return ", ".join(f"`{name}` string" for name in self.raw_columns)

    @property
    def base_schema(self) -> str:
        identity_ddl = [f"`{name}` string" for name in self.identity_columns]
        return ", ".join(
            identity_ddl + [f"`{spec.alias}` {spec.dtype}" for spec in self.fields]
        )

    def only(self, *aliases: str) -> Layout:
        """Return a copy with only the given fields (or `members`), to avoid parsing the rest."""
        specs = {spec.alias: spec for spec in self.fields}
        if self.members:
            specs[self.members.spec.alias] = self.members.spec
        return replace(self, fields=tuple(specs[alias] for alias in aliases))


# The field names, leader role and types that the research-grant registers publish.
PROJECTS = Layout(
    table="projects",
    envelope=Envelope(records="projects"),
    text_column="project",
    key_column="project_key",
    id_field="project_id",
    key_fields=("funding_scheme_id",),
    members=MemberRule(
        field="project_members",
        leader_role="Project leader",
        id_fields=("member_id", "organisation_id"),
    ),
    fields=(
        ColumnSpec("$.title", "title"),
        ColumnSpec("$.department", "department"),
        ColumnSpec("$.sub_department", "sub_department"),
        ColumnSpec("$.reporting_year", "reporting_year", "int"),
        ColumnSpec("$.start_date", "start_date", "date"),
        ColumnSpec("$.end_date", "end_date", "date"),
        ColumnSpec("$.award_amount", "award_amount", "int"),
        ColumnSpec("$.summary_nl", "summary_nl"),
        ColumnSpec("$.summary_en", "summary_en"),
    ),
)

# A project's free-text fields.
TEXT_FIELDS = ("title", "summary_nl", "summary_en")
