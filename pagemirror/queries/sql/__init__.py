"""The results of the entry points, stated a second time in SQL for DuckDB.

The tests compare the two. Each `<entry point>.sql` reads the tables of an export and may also read
another such file, or one in `views/`, by its name. The SQL is written for clarity, not for scale.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_TABLE_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")

# The cleansing and typing rules, which the files apply to a column as `clean(title)` and so on.
# DuckDB's own casts round decimals and accept other date formats, hence the patterns.
_MACROS = {
    "clean": r"""CASE WHEN NOT regexp_full_match(trim(@, ' '),
        '|[-–—]+(\r\n|[\n\r\x85\x{2028}\x{2029}])?|(?i:n/a|na|none|null)') THEN @ END""",
    "as_int": r"""try_cast(regexp_extract(@, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INTEGER)""",
    "as_date": r"""CASE WHEN regexp_matches(@,
        '^[\s\v]*\d{4}((-\d\d?){0,2}[\s\v]*$|(-\d\d?){2}[ T])')
        THEN try_strptime(regexp_extract(@, '[\d-]+'), ['%Y-%m-%d', '%Y-%m', '%Y'])::DATE END""",
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_MACROS)})\(([\w.]+)\)")


def has_expected_sql(entry_point: str) -> bool:
    return entry_point in _SQL_FILES


def build_expected_sql(entry_point: str) -> str:
    """One self-contained statement that gives the entry point's result."""
    return expand_sql(_SQL_FILES[entry_point].read_text(encoding="utf-8"))


def expand_sql(statement: str) -> str:
    """`statement` with the files that it reads as common table expressions, and rules spelt out."""
    views: dict[str, str] = {}

    def include(sql: str) -> None:
        for name in _TABLE_REF_PATTERN.findall(sql):
            if name in _SQL_FILES and name not in views:
                body = _SQL_FILES[name].read_text(encoding="utf-8")
                include(body)
                views[name] = f"{name} AS MATERIALIZED (\n{body})"

    include(statement)
    if views:
        statement = (
            "WITH " + ",\n".join(views.values()) + f"\nSELECT * FROM (\n{statement})"
        )
    return _MACRO_CALL_PATTERN.sub(
        lambda call: _MACROS[call[1]].replace("@", call[2]), statement
    )
