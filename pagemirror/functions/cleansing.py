"""Convert source strings to typed values. Placeholders and failed casts become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that sources use for missing values: these words (case-insensitive), a sequence of
# these dashes (hyphen, en dash, em dash), or a string that is empty or only spaces.
PLACEHOLDER_WORDS = ("n/a", "na", "none", "null")
PLACEHOLDER_DASHES = "-–—"

_LINE_BREAK = r"\r\n|[\n\r\x85\u2028\u2029]"
_DASHES = f"[{PLACEHOLDER_DASHES}]++(?:{_LINE_BREAK})?"
_WORDS = f"(?i:{'|'.join(PLACEHOLDER_WORDS)})"
_PLACEHOLDER = rf"\A *+(?:{_DASHES}|{_WORDS})? *+\z"

# Spark's casts are lenient: they ignore control characters and accept "76272" as a year. Only
# values that match these patterns are cast.
_CAST_PATTERNS = {
    "int": r"\A\s*+[+-]?[0-9]++\s*+\z",
    "date": r"\A\s*+(?!0000)[0-9]{4}(?:(?:-[0-9]{1,2}){0,2}\s*+\z|(?:-[0-9]{1,2}){2}[ T])",
}


def is_placeholder(text: Column) -> Column:
    """Return whether `text` is a missing-value placeholder, ignoring surrounding spaces."""
    return text.rlike(_PLACEHOLDER)


def null_placeholder(text: Column) -> Column:
    """Replace placeholders with null. Other values are returned unchanged, without trimming."""
    return F.when(~is_placeholder(text), text)


def cast_or_null(text: Column, dtype: str) -> Column:
    """Cast `text` to `dtype`, returning null for invalid values."""
    if dtype == "string":
        return text
    if dtype in _CAST_PATTERNS:
        return F.when(text.rlike(_CAST_PATTERNS[dtype]), text.try_cast(dtype))
    return text.try_cast(dtype)


def fails_cast(text: Column, dtype: str) -> Column:
    """Return whether `text` is non-null but `cast_or_null` would turn it into null."""
    return text.isNotNull() & cast_or_null(text, dtype).isNull()


def value_state(text: Column, dtype: str) -> Column:
    """Classify a source value as 'missing', 'placeholder', 'uncastable' or 'ok'."""
    return (
        F.when(text.isNull(), "missing")
        .when(is_placeholder(text), "placeholder")
        .when(cast_or_null(text, dtype).isNull(), "uncastable")
        .otherwise("ok")
    )
