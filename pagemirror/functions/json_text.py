"""Strict JSON parsing.

Spark's JSON functions ignore trailing content and accept single quotes and `NaN`, so a page with an
appended error message would look valid. These functions reject both kinds of malformed input.
"""

import re
import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

# Randomized so that input text cannot forge the end of the wrapper object.
_END_SENTINEL = secrets.token_hex(12)
_CORRUPT_RECORD_COLUMN = "flaw"
_PARSER_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # The default limits would treat very long strings or numbers as malformed JSON.
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}

_PATH_STEP = re.compile(r"\.([A-Za-z0-9_]+)|\[([0-9]+)\]")
_PATH = re.compile(rf"\$(?:{_PATH_STEP.pattern})+")
_MAX_INDEX = 2**31 - 1

_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Scans from the previous match to the next string field value, skipping keys and array elements.
_NEXT_STRING_VALUE = rf'\G((?:[^":]++|:(?!\s*+")|{_STRING})*+):\s*+{_STRING}'


def parse_strict(text: Column, dtype: DataType) -> Column:
    """Parse `text` as `dtype`, returning null unless it is exactly one standard JSON value.

    The text is wrapped in an object whose end sentinel is reached only if there is no trailing
    content. A struct field with a type mismatch becomes null without affecting other fields. The
    parser tolerates some syntax errors in the same way, so any record flagged as corrupt is
    revalidated with the stricter `try_parse_json`. Spark's parser allows 1,000 levels of nesting,
    of which the wrapper uses three.
    """
    wrapped = F.concat(
        F.lit('{"frame":{"value":['), text, F.lit(f'],"{_END_SENTINEL}":[]}}}}')
    )
    wrapper_type = MapType(StringType(), ArrayType(dtype))
    schema = (
        StructType()
        .add("frame", wrapper_type)
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )

    def unwrap_value(parsed: Column) -> Column:
        values = parsed["frame"]["value"]
        is_complete = F.map_keys(parsed["frame"]) == F.lit(["value", _END_SENTINEL])
        is_valid = (
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            | F.try_parse_json(wrapped).isNotNull()
        )
        return F.when(is_complete & (F.size(values) == 1) & is_valid, values[0])

    return F.transform(
        F.array(F.from_json(wrapped, schema, _PARSER_OPTIONS)), unwrap_value
    )[0]


def parse_list(text: Column, dtype: DataType) -> Column:
    """Parse `text` as an array, wrapping a single object; null on an element type mismatch."""
    return parse_strict(F.regexp_replace(text, r"(?s)\A\s*+\{.*+", "[$0]"), dtype)


def is_json(text: Column) -> Column:
    """Return whether `text` is exactly one standard JSON value; false for SQL null."""
    is_json_null = F.btrim(text, F.lit(" \t\r\n")).eqNullSafe("null")
    return is_json_null | parse_strict(text, StringType()).isNotNull()


def top_level_fields(text: Column) -> Column:
    """Parse a JSON object into a map of field name to string value; null for any other input."""
    return parse_strict(text, MapType(StringType(), StringType()))


def top_level_types(text: Column) -> Column:
    """Map each top-level field of a JSON object to the name of its JSON type.

    A number is an 'integer' if it has no decimal point or exponent. String values are emptied
    before parsing, which distinguishes `"7"` from `7` and greatly reduces the text to parse.
    """
    stripped_json = F.regexp_replace(text, _NEXT_STRING_VALUE, '$1:""')
    return F.transform_values(
        top_level_fields(stripped_json),
        lambda _, value: F.when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike("^-?[0-9]+$"), "integer")
        .otherwise("number"),
    )


def is_plain_path(json_path: str) -> bool:
    """Return whether the path is `$` followed by only `.name` and `[index]` steps."""
    return _PATH.fullmatch(json_path) is not None


def parse_json_path(json_path: str) -> list[str | int]:
    """Split a plain path into field names and indexes: `$.a[0].b` gives `["a", 0, "b"]`."""
    return [
        name or min(int(index), _MAX_INDEX)
        for name, index in _PATH_STEP.findall(json_path)
    ]


def extract_text_at_path(text: Column, steps: list[str | int]) -> Column:
    """Extract the value at path `steps` as a string; null for JSON null or an unmatched path."""
    path = "$" + "".join(
        f"[{step}]" if isinstance(step, int) else f".{step}" for step in steps
    )
    value = F.get_json_object(text, path)
    if isinstance(steps[-1], str):
        return value
    # `get_json_object` returns a null array element as the string "null"; the variant API doesn't.
    element = F.try_variant_get(F.try_parse_json(text), path, "string")
    return F.when(value == "null", element).otherwise(value)
