"""Word tokenization for free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_case(text: Column) -> Column:
    """Lowercase `text` using Unicode rules. Plain `lower` would depend on the JVM's locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def words(*texts: Column | str) -> Column:
    """Tokenize the texts into lowercase maximal runs of Unicode letters, keeping duplicates."""
    letters = F.regexp_replace(F.concat_ws(" ", *texts), r"\P{L}+", " ")
    return F.array_remove(F.split(lower_case(letters), " "), "")
