"""Deterministic, hash-based train/test split."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys whose MD5 starts with one of these hex digits (3 in 16) are held out for testing.
TEST_DIGITS = ("0", "1", "2")


def data_split(key_col: str, has_label: Column) -> Column:
    """Assign labelled rows to 'train' or 'test' by key hash, and all others to 'unlabelled'."""
    is_held_out = F.md5(key_col).substr(1, 1).isin(*TEST_DIGITS)
    split = F.when(~has_label.eqNullSafe(True), "unlabelled").when(is_held_out, "test")
    return split.otherwise("train").alias("data_split")


def is_train() -> Column:
    return F.col("data_split") == "train"
