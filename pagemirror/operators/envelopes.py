"""Parse response envelopes and validate them against the expected page schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from pagemirror.config import PAGE_KEY, PROJECTS, Layout
from pagemirror.functions.json_text import is_json, parse_strict
from pagemirror.operators.narrowing import split_by_key_filter
from pagemirror.runtime.frames import with_column_evaluated_once
from pagemirror.runtime.scratch import materialise


def parse_envelopes(pages: DataFrame, layout: Layout = PROJECTS) -> DataFrame:
    """Parse each `body` and add `shape_error`, `page_count`, `n_records` and `records`.

    `shape_error` is 'invalid_json' or the first invalid field: the record list, the meta object
    or its integer page count. The other three columns are null unless the page is valid. Records
    are normalised to compact JSON, so a page's indentation and escapes don't affect their hashes.

    Valid pages are parsed once. Only invalid pages are parsed again, to classify the error.
    """
    envelope = layout.envelope
    schema = (
        StructType()
        .add(envelope.records, ArrayType(StringType()))
        .add(envelope.meta, StructType().add(envelope.page_count, IntegerType()))
    )
    page = F.col("_page")
    records = page[envelope.records]
    meta = page[envelope.meta]
    page_count = meta[envelope.page_count]
    is_valid = records.isNotNull() & page_count.isNotNull()
    shape_error = (
        F.when(~is_json(F.col("body")), "invalid_json")
        .when(records.isNull(), envelope.records)
        .when(meta.isNull(), envelope.meta)
        .otherwise(f"{envelope.meta}.{envelope.page_count}")
    )
    return with_column_evaluated_once(
        pages, "_page", parse_strict(F.col("body"), schema)
    ).select(
        *pages.columns,
        F.when(~is_valid, shape_error).alias("shape_error"),
        F.when(is_valid, page_count).alias("page_count"),
        F.when(is_valid, F.size(records)).alias("n_records"),
        F.when(is_valid, records).alias("records"),
    )


def validate_responses(responses: DataFrame, layout: Layout = PROJECTS) -> DataFrame:
    """Add `page_count`, `n_records` and `fetch_error` to rows with an `http_status` and `body`.

    The error is 'network' for a null status, 'http' for a status of 400 or above, and otherwise
    the page's `shape_error`. It is null for a valid response.
    """
    status = F.col("http_status")
    error = F.when(status.isNull(), "network").when(status >= 400, "http")
    return (
        parse_envelopes(responses, layout)
        .withColumn("fetch_error", error.otherwise(F.col("shape_error")))
        .drop("shape_error", "records")
    )


def get_first_valid_responses(responses: DataFrame) -> DataFrame:
    """Return each page's earliest valid response for landing, breaking ties by lowest attempt.

    Most pages have only one valid response. Duplicates are detected from the keys alone, so only
    the bodies of possible duplicates are sorted and shuffled.
    """
    response = F.struct(
        F.col("logged_at").alias("landed_at"), "attempt", "host", "body"
    )
    valid_df = responses.where(F.col("fetch_error").isNull())
    duplicate_keys = materialise(
        valid_df.groupBy(PAGE_KEY).count().where(F.col("count") > 1)
    )
    candidates_df, unique_df = split_by_key_filter(
        valid_df.select(*PAGE_KEY, response.alias("first")), duplicate_keys, PAGE_KEY
    )
    deduplicated_df = candidates_df.groupBy(PAGE_KEY).agg(F.min("first").alias("first"))
    return unique_df.union(deduplicated_df).select(*PAGE_KEY, "first.*")
