"""The enriched table: base rows with precomputed metrics for analysts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, VariantType

from pagemirror.config import PROJECTS
from pagemirror.functions.json_text import parse_strict
from pagemirror.functions.members import distinct_ids
from pagemirror.operators.fields import extract_fields
from pagemirror.plans.freshness import Clock, freshness_properties, utc_now
from pagemirror.sources.tables import Table
from pagemirror.sources.warehouse import Environment

_PRODUCTS = StructType().add("products", ArrayType(VariantType()))


def refresh_enriched(environment: Environment, clock: Clock = utc_now) -> Table:
    """Atomically rebuild the `enriched` table from the base and raw tables."""
    table = environment.table("enriched")
    enriched_df = build_enriched_rows(
        environment.table("base").read(), environment.table("raw").read()
    )
    table.replace(enriched_df, freshness_properties(clock))
    return table


def build_enriched_rows(base_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Add `duration_days`, `n_members`, `n_organisations` and `n_products` to each base row.

    The duration includes both start and end dates, and is null if either is missing or they are
    reversed. Member and organisation counts are distinct; `n_products` counts the JSON objects in
    the `products` array. Counts are computed before the join to avoid shuffling the record text.
    """
    members = F.col("members")
    products = parse_strict(F.col(PROJECTS.text_column), _PRODUCTS)["products"]
    arrays_by_metric = {
        "n_members": distinct_ids(members, "member_id"),
        "n_organisations": distinct_ids(members, "organisation_id"),
        "n_products": F.filter(
            products, lambda x: F.schema_of_variant(x).startswith("OBJECT")
        ),
    }
    counts_df = extract_fields(
        raw_df, PROJECTS.text_column, [PROJECTS.members.spec]
    ).select(
        PROJECTS.key_column,
        *(F.array_size(array).alias(name) for name, array in arrays_by_metric.items())
    )
    duration_days = F.datediff("end_date", "start_date") + 1
    return (
        base_df.join(counts_df, PROJECTS.key_column, "left")
        .select(
            *base_df.columns,
            F.when(duration_days > 0, duration_days).alias("duration_days"),
            *arrays_by_metric
        )
        .fillna(0, list(arrays_by_metric))
    )
