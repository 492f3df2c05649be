"""Cluster duplicate documents by linked fingerprints and keep one document per cluster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemirror.llm.frames import DOCUMENT_KEY, materialize, version
from pagemirror.operators.components import connected_components
from pagemirror.operators.skew import broadcast_or_salted_join
from pagemirror.runtime.frames import broadcast_if_small, estimate_hash_table_bytes
from pagemirror.runtime.paths import unique_name


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, on: str, salt_column: str, how: str
) -> DataFrame:
    """Materialize `lookup_df` and join it to `df`, whose join key may be arbitrarily skewed."""
    lookup_df = materialize(lookup_df)
    return broadcast_or_salted_join(
        df, lookup_df, estimate_hash_table_bytes(lookup_df), [on], [salt_column], how
    )


def with_component_ids(
    members: DataFrame, node_column: str, edges: DataFrame
) -> DataFrame:
    """Add `component_id`, the smallest `doc_id` reachable via equal or linked `node_column` values.

    Exact duplicates share a node, so they are never expanded into pairs. Rows with a null `doc_id`
    get a null `component_id`.
    """
    labels = connected_components(edges).toDF(node_column, "component")
    nodes = materialize(
        members.groupBy(node_column)
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .join(labels, node_column, "left")
        .where((F.col("first") != F.col("last")) | F.col("component").isNotNull())
        .select(
            node_column,
            "first",
            F.coalesce("component", node_column).alias("component"),
        )
    )
    min_ids = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    node_components = skew_safe_join(
        nodes, min_ids, "component", node_column, "inner"
    ).select(node_column, "component_id")
    component_id = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")
    )
    return skew_safe_join(
        members, node_components, node_column, "doc_id", "left"
    ).withColumn("component_id", component_id)


def deduplicate_by_cluster(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep one row for each cluster's canonical document, plus all rows with a null `doc_id`.

    The canonical document is the one whose `doc_id` equals the `component_id`. Only the keys of
    rows to drop are joined, so the text is not shuffled when there are few duplicates.
    """
    is_canonical = F.col("doc_id") == F.col("component_id")
    duplicate_keys = materialize(
        clusters.dropna(subset="doc_id")
        .groupBy(*DOCUMENT_KEY, is_canonical.alias("is_first"))
        .count()
        .where(~F.col("is_first") | (F.col("count") > 1))
    )
    n_bytes = estimate_hash_table_bytes(duplicate_keys)
    join_keys = ["doc_id", f"_{unique_name()}"]
    keyed_docs = docs.withColumn(join_keys[1], version())

    def join_on_keys(keys_df: DataFrame, how: str) -> DataFrame:
        keys_df = broadcast_if_small(
            keys_df.select(DOCUMENT_KEY).toDF(*join_keys), n_bytes
        )
        return keyed_docs.join(
            keys_df, [keyed_docs[name] == keys_df[name] for name in join_keys], how
        )

    deduplicated = join_on_keys(
        duplicate_keys.where("is_first"), "left_semi"
    ).dropDuplicates(join_keys)
    return (
        join_on_keys(duplicate_keys, "left_anti").union(deduplicated).drop(join_keys[1])
    )
