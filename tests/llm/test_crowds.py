"""Test data skew where one fully duplicated row dominates the table. The insult is synthetic."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemirror.llm.block_anchors import remove_repeated_passages
from pagemirror.llm.forest import find_nearest_neighbours
from pagemirror.llm.frames import HOT_KEY_ROWS, materialize, deduplicate_hot_keys
from pagemirror.llm.simhash import compute_fingerprints
from pagemirror.llm.suffix_levels import remove_repeated_bytes
from pagemirror.llm.toxicity import train_toxicity
from pagemirror.runtime.frames import create_local_df
from tests.llm.corpora import documents, random_prose

N_REPEATS = 4 * HOT_KEY_ROWS


def with_repeated_row(
    df: DataFrame, row: tuple, n_repeats: int = N_REPEATS
) -> DataFrame:
    values = [F.lit(value).cast(field.dataType) for value, field in zip(row, df.schema)]
    return df.union(df.sparkSession.range(0, n_repeats, 1, 8).select(values))


def test_deduplicates_only_hot_keys(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, "a"), (2, "a"), (None, "a")]
    deduped_df = deduplicate_hot_keys(
        with_repeated_row(documents(spark, rows), rows[0]), "doc_id"
    )
    assert sorted(map(tuple, deduped_df.collect()), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize(
    "remove, expected",
    [
        (remove_repeated_passages, [[(0, 3)], [(1, 4)]]),
        (remove_repeated_bytes, [[], [(2, 7)]]),
    ],
)
def test_every_hot_key_row_gets_its_document_spans(spark, remove, expected):
    rows = [(1, "b c d"), (2, "a b c d e f g h")]
    spans_df = remove(
        materialize(with_repeated_row(documents(spark, rows), rows[1])), window=3
    )
    actual = sorted(spans_df.groupBy("doc_id", "repeats").count().collect())
    assert actual == [(1, expected[0], 1), (2, expected[1], N_REPEATS + 1)]


def test_hot_key_fingerprints_span_multiple_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    row = (1, random_prose(Random(0), 20))
    doc_df = documents(spark, [row])
    actual = (
        compute_fingerprints(with_repeated_row(doc_df, row))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert [r[:3] for r in actual] == compute_fingerprints(doc_df).collect() * (
        N_REPEATS + 1
    )
    assert len({r.task for r in actual}) > 1


def test_duplicated_vector_counts_as_one_neighbour(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 3.0])]
    vectors_df = with_repeated_row(
        create_local_df(spark, rows, "vec_id bigint, embedding array<float>"), rows[1]
    )
    actual = sorted(
        find_nearest_neighbours(vectors_df.where("vec_id < 2"), vectors_df).collect()
    )
    assert actual == [(0, 1, 1, 1.0), (0, 2, 2, 3.0), (1, 1, 0, 1.0), (1, 2, 2, 2.0)]


def test_duplicate_labels_and_documents_do_not_cause_join_explosion(spark):
    rng = Random(1)
    rows = [(i, random_prose(rng, 8) + " zorg" * (i % 2)) for i in range(60)]
    docs_df = documents(spark, rows)
    labels_df = create_local_df(
        spark, [(i, i % 2) for i in range(60)], "doc_id bigint, toxic int"
    )
    baseline = train_toxicity(docs_df, labels_df)
    skewed = train_toxicity(
        with_repeated_row(docs_df, rows[1], 10**5),
        with_repeated_row(labels_df, (1, 1), 10**5),
    )
    assert len(baseline.weights) > 1 and np.array_equal(
        baseline.weights, skewed.weights
    )
