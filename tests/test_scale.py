"""Tests for query plan properties that matter at scale: parsing, scans and shuffles."""

import math
from random import Random

import pytest
from pyspark.sql import functions as F

from pagemirror import PROJECTS
from pagemirror.operators.fields import base_rows
from pagemirror.operators.narrowing import prefilter_by_keys
from pagemirror.operators.quantiles import (
    percentile_rank,
    upper_middle_rank,
    values_at_ranks,
)
from pagemirror.operators.records import extract_keyed_records
from pagemirror.operators.series import SnapshotSeries
from pagemirror.operators.skew import salted_join
from pagemirror.queries import merges
from pagemirror.reports import funding, history
from pagemirror.runs import filter_by_runs
from pagemirror.runtime.frames import create_local_df
from pagemirror.runtime.scratch import materialise
from pagemirror.sources.export import Export
from tests.builders import build_single_page_runs, record, collect_sorted_rows, run


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def export(spark, sample_export):
    return Export(spark, sample_export)


def test_filters_on_parsed_columns_do_not_reparse_json(export, plan_of):
    typed_df = base_rows(export.read("raw_projects"))
    plan = plan_of(
        typed_df.where("award_amount > 0 AND start_date < end_date AND title > ''")
    )
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan and "row_hash" not in plan


def test_key_extraction_parses_page_record_and_members_once_in_jvm(export, plan_of):
    keyed_df = extract_keyed_records(
        filter_by_runs(export.read("landed_pages"), [run(1), run(2)])
    )
    plan = plan_of(
        keyed_df.where("leader_member_id > project_id").select(PROJECTS.raw_columns)
    )
    assert plan.count("from_json(") == 3
    assert "Exchange" not in plan and "Python" not in plan
    assert "PushedFilters: [In(run_id, [1,2])]" in plan


def test_top_awards_applies_partial_limit_before_shuffle(export, plan_of):
    plan = plan_of(funding.get_top_awards(base_rows(export.read("raw_projects"))))
    assert "row_number(), 10, Partial" in plan


def test_history_compares_hashes_before_reading_payloads(spark, plan_of, monkeypatch):
    plans = []

    def capture_plan_and_materialise(df):
        plans.append(plan_of(df))
        return materialise(df)

    monkeypatch.setattr(history, "materialise", capture_plan_and_materialise)
    landed_runs = build_single_page_runs(
        spark, [record("a")], [record("a", title="Dikes")]
    )
    series = SnapshotSeries.of_accepted(landed_runs, ["project"])
    results = (
        history.changes(series),
        history.versions(series),
        history.find_field_changes(landed_runs),
    )
    assert [result.count() for result in results] == [2, 2, 1]
    assert not any("Window" in plan_of(result) for result in results)
    assert len(plans) == 3 and not any(
        "project#" in plan or "summary_en" in plan for plan in plans
    )


def test_merge_labels_rows_without_second_outer_join(spark, sample_export, plan_of):
    assert "FullOuter" not in plan_of(merges.snapshot_merge(spark, sample_export))


def test_prefilter_keeps_all_matching_rows_without_shuffling_payload(spark, plan_of):
    df = spark.range(100_000).selectExpr(
        "nullif(id % 50000, 7) AS key", "id AS payload"
    )
    keys_df = create_local_df(spark, [(None,), (3,), (3,), (-1,)], "key bigint")
    filtered_df = prefilter_by_keys(df, keys_df, ["key"])
    assert collect_sorted_rows(filtered_df, "payload") == [
        (3,),
        (7,),
        (50_003,),
        (50_007,),
    ]
    exchanges = [
        node for node in plan_of(filtered_df).split("\n\n") if ") Exchange" in node
    ]
    assert exchanges and not any("payload" in node for node in exchanges)


def test_salted_join_distributes_hot_key_across_partitions(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.enabled", False)
    set_conf("spark.sql.shuffle.partitions", 32)
    skewed_df = spark.range(30_000).selectExpr(
        "id", "CASE WHEN id % 3 > 0 THEN id END AS key"
    )
    lookup_rows = [(None, "hot"), (1, "rare"), (-1, "unused")]
    lookup_df = create_local_df(spark, lookup_rows, "key bigint, kind string")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], spread_by=["id"], how="left")
    assert collect_sorted_rows(joined_df.groupBy("kind").count()) == [
        (None, 19_999),
        ("hot", 10_000),
        ("rare", 1),
    ]
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(F.count("kind"))
    assert max(count for _, count in partition_counts_df.collect()) < 2500


def test_quantiles_are_exact_across_buckets(spark):
    rng = Random(0)
    groups = {
        None: [rng.randint(-(2**31), 2**31 - 1) for _ in range(2000)],
        "dense": [rng.randint(65_530, 65_540) for _ in range(501)],
        "pair": [-(2**31), 2**31 - 1],
        "single": [7],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_local_df(spark, [*rows, ("all null", None)], "name string, amount int")
    ranks = {
        "p50": percentile_rank(50),
        "p95": percentile_rank(95),
        "upper": upper_middle_rank,
    }
    quantiles_df = values_at_ranks(df, ["name"], "amount", ranks)
    actual = {name: values for name, *values in quantiles_df.collect()}

    def compute_expected_quantiles(values: list[int]) -> list[int]:
        n = len(values)
        return [
            sorted(values)[rank - 1]
            for rank in (math.ceil(n / 2), -(-n * 95 // 100), n // 2 + 1)
        ]

    assert actual == {
        name: compute_expected_quantiles(values) for name, values in groups.items()
    }
