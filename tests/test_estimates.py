"""Test sketch estimates against exact results and evaluate models on held-out rows."""

import math
from collections import Counter, defaultdict
from random import Random
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from pagemirror import PROJECTS
from pagemirror.models.awards import predict_awards
from pagemirror.models.departments import predict_departments
from pagemirror.models.splits import data_split
from pagemirror.models.topics import find_topics
from pagemirror.operators.fields import base_rows
from pagemirror.queries import estimates
from pagemirror.queries.inputs import read_base
from pagemirror.queries.sql import expand_sql
from pagemirror.reports import sketches
from pagemirror.runtime.frames import create_local_df
from tests.builders import md5, raw_rows, record, collect_sorted_rows, write_export
from tests.comparing import assert_same_rows, fetch_sql_rows

both_exports = pytest.mark.parametrize("export", ["sample_export", "awkward_export"])


def fetch_exact_rows(data_dir: str, sql: str) -> list[tuple]:
    return fetch_sql_rows(data_dir, expand_sql(sql))


@both_exports
def test_run_cardinality_is_within_five_percent(request, spark, export):
    data_dir = request.getfixturevalue(export)
    run_stats = fetch_exact_rows(
        data_dir,
        "SELECT run_id, environment, list(row_hash), count(DISTINCT project_id),"
        " count(DISTINCT project_key) FROM keyed_records JOIN job_runs USING (run_id)"
        " GROUP BY run_id, environment, started_at ORDER BY started_at, run_id",
    )
    seen_hashes, expected = defaultdict(set), []
    for run_id, environment, hashes, n_ids, n_keys in run_stats:
        seen_hashes[environment].update(filter(None, hashes))
        counts = n_ids, n_keys, len(seen_hashes[environment])
        expected.append(
            (run_id, len(hashes), *(pytest.approx(n, rel=0.05, abs=2) for n in counts))
        )
    assert collect_sorted_rows(
        estimates.approx_run_cardinality(spark, data_dir)
    ) == sorted(expected)


@both_exports
def test_award_quantile_rank_error_is_within_one_percent(request, spark, export):
    data_dir = request.getfixturevalue(export)
    amounts_sql = "SELECT department, list(award_amount) FROM raw_base WHERE award_amount IS NOT NULL"
    amounts_by_department = dict(
        fetch_exact_rows(data_dir, f"{amounts_sql} GROUP BY department")
    )
    rows = estimates.approx_award_quantiles(spark, data_dir).collect()
    assert Counter(row.department for row in rows) == dict.fromkeys(
        amounts_by_department, 6
    )
    for department, percent, n_awards, estimate in rows:
        amounts = amounts_by_department[department]
        assert n_awards == len(amounts) and estimate in amounts
        assert (
            100 * sum(amount <= estimate for amount in amounts)
            >= (percent - 1) * n_awards
        )
        assert (
            100 * sum(amount < estimate for amount in amounts)
            <= (percent + 1) * n_awards
        )


@both_exports
def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(
    request, spark, export
):
    data_dir = request.getfixturevalue(export)
    records = fetch_exact_rows(
        data_dir, f"SELECT {', '.join(PROJECTS.key_parts)} FROM keyed_records"
    )
    n = len(records)
    counts = Counter(
        c for row in records for c in zip(PROJECTS.key_parts, row) if c[1] is not None
    )
    rows = estimates.approx_frequent_values(spark, data_dir).collect()
    assert {row[:2] for row in rows} >= {
        item for item, count in counts.items() if count >= n / 100
    }
    for column, value, estimate, n_records in rows:
        assert n_records == n and counts[column, value] >= n / 200
        assert abs(estimate - counts[column, value]) <= n / 200


def test_finds_frequent_value_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 250 = 1 THEN 'warm' ELSE string(id) END"
    df = spark.range(1_000_000).selectExpr(f"{value_expr} AS code")
    assert collect_sorted_rows(sketches.find_frequent_values(df, ["code"])) == [
        ("code", "hot", pytest.approx(10_000, abs=1000), 1_000_000)
    ]


def group_by_split(rows) -> dict[str, list]:
    splits = defaultdict(list)
    for row in rows:
        splits[row.data_split].append(row)
    assert all(md5(row.project_key)[0] in "012" for row in splits["test"])
    assert not any(md5(row.project_key)[0] in "012" for row in splits["train"])
    return splits


def test_department_model_outperforms_majority_class_baseline(spark, sample_export):
    splits = group_by_split(
        estimates.predict_department(spark, sample_export).collect()
    )
    label_counts = Counter(row.department for row in splits["train"])
    baseline = mean(
        row.department == label_counts.most_common(1)[0][0] for row in splits["test"]
    )
    accuracy = mean(
        row.department == row.predicted_department for row in splits["test"]
    )
    assert accuracy >= baseline + 0.25
    assert all(row.predicted_department in label_counts for row in splits["unlabelled"])


def test_award_model_outperforms_median_baseline(spark, sample_export):
    splits = group_by_split(
        estimates.predict_award_amount(spark, sample_export).collect()
    )
    train_median = median(row.award_amount for row in splits["train"])
    baseline = mean(
        abs(math.log(train_median / row.award_amount)) for row in splits["test"]
    )
    error = mean(
        abs(math.log(row.predicted_amount / row.award_amount)) for row in splits["test"]
    )
    assert error <= 0.7 * baseline
    assert all(0 < row.predicted_amount < math.inf for row in splits["unlabelled"])


def spelt(number: int) -> str:
    """Encode a number as a unique alphabetic token."""
    return "".join("abcdefghij"[int(digit)] for digit in str(number))


def create_titles_df(spark, rows):
    df = create_local_df(
        spark, rows, "project_key string, department string, title string"
    )
    return df.withColumns(dict.fromkeys(["summary_nl", "summary_en"], F.lit("")))


def test_department_model_supports_300_classes(spark):
    rows = [
        (f"key{i}", f"d{i % 300}", f"the study {spelt(i % 300)}") for i in range(3000)
    ]
    held_out = group_by_split(
        predict_departments(create_titles_df(spark, rows)).collect()
    )["test"]
    assert all(row.predicted_department == row.department for row in held_out)


def test_department_model_uses_rarest_term_in_large_vocabulary(spark):
    frequent_terms = " ".join(map(spelt, range(70_000)))
    rows = [(f"key{i}", "Wordy", frequent_terms) for i in range(5)]
    rows += [("b", "Terse", "dikes"), ("unlabelled", None, "dikes")]
    predictions_df = predict_departments(create_titles_df(spark, rows)).where(
        "department IS NULL"
    )
    assert predictions_df.first().predicted_department == "Terse"


def test_award_model_fits_high_cardinality_funding_schemes(spark):
    projects_df = spark.range(30_000).selectExpr(
        "string(id) AS project_key",
        "string(id % 3000) AS funding_scheme_id",
        "int(exp(5 + pmod(hash(id % 3000), 100) / 10)) AS award_amount",
        "'Soil' AS department",
        "date(NULL) AS start_date",
        "date(NULL) AS end_date",
        "array(1) AS members",
    )
    held_out = group_by_split(predict_awards(projects_df).collect())["test"]
    errors = [
        abs(math.log(row.predicted_amount / row.award_amount)) for row in held_out
    ]
    assert mean(errors) < 0.1


@pytest.mark.parametrize(
    "predict, label, forged",
    [
        (predict_departments, "department", "Forged"),
        (predict_awards, "award_amount", 1),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, awkward_export, predict, label, forged
):
    projects_df = read_base(spark, awkward_export, "members", *PROJECTS.field_names)
    is_held_out = data_split("project_key", F.lit(True)) == "test"
    relabelled_df = projects_df.withColumn(
        label, F.when(is_held_out, forged).otherwise(F.col(label))
    )
    before = predict(projects_df).drop(label, "data_split").collect()
    after = predict(relabelled_df).drop(label, "data_split").collect()
    assert all(prediction is not None for _, prediction in before)
    assert_same_rows(after, before)


@pytest.mark.parametrize(
    "labels, department, amount",
    [
        ({}, None, None),
        ({"department": "Soil", "award_amount": 50}, "Soil", pytest.approx(50)),
    ],
    ids=["no training row", "one training row"],
)
def test_models_handle_zero_or_one_training_row(spark, labels, department, amount):
    raw_df = raw_rows(spark, record("b", **labels), record("c", title="Dikes"))
    projects_df = base_rows(raw_df, PROJECTS.only("members", *PROJECTS.field_names))
    assert [row[-1] for row in predict_departments(projects_df).collect()] == [
        department
    ] * 2
    assert [row[-1] for row in predict_awards(projects_df).collect()] == [amount] * 2
    assert find_topics(projects_df).count() == 2


def test_topic_model_recovers_and_names_synthetic_topics(spark):
    rng = Random(0)
    topic_terms = {
        name: [name + letter for letter in "abcdefgh"]
        for name in ("soil", "star", "verb")
    }
    records = [
        record(f"{name} {i}", title=" ".join(["the", "study", *rng.sample(terms, 4)]))
        for name, terms in topic_terms.items()
        for i in range(40)
    ]
    topics_df = find_topics(
        base_rows(raw_rows(spark, *records, record("none 0"))), n_themes=3
    )
    names = dict(
        collect_sorted_rows(
            topics_df.select(F.left("project_key", F.lit(4)), "topic_name").distinct()
        )
    )
    assert (
        topics_df.count() == 121
        and topics_df.select("topic_id").distinct().count() == 4
    )
    assert names.pop("none") is None
    assert all(
        set(name.split(" / ")) < set(topic_terms[topic])
        for topic, name in names.items()
    )


def test_topics_span_departments_despite_dominant_department_terms(spark):
    rng = Random(1)

    def sample_words(stem: str, n_words: int) -> str:
        return " ".join(stem + letter for letter in rng.sample("abcdefghijkl", n_words))

    topics = ("soil", "star", "verb")
    departments = "north east south west upper lower".split()
    rows = [
        (
            f"{topic} {department} {i}",
            department,
            f"{sample_words(department, 10)} {topic_words}",
        )
        for topic in topics
        for department in departments
        for i, topic_words in enumerate(sample_words(topic, 5) for _ in range(20))
    ]
    topics_df = find_topics(create_titles_df(spark, rows), n_themes=3)
    summary_columns = ["topic_name", "n_departments", "main_department_share"]
    summary = collect_sorted_rows(
        topics_df.select(F.left("project_key", F.lit(4)), *summary_columns).distinct()
    )
    assert [
        (topic, name[:4], *department_stats)
        for topic, name, *department_stats in summary
    ] == [(topic, topic, 6, pytest.approx(1 / 6)) for topic in topics]


def test_sample_summary_topics_span_departments(spark, sample_export):
    rows = estimates.full_summary_topics(spark, sample_export).collect()
    ids = fetch_sql_rows(sample_export, "SELECT summary_id FROM full_summaries")
    assert sorted(row[:1] for row in rows) == sorted(ids)
    assert median(row.main_department_share for row in rows if row.topic_name) < 0.4


def test_summary_topics_returns_one_row_per_project(spark, awkward_export):
    topics_df = estimates.summary_topics(spark, awkward_export)
    keys = fetch_sql_rows(awkward_export, "SELECT project_key FROM raw_projects")
    assert collect_sorted_rows(topics_df, "project_key") == sorted(keys)


@pytest.mark.parametrize(
    "entry_point",
    [
        estimates.approx_run_cardinality,
        estimates.approx_award_quantiles,
        estimates.approx_frequent_values,
        estimates.predict_department,
        estimates.predict_award_amount,
        estimates.summary_topics,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, entry_point):
    assert entry_point(spark, write_export(tmp_path)).collect() == []
