"""Reports on API reliability, data completeness and landing latency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagemirror.config import LISTING_KEY, PROJECTS, REQUEST_KEY, ColumnSpec, Layout
from pagemirror.operators.envelopes import validate_responses
from pagemirror.operators.fields import cast_fields, extract_fields
from pagemirror.operators.quantiles import percentile_rank, values_at_ranks
from pagemirror.operators.snapshots import LandedRuns, Snapshots
from pagemirror.runs import Run, is_windowed, join_runs, filter_by_runs, create_runs_df
from pagemirror.runtime.scratch import materialise


def summarise_fetch_reliability(
    responses: DataFrame, layout: Layout = PROJECTS
) -> DataFrame:
    """Summarise requests, retries, failures by type and exact latency percentiles per run and host.

    Duplicate log entries are counted once. Response bodies are dropped before any shuffle.
    """
    requests = materialise(
        validate_responses(responses, layout)
        .select(*REQUEST_KEY, "host", "elapsed_ms", "fetch_error")
        .distinct()
    )
    group_cols = ["run_id", "host"]
    error = F.col("fetch_error")
    counts = requests.groupBy(group_cols).agg(
        F.count("*").alias("n_requests"),
        F.count_if(F.col("attempt") > 1).alias("n_retries"),
        F.count_if(error == "network").alias("n_network"),
        F.count_if(error == "http").alias("n_http"),
        F.count_if(~error.isin("network", "http")).alias("n_bad_body"),
        F.count_if(error.isNull()).alias("n_good"),
    )
    percentiles = {"p50_ms": percentile_rank(50), "p95_ms": percentile_rank(95)}
    return counts.join(
        values_at_ranks(requests, group_cols, "elapsed_ms", percentiles),
        group_cols,
        "left",
    )


def summarise_landing_delays(runs: list[Run], pages: DataFrame) -> DataFrame:
    """Summarise landing delays (measured from run start) and late page counts per run and host.

    Shows how long a merge must wait for a run to be complete. Page bodies are not read.
    """
    run_window = Window.partitionBy("environment").orderBy("started_at", "run_id")
    next_start = F.lead("started_at").over(run_window)
    schedule = create_runs_df(pages.sparkSession, runs).withColumn(
        "next_started_at", next_start
    )
    group_cols = ["run_id", "host"]
    landed_at = F.col("landed_at")
    delay = F.timestamp_diff("SECOND", "started_at", landed_at).try_cast("int")
    page_delays = join_runs(pages, schedule).withColumn("delay", delay)
    counts = page_delays.groupBy(group_cols).agg(
        F.count("*").alias("n_pages"),
        F.count_if(landed_at > F.col("ended_at")).alias("n_after_end"),
        F.count_if(landed_at > F.col("next_started_at")).alias("n_after_next_start"),
        F.max(landed_at).alias("last_landed_at"),
    )
    percentiles = {
        "p50_seconds": percentile_rank(50),
        "p99_seconds": percentile_rank(99),
    }
    return counts.join(
        values_at_ranks(page_delays, group_cols, "delay", percentiles),
        group_cols,
        "left",
    )


def report_skipped_records(landed_runs: LandedRuns) -> DataFrame:
    """Return listings that have every page but fewer distinct keys than page 1 reported.

    Records that shift between pages during a run can be missed. Validation only detects this when
    other records are duplicated, and a merge would delete the missed ones. Windowed runs are excluded.
    """
    full_runs = landed_runs.where(lambda run: not is_windowed(run.last_n))
    return _count_skipped_records(full_runs, full_runs.snapshots())


def audit_runs(landed_runs: LandedRuns) -> DataFrame:
    """Return each run's `verdict`, `n_short_listings` and skipped record count (`n_skipped`).

    A long run, such as a resumed one, can pass validation even though the source changed while it
    ran. A run `is_safe` to merge with deletes only if it was accepted and skipped no records.
    """
    snapshots = landed_runs.snapshots()
    skipped_counts = (
        _count_skipped_records(
            landed_runs.where(lambda run: not is_windowed(run.last_n)), snapshots
        )
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_short_listings"),
            F.sum("n_skipped").alias("n_skipped"),
        )
    )
    is_safe = (F.col("verdict") == "accepted") & (F.col("n_skipped") == 0)
    audited_runs = (
        snapshots.verdicts()
        .drop("run_nr")
        .join(skipped_counts, "run_id", "left")
        .fillna(0)
    )
    return audited_runs.withColumn("is_safe", is_safe)


def _count_skipped_records(full_runs: LandedRuns, snapshots: Snapshots) -> DataFrame:
    layout = full_runs.layout
    json_path = f"$.{layout.envelope.meta}.{layout.envelope.record_count}"
    specs = [ColumnSpec(json_path, "stated_count", "int")]
    first_pages = filter_by_runs(full_runs.pages, full_runs.runs).where(
        F.col("page_nr") == 1
    )
    expected_counts = cast_fields(extract_fields(first_pages, "body", specs), specs)
    actual_counts = snapshots.records.groupBy(LISTING_KEY).agg(
        F.count("*").alias("n_records"),
        F.count_distinct(layout.key_column).alias("n_keys"),
    )
    return (
        snapshots.whole_listings()
        .join(expected_counts.select(*LISTING_KEY, "stated_count"), LISTING_KEY)
        .join(actual_counts, LISTING_KEY, "left")
        .fillna(0, ["n_records", "n_keys"])
        .withColumn("n_skipped", F.col("stated_count") - F.col("n_keys"))
        .where(F.col("n_skipped") > 0)
    )
