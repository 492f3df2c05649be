"""List, fetch, validate, land and archive pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemirror.config import PAGE_KEY, REQUEST_KEY
from pagemirror.operators.envelopes import (
    validate_responses,
    get_first_valid_responses,
    parse_envelopes,
)
from pagemirror.operators.paging import find_page_count_drift
from pagemirror.operators.snapshots import extract_page_headers
from pagemirror.plans import landing
from pagemirror.plans.archive import archive_pages
from pagemirror.queries.inputs import read_landed, read_resumed_runs, read_table
from pagemirror.reports import source_health
from pagemirror.runs import Run, is_windowed
from pagemirror.runtime.concurrency import map_concurrently
from pagemirror.sources.export import Export
from pagemirror.sources.fetch import ReplaySource, fetch_pages
from pagemirror.sources.warehouse import create_sandbox


def _build_manifest_pages(export: Export, runs: list[Run]) -> DataFrame:
    source = ReplaySource(export.read("api_responses"))
    last_n_by_run = {run.run_id: run.last_n for run in runs}
    return landing.build_manifest(last_n_by_run, export.read("listings"), source).pages


def page_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages each run must fetch: all pages reported by page 1, or only the last N."""
    export = Export(spark, data_dir)
    return _build_manifest_pages(export, export.runs()).select(*PAGE_KEY, "page_count")


def page_window_last_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's page range and skipped page count for runs over the last N pages."""
    export = Export(spark, data_dir)
    windowed_runs = [run for run in export.runs() if is_windowed(run.last_n)]
    return (
        _build_manifest_pages(export, windowed_runs)
        .groupBy("run_id", "listing_id")
        .agg(F.min("page_nr").alias("first_page"), F.max("page_nr").alias("last_page"))
        .withColumn("n_skipped", F.col("first_page") - 1)
    )


def paginated_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every page in the request log with up to two retries and report failure reasons."""
    export = Export(spark, data_dir)
    pages = export.read("api_responses").select(PAGE_KEY).distinct()
    return fetch_pages(pages, ReplaySource(export.read("api_responses"))).drop(
        "page_count"
    )


def envelope_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the envelope schema of each logged response and report the first invalid field."""
    envelopes = parse_envelopes(read_table(spark, data_dir, "api_responses"))
    return envelopes.select(
        *REQUEST_KEY, "shape_error", "page_count", "n_records"
    ).distinct()


def land_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land missing manifest pages in a copy of the landing folder and summarise its contents."""
    export = Export(spark, data_dir)
    environment = create_sandbox(spark).environment("all")
    environment.landing.adopt(export.read("landed_pages"))

    manifest = _build_manifest_pages(export, export.runs())
    source = ReplaySource(export.read("api_responses"))

    def land_run(run_id: int) -> None:
        landing.land_pages(
            environment, run_id, manifest.where(F.col("run_id") == run_id), source
        )

    map_concurrently(spark, land_run, manifest.agg(F.collect_set("run_id")).first()[0])
    return parse_envelopes(environment.landing.read()).select(
        *PAGE_KEY,
        F.col("attempt").isNotNull().alias("is_new"),
        "n_records",
        F.md5(F.array_join("records", "\n", null_replacement="")).alias("records_hash"),
    )


def land_write_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid logged responses to a copy of the landing folder, skipping existing pages."""
    export = Export(spark, data_dir)
    folder = create_sandbox(spark).environment("all").landing
    folder.adopt(export.read("landed_pages"))
    valid_responses = get_first_valid_responses(
        validate_responses(export.read("api_responses"))
    )
    folder.append(folder.not_landed(folder.run_ids(), valid_responses))
    return folder.read().select(*PAGE_KEY, "attempt", F.md5("body").alias("body_hash"))


def scan_run_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each run's expected and landed pages as 'ok', 'corrupt', 'missing' or 'stray'."""
    return read_landed(spark, data_dir).inventory()


def page_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose page count changed during a run."""
    return find_page_count_drift(
        extract_page_headers(read_table(spark, data_dir, "landed_pages"))
    )


def skipped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that landed every page but have fewer records than the API reported."""
    return source_health.report_skipped_records(read_landed(spark, data_dir))


def resumed_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each resumed run passes validation and how many records it still skipped."""
    return source_health.audit_runs(read_resumed_runs(spark, data_dir))


def landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise page landing delays by run and host."""
    export = Export(spark, data_dir)
    return source_health.summarise_landing_delays(
        export.runs(), export.read("landed_pages")
    )


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise failures, retries and response times by run and host."""
    return source_health.summarise_fetch_reliability(
        read_table(spark, data_dir, "api_responses")
    )


def archive_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages of finished runs and list them with their sizes and checksums."""
    export = Export(spark, data_dir)
    folder = create_sandbox(spark).root / "archive"
    archive = archive_pages(folder, export.runs(), export.read("landed_pages"))
    return archive.read().select(
        *PAGE_KEY,
        "host",
        "landed_at",
        F.octet_length("body").cast("long").alias("n_bytes"),
        F.md5("body").alias("body_hash"),
    )
