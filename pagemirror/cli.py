"""Command line for schedulers: run the whole job or one stage, or check a table's freshness."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from pagemirror.errors import IngestError
from pagemirror.plans.base import BaseRefresh, refresh_base
from pagemirror.plans.enriched import refresh_enriched
from pagemirror.plans.freshness import FRESHNESS_PROPERTY
from pagemirror.plans.ingest import IngestReport, ingest
from pagemirror.plans.landing import (
    land_pages,
    list_run_pages,
    read_run_manifest,
    recover_pages,
)
from pagemirror.plans.raw import MergeCounts, refresh_raw
from pagemirror.runtime.paths import StoragePath
from pagemirror.session import build_session
from pagemirror.sources.export import SCHEMAS
from pagemirror.sources.fetch import CONCURRENCY, HttpSource, PageSource, ReplaySource
from pagemirror.sources.warehouse import Environment, Warehouse

log = logging.getLogger("pagemirror")

_OPTIONS = {
    "--run-id": {"required": True, "type": int, "help": "use it again to resume a run"},
    "--listings": {"required": True, "help": "Parquet table of listing_id, host, url"},
    "--last-n": {"type": int, "help": "fetch only the last pages of each listing"},
    "--pages": {
        "help": "Parquet table of listing_id, page_nr, host, url; else the run's own list"
    },
    "--replay": {"help": "Parquet request log to use in place of the API"},
    "--concurrency": {
        "type": int,
        "default": CONCURRENCY,
        "help": "open requests at most",
    },
    "--delete-absent": {
        "action": argparse.BooleanOptionalAction,
        "help": "whether keys that the run didn't see are deleted; a full ingest does by default",
    },
    "--allow-empty": {"action": "store_true", "help": "accept a run without records"},
    "--source-layer": {"default": "raw"},
    "--target-layer": {"default": "base"},
    "--layer": {"default": "base"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print its report. Return exit code 1 on an `IngestError`."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    root = StoragePath(build_session(), options.root)
    try:
        print(
            options.command(Warehouse(root).environment(options.environment), options)
        )
    except IngestError as error:
        log.error("%s: %s", type(error).__name__, error)
        return 1
    return 0


def _ingest(environment: Environment, options: Namespace) -> IngestReport:
    """List and land a run's pages, then refresh the raw and typed tables."""
    return ingest(
        environment,
        options.run_id,
        _read_table(environment, "listings", options.listings),
        _create_page_source(environment, options),
        last_n=options.last_n,
        delete_absent=options.delete_absent,
        allow_empty=options.allow_empty,
    )


def _list_pages(environment: Environment, options: Namespace) -> str:
    """Query the API for the list of pages to land in a run."""
    listings = _read_table(environment, "listings", options.listings)
    source = _create_page_source(environment, options)
    pages = list_run_pages(
        environment, options.run_id, listings, source, options.last_n
    )
    return f"{pages.count()} pages listed"


def _land(environment: Environment, options: Namespace) -> str:
    """Fetch and land a run's missing pages."""
    pages = _pages(environment, options)
    report = land_pages(
        environment, options.run_id, pages, _create_page_source(environment, options)
    )
    report.require_all("pages")
    return f"{report.n_fetched} pages landed"


def _refresh_raw(environment: Environment, options: Namespace) -> MergeCounts:
    """Merge a landed run into the raw table without calling the API."""
    pages = _pages(environment, options)
    recover_pages(environment, options.run_id, pages)
    merge_options = {
        "delete_absent": options.delete_absent,
        "allow_empty": options.allow_empty,
    }
    return refresh_raw(environment, options.run_id, pages, **merge_options).counts


def _refresh_base(environment: Environment, options: Namespace) -> BaseRefresh:
    """Rebuild the typed table."""
    return refresh_base(environment, options.source_layer, options.target_layer)


def _refresh_enriched(environment: Environment, options: Namespace) -> str:
    """Rebuild the table with each project's duration, team size and products."""
    return f"{refresh_enriched(environment).read().count()} rows published"


def _freshness(environment: Environment, options: Namespace) -> str:
    """Print the time of the last refresh."""
    return (
        environment.table(options.layer).properties().get(FRESHNESS_PROPERTY, "never")
    )


def _read_table(environment: Environment, table: str, path: str) -> DataFrame:
    return environment.folder.spark.read.schema(SCHEMAS[table]).parquet(path)


def _create_page_source(environment: Environment, options: Namespace) -> PageSource:
    if not options.replay:
        return HttpSource(options.concurrency)
    return ReplaySource(_read_table(environment, "api_responses", options.replay))


def _pages(environment: Environment, options: Namespace) -> DataFrame:
    if options.pages:
        return environment.folder.spark.read.parquet(options.pages)
    return read_run_manifest(environment, options.run_id)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pagemirror", description=__doc__)
    parser.add_argument(
        "--root", required=True, help="folder that holds all environments"
    )
    parser.add_argument(
        "--environment", required=True, help="such as dev, stage or prod"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    fetch_flags = ("--run-id", "--replay", "--concurrency")
    list_flags = ("--listings", "--last-n")
    add_command(
        "ingest", _ingest, *fetch_flags, *list_flags, "--delete-absent", "--allow-empty"
    )
    add_command("list-pages", _list_pages, *fetch_flags, *list_flags)
    add_command("land", _land, *fetch_flags, "--pages")
    raw_parser = add_command(
        "refresh-raw", _refresh_raw, "--run-id", "--pages", "--allow-empty"
    )
    # A page list may be partial, so deletes must be requested explicitly.
    raw_parser.add_argument(
        "--delete-absent", required=True, **_OPTIONS["--delete-absent"]
    )
    add_command("refresh-base", _refresh_base, "--source-layer", "--target-layer")
    add_command("refresh-enriched", _refresh_enriched)
    add_command("freshness", _freshness, "--layer")
    return parser
