"""Isolated environments, each with its own directory, landing area and tables."""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from pagemirror.config import PROJECTS, Layout
from pagemirror.runtime.paths import StoragePath, unique_name
from pagemirror.runtime.scratch import scratch_folder
from pagemirror.sources.landing import LandingFolder
from pagemirror.sources.tables import RunTable, Table


@dataclass(frozen=True)
class Environment:
    """An environment such as `dev`, `stage` or `prod`. Its tables are `<name>_<layer>.<table>`."""

    name: str
    folder: StoragePath
    layout: Layout = PROJECTS
    database_prefix: str = ""

    @property
    def landing(self) -> LandingFolder:
        return LandingFolder(self.folder / "landing" / self.layout.table)

    @property
    def page_lists(self) -> RunTable:
        """The pages each run is expected to ingest, with one batch each time it lists them."""
        schema = (
            "run_id bigint, listing_id bigint, page_nr int, host string, url string"
        )
        return RunTable(self.folder / "page_lists" / self.layout.table, schema)

    def receipts(self, run_id: int) -> StoragePath:
        """Return the path where a run's fetches stage their responses until they are landed."""
        return self.folder / "receipts" / self.layout.table / str(run_id)

    @property
    def fetch_failures(self) -> RunTable:
        """The pages that each run attempt ultimately failed to fetch, with their errors."""
        schema = "run_id bigint, listing_id bigint, page_nr int, fetch_error string"
        return RunTable(self.folder / "fetch_failures" / self.layout.table, schema)

    def table(self, layer: str) -> Table:
        database = f"{self.database_prefix}{self.name}_{layer}"
        return Table(
            database, self.layout.table, self.folder / layer / self.layout.table
        )


@dataclass(frozen=True)
class Warehouse:
    """The storage root that contains all environments."""

    root: StoragePath
    layout: Layout = PROJECTS
    database_prefix: str = ""

    def environment(self, name: str) -> Environment:
        name = _to_safe_identifier(name)
        return Environment(name, self.root / name, self.layout, self.database_prefix)


def _to_safe_identifier(name: str) -> str:
    """Return `name` if it is a valid directory and database name, else a unique hex encoding."""
    if re.fullmatch("[a-z0-9][a-z0-9_]*", name):
        return name
    return f"env_{name.encode().hex()}"


def create_sandbox(spark: SparkSession, root: StoragePath | None = None) -> Warehouse:
    """Create a warehouse with a unique database prefix, by default in empty scratch space."""
    return Warehouse(
        root or scratch_folder(spark), database_prefix=f"sandbox_{unique_name()}_"
    )
