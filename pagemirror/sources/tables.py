"""Parquet tables with atomic writes.

A failed overwrite destroys a Parquet directory, and retrying an append after a crash can duplicate
rows. Spark therefore always writes to a new directory that readers ignore, and a single rename
commits it. Published files are never modified or deleted. Each table has one writer at a time.
"""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagemirror.runtime.frames import create_empty_df, get_latest_per_key, quoted
from pagemirror.runtime.parquet import COMPRESSION, write_partitioned
from pagemirror.runtime.paths import StoragePath, TemporaryFolder, unique_name


class Table:
    """A versioned table that is overwritten in full and exposed to SQL as `database.name`.

    Each version is a directory of Parquet files. A numbered pointer file identifies the current
    version and stores its properties. The catalog entry is a view over that directory, restored
    from the pointer on demand, so a new session can find the table without a persistent metastore.
    """

    def __init__(self, database: str, name: str, folder: StoragePath):
        self.qualified_name = f"{quoted(database)}.{quoted(name)}"
        self.folder = folder
        self._database = database
        self._pointers = folder / "published"
        self._spark = folder.spark

    def exists(self) -> bool:
        return bool(self._pointers.names())

    def properties(self) -> dict[str, str]:
        """Return the current properties without scanning data, or {} if the table doesn't exist."""
        pointers = self._pointers.names()
        return (
            json.loads((self._pointers / pointers[-1]).read_text()) if pointers else {}
        )

    def read(self) -> DataFrame:
        """Read the current version by qualified name. Later overwrites don't affect the result."""
        properties = self.properties()
        if not properties:
            raise FileNotFoundError(
                f"table {self.qualified_name} has not been published yet"
            )
        if self._catalog_version() != properties["data_folder"]:
            self._register(properties)
        return self._spark.table(self.qualified_name)

    def read_or_empty(self, schema: str) -> DataFrame:
        return self.read() if self.exists() else create_empty_df(self._spark, schema)

    def write_version(self, df: DataFrame) -> str:
        """Stage a new version and return its location. Pass it to `publish` to make it visible."""
        location = (self.folder / "versions" / unique_name()).qualified()
        df.write.parquet(location, compression=COMPRESSION)
        return location

    def publish(
        self, location: str, properties: Mapping[str, str] | None = None
    ) -> None:
        """Atomically switch to the Parquet data at `location` and update the properties."""
        merged_properties = {
            **self.properties(),
            **(properties or {}),
            "data_folder": location,
        }
        latest_version = max((int(name) for name in self._pointers.names()), default=0)
        temp_pointer = self._pointers / f"_{unique_name()}"
        temp_pointer.write_text(json.dumps(merged_properties))
        temp_pointer.rename_to(self._pointers / f"{latest_version + 1:012d}")
        self._register(merged_properties)

    def replace(
        self, df: DataFrame, properties: Mapping[str, str] | None = None
    ) -> None:
        self.publish(self.write_version(df), properties)

    def set_properties(self, properties: Mapping[str, str]) -> None:
        self.publish(self.properties()["data_folder"], properties)

    def _catalog_version(self) -> str | None:
        if not self._spark.catalog.tableExists(self.qualified_name):
            return None
        properties_df = self._spark.sql(f"SHOW TBLPROPERTIES {self.qualified_name}")
        return dict(properties_df.collect()).get("data_folder")

    def _register(self, properties: Mapping[str, str]) -> None:
        view, sql = self.qualified_name, self._spark.sql
        query = f"SELECT * FROM parquet.{quoted(properties['data_folder'])}"
        properties_sql = ", ".join(
            f"{_quote_sql_literal(k)} = {_quote_sql_literal(v)}"
            for k, v in properties.items()
        )
        if self._spark.catalog.tableExists(view):
            # Replacing the view would drop it first, making it briefly unavailable to readers.
            sql(f"ALTER VIEW {view} AS {query}")
            sql(f"ALTER VIEW {view} SET TBLPROPERTIES ({properties_sql})")
        else:
            # Give the database its own empty directory so that dropping it deletes no data.
            location = _quote_sql_literal((self.folder / "_database").qualified())
            sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(self._database)} LOCATION {location}"
            )
            sql(f"CREATE VIEW {view} TBLPROPERTIES ({properties_sql}) AS {query}")


class RunTable:
    """An append-only table partitioned as `run_id=<run>/batch=<name>/*.parquet`.

    Each batch name is committed at most once per run. Appends of named batches are therefore
    idempotent, so a writer such as a stream can retry after a crash without duplicating rows.
    """

    def __init__(
        self, folder: StoragePath, schema: str, compression: str | None = COMPRESSION
    ):
        self.folder = folder
        self._schema = StructType.fromDDL(schema)
        self._compression = compression

    def run_ids(self, batch: int | str | None = None) -> list[int]:
        """Return the IDs of runs that have rows, optionally restricted to one batch."""
        all_run_ids = _list_run_ids(self.folder)
        return [
            run_id
            for run_id in all_run_ids
            if batch is None or str(batch) in self.batches(run_id)
        ]

    def batches(self, run_id: int) -> list[str]:
        """Return the sorted batch names for a run."""
        return [
            name.removeprefix("batch=")
            for name in (self.folder / f"run_id={run_id}").names()
        ]

    def append(
        self,
        df: DataFrame,
        batch: int | str | None = None,
        run_order: Sequence[int] = (),
    ) -> list[int]:
        """Append `df` and return its run IDs. Each run is committed atomically, in `run_order`."""
        batch = unique_name() if batch is None else batch
        with TemporaryFolder(self.folder, "_staging") as staging_dir:
            data_dir = staging_dir / "rows"
            write_partitioned(
                df.select(self._schema.names), data_dir, "run_id", self._compression
            )
            run_ids = sorted(
                _list_run_ids(data_dir), key=run_order.index if run_order else None
            )
            for run_id in run_ids:
                target_dir = self.folder / f"run_id={run_id}" / f"batch={batch}"
                if not target_dir.exists():
                    (data_dir / f"run_id={run_id}").rename_to(target_dir)
        return run_ids

    def read(
        self, run_ids: Iterable[int] | None = None, batch: int | str | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered by run or batch. Pruned partitions aren't listed."""
        suffix = "" if batch is None else f"/batch={batch}"
        selected_run_ids = self.run_ids() if run_ids is None else run_ids
        partition_paths = [
            self.folder / f"run_id={run_id}{suffix}" for run_id in selected_run_ids
        ]
        existing_paths = [str(path) for path in partition_paths if path.exists()]
        if not existing_paths:
            return create_empty_df(self.folder.spark, self._schema.toDDL())
        reader = self.folder.spark.read.option("basePath", str(self.folder))
        df = reader.schema(f"{self._schema.toDDL()}, batch string").parquet(
            *existing_paths
        )
        return df.select(self._schema.names)


class UpsertTable:
    """A merge-on-read table with one row per key, for streaming upserts without per-batch rewrites.

    A batch normally writes only a delta, and readers keep the row that ranks highest by
    `precedence` (by default, the one from the latest batch). Once the deltas exceed the last full
    copy in size or reach `MAX_PENDING_UPDATES`, the next batch compacts the table into a new copy.
    """

    MAX_PENDING_UPDATES = 64

    def __init__(
        self,
        folder: StoragePath,
        schema: str,
        key: Sequence[str],
        precedence: Sequence[str] = ("write_nr",),
    ):
        self.folder = folder
        self._schema = StructType.fromDDL(f"{schema}, write_nr bigint")
        self._key = key
        self._precedence = precedence

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> bool:
        """Upsert `df`, whose keys must be unique. Return False if the batch was already applied.

        Writes without a `batch_id` are always applied.
        """
        parts = self._live_parts()
        write_nr, last_batch_id = (
            map(int, parts[-1].split(".")[0].split("_")) if parts else (0, -1)
        )
        if batch_id is not None and batch_id <= last_batch_id:
            return False
        part_name = (
            f"{write_nr + 1:012d}_{last_batch_id if batch_id is None else batch_id}"
        )
        df = df.withColumn("write_nr", F.lit(write_nr).cast("long")).select(
            self._schema.names
        )
        is_full_copy = not parts or self._needs_full_copy(parts)
        if is_full_copy and parts:
            df = get_latest_per_key(
                self._scan(parts).union(df), self._key, self._precedence
            )
        staging_dir = self.folder / f"_staging-{unique_name()}"
        df.write.parquet(str(staging_dir))
        staging_dir.rename_to(
            self.folder / f"{part_name}.{'full' if is_full_copy else 'update'}"
        )
        return True

    def read(self) -> DataFrame:
        parts = self._live_parts()
        df = self._scan(parts)
        if len(parts) > 1:
            df = get_latest_per_key(df, self._key, self._precedence)
        return df.drop("write_nr")

    def _live_parts(self) -> list[str]:
        """Return the directory names of the latest full copy and all subsequent deltas."""
        names = self.folder.names()
        start = max(
            (i for i, name in enumerate(names) if name.endswith(".full")), default=0
        )
        return names[start:]

    def _needs_full_copy(self, parts: list[str]) -> bool:
        base_size, *delta_sizes = [(self.folder / name).size() for name in parts]
        return (
            len(delta_sizes) >= self.MAX_PENDING_UPDATES or sum(delta_sizes) > base_size
        )

    def _scan(self, parts: list[str]) -> DataFrame:
        reader = self.folder.spark.read.schema(self._schema)
        return reader.parquet(*(str(self.folder / name) for name in parts))


def _list_run_ids(folder: StoragePath) -> list[int]:
    return [int(name.removeprefix("run_id=")) for name in folder.names()]


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
