"""A folder of tables with a manifest, used for staging areas and for backups."""

from collections.abc import Iterable, Mapping
from threading import Lock
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from sellerhouse.operators.tallies import ObservedMetrics
from sellerhouse.session import run_concurrently
from sellerhouse.sources.journal import Journal
from sellerhouse.sources.parquet import (
    HIGH_COMPRESSION_CODEC,
    table_path,
    write_measured,
)


class ManifestEntry(NamedTuple):
    """Manifest metadata for a fully written table."""

    schema_ddl: str
    row_count: int
    built_in_run: int
    side: int


class IncompleteSnapshot(RuntimeError):
    """Raised when a build has not finished, so its tables may be inconsistent with each other."""


class Snapshot:
    """A set of tables that are written individually and published atomically.

    A table is added to the manifest only after its files are committed, and the full set is
    published last. Each table alternates between two folders (sides), and a build writes to the
    unpublished one. An interrupted build can therefore be resumed, its partial output is never
    read, and the previous snapshot stays intact.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._journal = Journal(spark, f"{folder}/_manifest")
        self._state = self._journal.latest() or {
            "run": 0,
            "published": None,
            "building": None,
        }
        self._lock = Lock()

    def exists(self) -> bool:
        """Return whether a build has ever been started in the folder."""
        return self._state["run"] > 0

    def is_finished(self) -> bool:
        """Return whether a build exists and the latest one has finished."""
        return self.exists() and self._state["building"] is None

    def begin(self, resume: bool = False) -> None:
        """Start a new build or, with ``resume``, a new run that reuses all completed tables."""
        if resume:
            completed_tables = self._state[
                "published" if self.is_finished() else "building"
            ]
            self._record(run=self._state["run"] + 1, building=completed_tables or {})
        else:
            self._record(run=1, building={})

    def add(
        self,
        tables: Mapping[str, DataFrame],
        names: Iterable[str],
        *tallies: ObservedMetrics,
    ) -> dict[str, DataFrame]:
        """Write any named tables missing from this build, and return all the named tables.

        ``tallies`` collect metrics only for the tables written by this call.
        """

        def add_table(name: str) -> DataFrame:
            if name not in self._state["building"]:
                df = tables[name]
                for metrics in tallies:
                    df = metrics.watch(name, df)
                self._write("building", name, df)
            return self._open("building", name)

        return run_concurrently(self._spark, names, add_table)

    def finish(self) -> None:
        """Publish the new set of tables, replacing the previous one."""
        self._record(published=self._state["building"], building=None)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Atomically add or overwrite one table in a finished snapshot."""
        if not self.is_finished():
            raise IncompleteSnapshot(
                f"the last build in {self._folder} has not finished"
            )
        self._write("published", name, rows)
        return self.table(name)

    def manifest(self) -> dict[str, ManifestEntry]:
        """Return the schema and row count of each published table, as recorded at write time."""
        if self._state["published"] is None:
            raise IncompleteSnapshot(f"{self._folder} holds no finished build")
        return {
            name: ManifestEntry(**entry)
            for name, entry in self._state["published"].items()
        }

    def row_counts(self) -> dict[str, int]:
        """Return the recorded row count of each published table."""
        return {name: entry.row_count for name, entry in self.manifest().items()}

    def table(self, name: str) -> DataFrame:
        """Read a published table using only the data and metadata in the snapshot folder."""
        if name not in self.manifest():
            raise LookupError(f"{self._folder} has no table {name}")
        return self._open("published", name)

    def tables(self) -> dict[str, DataFrame]:
        """Return all published tables, keyed by name."""
        return {name: self.table(name) for name in self.manifest()}

    def _write(self, state_key: str, name: str, rows: DataFrame) -> None:
        published_entry = (self._state["published"] or {}).get(name)
        side = 1 - published_entry["side"] if published_entry else 0
        folder = self._side(side)
        written_df, metrics = write_measured(
            rows, folder, name, HIGH_COMPRESSION_CODEC, rows=count("*")
        )
        entry = ManifestEntry(
            written_df.schema.toDDL(), metrics["rows"], self._state["run"], side
        )
        with self._lock:
            self._record(
                **{state_key: {**self._state[state_key], name: entry._asdict()}}
            )

    def _open(self, state_key: str, name: str) -> DataFrame:
        entry = ManifestEntry(**self._state[state_key][name])
        reader = self._spark.read.schema(entry.schema_ddl)
        return reader.parquet(table_path(self._side(entry.side), name))

    def _side(self, side: int) -> str:
        return f"{self._folder}/side_{side}"

    def _record(self, **changes: Any) -> None:
        state = {**self._state, **changes}
        self._journal.append(state)
        self._state = state


def write_snapshot(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> Snapshot:
    """Export tables with their schemas and row counts.

    The previous snapshot stays published until this one finishes.
    """
    snapshot = Snapshot(spark, folder)
    snapshot.begin()
    snapshot.add(tables, tables)
    snapshot.finish()
    return snapshot
