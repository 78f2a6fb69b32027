"""A versioned, merge-on-read Parquet table that supports upserts and deletes."""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from sellerhouse.operators.joins import prefiltered_join, spread_join
from sellerhouse.session import unique_name
from sellerhouse.sources.journal import Journal
from sellerhouse.sources.parquet import HIGH_COMPRESSION_CODEC, table_path


class _Version(NamedTuple):
    number: int
    schema: str
    base: list[str]
    changes: list[str]
    notes: dict[str, Any]


class VersionedTable:
    """A table made up of base files and change files, tracked by a journal.

    A merge writes only the changed rows, so its cost scales with the change, not the table size.
    Files are immutable, and a version is visible only once committed to the journal. A failed write
    leaves the previous version current, and a DataFrame always reflects the version it was read at.

    Reads apply the changes on top of the base. Once more than ``max_changes`` change sets exist,
    they are compacted into one, or into the base if they have reached a quarter of its row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        max_changes: int = 16,
    ):
        self.keys = list(keys)
        self._spark = spark
        self._folder = folder
        self._max_changes = max_changes
        self._journal = Journal(spark, f"{folder}/_versions")

    def create(self, schema: StructType) -> "VersionedTable":
        """Create an empty table if it does not already exist."""
        self._journal.latest_or(_Version(0, schema.toDDL(), [], [], {})._asdict())
        return self

    def read(self) -> DataFrame:
        """Return the current rows. Only base rows that may have been superseded are shuffled."""
        version = self._current()
        base_df = self._scan(version.base, version.schema)
        if not version.changes:
            return base_df
        upserts_df = (
            self._net_changes(version).where(~col("_removed")).select(*base_df.columns)
        )
        if not version.base:
            return upserts_df
        unchanged_df = prefiltered_join(
            base_df, self._newest(version), self.keys, "left_anti", nulls_match=True
        )
        return unchanged_df.unionByName(upserts_df)

    def written(self) -> DataFrame:
        """Scan the base and change files unmerged, including superseded rows and tombstones."""
        version = self._current()
        return self._scan([*version.base, *version.changes], version.schema)

    def notes(self) -> dict[str, Any]:
        """Return the commit metadata recorded by merges, with the latest value for each key."""
        return self._current().notes

    def overwrite(self, rows: DataFrame) -> "VersionedTable":
        """Replace all rows, creating the table if needed."""
        version = self.create(rows.schema)._current()
        self._commit(
            version, schema=rows.schema.toDDL(), base=[self._write(rows)], changes=[]
        )
        return self

    def merge(
        self, rows: DataFrame, remove: Column | None = None, **notes: Any
    ) -> DataFrame:
        """Upsert ``rows``, replacing all existing rows with the same key (null-safe match).

        Rows matching ``remove`` are tombstones: they delete existing rows and are not inserted.
        ``notes`` is metadata committed atomically with the rows. Returns the input rows as
        written, including any columns that are not in the table schema.
        """
        version = self._current()
        # Parquet does not enforce the schema on write, so a mismatch would break every later read.
        if missing_columns := set(self._scan([], version.schema).dtypes) - set(
            rows.dtypes
        ):
            raise ValueError(
                f"the rows to merge lack the columns {sorted(missing_columns)}"
            )
        metadata_columns = {
            "_version": lit(version.number + 1).cast("bigint"),
            "_removed": lit(False) if remove is None else remove.eqNullSafe(True),
        }
        change_set = self._write(rows.withColumns(metadata_columns))
        self._commit(
            version, changes=[*version.changes, change_set], notes=version.notes | notes
        )
        if len(version.changes) >= self._max_changes:
            self._fold_changes()
        return self._scan([change_set], rows.schema)

    def compact(self) -> None:
        """Compact the base and all changes into a new base, so that reads are plain scans again."""
        self.overwrite(self.read().hint("rebalance"))

    def _fold_changes(self) -> None:
        version = self._current()
        if (
            4 * self._changes(version).count()
            >= self._scan(version.base, version.schema).count()
        ):
            self.compact()
        else:
            self._commit(version, changes=[self._write(self._net_changes(version))])

    def _changes(self, version: _Version) -> DataFrame:
        return self._scan(
            version.changes, f"{version.schema}, _version bigint, _removed boolean"
        )

    def _newest(self, version: _Version) -> DataFrame:
        """Return the latest version number for each changed key."""
        return (
            self._changes(version)
            .groupBy(*self.keys)
            .agg(F.max("_version").alias("_version"))
        )

    def _net_changes(self, version: _Version) -> DataFrame:
        changes_df = self._changes(version)
        if len(version.changes) == 1:
            return changes_df
        latest_df = self._newest(version)
        return spread_join(
            changes_df, latest_df, latest_df.columns, "left_semi", nulls_match=True
        )

    def _scan(self, names: list[str], schema: StructType | str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(table_path(self._folder, name) for name in names)
        )

    def _write(self, rows: DataFrame) -> str:
        name = unique_name("rows")
        rows.write.parquet(
            table_path(self._folder, name), compression=HIGH_COMPRESSION_CODEC
        )
        return name

    def _current(self) -> _Version:
        entry = self._journal.latest()
        if entry is None:
            raise FileNotFoundError(f"there is no table at {self._folder}")
        return _Version(**entry)

    def _commit(self, version: _Version, **fields: Any) -> None:
        self._journal.append(
            version._replace(number=version.number + 1, **fields)._asdict()
        )
