"""Management of the warehouse database and tables in the Spark catalog."""

from collections.abc import Iterable, Mapping
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from sellerhouse.schemas import ddl
from sellerhouse.session import run_concurrently, unique_name
from sellerhouse.sources.files import ensure_folder
from sellerhouse.sources.journal import Journal
from sellerhouse.sources.layout import (
    repartition_for_buckets,
    estimate_num_buckets,
    sort_for_write,
)
from sellerhouse.sources.parquet import HIGH_COMPRESSION_CODEC
from sellerhouse.warehouse.specs import SPECS

LAYOUT_PROPERTIES = ("distribution", "distribution_key", "sort_key")
# Up to this many buckets, each task's per-bucket files are large enough without repartitioning.
MAX_DIRECT_BUCKETS = 32


class Warehouse:
    """A database in which each table is replaced atomically.

    Overwriting a Parquet table truncates it first, so a failed load would lose its data. Each table
    therefore has two directories (blue/green slots). A load writes to the inactive slot, and only
    then switches the table's location to it.

    The active slots and the bucket count are also persisted at ``location``, so ``create`` can
    restore the tables in a session without a persistent metastore. ``buckets`` sets the bucket
    count of a new warehouse. If omitted, it is estimated from the size of the first load.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str,
        buckets: int | None = None,
    ):
        if not database.isidentifier():
            raise ValueError(f"{database!r} is not a valid database name")
        self.spark = spark
        self.database = database
        self._location = ensure_folder(spark, location)
        self._settings = _settings(spark, self._location)
        self.buckets = (self._settings.latest() or {"buckets": buckets})["buckets"]
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"the warehouse at {location} already has {self.buckets} buckets"
            )

    def create(
        self,
        like: Mapping[str, DataFrame] | None = None,
        sized_for: Iterable[DataFrame] = (),
    ) -> "Warehouse":
        """Create the database and the nine typed tables if they do not exist.

        With ``like``, create only those tables, using their schemas instead of the declared ones.
        """
        self._create_database()
        self.buckets = self.buckets or estimate_num_buckets(sized_for)
        self._settings.latest_or({"buckets": self.buckets})
        schemas = {name: spec.columns for name, spec in SPECS.items()}
        if like is not None:
            schemas = {name: dict(df.dtypes) for name, df in like.items()}
        run_concurrently(
            self.spark, schemas, lambda name: self._create_table(name, schemas[name])
        )
        return self

    def table(self, name: str) -> DataFrame:
        """Return a table's current rows."""
        return self.spark.table(self._qualified(name))

    def tables(self, names: Iterable[str] = SPECS) -> dict[str, DataFrame]:
        """Return the requested tables, keyed by name."""
        return {name: self.table(name) for name in names}

    def layout(self, name: str) -> dict[str, str | None]:
        """Return a table's distribution style, distribution key and sort key from the catalog."""
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._qualified(name)}").collect()
        )
        return {key: properties.get(key) for key in LAYOUT_PROPERTIES}

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table. The columns of ``df`` must be in table order."""
        self._arranged(name, df).write.insertInto(self._qualified(name))

    def replace(self, name: str, df: DataFrame) -> None:
        """Atomically replace a table's rows. A failed write leaves the existing rows intact."""
        inactive_slot = 1 - self._live_side(name)
        temp_table = self._qualified(unique_name(name))
        self.spark.sql(
            f"CREATE TABLE {temp_table} LIKE {self._qualified(name)} "
            f"LOCATION {self._folder(name, inactive_slot)}"
        )
        try:
            self._arranged(name, df).write.insertInto(temp_table, overwrite=True)
        finally:
            # The table is external, so this drops the catalog entry and keeps the data files.
            self.spark.sql(f"DROP TABLE {temp_table}")
        self._sides(name).append({"live": inactive_slot})
        self._point_at(name, inactive_slot)

    def _create_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_sql_string_literal(self._location)}"
        )
        actual_location = dict(
            self.spark.sql(f"DESCRIBE DATABASE {self.database}").collect()
        )["Location"]
        if unquote(actual_location) != self._location:
            raise ValueError(
                f"the database {self.database} already exists, at {actual_location}"
            )

    def _create_table(self, name: str, columns: Mapping[str, str]) -> None:
        if self.spark.catalog.tableExists(self._qualified(name)):
            # Complete any swap interrupted between the journal write and the catalog update.
            self._point_at(name, self._live_side(name))
            return
        spec = SPECS[name]
        bucket_clause = ""
        if spec.distribution_key:
            bucket_clause = (
                f"CLUSTERED BY ({spec.distribution_key}) SORTED BY ({spec.sort_key}) "
                f"INTO {self.buckets} BUCKETS"
            )
        properties = ", ".join(
            f"'{key}' = '{value}'"
            for key in LAYOUT_PROPERTIES
            if (value := getattr(spec, key))
        )
        self.spark.sql(
            f"CREATE TABLE {self._qualified(name)} ({ddl(columns)}) USING parquet "
            f"OPTIONS (compression '{HIGH_COMPRESSION_CODEC}') {bucket_clause} "
            f"LOCATION {self._folder(name, self._live_side(name))} TBLPROPERTIES ({properties})"
        )

    def _arranged(self, name: str, df: DataFrame) -> DataFrame:
        spec = SPECS[name]
        if not spec.distribution_key:
            return sort_for_write(df, spec.sort_key)
        if self.buckets <= MAX_DIRECT_BUCKETS:
            # The table writer already splits each task's rows into buckets and sorts every file.
            return df
        return repartition_for_buckets(
            df, spec.distribution_key, spec.sort_key, self.buckets
        )

    def _point_at(self, name: str, slot: int) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._qualified(name)} SET LOCATION {self._folder(name, slot)}"
        )

    def _live_side(self, name: str) -> int:
        entry = self._sides(name).latest()
        return entry["live"] if entry else 0

    def _sides(self, name: str) -> Journal:
        return Journal(self.spark, f"{self._location}/{name}/_sides")

    def _folder(self, name: str, slot: int) -> str:
        return _sql_string_literal(
            ensure_folder(self.spark, f"{self._location}/{name}/side_{slot}")
        )

    def _qualified(self, name: str) -> str:
        return f"{self.database}.{name}"


def warehouse_from_location(
    spark: SparkSession, location: str, buckets: int | None = None
) -> Warehouse:
    """Return the warehouse at ``location``, with a unique database name hashed from that path."""
    database = f"warehouse_{sha256(location.encode()).hexdigest()[:16]}"
    return Warehouse(spark, database, location, buckets)


def find_warehouse(spark: SparkSession, name: str) -> Warehouse | None:
    """Return the existing warehouse with this database name or path, or None. Writes no files."""
    if name.isidentifier() and spark.catalog.databaseExists(name):
        location = unquote(spark.catalog.getDatabase(name).locationUri)
        if _settings(spark, location).latest():
            return Warehouse(spark, name, location)
    return (
        warehouse_from_location(spark, name).create()
        if _settings(spark, name).latest()
        else None
    )


def open_warehouse(spark: SparkSession, name: str) -> Warehouse:
    """Like ``find_warehouse``, but raise ``LookupError`` if the warehouse does not exist."""
    warehouse = find_warehouse(spark, name)
    if warehouse is None:
        raise LookupError(f"there is no warehouse {name!r}")
    return warehouse


def _settings(spark: SparkSession, location: str) -> Journal:
    return Journal(spark, f"{location}/_settings")


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
