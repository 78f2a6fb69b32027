"""Apply the change feed incrementally to the stored order fact, line fact and mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sellerhouse.incremental.changes import ITEMS, ORDERS, mark_as_baseline
from sellerhouse.incremental.lines import get_line_table
from sellerhouse.incremental.mart import get_mart_table
from sellerhouse.incremental.orders import get_order_table
from sellerhouse.model.mart import seller_kpis_from_stored
from sellerhouse.model.star import fact_order_items, fact_orders
from sellerhouse.model.tables import MART, Tables
from sellerhouse.operators.joins import semi_join, sieved, prefiltered_join
from sellerhouse.operators.rows import union_all
from sellerhouse.session import unique_name
from sellerhouse.sources.journal import Journal
from sellerhouse.sources.parquet import pin, read_table, write_table, write_tables
from sellerhouse.sources.versioned import VersionedTable


class ChangingTables:
    """Maintain the orders, items, lines and mart so they match a full rebuild after every batch.

    A batch's changes are written ahead of any table update, and every later step is idempotent.
    The next run therefore completes an interrupted batch before processing its own. Deleted orders
    and items are kept as tombstones, so an older change that arrives late cannot reinsert them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._orders = get_order_table(spark, folder)
        self._items = VersionedTable(spark, f"{folder}/order_items", ITEMS.keys)
        self._lines = get_line_table(spark, folder)
        self._mart = get_mart_table(spark, folder)
        self._journal = Journal(spark, f"{folder}/_batches")

    def start(self, tables: Tables) -> "ChangingTables":
        """Initialize the tables from a full build, overwriting any existing state."""
        self._journal.append({"unfinished": None})
        self._orders.overwrite(mark_as_baseline(tables["fact_orders"]))
        self._items.overwrite(mark_as_baseline(tables["raw_order_items"]))
        self._lines.overwrite(tables["fact_order_items"])
        self._mart.overwrite(
            self._mart_of(self._lines.read(), tables["dim_seller"], tables)
        )
        return self

    def read(self) -> dict[str, DataFrame]:
        """Return the current order fact, line fact and mart, keyed by table name."""
        return {
            "fact_orders": _read_active_rows(self._orders),
            "fact_order_items": self._lines.read(),
            MART: self._mart.read(),
        }

    def apply(self, batch: DataFrame, tables: Tables) -> None:
        """Apply a batch from ``build_change_feed``. ``tables`` supplies sellers and reviews."""
        self._finish(tables)
        batch_name = unique_name("batch")
        pending = {
            "orders": ORDERS.pending(self._orders.read(), batch),
            "items": ITEMS.pending(self._items.read(), batch),
        }
        changes = write_tables(pending, f"{self._folder}/{batch_name}")
        # Record affected sellers first: those who lose a line can't be found after the rewrite.
        lines = _filter_by_order_ids(
            self._lines.read(), _get_changed_order_ids(*changes.values())
        )
        write_table(
            lines.select("seller_id").distinct(),
            f"{self._folder}/{batch_name}",
            "sellers",
        )
        self._journal.append({"unfinished": batch_name})
        self._finish(tables)

    def _finish(self, tables: Tables) -> None:
        batch_name = (self._journal.latest() or {}).get("unfinished")
        if batch_name is None:
            return
        orders, items, seller_ids = (
            read_table(self._spark, f"{self._folder}/{batch_name}", table_name)
            for table_name in ("orders", "items", "sellers")
        )
        self._orders.merge(fact_orders(orders, "as_of", "is_deleted"))
        self._items.merge(items)

        changed_order_ids = pin(_get_changed_order_ids(orders, items))
        active_dfs = map(_read_active_rows, (self._items, self._orders))
        join_inputs = (_filter_by_order_ids(df, changed_order_ids) for df in active_dfs)
        lines = _replace(self._lines, changed_order_ids, fact_order_items(*join_inputs))
        seller_ids = pin(
            seller_ids.union(lines.select("seller_id")).dropna().distinct()
        )
        # The prefilter's few false positives are dropped by the join to the affected sellers.
        candidate_lines = sieved(self._lines.read(), seller_ids, "seller_id")
        affected_sellers = semi_join(tables["dim_seller"], seller_ids, "seller_id")
        _replace(
            self._mart,
            seller_ids,
            self._mart_of(candidate_lines, affected_sellers, tables),
        )
        self._journal.append({"unfinished": None})

    def _mart_of(
        self, lines: DataFrame, sellers: DataFrame, tables: Tables
    ) -> DataFrame:
        reviews = tables["fact_reviews"]
        return seller_kpis_from_stored(
            lines, sellers, reviews, part_of=self._lines.written()
        )


def _replace(table: VersionedTable, keys: DataFrame, rows: DataFrame) -> DataFrame:
    """Replace all rows for ``keys`` with ``rows``, deleting keys that have no replacement."""
    delete_markers = keys.withColumn("cleared", lit(True))
    return table.merge(
        rows.unionByName(delete_markers, allowMissingColumns=True), col("cleared")
    )


def _read_active_rows(table: VersionedTable) -> DataFrame:
    return table.read().where("NOT is_deleted").drop("as_of", "is_deleted")


def _get_changed_order_ids(*changes: DataFrame) -> DataFrame:
    return union_all(df.select("order_id") for df in changes).distinct()


def _filter_by_order_ids(rows: DataFrame, order_ids: DataFrame) -> DataFrame:
    return prefiltered_join(rows, order_ids, "order_id", "left_semi")
