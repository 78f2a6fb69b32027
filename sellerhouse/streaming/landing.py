"""Ingest order facts from CSV files as they arrive in the landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from sellerhouse.model.star import fact_orders
from sellerhouse.sources.landing import good_records, parse_files
from sellerhouse.sources.parquet import read_table, table_path
from sellerhouse.streaming.runner import LiveTable, cached, start

FEED = "raw_orders"


def start_order_ingest(files_df: DataFrame, folder: str) -> LiveTable:
    """Append valid records from landed order files to ``fact_orders``, exactly once per file.

    Rejected files and records go to the ``quarantine`` table in the same folder. Both tables are
    partitioned by batch for idempotency: a batch retried after a crash overwrites its own rows.
    """
    spark = files_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_files(batch_df, [FEED])) as parsed_df:
            outputs = {
                "quarantine": parsed_df.where(isnotnull("reject_reason")).drop(
                    "values"
                ),
                "fact_orders": fact_orders(
                    good_records(parsed_df, FEED), "file_id", "record_no"
                ),
            }
            for name, df in outputs.items():
                df.write.mode("overwrite").parquet(
                    f"{table_path(folder, name)}/batch={batch_id}"
                )

    writer = files_df.where(col("feed") == FEED).writeStream.foreachBatch(process_batch)
    return LiveTable(
        start(spark, writer, folder), lambda: read_table(spark, folder, "fact_orders")
    )
