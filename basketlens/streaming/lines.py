"""Streaming jobs over invoice lines as they arrive.

The source is any streaming DataFrame of raw invoice lines, e.g. a folder of
Parquet files landing in ``loaded_at`` order read with
``spark.readStream.schema(...).parquet(folder)``.  Late lines (days after
their invoice) are processed whenever they arrive: none of these jobs uses a
watermark, because every aggregate must count every line.

* :func:`start_clean_lines` appends cleaned lines to a Parquet table through
  the file sink, whose commit log makes appends exactly-once.
* :func:`start_country_counts` and :func:`start_item_popularity` keep counts
  in Spark's state store (a streaming ``groupBy().count()`` in update mode)
  and write the changed keys of each batch.
* :func:`start_customer_base` writes each batch's sums for carts ``(customer, invoice)``
  and items ``(customer, code)``; :func:`customer_base` adds them up to the base table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.functions.columns import COUNTRY, CUSTOMER_ID, INVOICE_NO, STOCK_CODE
from basketlens.operators.cleaning import clean_lines
from basketlens.operators.customers import base_table_from, cart_sums, item_line_counts
from basketlens.streaming.sinks import LatestRows, Sums


def _start(writer, trigger: dict | None) -> StreamingQuery:
    trigger = trigger or {"availableNow": True}
    return writer.trigger(**trigger).start()


def start_clean_lines(raw_stream: DataFrame, table_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Clean each arriving line and append it to a Parquet table."""
    return _start(clean_lines(raw_stream).writeStream.format("parquet")
                  .option("path", table_path).option("checkpointLocation", checkpoint)
                  .outputMode("append"), trigger)


def _count_stream(stream: DataFrame, key: str, table: LatestRows, checkpoint: str,
                  trigger: dict | None) -> StreamingQuery:
    counts = (stream.filter(F.col(key).isNotNull())
              .groupBy(key).agg(F.count(F.lit(1)).alias("n_lines")))
    return _start(counts.writeStream.outputMode("update").foreachBatch(table)
                  .option("checkpointLocation", checkpoint), trigger)


def start_country_counts(raw_stream: DataFrame, table: LatestRows, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Raw lines per non-null country, kept current per batch."""
    return _count_stream(raw_stream.select(COUNTRY), COUNTRY, table, checkpoint, trigger)


def start_item_popularity(raw_stream: DataFrame, table: LatestRows, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Cleaned lines per non-null stock code, kept current per batch."""
    cleaned = clean_lines(raw_stream).select(STOCK_CODE)
    return _count_stream(cleaned, STOCK_CODE, table, checkpoint, trigger)


class CustomerBaseSink:
    """``foreachBatch`` sink for what the base table is made of: carts and item counts."""

    def __init__(self, spark: SparkSession, folder: str):
        self.carts = Sums(spark, f"{folder}/carts", [CUSTOMER_ID, INVOICE_NO])
        self.items = Sums(spark, f"{folder}/items", [CUSTOMER_ID, STOCK_CODE])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lines = clean_lines(batch).persist()
        try:
            # Sums of sums have the most digits, so all files get them.
            self.carts(cart_sums(lines).withColumn("_cart_sum", F.col("_cart_sum").cast("decimal(38,3)")), batch_id)
            self.items(item_line_counts(lines, keep_null_codes=True), batch_id)
        finally:
            lines.unpersist()


def customer_base(spark: SparkSession, folder: str) -> DataFrame | None:
    """The base table of every customer seen so far; None before the first batch."""
    sink = CustomerBaseSink(spark, folder)
    carts, items = sink.carts.current(), sink.items.current()
    return None if carts is None or items is None else base_table_from(carts, items)


def start_customer_base(raw_stream: DataFrame, folder: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep in ``folder`` what :func:`customer_base` needs, current per batch."""
    return _start(raw_stream.writeStream.foreachBatch(CustomerBaseSink(raw_stream.sparkSession, folder))
                  .option("checkpointLocation", checkpoint), trigger)
