"""Streaming load of export files as they land.

Each micro-batch holds whole export files (the source delivers one file's
lines together, e.g. one landed Parquet file per export read with
``maxFilesPerTrigger``), so every file is parsed with its own header under
the same rules as the batch loader.  Good lines are appended to the typed
table and bad lines to the quarantine, each batch into its own folder, which
a replay after a failure rewrites rather than duplicates.

Where files may be delivered more than once, :func:`start_arrival_load` loads
each at its first delivery, and :func:`arrival_log` tells what each one added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.functions.columns import CUSTOMER_ID, exact_sales
from basketlens.operators.cleaning import clean_lines
from basketlens.sources import export_files as ex


class ExportLoadSink:
    """``foreachBatch`` sink writing loaded and rejected lines of each batch."""

    def __init__(self, typed_path: str, quarantine_path: str):
        self.typed_path = typed_path.rstrip("/")
        self.quarantine_path = quarantine_path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = ex.parse_export_lines(batch).persist()
        try:
            ex.good_lines(parsed).write.mode("overwrite").parquet(f"{self.typed_path}/batch={batch_id}")
            ex.rejected_lines(parsed).write.mode("overwrite").parquet(
                f"{self.quarantine_path}/batch={batch_id}")
        finally:
            parsed.unpersist()


def start_export_load(file_stream: DataFrame, typed_path: str, quarantine_path: str,
                      checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse export lines as files land; append good and bad lines separately."""
    sink = ExportLoadSink(typed_path, quarantine_path)
    writer = file_stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_appended(spark, path: str) -> DataFrame:
    """All batches appended under ``path``, without the batch column."""
    return spark.read.parquet(path).drop("batch")


class ArrivalSink:
    """``foreachBatch`` sink for delivered files: cleaned lines, bad lines and the files themselves.

    Each batch writes ``cleaned``, ``rejected`` and ``files`` below ``folder``.  Files
    that an earlier batch has written are left out, and of several deliveries
    in one batch only the first counts.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        def write(df: DataFrame, name: str) -> DataFrame:
            path = f"{self.folder}/{name}/batch={batch_id}"
            df.write.mode("overwrite").parquet(path)
            return df.sparkSession.read.parquet(path)

        files = batch.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
        if batch_id:
            seen = batch.sparkSession.read.parquet(f"{self.folder}/files").where(F.col("batch") < batch_id)
            files = files.join(seen, "file_name", "left_anti")
        lines = batch.join(write(files, "files"), ["file_name", "arrived_at"], "left_semi")
        parsed = ex.parse_export_lines(lines).persist()
        try:
            write(clean_lines(ex.good_lines(parsed)), "cleaned")
            write(ex.rejected_lines(parsed), "rejected")
        finally:
            parsed.unpersist()


def start_arrival_load(deliveries: DataFrame, folder: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Load export lines with their file's ``arrived_at`` as files are delivered, each file once."""
    writer = deliveries.writeStream.foreachBatch(ArrivalSink(folder)).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def arrival_log(spark: SparkSession, folder: str) -> DataFrame:
    """What each file loaded into ``folder`` added, in order of arrival (ties by name).

    A customer is new in the first file that has a line of theirs.  Lines are
    reduced to one row for each file before anything is put in order.
    """
    files, lines = read_appended(spark, f"{folder}/files"), read_appended(spark, f"{folder}/cleaned")
    sums = lines.groupBy("file_name").agg(F.count("*").alias("n_lines"), F.sum(exact_sales()).alias("sales"))
    new = (lines.select("file_name", CUSTOMER_ID).distinct().join(files, "file_name")
           .groupBy(CUSTOMER_ID).agg(F.min(F.struct("arrived_at", "file_name")).alias("first"))
           .groupBy(F.col("first.file_name").alias("file_name")).agg(F.count("*").alias("new_customers")))
    order = Window.orderBy("arrived_at", "file_name")  # over one short row for each file
    sofar = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (files.join(sums, "file_name", "left").join(new, "file_name", "left")
            .withColumns({c: F.coalesce(c, F.lit(0).cast("long")) for c in ("n_lines", "new_customers")})
            .select(F.row_number().over(order).alias("arrival_no"), "file_name", "arrived_at",
                    (F.max("file_name").over(sofar) > F.col("file_name")).alias("is_late"), "n_lines", "new_customers",
                    F.sum("new_customers").over(sofar).alias("total_customers"),
                    F.coalesce(F.sum("sales").over(sofar), F.lit(0)).cast("double").alias("total_sales")))
