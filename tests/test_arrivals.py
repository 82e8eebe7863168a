"""Export files delivered late and more than once, loaded as a stream that is stopped and started again."""

from __future__ import annotations

from datetime import datetime

from basketlens.streaming import files as stream_files

HEADER = "InvoiceNo,StockCode,Quantity,UnitPrice,CustomerID,Country"
# Export lines made up for the test.
FILES = {
    "a.csv": [HEADER, "1,X,2,1.50,7,France", "1,Y,1,2.00,8,France", "1,Y,one,2.00,9,France"],
    "b.csv": [HEADER, "2,X,1,1.00,8,Spain", "2,X,1,,9,Spain", "2,X,1,1.00,,Spain"],
    "c.csv": [HEADER, "3,X,bad,1.00,7,Spain"],
}
DELIVERIES = [[("b.csv", 1)], [("a.csv", 2), ("b.csv", 3)], [("a.csv", 4), ("c.csv", 4), ("c.csv", 9)]]


def test_each_file_counts_at_its_first_arrival(spark, tmp_path):
    schema = "file_name string, line_no int, line string, arrived_at timestamp"
    for day in DELIVERIES:
        rows = [(name, n, line, datetime(2026, 1, at)) for name, at in day for n, line in enumerate(FILES[name], 1)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/landing")
        stream_files.start_arrival_load(stream, f"{tmp_path}/loaded", f"{tmp_path}/checkpoint").awaitTermination()
    found = [tuple(r) for r in stream_files.arrival_log(spark, f"{tmp_path}/loaded").orderBy("arrival_no").collect()]
    assert found == [
        (1, "b.csv", datetime(2026, 1, 1), False, 2, 2, 2, 1.0),
        (2, "a.csv", datetime(2026, 1, 2), True, 2, 1, 3, 6.0),
        (3, "c.csv", datetime(2026, 1, 4), False, 0, 0, 3, 6.0)]
    assert stream_files.read_appended(spark, f"{tmp_path}/loaded/rejected").count() == 2
