"""Streaming upsert of segment labels and their corrections.

Label rows arrive in ``assigned_at`` order.  A streaming aggregation keeps,
per ``(run_id, customer_id)``, the winning row under the merge rule (latest
``assigned_at``, then greater cluster, null last) in Spark's state store; in
update mode each batch emits only the pairs it changed, and only those are
written.  Because the rule is a maximum, a row older
than the stored one can never overwrite it, and the final table does not
depend on where batch boundaries fall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.functions.columns import CUSTOMER_ID
from basketlens.operators.labels import ASSIGNED_AT, CLUSTER, RUN_ID
from basketlens.streaming.sinks import LatestRows


def start_label_merge(label_stream: DataFrame, table: LatestRows, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep one current label per run and customer, the keys of ``table``, as label rows stream in."""
    best = F.max(F.struct(F.col(ASSIGNED_AT).alias("t"), F.col(CLUSTER).alias("c")))
    merged = (label_stream.groupBy(RUN_ID, CUSTOMER_ID).agg(best.alias("_w"))
              .select(RUN_ID, CUSTOMER_ID, F.col("_w.c").alias(CLUSTER), F.col("_w.t").alias(ASSIGNED_AT)))
    writer = (merged.writeStream.outputMode("update").foreachBatch(table)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
