"""Items that often lie in the same cart, found by FP-growth."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import CUSTOMER_ID, INVOICE_NO, STOCK_CODE

LEAST_PERCENT = 1
LEAST_CARTS = 2


def items_bought_together(lines: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """``(items, n_carts, support, lift)`` of each set of items that at least ``least_percent`` of all carts hold.

    A cart is one invoice of one customer; carts without item codes count in the share.
    The carts and the sets found are checkpointed, as both are read several times.
    """
    carts = (lines.where(F.col(INVOICE_NO).isNotNull()).groupBy(CUSTOMER_ID, INVOICE_NO)
             .agg(F.collect_set(STOCK_CODE).alias("items")).select("items").checkpoint())
    total = carts.count()
    least = max(LEAST_CARTS, -(-total * least_percent // 100))
    # Half a cart below the limit, so that rounding cannot move it.
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(total, 1))).fit(carts).freqItemsets
    sets = (found.where(F.col("freq") >= least)
            .select(F.sort_array("items").alias("items"), F.col("freq").alias("n_carts")).checkpoint())
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("n_carts") / total).alias("share"))
    support = F.col("n_carts") / total
    return (sets.where(F.size("items") > 1).select("items", "n_carts", F.explode("items").alias("item")).join(single, "item")
            .groupBy("items", "n_carts").agg(F.product("share").alias("chance"))
            .select("items", "n_carts", support.alias("support"), (support / F.col("chance")).alias("lift")))
