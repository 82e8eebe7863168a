"""Items that customers of a segment buy and one of them has not bought yet."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import CUSTOMER_ID, STOCK_CODE
from basketlens.operators.labels import CLUSTER

OFFERS = 10


def item_of(code: str = STOCK_CODE) -> Column:
    """The item of a code, without case and surrounding spaces; null for services, whose codes don't begin with five digits."""
    item = F.translate(F.trim(code), string.ascii_lowercase, string.ascii_uppercase)
    return F.when(item.rlike("^[0-9]{5}"), item)


def customer_items(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """``(customer_id, cluster, item)`` of the customers with lines and a label; a null item stands for any services."""
    return lines.select(CUSTOMER_ID, item_of().alias("item")).distinct().join(labels, CUSTOMER_ID)


def customer_offers(bought: DataFrame, offers: int = OFFERS) -> DataFrame:
    """The items that most customers of a segment have and the customer doesn't, ``offers`` for each.

    ``bought`` is read several times: pass a table, not a plan.  Items are ranked once in each segment.  Of the ranks a
    customer lacks, the j-th is j plus the number of items they have before it, so
    a few counts for each customer replace a comparison with all items.
    """
    sizes = bought.groupBy(CLUSTER).agg(F.count_distinct(CUSTOMER_ID).alias("n_customers"))
    popular = Window.partitionBy(CLUSTER).orderBy(F.desc("n_buyers"), "item")
    items = (bought.filter(F.col("item").isNotNull()).groupBy(CLUSTER, "item").agg(F.count(F.lit(1)).alias("n_buyers"))
             .withColumn("place", F.row_number().over(popular)))
    own = Window.partitionBy(CUSTOMER_ID).orderBy(F.asc_nulls_last("place"))
    # Null places, of services, come last and count nothing.
    lacking = (bought.join(items.select(CLUSTER, "item", "place"), [CLUSTER, "item"], "left")
               .withColumn("lacked_before", F.col("place") - F.row_number().over(own))
               .groupBy(CUSTOMER_ID, CLUSTER)
               .agg(F.array(*[F.lit(j) + F.count_if(F.col("lacked_before") < j) for j in range(1, offers + 1)]).alias("places"))
               .select(CUSTOMER_ID, CLUSTER, F.posexplode("places").alias("rank", "place")))
    return (lacking.join(items, [CLUSTER, "place"]).join(sizes, CLUSTER)
            .select(CUSTOMER_ID, (F.col("rank") + 1).alias("rank"), CLUSTER, "item", "n_buyers",
                    (F.col("n_buyers") / F.col("n_customers")).alias("share")))
