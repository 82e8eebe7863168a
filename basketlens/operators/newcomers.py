"""Segments of people without purchases, predicted from what they told about themselves."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import CUSTOMER_ID
from basketlens.operators.labels import CLUSTER

TRAITS = ("age", "region", "channel")
AGE_YEARS = 10
#: How many customers of average segments each value of a trait starts with.
AVERAGE_CUSTOMERS = 20.0


def trait_values(profiles: DataFrame) -> DataFrame:
    """``(customer_id, age, region, channel)`` as strings to compare: ages in steps of ten years, null as empty."""
    plain = lambda c: F.lower(F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    return profiles.select(CUSTOMER_ID, *[F.coalesce(value, F.lit("")).alias(name) for name, value in (
        ("age", F.floor(F.col("age") / AGE_YEARS).cast("string")), ("region", plain("region")), ("channel", plain("channel")))])


def predict_segments(profiles: DataFrame, labels: DataFrame, k: int) -> DataFrame:
    """``(customer_id, label, cluster, probabilities)`` by naive Bayes over age, region and channel.

    ``labels(customer_id, cluster)`` outside 0 to ``k`` - 1 count as none.  Each customer is left
    out of the counts that their own prediction uses.  Without segments (``k`` = 0) the
    probabilities are empty and the cluster is null.
    """
    sound = labels.filter(F.col(CLUSTER).between(0, k - 1)).select(CUSTOMER_ID, F.col(CLUSTER).cast("int").alias("label"))
    people = trait_values(profiles).join(sound, CUSTOMER_ID, "left")
    if not k:
        return people.select(CUSTOMER_ID, "label", F.lit(None).cast("int").alias("cluster"),
                             F.array().cast("array<double>").alias("probabilities"))
    labelled = people.filter(F.col("label").isNotNull())
    counts = F.array(*[F.count_if(F.col("label") == c) for c in range(k)])
    totals = labelled.agg(counts).first()[0]
    for trait in TRAITS:
        people = people.join(labelled.groupBy(trait).agg(counts.alias(f"{trait}_counts")), trait, "left")

    def others(counts: Column, c: int) -> Column:
        return F.coalesce(counts[c], F.lit(0)) - F.when(F.col("label") == c, 1).otherwise(0)

    everyone = F.lit(sum(totals)) - F.col("label").isNotNull().cast("int")

    def likelihood(c: int) -> Column:
        """Proportional to the probability of cluster ``c``."""
        size = F.lit(totals[c]) - F.when(F.col("label") == c, 1).otherwise(0)
        share = (size + 1) / (everyone + k)
        # How much more often the customers with this value belong to the cluster than all do.
        return reduce(lambda product, trait: product * (
            (others(F.col(f"{trait}_counts"), c) + AVERAGE_CUSTOMERS * share)
            / (sum((others(F.col(f"{trait}_counts"), i) for i in range(k)), F.lit(0)) + AVERAGE_CUSTOMERS) / share), TRAITS, share)

    scored = people.select(CUSTOMER_ID, "label", F.array(*[likelihood(c) for c in range(k)]).alias("scores"))
    total = F.aggregate("scores", F.lit(0.0), lambda a, b: a + b)
    return (scored.withColumn("total", total)
            .withColumn("probabilities", F.transform("scores", lambda s: s / F.col("total")))
            .select(CUSTOMER_ID, "label",
                    (F.array_position("probabilities", F.array_max("probabilities")) - 1).cast("int").alias("cluster"),
                    "probabilities"))
