"""Forecasts of how many invoices each customer will have."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import CUSTOMER_ID, INVOICE_NO, INVOICE_TS, LOADED_AT

DAYS = 90
DAY = 86_400_000_000  # microseconds
#: Weights before anything is learnt, as many as measures: as many invoices as in the last period.
START = np.array([0.0, 1.0, 0.0, 0.0, 0.0, 0.0])
#: How many customers the starting weights count for.
START_CUSTOMERS = 5.0


def invoice_history(lines: DataFrame, days: int = DAYS) -> DataFrame:
    """What was known of each customer now, one period ago and two periods ago.

    Returns ``(customer_id, now, before, earlier, actual, actual_before)``.  The first three are
    arrays of measures, null if no line was known at that time; only lines that were
    both invoiced and loaded by then count, and now all of them.  ``actual`` counts
    the invoices of the last period, ``actual_before`` those of the period before it, as far as
    they were known at its end.
    """
    end = lines.agg(F.unix_micros(F.max(INVOICE_TS))).first()[0] or 0
    ago = lambda periods: F.timestamp_micros(F.lit(end - periods * days * DAY))
    times = [ago(i) for i in range(3)]
    known = [F.lit(True)] + [(F.col(INVOICE_TS) <= t) & (F.col(LOADED_AT) <= t) for t in times[1:]]
    # One row for each invoice first, so a customer with very many lines is spread over tasks.
    invoices = lines.groupBy(CUSTOMER_ID, INVOICE_NO).agg(*[
        f(F.when(k, F.col(INVOICE_TS))).alias(f"{name}{i}") for i, k in enumerate(known)
        for name, f in (("first", F.min), ("last", F.max))])
    named = F.col(INVOICE_NO).isNotNull()

    def since(i: int, start: Column) -> Column:
        return F.count_if(named & (F.col(f"last{i}") > start))

    def measures(i: int) -> Column:
        age = lambda ts: F.log1p((times[i].cast("double") - ts.cast("double")) / 86400)
        return F.when(F.max(f"last{i}").isNotNull(), F.array(
            F.lit(1.0), *[F.log1p(since(i, ago(i + n))) for n in (1, 4)],
            F.log1p(F.count_if(named & F.col(f"last{i}").isNotNull())), age(F.max(f"last{i}")), age(F.min(f"first{i}"))))

    return invoices.groupBy(CUSTOMER_ID).agg(
        measures(0).alias("now"), measures(1).alias("before"), measures(2).alias("earlier"),
        since(0, times[1]).alias("actual"), since(1, times[2]).alias("actual_before"))


def learn_weights(history: DataFrame, measures: str, outcome: str) -> np.ndarray:
    """Weights of ``measures`` that fit the logarithm of one plus ``outcome`` best, by least squares."""
    n = len(START)
    x, y = [F.col(measures)[i] for i in range(n)], F.log1p(outcome)
    sums = history.filter(F.col(measures).isNotNull()).agg(
        *[F.sum(a * b) for a in x for b in x], *[F.sum(a * y) for a in x]).first()
    values = np.array([s or 0.0 for s in sums])
    squares, products = values[:n * n].reshape(n, n), values[n * n:]
    return np.linalg.solve(squares + START_CUSTOMERS * np.eye(n), products + START_CUSTOMERS * START)


def forecast_invoices(history: DataFrame) -> DataFrame:
    """``(customer_id, forecast, past_forecast, actual)`` from ``invoice_history``, which should be a table.

    ``forecast`` is for the period to come, learnt from what was known a period ago and happened since.
    ``past_forecast`` is made the same way as if it were a period ago, to be held against
    ``actual``; both are null for customers not known then.
    """
    def predicted(measures: str, weights: np.ndarray) -> Column:
        total = sum((F.col(measures)[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))
        return F.when(F.col(measures).isNotNull(), F.greatest(F.expm1(total), F.lit(0.0)))

    return history.select(
        CUSTOMER_ID, predicted("now", learn_weights(history, "before", "actual")).alias("forecast"),
        predicted("before", learn_weights(history, "earlier", "actual_before")).alias("past_forecast"),
        F.when(F.col("before").isNotNull(), F.col("actual")).alias("actual"))
