"""What each filter of a chain removes, in every order in which the chain can run.

A document that any filter fails is removed, whatever the order.  So for each part
of the corpus it is enough to count the documents by the set of filters they fail.
The documents removed by a coalition of filters are those that fail one of its
members.  What a filter removes at its step is then the difference between two
coalitions.

The filters' Shapley values come from the potential of Hart and Mas-Colell: the
potential of a coalition is what it removes plus the potentials of the coalitions
with one filter less, divided by its size.  A filter's value is the potential of all
filters less the potential without it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.texts import stored, text_of

#: Too few words, too many repeated words, too many capitals, markup characters, copy of an earlier text.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
MARKUP = b"#$%&*|"

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATION = bytes(range(0x80, 0xC0))
_COPY = 1 << FILTERS.index("E")
_LAST_ID = 2**63 - 1


def failures(text: bytes) -> int:
    """The filters that a text fails by itself, one bit each, as its UTF-8 bytes tell."""
    words = text.split()  # bytes split at ASCII white space only
    points = len(text.translate(None, _CONTINUATION))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    tests = (len(words) < MIN_WORDS, 100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
             100 * capitals > MAX_CAPITALS_PERCENT * points, len(text.translate(None, MARKUP)) < len(text))
    return sum(1 << i for i, failed in enumerate(tests) if failed)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t.as_py() for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("part"), pa.array([failures(t) for t in texts], pa.int32()),
             pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())], ["id", "part", "fails", "digest"])


def coalition_sums(by_failures: np.ndarray) -> np.ndarray:
    """For each set of filters, the sum over the documents that fail at least one of them."""
    sets = np.arange(len(by_failures))
    return (((sets[:, None] & sets) > 0) * by_failures).sum(axis=1)


def potentials(removed: np.ndarray) -> np.ndarray:
    """The potential of each coalition, times the number of orders, which makes it whole."""
    found = np.zeros(len(removed), np.int64)
    n = (len(removed) - 1).bit_length()
    for coalition in range(1, len(removed)):  # those with one filter less have smaller numbers
        members = [i for i in range(n) if coalition >> i & 1]
        found[coalition] = (factorial(n) * removed[coalition] + sum(found[coalition ^ 1 << i] for i in members)) // len(members)
    return found


def _steps(counts: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps of one part, from its documents by failed filters (at most 32 rows)."""
    totals = {c: np.bincount(counts["fails"], counts[c], 1 << len(FILTERS)).astype(np.int64) for c in ("n", "good", "toxic")}
    removed = {c: coalition_sums(v) for c, v in totals.items()}
    potential = potentials(removed["n"])
    everyone, full, rows = totals["n"].sum(), len(potential) - 1, []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            gone = {c: v[after] - v[before] for c, v in removed.items()}
            rows.append((counts["part"].iloc[0], "".join(FILTERS[i] for i in order), step, everyone - removed["n"][after], gone["n"],
                         removed["n"][1 << f] - gone["n"], totals["n"][1 << f], gone["good"], gone["toxic"],
                         potential[full] - potential[full ^ 1 << f]))
            before = after
    return pd.DataFrame(rows, columns=["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                       "good_lost", "toxic_lost", "shapley"])


def audit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          part_col: str = "lang") -> DataFrame:
    """Documents kept, removed and lost at each step of each order of the filters, for each part of ``docs``.

    ``labels`` has the id, ``quality`` and ``toxic``; an id labelled several times counts as
    good or toxic if one of its labels says so.  Null texts and null parts count as empty, null
    ids as larger than all others and without labels.  Repeated rows count each time, and a row
    is no copy of one with the same id.  Very long texts are judged whole.  An empty table gives
    an empty result.
    """
    judged = stored(docs.select(F.coalesce(docs[id_col].cast("long"), F.lit(_LAST_ID)).alias("id"), text_of(docs[part_col]).alias("part"),
                         text_of(docs[text_col]).cast("binary").alias("text")).mapInArrow(
        _judge, "id long, part string, fails int, digest binary"))
    # Copies are recognised by a join on ids, so a text with very many copies never meets in one task.
    firsts = judged.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    known = (labels.where(labels[id_col].isNotNull()).groupBy(labels[id_col].cast("long").alias("id"))
             .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")))
    fails = F.col("fails") + F.when(F.col("first").isNull(), _COPY).otherwise(0)
    counts = (judged.join(firsts, ["id", "digest"], "left").join(known, "id", "left")
              .groupBy("part", fails.alias("fails"))
              .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                   F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    return counts.groupBy("part").applyInPandas(
        _steps, "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
                "good_lost long, toxic_lost long, shapley long")
