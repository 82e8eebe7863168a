"""Packing documents into training sequences of one length, with little padding.

A document is cut into whole sequences and a rest.  Which rests go together
depends on their lengths alone, so the plan is made from the number of rests
of each length: at most as many numbers as a sequence has tokens, however
large the corpus.  The plan fills one sequence at a time.  A bitset holds every
sum that the remaining lengths can reach; the sum with the least padding wins,
the lengths that make it up are traced back, and the same filling is repeated
as often as the remaining lengths allow.

Each rest then finds its place from its number among the rests of its length.

Documents that have a place in the training run are packed in stretches of the
run, each with a plan of its own, so that the sequences keep the order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.texts import stored, text_of
from basketlens.llm.tokens import byte_level_encoder

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Sequences that are packed together when documents have an order: half a million tokens, as many as a small training batch.
STRETCH = 256


@dataclass
class Filling:
    """``times`` equal sequences, each with ``counts[length]`` pieces of each length."""

    counts: dict[int, int]
    times: int


def padding(used: int, size: int) -> int:
    """Padding of a sequence: none if it is full or as long as a power of two."""
    return 0 if used & (used - 1) == 0 else size - used


def fullest(counts: dict[int, int], size: int) -> dict[int, int]:
    """The multiset of lengths, the longest one included, that leaves the least padding.

    ``counts`` says how many pieces there are of each length.
    """
    longest = max(counts)
    mask, reached, steps = (1 << size + 1) - 1, 1 << longest, []
    for length in sorted(counts, reverse=True):
        left, step = min(counts[length] - (length == longest), (size - longest) // length), 1
        while left and not reached >> size & 1:
            take = min(step, left)
            steps.append((length, take, reached))
            reached |= reached << length * take & mask
            left, step = left - take, step * 2
        if reached >> size & 1:
            break
    total = min((s for s in range(longest, size + 1) if reached >> s & 1), key=lambda s: (padding(s, size), -s))
    chosen = {longest: 1}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


def plan(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[Filling]:
    """Fillings that use up all pieces."""
    counts, fillings = {n: c for n, c in counts.items() if c}, []
    while counts:
        chosen = fullest(counts, size)
        times = min(counts[n] // k for n, k in chosen.items())
        fillings.append(Filling(chosen, times))
        counts = {n: left for n, c in counts.items() if (left := c - times * chosen.get(n, 0))}
    return fillings


def places(fillings: list[Filling]) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function from pieces' lengths and numbers (from 0, in each length) to their sequences and offsets."""
    entries: dict[int, list[tuple[int, int, int, int]]] = {}
    ends: dict[int, int] = {}
    sequence = 0
    for filling in fillings:
        offset = 0
        for length, count in sorted(filling.counts.items(), reverse=True):
            entries.setdefault(length, []).append((ends.get(length, 0), count, sequence, offset))
            ends[length] = ends.get(length, 0) + count * filling.times
            offset += length * count
        sequence += filling.times
    tables = {length: np.array(rows, np.int64).T for length, rows in entries.items()}

    def find(lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequences, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for length in np.unique(lengths):
            own = lengths == length
            first, count, sequence, offset = tables[int(length)]
            row = np.searchsorted(first, numbers[own], side="right") - 1
            turn = numbers[own] - first[row]
            sequences[own], offsets[own] = sequence[row] + turn // count[row], offset[row] + turn % count[row] * length
        return sequences, offsets

    return find


def pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents as token pieces of at most ``size``, numbered in each length within their task."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = byte_level_encoder(tokenizer), TaskContext.get().partitionId(), [0] * (size + 1)
        for batch in batches:
            rows = []
            for k, text in enumerate(batch.column("text")):
                ids = np.append(encode(text.as_py()), np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), size):
                    cut = ids[start:start + size]
                    rows.append((k, start, len(cut), zlib.crc32(cut.tobytes()), len(ids), part, seen[len(cut)]))
                    seen[len(cut)] += 1
            if rows:
                which, *columns = (pa.array(x, pa.int64()) for x in zip(*rows))
                yield pa.RecordBatch.from_arrays([batch.column("id").take(which), *columns], names)

    rows = docs.select(docs[id_col].alias("id"), text_of(docs[text_col]).alias("text"))
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "part", "number"]
    return rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, "
                           + ", ".join(f"{n} bigint" for n in names[1:]))


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each piece of each document goes.

    Returns ``(id, start, length, ids_crc32, doc_tokens, sequence_id, offset)``.
    A document's tokens are followed by ``end_id``, so null and empty texts make
    one piece of one token.  Pieces don't overlap, cover all tokens and lie in
    their sequences without gaps.  ``ids_crc32`` is the CRC-32 of the piece's ids
    as little-endian unsigned 32-bit integers.  Repeated rows are packed each
    time; an empty table gives an empty result.
    """
    cut = stored(pieces(docs, tokenizer, size, end_id, id_col, text_col))
    counts = stored(cut.groupBy("part", "length").count())
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    find = places(plan(totals, size))  # at most ``size`` lengths
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = counts.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences, offsets = find(batch.column("length").to_numpy(), batch.column("number").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequences), pa.array(offsets)], names)

    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return (cut.join(base, ["part", "length"])
            .select(*names[:5], (F.col("base") + F.col("number")).alias("number"))
            .mapInArrow(scan, f"id {cut.schema['id'].dataType.simpleString()}, "
                        + ", ".join(f"{n} bigint" for n in names[1:])))


def pack_in_order(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                  stretch: int = STRETCH, id_col: str = "doc_id", text_col: str = "text",
                  position_col: str = "position") -> DataFrame:
    """``pack`` for documents that have a ``position`` from 0 to 1 in the training run; null counts as 0.

    The run is cut into equal stretches of about ``stretch`` sequences.  A sequence
    has documents of one stretch only, and sequences are numbered without gaps by stretch
    and inside it by the mean position of their tokens.  Repeated rows are packed each time;
    an empty table gives an empty result.
    """
    position = F.coalesce(docs[position_col].cast("double"), F.lit(0.0))
    keyed = docs.select(F.struct(docs[id_col].alias("id"), position.alias("position")).alias("key"),
                        docs[text_col].alias("text"))
    cut = stored(pieces(keyed, tokenizer, size, end_id, "key", "text"))
    stretches = max(1, round((cut.agg(F.sum("length")).first()[0] or 0) / (size * stretch)))
    number = F.greatest(F.lit(0), F.least(F.lit(stretches - 1), F.floor(F.col("id.position") * stretches)))

    def fill(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(name, "ascending") for name in ("position", "id", "start", "ids_crc32")])
        lengths, order = rows["length"].to_numpy(), np.argsort(rows["length"].to_numpy(), kind="stable")
        kinds, first, counts = np.unique(lengths[order], return_index=True, return_counts=True)
        numbers = np.empty(len(lengths), np.int64)
        numbers[order] = np.arange(len(lengths)) - np.repeat(first, counts)
        sequences, offsets = places(plan(dict(zip(kinds.tolist(), counts.tolist())), size))(lengths, numbers)
        mean = np.bincount(sequences, rows["position"].to_numpy() * lengths) / np.bincount(sequences, lengths)
        turn = np.argsort(np.argsort(mean, kind="stable"))
        return (rows.drop_columns("position").append_column("sequence", pa.array(turn[sequences], pa.int64()))
                .append_column("offset", pa.array(offsets)))

    names = ["start", "length", "ids_crc32", "doc_tokens"]
    filled = stored(cut.select(number.cast("long").alias("stretch"), "id.*", *names).groupBy("stretch").applyInArrow(
        fill, f"stretch bigint, id {docs.schema[id_col].dataType.simpleString()}, "
        + ", ".join(f"{n} bigint" for n in [*names, "sequence", "offset"])))
    # Stretches are numbered in regions, about as many as each has stretches, so that no task or table has a row for each.
    regions = math.isqrt(stretches)
    sizes = filled.groupBy("stretch").agg((F.max("sequence") + 1).alias("n")).withColumn(
        "region", F.floor(F.col("stretch") * regions / stretches))
    totals = sorted(sizes.groupBy("region").agg(F.sum("n")).collect())
    ends = accumulate(n for _, n in totals)
    starts = docs.sparkSession.createDataFrame([(r, end - n) for (r, n), end in zip(totals, ends)], "region long, start long")
    earlier = Window.partitionBy("region").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    base = sizes.join(starts, "region").select(
        "stretch", (F.col("start") + F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("base"))
    return (filled.join(base, "stretch")
            .select("id", *names, (F.col("base") + F.col("sequence")).alias("sequence_id"), "offset"))
