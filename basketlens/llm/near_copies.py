"""Near copies among documents, found by SimHash fingerprints.

A fingerprint has 64 bits.  Two that differ in at most ``d`` bits agree
wholly in all but ``d`` of any blocks the bits are cut into.  So each distinct
fingerprint is sent under every choice of ``BLOCKS - d`` of its blocks; close
ones meet under at least one choice, and there their distance is checked.

Copies with one fingerprint are merged beforehand.  Those that meet agree in
half of their bits and differ, so even the near copies of one very frequent
text form small buckets.  In a bucket each fingerprint joins one cluster, so
it yields at most one link for each member, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.links import components
from basketlens.llm.texts import keep_rows, stored, text_of

SHINGLE_WORDS = 3
MAX_BITS = 3
BLOCKS = 6
_CHUNK = 100_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text, as a signed 64-bit integer; 0 without words.

    Shingles are runs of ``shingle_words`` lower-cased (A-Z) words joined by
    spaces, repeats included; fewer words make one shingle.  A bit is set if it
    is set in over half of the shingles' XXH64 hashes (seed 42).
    """
    words = text.lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    runs = [islice(words, k, None) for k in range(min(shingle_words, len(words)))]
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*runs)), repeat(42))
    total, ones = 0, np.zeros(64, np.int64)
    while len(part := np.fromiter(islice(hashes, _CHUNK), np.uint64)):
        total += len(part)
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, digest, fp)`` for each row; ``digest`` is a 64-bit hash of the text."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py(), shingle_words) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("digest"), pa.array(found, pa.int64())], ["id", "digest", "fp"])

    text = text_of(docs[text_col])
    rows = docs.select(docs[id_col].alias("id"), F.xxhash64(text).alias("digest"), text.cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {kind}, digest bigint, fp bigint")


def _masks(blocks: int, max_bits: int) -> list[int]:
    """The bits of every choice of ``blocks - max_bits`` blocks, as signed 64-bit integers."""
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    bits = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(choice) for choice in combinations(bits, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def bucket_links(bucket: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect the same fingerprints of a bucket as all close pairs would.

    Grows one cluster at a time: whoever is close to a member joins it and is
    not looked at again.
    """
    rest = bucket.view(np.uint64)
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            close = np.bitwise_count(rest ^ one) <= max_bits
            if close.any():
                joined, rest = rest[close], rest[~close]
                queue.extend(joined)
                yield from zip(repeat(int(one.view(np.int64))), joined.view(np.int64).tolist())


def close_links(prints: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """``(a, b)`` links that connect all distinct ``fp`` at most ``max_bits`` apart."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.empty(0, np.int64),) * 3  # the bucket that may go on in the next batch
        for batch in chain(batches, [None]):
            which, key, fp = held if batch is None else (
                np.concatenate([h, batch.column(k).to_numpy()]) for h, k in zip(held, ("mask", "key", "fp")))
            if not len(fp):
                continue
            starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (which[1:] != which[:-1])])
            ends = np.r_[starts[1:], len(fp)]
            if batch is not None:
                held = tuple(x[starts[-1]:] for x in (which, key, fp))
                starts, ends = starts[:-1], ends[:-1]
            several = ends - starts > 1
            links = [x for s, e in zip(starts[several], ends[several]) for x in bucket_links(fp[s:e], max_bits)]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])

    masks = F.array(*[F.lit(m).cast("long") for m in _masks(blocks, max_bits)])
    sent = (prints.select("fp", F.posexplode(masks).alias("mask", "bits"))
            .select(F.col("mask").cast("long"), F.col("fp").bitwiseAND(F.col("bits")).alias("key"), "fp"))
    return (sent.repartition("mask", "key").sortWithinPartitions("mask", "key", "fp")
            .mapInArrow(scan, "a bigint, b bigint"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(id, digest, fp, root)`` for each row: rows with the same ``root`` are near copies.

    Two rows are linked if their fingerprints differ in at most ``max_bits``
    bits; ``root`` is the smallest fingerprint that links lead to.  Null and
    empty texts have fingerprint zero and are linked like any other; repeated
    rows stay.  An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words))
    roots = components(close_links(prints.select("fp").distinct(), max_bits))
    return (prints.join(roots, prints["fp"] == roots["node"], "left")
            .select("id", "digest", "fp", F.coalesce("root", "fp").alias("root")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest id (null last)."""
    groups = near_copies(docs, id_col, text_col, shingle_words, max_bits)
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "digest")).alias("row"))
    return keep_rows(docs, first.select("row.id", "row.digest"), F.xxhash64(text_of(docs[text_col])), id_col)
