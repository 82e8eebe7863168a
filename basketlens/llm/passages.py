"""Removing passages that repeat across documents, byte for byte.

The anchor of a string of ``MIN_BYTES`` is the 24 bytes in it with the smallest
hash, so equal strings have equal anchors.  Anchors that stand in several
documents are found first.  Then the strings of each such anchor are brought
together; neighbours overlap, so they travel as one passage.

There, equal strings are found on the Burrows-Wheeler transform of the passages.
An interval of its sorted suffixes holds all places of one string.  Starting
with the intervals of short strings, which sorting gives anyway, all are extended
backward by one byte at a time, so common prefixes come up by increasing length.
Intervals with a single place are given up, and the search stops at the minimum
length: what is left are the repeated strings.

Copies of a whole text take part once, as the one with the smallest id, so even
very many copies don't meet in one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.texts import stored, text_of

MIN_BYTES = 50
#: Shorter anchors are fewer, but more of them stand in texts that share no passage.
_ANCHOR = 24
#: Of the bytes of a string around its anchor, half at least stand on one side.
_SIDE = (MIN_BYTES - _ANCHOR) // 2
#: How many anchors fit into a string.
_CHOICES = MIN_BYTES - _ANCHOR + 1
#: Anchors are searched together up to this size, which fits a processor's cache.
_CHUNK_BYTES = 250_000
#: The longest string that fits a 64-bit number with 9 bits a byte.
_SHORT = 7
_PLACE = np.uint64(2**31 - 1)
_LAST_ID = 2**63 - 1


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, places, hashes)`` of the passages of a text: runs of strings of ``MIN_BYTES`` with one anchor.

    ``places`` and ``hashes`` are those of the anchors; places count from the passage's start.
    """
    if len(text) < MIN_BYTES:
        return (np.empty(0, np.int64),) * 4
    word = np.frombuffer(text, np.uint8).astype(np.uint64)
    for step in (1, 2, 4):
        word = word[:-step] | word[step:] << np.uint64(8 * step)
    mixed = word[:-16] * np.uint64(0x9E3779B97F4A7C15) ^ word[8:-8] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x94D049BB133111EB) ^ word[16:]
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    # The place in the low bits settles ties: the first of equal hashes wins in every text.
    anchor = _sliding_min(mixed & ~_PLACE | np.arange(len(mixed), dtype=np.uint64), _CHOICES) & _PLACE
    anchor = anchor.astype(np.int64)
    starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    places = anchor[starts]
    return starts, np.r_[starts[1:], len(anchor)] + MIN_BYTES - 1, places - starts, mixed[places].view(np.int64)


def _repeated(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows, sorted by ``keys``, share their keys with a neighbour, and the numbers of those rows' groups."""
    starts = np.r_[True, np.logical_or.reduce([k[1:] != k[:-1] for k in keys]), True][:len(keys[0]) + 1]
    several = ~(starts[1:] & starts[:-1])
    return several, starts[:-1].cumsum(dtype=np.int32)[several]


def smallest_owners(passages: list[bytes], owners: np.ndarray, length: int = MIN_BYTES) -> list[np.ndarray]:
    """For each start of ``length`` bytes in each passage, the smallest owner of a passage that has the same bytes."""
    text = np.frombuffer(b"\0".join(passages) + b"\0" * _SHORT, np.uint8).astype(np.int64) + 1
    sizes = np.array([len(p) + 1 for p in passages])
    ends = sizes.cumsum()
    n = ends[-1]
    text[ends - 1] = text[n:] = 0  # no string goes on past the end of its passage
    key = np.zeros(n, np.int64)
    for k in range(_SHORT):
        key = key << 9 | text[k:n + k]
    ranks, done = [], _SHORT
    while True:  # sort the suffixes by their first 7, 14, 28 ... bytes
        order = np.argsort(key)
        ranks.append(np.empty(n, np.int64))
        ranks[-1][order] = np.r_[0, (np.diff(key[order]) != 0).cumsum()]
        if done >= length:
            break
        key = ranks[-1] * n
        key[:-done] += ranks[-1][done:]
        done *= 2
    place = np.empty(n, np.int32)
    place[order] = np.arange(n)
    before = place[order - 1]  # where the suffix that starts one byte earlier is sorted
    first = text[order]
    live = np.flatnonzero((np.repeat(ends, sizes) - np.arange(n))[order] > _SHORT)
    several, group = _repeated(ranks[0][order[live]])
    live, extended = live[several], np.full(n, -1, np.int32)
    for _ in range(length - _SHORT):
        if not len(live):
            break
        places = before[live]
        extended[places] = group
        live = np.flatnonzero((extended >= 0) & (first > 0))
        several, group = _repeated(extended[live], first[live])
        live, extended[places] = live[several], -1
    owner = np.repeat(owners, sizes)
    if len(live):
        starts = np.flatnonzero(np.r_[True, np.diff(group) != 0])
        least = np.minimum.reduceat(owner[order[live]], starts)
        owner[order[live]] = np.repeat(least, np.diff(np.r_[starts, len(live)]))
    return [owner[end - size:end - length] for end, size in zip(ends, sizes)]


def _spans(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of bytes covered by ``length`` bytes from each of the sorted ``starts``."""
    gaps = np.flatnonzero(np.diff(starts) > length)
    return starts[np.r_[0, gaps + 1]], starts[np.r_[gaps, len(starts) - 1]] + length


def _shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by anchor and text, those whose anchor stands in several texts, each once."""
    held = None
    for batch in chain(batches, [None]):
        parts = [b for b in (held, batch) if b is not None]
        if not sum(map(len, parts)):
            continue
        rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        columns = [c.to_numpy() for c in rows.columns]
        rows = rows.filter(pa.array(np.r_[True, np.logical_or.reduce([c[1:] != c[:-1] for c in columns])]))
        key = rows.column("anchor").to_numpy()
        same = np.r_[False, key[1:] == key[:-1], False]
        shared = same[1:] | same[:-1]
        # The last two rows are needed again: one to be judged, one as its neighbour.
        fresh = slice(1 if held is not None and len(held) == 2 else 0, len(key) - (batch is not None))
        mask = np.zeros(len(key), bool)
        mask[fresh] = shared[fresh]
        yield rows.filter(pa.array(mask))
        held = rows.slice(max(0, len(rows) - 2))


def _sides(passage: bytes, place: int) -> list[tuple[bool, bytes]]:
    """The bytes next to the anchor: each string of the passage holds those before it or those after it."""
    after = place + _ANCHOR
    return ([(True, passage[place - _SIDE:place])] * (place >= _SIDE)
            + [(False, passage[after:after + _SIDE])] * (after + _SIDE <= len(passage)))


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of the rows' documents that stand in a document with a smaller id; rows come sorted by anchor."""
    def spans(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else ([],) * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "digest", "start", "end"])

    def search(passages: dict[bytes, list]) -> list[tuple]:
        least = smallest_owners(list(passages), np.array([rows[0][0] for rows in passages.values()], np.int64))
        return [(owner, digest, at + a, at + b) for rows, first in zip(passages.values(), least)
                if len(starts := np.flatnonzero(first < rows[0][0]))
                for a, b in zip(*_spans(starts, MIN_BYTES)) for owner, digest, at in rows]

    def groups() -> Iterator[dict[tuple[bytes, int], list]]:
        """For each anchor, the places of each of its passages."""
        group, last = {}, None
        for batch in batches:
            for anchor, owner, digest, at, place, passage in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != last:
                    yield group
                    group, last = {}, anchor
                group.setdefault((passage, place), []).append((owner, digest, at))
        yield group

    passages, size, found = {}, 0, []
    for group in groups():
        sides = Counter(side for key in group for side in _sides(*key))
        for (passage, place), rows in group.items():
            # All but the first document with a passage lose all of it.
            first = min(owner for owner, _, _ in rows)
            found += [(owner, digest, at, at + len(passage)) for owner, digest, at in rows if owner > first]
            # The first one can only share parts of it with passages that have the same bytes beside the anchor.
            if any(sides[side] > 1 for side in _sides(passage, place)):
                passages[passage] = [row for row in rows if row[0] == first]
                size += len(passage)
        if size > _CHUNK_BYTES:
            found += search(passages)
            passages, size = {}, 0
        if len(found) > _CHUNK_BYTES:
            yield spans(found)
            found = []
    if passages:
        found += search(passages)
    yield spans(found)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of each document without passages of 50 bytes or more that a smaller id has too.

    Returns ``(id, text, n_bytes, n_removed, n_spans)``, one row for each row of
    ``docs``; ``text`` is binary, as a cut can fall inside a character.  Passages are
    judged on the input, not on what is left of it.  Null texts count as empty,
    null ids as larger than all others; rows with the same id keep what they
    share.  An empty table gives an empty result.
    """
    text = text_of(docs[text_col])
    rows = docs.select(F.coalesce(docs[id_col].cast("long"), F.lit(_LAST_ID)).alias("id"),
                       F.xxhash64(text).alias("digest"), text.cast("binary").alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for digest, text in zip(batch.column("digest").to_pylist(), batch.column("text")):
                if digest not in seen:
                    seen.add(digest)
                    found = np.unique(anchors(text.as_py())[-1])
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), digest))], ["anchor", "digest"])

    def bring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for owner, digest, text, shared in zip(*(batch.column(c) for c in ("id", "digest", "text", "anchors"))):
                text, (starts, ends, places, hashes) = text.as_py(), anchors(text.as_py())
                own = np.isin(hashes, shared.values.to_numpy())
                passages = [text[a:b] for a, b in zip(starts[own], ends[own])]
                n = len(passages)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[own]), pa.array([owner.as_py()] * n, pa.int64()), pa.array([digest.as_py()] * n, pa.int64()),
                     pa.array(starts[own]), pa.array(places[own]), pa.array(passages, pa.binary())],
                    ["anchor", "id", "digest", "at", "place", "passage"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, count = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                text, at, parts, runs = text.as_py(), 0, [], 0
                for start, end in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                    if start > at or not runs:
                        parts.append(text[at:start])
                        runs += 1
                    at = max(at, end)
                parts.append(text[at:])
                kept.append(b"".join(parts))
                removed.append(len(text) - len(kept[-1]))
                count.append(runs)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.binary()), pa.array(np.add([*map(len, kept)], removed).astype(np.int64)),
                 pa.array(removed, pa.int64()), pa.array(count, pa.int64())], ["id", "text", "n_bytes", "n_removed", "n_spans"])

    texts = rows.select("id", "digest", F.sha2("text", 256).alias("sha"), F.octet_length("text").cast("long").alias("end"))
    firsts = stored(texts.groupBy("digest", "sha").agg(F.min("id").alias("first")))
    copies = (texts.join(firsts, ["digest", "sha"]).where((F.col("id") > F.col("first")) & (F.col("end") >= MIN_BYTES))
              .select("id", "digest", F.lit(0).cast("long").alias("start"), "end"))
    shared = (rows.select("digest", "text").mapInArrow(find, "anchor long, digest long")
              .repartition("anchor").sortWithinPartitions("anchor", "digest")
              .mapInArrow(_shared_anchors, "anchor long, digest long")
              .groupBy("digest").agg(F.collect_set("anchor").alias("anchors")))
    searched = stored(shared.join(firsts, "digest").select(F.col("first").alias("id"), "digest", "anchors"))
    # Both joins take the same columns of the texts, so Spark shuffles these once.
    spans = (rows.join(searched, ["id", "digest"])
                   .mapInArrow(bring, "anchor long, id long, digest long, at long, place long, passage binary")
                   .repartition("anchor").sortWithinPartitions("anchor")
                   .mapInArrow(_repeats, "id long, digest long, start long, end long").union(copies)
                   .groupBy("id", "digest").agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    return (rows.join(spans, ["id", "digest"], "left").select(F.nullif("id", F.lit(_LAST_ID)).alias("id"), "text", "spans")
            .mapInArrow(cut, "id long, text binary, n_bytes long, n_removed long, n_spans long"))
