"""Exact copies among documents, found by naming blocks of text.

Texts are cut into blocks of a fixed size.  The distinct blocks are sorted and
numbered, so that equal blocks get the same integer.  Then adjacent integers
are paired, the distinct pairs are numbered in the same way, and so on until
one integer is left for each document.  Two documents share that integer, at
the same depth, exactly when their texts are equal: nothing rests on a hash.

Only distinct blocks are shuffled as text, combined on the map side first, so
a text copied a million times costs one block per task.  Documents refer to
blocks by two 64-bit hashes, which are checked to tell all distinct blocks
apart before they are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.texts import SPACE, keep_rows, stored, text_of

BLOCK_CHARS = 4096


def normalized(column: str | Column) -> Column:
    """The text with each run of white space as one space."""
    return F.regexp_replace(text_of(column), SPACE, " ")


def _digest(column: str | Column) -> Column:
    return F.unhex(F.sha2(normalized(column), 256))


def _numbered(distinct: DataFrame, *keys: str) -> DataFrame:
    """Number distinct rows by their place in sorted order, and store the numbers."""
    return stored(distinct.sortWithinPartitions(*keys)
                  .select(*[k for k in keys if k != "block"], F.monotonically_increasing_id().alias("name")))


def _block_names(blocks: DataFrame) -> DataFrame:
    """``(hash_a, hash_b, name)`` for each distinct block; fails if two blocks share both hashes."""
    names = _numbered(blocks.select("hash_a", "hash_b", "block").distinct(), "hash_a", "hash_b", "block")
    if not names.groupBy("hash_a", "hash_b").count().where("count > 1").isEmpty():
        raise ValueError("two different blocks of text have equal hashes; choose another block size")
    return names


def document_names(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``(id, digest, depth, name, copies)``: equal texts have equal ``(depth, name)``.

    ``digest`` is the binary SHA-256 of the normalized text.  Rows repeated with
    the same id and text make one row, and ``copies`` counts them.
    """
    texts = docs.select(docs[id_col].alias("id"), normalized(docs[text_col]).alias("text"))
    cut = texts.select("id", F.unhex(F.sha2("text", 256)).alias("digest"),
                       F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)).alias("blocks"))
    blocks = (cut.select("id", "digest", F.greatest(F.size("blocks"), F.lit(1)).alias("width"),
                         F.posexplode_outer("blocks").alias("pos", "block"))
              .select("id", "digest", "width", F.coalesce("pos", F.lit(0)).alias("pos"), text_of("block").alias("block"))
              .withColumns({"hash_a": F.xxhash64("block"), "hash_b": F.xxhash64(F.lit(1), "block")}))
    nodes = stored(blocks.drop("block").join(_block_names(blocks), ["hash_a", "hash_b"])
                   .select("id", "digest", "width", "pos", "name", F.lit(1).cast("long").alias("copies")))
    width, depth = nodes.agg(F.max("width")).first()[0] or 1, 0
    found = nodes.where("width = 1").select("id", "digest", F.lit(depth).alias("depth"), "name", "copies")
    while width > 1:
        width, depth = -(-width // 2), depth + 1
        first = F.col("pos") % 2 == 0
        pairs = stored(nodes.where("width > 1")
                       .groupBy("id", "digest", F.ceil(F.col("width") / 2).cast("int").alias("width"),
                                F.floor(F.col("pos") / 2).cast("int").alias("pos"))
                       .agg(F.max(F.when(first, F.col("name"))).alias("left"),
                            F.coalesce(F.max(F.when(~first, F.col("name"))), F.lit(-1)).alias("right"),
                            F.sum(F.when(first, F.col("copies"))).alias("copies")))
        names = _numbered(pairs.select("left", "right").distinct(), "left", "right")
        nodes = pairs.join(names, ["left", "right"]).select("id", "digest", "width", "pos", "name", "copies")
        found = found.union(nodes.where("width = 1")
                            .select("id", "digest", F.lit(depth).alias("depth"), "name", "copies"))
    return found.groupBy("id", "digest", "depth", "name").agg(F.sum("copies").alias("copies"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Each document with the copy of its text that stays.

    Returns ``(id, digest, keep_id, group_size, kept)``, one row for each id and
    text.  Texts are equal when they are identical after each run of white space
    is made one space; null counts as empty, and empty texts are copies of each
    other.  Of equal texts the smallest id stays, null ids last; ``group_size``
    counts rows.  An empty table gives an empty result.
    """
    names = stored(document_names(docs, id_col, text_col, block_chars))
    groups = names.groupBy("depth", "name").agg(F.min("id").alias("keep_id"), F.sum("copies").alias("group_size"))
    return (names.join(groups, ["depth", "name"])
            .select("id", "digest", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged."""
    return keep_rows(docs, exact_copies(docs, id_col, text_col).where("kept"), _digest(docs[text_col]), id_col)
