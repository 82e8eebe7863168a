"""What the document operators share: words, row keys and stored intermediates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.session import work_dir

#: ASCII white space separates words; everything else belongs to a word.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def text_of(column: str | Column) -> Column:
    """The text as a string; null counts as empty."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit(""))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it inside loops over arrays."""
    return F.transform(F.array(value), use)[0]


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there.

    Later steps neither repeat the work nor depend on the executors that did it.
    """
    work_dir(df.sparkSession)
    return df.checkpoint()


def keep_rows(docs: DataFrame, keepers: DataFrame, digest: Column, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id and ``digest`` stand in ``keepers(id, digest)``.

    Rows repeated with the same id and digest stay once.  All columns of
    ``docs`` are carried as they are, whatever their names.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       docs[id_col].alias("id"), digest.alias("digest"))
    wanted = keepers.select(F.col("id").alias("keep_id"), F.col("digest").alias("keep_digest"))
    same = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("digest") == F.col("keep_digest"))
    return rows.join(wanted, same, "left_semi").dropDuplicates(["id", "digest"]).select("row.*")
