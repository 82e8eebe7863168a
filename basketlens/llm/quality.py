"""Document quality from a generalised additive model with pairwise interactions.

A document's score is the logistic of a sum: one looked-up value for each
feature, and one for each of a few pairs of features.  The tables are learnt
by cyclic boosting: rounds of very small trees, each over one feature (later
over one pair) and each correcting what the sum still gets wrong.  Scoring
bins the features and adds up table entries, for a whole batch at once.

The features describe the form of a text (length, word lengths, letter cases,
symbols, repetition), never its language, source or id.  The model is fitted on
a bounded sample of labelled documents; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.texts import text_of

SAMPLE_ROWS = 20_000
THRESHOLD = 0.3

FEATURES = ("log_words", "word_length", "longest_word", "upper", "digits", "symbols", "commas_stops",
            "words_a_line", "distinct_words", "repeated_words", "short_words", "distinct_lines", "non_ascii")
_SYMBOLS = np.frombuffer(b"!\"#$%&*+/<=>@[\\]^_`{|}~", np.uint8)


def features(text: bytes) -> tuple[float, ...]:
    """The values of ``FEATURES`` for a UTF-8 text; all zero without words."""
    words = text.split()
    if not words:
        return (0.0,) * len(FEATURES)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [x for x in text.split(b"\n") if x.strip()]
    n, letters = len(words), max(1, counts[65:91].sum() + counts[97:123].sum())
    solid = lengths.sum()
    return (np.log1p(n), solid / n, np.log1p(lengths.max()), counts[65:91].sum() / letters, counts[48:58].sum() / solid,
            counts[_SYMBOLS].sum() / solid, (counts[44] + counts[46]) / n, np.log1p(n / len(lines)),
            len(set(words)) / n, sum(map(eq, words, words[1:])) / n, (lengths < 4).mean(),
            len(set(lines)) / len(lines), counts[128:].sum() / solid)


def _best_cut(grad: np.ndarray, hess: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins in two."""
    g, h = grad.cumsum()[:-1], hess.cumsum()[:-1]
    if not len(g):
        return 0.0, 0
    whole_g, whole_h = grad.sum(), hess.sum()
    gain = g**2 / (h + 1) + (whole_g - g) ** 2 / (whole_h - h + 1) - whole_g**2 / (whole_h + 1)
    return float(gain.max()), int(gain.argmax()) + 1


def _tree(grad: np.ndarray, hess: np.ndarray, depth: int) -> np.ndarray:
    """The values that a tree of ``depth`` cuts gives to each bin of a table with one or two axes."""
    cuts = [(*_best_cut(grad.sum(other), hess.sum(other)), axis)
            for axis, other in enumerate([()] if grad.ndim == 1 else [(1,), (0,)])]
    gain, at, axis = max(cuts)
    if not depth or gain <= 1e-9:
        return np.full(grad.shape, grad.sum() / (hess.sum() + 1))
    halves = zip(np.split(grad, [at], axis), np.split(hess, [at], axis))
    return np.concatenate([_tree(g, h, depth - 1) for g, h in halves], axis)


@dataclass
class AdditiveModel:
    """Lookup tables over binned features: one for each feature, one for each chosen pair."""

    start: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[tuple[tuple[int, ...], np.ndarray]] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(self.edges)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total, bins = np.full(len(x), self.start), self.bins(x)
        for axes, table in self.tables:
            total += table[tuple(bins[a] for a in axes)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 200, pairs: int = 6, rate: float = 0.15,
        max_bins: int = 32) -> AdditiveModel:
    """Fit the tables to rows of features ``x`` with labels ``y`` (0 or 1).

    Without rows the model gives 0.5; with one kind of label it gives nearly that label.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if not len(y) or y.min() == y.max():
        return model
    model.edges = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, max_bins + 1)[1:-1])) for k in range(x.shape[1])]
    bins, shape = model.bins(x), [len(e) + 1 for e in model.edges]
    total = np.full(len(y), model.start)

    def sums(axes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        p, size = 1 / (1 + np.exp(-total)), tuple(shape[a] for a in axes)
        cell = np.ravel_multi_index([bins[a] for a in axes], size)
        count = lambda w: np.bincount(cell, w, int(np.prod(size))).reshape(size)
        return cell, count(y - p), count(p * (1 - p))

    def boost(terms: list[tuple[int, ...]]) -> None:
        tables = [np.zeros([shape[a] for a in axes]) for axes in terms]
        for _ in range(rounds):
            for axes, table in zip(terms, tables):
                cell, grad, hess = sums(axes)
                step = rate * _tree(grad, hess, 2)
                table += step
                total[:] += step.ravel()[cell]
        model.tables += zip(terms, tables)

    def gain(axes: tuple[int, ...]) -> float:
        _, grad, hess = sums(axes)
        return float((grad * _tree(grad, hess, 2)).sum())

    boost([(k,) for k in range(x.shape[1])])
    boost(sorted(combinations(range(x.shape[1]), 2), key=gain, reverse=True)[:pairs])
    return model


def _feature_rows(texts: pa.Array) -> np.ndarray:
    return np.array([features(t.as_py()) for t in texts], np.float64).reshape(-1, len(FEATURES))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "quality") -> AdditiveModel:
    """Fit the model on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    Rows of ``labels`` without a label, and ids without a document, are left out.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _feature_rows(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float64())), batch.column("label")],
                                             ["x", "label"])

    chosen = (labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label"))
              .where("id IS NOT NULL AND label IN (0, 1)").orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows))
    texts = docs.select(docs[id_col].alias("id"), text_of(docs[text_col]).cast("binary").alias("text"))
    # At most sample_rows small rows are broadcast and collected.
    rows = (texts.join(F.broadcast(chosen), "id").select("text", "label")
            .mapInArrow(scan, "x array<double>, label int").toPandas())
    x = np.array(list(rows["x"]), np.float64).reshape(-1, len(FEATURES))
    order = np.lexsort([*x.T, rows["label"]])  # the order of rows must not change the sums
    return fit(x[order], rows["label"].to_numpy(np.float64)[order])


def quality_scores(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for each row, in 0 to 1: the probability that its quality label is 1.

    Null texts count as empty; empty texts get the score of a text without words.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(_feature_rows(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score)], ["id", "score"])

    rows = docs.select(docs[id_col].alias("id"), text_of(docs[text_col]).cast("binary").alias("text"))
    return rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with a score of at least ``threshold``, all columns unchanged."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col).cast(pa.binary()).fill_null(b"")
            yield batch.filter(pa.array(model.score(_feature_rows(texts)) >= threshold))

    return docs.mapInArrow(scan, docs.schema)
