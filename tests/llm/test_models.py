"""Whitening, the audit of filters and the language model against brute force, on small tables with odd rows.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketlens.llm import filter_audit, jobs, language_model, whitening
from basketlens.llm.elias_fano import EliasFano

NAN = float("nan")


def test_rising_sequences_are_read_and_searched():
    rng = np.random.default_rng(1)
    for high, size in ((2**64 - 1, 3000), (5000, 4000), (40, 400), (1, 1), (2**40, 1)):
        values = np.unique(rng.integers(0, high, size, dtype=np.uint64))
        values = np.r_[values[:100], values[100:] // np.uint64(2) + values[min(100, len(values) - 1)]] if high == 5000 else values
        values = np.unique(values)
        packed = EliasFano(values)
        assert (packed.get(np.arange(len(values))) == values).all()
        asked = np.r_[values, rng.integers(0, high, 500, dtype=np.uint64), np.uint64(2**64 - 1), np.uint64(0)]
        place = {int(v): i for i, v in enumerate(values)}
        assert packed.find(asked).tolist() == [place.get(int(v), -1) for v in asked]
    flat = EliasFano(np.array([0, 0, 3, 3, 3, 9]))
    assert flat.get(np.arange(6)).tolist() == [0, 0, 3, 3, 3, 9]
    assert EliasFano(np.empty(0, np.uint64)).find(np.array([1, 2])).tolist() == [-1, -1]


def test_whitening(spark):
    rng = np.random.default_rng(4)
    mixed = rng.normal(size=(2500, 6)) @ rng.normal(size=(6, 6)) + 3
    made = [(i, [float(x) for x in v], "x") for i, v in enumerate(mixed)]
    repeats = [made[7]] * 3 + [(None, made[8][1], "y")]
    odd = [(9000, None, "x"), (9001, [1.0, None] * 3, "x"), (9002, [NAN] * 6, "x"), (9003, [], "x"), (9004, [1.0], "x"),
           (9005, [float("inf")] + [0.0] * 5, "x"), (9006, [1e300] * 6, "x")]
    table = spark.createDataFrame(made + repeats + odd, "vec_id long, embedding array<double>, component string").repartition(5)
    found = whitening.whiten(table, components=4).toPandas()
    x = np.floor(64 * mixed).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = (fit * n - total) / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 4 * (len(made) + len(repeats)) and set(found.n) == {n} and found.identity_error.max() < 1e-9
    assert found.id.isna().sum() == 4
    found = found.dropna(subset="id").drop_duplicates(["id", "component"]).set_index("id").sort_index()
    assert found.deviation[found.component == 1].tolist() == ((n * x - total) ** 2).sum(axis=1).tolist()
    for component in range(1, 5):
        own = found[found.component == component]
        wanted = (x * n - total) / n @ axes[:, -component] / np.sqrt(variances[-component])
        assert np.allclose(own.whitened * np.sign(own.whitened.iloc[0] * wanted[0]), wanted, atol=1e-8)
        assert own.explained.iloc[0] == pytest.approx(variances[-component] / variances.sum())


def test_whitening_without_variance_gives_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(i, [1.0, 2.0]) for i in range(4)], schema)).count() == 0
    flat = whitening.whiten(spark.createDataFrame([(i, [i / 7, 2.0]) for i in range(9)], schema)).collect()
    assert {r["component"] for r in flat} == {1} and len(flat) == 9


PLAIN = " ".join(f"word{i}" for i in range(250))
TEXTS = [PLAIN, PLAIN, PLAIN + " #", "few words", "", None, "A" * 40 + " " + PLAIN, "same " * 300, "same\t" * 300 + "& B", PLAIN,
         " \n", "SAME " * 300, PLAIN + " é" * 9, "x" * 200_000]


def _failed(text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}
    return {f for f, failed in tests.items() if failed}


def test_filter_audit(spark):
    made = [(i, t, [None, "", "en", "de"][i % 4], i) for i, t in enumerate(TEXTS)] + [(None, "few words", "en", 0), (3, "few words", "de", 0)]
    marks = [(i, i % 2, int(i % 3 == 0)) for i in range(12)] + [(2, 1, 0), (4, None, None), (None, 1, 1)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string, n int").repartition(3)
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in filter_audit.audit(docs, labels).collect()}
    good = {i for i, q, _ in marks if q == 1 and i is not None}
    toxic = {i for i, _, t in marks if t == 1 and i is not None}
    first: dict[str, int] = {}
    for i, t, *_ in made:
        first[t or ""] = min(first.get(t or "", 2**63), 2**63 if i is None else i)
    judged = [(lang or "", i, _failed(t or "") | ({"E"} if first[t or ""] < (2**63 if i is None else i) else set())) for i, t, lang, _ in made]
    wanted, totals = {}, Counter()
    for part in {p for p, *_ in judged}:
        for order in permutations("ABCDE"):
            left = [(i, f) for p, i, f in judged if p == part]
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                failing = [f for p, _, f in judged if p == part and name in f]
                totals[part, name] += len(gone)
                wanted[part, "".join(order), step] = (len(left), len(gone), len(failing) - len(gone), sum(f == {name} for f in failing),
                                                      sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
    assert found == {k: (*v, totals[k[0], k[1][k[2] - 1]]) for k, v in wanted.items()}
    assert filter_audit.audit(docs.limit(0), labels).count() == 0
    assert filter_audit.audit(docs, labels.limit(0)).agg(F.sum("good_lost"), F.sum("toxic_lost")).first() == (0, 0)


def _trigram_scores(texts: list[str], training: list[bool]):
    """The model's definition, word by word."""
    split = [["<end>", *re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)), "<end>"] for t in texts]
    learnt = [w for w, use in zip(split, training) if use]
    one = Counter(x for w in learnt for x in w[1:])
    two = Counter(x for w in learnt for x in zip(w, w[1:]))
    three = Counter(x for w in learnt for x in zip(w, w[1:], w[2:]))
    total, vocabulary = sum(one.values()), len(one)
    a, b = language_model.PRIORS

    def probability(w, i):
        p = (one[w[i]] + 1) / (total + vocabulary + 1)
        p = (two[w[i - 1], w[i]] + a * p) / (one[w[i - 1]] + a)
        return (three[tuple(w[i - 2:i + 1])] + b * p) / (two[w[i - 2], w[i - 1]] + b) if i > 1 else p

    return total, [(len(w) - 1, sum(one[x] > 0 for x in w[1:]), sum(log10((one[x] + 1) / (total + vocabulary + 1)) for x in w[1:]),
                    sum(log10(probability(w, i)) for i in range(1, len(w)))) for w in split]


@pytest.mark.parametrize("size", [2000, 10**8])
def test_language_model(spark, size):
    rng = np.random.default_rng(8)
    words = [f"W{i}" for i in range(60)] + ["the", "of"] * 9
    texts = [" ".join(rng.choice(words, rng.integers(1, 60))) for _ in range(300)]
    texts += ["", None, " \x0b\n", "never seen", "the of the of\x1cthe", texts[5], texts[5], "w1 " * 5000]
    made = [(i, t, i % 7 != 2, "x") for i, t in enumerate(texts)] + [(None, "the of", None, "y")]
    docs = spark.createDataFrame(made, "id long, text string, training boolean, score string").repartition(4)
    found = language_model.text_scores(docs, docs["training"], id_col="id", block_bytes=size, slice_bytes=size).collect()
    total, wanted = _trigram_scores([t or "" for _, t, *_ in made], [bool(t) for *_, t, _ in made])
    assert len(found) == len(made)
    for row in found:
        tokens, known, base, score = wanted[-1 if row["id"] is None else row["id"]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (tokens, known, total)
        assert row["base_score"] == pytest.approx(base) and abs(row["score"] - score) <= tokens * 1.5 / language_model.STEPS + 1e-9
    assert language_model.text_scores(docs.limit(0), docs["training"], id_col="id").count() == 0


def test_the_first_question_of_a_block_is_small_and_has_no_triples():
    rng = np.random.default_rng(3)
    texts = pa.array([" ".join(f"w{i}" for i in rng.zipf(1.3, 200) % 5000) for _ in range(300)], pa.large_string())
    grams = language_model.Grams.of(texts, longest=2)
    whole = language_model.Grams.of(texts)
    assert len(grams.keys) == 2 and all((a == b).all() for a, b in zip(grams.keys, whole.keys))
    counts, keys = np.concatenate(grams.counts(np.ones(300, bool))), np.concatenate(grams.keys)
    asked = language_model._question(0, keys, counts, 1)
    assert len(asked["counts"][0].as_py()) < len(counts) / 2  # of eight bytes each, most of them small
    found, same = language_model._asked(asked)
    assert (found[0] == np.sort(keys)).all() and (same == counts[np.argsort(keys)]).all()


def test_language_model_with_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = language_model.text_scores(docs, F.lit(False)).collect()
    assert [(r["n_known"], r["train_tokens"], r["score"]) for r in found] == [(0, 0, 0.0)] * 2


def test_scores_of_held_out_documents_beat_single_words(spark, tiny):
    found = jobs.language_model_scores(spark, tiny).where("held_out").agg(F.avg("score"), F.avg("base_score"), F.count("*")).first()
    assert found[0] > found[1] and found[2] > 10
