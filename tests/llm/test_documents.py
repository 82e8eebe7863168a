"""The document and vector operators against brute force, on small tables with odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from basketlens.llm import (boilerplate, exact_copies, licenses, mixing, near_copies, packing, passages, quality, tokens,
                            vector_search)

SCHEMA = "doc_id long, text string, source string, size string, digest int"
LONG = " ".join(f"word{i * 7919 % 997}" for i in range(3000))
PASSAGE = "this made-up passage is longer than fifty bytes and stands in several texts"
TEXTS = [None, "", " \n", "one", "one", "One two  three", "One two three", LONG, LONG + " end", LONG, PASSAGE,
         "before " + PASSAGE + " after", "x" * 120, "x" * 70, "é" * 60 + PASSAGE, "a\nshared line\nb", "c\n shared line",
         "<|endoftext|> a   b \t\n c<|endoftext|>", "Released under the MIT License.", LONG[:9000] + " Released under the MIT License. x"]


@pytest.fixture(scope="module")
def rows():
    """Odd rows: null and repeated ids, repeated rows, columns named like those the operators add."""
    made = [(i, t, [None, "a", "b", "c"][i % 4], "x", i) for i, t in enumerate(TEXTS)]
    return made + [made[7], (None, "no id", None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, rows, empty):
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups: dict[str, list] = {}
    for r in rows:
        groups.setdefault(norm(r[1]), []).append(r[0])
    for block in (16, 4096):
        found = exact_copies.exact_copies(docs, block_chars=block).collect()
        assert len(found) == len({(r[0], norm(r[1])) for r in rows})
        for f in found:
            own = next(g for t, g in groups.items() if hashlib.sha256(t.encode()).digest() == bytes(f["digest"]))
            assert (f["keep_id"], f["group_size"]) == (min((i for i in own if i is not None), default=None), len(own))
    kept = exact_copies.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_copies.exact_copies(empty).count() == exact_copies.drop_exact_copies(empty).count() == 0


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    h = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_near_copies(docs, rows, empty):
    found = near_copies.near_copies(docs).collect()
    assert len(found) == len(rows)
    prints = {f["fp"] % 2**64: f["root"] for f in found}
    assert set(prints) == {_fingerprint(r[1]) for r in rows}
    root = {p: p for p in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (a ^ b).bit_count() <= 3:
                root[a] = root[b] = min(root[a], root[b])
    assert all((prints[a] == prints[b]) == (root[a] == root[b]) for a, b in combinations(prints, 2))
    assert near_copies.drop_near_copies(docs).count() == len(set(prints.values()))
    assert near_copies.near_copies(empty).count() == 0


def test_close_links_connect_what_all_pairs_connect(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(-2**63, 2**63 - 1, 40)
    fps = {int(np.int64(c) ^ np.bitwise_or.reduce(np.int64(1) << rng.integers(0, 63, 2))) for c in centres for _ in range(12)}
    links = near_copies.close_links(spark.createDataFrame([(f,) for f in fps], "fp long")).collect()
    parent = {f: f for f in fps}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        assert ((a ^ b) % 2**64).bit_count() <= 3
        parent[top(a)] = top(b)
    assert all(top(a) == top(b) for a, b in combinations(fps, 2) if ((a ^ b) % 2**64).bit_count() <= 3)


def test_token_counts_and_packing(docs, rows, empty):
    path = tokens.tokenizer_path("word_bpe_49k.json")
    library = tokens.load(path)
    found = sorted((r["n_bytes"], r["n_tokens"]) for r in tokens.token_counts(docs, path).collect())
    assert found == sorted((len((r[1] or "").encode()), len(library.encode(r[1] or "", add_special_tokens=False))) for r in rows)
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    library = tokens.load(path)
    ids = {r[0]: np.array([*library.encode(r[1] or "", add_special_tokens=False).ids, 1], "<u4") for r in rows if r[0] is not None}
    packed = packing.pack(docs, path, size=256).toPandas()
    for p in packed[packed.id.notna()].itertuples():
        assert (p.doc_tokens, p.ids_crc32) == (len(ids[p.id]), zlib.crc32(ids[p.id][p.start:p.start + p.length].tobytes()))
    placed = packed.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 256
    assert packed.length.sum() == sum(len(library.encode(r[1] or "", add_special_tokens=False)) + 1 for r in rows)
    assert packing.pack(empty, path).count() == tokens.token_counts(empty, path).count() == 0


def test_fullest_sequence_is_the_best_possible():
    rng = np.random.default_rng(3)
    for _ in range(60):
        lengths = rng.integers(1, 40, 7).tolist()
        counts = {n: lengths.count(n) for n in lengths}
        chosen = packing.fullest(counts, 50)
        assert all(k <= counts[n] for n, k in chosen.items()) and max(lengths) in chosen
        rest = sorted(lengths)[:-1]
        sums = [max(lengths) + sum(c) for k in range(7) for c in combinations(rest, k)]
        assert packing.padding(sum(n * k for n, k in chosen.items()), 50) == min(packing.padding(s, 50) for s in sums if s <= 50)


def test_quality(spark, empty):
    good = [f"Some plain words make sentence {i}, and it goes on. Then comes another one." for i in range(300)]
    bad = [f"BUY!! NOW!! {i}!! BUY!! NOW!! BUY!! NOW!!" for i in range(300)]
    docs = spark.createDataFrame([*enumerate(good + bad), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 600, 2)] + [(1, None)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    scores = {r["id"]: r["score"] for r in quality.quality_scores(docs, model).collect()}
    assert all((scores[i] > 0.5) == (i < 300) for i in range(600)) and 0 <= scores[None] <= 1
    assert quality.keep_good(docs.where("doc_id IS NOT NULL"), model).count() == 300
    assert quality.keep_good(empty, quality.train(empty, labels)).count() == 0


def test_mixture(docs, rows, empty):
    plan = mixing.mix(docs).collect()
    assert len(plan) == len(rows) and all(r["taken"] <= 2 * r["size"] for r in plan)
    words = sum(len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows)
    assert sum(r["taken"] for r in plan) == pytest.approx(1.5 * words, abs=5)
    assert mixing.mixed_documents(docs).count() > 0
    single = docs.dropDuplicates()
    mixed = mixing.mixed_documents(single)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count("text"))).first()[0] == mixing.mix(single).agg(F.sum("taken")).first()[0]
    assert mixing.mix(empty).count() == mixing.mixed_documents(empty).count() == 0


def test_sequences_follow_the_mix(spark):
    made = [(i, f"{i} " + "some made-up words " * (40 + i * 7919 % 400), "ab"[i % 2], "x", i) for i in range(600)]
    options = {"weights": (1.0, 1.0), "slopes": (0.9, -0.9), "share": 1.0}
    mixed = mixing.mixed_documents(spark.createDataFrame(made, SCHEMA), position_col="position", **options)
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    packed = packing.pack_in_order(mixed.orderBy("doc_id"), path, stretch=16).toPandas()
    placed = packed.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= packing.SEQUENCE_TOKENS
    assert sorted(set(placed.sequence_id)) == list(range(placed.sequence_id.max() + 1))
    assert packed.length.sum() == packing.pack(mixed, path).agg(F.sum("length")).first()[0]
    # Source a (even ids) grows from 5 % to 95 % of the words over the run.
    quarter = placed.sequence_id * 4 // (placed.sequence_id.max() + 1)
    shares = [placed.length[(quarter == q) & (placed.id % 2 == 0)].sum() / placed.length[quarter == q].sum() for q in range(4)]
    assert shares == pytest.approx([0.16, 0.39, 0.61, 0.84], abs=0.08)


def test_packing_in_many_stretches(spark, empty):
    made = [(i, f"made up text {i} " * (i % 40), None if i % 9 == 0 else i / 500) for i in range(500)]
    table = spark.createDataFrame(made + made[:20], "doc_id long, text string, position double")
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    packed = packing.pack_in_order(table, path, size=64, stretch=2)
    assert "SinglePartition" not in packed._jdf.queryExecution().toString()
    found = packed.toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(set(found.sequence_id)) == list(range(found.sequence_id.max() + 1)) and found.sequence_id.max() > 400
    assert (found.groupby("sequence_id").length.cumsum() - found.length == found.offset).all()
    assert found.groupby("sequence_id").length.sum().max() <= 64
    assert found[found.start == 0].doc_tokens.sum() == found.length.sum() and (found.start == 0).sum() == 520
    assert packing.pack_in_order(empty.withColumn("position", F.lit(0.5)), path).count() == 0


def test_pipeline_packs_in_order_of_training(spark):
    made = [(i, f"{i} " + "some made-up words " * 900, "abc"[i % 3], "x", i) for i in range(60)]
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(made, SCHEMA), "")
    packed = corpus_pipeline.pack_sequences(spark, mixed.orderBy("doc_id"), "").where(f"length = {packing.SEQUENCE_TOKENS}")
    first = mixed.groupBy("doc_id").agg(F.min("position").alias("position"), F.count("*").alias("n")).where("n = 1")
    found = packed.join(first, "doc_id").orderBy("sequence_id").toPandas()
    assert len(found) > 10 and found.position.is_monotonic_increasing


def test_vector_search(spark):
    rng = np.random.default_rng(2)
    made = [(i, [float(x) for x in rng.integers(-3, 4, 4) / 4]) for i in range(400)]
    odd = [(400, None), (401, [1.0, None, 1.0, 1.0]), (402, [float("nan")] * 4), (None, [1.0] * 4), (403, [0.0] * 4), (404, [1.0])]
    table = (spark.createDataFrame(made + odd + made[:40], "vec_id long, embedding array<double>")
             .selectExpr("*", "'x' AS block", "'x' AS floor", "'x' AS id"))
    vectors = {i: np.floor(256 * np.array(v)).astype(int) for i, v in [*made, odd[4]]}
    for blocks in ({}, {"block_vectors": 60, "block_queries": 5}, {"block_vectors": 2}):
        found = vector_search.nearest(table, table.where("vec_id % 31 = 0"), **blocks).collect()
        for q in (i for i in vectors if i % 31 == 0):
            best = sorted((-int(vectors[i] @ vectors[q]), i) for i in vectors if i != q)[:5]
            assert [(-r["score"], r["id"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == best
    nothing = table.where("false")
    assert vector_search.nearest(nothing, nothing).count() == vector_search.nearest(table, nothing).count() == 0


def test_shared_lines(docs, rows, spark, empty):
    pages = spark.createDataFrame([(i, f"own {i}\n menu \n\nhalf {i % 3}", f"site{i}") for i in range(9)], "doc_id long, text string, source string")
    found = {r["id"]: r["text"] for r in boilerplate.drop_shared_lines(pages, most_sites=3).collect()}
    assert found == {i: f"own {i}\n\nhalf {i % 3}" for i in range(9)}
    assert boilerplate.drop_shared_lines(docs).count() == len(rows) and boilerplate.drop_shared_lines(empty).count() == 0


def test_licenses(docs, empty):
    found = licenses.license_matches(docs).collect()
    assert sorted((r["id"], r["license"]) for r in found) == [(18, "MIT"), (19, "MIT")]
    assert licenses.license_matches(empty).count() == 0


def test_short_notices_are_found_wherever_they_stand(spark):
    made = [(i, " ".join(f"w{i}x{k}" for k in range(i % 50)) + " Released under the MIT License. " + f"v{i} " * 9, None, None, i)
            for i in range(3000)]
    found = licenses.license_matches(spark.createDataFrame(made, SCHEMA))
    assert found.where("license = 'MIT' and containment = 1").count() == 3000


def test_full_license_texts(spark):
    texts = licenses.license_texts()
    names = sorted(texts)
    filler = " ".join(f"invented{i}" for i in range(517))

    def changed(text):  # every 30th word is another one, so about one shingle in eight differs
        return " ".join("other" if i % 30 == 7 else w for i, w in enumerate(text.split()))

    made = [(name, text.upper()) for name, text in texts.items()]
    made += [(name, f"{filler} {changed(text)} {filler}") for name, text in texts.items()]
    made += [("GFDL-1.2 GFDL-1.3", texts["GFDL-1.2"] + texts["GFDL-1.3"]), ("GPL-2.0 MIT", "SPDX-License-Identifier: MIT " + texts["GPL-2.0"]),
             ("", texts["Apache-2.0"][1500:6000]), ("LGPL-2.0", "GNU Lesser General Public License version 2.0"), ("", filler)]
    table = spark.createDataFrame([(i, text, None, None, None) for i, (_, text) in enumerate(made)], SCHEMA)
    found = licenses.license_matches(table).toPandas()
    assert [" ".join(sorted(found.license[found.id == i])) for i in range(len(made))] == [wanted for wanted, _ in made]
    assert found.full_text[found.id < 2 * len(names)].all() and (found.first_word[found.id < len(names)] == 0).all()


def test_licenses_in_their_usual_wordings(spark):
    gnu = ("This program is free software{}you can redistribute it and/or modify it under the terms of the GNU {} License as "
           "published by the Free Software Foundation{} version {} of the License, or (at your option) any later version.")
    texts = [
        ("GPL-3.0", gnu.format(": ", "General Public", ", either", 3)), ("GPL-2.0", gnu.format("; ", "General Public", "; either", 2)),
        ("LGPL-2.1", gnu.format("; ", "Lesser General Public", "; either", 2.1)),
        ("AGPL-3.0", gnu.format(": ", "Affero General Public", ", either", 3)),
        ("GPL-3.0", "This program is licensed under the GNU General Public License, version 3"),
        ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
        ("LGPL-2.1", "You may use it under the GNU Lesser General Public License (LGPL) version 2.1"),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
        ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
                "granted, provided that the above copyright notice and this permission notice appear in all copies."),
        ("CC-BY-4.0", "The text is available under CC BY 4.0."), ("CC0-1.0", "SPDX-License-Identifier: CC0-1.0"),
        ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("MIT", "// SPDX-License-Identifier: MIT"), ("Apache-2.0", "Distributed under the Apache 2.0 license.")]
    made = [(i, f"some words before {text} and more", None, None, i) for i, (_, text) in enumerate(texts)]
    found = licenses.license_matches(spark.createDataFrame(made, SCHEMA)).collect()
    assert sorted((r["id"], r["license"]) for r in found) == [(i, name) for i, (name, _) in enumerate(texts)]


def test_repeated_passages(docs, rows, empty):
    texts = [((2**63 if r[0] is None else r[0]), (r[1] or "").encode()) for r in rows]
    first: dict[bytes, int] = {}
    for i, t in texts:
        for p in range(len(t) - 49):
            first[t[p:p + 50]] = min(i, first.get(t[p:p + 50], i))
    wanted = []
    for i, t in texts:
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - 49):
            gone[p:p + 50] |= first[t[p:p + 50]] < i
        wanted.append((None if i == 2**63 else i, np.frombuffer(t, np.uint8)[~gone].tobytes(), int((np.diff(np.r_[0, gone]) == 1).sum())))
    found = [(r["id"], bytes(r["text"]), r["n_spans"]) for r in passages.drop_repeated_passages(docs).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)
    assert passages.drop_repeated_passages(empty).count() == 0


def test_passages_that_only_begin_alike_repeat_nothing():
    made = [b"same start " + bytes(range(65 + k, 115 + k)) for k in (0, 60)]
    assert all((x == k).all() for k, x in enumerate(passages.smallest_owners(made, np.array([0, 1]))))
    same = passages.smallest_owners([b"ab" * 30, b"x" + b"ab" * 30], np.array([4, 2]))
    assert all((x == 2).all() for x in same)
