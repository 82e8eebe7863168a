"""Finding licenses in documents: their full texts and short notices that name them.

A text is read in runs of four words (shingles).

Full texts are found by MinHash.  Documents and license texts are cut into
overlapping windows of 128 shingles, which start at every 32nd.  Each band of a
window is the smallest of its shingles' hashes under one hash function; a
license whose text shares a band with the document is a candidate.  Two windows
begin at most 16 shingles apart, so an unchanged window has a similarity of at least
0.77 to one of the license's and shares one of six bands with a probability over
99.98 %; with a fifth of the shingles changed it is still about 98 % for each
window.  The share of the license's shingles that the document contains then
decides.

Notices are a few words long, too short for windows.  One lookup for each shingle
of a document finds every notice that it has a part of.

All of it happens inside the row of a document, so no text is shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.texts import once, text_of

SHINGLE_WORDS = 4
CONTAINMENT = 0.8
#: Shingles from one window to the next, steps in a window, and hash functions.
STEP, WINDOW_STEPS, BANDS = 32, 4, 6


def _gnu(name: str, short: str, version: str) -> list[str]:
    """Wordings for one version of a GNU license."""
    major = version.removesuffix(".0")
    full = f"GNU {name}" if short == "GPL" else name  # five shingles would let a notice pass with another version
    return [f"{full} version {major}", f"{full} v{major}", f"License ({short}) version {major}",
            f"version {major} of the GNU {name.removesuffix(' License')}",
            f"GNU {name} as ... either version {major} of", f"GNU {name} as ... Foundation, version {major} of",
            f"under the {short}v{major} license", f"licensed under the {short}v{major}", f"released under the {short}v{major}",
            f"under the {short} v{major}", f"under the {short} version {major}", f"under the {short}-{version}",
            f"SPDX-License-Identifier: {short}-{version}"]


def _creative_commons(code: str, name: str, version: str) -> list[str]:
    """Wordings for one version of a Creative Commons license."""
    return [f"CC {code} {version}", f"Creative Commons {name} {version}", f"org/licenses/{code}/{version}"]


#: Wordings that stand for a license, by its SPDX identifier where it has one.  "..." stands for any words between two
#: parts.  Where a version tells licenses apart, a wording has four shingles at most, so that all of them must be there.
TEMPLATES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license", "Apache-2.0 license",
                   "org/licenses/LICENSE-2.0", "SPDX-License-Identifier: Apache-2.0"],
    "MIT": ["under the MIT License", "under an MIT license", "terms of the MIT License", "The MIT License (MIT)",
            "SPDX-License-Identifier: MIT"],
    "MIT (permission notice)": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                                "software and associated documentation files (the \"Software\"), to deal in the Software "
                                "without restriction"],
    "ISC": ["under the ISC license", "terms of the ISC license", "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "BSD": ["under the BSD license", "under a BSD-style license",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-clause BSD license", "under the Simplified BSD license",
                     "SPDX-License-Identifier: BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-clause BSD license", "SPDX-License-Identifier: BSD-3-Clause",
                     "nor the names of its contributors may be used to endorse or promote products derived from this "
                     "software without specific prior written permission"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0",
                "SPDX-License-Identifier: MPL-2.0"],
    "EPL-2.0": ["Eclipse Public License v. 2.0", "Eclipse Public License v2.0", "Eclipse Public License, version 2.0",
                "Eclipse Public License 2.0", "SPDX-License-Identifier: EPL-2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0", "SPDX-License-Identifier: BSL-1.0"],
    "Unlicense": ["free and unencumbered software released into the public domain", "SPDX-License-Identifier: Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal", "under CC0 1.0", "under the CC0 1.0", "org/publicdomain/zero/1.0",
                "SPDX-License-Identifier: CC0-1.0"],
    "LGPL-2.0": ["GNU Library General Public License version 2", "Lesser General Public License version 2.0",
                 "SPDX-License-Identifier: LGPL-2.0",
                 "GNU Library General Public License as ... either version 2 of"],
    **{f"{short}-{version}": _gnu(name, short, version) for name, short, version in [
        ("General Public License", "GPL", "2.0"), ("General Public License", "GPL", "3.0"),
        ("Lesser General Public License", "LGPL", "2.1"),
        ("Lesser General Public License", "LGPL", "3.0"), ("Affero General Public License", "AGPL", "3.0")]},
    **{f"CC-{code}-{version}": _creative_commons(code, name, version) for version in ("2.0", "2.5", "3.0", "4.0")
       for code, name in [
           ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
           ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
           ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]},
}


def shingles(text: Column) -> Column:
    """Runs of four lower-cased words (letters and digits); a shorter text makes one run, an empty one none."""
    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1)))
        return F.when(F.size(words) == 0, F.array().cast("array<string>")).otherwise(
            F.transform(starts, lambda i: F.array_join(F.slice(words, i, SHINGLE_WORDS), " ")))

    return once(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""), runs)


def license_texts() -> dict[str, str]:
    """The full texts that come with this package, by SPDX identifier."""
    folder = files("basketlens.llm").joinpath("license_texts")
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(folder.iterdir(), key=lambda f: f.name)
            if f.name.endswith(".txt")}


def bands(hashes: Column) -> Column:
    """The MinHash bands of all windows of a text, from its shingles' hashes; at least one shingle is needed."""
    def smallest(items: Column, value: Callable[[Column, int], Column]) -> Column:
        def one(band: int) -> Column:
            return F.array_min(F.transform(items, lambda item: value(item, band)))
        return F.array(*[one(band) for band in range(BANDS)])

    starts = F.sequence(F.lit(0), F.floor((F.size(hashes) - 1) / STEP).cast("int"))
    steps = F.transform(starts, lambda i: once(F.slice(hashes, i * STEP + 1, STEP), lambda step: smallest(
        step, lambda h, band: F.xxhash64(h, F.lit(band)))))

    def windows(steps: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(steps) - WINDOW_STEPS + 1, F.lit(1)))
        return F.flatten(F.transform(starts, lambda i: once(F.slice(steps, i, WINDOW_STEPS), lambda own: smallest(
            own, lambda minima, band: minima[band]))))

    return once(steps, windows)


def _full_texts(spark: SparkSession, texts: Mapping[str, str], containment: float) -> Callable[[Column], Column]:
    """A function from a document's shingles to the licenses whose text it contains, with their shingles' hashes."""
    kind = "array<struct<license:string,containment:double,first_word:int,runs:array<bigint>>>"
    if not texts:
        return lambda runs: F.array().cast(kind)
    hashed = F.transform(shingles(F.col("text")), lambda r: F.xxhash64(r))
    known = [r.asDict() for r in spark.createDataFrame(list(texts.items()), "license string, text string").select(
        "license", hashed.alias("hashes")).select("license", F.array_distinct("hashes").alias("runs"),
                                                  F.array_distinct(bands(F.col("hashes"))).alias("bands")).collect()]
    # A constant of some hundred kilobytes; as JSON it is one value of the plan, not one for each hash.
    table = F.from_json(F.lit(json.dumps(known)), "array<struct<license:string,runs:array<bigint>,bands:array<bigint>>>")
    every, shortest = sorted({b for t in known for b in t["bands"]}), min(len(t["runs"]) for t in known)

    def share(hashes: Column, t: Column) -> Column:
        return once(F.array_intersect(hashes, t["runs"]), lambda both: F.struct(
            t["license"].alias("license"), (F.size(both) / F.size(t["runs"])).alias("containment"),
            (F.array_position(hashes, F.get(both, F.lit(0))) - 1).cast("int").alias("first_word"), t["runs"].alias("runs")))

    def apart(hashes: Column, matches: Column) -> Column:
        rank = lambda m: F.struct(m["containment"], F.size(m["runs"]), m["license"])
        lacks = lambda own: (F.size(own) == 0) | (F.size(F.array_intersect(own, hashes)) < containment * F.size(own))
        return F.filter(matches, lambda m: ~F.exists(matches, lambda o: (rank(o) > rank(m)) & once(
            F.array_except(m["runs"], o["runs"]), lacks)))

    def search(hashes: Column) -> Column:
        return once(F.filter(bands(hashes), lambda b: b.isin(every)), lambda met: F.when(F.size(met) > 0, once(F.filter(
            F.transform(F.filter(table, lambda t: F.arrays_overlap(t["bands"], met)), lambda t: share(hashes, t)),
            lambda m: m["containment"] >= containment), lambda matches: apart(hashes, matches))))

    # A text with too few shingles for the shortest license can't contain one.
    return lambda runs: F.coalesce(F.when(F.size(runs) >= containment * shortest, once(
        F.transform(runs, lambda r: F.xxhash64(r)), search)), F.array().cast(kind))


def license_matches(docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES,
                    texts: Mapping[str, str] | None = None, containment: float = CONTAINMENT,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licenses in documents: ``(id, license, containment, first_word, full_text)``.

    One row for each document and license with its full text or a notice of which at least
    the share ``containment`` of the shingles stands in the document; ``first_word`` is the
    number (from 0) of the word where the first of them begins.

    ``texts`` are full texts by license, by default those of this package.  Of similar ones,
    such as two versions, the one with the largest share counts; another one counts beside it
    only if the document also contains what sets it apart.  A notice that stands in the
    text of a license found is part of that text and not reported.  Of a license's notices the
    one with the largest share counts, then the earliest.

    Null and empty texts have no licenses, repeated rows are repeated, and an empty table
    gives an empty result.
    """
    full_texts = _full_texts(docs.sparkSession, license_texts() if texts is None else texts, containment)
    wordings = [(name, text.split("...")) for name, notices in templates.items() for text in notices]
    # A few hundred short notices: their shingles fit into the plan.
    known = (docs.sparkSession.createDataFrame(wordings, "license string, parts array<string>")
             .select("license", F.array_distinct(F.flatten(F.transform("parts", shingles))).alias("runs")).collect())
    table = F.array(*[F.struct(F.lit(t["license"]).alias("license"), F.lit(t["runs"]).alias("runs"),
                               F.lit(k).alias("number")) for k, t in enumerate(known)])
    every = sorted({run for t in known for run in t["runs"]})

    def share(runs: Column, met: Column, t: Column) -> Column:
        return once(F.array_intersect(t["runs"], met), lambda both: F.struct(
            t["license"].alias("license"), (F.size(both) / F.size(t["runs"])).alias("containment"),
            (F.array_min(F.transform(both, lambda s: F.array_position(runs, s))) - 1).cast("int").alias("first_word"),
            t["number"].alias("number")))

    def best(found: Column) -> Column:
        rank = lambda m: F.struct(-m["containment"], m["first_word"], m["number"])
        return F.filter(found, lambda m: ~F.exists(found, lambda o: (o["license"] == m["license"]) & (rank(o) < rank(m))))

    def notices(runs: Column, full: Column) -> Column:
        apart = lambda r: ~F.exists(full, lambda t: F.array_contains(t["runs"], F.xxhash64(r)))
        return once(F.filter(runs, lambda r: r.isin(every) & apart(r)), lambda met: once(F.filter(F.transform(
            F.filter(table, lambda t: F.arrays_overlap(t["runs"], met)), lambda t: share(runs, met, t)),
            lambda m: (m["containment"] >= containment) & ~F.exists(full, lambda t: t["license"] == m["license"])), best))

    def found(runs: Column) -> Column:
        result = lambda matches, full_text: F.transform(matches, lambda m: F.struct(
            m["license"].alias("license"), m["containment"].alias("containment"), m["first_word"].alias("first_word"),
            F.lit(full_text).alias("full_text")))
        return once(full_texts(runs), lambda full: F.concat(result(full, True), result(notices(runs, full), False)))

    return (docs.select(docs[id_col].alias("id"), F.explode(once(shingles(text_of(docs[text_col])), found)).alias("m"))
            .select("id", "m.license", "m.containment", "m.first_word", "m.full_text"))
