"""License notices in text: MinHash bands over overlapping windows, then exact containment.

Texts are read as words in lower case.  Overlapping windows of a text and the templates are
sketched with MinHash; a band holds one value, so a window that shares a share ``s`` of its shingles
with a template meets it in at least one of ``BANDS`` bands with probability 1 - (1 - s) ** BANDS: 0.99 for
a notice that fills an eighth of a window.  Long notices are retrieved by their parts.  Around each window retrieved,
the text is then compared exactly with all whole notices, and of those that match the same words the fullest counts.  Everything is expressed in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.llm.expressions import let
from tableferry.llm.storage import stored

# Usual short notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3", "either version 3 of the License, or (at your option) any later version"],
    "MIT": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
SHINGLE = 3
WINDOW = 24
BANDS = 36
PERCENT = 75


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: Column) -> Column:
    """Hashes of the runs of ``SHINGLE`` words, in order."""
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return let(hashed, lambda h: F.when(F.size(h) < SHINGLE, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(h) - SHINGLE), lambda k: F.xxhash64(*[F.get(h, k + i) for i in range(SHINGLE)]))))


def _bands(shingles: Column) -> Column:
    """The smallest value of each of ``BANDS`` hash functions over the shingles."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.array_min(F.transform(shingles, lambda x: F.xxhash64(x, band))))


def _fullest(around: Column, notices: Column, percent: int) -> Column:
    """The notices that ``around`` holds, without those whose words another license's notice accounts for better."""
    places = F.sequence(F.lit(0), F.size(around) - 1)
    matches = F.filter(F.transform(notices, lambda n: F.struct(
        n["license"].alias("license"), (F.size(F.array_intersect(around, n["template"])) / F.size(n["template"])).alias("containment"),
        F.filter(places, lambda k: F.array_contains(n["template"], F.get(around, k))).alias("places"))), lambda m: m["containment"] * 100 >= percent)

    def better(other: Column, m: Column) -> Column:
        return ((other["license"] != m["license"]) & (F.size(F.array_except(m["places"], other["places"])) == 0)
                & ((F.size(other["places"]) > F.size(m["places"])) | (other["containment"] > m["containment"])))

    return let(matches, lambda all_: F.filter(all_, lambda m: ~F.exists(all_, lambda other: better(other, m))))


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None, percent: int = PERCENT) -> DataFrame:
    """One row per document and license found: doc_id, license, containment, n_windows, first_word.

    A license is found where ``docs`` (doc_id, text) hold, in and around a window, at least ``percent`` of the
    shingles of one of its whole ``notices`` (each of ``SHINGLE`` words or more), unless another license's
    notice accounts for the same words and more.  ``containment`` is the largest share; ``first_word`` is where the first
    such window begins, in words from 0.  Whole texts are read.  Null and empty texts hold nothing;
    documents without a license have no row; rows with one doc_id are reported together.
    """
    spark = docs.sparkSession
    half = WINDOW // 2
    rows = [(name, k, text) for name, texts in sorted((notices or NOTICES).items()) for k, text in enumerate(texts)]
    whole = spark.createDataFrame(rows, "license string, notice int, text string").select("license", "notice", _words(F.col("text")).alias("w"))
    cut = F.transform(F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("w") - SHINGLE), F.lit(half - SHINGLE + 1)), lambda k: F.slice("w", k + 1, half))
    # A few short rows per notice; their number depends on the notices alone.
    templates = stored(whole.select("license", "notice", F.posexplode(cut).alias("part", "w")).select(
        "license", "notice", "part", F.array_distinct(_shingles(F.col("w"))).alias("template")).where("size(template) > 0"), "notices")
    full = whole.select("license", F.array_distinct(_shingles(F.col("w"))).alias("template")).where("size(template) > 0")
    full = full.agg(F.collect_list(F.struct("license", "template")).alias("notices"), F.max(F.size("template")).alias("longest"))
    known = sorted({h for r in templates.select("template").collect() for h in r.template})

    longest = full.first()["longest"]

    # Only a text that shares a shingle with a template can contain one.
    read = docs.select("doc_id", _shingles(_words(F.col("text"))).alias("shingles"))
    read = stored(read.where(F.exists("shingles", lambda x: x.isin(known))), "shingles")
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("shingles") - half), F.lit(half))
    windows = read.select("doc_id", F.explode(F.transform(starts, lambda k: F.struct(
        k.alias("start"), F.slice("shingles", k + 1, WINDOW).alias("window"),
        F.slice("shingles", F.greatest(F.lit(0), k - longest) + 1, WINDOW + 2 * longest).alias("around")))).alias("w")).select("doc_id", "w.*")
    windows = windows.where(F.exists("window", lambda x: x.isin(known)))
    sketched = windows.select("doc_id", "start", "window", "around", F.posexplode(_bands(F.col("window"))).alias("band", "value"))
    index = templates.select("license", "notice", "part", "template", F.posexplode(_bands(F.col("template"))).alias("band", "value"))
    shared = F.size(F.array_intersect("window", "template"))
    retrieved = (sketched.join(F.broadcast(index), ["band", "value"]).where(100 * shared >= percent * F.size("template"))
                 .select("doc_id", "start", "around").distinct())
    found = (retrieved.crossJoin(F.broadcast(full.select("notices")))
             .select("doc_id", "start", F.explode(_fullest(F.col("around"), F.col("notices"), percent)).alias("match"))
             .select("doc_id", "start", "match.license", "match.containment"))
    return (found.groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.countDistinct("start").alias("n_windows"),
                                                   F.min("start").alias("first_word")))
