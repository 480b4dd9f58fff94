"""Licences of files, by TF-IDF similarity to licence texts, headers and notices and by directory.

Each line of a text is compared with licence notices by the cosine of their sparse TF-IDF
vectors. Full licence texts, file headers and notices are also compared with passages of their own
length, wherever these lie in the file. An SPDX line names the licence and goes before both; a
text or header goes before a notice, since several licences share sentences. A file without a
licence of its own takes that of the licence file (LICENSE, COPYING or NOTICE, with any ending) in
its nearest directory upwards.

Only lines that can reach the cosine are turned into vectors: if the words a line shares with a
notice leave out the notice's heaviest words, the others may be too light together, so a line
must hold one of these heaviest words. Likewise only files are cut into passages whose words
cover enough of a text's vector. This loses no match.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from math import log, sqrt
from pathlib import Path

from pyspark.sql import Column, DataFrame, functions as F

from tagflow.llm.tables import stored

#: Notices that name a licence, with the licence's SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without "
                     "modification, are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, "
                "v. 2.0."),
]
_GNU = ("This {0} is free software; you can redistribute it and/or modify it under the terms of the "
        "GNU {1}General Public License as published by the Free Software Foundation; either "
        "version {2} of the License, or (at your option) any later version.")
#: File headers, and full texts by the name of their file.
TEXTS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
                   "this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-2.0", _GNU.format("program", "", "2")),
    ("GPL-3.0", _GNU.format("program", "", "3")),
    ("LGPL-2.1", _GNU.format("library", "Lesser ", "2.1")),
    ("LGPL-3.0", _GNU.format("library", "Lesser ", "3")),
    ("AGPL-3.0", _GNU.format("program", "Affero ", "3")),
] + [(p.stem, p.read_text()) for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]
SPDX = (r"SPDX-License-Identifier:[ \t]*([(]*[A-Za-z0-9][A-Za-z0-9.+-]*[)]*"
        r"(?:[ \t]+(?:AND|OR|WITH)[ \t]+[(]*[A-Za-z0-9][A-Za-z0-9.+-]*[)]*)*)")
MIN_COSINE = 0.7
#: Squared weight of a notice's lightest words, which a file is taken to hold when it is judged.
LIGHT = 0.1
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)([.][^/]*)?$"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _word_list(words: list[str]) -> Column:
    return F.split(F.lit(" ".join(words)), " ")


def word_weights(files: DataFrame, notices: list[tuple[str, str]]) -> tuple[dict, float]:
    """Inverse document frequency of the notices' words, and that of any word no file has."""
    terms = sorted({w for _, text in notices for w in re.findall("[a-z0-9]+", text.lower())})
    known = files.select(F.explode(F.array_intersect(_words(F.col("text")), _word_list(terms)))
                         .alias("word"))
    n, count = files.count(), dict(map(tuple, known.groupBy("word").count().collect()))
    return {w: log((n + 1) / (count.get(w, 0) + 1)) + 1 for w in terms}, log(n + 1) + 1


def notice_vectors(notices: list[tuple[str, str]], weights: dict) -> list[tuple]:
    """(licence, notice number, word, weight) with each notice's vector of length one."""
    rows = []
    for number, (name, text) in enumerate(notices):
        vector = {w: n * weights[w] for w, n in
                  Counter(re.findall("[a-z0-9]+", text.lower())).items()}
        length = sqrt(sum(x * x for x in vector.values()))
        rows += [(name, number, w, x / length) for w, x in vector.items()]
    return rows


def needed_words(vectors: list[tuple], min_cosine: float) -> list[str]:
    """Words of which a line must hold one to come within min_cosine of a notice."""
    needed = set()
    for number in {v[1] for v in vectors}:
        rest = 0.0
        for _, _, word, weight in sorted((v for v in vectors if v[1] == number),
                                         key=lambda v: v[3]):
            rest += weight * weight
            if rest >= min_cosine * min_cosine * (1 - 1e-9):
                needed.add(word)
    return sorted(needed)


def _similar(units: DataFrame, vectors: list[tuple], weights: dict, unknown: float,
             min_cosine: float) -> DataFrame:
    """(path, number, license, score) of the units (path, unit, words) within min_cosine.

    A unit is compared with all notices, or with that of its column `number`, if it has one.
    """
    spark = units.sparkSession
    keys = [c for c in units.columns if c != "words"]
    notice = spark.createDataFrame(vectors, "license string, number int, word string, part double")
    idf = spark.createDataFrame(list(weights.items()), "word string, idf double")
    words = (units.select(*keys, F.explode("words").alias("word"))
             .groupBy(*keys, "word").agg(F.count("*").alias("n"))
             .join(F.broadcast(idf), "word", "left")
             .withColumn("weight", F.col("n") * F.coalesce("idf", F.lit(unknown))))
    words = stored(words.select(*keys, "word", "weight"), "licence-words")
    length = words.groupBy(*keys).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    dots = (words.join(F.broadcast(notice), ["word"] + [k for k in keys if k == "number"])
            .groupBy("path", "unit", "number", "license")
            .agg(F.sum(F.col("weight") * F.col("part")).alias("dot")))
    return (dots.join(length, keys).withColumn("score", F.col("dot") / F.col("length"))
            .filter(F.col("score") >= min_cosine).select("path", "number", "license", "score"))


def notice_shapes(vectors: list[tuple], notices: list[tuple[str, str]]) -> list[dict]:
    """Each notice's length in words, its heaviest words and the squared weight of the others."""
    shapes = []
    for number, (_, text) in enumerate(notices):
        squares = sorted(((x * x, w) for _, n, w, x in vectors if n == number), reverse=True)
        rest, heavy = 1.0, []
        for square, word in squares:
            if rest <= LIGHT:
                break
            heavy.append({"word": word, "square": square})
            rest -= square
        shapes.append({"number": number, "size": len(re.findall("[a-z0-9]+", text.lower())),
                       "rest": max(rest, 0.0), "heavy": heavy})
    return shapes


def _may_hold(words: Column, shape: Column, min_cosine: float) -> Column:
    """Whether the words cover enough of a notice's vector, had they all of its light words."""
    def covered(held: Column) -> Column:
        return F.aggregate(shape["heavy"], shape["rest"], lambda total, heavy: total + F.when(
            F.array_contains(held, heavy["word"]), heavy["square"]).otherwise(0.0))
    # The words are bound to a variable, so that they are worked out once and not for each word.
    return F.transform(F.array(words), covered)[0] >= min_cosine * min_cosine * (1 - 1e-9)


def _passages(files: DataFrame, vectors: list[tuple], notices: list[tuple[str, str]],
              min_cosine: float) -> DataFrame:
    """(path, unit, number, words): passages of each notice's length that may be that notice.

    All of it is decided within a file's row, so no text is shuffled.
    """
    shapes = notice_shapes(vectors, notices)
    heavy = _word_list(sorted({h["word"] for shape in shapes for h in shape["heavy"]}))
    listed = F.from_json(F.lit(json.dumps(shapes)), "array<struct<number int, size int, "
                         "rest double, heavy array<struct<word string, square double>>>>")
    size = F.col("shape.size")
    last = F.greatest(F.size("all") - size, F.lit(0))
    starts = F.array_union(F.sequence(F.lit(0), last, F.greatest(F.floor(size / 8), F.lit(1))
                                      .cast("int")), F.array(last))

    def passage(start: Column) -> Column:
        return F.slice("all", start + 1, size)

    found = F.filter(starts, lambda at: _may_hold(passage(at), F.col("shape"), min_cosine))
    # A plain explode would also be planned as a filter on the array's size: all the work twice.
    return (files.select("path", _words(F.col("text")).alias("all"))
            .select("path", "all", F.array_intersect("all", heavy).alias("held"))
            .select("path", "all", F.explode_outer(F.filter(
                listed, lambda shape: _may_hold(F.col("held"), shape, min_cosine))).alias("shape"))
            .filter(F.col("shape").isNotNull())
            .select("path", "all", "shape", F.explode_outer(found).alias("unit"))
            .filter(F.col("unit").isNotNull())
            .select("path", "unit", "shape.number", passage(F.col("unit")).alias("words")))


def own_licenses(files: DataFrame, notices: list[tuple[str, str]] = NOTICES,
                 min_cosine: float = MIN_COSINE,
                 texts: list[tuple[str, str]] = TEXTS) -> DataFrame:
    """(path, license, score): the licence that each file names or holds itself."""
    every = notices + texts
    weights, unknown = word_weights(files, every)
    vectors = notice_vectors(every, weights)
    short = [v for v in vectors if v[1] < len(notices)]
    lines = (files.select("path", F.posexplode(F.split("text", "\n")).alias("unit", "line_text"))
             .select("path", "unit", _words(F.col("line_text")).alias("words"))
             .filter(F.arrays_overlap("words", F.lit(needed_words(short, min_cosine)))))
    passages = _passages(files, vectors, every, min_cosine)
    similar = _similar(passages, vectors, weights, unknown, min_cosine).unionByName(
        _similar(lines, short, weights, unknown, min_cosine))
    named = (files.select("path", F.regexp_extract("text", SPDX, 1).alias("license"))
             .filter("license <> ''").select("path", "license", F.lit(1.0).alias("score"),
                                             F.lit(2).alias("rank")))
    found = named.unionByName(similar.select(
        "path", "license", "score", (F.col("number") >= len(notices)).cast("int").alias("rank")))
    return (found.groupBy("path").agg(F.max(F.struct("rank", "score", "license")).alias("best"))
            .select("path", "best.license", "best.score"))


def scan_licenses(files: DataFrame, notices: list[tuple[str, str]] = NOTICES,
                  min_cosine: float = MIN_COSINE) -> DataFrame:
    """Licence of every path in files (path, text).

    Returns path, license (NULL where none is found), score (cosine to the notice or text, 1 for an
    SPDX line, whose expression is the licence) and found_in: 'file' for a licence in the file itself, else the directory whose licence file covers it
    ('' for the top). Rows that repeat a path are one file; rows without a path are left out;
    a NULL text is empty. Of equally good notices the licence last in order is taken.
    """
    files = files.select("path", F.coalesce("text", F.lit("")).alias("text")).filter(
        F.col("path").isNotNull())
    own = stored(own_licenses(files, notices, min_cosine), "file-licences")
    parent = F.regexp_replace(F.regexp_replace("path", "[^/]*$", ""), "/$", "")
    directories = (own.filter(F.col("path").rlike(LICENSE_FILE)).groupBy(parent.alias("directory"))
                   .agg(F.max(F.struct("score", "license")).alias("covers")))
    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1),
                        lambda depth: F.struct(depth.alias("depth"), F.concat_ws(
                            "/", F.slice(parts, F.lit(1), depth)).alias("directory")))
    paths = files.select("path").distinct().join(own, "path", "left")
    inherited = (paths.filter(F.col("license").isNull())
                 .select("path", F.explode(above).alias("above"))
                 .select("path", "above.depth", "above.directory").join(directories, "directory")
                 .groupBy("path").agg(F.max(F.struct("depth", "directory", "covers")).alias("near")))
    return (paths.join(inherited, "path", "left").select(
        "path", F.coalesce("license", "near.covers.license").alias("license"),
        F.coalesce("score", "near.covers.score").alias("score"),
        F.when(F.col("license").isNotNull(), "file").otherwise(F.col("near.directory"))
        .alias("found_in")))
