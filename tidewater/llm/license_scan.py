"""Licences of files: TF-IDF similarity to known texts, and inheritance along directories.

Whole files and comment blocks that speak of rights are compared with the full texts and
standard headers of common licences, single lines with one-line notices, each by the cosine of
their TF-IDF vectors. Long texts are compared by word pairs, since any two of them share most
of their common words. Every distinct text is compared once, however many files carry it. A
file without a licence of its own has that of the nearest directory above it that holds a
licence file.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import store_table

#: Notices by SPDX identifier: the usual header lines and the opening of each licence's text.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004",
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "MIT": ("Released under the MIT License.", "The MIT License (MIT)", "Use of this source code is governed by an MIT-style license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    "BSD-3-Clause": ("Use of this source code is governed by a BSD-style license.", "BSD 3-Clause License",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    "GPL-3.0": ("Licensed under the GNU General Public License, version 3.",
                "This work is licensed under the GNU General Public License, version 3.", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    "GPL-2.0": ("Licensed under the GNU General Public License, version 2.", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    "LGPL-3.0": ("Licensed under the GNU Lesser General Public License, version 3.", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    "LGPL-2.1": ("Licensed under the GNU Lesser General Public License, version 2.1.", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    "AGPL-3.0": ("Licensed under the GNU Affero General Public License, version 3.", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License Version 2.0"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC0-1.0": ("Released under CC0 1.0 Universal, no rights reserved.", "Dedicated to the public domain."),
    "LicenseRef-Proprietary": ("All rights reserved.", "Confidential and proprietary. Unauthorized copying is prohibited."),
}
#: Stems of which every notice above holds one.
RIGHTS = r"(?i)licen[sc]|permission|redistribut|public domain|rights reserved|proprietary|cc0"
LICENCE_FILE = r"(?i)^(un)?licen[sc]e|^copying|^notice"
#: Comments between marks, where an open one ends with the text, and runs of comment lines.
COMMENTS = (r'(?m)/\*[\s\S]*?(?:\*/|\z)|<!--[\s\S]*?(?:-->|\z)|"""[\s\S]*?(?:"""|\z)'
            r'|(?:^[ \t]*(?:#|//|--|;|%|\.\\"|REM\b|dnl\b)[^\n]*(?:\n|\z))++')
#: Open licences also say "All rights reserved", so this counts only where nothing else is found.
WEAKEST = "LicenseRef-Proprietary"


def templates() -> dict[str, tuple[str, ...]]:
    """Full texts and standard headers by SPDX identifier."""
    found: dict[str, tuple[str, ...]] = {}
    for file in sorted((Path(__file__).parent / "licences").glob("*.txt")):
        name = file.stem.removesuffix("-header")
        found[name] = (*found.get(name, ()), file.read_text("utf-8"))
    return found


def terms(text: Column) -> Column:
    """Lower-case words and numbers; a version like 2.0 is one term."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def in_pairs(found: Column) -> Column:
    """Each term with the one after it."""
    pairs = F.zip_with(found, F.slice(found, F.lit(2), F.size(found) + 1), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.filter(pairs, lambda x: x.isNotNull())


def rights_blocks(text: Column) -> Column:
    """The text and each of its comments, from the first paragraph that speaks of rights; others are left out."""
    blocks = F.filter(F.concat(F.array(text), F.regexp_extract_all(text, F.lit(COMMENTS), F.lit(0))), lambda x: x.rlike(RIGHTS))
    paragraphs = F.transform(blocks, lambda x: F.split(x, r"\n[^\p{L}\p{N}\n]*(?=\n)"))
    return F.array_distinct(F.transform(paragraphs, lambda x: F.array_join(
        F.slice(x, F.greatest(F.array_position(F.transform(x, lambda y: y.rlike(RIGHTS)), True), F.lit(1)).cast("int"), F.size(x)), "\n\n")))


def notice_terms(
    spark: SparkSession, notices: dict[str, tuple[str, ...]], joined: Callable[[Column], Column],
) -> tuple[DataFrame, list[str]]:
    """For each term its inverse document frequency and its weight in every notice; the notices' licences."""
    rows = [(k, text) for k, (_, text) in enumerate((name, t) for name, texts in notices.items() for t in texts)]
    counts = spark.createDataFrame(rows, "notice int, text string").select("notice", F.explode(joined(terms(F.col("text")))).alias("term")).groupBy("notice", "term").count()
    rarity = counts.groupBy("term").agg((F.log(F.lit(1.0 + len(rows)) / (1 + F.count("*"))) + 1).alias("rarity"))
    weighed = counts.join(rarity, "term").withColumn("weight", F.col("count") * F.col("rarity"))
    norms = weighed.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    parts = [F.coalesce(F.max(F.when(F.col("notice") == k, F.col("weight") / F.col("norm"))), F.lit(0.0)) for k in range(len(rows))]
    table = weighed.join(norms, "notice").groupBy("term", "rarity").agg(F.array(*parts).alias("weights"))
    return table, [name for name, texts in notices.items() for _ in texts]


def closest(parts: DataFrame, known: dict[str, tuple[str, ...]], joined: Callable[[Column], Column], similarity: float) -> DataFrame:
    """For each ``digest`` of a ``part``, the most similar licence of ``known`` and its ``score``, if that is at least ``similarity``."""
    table, names = notice_terms(parts.sparkSession, known, joined)
    unknown = F.log(F.lit(1.0 + len(names))) + 1
    found = parts.select("digest", "part").distinct().select("digest", terms(F.col("part")).alias("terms"))
    counted = found.select("digest", F.explode(joined(F.col("terms"))).alias("term")).groupBy("digest", "term").count()
    weighed = counted.join(F.broadcast(table), "term", "left").withColumn("weight", F.col("count") * F.coalesce("rarity", unknown))
    products = [F.sum(F.col("weight") * F.coalesce(F.get("weights", F.lit(k)), F.lit(0.0))) for k in range(len(names))]
    scored = weighed.groupBy("digest").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"), F.array(*products).alias("products"))
    return scored.select("digest", F.array_max("products").alias("product"), "products", "norm").select(
        "digest", F.least(F.col("product") / F.col("norm"), F.lit(1.0)).alias("score"),
        F.element_at(F.array(*map(F.lit, names)), F.array_position("products", F.col("product")).cast("int")).alias("license"),
    ).where(F.col("score") >= similarity)


def scan_licenses(
    files: DataFrame, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text", *,
    notices: dict[str, tuple[str, ...]] | None = None, texts: dict[str, tuple[str, ...]] | None = None, similarity: float = 0.7,
) -> DataFrame:
    """Each file's licence: id, path, ``license``, ``score`` and ``found_in``.

    ``found_in`` is the path of the notice: the file itself, or the licence file of the nearest
    directory at or above the file's. A file's own licence is that of ``texts``, by default
    ``templates()``, to which the whole file or one of its comments is most similar, by a cosine
    of at least ``similarity``; without one, that of the line most similar to one in ``notices``.
    "All rights reserved" counts only in files with no other notice.
    Files without either have nulls, as have those with null paths and no notice. Null and
    empty texts hold no notice. Rows with the same id and path
    share their best notice; repeated rows stay. Other columns are ignored.
    """
    named = files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    speaking = named.where(F.col("text").rlike(RIGHTS))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(RIGHTS))
    carried = [
        store_table(speaking.select("id", "path", F.explode(parts).alias("part")).withColumn("digest", F.md5("part")), name)
        for name, parts in (("notices", lines), ("blocks", rights_blocks(F.col("text"))))]
    best = [closest(carried[0], notices or NOTICES, lambda x: x, similarity), closest(carried[1], texts or templates(), in_pairs, similarity)]

    matched = [c.join(b, "digest").select("id", "path", "license", "score", F.lit(k).alias("whole")) for k, (c, b) in enumerate(zip(carried, best, strict=True))]
    rank = F.struct("whole", F.col("license") != WEAKEST, "score", "license")
    found = matched[0].union(matched[1]).groupBy("id", "path").agg(F.max_by(F.struct("license", "score"), rank).alias("own"))
    parent = F.when(F.col("path").contains("/"), F.regexp_replace("path", r"/[^/]*$", "")).otherwise("")
    governing = (
        found.where(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE)).withColumn("above", parent)
        .groupBy("above").agg(F.max_by(F.struct("own.license", "own.score", "path"), F.struct("own.score", "path")).alias("inherited")))
    depth = F.size(F.split("directory", "/"))
    above = F.transform(F.sequence(F.lit(0), depth), lambda k: F.struct(k.alias("depth"), F.array_join(F.slice(F.split("directory", "/"), 1, k), "/").alias("above")))
    nearest = (
        named.select(parent.alias("directory")).where("directory is not null").distinct().select("directory", F.inline(above))
        .join(governing, "above").groupBy("directory").agg(F.max_by("inherited", "depth").alias("inherited")))
    joined = (
        named.select("id", "path", parent.alias("directory"))
        .join(found.select(F.col("id").alias("own_id"), F.col("path").alias("own_path"), "own"),
              F.col("id").eqNullSafe(F.col("own_id")) & F.col("path").eqNullSafe(F.col("own_path")), "left")
        .join(nearest, "directory", "left"))
    return joined.select(
        F.col("id").alias(id_col), F.col("path").alias(path_col), F.coalesce("own.license", "inherited.license").alias("license"),
        F.coalesce("own.score", "inherited.score").alias("score"), F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("inherited.path")).alias("found_in"))
