"""Licences of files: statements in their text, else those of their folder.

Statements are compared with templates by the cosine of their TF-IDF vectors.
A file without one inherits from the nearest folder above it that holds a
licence file.  Everything is Spark's own joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.session import materialize

#: Short notices by SPDX identifier, one for each line.
TEMPLATES = """
MIT | Released under the MIT License
MIT | Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
Apache-2.0 | Licensed under the Apache License, Version 2.0
Apache-2.0 | you may not use this file except in compliance with the License
GPL-3.0 | This work is licensed under the GNU General Public License, version 3
GPL-3.0 | it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License
GPL-3.0 | GNU General Public License, version 3
GPL-2.0 | GNU General Public License, version 2
LGPL-3.0 | GNU Lesser General Public License, version 3
AGPL-3.0 | GNU Affero General Public License, version 3
GPL-2.0 | This program is licensed under the GNU General Public License, version 2
LGPL-3.0 | licensed under the GNU Lesser General Public License, version 3
AGPL-3.0 | licensed under the GNU Affero General Public License, version 3
MPL-2.0 | This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0
BSD-3-Clause | Redistribution and use in source and binary forms, with or without modification, are permitted
BSD-3-Clause | Released under the 3-Clause BSD License
ISC | Released under the ISC License
CC-BY-4.0 | Licensed under CC BY 4.0 Creative Commons Attribution 4.0 International License
CC-BY-SA-4.0 | Licensed under CC BY-SA 4.0 Creative Commons Attribution ShareAlike 4.0 International License
CC-BY-NC-4.0 | Licensed under CC BY-NC 4.0
CC0-1.0 | Dedicated to the public domain under CC0 1.0 Universal
Unlicense | This is free and unencumbered software released into the public domain
"""

#: The GNU licences share their wording; the name and version in a statement tell which one it is.  They may stand on
#: different lines.  Groups: version before the name, name, name again, version after it.
_GNU_NAME = r"GNU\W{1,20}(?:(Affero|Lesser|Library)\W{1,20})?General\W{1,20}Public\W{1,20}Licen[sc]e"
_VERSION = r"\bv(?:ersion|\.)?\W{0,40}([0-9]+(?:\.[0-9]+)?)"
GNU = rf"(?is){_VERSION}\W{{1,20}}of\W{{1,20}}the\W{{1,20}}{_GNU_NAME}|{_GNU_NAME}(?:(?!GNU).){{0,160}}?{_VERSION}"
GNU_LICENSE = r"^[AL]?GPL-"

#: Lines that can hold a statement.
CUE = r"(?i)licen[sc]e|\bSPDX\b|redistribution|public domain|permission is hereby|\bCC[ -]BY\b"
#: Names of files that state the licence of their folder.
LICENSE_FILE = r"(?i)^(?:licen[sc]e|copying|unlicense)(?:[.-][^/]*)?$"


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:\.[0-9]+)?"), F.lit(0))


def _gnu_license(statement: Column) -> Column:
    """Identifier of the GNU licence that a statement names with its version, else null."""
    part = lambda *groups: F.concat(*(F.regexp_extract(statement, GNU, n) for n in groups))
    kind, version = F.lower(part(2, 3)), part(1, 4)
    family = F.when(kind == "", "GPL-").when(kind == "affero", "AGPL-").otherwise("LGPL-")
    return F.when(version != "", F.concat(family, version, F.when(version.contains("."), "").otherwise(".0")))


def _counts(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*keys, F.explode(_terms(F.col("statement"))).alias("term")).groupBy(*keys, "term").count()


def score_statements(statements: DataFrame, least: float = 0.6) -> DataFrame:
    """Best template of each distinct ``statement``: ``license``, ``score`` and ``vague``.

    Terms weigh the more the fewer templates hold them; terms that no template
    holds weigh as one that a single template holds.  Of equal scores the
    first identifier by name wins.  Statements below ``least`` are left out.
    If a GNU template is the best, the licence is the one that the statement
    names; ``vague`` are those that don't name it with its version.
    """
    spark = statements.sparkSession
    lines = [tuple(x.strip() for x in line.split("|")) for line in TEMPLATES.strip().splitlines()]
    templates = spark.createDataFrame([(i, *line) for i, line in enumerate(lines)], "template int, license string, statement string")
    terms = _counts(templates, ["template", "license"])
    rarest = F.lit(float(len(lines) + 1))
    weights = terms.groupBy("term").agg(F.log(rarest / F.count(F.lit(1))).alias("idf"))
    terms = terms.join(weights, "term").withColumn("weight", F.col("count") * F.col("idf"))
    sizes = terms.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("template_size"))
    terms = terms.join(sizes, "template").select("term", "template", "license", (F.col("weight") / F.col("template_size")).alias("part"))

    own = _counts(statements.select("statement").distinct(), ["statement"]).join(weights, "term", "left")
    own = own.withColumn("weight", F.col("count") * F.coalesce("idf", F.log(rarest)))
    size = own.groupBy("statement").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("size"))
    dots = own.join(terms, "term").groupBy("statement", "template", "license").agg(F.sum(F.col("weight") * F.col("part")).alias("dot"))
    scored = dots.join(size, "statement").withColumn("score", F.round(F.col("dot") / F.col("size"), 6)).where(F.col("score") >= least)
    best = _best(scored.withColumn("vague", F.lit(False)), ["statement"])
    named, is_gnu = _gnu_license(F.col("statement")), F.col("license").rlike(GNU_LICENSE)
    return best.select(
        "statement", F.when(is_gnu, F.coalesce(named, "license")).otherwise(F.col("license")).alias("license"), "score",
        (is_gnu & named.isNull()).alias("vague"),
    )


def _best(scored: DataFrame, keys: list[str]) -> DataFrame:
    """The ``license`` with the highest ``score`` for each of ``keys``; a vague one gives way to a GNU licence named in full."""
    one = F.struct((-F.col("score")).alias("s"), "license", "vague")
    named = F.min(F.when(~F.col("vague") & F.col("license").rlike(GNU_LICENSE), one)).alias("named")
    b = F.when(F.col("first.vague"), F.coalesce("named", "first")).otherwise(F.col("first"))
    best = scored.groupBy(*keys).agg(F.min(one).alias("first"), named).select(*keys, b.alias("b"))
    return best.select(*keys, F.col("b.license").alias("license"), (-F.col("b.s")).alias("score"))


def scan_licenses(files: DataFrame, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text") -> DataFrame:
    """Licence of every file: ``id``, ``license``, ``score`` and ``inherited_from``.

    A file's own best statement counts first; ``inherited_from`` is then null.
    Otherwise it is the nearest folder above that has a licence file with a known
    statement (the file's own folder included).  Without either, ``license`` is
    null.  The folder of a path without a slash is the top one, ``""``, which is
    above all others.  Null texts state nothing, and null or empty paths inherit
    nothing.  Rows that repeat an id get one row.
    """
    path = F.nullif(F.col(path_col), F.lit(""))
    lines = F.filter(F.split(text_col, "\r?\n"), lambda line: line.rlike(CUE))
    # Headers of GNU licences run over several lines.
    wrapped = F.when(F.col(text_col).contains("GNU"), F.filter(F.regexp_extract_all(text_col, F.lit(GNU), F.lit(0)), lambda s: s.contains("\n")))
    wrapped = F.coalesce(wrapped, F.array().cast("array<string>"))
    slim = files.select(
        F.col(id_col).alias("id"), F.regexp_extract(path, "^(.*)/[^/]*$", 1).alias("folder"),
        F.coalesce(F.regexp_extract(path, "([^/]*)$", 1).rlike(LICENSE_FILE), F.lit(False)).alias("is_license"),
        F.when(F.col(text_col).rlike(CUE), F.concat(lines, wrapped)).alias("lines"),
    )
    # The texts are read once; what is left of them is small.
    slim = materialize(slim, "license-lines")
    stated = slim.where("lines is not null").select("id", "folder", "is_license", F.explode("lines").alias("statement"))
    known = stated.join(score_statements(stated), "statement")
    own = _best(known, ["id"])

    granted = _best(known.where("is_license"), ["folder"]).withColumnRenamed("folder", "above")
    # Every folder is below the top one: its single row goes to all tasks, not all folders to one.
    top = F.broadcast(granted.where("above = ''").select(F.struct("above", "license", "score").alias("t")))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    ways = slim.select("folder").where("folder <> ''").distinct().select("folder", F.explode(above).alias("above"))
    nearest = F.max(F.struct(F.length("above").alias("depth"), "above", "license", "score")).alias("n")
    inherited = ways.join(granted, "above").groupBy("folder").agg(nearest)

    files_once = slim.groupBy("id").agg(F.min("folder").alias("folder"))
    found = files_once.join(own, "id", "left").join(inherited, "folder", "left").join(top, F.col("folder").isNotNull(), "left")
    return found.select(
        "id", F.coalesce("license", "n.license", "t.license").alias("license"), F.coalesce("score", "n.score", "t.score").alias("score"),
        F.when(F.col("license").isNull(), F.coalesce("n.above", "t.above")).alias("inherited_from"),
    )
