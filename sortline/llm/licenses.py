"""Licence scans of source trees.

Stretches of a file are compared with well-known licence texts and notices of the same
length, as sparse TF-IDF vectors by their cosine. Line breaks and comment marks do not
matter, so wrapped headers and whole licence files are found as well as single lines.
Files without a notice of their own inherit the licence of the nearest directory above
them that has a licence file.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortline.llm.rows import ROW, let, pack
from sortline.session import materialize

MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
"""
BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_NO_ENDORSEMENT = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED.
"""
GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version.
"""

# Licence texts, file headers and common notices, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-2-Clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", BSD_CONDITIONS + BSD_NO_ENDORSEMENT + BSD_DISCLAIMER),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("GPL-2.0", GPL_HEADER.format(2)),
    ("GPL-2.0", "under the terms of the GNU General Public License, version 2"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", GPL_HEADER.format(3)),
    ("GPL-3.0", "under the terms of the GNU General Public License, version 3"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("MIT", "Released under the MIT License"),
    ("MIT", MIT_TEXT),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]
# Names of files that state the licence of their directory.
LICENSE_FILE = r"(?i)^(un)?licen[sc]e|^copying|^notice"
TERM = r"[\p{L}\p{N}]+(?:\.[0-9]+)*"
# Stretches are laid where so many terms in a row stand in a notice.
RUN = 3


def terms(text: Column) -> Column:
    """Words and version numbers, in lower case; none for null."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)), F.array().cast("array<string>"))


def split_terms(text: str) -> list[str]:
    return re.findall(r"[^\W_]+(?:\.[0-9]+)*", text.lower())


def runs(tokens: Column) -> Column:
    """The hash of every three terms in a row."""
    def hashed(t: Column) -> Column:
        starts = F.when(F.size(t) >= RUN, F.sequence(F.lit(0), F.size(t) - RUN)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(t, i + k) for k in range(RUN)]))

    return let(tokens, hashed)


def find_notices(files: DataFrame, notices: list[tuple[str, str]], threshold: float) -> DataFrame:
    """``path``, ``content``, ``license`` and ``similarity`` of the files with a notice of their own.

    ``files`` has ``path``, ``content``, a hash of the text, and ``text``.
    """
    spark = files.sparkSession
    used = files.select(F.explode(F.array_append(F.array_distinct(terms(F.col("text"))), "")).alias("term"))
    frequencies = materialize(used.groupBy("term").agg(F.count("*").alias("files")), "term-frequencies")
    total = frequencies.where("term = ''").agg(F.coalesce(F.max("files"), F.lit(0))).first()[0]
    rarity = 1 + F.log(F.lit(total + 1) / (F.coalesce("files", F.lit(0)) + 1))

    listed = [(number, license_, split_terms(notice)) for number, (license_, notice) in enumerate(notices)]
    listed = spark.createDataFrame(listed, "notice int, license string, terms array<string>")
    counted = [(n, term, count) for n, (_, text) in enumerate(notices) for term, count in Counter(split_terms(text)).items()]
    counted = spark.createDataFrame(counted, "notice int, term string, times int")
    weighted = counted.join(frequencies, "term", "left").select("notice", "term", (F.col("times") * rarity).alias("weight"))
    weighted = materialize(weighted, "notice-weights")
    lengths = weighted.groupBy("notice").agg(
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"), F.count_if(F.col("term").rlike("^[0-9]")).alias("numbers")
    )

    places = listed.select("notice", F.size("terms").alias("size"), F.posexplode(runs(F.col("terms"))).alias("at", "run"))
    stretches = (
        files.select("path", "content", F.posexplode(runs(terms(F.col("text")))).alias("place", "run"))
        .join(F.broadcast(places), "run")
        .select("path", "content", F.struct(F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("start"), "size", "notice").alias("stretch"))
        .groupBy("path", "content")
        .agg(F.collect_set("stretch").alias("stretches"))
        .select(F.col("path").alias("of"), F.col("content").alias("of_content"), "stretches")
    )
    same_file = F.col("path").eqNullSafe(F.col("of")) & (F.col("content") == F.col("of_content"))
    cut = lambda t: F.transform("stretches", lambda s: F.struct(s["notice"].alias("notice"), s["start"].alias("start"), F.slice(t, s["start"] + 1, s["size"]).alias("terms")))
    stretch = ["path", "content", "notice", "start"]
    values = (
        files.dropDuplicates(["path", "content"])
        .join(materialize(stretches, "notice-places"), same_file)
        .select("path", "content", F.inline(let(terms(F.col("text")), cut)))
        .select(*stretch, F.explode("terms").alias("term"))
        .groupBy(*stretch, "term")
        .agg(F.count("*").alias("n"))
        .join(frequencies, "term")
        .withColumn("value", F.col("n") * rarity)
        .join(F.broadcast(weighted), ["notice", "term"], "left")
    )
    return (
        values.groupBy(*stretch)
        .agg(
            F.sum(F.col("value") * F.coalesce("weight", F.lit(0.0))).alias("product"),
            F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"),
            F.count_if(F.col("weight").isNotNull() & F.col("term").rlike("^[0-9]")).alias("found_numbers"),
        )
        .join(F.broadcast(lengths), "notice")
        .join(F.broadcast(listed.select("notice", "license")), "notice")
        .where("found_numbers = numbers")
        .withColumn("similarity", F.round(F.col("product") / F.col("norm") / F.col("length"), 9))
        .where(F.col("similarity") >= threshold)
        .groupBy("path", "content")
        .agg(F.min(F.struct((-F.col("similarity")).alias("distance"), "license")).alias("best"))
        .select("path", "content", "best.license", (-F.col("best.distance")).alias("similarity"))
    )


def scan_licenses(
    files: DataFrame,
    notices: list[tuple[str, str]] = NOTICES,
    threshold: float = 0.75,
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Each file, packed, with its ``license``, ``similarity`` and ``license_path``.

    ``license_path`` is the file that states the licence: the file itself, or the licence
    file of the nearest directory above that has one; all three are null without either.
    Document frequencies of all terms are counted over all files, so that a common word
    beside a notice weighs little in a table of any size. All numbers of a notice, such as
    its version, must stand in the file. The most similar notice counts, of equally similar
    ones the first by name. Null and empty texts have no notice of their own. Rows that
    repeat a path are one file; rows with a null path inherit nothing.
    """
    path, text = F.col(path_col), F.col(text_col)
    read = files.select(path.alias("path"), F.xxhash64(text).alias("content"), text.alias("text"))
    own = materialize(find_notices(read, notices, threshold), "own-licenses")

    # Licence files hold for their directory; every file looks from its own directory upwards.
    folder = F.regexp_extract("path", "(?s)^(.*/)?", 1)
    name = F.regexp_extract("path", "(?s)([^/]*)$", 1)
    stated = own.where(name.rlike(LICENSE_FILE)).select(folder.alias("folder"), F.struct("similarity", "path", "license").alias("stated"))
    stated = materialize(stated.groupBy("folder").agg(F.max("stated").alias("stated")), "folder-licenses")
    parts = F.split(F.col("folder"), "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.when(i > 0, "/").otherwise("")))
    folders = files.select(path.alias("path")).where("path IS NOT NULL").select(folder.alias("folder")).distinct()
    inherited = (
        folders.select(F.col("folder").alias("below"), F.explode(above).alias("folder"))
        .join(stated, "folder")
        .groupBy("below")
        .agg(F.max_by("stated", F.length("folder")).alias("stated"))
    )
    inherited = materialize(inherited, "inherited-licenses")

    packed = pack(files, path=path, content=F.xxhash64(text), below=F.regexp_extract(path, "(?s)^(.*/)?", 1))
    own = own.select(F.col("path").alias("own_path"), F.col("content").alias("own_content"), "license", "similarity")
    has_own = F.col("license").isNotNull()
    return (
        packed.join(own, F.col("path").eqNullSafe(F.col("own_path")) & (F.col("content") == F.col("own_content")), "left")
        .join(inherited, "below", "left")
        .select(
            ROW,
            F.coalesce("license", "stated.license").alias("license"),
            F.when(has_own, F.col("similarity")).otherwise(F.col("stated.similarity")).alias("similarity"),
            F.when(has_own, F.col("path")).otherwise(F.col("stated.path")).alias("license_path"),
        )
    )
