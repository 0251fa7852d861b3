"""Which licence each file of a tree is under.

Lines and paragraphs that speak of a licence are compared with licence
headers, titles, SPDX identifiers and the telling paragraphs of licence texts
by the cosine of their TF-IDF vectors.  A file with such a line has its own
licence; a file named like a licence file also gives it to its directory;
all other files inherit from the nearest directory above them that has one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Usual one-line statements of common licences.
STATEMENTS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, version 2.0"),
]
#: Titles of licence texts, with the version line where it stands below.  A GPL
#: title without a version stands for any version.
TITLES = [
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("GPL-1.0-or-later", "GNU General Public License"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("ISC", "ISC License"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("MIT", "MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
]
#: Paragraphs that tell a licence text or a standard file header.
PARAGRAPHS = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at"""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met:"""),
    ("BSD-3-Clause", """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
        or promote products derived from this software without specific prior written permission."""),
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
        option) any later version."""),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
        permit persons to whom the Software is furnished to do so, subject to the following conditions:"""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
]


def templates() -> list[tuple[int, str, str]]:
    """Every template with its number and licence, SPDX identifiers included."""
    known = STATEMENTS + TITLES + PARAGRAPHS
    spdx = [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in known})]
    return [(n, name, text) for n, (name, text) in enumerate(known + spdx)]


#: Every template has one of these, so nothing else is worth comparing.
SPEAKS_OF_LICENSE = r"(?i)licen[cs]|public domain|permission|redistribution"
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"


def _terms(text):
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.-]+|[.](?=\s|$)"), lambda t: t != "")


def declared_licenses(files: DataFrame, least: float = 0.75) -> DataFrame:
    """``path``, ``license`` and ``score`` of files with a licence statement of their own.

    Of several licences that match about as well, the later name counts: the
    text with a version over the one without, three clauses over two.
    """
    known = files.sparkSession.createDataFrame(templates(), "template int, license string, statement string")
    n_licenses = len({name for _, name, _ in templates()})
    terms = known.select("template", "license", F.explode(_terms(F.col("statement"))).alias("term"))
    seen = terms.groupBy("term").agg(F.count_distinct("license").alias("df"))
    # a term that no template has weighs as one that a single licence has
    weight = F.log(F.lit(1.0 + n_licenses) / F.coalesce("df", F.lit(1)))
    known = (terms.groupBy("template", "license", "term").agg(F.count("*").alias("tf"))
             .join(seen, "term").withColumn("w", F.col("tf") * weight))
    size = known.groupBy("template").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("size"))
    known = known.join(size, "template").select("template", "license", "term", "w", "size")

    units = F.array_distinct(F.concat(F.split("text", "\n"), F.split("text", r"\n[^\p{L}\p{N}]*\n")))
    units = (files.filter(F.col("text").rlike(SPEAKS_OF_LICENSE)).select("path", F.posexplode(units).alias("unit", "words"))
             .filter(F.col("words").rlike(SPEAKS_OF_LICENSE)))
    words = (units.select("path", "unit", F.explode(_terms(F.col("words"))).alias("term"))
             .groupBy("path", "unit", "term").agg(F.count("*").alias("n"))
             .join(F.broadcast(seen), "term", "left").withColumn("v", F.col("n") * weight))
    length = words.groupBy("path", "unit").agg(F.sqrt(F.sum(F.col("v") ** 2)).alias("length"))
    # templates are a fixed list of a few hundred terms
    scores = (words.join(F.broadcast(known), "term").groupBy("path", "unit", "template", "license")
              .agg((F.sum(F.col("v") * F.col("w")) / F.first("size")).alias("dot"))
              .join(length, ["path", "unit"]).withColumn("score", F.col("dot") / F.col("length"))
              .filter(F.col("score") >= least))
    best = F.max(F.struct(F.round("score", 1).alias("about"), "license", "score"))
    return scores.groupBy("path").agg(best.alias("b")).select("path", "b.license", "b.score")


def scan_licenses(files: DataFrame) -> DataFrame:
    """Each file's licence and where it comes from.

    ``files`` needs path (``/`` between directories) and text; other columns
    are ignored.  Returns per row of ``files``: path, license, found
    (``own``, ``inherited`` or null) and source_dir, the directory that an
    inherited licence comes from.  A null or empty text declares nothing and
    a null path inherits nothing.  Of several licence files in a directory,
    the closest match counts, ties to the later name.
    """
    files = files.select("path", "text")
    own = declared_licenses(files)
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    name = F.regexp_extract("path", "[^/]*$", 0)
    by_folder = (own.filter(name.rlike(LICENSE_FILE)).groupBy(folder.alias("source_dir"))
                 .agg(F.max(F.struct("score", "license"))["license"].alias("inherited")))

    placed = files.select("path", folder.alias("dir"))
    parts = F.split("dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    nearest = (placed.select("dir").distinct().select("dir", F.explode(F.array_distinct(above)).alias("source_dir"))
               .join(by_folder, "source_dir").groupBy("dir")
               .agg(F.max(F.struct(F.length("source_dir").alias("depth"), "source_dir", "inherited")).alias("n"))
               .select("dir", "n.source_dir", "n.inherited"))
    return (placed.join(own.select("path", "license"), "path", "left").join(nearest, "dir", "left")
            .select("path", F.coalesce("license", "inherited").alias("license"),
                    F.when(F.col("license").isNotNull(), "own").when(F.col("inherited").isNotNull(), "inherited")
                    .alias("found"),
                    F.when(F.col("license").isNull(), F.col("source_dir")).alias("source_dir")))
