"""Find the licence of every file of a source tree.

SPDX tags name their licence. Other sentences and lines that speak of a licence,
wrapped or not, and the whole text of licence files, are compared with templates
by the cosine of their TF-IDF vectors. A file without a licence of its own
inherits that of the licence file in the nearest directory above it.

The texts are read once: what they say of licences is written to a table, and
each distinct passage goes on under its digest, however many files repeat it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.store import shared_work_dir


def _gnu(identifier: str, name: str, version: str, date: str, work: str = "program") -> tuple:
    """Title and standard headers of a version of a GNU licence."""
    return tuple((identifier, text) for text in (
        f"GNU {name} Version {version}, {date}",
        f"GNU {name} version {version}",
        f"GNU {name} v{version}",
        f"Licensed under the GNU {name}, version {version}.",
        f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as "
        f"published by the Free Software Foundation; either version {version} of the License, or (at your option) any "
        "later version.",
        f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} "
        f"version {version} as published by the Free Software Foundation.",
    ))


#: Titles, standard headers, short forms and opening words of common licences, by SPDX identifier.
TEMPLATES = (
    *_gnu("GPL-2.0", "General Public License", "2", "June 1991"),
    *_gnu("GPL-3.0", "General Public License", "3", "29 June 2007"),
    *_gnu("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999", "library"),
    *_gnu("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007", "library"),
    *_gnu("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
    ("MIT", "The MIT License (MIT)"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", 'BSD 2-Clause "Simplified" License'),
    ("BSD-3-Clause", 'BSD 3-Clause "New" or "Revised" License'),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal public domain dedication"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    # Both BSD licences open with this; only the longer one has the clause on names.
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0. Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0. Creative Commons Attribution-ShareAlike 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0. Creative Commons Attribution-NonCommercial 4.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
_CUES = r"(?i)licen[sc]e|SPDX|permission is hereby|permission to use|redistribution and use|endorse or promote|public domain|\bCC BY|\bCC0"
_SPDX_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*"
_SPDX_TAG = rf"SPDX-License-Identifier:[ \t]*({_SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*)"
#: What starts the lines of a comment, and blanks.
_MARGIN = r"(?m)^[ \t]*(?:/\*+|\*+/?|//+|#+|;+|--+|%+|<!--)?[ \t\r]*"
_SENTENCE_END = r"(?<=[.!?])\s+(?![0-9])"
_LICENCE_FILE = r"(?i)^(?:licen[sc]e|copying|unlicense)(?:[.-][^/]*)?$"


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}]+|[0-9]+(?:\.[0-9]+)*"), F.lit(0))


def match_templates(passages: DataFrame, templates: tuple = TEMPLATES) -> DataFrame:
    """(passage, license, score): the nearest template of each distinct passage that shares a term with any.

    ``passages`` has each one's digest in ``passage`` and its text in ``said``. A term's weight falls with the number of distinct passages and templates that hold it.
    """
    spark = passages.sparkSession
    rows = F.array(*[F.struct(F.lit(i).alias("template"), F.lit(name).alias("license"), F.lit(text).alias("text"))
                     for i, (name, text) in enumerate(templates)])
    known = (spark.range(1).select(F.inline(rows)).select("template", "license", F.explode(_terms(F.col("text"))).alias("term"))
             .groupBy("template", "license", "term").agg(F.count("*").alias("tf")))
    distinct = passages.groupBy("passage").agg(F.first("said").alias("said"))
    terms = (distinct.select("passage", F.explode(_terms(F.col("said"))).alias("term"))
             .groupBy("passage", "term").agg(F.count("*").alias("tf")))
    total = passages.select("passage").distinct().agg((F.count("*") + 1.0 + len(templates)).alias("total"))
    idf = (terms.select("term").unionByName(known.select("term")).groupBy("term").agg(F.count("*").alias("holders"))
           .crossJoin(F.broadcast(total)).select("term", (F.log(F.col("total") / F.col("holders")) + 1).alias("idf")))
    weighed = known.join(idf, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    length = weighed.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    # The templates' terms: as many rows as the constant above has words.
    shares = (weighed.join(length, "template").groupBy("term").agg(F.collect_list(
        F.struct("template", "license", (F.col("weight") / F.col("length")).alias("weight"))).alias("in")))
    weighed = terms.join(idf, "term").withColumn("w", F.col("tf") * F.col("idf"))
    lengths = weighed.groupBy("passage").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    dots = (weighed.join(F.broadcast(shares), "term")
            .select("passage", F.inline(F.transform("in", lambda t: F.struct(
                t["template"].alias("template"), t["license"].alias("license"), (t["weight"] * F.col("w")).alias("dot")))))
            .groupBy("passage", "template", "license").agg(F.sum("dot").alias("dot")))
    return (dots.join(lengths, "passage").withColumn("score", F.round(F.col("dot") / F.col("length"), 9))
            .groupBy("passage").agg(F.max(F.struct("score", "license")).alias("best"))
            .select("passage", "best.license", "best.score"))


def _passages(text: Column) -> Column:
    """Sentences that speak of a licence, each line by itself and wrapped lines joined."""
    plain = F.regexp_replace(text, _MARGIN, "")
    joined = F.flatten(F.transform(F.split(plain, r"\n\s*\n"), lambda part: F.split(
        F.regexp_replace(part, r"\s+", " "), _SENTENCE_END)))
    lines = F.split(plain, rf"\n|{_SENTENCE_END}")
    return F.array_distinct(F.filter(F.concat(lines, joined), lambda p: p.rlike(_CUES) & ~p.contains("SPDX-License-Identifier")))


def _parent(path: Column) -> Column:
    """The directory of a file, with a slash at its end; empty for the top."""
    return F.regexp_replace(path, "[^/]*$", "")


def _with_parents(directory: Column) -> Column:
    """A directory and all above it, down from the top."""
    names = F.split(directory, "/")
    return F.transform(F.sequence(F.lit(0), F.size(names) - 1), lambda depth: F.array_join(
        F.transform(F.slice(names, 1, depth), lambda name: F.concat(name, F.lit("/"))), ""))


def scan_licenses(
    files: DataFrame, path_col: str = "path", text_col: str = "text", threshold: float = 0.6,
) -> DataFrame:
    """The other columns of ``files``, and ``license``, ``found_in`` and ``score``.

    A file's own licence is that of its SPDX tag, as written there (score one), or
    of the passage most like a template, at a cosine of ``threshold`` or more. ``found_in`` is the file itself, or the
    licence file that it inherits from; all three are NULL where there is none.
    Ties go to the alphabetically last licence. NULL and empty texts have no
    licence of their own, rows with a NULL path none at all, and rows that
    repeat a path share what any of them says. An empty table gives an empty
    result. Input columns of the added names are replaced.
    """
    path, text = F.col(path_col), F.col(text_col)
    is_licence = F.regexp_extract(path, "[^/]*$", 0).rlike(_LICENCE_FILE)
    whole = F.when(is_licence, F.array(text)).otherwise(F.array())
    folder = shared_work_dir(files.sparkSession, "licences")
    (files.filter(text.rlike(_CUES) & path.isNotNull())
     .select(path.alias("path"), F.concat(_passages(text), whole).alias("said"),
             F.regexp_extract_all(text, F.lit(_SPDX_TAG), F.lit(1)).alias("tags")).write.parquet(folder))
    speaking = files.sparkSession.read.parquet(folder)
    passages = speaking.select("path", F.explode("said").alias("said")).withColumn("passage", F.unhex(F.md5("said")))
    tags = speaking.select("path", F.lit(1.0).alias("score"), F.explode("tags").alias("license"))
    matches = passages.select("path", "passage").join(
        match_templates(passages.drop("path")).filter(F.col("score") >= threshold), "passage")
    best = F.max(F.struct("score", "license"))
    longer = F.max(F.when(F.col("license") == "BSD-3-Clause", F.struct("score", "license")))
    own = (matches.select("path", "score", "license").unionByName(tags)
           .groupBy("path").agg(best.alias("best"), longer.alias("longer"))
           .select("path", F.when(F.col("best.license") == "BSD-2-Clause", F.coalesce("longer", "best"))
                   .otherwise(F.col("best")).alias("best")))
    licence_files = (own.filter(F.regexp_extract("path", "[^/]*$", 0).rlike(_LICENCE_FILE))
                     .groupBy(_parent(F.col("path")).alias("above"))
                     .agg(F.max(F.struct("best.score", "best.license", "path")).alias("given")))
    # Each directory once, however many files it holds.
    inherited = (files.select(_parent(path).alias("directory")).filter("directory is not null").distinct()
                 .select("directory", F.explode(_with_parents(F.col("directory"))).alias("above"))
                 .join(licence_files, "above")
                 .groupBy("directory").agg(F.max_by("given", F.length("above")).alias("given")))
    kept = [c for c in files.columns if c not in (text_col, "license", "found_in", "score")]
    return (files.select(*kept, path.alias("__path"), _parent(path).alias("__directory"))
            .join(own.withColumnRenamed("path", "__path"), "__path", "left")
            .join(inherited.withColumnRenamed("directory", "__directory"), "__directory", "left")
            .select(*kept, F.coalesce("best.license", "given.license").alias("license"),
                    F.when(F.col("best").isNotNull(), F.col("__path")).otherwise(F.col("given.path")).alias("found_in"),
                    F.coalesce("best.score", "given.score").alias("score")))
