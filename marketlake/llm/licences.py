"""Find the licence of every file from notices in its text or from its directories.

Lines that may be a notice are compared with the templates below as sparse
vectors of words, weighted by how rare a word is in the corpus. Headers that
run over several lines, and licence files as a whole, are compared with the
standard texts in ``licence_texts`` by their pairs of neighbouring words, which
weigh more the fewer standard texts share them. SPDX tags are taken as they stand. A licence file covers all files below its
directory that state no licence of their own.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.session import materialize

#: SPDX identifiers and notices that are in common use for them.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", "Released under the ISC License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
]
#: Names that notices give to licences.
NAMES = [
    ("MIT", "MIT License"),
    ("Apache-2.0", "Apache License 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("ISC", "ISC License"),
    ("GPL-2.0", "GNU General Public License version 2"),
    ("GPL-2.0", "GPLv2"),
    ("GPL-3.0", "GNU General Public License version 3"),
    ("GPL-3.0", "GPLv3"),
    ("LGPL-2.1", "GNU Lesser General Public License version 2.1"),
    ("LGPL-2.1", "LGPLv2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License version 3"),
    ("LGPL-3.0", "LGPLv3"),
    ("AGPL-3.0", "GNU Affero General Public License version 3"),
    ("AGPL-3.0", "AGPLv3"),
    ("MPL-1.1", "Mozilla Public License version 1.1"),
    ("MPL-2.0", "Mozilla Public License version 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-NC-SA-4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
]
TEMPLATES += [
    (licence, sentence.format(name))
    for sentence in ("{}", "Licensed under the {}", "This project is licensed under the {} - see the LICENSE file for details.")
    for licence, name in NAMES
]
#: Words that tell licences apart. A notice has all those of its template, so that
#: "under the License" is no notice of the MIT License.
NAMING = {"by", "sa", "nc", "cc"} | {w for _, name in NAMES for w in re.split(r"[^a-z0-9]+", name.lower())} - {"version", "0"}
#: Usual file headers, from the words that begin them in ``HEADERS``.
HEADER_TEXTS = [
    *[
        (licence, f"free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
        f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
        for licence, name, version in [
            ("GPL-1.0", "General Public License", "1"),
            ("GPL-2.0", "General Public License", "2"),
            ("GPL-3.0", "General Public License", "3"),
            ("LGPL-2.0", "Library General Public License", "2"),
            ("LGPL-2.1", "Lesser General Public License", "2.1"),
            ("LGPL-3.0", "Lesser General Public License", "3"),
            ("AGPL-3.0", "Affero General Public License", "3"),
        ]
    ],
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
]
#: How headers begin, and how many words they have after that at most.
HEADERS = [
    (r"free software you can redistribute it(?=(?: \w+){1,30}? version \d)", 33),
    ("licensed under the apache license version 2 0", 12),
    ("this source code form is subject to the terms", 8),
    ("the contents of this file are subject to the mozilla", 5),
    ("permission is hereby granted free of charge", 160),
    ("permission to use copy modify and", 110),
    ("redistribution and use in source and binary forms", 210),
]
#: Least cosine of a header or licence file and a standard text.
LEAST_TEXT_COSINE = 0.75
#: The licence expression of an SPDX tag.
SPDX = r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]*\w[\w.+-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)"
#: Names of files whose licence holds for their directory.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)([.-].*)?$"
#: Least cosine of a line and a template that makes the line a notice.
LEAST_COSINE = 0.7
#: Everything between words.
BREAKS = r"[^\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), BREAKS), lambda word: word != "")


def _template_words(text: str) -> list[str]:
    return [word for word in re.split(r"[^a-z0-9]+", text.lower()) if word]


def _header_pattern() -> str:
    """Matches whole headers, whatever stands between their words."""
    gap, word = r"[^\p{L}\p{N}]+", r"[\p{L}\p{N}]+"
    starts = [start.replace(" ", gap).replace(r"\w+", word) + f"(?:{gap}{word}){{0,{more}}}+" for start, more in HEADERS]
    return rf"(?i)\b(?:{'|'.join(starts)})"


def standard_texts() -> list[tuple[str, str]]:
    """Each licence's full text and the usual headers."""
    folder = package_files("marketlake.llm") / "licence_texts"
    texts = sorted((text.name.removesuffix(".txt"), text.read_text("utf-8")) for text in folder.iterdir() if text.name.endswith(".txt"))
    return texts + HEADER_TEXTS


def known_texts(texts: DataFrame) -> DataFrame:
    """The licence of each distinct ``line`` that is a standard text or header, and its ``cosine`` to that.

    Compares pairs of neighbouring words by the square root of their number times
    their inverse document frequency among the standard texts: what all licences say
    counts little, and what names one of them counts most. Pairs that no standard
    text has weigh as much as those of a single one.
    """
    texts_pairs = []
    for licence, text in standard_texts():
        words = _template_words(text)
        texts_pairs.append((licence, Counter(f"{a} {b}" for a, b in zip(words, words[1:]))))
    having = Counter(pair for _, pairs in texts_pairs for pair in pairs)
    weights = {pair: 1 + math.log((1 + len(texts_pairs)) / (1 + n)) for pair, n in having.items()}
    unknown = 1 + math.log((1 + len(texts_pairs)) / 2)
    vectors = []
    for number, (licence, pairs) in enumerate(texts_pairs):
        length = math.hypot(*[math.sqrt(count) * weights[pair] for pair, count in pairs.items()])
        vectors += [(number, licence, pair, math.sqrt(count) * weights[pair] ** 2 / length) for pair, count in pairs.items()]
    spark = texts.sparkSession
    templates = spark.createDataFrame(vectors, "template int, licence string, pair string, share double")
    weight = spark.createDataFrame(list(weights.items()), "pair string, weight double")
    words = _words(F.col("line"))
    pairs = (
        texts.select("line", words.alias("words"))
        .select("line", F.explode(F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.concat(a, F.lit(" "), b))).alias("pair"))
        .where("pair is not null")
        .groupBy("line", "pair")
        .count()
        .join(F.broadcast(weight), "pair", "left")
    )
    size = F.coalesce("weight", F.lit(unknown))
    lengths = pairs.groupBy("line").agg(F.sqrt(F.sum(F.col("count") * size * size)).alias("length"))
    return _closest(
        pairs.join(F.broadcast(templates), "pair")
        .groupBy("line", "template", "licence")
        .agg(F.sum(F.sqrt("count") * F.col("share")).alias("dot"))
        .join(lengths, "line"),
        LEAST_TEXT_COSINE,
    )


def _closest(compared: DataFrame, least: float) -> DataFrame:
    """The template with the highest cosine for each line, of several the first."""
    return (
        compared.withColumn("cosine", F.round(F.col("dot") / F.col("length"), 6))
        .where(F.col("cosine") >= least)
        .groupBy("line")
        .agg(F.max(F.struct("cosine", -F.col("template"), "licence")).alias("best"))
        .select("line", "best.licence", "best.cosine")
    )


def word_weights(texts: DataFrame) -> tuple[dict[str, float], float]:
    """Inverse document frequency of each template word over all texts, and that of a word no text has."""
    words = sorted({word for _, notice in TEMPLATES for word in _template_words(notice)})
    known = F.array_intersect(_words(F.col("text")), F.array(*map(F.lit, words)))
    counts = texts.select(F.explode(F.array_append(known, F.lit(""))).alias("word")).groupBy("word").count()
    found = {row["word"]: row["count"] for row in counts.collect()}  # at most one row per template word
    weight = lambda docs: 1 + math.log((1 + found.get("", 0)) / (1 + docs))
    return {word: weight(found.get(word, 0)) for word in words}, weight(0)


def needed_words(weights: dict[str, float]) -> set[str]:
    """Words of which a notice must have at least one.

    A line that shares only a template's lightest words, whose part of the
    template's length is below ``LEAST_COSINE``, cannot reach that cosine.
    """
    needed = set()
    for _, notice in TEMPLATES:
        words = _template_words(notice)
        squares = {word: (words.count(word) * weights[word]) ** 2 for word in words}
        left = LEAST_COSINE**2 * sum(squares.values())
        for word in sorted(squares, key=lambda word: (squares[word], word)):
            left -= squares[word]
            if left <= 0:
                needed.add(word)
    return needed


def notices(lines: DataFrame, weights: dict[str, float], unknown: float) -> DataFrame:
    """The licence of each distinct ``line`` that is a notice, and its ``cosine`` to the template.

    Words that no template has weigh as much as the rarest, so other text on the
    line always counts against it.
    """
    spark = lines.sparkSession
    vectors = []
    for number, (licence, notice) in enumerate(TEMPLATES):
        words = _template_words(notice)
        own = {word: words.count(word) * weights[word] for word in words}
        length = math.hypot(*own.values())
        names = len(NAMING & own.keys())
        vectors += [(number, licence, word, value * weights[word] / length, word in NAMING, names) for word, value in own.items()]
    templates = spark.createDataFrame(vectors, "template int, licence string, word string, share double, naming boolean, names int")
    weight = spark.createDataFrame(list(weights.items()), "word string, weight double")
    terms = (
        lines.select("line", F.explode(_words(F.col("line"))).alias("word"))
        .groupBy("line", "word")
        .count()
        .join(F.broadcast(weight), "word", "left")
    )
    size = F.col("count") * F.coalesce("weight", F.lit(unknown))
    lengths = terms.groupBy("line").agg(F.sqrt(F.sum(size * size)).alias("length"))
    return _closest(
        terms.join(F.broadcast(templates), "word")
        .groupBy("line", "template", "licence", "names")
        .agg(F.sum(F.col("count") * F.col("share")).alias("dot"), F.count_if("naming").alias("named"))
        .where("named = names")
        .join(lengths, "line"),
        LEAST_COSINE,
    )


def _of_kind(kind: str, texts: Column) -> Column:
    return F.transform(texts, lambda text: F.struct(F.lit(kind).alias("kind"), text.alias("line")))


def file_licences(files: DataFrame) -> DataFrame:
    """The licence of every file, its own or that of the nearest directory above it.

    Reads ``doc_id``, ``path`` (with ``/`` between directories) and ``text``;
    other columns are ignored. Returns one row per input row: ``doc_id``,
    ``path``, ``licence`` (null where there is none), ``cosine`` of the notice and
    ``inherited_from``, the directory whose licence file holds for the file, null
    for a licence of its own. What a licence file is as a whole outranks single notices
    in it. Of several notices the closest counts, then the earlier template; an
    SPDX tag has cosine 1 and gives its expression, without "-only" and
    "-or-later"; different tags of one file all hold and are joined by AND. Rows with the same id count as one file with all their
    notices. Null texts state nothing; files without a path inherit nothing.
    """
    weights, unknown = word_weights(files)
    needed = rf"(?i)\b({'|'.join(sorted(needed_words(weights)))})\b"
    name = F.element_at(F.split("path", "/"), -1)
    folder = F.regexp_extract("path", "^(.*)/", 1)
    is_licence_file = F.coalesce(name.rlike(LICENCE_FILE), F.lit(False))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(needed))
    headers = F.regexp_extract_all("text", F.lit(_header_pattern()), F.lit(0))
    expressions = F.array_distinct(F.regexp_extract_all("text", F.lit(SPDX), F.lit(1)))
    choice = lambda x: x.contains(" OR ") & ~x.startswith("(") & (F.size(expressions) > 1)
    joined = F.array_join(F.transform(expressions, lambda x: F.when(choice(x), F.concat(F.lit("("), x, F.lit(")"))).otherwise(x)), " AND ")
    tags = F.when(F.size(expressions) > 0, F.array(joined)).otherwise(F.array().cast("array<string>"))
    whole = F.when(is_licence_file, F.array("text")).otherwise(F.array().cast("array<string>"))
    said = [_of_kind("line", lines), _of_kind("header", headers), _of_kind("tag", tags), _of_kind("whole", whole)]
    stated = materialize(files.select("doc_id", F.explode(F.array_distinct(F.concat(*said))).alias("said")).select("doc_id", "said.*"))
    kind = F.col("kind")
    single = stated.where(kind == "line")
    longer = stated.where(kind.isin("header", "whole"))
    expression = F.regexp_replace("line", r"(-only|-or-later|\+)(?![\w.-])", "")
    found = (
        single.join(notices(single.select("line").distinct(), weights, unknown), "line")
        .unionByName(longer.join(known_texts(longer.select("line").distinct()), "line"))
        .unionByName(stated.where(kind == "tag").select("*", expression.alias("licence"), F.lit(1.0).alias("cosine")))
    )
    own = materialize(
        found.groupBy(F.col("doc_id").alias("own_id"))
        .agg(F.max_by(F.struct("licence", "cosine"), F.struct(kind == "whole", "cosine", kind == "tag", "licence")).alias("own"))
        .select("own_id", "own.*")
    )
    places = files.select("doc_id", "path", folder.alias("folder"), is_licence_file.alias("is_licence_file"))
    covering = (
        places.where("is_licence_file")
        .join(own, F.col("doc_id").eqNullSafe(F.col("own_id")))
        .groupBy(F.col("folder").alias("from_folder"))
        .agg(F.max(F.struct("cosine", "licence")).alias("best"))
        .select("from_folder", F.col("best.licence").alias("from_licence"), F.col("best.cosine").alias("from_cosine"))
    )
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    inherited = (
        places.where("path is not null")
        .select("folder")
        .distinct()
        .select("folder", F.explode(F.array_distinct(F.array_append(above, F.lit("")))).alias("from_folder"))
        .join(covering, "from_folder")
        .withColumn("depth", F.length("from_folder"))
        .groupBy(F.col("folder").alias("of_folder"))
        .agg(F.max(F.struct("depth", "from_folder", "from_licence", "from_cosine")).alias("nearest"))
        .select("of_folder", "nearest.*")
    )
    return (
        places.join(own, F.col("doc_id").eqNullSafe(F.col("own_id")), "left")
        .join(inherited, F.when(F.col("path").isNotNull(), F.col("folder")) == F.col("of_folder"), "left")
        .select(
            "doc_id",
            "path",
            F.coalesce("licence", "from_licence").alias("licence"),
            F.coalesce("cosine", "from_cosine").alias("cosine"),
            F.when(F.col("licence").isNull(), F.col("from_folder")).alias("inherited_from"),
        )
    )
