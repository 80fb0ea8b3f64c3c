"""Licence notices in documents, by similarity to known licence texts.

Lines and paragraphs are compared with templates by the Dice coefficient of their sets of word
pairs.  Sizes alone rule out most templates: sets that differ too much in size cannot reach the
required similarity.  All work is done by SQL functions inside one scan.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Dice coefficient from which a text counts as a licence notice.
SIMILARITY = 0.75

#: Licences with the names that short notices give them.
LICENSE_NAMES = {
    "MIT": "MIT License",
    "ISC": "ISC License",
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "MPL-2.0": "Mozilla Public License, version 2.0",
    "CC0-1.0": "CC0 1.0",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
    "CC-BY-NC-ND-4.0": "CC BY-NC-ND 4.0",
}
#: What short notices say about a licence.
NOTICE_FORMS = ("Licensed under {}.", "Released under {}.", "This work is licensed under {}.")

#: Paragraphs of licence texts and of the notices that they ask for.
LICENSE_PARAGRAPHS = [
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def license_templates() -> list[tuple[str, str]]:
    """(licence, text) of all templates."""
    short = [
        (key, form.format(("the " if "License" in name else "") + name))
        for key, name in LICENSE_NAMES.items()
        for form in NOTICE_FORMS
    ]
    return short + LICENSE_PARAGRAPHS


def _words(text: Column) -> Column:
    """Letters and digits in lower case, without punctuation."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _template_pairs(text: str) -> list[str]:
    """The word pairs of a template, as ``_word_pairs`` gives them for a notice."""
    words = re.findall(r"[^\W_]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def _word_pairs(words: Column) -> Column:
    following = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    pairs = F.zip_with(words, following, lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.filter(pairs, lambda pair: pair.isNotNull()))


def scan_licenses(
    docs: DataFrame,
    templates: list[tuple[str, str]] | None = None,
    similarity: float = SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Licence notices found in documents: ``doc_id, notice, license, dice``.

    Every line of a text is compared with every template of a possible size, and so is every
    paragraph of more than one line.  A notice gets the licence of the most similar template;
    of equally similar ones, the first by name.  Documents without a notice, NULL and empty
    texts give no rows; repeated rows give repeated notices.  Other columns are not read.
    """
    # The templates are few and fixed, so they travel inside the plan as one constant.
    rows = [{"license": name, "pairs": _template_pairs(text)} for name, text in (templates or license_templates())]
    known = F.from_json(F.lit(json.dumps(rows)), "array<struct<license: string, pairs: array<string>>>")
    lines = F.split(text_column, "\n")
    paragraphs = F.filter(F.split(text_column, r"\n\s*\n"), lambda part: part.contains("\n"))
    notices = docs.select(F.col(id_column).alias("doc_id"), F.explode(F.concat(lines, paragraphs)).alias("notice"))

    def best(pairs: Column) -> Column:
        size = F.size(pairs)
        # 2 * common / (a + b) >= s needs common >= s * (a + b) / 2, and common is at most min(a, b).
        possible = F.filter(known, lambda t: 2 * F.least(size, F.size(t["pairs"])) >= similarity * (size + F.size(t["pairs"])))
        scored = F.transform(
            possible,
            lambda t: F.struct(
                (2 * F.size(F.array_intersect(pairs, t["pairs"])) / (size + F.size(t["pairs"]))).alias("dice"),
                t["license"].alias("license"),
            ),
        )
        close = F.filter(scored, lambda s: s["dice"] >= similarity)
        order = F.array_sort(close, lambda a, b: F.when(a["dice"] > b["dice"], -1).when(a["dice"] < b["dice"], 1)
                             .when(a["license"] < b["license"], -1).when(a["license"] > b["license"], 1).otherwise(0))
        return F.slice(order, 1, 1)

    # Each generator is evaluated once, so no expression below it is repeated.
    paired = notices.select("doc_id", "notice", F.explode(F.array(_word_pairs(_words(F.col("notice"))))).alias("pairs"))
    # Of its own pairs, a notice shares at least this many with its template, so with all of them.
    every = F.array(*[F.lit(pair) for pair in sorted({pair for row in rows for pair in row["pairs"]})])
    shared = F.size(F.array_intersect("pairs", every))
    paired = paired.where(shared >= similarity * F.size("pairs") / 2)
    found = paired.select("doc_id", "notice", F.explode(best(F.col("pairs"))).alias("match"))
    return found.select("doc_id", "notice", "match.license", "match.dice")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
