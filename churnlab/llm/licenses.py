"""Find licence notices by comparing normalised text with templates, in built-in Spark expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# usual names in short notices; the key is the SPDX identifier
NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the AGPL v3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License", "Apache-2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2", "the GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3", "the GPL v3"],
    "ISC": ["the ISC License"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the LGPL v3"],
    "MIT": ["the MIT License", "the terms of the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the MPL 2.0"],
}
WORDINGS = ["Licensed under {}.", "Released under {}.", "Distributed under {}.", "Available under {}.", "This work is licensed under {}."]

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by the
Free Software Foundation, either version {1} of the License, or (at your option) any later version."""
_GNU_TITLE = """GNU {0} Version {1} Copyright (C) {2} Free Software Foundation, Inc. Everyone is permitted to copy and distribute
verbatim copies of this license document, but changing it is not allowed."""

# file headers and full texts; of texts that fill pages, the title and opening
TEXTS = {
    "AGPL-3.0": [_GNU.format("Affero General Public License", 3), _GNU_TITLE.format("Affero General Public License", 3, "2007")],
    "Apache-2.0": [
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
        License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"],
    "BSD-2-Clause": [_BSD],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
                     f"{_BSD} {_NO_ENDORSEMENT}"],
    "CC-BY-4.0": ["""Creative Commons Attribution 4.0 International Public License By exercising the Licensed Rights (defined below), You
        accept and agree to be bound by the terms and conditions of this Creative Commons Attribution 4.0 International Public License"""],
    "CC-BY-NC-4.0": ["""Creative Commons Attribution-NonCommercial 4.0 International Public License By exercising the Licensed Rights
        (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons
        Attribution-NonCommercial 4.0 International Public License"""],
    "GPL-2.0": [_GNU.format("General Public License", 2), _GNU_TITLE.format("General Public License", 2, "1989, 1991")],
    "GPL-3.0": [_GNU.format("General Public License", 3), _GNU_TITLE.format("General Public License", 3, "2007")],
    "ISC": ["""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies."""],
    "LGPL-3.0": [_GNU.format("Lesser General Public License", 3), _GNU_TITLE.format("Lesser General Public License", 3, "2007")],
    "MIT": ["""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
        use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
        the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
        shall be included in all copies or substantial portions of the Software."""],
    "MPL-2.0": ["""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Mozilla Public License Version 2.0 1. Definitions 1.1. Contributor means each individual or legal entity that creates"],
}
TEMPLATES = {k: [w.format(n) for n in NAMES[k] for w in WORDINGS] + [f"SPDX-License-Identifier: {k}"] + TEXTS.get(k, []) for k in NAMES}


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _bigrams(words: Column) -> Column:
    """Pairs of neighbouring words, in order."""
    rest = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, rest), F.slice(words, 2, rest), lambda a, b: F.concat(a, F.lit(" "), b))


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with the value computed once."""
    return F.transform(F.array(value), then)[0]


def _texts(values: list[str]) -> Column:
    """A constant array of texts without line breaks."""
    return F.split(F.lit("\n".join(values)), "\n")


def license_notices(docs: DataFrame, text_col: str = "text", templates: dict[str, str | list[str]] | None = None,
                    least: float = 0.8) -> DataFrame:
    """Append ``notices``: the licenses whose templates match somewhere in the text, each with its best ``dice``.

    Dice is twice the shared word bigrams over the bigrams of both sides.  Lines, paragraphs and, for notices
    inside other text, stretches as long as a template are compared; each counts for its closest template only.
    To reach ``least``, a part must share least/(2-least) of a template's bigrams.  So it holds one of any
    larger remainder of them, and texts without these marks are never compared.  A null or empty text has no
    notices.  A column already named ``notices`` is replaced.
    """
    templates = TEMPLATES if templates is None else templates
    bodies = [(k, b) for k, v in templates.items() for b in ([v] if isinstance(v, str) else v)]
    one = docs.sparkSession.createDataFrame(bodies, "name string, body string")
    sized = [r for r in one.select("name", _bigrams(_words(F.col("body"))).alias("pairs")).collect() if r.pairs]
    if not sized:
        raise ValueError("no template has two words")
    low, high = least / (2 - least), (2 - least) / least

    def marks(pairs: list[str]) -> list[str]:
        distinct = sorted(set(pairs), key=lambda p: (-len(p), p))  # long words are rare
        return distinct[:int(len(distinct) * (1 - low) + 1e-9) + 1]

    marked = _texts(sorted({m for r in sized for m in marks(r.pairs)}))
    known = F.array(*[F.struct(F.lit(r.name).alias("license"), _texts(r.pairs).alias("pairs"), _texts(marks(r.pairs)).alias("marks"),
                               F.lit(len(set(r.pairs))).alias("n")) for r in sized])
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))

    def score(pairs: Column, t: Column) -> Column:
        dice = 2.0 * F.size(F.array_intersect(pairs, t["pairs"])) / (F.size(F.array_distinct(pairs)) + t["n"])
        return F.struct(dice.alias("dice"), t["license"].alias("license"))

    def in_parts(close: Column) -> Column:
        parts = F.array_distinct(F.concat(F.split(text, r"\R"), F.split(text, r"\R\s*\R")))
        paired = F.transform(parts, lambda p: F.array_distinct(_bigrams(_words(p))))
        return F.transform(paired, lambda p: F.array_max(F.transform(
            F.filter(close, lambda t: F.size(p).between(low * t["n"], high * t["n"])), lambda t: score(p, t))))

    def in_stretches(pairs: Column, found: Column, close: Column) -> Column:
        places = F.filter(F.sequence(F.lit(1), F.size(pairs)), lambda i: F.array_contains(found, F.get(pairs, i - 1)))

        def closest(i: Column) -> Column:
            def stretch(t: Column) -> Column:
                start = i - F.array_position(t["pairs"], F.get(pairs, i - 1)).cast("int") + 1
                return F.slice(pairs, F.greatest(start, F.lit(1)), F.size(t["pairs"]) + F.least(start - 1, F.lit(0)))
            having = F.filter(close, lambda t: F.array_contains(t["pairs"], F.get(pairs, i - 1)))
            return F.array_max(F.transform(having, lambda t: score(stretch(t), t)))
        return F.transform(places, closest)

    def matches(pairs: Column, found: Column) -> Column:
        return _let(F.filter(known, lambda t: F.arrays_overlap(t["marks"], found)),
                    lambda close: F.filter(F.concat(in_parts(close), in_stretches(pairs, found, close)), lambda s: s["dice"] >= least))

    def best(all_: Column) -> Column:
        return F.transform(F.array_sort(F.array_distinct(F.transform(all_, lambda s: s["license"]))), lambda name: F.struct(
            name.alias("license"), F.array_max(F.transform(F.filter(all_, lambda s: s["license"] == name), lambda s: s["dice"])).alias("dice")))

    none = F.array().cast("array<struct<license:string,dice:double>>")
    return docs.withColumn("notices", _let(_bigrams(_words(text)), lambda pairs: _let(
        F.array_intersect(pairs, marked), lambda found: F.when(F.size(found) > 0, _let(matches(pairs, found), best)).otherwise(none))))
