"""License scan: recognise whole license texts and notices by a digest of their canonical form.

Texts are brought to one form (case, punctuation, copyright lines and
spellings no longer differ) and hashed; equal digests mean the same license.
Inside a longer text, notices are looked up line by line, and as runs of a few
lines, since headers of source files are often broken over several.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spellings that count as equal; the first becomes the second.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sublicence": "sublicense", "organisation": "organization",
             "authorised": "authorized", "favour": "favor", "honour": "honor", "whilst": "while", "v2": "version 2",
             "v3": "version 3", "https": "http", "noncommercial": "nc"}

#: Known notices and short license texts, by SPDX name.
KNOWN_TEXTS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License v3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License
as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."""),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License
as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""),
    ("LGPL-2.1", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."""),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""),
    ("ISC", """ISC License

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""),
)
#: Titles that may stand above the short licenses, or be left out.
TITLES = {"MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"), "ISC": ("ISC License", "The ISC License"),
          "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "BSD License"),
          "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "BSD License")}
_TERMS_END = "END OF TERMS AND CONDITIONS"
#: Lines over which a notice may be broken.
NOTICE_LINES = 5

_YEAR = r"((19|20)\d\d|yyyy|year)\b"
#: A line that says who holds the copyright, not one of a sentence about copyright.
_OWNER_LINE = (rf"^[^\p{{L}}\p{{N}}]*(copyright[^\p{{L}}\p{{N}}]*(\(c\)|©|{_YEAR})|\(c\)[^\p{{L}}\p{{N}}]*{_YEAR}|©)")
#: The same without a sign or year: a line between blank ones.
_OWNER_PARAGRAPH = r"(\A|\n[^\S\n]*\n)[^\p{L}\p{N}\n]*copyright\b[^\n]*(?=\n[^\S\n]*\n|\s*\z)"

#: The name that a BSD license protects differs from owner to owner.
_ENDORSERS = r"\b(neither the name) .{1,200}? (?=nor the names of )"


def canonical_lines(text: Column) -> Column:
    """The lines of ``text`` in lower case and one spelling, words separated by one space.

    Copyright lines and lines without a letter or digit are left out; a null text has no lines.
    """
    def plain(line: Column) -> Column:
        words = F.trim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " "))
        return F.when(line.rlike(_OWNER_LINE), "").otherwise(words)

    def spelled(line: Column) -> Column:
        usual = line
        for variant, word in SPELLINGS.items():
            usual = F.regexp_replace(usual, rf"\b{variant}\b", word)
        return F.when(line.rlike(r"\b(" + "|".join(SPELLINGS) + r")\b"), usual).otherwise(line)

    lines = F.transform(F.split(F.regexp_replace(F.lower(text), _OWNER_PARAGRAPH, "$1"), "\n"), plain)
    return F.coalesce(F.transform(F.filter(lines, lambda line: line != ""), spelled), F.array().cast("array<string>"))


def _whole(lines: Column) -> Column:
    """A text given as canonical lines in one piece; empty without any."""
    return F.regexp_replace(F.array_join(lines, " "), _ENDORSERS, "$1")


def _runs(lines: Column, sizes: list[int]) -> Column:
    """Every run of up to :data:`NOTICE_LINES` lines that has one of ``sizes`` characters; no other can be a known text."""
    from_line = lambda at: F.transform(F.sequence(F.lit(1), F.lit(NOTICE_LINES)), lambda n: F.array_join(F.slice(lines, at + 1, n), " "))
    known = F.array(*map(F.lit, sizes)).cast("array<int>")
    return F.flatten(F.transform(lines, lambda _, at: F.filter(from_line(at), lambda run: F.array_contains(known, F.length(run)))))


def _forms(license_: str, text: str) -> set[str]:
    """``text`` and the other forms in which a license is usually given."""
    if license_ in TITLES and len(text) > 500:
        body = re.sub(r"\A[^\n]* License\n", "", text)
        bodies = {body, re.sub(r"(?m)^\s*\d\. ", "", body), *_numbered(body)}
        return {f"{title}\n{reserved}\n{b}" for title in ("", *TITLES[license_]) for reserved in ("", "All rights reserved.") for b in bodies}
    terms, end, _ = text.partition(_TERMS_END)
    return {text, terms, terms + end}


def _numbered(text: str) -> list[str]:
    """``text`` with numbers for the bullets of its list, if it has one."""
    first, *items = re.split(r"(?m)^\s*\* ", text)
    return ["".join([first, *(f"{k}. {item}" for k, item in enumerate(items, 1))])] if items else []


def full_texts() -> list[tuple[str, str]]:
    """The license texts that come with the package, as (license, text); a file is named after its license."""
    files = resources.files("satlake.llm").joinpath("license_texts").iterdir()
    return sorted((f.name.removesuffix(".txt").split("_")[0], f.read_text("utf-8")) for f in files if f.name.endswith(".txt"))


def identifier_lines(licenses: set[str]) -> set[tuple[str, str]]:
    """The machine-readable lines that name ``licenses``; those of GNU also say whether later versions are allowed."""
    ends = lambda name: ("", "-only", "-or-later") if name.startswith(("GPL", "LGPL", "GFDL")) else ("",)
    return {(name, f"SPDX-License-Identifier: {name}{end}") for name in licenses for end in ends(name)}


def known_licenses(spark, texts=None) -> DataFrame:
    """``texts`` as a table (license, text); by default all known notices and license texts in their usual forms."""
    if texts is None:
        known = [*KNOWN_TEXTS, *full_texts()]
        texts = sorted({(name, form) for name, text in known for form in _forms(name, text)} | identifier_lines({name for name, _ in known}))
    return spark.createDataFrame(list(texts), "license string, text string")


def scan_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, the license its whole text is, and the licenses its lines declare.

    ``known`` has ``license`` and ``text``.  ``text_license`` is null unless the
    whole text is a known one; ``line_licenses`` lists the licenses named by
    single lines or by up to :data:`NOTICE_LINES` lines together, sorted.  Texts
    without a letter or digit match nothing, nor do null and empty ones.  If
    several licenses share a canonical text, the first by name counts.  Rows
    that share an id are scanned together.  An empty table gives an empty
    result.  Other columns are ignored.
    """
    table = (known.select("license", _whole(canonical_lines(F.col("text"))).alias("text")).where("text != ''")
             .groupBy(F.sha2("text", 256).alias("digest")).agg(F.min("license").alias("license"), F.max(F.length("text")).alias("size")))
    sizes = [row["size"] for row in table.select("size").distinct().orderBy("size").collect()]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lines = rows.select("id", canonical_lines(F.col("text")).alias("lines"))
    # The whole text comes first, then the runs of its lines.
    units = lines.select("id", F.posexplode(F.concat(F.array(_whole(F.col("lines"))), _runs(F.col("lines"), sizes))).alias("unit", "text"))
    units = units.where(F.length("text").isin(sizes))
    found = (units.select("id", "unit", F.sha2("text", 256).alias("digest")).join(table, "digest")
             .groupBy("id").agg(F.min(F.when(F.col("unit") == 0, F.col("license"))).alias("text_license"),
                                F.sort_array(F.collect_set(F.when(F.col("unit") > 0, F.col("license")))).alias("line_licenses")))
    return rows.select("id").join(found, "id", "left").select(
        F.col("id").alias(id_col), "text_license",
        F.coalesce("line_licenses", F.array().cast("array<string>")).alias("line_licenses"))
