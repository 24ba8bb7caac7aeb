"""Licence texts and notices, recognised by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, spelling and
the copyright line. The canonical form has none of these, so equal digests mean
equal licences, and a hash join finds them. Whole texts are looked up, and single
lines, which catches notices. Built-in functions only.

A null or empty text matches nothing. Rows that share a doc_id stay apart.
"""

from __future__ import annotations

import re
from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence texts use for the same thing.
EQUIVALENT = {
    "licence": "license",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "co owner": "coowner",
    "copyright holder": "copyright owner",
    "favour": "favor",
    "honour": "honor",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "fulfil ": "fulfill ",
    "wilful": "willful",
    "per cent": "percent",
}

#: Names by which notices call a licence.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3"],
    "ISC": ["ISC License"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "MIT": ["MIT License", "MIT Licence (MIT)"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
}
NOTICES = [
    "{}",
    "Licensed under {}",
    "Licensed under the {}",
    "Released under {}",
    "Released under the {}",
    "Distributed under the {}",
    "This work is licensed under {}",
    "This work is licensed under the {}",
]

#: Short licences in full, without their copyright lines.
FULL_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of
this software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
}

BSD_TERMS = [
    """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:""",
    """1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.""",
    """2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.""",
    """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.""",
    """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
]
FULL_TEXTS["BSD-2-Clause"] = "\n\n".join([*BSD_TERMS[:3], BSD_TERMS[4]])
FULL_TEXTS["BSD-3-Clause"] = "\n\n".join(BSD_TERMS)

#: Licences whose full texts are files in the folder license_texts.
LONG = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0"]


def canonical(text: Column) -> Column:
    """Lower case, words only, one line per line; without copyright lines."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    unsigned = F.regexp_replace(
        lower, r"(?m)^[^\p{L}\p{N}\n©]*+(?:copyright\b(?=[^\n]*(?:[0-9]{4}|\(c\)|©))|\(c\)|©|all rights reserved)[^\n]*+", ""
    )
    words = F.regexp_replace(unsigned, r"[^\p{L}\p{N}\n]+", " ")
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), EQUIVALENT.items(), words)


def digest(text: Column) -> Column:
    """A digest of a canonical text or line, null if it has no words."""
    words = F.btrim(text)
    return F.when(words != "", F.sha2(words, 256))


def one_line(text: Column) -> Column:
    return F.regexp_replace(text, r"[ \n]+", " ")


def full_texts() -> list[tuple[str, str]]:
    """(license, text) for whole texts in the forms in which they are handed on:
    short ones with or without a title and numbers, long ones with or without
    the advice that follows their terms."""
    rows = []
    for name, text in FULL_TEXTS.items():
        titles = ["", *(f"{the}{title}\n" for title in NAMES[name] for the in ("", "The "))]
        forms = {text, re.sub(r"(?m)^[0-9]\. ", "* ", text)}
        rows.extend((name, title + form) for title in titles for form in forms)
    for name in LONG:
        text = (files("ratewatch.llm") / "license_texts" / f"{name}.txt").read_text("utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        rows.extend((name, form) for form in {text, terms, terms + end})
    return rows


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, text) for the notices and full texts above."""
    rows = [(k, n.format(name)) for k, names in NAMES.items() for name in names for n in NOTICES]
    return spark.createDataFrame([*rows, *full_texts()], "license string, text string")


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Per document: doc_id, `license` if the whole text is a known one, and
    `notices`, the sorted licences that single lines state. `known` has one row
    (license, text) per text to recognise; of several licences with the same
    canonical text the first by name is reported."""
    table = (
        known.select("license", digest(one_line(canonical(F.col("text")))).alias("digest"))
        .where("digest is not null")
        .groupBy("digest")
        .agg(F.min("license").alias("license"))
    )
    units = docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), canonical(F.col("text")).alias("text")
    ).select(
        "row",
        "doc_id",
        F.posexplode(
            F.concat(
                F.array(digest(one_line(F.col("text")))),
                F.array_distinct(F.transform(F.split("text", "\n"), digest)),
            )
        ).alias("nth", "digest"),
    )
    return (
        units.join(table, "digest", "left")
        .groupBy("row")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.max(F.when(F.col("nth") == 0, F.col("license"))).alias("license"),
            F.array_sort(F.collect_set(F.when(F.col("nth") > 0, F.col("license")))).alias("notices"),
        )
        .drop("row")
    )
