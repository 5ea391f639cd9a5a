"""Licence texts and notices in documents, found by the digest of a canonical form.

Copies of a licence differ in case, punctuation, line breaks, the copyright line and a
few spellings.  The canonical form takes all that out, and a hash join finds its digest
among those of known licences.  A document matches as a whole, and so does each of its
lines, which is where notices stand.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.tables import table_path

_WORD = re.compile(r"[^\W_]+")
#: A line that starts with a copyright statement, not with a sentence about copyright.
_COPYRIGHT = re.compile(r"""\W*(?:©|\(c\)\s*(?:copyright|\d{4})|copyright\s*(?:©|\(c\)|[\[<{]|\d{4})|
 (?-i:Copyright|COPYRIGHT)\s(?!\s*(?:holders?|owners?|notices?|laws?|licen[sc]e|and|or|on|in|interest|status|disclaimers?)\b))""", re.I | re.X)
#: What a licence goes on with after the statement on the same line.
_TERMS = re.compile(r"\b(?:permission is hereby granted|permission to use|redistribution and use|licensed under|released under)\b", re.I)

#: Spellings that licence texts use for each other: (written, canonical).
EQUIVALENT = (
    ("licence", "license"), ("licenced", "licensed"), ("sub license", "sublicense"), ("non commercial", "noncommercial"),
    ("copyright owner", "copyright holder"), ("acknowledgement", "acknowledgment"), ("favour", "favor"),
    ("organisation", "organization"), ("per cent", "percent"),
    ("version 2 0", "version 2"), ("version 3 0", "version 3"), ("https", "http"),
)

_PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
    "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
    "notice and this permission notice shall be included in all copies or substantial portions of the Software. ")
_AS_IS = (
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO "
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS "
    "OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_USE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_AUTHOR_AS_IS = (
    " THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL "
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN "
    "ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
    "THIS SOFTWARE.")

#: Whole licence texts, without their copyright lines.
TEXTS = {
    "MIT": ("MIT License\n\n" + _PERMISSION + _AS_IS, "The MIT License (MIT)\n\n" + _PERMISSION + _AS_IS, _PERMISSION + _AS_IS),
    "ISC": ("ISC License\n\n" + _USE + ", provided that the above copyright notice and this permission notice appear in all "
            "copies." + _AUTHOR_AS_IS,
            _USE + ", provided that the above copyright notice and this permission notice appear in all copies." + _AUTHOR_AS_IS),
    "0BSD": (_USE + "." + _AUTHOR_AS_IS, "Zero-Clause BSD\n\n" + _USE + "." + _AUTHOR_AS_IS),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License.",),
}

#: Names that one-line notices use for a licence.
NAMES = {
    "MIT": ("MIT License", "MIT"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2", "GPL-2.0"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3", "GPLv3", "GPL-3.0"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL-3.0"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPL-3.0"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL-2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License", "BSD-3-Clause"),
    "ISC": ("ISC License", "ISC"),
    "CC0-1.0": ("CC0 1.0", "CC0-1.0", "CC0 1.0 Universal"),
    "CC-BY-4.0": ("CC BY 4.0", "CC-BY-4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
}
_OPENINGS = ("Licensed under {}", "Released under {}", "Distributed under {}", "Available under {}",
             "This work is licensed under {}", "This software is licensed under {}", "This project is licensed under {}",
             "SPDX-License-Identifier: {}", "License: {}")


def known_licenses() -> dict[str, set[str]]:
    """The whole texts above and in ``license_texts``, and every opening with every name.

    Long licences are known with and without the advice that follows their terms.
    """
    known = {name: set(texts) for name, texts in TEXTS.items()}
    for file in resources.files("cartwheel.llm").joinpath("license_texts").iterdir():
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        known.setdefault(name, set()).update((text, terms, terms + end))
        if name.startswith("BSD"):
            known[name].update(f"{title}\n{text}" for title in NAMES[name])
    for license_id, names in NAMES.items():
        known.setdefault(license_id, set()).update(
            opening.format(article + name) for opening in _OPENINGS for name in names for article in ("", "the ", "a "))
    return known


def _canonical_lines(text: str) -> list[str]:
    """Each line's words in lower case, without a copyright statement at its start."""
    lines = []
    for line in text.split("\n"):
        if _COPYRIGHT.match(line):
            terms = _TERMS.search(line)
            line = line[terms.start():] if terms else ""
        lines.append(" ".join(_WORD.findall(line.lower())))
    return lines


def _one_spelling(text: str) -> str:
    text = f" {text} "
    for written, meant in EQUIVALENT:
        if written in text:
            text = text.replace(f" {written} ", f" {meant} ")
    return text.replace(" all rights reserved ", " ").strip()


def canonical(text: str) -> str:
    """The text in lower case, without copyright statements and punctuation, in one spelling."""
    return _one_spelling(" ".join(filter(None, _canonical_lines(text))))


def digest(text: str) -> bytes:
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=16).digest()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each whole text and of each of its lines that has words."""
    for batch in batches:
        rows, whole, digests = [], [], []
        for row, text in enumerate(batch.column(1).to_pylist()):
            lines = [line for line in _canonical_lines(text or "") if line]
            units = [_one_spelling(" ".join(lines)), *map(_one_spelling, lines)] if lines else []
            rows += [row] * len(units)
            whole += [i == 0 for i in range(len(units))]
            digests += map(digest, units)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(whole, pa.bool_()), pa.array(digests, pa.binary())],
            ["doc_id", "whole", "digest"])


def license_matches(documents: DataFrame, known: dict[str, set[str]]) -> DataFrame:
    """(doc_id, license_id, notices) for every document.

    ``known`` has the texts of each licence.  ``license_id`` is the licence that the
    whole text is, or null.  ``notices`` lists the licences that single lines are,
    sorted; it is empty for texts without any and for empty and null ones.  A text
    known for several licences stands for the first by name.
    """
    by_digest = {digest(canonical(text)): name for name in sorted(known, reverse=True) for text in known[name] if canonical(text)}
    digests = documents.sparkSession.createDataFrame(
        [(bytearray(d), name) for d, name in by_digest.items()], "digest binary, license_id string")
    kind = documents.schema["doc_id"].dataType.simpleString()
    units = documents.select("doc_id", "text").mapInArrow(_digests, f"doc_id {kind}, whole boolean, digest binary")
    found = units.join(digests, "digest").groupBy("doc_id").agg(
        F.min(F.when(F.col("whole"), F.col("license_id"))).alias("license_id"),
        F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license_id")))).alias("notices"))
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", "license_id", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document holds."""
    return license_matches(spark.read.parquet(table_path(tables_dir, "documents")), known_licenses())
