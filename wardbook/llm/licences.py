"""Find known licence texts by the digest of their canonical form.

Case, punctuation, white space, copyright statements and equivalent spellings are
normalised away, so any copy of a licence text has one digest, and one hash join
compares all documents with all known licences. Whole texts are looked up, and so
is every single line, since a licence notice usually stands on its own line.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.text import read_documents, whole_text

#: Spellings that licence texts use for one another.
EQUIVALENT_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "organisation": "organization",
    "noncommercial": "non commercial",
    "merchantibility": "merchantability",
    "per cent": "percent",
    "https": "http",
}

#: Licences that name their owner or add nothing but a heading, with the headings in use. The others have one of their own.
HEADINGS = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", "BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", "BSD License", "New BSD License"),
    "ISC": ("ISC License", "The ISC License"),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"),
}
#: Where the Free Software Foundation has had its office, as its licences say.
_ADDRESSES = (
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "<https://fsf.org/>",
)

# A copyright statement opens its line and ends with it, or where a notice begins. Licence
# texts also speak of copyright, and a line may break before the word; no year or name follows then.
_STATEMENT = (
    r"(?m)^[^\p{L}\p{N}\n(©]*(?:(?i:copyright)[ \t]*(?:\((?i:c)\)|©|[\[<]|\d{4})|\((?i:c)\)[ \t]*(?:(?i:copyright)|\d{4})|©|"
    r"[Cc]opyright (?:by |[Tt]he )?(?!Notice|Owner|Holder|Licen[sc]e|Law)\p{Lu})[^\n]*?"
    r"(?=(?i:all rights reserved|(?:this [a-z ]{1,40} is )?(?:licen[sc]ed|released|distributed) under|"
    r"spdx-licen[sc]e-identifier|permission (?:is|to) |redistribution and use)|$)"
)
# Where BSD texts name their owner.
_OWNERS = {
    r"neither the names? of .{1,200}? (?:nor|may) ": "neither the name of the copyright holder nor ",
    r"provided by .{1,200}? as is ": "provided by the copyright holders and contributors as is ",
    r"in no event shall .{1,200}? be liable ": "in no event shall the copyright holder or contributors be liable ",
}

#: The notices that name a licence, one wording per line. Add others as a table.
KNOWN_LICENCES = """
Apache-2.0 | Licensed under the Apache License, Version 2.0.
Apache-2.0 | SPDX-License-Identifier: Apache-2.0
Apache-2.0 | This work is licensed under the Apache License, Version 2.0.
MIT | Licensed under the MIT License.
MIT | Released under the MIT License.
MIT | SPDX-License-Identifier: MIT
MIT | This work is licensed under the MIT License.
BSD-3-Clause | Licensed under the BSD 3-Clause License.
BSD-3-Clause | SPDX-License-Identifier: BSD-3-Clause
GPL-2.0 | This work is licensed under the GNU General Public License, version 2.
GPL-2.0 | Licensed under the GNU General Public License, version 2.
GPL-3.0 | This work is licensed under the GNU General Public License, version 3.
GPL-3.0 | Licensed under the GNU General Public License, version 3.
GPL-3.0 | SPDX-License-Identifier: GPL-3.0-only
MPL-2.0 | Licensed under the Mozilla Public License, Version 2.0.
CC0-1.0 | Licensed under CC0 1.0.
CC-BY-4.0 | Licensed under CC BY 4.0.
CC-BY-SA-4.0 | Licensed under CC BY-SA 4.0.
CC-BY-NC-4.0 | Licensed under CC BY-NC 4.0.
CC-BY-ND-4.0 | Licensed under CC BY-ND 4.0.
CC-BY-NC-SA-4.0 | Licensed under CC BY-NC-SA 4.0.
CC-BY-NC-ND-4.0 | Licensed under CC BY-NC-ND 4.0.
CC-BY-4.0 | This work is licensed under a Creative Commons Attribution 4.0 International License.
CC-BY-SA-4.0 | This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.
All-Rights-Reserved | All rights reserved.
0BSD | Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.
"""


def canonical(text: Column) -> Column:
    """Letters and digits only, in lower case and common spelling, without copyright statements and owners."""
    plain = F.lower(F.regexp_replace(text, _STATEMENT, ""))
    plain = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    for spelling, common in EQUIVALENT_SPELLINGS.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(common))
    for owner, common in _OWNERS.items():
        plain = F.regexp_replace(plain, owner, common)
    return plain


def full_texts() -> list[tuple[str, str]]:
    """Licence and text of the common licences, in each form they are handed on in.

    Texts come with and without a heading, "All rights reserved", numbers before their
    conditions, and the advice on use after their end.
    """
    found = []
    for file in sorted((resources.files(__package__) / "licence_texts").iterdir(), key=lambda f: f.name):
        licence, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        forms = {text}
        if licence.startswith("BSD"):
            forms.add(re.sub(r"(?m)^\d\. ", "* ", text))
        forms |= {form.replace(_ADDRESSES[0], other) for form in forms for other in _ADDRESSES}
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        if end:
            forms |= {t.replace(_ADDRESSES[0], other) for t in (terms, terms + end) for other in _ADDRESSES}
        for heading in ("", *HEADINGS.get(licence, ())):
            for reserved in ("", "All rights reserved.\n") if licence in HEADINGS else ("",):
                found += [(licence, f"{heading}\n{reserved}{form}") for form in sorted(forms)]
    return found


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence, text``: the notices and full texts that come with the library."""
    lines = [tuple(line.split(" | ", 1)) for line in KNOWN_LICENCES.strip().splitlines()]
    return spark.createDataFrame(lines + full_texts(), "licence string, text string")


def scanned(documents: DataFrame, licences: DataFrame) -> DataFrame:
    """``doc_id, licence, whole_text``: the known licences found in each document, once each.

    ``documents`` needs ``doc_id`` and ``text``, ``licences`` has ``licence`` and ``text``.
    ``whole_text`` says that the text is nothing but the licence. NULL and blank texts and
    wordings match nothing, and rows that repeat an id are read as one document.
    """
    known = (
        licences.select("licence", F.md5(canonical(F.col("text"))).alias("digest"), canonical(F.col("text")).alias("wording"))
        .where("wording != ''")
        .select("licence", "digest")
        .distinct()
    )
    text = whole_text(F.col("text"))
    units = documents.select(
        "doc_id",
        F.explode(
            F.concat(
                F.array(F.struct(text.alias("unit"), F.lit(True).alias("whole"))),
                F.transform(F.split(text, "\n"), lambda line: F.struct(line.alias("unit"), F.lit(False).alias("whole"))),
            )
        ).alias("u"),
    )
    found = units.select("doc_id", "u.whole", F.md5(canonical(F.col("u.unit"))).alias("digest")).join(known, "digest")
    return found.groupBy("doc_id", "licence").agg(F.max("whole").alias("whole_text"))


def corpus_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the known licences it states, an empty list for none."""
    documents = read_documents(spark, folder)
    found = scanned(documents, known_licences(spark))
    listed = found.groupBy("doc_id").agg(  # at most one entry per known licence
        F.sort_array(F.collect_set("licence")).alias("licences"), F.max("whole_text").alias("is_licence")
    )
    return (
        documents.select("doc_id")
        .join(listed, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
            F.coalesce("is_licence", F.lit(False)).alias("is_licence"),
        )
    )
