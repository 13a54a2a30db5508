"""Licence scans: whole texts and single lines looked up among known licences by canonical digest.

Before hashing, a text loses its title, copyright lines, the names of its
holders, case, punctuation and white space, and takes one spelling of each word
that licences write in several ways.
Two texts with the same wording then have the same digest.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixspark.functions.joins import small_side

# Licence names and full wordings. Short notices stand for the licence they name.
KNOWN = {
    file.name.removesuffix(".txt"): file.read_text("utf-8")
    for file in (resources.files("mixspark.llm") / "licence_texts").iterdir() if file.name.endswith(".txt")
}
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT"],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.", "Released under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License");',
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance',
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-only",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "CC0-1.0": ["Released under CC0 1.0.", "SPDX-License-Identifier: CC0-1.0"],
}
# Spellings that mean the same in a licence, after case and punctuation are gone.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sub license": "sublicense", "non infringement": "noninfringement",
    "organisation": "organization", "favour": "favor", "copyright owner": "copyright holder", "acknowledgement": "acknowledgment",
    "https ": "http ", "modify and or distribute": "modify and distribute", "notice including the next paragraph": "notice",
    "59 temple place suite 330 boston ma 02111 1307": "51 franklin street fifth floor boston ma 02110 1301",
}
# What the canonical text of a licence may begin with, and where it names the holders.
TITLE = (
    r"^(?:(?:the )?(?:mit|isc|zlib|(?:\w+ clause |new |modified |simplified |revised )?bsd)(?: \d clause)?(?: new or revised| simplified)? license"
    r"(?: mit| expat| x11| isc| zlib)? |apache license version 2 0 january 2004 (?:http www apache org licenses )?"
    r"|gnu (?:lesser |library )?general public license version \d(?: \d)? (?:\d+ )?\w+ \d{4} |mozilla public license version \d \d )+(?=.)"
)
HOLDERS = r"\b(neither the names? of|software is provided by|in no event shall) .{1,200}? (nor the names of|as is|be liable)\b"
APPENDIX = re.compile(r"(END OF TERMS AND CONDITIONS).*", re.DOTALL)  # how to apply a licence, which many copies leave out


def canonical(text: Column) -> Column:
    """The wording of a licence text, without its title, holders and lines that begin with a copyright mark."""
    text = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\n©]*(copyright|©|\(c\))[^\n]*(\d{4}|©|\(c\)|yyyy)[^\n]*$", " ")
    text = F.regexp_replace(text, r"(?m)^[^\p{L}\n]*all rights reserved[^\p{L}\n]*$", " ")
    text = F.btrim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for other, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(other), F.lit(usual))
    return F.regexp_replace(F.regexp_replace(text, TITLE, ""), HOLDERS, "$1 $2")


def known_licences(texts: DataFrame) -> DataFrame:
    """digest, licence from known wordings (licence, text)."""
    digest = F.sha2(canonical(F.col("text")), 256).alias("digest")
    return texts.select(digest, "licence").groupBy("digest").agg(F.min("licence").alias("licence"))


def built_in(df: DataFrame) -> DataFrame:
    whole = {(name, form) for name, text in KNOWN.items() for form in (text, APPENDIX.sub(r"\1", text), APPENDIX.sub("", text))}
    rows = [*whole, *((name, notice) for name, notices in NOTICES.items() for notice in notices)]
    return df.sparkSession.createDataFrame(rows, "licence string, text string")


def scan_licences(docs: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, licence, line_licences.

    `licence` is that of the whole text, `line_licences` the sorted names of
    those that single lines state; null and empty where there is none. `texts`
    (licence, text) replaces the built-in wordings.
    """
    known = known_licences(built_in(docs) if texts is None else texts)
    rows = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    parts = rows.select("doc_id", "row", F.posexplode_outer(F.concat(F.array("text"), F.split("text", "\n"))).alias("part", "text"))
    parts = parts.select("doc_id", "row", "part", F.sha2(canonical(F.col("text")), 256).alias("digest"))
    found = parts.join(small_side(known), "digest", "left")
    # The parts of a document stand together in its partition, so nearly all of this adds up before the shuffle.
    return found.groupBy("row", "doc_id").agg(
        F.max(F.when(F.coalesce("part", F.lit(0)) == 0, F.col("licence"))).alias("licence"),
        F.sort_array(F.collect_set(F.when(F.col("part") > 0, F.col("licence")))).alias("line_licences"),
    ).drop("row")
