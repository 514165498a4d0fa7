"""Find licences by their sentences.

A text is reduced to lower-case words with marks where sentences may end.  Known
licence sentences are found from one mark to another; marks inside them do not
matter, so that wrapped, indented and commented texts read the same.  The identifiers found, in order, are matched
against licence rules.  Longer rules come first and use up what they match, so
that a licence which begins like another one is not taken for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F



def _notice(name: str) -> str:
    """Short statements that something is under a licence."""
    return (
        "(?:(?:this|the) (?:[^ |]+ ){1,3}is |it is )?(?:released|licensed|distributed|available|made available) under "
        f"(?:the )?(?:terms of the )?{name}(?: see (?:the )?(?:accompanying )?(?:file )?license(?: md| txt)?(?: file)?(?: for (?:more )?details)?)?"
    )


def _gnu_grant(name: str, version: str, later: bool) -> str:
    """The grant at the head of files under a GNU licence."""
    which = f"either version {version} of the license or at your option any later version" if later else f"version {version}(?: of the license)?(?: only)?"
    return (
        "(?:[^ |]+ ){1,6}is free software you can redistribute it and or modify it under the terms of the "
        f"gnu {name} public license as published by the free software foundation {which}"
    )


_APACHE_TERMS = "(?: the license you may not use this (?:[^ |]+ ){1,3}except in compliance with the license)?"

#: Names of people and works stand around these words, so they count within any sentence.
WAIVER = "waived all copyright and related or neighboring rights to"

#: Sentence identifier: the ways it is worded, in lower-case words; groups are those of regular expressions.
SENTENCES = {
    "mit-notice": [_notice("mit license")],
    "mit-grant": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions"
    ],
    "mit-condition": [
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"
    ],
    "apache-2-notice": [
        _notice("apache license (?:version |v )?2 0") + _APACHE_TERMS,
        f"the asf licenses this file to you under the apache license version 2 0{_APACHE_TERMS}",
    ],
    "apache-copy": ["you may obtain a copy of the license at https? www apache org licenses license 2 0"],
    "gpl-3-notice": [_notice("gnu general public license (?:version |v )?3(?: 0)?")],
    "gpl-2-notice": [_notice("gnu general public license (?:version |v )?2(?: 0)?")],
    "gpl-grant": [_gnu_grant("general", "3", True)],
    "gpl-3-only-grant": [_gnu_grant("general", "3", False)],
    "gpl-2-grant": [_gnu_grant("general", "2", True)],
    "gpl-2-only-grant": [_gnu_grant("general", "2", False)],
    "lgpl-3-grant": [_gnu_grant("lesser general", "3", True)],
    "lgpl-3-only-grant": [_gnu_grant("lesser general", "3", False)],
    "lgpl-2-1-grant": [_gnu_grant("lesser general", "2 1", True)],
    "lgpl-2-1-only-grant": [_gnu_grant("lesser general", "2 1", False)],
    "lgpl-2-grant": [_gnu_grant("library general", "2", True)],
    "agpl-3-grant": [_gnu_grant("affero general", "3", True)],
    "agpl-3-only-grant": [_gnu_grant("affero general", "3", False)],
    "mpl-2-notice": [
        "this source code form is subject to the terms of the mozilla public license v 2 0", _notice("mozilla public license (?:version |v )?2 0")
    ],
    "isc-grant": [
        "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies"
    ],
    "isc-notice": [_notice("isc license")],
    "cc0-notice": [
        _notice("(?:creative commons )?cc0 1 0(?: universal)?(?: license)?"), "cc0 1 0 universal", WAIVER,
    ],
    "cc-by-sa-4-notice": [_notice("(?:a )?(?:cc by sa|creative commons attribution sharealike) 4 0(?: international)?(?: license)?")],
    "cc-by-nc-4-notice": [_notice("(?:a )?(?:cc by nc|creative commons attribution noncommercial) 4 0(?: international)?(?: license)?")],
    "cc-by-4-notice": [_notice("(?:a )?(?:cc by|creative commons attribution) 4 0(?: international)?(?: license)?")],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
    "boost-notice": [_notice("boost software license version 1 0")],
    "bsd-grant": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"
    ],
    "bsd-source": [
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"
    ],
    "bsd-binary": [
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
        "disclaimer in the documentation and or other materials provided with the distribution"
    ],
    "bsd-endorsement": [
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission",
        "neither the names? of [^|]*?nor the names of (?:its|their) contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission",
    ],
    "all-rights-reserved": ["all rights reserved"],
}

#: Sequences of sentence identifiers and the licence they stand for, in the order they are tried.
RULES = [
    ("bsd-grant bsd-source bsd-binary bsd-endorsement", "BSD-3-Clause"),
    ("bsd-grant bsd-source bsd-binary", "BSD-2-Clause"),
    ("mit-grant mit-condition", "MIT"),
    ("apache-2-notice apache-copy", "Apache-2.0"),
    ("gpl-grant", "GPL-3.0-or-later"),
    ("gpl-3-only-grant", "GPL-3.0-only"),
    ("gpl-2-grant", "GPL-2.0-or-later"),
    ("gpl-2-only-grant", "GPL-2.0-only"),
    ("lgpl-3-grant", "LGPL-3.0-or-later"),
    ("lgpl-3-only-grant", "LGPL-3.0-only"),
    ("lgpl-2-1-grant", "LGPL-2.1-or-later"),
    ("lgpl-2-1-only-grant", "LGPL-2.1-only"),
    ("lgpl-2-grant", "LGPL-2.0-or-later"),
    ("agpl-3-grant", "AGPL-3.0-or-later"),
    ("agpl-3-only-grant", "AGPL-3.0-only"),
    ("mpl-2-notice", "MPL-2.0"),
    ("isc-grant", "ISC"),
    ("isc-notice", "ISC"),
    ("unlicense", "Unlicense"),
    ("boost-notice", "BSL-1.0"),
    ("cc0-notice", "CC0-1.0"),
    ("cc-by-sa-4-notice", "CC-BY-SA-4.0"),
    ("mit-notice", "MIT"),
    ("apache-2-notice", "Apache-2.0"),
    ("gpl-3-notice", "GPL-3.0-only"),
    ("gpl-2-notice", "GPL-2.0-only"),
    ("cc-by-nc-4-notice", "CC-BY-NC-4.0"),
    ("cc-by-4-notice", "CC-BY-4.0"),
    ("all-rights-reserved", "all rights reserved"),
]

#: Sentences may end at a mark before white space, where a comment closes, at an empty line, and at a
#: line end before a capital; comment marks may stand at the start of a line.
SENTENCE_END = r"[.!?:;]+[\"')]*(?:\s+|$)|\*/|-->|\n[^\p{L}\p{N}\n]*(?=\n|\p{Lu}|\p{N}+[.)])"
#: Every text with a known sentence holds one of these.
TELLING = r"(?i)licen[sc]e|permission|rights|redistribut|copyright|cc.by|cc0|free software"


def _across_marks(words: str) -> str:
    return words.replace(" ", r"(?: \|)? ")


def sentence_ids(text: Column) -> Column:
    """The identifiers of the licence sentences in a text, in order."""
    marked = F.lower(F.regexp_replace(text, SENTENCE_END, " | "))
    words = F.regexp_replace(F.regexp_replace(marked, r"[^\p{L}\p{N}|]+", " "), r"[ |]*\|[ |]*", " | ")
    words = F.concat(F.lit("| "), F.trim(words), F.lit(" |"))
    wordings = sorted((w for known in SENTENCES.values() for w in known), key=len, reverse=True)
    known = rf"(?<=\| )(?:{'|'.join(map(_across_marks, wordings))})(?= \|)|{_across_marks(WAIVER)}"
    named = F.transform(
        F.regexp_extract_all(words, F.lit(known), F.lit(0)),
        lambda s: F.coalesce(*(F.when(s.rlike(f"^(?:{'|'.join(map(_across_marks, known))})$"), F.lit(name)) for name, known in SENTENCES.items())),
    )
    return F.when(text.rlike(TELLING), named)


def declared_licenses(text: Column) -> Column:
    """Licences in ``SPDX-License-Identifier`` lines, without exceptions, under their present names."""
    lines = F.regexp_extract_all(text, F.lit(r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+() \t-]+)"), F.lit(1))
    plain = F.regexp_replace(F.array_join(lines, " AND "), r"(?i)\bWITH\s+\S+|--+|[()]", " ")
    names = F.filter(F.split(plain, r"\s+"), lambda n: (n != "") & ~F.upper(n).isin("AND", "OR", "-"))
    return F.array_distinct(F.transform(names, lambda n: F.regexp_replace(
        F.regexp_replace(n, r"^([AL]?GPL-\d\.\d)\+$", "$1-or-later"), r"^([AL]?GPL-\d\.\d)$", "$1-only"
    )))


def matched_licenses(sentences: Column) -> Column:
    """Licences whose rules occur in a sequence of identifiers, in the order of the rules."""
    rules = F.array(*(F.struct(F.lit(f" {ids} ").alias("ids"), F.lit(name).alias("name")) for ids, name in RULES))
    # Each identifier has a space of its own on both sides, so that neighbours can match apart.
    sequence = F.concat(F.lit(" "), F.array_join(sentences, " "), F.lit(" "))
    return F.array_distinct(
        F.aggregate(
            rules,
            F.struct(sequence.alias("rest"), F.array().cast("array<string>").alias("found")),
            lambda state, rule: F.struct(
                F.replace(state["rest"], rule["ids"], F.lit(" | ")).alias("rest"),
                F.when(F.contains(state["rest"], rule["ids"]), F.concat(state["found"], F.array(rule["name"])))
                .otherwise(state["found"]).alias("found"),
            ),
            lambda state: state["found"],
        )
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences of each document of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``sentences`` (identifiers in order) and ``licenses``;
    licences named in SPDX lines come last.  Both are empty for null texts and
    texts without a known licence sentence.
    """
    text, none = F.col("text").cast("string"), F.array().cast("array<string>")
    found = docs.select(
        "doc_id", F.coalesce(sentence_ids(text), none).alias("sentences"),
        F.when(text.contains("SPDX-License-Identifier:"), declared_licenses(text)).otherwise(none).alias("declared"),
    )
    return found.select("doc_id", "sentences", F.array_union(matched_licenses(F.col("sentences")), "declared").alias("licenses"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences stated in the ``documents`` table."""
    return scan_licenses(spark.read.parquet(f"{base_dir}/documents.parquet"))
