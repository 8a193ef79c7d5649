"""Licence recognition by sentences and ordered rules, in built-in functions only.

A text is cut into sentences; each is reduced to lower-case words with its
version number set aside and looked up among known licence sentences.  The
identifiers found, in text order, are then matched against licence rules, the
longest first; a match uses up its sentences, and those on both sides of it stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read_documents

#: Known sentences after normalisation, "#" standing for a version number, and their identifiers.
SENTENCES = {
    "mit license": "mit-notice",
    "the mit license": "mit-notice",
    "released under the mit license": "mit-notice",
    "licensed under the mit license": "mit-notice",
    "this project is licensed under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-keep-notice",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement": "mit-no-warranty",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-no-endorsement",
    "licensed under the apache license version #": "apache-notice",
    "licensed under the apache license version # the license": "apache-notice",
    "you may not use this file except in compliance with the license": "apache-compliance",
    "this work is licensed under the gnu general public license version #": "gpl-notice",
    "licensed under the gnu general public license version #": "gpl-notice",
    "either version # of the license or at your option any later version": "any-later",
    "this source code form is subject to the terms of the mozilla public license v #": "mpl-notice",
    "version # of the license": "this-version",
    "apache license version # january # http www apache org licenses": "apache-notice",
    "isc license": "isc-notice",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "all rights reserved": "all-rights-reserved",
}

#: The family of GNU licences by the word in their name, and what their headers say.
GNU = {"": "gpl", "lesser ": "lgpl", "library ": "lgpl", "affero ": "agpl"}
for word, name in GNU.items():
    terms = f"you can redistribute it and or modify it under the terms of the gnu {word}general public license"
    publisher = "as published by the free software foundation"
    for opening in ("", "this program is free software ", "this library is free software "):
        SENTENCES |= {
            f"{opening}{terms} {publisher}": f"{name}-grant",
            f"{opening}{terms} {publisher} either version # of the license or at your option any later version": f"{name}-or-later",
            f"{opening}{terms} {publisher} version # of the license": f"{name}-notice",
            f"{opening}{terms} version # {publisher}": f"{name}-notice",
        }
    SENTENCES |= {f"spdx license identifier {name} # or later": f"{name}-or-later", f"spdx license identifier {name} # only": f"{name}-notice", f"spdx license identifier {name} #": f"{name}-notice"}

#: Creative Commons licences by the terms in their name.
COMMONS = {
    "": "cc-by", " sharealike": "cc-by-sa", " noncommercial": "cc-by-nc", " noderivatives": "cc-by-nd",
    " noncommercial sharealike": "cc-by-nc-sa", " noncommercial noderivatives": "cc-by-nc-nd",
}
for terms, name in COMMONS.items():
    short = name.replace("-", " ")
    SENTENCES |= {f"{start} {short} #": name for start in ("licensed under", "this work is licensed under", "spdx license identifier")}
    SENTENCES |= {f"this work is licensed under {a}creative commons attribution{terms} # international license": name for a in ("a ", "the ")}

SENTENCES |= {
    "spdx license identifier mit": "mit-notice",
    "spdx license identifier apache #": "apache-notice",
    "spdx license identifier isc": "isc-notice",
    "spdx license identifier mpl #": "mpl-notice",
    "spdx license identifier bsd # clause": "bsd-notice",
}

#: A sentence that names an organisation, and how it is known.
NAMED = (r"^neither the names? of .+ nor the names of (?:its |other |any )?contributors", "neither the name of the copyright holder nor the names of its contributors")

#: Licence ("#" standing for its version, which else follows the name) and the sentences that make it, in order.  Earlier rules are tried first.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-no-endorsement")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-notice", "mit-grant", "mit-keep-notice", "mit-no-warranty")),
    ("MIT", ("mit-grant", "mit-keep-notice", "mit-no-warranty")),
    ("MIT", ("mit-notice",)),
    ("Apache", ("apache-notice", "apache-compliance")),
    ("Apache", ("apache-notice",)),
    *((f"{name.upper()}-or-later", parts) for name in ("agpl", "lgpl", "gpl") for parts in ((f"{name}-grant", "any-later"), (f"{name}-or-later",))),
    *((name.upper(), parts) for name in ("agpl", "lgpl", "gpl") for parts in ((f"{name}-grant", "this-version"), (f"{name}-notice",))),
    ("BSD-#-Clause", ("bsd-notice",)),
    ("ISC", ("isc-notice", "isc-grant")),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-notice",)),
    ("MPL", ("mpl-notice",)),
    *((name.upper(), (name,)) for name in COMMONS.values()),
    ("Proprietary", ("all-rights-reserved",)),
)

#: Marks of comments, headings and quotes around a line.
LINE_MARKS = r"(?m)^[ \t]*(?:<!--|--+|//+|/\*+|\*+/?|#+|;+|%+|>+)[ \t]*|[ \t]*(?:\*+/|-->)[ \t]*$"
#: A line that starts like a new sentence, and the names in licences that also start wrapped lines.
NEW_LINE = r"\n(?=[A-Z][a-z])"
NAMES = r"(?!\n(?:Affero|Apache|Attribution|Code|Commons|Creative|Form|Foundation|Free|General|International|Lesser|Library|License|Mozilla|Public|Software|Source|Version)\b)"
#: Sentences end at a mark before white space, but not in "v. 2" or a licence tag, at an empty line, at the end of a tag, and at a new line that doesn't go on with a name.
SENTENCE_END = rf"(?<=[.!?;:])(?<!\b[vV]\.)(?<!-Identifier:)\s+|\n\s*\n|\n(?<=-Identifier:[^\n]{{1,60}}\n)|{NAMES}{NEW_LINE}"
VERSION = r"\b\d+(?:\.\d+)*\b"


def sentence_identifiers(text: Column) -> Column:
    """Identifiers of the known licence sentences of a text in order, each as ``identifier@version``."""
    known = F.create_map(*(F.lit(x) for pair in SENTENCES.items() for x in pair))

    def identify(sentence: Column) -> Column:
        words = F.trim(F.regexp_replace(F.regexp_replace(F.translate(F.lower(sentence), "#", " "), VERSION, "#"), "[^a-z#]+", " "))
        words = F.regexp_replace(words, *NAMED)
        return F.concat(F.try_element_at(known, words), F.lit("@"), F.regexp_extract(sentence, VERSION, 0))

    def either(sentence: Column) -> Column:
        """The identifier of a whole sentence or, if it is unknown, those of its lines."""
        whole = identify(sentence)
        return F.when(whole.isNotNull(), F.array(whole)).otherwise(F.transform(F.split(sentence, NEW_LINE), identify))

    # no known sentence lacks all of these words
    likely = F.filter(F.split(F.regexp_replace(text, LINE_MARKS, ""), SENTENCE_END), lambda s: s.rlike(r"(?i)licen[sc]e|copy|redistribution|all rights|warrant|endorse"))
    return F.filter(F.flatten(F.transform(likely, either)), lambda i: i.isNotNull())


def match_rules(identifiers: Column) -> Column:
    """Licences whose rule matches a run of identifiers, and the identifiers left over."""
    rules = F.array(*(F.struct(F.lit(name).alias("licence"), F.lit(r"(?<![\w-])" + "".join(rf"{i}@[\d.]* " for i in parts)).alias("pattern")) for name, parts in RULES))
    start = F.struct(F.concat(F.array_join(identifiers, " "), F.lit(" ")).alias("left"), F.array().cast("array<string>").alias("licences"))

    def apply(state: Column, rule: Column) -> Column:
        versions = F.array_distinct(F.transform(F.regexp_extract_all(state["left"], rule["pattern"], F.lit(0)), lambda m: F.regexp_extract(m, r"@(\d[\d.]*)", 1)))
        names = F.transform(versions, lambda v: F.when(v == "", rule["licence"]).when(rule["licence"].contains("#"), F.replace(rule["licence"], F.lit("#"), v)).otherwise(F.concat_ws("-", rule["licence"], v)))
        return F.struct(F.regexp_replace(state["left"], rule["pattern"], F.lit("| ")).alias("left"), F.array_union(state["licences"], names).alias("licences"))

    return F.aggregate(rules, start, apply)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences stated in every document's whole text.

    Adds ``sentences`` (identifiers in text order), ``licences`` (distinct, in
    rule order, with the version where one is stated) and ``unmatched``
    (identifiers no rule used).  All are empty for a null or empty text.  Every
    row and other column stays; columns of those names are replaced.
    """
    found = docs.withColumn("sentences", sentence_identifiers(F.coalesce("text", F.lit(""))))
    matched = match_rules(F.col("sentences"))
    # most documents state no licence and skip the rules
    return (
        found.withColumn("_matched", F.when(F.size("sentences") > 0, matched))
        .withColumn("licences", F.coalesce("_matched.licences", F.array().cast("array<string>")))
        .withColumn("unmatched", F.filter(F.split(F.coalesce("_matched.left", F.lit("")), " "), lambda x: ~x.isin("", "|")))
        .drop("_matched")
    )


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """Licences stated in every stored document."""
    return scan_licences(read_documents(spark, base)).select("doc_id", "licences", "sentences", "unmatched")
