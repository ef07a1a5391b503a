"""Licence scan: which documents carry the notice of a known licence.

Passages are compared with templates by the Dice coefficient over their distinct word bigrams. Both
sides are normalised first: lower case, and anything but letters and digits becomes one space.
Braces in a template mark the words that tell its licence and version from others. A passage must
have all of them, and the first ones say where to look: around each place where they occur, the
passage with the template's number of words is compared, whatever stands before and after it. Lines
and paragraphs with these words are compared as a whole too, for notices with words put in between.

Of passages that overlap by more than half, only the one that shares most with its template counts,
so each passage speaks for one licence.

Null and empty texts match nothing. Rows that repeat an id add up to one result for that id.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.llm.common import documents, text_of

MIN_DICE = 0.8

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: ")
_BSD_CLAUSES = _BSD + (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided ")
_ENDORSE = ("the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
            "this software without specific prior written permission.")


def _gnu(name: str, version: str) -> list[str]:
    """The usual notices of a licence of the GNU family."""
    return [f"This work is licensed under the {{{name}}}, {{version {version}}}.",
            f"Licensed under the {{{name} v{version}}}.",
            f"{{{name} Version {version}}}",
            f"you can redistribute it and/or modify it under the terms of the {{{name}}} as published by the Free Software "
            f"Foundation, either {{version {version} of}} the License, or (at your option) any later version.",
            f"you can redistribute it and/or modify it under the terms of the {{{name}}} as published by the Free Software "
            f"Foundation; {{version {version}}}."]


def _creative(name: str, code: str, version: str) -> list[str]:
    """The usual notices of a Creative Commons licence."""
    region = "International" if version == "4.0" else "Unported"
    return [f"Licensed under {{CC {code} {version}}}.",
            f"This work is licensed under a Creative Commons {{{name} {version}}} {region} License."]


#: SPDX identifiers with the usual wordings of each licence's notice. ``BSD`` stands for a notice that
#: doesn't say which of the BSD licences it opens.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0}."),
    ("Apache-2.0", "Licensed under the {Apache License 2.0}."),
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0} (the License); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the {MIT License}."),
    ("MIT", "Licensed under the {MIT License}."),
    ("MIT", "The {MIT License (MIT)}"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the Software), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished {to do so, subject to} "
            "the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "{hereby granted, provided that} the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "{hereby granted. THE SOFTWARE IS PROVIDED} AS IS"),
    ("BSD", _BSD.replace("source and binary forms", "{source and binary forms}")),
    ("BSD-2-Clause", _BSD_CLAUSES + "{with the distribution. THIS SOFTWARE IS PROVIDED} BY THE COPYRIGHT HOLDERS"),
    ("BSD-3-Clause", _BSD_CLAUSES + "{with the distribution. Neither the name} of " + _ENDORSE),
    ("BSD-3-Clause", _BSD_CLAUSES + "{with the distribution. 3. Neither the name} of " + _ENDORSE),
    *(("GPL-2.0", t) for t in _gnu("GNU General Public License", "2")),
    *(("GPL-3.0", t) for t in _gnu("GNU General Public License", "3")),
    *(("LGPL-2.1", t) for t in _gnu("GNU Lesser General Public License", "2.1")),
    *(("LGPL-3.0", t) for t in _gnu("GNU Lesser General Public License", "3")),
    *(("AGPL-3.0", t) for t in _gnu("GNU Affero General Public License", "3")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the "
                "{Eclipse Public License 2.0}"),
    ("BSL-1.0", "Distributed under the {Boost Software License, Version 1.0}."),
    ("Unlicense", "This is free and unencumbered software {released into the public domain}."),
    ("CC0-1.0", "Licensed under {CC0 1.0}."),
    ("CC0-1.0", "This work is licensed under a Creative Commons {CC0 1.0 Universal} License."),
    *((f"CC-{code}-{version}", t) for version in ("3.0", "4.0") for name, code in (
        ("Attribution", "BY"), ("Attribution-ShareAlike", "BY-SA"), ("Attribution-NonCommercial", "BY-NC"),
        ("Attribution-NoDerivatives", "BY-ND"), ("Attribution-NonCommercial-ShareAlike", "BY-NC-SA"),
        ("Attribution-NonCommercial-NoDerivatives", "BY-NC-ND")) for t in _creative(name, code, version)),
    ("All-Rights-Reserved", "All {rights reserved}."),
]
_LISTED = "array<struct<license string, wanted array<string>, marks array<string>, before int, after int>>"


def _normal(text: Column) -> Column:
    return F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _has(text: Column, words: Column) -> Column:
    return F.concat(F.lit(" "), text, F.lit(" ")).contains(F.concat(F.lit(" "), words, F.lit(" ")))


def _bigrams(passage: Column) -> Column:
    words = F.split(passage, " ")
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1),
                                       lambda a, b: F.concat_ws(" ", a, b)))


def _listed(templates: DataFrame) -> tuple[Column, str]:
    """The templates as one constant, and a pattern that finds the beginning of any first mark in
    lower-case text. Without marked words, the longest bigram is the mark."""
    marked = F.transform(F.regexp_extract_all("template", F.lit(r"\{([^}]*)\}"), 1), _normal)
    out = []
    for license, text, marks in templates.select("license", _normal(F.col("template")), marked).collect():
        words = text.split(" ")
        wanted = list(dict.fromkeys(map(" ".join, zip(words, words[1:]))))
        if wanted:
            marks = marks or [max(wanted, key=len)]
            before = f" {text} ".index(f" {marks[0]} ")
            before = len(text[:before].split())
            out.append({"license": license, "wanted": wanted, "marks": marks, "before": before,
                        "after": len(words) - before - len(marks[0].split(" "))})
    # two words of letters and digits only, so nothing needs escaping
    begins = sorted({r"[^\p{L}\p{N}]+".join(t["marks"][0].split(" ")[:2]) for t in out})
    return F.from_json(F.lit(json.dumps(out)), _LISTED), rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(begins) or '(?!)'})"


def _around(text: Column, template: Column) -> Column:
    """The passages of the template's size around its first mark."""
    mark = template["marks"][0]
    parts = F.split(F.concat(F.lit(" "), text, F.lit(" ")), F.concat(F.lit(" "), mark, F.lit(" ")))
    return F.zip_with(F.slice(parts, 1, F.size(parts) - 1), F.slice(parts, 2, F.size(parts) - 1), lambda a, b: F.btrim(F.concat_ws(
        " ", F.call_function("substring_index", F.rtrim(a), F.lit(" "), -template["before"]), mark,
        F.call_function("substring_index", F.ltrim(b), F.lit(" "), template["after"]))))


def _matches(text: Column, passages: Column, template: Column, min_dice: float) -> Column:
    """The passages that match a template, with their place in the text."""
    near = F.filter(F.array_distinct(F.concat(_around(text, template), passages)),
                    lambda p: F.forall(template["marks"], lambda mark: _has(p, mark)))
    counted = F.transform(F.transform(near, lambda p: F.struct(p.alias("passage"), _bigrams(p).alias("bigrams"))), lambda p: F.struct(
        F.size(F.array_intersect(p["bigrams"], template["wanted"])).alias("shared"),
        (F.size(p["bigrams"]) + F.size(template["wanted"])).alias("sizes"), p["passage"].alias("passage")))
    return F.transform(F.filter(counted, lambda p: 2 * p["shared"] / p["sizes"] >= min_dice), lambda p: F.struct(
        p["shared"].alias("shared"), (2 * p["shared"] / p["sizes"]).alias("dice"), template["license"].alias("license"),
        p["passage"].alias("passage"), F.instr(text, p["passage"]).alias("start"), F.length(p["passage"]).alias("length")))


def _best(matches: Column) -> Column:
    """Take matches from the best on, and leave out those that overlap a taken one by more than half."""
    def overlap(one: Column, other: Column) -> Column:
        both = (F.least(one["start"] + one["length"], other["start"] + other["length"])
                - F.greatest(one["start"], other["start"]))
        return 2 * both > F.least(one["length"], other["length"])

    return F.aggregate(F.sort_array(matches, asc=False), F.slice(matches, 1, 0), lambda taken, match: F.when(
        F.exists(taken, lambda other: overlap(other, match)), taken).otherwise(F.concat(taken, F.array(match))))


def find_licenses(docs: DataFrame, templates: DataFrame, min_dice: float = MIN_DICE, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row per document and licence found: id, license, the best ``dice``, the normalised passage
    that reached it, and the number of different matching passages. ``templates`` has ``license, template``."""
    text = text_of(text_column)
    listed, begins = _listed(templates)
    near = F.filter(listed, lambda t: F.col("_normal").contains(t["marks"][0]))
    rows = (docs.select(F.col(id_column).alias("_id"), text.alias("_text")).filter(F.lower("_text").rlike(begins))
            .withColumn("_normal", _normal(F.col("_text"))).withColumn("_near", near))
    wrapped = F.filter(F.split("_text", r"\n\s*\n"), lambda p: F.btrim(p, F.lit("\n")).contains("\n"))
    passages = F.transform(F.concat(F.split("_text", "\n"), wrapped), _normal)
    found = rows.withColumn("_passages", passages).withColumn("_matches", F.flatten(F.transform(
        "_near", lambda t: _matches(F.col("_normal"), F.col("_passages"), t, min_dice))))
    # a plain explode would add a filter that works out all matches a second time
    best = found.select("_id", F.explode_outer(_best(F.col("_matches"))).alias("m")).filter("m IS NOT NULL").select("_id", "m.license", "m.dice", "m.passage")
    return best.groupBy("_id", "license").agg(
        F.max("dice").alias("dice"), F.max_by("passage", F.struct("dice", "passage")).alias("passage"),
        F.count_distinct("passage").alias("n_passages")).withColumnRenamed("_id", id_column)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(documents(spark, data_dir), spark.createDataFrame(TEMPLATES, "license string, template string"))
