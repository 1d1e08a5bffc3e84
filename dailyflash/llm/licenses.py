"""Find license statements with ordered signature rules, in DataFrame functions only.

Texts are brought to plain words first: lower case, one space between words. Three
base phrases are then located word by word. Beyond them, several hundred regular
expressions describe how licenses are named, granted, linked and tagged, and what
the licenses themselves say. A rule runs only where its keyword occurs. Where
detections overlap, one that lies within another of higher priority, or within a
longer one of equal priority, is dropped: "gpl" within "gpl version 3" says nothing
new. Rules run on segments of a text, which overlap by more than any rule spans, so
the work grows in proportion to the text however many statements it holds.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Label, the names a license goes by in plain words, and a pattern of what may follow them.
NAMES = (
    ("mit", ("mit",), ""),
    ("apache-2.0", ("apache",), "(?: software)?(?: license)?(?: version)? (?:v ?)?2(?: 0)?"),
    ("apache-1.1", ("apache",), "(?: software)?(?: license)?(?: version)? (?:v ?)?1 1"),
    ("apache", ("apache",), "(?: software)?"),
    ("bsd-2-clause", ("simplified bsd", "bsd 2 clause", "2 clause bsd", "freebsd"), ""),
    ("bsd-3-clause", ("new bsd", "revised bsd", "modified bsd", "bsd 3 clause", "3 clause bsd"), ""),
    ("bsd-4-clause", ("original bsd", "bsd 4 clause", "4 clause bsd"), ""),
    ("0bsd", ("0bsd", "zero clause bsd"), ""),
    ("bsd", ("bsd",), ""),
    ("isc", ("isc",), ""),
    ("gpl-2.0", ("gpl", "general public license"), "(?: version)? ?v?2(?: 0)?"),
    ("gpl-3.0", ("gpl", "general public license"), "(?: version)? ?v?3(?: 0)?"),
    ("gpl", ("gpl", "general public license"), ""),
    ("lgpl-2.1", ("lgpl", "lesser general public license"), "(?: version)? ?v?2 1"),
    ("lgpl-3.0", ("lgpl", "lesser general public license"), "(?: version)? ?v?3(?: 0)?"),
    ("lgpl", ("lgpl", "lesser general public license", "library general public license"), ""),
    ("agpl-3.0", ("agpl", "affero general public license"), "(?: version)? ?v?3(?: 0)?"),
    ("agpl", ("agpl", "affero general public license"), ""),
    ("gfdl", ("gfdl", "free documentation license"), ""),
    ("mpl-1.1", ("mpl", "mozilla public license"), "(?: version)? ?v?1 1"),
    ("mpl-2.0", ("mpl", "mozilla public license"), "(?: version)? ?v?2 0"),
    ("epl-1.0", ("epl", "eclipse public license"), "(?: version)? ?v?1 0"),
    ("epl-2.0", ("epl", "eclipse public license"), "(?: version)? ?v?2 0"),
    ("cddl", ("cddl", "common development and distribution license"), "(?: version)?(?: 1 [01])?"),
    ("eupl", ("eupl", "european union public licence"), "(?: version)?(?: ?v?1 [012])?"),
    ("cc0-1.0", ("cc0", "cc zero", "creative commons zero"), "(?: 1 0)?"),
    ("cc-by-sa", ("cc by sa", "creative commons attribution sharealike", "creative commons attribution share alike"), "(?: [1-4] [05])?"),
    ("cc-by-nc", ("cc by nc", "creative commons attribution noncommercial", "creative commons attribution non commercial"), "(?: [1-4] [05])?"),
    ("cc-by-nd", ("cc by nd", "creative commons attribution noderivs", "creative commons attribution noderivatives"), "(?: [1-4] [05])?"),
    ("cc-by-nc-sa", ("cc by nc sa", "creative commons attribution noncommercial sharealike"), "(?: [1-4] [05])?"),
    ("cc-by-nc-nd", ("cc by nc nd", "creative commons attribution noncommercial noderivs"), "(?: [1-4] [05])?"),
    ("cc-by", ("cc by", "creative commons attribution"), "(?: [1-4] [05])?"),
    ("unlicense", ("unlicense",), ""),
    ("wtfpl", ("wtfpl",), ""),
    ("zlib", ("zlib",), "(?: libpng)?"),
    ("artistic-1.0", ("artistic",), "(?: license)? 1 0"),
    ("artistic-2.0", ("artistic",), "(?: license)? 2 0"),
    ("bsl-1.0", ("boost",), "(?: software)?(?: license)?(?: 1 0)?"),
    ("busl-1.1", ("business source",), "(?: license)?(?: 1 1)?"),
    ("postgresql", ("postgresql",), ""),
    ("psf-2.0", ("psf", "python software foundation", "python"), ""),
    ("php-3.01", ("php",), ""),
    ("ofl-1.1", ("ofl", "sil open font"), "(?: 1 1)?"),
    ("ms-pl", ("ms pl", "microsoft public"), ""),
    ("ms-rl", ("ms rl", "microsoft reciprocal"), ""),
    ("ncsa", ("ncsa",), ""),
    ("ecl-2.0", ("ecl", "educational community"), "(?: 2 0)?"),
    ("afl-3.0", ("afl", "academic free"), "(?: 3 0)?"),
    ("osl-3.0", ("osl", "open software"), "(?: 3 0)?"),
    ("odbl-1.0", ("odbl", "open database"), "(?: 1 0)?"),
    ("odc-by-1.0", ("odc by", "open data commons attribution"), "(?: 1 0)?"),
    ("pddl-1.0", ("pddl", "public domain dedication and"), "(?: 1 0)?"),
    ("openssl", ("openssl",), ""),
    ("vim", ("vim",), ""),
    ("w3c", ("w3c",), "(?: software)?"),
    ("x11", ("x11",), ""),
    ("zpl-2.1", ("zpl", "zope public"), "(?: 2 1)?"),
    ("upl-1.0", ("upl", "universal permissive"), "(?: 1 0)?"),
    ("sspl-1.0", ("sspl", "server side public"), "(?: 1 0)?"),
    ("elastic-2.0", ("elastic",), "(?: 2 0)?"),
)
# How a name is used, from the surest sign to the weakest: priority, score, text before and after the name.
USES = (
    (5, 0.99, "spdx licen[cs]e identifier ", ""),
    (4, 0.95, "(?:licensed|relicensed|sublicensed) under (?:the )?(?:terms of the )?", "(?: licen[cs]e)?"),
    (4, 0.9, "(?:released|distributed|available|published|provided|shared) under (?:the )?(?:terms of the )?", "(?: licen[cs]e)?"),
    (3, 0.85, "(?:opensource|creativecommons|gnu|apache|mozilla) org licen[cs]es ", ""),
    (2, 0.8, "", " (?:public )?licen[cs]ed?"),
)
# What license texts, notices and deeds say: label, priority, score, keyword, pattern.
SENTENCES = (
    ("mit", 3, 0.9, "permission is", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", 3, 0.9, "copyright notice", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("isc", 3, 0.9, "permission to", "permission to use copy modify and or distribute this software for any purpose"),
    ("isc", 3, 0.8, "permission notice", "the above copyright notice and this permission notice appear in all copies"),
    ("bsd", 3, 0.9, "redistribution", "redistribution and use in source and binary forms with or without modification"),
    ("bsd", 3, 0.9, "copyright notice", "redistributions (?:of source code|in binary form) must (?:retain|reproduce) the above copyright notice"),
    ("bsd-3-clause", 3, 0.9, "permission", "neither the names? of .{1,120}? may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", 3, 0.9, "copyright", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("apache-2.0", 3, 0.9, "limitations under the license", "see the license for the specific language governing permissions and limitations under the license"),
    ("apache-2.0", 3, 0.9, "in compliance with the license", "you may not use this file except in compliance with the license"),
    ("apache-2.0", 3, 0.9, "copyright license", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("gpl", 3, 0.9, "free software", "this (?:program|library) is free software you can redistribute it"),
    ("gpl", 3, 0.9, "general public license", "you should have received a copy of the gnu general public license"),
    ("gpl-2.0", 4, 0.95, "general public license", "general public license as published by the free software foundation (?:either )?version 2(?: of the license)?"),
    ("gpl-3.0", 4, 0.95, "general public license", "general public license as published by the free software foundation (?:either )?version 3(?: of the license)?"),
    ("gpl", 3, 0.9, "licenses for most software", "the licenses for most software (?:and other practical works )?are designed to take away your freedom"),
    ("lgpl", 3, 0.9, "lesser general public license", "you should have received a copy of the gnu lesser general public license"),
    ("lgpl", 3, 0.9, "license", "a work that uses the library .{0,80}?falls outside the scope of this license"),
    ("agpl", 3, 0.9, "affero general public license", "you should have received a copy of the gnu affero general public license"),
    ("gfdl", 3, 0.9, "free documentation license", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("mpl-2.0", 3, 0.9, "source code form", "this source code form is subject to the terms of the mozilla public license"),
    ("mpl-1.1", 3, 0.9, "mozilla public license", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("epl-2.0", 3, 0.9, "eclipse public license", "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("cddl", 3, 0.9, "common development and distribution license", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("eupl", 3, 0.9, "european union public licence", "this european union public licence .{0,40}?applies to the work"),
    ("artistic-2.0", 3, 0.9, "standard version", "you may distribute verbatim copies of the source form of the standard version of this package"),
    ("zlib", 3, 0.9, "permission is granted", "permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("zlib", 3, 0.9, "source distribution", "altered source versions must be plainly marked as such .{0,20}?must not be misrepresented"),
    ("bsl-1.0", 3, 0.9, "permission is", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("unlicense", 3, 0.9, "public domain", "this is free and unencumbered software released into the public domain"),
    ("unlicense", 3, 0.9, "copyright", "dedicate any and all copyright interest in the software to the public domain"),
    ("wtfpl", 3, 0.9, "public license", "do what the fuck you want to(?: public license)?"),
    ("ofl-1.1", 3, 0.9, "font software", "this font software is licensed under the sil open font license"),
    ("psf-2.0", 3, 0.9, "license agreement", "this license agreement is between the python software foundation"),
    ("openssl", 3, 0.9, "copyright", "this product includes software developed by the openssl project"),
    ("php-3.01", 3, 0.9, "php", "this product includes php software freely available from"),
    ("ncsa", 3, 0.9, "permission is", "permission is hereby granted .{0,80}?to deal with the software without restriction"),
    ("postgresql", 3, 0.9, "written agreement", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement"),
    ("busl-1.1", 3, 0.9, "production use", "the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work"),
    ("elastic-2.0", 3, 0.9, "managed service", "you may not provide the software to third parties as a hosted or managed service"),
    ("sspl-1.0", 3, 0.9, "service source code", "you must make the service source code available via network download to everyone at no charge"),
    ("cc0-1.0", 3, 0.9, "public domain", "has (?:dedicated the work to the public domain|waived all copyright and related or neighboring rights)"),
    ("cc-by", 3, 0.7, "creativecommons", "creativecommons org licenses by [1-4] [05]"),
    ("cc-by-sa", 4, 0.95, "creativecommons", "creativecommons org licenses by sa [1-4] [05]"),
    ("cc-by-nc", 4, 0.95, "creativecommons", "creativecommons org licenses by nc [1-4] [05]"),
    ("cc-by-nd", 4, 0.95, "creativecommons", "creativecommons org licenses by nd [1-4] [05]"),
    ("cc-by-nc-sa", 4, 0.95, "creativecommons", "creativecommons org licenses by nc sa [1-4] [05]"),
    ("cc-by-nc-nd", 4, 0.95, "creativecommons", "creativecommons org licenses by nc nd [1-4] [05]"),
    ("cc0-1.0", 4, 0.95, "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("public-domain", 3, 0.8, "public domain", "(?:released|placed|dedicated) (?:in)?to the public domain"),
    ("public-domain", 3, 0.8, "public domain", "this (?:work|file|text|image|software) (?:is|has been placed) in the public domain"),
    ("public-domain", 1, 0.5, "public domain", "public domain"),
    ("proprietary", 3, 0.8, "confidential", "proprietary and confidential"),
    ("proprietary", 3, 0.8, "permission", "(?:unauthori[sz]ed copying|reproduction) .{0,80}?(?:is )?strictly prohibited"),
    ("proprietary", 3, 0.8, "permission", "may not be (?:reproduced|copied|distributed|republished) .{0,80}?without .{0,20}?written permission"),
    ("copyright", 1, 0.4, "copyright", "copyright(?: c)? (?:19|20)[0-9]{2}"),
    ("reserved", 1, 0.6, "reserved", "all rights reserved"),
)
# Every rule needs one of these in the text; texts without any are done after this look.
ANCHORS = ("licen", "copyright", "permission", "redistribution", "free software", "public domain", "confidential", "reserved",
           "released under", "distributed under", "available under", "published under", "provided under", "shared under")
# Rules see this many words at a time, and this many more on each side; no rule spans more words than that.
SEGMENT, EDGE = 500, 40


def signature_rules() -> list[tuple[str, int, float, str, str]]:
    """All rules as (label, priority, score, keyword, pattern)."""
    names = [(label, name, name + after) for label, names, after in NAMES for name in names]
    named = [(label, priority, score, name, before + pattern + after) for priority, score, before, after in USES for label, name, pattern in names]
    # Names that say "license" themselves need no more around them.
    alone = [(label, 2, 0.8, name, pattern) for label, name, pattern in names if "licen" in name]
    return [*named, *alone, *SENTENCES]


def plain_words(text: F.Column) -> F.Column:
    """Words of a text with A-Z lower-cased, joined by single spaces; null gives an empty string."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.trim(F.regexp_replace(lowered, WORD_BREAK, " "))


def spaces(text: F.Column) -> F.Column:
    """Number of single spaces in plain words."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def bound(value: F.Column, body) -> F.Column:
    """``body`` of a value that is computed once, also where ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), body)[0]


def places(words: F.Column, pattern: F.Column) -> F.Column:
    """Where a pattern matches whole plain words: an array of (first, last) word numbers, from 0."""
    whole = F.concat(F.lit("(?<![^ ])(?:"), pattern, F.lit(")(?![^ ])"))

    # Plain words hold no control characters, so these mark the first and the last word of each match.
    def numbers(marked: F.Column, at_mark) -> F.Column:
        return F.array_compact(F.transform(marked, lambda word, n: F.when(at_mark(word), n.cast("long"))))

    marked = F.split(F.regexp_replace(words, whole, F.lit("\x01$0\x02")), " ")
    return bound(marked, lambda m: F.arrays_zip(
        numbers(m, lambda word: F.startswith(word, F.lit("\x01"))).alias("first"), numbers(m, lambda word: F.endswith(word, F.lit("\x02"))).alias("last")))


def holds_any(words: F.Column, keywords) -> F.Column:
    return reduce(lambda a, b: a | b, [F.contains(words, F.lit(k)) for k in keywords])


def segments(words: F.Column) -> F.Column:
    """Plain words in segments of SEGMENT words: an array of (core, start, words).

    ``words`` begins at word number ``start``, up to EDGE words before the segment's
    own first word ``core``, and goes on for EDGE words after its last.
    """
    def cut(split: F.Column, core: F.Column) -> F.Column:
        start = F.greatest(core - EDGE, F.lit(0))
        text = F.array_join(F.slice(split, start + 1, core - start + SEGMENT + EDGE), " ")
        return F.struct(core.alias("core"), start.alias("start"), text.alias("words"))

    return bound(F.split(words, " "), lambda split: F.transform(F.sequence(F.lit(0), F.size(split) - 1, F.lit(SEGMENT)), lambda core: cut(split, core)))


def matches(words: F.Column) -> F.Column:
    """What the signature rules find in plain words: an array of (label, priority, score, first, last)."""
    fields = ("label", "priority", "score", "keyword", "pattern")
    # One literal for all rules: building a column for each value would take seconds.
    listed = json.dumps([dict(zip(fields, rule)) for rule in signature_rules()])
    rules = F.from_json(F.lit(listed), "array<struct<label:string,priority:int,score:double,keyword:string,pattern:string>>")
    at_hand = F.filter(rules, lambda rule: F.contains(words, rule["keyword"]))
    found = F.flatten(F.transform(at_hand, lambda rule: F.transform(places(words, rule["pattern"]), lambda at: F.struct(
        rule["label"].alias("label"), rule["priority"].alias("priority"), rule["score"].alias("score"), at["first"].alias("first"), at["last"].alias("last")))))
    return F.array_distinct(found)


def surviving(found: F.Column) -> F.Column:
    """Detections that do not lie within another of higher priority, or within a longer one of equal priority."""
    def covered(one: F.Column, other: F.Column) -> F.Column:
        within = (other["first"] <= one["first"]) & (other["last"] >= one["last"])
        longer = other["last"] - other["first"] > one["last"] - one["first"]
        return within & ((other["priority"] > one["priority"]) | ((other["priority"] == one["priority"]) & longer))

    return bound(found, lambda all_found: F.filter(all_found, lambda one: ~F.exists(all_found, lambda other: covered(one, other))))


def detections(words: F.Column) -> F.Column:
    """Surviving detections in plain words of any length, each from the segment in which it begins."""
    def own(segment: F.Column) -> F.Column:
        placed = F.transform(surviving(matches(segment["words"])), lambda d: F.struct(
            *[d[name].alias(name) for name in ("label", "priority", "score")], *[(d[name] + segment["start"]).alias(name) for name in ("first", "last")]))
        return F.filter(placed, lambda d: (d["first"] >= segment["core"]) & (d["first"] < segment["core"] + SEGMENT))

    with_signs = F.filter(segments(words), lambda segment: holds_any(segment["words"], ANCHORS))
    return F.flatten(F.transform(with_signs, own))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License statements of every row of ``docs``.

    ``detections`` lists what the rules found, by word numbers. ``score`` is that of
    the surest detection, 0.5 at least where a base phrase occurs, else 0. Takes
    columns ``doc_id`` and ``text``; others are ignored. A null or empty text has no
    words and no labels. Repeated rows are scanned alike; without rows the result
    is empty.
    """
    words = F.col("words")
    empty = F.array().cast("array<struct<first:bigint,last:bigint>>")
    base = {label: F.when(F.contains(words, F.lit(phrase)), places(words, F.lit(phrase))).otherwise(empty) for phrase, label in BASE_PHRASES.items()}
    kind = "array<struct<label:string,priority:int,score:double,first:bigint,last:bigint>>"
    located = docs.select("doc_id", plain_words(F.col("text")).alias("words")).select(
        "doc_id",
        F.when(words == "", 0).otherwise(spaces(words) + 1).cast("long").alias("n_words"),
        *[places.alias(label) for label, places in base.items()],
        F.when(holds_any(words, ANCHORS), detections(words)).otherwise(F.array().cast(kind)).alias("found"),
    )
    starts = F.transform(F.concat(*[F.col(f"`{label}`") for label in base]), lambda at: at["first"])
    labels = F.array_compact(F.array(*[F.when(F.size(f"`{label}`") > 0, F.lit(label)) for label in base]))
    listed = located.select("doc_id", "n_words", starts.alias("starts"), labels.alias("base"), F.col("found").alias("detections"))
    scores = F.concat(F.transform("detections", lambda d: d["score"]), F.transform("base", lambda _: F.lit(0.5)), F.array(F.lit(0.0)))
    return listed.select(
        "doc_id", "n_words", F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").alias("first_word"), F.array_max("starts").alias("last_word"),
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.transform("detections", lambda d: d["label"]))), ",").alias("labels"),
        F.array_max(scores).alias("score"), "detections",
    )


def license_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """License statements in the whole ``documents`` table."""
    return scan_licenses(spark.read.parquet(f"{source_dir}/documents.parquet"))
