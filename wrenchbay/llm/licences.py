"""Licence notices in texts, by likeness to known templates.

A notice may fill a line, be wrapped over several or stand inside a paragraph
or a whole licence file.  So a text is taken as one run of lower-case words, and
three kinds of stretches are compared with each licence template: every line,
the whole text, and every window of the template's number of words that starts
with one of its word pairs.  Likeness is the Dice coefficient of their sets of
word pairs.

Texts that hold none of a few words without which too many of a template's pairs
would be missing are passed over, as are templates of which a text has too few
pairs.  Both tests follow from the wanted likeness, so they lose nothing.

Everything is DataFrame expressions; the templates are a constant.  Stretches
that overlap are one notice, the most alike one.  Defined results: a text
without notice, a null and an empty text have a null licence and zero notices;
every row gives one row.  Ties go to the longer template, then to the name that
comes first.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_LIKENESS = 0.8
# Words that are too common in prose to tell a notice by.
COMMON = {"a", "and", "by", "general", "in", "is", "of", "project", "source", "the", "this", "to", "under"}

# Licence identifiers and the notices that announce them.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
                   " compliance with the License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
                     " following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list"
                     " of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright"
                     " notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided"
                     " with the distribution."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
                     " following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list"
                     " of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright"
                     " notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided"
                     " with the distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to"
                     " endorse or promote products derived from this software without specific prior written permission."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General"
                " Public License as published by the Free Software Foundation; either version 2 of the License, or (at your"
                " option) any later version."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
                " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
                " option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
            " granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            ' documentation files (the "Software"), to deal in the Software without restriction, including without limitation'
            " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and"
            " to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _word_pairs(words: Column) -> Column:
    """All neighbouring word pairs, in order."""
    return F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))


def needed_words(notices: list[str], likeness: float) -> list[str]:
    """Words of which every text as alike as this to one of the notices holds at least one.

    Such a text shares t / (2 - t) of the notice's pairs or more.  Words are
    taken, long ones first, until more of every notice's pairs have one than
    may be missing.
    """
    needed: set[str] = set()
    for notice in sorted(notices, key=lambda n: (len(n), n)):
        words = re.findall(r"\w+", notice.lower())
        pairs = set(zip(words, words[1:]))
        may_miss = len(pairs) - ceil(len(pairs) * likeness / (2 - likeness) - 1e-9)
        for word in sorted(set(words), key=lambda w: (w in COMMON, -len(w), w)):
            if sum(a in needed or b in needed for a, b in pairs) > may_miss:
                break
            needed.add(word)
    return sorted(needed)


def _template(licence: str, notice: str, likeness: float) -> Column:
    """The notice's words and distinct word pairs, and how many of these an alike stretch has at least."""
    words = re.findall(r"[^\W_]+", notice.lower())
    pairs = sorted({f"{a} {b}" for a, b in zip(words, words[1:])})
    return F.struct(
        F.lit(licence).alias("licence"), F.lit(len(words)).alias("n_words"), F.array(*map(F.lit, pairs)).alias("pairs"),
        # 2c / (a + b) >= t with c <= a makes c >= b t / (2 - t).
        F.lit(ceil(len(pairs) * likeness / (2 - likeness) - 1e-9)).alias("least"))


def _notices(text: Column, templates: list[tuple[str, str]], likeness: float) -> Column:
    """All stretches of a text that are alike to a template: (unlike, less, licence, start, end), in words."""
    known = F.array(*[_template(name, notice, likeness) for name, notice in templates])
    all_pairs = sorted({f"{a} {b}" for _, n in templates for w in [re.findall(r"[^\W_]+", n.lower())] for a, b in zip(w, w[1:])})

    def stretches(template: Column, own: Column, lines: Column, n_words: Column) -> Column:
        # A window that starts at a pair of the template and has enough of them.
        starts = F.filter(own, lambda at, i: F.get(own, i + template["least"] - 1) - at < template["n_words"] - 1)
        return F.concat(lines, F.transform(starts, lambda at: F.struct(
            at.alias("start"), F.least(at + template["n_words"], n_words).alias("end"))))

    def alike(template: Column, own: Column, lines: Column, pairs: Column) -> Column:
        def compared(s: Column) -> Column:
            return _bound(F.array_distinct(F.slice(pairs, s["start"] + 1, s["end"] - s["start"] - 1)), lambda part: F.struct(
                (-2.0 * F.size(F.array_intersect(part, template["pairs"])) / (F.size(part) + F.size(template["pairs"]))).alias("unlike"),
                (-F.size(template["pairs"])).alias("less"), template["licence"].alias("licence"), s["start"].alias("start"), s["end"].alias("end")))

        return F.filter(F.transform(stretches(template, own, lines, F.size(pairs) + 1), compared), lambda s: s["unlike"] <= -likeness)

    def in_words(marked: Column) -> Column:
        return _bound(_word_pairs(F.split(F.translate(marked, "\n", ""), " ")), lambda pairs: _bound(
            F.array_compact(F.transform(pairs, lambda p, i: F.when(p.isin(all_pairs), i))), lambda hits: _bound(
                F.filter(F.transform(known, lambda t: F.struct(t.alias("template"), F.filter(
                    hits, lambda at: F.array_contains(t["pairs"], F.get(pairs, at))).alias("own"))),
                    lambda c: F.size(c["own"]) >= c["template"]["least"]),
                lambda near: F.when(F.size(near) > 0, _bound(_lines(marked), lambda lines: F.flatten(
                    F.transform(near, lambda c: alike(c["template"], c["own"], lines, pairs))))))))

    # Words are parted by one space; the first word of a line has a line feed before it.
    plain = F.trim(F.regexp_replace(F.lower(text), "[^\\p{L}\\p{N}\n]+", " "), F.lit(" \n"))
    return _bound(F.regexp_replace(plain, " ?\n[ \n]*", " \n"), in_words)


def _lines(marked: Column) -> Column:
    """(start, end) in words of every line, and of the whole text."""
    def parts(words: Column) -> Column:
        first = F.array_compact(F.transform(words, lambda w, i: F.when((i == 0) | w.startswith("\n"), i)))
        return _bound(first, lambda starts: F.concat(
            F.array(F.struct(F.lit(0).alias("start"), F.size(words).alias("end"))),
            F.filter(F.transform(starts, lambda at, i: F.struct(
                at.alias("start"), F.coalesce(F.get(starts, i + 1), F.size(words)).alias("end"))), lambda s: s["end"] > s["start"] + 1)))

    return _bound(F.split(marked, " "), parts)


def _apart(notices: Column) -> Column:
    """Of stretches that overlap, only the most alike."""
    def add(kept: Column, s: Column) -> Column:
        return F.when(F.exists(kept, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])), kept).otherwise(F.concat(kept, F.array(s)))

    return F.aggregate(F.array_sort(notices), F.filter(notices, lambda s: F.lit(False)), add)


def find_licences(docs: DataFrame, templates: list[tuple[str, str]] | None = None, likeness: float = MIN_LIKENESS) -> DataFrame:
    """Per document the licence whose template a stretch comes closest to, that likeness, and its number of notices."""
    known = [(name, notice) for name, notice in templates or TEMPLATES if len(re.findall(r"[^\W_]+", notice)) > 1]
    words = needed_words([notice for _, notice in known], likeness)
    # The array makes Spark lower the text once for all words.
    may_match = F.exists(F.array(F.lower("text")), lambda low: reduce(Column.__or__, [low.contains(w) for w in words]))
    found = docs.select("doc_id", F.when(may_match, _bound(_notices(F.col("text"), known, likeness), lambda notices: F.struct(
        F.array_min(notices).alias("best"), F.size(_apart(notices)).alias("n")))).alias("found"))
    # A row of its own for what was found keeps Spark from working it out once for each column.
    found = found.select("doc_id", F.explode(F.array("found")).alias("found"))
    return found.select(
        "doc_id", "found.best.licence", (-F.col("found.best.unlike")).alias("likeness"),
        F.greatest("found.n", F.lit(0)).cast("long").alias("n_notices"))
