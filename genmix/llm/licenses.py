"""Finding licence notices in texts with DataFrame functions only.

Runs of a text's words are compared with licence templates by the Dice
coefficient of their sets of word pairs: every line, every paragraph, the text
itself, and every run of as many words as the template has. Two bounds pass over
what cannot be similar enough: a run and a template must have similar numbers of
distinct pairs, and a text must hold one of the template's telling pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met: 1. Redistributions of source code must retain the "
    "above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in "
    "binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution.")

# Notices as their licences or their authors recommend them, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the Software "
            "without restriction, including without limitation the rights to use, copy, modify, "
            "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
                   "this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in "
                     "the LICENSE file."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the "
                "terms of the GNU General Public License as published by the Free Software "
                "Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
                "If a copy of the MPL was not distributed with this file, You can obtain one at "
                "https://mozilla.org/MPL/2.0/."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International "
                  "License."),
    # Passages of the licence texts themselves.
    ("BSD-2-Clause", BSD_CONDITIONS),
    ("BSD-3-Clause", BSD_CONDITIONS + " 3. Neither the name of the copyright holder nor the names of its "
                     "contributors may be used to endorse or promote products derived from this "
                     "software without specific prior written permission."),
    ("Apache-2.0", "\"License\" shall mean the terms and conditions for use, reproduction, and "
                   "distribution as defined by Sections 1 through 9 of this document."),
    ("GPL-2.0", "The licenses for most software are designed to take away your freedom to share and "
                "change it. By contrast, the GNU General Public License is intended to guarantee your "
                "freedom to share and change free software--to make sure the software is free for all "
                "its users."),
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license for software and other "
                "kinds of works."),
    ("LGPL-3.0", "This version of the GNU Lesser General Public License incorporates the terms and "
                 "conditions of version 3 of the GNU General Public License, supplemented by the "
                 "additional permissions listed below."),
    ("AGPL-3.0", "The GNU Affero General Public License is a free, copyleft license for software and "
                 "other kinds of works, specifically designed to ensure cooperation with the community "
                 "in the case of network server software."),
    ("MPL-2.0", "\"Contributor\" means each individual or legal entity that creates, contributes to the "
                "creation of, or owns Covered Software."),
    ("CC0-1.0", "The laws of most jurisdictions throughout the world automatically confer exclusive "
                "Copyright and Related Rights (defined below) upon the creator and subsequent owner(s) "
                "(each and all, an \"owner\") of an original work of authorship and/or a database "
                "(each, a \"Work\")."),
]


LINE, PARAGRAPH = "\n", "\f"  # stand among a text's words where a line or a paragraph ends


def tokens(text: Column) -> Column:
    """Lower-case words and the marks of line and paragraph ends; all else separates them."""
    marked = F.regexp_replace(F.regexp_replace(F.lower(text), "\f", " "), r"\R\s*\R", f" {PARAGRAPH} ")
    marked = F.regexp_replace(marked, r"\R", f" {LINE} ")
    plain = F.regexp_replace(marked, r"[^\p{L}\p{N}\n\f]+", " ")
    return F.filter(F.split(plain, " "), lambda w: w != "")


def word_pairs(own_words: Column) -> Column:
    """Pairs of neighbouring words; none for fewer than two words."""
    others = F.greatest(F.size(own_words) - 1, F.lit(0))
    return F.zip_with(F.slice(own_words, 1, others), F.slice(own_words, 2, others),
                      lambda a, b: F.concat_ws(" ", a, b))


def telling_pairs(template: Column, dice: float) -> Column:
    """Pairs of a template of which every similar enough run holds at least one, with their longest word.

    Such a run shares at least ``dice / (2 - dice)`` of the template's pairs, so
    of any choice of one pair more than it may lack, it has one. The choice falls
    on the pairs with the longest words, which are rare in other texts.
    """
    longest = F.transform(template, lambda pair: F.array_max(F.transform(
        F.split(pair, " "), lambda word: F.struct(F.length(word).alias("length"), word.alias("word"),
                                                  pair.alias("pair")))))
    may_lack = F.floor(F.size(template) * (1 - dice / (2 - dice)) + 1e-9).cast("int")
    return F.slice(F.sort_array(longest, asc=False), 1, may_lack + 1)


def between(ends: Column, n_words: Column) -> Column:
    """Runs (first, last) that lie between the given ends, the last one exclusive."""
    return F.zip_with(F.concat(F.array(F.lit(0)), ends), F.concat(ends, F.array(n_words)),
                      lambda a, b: F.struct(a.alias("first"), b.alias("last")))


def own_pairs(run: Column) -> Column:
    """A run's word pairs, cut from those of its text (column ``pairs``)."""
    return F.slice("pairs", run["first"] + 1, F.greatest(run["last"] - run["first"] - 1, F.lit(0)))


def sized(run: Column) -> Column:
    """A run with the number of its distinct word pairs."""
    return F.struct(run["first"].alias("first"), run["last"].alias("last"),
                    F.size(F.array_distinct(own_pairs(run))).alias("own"))


def not_overlapping(runs: Column) -> Column:
    """From runs in order of preference, those that overlap none taken before.

    A text is drawn with one byte a word, and taken runs are drawn into it as
    ``<-->``. So a run is checked in the time of its own length, however many
    others there are. Runs of the same words in the same place all stay.
    """
    length = lambda run: run["last"] - run["first"]
    drawn = lambda words, run: F.substring(words, run["first"] + 1, length(run))
    free = lambda n: F.repeat(F.lit("."), n).cast("binary")
    taken = lambda n: F.concat(F.lit("<"), F.repeat(F.lit("-"), n - 2), F.lit(">")).cast("binary")

    def step(words: Column, run: Column) -> Column:
        return F.when(drawn(words, run) != free(length(run)), words).otherwise(
            F.overlay(words, taken(length(run)), run["first"] + 1, length(run)))

    return F.aggregate(runs, free(F.array_max(F.transform(runs, lambda run: run["last"]))), step,
                       lambda words: F.filter(runs, lambda run: drawn(words, run) == taken(length(run))))


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
         dice: float = 0.8, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Licences whose notices a text holds.

    Returns ``doc_id, license, n_notices, best_dice``: a row for each document
    and licence found. A run of words is a notice if its Dice coefficient with a
    template is at least ``dice``. Of runs that overlap, the one with the largest
    product of shared pairs and coefficient counts (ties: the first identifier),
    so a long notice is not taken for a shorter one that it contains. Notices of
    the same words count once. A null or empty text yields no row, repeated rows
    count together, and other columns are ignored.
    """
    notice = F.filter(tokens(F.col("notice")), lambda w: ~w.isin(LINE, PARAGRAPH))
    stated = (docs.sparkSession.createDataFrame(templates, "license string, notice string")
              .select("license", F.size(notice).alias("length"),
                      F.array_distinct(word_pairs(notice)).alias("template"))
              .withColumn("telling", telling_pairs(F.col("template"), dice)))
    telling_words, telling = stated.select(*(F.array_distinct(F.flatten(F.collect_list(f"telling.{part}")))
                                             for part in ("word", "pair"))).first()
    stated = stated.withColumn("telling", F.col("telling.pair"))

    # A mark's place less the marks before it is the number of words before it.
    marks = F.transform(F.filter(F.transform("tokens", lambda w, i: F.struct(w.alias("w"), i.alias("i"))),
                                 lambda x: x["w"].isin(LINE, PARAGRAPH)),
                        lambda x, k: F.struct(x["w"].alias("w"), (x["i"] - k).alias("at")))
    paragraphs = F.filter("marks", lambda x: x["w"] == PARAGRAPH)
    n_words = F.size("words")
    # Most texts end here, after one cut into words; a list of one keeps it from being made again.
    plain = F.array(F.split(F.lower(text_column), r"[^\p{L}\p{N}]+"))
    told = F.exists(plain, lambda w: F.arrays_overlap(w, F.lit(telling_words))
                    & F.arrays_overlap(word_pairs(w), F.lit(telling)))
    cut = (docs.where(told).select(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text"),
                                   tokens(F.col(text_column)).alias("tokens"))
           .withColumn("marks", marks)
           .withColumn("words", F.filter("tokens", lambda w: ~w.isin(LINE, PARAGRAPH)))
           .select("doc_id", "text", "words", word_pairs(F.col("words")).alias("pairs"),
                   F.concat(between(F.col("marks.at"), n_words),
                            between(F.transform(paragraphs, lambda x: x["at"]), n_words),
                            F.array(F.struct(F.lit(0).alias("first"), n_words.alias("last")))).alias("pieces"))
           .withColumn("pieces", F.transform("pieces", sized)))

    places = F.filter(F.transform("pairs", lambda p, i: F.when(F.array_contains("telling", p), i)),
                      lambda i: i.isNotNull())
    latest = n_words - F.col("length")
    starts = F.array_distinct(F.flatten(F.transform("places", lambda p: F.filter(
        F.sequence(F.greatest(p - F.col("length") + 2, F.lit(0)), p), lambda s: s <= latest))))
    windows = F.transform(starts, lambda s: sized(F.struct(s.alias("first"), (s + F.col("length")).alias("last"))))

    def near_size(run: Column) -> Column:
        """Whether sets of these sizes can be similar enough: at best the smaller lies in the larger."""
        size = F.size("template")
        return 2 * F.least(run["own"], size) >= dice * (run["own"] + size) - 1e-9

    def compared(run: Column) -> Column:
        return F.struct(run["first"].alias("first"), run["last"].alias("last"), run["own"].alias("own"),
                        F.size(F.array_intersect(own_pairs(run), "template")).alias("shared"))

    def scored(run: Column) -> Column:
        value = 2 * run["shared"] / (run["own"] + F.size("template"))
        return F.struct((-value * run["shared"]).alias("less"), F.col("license").alias("license"),
                        run["first"].alias("first"), run["last"].alias("last"), value.alias("dice"),
                        F.xxhash64(F.slice("words", run["first"] + 1, run["last"] - run["first"])).alias("words"))

    # No filter on ``found`` here: it would be moved into the join and compute all runs there once more.
    near = (cut.join(F.broadcast(stated), F.arrays_overlap("pairs", "telling"))
            .withColumn("places", places)
            .withColumn("runs", F.transform(F.filter(F.concat("pieces", windows), near_size), compared))
            .select("doc_id", "text", F.transform(F.filter("runs", lambda r: 2 * r["shared"] >= dice * (
                r["own"] + F.size("template")) - 1e-9), scored).alias("found")))
    found = near.groupBy("doc_id", "text").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("found"))
    taken = (found.select("doc_id", "text", F.explode(not_overlapping(F.col("found"))).alias("run"))
             .groupBy("doc_id", "text", "run.first", "run.last").agg(F.min("run").alias("run")))
    return (taken.groupBy("doc_id", F.col("run.license").alias("license"))
            .agg(F.count_distinct("run.words").alias("n_notices"), F.max("run.dice").alias("best_dice")))
