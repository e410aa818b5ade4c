"""Licence scans by templates with optional and replaceable regions.

A template is a licence text with marks: ``<<optional>> ... <<end>>`` encloses words that
may be missing, ``<<any N>>`` stands for up to N free words, such as a holder's name.  It
is compiled into an automaton over whole words, so a text is accepted only if all
mandatory words follow each other exactly; case, punctuation and line breaks don't count.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.columns import let, plain_words, whole_text

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


@dataclass(frozen=True)
class Template:
    """A licence's label, its marked wording, and the score of a text that has it.

    With ``alone`` it counts only where no whole licence, of score 1, begins.
    """

    label: str
    wording: str
    score: float = 1.0
    alone: bool = False


MIT_OPENING = """Permission is hereby granted, free of charge, to any person obtaining a copy
    of this software and associated documentation files <<optional>> (the "Software") <<end>>,
    to deal in the Software without restriction"""
MIT_TERMS = MIT_OPENING + """, including without limitation the rights to use, copy, modify, merge,
    publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
    whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice <<optional>> (including the next
    paragraph) <<end>> shall be included in all copies or substantial portions of the Software. """
MIT_WARRANTY = """The Software is provided "as is", without warranty of any kind, express or
    implied, including but not limited to the warranties of merchantability, fitness for a
    particular purpose and noninfringement. In no event shall the <<any 8>> be
    liable for any claim, damages or other liability, whether in an action of contract, tort or
    otherwise, arising from, out of or in connection with the Software or the use or other
    dealings in the Software."""
ISC_OPENING = """Permission to use, copy, modify, and <<optional>> or <<end>> distribute this
    software for any purpose with or without fee is hereby granted"""
ISC_WARRANTY = """. The software is provided "as is" and <<any 8>> disclaims all warranties with
    regard to this software including all implied warranties of merchantability and fitness. In no
    event shall <<any 8>> be liable for any special, direct, indirect, or consequential damages or
    any damages whatsoever resulting from loss of use, data or profits, whether in an action of
    contract, negligence or other tortious action, arising out of or in connection with the use or
    performance of this software."""
BSD_OPENING = """Redistribution and use in source and binary forms, with or without
    modification, are permitted"""
BSD_TERMS = BSD_OPENING + """ provided that the following conditions are met:
    <<optional>> 1 <<end>> Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer.
    <<optional>> 2 <<end>> Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution. """
BSD_NAMES = """<<optional>> 3 <<end>> Neither the name of <<any 12>> nor the names of its contributors
    may be used to endorse or promote products derived from this software without specific prior
    written permission. """
BSD_WARRANTY = """This software is provided by <<any 12>> "as is" and any express or implied
    warranties, including, but not limited to, the implied warranties of merchantability and fitness
    for a particular purpose are disclaimed. In no event shall <<any 12>> be liable for any direct,
    indirect, incidental, special, exemplary, or consequential damages (including, but not limited
    to, procurement of substitute goods or services; loss of use, data, or profits; or business
    interruption) however caused and on any theory of liability, whether in contract, strict
    liability, or tort (including negligence or otherwise) arising in any way out of the use of this
    software, even if advised of the possibility of such damage."""

TEMPLATES = (
    Template("mit", MIT_TERMS + MIT_WARRANTY),
    Template("json", MIT_TERMS + "The Software shall be used for Good, not Evil. " + MIT_WARRANTY),
    Template("isc", ISC_OPENING + """, provided that the above copyright notice and this permission
        notice appear in all copies""" + ISC_WARRANTY),
    Template("0bsd", ISC_OPENING + ISC_WARRANTY),
    Template("bsd-2", BSD_TERMS + BSD_WARRANTY),
    Template("bsd-3", BSD_TERMS + BSD_NAMES + BSD_WARRANTY),
    # Opening words that several licences share, and notices that name a licence.
    Template("mit-opening", MIT_OPENING, 0.5, alone=True),
    Template("isc-opening", ISC_OPENING, 0.5, alone=True),
    Template("bsd-opening", BSD_OPENING, 0.5, alone=True),
    Template("apache-2", """Licensed under the Apache License, Version 2.0 <<optional>> (the "License") <<end>>""", 0.9),
    Template("gpl", """under the terms of the GNU <<optional>> Lesser <<end>> <<optional>> Affero <<end>>
        General Public License as published by the Free Software Foundation""", 0.9),
    Template("mpl-2", "subject to the terms of the Mozilla Public License v. 2.0", 0.9),
    Template("mit", "<<any 4>> <<optional>> is <<end>> released under the MIT License", 0.9),
    Template("cc-by", """licensed under a Creative Commons Attribution <<optional>> 4.0 <<end>>
        <<optional>> International <<end>> License""", 0.9),
    Template("all-rights-reserved", "Copyright <<optional>> c <<end>> <<any 8>> All rights reserved", 0.6),
)
PHRASE_SCORE = 0.8
MARK = re.compile(r"<<(optional|end|any \d+)>>")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def automaton(wording: str) -> str:
    """The expression that accepts a template in a text of words, each followed by a blank.

    Every step consumes one whole word, and a free region is bounded, so a search takes
    time in proportion to the text.
    """
    steps, start = [], 0
    for mark in [*MARK.finditer(wording), None]:
        words = WORD.findall(wording[start : mark.start() if mark else None].lower())
        steps += [re.escape(word) + " " for word in words]
        if mark:
            kind, start = mark[1], mark.end()
            steps.append({"optional": "(?:", "end": ")?"}.get(kind) or "(?:[^ ]+ ){0,%s}?" % kind[4:])
    return r"(?<=^|\x20)" + "".join(steps)


def longest_run(wording: str) -> str:
    """The longest run of words that every text with this wording holds."""
    fixed = re.sub(r"<<any \d+>>", "<<>>", re.sub(r"<<optional>>.*?<<end>>", "<<>>", wording, flags=re.DOTALL))
    return max((" ".join(WORD.findall(run.lower())) for run in fixed.split("<<>>")), key=len)


def find_licenses(
    docs: DataFrame,
    templates: tuple[Template, ...] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    text: str = "text",
) -> DataFrame:
    """All rows of ``docs`` with the licences their texts name or quote.

    Adds n_words, n_base (places of all phrases), first_word and last_word (their smallest
    and largest first word, from 0, else null), base_labels, labels and score, replacing
    columns of those names.  A null text counts as empty: no words, no labels, score 0.
    """
    plain = let(plain_words(whole_text(text)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.when(F.size(words) > 0, F.concat(F.array_join(words, " "), F.lit(" "))).otherwise("").alias("line"),
    ))
    empty = F.array().cast("array<string>")

    def places(line: Column, phrase: str) -> Column:
        """First words of the phrase's places: words in the pieces before each of them."""
        pattern, size = automaton(phrase), len(phrase.split())
        found = F.slice(F.split(line, pattern, -1), F.lit(1), F.size(F.split(line, pattern, -1)) - 1)
        counts = F.transform(found, lambda piece: F.size(F.array_remove(F.split(piece, " "), "")))
        ends = F.aggregate(
            counts,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("next"), F.lit(None).cast("int").alias("first"),
                     F.lit(None).cast("int").alias("last")),
            lambda s, words: F.struct(
                (s["n"] + 1).alias("n"), (s["next"] + words + size).alias("next"),
                F.coalesce(s["first"], words).alias("first"), (s["next"] + words).alias("last")),
        )
        return F.when(F.contains(line, F.lit(phrase + " ")), ends)

    docs = docs.withColumn("__plain", plain)
    line = F.col("__plain")["line"]
    docs = docs.withColumns({f"__p{i}": places(line, phrase) for i, phrase in enumerate(phrases)})
    hits = [F.col(f"__p{i}") for i in range(len(phrases))]
    named = F.concat(empty, *[
        F.when(hit["n"] > 0, F.array(F.lit(label))).otherwise(empty)
        for hit, label in zip(hits, phrases.values())
    ])
    whole = "|".join(automaton(t.wording) for t in templates if t.score == 1 and not t.alone)
    pattern = lambda t: (f"(?!{whole})" if t.alone and whole else "") + automaton(t.wording)
    unquoted = F.array().cast("array<struct<label:string,score:double>>")
    # Most texts lack a template's longest run of words and so skip its automaton.
    quoted = F.concat(unquoted, *[
        F.when(F.contains(line, F.lit(longest_run(t.wording))) & line.rlike(pattern(t)),
               F.array(F.struct(F.lit(t.label).alias("label"), F.lit(t.score).alias("score")))).otherwise(unquoted)
        for t in templates
    ])
    docs = docs.withColumns({"__named": named, "__quoted": quoted})
    nothing = F.lit(None).cast("long")
    return docs.withColumns({
        "n_words": F.col("__plain")["n_words"],
        "n_base": sum((F.coalesce(hit["n"], F.lit(0)) for hit in hits), F.lit(0)).cast("long"),
        "first_word": F.array_min(F.array(nothing, *[hit["first"].cast("long") for hit in hits])),
        "last_word": F.array_max(F.array(nothing, *[hit["last"].cast("long") for hit in hits])),
        "base_labels": F.array_join(F.array_sort(F.array_distinct("__named")), ","),
        "labels": F.array_join(F.array_sort(F.array_distinct(
            F.concat("__named", F.transform("__quoted", lambda q: q["label"])))), ","),
        "score": F.greatest(
            F.when(F.size("__named") > 0, F.lit(PHRASE_SCORE)).otherwise(F.lit(0.0)),
            F.coalesce(F.array_max(F.transform("__quoted", lambda q: q["score"])), F.lit(0.0))),
    }).drop("__plain", "__named", "__quoted", *[f"__p{i}" for i in range(len(phrases))])


def license_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What ``find_licenses`` adds, per row, without the texts."""
    return find_licenses(docs.select(doc_id, text), text=text).drop(text)
