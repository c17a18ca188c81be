"""Find licence notices in texts: named phrases, and passages that hold most of a known notice.

The second part is an exact set-similarity join between the passages of all texts
and notice templates.  A notice is found where a stretch of consecutive words, at
most half as long again as the template, holds the wanted share of its tokens and
all of its telling words, wherever lines are wrapped.  Texts are cut into
overlapping blocks, so that every such stretch lies in one of them.  Tokens are
ordered by how many texts hold them, rarest first.  A block that contains the
wanted share of a template must hold one of the template's rarest tokens (its
prefix); the number of tokens (length filter) and the places of the first shared
token in both orders (position filter) rule out most other blocks, and the
stretches of the rest are counted.  Everything runs as Spark SQL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that end in the word "license", and the label each one gives.
PHRASES = {("mit", "license"): "mit", ("apache", "license"): "apache",
           ("general", "public", "license"): "gpl"}

#: Opening words of the notices of common licences: label, notice, and the words that tell it from others.
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction", "granted restriction"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
     "fee granted"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met", "redistribution binary"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in "
               "compliance with the license you may obtain a copy of the license at", "apache"),
    ("gpl", "is free software you can redistribute it and or modify it under the terms of the gnu general public "
            "license as published by the free software foundation", "gnu general"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl "
            "was not distributed with this file you can obtain one at", "mozilla"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc nc"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
     "commons noncommercial"),
)


def longest_stretch(notice: str) -> int:
    """Words in which a template's tokens must stand to count as the notice."""
    return len(notice.split()) * 3 // 2


#: A block begins after every so many words and holds twice as many.
_STEP = max(longest_stretch(notice) for _, notice, _ in TEMPLATES)
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(_WORD), F.lit(0))


def _phrase_places(words: Column) -> Column:
    """(start, label) of every place where a phrase's words stand one after the other."""
    def at(i: Column) -> Column:
        found = F.lit(None).cast("struct<start:long,label:string>")
        for phrase, label in PHRASES.items():
            same = F.lit(True)
            for k, word in enumerate(phrase):
                same &= F.coalesce(F.get(words, i - (len(phrase) - 1 - k)) == word, F.lit(False))
            found = F.when(same, F.struct((i - (len(phrase) - 1)).cast("long").alias("start"),
                                          F.lit(label).alias("label"))).otherwise(found)
        return found

    ends = F.filter(F.transform(words, lambda w, i: F.when(w == "license", i)), lambda i: i.isNotNull())
    return F.filter(F.transform(ends, at), lambda p: p.isNotNull())


def _templates(documents: DataFrame, share: float) -> list[dict]:
    """Templates with their tokens in global order; collects one count per template token."""
    vocabulary = sorted({w for _, notice, _ in TEMPLATES for w in notice.split()})
    held = documents.select(F.explode(F.array_intersect(
        _words(F.col("text")), F.array(*map(F.lit, vocabulary)))).alias("token"))
    count = dict(held.groupBy("token").count().collect())
    rank = {w: k for k, w in enumerate(sorted(vocabulary, key=lambda w: (count.get(w, 0), w)))}
    out = []
    for label, notice, telling in TEMPLATES:
        tokens = sorted(set(notice.split()), key=rank.get)
        need = math.ceil(share * len(tokens) - 1e-9)
        out.append({"label": label, "tokens": tokens, "need": need, "prefix": tokens[:len(tokens) - need + 1],
                    "telling": telling.split(), "reach": longest_stretch(notice)})
    return out + [{"order": sorted(vocabulary, key=rank.get)}]


def notices(documents: DataFrame, share: float = 0.8) -> DataFrame:
    """``doc_id``, ``block``, ``label`` and ``score`` of every block with a notice.

    ``score`` is the largest share of a template's tokens in one stretch.
    """
    *templates, known = _templates(documents, share)
    order = F.array(*map(F.lit, known["order"]))
    rare = sorted({w for t in templates for w in t["prefix"]})
    # A one-row generator keeps the words from being cut out again for every block.
    cut = documents.where(F.col("text").rlike(r"(?i)(?<![a-z0-9])(?:" + "|".join(rare) + ")(?![a-z0-9])")).select(
        "doc_id", F.inline(F.array(F.struct(_words(F.col("text")).alias("words"))))).where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.floor((F.size("words") - 1) / _STEP).cast("int"))
    blocks = cut.select("doc_id", F.posexplode(F.transform(
        starts, lambda k: F.slice("words", k * _STEP + 1, F.lit(2 * _STEP)))).alias("block", "words"))
    held = blocks.where(F.arrays_overlap("words", F.array(*map(F.lit, rare)))).select(
        "*", F.inline(F.array(F.struct(F.array_intersect(order, F.col("words")).alias("held")))))
    probes = held.select("*", F.posexplode("held").alias("at", "token"))
    index = documents.sparkSession.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(t["label"]).alias("label"), F.lit(w).alias("token"), F.lit(i).alias("place"),
                 F.lit(t["need"]).alias("need"), F.lit(t["reach"]).alias("reach"),
                 F.array(*map(F.lit, t["tokens"])).alias("tokens"),
                 F.array(*map(F.lit, t["telling"])).alias("telling"))
        for t in templates for i, w in enumerate(t["prefix"])))))
    # The index holds the constant templates only, so it is small whatever the corpus.
    pairs = probes.join(F.broadcast(index), "token").where(
        (F.size("held") >= F.col("need"))
        & (F.least(F.size("tokens") - F.col("place"), F.size("held") - F.col("at")) >= F.col("need"))
        # Each pair counts at its first shared token only.
        & (F.get(F.array_intersect("held", "tokens"), F.lit(0)) == F.col("token"))
        & (F.size(F.array_intersect("held", "tokens")) >= F.col("need")))

    def shared(word: Column, i: Column) -> Column:
        stretch = F.slice("words", i + 1, F.col("reach"))
        return F.when(F.array_contains("tokens", word) & (F.size(F.array_except("telling", stretch)) == 0),
                      F.size(F.array_intersect("tokens", stretch)))

    return (pairs.select("doc_id", "block", "label", "need", F.size("tokens").alias("size"),
                         F.array_max(F.transform("words", shared)).alias("shared"))
            .where("shared >= need").groupBy("doc_id", "block", "label")
            .agg(F.max(F.col("shared") / F.col("size")).alias("score")))


def scan_licenses(documents: DataFrame, share: float = 0.8) -> DataFrame:
    """Phrases and notices of every text.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of a phrase),
    ``first_word`` and ``last_word`` (smallest and largest start of one, null
    without any), ``base_labels``, ``labels`` (those of notices too) and
    ``score``, the largest share of a template in one stretch (0 below ``share``).
    A null text is empty.  Rows with a null ``doc_id`` get phrase labels only.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = notices(documents, share).groupBy("doc_id").agg(
        F.collect_set("label").alias("more"), F.max("score").alias("score"))
    # The phrase search looks at words only where the text has the last word of all phrases.
    places = F.when(F.col("text").rlike("(?i)license"), _phrase_places(_words(F.col("text"))))
    base = documents.select(
        "doc_id", F.regexp_count("text", F.lit(_WORD_ANY_CASE)).cast("long").alias("n_words"),
        F.coalesce(places, F.array().cast("array<struct<start:long,label:string>>")).alias("places"))
    starts, names = F.col("places.start"), F.array_distinct("places.label")
    return base.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(names), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(names, F.coalesce("more", F.array().cast("array<string>")))),
                     ",").alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
