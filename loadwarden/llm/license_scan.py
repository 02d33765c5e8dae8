"""Find licences in documents: their names, and blocks of text that hold most of a notice.

Notices are matched as sets of words, so line breaks, numbering and small edits do not matter.
A block can only hold enough of a notice if it has one of the notice's rarest words, counted
over the whole corpus; then its number of known words and the places in the common order must
leave room for the rest. All of it is column expressions, joins and aggregates. The notices are
a constant of this module, so what is sent to every task has a fixed size.
"""

from __future__ import annotations

import re
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwarden.llm.corpus import column, read_corpus, row_key
from loadwarden.session import checkpoint

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# The characteristic sentence of each licence's notice.
NOTICES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the Software without restriction, including without limitation the rights to use,"
        " copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "apache-2": (
        "you may not use this file except in compliance with the License. Unless required by applicable law or agreed to in"
        " writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS"
        " OF ANY KIND, either express or implied"
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
        " following conditions are met: Redistributions of source code must retain the above copyright notice, this list of"
        " conditions and the following disclaimer"
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License as published by the Free Software Foundation, either version 3 of the License, or any later version"
    ),
}
# No notice is longer in its usual layout, whatever blank lines and addresses stand in it.
NOTICE_SPAN = 100
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _plain(text: Column) -> Column:
    """Words in lower case with one space between them."""
    return F.trim(F.regexp_replace(F.lower(text), BETWEEN_WORDS, " "))


def _notice_words() -> dict[str, list[str]]:
    """Distinct words of each notice."""
    return {label: list(dict.fromkeys(re.findall("[0-9a-z]+", text.lower()))) for label, text in NOTICES.items()}


def _words_in(spaced: Column) -> Column:
    return ((F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))) / 2).cast("long")


def phrase_places(plain: Column, n_words: Column) -> Column:
    """For each phrase found: label, how often its words stand in a row, first and last place."""
    doubled = F.concat(F.lit(" "), F.replace(plain, F.lit(" "), F.lit("  ")), F.lit(" "))
    found = []
    for phrase, label in PHRASES.items():
        # Each word between spaces of its own, so that neighbouring finds share none.
        own = "".join(f" {word} " for word in phrase.split())
        times = (F.length(doubled) - F.length(F.replace(doubled, F.lit(own), F.lit("")))) / len(own)
        place = F.struct(
            F.lit(label).alias("label"),
            times.cast("long").alias("times"),
            _words_in(F.substring_index(doubled, own, 1)).alias("first"),
            (n_words - _words_in(F.substring_index(doubled, own, -1)) - len(phrase.split())).alias("last"),
        )
        found.append(F.when(F.contains(plain, F.lit(phrase)), place))
    return F.filter(F.array(*found), lambda p: p.times > 0)


def _read_texts(docs: DataFrame, text_col: str, containment: float) -> DataFrame:
    """``doc`` (the other columns), ``row``, ``n_words``, ``places``, ``known`` and ``blocks``.

    ``known``: distinct words that some notice has. ``blocks``: the same for each paragraph and
    for stretches that overlap by ``NOTICE_SPAN`` words, where the whole text has enough of them.
    """
    notices = _notice_words()
    known = F.array(*map(F.lit, sorted({w for words in notices.values() for w in words})))
    fewest = min(ceil(len(words) * containment) for words in notices.values())
    text = F.coalesce(column(text_col), F.lit(""))
    rest = [column(c) for c in docs.columns if c != text_col]
    plain = docs.select(F.struct(F.lit(0).alias("_"), *rest).alias("doc"), row_key(docs).alias("row"), text.alias("text"), _plain(text).alias("plain"))
    split = plain.withColumn("words", F.array_remove(F.split("plain", " "), ""))
    counted = split.select("doc", "row", "text", "plain", "words", F.size("words").cast("long").alias("n_words"), F.array_intersect(known, "words").alias("known"))
    paragraphs = F.transform(F.split("text", r"\n[\x20\t\r]*\n"), lambda p: F.array_intersect(known, F.split(_plain(p), " ")))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(NOTICE_SPAN))
    stretches = F.transform(starts, lambda at: F.array_intersect(known, F.slice("words", at, 2 * NOTICE_SPAN)))
    blocks = F.when(F.size("known") >= fewest, F.filter(F.concat(paragraphs, stretches), lambda words: F.size(words) >= fewest))
    return counted.select("doc", "row", "n_words", phrase_places(F.col("plain"), F.col("n_words")).alias("places"), "known", blocks.alias("blocks"))


def notice_matches(read: DataFrame, containment: float) -> DataFrame:
    """``row``, ``notices`` and ``score`` of documents with a block that holds enough of a notice.

    A set-similarity join: rarest words first, an index on each notice's prefix, and limits by
    size and place. ``score`` is the largest part of a notice's words that a block has.
    """
    notices = _notice_words()
    # At most one row for each word of the notices.
    counts = dict(read.select(F.explode("known").alias("word")).groupBy("word").count().collect())
    order = sorted({w for words in notices.values() for w in words}, key=lambda w: (counts.get(w, 0), w))
    index = []
    for label, words in notices.items():
        ranked, least = sorted(words, key=order.index), ceil(len(words) * containment)
        every = F.array(*map(F.lit, ranked))
        for place, word in enumerate(ranked[: len(ranked) - least + 1]):
            index.append(F.struct(F.lit(word).alias("word"), F.lit(label).alias("label"), F.lit(place).alias("place"), F.lit(least).alias("least"), every.alias("every")))
    index = read.sparkSession.range(1).select(F.inline(F.array(*index)))
    blocks = read.select("row", F.explode("blocks").alias("block")).select("row", F.array_intersect(F.array(*map(F.lit, order)), "block").alias("block"))
    probes = blocks.select("row", "block", F.posexplode("block").alias("at", "word"))
    # From the first common word on, both sides must have room for the words still needed.
    room = F.least(F.size("every") - F.col("place"), F.size("block") - F.col("at")) >= F.col("least")
    common = F.size(F.array_intersect("block", "every"))
    able = probes.join(F.broadcast(index), "word").where(room).select("row", "label", "least", common.alias("common"), (common / F.size("every")).alias("part"))
    return able.where("common >= least").groupBy("row").agg(F.collect_set("label").alias("notices"), F.max("part").alias("score"))


def find_licenses(docs: DataFrame, text_col: str = "text", containment: float = 0.8) -> DataFrame:
    """The input without its text, with what licences it names or quotes.

    Adds ``license_words`` (all words of the text), ``places`` (an array of label, times, first and
    last word, for each phrase found), ``notices`` (labels of notices of which a paragraph, or a
    stretch across paragraphs, has at least ``containment`` of the words) and ``score``. Null texts are empty; these new columns
    replace input columns of the same names.
    """
    new = ("license_words", "places", "notices", "score")
    docs = docs.select(*[column(c) for c in docs.columns if c not in new or c == text_col])
    read = checkpoint(_read_texts(docs, text_col, containment))
    found = read.join(notice_matches(read, containment), "row", "left")
    rest = [F.col("doc")[c].alias(c) for c in docs.columns if c != text_col]
    none = F.array().cast("array<string>")
    return found.select(*rest, F.col("n_words").alias("license_words"), "places", F.coalesce("notices", none).alias("notices"), F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of each document: where phrases name them, and notices quoted in the text."""
    found = find_licenses(read_corpus(spark, data_dir, "documents", "doc_id", "text"))
    named = F.col("places.label")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        F.col("license_words").alias("n_words"),
        F.aggregate("places", F.lit(0).cast("long"), lambda n, p: n + p.times).alias("n_base"),
        F.array_min("places.first").alias("first_word"),
        F.array_max("places.last").alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.concat(named, "notices")).alias("labels"),
        F.greatest("score", F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.lit(0.0))).alias("score"),
    )
