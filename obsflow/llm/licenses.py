"""License notices, found by an exact set-similarity join.

Every line of a text is a block, and so is every run of words as long as the
longest template, since notices are often wrapped over lines.  A block matches a
template when it contains at least ``THRESHOLD`` of the template's words.  The
join finds every such pair without comparing all of them:

* words are ordered by how many blocks hold them, the rarest first, over the
  whole corpus;
* prefix filter: a match shares one of the template's rarest words;
* length filter: a match has at least as many template words as it needs;
* positional filter: the words left after the shared one must still suffice.

Phrases that name a license outright are also looked up as consecutive words.
All steps are Spark SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.session import written

THRESHOLD = 0.8
#: Phrases whose words name a license wherever they stand together.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Usual notices: label and words.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
]
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _spaces(c: Column) -> Column:
    return F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit("")))


def _phrase_places(words: Column, n_words: Column) -> Column:
    """(label, count, first word, last word) of each phrase that occurs, else null."""
    found = []
    for phrase, label in PHRASES.items():
        # The spaces around a phrase stay, so that two phrases may share one.
        parts = F.split(words, f"(?i)(?<= ){phrase}(?= )", -1)
        after = _spaces(F.element_at(parts, -1))
        size = len(phrase.split())
        found.append(F.when(
            F.size(parts) > 1,
            F.struct(
                F.lit(label).alias("label"),
                (F.size(parts) - 1).cast("long").alias("n"),
                (_spaces(F.element_at(parts, 1)) - 1).cast("long").alias("first"),
                (n_words - after - size + 1).cast("long").alias("last"),
            ),
        ))
    return F.filter(F.array(*found), lambda x: x.isNotNull())


def _windows(spaced: Column, vocabulary: list[str], size: int, least: int) -> Column:
    """The template words of each run of ``size`` words that has ``least`` of them."""
    words = F.transform(F.split(F.lower(F.trim(spaced)), " ", -1), lambda w: F.when(w.isin(vocabulary), w))
    # Within the outer lambda, the words are computed once and not for each run.
    runs = F.transform(F.array(words), lambda ws: F.transform(
        ws, lambda w, i: F.when(w.isNotNull(), F.array_distinct(F.array_compact(F.slice(ws, i + 1, size))))
    ))
    return F.array_distinct(F.filter(runs[0], lambda run: F.size(run) >= least))


def find_licenses(docs: DataFrame, key: str, text: str, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """One row per document with its license notices.

    Returns ``key``, ``n_words``, ``phrases`` (label, ``n``, ``first`` and
    ``last`` word of each phrase that occurs), ``labels`` (sorted, from phrases
    and templates) and ``score``: the largest share of a template that a block
    contains, 1 for a phrase and 0 without a match.  A null text is empty.
    Keys must be unique.
    """
    spark = docs.sparkSession
    sets = [(i, label, sorted(set(words.split()))) for i, (label, words) in enumerate(templates)]
    vocabulary = sorted({w for _, _, words in sets for w in words})
    needed = {i: math.ceil(THRESHOLD * len(words) - 1e-9) for i, _, words in sets}

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    spaced = F.concat(F.lit(" "), F.trim(F.regexp_replace("body", NOT_WORD, " ")), F.lit(" "))
    n_words = F.when(F.col("spaced") == "  ", 0).otherwise(_spaces(F.col("spaced")) - 1)
    template_word = rf"(?<![0-9A-Za-z\x{{80}}-\x{{10FFFF}}])(?i:{'|'.join(vocabulary)})(?![0-9A-Za-z\x{{80}}-\x{{10FFFF}}])"
    blocks = F.transform(F.split("body", "\n", -1), lambda line: F.array_distinct(
        F.transform(F.regexp_extract_all(line, F.lit(template_word), F.lit(0)), F.lower)
    ))
    # Only a text that holds enough words of a template somewhere can hold a notice.
    held = F.array_distinct(F.flatten("blocks"))
    possible = F.exists(
        F.array(*[F.size(F.array_intersect("held", F.lit(words))) >= needed[i] for i, _, words in sets]), lambda x: x
    )
    longest = max(len(words.split()) for _, words in templates)
    windows = F.when(possible, _windows(F.col("spaced"), vocabulary, longest, min(needed.values()))).otherwise(F.array())
    scanned = written(
        rows.select("key", spaced.alias("spaced"), F.filter(blocks, lambda b: F.size(b) > 0).alias("blocks"))
        .select("*", held.alias("held"))
        .select(
            "key", n_words.cast("long").alias("n_words"), _phrase_places(F.col("spaced"), n_words).alias("phrases"),
            F.concat("blocks", windows).alias("blocks"),
        ),
        "license-blocks",
    )

    # One row per template word at most reaches the driver.
    lines = scanned.select("key", F.posexplode("blocks").alias("line", "words"))
    counts = {r.word: r["count"] for r in lines.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    rank = {w: i for i, w in enumerate(order)}
    index = []
    for i, label, words in sets:
        words = sorted(words, key=rank.get)
        for place, word in enumerate(words[: len(words) - needed[i] + 1]):
            index.append((rank[word], i, label, place, needed[i], [rank[w] for w in words]))
    index_rows = spark.createDataFrame(index, "word int, template int, label string, place int, needed int, template_words array<int>")

    ranks = F.create_map(*[x for w, i in rank.items() for x in (F.lit(w), F.lit(i))])
    ranked = lines.where(F.size("words") >= min(needed.values())).select(
        "key", "line", F.array_sort(F.transform("words", lambda w: ranks[w])).alias("words")
    )
    prefixes = sorted({row[0] for row in index})
    candidates = (
        ranked.select("key", "line", "words", F.posexplode("words").alias("at", "word")).where(F.col("word").isin(prefixes))
        .join(F.broadcast(index_rows), "word")
        .where(F.size("words") >= F.col("needed"))
        .where(1 + F.least(F.size("words") - F.col("at"), F.size("template_words") - F.col("place")) - 1 >= F.col("needed"))
    )
    shared = F.size(F.array_intersect("words", "template_words"))
    notices = candidates.where(shared >= F.col("needed")).groupBy("key").agg(
        F.collect_set("label").alias("matched"), F.max(shared / F.size("template_words")).alias("share")
    )
    labels = F.array_sort(F.array_union(F.transform("phrases", lambda p: p["label"]), F.coalesce("matched", F.array())))
    score = F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0)))
    return scanned.join(notices, "key", "left").select(
        F.col("key").alias(key), "n_words", "phrases", F.array_distinct(labels).alias("labels"), score.alias("score")
    )
