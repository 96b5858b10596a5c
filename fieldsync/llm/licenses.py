"""Find licence notices by their rarest words and the distances between them.

Every template notice is indexed by its words with the highest inverse document
frequency, counted over all documents. A document looks its own occurrences of
those words up; postings that agree on where the notice would start support each
other, and a template counts only where its mandatory phrase stands too. All
steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsync.llm.common import ALNUM_GAP, bind, lower_ascii, stored, words_of

# Phrases that name a licence outright.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Opening words of common licence notices: label, notice, phrase that must stand in the text.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files to deal in the software without restriction",
     "permission is hereby granted free of charge"),
    ("mit", "released under the mit license", "mit license"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at",
     "except in compliance with the license"),
    ("gpl", "this work is licensed under the gnu general public license", "general public license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation", "redistribute it and or modify it"),
    ("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met", "redistribution and use in source and binary forms"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0",
     "mozilla public license"),
    ("cc-by", "licensed under cc by 4 0", "under cc by 4"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "under cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "under cc by sa"),
    ("cc", "this work is licensed under a creative commons attribution license", "creative commons"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software"),
)
# Words by which a notice is indexed, rarest first.
RARE_WORDS = 6
# Share of a notice's indexed weight that must agree on one start.
MIN_SUPPORT = 0.6


def _places(words: Column, phrase: str) -> Column:
    """Starts of the places where the words of a phrase stand one after another."""
    parts = phrase.split()

    def start(word: Column, i: Column) -> Column:
        here = word == parts[0]
        for k, part in enumerate(parts[1:], 1):
            here = here & F.coalesce(F.get(words, i + F.lit(k)) == part, F.lit(False))
        return F.when(here, i.cast("long"))

    return F.filter(F.transform(words, start), lambda i: i.isNotNull())


def _notice_words(spark: SparkSession) -> DataFrame:
    rows = [(n, label, word, place, must) for n, (label, text, must) in enumerate(NOTICES)
            for place, word in enumerate(text.split())]
    return spark.createDataFrame(rows, "notice int, label string, word string, place int, phrase string")


def rare_word_index(documents: DataFrame) -> DataFrame:
    """Postings of every notice's rarest words: notice, place, weight and the notice's total weight."""
    postings = _notice_words(documents.sparkSession)
    vocabulary = F.broadcast(postings.select("word").distinct())  # the words of the fixed notices
    words = F.array_distinct(words_of(lower_ascii(F.col("text")), ALNUM_GAP))
    seen = (documents.select(F.explode(words).alias("word")).join(vocabulary, "word")
            .groupBy("word").agg(F.count("*").alias("texts")))
    total = documents.count()
    weighted = postings.join(seen, "word", "left").withColumn(
        "weight", F.log(F.lit(total + 1.0) / (F.coalesce("texts", F.lit(0)) + 1.0)) + 0.01)
    ranked = weighted.groupBy("notice", "label", "phrase").agg(F.slice(F.sort_array(F.collect_list(
        F.struct("weight", "word", "place")), asc=False), 1, RARE_WORDS).alias("rare"))
    whole = F.aggregate("rare", F.lit(0.0), lambda acc, r: acc + r["weight"])
    return stored(ranked.withColumn("whole", whole).select("notice", "label", "phrase", "whole", F.explode("rare").alias("r"))
                  .select("notice", "label", "phrase", "whole", "r.*"), "licence-index")


def _notices_found(documents: DataFrame) -> DataFrame:
    """``key``, the labels of verified notices and the best support."""
    index = F.broadcast(rare_word_index(documents))  # a few rows for each fixed notice
    words = words_of(lower_ascii(F.col("text")), ALNUM_GAP)
    votes = (documents.select(F.xxhash64("doc_id", "text").alias("key"), F.posexplode(words).alias("at", "word"))
             .join(index, "word").select("key", "notice", "label", "phrase", "whole", "weight", "place",
                                         (F.col("at") - F.col("place")).alias("start"))
             .distinct())
    strong = (votes.groupBy("key", "notice", "label", "phrase", "start")
              .agg((F.sum("weight") / F.first("whole")).alias("support"))
              .where(F.col("support") >= MIN_SUPPORT)
              .groupBy("key", "label", "phrase").agg(F.max("support").alias("support")))
    return stored(strong.groupBy("key").agg(F.collect_set(F.struct("label", "phrase", "support")).alias("notices")),
                  "licence-notices")


def find_licences(documents: DataFrame) -> DataFrame:
    """Licence phrases and notices of every document.

    ``n_base`` counts the places that name a licence outright, ``first_word`` and
    ``last_word`` are their outermost starts, ``labels`` adds those of the notices
    found by their rare words, and ``score`` is the best support of a notice, 1
    where a licence is named. One row per input row; a null or empty text has no
    words, no labels and score 0.
    """
    text = lower_ascii(F.col("text"))

    def named(words: Column) -> Column:
        found = [_places(words, phrase) for phrase in PHRASES]
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.when(text.contains("license"), F.concat(*found)).otherwise(F.array().cast("array<bigint>")).alias("at"),
            F.when(text.contains("license"), F.array_compact(F.array(*[
                F.when(F.size(at) > 0, F.lit(label)) for at, label in zip(found, PHRASES.values())])))
            .otherwise(F.array().cast("array<string>")).alias("base"))

    read = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("key"),
                            bind(words_of(text, ALNUM_GAP), named).alias("b")).select("doc_id", "key", "b.*")
    has_words = documents.select(F.xxhash64("doc_id", "text").alias("key"), "text").join(
        _notices_found(documents), "key")
    # Mandatory phrases are looked up only in texts whose rare words agree.
    plain = F.concat(F.lit(" "), F.array_join(words_of(text, ALNUM_GAP), " "), F.lit(" "))
    sure = has_words.select("key", bind(plain, lambda line: F.filter(
        "notices", lambda n: F.contains(line, F.concat(F.lit(" "), n["phrase"], F.lit(" "))))).alias("notices")).select(
        "key", F.transform("notices", lambda n: n["label"]).alias("more"),
        F.array_max(F.transform("notices", lambda n: n["support"])).alias("support")).dropDuplicates(["key"])
    base = F.array_sort(F.array_distinct("base"))
    labels = F.array_sort(F.array_union("base", F.coalesce("more", F.array().cast("array<string>"))))
    return read.join(sure, "key", "left").select(
        "doc_id", "n_words", F.size("at").cast("long").alias("n_base"),
        F.array_min("at").alias("first_word"), F.array_max("at").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.when(F.size("at") > 0, F.lit(1.0)).otherwise(F.least(F.coalesce("support", F.lit(0.0)), F.lit(1.0)))
        .alias("score"))
