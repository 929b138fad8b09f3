"""Licence notices: exact phrases, and lines or passages that contain most words of a known notice.

The second part is a set-similarity join. The words of each notice are ordered
from rare to common over the whole corpus; a line that holds at least the share
``CONTAINMENT`` of a notice's words must hold one of its few rarest, so only
lines with such a word are compared in full. Source files wrap their notices, so
the words around such a word are compared too, whatever lines they stand on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from roundlog.llm.tables import spaced_words

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
CONTAINMENT = 0.9
# Length of a passage compared with a notice, in lengths of the notice: leaves room for comment marks and added words.
PASSAGE = 1.25
# Opening words of well-known licence notices.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("public-domain", "This work has been dedicated to the public domain"),
]


def _count(text: Column, sign: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(sign), F.lit("")))).cast("long")


def phrase_places(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels`` for each row of ``docs``.

    A place is where the words of a phrase stand consecutively. The text is cut
    before every place, so the words before the first and after the last cut
    give its word numbers. ``base_labels`` is a sorted array.
    """
    places = " (?=(?:" + "|".join(PHRASES) + ") )"
    words = F.col("words")
    parts = F.when(words.rlike(places), F.split(words, places))
    found = F.array(*(F.when(F.contains(words, F.lit(f" {p} ")), F.lit(label)) for p, label in sorted(PHRASES.items(), key=lambda x: x[1])))
    return docs.select("doc_id", spaced_words(F.col("text")).alias("words")).select(
        "doc_id", (_count(words, " ") - 1).alias("n_words"), parts.alias("parts"), F.array_compact(found).alias("base_labels")).select(
        "doc_id", "n_words", F.coalesce(F.size("parts") - 1, F.lit(0)).cast("long").alias("n_base"),
        _count(F.get("parts", F.lit(0)), " ").alias("first_word"),
        (F.col("n_words") - _count(F.element_at("parts", -1), " ")).alias("last_word"), "base_labels")


def _notices(docs: DataFrame, notices: DataFrame, containment: float) -> DataFrame:
    """``label, words, need, span, prefix``: words from rare to common in ``docs``, how many must be shared, and in how long a passage."""
    words = F.array_remove(F.split(spaced_words(F.col("notice")), " "), "")
    sets = notices.select("label", F.array_distinct(words).alias("words"), F.ceil(F.size(words) * PASSAGE).cast("int").alias("span")).distinct().where(F.size("words") > 0)
    listed = sorted({w for r in sets.select("words").collect() for w in r[0]})
    spread = docs.select(F.explode(F.split(spaced_words(F.col("text")), " ")).alias("word")).where(F.col("word").isin(listed))
    counts = {r["word"]: r["count"] for r in spread.groupBy("word").count().collect()}
    rank = F.create_map(*(F.lit(x) for i, w in enumerate(sorted(listed, key=lambda w: (counts.get(w, 0), w))) for x in (w, i))) if listed else F.lit(None)
    ordered = F.transform(F.array_sort(F.transform("words", lambda w: F.struct(F.element_at(rank, w).alias("rank"), w.alias("word")))), lambda x: x["word"])
    need = F.ceil(F.size("words") * containment - 1e-9).cast("int")
    return sets.select("label", ordered.alias("words"), need.alias("need"), "span").withColumn(
        "prefix", F.slice("words", 1, F.size("words") - F.col("need") + 1))


def notice_matches(docs: DataFrame, notices: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id, line, label, share`` of every line of ``docs`` that holds the share ``containment`` of a notice's words.

    ``notices`` (``label, notice``) is a list kept by hand, small enough for the
    driver. Lines count from 0; a NULL text has none.
    """
    return _line_matches(docs, _notices(docs, notices, containment).collect())


def _may_match(rare: list[str]) -> Column:
    return F.lower("text").rlike("(?<![a-z0-9])(?:" + "|".join(rare) + ")(?![a-z0-9])")


def _line_matches(docs: DataFrame, rows: list[Row]) -> DataFrame:
    rare = sorted({w for r in rows for w in r["prefix"]})
    if not rare:
        return docs.select("doc_id", F.lit(0).alias("line"), F.lit("").alias("label"), F.lit(0.0).alias("share")).limit(0)
    spark = docs.sparkSession
    held = spark.createDataFrame([(r["label"], r["words"], r["need"], i, w) for r in rows for i, w in enumerate(r["prefix"])],
                                 "label string, notice_words array<string>, need int, position int, word string")
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    sized = lines.where(_may_match(rare)).select("doc_id", "line", F.array_distinct(F.split(F.trim(spaced_words(F.col("text"))), " ")).alias("line_words"))
    pairs = sized.withColumn("word", F.explode("line_words")).join(F.broadcast(held), "word")
    possible = (F.size("line_words") >= F.col("need")) & (F.size("notice_words") - F.col("position") >= F.col("need"))
    share = F.size(F.array_intersect("notice_words", "line_words")) / F.size("notice_words")
    return (pairs.where(possible).select("doc_id", "line", "label", share.alias("share"), "need", "notice_words")
            .where(F.col("share") * F.size("notice_words") >= F.col("need") - 1e-9)
            .groupBy("doc_id", "line", "label").agg(F.max("share").alias("share")))


def _passage_matches(docs: DataFrame, rows: list[Row]) -> DataFrame:
    """``doc_id, label, share`` where a passage of a text with line breaks, ``span`` words long, holds enough words of a notice."""
    rare = sorted({w for r in rows for w in r["prefix"]})
    if not rare:
        return docs.select("doc_id", F.lit("").alias("label"), F.lit(0.0).alias("share")).limit(0)
    held = docs.sparkSession.createDataFrame([(r["label"], r["words"], r["need"], r["span"], w) for r in rows for w in r["prefix"]],
                                             "label string, notice_words array<string>, need int, span int, word string")
    reach = max(r["span"] for r in rows)
    wrapped = docs.where(F.contains("text", F.lit("\n")) & _may_match(rare)).select("doc_id", F.split(F.trim(spaced_words(F.col("text"))), " ").alias("words"))
    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(rare), i)), lambda i: i.isNotNull())
    around = F.transform("places", lambda i: F.struct(F.get("words", i).alias("word"), F.slice("words", F.greatest(i - reach + 2, F.lit(1)), 2 * reach - 1).alias("near")))
    pairs = wrapped.withColumn("places", places).select("doc_id", F.inline(around)).join(F.broadcast(held), "word")
    starts = F.sequence(F.lit(1), F.greatest(F.size("near") - F.col("span") + 1, F.lit(1)))
    shared = F.array_max(F.transform(starts, lambda s: F.size(F.array_intersect("notice_words", F.slice("near", s, F.col("span"))))))
    return (pairs.where(F.size(F.array_intersect("notice_words", "near")) >= F.col("need"))
            .select("doc_id", "label", "need", shared.alias("shared"), F.size("notice_words").alias("size"))
            .where("shared >= need").select("doc_id", "label", (F.col("shared") / F.col("size")).alias("share")))


def scan(docs: DataFrame, notices: DataFrame | None = None, containment: float = CONTAINMENT) -> DataFrame:
    """The columns of ``phrase_places`` plus ``labels`` (sorted array) and ``score`` for each row of ``docs``.

    ``labels`` adds those of matching notices; ``score`` is 1 where a phrase
    stands, else the largest share of a notice found in one line or passage, else 0.
    """
    notices = notices if notices is not None else docs.sparkSession.createDataFrame(NOTICES, "label string, notice string")
    rows = _notices(docs, notices, containment).collect()
    more = _line_matches(docs, rows).drop("line").unionByName(_passage_matches(docs, rows)).groupBy("doc_id").agg(
        F.collect_set("label").alias("more"), F.max("share").alias("share"))
    labels = F.array_sort(F.array_union("base_labels", F.coalesce("more", F.array().cast("array<string>"))))
    return phrase_places(docs).join(more, "doc_id", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", labels.alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
