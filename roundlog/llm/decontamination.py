"""Benchmark decontamination with a distributed positional inverted index.

For every benchmark window the rarest of its words, by their counts in the whole
corpus, are looked up in the index of word positions. Positions are shifted by
the word's offset in the window; where the lists of several rare words agree on
one start, the text there is compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roundlog.llm.tables import spaced_words, stored

WINDOW = 13
RARE_WORDS = 3
MIN_SHARE = 20


def _words(text: Column) -> Column:
    return F.array_remove(F.split(spaced_words(text), " "), "")


def _tokens(text: Column) -> Column:
    """Hashed words with a place for the leading and trailing gap: word ``i`` stands at position ``i + 1``."""
    return F.split(spaced_words(text), " ")


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """``item_id, words`` of every run of ``size`` words of an item; a shorter item is one window."""
    words = items.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("words")).distinct()


def positions(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The index: ``term, doc_id, position`` of each place where a word of ``terms`` stands; ``term`` is a hash."""
    places = docs.select("doc_id", F.posexplode(_tokens(F.col("text"))).alias("position", "word"))
    return places.select(F.xxhash64("word").alias("term"), "doc_id", F.col("position") - 1).join(terms, "term", "left_semi").toDF("term", "doc_id", "position")


def _rare_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """``window, term, offset, bit``: the ``RARE_WORDS`` rarest words of each window by their count in ``docs``."""
    terms = stored(windows.select("window", F.posexplode("words").alias("offset", "word")).select(
        "window", "offset", F.xxhash64("word").alias("term")), "window-terms")
    spread = docs.select(F.explode(_tokens(F.col("text"))).alias("word")).select(F.xxhash64("word").alias("term"))
    counts = spread.join(stored(terms.select("term").distinct(), "terms"), "term", "left_semi").groupBy("term").count()
    order = W.partitionBy("window").orderBy(F.coalesce("count", F.lit(0)), "term", "offset")
    return terms.join(counts, "term", "left").withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= RARE_WORDS).select("window", "term", "offset", F.call_function("shiftleft", F.lit(1), F.col("rank")).alias("bit"))


def phrase_matches(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``doc_id, starts``: for each document with a match, the places (``start, window, size``) of ``windows`` (``window, words``).

    ``start`` counts words from 0. Rows with the same ``doc_id`` must have the same text; they give one row.
    """
    rare = stored(_rare_words(windows, docs), "rare-terms")
    found = positions(docs, stored(rare.select("term").distinct(), "rare")).join(rare, "term").select(
        "doc_id", "window", (F.col("position") - F.col("offset")).alias("start"), "bit")
    agreed = found.groupBy("doc_id", "window", "start").agg(F.bit_or("bit").alias("met")).join(
        rare.groupBy("window").agg(F.bit_or("bit").alias("needed")), "window").where((F.col("met") == F.col("needed")) & (F.col("start") >= 0))
    places = agreed.join(windows, "window").groupBy("doc_id").agg(F.collect_list(F.struct("start", "window", "words")).alias("places"))
    exact = F.filter("places", lambda p: F.slice("text words", p["start"] + 1, F.size(p["words"])) == p["words"])
    return docs.select("doc_id", "text").join(places, "doc_id").select("doc_id", "places", _words(F.col("text")).alias("text words")).select(
        "doc_id", F.transform(exact, lambda p: F.struct(p["start"].alias("start"), p["window"].alias("window"), F.size(p["words"]).alias("size"))).alias("starts")).where(
        F.size("starts") > 0).dropDuplicates(["doc_id"])


def near_matches(docs: DataFrame, items: DataFrame, slack: int = 2, size: int = WINDOW) -> DataFrame:
    """``doc_id, item_id, start``: places where the rarest words of an item's window stand in order, up to ``slack`` words apart from their places in it."""
    windows = stored(item_windows(items, size).withColumn("window", F.xxhash64("item_id", "words")), "item-windows")
    rare = stored(_rare_words(windows, docs), "rare-terms")
    first = F.row_number().over(W.partitionBy("window").orderBy("offset"))
    ranked = rare.withColumn("nth", first)
    found = positions(docs, stored(rare.select("term").distinct(), "rare")).join(ranked, "term").withColumn("start", F.col("position") - F.col("offset"))
    lead = found.where("nth = 1").select("doc_id", "window", F.col("start").alias("at"), F.explode(F.sequence(F.col("start") - slack, F.col("start") + slack)).alias("start"))
    met = lead.join(found.select("doc_id", "window", "start", "nth"), ["doc_id", "window", "start"]).groupBy("doc_id", "window", "at").agg(
        F.count_distinct("nth").alias("met")).join(rare.groupBy("window").count(), "window").where("met = count")
    return met.join(windows, "window").select("doc_id", "item_id", F.col("at").alias("start")).distinct()


def _by_text(docs: DataFrame) -> DataFrame:
    """``docs`` with id and text hash together as ``doc_id``, which tells rows of one id apart and joins NULL ids too."""
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("doc_id"), "text")


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW, min_share: int = MIN_SHARE) -> DataFrame:
    """How much of each row of ``docs`` (``doc_id, text``) stands in ``items`` (``item_id, text``).

    Columns: ``doc_id, n_words, n_hit`` (words inside any shared window),
    ``items`` (sorted ids as text) and ``contaminated``: at least one word in
    ``min_share`` is hit. NULL and empty texts have no words; items without
    words or id name nothing but an item without id still marks its words.
    Repeated rows each get the same result, and rows that share an id but not
    the text are judged by their own text.
    """
    return _overlap(_by_text(docs), items, size, min_share).withColumn("doc_id", F.col("doc_id.doc_id"))


def _overlap(docs: DataFrame, items: DataFrame, size: int, min_share: int) -> DataFrame:
    shared = stored(item_windows(items, size), "item-windows")
    windows = stored(shared.select("words").distinct().withColumn("window", F.xxhash64("words")), "windows")
    hits = stored(phrase_matches(docs, windows), "benchmark-hits")
    inside = F.flatten(F.transform("starts", lambda s: F.sequence(s["start"], s["start"] + s["size"] - 1)))
    n_hit = hits.select("doc_id", F.size(F.array_distinct(inside)).cast("long").alias("n_hit"))
    named = hits.select("doc_id", F.explode(F.array_distinct(F.transform("starts", lambda s: s["window"]))).alias("window")).join(
        shared.select("item_id", F.xxhash64("words").alias("window")), "window").groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    sizes = docs.select("doc_id", (F.length(F.regexp_replace(spaced_words(F.col("text")), "[^ ]+", "")) - 1).cast("long").alias("n_words"))
    n = F.coalesce("n_hit", F.lit(0)).cast("long")
    return sizes.join(n_hit.join(named, "doc_id", "left"), "doc_id", "left").select(
        "doc_id", "n_words", n.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n > 0) & (min_share * n >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones."""
    found = _overlap(_by_text(docs), items, WINDOW, MIN_SHARE).where("contaminated").select(F.col("doc_id").alias("bad document"))
    return docs.join(found, F.struct("doc_id", F.xxhash64("text").alias("hash")) == F.col("bad document"), "left_anti")
