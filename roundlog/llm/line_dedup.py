"""Remove lines that repeat across documents, such as menus, footers and notices.

Lines are compared by a hash of their normalised form, so only hashes, ids and
positions are shuffled until the kept lines are put together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundlog.llm.tables import ascii_lower

BLANKS = " \t\n\x0b\x0c\r"
MIN_CHARS = 20
MIN_DOCUMENTS = 3
NO_ID = -2**63


def lines(text: Column) -> Column:
    """The lines of a text; a NULL or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _hashes(line: Column) -> list[Column]:
    """128 bits that stand for a line: two hashes of different seeds."""
    return [F.xxhash64(F.lit(seed), line).alias(f"line_{seed}") for seed in (1, 2)]


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` for each row of ``docs`` (``doc_id, text``), without repeated lines.

    Lines are alike if they are equal without blanks at their ends and with A-Z
    in lower case. A line of at least ``min_chars`` characters in at least
    ``min_documents`` documents stays only in the one with the largest
    ``doc_id``, there as often as it stands. A document is all rows of one id;
    rows without an id are one document below all others. Identical rows get
    equal results.
    """
    key = {"doc": F.coalesce("doc_id", F.lit(NO_ID)), "version": F.xxhash64("text")}
    keys = F.transform(lines(F.col("text")), lambda line: ascii_lower(F.trim(line, F.lit(BLANKS))))
    found = docs.withColumns(key).select("doc", "version", F.posexplode(keys).alias("position", "line")).where(
        F.length("line") >= min_chars).select("doc", "version", "position", *_hashes(F.col("line")))
    names = found.columns[3:]
    repeated = found.groupBy(*names).agg(F.count_distinct("doc").alias("documents"), F.max("doc").alias("keeper")).where(
        F.col("documents") >= min_documents)
    dropped = found.join(repeated, names).where("doc <> keeper").groupBy("doc", "version").agg(F.collect_set("position").alias("dropped"))
    every = F.sequence(F.lit(0), F.size("all") - 1)
    kept = F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(F.transform(F.array_except(every, "dropped"), lambda i: F.get("all", i)), "\n"))
    return docs.select("doc_id", "text").withColumns(key).join(dropped, ["doc", "version"], "left").withColumn("all", lines(F.col("text"))).select(
        "doc_id", kept.alias("text"), F.size("all").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
