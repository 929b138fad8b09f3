"""Tables that the corpus operators store between steps, and word expressions they share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and every executor reach, from ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return folder.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    return f"{shared_folder(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def spaced_words(text: Column) -> Column:
    """The words of a text, each followed by one space, after a leading space.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased. A text without words (or NULL) gives one space.
    """
    padded = F.concat(F.lit(" "), F.coalesce(ascii_lower(text), F.lit("")), F.lit(" "))
    return F.regexp_replace(padded, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")


def bounded_sample(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` whose ``doc_id`` is among the ``size`` first in hash order; only ids are sorted and broadcast."""
    ids = rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return rows.join(F.broadcast(ids), "doc_id", "left_semi")
