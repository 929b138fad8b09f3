"""Prepare a document corpus for training a language model.

Every stage takes (spark, docs, data_dir) and returns the documents it keeps. The
stages run in order, each on the stored result of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlog.llm import decontamination, jobs, secret_scan, simhash, toxicity
from roundlog.llm.tables import read_corpus, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that resemble examples labelled toxic."""
    return toxicity.drop_toxic(docs, jobs.toxicity_index(spark, docs, data_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that repeat benchmark items."""
    return decontamination.drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a placeholder; every document stays."""
    return secret_scan.redact_documents(docs, secret_scan.train(docs)).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Choose documents by the target weights of domains, languages and sources, with their number of copies."""
    return jobs.mixture(docs).where("copies > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training corpus made from the documents of a data folder."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
