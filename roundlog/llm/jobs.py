"""Named corpus jobs: each takes a Spark session and a data folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlog.llm import decontamination, language, licenses, line_dedup, mixing, ngram_lm, secret_scan, simhash, toxicity, warc
from roundlog.llm.tables import new_folder, read_corpus

ARCHIVED_AT = "2026-01-01T00:00:00Z"

# Relative weights of the training mixture: crawled text against all other sources, and languages.
CRAWL = "src0"
MIX_WEIGHTS = {"domain": {"crawl": 1, "curated": 3}, "lang": {"en": 4, "de": 2, "fr": 2, "es": 2}}
MIX_SHARE, MIX_EPOCHS, MIX_SEED = 0.8, 2, 7


def _fold(parts: int) -> Column:
    """A stable fold number of each document, from its id written as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read_corpus(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record, read the archive back and describe its records."""
    path = new_folder(spark, "warc")
    warc.write_archive(read_corpus(spark, data_dir, "pages"), path, ARCHIVED_AT)
    return warc.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; fold 0 of 5 is held out of the training."""
    docs = read_corpus(spark, data_dir, "documents")
    model = language.train(docs.where(_fold(5) != 0).select("text", "lang"))
    return language.predict(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "languages")


def toxicity_index(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.Index:
    """The index of labelled examples in ``docs``; fold 1 of 3 stays out of it, to measure with."""
    return toxicity.train(docs, read_corpus(spark, data_dir, "labels").where(_fold(3) != 1))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, with the examples behind it; fold 1 of 3 is held out."""
    docs = read_corpus(spark, data_dir, "documents")
    return toxicity.score(docs, toxicity_index(spark, docs, data_dir)).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "neighbours", "cosines")


def _span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _occurrences(values: Column, value: str) -> Column:
    return F.size(F.filter(values, lambda v: v == value)).cast("long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its counts and positions of secrets, by rule and by model."""
    docs = read_corpus(spark, data_dir, "documents")
    found = secret_scan.scan(docs, secret_scan.train(docs))
    kinds = F.transform("spans", lambda s: s["kind"])
    by_rule = F.filter("spans", lambda s: s["kind"] != "model")
    return found.select("doc_id", *(_occurrences(kinds, k).alias(f"n_{k}") for k in secret_scan.KINDS),
                        F.sha2(_span_text(by_rule), 256).alias("base_sha256"), _span_text(F.col("spans")).alias("spans"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the places of licence phrases and the licences its lines give notice of."""
    found = licenses.scan(read_corpus(spark, data_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def mixture(docs: DataFrame) -> DataFrame:
    """``docs`` with the number of copies of each document in the training mixture."""
    levels = {"domain": F.when(F.col("source") == CRAWL, "crawl").otherwise("curated"), "lang": F.col("lang"), "source": F.col("source")}
    return mixing.mix(docs, levels, MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS, MIX_SEED)


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document belongs in the training mixture; 0 leaves it out."""
    return mixture(read_corpus(spark, data_dir, "documents")).select("doc_id", "lang", "source", "copies")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands word for word in the benchmark."""
    found = decontamination.contamination(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document under a model of the corpus; fold 2 of 7 is held out."""
    docs = read_corpus(spark, data_dir, "documents")
    model = ngram_lm.train(docs.where(_fold(7) != 2))
    return ngram_lm.score(docs, model).select(
        "doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.total).alias("train_tokens"), "base_score", "score")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of lines it loses because other documents hold them too."""
    found = line_dedup.dedup_lines(read_corpus(spark, data_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
