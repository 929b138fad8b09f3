"""Language proportions of documents by expectation-maximisation over character n-grams.

Training counts byte n-grams per language in all labelled texts. For a document,
the mixture weights of the languages are estimated from the n-gram likelihoods,
and languages join the reported set only while they raise the likelihood by more
than a penalty that grows with the logarithm of the text length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NGRAM_BYTES = 4
TABLE_BITS = 17
SMOOTHING = 0.5
ROUNDS = 12
TOLERANCE = 0.002
PENALTY = 4.0
CHUNK_CHARS = 1 << 20
UNKNOWN = "und"


def _ngrams(text: str) -> Iterator[np.ndarray]:
    """Table positions of the byte n-grams of the lower-cased letters and word breaks of a text.

    Long texts come in pieces that together hold every n-gram once. A text of a
    single letter is padded to one n-gram.
    """
    rest = np.array([32], np.uint8)
    for i in range(0, len(text), CHUNK_CHARS):
        raw = np.frombuffer(text[i:i + CHUNK_CHARS].lower().encode("utf-8", "replace"), np.uint8)
        raw = np.where((raw >= 97) & (raw <= 122) | (raw >= 128), raw, 32)
        last = i + CHUNK_CHARS >= len(text)
        raw = np.r_[rest, raw, np.full(int(last), 32, np.uint8)]
        raw = raw[(raw != 32) | np.r_[True, raw[:-1] != 32]]
        if last and 1 < len(raw) < NGRAM_BYTES and i == 0:
            raw = np.r_[raw, np.full(NGRAM_BYTES - len(raw), 32, np.uint8)]
        rest = raw[-(NGRAM_BYTES - 1):]
        code = np.zeros(max(0, len(raw) - NGRAM_BYTES + 1), np.uint32)
        for k in range(NGRAM_BYTES):
            code = (code << np.uint32(8)) | raw[k:k + len(code)]
        yield (code * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS)


def _counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text, by table position, and their counts."""
    if len(text) <= CHUNK_CHARS:
        return np.unique(np.concatenate([np.empty(0, np.uint32), *_ngrams(text)]), return_counts=True)
    total = np.zeros(1 << TABLE_BITS, np.int64)
    for part in _ngrams(text):
        total += np.bincount(part, minlength=len(total))
    return np.flatnonzero(total), total[total > 0]


def train(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and n-gram likelihoods (n-gram x language) from ``text, lang`` of all rows.

    Each n-gram's likelihoods are divided by their maximum, which leaves all comparisons as they are.
    Rows with a NULL text or lang are skipped. Every task sums its counts per
    language first, so what reaches the driver is one table of a fixed size
    per language, whatever the number of documents.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if lang not in total:
                    total[lang] = np.zeros(1 << TABLE_BITS, np.int64)
                for part in _ngrams(text):
                    np.add.at(total[lang], part, 1)
        for lang, c in total.items():
            at = np.flatnonzero(c)
            yield pd.DataFrame({"lang": lang, "at": at, "n": c[at]})

    rows = docs.where("text is not null and lang is not null").select("lang", "text")
    seen = rows.mapInPandas(count, "lang string, at long, n long").groupBy("lang", "at").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(seen["lang"].unique())
    table = np.full((1 << TABLE_BITS, len(langs)), SMOOTHING)
    table[seen["at"], seen["lang"].map({k: i for i, k in enumerate(langs)}).astype(int)] += seen["n"]
    table /= table.sum(0)
    return langs, (table / table.max(1, initial=1e-300, keepdims=True)).astype(np.float32)


def _fit(p: np.ndarray, n: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, float]:
    """Mixture weights of the columns of ``p`` that explain counts ``n``, from start ``w``, and their log likelihood."""
    share = n / n.sum()
    for _ in range(ROUNDS if len(w) > 1 else 0):
        before, w = w, w * ((share / (p @ w)) @ p)
        if np.abs(w - before).max() < TOLERANCE:
            break
    return w, float(n @ np.log(p @ w))


def mixture(table: np.ndarray, text: str) -> np.ndarray:
    """Language proportions of a text; languages outside the chosen set get 0."""
    at, n = _counts(text)
    out = np.zeros(table.shape[1])
    if not len(at):
        return out
    p, n = table[at], n.astype(np.float32)
    start, _ = _fit(p, n, np.full(len(out), 1 / len(out), np.float32))
    order = np.argsort(-start, kind="stable")
    chosen, (w, best) = order[:1], _fit(p[:, order[:1]], n, np.ones(1, np.float32))
    for k in range(2, len(order) + 1):
        top = start[order[:k]] + 1e-6
        wk, fit = _fit(p[:, order[:k]], n, top / top.sum())
        if fit - best <= PENALTY * np.log(n.sum() + 1):
            break
        chosen, w, best = order[:k], wk, fit
    out[chosen] = w / w.sum()
    return out


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score, languages`` for each row of ``docs`` (``doc_id, text``).

    ``languages`` maps each language found to its share of the text, ``lang_pred``
    is the largest and ``score`` its share. A text that is NULL or has no letter
    gives ``und``, score 0 and no languages; so does an empty model.
    """
    spark = docs.sparkSession
    langs, _ = model
    held = spark.sparkContext.broadcast(model[1])

    @F.pandas_udf("array<double>")
    def shares(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in texts:
            yield s.map(lambda t: mixture(held.value, t) if t else None)

    letters = F.when(F.col("text").rlike(r"\p{L}"), F.col("text")) if langs else F.lit(None).cast("string")
    names = F.array(*map(F.lit, langs)) if langs else F.array().cast("array<string>")
    out = docs.select("doc_id", letters.alias("text")).select("doc_id", shares("text").alias("w")).withColumn("score", F.coalesce(F.array_max("w"), F.lit(0.0)))
    best = F.when(F.col("score") > 0, F.element_at(names, F.array_position("w", F.col("score")).cast("int")))
    found = F.filter(F.arrays_zip(names.alias("lang"), F.col("w").alias("share")), lambda x: x["share"] > 0)
    return out.select("doc_id", F.coalesce(best, F.lit(UNKNOWN)).alias("lang_pred"), F.least("score", F.lit(1.0)).alias("score"),
                      F.coalesce(F.map_from_entries(found), F.create_map().cast("map<string,double>")).alias("languages"))
