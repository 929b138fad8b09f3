"""Every operator returns one row per input row on odd input, the same for repeated rows, and nothing on an empty table."""

import pytest
from pyspark.sql import functions as F

from roundlog.llm import decontamination, language, licenses, line_dedup, mixing, ngram_lm, periodic_runs, secret_scan, simhash, spotsigs, toxicity
from tests.llm.corpora import frame, odd_rows


def _toxicity(docs):
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 9, F.col("doc_id") % 2).cast("int").alias("toxic"))
    return toxicity.score(docs, toxicity.train(docs, labels))


def _decontamination(docs):
    items = docs.select(F.col("doc_id").alias("item_id"), "text").where("doc_id < 7").unionByName(
        docs.limit(1).select(F.lit(None).cast("long").alias("item_id"), F.lit("one").alias("text")))
    return decontamination.contamination(docs, items)


OPERATORS = {
    "fingerprints": lambda docs: docs.select("doc_id", spotsigs.signatures(F.col("text")).alias("signs")),
    "simhash": simhash.near_duplicates,
    "language": lambda docs: language.predict(docs, language.train(docs)),
    "toxicity": _toxicity,
    "decontamination": _decontamination,
    "language model": lambda docs: ngram_lm.score(docs, ngram_lm.train(docs)),
    "licences": licenses.scan,
    "mixing": lambda docs: mixing.mix(docs, {"lang": F.col("lang"), "source": F.col("source")}, {}, 0.5),
    "repeated lines": line_dedup.dedup_lines,
    "repeated stretches": periodic_runs.collapse_runs,
    "secrets": lambda docs: secret_scan.scan(docs, secret_scan.train(docs)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_an_empty_table(spark, name):
    docs = frame(spark, odd_rows())
    rows = OPERATORS[name](docs).collect()
    assert sorted(r["doc_id"] for r in rows) == [*range(7), *range(6, 11)]
    first, second = (r for r in rows if r["doc_id"] == 6)
    assert first == second
    assert OPERATORS[name](docs.limit(0)).count() == 0
