"""Document fingerprints from spot signatures.

Common words such as "the" or "und" are anchors spread evenly over running text.
The content words after an anchor, up to the second next group of anchors, form a
chain; the set of chain hashes is the fingerprint. Two texts are compared by the
Jaccard similarity of their sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundlog.llm.tables import spaced_words, stored

# The commonest words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "als auf das dem den der des die ein eine für im ist mit nicht und von zu "
    "au aux dans est et la le les par pas pour que qui sur un une "
    "con de del el en las los no por se su una y"
).split()
THRESHOLD = 0.8


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _anchor_pattern() -> str:
    """One space and an anchor before another space; anchors are grouped by first letter for speed."""
    by_letter: dict[str, list[str]] = {}
    for word in sorted(ANCHORS, reverse=True):
        by_letter.setdefault(word[0], []).append(word[1:])
    return " (?:" + "|".join(f"{a}(?:{'|'.join(rest)})" for a, rest in by_letter.items()) + ")(?= )"


def _chains(runs: Column) -> Column:
    """A hash of each run of content words together with the next run."""
    return F.transform(F.arrays_zip(runs.alias("a"), F.slice(runs, 2, F.size(runs)).alias("b")), lambda p: F.xxhash64(p["a"], p["b"]))


def signatures(text: Column) -> Column:
    """The sorted set of chain hashes of a text.

    A text without content words has itself as its only chain, and so has NULL,
    which counts as empty.
    """
    def chains(plain: Column) -> Column:
        runs = F.filter(F.split(plain, _anchor_pattern()), lambda run: (run != "") & (run != " "))
        return _with(runs, lambda r: _chains(F.when(F.size(r) > 0, r).otherwise(F.array(plain))))

    return F.sort_array(F.array_distinct(_with(spaced_words(text), chains)))


def digest(signs: Column) -> Column:
    """A 128-bit name of a signature set; equal sets have equal names."""
    return F.lower(F.concat(*(F.lpad(F.hex(F.xxhash64(F.lit(seed), signs)), 16, "0") for seed in (1, 2))))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def near_pairs(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``digest_a, digest_b, likeness`` of the distinct fingerprints in ``docs`` at least ``threshold`` alike.

    Texts with equal fingerprints are merged first. Sets whose sizes differ by
    more than the threshold allows never meet: sizes fall into bands, and a set
    only meets sets of its own and the next band that share one of its rarest
    signatures. Rare ones come first, so common passages cause few meetings.
    """
    signs = docs.select(signatures(F.col("text")).alias("signs")).select("signs", digest(F.col("signs")).alias("digest"))
    sets = stored(signs.dropDuplicates(["digest"]), "spotsigs")
    often = sets.select(F.explode("signs").alias("sign")).groupBy("sign").count()
    ordered = sets.select("digest", F.size("signs").alias("n"), F.explode("signs").alias("sign")).join(often, "sign").groupBy("digest", "n").agg(
        F.array_sort(F.collect_list(F.struct("count", "sign"))).alias("signs"))
    prefix = F.slice("signs", 1, F.col("n") - F.ceil(F.col("n") * threshold - 1e-9).cast("int") + 1)
    band = F.floor(F.log(F.col("n").cast("double")) / -math.log(threshold) + 1e-9)
    rare = stored(ordered.select("digest", "n", band.alias("band"), F.posexplode(prefix).alias("at", "x")).select(
        "digest", "n", "band", "at", F.col("x.sign").alias("sign")), "spotsigs-rare")
    a = rare.select(F.col("digest").alias("digest_a"), F.col("n").alias("n_a"), F.col("at").alias("at_a"), "band", "sign")
    b = rare.select(F.col("digest").alias("digest_b"), F.col("n").alias("n_b"), F.col("at").alias("at_b"),
                    F.explode(F.array("band", F.col("band") - 1)).alias("band"), "sign", F.col("band").alias("band_b"))
    most = F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
    order = (F.col("band_b") > F.col("band")) | (F.col("digest_a") < F.col("digest_b"))
    need = (F.col("n_a") + F.col("n_b")) * threshold / (1 + threshold) - 1e-9
    pairs = a.join(b, ["band", "sign"]).where(order & (F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * threshold - 1e-9) & (most >= need)).select(
        "digest_a", "digest_b").distinct()
    left = sets.select(F.col("digest").alias("digest_a"), F.col("signs").alias("signs_a"))
    right = sets.select(F.col("digest").alias("digest_b"), F.col("signs").alias("signs_b"))
    return pairs.join(left, "digest_a").join(right, "digest_b").select(
        "digest_a", "digest_b", likeness(F.col("signs_a"), F.col("signs_b")).alias("likeness")).where(F.col("likeness") >= threshold)
