"""SimHash near-duplicates: 64-bit fingerprints linked exactly through vantage-point trees.

Fingerprints are spread over shards by blocks of their bits, one of which two
close fingerprints must share. A tree divides each shard by Hamming distance to
vantage points. By the triangle inequality two fingerprints within ``max_bits``
of each other differ by at most ``max_bits`` in their distance to any point, so
only fingerprints just outside a boundary are copied to the inner side. Crowded
shards are divided as tables, all others in memory down to small leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundlog.llm.components import connected_components
from roundlog.llm.tables import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
SHARD_ROWS = 8192
CROWDED = 4
LEAF_ROWS = 128
CHUNK = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text: the majority bits of the hashes of its word shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else iter([b" ".join(words)])
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for start in range(0, n, CHUNK):
        size = min(CHUNK, n - start)
        h = np.zeros(-(-size // 255) * 255, np.uint64)
        h[:size] = [digest(s, HASH_SEED) for s in islice(shingles, size)]
        bits = np.unpackbits(h.view(np.uint8)).reshape(-1, 255, 64)  # sums of 255 bits fit a byte
        ones += bits.sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(np.int64)[0])


def _simhash_column(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def batch(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in texts:
            yield pd.Series([simhash(t, shingle_words) for t in s], dtype="int64")

    return batch(text)


def _leaf_links(fp: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(member, smallest member) positions of the linked groups among a few fingerprints."""
    label = np.arange(len(fp))
    while True:
        new = label.copy()
        for s in range(0, len(fp), LEAF_ROWS):
            near = np.bitwise_count(fp[s:s + LEAF_ROWS, None] ^ fp[None, :]) <= max_bits
            new[s:s + LEAF_ROWS] = np.where(near, label[None, :], len(fp)).min(1)
        new = new[new]
        if (new == label).all():
            at = np.flatnonzero(label != np.arange(len(fp)))
            return at, label[at]
        label = new


def close_links(fp: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (a, b) of links that connect exactly the fingerprints joined by close pairs."""
    todo = [np.arange(len(fp))]
    while todo:
        at = todo.pop()
        if len(at) > LEAF_ROWS:
            far = np.bitwise_count(fp[at] ^ fp[at[0]])
            d = np.bitwise_count(fp[at] ^ fp[at[far.argmax()]]).astype(int)
            middle = int(np.median(d))
            inner, outer = at[d <= middle + max_bits], at[d > middle]
            if max(len(inner), len(outer)) < 0.9 * len(at):
                todo += [inner, outer]
                continue
        a, b = _leaf_links(fp[at], max_bits)
        if len(a):
            yield at[a], at[b]


def _blocks(max_bits: int, buckets: int) -> Column:
    """One bucket for each of ``max_bits + 1`` blocks of bits; close fingerprints agree on a block, so they share a bucket."""
    edges = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    blocks = [F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
    return F.array(*(F.pmod(F.xxhash64(block), F.lit(buckets)) * len(blocks) + i for i, block in enumerate(blocks)))


def _divide(rows: DataFrame, max_bits: int) -> DataFrame:
    """Each shard cut in two by the distance to one of its fingerprints; rows near the boundary appear on both sides."""
    point = rows.groupBy("shard").agg(F.min_by("fingerprint", F.xxhash64("fingerprint", "shard")).alias("point"))
    far = rows.join(point, "shard").withColumn("distance", F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("point"))))
    middle = far.groupBy("shard").agg(F.percentile_approx("distance", 0.5).alias("middle"))
    inner, outer = F.col("distance") <= F.col("middle") + max_bits, F.col("distance") > F.col("middle")
    sides = F.array_compact(F.array(F.when(inner, F.lit(0)), F.when(outer, F.lit(1))))
    return far.join(middle, "shard").select("fingerprint", "shard", "size", F.explode(sides).alias("side")).select(
        "fingerprint", F.xxhash64("shard", "side").alias("shard"), F.col("size").alias("before"))


def _shards(nodes: DataFrame, max_bits: int, shard_rows: int) -> DataFrame:
    """``nodes`` with a column ``shard``, in which every close pair meets at least once.

    A table larger than one shard is first spread by blocks of bits, at
    ``max_bits + 1`` rows a fingerprint whatever its size. Shards that stay
    crowded, because many fingerprints share a block, are cut by distance until
    they are small or no cut helps.
    """
    n = nodes.count()
    if n <= shard_rows:
        return nodes.select("fingerprint", F.lit(0).cast("long").alias("shard"))
    rows = nodes.select("fingerprint", F.explode(_blocks(max_bits, -(-n // shard_rows))).alias("shard"), F.lit(None).cast("long").alias("before"))
    done = []
    while True:
        sizes = rows.groupBy("shard").agg(F.count("*").alias("size"), F.first("before").alias("before"))
        cut_helps = F.col("before").isNull() | (F.col("size") < 0.9 * F.col("before"))
        crowded = stored(sizes.where((F.col("size") > CROWDED * shard_rows) & cut_helps).select("shard", "size"), "simhash-crowded")
        if crowded.isEmpty():
            return reduce(DataFrame.union, [*done, rows]).select("fingerprint", "shard")
        done.append(rows.join(crowded, "shard", "left_anti").select(*rows.columns))
        rows = stored(_divide(rows.join(crowded, "shard"), max_bits), "simhash-shards")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, shard_rows: int) -> DataFrame:
    """``doc_id, text_hash, fingerprint, linked, component_id`` for each row of ``docs``; ``linked`` is the same within a group."""
    prints = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _simhash_column(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "simhash-nodes")

    def links(shard: pd.DataFrame) -> pd.DataFrame:
        fp = shard["fingerprint"].to_numpy()
        pairs = list(close_links(fp.view(np.uint64), max_bits))
        a, b = (np.concatenate([p[i] for p in pairs]) if pairs else np.empty(0, int) for i in (0, 1))
        return pd.DataFrame({"a": fp[a], "b": fp[b]}).drop_duplicates()

    edges = stored(_shards(nodes, max_bits, shard_rows).groupBy("shard").applyInPandas(links, "a long, b long"), "simhash-links")
    linked = stored(nodes.join(connected_components(edges).withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "node", F.coalesce("component", "fingerprint").alias("linked")), "simhash-linked")
    least = linked.groupBy("linked").agg(F.min("node").alias("component_id"))
    return prints.join(linked.join(least, "linked"), "fingerprint").select("doc_id", "text_hash", "fingerprint", "linked", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs`` (``doc_id, text``).

    ``fingerprint`` is a signed 64-bit number; ``component_id`` is the smallest
    ``doc_id`` reachable over pairs within ``max_bits`` bits. Texts that are
    NULL or hold no word have fingerprint zero and link like any other. Equal
    fingerprints are merged first, so a large group of copies costs one row.
    """
    return _grouped(docs, shingle_words, max_bits, shard_rows).select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                       shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: one with the smallest ``doc_id``.

    Rows are judged by their own text, so where an id repeats with unlike texts
    each of them may stay for its group. Rows without an id all stay.
    """
    rows = _grouped(docs, shingle_words, max_bits, shard_rows).groupBy("doc_id", "text_hash", "linked", "component_id").agg(F.count("*").alias("n"))
    rows = stored(rows.where("doc_id IS NOT NULL"), "simhash-rows")
    least = rows.where("doc_id = component_id")
    repeated = stored(least.groupBy("linked").agg(F.min_by("doc_id", "text_hash").alias("id"), F.min("text_hash").alias("hash"), F.sum("n").alias("n"))
                      .where("n > 1"), "simhash-repeated-ids")
    again = least.join(repeated.select("linked"), "linked", "left_semi")
    extra = rows.where("doc_id <> component_id").unionByName(again).select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))

    def same(other: DataFrame) -> Column:
        return (docs["doc_id"] == other["id"]) & (F.xxhash64(docs["text"]) == other["hash"])

    once = docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(extra, same(extra), "left_anti").union(once)
