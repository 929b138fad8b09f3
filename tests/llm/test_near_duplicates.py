"""Fingerprints, similarity joins and components against brute force."""

import random
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from roundlog.llm import simhash, spotsigs
from roundlog.llm.components import connected_components
from tests.llm.corpora import frame, prose


def _groups(nodes, links):
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_of_a_chain_a_star_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (1, 2), (2, 1)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = {x for link in links for x in link}
    assert dict(map(tuple, found)) == _groups(nodes, links) and len(found) == len(nodes)


def test_simhash_of_a_text_by_hand():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", "b c É".encode(), "c É d".encode())]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert simhash.simhash("A  b\tC É d") % 2**64 == want
    assert simhash.simhash("A b") % 2**64 == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.simhash("") == simhash.simhash(None) == 0


def test_tree_links_connect_exactly_the_close_fingerprints():
    pick = random.Random(3)
    fp = [pick.getrandbits(64) for _ in range(600)]
    for _ in range(900):  # near copies, some of them dense
        fp.append(fp[pick.randrange(30 if pick.random() < 0.5 else len(fp))] ^ (1 << pick.randrange(64)))
    fp = sorted(set(fp))
    close = [(a, b) for a, b in combinations(range(len(fp)), 2) if (fp[a] ^ fp[b]).bit_count() <= 2]
    links = [(int(a), int(b)) for x, y in simhash.close_links(np.array(fp, np.uint64), 2) for a, b in zip(x, y)]
    assert _groups(range(len(fp)), links) == _groups(range(len(fp)), close)


def test_near_duplicates_across_many_shards(spark):
    base = [prose(i, 60) for i in range(60)]
    texts = base + [t + " end" for t in base[:20]] + base[:10] + [None, ""]
    docs = frame(spark, list(enumerate(texts)))
    found = simhash.near_duplicates(docs, shard_rows=8).toPandas().set_index("doc_id")
    fp = {i: simhash.simhash(t) % 2**64 for i, t in enumerate(texts)}
    close = [(a, b) for a, b in combinations(fp, 2) if (fp[a] ^ fp[b]).bit_count() <= 2]
    assert found["component_id"].to_dict() == _groups(fp, close)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == found["component_id"].nunique()


def test_crowded_blocks_are_divided_without_losing_links(spark):
    pick = random.Random(5)
    # most fingerprints share their upper 22 bits, so one block can't tell them apart
    fp = {pick.getrandbits(42) for _ in range(900)} | {pick.getrandbits(64) - (1 << 63) for _ in range(200)}
    fp |= {f ^ (1 << pick.randrange(63)) for f in pick.sample(sorted(fp), 200)}
    shards = simhash._shards(spark.createDataFrame([(f,) for f in fp], "fingerprint long"), 2, 32).toPandas()
    held = shards.groupby("fingerprint")["shard"].agg(set)
    close = [(a, b) for a, b in combinations(fp, 2) if (a % 2**64 ^ b % 2**64).bit_count() <= 2]
    assert len(close) >= 200 and all(held[a] & held[b] for a, b in close)
    assert shards["shard"].value_counts().max() <= simhash.CROWDED * 32


def test_copies_per_fingerprint_do_not_grow_with_the_table(spark):
    table = spark.range(40_000).select(F.xxhash64("id").alias("fingerprint"))
    assert [simhash._shards(table.limit(n), 2, 64).count() for n in (5_000, 40_000)] == [15_000, 120_000]


def test_rows_are_kept_by_their_own_text(spark):
    one, two = prose(1, 60), prose(2, 60)
    docs = frame(spark, [(1, one), (2, one), (2, two), (2, two), (3, two), (None, one), (4, None), (4, "")])
    kept = simhash.keep_one_per_group(docs).select("doc_id", "text").collect()
    assert sorted((r for r in map(tuple, kept) if r[0] != 4), key=str) == sorted([(1, one), (2, two), (None, one)], key=str)
    assert len(kept) == 4


def test_spot_signature_join_finds_every_similar_pair(spark):
    texts = [f"{prose(i, 120)} {prose(99, 30)}" for i in range(25)]
    texts += [t.replace("river", "brook", 1) for t in texts[:12]] + [" ".join(t.split()[:144]) for t in texts[:12]] + texts[:3]
    docs = frame(spark, list(enumerate(texts)))
    found = {frozenset((r[0], r[1])): r[2] for r in spotsigs.near_pairs(docs).collect()}
    rows = docs.select(spotsigs.signatures(F.col("text")).alias("s")).select(spotsigs.digest(F.col("s")), "s").distinct().collect()
    alike = {frozenset((a, b)): len({*x} & {*y}) / len({*x} | {*y}) for (a, x), (b, y) in combinations(rows, 2)}
    want = {k: v for k, v in alike.items() if v >= 0.8}
    assert len(want) >= 5 and found.keys() == want.keys()
    assert all(abs(found[k] - v) < 1e-12 for k, v in want.items())
