"""The trie of conversations that begin alike, to see what a cache of shared beginnings would save.

Conversations are grouped by digests of whole blocks of turns first. Single turns
are grouped only inside blocks after which fewer conversations agree than before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roundlog.llm.tables import stored

BLOCK_TURNS = 4
DIGEST_BYTES = 16


def gather_turns(rows: DataFrame, *near: str) -> DataFrame:
    """One row per conversation of ``rows`` (``conv_id, turn, role, text``) with its ``turns`` (``role, text``) in order.

    A NULL turn comes first, equal ones are ordered by role and text, and a NULL
    role or text is empty. Repeated rows are repeated turns. Rows without a
    conv_id are left out. Columns named by ``near`` must depend on conv_id
    alone; conversations equal in them land in one task.
    """
    turn = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = rows.where("conv_id IS NOT NULL")
    if near:
        rows = rows.repartition(*near)
    return rows.groupBy(*near, "conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).withColumn(
        "turns", F.transform("turns", lambda t: F.struct(t["role"], t["text"])))


@F.pandas_udf(T.ArrayType(T.BinaryType()))
def _prefix_digests(turns: pd.Series) -> pd.Series:
    """A digest of the first 0, 1, 2 and so on turns, from the digests of the turns."""
    def digests(conversation) -> Iterator[bytes]:
        seen = hashlib.blake2b(digest_size=DIGEST_BYTES)
        yield seen.digest()
        for turn in conversation:
            seen.update(turn)
            yield seen.digest()

    return turns.map(lambda t: list(digests(t)))


def _paths(conversations: DataFrame) -> DataFrame:
    """A row for each conversation and depth: ``conv_id, depth, node, bytes`` of the last text, and ``last`` depth."""
    role, text = (lambda t: t["role"]), (lambda t: t["text"])
    turn = lambda t: F.unhex(F.sha2(F.concat(F.length(role(t)), F.lit(":"), role(t), text(t)), 256))
    digests = _prefix_digests(F.transform("turns", turn))
    sizes = F.concat(F.array(F.lit(0)), F.transform("turns", lambda t: F.octet_length(text(t))))
    return conversations.select("conv_id", sizes.alias("sizes"), digests.alias("nodes")).select(
        "conv_id", (F.size("sizes") - 1).alias("last"), "sizes", F.posexplode("nodes").alias("depth", "node")).select(
        "conv_id", "depth", "node", F.get("sizes", F.col("depth")).cast("long").alias("bytes"), "last")


def _shared(path: DataFrame) -> DataFrame:
    """Nodes with several conversations: how many, the first of them, and how many end there."""
    return path.groupBy("node").agg(F.count("*").alias("members"), F.min("conv_id").alias("first"),
                                    F.count_if(F.col("depth") == F.col("last")).alias("ending")).where("members > 1")


def _id_digests(ends: DataFrame) -> DataFrame:
    """``first, depth, ends_sha256``: a digest of the ascending ids of all rows with one (``first, depth``).

    The sorted ids stream through the digest, so memory doesn't grow with the group.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, seen = None, None
        for batch in batches:
            done = []
            for (first, depth), ids in batch.groupby(["first", "depth"], sort=False)["conv_id"]:
                text = ",".join(map(str, ids)).encode()
                if (first, depth) == key:
                    seen.update(b"," + text)
                    continue
                if key:
                    done.append((*key, seen.hexdigest()))
                key, seen = (first, depth), hashlib.sha256(text)
            yield pd.DataFrame(done, columns=["first", "depth", "ends_sha256"])
        if key:
            yield pd.DataFrame([(*key, seen.hexdigest())], columns=["first", "depth", "ends_sha256"])

    return ends.select("first", "depth", "conv_id").repartition("first", "depth").sortWithinPartitions(
        "first", "depth", "conv_id").mapInPandas(digest, "first long, depth int, ends_sha256 string")


def _following(value: Column, path) -> Column:
    """The first known ``value`` from this depth on."""
    return F.first(value, ignorenulls=True).over(path.rowsBetween(W.currentRow, W.unboundedFollowing))


def prefix_trie(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct beginning of ``conversations`` (``conv_id, turns``, as ``gather_turns`` makes them).

    A node of depth d stands for the first d turns; the root, of depth 0, for all
    conversations, even those without turns. Columns: ``conv_id``, the smallest
    of its conversations; ``depth``; ``parent_conv_id``, that of the node
    above; ``n_convs``, ``n_children``; ``n_leaves``, nodes without children at
    or below it; ``saved_tokens``, the bytes of text at or below it that need
    not be read again if every node is read once; ``ends_sha256``, a digest of
    the ascending ids of the conversations that end at it.
    """
    path = stored(_paths(conversations), "trie-paths")
    along = W.partitionBy("conv_id").orderBy("depth")
    earlier = along.rowsBetween(W.unboundedPreceding, -1)
    at_block = F.col("depth") % block_turns == 0

    # Inside a block with as many conversations at its end as before it, all nodes have these conversations.
    blocks = path.join(_shared(path.where(at_block)), "node", "left")
    known = F.when(at_block, F.coalesce("members", F.lit(1)))
    before = F.last(known, ignorenulls=True).over(earlier)
    blocks = blocks.withColumns({"before": before, "after": _following(known, along), "after_first": _following(F.col("first"), along)})
    alike = F.coalesce(F.col("after") == F.col("before"), F.lit(False))
    blocks = stored(blocks.withColumn("place", F.when(at_block, "block").when(F.col("before") == 1, "alone").when(alike, "inside").otherwise("turn")), "trie-blocks")
    turns = _shared(blocks.where("place = 'turn'")).toDF("node", *(f"turn_{c}" for c in ("members", "first", "ending")))
    joined = blocks.join(turns, "node", "left")
    inside = F.col("place") == "inside"
    nodes = joined.select(
        "conv_id", "depth", "node", "bytes", "last", inside.alias("inside"),
        F.coalesce("members", "turn_members", F.when(inside, F.col("after")), F.lit(1)).alias("members"),
        F.coalesce("first", "turn_first", F.when(inside, F.col("after_first")), "conv_id").alias("first"),
        F.coalesce("ending", "turn_ending", F.when(inside, 0), (F.col("depth") == F.col("last")).cast("int")).alias("ending"))

    # What lies below a node is summed over its conversations; each adds the nodes of which it is the first.
    whole = W.partitionBy("conv_id")
    own = F.col("first") == F.col("conv_id")
    nodes = stored(nodes.withColumns({
        "parent": F.lag("first").over(along),
        "below": F.sum(F.when(own, (F.col("members") - 1) * F.col("bytes")).otherwise(0)).over(along.rowsBetween(W.currentRow, W.unboundedFollowing)),
        "top": F.min(F.when(own, F.col("depth"))).over(whole),
        "leaf": F.max((own & (F.col("depth") == F.col("last")) & (F.col("ending") == F.col("members"))).cast("int")).over(whole)}), "trie-nodes")
    sums = nodes.where("members > 1 AND NOT inside").groupBy("node").agg(
        F.sum("below").alias("saved"), F.sum("leaf").alias("leaves"), F.count_if(F.col("top") == F.col("depth") + 1).alias("branches"))
    ends = nodes.where("depth = last")
    lists = _id_digests(ends.where("members > 1")).withColumnRenamed("first", "conv_id")
    return nodes.where(own).join(sums, "node", "left").withColumns({
        "rest": _following(F.col("saved") - F.col("below"), along), "leaves": _following(F.col("leaves"), along),
    }).join(lists, ["conv_id", "depth"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.col("parent").alias("parent_conv_id"), F.col("members").alias("n_convs"),
        (F.coalesce("branches", F.lit(0)) + (F.col("depth") < F.col("last")).cast("long")).alias("n_children"),
        F.coalesce("leaves", F.lit(1)).cast("long").alias("n_leaves"),
        (F.col("below") + F.coalesce("rest", F.lit(0))).cast("long").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.when(F.col("ending") == 1, F.col("conv_id").cast("string")).otherwise(""), 256)).alias("ends_sha256"))
