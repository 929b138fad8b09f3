"""The trie of conversations against a plain version. All turns are made up for the tests."""

import hashlib
import random

import pytest

from roundlog.llm.prefix_trie import gather_turns, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string, members int"


def _plain(conversations):
    nodes = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    children = {k: [] for k in nodes}
    for k in nodes:
        if k:
            children[k[:-1]].append(k)
    leaves, saved = {}, {}
    for k in sorted(nodes, key=len, reverse=True):
        own = (len(nodes[k]) - 1) * len(k[-1][1].encode()) if k else 0
        leaves[k] = sum(leaves[x] for x in children[k]) or 1
        saved[k] = own + sum(saved[x] for x in children[k])
    sha = lambda k: hashlib.sha256(",".join(str(c) for c in sorted(nodes[k]) if len(conversations[c]) == len(k)).encode()).hexdigest()
    return sorted((min(m), len(k), min(nodes[k[:-1]]) if k else None, len(m), len(children[k]), leaves[k], saved[k], sha(k)) for k, m in nodes.items())


def _found(trie):
    return sorted(map(tuple, trie.collect()))


@pytest.mark.parametrize("block_turns", [1, 3, 4])
def test_trie_equals_a_plain_one(spark, block_turns):
    pick = random.Random(block_turns)
    base = [[(pick.choice(["user", "bot"]), pick.choice(["yes", "no", "é", ""])) for _ in range(14)] for _ in range(3)]
    conversations = {}
    for c in range(150):
        turns = pick.choice(base)[:pick.randrange(15)]
        conversations[c * 3 % 151 + 5] = turns + [("user", f"{pick.random() < 0.5}")] * pick.randrange(4)
    rows = [(c, [{"role": r, "text": t} for r, t in turns]) for c, turns in conversations.items()]
    frame = spark.createDataFrame(rows, "conv_id long, turns array<struct<role: string, text: string>>")
    assert _found(prefix_trie(frame, block_turns)) == _plain(conversations)


def test_odd_rows(spark):
    """NULLs in every column, tied and repeated turns, and columns with the names of inner ones."""
    rows = [(1, 0, "user", "a"), (1, None, None, None), (1, 1, "user", "b"), (1, 1, "bot", "b"), (2, None, "", ""), (2, 7, "user", "a"), (2, 7, "user", "a"), (None, 0, "user", "x"),
            (3, 0, "use", "ra"), (4, 0, "user", "a")]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS)
    want = {1: [("", ""), ("user", "a"), ("bot", "b"), ("user", "b")], 2: [("", ""), ("user", "a"), ("user", "a")], 3: [("use", "ra")], 4: [("user", "a")]}
    assert _found(prefix_trie(gather_turns(frame))) == _plain(want)
    assert _found(prefix_trie(gather_turns(frame.limit(0)))) == []


def test_one_conversation_repeated_many_times_and_a_very_long_one(spark):
    turns = [("user", f"turn {i}") for i in range(9)]
    conversations = {c: turns for c in range(3000)} | {9999: turns * 300}
    rows = [(c, [{"role": r, "text": t} for r, t in x]) for c, x in conversations.items()]
    found = _found(prefix_trie(spark.createDataFrame(rows, "conv_id long, turns array<struct<role: string, text: string>>")))
    assert len(found) == 2701 and found[0][3] == 3001 and found[9][6] == 3000 * 6 and found[0][6] == 3000 * 54
    assert found[9][-1] == hashlib.sha256(",".join(map(str, range(3000))).encode()).hexdigest()
