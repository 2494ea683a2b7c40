"""The trie of shared beginnings against one built turn by turn, on conversations made up for the test."""

import hashlib
import random
import re
from collections import defaultdict

from cinderlake.llm.prefix_trie import prefix_trie


def plainly(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    return {(min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), leaves[node], saved[node],
             hashlib.sha256(",".join(str(i) for i in sorted(ids) if conversations[i] == node).encode()).hexdigest())
            for node, ids in members.items()}


def test_trie_equals_one_built_turn_by_turn(spark):
    make = random.Random(8)
    words = ["", "hello there", "yes", "no  thanks\n", "日本 語"]
    conversations = {i * 40_000: tuple((make.choice(("user", "")), make.choice(words)) for _ in range(make.randint(0, 5))) for i in range(150)}
    conversations |= {i: (("user", "hello there"),) * (70 if i % 2 else 64) for i in range(1, 30)}  # longer than one matrix
    rows = [(i, turn or None, role or None, text or None, "x") for i, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    make.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string").repartition(4)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    for shard_turns in (1 << 20, 40):
        found = prefix_trie(turns, ids, shard_turns).collect()
        assert set(map(tuple, found)) == plainly(conversations) and len(found) == len(set(found))
    assert prefix_trie(turns.limit(0)).count() == 0


def test_repeated_rows_are_further_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a b"), (1, 0, "user", "a b"), (2, 0, "user", "a b")], "conv_id long, turn long, role string, text string")
    assert sorted((r.depth, r.conv_id, r.n_convs, r.saved_tokens) for r in prefix_trie(turns).collect()) == [(0, 1, 2, 2), (1, 1, 2, 2), (2, 1, 1, 0)]
