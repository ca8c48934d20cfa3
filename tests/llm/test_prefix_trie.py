"""The tree of shared beginnings, against one built in plain Python."""

import random
from collections import defaultdict

import numpy as np
import pytest

from kestrel.llm import prefix_trie


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children, totals = defaultdict(list), defaultdict(list), {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    found = set()
    for node in sorted(members, key=len, reverse=True):
        leaves = sum(totals[c][0] for c in children[node]) or 1
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved += sum(totals[c][1] for c in children[node])
        totals[node] = leaves, saved
        parent = min(members[node[:-1]]) if node else None
        found.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves, saved))
    return found


@pytest.mark.parametrize("shared_by", [0, 5, 1000])
def test_tree_equals_plain_version(spark, shared_by):
    # Made-up chats of few different turns, many of them alike.
    pick = random.Random(6)
    turns = [("user", "hi"), ("user", "héllo"), ("assistant", "hi"), ("", ""), ("user", "")]
    chats = {c: pick.choices(turns, [9, 3, 1, 1, 1], k=pick.randrange(7)) for c in range(300)}
    chats |= {c: [("user", "the same")] * 5 for c in range(300, 400)}
    rows = [(c, t, r or None, x or None, 1) for c, chat in chats.items() for t, (r, x) in enumerate(chat)]
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    prefixes = prefix_trie.turn_prefixes(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    )
    nodes = prefix_trie.prefix_trie(prefixes, ids, shared_by).collect()
    assert {tuple(n[2:]) for n in nodes} == plain_trie(chats)
    ends = prefix_trie.ends(prefixes, ids)
    assert ends.count() == 400
    digests = {tuple(r) for r in prefix_trie.id_list_digests(ends).collect()}
    lists = defaultdict(list)
    for r in ends.collect():
        lists[r.node_a, r.node_b].append(r.conv_id)
    sha = prefix_trie.hashlib.sha256
    assert digests == {(*n, sha(",".join(map(str, sorted(c))).encode()).hexdigest()) for n, c in lists.items()}


def test_odd_conversations(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = [(1, 2, "user", "b"), (1, None, None, "a"), (2, 0, "", "a"), (2, 1, "user", "b"), (2, 1, "user", "b")]
    turns = spark.createDataFrame(rows, schema)
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,)], "conv_id long")
    nodes = prefix_trie.prefix_trie(prefix_trie.turn_prefixes(turns), ids)
    assert sorted(tuple(n[2:7]) for n in nodes.collect() if n.depth) == [
        (1, 1, 1, 2, 1), (1, 2, 1, 2, 1), (2, 3, 1, 1, 0)]
    assert [n.n_convs for n in nodes.filter("depth = 0").collect()] == [3]
    nothing = prefix_trie.turn_prefixes(turns.limit(0))
    assert prefix_trie.prefix_trie(nothing, ids).count() == 1
    assert prefix_trie.prefix_trie(nothing, ids.limit(0)).count() == 0


def test_every_digest_has_a_slot():
    a, b = np.random.default_rng(3).integers(-(2**63), 2**63 - 1, (2, 5000))
    table = prefix_trie.SlotTable(a[:4000], b[:4000])
    assert sorted(table.find(a[:4000], b[:4000])) == list(range(4000))
    assert (table.find(a[4000:], b[4000:]) == -1).all()
    assert prefix_trie.SlotTable(a[:0], b[:0]).find(a, b).max() == -1
