import hashlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm.prefix_trie import DoubleArray, conversation_turns, prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(conversations):
    """The same nodes by listing every prefix of every conversation."""
    members = defaultdict(list)
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv_id, len(turns)))
    out = []
    for node, held in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaf = [n for n in below if not any(len(m) > len(n) and m[:len(n)] == n for m in members)]
        ends = ",".join(str(c) for c, length in sorted(held) if length == len(node))
        out.append((min(held)[0], len(node), min(members[node[:-1]])[0] if node else None, len(held), sum(len(n) == len(node) + 1 for n in below), len(leaf),
                    sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found(spark, conversations, shard_turns):
    rows = [(c, k, role, text) for c, turns in conversations for k, (role, text) in enumerate(turns)]
    turns = conversation_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    silent = [(c, []) for c, t in conversations if not t]
    if silent:
        turns = turns.unionByName(spark.createDataFrame(silent, turns.schema))
    return sorted((tuple(r) for r in prefix_trie(turns, shard_turns).select(COLUMNS).collect()), key=str)


def made_up_chats(count, seed):
    """Chats made up for the test: few different turns, so that many begin alike; some have no turns."""
    draw = np.random.default_rng(seed)
    return [(int(k) * 3, tuple((("user", "bot")[d % 2], "né"[:draw.integers(0, 3)] * int(draw.integers(1, 3))) for d in range(draw.integers(0, 7)))) for k in range(count)]


@pytest.mark.parametrize("shard_turns", [1, 7, 10_000])
def test_matches_a_list_of_all_prefixes(spark, shard_turns):
    chats = made_up_chats(150, shard_turns) + [(5_000 + k, (("user", "hello"), ("bot", "again"))) for k in range(80)] + [(9_001, (("user", "x"),) * 60)]
    assert found(spark, chats, shard_turns) == expected(chats)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.sets(st.integers(0, 30), min_size=1), min_size=1, max_size=30))
def test_double_array_keeps_all_children_apart(families):
    trie, nodes, seen = DoubleArray(2), [0], {0}
    for codes in families:
        node = nodes.pop(0)
        trie.place(node, np.array(sorted(codes)))
        children = trie.step(np.full(len(codes), node), np.array(sorted(codes))).tolist()
        assert not seen & set(children)
        seen |= set(children)
        nodes += children


def test_order_nulls_and_extra_columns(spark):
    rows = [(1, 2, "user", "b", 0), (1, None, "user", "a", 0), (1, 3, None, None, 0), (2, 1, "user", "a", 0), (2, 5, "user", "b", 0), (2, 9, "", "", 0), (None, 1, "user", "a", 0)]
    turns = conversation_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n long"))
    got = {r.depth: r for r in prefix_trie(turns).collect()}
    assert len(got) == 4 and all(r.n_convs == 2 and r.conv_id == 1 for r in got.values())
    assert prefix_trie(turns.limit(0)).count() == 0
