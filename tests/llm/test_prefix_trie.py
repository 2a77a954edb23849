"""Shared openings of conversations against a dictionary of all prefixes.  All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from seriesflow.llm.prefix_trie import ZFastTrie, prefix_marks, shared_openings, two_fattest


def openings_by_hand(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = set()
    for node, convs in members.items():
        under = [other for other in members if other[:len(node)] == node]
        parents = {other[:-1] for other in under if other}
        saved = sum((len(members[o]) - 1) * len(o[-1][1]) for o in under if o)
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                  sum(len(o) == len(node) + 1 for o in under), sum(o not in parents for o in under), saved,
                  hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def made_up_conversations(seed, count=120):
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["hi", "how are you", "é", ""]))
    found = {}
    for conv in rng.sample(range(1000), count):
        start = rng.choice(list(found.values()) or [[]])
        found[conv] = start[:rng.randint(0, len(start))] + [turn() for _ in range(rng.choice([0, 0, 1, 2, 9]))]
    return found


def as_rows(conversations):
    return [(conv, i, *turn) for conv, turns in conversations.items() for i, turn in enumerate(turns)]


SCHEMA = "conv_id long, turn long, role string, text string"


def test_two_fattest_numbers():
    for low in range(40):
        for high in range(low + 1, 41):
            want = max(range(low + 1, high + 1), key=lambda n: n & -n)
            assert two_fattest(low, high) == want


def test_trie_finds_every_exit_node():
    rng = random.Random(5)
    paths = [[rng.choice([b"a", b"b"]) for _ in range(rng.randint(0, 40))] for _ in range(300)]
    trie = ZFastTrie()
    for i, path in enumerate(paths):
        trie.insert(i, prefix_marks(path), [1] * len(path))
    ended = {i: node for node in trie.from_below() for i in node.ends}
    for i, path in enumerate(paths):
        assert ended[i].high == len(path) and ended[i].marks[len(path)] == prefix_marks(path)[-1]
        assert trie.exit_node(prefix_marks(path)) is ended[i]
    assert {id(n) for n in trie.handles.values()} == {id(n) for n in trie.from_below()} - {id(trie.root)}
    assert all(len(n.children) != 1 or n.ends for n in trie.from_below() if n is not trie.root)


@pytest.mark.parametrize("seed, range_turns", [(1, 500_000), (2, 20), (3, 3)])
def test_openings_equal_those_by_hand(spark, seed, range_turns):
    conversations = made_up_conversations(seed)
    if seed == 3:       # one opening and one whole conversation that fill several ranges
        conversations |= {2000 + i: [("user", "the same")] * 3 for i in range(100)}
        conversations |= {3000 + i: [("user", "the same")] * 3 + [("user", str(i))] for i in range(20)}
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    table = spark.createDataFrame(as_rows(conversations), SCHEMA)
    got = [tuple(r) for r in shared_openings(table, ids, range_turns=range_turns).collect()]
    assert len(got) == len(set(got))
    assert set(got) == openings_by_hand(conversations)


def test_odd_rows(spark):
    rows = [(2, None, "user", "first"), (2, 0, None, None), (1, 5, "user", "first"), (1, 7, "", ""), (None, 1, "user", "x"),
            (4, 1, "b", "same turn"), (4, 1, "a", "same turn"), (5, 1, "a", "same turn"), (5, 1, "b", "same turn")]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", depth string")
    got = {(r.conv_id, r.depth): r.n_convs for r in shared_openings(table).collect()}
    assert got == {(1, 0): 4, (1, 1): 2, (1, 2): 2, (4, 1): 2, (4, 2): 2}
    assert shared_openings(table.limit(0)).count() == 0
    long = spark.range(3000).selectExpr("1L AS conv_id", "id AS turn", "'user' AS role", "repeat('x', 100) AS text")
    assert shared_openings(long).count() == 3001
