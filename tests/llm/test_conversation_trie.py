import hashlib
import random

import pytest

from gridlake.llm.conversation_trie import prefix_tree
from gridlake.llm.jobs import shared_conversation_beginnings
from gridlake.llm.list_ranking import END, rank_list

SCHEMA = "conv_id long, turn int, role string, text string, depth string, part string"


def brute_force(turns, others):
    """Every prefix of every conversation, with its subtree found by comparing prefixes."""
    talks = {c: [] for c in others}
    for c, turn, role, text in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0)):
        talks.setdefault(c, []).append((role or "", text or ""))
    talks = {c: tuple(t) for c, t in talks.items()}
    members = {}
    for c, talk in talks.items():
        for depth in range(len(talk) + 1):
            members.setdefault(talk[:depth], []).append(c)
    rows = set()
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        inner = {other[:-1] for other in members if other}
        ends = sorted(c for c in convs if talks[c] == node)
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                  sum(len(other) == len(node) + 1 for other in below), sum(other not in inner for other in below),
                  sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other),
                  hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("task_chains", [1_000_000, 0])
def test_tree_equals_brute_force(spark, monkeypatch, task_chains):
    monkeypatch.setattr("gridlake.llm.list_ranking.rank_list.__defaults__", (task_chains,))
    monkeypatch.setattr("gridlake.llm.conversation_trie.TOUR_STRETCH", 64)
    # Made-up chat turns; few words, so that many conversations begin alike.
    rng = random.Random(1)
    turns = [(c, t, rng.choice(["user", None]), rng.choice(["hi", "é", "", None])) for c in range(3, 90) for t in range(rng.randrange(5))]
    turns += [(200 + c, t, "system", "the same " * 50) for c in range(30) for t in range(12)]
    turns += [(300, None, "user", "first"), (300, 1, "user", "hi"), (301, 1, "user", "first"), (301, 2, "user", "hi"), (302, 5, None, "long " * 40_000)]
    rows = spark.createDataFrame([(*t, "own", "own") for t in turns] + [(None, 1, "user", "of no conversation", "", "")], SCHEMA)
    others = [(1,), (2,), (5,), (None,)]
    got = shared_conversation_beginnings(rows.repartition(7), spark.createDataFrame(others, "conv_id long")).collect()
    assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == brute_force(turns, [1, 2, 5])


def test_equal_turn_numbers_and_empty_tables(spark):
    # Made-up chat turns: repeated rows count, and the order of equal numbers doesn't depend on the order of rows.
    rows = [(1, 1, "user", "a"), (1, 1, "user", "b"), (1, 1, "user", "b"), (2, 1, "user", "b"), (2, 1, "user", "a"), (2, 1, "user", "b")]
    turns = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)
    tree = prefix_tree(turns)
    assert sorted((r.depth, r.n_convs) for r in tree.nodes.collect()) == [(0, 2), (1, 2), (2, 2), (3, 2)]
    assert {(r.conv_id, r.node_conv_id, r.depth) for r in tree.ends.collect()} == {(1, 1, 3), (2, 1, 3)}
    assert prefix_tree(turns.limit(0)).nodes.collect() == []


@pytest.mark.parametrize("task_chains", [1_000_000, 0])
def test_ranks_of_a_shuffled_list(spark, task_chains):
    order = random.Random(2).sample(range(5_000), 3_000)
    links = [(a, b, a % 50 if a % 3 else 7) for a, b in zip(order, [*order[1:], END])]
    left = rank_list(spark.createDataFrame(links, "id long, next long, part int"), task_chains)
    assert {r.id: r.left for r in left.collect()} == {a: len(order) - i for i, a in enumerate(order)}
