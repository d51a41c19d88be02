"""Conversation jobs against plain versions.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from turnout.llm import conversation_repair as repair
from turnout.llm import list_sums, prefix_trie

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(turns):
    """Cost, audit and lines of the best repair, by trying every edit after every state."""
    def reach(found, state, *candidate):
        if state is not None and candidate[:2] < found.get(state, (10 ** 9, ""))[:2]:
            found[state] = candidate

    def with_inserts(found):
        for _ in range(3):
            for state, (cost, audit, lines) in list(found.items()):
                for role in ("user", "assistant"):
                    reach(found, NEXT.get((state, role[0])), cost + 5, audit + "I", lines + (role + ":",))
        return found

    found, seen, counts = {"": (0, "", ())}, set(), [0, 0, 0]
    for role, text in turns:
        fault = 0 if not text.strip() else 1 if (role, text) in seen else 2 if text.strip()[-1] not in ".!?" else None
        if fault is not None:
            counts[fault] += 1
        seen.add((role, text))
        following = {}
        for state, (cost, audit, lines) in with_inserts(found).items():
            reach(following, state, cost + 2, audit + "D", lines)
            if fault not in (0, 1):
                cost += 5 * (fault == 2)
                reach(following, NEXT.get((state, role[:1])), cost, audit + "K", lines + (f"{role}:{text}",))
                for new in ("user", "assistant"):
                    reach(following, NEXT.get((state, new[0])), cost + 1, audit + "R", lines + (f"{new}:{text}",))
        found = following
    cost, audit, lines = min(v for k, v in with_inserts(found).items() if k in ("", "a"))
    return *counts, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def random_turns(rng, n):
    roles = ["user", "assistant"] * 3 + ["system", "tool", ""]
    return [(rng.choice(roles), rng.choice(["", " \n", "cut off", "Yes. ", "No!"]) or f"Turn {rng.random()}.") for _ in range(n)]


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_repairs_match_a_plain_search(spark, many_partitions):
    rng = random.Random(5)
    convs = {i: random_turns(rng, rng.randrange(9)) for i in range(150)}
    convs[70] = random_turns(rng, 3000)  # spread over all partitions
    convs[71] = [("user", "x " * 600_000 + "."), ("assistant", "Yes.")]
    rows = [(conv, turn, role, text) for conv, turns in convs.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("cost", F.lit("x"))
    ids = spark.createDataFrame([(conv,) for conv in convs], "conv_id long")
    got = {row.conv_id: row for row in repair.repair_conversations(turns, ids).collect()}
    assert got.keys() == convs.keys()
    for conv, expected in convs.items():
        row = got[conv]
        assert (row.blank, row.duplicate, row.truncated, row.cost, row.audit, row.repaired_sha256) == cheapest(expected)
        roles = [role[:1] for role, _ in expected]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])) and row.gaps == 0


def test_null_and_repeated_rows(spark):
    rows = [(None, None, "user", "Hi."), (None, 4, "assistant", "Yes."), (None, 7, None, None),
            (3, 1, "user", "Hi.")] + [(3, 2, "assistant", "Yes.")] * 4
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = repair.repair_conversations(turns, turns.limit(0)).orderBy("conv_id").collect()
    assert [row[:-1] for row in got] == [(None, 2, 1, 0, 0, 1, 2, "KKD"), (3, 0, 0, 3, 0, 3, 6, "KKDDD")]
    assert not repair.repair_conversations(turns.limit(0), turns.limit(0)).collect()


def test_blocks_give_the_same_path_as_one_stretch(monkeypatch):
    codes = np.random.default_rng(6).integers(0, repair.END + 1, 1000)
    codes[-1] = repair.END
    whole = repair.best_states(codes, repair.FIRST, repair.EMPTY)
    monkeypatch.setattr(repair, "BLOCK_TURNS", 7)
    assert (repair.best_states(codes, repair.FIRST, repair.EMPTY) == whole).all()


def digest(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def plain_trie(convs):
    """Every beginning with its counts, from a dictionary of all of them."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(int)
    for conv, turns in convs.items():
        ends[tuple(turns)].append(conv)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        children[node[:-1]] += bool(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, ids in members.items():
        words = (len(ids) - 1) * len(node[-1][1].split()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += words
    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node],
                   saved[node], digest(ends.get(node, []))) for node, ids in members.items())


def test_trie_matches_a_dictionary_of_beginnings(spark, many_partitions):
    rng = random.Random(7)
    stock = [("user", "one"), ("user", "one two"), ("assistant", "a  b\nc"), ("assistant", "")]
    convs = {conv: [rng.choice(stock) for _ in range(rng.randrange(6))] for conv in range(0, 400, 2)}
    convs[31] = convs[33] = [rng.choice(stock) for _ in range(150)]  # a deep path
    convs[35] = convs[31][:140] + [("user", "x " * 600_000)]
    rows = [(conv, turn, *said) for conv, turns in convs.items() for turn, said in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("depth", F.lit("x"))
    ids = spark.createDataFrame([(conv,) for conv in convs], "conv_id long")
    assert sorted(map(tuple, prefix_trie.build_trie(turns, ids).collect()), key=lambda row: row[:2]) == plain_trie(convs)


def test_trie_of_null_and_repeated_rows(spark):
    rows = [(None, 1, None, None), (4, None, "user", "Hi"), (4, 2, "user", "Hi"), (4, 2, "user", "Hi")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = prefix_trie.build_trie(turns, turns.limit(0)).orderBy("n_leaves", "depth", "conv_id").collect()
    assert [tuple(row[:5]) for row in got] == [(None, 1, 4, 1, 0), (4, 1, 4, 1, 1), (4, 2, 4, 1, 1), (4, 3, 4, 1, 0), (4, 0, None, 2, 2)]
    assert not prefix_trie.build_trie(turns.limit(0), turns.limit(0)).collect()


@pytest.mark.parametrize("task_arcs", [40, 10_000])
def test_list_sums_match_a_running_sum(spark, many_partitions, task_arcs):
    order = random.Random(8).sample(range(500), 500)
    rows = [(arc, after, arc, 1) for arc, after in zip(order, [*order[1:], list_sums.END])]
    arcs = spark.createDataFrame(rows, "arc long, next long, weight long, one long")
    got = {row.arc: (row.weight, row.one) for row in list_sums.list_sums(arcs, ["weight", "one"], task_arcs).collect()}
    assert got == {arc: (sum(order[i:]), 500 - i) for i, arc in enumerate(order)}
