"""Connected components of made-up graphs, merged in rounds and at once."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from turnout.operators import graph


def components(n, edges):
    label = list(range(n))
    for a, b in edges:
        low, high = sorted((label[a], label[b]))
        label = [low if name == high else name for name in label]
    return dict(enumerate(label))


@pytest.mark.parametrize("small", [0, 20, graph.SMALL])
def test_components_of_chains_stars_and_loops(spark, monkeypatch, small):
    monkeypatch.setattr(graph, "SMALL", small)
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(0, 100)] + [(150, i) for i in range(120, 180)] + [(200, 200), (202, 201), (201, 202)]
    edges += [(rng.randrange(210, 300), rng.randrange(210, 300)) for _ in range(45)]
    rng.shuffle(edges)
    nodes = spark.range(300)
    got = graph.connected_components(nodes, spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == 300 and {row.id: row.component for row in got} == components(300, edges)


def test_merges_are_never_broadcast(spark, monkeypatch):
    plans, write = [], graph._written
    monkeypatch.setattr(graph, "SMALL", 20)
    monkeypatch.setattr(graph, "_written", lambda rows: plans.append(rows._jdf.queryExecution().toString()) or write(rows))
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert graph.connected_components(spark.range(201), edges).select("component").distinct().count() == 1
    assert any("SortMergeJoin" in plan for plan in plans) and not any("BroadcastHashJoin" in plan for plan in plans)
