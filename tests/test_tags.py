"""Tag lists, similarity and density clustering against brute force in Python."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import pandas as pd
import pyarrow as pa
import pytest

from turnout.operators import classifier, clustering, similarity, tags
from turnout.plans import tag_jobs as T


def _lists(data_dir):
    a = pd.read_parquet(os.path.join(data_dir, "rsvp_archive.parquet"), columns=["group"])
    seen = set()
    for g in a["group"]:
        topics = None if g is None else g.get("group_topics")
        keys = tuple(() if topics is None else [None if t is None else t["urlkey"] for t in topics])
        seen.add(keys)
    return sorted(seen, key=_order_key)


def _order_key(lst):
    return [(0, b"") if x is None else (1, x.encode()) for x in lst]


def _sets(lists):
    return [frozenset(x for x in lst if x is not None) for lst in lists]


def _dist(s, t):
    u = len(s | t)
    return Fraction(1) if u == 0 or not (s & t) else Fraction(u - len(s & t), u)


@pytest.fixture(scope="module")
def brute(sf001):
    lists = _lists(sf001)
    return lists, _sets(lists)


def test_distinct_lists_order(spark, sf001, brute):
    lists, _ = brute
    got = [tuple(r.urlkeys) for r in T.distinct_tag_lists(spark, sf001).orderBy("id").collect()]
    assert got == [tuple(x) for x in lists]


def test_jaccard_and_pairwise(spark, sf001, brute):
    lists, sets = brute
    want = {}
    for i, j in combinations(range(len(sets)), 2):
        c = len(sets[i] & sets[j])
        if c:
            u = len(sets[i] | sets[j])
            want[(i, j)] = (c, u)
    got = {(r.a, r.b): (r.common, r.union_size) for r in T.jaccard_pairs(spark, sf001).collect()}
    assert got == want
    vocab = len(set().union(*sets))
    pw = {(r.a, r.b): (r.cityblock, r.hamming, r.jaccard) for r in T.pairwise_distances(spark, sf001).collect()}
    for (i, j), (c, u) in want.items():
        city = len(sets[i]) + len(sets[j]) - 2 * c
        assert pw[(i, j)][0] == city and math.isclose(pw[(i, j)][1], city / vocab)
        assert math.isclose(pw[(i, j)][2], (u - c) / u)


def test_blocked_pairs_equal_unblocked(spark, sf001):
    lists = T.distinct_tag_lists(spark, sf001)
    plain = {tuple(r) for r in similarity.jaccard_pairs(lists).select("a", "b", "common").collect()}
    blocked = {tuple(r) for r in similarity.jaccard_pairs(lists, block_rows=2).select("a", "b", "common").collect()}
    assert plain == blocked


def test_shared_tags_come_in_small_batches():
    rng = random.Random(2)
    sets = [rng.sample("abcdefghij", rng.randint(0, 5)) + ["all"] for _ in range(900)]
    batches = list(similarity.shared_tags(pa.array(sets), pa.array(sets[:700])))
    assert len(batches) > 1 and max(len(row) for row, _, _ in batches) <= similarity.BATCH
    got = {(i, j): n for batch in batches for i, j, n in zip(*(part.tolist() for part in batch))}
    assert got == {(i, j): len(set(a) & set(b)) for i, a in enumerate(sets) for j, b in enumerate(sets[:700])}


def test_near_duplicates_exact(spark, sf001, brute):
    _, sets = brute
    want = {(i, j) for i, j in combinations(range(len(sets)), 2)
            if sets[i] and sets[j] and _dist(sets[i], sets[j]) <= Fraction(3, 10)}
    got = [(r.a, r.b) for r in T.approx_tag_neighbours(spark, sf001).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_condensed_positions(spark, sf001, brute):
    _, sets = brute
    n = min(len(sets), 1000)
    rows = T.condensed_distances(spark, sf001).orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(n * (n - 1) // 2))
    for r in rows[:500]:
        assert math.isclose(r.distance, float(_dist(sets[r.a], sets[r.b])))


def test_histogram_and_common(spark, sf001, brute):
    lists, sets = brute
    lens = [len(x) for x in lists]
    lo, hi = min(lens), max(lens)
    want = Counter(min(10 * (v - lo) // (hi - lo), 9) for v in lens)
    got = {r.bin: r.n for r in T.tag_count_histogram(spark, sf001).collect()}
    assert got == {b: want.get(b, 0) for b in range(10)}
    counts = Counter(t for s in sets for t in s)
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:100]
    got = [(r.urlkey, r.n) for r in T.common_tags(spark, sf001).orderBy("rank").collect()]
    assert got == top


def test_tag_vectors(spark, sf001, brute):
    _, sets = brute
    vocab = sorted(set().union(*sets), key=lambda x: x.encode())
    index = {t: i for i, t in enumerate(vocab)}
    want = {(i, t, index[t]) for i, s in enumerate(sets) for t in s}
    got = {(r.id, r.term, r["index"]) for r in T.tag_vectors(spark, sf001).collect()}
    assert got == want


def _dbscan(sets, eps=Fraction(7, 10), min_samples=6):
    n = len(sets)
    nb = [[j for j in range(n) if j == i or (sets[i] and sets[j] and _dist(sets[i], sets[j]) <= eps)]
          for i in range(n)]
    core = [len(x) >= min_samples for x in nb]
    comp = list(range(n))

    def find(x):
        while comp[x] != x:
            comp[x] = comp[comp[x]]
            x = comp[x]
        return x
    for i in range(n):
        if core[i]:
            for j in nb[i]:
                if core[j]:
                    a, b = find(i), find(j)
                    comp[max(a, b)] = min(a, b)
    label = []
    for i in range(n):
        if core[i]:
            label.append(find(i))
        else:
            cs = [find(j) for j in nb[i] if core[j]]
            label.append(min(cs) if cs else -1)
    return label, core


def _silhouette(sets, label):
    n = len(sets)
    clusters = sorted(set(label))
    if len(clusters) < 2 or len(clusters) == n:
        return None
    total = 0.0
    for i in range(n):
        mine = [j for j in range(n) if label[j] == label[i] and j != i]
        if not mine:
            continue
        a = sum(float(_dist(sets[i], sets[j])) for j in mine) / len(mine)
        b = min(sum(float(_dist(sets[i], sets[j])) for j in range(n) if label[j] == c) /
                sum(1 for j in range(n) if label[j] == c) for c in clusters if c != label[i])
        m = max(a, b)
        total += 0 if m == 0 else (b - a) / m
    return total / n


def test_dbscan_and_silhouette(spark, sf001, brute):
    _, sets = brute
    label, core = _dbscan(sets)
    got = {r.id: (r.cluster, r.is_core) for r in T.dbscan_clusters(spark, sf001).collect()}
    assert got == {i: (label[i], core[i]) for i in range(len(sets))}
    want = _silhouette(sets, label)
    score = T.silhouette_score(spark, sf001).first().score
    assert (score is None and want is None) or math.isclose(score, want, rel_tol=1e-9, abs_tol=1e-12)


def test_cluster_reports(spark, sf001, brute):
    lists, sets = brute
    label, _ = _dbscan(sets)
    sizes = sorted(Counter(label).items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(r.cluster, r.size) for r in T.cluster_sizes(spark, sf001).collect()] == sizes
    kw = {}
    for c, _ in sizes:
        cnt = Counter(t for i, s in enumerate(sets) if label[i] == c for t in s)
        for rank, (t, n) in enumerate(sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10], 1):
            kw[(c, rank)] = (t, n)
    got = {(r.cluster, r.rank): (r.urlkey, r.n) for r in T.cluster_keywords(spark, sf001).collect()}
    assert got == kw
    first = next((c for c, _ in sizes if c != -1), None)
    members = {r.id for r in T.cluster_members(spark, sf001).collect()}
    assert members == {i for i in range(len(sets)) if first is not None and label[i] == first}


def test_dbscan_small_cases(spark):
    # Made-up tag lists: [a,b,c] and [b,c,d] are at distance 0.5; an empty list is alone.
    rows = [(0, ["a", "b", "c"]), (1, ["b", "c", "d"]), (2, []), (3, ["x"])]
    lists = spark.createDataFrame(rows, "id long, urlkeys array<string>")
    pairs = similarity.overlap_pairs(tags.tag_sets(lists))
    got = {r.id: (r.cluster, r.is_core) for r in clustering.dbscan(lists, pairs, 0.5, 2).collect()}
    assert got == {0: (0, True), 1: (0, True), 2: (-1, False), 3: (-1, False)}


def test_classifier_learns_many_clusters(spark):
    # Made-up tag lists: 400 clusters with two tags of their own and one that all share.
    rows = [(i, [f"a{i % 400}", f"b{i % 400}", "all"][i // 400 % 2:]) for i in range(4000)]
    lists = spark.createDataFrame(rows, "id long, urlkeys array<string>")
    labels = spark.createDataFrame([(i, i % 400 if i % 400 else -1) for i in range(4000)], "id long, cluster long")
    assert classifier.held_out_accuracy(lists, labels) >= 0.99
    model = classifier.fit(lists, labels, clusters_per_tag=50)
    assert model.tags.where("tag = 'all'").count() == 50
    unseen = spark.createDataFrame([(1, ["b7", None, "new"]), (2, ["a0"]), (3, None), (4, [])], "n int, urlkeys array<string>")
    got = {row.n: row.cluster for row in classifier.label_records(model, unseen).collect()}
    assert got[1] == 7 and got[2] == -1 and got[3] == got[4] is not None


def test_classifier_matches_a_plain_naive_bayes(spark):
    rng = random.Random(3)
    lists = [(i, rng.sample("abcdefgh", rng.randint(0, 4)), rng.choice([-1, 2, 5])) for i in range(60)]
    table = spark.createDataFrame(lists, "id long, urlkeys array<string>, cluster long")
    got = {row.id: row.cluster for row in classifier.label_lists(classifier.fit(table, table), table).collect()}
    vocabulary = {tag for _, tags, _ in lists for tag in tags}
    for i, tags, _ in lists:
        scores = {}
        for cluster in (-1, 2, 5):
            own = [other for _, other, label in lists if label == cluster]
            n = sum(map(len, own))
            scores[cluster] = math.log(len(own) / 60) + sum(
                math.log((sum(tag in other for other in own) + 0.1) / (n + 0.1 * len(vocabulary))) for tag in tags)
        assert math.isclose(scores[got[i]], max(scores.values()), rel_tol=1e-12)


def test_planted_clusters_are_found(spark):
    """Three made-up groups of lists with a core of shared tags, and lists on their own."""
    rng = random.Random(9)
    sets = {}
    for i in range(60):
        group = i % 4
        own = rng.sample([f"g{group}-{t}" for t in range(8)], 6) if group < 3 else [f"single-{i}-{t}" for t in range(4)]
        sets[i] = frozenset(own + (["popular"] if i % 2 else []))
    lists = spark.createDataFrame([(i, sorted(tags_)) for i, tags_ in sets.items()], "id long, urlkeys array<string>")
    apart = {(i, j): 1 - Fraction(len(sets[i] & sets[j]), len(sets[i] | sets[j])) for i in sets for j in sets}
    near = {i: [j for j in sets if apart[i, j] <= Fraction(7, 10)] for i in sets}
    labels = clustering.dbscan(lists, similarity.close_pairs(lists, 7)).checkpoint()
    got = {row.id: row.cluster for row in labels.collect()}
    assert got == {i: i % 4 if i % 4 < 3 else -1 for i in sets} and all(len(near[i]) >= 6 for i in sets if i % 4 < 3)

    scores = []
    for i in sets:
        means = {label: [apart[i, j] for j in sets if got[j] == label and j != i] for label in set(got.values())}
        own = sum(means[got[i]]) / len(means[got[i]])
        other = min(sum(values) / len(values) for label, values in means.items() if label != got[i])
        scores.append((other - own) / max(own, other))
    score = clustering.silhouette(labels, similarity.overlap_pairs(tags.tag_sets(lists))).first()[0]
    assert math.isclose(score, float(sum(scores) / len(scores)), rel_tol=1e-9)
    assert [tuple(row) for row in clustering.cluster_sizes(labels).collect()] == [(-1, 15), (0, 15), (1, 15), (2, 15)]
    assert {row.id for row in clustering.cluster_members(lists, labels).collect()} == {i for i in sets if i % 4 == 0}
    words = clustering.cluster_keywords(lists, labels).where("cluster = 1").orderBy("rank").collect()
    assert (words[0].urlkey, words[0].n) == ("popular", 15)
    assert words[1].n == max(sum(f"g1-{t}" in sets[i] for i in sets) for t in range(8))


def test_grid_search_equals_single_runs(spark):
    """Made-up lists of three sizes of groups."""
    rng = random.Random(11)
    rows = [(i, rng.sample([f"{i % 7 if i % 3 else i}-{t}" for t in range(6)], 4)) for i in range(70)]
    lists = spark.createDataFrame(rows, "id long, urlkeys array<string>")
    pairs = similarity.overlap_pairs(tags.tag_sets(lists)).checkpoint()
    got = T.grid_search(lists, pairs, [0.5, 0.8], [3, 8]).collect()
    assert len(got) == 4 and len({row.clusters for row in got}) > 1
    for row in got:
        labels = clustering.dbscan(lists, pairs, row.eps, row.min_samples).checkpoint()
        found = {r.id: r.cluster for r in labels.collect()}
        assert row.clusters == len(set(found.values()) - {-1}) and row.noise == list(found.values()).count(-1)
        score = clustering.silhouette(labels, pairs).first()[0]
        assert row.silhouette == score or math.isclose(row.silhouette, score, rel_tol=1e-9)


def test_similarities_are_added_up_by_cluster(spark):
    """Made-up lists in two clusterings, compared in blocks of any size."""
    rng = random.Random(13)
    sets = {i: set(rng.sample("abcdefghijkl", rng.randint(0, 4))) for i in range(50)}
    clusters = {(setting, i): rng.randint(-1, 4) for setting in (0, 3) for i in sets}
    want = Counter()
    for (setting, i), (j, other) in product(clusters, sets.items()):
        if i != j and sets[i] & other:
            want[setting, i, clusters[setting, j]] += len(sets[i] & other) / len(sets[i] | other)
    lists = spark.createDataFrame([(i, sorted(own)) for i, own in sets.items()], "id long, tags array<string>")
    labels = spark.createDataFrame([(*key, cluster) for key, cluster in clusters.items()], "setting int, id long, cluster long")
    for block_rows in (similarity.BLOCK_ROWS, 1):
        got = {(r.setting, r.id, r.cb): r.ssum for r in similarity.cluster_similarity(lists, labels, block_rows).collect()}
        assert got.keys() == want.keys() and all(math.isclose(got[key], want[key]) for key in want)


def test_modelling_rows_and_profile(spark, sf001):
    archive = pd.read_parquet(os.path.join(sf001, "rsvp_archive.parquet"), columns=["event", "group", "response"])
    want = Counter()
    for event, group, response in zip(archive["event"], archive["group"], archive["response"]):
        event_name, group_name = (event or {}).get("event_name"), (group or {}).get("group_name")
        topics = (group or {}).get("group_topics")
        keys = tuple(() if topics is None else [None if t is None else t["urlkey"] for t in topics])
        text = (event_name or "") + (group_name or "") + " ".join(key for key in keys if key is not None)
        want[event_name, group_name, keys, text, int(response == "yes")] += 1
    assert Counter((r.event_name, r.group_name, tuple(r.urlkeys), r.all_text, r.response) for r in T.rsvp_features(spark, sf001).collect()) == want

    lists = _lists(sf001)
    assert [(row.id, tuple(row.urlkeys)) for row in T.head_sample(spark, sf001).orderBy("id").collect()] == list(enumerate(lists))[:1000]
    sets = [{tag for tag in keys if tag is not None} for keys in lists]
    uses = sorted(Counter(tag for tags_ in sets for tag in tags_).values(), reverse=True)
    profile = T.tag_overlap_profile(spark, sf001).first()
    assert (profile.lists, profile.vocabulary, profile.sharing_pairs) == (len(lists), len(uses), sum(bool(a & b) for a, b in combinations(sets, 2)))
    assert math.isclose(profile.mean_tags, sum(map(len, sets)) / len(sets)) and math.isclose(profile.top_share, uses[0] / len(lists))
