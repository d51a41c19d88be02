"""TF-IDF against brute force; NMF properties and planted topics."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pandas as pd

from turnout.operators import topics
from turnout.plans import topic_jobs as TJ


def _texts(data_dir):
    a = pd.read_parquet(os.path.join(data_dir, "rsvp_archive.parquet"), columns=["event", "group"])
    out = set()
    for ev, g in zip(a["event"], a["group"]):
        en = (ev or {}).get("event_name") or ""
        gn = (g or {}).get("group_name") or ""
        tl = (g or {}).get("group_topics")
        keys = [] if tl is None else [t["urlkey"] for t in tl if t is not None and t["urlkey"] is not None]
        out.add(en + gn + " ".join(keys))
    return sorted(out, key=lambda s: s.encode())


def test_tfidf_matches_brute_force(spark, sf001):
    docs = _texts(sf001)
    stop = set(topics.english_stop_words())
    tok = re.compile(r"\w{2,}")
    tfs = [Counter(t for t in tok.findall(d.lower()) if t not in stop) for d in docs]
    n = len(docs)
    df = Counter(t for c in tfs for t in c)
    total = Counter()
    for c in tfs:
        total.update(c)
    keep = sorted((t for t in df if df[t] >= 2 and df[t] <= 0.95 * n), key=lambda t: (-total[t], t))[:1000]
    keep = set(keep)
    want = {}
    for i, c in enumerate(tfs):
        w = {t: c[t] * (math.log((1 + n) / (1 + df[t])) + 1) for t in c if t in keep}
        norm = math.sqrt(sum(x * x for x in w.values()))
        for t, x in w.items():
            if x > 0:
                want[(i, t)] = x / norm
    got = {(r.id, r.term): r.weight for r in TJ.tfidf_terms(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


def test_tokens_keep_accents_and_split_hyphens(spark):
    docs = spark.createDataFrame([(0, "fútbol 7 aquí data-science")], "id long, text string")
    got = sorted(r.term for r in topics.term_counts(docs, []).collect())
    assert got == ["aquí", "data", "fútbol", "science"]


def test_nmf_recovers_planted_topics(spark):
    # Made-up documents drawn from two disjoint vocabularies.
    rng = np.random.default_rng(3)
    a, b = [f"a{i}" for i in range(6)], [f"b{i}" for i in range(6)]
    rows = []
    for d in range(40):
        vocab = a if d % 2 == 0 else b
        for t in rng.choice(vocab, 4, replace=False):
            rows.append((d, str(t), float(rng.random() + 0.5)))
    weights = spark.createDataFrame(rows, "id long, term string, weight double")
    w, h, terms, hist = topics.nmf(weights, k=2, alpha=0.0, max_iter=80, tol=0.0)
    assert (h >= 0).all()
    assert all(x >= y - 1e-9 for x, y in zip(hist, hist[1:]))
    top = [set(terms[j] for j in np.argsort(-h[t])[:6]) for t in range(2)]
    assert sorted(map(sorted, top)) == sorted([sorted(a), sorted(b)])
    labels = {r.id: r.topic for r in topics.assign_topics(w).collect()}
    assert len({labels[d] for d in range(0, 40, 2)}) == 1 and len({labels[d] for d in range(1, 40, 2)}) == 1
    assert all(min(r.w) >= 0 for r in w.collect())


def test_every_document_gets_its_heaviest_topic(spark, sf001):
    got = {row.id: row for row in TJ.topic_assignment(spark, sf001).collect()}
    kept = {row.id for row in TJ.tfidf_terms(spark, sf001).select("id").distinct().collect()}
    assert len(got) == len(_texts(sf001)) and {i for i, row in got.items() if row.topic is not None} == kept
    words = TJ.topic_top_words(spark, sf001).collect()
    assert sorted({row.topic for row in words}) == list(range(10)) and all(row.weight >= 0 for row in words)
    assert all(a.weight >= b.weight for a in words for b in words if a.topic == b.topic and a.rank < b.rank)


def test_factors_are_the_same_in_any_blocks(spark):
    rng = np.random.default_rng(4)
    rows = [(doc, f"t{term}", float(rng.random())) for doc in range(30) for term in rng.choice(12, 4, replace=False)]
    weights = spark.createDataFrame(rows, "id long, term string, weight double")
    one, many = (topics.nmf(weights, k=3, max_iter=8, tol=0.0, block_docs=size) for size in (100, 4))
    assert np.allclose(one[1], many[1], atol=1e-6) and np.allclose(one[3], many[3])
    # The reported objective is that of the two factors.
    x, w = np.zeros((30, len(one[2]))), np.array([row.w for row in one[0].orderBy("id").collect()])
    for doc, term, weight in rows:
        x[doc, one[2].index(term)] = weight
    loss = ((x - w @ one[1]) ** 2).sum() / 2 + 0.05 * (w.sum() + one[1].sum()) + 0.025 * ((w ** 2).sum() + (one[1] ** 2).sum())
    assert loss <= one[3][-1] + 1e-9 and loss >= 0.9 * one[3][-1]


def test_documents_are_stored_one_by_one(spark, monkeypatch):
    # Rows of many documents would reach a task's Python in one piece, whatever their number.
    stored = []
    kept = topics.written
    monkeypatch.setattr(topics, "written", lambda rows, name: stored.append(kept(rows, name)) or stored[-1])
    weights = spark.createDataFrame([(doc, f"t{doc % 5 + i}", 0.5) for doc in range(50) for i in range(3)], "id long, term string, weight double")
    topics.nmf(weights, k=2, max_iter=2)
    assert [rows.count() for rows in stored] == [50]
