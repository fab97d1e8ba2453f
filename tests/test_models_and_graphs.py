from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from cratedigger.operators import factor_search, graph
from cratedigger.plans import jobs


def _graph(facts):
    """Nodes and edges of the feedback graph, taken from the fact rows themselves."""
    rows = facts.select("user_id", "input_release_id").collect()
    nodes = {("u", u) for u, _ in rows if u is not None} | {("r", r) for _, r in rows if r is not None}
    return nodes, {(u, r) for u, r in rows if u is not None and r is not None}


def test_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1_000)] + [(5_000, 5_001), (5_002, None)], "src int, dst int")
    found = {r["node"]: r["component"] for r in graph.connected_components(chain).collect()}
    assert found == {i: 0 for i in range(1_001)} | {5_000: 5_000, 5_001: 5_000}


def test_components_match_union_find(spark, small_dir):
    nodes, edges = _graph(jobs.fact_history(spark, small_dir))
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, r in edges:
        a, b = find(("u", u)), find(("r", r))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {}
    for nodes in members.values():
        users = sorted(n[1] for n in nodes if n[0] == "u")
        releases = [n for n in nodes if n[0] == "r"]
        for u in users:
            expected[u] = (users[0], len(users), len(releases))
    got = {r["user_id"]: (r["component"], r["component_users"], r["component_releases"])
           for r in graph.user_release_components(jobs.fact_history(spark, small_dir)).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark, small_dir):
    nodes, edges = _graph(jobs.fact_history(spark, small_dir))
    nodes = sorted(nodes)
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    adj = [[] for _ in range(n)]
    for u, r in edges:
        adj[index[("u", u)]].append(index[("r", r)])
        adj[index[("r", r)]].append(index[("u", u)])
    x = np.full(n, 1.0 / n)
    for _ in range(500):
        y = np.full(n, 0.15 / n)
        for i, nb in enumerate(adj):
            for j in nb:
                y[j] += 0.85 * x[i] / len(nb)
        y += 0.85 * sum(x[i] for i, nb in enumerate(adj) if not nb) / n
        x = y
    got = {r["release_id"]: r["score"] for r in graph.release_graph_rank(jobs.fact_history(spark, small_dir)).collect()}
    for node, i in index.items():
        if node[0] == "r":
            assert abs(got[node[1]] - x[i]) <= 1e-3 * x[i]


def test_graph_rank_needs_few_rounds_and_scores_releases_without_users(spark, monkeypatch):
    # Made-up facts: one user with many releases, others with two each, and a release without a known user.
    rows = [("hot", r) for r in range(20)] + [(f"u{r}", r + d) for r in range(10) for d in (0, 1)] + [(None, 99)]
    facts = spark.createDataFrame(rows, "user_id string, input_release_id long")
    cuts, keep = [], graph.cut_lineage
    monkeypatch.setattr(graph, "cut_lineage", lambda df: cuts.append(1) or keep(df))
    scores = {r["release_id"]: r["score"] for r in graph.release_graph_rank(facts).collect()}
    assert len(scores) == 21 and min(scores, key=scores.get) == 99
    assert len(cuts) <= 7  # two for the links, then one for every five rounds


def test_quantiles_are_observed_values(spark, small_dir):
    facts = jobs.fact_history(spark, small_dir)
    out = graph.approx_session_length_quantiles(facts).collect()
    durations = {r[0] for r in facts.select("session_duration").collect()}
    for r in out:
        assert {r["p50"], r["p90"], r["p99"]} <= durations


def test_models_cover_every_row_and_account(spark, small_dir):
    facts = jobs.fact_history(spark, small_dir)
    scored = jobs.purchase_propensity_model_job(spark, small_dir)
    assert scored.count() == facts.count() and scored.where("purchased is null").count() > 0
    segments = jobs.user_segments_job(spark, small_dir)
    assert segments.count() == facts.where("user_id is not null").select("user_id").distinct().count()
    assert segments.groupBy("segment").count().agg(F.min("count")).first()[0] > 1


def test_factor_search_finds_the_best_of_all_unseen_items(spark, monkeypatch):
    rng = np.random.default_rng(3)
    monkeypatch.setattr(factor_search, "BLOCK_ITEMS", 16)
    monkeypatch.setattr(factor_search, "GROUP_USERS", 20)
    tastes, kinds = (rng.gamma(0.4, size=(n, 4)).astype("f4") for n in (50, 600))
    kinds[100:140], kinds[7], tastes[3] = kinds[100], 0, 0  # ties, and vectors without length
    seen = {(u, i) for u in range(50) for i in rng.choice(600, 40)} | {(5, i) for i in range(597)} | {(6, i) for i in range(600)}
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    found = factor_search.best_unseen(
        frame([(u, t.tolist()) for u, t in enumerate(tastes)], "u int, taste_of array<float>"),
        frame([(i, t.tolist()) for i, t in enumerate(kinds)], "i int, kind array<float>"),
        frame([(int(u), int(i)) for u, i in seen], "u int, i int"), 10,
    )
    products = (tastes.astype("f8") @ kinds.astype("f8").T).astype("f4")
    expected = {(u, r + 1): i for u in range(50) for r, i in enumerate(sorted((i for i in range(600) if (u, i) not in seen), key=lambda i: (-products[u, i], i))[:10])}
    assert {(r["u"], r["rank"]): r["i"] for r in found.collect()} == expected
