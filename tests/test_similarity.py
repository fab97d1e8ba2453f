from collections import defaultdict

import pytest

from cratedigger.operators import similarity as S
from cratedigger.plans import jobs


def brute_force_top(pairs, k=10):
    by_release = defaultdict(set)
    for user, release in pairs:
        by_release[release].add(user)
    out = {}
    for a in by_release:
        sims = []
        for b in by_release:
            if a != b:
                inter = len(by_release[a] & by_release[b])
                if inter:
                    sims.append((-inter / len(by_release[a] | by_release[b]), b))
        for i, (j, b) in enumerate(sorted(sims)[:k]):
            out[(a, i + 1)] = (b, -j)
    return out


@pytest.mark.parametrize("threshold", [1, 3, 1000])
def test_top_neighbours_match_brute_force(spark, small_dir, threshold):
    facts = jobs.fact_history(spark, small_dir)
    expected = brute_force_top([tuple(r) for r in S.buyers(facts).collect()])
    got = {(r[0], r[1]): (r[2], r[3]) for r in S.release_similarity_top(facts, 10, threshold).collect()}
    assert set(got) == set(expected)
    for key, (b, j) in expected.items():
        assert got[key][0] == b and abs(got[key][1] - j) < 1e-12


def test_hot_buyer_with_tied_releases(spark):
    # Made-up purchases: one buyer bought every release, two others overlap a little.
    rows = [(i, "hot", r, 1) for i, r in enumerate(range(1, 30))]
    rows += [(100, "x", 1, 1), (101, "x", 2, 1), (102, "y", 2, 1), (103, "y", 3, 1)]
    facts = spark.createDataFrame(rows, "feedback_id long, user_id string, input_release_id long, purchased int")
    expected = brute_force_top([tuple(r) for r in S.buyers(facts).collect()])
    got = {(r[0], r[1]): (r[2], r[3]) for r in S.release_similarity_top(facts, 10, 5).collect()}
    assert got == expected


def test_what_is_stored_grows_with_purchases_not_with_pairs(spark, monkeypatch):
    # Made-up purchases: one buyer of 60 releases, each of which has a buyer of its own as well.
    rows = [("hot", r, 1) for r in range(60)] + [(f"u{r}", r, 1) for r in range(60)]
    facts = spark.createDataFrame(rows, "user_id string, input_release_id long, purchased int")
    stored, keep = [], S.cut_lineage
    monkeypatch.setattr(S, "cut_lineage", lambda df: stored.append(keep(df)) or stored[-1])
    found = {(r[0], r[1]): (r[2], r[3]) for r in S.release_similarity_top(facts).collect()}
    assert found == brute_force_top([(u, r) for u, r, _ in rows])
    assert max(df.count() for df in stored) <= len(rows)


def brute_force_pairs(pairs, threshold):
    by_release = defaultdict(set)
    for user, release in pairs:
        by_release[release].add(user)
    out = {}
    rels = sorted(by_release)
    for i, a in enumerate(rels):
        for b in rels[i + 1:]:
            inter = len(by_release[a] & by_release[b])
            j = inter / len(by_release[a] | by_release[b])
            if inter and j >= threshold:
                out[(a, b)] = j
    return out


@pytest.mark.parametrize("threshold", [1, 3, 1000])
def test_similar_pairs_match_brute_force(spark, small_dir, threshold):
    facts = jobs.fact_history(spark, small_dir)
    expected = brute_force_pairs([tuple(r) for r in S.buyers(facts).collect()], 0.5)
    got = {(r[0], r[1]): r[2] for r in S.similar_release_pairs(facts, 0.5, threshold).collect()}
    assert set(got) == set(expected)
    assert all(abs(got[key] - j) < 1e-12 for key, j in expected.items())


def test_similar_pairs_with_hot_buyer(spark):
    # Made-up purchases: one buyer bought every release; releases 1-3 have no other buyer.
    rows = [(i, "hot", r, 1) for i, r in enumerate(range(1, 12))]
    rows += [(100 + r, f"u{r}", r, 1) for r in range(4, 12)] + [(200, "u4", 5, 1)]
    facts = spark.createDataFrame(rows, "feedback_id long, user_id string, input_release_id long, purchased int")
    expected = brute_force_pairs([tuple(r) for r in S.buyers(facts).collect()], 0.5)
    got = {(r[0], r[1]): r[2] for r in S.similar_release_pairs(facts, 0.5, 5).collect()}
    assert set(got) == set(expected) and (1, 2) in got


def test_releases_with_the_same_buyers_are_compared_once(spark):
    # Made-up purchases: 60 releases that the same three users bought, and one that two of them bought.
    rows = [(u, r, 1) for u in "xyz" for r in range(60)] + [("x", 99, 1), ("y", 99, 1)]
    facts = spark.createDataFrame(rows, "user_id string, input_release_id long, purchased int")
    _, groups = S._by_buyers(facts)
    assert sorted(r["members"] for r in groups.collect()) == [1, 60]
    found = S.similar_release_pairs(facts, 0.5).collect()
    assert {(a, b): j for a, b, j in found} == brute_force_pairs([(u, r) for u, r, _ in rows], 0.5)
    assert len(found) == 60 * 59 // 2 + 60
