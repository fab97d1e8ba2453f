"""Main text of pages, subtree totals of conversation tries, and whitening."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cratedigger.llm.conversation_trie import conversation_trie, number_turns
from cratedigger.llm.html_extraction import extract_text, main_text
from cratedigger.llm.tree_contraction import subtree_totals
from cratedigger.llm.whitening import SlicedSpectrum, whiten

#: A page made up for the test. Nothing but class names and the text tells the article apart.
PLAIN_PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head>
<body class="home comments-open has-sidebar"><header><h1>Site name</h1></header><div id="page">
<div class="menu"><a href=x>Home</a> Deals</div><!-- <p>hidden</p> --><script>var t = "</p><p>no";</script>
<div class="c1"><h2>The story</h2><p>A long paragraph, with <a href="y">linked</a> text &amp; m<b>or</b>e of it, so that
it   counts.&nbsp;And more, and more.<ul><li>One<li>Two</ul><table><tr><td>a<td>b</table>1 &lt; 2<br>end</div>
<div class="x9"><a href=a>Next</a> <a href=b>Other</a></div><div class="x8">All rights.</div>
<div class="right-sidebar"><p>A long side text that is quite long, too, with many words and commas, yes.</p></div>
<form><p>Sign here, please, to get our letters each and every day, or even more often.</p></form>
<div id="comments"><article><p>I read it, and I write a long comment, which is no article. No, no.</p></article></div>
</div></body></html>"""
STORY = "The story A long paragraph, with linked text & more of it, so that it counts. And more, and more. One Two a b 1 < 2 end"


def test_article_is_found_without_an_article_element():
    assert main_text(PLAIN_PAGE) == STORY


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""), ("", ""), ("  \n ", ""), ("just text", "just text"), ("<p>a<p>b", "a b"),
        ("<article><p>Hi.</p></article><div><p>A much longer text beside the article, with commas, and all.</p></div>", "Hi."),
        ("<nav>Menu</nav><article><header><h1>Head</h1></header><p>Text.<footer>Tags</footer></article><footer>End</footer>", "Head Text."),
        ("<a href=x>only</a> <a href=y>links</a>", "only links"),
        ("<article><p title='a>b'>x</p><!-- open", "x"),
    ],
)
def test_small_and_broken_pages(page, text):
    assert main_text(page) == text


def test_deep_and_long_pages_take_linear_time():
    assert main_text("<div>" * 60_000 + "x") == "x"
    assert len(main_text("<p>word " * 60_000)) == 60_000 * 5 - 1


def test_pages_keep_their_rows(spark):
    rows = [(1, "u", PLAIN_PAGE, "clash"), (1, "u", PLAIN_PAGE, "clash"), (2, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text string")
    found = sorted(map(tuple, extract_text(pages).collect()))
    assert found == [(1, "u", STORY, len(STORY)), (1, "u", STORY, len(STORY)), (2, None, "", 0)]
    assert extract_text(pages.limit(0)).count() == 0


def plain_trie(conversations):
    """The trie from all prefixes of all conversations (id -> list of (role, text))."""
    members, kids, totals = defaultdict(list), defaultdict(list), {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    for node in members:
        if node:
            kids[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [totals[k] for k in kids[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        yield (min(ids), len(node), parent, len(ids), len(kids[node]), *totals[node], hashlib.sha256(ends.encode()).hexdigest())


def test_trie_equals_one_built_from_all_prefixes(spark):
    draw = random.Random(4)
    chats = {i: [("user", draw.choice("aéb")) for _ in range(draw.randrange(6))] for i in range(60)}
    chats |= {100: [("user", "a")] * 70, 101: [("user", "a")] * 70, 102: [("user", "a")] * 40 + [("", "")], 5000: []}
    rows = [(i, d + 1, role, text, "clash") for i, turns in chats.items() for d, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, node string")
    ids = spark.createDataFrame([(i,) for i in chats], "conv_id bigint")
    found = sorted(map(tuple, conversation_trie(turns, ids).collect()), key=repr)
    assert found == sorted(plain_trie(chats), key=repr)
    assert conversation_trie(turns.limit(0)).count() == 0


def test_turns_are_numbered_in_order_across_blocks(spark):
    rows = [(1, 9000, "b", "x"), (1, -5, None, "y"), (1, None, "r", None), (1, 9000, "a", "z"), (1, 3, "c", ""), (1, 3, "c", ""), (None, 1, "d", "")]
    got = number_turns(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).orderBy("turn")
    assert [tuple(r) for r in got.collect()] == [(1, 1, "r", ""), (1, 2, "", "y"), (1, 3, "c", ""), (1, 4, "c", ""), (1, 5, "a", "z"), (1, 6, "b", "x")]


def test_subtree_totals_of_a_random_forest(spark):
    draw = random.Random(8)
    parents = {0: None, 1: None} | {i: draw.choice([i - 1, i - 1, i - 1, draw.randrange(i)]) for i in range(2, 120)}
    depths, totals, kids = {}, {i: i for i in parents}, defaultdict(int)
    for i, p in parents.items():
        depths[i] = 0 if p is None else depths[p] + 1
        kids[p] += 1
    for i in sorted(parents, reverse=True):
        if parents[i] is not None:
            totals[parents[i]] += totals[i]
    tree = spark.createDataFrame([(i, p, depths[i], kids[i], i) for i, p in parents.items()], "node int, parent int, depth int, kids bigint, held bigint")
    assert {r[0]: r[1] for r in subtree_totals(spark, tree, ["held"]).collect()} == totals


@pytest.mark.parametrize("spectrum", [[9, 5, 5, 5, 1, 0, 0, 0], [3] * 6, [2.0], [0, 0], [1e9, 1, 1 - 1e-9, 1e-3, 1e-4]])
def test_eigenvalues_are_sliced_off_in_order(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spectrum), len(spectrum))))[0]
    matrix = (turn * spectrum) @ turn.T
    values, axes = SlicedSpectrum((matrix + matrix.T) / 2).leading(4)
    expected = [s for s in spectrum if s > 0][:4]
    assert np.allclose(values, expected, rtol=1e-6, atol=1e-6)
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-12)


def test_whitened_components(spark):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(80, 3)) @ np.diag([3, 2, 1])).tolist()
    odd = [None, [], [1.0, None, 2.0], [float("nan"), 0.0, 0.0], [float("inf"), 0.0, 0.0], [1.0, 2.0], [1e300, 0.0, 0.0]]
    vectors = good + [good[0], [0.0, 0.0, 0.0]]
    rows = [(i, v, "clash") for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<double>, component string").repartition(5)
    found = whiten(table).orderBy("vec_id", "component").toPandas()
    x = np.floor(1024 * np.array(vectors)).astype(int) + 100_000
    assert found["vec_id"].tolist() == np.repeat(np.arange(len(x)), 3).tolist() and set(found["n"]) == {len(x)}
    assert found["deviation"][::3].tolist() == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ axes[:, ::-1] / np.sqrt(values[::-1])
    whitened = found["whitened"].to_numpy().reshape(-1, 3)
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-8)
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(3), atol=1e-9) and found["identity_error"].max() < 1e-9
    assert np.allclose(found["explained"][:3], values[::-1] / values.sum())


def test_whitening_without_variance_gives_no_rows(spark):
    schema = "vec_id int, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whiten(spark.createDataFrame(rows, schema)).count() == 0
    huge = spark.createDataFrame([(i, [float((i % 2) << 30)]) for i in range(9)], schema)
    assert whiten(huge).select(F.max("deviation"), F.count("deviation")).first() == (None, 0)
