"""Conversation tries, URL filters and hard negatives against plain statements of their results."""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.llm import conversation_trie as trie
from cohortlab.llm import hard_negatives as negatives
from cohortlab.llm import url_filter as urls

# Made-up conversations: copies, common beginnings, a long one, one without turns, odd roles and texts.
CONVERSATIONS = {
    **{c: [("user", "hi"), ("assistant", "hello")] for c in (3, 10, 9)},
    4: [("user", "hi"), ("assistant", "hello"), ("user", "")],
    5: [("user", "hi"), ("user", "hello")],
    6: [("", "hi")],
    7: [("user", "über")] * 9,
    8: [("user", "über")] * 7 + [("user", "x" * 5000)],
    1: [],
}


def nodes_of(conversations):
    """Every distinct beginning, listed one by one."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def turns_of(spark, conversations):
    rows = [(c, i, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = trie.numbered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    starts = spark.createDataFrame([(c, 0, 0, 0, 0) for c in conversations], turns.schema)
    return turns.union(starts)


@pytest.mark.parametrize("band, cells", [(512, 1 << 20), (3, 12)])
def test_trie_lists_every_beginning_once(spark, monkeypatch, band, cells):
    monkeypatch.setattr(trie, "CELLS", cells)  # a few conversations fill a shard, so most nodes are shared
    got = trie.conversation_trie(turns_of(spark, CONVERSATIONS), band).collect()
    assert sorted(map(tuple, got), key=str) == sorted(nodes_of(CONVERSATIONS), key=str)


def test_trie_of_nothing(spark):
    assert trie.conversation_trie(turns_of(spark, CONVERSATIONS).limit(0)).count() == 0


def test_double_array_finds_each_row_its_own_way():
    draw = np.random.default_rng(2)
    rows = np.sort(draw.integers(0, 40, (300, 4)), axis=0)
    rows[::3, 2:] = -1
    slots = trie.DoubleArray(rows, 40).slots
    assert ((slots >= 0) == (rows >= 0)).all()
    ways = {}
    for row, way in zip(rows.tolist(), slots.tolist()):
        for d in range(4 - row.count(-1)):
            assert ways.setdefault(way[d], row[: d + 1]) == row[: d + 1]
    assert len(ways) == len({tuple(row[: d + 1]) for row in rows.tolist() for d in range(4 - row.count(-1))})


def test_longest_rule_for_host_and_path_wins(spark):
    rules = (urls.Rule("net/", "block"), urls.Rule("example.net/en/", "allow"), urls.Rule("xample.net/", "allow"))
    cases = [
        ("http://A.Example.NET/en/x?q=/de/", "a.example.net", "/en/x", "example.net/en/", "allow"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("x://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net#/en/", "example.net", "", None, "allow"),
        ("http://h:80?://b.net/", "h:80", "", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(u, "old", i) for i, (u, *_) in enumerate(cases)], "url string, Verdict string, row int")
    unlabelled = spark.createDataFrame([], "url string, blocked boolean")
    got = urls.judge_urls(pages, unlabelled, rules).orderBy("row").select("url", "host", "path", "rule", "verdict").collect()
    assert [tuple(r) for r in got] == cases
    assert urls.judge_urls(pages.limit(0), unlabelled, rules).count() == 0


def test_model_judges_urls_it_has_not_seen(spark):
    draw = np.random.default_rng(4)
    word = lambda: "".join(draw.choice(list("aeiourstln"), 7))
    kinds = [("casino-{}.biz", "/win/{}", True), ("{}.edu", "/papers/{}", False), ("{}.org", "/free-pills/{}", True), ("{}.org", "/notes/{}", False)]
    rows = [(f"https://{host.format(word())}{path.format(word())}", bad) for _ in range(100) for host, path, bad in kinds]
    table = spark.createDataFrame(rows, "url string, blocked boolean")
    seen = F.crc32("url") % 2 == 0
    judged = urls.judge_urls(table.where(~seen), table.where(seen))
    assert judged.where((F.col("verdict") == "block") == F.col("blocked")).count() > 0.97 * judged.count() > 150
    long = spark.createDataFrame([("http://a.org/" + "papers/" * 100_000,)], "url string")
    assert urls.judge_urls(long, table).first()["verdict"] in ("allow", "block")


def test_labels_from_rules_are_bounded_and_distinct(spark):
    pages = spark.createDataFrame([(f"http://{i % 30}.{top}/",) for i in range(90) for top in ("net", "com")], "url string")
    rules = (urls.Rule("net/", "block"), urls.Rule("com/", "allow"))
    found = urls.labelled_by_rules(pages, rules, most=20)
    assert {(r["blocked"], r["count"]) for r in found.groupBy("blocked").count().collect()} == {(True, 20), (False, 20)}
    assert found.distinct().count() == 40


def test_residue_products_are_exact():
    draw = np.random.default_rng(1)
    for size, most in ((1, 1 << 24), (64, 300), (64, 1 << 21), (5000, 9000)):
        a, b = draw.integers(-most, most, (7, size)), draw.integers(-most, most, (9, size))
        assert (negatives.exact_scores(a, b) == a @ b.T).all()
    assert negatives.exact_scores(np.zeros((2, 3), int), np.zeros((0, 3), int)).shape == (2, 0)
    primes = list(negatives.primes_up_to(1024))
    assert primes[:3] == [1021, 1019, 1013] and all(p > q for p, q in pairwise(primes))


def expected_negatives(rows, positives, count):
    known = {}
    for i, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            known.setdefault(i, (label, [int(np.floor(256 * float(x))) for x in vector + [0.0] * (3 - len(vector))]))
    score = lambda a, b: sum(x * y for x, y in zip(known[a][1], known[b][1]))
    found = []
    for a in (i for i in known if i % 5 == 0):
        order = sorted(known, key=lambda i: (-score(a, i), i))
        for p in [i for i in order if i != a and known[i][0] == known[a][0]][:positives]:
            fits = [i for i in order if known[i][0] != known[a][0] and 30 * score(a, p) <= 100 * score(a, i) <= 90 * score(a, p)]
            found += [(a, p, rank, n, score(a, p), score(a, n)) for rank, n in enumerate(fits[:count], 1)]
    return found


def test_hard_negatives_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ROWS_PER_BLOCK", 16)
    draw = np.random.default_rng(3)
    # Few distinct values make many ties; nulls, infinities, a short vector and repeated rows are among them.
    rows = [(i, [float(x) for x in draw.integers(0, 4, 3) / 4], int(draw.integers(0, 3))) for i in range(120)]
    rows += [(200, None, 1), (205, [0.5, None, 0.5], 1), (210, [0.5, float("inf"), 0.0], 1), (215, [float("nan")] * 3, 1), (220, [1.0, 1.0, 1.0], None), (225, [0.75], 2)]
    table = spark.createDataFrame(rows + rows[:40], "vec_id long, embedding array<float>, label int")
    got = negatives.hard_negatives(table, F.col("vec_id") % 5 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, got.collect())) == sorted(expected_negatives(rows, 3, 4))
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
