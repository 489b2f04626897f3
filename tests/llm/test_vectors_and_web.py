"""Vector search and links against brute force; URL rules, host trust and archive revisits on small cases.

All vectors, pages and captures here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import math

import numpy as np

from tessera.llm import revisits, url_trust, vectors

ODD_VECTORS = [None, [], [0.0] * 8, [1.0, None] * 4, [math.nan] * 8, [math.inf] * 8, [1.0, 2.0]]


def frame(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")


def test_vector_links_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BUCKET", 60)
    draw = np.random.default_rng(4)
    x = np.repeat(draw.standard_normal((40, 8)), 5, axis=0) + 0.3 * draw.standard_normal((200, 8))
    x[7] = x[3]
    rows = [*ODD_VECTORS, *x.astype(np.float32).tolist()]
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(frame(spark, rows)).collect()}
    x = x.astype(np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    counts = np.array([got[i + len(ODD_VECTORS)].n_links for i in range(len(x))])
    assert (counts <= linked.sum(axis=1)).all() and counts.sum() >= 0.97 * linked.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(ODD_VECTORS)))
    assert got[10].component_id == got[14].component_id


def test_top_k_against_sorting(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD", 50)
    monkeypatch.setattr(vectors, "QUERIES", 8)
    monkeypatch.setattr(vectors, "FAN_IN", 2)
    x = np.random.default_rng(6).integers(-3, 4, (300, 6))  # few values, many ties
    table = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<long>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vectors.top_k(table.where("vec_id % 10 = 0"), table, 7).collect()}
    for q in range(0, 300, 10):
        scores = x @ x[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:7]
        assert [got[q, k + 1] for k in range(7)] == [(i, scores[i]) for i in order]
    assert vectors.top_k(table.limit(0), table, 7).count() == 0


def test_url_rules_and_trust(spark):
    link = '<a href="http://%s/">x</a>'
    pages = spark.createDataFrame([
        (1, "http://A.Example.org/es/1?q", ""), (2, "http://example.org/en/12#x", None), (3, "http://example.org/en/2", link % "good.net"),
        (4, "http://x.com/de/1", ""), (5, "http://bad.net/1", (link % "x.com") * 3), (6, "http://good.net", ""), (7, None, ""), (8, "no scheme", ""),
        (9, "http://notorg/", ""), (10, "http://example.org?x://y", "")], "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.filter_urls(pages).collect()}
    assert got == {
        1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("example.org", "/en/12", "example.org/en/1", "block"),
        3: ("example.org", "/en/2", "org/", "allow"), 4: ("x.com", "/de/1", "com/de/", "block"), 5: ("bad.net", "/1", None, "block"),
        6: ("good.net", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("notorg", "/", None, "allow"),
        10: ("example.org", "", None, got[10][3])}
    assert url_trust.filter_urls(pages.limit(0)).count() == 0


def test_links_without_a_scheme_carry_distrust(spark):
    pages = spark.createDataFrame([(1, "http://x.com/de/1", ""), (2, "http://bad.net/", '<a href="//X.com/a">x</a>'), (3, "http://own.net/", '<a href="/x.com/a">x</a>')],
                                  "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in url_trust.filter_urls(pages).collect()} == {1: "block", 2: "block", 3: "allow"}


def test_revisits(spark):
    at = lambda minute: dt.datetime(2024, 1, 1, 0, minute)
    rows = [(1, "http://a.org/x?b=2&a=1", at(1), 200, {"ETag": '"1"', "Content-Length": "3", "Age": "5"}, "one"),
            (2, "HTTP://A.org:80/x?a=1&b=2&utm_source=z#top", at(2), 304, {"etag": 'W/"1"', "content-length": "0", "Age": "9"}, None),
            (3, "http://a.org/x?a=1&b=2", at(3), 200, {"ETag": '"2"'}, "two"), (4, "http://a.org/x?a=1&b=2", at(4), 304, {"ETag": '"1"'}, None),
            (5, "http://a.org/x?a=1&b=2", at(1), 304, {"ETag": '"1"'}, None), (6, "http://a.org/x?a=1&b=2", at(5), 304, {}, None),
            (7, None, at(5), 304, None, None), (8, "http://a.org/x?a=1&b=2", None, 200, None, "late")]
    captures = spark.createDataFrame(rows, "record_id long, url string, time timestamp, status int, headers map<string,string>, body string")
    got = {r.record_id: r for r in revisits.resolve_revisits(captures).collect()}
    assert {i: r.state for i, r in got.items()} == {1: "full", 2: "resolved", 3: "full", 4: "changed", 5: "missing", 6: "unverified", 7: "missing", 8: "full"}
    assert (got[2].status, got[2].body, got[2].headers) == (200, "one", {"etag": 'W/"1"', "content-length": "3", "age": "9"})


def test_owners_under_a_shared_domain_are_judged_apart(spark):
    bad = '<a href="http://x.com/de/1">x</a>'
    rows = [(1, "http://x.com/de/1", ""), (2, "http://bad.co.uk/", bad), (3, "http://good.co.uk/", ""), (4, "http://bad.github.io/", bad),
            (5, "http://good.github.io/", ""), (6, "http://bad.net/", bad), (7, "http://shop.bad.net/", "")]
    found = url_trust.filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "block", 3: "allow", 4: "block", 5: "allow", 6: "block", 7: "block"}


def test_trust_and_distrust_against_plain_page_rank(spark):
    draw = random.Random(4)
    hosts = [f"h{i}.net" for i in range(12)] + ["a.org", "b.com"]
    chain = [f"c{i}.info" for i in range(20)]  # distrust travels along many links
    links = {h: draw.choices(hosts, k=3) for h in hosts} | {a: [b] for a, b in zip(chain, chain[1:])} | {chain[-1]: ["b.com"]}
    rows = [(i, f"http://{h}/de/x" if h == "b.com" else f"http://{h}/", " ".join(f'<a href="https://{t}/p">' for t in to)) for i, (h, to) in enumerate(links.items())]
    found = url_trust.filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()

    def ranks(edges: list[tuple[str, str]], seed: str) -> dict[str, float]:
        edges = [(a, b) for a, b in edges if a != b]
        rank = {h: 0.15 * (h == seed) for h in links}
        for _ in range(300):
            new = {h: 0.15 * (h == seed) for h in links}
            for a, b in edges:
                new[b] += 0.85 * rank[a] / sum(x == a for x, _ in edges)
            rank = new
        return rank

    edges = [(a, b) for a, to in links.items() for b in to]
    trust, distrust = ranks(edges, "a.org"), ranks([(b, a) for a, b in edges], "b.com")
    for r in found:
        assert abs((r.trust or 0) - trust[r.host]) < 1e-3 and abs((r.distrust or 0) - distrust[r.host]) < 1e-3
        assert r.rule or r.verdict == ("block" if distrust[r.host] > trust[r.host] else "allow")


def test_revisits_against_a_search_for_each(spark, monkeypatch):
    """A hot page with captures far apart in time, and repeated captures."""
    monkeypatch.setattr(revisits, "HOT_PAGE", 50)
    draw = random.Random(6)
    times = [dt.datetime(1970, 1, 2)] + [dt.datetime(2024, 1, 1, 0, draw.randrange(60), draw.randrange(60)) for _ in range(300)]
    rows = [(i, "http://a.org/" if i % 3 else f"http://b.org/{i % 5}", t, draw.choice([200, 304]), {"ETag": str(draw.randrange(2))}, f"body {i}")
            for i, t in enumerate(times)]
    rows += rows[:40]  # captures that were stored twice
    found = revisits.resolve_revisits(spark.createDataFrame(rows, "record_id long, url string, time timestamp, status int, headers map<string,string>, body string")).collect()

    def expected(row):
        record, url, time, status, headers, body = row
        if status == 200:
            return record, "full", None, body
        earlier = [r for r in rows if r[1] == url and r[3] == 200 and r[2] < time]
        if not earlier:
            return record, "missing", None, None
        of = max(earlier, key=lambda r: (r[2], r[0]))
        return (record, "resolved", of[0], of[5]) if of[4] == headers else (record, "changed", of[0], None)

    assert sorted(map(repr, [(r.record_id, r.state, r.response_id, r.body) for r in found])) == sorted(map(repr, map(expected, rows)))
