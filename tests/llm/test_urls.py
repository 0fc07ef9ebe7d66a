import pytest

from larder.llm import urls

SCHEMA = "page_id long, url string, html string, host string"


def verdicts(spark, rows, **options):
    pages = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judged(pages, **options).collect()}


def test_parts_and_rules(spark):
    got = verdicts(spark, [
        (1, "HTTP://A.Example.NET/en/x?q=://b/#f", None), (2, "https://example.net/EN/", ""),
        (3, "//no.scheme/x", None), (4, None, None), (5, "x://example.com/de/1#a", None),
        (6, "x://notexample.com/de/1", None), (7, "x://org?/fr/", None), (8, "x://a.org/fr/", None),
        (9, "x://net", None), (10, "a\nb://É.net\n/p", None), (11, "", None)])
    assert got == {
        1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("example.net", "/EN/", "net/", "block"),
        3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("example.com", "/de/1", "example.com/de/", "block"),
        6: ("notexample.com", "/de/1", None, "allow"), 7: ("org", "", None, "allow"), 8: ("a.org", "/fr/", "org/fr/", "allow"),
        9: ("net", "", None, "allow"), 10: ("É.net\n", "/p", None, "allow"), 11: ("", "", None, "allow")}


def test_distrust_goes_to_who_links_to_blocked_hosts(spark):
    rows = [(1, "x://casino.test/a", None), (2, "x://farm.test/a", '<a href="http://casino.test/">'),
            (3, "x://fine.test/a", "<a HREF='//good.test/x'>"), (4, "x://good.test/a", None),
            (5, "x://m.farm.test/b", ""), (6, "x://good.test/b", None)]
    known = spark.createDataFrame([("Casino.test", "block"), ("unseen.test", "block"), (None, "block")], "host string, verdict string")
    got = verdicts(spark, [*rows, rows[0], rows[1]], rules=(urls.Rule("allow", "good.test"),), known=known)
    assert [got[i][3] for i in range(1, 7)] == ["block", "block", "allow", "allow", "block", "allow"]


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    rows = [(i, f"x://h{i}.test/", f"<a href=//h{i + 1}.test/>") for i in range(30)] + [(30, "x://h30.test/", ""), (40, "x://far.test/", "")]
    got = verdicts(spark, rows, rules=(urls.Rule("block", "h30.test"),))
    assert {i for i, row in got.items() if row[3] == "block"} == {*range(31)}


def test_ranks_match_power_iteration(spark):
    links = {"a": ["b", "c"], "b": ["c"], "c": ["a"]}
    walk, expected = {"a": 1.0}, {}
    for _ in range(200):
        following = {}
        for node, mass in walk.items():
            expected[node] = expected.get(node, 0) + (1 - urls.FOLLOW) * mass
            for to in links[node]:
                following[to] = following.get(to, 0) + urls.FOLLOW * mass / len(links[node])
        walk = following
    edges = spark.createDataFrame([("t", a, b) for a, to in links.items() for b in to], "kind string, src string, dst string")
    seeds = spark.createDataFrame([("t", "a", 1.0)], "kind string, host string, start double")
    got = {r["host"]: r["rank"] for r in urls.spread(seeds, edges, tolerance=1e-9).collect()}
    assert got == pytest.approx(expected)


def test_long_pages(spark):
    rows = [(1, "x://casino.test/" + "a/" * 500_000, "text " * 400_000),
            (2, "x://farm.test/a", "text " * 400_000 + "<a href='http://casino.test/'>")]
    got = verdicts(spark, rows, rules=(urls.Rule("block", "casino.test"),))
    assert got[1] == ("casino.test", "/" + "a/" * 500_000, "casino.test/", "block")
    assert got[2][3] == "block"


def test_empty_table(spark):
    assert verdicts(spark, []) == {}
