"""Tests for URL rules, aliases and connected components. All URLs are synthetic."""

from random import Random

from tallyrail.llm.components import connected_components
from tallyrail.llm.queries import URL_RULES, url_verdicts
from tallyrail.llm.urls import declared_aliases, filter_urls
from tests.llm.support import collect_sorted, run_sql_sorted, table

PAGES_SCHEMA = "page_id long, url string, html string"
RULES_SCHEMA = "verdict string, host string, path string"


def make_canonical_link(href: str) -> str:
    return f'<link rel="canonical" href="{href}">'


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.ORG/es/x?q#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?u=/es/": ("example.org", "", None, "allow"),
        "http://É.com/de/?to=http://x.org/": ("É.com", "/de/", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://tie.test/": ("tie.test", "/", "tie.test/", "allow"),
        "file:///de/": ("", "/de/", None, "allow"),
        "a.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    edge_case_rules = [
        ("block", "TIE.test", "/"),
        ("allow", "tie.test", "/"),
        (None, "org", "/es/x"),
    ]
    rules_df = table(
        spark,
        RULES_SCHEMA,
        [*URL_RULES, *URL_RULES, *edge_case_rules, ("block", None, None)],
    )
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(page_id, url, None) for page_id, url in enumerate(expected)],
    )
    rows = collect_sorted(filter_urls(pages_df, rules_df), "page_id")
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == [
        *expected.values()
    ]


def test_blocks_propagate_to_aliases_but_stop_at_explicit_allow(spark, no_broadcast):
    meta_refresh = "<META content='0; URL=//hop.test/1' HTTP-EQUIV=Refresh>"
    pages = [
        (
            0,
            "http://a.test/",
            "x" * 500_000 + make_canonical_link("https://b.test/#top"),
            "old",
        ),
        (1, "http://b.test/", meta_refresh, "old"),
        (2, "http://good.org/", make_canonical_link("http://bad.com/de/"), "old"),
        (3, "http://friend.test/", make_canonical_link("http://good.org/"), "old"),
        (
            4,
            "http://quoted.test/",
            f"<!-- {make_canonical_link('http://bad.com/de/')} -->",
            "old",
        ),
        (5, "http://hop.test/17", "", "old"),
        (5, "http://hop.test/17", "", "old"),
    ]
    redirect_chain = [
        (f"http://hop.test/{n}", f"http://hop.test/{n + 1}") for n in range(1, 30)
    ]
    redirects = [
        *redirect_chain,
        ("http://hop.test/30", "http://bad.com/de/"),
        (None, "http://bad.com/de/"),
    ]
    result_df = filter_urls(
        table(spark, f"{PAGES_SCHEMA}, verdict string, address int", pages),
        table(spark, RULES_SCHEMA, URL_RULES),
        table(spark, "source string, target string", redirects),
    )
    blocked = ("block", "bad.com/de/")
    allowed = ("allow", None)
    verdicts = [
        (row.verdict, row.blocked_alias) for row in collect_sorted(result_df, "page_id")
    ]
    assert verdicts == [blocked, blocked, allowed, allowed, allowed, blocked, blocked]
    assert "address" in result_df.columns
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_relative_links_are_resolved(spark):
    expected = {
        "other": "https://h.test/a/b/other",
        "../up?x=1&amp;y=2": "https://h.test/a/up?x=1&y=2",
        "./": "https://h.test/a/b/",
        "..": "https://h.test/a/",
        "/root": "https://h.test/root",
        "?page=1": "https://h.test/a/b/c?page=1",
        "//cdn.test/x": "https://cdn.test/x",
    }
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(0, "https://h.test/a/b/c?q", make_canonical_link(h)) for h in expected],
    )
    assert {row.target for row in declared_aliases(pages_df).collect()} == set(
        expected.values()
    )


def test_empty_tables(spark):
    assert (
        filter_urls(
            table(spark, PAGES_SCHEMA, []), table(spark, RULES_SCHEMA, [])
        ).collect()
        == []
    )


def test_connected_components_match_reference_implementation(spark, no_broadcast):
    rng = Random(1)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)]
    edges += [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(4000, 4200))]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    actual = connected_components(
        table(spark, "a long, b long", [*edges, (None, 1)])
    ).collect()
    assert sorted(actual) == sorted(
        (v, min(members)) for v, members in components.items() if v != min(members)
    )


def test_rules_applied_to_recorded_pages_match_reference_sql(spark, recorded):
    rows = collect_sorted(url_verdicts(spark, recorded), "page_id")
    rule_matches = [(*row[:4], row.rule and row.verdict) for row in rows]
    assert rule_matches == run_sql_sorted(recorded, "pages", "url_rules")
