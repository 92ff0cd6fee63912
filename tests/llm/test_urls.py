"""Tests for URL classification. All pages and URLs are synthetic."""

import numpy as np
import pytest

from halfstar.llm import queries, queries_sql, urls
from tests.llm.corpus import FORCE_SHUFFLE_SETTINGS, run_sql, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows, settings


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def make_blocklist(spark, *sites):
    return spark.createDataFrame(
        [(site, "block") for site in sites], "site string, verdict string"
    )


def solve_pagerank(adjacency, seed_weights, damping):
    transitions = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
    return np.linalg.solve(
        np.eye(len(adjacency)) - damping * transitions.T, (1 - damping) * seed_weights
    )


def test_verdicts_match_sql_rules_and_exact_pagerank(spark, medium):
    expected = run_sql(medium, "pages", queries_sql.URL_RULE_MATCHES_CTE).to_pandas()
    sites = sorted(
        {h.split(".", k)[-1] for h in expected.host for k in range(h.count("."))}
    )
    is_child = np.array(
        [[child.partition(".")[2] == parent for parent in sites] for child in sites]
    )
    for name, verdict in (("trust", "allow"), ("distrust", "block")):
        verdict_rates = (expected.verdict == verdict).groupby(expected.host).mean()
        scores = solve_pagerank(
            is_child | is_child.T,
            verdict_rates.reindex(sites, fill_value=0),
            urls.DAMPING,
        )
        expected[name] = expected.host.map(dict(zip(sites, scores)))
    is_distrusted = expected.distrust - expected.trust > urls.MIN_DISTRUST
    expected["verdict"] = expected.verdict.fillna(
        is_distrusted.map(["allow", "block"].__getitem__)
    )
    assert set(expected.verdict[expected.rule.isna()]) == {"allow", "block"}
    assert_same_rows(queries.url_verdicts(spark, medium), expected, tolerance=2e-5)


def test_domain_links_exclude_top_level_domains(spark):
    sites = [
        "a.b.c.test",
        "c.test",
        "test",
        "10.0.0.1",
        "a..test",
        "x." * 5000 + "test",
        None,
    ]
    parent_links = [("a.b.c.test", "b.c.test"), ("b.c.test", "c.test")]
    actual = collect_sorted_rows(urls.build_domain_links(make_blocklist(spark, *sites)))
    assert actual == sorted(parent_links + [pair[::-1] for pair in parent_links])


def test_blocks_siblings_in_small_domains_and_ignores_hostname_keywords(spark):
    hosts = ["adult-education.college.test", "casino.test", "new.farm.test"]
    hosts += [f"user{k}.blogs.test" for k in range(100)]
    pages_df = pages(
        spark, [(k, f"http://{host}/", None) for k, host in enumerate(hosts)]
    )
    classified_df = urls.classify_urls(
        pages_df, seeds=make_blocklist(spark, "old.farm.test", "user0.blogs.test")
    )
    blocked = collect_sorted_rows(classified_df.where("verdict = 'block'"), "host")
    assert blocked == [("new.farm.test",), ("user0.blogs.test",)]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        None: ("", "", None, None),
        "example.org/es/": ("", "", None, None),
        "x://A.Example.ORG/es/1?q=/#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/en/1": ("badexample.org", "/en/1", "org/", "allow"),
        "http://example.org?u=http://a.com/de/": ("example.org", "", None, None),
        "http://É.com:80/de/\n": ("É.com:80", "/de/\n", None, None),
        "://com/fr/#x": ("com", "/fr/", "com/fr/", "allow"),
        "http://abc.com/fr/": ("abc.com", "/fr/", "abc.com/", "block"),
        "http://ab.com/fr/": ("ab.com", "/fr/", "ab.com/", "block"),
    }
    rules = [
        urls.UrlRule("block", "abc.com"),
        urls.UrlRule("block", "ab.com"),
        *queries.URL_RULES,
    ]
    actual = urls.apply_rules(
        pages(spark, [(*id_and_url, None) for id_and_url in enumerate(expected)]), rules
    )
    assert [row[1:] for row in collect_sorted_rows(actual)] == list(expected.values())


def test_extracts_links_only_from_anchors_to_other_hosts(spark):
    html = f"""<A class="x" HREF = 'HTTPS://B.test:8080/p'> <a href=//u@c.test./> <a href="/own">
        <a href="http://a.test/"> <a href="http://b.test"> <a data-href="http://d.test">
        <!-- <a href="http://e.test"> --> <script>'<a href="http://f.test">'</script>
        <img src="http://g.test/x"> {"<p>filler" * 100_000} <a href="http://last.test">"""
    actual = urls.extract_host_links(
        pages(spark, [(1, "http://a.test/", html), (2, None, html)])
    )
    assert collect_sorted_rows(actual) == [
        ("a.test", host) for host in ("b.test", "c.test", "last.test")
    ]


def test_partitioned_scores_with_split_hub_match_exact_pagerank(spark):
    adjacency = np.random.default_rng(0).random((25, 25)) < 0.08
    adjacency[:20, 3], adjacency[np.diag_indices(25)] = True, False
    links_df = spark.createDataFrame(
        np.argwhere(adjacency).astype(str).tolist(), ["source", "target"]
    )
    seeds = [("0", "allow"), ("0", "allow"), ("1", "allow"), ("3", "block")]
    seeds = spark.createDataFrame(seeds, ["site", "verdict"])
    actual = urls.propagate_trust(
        links_df, seeds, damping=0.4, arcs_per_part=30
    ).toPandas()
    actual = (
        actual.astype({"site": int}).set_index("site").reindex(range(25), fill_value=0)
    )
    for name, graph, seed_ids in (
        ("trust", adjacency, [0, 1]),
        ("distrust", adjacency.T, [3]),
    ):
        expected = solve_pagerank(graph, np.isin(range(25), seed_ids), 0.4)
        assert actual[name].tolist() == pytest.approx(expected, abs=1e-3)


def test_linking_to_a_blocked_host_blocks_unless_trust_outweighs_it(spark):
    def make_page(page_id, host, *targets):
        return (
            page_id,
            f"http://{host}/",
            "".join(f'<a href="//{target}">' for target in targets),
        )

    rows = [
        make_page(1, "good.org", "vouched.test"),
        make_page(2, "vouched.test", "casino.test"),
        make_page(3, "feeder.test", "casino.test"),
        make_page(4, "casino.test", "victim.test"),
        make_page(5, "victim.test"),
        *[(None, None, None)] * 2,
    ]
    pages_df = with_conflicting_columns(pages(spark, rows), "host site verdict trust")
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        classified_df = urls.classify_urls(
            pages_df, queries.URL_RULES, make_blocklist(spark, "casino.test")
        )
        actual = collect_sorted_rows(classified_df, "page_id", "verdict")
    assert actual == [
        (k, "block" if k in (3, 4) else "allow") for k in (None, None, 1, 2, 3, 4, 5)
    ]
    assert urls.classify_urls(pages_df.limit(0)).count() == 0


def test_unrelated_seeds_do_not_change_a_verdict(spark):
    chain = ["casino.test", "a.test", "b.test", "c.test"]
    rows = [
        (k, f"http://{chain[k]}/", f'<a href="//{chain[k - 1]}">') for k in (1, 2, 3)
    ]
    rows += [(0, "http://casino.test/", None)]
    rows += [(10 + k, f"http://poker.{k}.test/", None) for k in range(1000)]
    seeds = make_blocklist(
        spark, "casino.test", *(f"poker.{k}.test" for k in range(1000))
    )
    classified_df = urls.classify_urls(pages(spark, rows), seeds=seeds).where(
        "page_id < 10"
    )
    expected = [(k, "block", pytest.approx(0.15 * 0.85**k)) for k in range(4)]
    assert (
        collect_sorted_rows(classified_df, "page_id", "verdict", "distrust") == expected
    )
