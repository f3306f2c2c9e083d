import re

import numpy as np
import pytest

from millrace.llm import plans, url_filter
from millrace.llm.url_filter import ALLOW, BLOCK, Rule
from tests.llm.corpus import to_multiset, frame, generate_text, stored

PAGES_SCHEMA = "page_id long, url string, html string"


def naive_match_rule(url):
    without_scheme = url.partition("://")[2] if url else ""
    host = re.split("[/?#]", without_scheme)[0]
    path = re.split("[?#]", without_scheme[len(host) :])[0]
    host = host.encode().lower().decode()
    host_rules = [
        rule
        for rule in plans.URL_RULES
        if host == rule.host or host.endswith(f".{rule.host}")
    ]
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return host, path, rule and rule.host + rule.path, rule and rule.verdict


def assert_verdicts_match_rules(rows, pages):
    actual = (
        (row.page_id, row.host, row.path, row.rule, row.rule and row.verdict)
        for row in rows
    )
    assert to_multiset(actual) == to_multiset(
        (page_id, *naive_match_rule(url)) for page_id, url, *_ in pages
    )
    for row in rows:
        assert row.rule or row.verdict == (
            BLOCK if row.distrust > max(0.05, 2 * row.trust) else ALLOW
        )


def page_rank(edges, seeds, n_nodes):
    """Solve personalized PageRank exactly, with dangling nodes teleporting to the seeds."""
    restart = np.isin(range(n_nodes), seeds) / len(seeds)
    transitions = np.zeros((n_nodes, n_nodes))
    for source, target in edges:
        transitions[source, target] = source != target
    transitions = np.array(
        [row / row.sum() if row.any() else restart for row in transitions]
    )
    return np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transitions.T, 0.15 * restart
    ) * len(seeds)


def test_report_applies_longest_matching_rule(spark, data_dir):
    rows = plans.url_verdicts(spark, data_dir).collect()
    assert_verdicts_match_rules(rows, stored(data_dir, "pages", "page_id", "url"))
    non_seed_rows = [row for row in rows if row.host.endswith(".com")]
    assert any(row.trust for row in non_seed_rows) and any(
        row.distrust for row in non_seed_rows
    )


def test_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://NET/",
        "http://a.net",
        "http://internet/",
        "HTTP://WWW.Example.NET/en/Page?x=/de/#top",
        "http://example.net/EN/",
        "http://notexample.net/en/",
        "http://example.com?next=http://a.org/fr/",
        "http://example.com#/de/",
        "http://ÉCOLE.org/fr/\nline",
        "http://example.com:80/de/",
        "http://example.com/de/" + "x" * 100_000,
    ]
    pages = [
        *((n, url, "<a " * 20_000 if n % 2 else None) for n, url in enumerate(urls)),
        *[(None, urls[4], "")] * 2,
    ]
    assert_verdicts_match_rules(
        url_filter.filter_urls(
            frame(spark, pages, PAGES_SCHEMA), plans.URL_RULES
        ).collect(),
        pages,
    )


def test_trust_propagates_forward_and_distrust_backward(spark):
    edges = np.random.default_rng(0).integers(0, 30, (70, 2)).tolist()
    host_edges = [(f"h{source}", f"h{target}") for source, target in edges]
    links_df = spark.createDataFrame(
        [*host_edges, *host_edges[:9], ("h1", None), ("", "h1")],
        "host string, target string",
    )
    seeds_df = spark.createDataFrame(
        [("h0", ALLOW), ("h1", ALLOW), ("h2", BLOCK)], "host string, verdict string"
    )
    actual = np.zeros((30, 2))
    for host, *scores in url_filter.propagate_trust(links_df, seeds_df).collect():
        actual[int(host[1:])] = scores
    assert actual[:, 0] == pytest.approx(page_rank(edges, [0, 1], 30), abs=2e-3)
    assert actual[:, 1] == pytest.approx(
        page_rank([edge[::-1] for edge in edges], [2], 30), abs=2e-3
    )


def test_propagation_iterates_until_convergence(spark):
    ring = [(n, (n + 1) % 30) for n in range(30)]
    links_df = spark.createDataFrame(
        [(f"h{source}", f"h{target}") for source, target in ring], ["host", "target"]
    )
    scores_df = url_filter.propagate_trust(
        links_df, spark.createDataFrame([("h0", ALLOW)], ["host", "verdict"])
    )
    trust = dict(scores_df.select("host", "trust").collect())
    assert (
        np.abs([trust[f"h{n}"] for n in range(30)] - page_rank(ring, [0], 30)).sum()
        <= 2e-3
    )


def test_rejects_non_convergent_damping_factor(spark):
    links_df = spark.createDataFrame([], "host string, target string")
    with pytest.raises(ValueError, match="damping"):
        url_filter.propagate_trust(
            links_df,
            spark.createDataFrame([], "host string, verdict string"),
            damping=1,
        )


def test_hosts_without_a_rule_are_classified_by_graph_neighbours(spark):
    # Synthetic sites used only in this test.
    article = f"<article>{generate_text(80, 0)}</article>"
    sites = {
        "spam.test": f'<a href="https://victim.test/">{article}',
        "library.test": '<a class="x" href="https://NEWS.test/today">',
        "news.test": "<a href='//spam.test'>",
        "farm.test": "<A HREF=http://spam.test/win>",
        "doorway.test": '<a href="http://farm.test">',
        "scraper.test": article,
        "victim.test": '<a href="/spam.test"> http://spam.test <img src="http://spam.test/pixel">',
    }
    pages_df = frame(
        spark,
        [(n, f"http://{host}/", html) for n, (host, html) in enumerate(sites.items())],
        PAGES_SCHEMA,
    )
    trusted_seeds_df = spark.createDataFrame(
        [("library.test", ALLOW)], "host string, verdict string"
    )
    result_df = url_filter.filter_urls(
        pages_df, [Rule(BLOCK, "spam.test")], more_seeds=trusted_seeds_df
    )
    blocked_hosts = {row.host for row in result_df.collect() if row.verdict == BLOCK}
    assert blocked_hosts == {"spam.test", "farm.test", "doorway.test", "scraper.test"}


def test_empty_pages_and_rules(spark):
    assert url_filter.filter_urls(frame(spark, [], PAGES_SCHEMA), []).collect() == []
