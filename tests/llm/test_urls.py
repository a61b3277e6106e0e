"""Test URL rule matching, and score propagation against closed-form PageRank, on fictional hosts."""

import re
from urllib.parse import urlsplit

import numpy as np
import pytest

from bounceback.llm import queries
from bounceback.llm.urls import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    UrlRule,
    build_host_edges,
    classify_urls,
)
from bounceback.sources.tables import create_small_df
from tests.llm.samples import to_sorted_tuples, table
from tests.support import index_by_key, read_pandas_table

SEED_SCHEMA = {"host": "string", "verdict": "string"}


def make_pages_df(spark, rows):
    return table(spark, rows, page_id="bigint", url="string", html="string")


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "s://WWW.Example.com/en/a?/es/": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        "ftp://a.b.example.com/en/#x": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "://net/fr/http://x\n/": ("net", "/fr/http://x\n/", "net/fr/", BLOCK),
        "http://É.com?/en/": ("É.com", "", None, ALLOW),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, ALLOW),
        "http://best-casino.org/": ("best-casino.org", "/", None, BLOCK),
        "http://casino.com/": ("casino.com", "/", "com/", ALLOW),
        "http://roads.org/": ("roads.org", "/", None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(expected)]
    result_df = classify_urls(
        make_pages_df(spark, [*rows, rows[0], (None, None, "")]), queries.URL_RULES
    )
    expected_rows = [
        (page_id, *fields) for page_id, fields in enumerate(expected.values())
    ]
    expected_rows += [expected_rows[0], (None, *expected[None])]
    assert to_sorted_tuples(result_df.drop("trust", "distrust")) == to_sorted_tuples(
        expected_rows
    )


def test_falls_back_to_link_graph_when_no_rule_matches(spark):
    links = {
        "trusted.org": ["friend.org", "careless.org"],
        "friend.org": [],
        "careless.org": ["poker.org"],
        **{f"tout{i}.org": ["poker.org"] for i in range(3)},
        "backer.org": ["tout0.org"],
        "poker.org": ["victim.org"],
        "victim.org": [],
    }
    rows = [
        (
            page_id,
            f"http://{host}/",
            "".join(f'<a href="https://{target}/x">' for target in targets),
        )
        for page_id, (host, targets) in enumerate(links.items())
    ]
    verdicts = index_by_key(
        classify_urls(make_pages_df(spark, rows), [UrlRule(ALLOW, "trusted.org", "")]),
        "host",
        "verdict",
    )
    blocked = {"poker.org", "tout0.org", "tout1.org", "tout2.org", "backer.org"}
    assert verdicts == {host: BLOCK if host in blocked else ALLOW for host in links}


def test_scores_match_personalised_pagerank_in_both_directions(spark):
    adjacency = np.random.default_rng(3).random((25, 25)) < 0.08
    adjacency[:, 0] = True
    np.fill_diagonal(adjacency, False)
    edges_df = create_small_df(
        spark,
        np.argwhere(adjacency).astype(str),
        {"source": "string", "target": "string"},
    )
    seeds = [
        ("1", ALLOW),
        ("2", ALLOW),
        ("3", BLOCK),
        ("3", ALLOW),
        ("4", None),
        (None, BLOCK),
    ]
    config = PropagationConfig(damping=0.3, tolerance=1e-5)
    result = config.judge_hosts(edges_df, create_small_df(spark, seeds, SEED_SCHEMA))
    result = index_by_key(result, "host", "trust", "distrust")

    def solve_pagerank(links, seed_nodes):
        transitions = links / np.maximum(links.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(25) - 0.3 * transitions.T, np.isin(range(25), seed_nodes)
        )

    expected = np.column_stack(
        [solve_pagerank(adjacency, [1, 2]), solve_pagerank(adjacency.T, [3])]
    )
    scores = np.array([result.get(str(host), (0, 0)) for host in range(25)])
    assert scores == pytest.approx(expected, abs=1e-4)


def test_small_distrust_scores_accumulate_after_fan_out(spark):
    intermediate_hosts = [f"tout{i}" for i in range(1000)]
    links = [(host, "seed") for host in intermediate_hosts] + [
        ("backer", host) for host in intermediate_hosts
    ]
    edges_df = create_small_df(spark, links, {"source": "string", "target": "string"})
    result = PropagationConfig().judge_hosts(
        edges_df, create_small_df(spark, [("seed", BLOCK)], SEED_SCHEMA)
    )
    result = index_by_key(result, "host", "distrust", "verdict")
    assert result.get("backer") == (pytest.approx(0.85**2), BLOCK)


def test_distrust_propagates_along_long_chain_until_convergence(spark):
    seeds = [(f"seed{i}", BLOCK) for i in range(20)]
    links = [("1", seed) for seed, _ in seeds] + [
        (str(i + 1), str(i)) for i in range(1, 31)
    ]
    edges_df = create_small_df(spark, links, {"source": "string", "target": "string"})
    result = PropagationConfig().judge_hosts(
        edges_df, create_small_df(spark, seeds, SEED_SCHEMA)
    )
    result = index_by_key(result, "host", "distrust", "verdict")
    assert result.get("31") == (pytest.approx(20 * 0.85**31), BLOCK)


def test_extracts_edges_from_full_pages_without_python_udfs(spark, capsys):
    html = "<p>filler <a name=x>" * 200_000
    html += """<A class="x" HREF = 'HTTP://B.org?x'><a href=//c.org><a href="/local">"""
    html += '<a href="http://a.org/self"><a data-href="http://no.org">http://no.org'
    edges_df = build_host_edges(
        make_pages_df(spark, [(1, "http://a.org/", html), (2, None, html)] * 2)
    )
    assert to_sorted_tuples(edges_df) == [("a.org", "b.org"), ("a.org", "c.org")]
    edges_df.explain()
    assert not re.search("Python|Arrow|Pandas|Cartesian", capsys.readouterr().out)


def test_classifies_every_sample_page(spark, corpus_dir):
    result = index_by_key(
        queries.url_verdicts(spark, corpus_dir),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    pages = read_pandas_table(corpus_dir, "pages")
    assert len(result) == len(pages)
    for page_id, url in zip(pages["page_id"], map(urlsplit, pages["url"]), strict=True):
        matches = [
            (host + path, verdict)
            for verdict, host, path in queries.URL_RULES
            if f".{url.hostname}".endswith(f".{host}") and url.path.startswith(path)
        ]
        longest_match = max(
            matches, key=lambda match: len(match[0]), default=(None, result[page_id][3])
        )
        assert result[page_id] == (url.hostname, url.path, *longest_match)
    assert {verdict for _, _, rule, verdict in result.values() if rule is None} == {
        ALLOW,
        BLOCK,
    }


def test_handles_explicit_seeds_tied_rules_and_empty_input(spark):
    pages_df = make_pages_df(
        spark, [(1, "http://a.org/x", ""), (2, "http://b.org/", "")]
    )
    rules = [UrlRule(ALLOW, "a.org", "/"), UrlRule(BLOCK, "a.org", "/")]
    result_df = classify_urls(
        pages_df, rules, create_small_df(spark, [("b.org", BLOCK)], SEED_SCHEMA)
    )
    assert index_by_key(result_df, "page_id", "verdict") == {1: BLOCK, 2: BLOCK}
    assert classify_urls(make_pages_df(spark, []), []).collect() == []
