"""Tests for URL filtering and rule mining. All URLs in this file are synthetic."""

import itertools
import random
import re
from collections import Counter

import pytest

from hoopstar.llm import queries
from hoopstar.llm.url_filter import apply_listed_rules, filter_urls, mine_rules
from tests.support.compare import assert_rows

LABELLED_SCHEMA = "url string, verdict string"
URL_LIST_CASES = {
    "https://WWW.Example.NET/en/a?b#c": (
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "x://net/": ("net", "/", "net/", "block"),
    "http://example.net?next=http://a.net/": ("example.net", "", None, None),
    "http://example.net:80/": ("example.net:80", "/", None, None),
    "http://É.org/fr/\nmore#/": ("É.org", "/fr/\nmore", "org/fr/", "allow"),
    "example.net/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


@pytest.fixture(scope="module")
def mined(table):
    """Mine rules from URLs where ``free`` and ``bets`` are blocked only in combination."""
    hosts = {"free-bets": "block", "free-books": "allow", "history-of-bets": "allow"}
    rows = [
        (f"http://{host}.test/{n}", hosts[host]) for host in hosts for n in range(10)
    ]
    return mine_rules(
        table(LABELLED_SCHEMA, *rows, *rows[:5], (None, "block"), ("http://a/", None))
    )


def test_longest_matching_listed_rule_takes_precedence(table):
    result = apply_listed_rules(
        table("url string", *zip(URL_LIST_CASES)), queries.URL_RULES
    )
    assert_rows(result, [(url, *expected) for url, expected in URL_LIST_CASES.items()])


def test_mines_only_minimal_high_confidence_rules(mined):
    block_rules = mined.filter("verdict = 'block'")
    assert_rows(block_rules, [(["host:bets", "host:free"], "block", 1.0, 1 / 3)])


def test_mined_rules_classify_unseen_urls_unless_listed_rule_matches(table, mined):
    expected = [
        ("http://bets.free.invalid/", "block", "host:bets host:free"),
        ("http://bets.free.invalid/", "block", "host:bets host:free"),
        ("http://" + "a-" * 20_000 + "free.bets/", "block", "host:bets host:free"),
        ("http://free-bets-books.invalid/", "allow", "host:books"),
        ("http://free.invalid/bets", "allow", None),
        ("http://free-bets.org/fr/", "allow", None),
        ("", "allow", None),
        (None, "allow", None),
    ]
    schema = "url string, token int, VERDICT int, mined_rule int"
    pages = table(schema, *[(row[0], 1, 2, 3) for row in expected])
    result = filter_urls(pages, queries.URL_RULES, mined)
    assert_rows(
        result.select("url", "verdict", "mined_rule", "token"),
        [(*r, 1) for r in expected],
    )


def test_rule_count_is_bounded_for_frequent_urls_with_many_tokens(table):
    path = "/".join(map("".join, itertools.product("abcdefgh", repeat=2)))
    rules = mine_rules(
        table(LABELLED_SCHEMA, *[(f"http://a/{path}/{n}", "block") for n in range(5)])
    )
    assert rules.count() == 65


def mine_rules_brute_force(
    rows: list[tuple[list[str], str]], min_support: float, min_confidence: float
) -> list[tuple]:
    """Mine association rules of up to four tokens by counting every itemset in every row."""
    itemset_counts = Counter(
        (tokens, verdict)
        for basket, verdict in rows
        for size in range(1, 5)
        for tokens in itertools.combinations(sorted(basket), size)
    )

    def confidence(tokens: tuple[str, ...], verdict: str) -> float:
        return itemset_counts[tokens, verdict] / max(
            1, itemset_counts[tokens, "allow"] + itemset_counts[tokens, "block"]
        )

    return [
        (list(tokens), verdict, confidence(tokens, verdict), count / len(rows))
        for (tokens, verdict), count in itemset_counts.items()
        if count >= min_support * len(rows)
        and confidence(tokens, verdict) >= min_confidence
        if all(
            confidence(subset, verdict) < confidence(tokens, verdict)
            for subset in itertools.combinations(tokens, len(tokens) - 1)
        )
    ]


@pytest.mark.parametrize("basket_tokens", [4, 10])
def test_rules_match_brute_force_regardless_of_basket_size_limit(table, basket_tokens):
    rng, urls, rows = random.Random(0), [], []
    for host_id in range(300):
        words = rng.sample("abcdefghi", rng.randint(0, 9))
        blocked = ({"a", "e", "i"} <= {*words}) != (rng.random() < 0.05)
        verdict = "block" if blocked else "allow"
        for _ in range(rng.randint(0, 6)):
            words.insert(
                rng.randint(0, len(words)),
                "".join(rng.choices("klmnopqrstuvwxyz", k=8)),
            )
        urls.append((f"http://{host_id}/{'/'.join(words)}", verdict))
        rows.append(([f"path:{word}" for word in words], verdict))
    expected = mine_rules_brute_force(rows, 0.05, 0.5)
    assert {len(tokens) for tokens, *_ in expected} == {1, 2, 3, 4}
    result = mine_rules(
        table(LABELLED_SCHEMA, *urls), 0.05, 0.5, basket_tokens=basket_tokens
    )
    assert_rows(result, expected)


def test_handles_empty_labels_and_pages(table):
    empty_rules = mine_rules(table(LABELLED_SCHEMA))
    assert (
        filter_urls(table("url string", ("http://a/",)), [], empty_rules)
        .first()
        .verdict
        == "allow"
    )
    assert filter_urls(table("url string"), queries.URL_RULES, empty_rules).count() == 0


def test_url_verdicts_query_applies_listed_rules(spark, medium_dir, stored):
    rows_by_page_id = {
        row.page_id: row for row in queries.url_verdicts(spark, medium_dir).collect()
    }
    pages = stored("pages", "page_id", "url")
    assert len(rows_by_page_id) == len(pages)
    for page_id, url in pages:
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        }
        rule, row = max(matching_rules, key=len, default=None), rows_by_page_id[page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict in ([matching_rules[rule]] if rule else ["allow", "block"])
