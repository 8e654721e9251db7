import random
import string
from collections import Counter
from itertools import combinations, product

import pytest

from tests.llm.corpus import to_multiset, documents, make_df, prose
from touchline.llm.queries import URL_RULES
from touchline.llm.url_filter import (
    MinedRule,
    classify_urls,
    mine_rule_table,
    mine_url_rules,
)

PAGE = "page_id long, url string"
LABELLED = "url string, verdict string"


# All URLs in this file are synthetic.
def test_longest_matching_static_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.ORG/es/a?x#y": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/12": ("example.org", "/EN/12", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://com/de/\nb://c": ("com", "/de/\nb://c", "com/de/", "block"),
        "http://É.telecom/de/": ("É.telecom", "/de/", None, "allow"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        documents(spark, [(None, url) for url in cases] * 2, PAGE), URL_RULES, []
    )
    assert to_multiset(
        classified_df.select("host", "path", "rule", "verdict")
    ) == to_multiset([*cases.values()] * 2)


def reference_mined_rules(
    examples: list[tuple[str, str, list[str]]],
) -> dict[frozenset, tuple[str, float]]:
    itemsets = [
        (frozenset(subset), v)
        for _, v, tokens in examples
        for k in (1, 2, 3)
        for subset in combinations(tokens, k)
    ]
    counts = Counter(tokens for tokens, _ in itemsets)
    candidates = {
        t: (v, n / counts[t])
        for (t, v), n in Counter(itemsets).items()
        if n >= 10 and n / counts[t] >= 0.9
    }
    return {
        t: rule
        for t, rule in candidates.items()
        if not any(p < t and candidates[p][1] >= rule[1] for p in candidates)
    }


def test_mined_rules_match_brute_force_reference(spark):
    rng, examples = random.Random(0), []
    for n in range(300):
        host, words = rng.choice("abc"), rng.sample(
            ["free", "pills", "news", "shop", "wiki"], 2
        )
        verdict = (
            "block"
            if {"free", "pills"} == set(words) or (host == "c" and n % 20)
            else "allow"
        )
        tokens = [f"host:{host}", *(f"path:{word}" for word in words)]
        examples.append((f"http://{host}/{'/'.join(words)}/{n}", verdict, tokens))
    expected = reference_mined_rules(examples)

    rows = [*examples, *[examples[0]] * 200, (None, None), ("http://a/free", "unsure")]
    mined = mine_url_rules(make_df(spark, rows, LABELLED), min_confidence=0.9)
    assert {
        rule.tokens: (rule.verdict, pytest.approx(rule.confidence)) for rule in mined
    } == expected
    assert frozenset({"path:free", "path:pills"}) in expected


@pytest.mark.parametrize("long_urls", [4, 60, 120])
def test_mining_uses_all_tokens_of_long_urls(spark, long_urls):
    rng, examples = random.Random(1), []
    suffixes = [["free", "gratis", "pills"], ["free", "gratis"], ["pills"], []]
    for n in range(120):
        words = [
            *rng.sample(string.ascii_lowercase, 16 if n < long_urls else 3),
            *suffixes[n % 4],
        ]
        tokens = ["host:a", *(f"path:{word}" for word in words)]
        examples.append(
            (f"http://a/{'/'.join(words)}/{n}", "allow" if n % 4 else "block", tokens)
        )
    mined = {
        rule.tokens: rule
        for rule in mine_url_rules(
            make_df(spark, examples, LABELLED), min_confidence=0.9
        )
    }
    assert {
        tokens: (rule.verdict, rule.confidence) for tokens, rule in mined.items()
    } == reference_mined_rules(examples)
    assert [
        mined[frozenset({f"path:{synonym}", "path:pills"})].support
        for synonym in ("free", "gratis")
    ] == [0.25, 0.25]


def test_mined_rules_apply_only_when_no_static_rule_matches(spark):
    rules = [
        MinedRule(frozenset({"path:free", "query:pills"}), "block", 1.0, 0.1),
        MinedRule(frozenset({"path:free"}), "allow", 0.9, 0.2),
    ]
    urls = [
        "http://a.net/FREE?pills",
        "http://a.org/free?pills",
        "http://a.net/free/pills",
        "http://free.net/?pills",
    ]
    classified_df = classify_urls(
        documents(spark, enumerate(urls), PAGE), URL_RULES, rules, default="block"
    )
    assert sorted(
        classified_df.select("page_id", "verdict", "mined_rule").collect()
    ) == [
        (0, "block", "path:free query:pills"),
        (1, "allow", None),
        (2, "allow", "path:free"),
        (3, "block", None),
    ]


def test_long_urls_with_identical_tokens_avoid_combinatorial_explosion(spark):
    urls = [f"http://a/{prose(0, 3000).replace(' ', '/')}/{n}" for n in range(12)]
    mined = mine_url_rules(make_df(spark, [(url, "block") for url in urls], LABELLED))
    assert [len(rule.tokens) for rule in mined] == [1] * (
        1 + len(set(prose(0, 3000).split()))
    )
    assert to_multiset(
        classify_urls(documents(spark, enumerate(urls), PAGE), [], mined).select(
            "verdict"
        )
    ) == {("block",): 12}


def test_equivalent_rules_are_collapsed_without_displacing_other_rules(spark):
    words = ["".join(letters) for letters in product(string.ascii_lowercase, repeat=2)]
    left = "/".join(words[:320])
    right = "/".join(words[320:640])
    specs = [
        (f"{left}/{right}", "block", 12),
        (left, "allow", 12),
        (right, "allow", 12),
        ("pills", "block", 10),
    ]
    rows = [
        (f"http://a/{path}/{n}", verdict)
        for path, verdict, count in specs
        for n in range(count)
    ]
    assert len(mine_url_rules(make_df(spark, rows, LABELLED))) == 320 * 320 + 1
    rule_table = mine_rule_table(make_df(spark, rows, LABELLED))
    assert rule_table.rows.count() == 2
    classified_df = classify_urls(
        documents(spark, enumerate(["http://b/pills", "http://b/xp/mh/mg"]), PAGE),
        [],
        rule_table,
    )
    assert to_multiset(classified_df.select("verdict", "mined_rule")) == to_multiset(
        [("block", "path:pills"), ("block", "path:mg path:xp")]
    )


@pytest.mark.parametrize("max_rules", [0, 3])
def test_verdicts_are_unchanged_when_rules_exceed_in_memory_limit(spark, max_rules):
    rng, rows = random.Random(2), []
    for n in range(300):
        host = rng.choice("abc")
        words = rng.sample(["free/gratis", "pills", "news", "shop", "wiki"], 2)
        verdict = (
            "block"
            if {"free/gratis", "pills"} == set(words) or (host == "c" and n % 30)
            else "allow"
        )
        rows.append((f"http://{host}/{'/'.join(words)}/{n}", verdict))
    urls = [*(url for url, _ in rows), "http://d/gratis/pills", "http://d/", "", None]
    labelled_df = make_df(spark, rows, LABELLED)
    pages_df = documents(spark, [(None, url) for url in urls] * 2, PAGE)
    expected = classify_urls(pages_df, [], mine_url_rules(labelled_df)).collect()
    assert len({row.mined_rule for row in expected}) > 6
    assert to_multiset(
        classify_urls(pages_df, [], mine_rule_table(labelled_df, max_rules=max_rules))
    ) == to_multiset(expected)


def test_empty_input(spark):
    assert mine_url_rules(make_df(spark, [], LABELLED)) == []
    assert classify_urls(documents(spark, [], PAGE), URL_RULES, []).collect() == []
