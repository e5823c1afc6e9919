"""Test URL rule precedence and syntax, and check the rule index against brute-force matching."""

import random
import re

import pytest

from panelkit.llm.url_filter import (
    find_candidate_rules,
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from tests.builders import table, collect_sorted
from tests.llm.corpus import assert_extra_columns_preserved, documents

# All URLs in this module are synthetic.
PAGE_SCHEMA = "page_id long, url string"


def build_pattern_rules(spark, rows):
    return compile_pattern_rules(table(spark, "pattern string, verdict string", rows))


def test_rule_precedence_syntax_and_edge_case_urls(spark):
    sites = [
        ("Shop.test", "/a", "block"),
        ("shop.test", "/a/b*", "allow"),
        ("tie.test", None, "allow"),
    ]
    sites += [("tie.test", "", "block"), (None, "/", "block")]
    patterns = [
        ("^casino^", "block"),
        ("||help^*casino", "allow"),
        (".exe|", "block"),
        (None, "block"),
    ]
    rules = compile_site_rules(
        table(spark, "host string, path string, verdict string", sites * 2)
    )
    expected = {
        "https://WWW.Shop.TEST/about?x#y": (
            "www.shop.test",
            "/about",
            "shop.test/a",
            "block",
        ),
        "https://shop.test/About": ("shop.test", "/About", None, "allow"),
        "https://myshop.test/a": ("myshop.test", "/a", None, "allow"),
        "https://x.test/shop.test/a": ("x.test", "/shop.test/a", None, "allow"),
        "https://shop.test/a/b*/casino": (
            "shop.test",
            "/a/b*/casino",
            "shop.test/a/b*",
            "allow",
        ),
        "https://shop.test/a/bc": ("shop.test", "/a/bc", "shop.test/a", "block"),
        "a://tie.test?u=b://c/d": ("tie.test", "", "tie.test", "block"),
        "a://tie.tester/": ("tie.tester", "/", None, "allow"),
        "http://É.test/?q=CASINO": ("É.test", "/", "^casino^", "block"),
        "http://x.test/casinos#casino": ("x.test", "/casinos", None, "allow"),
        "http://a.help.test/casino": (
            "a.help.test",
            "/casino",
            "||help^*casino",
            "allow",
        ),
        "http://x.test/a.exe\n": ("x.test", "/a.exe\n", None, "allow"),
        "http://x.test"
        + "/long" * 50_000
        + ".exe": ("x.test", "/long" * 50_000 + ".exe", ".exe|", "block"),
        "shop.test/a": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = documents(spark, [(None, url) for url in expected] * 2, PAGE_SCHEMA)
    actual = apply_url_rules(
        pages, rules.union(build_pattern_rules(spark, patterns))
    ).collect()
    assert len(actual) == 2 * len(expected)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in actual
    } == expected
    assert_extra_columns_preserved(actual)


def test_rule_index_matches_brute_force_without_broadcast(spark, nothing_fits):
    rng = random.Random(0)

    def generate_url_part(special_chars, max_tokens):
        return "".join(
            rng.choices(
                ["ad", "ads", "Img", "x1", *special_chars], k=rng.randint(3, max_tokens)
            )
        )

    def matches(pattern, address):
        body = re.escape(pattern.removeprefix("||").removesuffix("|"))
        body = body.replace(r"\*", ".*").replace(r"\^", "(?:[^a-z0-9]|^|$)")
        start = r"^([^/?]*\.)?" * pattern.startswith("||")
        end = "$" * pattern.endswith("|")
        return re.search(start + body + end, address, re.IGNORECASE)

    addresses = {
        f"{generate_url_part('..-', 5)}/{generate_url_part('//.?', 8)}"
        for _ in range(300)
    }
    patterns = {
        rng.choice(["", "||"]) + generate_url_part("./*^^", 5) + rng.choice(["", "|"])
        for _ in range(150)
    }
    rules = build_pattern_rules(spark, [(pattern, "block") for pattern in patterns])
    candidates = find_candidate_rules(
        table(spark, "address string", [(a,) for a in addresses]), rules
    )
    actual = collect_sorted(
        candidates.filter("regexp_like(address, rule.regex)"), "address", "rule.name"
    )
    assert actual == sorted(
        (a, pattern) for a in addresses for pattern in patterns if matches(pattern, a)
    )
    assert len({pattern for _, pattern in actual}) > 15


def test_rule_is_a_candidate_only_for_urls_with_its_rarest_token(spark):
    addresses = [(f"www.news.test/story/{n}",) for n in range(200)] + [
        ("ads.news.test/story/1",)
    ]
    rules = build_pattern_rules(
        spark,
        [
            (pattern, "block")
            for pattern in ("||ads.news.test/story/", "/story/7|", "^absent^")
        ],
    )
    candidates = find_candidate_rules(table(spark, "address string", addresses), rules)
    assert collect_sorted(candidates, "address", "rule.name") == [
        ("ads.news.test/story/1", "||ads.news.test/story/"),
        ("www.news.test/story/7", "/story/7|"),
    ]


def test_empty_tables_and_unknown_verdicts(spark):
    pages = table(spark, PAGE_SCHEMA, [(1, "http://x.test/")])
    assert collect_sorted(
        apply_url_rules(pages, build_pattern_rules(spark, []), default="block"),
        "verdict",
    ) == [("block",)]
    assert (
        apply_url_rules(
            pages.limit(0), build_pattern_rules(spark, [("x", "block")])
        ).collect()
        == []
    )
    with pytest.raises(Exception, match="Neither allowed nor blocked: x"):
        build_pattern_rules(spark, [("x", "deny")]).collect()
