"""Tests for indexed URL rule matching against a brute-force reference. All URLs are synthetic."""

import random
import re

from gameflow.llm import queries, queries_sql
from gameflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    index_rules,
    classify_urls,
    create_rules_df,
)
from tests.llm.corpus import run_corpus_sql, read_input_rows, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_tuples,
    write_parquet_file,
)

RULES_SCHEMA = "host string, path string, verdict string, priority int"
EXPECTED_VERDICTS = {
    None: ("", "", None, ALLOW),
    "example.org/es/": ("", "", None, ALLOW),
    "://": ("", "", None, ALLOW),
    "http://org/": ("org", "/", "org/", ALLOW),
    "http://example.org": ("example.org", "", None, ALLOW),
    "http://example.org?/es/": ("example.org", "", None, ALLOW),
    "HTTP://WWW.Example.ORG/es/a?b#c": (
        "www.example.org",
        "/es/a",
        "example.org/es/",
        BLOCK,
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
    "http://example.org/en/123": ("example.org", "/en/123", "example.org/en/1", BLOCK),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, ALLOW),
    "http://É\n.com/de/\n": ("É\n.com", "/de/\n", "com/de/", BLOCK),
    "http://a.net/x.com/de/://b.com/de/": (
        "a.net",
        "/x.com/de/://b.com/de/",
        None,
        ALLOW,
    ),
    "http://big-casino.net/": ("big-casino.net", "/", None, BLOCK),
    "http://big-casino.com/fr/": ("big-casino.com", "/fr/", "com/fr/", ALLOW),
    "http://sussex.net/casino": ("sussex.net", "/casino", None, ALLOW),
    f"http://{'a.' * 50_000}com/de/": ("a." * 50_000 + "com", "/de/", "com/de/", BLOCK),
}


def matches_rule(rule, host, path):
    def to_regex(pattern):
        metacharacters = {"*": ".*", "^": "(?:(?<![a-zA-Z0-9])|(?![a-zA-Z0-9]))"}
        return "".join(metacharacters.get(char, re.escape(char)) for char in pattern)

    domains = [host, *[host[dot.end() :] for dot in re.finditer(r"\.", host)]]
    host_matches = any(
        re.fullmatch(to_regex(rule.host.lower() or "*"), domain) for domain in domains
    )
    return host_matches and re.match(to_regex(rule.path), path)


def test_site_rules_take_precedence_over_host_keywords(spark, data_root, tmp_path):
    pages = [(-1 - i, url) for i, url in enumerate(EXPECTED_VERDICTS)]
    pages += [
        (page["page_id"], page["url"])
        for page in read_input_rows(data_root, "sf0.1", "pages")
    ]
    write_parquet_file(tmp_path / "pages.parquet", pages, "page_id bigint, url string")

    classified_df = queries.classify_page_urls(spark, str(tmp_path))

    assert_same_rows(
        classified_df.filter("page_id < 0").drop("page_id"),
        list(EXPECTED_VERDICTS.values()),
    )
    assert_same_rows(classified_df, run_corpus_sql(queries_sql.URL_VERDICTS, tmp_path))
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_physical_plan(classified_df)
    )


def test_indexed_lookup_matches_brute_force(spark, small_slices, no_broadcasts):
    rng = random.Random(0)

    def random_text(fragments, count_limit):
        return "".join(rng.choices(fragments, k=rng.randrange(count_limit)))

    literals = ["a", "b", "ab", "B", "1", ".", ".", "-", "(", "\\", "$"]
    pattern_parts = [*literals, "*", "^"]
    rules = [
        Rule(
            random_text(pattern_parts, 5),
            rng.choice(["", f"/{random_text([*pattern_parts, '/'], 4)}"]),
            verdict,
            priority,
        )
        for verdict in (ALLOW, BLOCK)
        for priority in [0] * 150 + [1, -1]
    ]
    rules = [rule for rule in rules if len(rule.host + rule.path) > 1]
    urls = [
        (random_text(literals, 7), f"/{random_text([*literals, '/'], 6)}")
        for _ in range(600)
    ]
    urls += urls[:1] * 300

    pages_df = make_df(
        spark, [(f"x://{host}{path}",) for host, path in urls], "url string"
    )
    classified_df = classify_urls(
        pages_df, make_df(spark, rules, RULES_SCHEMA), default="unknown"
    )

    def classify_brute_force(host, path):
        matches = [
            (rule, rule.host.lower() + rule.path)
            for rule in rules
            if matches_rule(rule, host, path)
        ]
        candidates = [
            (rule.priority, len(name), rule.verdict, name) for rule, name in matches
        ]
        return host, path, *max(candidates, default=(0, 0, "unknown", None))[2:]

    expected_by_url = {
        url: classify_brute_force(url[0].lower(), url[1]) for url in set(urls)
    }
    assert len({rule for *_, rule in expected_by_url.values()}) > 40
    assert_same_rows(
        classified_df.select("host", "path", "verdict", "rule"),
        [expected_by_url[url] for url in urls],
    )


def test_indexes_rule_by_rarest_complete_token(spark):
    tokens_df = make_df(
        spark,
        [(token,) for token in "org org org shop shop /en".split()],
        "token string",
    )
    rules = [
        ("shop.org", "/"),
        ("shop.org", "/en/new"),
        ("rare*.org", ""),
        ("*a*", "/b"),
    ]

    index_df = index_rules(
        create_rules_df(spark, [Rule(*rule, BLOCK) for rule in rules]), tokens_df
    )

    expected_tokens = {
        "shop.org/": "shop",
        "shop.org/en/new": "/en",
        "rare*.org": "org",
        "*a*/b": "",
    }
    assert dict(collect_tuples(index_df.select("rule", "token"))) == expected_tokens


def test_handles_null_rule_fields_conflicting_columns_and_empty_input(spark):
    urls_df = make_df(spark, [("http://a.org/x",)] * 2, "url string")
    pages_df = with_conflicting_columns(urls_df, "host", "token", "Verdict", "best")
    rules_df = make_df(
        spark,
        [(None, None, BLOCK, None)] * 2 + [("a.org", "/x", None, 9)],
        RULES_SCHEMA,
    )

    classified_df = classify_urls(pages_df, rules_df).select(
        "host", "rule", "verdict", "token"
    )

    assert_same_rows(classified_df, [("a.org", "", BLOCK, "token")] * 2)
    assert_same_rows(
        classify_urls(pages_df, create_rules_df(spark, [])).select("verdict"),
        [(ALLOW,)] * 2,
    )
    assert classify_urls(pages_df.limit(0), rules_df).count() == 0
