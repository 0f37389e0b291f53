"""Tests for URL rules and their propagation to aliases. All URLs are synthetic."""

import random
import re

import pyarrow.parquet as pq

from claimflow.llm import urls
from claimflow.llm.blocking.aliases import extract_html_aliases
from claimflow.llm.blocking.rules import RULE_SCHEMA
from claimflow.llm.blocking.verdicts import apply_url_rules
from claimflow.llm.queries import URL_RULES, url_verdicts
from claimflow.operators.frames import create_literal_df
from tests.llm.samples import collect_sorted_tuples, with_clashing_columns

ALIAS_SCHEMA = {"source": "string", "target": "string"}


def judged(spark, input_urls, aliases=(), rules=URL_RULES):
    urls_df = create_literal_df(
        spark, [(url,) for url in input_urls], {"url": "string"}
    )
    urls_df = with_clashing_columns(urls_df, "host", "Verdict", "page", "fit", "source")
    return apply_url_rules(
        urls_df,
        create_literal_df(spark, rules, RULE_SCHEMA),
        create_literal_df(spark, aliases, ALIAS_SCHEMA),
    )


def match_rules_brute_force(url: str | None, rules) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), action == "allow", domain + prefix, action)
        for action, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, True, None, "allow"))[2:]


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("a.net/", "", "", None, "allow"),
        (
            "http://A.Example.NET/en/x?q=/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.com/De/", "example.com", "/De/", None, "allow"),
        ("http://example.net/en#/", "example.net", "/en", "net/", "block"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("http://myexample.com/de/", "myexample.com", "/de/", None, "allow"),
        *[("http://É.org/fr/://a.net/", "É.org", "/fr/://a.net/", "org/fr/", "allow")]
        * 2,
    ]
    result_df = judged(spark, [row[0] for row in expected])
    assert (
        collect_sorted_tuples(
            result_df.select("url", "host", "path", "rule", "verdict")
        )
        == expected
    )


def test_blocks_propagate_to_aliases_unless_one_is_explicitly_allowed(spark):
    aliases = [
        ("http://short.example/1", "http://hop.example/1"),
        ("http://hop.example/1", "http://bad.net/x"),
        ("http://bad.net/x", "http://mirror.example/x?a=1&b=2"),
        ("http://short.example/2", "http://bad.net/y"),
        ("http://bad.net/y", "http://good.org/fr/y"),
        ("http://loop.example/a", "http://loop.example/b"),
        ("http://loop.example/b", "http://loop.example/a"),
        *[("http://bad.net/x", target) for target in (None, "about:blank")],
        ("http://lone.example/", "about:blank"),
    ]
    expected = [
        ("http://bad.net/y", "block", None),
        ("http://good.org/fr/y", "allow", None),
        ("http://lone.example/", "allow", None),
        ("http://loop.example/a", "allow", None),
        ("http://mirror.example/x?b=2&a=1#top", "block", "http://bad.net/x"),
        ("http://short.example/1", "block", "http://bad.net/x"),
        ("http://short.example/2", "allow", "http://good.org/fr/y"),
        ("http://user@sly.net.:80", "block", "http://sly.net/"),
    ]
    result_df = judged(spark, [row[0] for row in expected], aliases)
    assert (
        collect_sorted_tuples(result_df.select("url", "verdict", "alias_of"))
        == expected
    )


def test_many_rules_and_skewed_alias_graph_match_brute_force(strained_spark):
    rng = random.Random(1)

    def generate_host_and_path(min_length: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abcd", k=rng.randint(min_length, 3)))
        return host, "/" + "".join(rng.choices("xyz/", k=rng.randint(min_length, 3)))

    rules = [
        (rng.choice(["allow", "block", "block", "block"]), *generate_host_and_path(1))
        for _ in range(60)
    ]
    input_urls = sorted(
        {"http://" + "".join(generate_host_and_path(2)) for _ in range(400)}
    )
    aliases = [rng.sample(input_urls, 2) for _ in range(120)]
    aliases += [(f"http://far.example/{i}", input_urls[0]) for i in range(300)]
    direct_matches = {
        url: match_rules_brute_force(url, rules)[2:] for url in input_urls
    }
    components = {
        url: {url} for url_group in [input_urls, *aliases] for url in url_group
    }
    for source, target in aliases:
        merged = components[source] | components[target]
        components |= dict.fromkeys(merged, merged)
    expected = []
    for url, (rule, action) in direct_matches.items():
        actions = {
            direct_matches[alias][1]
            for alias in components[url] & direct_matches.keys()
            if direct_matches[alias][0]
        }
        expected.append((url, rule, action if rule else min(actions, default="allow")))
    edge_case_rules = [
        (None, "a", "/"),
        ("block", None, "/"),
        ("warn", "a", None),
        rules[0],
    ]
    result_df = judged(strained_spark, input_urls, aliases, rules + edge_case_rules)
    assert collect_sorted_tuples(result_df.select("url", "rule", "verdict")) == expected
    assert any(rule is None and verdict == "block" for _, rule, verdict in expected)


def test_handles_empty_inputs_and_very_long_url(spark):
    assert judged(spark, []).isEmpty()
    url = f"http://{'a.' * 100_000}net/{'b/' * 100_000}#c"
    assert [
        judged(spark, [url], rules=rules).first().verdict for rules in (URL_RULES, [])
    ] == [
        "block",
        "allow",
    ]


def test_canonicalizes_urls(spark):
    cases = {
        " HTTPS://Me@Site.Example.:443?b=2&&utm_medium=x&a=1#f": "https://site.example/?a=1&b=2",
        "http://site.example:443/A?gclid=1": "http://site.example:443/A",
        "http://site.example/#?a=1": "http://site.example/",
        "mailto:someone": None,
    }
    urls_df = create_literal_df(spark, [(url,) for url in cases], {"url": "string"})
    assert (
        dict(collect_sorted_tuples(urls_df.select("url", urls.canonical_url("url"))))
        == cases
    )


def test_normalizes_percent_encoding_and_dot_segments(spark):
    cases = {
        "/%7eu/%41%2f%c3%a9?q=%61%26b": "/~u/A%2F%C3%A9?q=a%26b",
        "/100%/%zz/%4/%2541?%61": "/100%/%zz/%4/%2541?a",
        "/a/b/c/./../../g": "/a/g",
        "/a/%2E%2e/../é/.": "/é/",
        "/a/b/..?to=/../c": "/a/?to=/../c",
        "/..": "/",
        "//a//.hidden/.../": "//a//.hidden/.../",
    }
    urls_df = create_literal_df(
        spark, [(f"http://a.example{suffix}",) for suffix in cases], {"url": "string"}
    )
    actual = [row[0] for row in urls_df.select(urls.canonical_url("url")).collect()]
    assert actual == [f"http://a.example{suffix}" for suffix in cases.values()]


def test_non_canonical_url_does_not_bypass_block(spark):
    input_urls = ["http://example.com/%64e/page", "http://example.com/en/../de/page"]
    result_df = judged(spark, input_urls).select("verdict", "alias_of")
    assert (
        collect_sorted_tuples(result_df)
        == [("block", "http://example.com/de/page")] * 2
    )


def test_extracts_aliases_from_html_head(spark):
    heads = [
        "<LINK href='../b?x=1&amp;y=2' REL=Canonical>",
        '<base href="http://cdn.example/d/"><meta http-equiv="Refresh" content="0; URL=\'e\'">',
        "<!-- <link rel=canonical href=/no> --><script>'<link rel=canonical href=/no>'</script>",
        "<link rel=canonical href='http://[bad'><meta http-equiv=refresh content=30>",
        "<link rel=canonical><body><link rel=canonical href=/no>",
        None,
        f"<link rel=canonical title='a > b' href='/&#{'0' * 5_000}99;'>",
    ]
    rows = [(f"http://site.example/{i}/a", html) for i, html in enumerate(heads)]
    pages_df = create_literal_df(
        spark, [*rows, (None, heads[0])], {"url": "string", "html": "string"}
    )
    assert collect_sorted_tuples(extract_html_aliases(pages_df)) == [
        ("http://site.example/0/a", "http://site.example/b?x=1&y=2"),
        ("http://site.example/1/a", "http://cdn.example/d/e"),
        ("http://site.example/6/a", "http://site.example/c"),
    ]


def test_meta_refresh_in_body_propagates_block_from_target(spark):
    refresh = "<meta http-equiv=refresh content='0; url=http://example.com/de/page'>"
    bodies = [
        f"{'<p>Moved.</p>' * 1_000}{refresh}",
        "<base href='http://example.com/de/'><meta http-equiv=refresh content='0; url=page'>",
        f"<textarea><iframe></textarea><noscript>{refresh}</noscript>",
        f"<textarea>{refresh}</textarea><template><template></template>{refresh}</template>",
        f"<!-- {refresh} --><link rel=canonical href='http://example.com/de/page'>",
    ]
    rows = [
        (f"http://site.example/{i}", f"<body>{body}") for i, body in enumerate(bodies)
    ]
    edges = collect_sorted_tuples(
        extract_html_aliases(
            create_literal_df(spark, rows, {"url": "string", "html": "string"})
        )
    )
    assert edges == [(url, "http://example.com/de/page") for url, _ in rows[:3]]
    result_df = judged(spark, [url for url, _ in rows], edges).select("url", "verdict")
    assert [verdict for _, verdict in collect_sorted_tuples(result_df)] == [
        "block"
    ] * 3 + ["allow"] * 2


def test_url_verdicts_query_matches_brute_force(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], *match_rules_brute_force(page["url"], URL_RULES))
        for page in pages
    ]
    assert collect_sorted_tuples(
        url_verdicts(spark, sample_dir).drop("alias_of")
    ) == sorted(expected)
