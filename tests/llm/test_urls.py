"""Test URL rules, link extraction and the resulting verdicts. All URLs are fictitious."""

from collections import Counter
from urllib.parse import urljoin

from pyspark.sql import functions as F

from ledgerfold.llm.urls import (
    apply_url_rules,
    extract_page_links,
    resolve_url,
    create_rule_table,
)
from tests.llm.builders import (
    assert_conflicting_columns_preserved,
    assert_native,
    make_dataframe,
    job,
    to_tuples,
    with_conflicting_columns,
)

LINKS_SCHEMA = "url string, target string"
RULES = [
    ("block", "bad.test", "/"),
    ("allow", "www.bad.test", "/ok/"),
    ("allow", "Good.test", None),
    ("allow", "tie.test", "/"),
    ("block", "tie.test", "/"),
    ("block", None, "/"),
    ("maybe", "test", "/"),
]
# Expected rows: (url, host, path, rule, verdict, alias).
VERDICTS = [
    ("http://BAD.test/a?b#c", "bad.test", "/a", "bad.test/", "block", None),
    (
        "x://www.bad.test/ok/1",
        "www.bad.test",
        "/ok/1",
        "www.bad.test/ok/",
        "allow",
        None,
    ),
    ("http://www.bad.test/OK/", "www.bad.test", "/OK/", "bad.test/", "block", None),
    ("http://notbad.test/", "notbad.test", "/", None, "allow", None),
    ("http://bad.test?q=/", "bad.test", "", None, "allow", None),
    ("http://tie.test/", "tie.test", "/", "tie.test/", "allow", None),
    ("a://É.test/\n://bad.test/", "É.test", "/\n://bad.test/", None, "allow", None),
    (None, "", "", None, "allow", None),
    ("bad.test/", "", "", None, "allow", None),
    (
        f"s://{'a.' * 50_000}bad.test/",
        f"{'a.' * 50_000}bad.test",
        "/",
        "bad.test/",
        "block",
        None,
    ),
    # A duplicated URL whose redirect chain ends at a blocked page that was never crawled.
    ("https://hop.test/0#top", "hop.test", "/0", None, "block", "bad.test/end"),
    ("https://hop.test/0#top", "hop.test", "/0", None, "block", "bad.test/end"),
    ("http://hop.test/0?other", "hop.test", "/0", None, "allow", None),
    ("http://fan.test/299", "fan.test", "/299", None, "block", "bad.test/end"),
    # Aliases of both a blocked and an allowed page.
    ("http://both.test/", "both.test", "/", None, "allow", None),
    ("http://bad.test/both", "bad.test", "/both", "bad.test/", "block", None),
    ("http://good.test", "good.test", "", "good.test", "allow", None),
]


def judged_odd_urls(spark, _):
    links = [(f"http://hop.test/{n}", f"http://hop.test/{n + 1}") for n in range(9)]
    links += [(f"http://fan.test/{n}", "http://hop.test/5") for n in range(300)]
    links += [
        ("http://hop.test/9", "http://bad.test/end"),
        ("bad.test/", "http://bad.test/end"),
    ]
    links += [
        ("http://both.test/", "http://bad.test/both"),
        (None, "http://bad.test/end"),
    ]
    links += [
        ("http://good.test", "http://both.test/"),
        ("http://both.test/", "http://good.test"),
    ]
    pages_df = with_conflicting_columns(
        make_dataframe(spark, "url string", [row[:1] for row in VERDICTS]), "host"
    )
    verdicts_df = apply_url_rules(
        pages_df,
        create_rule_table(spark, RULES),
        make_dataframe(spark, LINKS_SCHEMA, links),
    )
    assert_native(verdicts_df)
    return verdicts_df


@job(judged_odd_urls)
def test_block_propagates_to_aliases_unless_one_is_allowlisted(result):
    actual = to_tuples(result, "url", "host", "path", "rule", "verdict", "alias")

    assert Counter(actual) == Counter(VERDICTS)
    assert_conflicting_columns_preserved(result)


def judged_nothing(spark, _):
    pages_df = make_dataframe(spark, "url string, html string", [])
    return apply_url_rules(
        pages_df, create_rule_table(spark, []), extract_page_links(pages_df)
    )


@job(judged_nothing)
def test_empty_pages_and_rules_return_no_rows(result):
    assert result.shape == (0, 7)


def test_resolve_url_matches_urljoin(session):
    links = [
        "g",
        "./g",
        "g/",
        "/g",
        "//h.test/g",
        "?y",
        "#s",
        "g?y/../x#s",
        ".",
        "..",
        "../g",
    ]
    links += [
        "../../g",
        "../../../../g",
        "/./g",
        "g/../h",
        "g..",
        "..g",
        "https://h.test/a",
    ]
    pairs = [
        (base, link)
        for base in ("http://a.test/b/c/d?q", "http://a.test")
        for link in links
    ]

    resolved_df = make_dataframe(session, LINKS_SCHEMA, pairs).select(
        resolve_url(F.col("url"), F.col("target"))
    )

    assert [row[0] for row in resolved_df.collect()] == [
        urljoin(*pair) for pair in pairs
    ]


def test_extracts_canonical_and_meta_refresh_links_from_html(session):
    pages = [
        '<link rel="stylesheet" href="s.css"><LINK href=\'/a?x=1&amp;y=2\' REL=canonical>',
        '<meta content="0; URL=\'https://b.test/\'" http-equiv="Refresh">',
        '<!-- <link rel="canonical" href="/hidden"> --><a rel="canonical" href="/anchor">',
        "<link " * 50_000,
        None,
    ]
    pages_df = make_dataframe(
        session,
        "url string, html string",
        [("http://a.test/p", page) for page in pages],
    )

    targets = [row.target for row in extract_page_links(pages_df).collect()]

    assert sorted(targets) == ["http://a.test/a?x=1&y=2", "https://b.test/"]


def judged_on_one_crowded_host(spark, _):
    """Apply rules to a skewed host, where joining on host alone would compare five billion pairs."""
    pages_df = spark.range(100_000).selectExpr(
        "id", "'http://big.test/' || id || '/ü' AS url"
    )
    rules_df = spark.range(0, 100_000, 2).selectExpr(
        "'block' AS verdict", "'big.test' AS host", "'/' || id || '/' AS path"
    )
    empty_links_df = pages_df.selectExpr("url", "url AS target").limit(0)
    return (
        apply_url_rules(pages_df, rules_df, empty_links_df)
        .filter("verdict = 'block'")
        .select("id", "rule")
    )


@job(judged_on_one_crowded_host)
def test_handles_skewed_host_with_many_urls_and_rules(result):
    assert sorted(to_tuples(result)) == [
        (n, f"big.test/{n}/") for n in range(0, 100_000, 2)
    ]
