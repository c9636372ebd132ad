import pytest
from pyspark.sql import functions as F

from terrace.llm.bloom_cascade import build_cascade
from terrace.llm.queries import URL_RULES
from terrace.llm.url_filter import classify_urls
from tests.llm.corpus import with_clashing_columns
from tests.support import row_multiset, run_and_get_plan, create_df

# Synthetic URLs with their expected host, path, matching rule and verdict.
CASES = [
    (None, "", "", None, "allow"),
    ("bad.test/x", "", "", None, "allow"),
    (
        "HTTP://WWW.Example.org/en/12?q#f",
        "www.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
    ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
    ("http://example.org#/es/", "example.org", "", None, "allow"),
    ("http://bad.com/fr/", "bad.com", "/fr/", "com/fr/", "allow"),
    ("http://bad.com/it/", "bad.com", "/it/", None, "block"),
    ("http://me@a.b.bad.test.:81/", "me@a.b.bad.test.:81", "/", None, "block"),
    ("http://notbad.test/", "notbad.test", "/", None, "allow"),
    ("http://bad.test.net/", "bad.test.net", "/", None, "allow"),
    (f"http://{'a.' * 5000}bad.test", f"{'a.' * 5000}bad.test", "", None, "block"),
]


@pytest.fixture
def blocked(spark):
    domains = ["BAD.test", "bad.com", "bad.com", "unseen.test", "", None]
    return create_df(spark, "domain string", [(domain,) for domain in domains])


@pytest.mark.parametrize("max_bits", [1 << 20, 0], ids=["cascade", "join"])
def test_url_rules_take_precedence_over_blocklist(spark, blocked, max_bits):
    pages_df = with_clashing_columns(
        create_df(spark, "url string", [case[:1] for case in CASES * 2])
    )
    classified_df = classify_urls(pages_df, blocked, URL_RULES, max_bits)
    assert row_multiset(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == row_multiset(CASES * 2)


def test_classify_urls_avoids_joins_shuffles_and_python_udfs(spark, blocked, tiny_dir):
    plan = run_and_get_plan(
        classify_urls(spark.read.parquet(f"{tiny_dir}/pages.parquet"), blocked)
    )
    assert not any(node in plan for node in ("Join", "Exchange", "Python"))


@pytest.mark.parametrize("every", [2, 37])
def test_bloom_cascade_is_compact_and_exact_for_known_keys(spark, every):
    universe_df = spark.range(100_000).selectExpr("id", "concat('host', id) AS key")
    is_member = F.col("id") % every == 0
    cascade = build_cascade(universe_df.filter(is_member), universe_df)
    assert universe_df.filter(cascade.contains(F.col("key")) != is_member).isEmpty()
    assert len(cascade.levels) > 2
    assert sum(64 * len(level.words) for level in cascade.levels) < 20 * 100_000 / every
