"""Tests for URL filtering and its Bloom filter cascade. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from lanecast.llm import queries
from lanecast.llm.bloom_cascade import BloomCascade
from lanecast.llm.url_filter import build_keyword_block_list, evaluate_urls
from tests.builders import create_df
from tests.comparison import assert_rows_equal
from tests.llm import corpus

CASES = [
    ("http://a.net/x", "a.net", "/x", "net/", "block"),
    ("http://a.net", "a.net", "", None, "allow"),
    ("http://a.net?to=/x", "a.net", "", None, "allow"),
    ("http://internet/x", "internet", "/x", None, "allow"),
    (
        "HTTP://WWW.Example.NET/en/A?b#c",
        "www.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://bad.org/fr/", "bad.org", "/fr/", "org/fr/", "allow"),
    ("http://É.bad.org/en/", "É.bad.org", "/en/", None, "block"),
    ("http://me@bad.org.:80/", "me@bad.org.:80", "/", None, "block"),
    ("http://notbad.org/", "notbad.org", "/", None, "allow"),
    ("http://ok.com/page#://bad.org", "ok.com", "/page", None, "block"),
    ("http://ok.com/" + "x" * 50_000, "ok.com", "/" + "x" * 50_000, None, "allow"),
    ("bad.org/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.mark.parametrize("listed", ["id % 1000 = 0", "id % 2 = 0", "id > 10", "false"])
def test_bloom_cascade_is_exact_for_all_known_keys(spark, listed):
    keys_df = spark.range(200_000).withColumn("key", F.col("id").cast("string"))
    cascade = BloomCascade.build(keys_df.filter(listed), keys_df, max_bytes=2**20)
    assert keys_df.filter(cascade.contains(F.col("key")) != F.expr(listed)).isEmpty()
    assert (
        sum(len(level.bits) for level in cascade.levels)
        <= 1000 + 3 * keys_df.filter(listed).count()
    )
    if listed == "id % 2 = 0":
        assert len(cascade.levels) > 2


@pytest.mark.parametrize("max_cascade_bytes", [2**20, 0])
def test_rules_take_precedence_over_block_list(spark, max_cascade_bytes):
    urls_df = create_df(spark, [case[:1] for case in CASES * 2], "url string")
    pages_df = corpus.add_conflicting_columns(urls_df, "host", "verdict")
    keys = ["bad.org", "bad.org", "ok.com/page", "never.seen", "", None]
    block_list_df = create_df(spark, [(key,) for key in keys], "key string")
    verdicts_df = evaluate_urls(
        pages_df, block_list_df, queries.URL_RULES, max_cascade_bytes
    )
    corpus.assert_conflicting_columns_unchanged(verdicts_df)
    assert_rows_equal(
        verdicts_df.select("url", "host", "path", "rule", "verdict"), CASES * 2
    )


def test_keyword_block_list_matches_only_whole_words_in_domains(spark):
    urls = ["http://m.big-casino7.example/", "http://roads.example/casino", None]
    pages_df = create_df(spark, [(url,) for url in urls], "url string")
    assert_rows_equal(build_keyword_block_list(pages_df), [("big-casino7.example",)])


def test_url_filter_plan_has_no_join_shuffle_or_python_udf(spark, sample_dir, capsys):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    verdicts_df.explain()
    plan = capsys.readouterr().out
    assert not [
        term for term in ("Join", "Exchange", "Python", "Arrow", "html") if term in plan
    ]
    block_list_verdicts_df = (
        verdicts_df.filter("rule IS NULL").select("listed", "verdict").distinct()
    )
    assert_rows_equal(block_list_verdicts_df, [(True, "block"), (False, "allow")])
