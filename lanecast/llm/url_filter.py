"""Allow or block pages by URL, using a few manual rules followed by a large block list.

The list is compiled into a Bloom filter cascade over all keys in the corpus, so evaluating a page
is a single projection, with no join, shuffle, Python UDF or skew from high-volume hosts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast.llm.bloom_cascade import BloomCascade
from lanecast.llm.execution import MEGABYTE, temp_column_name
from lanecast.operators.skew import lookup

# Domain name keywords that indicate advertising, adult content, gambling or spam.
UNWANTED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "malware",
    "phishing",
    "pills",
    "poker",
    "porn",
    "spam",
    "tracker",
    "viagra",
    "warez",
    "xxx",
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule's display name, such as ``example.com/de/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        in_domain = (host == self.host) | host.endswith(f".{self.host}")
        return in_domain & path.startswith(self.path)


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host, path = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return pages.withColumns(
        {"host": F.translate(host, uppercase, uppercase.lower()), "path": path}
    )


def _domain_suffixes(host: Column) -> Column:
    """Return the host, stripped of user info, port and trailing dot, and all its parent domains."""
    name = F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
    depths = F.sequence(F.lit(1), F.regexp_count(name, F.lit(r"\.")) + 1)
    return F.transform(
        depths, lambda n: F.call_function("substring_index", name, F.lit("."), -n)
    )


def _block_list_keys(host: Column, path: Column) -> Column:
    """Return a page's block list lookup keys: its domain suffixes and its host plus path."""
    return F.array_append(_domain_suffixes(host), F.concat(host, path))


def build_keyword_block_list(
    pages: DataFrame, keywords: Sequence[str] = UNWANTED_WORDS
) -> DataFrame:
    """Build a block list with a ``key`` for each corpus domain whose first label has a keyword."""
    hosts = _with_host_and_path(pages.select("url")).select("host").distinct()
    label_words = F.split(F.substring_index("key", ".", 1), "[^a-z]+")
    domains = hosts.select(F.explode(_domain_suffixes(F.col("host"))).alias("key"))
    return domains.filter(
        F.arrays_overlap(label_words, F.lit(list(keywords)))
    ).distinct()


def _mark_by_join(pages: DataFrame, block_list: DataFrame, flag_col: str) -> DataFrame:
    urls = pages.select("host", "path").distinct()
    url_keys = urls.withColumn(
        "key", F.explode(_block_list_keys(F.col("host"), F.col("path")))
    )
    listed_urls = (
        url_keys.join(block_list.select("key"), "key", "left_semi")
        .drop("key")
        .distinct()
    )
    return lookup(
        pages, listed_urls.withColumn(flag_col, F.lit(True)), ["host", "path"], "left"
    )


def evaluate_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_cascade_bytes: int = 8 * MEGABYTE,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` columns for each ``url``.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches,
    a page is blocked when a ``key`` in ``block_list`` equals its host plus path, its host or a
    parent domain. A URL that is null or has no ``://`` gets an empty host and path, and is allowed.

    The cascade is serialized with the tasks. If it would exceed ``max_cascade_bytes`` (a few
    million keys by default), this falls back to a join, with the same result.
    """
    pages = _with_host_and_path(pages)
    host = F.col("host")
    path = F.col("path")
    flag_col = temp_column_name()
    block_list = block_list.filter("key != ''")
    corpus_keys = pages.select(F.explode(_block_list_keys(host, path)).alias("key"))
    if cascade := BloomCascade.build(block_list, corpus_keys, max_cascade_bytes):
        pages = pages.withColumn(
            flag_col, F.exists(_block_list_keys(host, path), cascade.contains)
        )
    else:
        pages = _mark_by_join(pages, block_list, flag_col)

    is_listed = F.coalesce(flag_col, F.lit(False))
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_names = [F.when(rule.fits(host, path), rule.name) for rule in sorted_rules]
    verdicts = [F.when(rule.fits(host, path), rule.verdict) for rule in sorted_rules]
    result_cols = {
        "rule": F.coalesce(*rule_names, F.lit(None).cast("string")),
        "listed": is_listed,
        "verdict": F.coalesce(*verdicts, F.when(is_listed, "block").otherwise("allow")),
    }
    return pages.withColumns(result_cols).drop(flag_col)
