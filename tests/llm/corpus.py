"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "no\u00a0break\u2003space \x1c\x00 É 🚧",
    "x" * 70_000,
    "again " * 300,
]

# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "id",
    "part",
    "key",
    "group",
    "block",
    "start",
    "component",
    "input_0",
    "a.b",
]


def words_of(text: str | None, fold_case: bool = False) -> list[str]:
    """Split text on ASCII whitespace (naive reference implementation)."""
    text = (text or "").encode().lower().decode() if fold_case else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of ``num_words`` random words."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Sequence, doc_ids: Iterable | None = None
) -> DataFrame:
    """Create a documents DataFrame shuffled into three partitions. IDs default to 0, 1, 2, ..."""
    rows = list(
        zip(range(len(texts)) if doc_ids is None else doc_ids, texts, strict=True)
    )
    return create_df(spark, rows, "doc_id long, text string").repartition(3, "text")


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names may conflict with an operator's internal columns."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, *extra_columns]}
    )


def assert_conflicting_columns_unchanged(df: DataFrame) -> None:
    """Assert that the columns from :func:`add_conflicting_columns` appear once and are unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    assert {row[name] for row in df.collect() for name in CONFLICTING_COLUMNS} == {
        "mine"
    }


def find_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    component_ids = {node: node for node in node_ids}
    for a, b in edges:
        min_id, max_id = sorted((component_ids[a], component_ids[b]))
        if min_id != max_id:
            component_ids = {
                node: min_id if old_id == max_id else old_id
                for node, old_id in component_ids.items()
            }
    return component_ids
