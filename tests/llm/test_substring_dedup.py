"""Test substring deduplication against a brute-force sliding-window implementation."""

import random

import pytest

from lanecast.llm.substring_dedup import (
    SubstringDedupSettings,
    remove_duplicate_substrings,
)
from tests.builders import LARGE_TABLE_CONF, session_settings
from tests.comparison import assert_rows_equal
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, words_of

THREE_WORD_SEARCH = SubstringDedupSettings(window=3, anchor_words=2)


def deduplicate_substrings_brute_force(
    texts: list[str | None], window_size: int
) -> list[list[str]]:
    first_seen, deduplicated = {}, []
    for doc_id, words in enumerate(map(words_of, texts)):
        duplicate_indices = set()
        for start in range(len(words) - window_size + 1):
            if (
                first_seen.setdefault(tuple(words[start : start + window_size]), doc_id)
                < doc_id
            ):
                duplicate_indices.update(range(start, start + window_size))
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_indices]
        )
    return deduplicated


def assert_matches_brute_force(spark, texts, settings):
    rows = (
        remove_duplicate_substrings(documents(spark, texts), settings)
        .orderBy("doc_id")
        .collect()
    )
    assert [words_of(row.text) for row in rows] == deduplicate_substrings_brute_force(
        texts, settings.window
    )
    assert any(row.n_removed for row in rows)
    for row, text in zip(rows, texts, strict=True):
        assert (
            row.n_words
            == len(words_of(text))
            == row.n_removed + len(words_of(row.text))
        )
        assert row.n_removed or row.text == text
        assert all(span.source_id < row.doc_id for span in row.removed)


@pytest.mark.parametrize(
    "search",
    [
        SubstringDedupSettings(window=9, anchor_words=4),
        SubstringDedupSettings(
            window=9, anchor_words=2, shard_words=500, passages_per_anchor=20
        ),
        SubstringDedupSettings(window=9, anchor_words=16),
    ],
)
def test_matches_brute_force_on_small_vocabulary(spark, search):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randrange(120), vocabulary=3) for _ in range(80)]
    with session_settings(spark, LARGE_TABLE_CONF):
        assert_matches_brute_force(spark, texts, search)


def test_default_window_handles_duplicates_boilerplate_and_edge_cases(spark):
    rng = random.Random(2)
    long_text = generate_text(rng, 60_000)
    boilerplate = generate_text(rng, 50)
    too_short = generate_text(rng, 49)
    texts = [
        *corpus.EDGE_CASE_TEXTS * 2,
        long_text,
        corpus.replace_random_words(rng, long_text, 600),
    ]
    texts += [
        f"{generate_text(rng, 30)}\n{text} {generate_text(rng, 30)}"
        for text in [boilerplate, too_short] * 300
    ]
    texts += [
        boilerplate.upper(),
        boilerplate.replace(" ", "\t\n"),
        *[generate_text(rng, 80)] * 300,
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts, SubstringDedupSettings())


def test_preserves_whitespace_and_records_source_of_removed_spans(spark):
    texts = ["a b c", "x\ty z", "keep\n\nthis a b c and\tthis x y z\n", " a b c rest"]
    rows = (
        remove_duplicate_substrings(documents(spark, texts), THREE_WORD_SEARCH)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [
        "a b c",
        "x\ty z",
        "keep\n\nthis and\tthis",
        " rest",
    ]
    assert list(map(tuple, rows[2].removed)) == [(2, 3, 0), (7, 3, 1)]


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    docs_df = documents(
        spark, ["a b c"] * 4 + ["a b c d", "e f g"], [None, -5, -5, 7, 7, 7]
    )
    result_df = remove_duplicate_substrings(
        corpus.add_conflicting_columns(docs_df, "n_words", "removed"), THREE_WORD_SEARCH
    )
    corpus.assert_conflicting_columns_unchanged(result_df)
    expected = [
        (None, "a b c"),
        (-5, "a b c"),
        (-5, "a b c"),
        (7, ""),
        (7, "d"),
        (7, "e f g"),
    ]
    assert_rows_equal(result_df.select("doc_id", "text"), expected)
