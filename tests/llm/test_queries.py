"""Tests for the built-in queries: SQL parity, empty inputs and the end-to-end pipeline."""

import random
from pathlib import Path

import duckdb
import pytest

import corpus_pipeline
from lanecast.llm import queries, queries_sql
from lanecast.llm.execution import store
from tests.builders import create_df
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm import corpus

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
LEADING_COLUMNS = {
    queries.repeat_removals: "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    queries.quality_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
    "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    queries.predicted_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.model_scores: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
    "train_tokens bigint, base_score double, score double",
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    queries.token_digests: "doc_id bigint, n_tokens bigint, ids_sha256 string, "
    "decoded_sha256 string",
    queries.pseudonymized_texts: "doc_id bigint, text string, n_replaced bigint",
    queries.packed_pieces: "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, "
    "doc_tokens bigint, sequence_id bigint, offset bigint",
    queries.near_duplicate_groups: "doc_id bigint, n_shingles bigint, component_id bigint, kept",
    queries.similar_vector_groups: "vec_id bigint, n_links bigint, component_id bigint, kept",
    corpus_pipeline.run: "doc_id bigint, start bigint, length bigint",
}


def write_table(spark, data_dir: Path, name: str, rows: list[tuple]) -> str:
    create_df(spark, rows, SCHEMAS[name]).write.parquet(
        str(data_dir / f"{name}.parquet")
    )
    return str(data_dir)


def assert_matches_sql(result_df, data_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        expected = connection.sql(sql).to_arrow_table()
    assert_rows_equal(
        result_df.select(expected.column_names), collect_sorted_rows(expected)
    )


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    rng = random.Random(8)
    data_dir = tmp_path_factory.mktemp("odd")
    texts = [*corpus.EDGE_CASE_TEXTS * 2, "a\n\n \n \na\na\r\n<b> & $\n" * 9]
    texts += [
        corpus.generate_text(rng, rng.randrange(90), 2).replace("w1 w1", "\n#")
        for _ in range(60)
    ]
    pages = [(1, None, None), (2, "x://A.org/fr/?a", ""), (3, "net/", "")]
    write_table(spark, data_dir, "pages", pages)
    rows = [
        (n, text, rng.choice(["en", None]), None, None) for n, text in enumerate(texts)
    ]
    return write_table(spark, data_dir, "documents", rows)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.repeat_removals, queries_sql.REPEAT_REMOVALS_SQL, id="repeats"
        ),
        pytest.param(
            queries.quality_verdicts, queries_sql.QUALITY_COUNTS_SQL, id="quality"
        ),
        pytest.param(queries.url_verdicts, queries_sql.URL_RULES_SQL, id="urls"),
    ],
)
def test_query_matches_reference_sql(spark, request, tables, query, sql):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


@pytest.fixture(scope="module")
def no_rows_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_rows")
    for name in SCHEMAS:
        write_table(spark, data_dir, name, [])
    return str(data_dir)


@pytest.mark.parametrize("query", LEADING_COLUMNS)
def test_empty_input_returns_empty_result_with_expected_schema(
    spark, no_rows_dir, query
):
    result_df = query(spark, no_rows_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(LEADING_COLUMNS[query])
    assert result_df.collect() == []


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer):
    rng = random.Random(9)
    original, unique_text, pii_prefix = (
        corpus.generate_text(rng, 300) for _ in range(3)
    )
    excerpt = " ".join(original.split()[100:160])
    # The email address is synthetic.
    texts = [
        original,
        None,
        "",
        "1 2 3",
        corpus.replace_random_words(rng, original, 2),
        f"{excerpt} {unique_text}",
        excerpt,
    ]
    texts += [f"{pii_prefix} jo@example.com", "x" * 70_000]
    rows = [(n, text, "en", None, len(text or "")) for n, text in enumerate(texts)]
    data_dir = write_table(spark, tmp_path, "documents", rows)

    docs_df = corpus.add_conflicting_columns(
        queries.read_table(spark, data_dir, "documents"), "score", "n_words"
    )
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert doc_ids_by_stage == [
        [0, 4, 5, 6, 7, 8],
        [0, 5, 6, 7, 8],
        [0, 5, 7, 8],
        [0, 5, 7, 8],
    ]
    corpus.assert_conflicting_columns_unchanged(docs_df)
    assert docs_df.filter("n_chars != length(text)").isEmpty()
    final_texts = {row.doc_id: row.text for row in docs_df.collect()}
    assert (final_texts[0], final_texts[5]) == (original, unique_text)
    assert (
        final_texts[7].startswith(pii_prefix) and "jo@example.com" not in final_texts[7]
    )

    token_counts_df = (
        corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("length")
    )
    assert_rows_equal(
        token_counts_df,
        [(n, len(tokenizer.encode(text)) + 1) for n, text in final_texts.items()],
    )
