"""Tests for which pipeline tables are rebuilt or reused on a rerun."""

import pytest

import corpus_pipeline
from lanecast.llm.queries import PSEUDONYM_KEY_SETTING
from tests.builders import session_settings
from tests.llm import corpus

TABLES = ["pii", "packing", "sequences"]
# The email address and pseudonymization keys are dummy test values.
TEXTS = ["write to jo@example.com", "word " * 1500]


def test_reruns_only_incomplete_and_stale_stages(
    spark, warehouse, tmp_path, monkeypatch
):
    def append_documents(texts, doc_ids):
        df = corpus.documents(spark, texts, doc_ids)
        df.write.parquet(str(tmp_path / "documents.parquet"), mode="append")

    def run_pipeline(pseudonym_key, packing_stage=corpus_pipeline.pack_sequences):
        stages = [
            ("pii", corpus_pipeline.replace_personal_values),
            ("packing", packing_stage),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        with session_settings(spark, {PSEUDONYM_KEY_SETTING: pseudonym_key}):
            row_counts = corpus_pipeline.build_tables(warehouse, str(tmp_path))
        return row_counts, [warehouse.version(name).number for name in TABLES]

    append_documents(TEXTS, [1, 2])
    with pytest.raises(Exception, match="stopped"):
        run_pipeline(
            "first",
            lambda spark, docs, _: docs.selectExpr("int(raise_error('stopped')) AS n"),
        )
    expected_counts = {"documents": 2, "pii": 2, "packing": 3, "sequences": 2}
    assert run_pipeline("first") == (expected_counts, [0, 0, 0])
    assert run_pipeline("first") == (expected_counts, [0, 0, 0])

    previous_text = warehouse.table("pii").filter("doc_id = 1").first().text
    assert run_pipeline("second") == (expected_counts, [1, 1, 1])
    assert warehouse.table("pii").filter("doc_id = 1").first().text not in (
        previous_text,
        TEXTS[0],
    )

    append_documents(["one more"], [3])
    assert run_pipeline("second") == (
        expected_counts | {"documents": 3, "pii": 3, "packing": 4},
        [2, 2, 2],
    )
