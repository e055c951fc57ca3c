"""Tests for inference with user-supplied and hosted models. All models and responses are fakes."""

import io
import json
from urllib.error import HTTPError

import pytest
from pyspark import TaskContext

from lanecast import schemas
from lanecast.jobs.enrichment import make_caching_asker
from lanecast.models import hosted
from lanecast.models.literal import literal_model
from lanecast.operators.descriptions import classify_by_model
from lanecast.operators.incidents import (
    enrich_incidents,
    flatten_extracted_fields,
    parse_incident_times,
)
from lanecast.operators.inference import ModelUnavailable, ask_model
from lanecast.operators.model_enrichment import make_model_enricher
from lanecast.operators.text_tasks import TextTask, enrich_text
from lanecast.plans import history, history_sql, risk, risk_sql
from tests.builders import create_df, make_incident, session_settings
from tests.comparison import assert_matches_sql, assert_rows_equal

URL = "https://model.example/v1/chat/completions"


def make_completion_response(text: str) -> io.BytesIO:
    return io.BytesIO(
        json.dumps({"choices": [{"message": {"content": text}}]}).encode()
    )


@pytest.mark.parametrize("batch_size", [1, 3, 100])
def test_model_failures_are_isolated_per_text(spark, batch_size):
    def model(texts):
        if "poison" in texts:
            raise RuntimeError("cannot read this batch")
        responses = {"odd": "Unknown", "silent": None}
        return [responses.get(text, "yes") for text in texts if text != "swallowed"]

    texts = ["a", "poison", "b", "odd", "swallowed", "silent", "c"]
    df = create_df(spark, [(text,) for text in texts], "description string").coalesce(1)
    assert_rows_equal(
        classify_by_model(df, model, ["yes", "no"], batch_size),
        [(text, "yes", None) for text in "abc"]
        + [(text, None, "failed") for text in ("poison", "swallowed")]
        + [(text, None, "invalid_label") for text in ("odd", "silent")],
    )


def test_null_texts_are_not_sent_to_model(spark):
    df = create_df(spark, [(None,), ("a",), (None,)], "text string")
    result_df = ask_model(df, "text", lambda texts: [text.upper() for text in texts])
    assert_rows_equal(
        result_df, [(None, None, None), (None, None, None), ("a", "A", None)]
    )


def test_enrichment_deduplicates_prompts_and_falls_back_to_rules(spark, tmp_path):
    responses = {
        "Car hit a wall": 'Sure! {"label": "collision", "fields": {"road": " t-9", "direction": '
        '"up", "severity": "Major", "involves_emergency_vehicles": true}} Anything else?',
        "Debris on T-48": '{"label": "Litter", "fields": {"road": "X-1"}}',
        "Dense fog": ConnectionError("no route"),
    }

    def model(prompts):
        texts = [TextTask.from_prompt(prompt)[1] for prompt in prompts]
        with open(tmp_path / "asked", "a") as request_log:
            request_log.writelines(f"{text}\n" for text in texts)
        return [responses[text] for text in texts]

    rows = [make_incident(description=text) for text in [*responses, *responses, None]]
    incidents_df = parse_incident_times(create_df(spark, rows, schemas.INCIDENTS))
    result_df = flatten_extracted_fields(
        enrich_incidents(incidents_df, make_model_enricher(model))
    )
    expected = [
        ("Collision", "model", None, "T-9", None, "MAJOR", "true"),
        (
            "Debris",
            "rules",
            "the reply has no listed label",
            "T-48",
            None,
            None,
            "false",
        ),
        (
            "Weather Event",
            "rules",
            "ConnectionError: no route",
            None,
            None,
            None,
            "false",
        ),
    ]
    assert_rows_equal(result_df.select(result_df.columns[-7:]), expected * 2)
    assert sorted((tmp_path / "asked").read_text().splitlines()) == sorted(responses)


def test_model_calls_are_distributed_across_requested_tasks(spark):
    def get_partition_ids(texts):
        return [TaskContext.get().partitionId()] * len(texts)

    df = spark.range(0, 300, 1, 1).selectExpr("string(id) AS text").distinct()
    result_df = ask_model(df, "text", get_partition_ids, tasks=5)
    assert_rows_equal(
        result_df.select("answer").distinct(),
        [(str(partition_id),) for partition_id in range(5)],
    )


def test_raises_model_unavailable_when_all_calls_fail(spark, warehouse):
    def failing_model(prompts):
        raise PermissionError("refused")

    incidents_df = parse_incident_times(
        create_df(spark, [make_incident()], schemas.INCIDENTS)
    )
    for inference_fn in (ask_model, make_caching_asker(warehouse, "dead")):
        with pytest.raises(ModelUnavailable, match="PermissionError: refused"):
            enrich_incidents(
                incidents_df, make_model_enricher(failing_model, inference_fn)
            )


def test_responses_are_cached_and_failures_are_retried(spark, warehouse, tmp_path):
    def enrich_and_get_cache_misses(texts, labels=("a", "b"), model_name="first"):
        def model(prompts):
            sent_texts = [TextTask.from_prompt(prompt)[1] for prompt in prompts]
            with open(tmp_path / "asked", "a") as request_log:
                request_log.write("".join(sent_texts))
            responses = zip(sent_texts, literal_model(prompts), strict=True)
            return [
                OSError() if text == "x" else response for text, response in responses
            ]

        (tmp_path / "asked").write_text("")
        df = create_df(spark, [(text,) for text in texts], "note string")
        result_df = enrich_text(
            df,
            "note",
            TextTask(labels),
            model,
            make_caching_asker(warehouse, model_name),
        )
        assert_rows_equal(
            result_df.select("label"),
            [(None if text == "x" else text,) for text in texts],
        )
        return "".join(sorted((tmp_path / "asked").read_text()))

    assert [
        enrich_and_get_cache_misses("aax"),
        enrich_and_get_cache_misses("abx"),
        enrich_and_get_cache_misses("ab"),
    ] == ["ax", "bx", ""]
    assert [
        enrich_and_get_cache_misses("a", labels=("b", "a")),
        enrich_and_get_cache_misses("a", model_name="second"),
    ] == ["a", "a"]


def test_enrich_text_supports_custom_column_labels_and_fields(spark):
    rows = [(note, "mine", "old") for note in ("OPEN at Gate b7\nText: shut", "", None)]
    df = create_df(spark, rows, "note string, text string, label string")
    task = TextTask(["open", 'not "said"'], ["gate", "a.b"])
    result_df = enrich_text(df, "note", task, literal_model)
    expected = [
        ("mine", "open", {"gate": "b7", "a.b": None}, None),
        ("mine", 'not "said"', {"gate": None, "a.b": None}, None),
        ("mine", None, None, None),
    ]
    assert_rows_equal(result_df.drop("note"), expected)


def test_hosted_model_sends_one_chat_request_per_prompt():
    requests = []

    def fake_opener(request, timeout):
        requests.append(request)
        return make_completion_response(
            json.loads(request.data)["messages"][0]["content"].upper()
        )

    # Dummy token, not a real credential.
    model = hosted.HostedModel(URL, "small", "not-a-real-token", opener=fake_opener)
    assert model(["a", "b", "c"]) == ["A", "B", "C"]
    auth_headers = {request.get_header("Authorization") for request in requests}
    assert auth_headers == {"Bearer not-a-real-token"}
    assert {json.loads(request.data)["model"] for request in requests} == {"small"}
    assert "not-a-real-token" not in repr(model)


@pytest.mark.parametrize(
    ("statuses", "calls", "succeeds"),
    [([429, 503], 3, True), ([500, 500, 500], 3, False), ([400], 1, False)],
)
def test_only_transient_errors_are_retried(statuses, calls, succeeds):
    requests = []

    def fake_opener(request, timeout):
        requests.append(request)
        if len(requests) <= len(statuses):
            raise HTTPError(
                URL, statuses[len(requests) - 1], "refused", {}, io.BytesIO()
            )
        return make_completion_response("fine")

    (response,) = hosted.HostedModel(
        URL, "small", first_pause_seconds=0, opener=fake_opener
    )(["a"])
    assert (len(requests), response == "fine") == (calls, succeeds)


def test_hosted_model_is_built_from_session_config(spark):
    assert hosted.HostedModel.from_session(spark) is None
    with session_settings(
        spark, {hosted.URL_SETTING: URL, hosted.NAME_SETTING: "small"}
    ):
        assert hosted.HostedModel.from_session(spark) == hosted.HostedModel(
            URL, "small"
        )


def test_queries_use_hosted_model_when_configured(spark, awkward_dir, monkeypatch):
    def fake_opener(request, timeout):
        response = {"choices": [{"message": {"content": '{"label": "Roadwork"}'}}]}
        return io.BytesIO(json.dumps(response).encode())

    class StubHostedModel:
        @staticmethod
        def from_session(session):
            return hosted.HostedModel(URL, "small", opener=fake_opener)

    monkeypatch.setattr(history, "HostedModel", StubHostedModel)
    monkeypatch.setattr(risk, "HostedModel", StubHostedModel)
    enriched_df = history.hosted_model_enrichment(spark, awkward_dir)
    categories_df = enriched_df.select("incident_category", "enriched_by").distinct()
    assert_rows_equal(categories_df, [("Roadwork", "model")])
    alerts_df = risk.hosted_model_alerts(spark, awkward_dir).dropna(subset="ai_alert")
    assert_rows_equal(alerts_df.select("written_by").distinct(), [("model",)])


def test_queries_report_fallback_when_no_hosted_model_is_configured(spark, awkward_dir):
    enriched_df = history.hosted_model_enrichment(spark, awkward_dir)
    rule_enriched_df = enriched_df.filter("enriched_by = 'rules'").drop(
        "enriched_by", "model_error"
    )
    assert_matches_sql(
        rule_enriched_df, awkward_dir, history_sql.INCIDENTS_ENRICHED_SQL
    )
    alerts_df = risk.hosted_model_alerts(spark, awkward_dir)
    assert alerts_df.filter("written_by = 'model'").isEmpty()
    fallback_alerts_df = alerts_df.drop("written_by", "model_error")
    assert_matches_sql(fallback_alerts_df, awkward_dir, risk_sql.CORRIDOR_ALERTS_SQL)
