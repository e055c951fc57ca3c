"""Tests for column functions against hand-computed expected values."""

from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lanecast.functions import scoring, stats, times
from lanecast.functions.names import name_key
from lanecast.functions.strict_json import parse_object
from lanecast.functions.text import extracted_fields, keyword_category
from lanecast.functions.wording import fill_template
from lanecast.rules import DEFAULT_SCORING, ScoreRules
from lanecast.sql_functions import register_functions
from tests.builders import create_df, session_settings
from tests.comparison import collect_sorted_rows

SCORE_INPUT_SCHEMA = "incident_count bigint, weather_code int, wind_kmh double, precip_mm double, temp_c double"


def evaluate(spark, texts, column) -> dict:
    return dict(
        collect_sorted_rows(
            create_df(spark, [(text,) for text in texts], "t string").select(
                "t", column
            )
        )
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_incident_times_are_parsed_strictly(spark, ansi):
    expected = {
        "1/3/2016 0:05": datetime(2016, 1, 3, 0, 5),
        "01/04/2016 08:00": datetime(2016, 1, 4, 8),
        "12/31/2016 23:59": datetime(2016, 12, 31, 23, 59),
        "2/29/2016 10:00": datetime(2016, 2, 29, 10),
        "10/10/1582 1:00": datetime(1582, 10, 10, 1),
    }
    malformed = [
        "2/29/2015 1:00",
        "13/1/2016 1:00",
        "0/1/2016 1:00",
        "1/4/16 8:00",
        "1/4/2016 8:00:30",
        "1/4/2016 24:00",
        "1/4/2016 8:60",
        "1/4/2016 8:5",
        "001/4/2016 8:00",
        "1/4/+12016 8:00",
        " 1/4/2016 8:00",
        "1/4/2016 8:00\n",
        "",
        None,
    ]
    expected |= dict.fromkeys(malformed)
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, expected, times.parse_incident_time("t")) == expected


def test_parse_incident_time_accepts_custom_format(spark):
    european_format = times.TimeFormat(
        "dd.MM.yyyy HH:mm", r"\d\d\.\d\d\.\d{4} \d\d:\d\d"
    )
    expected = {"03.01.2016 07:05": datetime(2016, 1, 3, 7, 5), "1/3/2016 7:05": None}
    assert (
        evaluate(spark, expected, times.parse_incident_time("t", european_format))
        == expected
    )


def test_reading_times_must_be_well_formed(spark):
    expected = {
        "2024-03-07T01:02:03": datetime(2024, 3, 7, 1, 2, 3),
        "2024-03-07T01:02:03.5": datetime(2024, 3, 7, 1, 2, 3, 500000),
        "2024-03-07T01:02:03.000001": datetime(2024, 3, 7, 1, 2, 3, 1),
    }
    malformed = [
        "2024-03-07T01:02:03.",
        "2024-03-07T01:02:03.1234567",
        "2024-03-07T01:02:03Z",
        "2024-03-07T01:02:03.1+1",
        "2024-03-07 01:02:03",
        "2024-3-7T01:02:03",
        "2024-03-07T01:02:60",
        "2024-02-30T01:02:03",
        "2024-03-07T01:02:03\n",
        "0000-00-00T00:00:00",
        "",
    ]
    expected |= dict.fromkeys(malformed)
    assert evaluate(spark, expected, times.reading_time("t")) == expected


def test_floor_and_ceil_time_handle_pre_epoch_timestamps(spark):
    interval = timedelta(minutes=10)
    rows = [(datetime(1969, 12, 31, 23, 55),), (datetime(2024, 3, 1),)]
    df = create_df(spark, rows, "t timestamp")
    assert collect_sorted_rows(
        df.select(times.floor_time("t", interval), times.ceil_time("t", interval))
    ) == [
        (datetime(1969, 12, 31, 23, 50), datetime(1970, 1, 1)),
        (datetime(2024, 3, 1), datetime(2024, 3, 1)),
    ]


def test_name_key_keeps_only_ascii_letters_and_digits(spark):
    expected = {
        "t - 48": "T48",
        "Große Str.": "GROSSESTR",
        "Sør": "SR",
        "%_": "",
        None: "",
    }
    assert evaluate(spark, expected, name_key("t")) == expected


def test_keyword_category_uses_first_rule_with_substring_match(spark):
    expected = {
        "Minor CRASH in snow": "Collision",
        "Debris near construction, bus disabled": "Disabled Vehicle",
        "Debris from roadwork": "Roadwork",
        "Debris in fog": "Debris",
        "Police activity": "Weather Event",
        "Signs installed": "Disabled Vehicle",
        "x" * 20000 + " crash": "Collision",
        "Signal fault": "Other",
        "": "Other",
        None: "Other",
    }
    assert evaluate(spark, expected, keyword_category("t")) == expected


def test_whole_word_keywords(spark):
    expected = {
        "Police activity": "Other",
        "Signs installed": "Other",
        "Two crashes": "Other",
        "crash2": "Other",
        "Police report ice-covered lane": "Weather Event",
        "_fog_": "Weather Event",
        "éICE": "Weather Event",
    }
    assert (
        evaluate(spark, expected, keyword_category("t", whole_words=True)) == expected
    )


def test_custom_keywords_are_not_treated_as_regex(spark):
    rules = (("Hazmat", ("u.n.",)),)
    expected = {"U.N. 1203 spill": "Hazmat", "urns": "Other"}
    assert (
        evaluate(spark, expected, keyword_category("t", rules, whole_words=True))
        == expected
    )


def test_field_extraction_returns_leftmost_match(spark):
    expected = {
        "minor, then severe on t-48 westbound/northbound": (
            "T-48",
            "WESTBOUND",
            "MINOR",
            "false",
        ),
        "ABCD-1 T-48A 9T-4 (cjf-821) EMS": ("CJF-821", None, None, "true"),
        "x-y T-1-2": ("T-1", None, None, "false"),
        "majority near a bonfire, systems up, xeastboundx": (
            None,
            "EASTBOUND",
            None,
            "false",
        ),
        "bonfire, then fire; severely major": (None, None, "MAJOR", "true"),
        "": (None, None, None, "false"),
    }
    actual = evaluate(spark, expected, extracted_fields("t"))
    assert {text: tuple(fields.values()) for text, fields in actual.items()} == expected


def test_default_risk_scores(spark):
    cases = [
        (49, 0, 40.0, 5.0, 0.0, 0),
        (50, 51, 0.0, 0.0, 10.0, 11),
        (149, 63, 40.1, 0.0, 10.0, 32),
        (1999, 45, 0.0, 5.1, 10.0, 74),
        (2000, 65, 0.0, 0.0, -0.1, 80),
        (10**12, 95, 41.0, 6.0, -1.0, 100),
        (100, 66, 0.0, 0.0, 10.0, 2),
        (None, None, None, None, None, 0),
    ]
    df = create_df(spark, cases, f"{SCORE_INPUT_SCHEMA}, expected int")
    scored_rows = df.selectExpr(
        "expected", scoring.risk_score_sql(DEFAULT_SCORING)
    ).collect()
    assert [row[1] for row in scored_rows] == [row[0] for row in scored_rows]


def test_score_rules_are_configurable(spark):
    rules = ScoreRules(max_score=30, weather_tiers=((7, (66,)),), temp_below_c=-5.0)
    df = create_df(
        spark,
        [(100, 66, 0.0, 0.0, -1.0), (5000, 66, 0.0, 0.0, -6.0)],
        SCORE_INPUT_SCHEMA,
    )
    assert [
        row[0] for row in df.selectExpr(scoring.risk_score_sql(rules)).collect()
    ] == [9, 30]


measurement_strategy = st.none() | st.floats(-100, 200)


@given(
    st.lists(
        st.tuples(
            st.integers(0, 5000),
            st.integers(0, 99),
            measurement_strategy,
            measurement_strategy,
            measurement_strategy,
        ),
        min_size=20,
    )
)
def test_scores_are_bounded_and_monotonic_in_incident_count(spark, cases):
    score = F.expr(scoring.risk_score_sql(DEFAULT_SCORING))
    baseline_df = create_df(spark, cases, SCORE_INPUT_SCHEMA).withColumn(
        "before", score
    )
    incremented_df = baseline_df.withColumn(
        "incident_count", F.col("incident_count") + 30
    )
    assert all(
        0 <= old <= new <= 100
        for old, new in incremented_df.select("before", score).collect()
    )


def test_parse_object_accepts_only_a_single_valid_json_object(spark):
    # These invalid documents are synthetic test data.
    invalid_documents = [
        '{"a": 1} and more',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1},{"_seal": 0}] and more',
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
        '[{"a": 1}]',
        "null",
        "",
        None,
    ]
    expected = {
        ' {"a": 1, "b": "x"}\n': [1, "x"],
        '{"a": "n/a", "b": "x"}': [None, "x"],
    }
    expected |= {"{}": [None, None]} | dict.fromkeys(invalid_documents)
    parsed = evaluate(spark, expected, parse_object("t", "a int, b string"))
    assert {
        text: row and [row["a"], row["b"]] for text, row in parsed.items()
    } == expected


@pytest.mark.parametrize(
    ("durations", "mean"),
    [
        ([10, 10, 10, 11, None], 10.3),
        ([-10, -10, -10, -11], -10.3),
        ([1] * 17 + [2] * 3, 1.2),
        ([None], None),
    ],
)
def test_mean_duration_rounds_half_away_from_zero(spark, durations, mean):
    df = create_df(spark, [(minutes,) for minutes in durations], "d double")
    assert df.agg(stats.mean_duration("d")).first()[0] == mean


def test_correlation_with_constant_is_null_across_partitions(spark):
    df = spark.range(0, 21, 1, 7).select(
        F.col("id").cast("double"), F.lit(0.1).alias("same")
    )
    actual = df.agg(
        stats.correlation("id", "same"), stats.correlation("id", "id")
    ).first()
    assert actual[0] is None
    assert actual[1] == pytest.approx(1)


def test_fill_template_propagates_nulls(spark):
    assert evaluate(spark, ["a", None], fill_template("{{{t}}}!")) == {
        "a": "{a}!",
        None: None,
    }


def test_registered_sql_functions_accept_arbitrary_expressions(spark):
    register_functions(spark)
    row = spark.sql(
        """
        SELECT classify_incident('CRA' || 'sh'), classify_incident(NULL),
               extract_incident_fields(lower('Minor fire on T-48')),
               word_alert('T-48', score_risk(-1, 12.5, 0, 95, 594), 12.5, 0, 95, 594)"""
    ).first()
    assert row[:3] == ("Collision", "Other", ("T-48", None, "MINOR", "true"))
    assert row[3] == (
        "T-48: risk 71/100 with 12.5 mm precipitation, 0.0 km/h wind, "
        "weather code 95 and 594 past incidents."
    )
