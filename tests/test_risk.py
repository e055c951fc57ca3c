"""Tests for road priors, corridor matching, risk scores and alerts."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lanecast.operators.alerts import generate_alerts, with_prompts
from lanecast.operators.matching import best_match, containment_join
from lanecast.operators.priors import (
    priors_from_partial_aggs,
    road_priors,
    preaggregate_incidents,
)
from lanecast.operators.readings import latest_readings
from lanecast.operators.risk import corridor_risk
from lanecast.plans.dataset import Dataset
from tests.builders import enriched, create_df, make_incident, priors, reading, readings
from tests.comparison import assert_rows_equal, collect_sorted_rows


def corridors(spark, names):
    return create_df(spark, [(name,) for name in names], "corridor string")


def key(name: str) -> str:
    return re.sub("[^A-Z0-9]", "", name.upper())


def test_priors_normalize_case_only_and_require_five_incidents(spark):
    hours = [9, 9, 3, 3, 5]
    incidents = [
        make_incident(start_time=f"3/1/2024 {h}:00", end_time=f"3/1/2024 {h}:10")
        for h in hours
    ]
    incidents[0] |= {"road_inc": "t-48", "description": "Debris", "end_time": None}
    incidents += [make_incident(road_inc="T 48")] * 4 + [
        make_incident(road_inc="T 48", description=None)
    ]
    incidents += [make_incident(road_inc="Timeless", start_time="pending")] * 5
    incidents += [make_incident(road_inc=None)] * 5
    expected = [
        ("T-48", 5, 10.0, 3, ["Collision", "Debris"]),
        ("TIMELESS", 5, None, None, ["Collision"]),
    ]
    assert_rows_equal(road_priors(enriched(spark, incidents)), expected)
    assert_rows_equal(
        priors_from_partial_aggs(preaggregate_incidents(enriched(spark, incidents))),
        expected,
    )


@pytest.mark.parametrize(
    ("corridor", "roads", "contained", "exact"),
    [
        ("T-483", {"T-48": 900}, "T-48", None),
        ("T-483", {"T-48": 900, "T-483": 5}, "T-483", "T-483"),
        ("T-70 (Orvenmouth)", {"T-70": 900, "ORVENMOUTH": 5}, "ORVENMOUTH", "T-70"),
        ("T-48", {"T - 48": 5, "T-48": 900}, "T - 48", "T - 48"),
        ("T-48", {"T 48": 5, "T-48": 900}, "T-48", "T-48"),
        ("T-48", {"T 48": 7, "T-48": 7}, "T 48", "T 48"),
        ("T-4", {"T-4": 900, "%": 900, "T - - 4": 900}, None, None),
    ],
)
def test_best_match_selects_expected_road(spark, corridor, roads, contained, exact):
    corridors_df = corridors(spark, [corridor])
    priors_df = priors(spark, roads)
    for match_mode, expected_road in (("contains", contained), ("exact", exact)):
        result = best_match(corridors_df, priors_df, match_mode, keep_unmatched=True)
        assert [row.road for row in result.collect()] == [expected_road]


def test_best_match_rejects_unknown_match_mode(spark):
    with pytest.raises(ValueError, match="fuzzy"):
        best_match(corridors(spark, []), priors(spark, {}), "fuzzy")


@given(
    st.sets(st.text("aAb1 -", max_size=14), min_size=15),
    st.dictionaries(st.text("AB1 %", max_size=6), st.integers(5, 6), min_size=30),
)
def test_containment_join_matches_brute_force(spark, names, roads):
    expected = []
    for name in names:
        matches = [
            road for road in roads if len(key(road)) >= 3 and key(road) in key(name)
        ]
        matches.sort(key=lambda road: (-len(road), -roads[road], road))
        for rank, road in enumerate(matches, start=1):
            expected.append((name, road, key(name), key(road), roads[road], rank))
    assert_rows_equal(
        containment_join(corridors(spark, names), priors(spark, roads)), expected
    )


def test_best_match_finds_road_at_end_of_long_corridor_name(spark):
    road = "LONG " * 30 + "ROAD"
    result = best_match(
        corridors(spark, ["x" * 5000 + road]), priors(spark, {road: 5, "XXY": 9})
    )
    assert [row.road for row in result.collect()] == [road]


def test_latest_readings_keeps_entire_row_regardless_of_input_order(spark):
    rows = [
        reading("09:00:00", temp_c=None, wind_kmh=99.0),
        reading("09:00:00", temp_c=-5.0, precip_mm=None),
        reading("08:59:59.999999", temp_c=30.0),
        reading(None, temp_c=40.0),
        reading("10:00:00", corridor=None),
    ]
    expected = [("T-48 (Dale)", "2024-03-01T09:00:00", -5.0, None, 0.0, 0)]
    assert_rows_equal(latest_readings(readings(spark, rows)), expected)
    assert_rows_equal(
        latest_readings(readings(spark, rows[::-1]).coalesce(1)), expected
    )


def test_corridor_without_priors_is_scored_only_with_keep_unmatched(spark):
    storm_df = readings(
        spark, [reading(corridor="Z-99", weather_code=95, wind_kmh=80.0)]
    )
    priors_df = priors(spark, {"T-48": 500})
    assert corridor_risk(storm_df, priors_df).isEmpty()
    risk_df = corridor_risk(storm_df, priors_df, keep_unmatched=True)
    assert collect_sorted_rows(risk_df.select("road", "risk_score")) == [(None, 50)]
    assert "and 0 historical incidents" in with_prompts(risk_df).first().prompt


def test_scores_are_independent_of_partitioning(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    result = corridor_risk(
        dataset.read("weather_readings").repartition(13), dataset.priors()
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(dataset.risk())


@pytest.fixture
def risk(spark):
    rows = [
        reading(corridor="T-48 (A)", weather_code=95, precip_mm=12.5),
        reading(corridor="T-48 (B)", weather_code=95, wind_kmh=None),
        reading(corridor="T-48 (C)", weather_code=45, temp_c=None),
        reading(corridor="T-48 (D)", weather_code=45),
    ]
    return corridor_risk(readings(spark, rows), priors(spark, {"T-48": 594}))


def test_alerts_use_template_by_default(risk):
    first, second, third = collect_sorted_rows(generate_alerts(risk, k=3))
    assert first[3] == (
        "T-48 (A): risk 61/100 with 12.5 mm precipitation, 0.0 km/h wind, "
        "weather code 95 and 594 past incidents."
    )
    assert second == ("T-48 (B)", "T-48", 51, None, None, None)
    assert (third[0], third[4]) == ("T-48 (C)", "template")


def test_model_receives_only_top_k_prompts_exactly_once(risk, tmp_path):
    def model(prompts):
        with open(tmp_path / "asked", "a") as prompt_log:
            prompt_log.writelines(f"{prompt}\n" for prompt in prompts)
        return [
            TimeoutError() if "(C)" in prompt else " Slow down.\n" for prompt in prompts
        ]

    alerts_df = generate_alerts(risk, model, k=3)
    assert alerts_df.count() == 3
    assert [row[4] for row in collect_sorted_rows(alerts_df)] == [
        "model",
        None,
        "template",
    ]
    assert collect_sorted_rows(alerts_df)[0][3] == "Slow down."
    assert [row[5] for row in collect_sorted_rows(alerts_df)] == [
        None,
        None,
        "TimeoutError: ",
    ]
    assert sorted(re.findall(r"\((.)\)", (tmp_path / "asked").read_text())) == [
        "A",
        "C",
    ]
