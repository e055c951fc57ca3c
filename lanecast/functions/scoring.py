"""Components of the risk score.

Each is a SQL expression over the columns ``incident_count``, ``weather_code``, ``wind_kmh``,
``precip_mm`` and ``temp_c``, so that DataFrame code and the stored risk view share one
definition. A null input adds no points.
"""

from lanecast.rules import ScoreRules


def history_points_sql(rules: ScoreRules) -> str:
    """Build SQL that scores the road's historical incident count."""
    uncapped_points = f"zeroifnull(incident_count) div {rules.incidents_per_point}"
    return f"int(least({uncapped_points}, {rules.max_history_points}))"


def weather_points_sql(rules: ScoreRules) -> str:
    """Build SQL that scores the weather code by severity tier."""
    when_clauses = " ".join(
        f"WHEN weather_code IN ({', '.join(map(str, codes))}) THEN {points}"
        for points, codes in rules.weather_tiers
    )
    return f"CASE {when_clauses} ELSE 0 END"


def condition_points_sql(rules: ScoreRules) -> str:
    """Build SQL that scores high wind, heavy precipitation and frost. Thresholds are exclusive."""
    conditions = (
        f"wind_kmh > {rules.wind_above_kmh}",
        f"precip_mm > {rules.precip_above_mm}",
        f"temp_c < {rules.temp_below_c}",
    )
    num_conditions_met = " + ".join(
        f"if({condition}, 1, 0)" for condition in conditions
    )
    return f"({num_conditions_met}) * {rules.points_per_condition}"


def capped_sum_sql(rules: ScoreRules, *terms: str) -> str:
    """Build SQL for the sum of ``terms``, capped at the maximum score."""
    return f"least({' + '.join(terms)}, {rules.max_score})"


def risk_score_sql(rules: ScoreRules) -> str:
    """Build SQL for the total risk score from history, weather and condition points."""
    return capped_sum_sql(
        rules,
        history_points_sql(rules),
        weather_points_sql(rules),
        condition_points_sql(rules),
    )
