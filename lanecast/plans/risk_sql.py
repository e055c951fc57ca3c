"""Risk queries in DuckDB SQL, run against views named after the input tables."""

from lanecast.plans.history_sql import (
    DESCRIBED_INCIDENTS_SQL,
    HISTORY_REFRESH_SQL,
    MEAN_DURATION,
    ROAD_ALIAS_GROUPS_SQL,
    ROAD_PRIORS_SQL,
    key,
)
from lanecast.plans.weather_sql import (
    MEASUREMENTS,
    PARSE_OBSERVATIONS_SQL,
    TIMED_READINGS_SQL,
    WEATHER_STREAM_INGEST_SQL,
    latest,
)

# Risk points by weather code; unlisted codes score zero.
_CODE_POINTS = """MAP {
    95: 40, 96: 40, 99: 40,
    65: 30, 75: 30, 82: 30, 86: 30,
    45: 25, 48: 25,
    63: 20, 73: 20, 81: 20, 85: 20,
    51: 10, 53: 10, 55: 10, 61: 10, 71: 10, 80: 10
}"""

_POINTS = f"""
    least(coalesce(incident_count, 0) // 50, 40)::INT AS history_points,
    coalesce({_CODE_POINTS}[weather_code], 0) AS weather_points,
    10 * len(list_filter([wind_kmh > 40, precip_mm > 5, temp_c < 0], lambda met: met))::INT
        AS condition_points,
    least(history_points + weather_points + condition_points, 100) AS risk_score"""

_CONTAINS_CONDITION = "contains(corridor_key, road_key)"
_EXACT_CONDITION = f"road_key = {key('split_part(corridor, chr(40), 1)')}"

RISK_ORDER_BY = "ORDER BY risk_score DESC, corridor"


def _match_candidates_sql(
    readings: str, priors: str, condition: str, join: str = "JOIN"
) -> str:
    return f"""
    SELECT *, (row_number() OVER (
        PARTITION BY corridor ORDER BY length(road) DESC, incident_count DESC, road
    ))::INT AS match_rank
    FROM (SELECT *, {key("corridor")} AS corridor_key FROM ({latest(readings)}))
    {join} (SELECT *, {key("road")} AS road_key FROM ({priors}) WHERE length(road_key) >= 3)
    ON {condition}"""


def risk(
    readings: str = "weather_readings",
    priors: str = ROAD_PRIORS_SQL,
    condition: str = _CONTAINS_CONDITION,
    join: str = "JOIN",
) -> str:
    """Build a query that scores each corridor from a readings table and a priors query."""
    return f"""
    SELECT corridor, road, ts, {MEASUREMENTS}, incident_count, avg_duration_min, risk_score
    FROM (SELECT *, {_POINTS} FROM ({_match_candidates_sql(readings, priors, condition, join)}))
    WHERE match_rank = 1"""


def with_alert_flag(scores_sql: str) -> str:
    """Add an ``alerted`` column that flags the eight highest-scoring rows of a risk query."""
    return f"SELECT *, row_number() OVER ({RISK_ORDER_BY}) <= 8 AS alerted FROM ({scores_sql})"


CORRIDOR_RISK_SQL = risk()

CORRIDOR_RISK_KEEP_UNMATCHED_SQL = risk(join="LEFT JOIN")

CORRIDOR_RISK_EXACT_SQL = risk(condition=_EXACT_CONDITION)

_ALIAS_PRIORS = f"""
WITH aliases AS ({ROAD_ALIAS_GROUPS_SQL})
SELECT road_key AS road, incident_count, avg_duration_min
FROM aliases JOIN (
    SELECT group_key, count(*) AS incident_count, {MEAN_DURATION} AS avg_duration_min
    FROM ({DESCRIBED_INCIDENTS_SQL}) JOIN aliases USING (road_key)
    GROUP BY group_key
    HAVING incident_count >= 5
) USING (group_key)"""

CORRIDOR_RISK_POOLED_SQL = risk(
    priors=_ALIAS_PRIORS, condition=_EXACT_CONDITION, join="LEFT JOIN"
)

CONTAINMENT_JOIN_SQL = f"""
SELECT corridor, road, corridor_key, road_key, incident_count, match_rank
FROM ({_match_candidates_sql("weather_readings", ROAD_PRIORS_SQL, _CONTAINS_CONDITION)})"""

CORRIDOR_ROADS_SQL = f"SELECT corridor, road, incident_count FROM ({CORRIDOR_RISK_SQL})"

RISK_COMPONENTS_SQL = f"""
SELECT corridor, road, ts, {_POINTS}
FROM weather_readings JOIN ({CORRIDOR_ROADS_SQL}) USING (corridor)"""

ALERT_PROMPTS_SQL = f"""
SELECT corridor, risk_score, printf(
    'You are a traffic operations analyst. In one sentence, explain the risk for %s '
    || 'given risk score %d/100, %smm precip, %skm/h wind, '
    || 'weather code %d, and %d historical incidents on this corridor.',
    corridor, risk_score, precip_mm::VARCHAR, wind_kmh::VARCHAR, weather_code, incident_count
) AS prompt
FROM ({CORRIDOR_RISK_SQL})"""

CORRIDOR_ALERTS_SQL = f"""
SELECT corridor, road, risk_score, printf(
    '%s: risk %d/100 with %s mm precipitation, %s km/h wind, '
    || 'weather code %d and %d past incidents.',
    corridor, risk_score, precip_mm::VARCHAR, wind_kmh::VARCHAR, weather_code, incident_count
) AS ai_alert
FROM ({with_alert_flag(CORRIDOR_RISK_SQL)})
WHERE alerted"""

_ALL_LANDED = (
    f"(({WEATHER_STREAM_INGEST_SQL}) UNION ALL BY NAME ({PARSE_OBSERVATIONS_SQL}))"
)

RISK_END_TO_END_SQL = with_alert_flag(risk(_ALL_LANDED, HISTORY_REFRESH_SQL))

_HISTORY_AND_LANDED = (
    f"(FROM weather_readings UNION ALL BY NAME ({WEATHER_STREAM_INGEST_SQL}))"
)

RISK_VIEW_REFRESH_SQL = f"""
SELECT corridor, later.road, earlier.ts AS ts_before, earlier.risk_score AS score_before,
       later.ts, later.risk_score, later.risk_score - earlier.risk_score AS score_change
FROM ({risk(_HISTORY_AND_LANDED)}) later
LEFT JOIN ({CORRIDOR_RISK_SQL}) earlier USING (corridor)"""

_CORRIDORS_AS_READINGS = (
    "(FROM corridors UNION ALL BY NAME (FROM weather_readings LIMIT 0))"
)

WEATHER_GAP_FILL_SQL = f"""
WITH timed AS ({TIMED_READINGS_SQL}),
judged AS (
    SELECT corridor, corridors.lat, corridors.lon, CASE
        WHEN max(reading_time) IS NULL THEN 'never'
        WHEN max(reading_time) + INTERVAL 3 HOURS < (SELECT max(reading_time) FROM timed)
        THEN 'stale' ELSE 'fresh' END AS status
    FROM corridors LEFT JOIN timed USING (corridor)
    WHERE corridors.lat BETWEEN -90 AND 90
    GROUP BY corridor, corridors.lat, corridors.lon
),
nearest AS (
    SELECT gap.corridor, gap.status, other.corridor AS donor, CASE WHEN donor IS NOT NULL THEN
        2 * 6371 * asin(sqrt(least(1, sin(radians(other.lat - gap.lat) / 2) ** 2
            + cos(radians(gap.lat)) * cos(radians(other.lat))
            * sin(radians(other.lon - gap.lon) / 2) ** 2))) END AS distance_km
    FROM judged gap LEFT JOIN judged other ON other.status = 'fresh'
    WHERE gap.status <> 'fresh'
    QUALIFY row_number() OVER (PARTITION BY gap.corridor ORDER BY round(distance_km, 9), donor) = 1
)
SELECT corridor, status, donor, distance_km, ts, {MEASUREMENTS}, road,
       CASE WHEN donor IS NOT NULL THEN risk_score END AS risk_score
FROM (
    SELECT *, {_POINTS}
    FROM nearest
    LEFT JOIN (SELECT * RENAME (corridor AS donor) FROM ({latest("timed")})) USING (donor)
    LEFT JOIN (SELECT corridor, road, incident_count FROM ({risk(_CORRIDORS_AS_READINGS)})) USING (corridor)
)"""
