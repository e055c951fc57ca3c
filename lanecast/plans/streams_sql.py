"""Final streaming results in DuckDB SQL, computed from views named after the input tables."""

from lanecast.plans.analysis_sql import ROAD_READINGS_SQL, TIMED_SCORES_SQL
from lanecast.plans.history_sql import DESCRIBED_INCIDENTS_SQL, INCIDENT_UPSERT_SQL
from lanecast.plans.risk_sql import CORRIDOR_RISK_SQL, with_alert_flag
from lanecast.plans.weather_sql import LATEST_WEATHER_SQL, TIMED_READINGS_SQL

STREAM_RISK_SQL = with_alert_flag(CORRIDOR_RISK_SQL)

STREAM_LATEST_UPSERT_SQL = f"""
SELECT *
FROM ({LATEST_WEATHER_SQL})
JOIN (
    SELECT corridor, count(*) AS readings_seen FROM weather_readings GROUP BY corridor
) USING (corridor)"""

STREAM_DEDUP_READINGS_SQL = (
    f"SELECT DISTINCT * EXCLUDE (reading_time) FROM ({TIMED_READINGS_SQL})"
)

STREAM_WEATHER_WINDOWS_SQL = f"""
SELECT corridor, date_trunc('hour', reading_time) AS hour_start, count(*) AS readings,
       avg(precip_mm) AS avg_precip_mm, max(precip_mm) AS max_precip_mm,
       max(wind_kmh) AS max_wind_kmh, min(temp_c) AS min_temp_c
FROM ({TIMED_READINGS_SQL})
GROUP BY corridor, hour_start"""

STREAM_RISK_WINDOWS_SQL = f"""
SELECT corridor, date_trunc('hour', reading_time) - to_hours(back) AS period_start, road,
       count(*) AS readings, avg(risk_score) AS avg_risk_score, max(risk_score) AS max_risk_score
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM ({TIMED_SCORES_SQL}))
GROUP BY corridor, period_start, road"""

STREAM_STORM_SESSIONS_SQL = f"""
WITH severe AS (
    SELECT *, lag(reading_time) OVER (PARTITION BY corridor ORDER BY reading_time) AS previous
    FROM ({TIMED_READINGS_SQL})
    WHERE weather_code IN (65, 75, 82, 86, 95, 96, 99)
),
placed AS (
    SELECT *, max(reading_time)
        FILTER (previous IS NULL OR reading_time > previous + INTERVAL 2 HOUR)
        OVER (PARTITION BY corridor ORDER BY reading_time) AS first_at
    FROM severe
)
SELECT corridor, first_at, max(reading_time) AS last_at, count(*) AS readings,
       max(precip_mm) AS max_precip_mm, max(wind_kmh) AS max_wind_kmh
FROM placed
GROUP BY corridor, first_at"""

STREAM_INCIDENT_WEATHER_SQL = f"""
SELECT *
FROM (
    SELECT road, date_trunc('hour', start_time) AS hour_start, count(*) AS incident_count,
           count(*) FILTER (incident_category = 'Collision') AS collisions
    FROM ({DESCRIBED_INCIDENTS_SQL})
    GROUP BY road, hour_start
)
JOIN (
    SELECT road, date_trunc('hour', reading_time) AS hour_start, count(*) AS readings,
           max(precip_mm) AS max_precip_mm, min(temp_c) AS min_temp_c
    FROM ({ROAD_READINGS_SQL})
    GROUP BY road, hour_start
) USING (road, hour_start)"""

STREAM_INCIDENT_UPSERT_SQL = INCIDENT_UPSERT_SQL
