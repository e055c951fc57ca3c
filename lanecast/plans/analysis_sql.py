"""DuckDB reference SQL for the exact analysis queries, over views named after the input tables."""

from lanecast.plans.history_sql import DESCRIBED_INCIDENTS_SQL, ROAD_PRIORS_SQL, upper
from lanecast.plans.reports_sql import correlation
from lanecast.plans.risk_sql import CORRIDOR_ROADS_SQL, RISK_COMPONENTS_SQL
from lanecast.plans.weather_sql import (
    GREATEST_MEASUREMENTS,
    MEASUREMENTS,
    READING_TIME,
    TIMED_READINGS_SQL,
)

ROAD_READINGS_SQL = f"""
SELECT * FROM ({TIMED_READINGS_SQL}) JOIN ({CORRIDOR_ROADS_SQL}) USING (corridor)"""

TIMED_SCORES_SQL = f"""
SELECT *, {READING_TIME} AS reading_time
FROM ({RISK_COMPONENTS_SQL})
WHERE reading_time IS NOT NULL"""

INCIDENT_WEATHER_ASOF_SQL = f"""
SELECT incident_id, road, start_time, duration_min, incident_category, corridor, reading_time,
       {MEASUREMENTS}
FROM (SELECT *, row_number() OVER () AS number FROM ({DESCRIBED_INCIDENTS_SQL}))
JOIN ({ROAD_READINGS_SQL}) USING (road)
WHERE reading_time BETWEEN start_time - INTERVAL 2 HOUR AND start_time
QUALIFY 1 = row_number() OVER (
    PARTITION BY number ORDER BY reading_time DESC, corridor, {GREATEST_MEASUREMENTS}
)"""

INCIDENT_PRECIP_CORRELATION_SQL = f"""
SELECT coalesce(incident_category, 'All') AS incident_category, count(*) AS n,
       {correlation("precip_mm", "duration_min")} AS correlation,
       avg(duration_min) FILTER (precip_mm > 0) AS avg_wet_min,
       avg(duration_min) FILTER (precip_mm <= 0) AS avg_dry_min
FROM ({INCIDENT_WEATHER_ASOF_SQL})
WHERE precip_mm IS NOT NULL AND duration_min IS NOT NULL
GROUP BY ROLLUP (incident_category)"""

HOURLY_OUTCOMES_SQL = f"""
WITH hours AS (
    SELECT corridor, road, date_trunc('hour', reading_time) AS hour_start,
           max(history_points) AS history_points, max(weather_points) AS weather_points,
           max(condition_points) AS condition_points, max(risk_score) AS risk_score
    FROM ({TIMED_SCORES_SQL})
    GROUP BY ALL
)
SELECT *, EXISTS (
    FROM ({DESCRIBED_INCIDENTS_SQL}) incident
    WHERE incident.road = hours.road
      AND date_trunc('hour', start_time) = hour_start + INTERVAL 1 HOUR
) AS hit
FROM hours"""

RISK_BACKTEST_SQL = f"""
SELECT risk_score // 10 * 10 AS score_band, count(*) AS corridor_hours,
       count(*) FILTER (hit) AS hits, hits / corridor_hours AS hit_rate
FROM ({HOURLY_OUTCOMES_SQL})
GROUP BY score_band"""

ALERT_THRESHOLD_CURVE_SQL = f"""
WITH outcomes AS ({HOURLY_OUTCOMES_SQL})
SELECT threshold, count(*) AS alerted_hours, count(*) FILTER (hit) AS hits,
       hits / alerted_hours AS precision,
       hits / nullif((SELECT count(*) FROM outcomes WHERE hit), 0) AS recall
FROM (SELECT DISTINCT risk_score AS threshold FROM outcomes)
JOIN outcomes ON risk_score >= threshold
GROUP BY threshold"""

HIGH_RISK_EPISODES_SQL = f"""
WITH points AS (
    SELECT corridor, reading_time, max(risk_score) AS score FROM ({TIMED_SCORES_SQL}) GROUP BY ALL
),
cleared AS (
    SELECT *, min(reading_time) FILTER (score < 50)
        OVER (PARTITION BY corridor ORDER BY reading_time DESC) AS cleared_at
    FROM points
)
SELECT corridor, min(reading_time) AS started_at, max(reading_time) AS last_high_at, cleared_at,
       count(*) AS point_count, max(score) AS peak_score
FROM cleared
WHERE score >= 50
GROUP BY corridor, cleared_at"""

_FROM_KNOWN_ROADS_SQL = f"""
FROM ({DESCRIBED_INCIDENTS_SQL})
WHERE start_time IS NOT NULL AND road IN (SELECT road FROM ({ROAD_PRIORS_SQL}))"""

ROAD_WEEK_PROFILE_SQL = f"""
SELECT road, dow, hour, count(*) AS n, n / sum(n) OVER (PARTITION BY road) AS share
{_FROM_KNOWN_ROADS_SQL}
GROUP BY road, dow, hour"""

ROAD_DAILY_TREND_SQL = f"""
WITH days AS (
    SELECT road, start_time::DATE AS start_date, count(*) AS n {_FROM_KNOWN_ROADS_SQL} GROUP BY ALL
),
pairs AS (
    SELECT today.*, today.start_date - earlier.start_date AS age, earlier.n AS earlier_n
    FROM days today JOIN days earlier USING (road)
)
SELECT road, start_date, n,
       sum(CASE WHEN age BETWEEN 0 AND 6 THEN earlier_n ELSE 0 END)::BIGINT AS last_7_days,
       sum(CASE WHEN age BETWEEN 7 AND 13 THEN earlier_n ELSE 0 END)::BIGINT AS previous_7_days
FROM pairs
GROUP BY road, start_date, n"""

SECONDARY_INCIDENTS_SQL = f"""
WITH taken AS (
    SELECT * REPLACE ({upper("direction")} AS direction)
    FROM ({DESCRIBED_INCIDENTS_SQL})
    WHERE road IS NOT NULL AND direction IS NOT NULL
)
SELECT incident_id, road, direction, start_time, end_time, (
    SELECT count(*) FROM taken later
    WHERE later.road = collision.road AND later.direction = collision.direction
      AND later.start_time > collision.start_time AND later.start_time <= collision.end_time
) AS followers
FROM taken collision
WHERE incident_category = 'Collision' AND duration_min >= 0"""

ROAD_DISRUPTION_PERIODS_SQL = f"""
WITH taken AS (
    SELECT road, start_time, end_time
    FROM ({DESCRIBED_INCIDENTS_SQL})
    WHERE road IS NOT NULL AND duration_min > 0
),
starts AS (
    SELECT road, start_time, max(end_time) AS end_time, count(*) AS n FROM taken GROUP BY ALL
),
inspected AS (
    SELECT starts.*, count(*) FILTER (other.end_time > starts.start_time) AS open_now,
           min(other.start_time) AS earliest_touching
    FROM starts JOIN taken other
      ON other.road = starts.road AND starts.start_time BETWEEN other.start_time AND other.end_time
    GROUP BY ALL
),
placed AS (
    SELECT *, max(start_time) FILTER (earliest_touching = start_time)
        OVER (PARTITION BY road ORDER BY start_time) AS period_start
    FROM inspected
)
SELECT road, period_start, max(end_time) AS period_end, sum(n)::BIGINT AS incident_count,
       max(open_now) AS peak_open
FROM placed
GROUP BY road, period_start"""

DURATION_PERCENTILES_SQL = f"""
SELECT incident_category, count(*) AS n, quantile_cont(duration_min, 0.5) AS p50_min,
       quantile_cont(duration_min, 0.9) AS p90_min, quantile_cont(duration_min, 0.99) AS p99_min,
       max(duration_min) AS longest_min
FROM ({DESCRIBED_INCIDENTS_SQL})
WHERE duration_min IS NOT NULL
GROUP BY incident_category"""
