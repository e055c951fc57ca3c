"""The data quality queries in DuckDB SQL, over views named after the input tables."""

from lanecast.plans.history_sql import (
    CATEGORY,
    INCIDENTS_ENRICHED_SQL,
    ROAD_PRIORS_NORMALIZED_SQL,
    incident_time_sql,
    key,
)
from lanecast.plans.risk_sql import (
    CONTAINMENT_JOIN_SQL,
    CORRIDOR_RISK_EXACT_SQL,
    CORRIDOR_RISK_KEEP_UNMATCHED_SQL,
)
from lanecast.plans.weather_sql import (
    CHECKED_RESPONSES_SQL,
    LANDED_LINES_SQL,
    READING_TIME,
    TIMED_READINGS_SQL,
    to_utc_sql,
)

INCIDENT_VALIDATION_SQL = f"""
WITH inspected AS (
    SELECT *, {incident_time_sql("start_time")} AS began, {incident_time_sql("end_time")} AS ended,
           count(incident_id) OVER (PARTITION BY incident_id) AS copies
    FROM incidents
),
counts AS (
    SELECT count(*) AS total_rows,
           count(*) - count(incident_id) AS missing_id,
           count(*) - count(road_inc) AS missing_road,
           count(*) - count(description) AS missing_description,
           count(*) - count(start_time) AS missing_start,
           count(*) - count(end_time) AS missing_end,
           count(start_time) - count(began) AS bad_start,
           count(end_time) - count(ended) AS bad_end,
           count(*) FILTER (ended < began) AS negative_duration,
           count(*) FILTER (copies > 1) AS repeated_id
    FROM inspected
)
SELECT check_name, failed_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME check_name VALUE failed_rows)"""

LANDING_VALIDATION_SQL = f"""
WITH lines AS (
    SELECT file_name, CASE
        WHEN document IS NULL THEN 'malformed'
        WHEN corridor IS NULL OR {READING_TIME} IS NULL THEN 'incomplete'
        WHEN {READING_TIME} + INTERVAL 10 MINUTE < {to_utc_sql("landed_at")} THEN 'late'
        ELSE 'timely' END AS class
    FROM ({LANDED_LINES_SQL})
)
SELECT file_name, count(class) AS line_count,
       count(*) FILTER (class = 'malformed') AS malformed,
       count(*) FILTER (class = 'incomplete') AS incomplete,
       count(*) FILTER (class = 'late') AS late,
       count(*) FILTER (class = 'timely') AS timely
FROM weather_files LEFT JOIN lines USING (file_name)
GROUP BY file_name"""

POLL_HEALTH_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY corridor ORDER BY fetched_at, request_id) AS number
    FROM ({CHECKED_RESPONSES_SQL})
),
streaks AS (
    SELECT *, number - max(CASE WHEN is_usable THEN number ELSE 0 END)
        OVER (PARTITION BY corridor ORDER BY number) AS streak
    FROM numbered
)
SELECT corridor, count(*) AS requests, count(*) FILTER (is_usable) AS usable,
       count(*) - count(body) AS no_answer, count(body) FILTER (NOT is_usable) AS bad_answer,
       max({to_utc_sql("fetched_at")}) FILTER (is_usable) AS last_usable_at,
       max(streak) AS longest_failure_run
FROM streaks
GROUP BY corridor"""

CORRIDOR_FRESHNESS_SQL = f"""
WITH gaps AS (
    SELECT *, date_diff(
        'microsecond',
        lag(reading_time) OVER (PARTITION BY corridor ORDER BY reading_time),
        reading_time
    ) / 6e7 AS gap_min
    FROM (SELECT DISTINCT corridor, reading_time FROM ({TIMED_READINGS_SQL}))
),
polled AS (
    SELECT corridor, max(reading_time) AS last_reading, max(gap_min) AS longest_gap_min
    FROM gaps
    GROUP BY corridor
)
SELECT corridor, lat IS NOT NULL AS listed, last_reading,
       date_diff('microsecond', last_reading, max(last_reading) OVER ()) / 6e7 AS age_min,
       longest_gap_min,
       CASE WHEN age_min IS NULL THEN 'never' WHEN age_min > 180 THEN 'stale' ELSE 'fresh' END
           AS status
FROM polled FULL JOIN corridors USING (corridor)"""

CORRIDOR_MATCH_AUDIT_SQL = f"""
SELECT corridor, coalesce(found.n, 0) AS candidates, chosen.road, strict.road AS exact_road,
       chosen.incident_count, pooled.incident_count AS all_spellings_count,
       CASE WHEN chosen.road IS NULL THEN 'unmatched'
            WHEN chosen.road = strict.road THEN 'agrees' ELSE 'doubtful' END AS status
FROM ({CORRIDOR_RISK_KEEP_UNMATCHED_SQL}) chosen
LEFT JOIN ({CORRIDOR_RISK_EXACT_SQL}) strict USING (corridor)
LEFT JOIN (
    SELECT corridor, count(*) AS n FROM ({CONTAINMENT_JOIN_SQL}) GROUP BY corridor
) found USING (corridor)
LEFT JOIN ({ROAD_PRIORS_NORMALIZED_SQL}) pooled ON pooled.road_key = {key("chosen.road")}"""

CATEGORY_CONFUSION_SQL = f"""
SELECT *, n / sum(n) OVER (PARTITION BY category) AS share
FROM (
    SELECT category, {CATEGORY} AS incident_category, count(*) AS n
    FROM description_labels
    GROUP BY ALL
)"""

EXTRACTION_AGREEMENT_SQL = f"""
WITH enriched AS ({INCIDENTS_ENRICHED_SQL}),
compared AS (
    SELECT 'road' AS field, road_inc AS recorded, extracted_road AS extracted FROM enriched
    UNION ALL SELECT 'direction', direction, extracted_direction FROM enriched
)
SELECT field, CASE
    WHEN recorded IS NULL AND extracted IS NULL THEN 'neither'
    WHEN recorded IS NULL THEN 'only_extracted'
    WHEN extracted IS NULL THEN 'only_recorded'
    WHEN {key("recorded")} = {key("extracted")} THEN 'same'
    ELSE 'different' END AS outcome, count(*) AS n
FROM compared
GROUP BY ALL"""
