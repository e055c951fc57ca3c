"""Weather queries in DuckDB SQL, run against views named after the input tables."""

MEASUREMENTS = "temp_c, precip_mm, wind_kmh, weather_code"
GREATEST_MEASUREMENTS = ", ".join(
    f"{name} DESC NULLS LAST" for name in MEASUREMENTS.split(", ")
)

READING_TIME = r"""CASE
    WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?')
    AND ts NOT LIKE '0000%' THEN try_cast(ts AS TIMESTAMP) END"""


def to_utc_sql(timestamp_expr: str) -> str:
    """Build SQL that converts a timestamp to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def _json_object_sql(json_expr: str) -> str:
    return f"CASE WHEN try(json_type({json_expr})) = 'OBJECT' THEN {json_expr} END"


def _json_double_sql(path: str) -> str:
    return f"""CASE WHEN json_type(document, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (document ->> '{path}')::DOUBLE END"""


def _json_int_sql(path: str) -> str:
    return f"""CASE WHEN json_type(document, '{path}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(document ->> '{path}' AS INT) END"""


def latest(readings: str) -> str:
    """Build a query that selects the latest row for each corridor from a readings table."""
    return f"""
    SELECT DISTINCT ON (corridor) corridor, ts, {MEASUREMENTS}
    FROM {readings}
    WHERE corridor IS NOT NULL
    ORDER BY corridor, ts DESC NULLS LAST, {GREATEST_MEASUREMENTS}"""


TIMED_READINGS_SQL = f"""
SELECT *, {READING_TIME} AS reading_time
FROM weather_readings
WHERE corridor IS NOT NULL AND reading_time IS NOT NULL"""

CHECKED_RESPONSES_SQL = f"""
SELECT *, coalesce(json_type(document, '$.current') = 'OBJECT', false) AS is_usable
FROM (SELECT *, {_json_object_sql("body")} AS document FROM weather_responses)"""

PARSE_OBSERVATIONS_SQL = f"""
SELECT request_id, strftime({to_utc_sql("fetched_at")}, '%Y-%m-%dT%H:%M:%S.%f') AS ts, corridor, lat, lon,
       {_json_double_sql("$.current.temperature_2m")} AS temp_c,
       coalesce({_json_double_sql("$.current.precipitation")}, 0) AS precip_mm,
       coalesce({_json_double_sql("$.current.wind_speed_10m")}, 0) AS wind_kmh,
       CASE WHEN json_exists(document, '$.current.weather_code')
            THEN {_json_int_sql("$.current.weather_code")} ELSE 0 END AS weather_code
FROM ({CHECKED_RESPONSES_SQL}) JOIN corridors USING (corridor)
WHERE is_usable"""

LANDED_LINES_SQL = rf"""
SELECT file_name, landed_at, document, document ->> '$.ts' AS ts,
       document ->> '$.corridor' AS corridor, {_json_double_sql("$.lat")} AS lat, {_json_double_sql("$.lon")} AS lon,
       {_json_double_sql("$.temp_c")} AS temp_c, {_json_double_sql("$.precip_mm")} AS precip_mm,
       {_json_double_sql("$.wind_kmh")} AS wind_kmh, {_json_int_sql("$.weather_code")} AS weather_code
FROM (
    SELECT *, {_json_object_sql("line")} AS document
    FROM (
        SELECT file_name, landed_at, unnest(regexp_split_to_array(content, '\r?\n')) AS line
        FROM weather_files
    )
    WHERE regexp_matches(line, '\S')
)"""

WEATHER_STREAM_INGEST_SQL = f"""
SELECT * EXCLUDE (file_name, landed_at, document) FROM ({LANDED_LINES_SQL})"""

WEATHER_STREAM_RESUME_SQL = f"""
WITH lines AS (
    SELECT ts, CASE WHEN 2 * epoch_us(landed_at) <= (
        SELECT epoch_us(min(landed_at)) + epoch_us(max(landed_at)) FROM weather_files
    ) THEN 1 ELSE 2 END AS wave
    FROM ({LANDED_LINES_SQL})
)
SELECT run, count(*) FILTER (wave = run) AS rows_added, count(wave) AS rows_total,
       max(ts) AS newest_ts
FROM (VALUES (1), (2), (3)) runs (run) LEFT JOIN lines ON wave <= run
GROUP BY run"""

LANDING_AUDIT_SQL = """
SELECT file_name, (row_number() OVER (ORDER BY file_name DESC))::INT AS position,
       count(*) OVER () AS file_count
FROM weather_files
QUALIFY position <= 5"""

LATEST_WEATHER_SQL = latest("weather_readings")

RECENT_OBSERVATIONS_SQL = f"""
SELECT (row_number() OVER (
    ORDER BY ts DESC NULLS LAST, corridor NULLS LAST, {GREATEST_MEASUREMENTS},
             lat DESC NULLS LAST, lon DESC NULLS LAST
))::INT AS position, *
FROM weather_readings
QUALIFY position <= 10"""

PRECIP_SERIES_SQL = """
SELECT corridor,
       row_number() OVER (PARTITION BY corridor ORDER BY ts, precip_mm NULLS FIRST) AS position,
       ts, precip_mm
FROM weather_readings
WHERE corridor IS NOT NULL AND ts IS NOT NULL"""
