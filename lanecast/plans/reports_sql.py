"""The report queries in DuckDB SQL, over views named after the input tables."""

from lanecast.plans.history_sql import (
    DESCRIBED_INCIDENTS_SQL,
    MEAN_DURATION,
    ROAD_PRIORS_SQL,
)
from lanecast.plans.risk_sql import CORRIDOR_RISK_SQL, RISK_ORDER_BY


def correlation(x: str, y: str) -> str:
    """Build SQL for the Pearson correlation, yielding null if either column is constant."""
    return f"CASE WHEN count(DISTINCT {x}) > 1 AND count(DISTINCT {y}) > 1 THEN corr({x}, {y}) END"


CATEGORY_SUMMARY_SQL = f"""
SELECT incident_category, count(*) AS n, {MEAN_DURATION} AS avg_duration_min,
       (row_number() OVER (ORDER BY n DESC, incident_category))::INT AS position
FROM ({DESCRIBED_INCIDENTS_SQL})
GROUP BY incident_category"""

CATEGORY_SHARE_SQL = f"""
SELECT incident_category, count(*) AS n, n / sum(n) OVER () AS share
FROM ({DESCRIBED_INCIDENTS_SQL})
GROUP BY incident_category"""

TOP_ROADS_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY incident_count DESC, road))::INT AS position
FROM ({ROAD_PRIORS_SQL})
QUALIFY position <= 10"""

ROADS_BY_COLLISIONS_SQL = f"""
SELECT road, count(*) AS collisions,
       (row_number() OVER (ORDER BY collisions DESC, road))::INT AS position
FROM ({DESCRIBED_INCIDENTS_SQL})
WHERE road IS NOT NULL AND incident_category = 'Collision'
GROUP BY road
QUALIFY position <= 10"""

HIGHEST_RISK_SQL = f"SELECT * FROM ({CORRIDOR_RISK_SQL}) {RISK_ORDER_BY} LIMIT 1"

RISK_REPORT_SQL = f"""
SELECT corridor, road, risk_score, weather_code, temp_c, precip_mm, wind_kmh, incident_count,
       row_number() OVER ({RISK_ORDER_BY}) AS position
FROM ({CORRIDOR_RISK_SQL})"""

HOURLY_HISTOGRAM_SQL = f"""
SELECT hour, count(*) AS n FROM ({DESCRIBED_INCIDENTS_SQL}) GROUP BY hour"""

DURATION_BY_WEATHER_SQL = f"""
SELECT weather AS weather_raw, count(*) AS n, {MEAN_DURATION} AS avg_duration_min
FROM ({DESCRIBED_INCIDENTS_SQL})
GROUP BY weather"""

PRECIP_DURATION_CORRELATION_SQL = f"""
SELECT count(*) AS n, {correlation("precip_mm", "avg_duration_min")} AS correlation
FROM ({CORRIDOR_RISK_SQL})
WHERE precip_mm IS NOT NULL AND avg_duration_min IS NOT NULL"""

DASHBOARD_KPIS_SQL = f"""
SELECT (SELECT count(description) FROM incidents) AS incident_count, count(*) AS corridor_count,
       max(risk_score) AS max_risk_score
FROM ({CORRIDOR_RISK_SQL})"""

ROW_COUNTS_SQL = """
SELECT 'raw' AS stage, count(*) AS row_count FROM incidents
UNION ALL SELECT 'typed', count(*) FROM incidents
UNION ALL SELECT 'enriched', count(description) FROM incidents
UNION ALL SELECT 'weather', count(*) FROM weather_readings"""

_MANUALLY_LABELLED_SQL = f"""
SELECT * REPLACE (coalesce(category, incident_category) AS incident_category)
FROM ({DESCRIBED_INCIDENTS_SQL}) LEFT JOIN (
    SELECT description, arg_max(category, label_id) AS category FROM description_labels GROUP BY ALL
) USING (description)"""

_DASHBOARD_DATASETS = [
    (
        "category_summary",
        CATEGORY_SUMMARY_SQL,
        "incident_category",
        ["n", "avg_duration_min"],
    ),
    ("category_share", CATEGORY_SHARE_SQL, "incident_category", ["share"]),
    (
        "hourly_histogram",
        HOURLY_HISTOGRAM_SQL,
        "coalesce(hour::VARCHAR, 'unknown')",
        ["n"],
    ),
    ("roads_by_collisions", ROADS_BY_COLLISIONS_SQL, "road", ["collisions"]),
    ("risk_report", RISK_REPORT_SQL, "corridor", ["risk_score", "position"]),
    (
        "dashboard_kpis",
        DASHBOARD_KPIS_SQL,
        "'all'",
        ["incident_count", "corridor_count"],
    ),
    ("dashboard_kpis", DASHBOARD_KPIS_SQL, "'all'", ["max_risk_score"]),
]

DASHBOARD_REFRESH_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dataset, {item} AS item, '{measure}' AS measure, {measure}::DOUBLE AS value
    FROM ({sql.replace(DESCRIBED_INCIDENTS_SQL, _MANUALLY_LABELLED_SQL)})"""
    for name, sql, item, measures in _DASHBOARD_DATASETS
    for measure in measures
)
