"""Input schemas as DDL strings. Explicit schemas avoid an extra pass for schema inference."""

INCIDENT_COLUMNS = (
    "incident_id",
    "n_tmc",
    "direction",
    "road_inc",
    "road_tmc",
    "start_time",
    "end_time",
    "description",
    "weather",
)
INCIDENTS = ", ".join(f"{name} string" for name in INCIDENT_COLUMNS)

MEASUREMENTS = ("temp_c", "precip_mm", "wind_kmh", "weather_code")
READING_COLUMNS = ("ts", "corridor", "lat", "lon", *MEASUREMENTS)
READINGS = (
    "ts string, corridor string, lat double, lon double, "
    "temp_c double, precip_mm double, wind_kmh double, weather_code int"
)

CORRIDORS = "corridor string, lat double, lon double"

RESPONSES = (
    "request_id bigint, corridor string, fetched_at timestamp, "
    "http_status int, body string, error string"
)

LABELS = (
    "label_id bigint, description string, category string, severity string, "
    "involves_emergency_vehicles boolean, holdout boolean"
)

# Archives hold one row per file, with the whole file in `content`.
INCIDENT_ARCHIVE = "file_name string, content string"
WEATHER_ARCHIVE = "file_name string, landed_at timestamp, content string"
