"""Names of the tables and views that the jobs maintain in their namespace."""

# Historical tables, each derived from the previous one.
INCIDENTS_RAW = "incidents_raw"
INCIDENTS_TYPED = "incidents_typed"
INCIDENTS_ENRICHED = "incidents_enriched"
ROAD_PRIORS = "road_priors"

# Live readings, and the views that join them to historical data (all readings, and latest only).
WEATHER_LIVE = "weather_live"
CORRIDOR_RISK = "corridor_risk"
CURRENT_RISK = "current_risk"

# Audit log of every poll.
POLL_REQUESTS = "poll_requests"
POLL_SCORES = "poll_scores"
POLL_ALERTS = "poll_alerts"

# Tables that new exports are merged into.
INCIDENTS_CURRENT = "incidents_current"
ROAD_TALLIES = "road_tallies"
DESCRIPTION_CACHE = "description_cache"
MODEL_ANSWERS = "model_answers"

# Quarantined and rejected rows.
INCIDENT_QUARANTINE = "incident_quarantine"
INCIDENT_REJECTS = "incident_rejects"
LANDING_QUARANTINE = "landing_quarantine"
READING_QUARANTINE = "reading_quarantine"

# Tables and views maintained by streaming queries.
WEATHER_CLEAN = "weather_clean"
WEATHER_LATEST = "weather_latest"
WEATHER_HOURLY = "weather_hourly"
RISK_PERIODS = "risk_periods"
STORM_SLOTS = "storm_slots"
ROAD_HOURS = "road_hours"
LIVE_SCORES = "live_scores"
LIVE_RISK = "live_risk"
LIVE_ALERTS = "live_alerts"
