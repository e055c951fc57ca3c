"""Business rules: categories, keywords, score weights and thresholds."""

from dataclasses import dataclass

COLLISION = "Collision"
OTHER = "Other"

KeywordRules = tuple[tuple[str, tuple[str, ...]], ...]

# Incident categories and their keywords, in priority order. The first matching rule applies.
KEYWORD_RULES: KeywordRules = (
    (COLLISION, ("collision", "crash")),
    ("Disabled Vehicle", ("disabled", "stalled")),
    ("Roadwork", ("roadwork", "construction")),
    ("Debris", ("debris",)),
    ("Weather Event", ("weather", "ice", "snow", "fog")),
)
CATEGORIES = (*(category for category, _ in KEYWORD_RULES), OTHER)

# Fields extracted from incident descriptions, and the patterns used by the offline rules.
EXTRACTED_FIELDS = ("road", "direction", "severity", "involves_emergency_vehicles")
ROUTE_PATTERN = "[A-Z]{1,3}-[0-9]+"
DIRECTIONS = ("NORTHBOUND", "SOUTHBOUND", "EASTBOUND", "WESTBOUND")
SEVERITIES = ("SEVERE", "MAJOR", "MINOR")
EMERGENCY_SERVICES = ("POLICE", "AMBULANCE", "FIRE", "EMS")

# Minimum incident count for a road's history to be considered reliable.
MIN_INCIDENTS = 5
# Shorter road keys, such as a bare route number, would match far too many corridors.
MIN_KEY_LENGTH = 3
# The number of corridors that get an alert.
ALERT_COUNT = 8


@dataclass(frozen=True)
class ScoreRules:
    """Weights and thresholds for the risk score."""

    max_score: int = 100
    incidents_per_point: int = 50
    max_history_points: int = 40
    # Points for WMO weather codes, most severe tier first.
    weather_tiers: tuple[tuple[int, tuple[int, ...]], ...] = (
        (40, (95, 96, 99)),  # thunderstorm
        (30, (65, 75, 82, 86)),  # heavy rain or snow
        (25, (45, 48)),  # fog
        (20, (63, 73, 81, 85)),  # moderate rain or snow
        (10, (51, 53, 55, 61, 71, 80)),  # drizzle, light rain or snow
    )
    points_per_condition: int = 10
    wind_above_kmh: float = 40.0
    precip_above_mm: float = 5.0
    temp_below_c: float = 0.0

    @property
    def storm_codes(self) -> tuple[int, ...]:
        """The weather codes in the two highest-scoring tiers."""
        top_tiers = sorted(self.weather_tiers, reverse=True)[:2]
        return tuple(code for _, codes in top_tiers for code in codes)


DEFAULT_SCORING = ScoreRules()
