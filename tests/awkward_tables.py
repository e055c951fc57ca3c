"""Generators for small input tables that cover edge cases.

All data is synthetic, including the malformed lines and responses. Values are sampled from
short lists so that ties and exact boundary values occur frequently.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lanecast.plans.dataset import INPUT_TABLES
from lanecast.rules import CATEGORIES, SEVERITIES
from lanecast.schemas import INCIDENT_COLUMNS, READING_COLUMNS

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Late on the day before a leap day, so that timestamps cross day and month boundaries.
BASE_TIME = datetime(2024, 2, 28, 20, 0, tzinfo=UTC)

ROADS = ["T-48"] * 9 + [
    "t-48",
    "T 48",
    "T.48",
    "T-483",
    "T-4",
    "Orven",
    "Große Str",
    "%",
    "",
    None,
]
MAPPED_ROADS = ["T-48", "OLD PIKE", "NEW PIKE", "Orven", "--", None]
LISTED_CORRIDORS = [
    "T-48 (Orven)",
    "T-48 (Dale)",
    "T-483",
    "T-48 / T-48 (Loop)",
    "GROSSE STR (Sør)",
    "T-4 (Short)",
    "Z-9 (Nowhere)",
    "(T-48)",
    "T",
    "Never polled",
]
POLLED_CORRIDORS = ["T-48 (Dale)"] * 6 + LISTED_CORRIDORS[:-1] + ["t-483 ", "", None]
DESCRIPTIONS = [
    "Collision",
    "Collision",
    "Severe crash on T-48 northbound, ambulance on scene",
    'minor CRASH, caller says "slow going"',
    "Police activity near ABCD-12, then t-483 westbound",
    "Signs installed; majority of lanes open",
    "ice-covered bridge, MAJOR delays, xT-4x",
    "Disabled bus near construction – bonfire nearby 🚧",
    "Debris on T-48A, later T-4 SOUTHBOUNDEASTBOUND",
    "crashes",
    "# roadwork ",
    "no change | " * 120 + "fog",
    "",
    "  ",
    None,
]
BAD_TIMES = [
    None,
    "",
    "pending",
    "2/30/2024 1:00",
    "2/29/2023 1:00",
    "2/28/24 8:00",
    "2/28/2024 8:00:30",
    "2/28/2024 24:00",
    " 2/28/2024 8:00",
    "002/28/2024 8:00",
    "2/28/2024 8:0",
]
BAD_ISO_TIMESTAMPS = [
    None,
    "",
    "0000-00-00T00:00:00",
    "2024-02-28T24:00:00",
    "2024-02-28 21:00:00",
    "2024-02-28T21:00:00Z",
    "2024-02-28T21:00:00.1234567",
    "2024-02-28T21:00",
]
BAD_RESPONSE_BODIES = [
    None,
    "",
    "<html>busy</html>",
    '{"error": true}',
    '{"current": null}',
    '{"current": [1]}',
    '{"current": {"precipitation": 1}',
    '{"current": {}} trailing',
    '[{"current": {}}]',
    "{'current': {}}",
    '{"hourly": {"current": {}}}',
]
BAD_LINES = [
    "",
    "  ",
    "retrying",
    '{"ts": "2024-03-01T0',
    '{"corridor": "T"}{"lat": 1}',
    "{}",
]
EDGE_CASE_FIELDS = [{"wind_kmh": "n/a"}, {"weather_code": 3.5}, {"lon": 2, "x": 1}]


def _format_export_time(timestamp: datetime) -> str:
    return f"{timestamp.month}/{timestamp.day}/{timestamp.year} {timestamp.hour}:{timestamp.minute:02}"


def _generate_incident(rng: random.Random) -> tuple:
    start = BASE_TIME + timedelta(
        days=rng.choice([0, 0, 0, 0, 1, -3, -6, -7, -13, -14]),
        minutes=10 * rng.randrange(50),
    )
    end = start + timedelta(
        minutes=rng.choice([-10, 0, 1, 10, 10, 10, 20, 25, 30, 240])
    )
    if rng.random() < 0.01:
        end += timedelta(days=3)
    timestamps = [
        rng.choice(BAD_TIMES) if rng.random() < 0.1 else _format_export_time(t)
        for t in (start, end)
    ]
    return (
        None if rng.random() < 0.03 else str(rng.randrange(500)),
        rng.choice(["1", "2", None]),
        rng.choice(["NORTHBOUND", "NORTHBOUND", "Northbound", "NB", " ", None]),
        rng.choice(ROADS) if rng.random() < 0.9 else f"Lane {rng.randrange(14)}",
        rng.choice(MAPPED_ROADS) if rng.random() < 0.3 else None,
        *timestamps,
        rng.choice(DESCRIPTIONS),
        rng.choice(["Rain", "RAIN", "Rain ", None]),
    )


def _generate_measurements(rng: random.Random) -> tuple:
    return (
        rng.choice([-0.5, 0.0, 12.5, None]),
        rng.choice([0.0, 0.1, 5.0, 5.1, None]),
        rng.choice([0.0, 40.0, 40.1, None]),
        rng.choice([0, 45, 51, 63, 66, 65, 86, 95, 99, 99, None]),
    )


def _generate_reading(rng: random.Random) -> tuple:
    reading_time = BASE_TIME + timedelta(
        days=rng.choice([0, 0, 0, 1]),
        hours=rng.randrange(8),
        seconds=rng.choice([0, 0, 0, 0.000001, -0.5, 30, 90, 599, 600]),
    )
    ts = reading_time.strftime("%Y-%m-%dT%H:%M:%S.%f")
    ts = rng.choice([ts, ts.rstrip("0").rstrip(".")])
    ts = rng.choice(BAD_ISO_TIMESTAMPS) if rng.random() < 0.08 else ts
    return (
        ts,
        rng.choice(POLLED_CORRIDORS),
        rng.choice([1.5, None]),
        2.5,
        *_generate_measurements(rng),
    )


def _format_csv_field(value: str | None) -> str:
    if value is None:
        return ""
    needs_quotes = value == "" or "," in value or '"' in value
    return '"' + value.replace('"', '\\"') + '"' if needs_quotes else value


def _generate_csv_content(rng: random.Random, num_records: int) -> str:
    lines = [",".join((*INCIDENT_COLUMNS, "lanes_closed"))]
    for _ in range(num_records):
        fields = [*map(_format_csv_field, _generate_incident(rng)), "1", "surplus"]
        lines.append(",".join(fields[: rng.choice([0, 4, 10, 10, 10, 10, 10, 11])]))
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(lines) + rng.choice([line_ending, ""])


def _generate_landing_line(rng: random.Random) -> str:
    if rng.random() < 0.15:
        return rng.choice(BAD_LINES)
    fields = dict(zip(READING_COLUMNS, _generate_reading(rng), strict=True))
    fields.update(rng.choice([{}, {}, *EDGE_CASE_FIELDS]))
    return json.dumps(
        {name: value for name, value in fields.items() if rng.random() < 0.95}
    )


def _generate_response_body(rng: random.Random) -> str | None:
    if rng.random() < 0.45:
        return rng.choice(BAD_RESPONSE_BODIES)
    field_names = ("temperature_2m", "precipitation", "wind_speed_10m", "weather_code")
    measurements = zip(field_names, _generate_measurements(rng), strict=True)
    current = {name: value for name, value in measurements if rng.random() < 0.7}
    return json.dumps({"hourly": {"weather_code": [95]}, "current": current})


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    incidents = [_generate_incident(rng) for _ in range(700)]
    readings = [_generate_reading(rng) for _ in range(700)]
    export_names = ["b.csv", "a b+c%20.csv", "é.csv", "B.csv", "header_only.csv"]
    return {
        "incidents": incidents + incidents[:40] + [(None,) * len(INCIDENT_COLUMNS)],
        "weather_readings": readings + readings[:40] + [(None,) * len(READING_COLUMNS)],
        # Multiple corridors can have the same coordinates.
        "corridors": [
            (name, 50.0 + i // 2, 8.0) for i, name in enumerate(LISTED_CORRIDORS)
        ],
        "incident_files": [
            (name, _generate_csv_content(rng, num_records))
            for name, num_records in zip(export_names, [70, 70, 70, 70, 0], strict=True)
        ],
        "weather_files": [
            (
                f"weather {file_index}+.json",
                BASE_TIME + timedelta(hours=file_index, minutes=10),
                "\n".join(
                    _generate_landing_line(rng)
                    for _ in range(0 if file_index in (2, 8) else 25)
                ),
            )
            for file_index in range(11)
        ],
        "weather_responses": [
            (
                request_id,
                rng.choice(POLLED_CORRIDORS[:-1]),
                BASE_TIME
                + timedelta(days=1, hours=7, seconds=rng.randrange(12) * 150.25),
                rng.choice([200, 500, None]),
                _generate_response_body(rng),
                rng.choice([None, "timed out"]),
            )
            for request_id in rng.sample(range(1000), 300)
        ],
        "description_labels": [
            (
                label_id,
                rng.choice(DESCRIPTIONS[:-1]),
                rng.choice(CATEGORIES),
                rng.choice([*SEVERITIES, None]),
                rng.choice([True, False, None]),
                rng.random() < 0.2,
            )
            for label_id in range(80)
        ],
    }


def write(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are empty."""
    for name, ddl in INPUT_TABLES.items():
        column_types = dict(column.split() for column in ddl.split(", "))
        schema = pa.schema(
            {
                column: ARROW_TYPES[data_type]
                for column, data_type in column_types.items()
            }
        )
        rows = [
            dict(zip(column_types, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
