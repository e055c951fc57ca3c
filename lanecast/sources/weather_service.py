"""Weather service client that sends requests from Spark tasks."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lanecast.schemas import CORRIDORS

TIMEOUT_SECONDS = 8.0

# Maps measurement columns to the service's field names.
SERVICE_FIELDS = {
    "temp_c": "temperature_2m",
    "precip_mm": "precipitation",
    "wind_kmh": "wind_speed_10m",
    "weather_code": "weather_code",
}

_RESPONSE_SCHEMA = (
    f"{CORRIDORS}, fetched_at timestamp, http_status int, body string, error string"
)
_ARROW_RESPONSE_SCHEMA = pa.schema(
    {
        "corridor": pa.string(),
        "lat": pa.float64(),
        "lon": pa.float64(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class ServiceResponse:
    """A raw service response. If ``fetched_at`` is None, the poller uses the current time."""

    body: str
    http_status: int | None = None
    fetched_at: datetime | None = None


# Takes a corridor row and a timeout in seconds. Raises if no response is received.
Transport = Callable[[Mapping[str, Any], float], ServiceResponse]


@dataclass(frozen=True)
class HttpTransport:
    """Fetches the current conditions at a corridor's coordinates from a forecast endpoint."""

    url: str
    opener: Callable = urlopen

    def __call__(self, location: Mapping[str, Any], timeout: float) -> ServiceResponse:
        query = {
            "latitude": location["lat"],
            "longitude": location["lon"],
            "current": ",".join(SERVICE_FIELDS.values()),
        }
        separator = "&" if "?" in self.url else "?"
        try:
            response = self.opener(
                self.url + separator + urlencode(query), timeout=timeout
            )
        except HTTPError as http_error:
            response = http_error
        with response:
            return ServiceResponse(
                response.read().decode(errors="replace"), response.status
            )


def create_corridors_df(
    spark: SparkSession, coordinates: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Create a corridor DataFrame from a mapping of names to (latitude, longitude)."""
    rows = [(name, float(lat), float(lon)) for name, (lat, lon) in coordinates.items()]
    return spark.createDataFrame(rows, CORRIDORS)


def fetch_responses(
    corridors: DataFrame,
    transport: Transport,
    num_tasks: int | None = None,
    requests_per_task: int = 4,
    timeout: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """Send one request per corridor, without retries, and return each response or its ``error``.

    Concurrency is limited to ``num_tasks * requests_per_task`` requests. Every action on the
    result calls the service again, so materialize it before further use.
    """

    def fetch_response(location: dict[str, Any]) -> dict[str, Any]:
        try:
            response = transport(location, timeout)
        except Exception as exc:
            result = {"error": f"{type(exc).__name__}: {exc}", "fetched_at": None}
        else:
            result = vars(response)
        corridor_fields = {name: location[name] for name in ("corridor", "lat", "lon")}
        return {
            **corridor_fields,
            **result,
            "fetched_at": result["fetched_at"] or datetime.now(UTC),
        }

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(requests_per_task) as pool:
            for batch in batches:
                responses = list(pool.map(fetch_response, batch.to_pylist()))
                yield pa.RecordBatch.from_pylist(responses, _ARROW_RESPONSE_SCHEMA)

    num_tasks = num_tasks or corridors.sparkSession.sparkContext.defaultParallelism
    return corridors.repartition(num_tasks, "corridor").mapInArrow(
        fetch_partition, _RESPONSE_SCHEMA
    )
