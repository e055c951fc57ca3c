"""Access to the input tables in a folder and the derived DataFrames shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from lanecast import schemas
from lanecast.operators.descriptions import count_descriptions
from lanecast.operators.incidents import enrich_incidents, parse_incident_times
from lanecast.operators.matching import Match
from lanecast.operators.priors import road_priors
from lanecast.operators.risk import corridor_risk, corridor_roads
from lanecast.operators.risk_history import hourly_outcomes
from lanecast.session import configure
from lanecast.sources.folders import NO_AGE_LIMIT_OPTIONS, restore_to_scratch
from lanecast.sources.incident_csv import read_incident_exports
from lanecast.sources.storage import file_size, materialize

# Each table is a Parquet file, or a folder of them, named `<table>.parquet`.
INPUT_TABLES = {
    "incidents": schemas.INCIDENTS,
    "incident_files": schemas.INCIDENT_ARCHIVE,
    "description_labels": schemas.LABELS,
    "corridors": schemas.CORRIDORS,
    "weather_responses": schemas.RESPONSES,
    "weather_files": schemas.WEATHER_ARCHIVE,
    "weather_readings": schemas.READINGS,
}


class Dataset:
    """Reader for the input tables in a folder. The constructor configures the Spark session."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        """Return the Parquet path of an input table."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self.spark.read.schema(INPUT_TABLES[table]).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        """Read an input table as a streaming file source."""
        path = self.path(table)
        if file_size(self.spark, path) is not None:
            # The streaming file source only accepts a single file as a glob pattern.
            path = f"{self.folder}/{{{table}.parquet}}"
        return (
            self.spark.readStream.schema(INPUT_TABLES[table])
            .options(**NO_AGE_LIMIT_OPTIONS)
            .parquet(path)
        )

    def restored(self, archive_table: str) -> str:
        """Restore an archive table's files to a new scratch folder and return its path."""
        return restore_to_scratch(self.read(archive_table))

    def exports(self) -> DataFrame:
        """Read the archived CSV exports, including each record's ``source_file``."""
        return read_incident_exports(self.spark, self.restored("incident_files"))

    def descriptions(self) -> DataFrame:
        """Return each distinct non-null incident description with its row count."""
        return count_descriptions(
            self.read("incidents").filter("description IS NOT NULL")
        )

    def typed(self) -> DataFrame:
        """Return the incident history with parsed timestamps."""
        return parse_incident_times(self.read("incidents"))

    def enriched(self) -> DataFrame:
        """Return incidents that have a description, enriched by the offline rules."""
        return enrich_incidents(self.typed())

    def priors(self) -> DataFrame:
        """Compute road priors from the enriched incidents."""
        return road_priors(self.enriched())

    def roads(self) -> DataFrame:
        """Return each polled corridor's matched road and that road's incident count."""
        return corridor_roads(self.read("weather_readings"), self.priors())

    def risk(
        self, match: Match = "contains", keep_unmatched: bool = False
    ) -> DataFrame:
        """Compute the current risk score for each corridor."""
        priors = materialize(
            self.priors().select("road", "incident_count", "avg_duration_min")
        )
        readings = self.read("weather_readings")
        return corridor_risk(
            readings, priors, match=match, keep_unmatched=keep_unmatched
        )

    def scores(self) -> DataFrame:
        """Return :meth:`risk` without the mean duration, to avoid parsing incident timestamps."""
        return corridor_risk(self.read("weather_readings"), self.priors()).drop(
            "avg_duration_min"
        )

    def outcomes(self) -> DataFrame:
        """Return each corridor's hourly risk score and whether an incident followed."""
        return hourly_outcomes(
            self.read("weather_readings"), self.roads(), self.enriched()
        )
