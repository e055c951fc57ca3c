"""Dashboard datasets, built only from a namespace's stored tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast import tables
from lanecast.operators import reports
from lanecast.operators.readings import precipitation_series
from lanecast.operators.risk import score_latest
from lanecast.rules import COLLISION, DEFAULT_SCORING, ScoreRules
from lanecast.session import run_concurrently
from lanecast.sources.storage import materialize, scratch_scope
from lanecast.sources.warehouse import Warehouse

# Maps each dataset with summary metrics to its row label SQL expression and measure columns.
_DATASET_METRICS = {
    "category_summary": ("incident_category", ["n", "avg_duration_min"]),
    "category_share": ("incident_category", ["share"]),
    "hourly_histogram": ("coalesce(string(hour), 'unknown')", ["n"]),
    "roads_by_collisions": ("road", ["collisions"]),
    "risk_report": ("corridor", ["risk_score", "position"]),
    "dashboard_kpis": ("'all'", ["incident_count", "corridor_count", "max_risk_score"]),
}


def refresh_dashboard(
    warehouse: Warehouse, rules: ScoreRules = DEFAULT_SCORING
) -> dict[str, DataFrame]:
    """Overwrite the seven dataset tables and return them keyed by name.

    Stored categories are used as is, whichever enricher produced them. Scores come from the latest
    readings table, so only the precipitation series scans all readings.
    """
    enriched_df, readings_df = map(
        warehouse.table, (tables.INCIDENTS_ENRICHED, tables.WEATHER_LIVE)
    )
    latest_df, priors_df = map(
        warehouse.table, (tables.WEATHER_LATEST, tables.ROAD_PRIORS)
    )
    collisions_df = reports.roads_by_category(enriched_df, COLLISION).withColumnRenamed(
        "n", "collisions"
    )
    with scratch_scope(warehouse.spark):
        risk_df = materialize(score_latest(latest_df, priors_df, rules))
        builders = {
            "category_summary": lambda: reports.category_summary(enriched_df),
            "category_share": lambda: reports.category_share(enriched_df),
            "hourly_histogram": lambda: reports.hourly_histogram(enriched_df),
            "roads_by_collisions": lambda: collisions_df,
            "risk_report": lambda: reports.risk_report(risk_df),
            "dashboard_kpis": lambda: reports.headline_figures(enriched_df, risk_df),
            "precip_series": lambda: precipitation_series(readings_df),
        }
        stored_dfs = run_concurrently(
            warehouse.spark,
            lambda name: warehouse.replace(name, builders[name]()),
            list(builders),
        )
    return dict(zip(builders, stored_dfs, strict=True))


def read_dashboard_metrics(warehouse: Warehouse) -> DataFrame:
    """Unpivot all datasets except the time series to one row per dataset, item and measure."""

    def unpivot_dataset(name: str, item_expr: str, measures: list[str]) -> DataFrame:
        id_cols = [F.lit(name).alias("dataset"), F.expr(item_expr).alias("item")]
        value_cols = [F.col(measure).cast("double") for measure in measures]
        wide_df = warehouse.table(name).select(*id_cols, *value_cols)
        return wide_df.unpivot(["dataset", "item"], measures, "measure", "value")

    metric_dfs = (
        unpivot_dataset(name, *spec) for name, spec in _DATASET_METRICS.items()
    )
    return reduce(lambda left, right: left.union(right), metric_dfs)
