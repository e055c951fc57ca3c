"""SQL functions that expose the offline rules to analysts."""

from pyspark.sql import SparkSession

from lanecast.functions.scoring import risk_score_sql
from lanecast.functions.text import extracted_fields_sql, keyword_category_sql
from lanecast.functions.wording import fill_template_sql
from lanecast.operators.alerts import ALERT_TEMPLATE
from lanecast.rules import DEFAULT_SCORING, ScoreRules

_RISK_PARAMS_DDL = (
    "precip_mm double, wind_kmh double, weather_code int, incident_count bigint"
)


def register_functions(
    spark: SparkSession, rules: ScoreRules = DEFAULT_SCORING
) -> None:
    """Register temporary SQL functions. Spark inlines them, so they run as native expressions.

    - ``classify_incident(text)``: the keyword category.
    - ``extract_incident_fields(text)``: road, direction, severity and emergency involvement.
    - ``score_risk(temp_c, precip_mm, wind_kmh, weather_code, incident_count)``.
    - ``word_alert(corridor, risk_score, precip_mm, wind_kmh, weather_code, incident_count)``.
    """
    alert_sql = fill_template_sql(ALERT_TEMPLATE)
    definitions = {
        "classify_incident(text string)": keyword_category_sql("text"),
        "extract_incident_fields(text string)": extracted_fields_sql("text"),
        f"score_risk(temp_c double, {_RISK_PARAMS_DDL})": risk_score_sql(rules),
        f"word_alert(corridor string, risk_score int, {_RISK_PARAMS_DDL})": alert_sql,
    }
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
