"""Generate one-sentence alerts for the highest-risk corridors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.functions.wording import fill_template
from lanecast.operators.inference import TextModel, ask_model
from lanecast.operators.risk import top_risk_corridors
from lanecast.rules import ALERT_COUNT

# Templates for the model prompt and the fallback alert. Placeholders are column names.
PROMPT_TEMPLATE = (
    "You are a traffic operations analyst. In one sentence, explain the risk for {corridor} "
    "given risk score {risk_score}/100, {precip_mm}mm precip, {wind_kmh}km/h wind, "
    "weather code {weather_code}, and {incident_count} historical incidents on this corridor."
)
ALERT_TEMPLATE = (
    "{corridor}: risk {risk_score}/100 with {precip_mm} mm precipitation, {wind_kmh} km/h wind, "
    "weather code {weather_code} and {incident_count} past incidents."
)


def with_prompts(risk: DataFrame, template: str = PROMPT_TEMPLATE) -> DataFrame:
    """Add each corridor's ``prompt``, which is null if any measurement it references is null."""
    return risk.fillna({"incident_count": 0}).withColumn(
        "prompt", fill_template(template)
    )


def generate_alerts(
    risk: DataFrame,
    model: TextModel | None = None,
    k: int = ALERT_COUNT,
    prompt_template: str = PROMPT_TEMPLATE,
    must_answer: bool = True,
) -> DataFrame:
    """Generate an ``ai_alert`` and its ``written_by`` source for the ``k`` highest-risk corridors.

    Corridors are ranked first, so the model receives at most ``k`` prompts. The alert falls back
    to the template if there is no model, the response is blank or the call fails. Failures are
    recorded in ``model_error``. With ``must_answer``, an error is raised if every prompt fails.
    A corridor with a null prompt stays in the result with a null alert.
    """
    top_corridors = with_prompts(top_risk_corridors(risk, k), prompt_template)
    if model is None:
        responses = top_corridors.withColumns(
            dict.fromkeys(["answer", "failure"], F.expr("string(NULL)"))
        )
    else:
        responses = ask_model(
            top_corridors, "prompt", model, tasks=k, must_answer=must_answer
        )
    model_alert = F.nullif(F.btrim("answer", F.lit(" \t\r\n")), F.lit(""))
    template_alert = fill_template(ALERT_TEMPLATE)
    written_by = F.when(model_alert.isNotNull(), "model").when(
        template_alert.isNotNull(), "template"
    )
    return responses.select(
        "corridor",
        "road",
        "risk_score",
        F.coalesce(model_alert, template_alert).alias("ai_alert"),
        written_by.alias("written_by"),
        F.col("failure").alias("model_error"),
    )


def mark_alerted(risk: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add an ``alerted`` flag that is true for corridors present in ``alerts``."""
    joined = risk.join(
        alerts.select("corridor", F.lit(True).alias("_alert")), "corridor", "left"
    )
    return joined.select(*risk.columns, F.col("_alert").isNotNull().alias("alerted"))
