"""Road name alias resolution and auditing of corridor-to-road matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.functions.names import name_key
from lanecast.operators.components import connected_components
from lanecast.operators.incidents import filter_incidents_with_road
from lanecast.operators.matching import best_match, containment_join
from lanecast.operators.priors import road_priors, partial_agg_exprs, final_agg_exprs
from lanecast.operators.readings import polled_corridors
from lanecast.operators.skew import lookup
from lanecast.rules import MIN_INCIDENTS
from lanecast.sources.storage import materialize


def audit_matches(readings: DataFrame, enriched: DataFrame) -> DataFrame:
    """Report each polled corridor's match status and its road's incident count across spellings.

    The status is 'unmatched' if no road matches, 'agrees' if exact matching picks the same road,
    and 'doubtful' otherwise.
    """
    corridors = materialize(polled_corridors(readings))
    spellings = materialize(
        road_priors(enriched, min_incidents=1).select(
            "road",
            "incident_count",
            F.lit(None).cast("double").alias("avg_duration_min"),
        )
    )
    priors = spellings.filter(F.col("incident_count") >= MIN_INCIDENTS)

    candidate = F.struct("road", "road_key", "incident_count")
    substring_matches = (
        containment_join(corridors, priors)
        .groupBy("corridor")
        .agg(
            F.count("*").alias("candidates"),
            F.min_by(candidate, "match_rank").alias("winner"),
        )
        .select("corridor", "candidates", "winner.*")
    )
    key_counts = spellings.groupBy(name_key("road").alias("road_key")).agg(
        F.sum("incident_count").alias("all_spellings_count")
    )
    exact_matches = best_match(corridors, priors, "exact").select(
        "corridor", F.col("road").alias("exact_road")
    )
    status = (
        F.when(F.isnull("road"), "unmatched")
        .when(F.col("road") == F.col("exact_road"), "agrees")
        .otherwise("doubtful")
    )
    return (
        corridors.join(
            lookup(substring_matches, key_counts, ["road_key"]), "corridor", "left"
        )
        .join(exact_matches, "corridor", "left")
        .select(
            "corridor",
            F.zeroifnull("candidates").alias("candidates"),
            "road",
            "exact_road",
            "incident_count",
            "all_spellings_count",
            status.alias("status"),
        )
    )


def alias_groups(incidents: DataFrame, min_links: int = 5) -> DataFrame:
    """Group road keys that are aliases of the same road.

    Two keys share an edge when at least ``min_links`` incidents have one as their typed road and
    the other as their mapped road. Each group is a connected component, identified by its
    smallest key.
    """
    # Aggregate first so the name_key regex runs once per name pair instead of once per row.
    pair_counts = materialize(
        incidents.groupBy("road_inc", "road_tmc")
        .agg(F.count("*").alias("n"))
        .select(
            name_key("road_inc").alias("typed"),
            name_key("road_tmc").alias("mapped"),
            "n",
        )
    )
    edges = (
        pair_counts.filter("typed != '' AND mapped != '' AND typed != mapped")
        .groupBy(
            F.least("typed", "mapped").alias("a"),
            F.greatest("typed", "mapped").alias("b"),
        )
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= min_links)
    )
    key_counts = (
        pair_counts.select(F.col("typed").alias("road_key"), "n")
        .union(pair_counts.select("mapped", F.lit(0)))
        .filter("road_key != ''")
        .groupBy("road_key")
        .agg(F.sum("n").alias("n"))
    )
    components = connected_components(edges).withColumnRenamed("node", "road_key")
    members = materialize(
        key_counts.join(components, "road_key", "left").withColumn(
            "component", F.coalesce("component", "road_key")
        )
    )
    groups = members.groupBy("component").agg(
        F.min("road_key").alias("group_key"),
        F.count("*").alias("group_size"),
        F.sum("n").alias("group_incidents"),
    )
    return lookup(members, groups, ["component"]).drop("component", "n")


def alias_priors(
    enriched: DataFrame, groups: DataFrame, min_incidents: int = MIN_INCIDENTS
) -> DataFrame:
    """Compute a prior for each key in :func:`alias_groups` from its group's combined history."""
    partial_aggs = (
        filter_incidents_with_road(enriched)
        .groupBy("road_inc")
        .agg(*partial_agg_exprs())
    )
    group_priors = (
        partial_aggs.withColumn("road_key", name_key("road_inc"))
        .join(groups, "road_key")
        .groupBy("group_key")
        .agg(*final_agg_exprs())
        .filter(F.col("incident_count") >= min_incidents)
    )
    return lookup(groups, group_priors, ["group_key"]).select(
        F.col("road_key").alias("road"), "incident_count", "avg_duration_min"
    )
