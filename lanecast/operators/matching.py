"""Name-based matching of corridors to road priors.

A road matches when its key is a substring of the corridor's key ('contains'), or equals the key
of the corridor's name up to its first parenthesis ('exact'). Matches are ranked by longest road
name, then highest incident count, then road name ascending.

A pairwise substring test would need a cross join of corridors and roads. Instead, each corridor
key is exploded into the few substrings that could be a road key, and these are equi-joined to the
roads. The logic is written in SQL because it is embedded in the persisted risk view.
"""

from typing import Literal

from pyspark.sql import DataFrame

from lanecast.functions.names import name_key_sql
from lanecast.rules import MIN_KEY_LENGTH

Match = Literal["contains", "exact"]

_MATCH_ORDER = "length(road) DESC, incident_count DESC, road"

# Each match mode is a chain of CTEs ending in `pieces`, which repeats each `keyed_corridors` row
# once per candidate join key (`piece`, of length `width`) to look up among the road keys.
_CANDIDATE_KEY_CTES = {
    # A substring is a candidate only if some road key has the same length and three-character
    # prefix (`head`). There are always fewer than 37^3 prefixes, so they are safe to broadcast.
    # Duplicate substrings within a name are removed, keeping the first occurrence.
    "contains": f"""
        heads AS (
            SELECT left(road_key, {MIN_KEY_LENGTH}) AS head, collect_set(length(road_key)) AS widths
            FROM keyed_roads
            GROUP BY head
        ),
        starts AS (
            SELECT *, explode(if(
                length(corridor_key) >= {MIN_KEY_LENGTH},
                sequence(1, length(corridor_key) - {MIN_KEY_LENGTH - 1}),
                NULL
            )) AS start
            FROM keyed_corridors
        ),
        cuts AS (
            SELECT /*+ BROADCAST(heads) */ starts.*, explode(widths) AS width
            FROM starts JOIN heads ON head = substring(corridor_key, start, {MIN_KEY_LENGTH})
        ),
        pieces AS (
            SELECT * EXCEPT (start), substring(corridor_key, start, width) AS piece
            FROM cuts
            WHERE start + width <= octet_length(corridor_key) + 1
              AND instr(corridor_key, substring(corridor_key, start, width)) = start
        )""",
    "exact": f"""
        routes AS (
            SELECT *, explode(array({name_key_sql("substring_index(corridor, '(', 1)")})) AS piece
            FROM keyed_corridors
        ),
        pieces AS (
            SELECT *, length(piece) AS width FROM routes WHERE length(piece) >= {MIN_KEY_LENGTH}
        )""",
}


def _ranked_sql(
    corridors: str,
    priors: str,
    match: Match,
    *,
    all_spellings: bool,
    keep_unmatched: bool,
) -> str:
    """Build SQL that returns each corridor's matching roads with their ``match_rank``.

    The join condition includes the key length as well as the key. This forces a separate shuffle
    of the roads, which AQE needs to split skewed partitions when many corridors share a road.
    """
    if match not in _CANDIDATE_KEY_CTES:
        raise ValueError(
            f"match must be one of {', '.join(_CANDIDATE_KEY_CTES)}, not {match!r}"
        )
    # The fallback row has a null road and ranks last, so it is selected only if nothing matches.
    fallback_sql = "UNION ALL SELECT *, NULL, NULL, NULL, NULL FROM keyed_corridors"
    return f"""
        WITH keyed_corridors AS (
            SELECT *, {name_key_sql("corridor")} AS corridor_key FROM {corridors}
        ),
        keyed_roads AS (
            SELECT road, {name_key_sql("road")} AS road_key, incident_count, avg_duration_min
            FROM {priors}
        ),
        best_spellings AS (
            SELECT * EXCEPT (place)
            FROM (
                SELECT *, row_number() OVER (PARTITION BY road_key ORDER BY {_MATCH_ORDER}) AS place
                FROM keyed_roads
            )
            WHERE place = 1
        ),
        {_CANDIDATE_KEY_CTES[match]},
        candidates AS (
            SELECT * EXCEPT (piece, width)
            FROM pieces JOIN {"keyed_roads" if all_spellings else "best_spellings"}
              ON piece = road_key AND width = length(road_key)
            {fallback_sql if keep_unmatched else ""}
        )
        SELECT *, row_number() OVER (PARTITION BY corridor ORDER BY {_MATCH_ORDER}) AS match_rank
        FROM candidates"""


def best_match_sql(
    corridors: str, priors: str, match: Match = "contains", keep_unmatched: bool = False
) -> str:
    """Build SQL that adds the best-matching road and its prior to a table of unique corridors.

    Only the top-ranked spelling of a key can be selected, so roads are deduplicated by key before
    the join.
    """
    ranked_sql = _ranked_sql(
        corridors, priors, match, all_spellings=False, keep_unmatched=keep_unmatched
    )
    return f"""
        SELECT * EXCEPT (corridor_key, road_key, match_rank)
        FROM ({ranked_sql})
        WHERE match_rank = 1"""


def best_match(
    corridors: DataFrame,
    priors: DataFrame,
    match: Match = "contains",
    keep_unmatched: bool = False,
) -> DataFrame:
    """Add the best match's ``road``, ``incident_count`` and ``avg_duration_min`` to each corridor.

    Expects one row per corridor. Unmatched corridors are dropped, or kept with nulls if
    ``keep_unmatched`` is set.
    """
    query = best_match_sql("{corridors}", "{priors}", match, keep_unmatched)
    return corridors.sparkSession.sql(query, corridors=corridors, priors=priors)


def containment_join(corridors: DataFrame, priors: DataFrame) -> DataFrame:
    """Join each corridor to all roads whose key occurs in its key, with 1-based ``match_rank``."""
    query = _ranked_sql(
        "{corridors}", "{priors}", "contains", all_spellings=True, keep_unmatched=False
    )
    return corridors.sparkSession.sql(query, corridors=corridors, priors=priors).select(
        "corridor", "road", "corridor_key", "road_key", "incident_count", "match_rank"
    )
