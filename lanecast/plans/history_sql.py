"""The history queries in DuckDB SQL, over views named after the input tables."""

from lanecast.schemas import INCIDENT_COLUMNS


def upper(expr: str) -> str:
    """Build SQL to uppercase a string, expanding sharp s to SS because DuckDB does not."""
    return f"upper(replace({expr}, 'ß', 'ss'))"


def key(expr: str) -> str:
    """Build SQL to normalize a road or corridor name into a join key."""
    return f"regexp_replace({upper(expr)}, '[^A-Z0-9]', '', 'g')"


def incident_time_sql(expr: str) -> str:
    """Build SQL to parse an incident timestamp string, yielding null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d\d?/\d\d?/\d{{4}} ([01]?\d|2[0-3]):\d\d')
        AND NOT contains({expr}, '/0000') THEN try_strptime({expr}, '%m/%d/%Y %H:%M') END"""


def _category_sql(prefix: str = "", suffix: str = "") -> str:
    """Build the category CASE in rule order, wrapping keywords in a regex prefix and suffix."""

    def matches_sql(keywords: str) -> str:
        return f"regexp_matches(lower(description), '{prefix}({keywords}){suffix}')"

    return f"""CASE
        WHEN {matches_sql("collision|crash")} THEN 'Collision'
        WHEN {matches_sql("disabled|stalled")} THEN 'Disabled Vehicle'
        WHEN {matches_sql("roadwork|construction")} THEN 'Roadwork'
        WHEN {matches_sql("debris")} THEN 'Debris'
        WHEN {matches_sql("weather|ice|snow|fog")} THEN 'Weather Event'
        ELSE 'Other' END"""


def _extract_whole_word_sql(pattern: str) -> str:
    word_pattern = f"(?:^|[^A-Z0-9])({pattern})(?:$|[^A-Z0-9])"
    return f"nullif(regexp_extract({upper('description')}, '{word_pattern}', 1), '')"


CATEGORY = _category_sql()

# Use integer arithmetic to round the mean to one decimal place, half away from zero.
MEAN_DURATION = """(sign(sum(duration_min::BIGINT))
    * ((20 * abs(sum(duration_min::BIGINT)) + count(duration_min)) // (2 * count(duration_min)))
    )::DOUBLE / 10"""

_FIELDS = f"""
    {_extract_whole_word_sql("[A-Z]{1,3}-[0-9]+")} AS extracted_road,
    nullif(regexp_extract({upper("description")}, '(NORTH|SOUTH|EAST|WEST)BOUND'), '')
        AS extracted_direction,
    {_extract_whole_word_sql("SEVERE|MAJOR|MINOR")} AS extracted_severity,
    ({_extract_whole_word_sql("POLICE|AMBULANCE|FIRE|EMS")} IS NOT NULL)::VARCHAR
        AS involves_emergency_vehicles"""

_CSV_VALUES = r"""list_transform(
    regexp_extract_all(',' || line, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1),
    lambda field: nullif(
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END, ''))"""

_CSV_COLUMNS = ", ".join(
    f"fields[list_position(header, '{name}')] AS {name}" for name in INCIDENT_COLUMNS
)

EXPORT_RECORDS_SQL = rf"""
WITH files AS (
    SELECT file_name, regexp_split_to_array(content, '\r?\n') AS lines FROM incident_files
),
lines AS (
    SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM files
),
split AS (SELECT file_name, number, {_CSV_VALUES} AS fields FROM lines WHERE trim(line) <> '')
SELECT {_CSV_COLUMNS}, file_name AS source_file
FROM split JOIN (SELECT file_name, fields AS header FROM split WHERE number = 1) USING (file_name)
WHERE number > 1"""

INCIDENT_CSV_INGEST_SQL = f"SELECT * EXCLUDE (source_file) FROM ({EXPORT_RECORDS_SQL})"


def _typed_incidents_sql(source: str) -> str:
    return f"""
    SELECT *, date_diff('minute', start_time, end_time)::DOUBLE AS duration_min,
           hour(start_time)::INT AS hour, (dayofweek(start_time) + 1)::INT AS dow
    FROM (
        SELECT * REPLACE ({incident_time_sql("start_time")} AS start_time,
                          {incident_time_sql("end_time")} AS end_time)
        FROM {source}
    )"""


def _described_incidents_sql(source: str) -> str:
    return f"""
    SELECT *, {CATEGORY} AS incident_category, {upper("road_inc")} AS road,
           {key("road_inc")} AS road_key
    FROM ({_typed_incidents_sql(source)})
    WHERE description IS NOT NULL"""


def priors(source: str, by: str = "road") -> str:
    """Build SQL to compute road priors from a table or subquery of raw incidents."""
    return f"""
    SELECT {by}, count(*) AS incident_count, {MEAN_DURATION} AS avg_duration_min,
           first(hour ORDER BY in_hour DESC, hour) AS busiest_hour,
           list_sort(list(DISTINCT incident_category)) AS observed_categories
    FROM (SELECT *, count(hour) OVER (PARTITION BY {by}, hour) AS in_hour FROM ({_described_incidents_sql(source)}))
    WHERE road IS NOT NULL
    GROUP BY {by}
    HAVING incident_count >= 5"""


DESCRIBED_INCIDENTS_SQL = _described_incidents_sql("incidents")

INCIDENTS_TYPED_SQL = _typed_incidents_sql("incidents")

INCIDENTS_ENRICHED_SQL = f"""
SELECT incident_id, road_inc, direction, start_time, end_time, duration_min, hour, description,
       weather AS weather_raw, incident_category, {_FIELDS}
FROM ({DESCRIBED_INCIDENTS_SQL})"""

INCIDENTS_ENRICHED_FALLBACK_SQL = f"""
SELECT *, {CATEGORY} AS incident_category FROM ({INCIDENTS_TYPED_SQL})"""

ROAD_PRIORS_SQL = priors("incidents")

ROAD_PRIORS_NORMALIZED_SQL = f"""
SELECT *
FROM (
    SELECT road_key, count(*) AS spellings, first(road ORDER BY n DESC, road) AS road
    FROM (SELECT road_key, road, count(*) AS n FROM ({DESCRIBED_INCIDENTS_SQL}) GROUP BY ALL)
    WHERE road_key <> ''
    GROUP BY road_key
) JOIN ({priors("incidents", "road_key")}) USING (road_key)"""

ROAD_ALIAS_GROUPS_SQL = f"""
WITH RECURSIVE
named AS (SELECT {key("road_inc")} AS typed, {key("road_tmc")} AS mapped FROM incidents),
both_ways AS (SELECT typed AS a, mapped AS b FROM named UNION ALL SELECT mapped, typed FROM named),
links AS (
    SELECT a, b FROM both_ways WHERE a <> '' AND b <> '' AND a <> b
    GROUP BY a, b HAVING count(*) >= 5
),
reach AS (
    SELECT DISTINCT a AS road_key, a AS reached FROM both_ways WHERE a <> ''
    UNION
    SELECT road_key, b FROM reach JOIN links ON a = reached
)
SELECT road_key, min(reached) AS group_key, count(*) AS group_size,
       coalesce(sum(n), 0)::BIGINT AS group_incidents
FROM reach LEFT JOIN (SELECT typed, count(*) AS n FROM named GROUP BY typed) ON typed = reached
GROUP BY road_key"""

HISTORY_REFRESH_SQL = priors(f"({INCIDENT_CSV_INGEST_SQL})")

KEYWORD_CATEGORY_SQL = f"""
SELECT description, count(*) AS n, {CATEGORY} AS incident_category
FROM incidents
GROUP BY description"""

_WHOLE_WORD_CATEGORY = _category_sql("(^|[^a-z0-9])", "($|[^a-z0-9])")

KEYWORD_CATEGORY_WHOLE_WORDS_SQL = f"""
SELECT description, count(*) AS n, {_WHOLE_WORD_CATEGORY} AS incident_category,
       incident_category <> {CATEGORY} AS changed
FROM incidents
GROUP BY description"""

EXTRACT_FIELDS_SQL = f"""
SELECT DISTINCT description, {_FIELDS} FROM incidents WHERE description IS NOT NULL"""

ROAD_PRIORS_INCREMENTAL_SQL = f"""
SELECT total.*, coalesce(added.n, 0) AS added_count
FROM ({priors(f"(FROM incidents UNION ALL BY NAME ({INCIDENT_CSV_INGEST_SQL}))")}) total
LEFT JOIN (
    SELECT road, count(*) AS n FROM ({_described_incidents_sql(f"({INCIDENT_CSV_INGEST_SQL})")}) GROUP BY road
) added USING (road)"""

INCIDENT_UPSERT_SQL = f"""
SELECT *
FROM (FROM incidents UNION ALL BY NAME ({EXPORT_RECORDS_SQL}))
WHERE incident_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY incident_id
    ORDER BY source_file DESC NULLS LAST, {incident_time_sql("end_time")} DESC NULLS LAST,
             {", ".join(f"{name} DESC NULLS LAST" for name in INCIDENT_COLUMNS)}
)"""

ENRICHMENT_CACHE_MERGE_SQL = f"""
SELECT description, {CATEGORY} AS incident_category, count(*) = count(source_file) AS is_new,
       count(source_file) AS file_records
FROM (FROM incidents UNION ALL BY NAME ({EXPORT_RECORDS_SQL}))
WHERE description IS NOT NULL
GROUP BY description"""

SQL_TEXT_FUNCTIONS_SQL = f"""
SELECT * EXCLUDE (description) REPLACE (
    CASE WHEN description IS NOT NULL THEN involves_emergency_vehicles END
    AS involves_emergency_vehicles
), count(*) AS n
FROM (SELECT description, {CATEGORY} AS incident_category, {_FIELDS} FROM incidents)
GROUP BY 1, 2, 3, 4, 5"""


def _literal_model_sql(column: str, labels: list[str], fields_sql: str) -> str:
    matched_labels = (
        f"list_filter({labels}, lambda word: contains(lower({column}), word))"
    )
    return f"""
    SELECT '{column}' AS source_column, {column} AS source_text, count(*) AS n,
           coalesce({matched_labels}[1], '{labels[-1]}') AS label, {fields_sql}
    FROM incidents
    WHERE {column} IS NOT NULL
    GROUP BY {column}"""


_LOCATION_FIELDS = ", ".join(
    f"nullif(regexp_extract(lower(description), '{name} ([a-z0-9]+)', 1), '') AS extracted_{name}"
    for name in ("exit", "near")
)

CUSTOM_TEXT_ENRICHMENT_SQL = f"""
{_literal_model_sql("description", ["closed", "blocked", "shoulder", "open", "unstated"], _LOCATION_FIELDS)}
UNION ALL {_literal_model_sql("weather", ["snow", "rain", "fog", "other"], "NULL, NULL")}"""
