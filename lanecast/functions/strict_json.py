"""Strict JSON parsing that requires the entire input to be a single valid object."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"


def parse_object(json_col: str, fields_ddl: str) -> Column:
    """Parse ``json_col`` as a struct with schema ``fields_ddl``; null unless it is a single object.

    A field of the wrong type becomes null without affecting the others.

    ``from_json`` stops at the end of the first object, so it would accept two concatenated
    documents and silently drop the second. To detect this, the input is wrapped in an array and
    followed by a sentinel object containing the input's hash. The sentinel is the second element
    only if the parser consumed the entire input as a single value.
    """
    sentinel = F.xxhash64(json_col)
    wrapped = F.concat(
        F.lit("["),
        json_col,
        F.lit(f',{{"{_SENTINEL_FIELD}":'),
        sentinel.cast("string"),
        F.lit("}]"),
    )
    parsed = F.from_json(
        wrapped,
        f"array<struct<{fields_ddl}, {_SENTINEL_FIELD} bigint>>",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(values: Column) -> Column:
        return F.when(F.get(values, 1)[_SENTINEL_FIELD] == sentinel, F.get(values, 0))

    # Bind the array to a lambda variable so the JSON is parsed once for both references.
    return F.transform(F.array(parsed), unwrap_if_valid)[0]
