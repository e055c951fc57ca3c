"""Normalized join keys for matching spelling variants of road and corridor names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from the uppercased name to form the join key.
_NON_ALPHANUMERIC_PATTERN = "[^A-Z0-9]+"


def name_key_sql(name_expr: str) -> str:
    """Build SQL that normalizes ``name_expr`` to a join key: 'T-48' and 't 48' both become 'T48'.

    A null name maps to the empty string. Because the key is non-nullable, joining on it does not
    make Spark re-evaluate the regex in a null check on every scanned row.
    """
    return f"coalesce(regexp_replace(upper({name_expr}), '{_NON_ALPHANUMERIC_PATTERN}', ''), '')"


def name_key(name_col: str) -> Column:
    """Return the normalized join key for ``name_col``; see :func:`name_key_sql`."""
    return F.expr(name_key_sql(name_col))
