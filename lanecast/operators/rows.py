"""General-purpose DataFrame helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_not_null(columns: Sequence[str]) -> Column:
    """Build a predicate that all ``columns`` are non-null, in a form that supports pushdown."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column and block pushdown of later filter or join predicates on it.

    Spark would push such a predicate down to the scan, duplicating each parse or regex even though
    no file format can use it there. Predicates cannot be pushed below a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def filter_no_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive columns without pushdown; see :func:`with_column_no_pushdown`."""
    return with_column_no_pushdown(df, "_kept", condition).filter("_kept").drop("_kept")


def null_safe_anti_join(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Return rows of ``df`` missing from the much larger ``existing``, using null-safe equality.

    An anti join can only broadcast its right side and would shuffle the whole table. A semi join
    first reduces ``existing`` to the rows matching ``df``, which Spark broadcasts if small enough.
    """
    existing_rows = existing.select(F.struct(*df.columns).alias("_row"))
    is_match = F.col("_row") == F.struct(*df.columns)
    return df.join(existing_rows.join(df, is_match, "left_semi"), is_match, "left_anti")


def aggregate_with_total(
    df: DataFrame, key: str, total_label: str, *measures: Column
) -> DataFrame:
    """Aggregate by ``key`` and add a grand total row labeled ``total_label``, in one pass.

    Unlike a rollup, this returns the total row even for empty input. An all-null placeholder row
    guarantees that, so the measures must ignore nulls.
    """
    exploded = df.withColumn(key, F.explode(F.array(key, F.lit(total_label))))
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(total_label).alias(key)
    )
    return (
        exploded.unionByName(placeholder, allowMissingColumns=True)
        .groupBy(key)
        .agg(*measures)
    )
