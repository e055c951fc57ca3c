"""Incremental aggregation whose cost scales with the size of each micro-batch."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanecast.sources.warehouse import Warehouse
from lanecast.streaming.control import RunMode, configure_writer


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def build_day_partition_filter(rows: DataFrame) -> Column:
    """Build a partition filter on the ``day`` values in ``rows``. Only distinct dates are collected."""
    return F.col("day").isin(
        [row.day for row in rows.select("day").distinct().collect()]
    )


@dataclass(frozen=True)
class Rollup:
    """An aggregate view grouped by ``keys`` and ``time``, maintained incrementally by a stream.

    ``measures`` maps columns to functions whose results can be re-aggregated. Each batch therefore
    only appends its partial aggregates to a table, however late its rows are, and the view
    combines them. ``derived`` maps additional columns to SQL expressions over the measures.
    """

    table: str
    keys: Sequence[str]
    time: str
    measures: Mapping[str, Literal["sum", "min", "max"]]
    derived: Mapping[str, str] = field(default_factory=dict)

    @property
    def partials(self) -> str:
        """The name of the partial aggregates table that backs the view."""
        return f"{self.table}_partials"

    @property
    def aggregates(self) -> list[str]:
        """The SQL aggregate expression for each measure, aliased to the measure's name."""
        return [
            f"{agg_func}({name}) AS {name}" for name, agg_func in self.measures.items()
        ]

    def start(
        self,
        stream_df: DataFrame,
        warehouse: Warehouse,
        mode: RunMode,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Start aggregating a stream into the partial aggregates table.

        ``stream_df`` must contain the key, time and measure columns, unless ``transform`` adds them
        to each micro-batch.
        """

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.merge(
                warehouse, transform(batch_df) if transform else batch_df, batch_id
            )

        input_df = (
            stream_df
            if transform
            else stream_df.select(*self.keys, self.time, *self.measures)
        )
        writer = input_df.writeStream.foreachBatch(merge_batch)
        return configure_writer(writer, warehouse, self.partials, mode).start()

    def merge(self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the rollup. Idempotent, even after a partial failure."""
        rows = batch_df.select(*self.keys, self.time, *self.measures)
        warehouse.accumulate(self.partials, rows, batch_id, self._combine)
        self._publish(warehouse)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the current contents of the view."""
        self._publish(warehouse)
        return warehouse.table(self.table)

    def _combine(self, rows: DataFrame) -> DataFrame:
        aggregated_df = rows.groupBy(*self.keys, self.time).agg(
            *map(F.expr, self.aggregates)
        )
        # Sort by time so that queries for recent hours can skip data using min/max statistics.
        return aggregated_df.sortWithinPartitions(self.time)

    def _publish(self, warehouse: Warehouse) -> None:
        if warehouse.in_catalog(self.table):
            return
        group_columns = ", ".join([*self.keys, self.time])
        select_list = ", ".join(
            ["*", *(f"{sql} AS {name}" for name, sql in self.derived.items())]
        )
        aggregate_sql = f"""
            SELECT {group_columns}, {", ".join(self.aggregates)}
            FROM {warehouse.qualified(self.partials)}
            GROUP BY {group_columns}"""
        warehouse.publish_view(
            self.table, f"SELECT {select_list} FROM ({aggregate_sql})", [self.partials]
        )
