"""A hash-bucketed table whose merges rewrite only the buckets containing updated keys."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.sources.versions import Version
from lanecast.sources.warehouse import Warehouse, gather_buckets


@dataclass(frozen=True)
class BucketedTable:
    """A table with one part per bucket. The first non-empty write fixes the bucket count."""

    warehouse: Warehouse
    name: str
    key: str
    buckets: int = 16

    def merge(
        self,
        updates: DataFrame,
        merge_rows: Callable[[DataFrame | None], DataFrame],
        step: int | None = None,
        source_version: str | None = None,
        gather: Callable[[DataFrame], DataFrame] = gather_buckets,
    ) -> DataFrame:
        """Rewrite the buckets affected by ``updates`` and return the updated table.

        ``merge_rows`` takes the existing rows of those buckets (None on the first write) and
        returns their replacement. A ``source_version`` that differs from the current version's
        ``note`` means the upstream data has changed, so all buckets are rewritten. See
        :meth:`Warehouse.update` for ``step`` and :meth:`Warehouse.replace` for ``gather``.
        """
        version = self.warehouse.version(self.name)
        if version and step is not None and step <= version.number:
            return self.warehouse.table(self.name)
        parts = self._parts_by_bucket(version)
        num_buckets = (
            int(next(iter(parts)).partition("-of-")[2]) if parts else self.buckets
        )
        bucket = F.format_string(
            f"%d-of-{num_buckets}", F.pmod(F.xxhash64(self.key), F.lit(num_buckets))
        )

        affected_buckets = set(parts)
        if parts and source_version == version.note:
            affected_buckets &= {
                row[0] for row in updates.select(bucket).distinct().collect()
            }
        existing_rows = version and self.warehouse.read_parts(
            self.name, version, [parts[b] for b in affected_buckets]
        )
        unchanged_parts = [
            part for name, part in parts.items() if name not in affected_buckets
        ]
        return self.warehouse.replace(
            self.name,
            merge_rows(existing_rows),
            unchanged_parts,
            step,
            source_version,
            bucket,
            gather,
        )

    @staticmethod
    def _parts_by_bucket(version: Version | None) -> dict[str, str]:
        parts = version.parts if version else ()
        return {part.partition("=")[2]: part for part in parts if "=" in part}
