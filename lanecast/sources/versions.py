"""Table versioning with atomic commits.

Rows are always written to a new subfolder of the table, called a *part*. A small marker file then
commits the next *version* by listing its parts. Readers never see a partial write, and a job that
fails before committing leaves the previous version intact. Each table must have a single writer.
"""

import json
import threading
import time
import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import timedelta

from pyspark.sql import SparkSession

from lanecast.sources import storage

_MARKER = "version"

# Per table folder, the parts and markers written by this process and when each became unreferenced.
# Only these are eligible for deletion.
_owned_parts: dict[str, dict[str, float | None]] = defaultdict(dict)
_owned_parts_lock = threading.Lock()


@dataclass(frozen=True)
class Version:
    """A table snapshot: its parts, their schema as DDL, and an optional note from the writer."""

    number: int
    parts: Sequence[str]
    schema: str
    note: str | None = None


def next_version_number(latest_version: Version | None) -> int:
    """Return the next version number, starting at 0."""
    return latest_version.number + 1 if latest_version else 0


def generate_part_name() -> str:
    """Generate a unique part name."""
    return uuid.uuid4().hex[:12]


def build_parts_glob(folder: str, parts: Sequence[str]) -> str:
    """Build a single glob path that matches the given parts of a table."""
    return (
        f"{folder}/{parts[0]}" if len(parts) == 1 else f"{folder}/{{{','.join(parts)}}}"
    )


def current(spark: SparkSession, folder: str) -> Version | None:
    """Return the latest version of the table in ``folder``, or None if it has no versions."""
    content = storage.read_marker(spark, folder, _MARKER)
    return None if content is None else Version(**json.loads(content))


def unused(spark: SparkSession, folder: str) -> list[str]:
    """List the parts and markers that the table's latest version does not reference.

    This includes uncommitted parts that a running job is still writing.
    """
    if (version := current(spark, folder)) is None:
        return []
    referenced = {
        f"{folder}/{name}" for name in (*version.parts, f"_{_MARKER}-{version.number}")
    }
    parents = {path.rpartition("/")[0] for path in referenced}
    existing = {path for parent in parents for path in storage.find(spark, parent, "*")}
    return sorted(existing - referenced - parents)


def commit_version(
    spark: SparkSession,
    folder: str,
    version: Version,
    new_parts: Sequence[str],
    grace_period: timedelta,
) -> None:
    """Commit ``version`` as the current version. ``new_parts`` must already be written.

    Parts written by this process are deleted once unreferenced for ``grace_period``, which gives
    in-flight queries on an earlier version time to finish.
    """
    content = json.dumps(asdict(version))
    marker = storage.write_marker(spark, folder, _MARKER, version.number, content)
    now = time.monotonic()
    referenced = {marker, *version.parts}
    with _owned_parts_lock:
        owned = _owned_parts[folder]
        owned.update(dict.fromkeys([marker, *new_parts]))
        unused_since = {
            name: since or now
            for name, since in owned.items()
            if name not in referenced
        }
        owned.update(unused_since)
        expired = [
            name
            for name, since in unused_since.items()
            if now - since >= grace_period.total_seconds()
        ]
        for name in expired:
            del owned[name]
            parent = name.partition("/")[0]
            is_last_child = not any(other.startswith(f"{parent}/") for other in owned)
            storage.delete_owned_path(
                spark, f"{folder}/{parent if is_last_child else name}"
            )
