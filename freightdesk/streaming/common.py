"""Shared plumbing for the streams: folders, triggers, running to completion."""

from __future__ import annotations

import dataclasses
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from freightdesk.session import scratch_folder, use_utc
from freightdesk.sources import versions


@dataclasses.dataclass(frozen=True)
class StreamFolders:
    """Where one stream keeps its checkpoint and publishes its outputs."""

    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    def output(self, name: str) -> str:
        return os.path.join(self.root, name)


def folders_for(spark: SparkSession, name: str, root: str | None) -> StreamFolders:
    """The given state folder, or a new one under the shared checkpoint root."""
    use_utc(spark)
    return StreamFolders(root or scratch_folder(spark, f"streams/{name}"))


def trigger_options(continuous: bool, interval: str) -> dict:
    """``availableNow`` to drain the files present, else a processing-time trigger."""
    return {"processingTime": interval} if continuous else {"availableNow": True}


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything and stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def publish_changes(changed: DataFrame, out: str, batch_id: int) -> None:
    """Commit the rows an update-mode batch changed, tagged with the batch id, as version ``batch_id``.

    A batch writes in proportion to the keys it touched, not to the whole
    table; a replayed batch finds its version committed and writes nothing.
    """
    versions.write_version(changed.withColumn("batch_id", F.lit(batch_id).cast("bigint")), out, batch_id)


def _tagged(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])


def _compacted_dir(out: str) -> str:
    return out.rstrip("/") + "_compacted"


def _latest_per_key(rows: DataFrame, schema: T.StructType, key: str) -> DataFrame:
    """Each key's row with the highest batch id, batch id kept."""
    values = [f for f in schema.fieldNames() if f != key] + ["batch_id"]
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*values), "batch_id").alias("row"))
    return latest.select(key, *[F.col(f"row.{f}").alias(f) for f in values])


def _change_rows(spark: SparkSession, out: str, schema: T.StructType, upto: int | None = None) -> DataFrame:
    """The newest compacted base (if any) and the change versions after it, up to ``upto``."""
    tagged = _tagged(schema)
    compacted = _compacted_dir(out)
    below = None if upto is None else upto + 1
    base_version = versions.latest_version(spark, compacted, below)
    changes = versions.read_all_versions(spark, out, tagged, below=below, above=base_version)
    if base_version is None:
        return changes
    return versions.read_version(spark, compacted, base_version, tagged).unionByName(changes)


def current_rows(spark: SparkSession, out: str, schema: T.StructType, key: str) -> DataFrame:
    """The current table behind ``publish_changes``: each key's row from its latest batch.

    An update-mode stream emits the whole aggregate of every key it touches,
    so a key's latest change is its current row.  The read is one grouped
    aggregate over the newest compacted base and the changes committed after
    it.
    """
    return _latest_per_key(_change_rows(spark, out, schema), schema, key).drop("batch_id")


def compact_changes(spark: SparkSession, out: str, schema: T.StructType, key: str) -> int | None:
    """Write the current rows as of the latest committed change as a compacted base.

    Later reads start from this base and only the changes after it, so their
    cost stops growing with the number of micro-batches.  Safe while the
    stream runs: batches committed meanwhile carry higher versions and are
    read on top of the base.  Compacting the same version twice writes once.
    Returns the version compacted, or None when nothing is committed yet.
    """
    upto = versions.latest_version(spark, out)
    if upto is None:
        return None
    rows = _latest_per_key(_change_rows(spark, out, schema, upto), schema, key)
    versions.write_version(rows, _compacted_dir(out), upto)
    return upto
