"""Versioned folders on plain Parquet: atomic publication without a table format.

A table is a folder of versions ``<base>/v=<n>``; a run that publishes several
outputs is a folder ``<run>``.  Every write goes to a fresh
``attempt=<id>`` subfolder, and a commit marker created without overwrite
(``_COMMITTED_<n>``, numbered) names the attempt that counts; the newest
marker wins.  Readers follow it, so they see a version or run completely or
not at all, and never a folder that is still being written.  Writers choose
what a repeat does: a replayed micro-batch or a rerun of the same run id
finds the commit and adds nothing, while a rerun that must replace its
outputs commits a new attempt with the next marker.  An attempt that failed
before committing stays invisible; nothing here deletes files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED_"
_VERSION = re.compile(r"^v=(\d+)$")
_MARKER = re.compile(r"^_COMMITTED_(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _markers(spark: SparkSession, folder: str) -> list[int]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        m = _MARKER.match(status.getPath().getName())
        if m:
            found.append(int(m.group(1)))
    return sorted(found)


def _committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """Path named by the newest commit marker of ``folder``."""
    marks = _markers(spark, folder)
    if not marks:
        return None
    fs, p = _fs(spark, f"{folder}/{MARKER}{marks[-1]:06d}")
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    if not line:
        return None
    target = line.strip()
    return target if target.startswith("/") or "://" in target else f"{folder}/{target}"


def _commit(spark: SparkSession, folder: str, target: str) -> None:
    """Create the next commit marker of ``folder`` pointing at ``target`` (relative)."""
    marks = _markers(spark, folder)
    seq = (marks[-1] + 1) if marks else 1
    fs, p = _fs(spark, f"{folder}/{MARKER}{seq:06d}")
    out = fs.create(p, False)
    try:
        out.write(bytearray(target.encode("utf-8")))
    finally:
        out.close()


def commit_pointer(spark: SparkSession, folder: str, target: str) -> None:
    """Commit ``folder`` as a pointer to ``target``, a path written elsewhere, absolute or relative to ``folder``."""
    _commit(spark, folder, target)


def committed_path(spark: SparkSession, folder: str) -> str | None:
    """The path the newest commit of ``folder`` points at, or None."""
    return _committed_attempt(spark, folder)


def committed(spark: SparkSession, folder: str) -> bool:
    """True when the version or run in ``folder`` has been committed."""
    return bool(_markers(spark, folder))


def version_path(base: str, version: int) -> str:
    return f"{base}/v={version:020d}"


def _newest_first(spark: SparkSession, base: str) -> Iterator[int]:
    """Committed version numbers under ``base``, descending; a version's folder is opened only when its turn comes."""
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return
    found = [(m, s) for s in fs.listStatus(p) if s.isDirectory() and (m := _VERSION.match(s.getPath().getName()))]
    for match, status in sorted(found, key=lambda f: int(f[0].group(1)), reverse=True):
        if _markers(spark, status.getPath().toString()):
            yield int(match.group(1))


def versions(spark: SparkSession, base: str) -> list[int]:
    """Committed version numbers under ``base``, ascending."""
    return list(_newest_first(spark, base))[::-1]


def latest_version(spark: SparkSession, base: str, below: int | None = None) -> int | None:
    """Highest committed version, optionally strictly below ``below``."""
    return next((v for v in _newest_first(spark, base) if below is None or v < below), None)


def write_version(df: DataFrame, base: str, version: int, replace: bool = False) -> bool:
    """Publish ``df`` as version ``version`` of ``base``.

    An already committed version is left as it is (returns False) unless
    ``replace`` is set, in which case the new content is committed over it.
    """
    spark = df.sparkSession
    folder = version_path(base, version)
    if committed(spark, folder) and not replace:
        return False
    attempt = f"attempt={uuid.uuid4().hex}"
    df.write.parquet(f"{folder}/{attempt}")
    _commit(spark, folder, attempt)
    return True


def read_version(spark: SparkSession, base: str, version: int, schema=None) -> DataFrame:
    path = _committed_attempt(spark, version_path(base, version))
    if path is None:
        raise FileNotFoundError(f"version {version} of {base} is not committed")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_latest(spark: SparkSession, base: str, schema, below: int | None = None) -> DataFrame:
    """The latest committed version, or an empty frame of ``schema``."""
    v = latest_version(spark, base, below)
    if v is None:
        return spark.createDataFrame([], schema)
    return read_version(spark, base, v, schema)


def read_all_versions(spark: SparkSession, base: str, schema, below: int | None = None,
                      above: int | None = None) -> DataFrame:
    """Union of every committed version (for append-only delta folders), optionally in ``(above, below)``."""
    vs = [v for v in versions(spark, base) if (below is None or v < below) and (above is None or v > above)]
    paths = [_committed_attempt(spark, version_path(base, v)) for v in vs]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def publish_run(spark: SparkSession, run_dir: str, outputs: dict[str, DataFrame], replace: bool = False) -> bool:
    """Write all outputs of one run and commit them together with one marker.

    An already committed run is left as it is (returns False) unless
    ``replace`` is set, in which case the new outputs are committed over it.
    """
    if committed(spark, run_dir) and not replace:
        return False
    attempt = f"attempt={uuid.uuid4().hex}"
    for name, df in outputs.items():
        df.write.parquet(f"{run_dir}/{attempt}/{name}")
    _commit(spark, run_dir, attempt)
    return True


def read_run_output(spark: SparkSession, run_dir: str, name: str, schema=None) -> DataFrame:
    """One output of a committed run."""
    path = _committed_attempt(spark, run_dir)
    if path is None:
        raise FileNotFoundError(f"run {run_dir} is not committed")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{path}/{name}")


def read_all_run_outputs(spark: SparkSession, base: str, name: str, schema, below: int | None = None) -> DataFrame:
    """Union of output ``name`` over every committed run ``<base>/v=<n>``."""
    vs = [v for v in versions(spark, base) if below is None or v < below]
    paths = [f"{_committed_attempt(spark, version_path(base, v))}/{name}" for v in vs]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
