"""Runnable jobs that publish their outputs.

The query functions in this package are lazy and side-effect free; these
jobs run them and publish the results as committed versions under an output
folder (see :mod:`freightdesk.sources.versions`):

* ``run_refresh_metrics`` - the daily metrics run.  The refreshed rep
  snapshot, the outbox (the qualified digest) and the rejects are one run
  keyed by ``as_of``; a rerun for the same ``as_of`` replaces it.  The input
  rep table is never written.
* ``run_assignment`` - one assignment run keyed by a run id: assignments,
  reassigned documents, outbox, stamps and rejects commit together; a rerun
  of a committed run id adds nothing.
  The newest metrics run decides who qualifies.
* ``run_dispatch_cycle`` - metrics, office flags and assignment in one run on
  shared state, with the same commit rules.
* ``run_office_reset`` and ``run_toggles`` - a new version of the stored rep
  table in which only office flags differ; ``run_assignment`` reads the newest.
* ``scorecard_page`` - not a job but the page over what they published.
* ``run_rep_snapshot_upsert`` - the merged rep table as a new version.
* ``run_metrics_backfill`` - one committed partition per ``as_of_date``;
  rerunning a day replaces only that day.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightdesk.operators import roster, toggles
from freightdesk.plans.assignment import AssignmentRun, outbox_of
from freightdesk.plans.common import Tables, scoring_for
from freightdesk.plans.dispatch import CURRENT_REP_COLUMNS, DispatchCycle, merged_reps, scorecard_of
from freightdesk.plans.metrics import digest_message, metrics_backfill
from freightdesk.plans.quality import quarantine
from freightdesk.plans.reports import rep_snapshot_upsert
from freightdesk.schemas import ASSIGNMENT_LOG, OUTBOX, REPS
from freightdesk.session import reliable_checkpoint
from freightdesk.settings import DEFAULT, UTC, JobSettings
from freightdesk.sources import versions
from freightdesk.sources.reps import rep_rejects
from freightdesk.sources.tables import read_table


#: The version number of a run is its instant in this form.
RUN_NUMBER = "%Y%m%d%H%M%S"


def run_number(as_of: dt.datetime) -> int:
    return int(as_of.strftime(RUN_NUMBER))


def metrics_run_dir(output_dir: str, settings: JobSettings) -> str:
    return versions.version_path(os.path.join(output_dir, "metrics_runs"), run_number(settings.as_of))


def run_refresh_metrics(spark: SparkSession, tables_dir: str, output_dir: str,
                        settings: JobSettings = DEFAULT) -> str:
    """Run the daily metrics job and publish snapshot, outbox and rejects together."""
    s = scoring_for(spark, tables_dir, settings)
    refreshed = reliable_checkpoint(s.refreshed)
    digest = digest_message(refreshed, settings)
    no_notices = spark.createDataFrame(
        [], "message_id string, kind string, to_addresses array<string>, cc_addresses array<string>, "
            "subject string, body string"
    )
    run_dir = metrics_run_dir(output_dir, settings)
    versions.publish_run(spark, run_dir, {
        "reps": refreshed,
        "outbox": outbox_of(digest, no_notices),
        "rejects": quarantine(s.tables, settings),
    }, replace=True)
    return run_dir


def latest_rep_snapshot(spark: SparkSession, output_dir: str) -> DataFrame:
    """The rep snapshot of the newest committed metrics run."""
    base = os.path.join(output_dir, "metrics_runs")
    v = versions.latest_version(spark, base)
    if v is None:
        raise FileNotFoundError(f"no committed metrics run under {output_dir}")
    return versions.read_run_output(spark, versions.version_path(base, v), "reps")


def stored_reps(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """The newest stored rep table: the last version written by the office-flag jobs, else the landed one."""
    base = os.path.join(output_dir, "stored_reps")
    newest = versions.latest_version(spark, base)
    return read_table(spark, tables_dir, "reps") if newest is None else versions.read_version(spark, base, newest, REPS)


def _store_flags(stored: DataFrame, flags: DataFrame, output_dir: str) -> int:
    """Write the next version of the rep table, with ``in_office`` from ``flags`` (user_id, in_office)."""
    base = os.path.join(output_dir, "stored_reps")
    version = (versions.latest_version(stored.sparkSession, base) or 0) + 1
    table = flags.select("user_id", "in_office").join(stored.drop("in_office"), "user_id", "left")
    versions.write_version(table.select(*stored.columns), base, version)
    return version


def run_office_reset(spark: SparkSession, tables_dir: str, output_dir: str, settings: JobSettings = DEFAULT) -> int:
    """Store the office flags of the weekday of ``as_of``; returns the version of the rep table."""
    stored = stored_reps(spark, tables_dir, output_dir)
    return _store_flags(stored, roster.daily_office_reset(stored, settings.weekday), output_dir)


def run_toggles(spark: SparkSession, tables_dir: str, output_dir: str, since: dt.datetime | None = None) -> int:
    """Store the posted office-flag commands, those after ``since`` if given; returns the version of the rep table.

    Pass the time of the last office reset as ``since``, or older commands undo it.
    """
    stored = stored_reps(spark, tables_dir, output_dir)
    posted = read_table(spark, tables_dir, "toggles")
    if since is not None:
        posted = posted.where(F.col("ts") > F.lit(since))
    return _store_flags(stored, toggles.apply_toggles(stored, posted), output_dir)


def with_newest_scores(reps: DataFrame, output_dir: str) -> DataFrame:
    """``reps`` with the qualified flag of the newest committed metrics run, or as stored before the first."""
    try:
        scored = latest_rep_snapshot(reps.sparkSession, output_dir)
    except FileNotFoundError:
        return reps
    fresh = scored.select("user_id", F.col("qualified").cast("string").alias("qualified"))
    return reps.drop("qualified").join(fresh, "user_id", "left").select(*reps.columns)


def earlier_handouts(spark: SparkSession, runs_dir: str) -> DataFrame:
    """What the newest run under ``runs_dir`` carried forward, in the layout of the assignment log."""
    newest = versions.latest_version(spark, runs_dir)
    if newest is None:
        return spark.createDataFrame([], ASSIGNMENT_LOG)
    return versions.read_run_output(spark, versions.version_path(runs_dir, newest), "handouts", ASSIGNMENT_LOG)


def carried_forward(handouts: DataFrame, movements: DataFrame, pool_id: str) -> DataFrame:
    """The handouts that the next run has to know: loads whose document still says pool, and each rep's latest.

    So a run opens one earlier run and writes no more than the pool and the
    roster hold, however many runs there were.
    """
    in_pool = movements.where(F.col("dispatcher_user_id") == pool_id).select(F.col("id").alias("load_id"))
    latest = handouts.groupBy("user_id").agg(F.max(F.struct("assigned_at", "assignment_id", "load_id")).alias("row"))
    return handouts.join(in_pool, "load_id", "left_semi").select(*handouts.columns).unionByName(
        latest.select("row.*", "user_id")
    ).distinct()


def log_entries(assigned: DataFrame, log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Log entries of the placed loads; they follow all of ``log``, also when several runs share an ``as_of``."""
    last_id, last_at = log.agg(
        F.coalesce(F.max("assignment_id"), F.lit(0)), F.unix_micros(F.greatest(F.max("assigned_at"), F.lit(as_of)))
    ).first()
    return assigned.where("user_id is not null").select(
        (F.col("load_rank") + last_id).alias("assignment_id"), F.col("id").alias("load_id"), "user_id",
        F.timestamp_micros(F.col("load_rank") + last_at).alias("assigned_at"),
    )


def new_run(spark: SparkSession, runs_dir: str, run_id: int) -> bool:
    """False when the run is committed already; its id must be above those of earlier runs."""
    newest = versions.latest_version(spark, runs_dir)
    if newest is None or newest < run_id:
        return True
    if versions.committed(spark, versions.version_path(runs_dir, run_id)):
        return False
    raise ValueError(f"run {run_id} comes after run {newest}; run ids have to ascend")


class TablesAfterRuns(Tables):
    """The landed tables as the jobs under ``output_dir`` leave them.

    Loads handed out are no longer in the pool, each rep was last used when
    last stamped, office flags are those last stored, and the newest metrics run
    says who qualifies.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, output_dir: str) -> None:
        super().__init__(spark, tables_dir)
        self.output_dir = output_dir
        self.runs_dir = os.path.join(output_dir, "assignment_runs")

    @cached_property
    def handouts(self) -> DataFrame:
        return earlier_handouts(self.spark, self.runs_dir)

    @cached_property
    def movements(self) -> DataFrame:
        return self._read("movements").join(self.handouts.select(F.col("load_id").alias("id")), "id", "left_anti")

    @cached_property
    def reps(self) -> DataFrame:
        newest = self.handouts.groupBy("user_id").agg(F.max("assigned_at").alias("_stamp"))
        stored = with_newest_scores(stored_reps(self.spark, self.tables_dir, self.output_dir), self.output_dir)
        stamp = F.date_format("_stamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        return stored.join(newest, "user_id", "left").withColumn("last_used", F.coalesce(stamp, "last_used")).select(stored.columns)


def run_assignment(spark: SparkSession, tables_dir: str, output_dir: str, run_id: int,
                   settings: JobSettings = DEFAULT, drain: bool = False) -> str:
    """Run one assignment and publish every output in one commit.

    ``drain`` deals the whole pool in rotation instead of one load per rep.
    A run goes on from the runs committed before it: it offers what they left
    in the pool, to the reps whose turn comes next.
    """
    tables = TablesAfterRuns(spark, tables_dir, output_dir)
    run_dir = versions.version_path(tables.runs_dir, run_id)
    if not new_run(spark, tables.runs_dir, run_id):
        return run_dir
    run = AssignmentRun(tables, settings)
    assigned = reliable_checkpoint(run.drained if drain else run.once)
    entries = log_entries(assigned, tables.handouts, settings.as_of)
    versions.publish_run(spark, run_dir, {
        "assignments": assigned,
        "movement_updates": run.documents(assigned),
        "outbox": run.notices(assigned).select(*OUTBOX.fieldNames()),
        "stamps": entries.groupBy("user_id").agg(F.max("assigned_at").alias("last_used")),
        "handouts": carried_forward(tables.handouts.unionByName(entries), read_table(spark, tables_dir, "movements"), settings.pool_id),
        "rejects": rep_rejects(run.tables.reps),
    })
    return run_dir


class TablesAfterCycles(Tables):
    """The landed tables, with the assignments of earlier dispatch cycles added to the log."""

    def __init__(self, spark: SparkSession, tables_dir: str, *runs_dirs: str) -> None:
        super().__init__(spark, tables_dir)
        self.runs_dirs = runs_dirs

    @cached_property
    def handouts(self) -> DataFrame:
        return reduce(DataFrame.unionByName, [earlier_handouts(self.spark, runs_dir) for runs_dir in self.runs_dirs])

    @cached_property
    def assignment_log(self) -> DataFrame:
        return self._read("assignment_log").unionByName(self.handouts)


def run_dispatch_cycle(spark: SparkSession, tables_dir: str, output_dir: str, run_id: int,
                       settings: JobSettings = DEFAULT) -> str:
    """Rescore the reps, apply office changes, offer the waiting loads, and publish all of it in one commit.

    The next cycle finds this one's assignments in the log: it offers what is
    left, and whoever was served now comes last.
    """
    runs_dir = os.path.join(output_dir, "dispatch_runs")
    run_dir = versions.version_path(runs_dir, run_id)
    if not new_run(spark, runs_dir, run_id):
        return run_dir
    tables = TablesAfterCycles(spark, tables_dir, runs_dir)
    cycle = DispatchCycle(tables, settings)
    cycle.merged_reps = reliable_checkpoint(cycle.merged_reps)
    assigned = reliable_checkpoint(cycle.once)
    entries = log_entries(assigned, tables.assignment_log, settings.as_of)
    versions.publish_run(spark, run_dir, {
        "reps": cycle.merged_reps.select(*CURRENT_REP_COLUMNS),
        "assignment_log": entries,
        "handouts": carried_forward(tables.handouts.unionByName(entries), tables.movements, settings.pool_id),
        "movement_updates": cycle.documents(assigned),
        "outbox": outbox_of(digest_message(cycle.merged_reps, settings), cycle.notices(assigned)),
        "rejects": quarantine(tables, settings),
    })
    return run_dir


def scorecard_page(spark: SparkSession, tables_dir: str, output_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """The scorecard over the newest committed metrics run, with the toggles and assignments since.

    All scores come from that one version of the rep table.
    """
    base = os.path.join(output_dir, "metrics_runs")
    newest = versions.latest_version(spark, base)
    if newest is None:
        raise FileNotFoundError(f"no committed metrics run under {output_dir}")
    tables = TablesAfterCycles(spark, tables_dir, *(os.path.join(output_dir, d) for d in ("assignment_runs", "dispatch_runs")))
    reps = versions.read_run_output(spark, versions.version_path(base, newest), "reps")
    as_of = dt.datetime.strptime(str(newest), RUN_NUMBER).replace(tzinfo=UTC)
    return scorecard_of(merged_reps(reps, tables, as_of), settings)


def run_rep_snapshot_upsert(spark: SparkSession, tables_dir: str, output_dir: str,
                            settings: JobSettings = DEFAULT) -> str:
    """Publish the merged rep table as a new version keyed by ``as_of``."""
    base = os.path.join(output_dir, "reps")
    versions.write_version(rep_snapshot_upsert(spark, tables_dir, settings), base, run_number(settings.as_of),
                           replace=True)
    return base


def run_metrics_backfill(spark: SparkSession, tables_dir: str, output_dir: str, first_day: dt.date,
                         last_day: dt.date, settings: JobSettings = DEFAULT) -> str:
    """Publish the qualification history, one committed partition per day.

    All days are computed by one job and written partitioned by
    ``as_of_date`` into a fresh folder; each day is then committed on its
    own, so a rerun of some days replaces exactly those days.
    """
    base = os.path.join(output_dir, "backfill")
    attempt = f"attempt={uuid.uuid4().hex}"
    history = metrics_backfill(spark, tables_dir, first_day, last_day, settings)
    history.write.partitionBy("as_of_date").parquet(os.path.join(base, attempt))
    day = first_day
    while day <= last_day:
        versions.commit_pointer(spark, os.path.join(base, f"as_of_date={day.isoformat()}"),
                                f"../{attempt}/as_of_date={day.isoformat()}")
        day += dt.timedelta(days=1)
    return base


def read_backfill(spark: SparkSession, output_dir: str, days: list[dt.date]) -> DataFrame:
    """The committed history rows of the given days."""
    base = os.path.join(output_dir, "backfill")
    parts = []
    for day in days:
        path = versions.committed_path(spark, os.path.join(base, f"as_of_date={day.isoformat()}"))
        if path is not None:
            parts.append(spark.read.parquet(path).withColumn("as_of_date", F.lit(day)))
    if not parts:
        raise FileNotFoundError(f"no committed backfill days under {base}")
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.select("as_of_date", "user_id", "load_counter", "track_counter", "ontime_counter", "qualified")
