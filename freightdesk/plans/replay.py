"""Backtest of the dispatch rules: what every pool poll would have handed out, and to whom.

Each poll depends on all polls before it, as loads leave the pool and reps move
to the back of the queue.  So the history is replayed span by span, a span being
the polls of one run day or a bounded piece of them.  Listings, numbering and
eligibility of all spans are worked out in parallel beforehand; a span then
needs one task, its own listings and what the span before left: loads still
waiting and each rep's last turn.
"""

from __future__ import annotations

import heapq
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightdesk.operators.ranking import with_global_row_number
from freightdesk.plans.common import Scoring, scoring_for
from freightdesk.plans.log_audits import qualified_at, run_before
from freightdesk.session import reliable_checkpoint, scratch_folder
from freightdesk.settings import DEFAULT, JobSettings
from freightdesk.sources.pool_polls import normalize_pool_polls

LISTINGS_PER_SPAN = 1_000_000

# What goes into a span and what it leaves.  ``until`` is the last poll that lists a load.
SPAN_ROWS = "kind string, name string, poll_no long, place long, until long, flag boolean, user_id string"
LISTED, REP, WAITING, SERVED, PLACED = "listed", "rep", "waiting", "served", "placed"
NEVER = (0, 0)


def replay_span(rows: pd.DataFrame) -> pd.DataFrame:
    """Hand out the loads of one span of polls; takes and returns ``SPAN_ROWS``.

    'listed' rows name a load, its poll and place there, flagged if no earlier
    span listed it.  'rep' rows say from which poll on a rep may, or may not,
    take loads.  'waiting' and 'served' rows carry the state from span to span.
    """
    of_kind = {kind: part for kind, part in rows.groupby("kind")}
    none = rows.iloc[:0]
    served = {r.name: (r.poll_no, r.place) for r in of_kind.get(SERVED, none).itertuples(index=False)}
    listed = of_kind.get(LISTED, none).sort_values(["poll_no", "place"])
    waiting = {r.name: r.until for part in (of_kind.get(WAITING, none), listed[listed.flag]) for r in part.itertuples(index=False)}
    changes = list(of_kind.get(REP, none).sort_values("poll_no", ascending=False).itertuples(index=False))
    eligible: set[str] = set()
    queue: list[tuple[tuple[int, int], str]] = []  # reps by last turn; one who left stays until their turn comes
    queued: set[str] = set()
    placed = []

    def enqueue(rep: str) -> None:
        if rep not in queued:
            queued.add(rep)
            heapq.heappush(queue, (served.get(rep, NEVER), rep))

    for poll_no, offers in listed.groupby("poll_no"):
        while changes and changes[-1].poll_no <= poll_no:
            change = changes.pop()
            if change.flag:
                eligible.add(change.name)
                enqueue(change.name)
            else:
                eligible.discard(change.name)
        turns: list[str] = []
        for load in offers.name:
            if load not in waiting:
                continue
            while queue and queue[0][1] not in eligible:
                queued.discard(heapq.heappop(queue)[1])
            if not queue:
                break
            rep = heapq.heappop(queue)[1]
            queued.discard(rep)
            turns.append(rep)
            served[rep] = (poll_no, len(turns))
            placed.append((PLACED, load, poll_no, len(turns), waiting.pop(load), True, rep))
        for rep in turns:
            enqueue(rep)
    end = listed.poll_no.max() if len(listed) else 0
    left = [(WAITING, load, 0, 0, until, True, None) for load, until in waiting.items() if until > end]
    turns_taken = [(SERVED, rep, poll_no, place, 0, True, None) for rep, (poll_no, place) in served.items()]
    return pd.DataFrame(placed + left + turns_taken, columns=rows.columns)


def numbered_listings(polls: DataFrame, settings: JobSettings, listings_per_span: int) -> tuple[DataFrame, DataFrame]:
    """Pool loads as polls list them, and the polls; both with ``poll_no``, ``run_at`` and ``piece`` of the run day."""
    listed = reliable_checkpoint(
        normalize_pool_polls(polls).where(
            F.col("id").isNotNull() & (F.col("dispatcher_user_id") == settings.pool_id) & (F.col("status") != "V")
        ).groupBy("poll_id", "polled_at", "id").agg(F.min("position").alias("place"))
    )
    per_poll = listed.groupBy("poll_id", "polled_at").agg(F.count(F.lit(1)).alias("loads"))
    numbered, _ = with_global_row_number(per_poll, [F.col("polled_at"), F.col("poll_id")], "poll_no")
    so_far = Window.partitionBy("run_at").orderBy("poll_no")  # one row per poll of a day
    placed = numbered.withColumn("run_at", run_before(F.col("polled_at"), settings)).withColumn(
        "piece", F.floor((F.sum("loads").over(so_far) - 1) / listings_per_span)
    )
    spans = placed.drop("loads")
    reach = listed.join(spans, ["poll_id", "polled_at"]).groupBy("id").agg(
        F.min("poll_no").alias("since"), F.max("poll_no").alias("until")
    )
    return listed.join(spans, ["poll_id", "polled_at"]).join(reach, "id"), spans


def at_next_poll(commands: DataFrame, polls: DataFrame) -> DataFrame:
    """``commands`` (run_at, at, ...) with ``poll_no`` of the next poll of the run day; those after the last one go.

    The next poll is sought within the minute first, then among the first polls of later minutes.
    """
    events = commands.unionByName(polls.select("run_at", F.col("polled_at").alias("at"), "poll_no"), allowMissingColumns=True)
    events = events.withColumn("minute", F.date_trunc("minute", "at"))
    later = Window.partitionBy("run_at").orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, -1)  # 1440 rows
    beyond = events.groupBy("run_at", "minute").agg(F.min("poll_no").alias("first")).select(
        "run_at", "minute", F.min("first").over(later).alias("beyond")
    )
    ahead = Window.partitionBy("run_at", "minute").orderBy(F.desc("at"))  # includes polls at the same moment
    known = events.withColumn("near", F.min("poll_no").over(ahead)).where("poll_no is null").join(beyond, ["run_at", "minute"])
    return known.select(*commands.columns, F.coalesce("near", "beyond").alias("poll_no")).where("poll_no is not null")


def eligibility_changes(scoring: Scoring, polls: DataFrame, runs: list) -> DataFrame:
    """From which poll on each rep could, or could not, take loads: (run_at, user_id, poll_no, eligible).

    The state after the daily run has ``poll_no`` 0.
    """
    settings, reps = scoring.settings, scoring.tables.reps
    daily = reps.select("user_id", "days", F.explode(F.array(*map(F.lit, runs))).alias("run_at"))
    works = F.coalesce(F.array_contains("days", F.date_format("run_at", "EEEE")), F.lit(False))
    resets = daily.select("run_at", "user_id", F.lit(0).cast("long").alias("poll_no"), works.alias("in_office"))
    posted = scoring.tables.toggles.where(F.col("ts") > F.lit(min(runs))).select(
        run_before(F.col("ts"), settings).alias("run_at"), F.col("ts").alias("at"), "user_id", "event_id", "toggle"
    ).where("at > run_at").join(reps.select("user_id"), "user_id", "left_semi")
    last = F.max(F.struct("at", "event_id", "toggle"))
    commands = at_next_poll(posted, polls).groupBy("run_at", "user_id", "poll_no").agg(last.alias("last")).select(
        "run_at", "user_id", "poll_no", F.coalesce(F.col("last.toggle") == "yes", F.lit(False)).alias("in_office")
    )
    qualified = qualified_at(scoring, daily.select("user_id", "run_at"))
    # Who does not qualify that day takes nothing, whatever the office flag says.
    return resets.unionByName(commands).join(qualified, ["user_id", "run_at"], "left_semi").withColumnRenamed("in_office", "eligible")


def span_rows(df: DataFrame, kind: str, **columns) -> DataFrame:
    """``df`` as ``SPAN_ROWS`` of one kind; numbers not given are 0."""
    blank = {"name": F.lit(None), "poll_no": F.lit(0), "place": F.lit(0), "until": F.lit(0), "flag": F.lit(True), "user_id": F.lit(None)}
    types = dict(field.split() for field in SPAN_ROWS.split(", "))
    return df.select(F.lit(kind).alias("kind"), *[c.cast(types[n]).alias(n) for n, c in (blank | columns).items()])


def replay_polls(scoring: Scoring, listings_per_span: int = LISTINGS_PER_SPAN) -> DataFrame:
    """One row per load the pool offered: how often, and which poll gave it to whom (null if none did)."""
    tables, settings = scoring.tables, scoring.settings
    spark, folder = tables.spark, scratch_folder(tables.spark, "replay")
    listings_path, changes_path, results_path = (os.path.join(folder, part) for part in ("listings", "changes", "results"))
    listings, polls = numbered_listings(tables.pool_polls, settings, listings_per_span)
    day = F.unix_seconds("run_at").alias("day")
    listings.select("*", day).repartition("day", "piece").write.partitionBy("day", "piece").parquet(listings_path)
    spans = polls.groupBy("run_at", day, "piece").agg(F.min("poll_no").alias("first"), F.max("poll_no").alias("last")).orderBy("first").collect()
    if not spans:
        return spark.createDataFrame([], "id string, offers long, poll_id long, assigned_at timestamp, user_id string")
    changes = eligibility_changes(scoring, polls, sorted({s["run_at"] for s in spans}))
    changes.select("*", day).repartition("day").write.partitionBy("day").parquet(changes_path)
    listings, changes = spark.read.parquet(listings_path), spark.read.parquet(changes_path)

    for number, span in enumerate(spans):
        first = F.lit(span["first"])
        listed = listings.where((F.col("day") == span["day"]) & (F.col("piece") == span["piece"]))
        reps = changes.where((F.col("day") == span["day"]) & (F.col("poll_no") <= span["last"])).groupBy(
            "user_id", F.greatest("poll_no", first).alias("from_poll")
        ).agg(F.max_by("eligible", "poll_no").alias("eligible"))
        rows = span_rows(
            listed, LISTED, name=F.col("id"), poll_no=F.col("poll_no"), place=F.col("place"), until=F.col("until"), flag=F.col("since") >= first
        ).unionByName(span_rows(reps, REP, name=F.col("user_id"), poll_no=F.col("from_poll"), flag=F.col("eligible")))
        if number:
            before = spark.read.schema(SPAN_ROWS).parquet(os.path.join(results_path, f"span={number - 1}"))
            rows = rows.unionByName(before.where(F.col("kind") != PLACED))
        rows.groupBy().applyInPandas(replay_span, SPAN_ROWS).write.parquet(os.path.join(results_path, f"span={number}"))

    placed = spark.read.schema(SPAN_ROWS).parquet(results_path).where(F.col("kind") == PLACED).select(
        F.col("name").alias("id"), F.col("poll_no").alias("placed_in"), "user_id"
    )
    placement = F.when(F.col("poll_no") == F.col("placed_in"), F.struct("poll_id", "polled_at", "user_id"))
    return listings.join(placed, "id", "left").groupBy("id").agg(
        F.count_if(F.col("placed_in").isNull() | (F.col("poll_no") <= F.col("placed_in"))).alias("offers"), F.max(placement).alias("given")
    ).select("id", "offers", "given.poll_id", F.col("given.polled_at").alias("assigned_at"), "given.user_id")


def dispatch_replay(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Replay every pool poll with the scores and office flags of its moment."""
    return replay_polls(scoring_for(spark, tables_dir, settings))
