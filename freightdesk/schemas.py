"""Declared schemas of the landed tables.

Reads always pass one of these schemas, so a file with a drifted or missing
column fails loudly or reads as NULL instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

STOP = T.StructType(
    [
        T.StructField("movement_sequence", T.IntegerType()),
        T.StructField("sched_arrive_early", T.StringType()),
        T.StructField("sched_arrive_late", T.StringType()),
        T.StructField("actual_arrival", T.StringType()),
    ]
)
STOPS = T.ArrayType(STOP)

REPS = T.StructType(
    [
        T.StructField("user_id", T.StringType(), False),
        T.StructField("email", T.StringType()),
        T.StructField("manager_email", T.StringType()),
        T.StructField("days", T.ArrayType(T.StringType())),
        T.StructField("in_office", T.StringType()),
        T.StructField("last_used", T.StringType()),
        T.StructField("load_counter", T.LongType()),
        T.StructField("track_counter", T.LongType()),
        T.StructField("ontime_counter", T.LongType()),
        T.StructField("movements", T.ArrayType(T.StringType())),
        T.StructField("qualified", T.StringType()),
    ]
)

MOVEMENTS = T.StructType(
    [
        T.StructField("id", T.StringType(), False),
        T.StructField("dispatcher_user_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("stops", STOPS),
        T.StructField("order_ref", T.StringType()),
        T.StructField("equipment", T.StringType()),
        T.StructField("remarks", T.StringType()),
    ]
)

CALLINS = T.StructType(
    [
        T.StructField("movement_id", T.StringType(), False),
        T.StructField("seq", T.IntegerType(), False),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

TOGGLES = T.StructType(
    [
        T.StructField("event_id", T.LongType(), False),
        T.StructField("ts", T.TimestampType(), False),
        T.StructField("user_id", T.StringType(), False),
        T.StructField("toggle", T.StringType()),
    ]
)

POOL_POLLS = T.StructType(
    [
        T.StructField("poll_id", T.LongType(), False),
        T.StructField("polled_at", T.TimestampType(), False),
        T.StructField("body", T.StringType()),
    ]
)

ASSIGNMENT_LOG = "assignment_id bigint, load_id string, user_id string, assigned_at timestamp"
REP_VERSIONS = "version_id bigint, as_of timestamp, committed_at timestamp"
VERSION_READS = "read_id bigint, consumer string, version_id bigint, read_at timestamp"

BY_TABLE = {
    "reps": REPS,
    "movements": MOVEMENTS,
    "callins": CALLINS,
    "toggles": TOGGLES,
    "pool_polls": POOL_POLLS,
    "assignment_log": ASSIGNMENT_LOG,
    "rep_versions": REP_VERSIONS,
    "version_reads": VERSION_READS,
}

REJECTS = T.StructType(
    [
        T.StructField("source", T.StringType(), False),
        T.StructField("record_key", T.StringType()),
        T.StructField("reason", T.StringType(), False),
        T.StructField("raw", T.StringType()),
    ]
)

OUTBOX = T.StructType(
    [
        T.StructField("message_id", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("to_addresses", T.ArrayType(T.StringType())),
        T.StructField("cc_addresses", T.ArrayType(T.StringType())),
        T.StructField("subject", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)
