"""Writing small hand-built tables in the landed layout for tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from freightdesk import schemas

EMPTY = {name: [] for name in schemas.BY_TABLE}


def write_tables(spark, **tables) -> str:
    """Write each given table (list of tuples) under a new folder; others empty."""
    folder = tempfile.mkdtemp(prefix="freightdesk-tables-")
    for name, schema in schemas.BY_TABLE.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rep(user_id, days=("Wednesday",), in_office="yes", last_used=None, qualified="true",
        email=None, manager_email=None, counters=(None, None, None)):
    return (user_id, email, manager_email, list(days) if days is not None else None, in_office,
            last_used, *counters, None, qualified)


def stop(seq, early, late=None, arrival=None):
    return (seq, early, late, arrival)


def local_text(instant: dt.datetime, offset_hours: int = -6) -> str:
    """An instant (naive UTC) as transport-system stop text with the given offset."""
    local = instant + dt.timedelta(hours=offset_hours)
    sign = "-" if offset_hours < 0 else "+"
    return local.strftime("%Y%m%d%H%M%S") + f"{sign}{abs(offset_hours):02d}00"


def movement(mid, dispatcher, status="D", stops=(), order_ref=None, equipment=None, remarks=None):
    return (mid, dispatcher, status, [tuple(s) if s is not None else None for s in stops] if stops is not None else None,
            order_ref, equipment, remarks)
