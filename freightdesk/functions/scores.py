"""Integer percentage and qualification rules.

Percentages are truncated integers computed exactly (29 of 100 is 29, 2 of 3
is 66).  Floating point would round some ratios down by one.  Qualification
compares integers too, so the percentage form and the ratio form agree on
every counter triple.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncated_pct(part: Column, whole: Column) -> Column:
    """floor(100 * part / whole) as BIGINT; NULL when whole is NULL or 0."""
    return F.call_function(
        "div", part.cast("bigint") * 100, F.nullif(whole.cast("bigint"), F.lit(0))
    )


def meets_bar(loads: Column, tracked: Column, on_time: Column, min_tracking: int, min_ontime: int) -> Column:
    """Qualification: at least one load and both shares at or above the bar.

    ``100 * tracked >= min_tracking * loads`` is the exact integer form of
    ``tracked / loads >= min_tracking %``.  NULL counters never qualify.
    """
    return F.coalesce(
        (loads > 0)
        & (tracked * 100 >= loads * min_tracking)
        & (on_time * 100 >= loads * min_ontime),
        F.lit(False),
    )


def passes_check(tracking_pct: Column, ontime_pct: Column, min_tracking: int, min_ontime: int) -> Column:
    """The scorecard's pass flag from truncated percentages; NULL is a fail."""
    return F.coalesce(
        (tracking_pct >= min_tracking) & (ontime_pct >= min_ontime), F.lit(False)
    )


def stored_flag(text: Column) -> Column:
    """A stored 'true'/'false' string as a boolean; anything else is NULL."""
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
