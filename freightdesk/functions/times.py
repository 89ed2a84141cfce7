"""Parsing of the two textual time formats the source systems emit.

Stop times come from the transport system as local wall-clock text with a
numeric UTC offset, ``yyyyMMddHHmmss`` followed by ``+HHMM`` or ``-HHMM``
(``20240115083000-0600`` is 14:30 UTC).  Rep ``last_used`` stamps are zoneless
ISO text in UTC, with up to six fraction digits.  Both parsers are strict: the
text must have exactly that shape and name a real date and time, otherwise
the value is invalid (and the row is quarantined by the caller).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STOP_TIME_SHAPE = r"^[0-9]{14}[+-][0-9]{2}[0-5][0-9]$"
STOP_TIME_PATTERN = "yyyyMMddHHmmssXX"

ISO_STAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
ISO_STAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XX"

OK, ABSENT, INVALID = "ok", "absent", "invalid"


def stop_instant(text: Column) -> Column:
    """The UTC instant of a stop time, or NULL when absent or malformed."""
    return F.when(
        text.rlike(STOP_TIME_SHAPE),
        F.try_to_timestamp(text, F.lit(STOP_TIME_PATTERN)),
    )


def time_state(text: Column, instant: Column) -> Column:
    """'absent' for SQL NULL text, 'ok' when it parsed, else 'invalid'."""
    return (
        F.when(text.isNull(), F.lit(ABSENT))
        .when(instant.isNotNull(), F.lit(OK))
        .otherwise(F.lit(INVALID))
    )


def iso_instant(text: Column) -> Column:
    """A zoneless ISO stamp read as UTC, or NULL when empty or malformed."""
    return F.when(
        text.rlike(ISO_STAMP_SHAPE),
        F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(ISO_STAMP_PATTERN)),
    )


def never_used(text: Column) -> Column:
    """True when a rep has no stamp at all: NULL or empty text."""
    return text.isNull() | (text == F.lit(""))


def malformed_stamp(text: Column) -> Column:
    """True for non-empty stamp text that is not a valid ISO instant."""
    return ~never_used(text) & iso_instant(text).isNull()


def micros_between(later: Column, earlier: Column) -> Column:
    """Whole microseconds from ``earlier`` to ``later`` (exact integer arithmetic)."""
    return F.unix_micros(later) - F.unix_micros(earlier)
