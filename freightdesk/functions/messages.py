"""Message text for the outbox: the morning digest and assignment notices.

Messages are plain rows (recipients, subject, body) so any mail sender can
deliver them.  ``message_id`` is a SHA-256 of the message's identity (kind
and run day for the digest, kind and load id for a notice), so a rerun yields
the same ids and a sender that skips seen ids never sends twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGEST = "digest"
ASSIGNMENT = "assignment"
OVERDUE = "overdue"


def message_id(*parts: Column) -> Column:
    """Stable message id from its identifying parts."""
    return F.sha2(F.concat_ws("|", *parts), 256)


def digest_subject(day_text: Column) -> Column:
    return F.concat(F.lit("Qualified dispatchers for "), day_text)


def digest_body(user_list: Column, day_text: Column) -> Column:
    """Plain HTML listing every qualified rep, one list item each."""
    items = F.transform(user_list, lambda u: F.concat(F.lit("<li>"), u, F.lit("</li>")))
    return F.concat(
        F.lit("<p>Dispatchers meeting the tracking and on-time bar on "),
        day_text,
        F.lit(":</p><ul>"),
        F.array_join(items, ""),
        F.lit("</ul>"),
        F.when(F.size(user_list) == 0, F.lit("<p>Nobody qualified today.</p>")).otherwise(F.lit("")),
    )


def notice_subject(load_id: Column) -> Column:
    return F.concat(F.lit("New load assigned: "), load_id)


def notice_body(load_id: Column, user_id: Column) -> Column:
    return F.concat(
        F.lit("<p>Load <b>"),
        load_id,
        F.lit("</b> has been assigned to you ("),
        user_id,
        F.lit("). Please confirm pickup in the transport system.</p>"),
    )


def address_list(address: Column) -> Column:
    """A one-element address array, or ``[]`` when the address is NULL."""
    return F.when(address.isNull(), F.array().cast("array<string>")).otherwise(F.array(address))
