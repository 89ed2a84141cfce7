"""Normalising raw pool responses.

The unassigned-load search answers with JSON text that may be ``null``, a
single load object, or an array of load objects.  Normalisation turns every
response into zero, one or many rows, one per listed load, keeping the
position in the response.  Bodies that are not valid JSON, or JSON of another
shape, are quarantined instead of failing the job.  Parsing uses Spark's
variant type, so it stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightdesk.operators.columns import computed_once

LOAD_FIELDS = ("id", "dispatcher_user_id", "status", "order_ref")


def _payload(body: Column) -> Column:
    """The body as a variant, or NULL if it is not exactly one JSON value.

    The parser stops after the first value and ignores what follows.  A body
    that also parses as the one item of an array and as the one value of an
    object has nothing left over.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"b":'), body, F.lit("}")))
    return F.when(in_array.isNotNull(), F.try_variant_get(in_object, "$.b", "variant"))


def with_parsed_body(polls: DataFrame) -> DataFrame:
    """Polls with ``body_kind`` and ``loads``, the listed load objects; each body is parsed once.

    The kind is 'none' (SQL or JSON null), 'object', 'array' or 'bad'.
    """
    parsed = computed_once(polls, polls.columns, {"_payload": _payload(F.col("body"))})
    items = computed_once(parsed, parsed.columns, {
        "_shape": F.schema_of_variant("_payload"), "_items": F.try_variant_get("_payload", "$", "array<variant>"),
    })
    shape, payload = F.col("_shape"), F.col("_payload")
    objects_only = F.forall("_items", lambda e: F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False)))
    kind = (
        F.when(F.col("body").isNull(), F.lit("none"))
        .when(payload.isNull(), F.lit("bad"))
        .when(F.is_variant_null(payload), F.lit("none"))
        .when(shape.startswith("OBJECT"), F.lit("object"))
        .when(shape.startswith("ARRAY") & objects_only, F.lit("array"))
        .otherwise(F.lit("bad"))
    )
    known = computed_once(items, [*polls.columns, "_payload", "_items"], {"body_kind": kind})
    loads = (
        F.when(F.col("body_kind") == "object", F.array("_payload"))
        .when(F.col("body_kind") == "array", F.col("_items"))
        .otherwise(F.array().cast("array<variant>"))
    )
    return known.select(*polls.columns, "body_kind", loads.alias("loads"))


def normalize_pool_polls(polls: DataFrame) -> DataFrame:
    """One row per load listed in a poll, with its 1-based position.

    Fields missing from an object, or JSON null, come out as NULL; other
    values are rendered as text.  Unknown fields are ignored.
    """
    listed = with_parsed_body(polls.select("poll_id", "polled_at", "body")).select(
        "poll_id", "polled_at", F.posexplode("loads").alias("pos", "load")
    )
    return listed.select(
        "poll_id",
        "polled_at",
        (F.col("pos") + 1).cast("int").alias("position"),
        *[F.try_variant_get("load", f"$.{field}", "string").alias(field) for field in LOAD_FIELDS],
    )


def poll_rejects(polls: DataFrame) -> DataFrame:
    """Polls whose body is malformed JSON or JSON of an unexpected shape."""
    return with_parsed_body(polls.select("poll_id", "body")).where("body_kind = 'bad'").select(
        F.lit("pool_polls").alias("source"),
        F.col("poll_id").cast("string").alias("record_key"),
        F.lit("bad_payload").alias("reason"),
        F.col("body").alias("raw"),
    )
