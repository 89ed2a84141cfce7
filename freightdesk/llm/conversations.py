"""Chat training texts from reply trees, with DataFrame operations only.

A tree holds messages that answer each other; every path from its root to a
leaf is a possible conversation.  Self-joins double the distance that each
message can see upwards, so a path of n messages takes about log n of them.
The best-scored branches are then spelled out as one text each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightdesk.session import reliable_checkpoint

#: Control strings all begin with ``<|``, which no escaped text contains.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|`` wherever only backslashes, or nothing, stand between them."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def conversation_messages(turns: DataFrame) -> DataFrame:
    """Linear conversations (conv_id, turn, role, text) as reply trees: each row answers the one before.

    Rows of equal turn follow each other by role and text; null turns come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    key = lambda place: F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("none")), place.cast("string"))
    placed = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("_place"))
    return placed.select(
        F.col("conv_id").alias("tree_id"), key(F.col("_place")).alias("message_id"),
        F.when(F.col("_place") > 1, key(F.col("_place") - 1)).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"),
    )


def _ancestors(messages: DataFrame) -> list[DataFrame]:
    """Tables k = 0, 1, ...: each message's ancestor 2**k steps up, with the score and number of the messages passed."""
    ids = messages.select(F.col("message_id").alias("up"))
    linked = messages.select("tree_id", "message_id", F.col("parent_id").alias("up"), F.coalesce("score", F.lit(0.0)).alias("total"))
    orphans = linked.join(ids, "up", "left_anti").withColumn("up", F.lit(None).cast(linked.schema["up"].dataType))
    first = linked.join(ids, "up", "left_semi").unionByName(orphans).withColumn("depth", F.lit(1))
    tables = [reliable_checkpoint(first)]
    rows = tables[0].count()
    while (1 << (len(tables) - 1)) < rows and tables[-1].where("up is not null").limit(1).count():
        near = tables[-1]
        far = near.select(
            F.col("message_id").alias("up"), F.col("up").alias("_up"), F.col("total").alias("_total"), F.col("depth").alias("_depth")
        )
        # Messages that have reached their root are final; only the others are joined again.
        further = near.where("up is not null").join(far, "up").select(
            "tree_id", "message_id", F.col("_up").alias("up"),
            (F.col("total") + F.col("_total")).alias("total"), (F.col("depth") + F.col("_depth")).alias("depth"),
        )
        doubled = further.unionByName(near.where("up is null"))
        tables.append(reliable_checkpoint(doubled))
    return tables


def format_branches(messages: DataFrame, branches: int = 1, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of each tree as chat texts: tree_id, branch, segments.

    ``messages`` needs tree_id, message_id (unique), parent_id, role, text and
    score; a branch ranks by the mean score of its messages, then by length, then by
    id.  ``segments`` (text, loss) joined in order are the formatted text; those
    with ``loss`` are what a model learns to write.  Null texts and roles are
    empty, a message whose parent is missing is a root, and messages that answer
    each other in a circle have no root and are left out.
    """
    tables = _ancestors(messages)
    parents = messages.select(F.col("parent_id").alias("message_id")).where("message_id is not null")
    leaves = tables[-1].where("up is null").join(parents, "message_id", "left_anti")
    best = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("depth")), F.desc("depth"), "message_id")
    chosen = leaves.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches)
    path = chosen.select("tree_id", "branch", "message_id", F.lit(0).alias("distance"))
    for k, table in enumerate(tables):
        steps = table.where("up is not null").select("message_id", "up")
        above = path.join(steps, "message_id").select(
            "tree_id", "branch", F.col("up").alias("message_id"), (F.col("distance") + (1 << k)).alias("distance")
        )
        path = reliable_checkpoint(path.unionByName(above))

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        (-F.col("distance")).alias("at"), F.concat(F.lit(TURN), escape(role), F.lit(TEXT)).alias("opening"),
        escape(text).alias("text"), (role == learned_role).alias("loss"),
    )
    told = path.join(messages.select("message_id", "role", "text"), "message_id")
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    spelled = lambda t: F.array(
        segment(t["opening"], F.lit(False)), segment(t["text"], t["loss"]), segment(F.lit(END), F.lit(False))
    )
    return told.groupBy("tree_id", "branch").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "tree_id", "branch", F.flatten(F.transform("turns", spelled)).alias("segments")
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """What a reader of the segments recovers: formatted_text, turns (role, text) and loss_text, unescaped."""
    texts = lambda segments: F.array_join(F.transform(segments, lambda s: s["text"]), "")
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    parts = F.filter(F.split("formatted_text", r"<\|end\|>\n"), lambda t: t != "")
    halves = F.transform(parts, lambda t: F.split(t, r"<\|text\|>", 2))
    turns = F.transform(
        halves, lambda h: F.struct(unescape(F.substr(h[0], F.lit(len(TURN) + 1))).alias("role"), unescape(h[1]).alias("text"))
    )
    return (
        formatted.withColumn("formatted_text", texts("segments"))
        .withColumn("turns", turns).withColumn("loss_text", F.array_join(learned, "")).drop("segments")
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of every conversation (conv_id, turn, role, text) as formatted and read back."""
    read = read_back(format_branches(reliable_checkpoint(conversation_messages(turns))))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"), F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"), F.length("formatted_text").cast("long").alias("formatted_chars"),
    )
