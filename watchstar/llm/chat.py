"""Formatting reply trees as chat training texts.

A message names the message it replies to, so a conversation is a tree, and each
way from the first message to an unanswered one is a possible dialogue. Paths are
found from their ends by joining messages with themselves: the first round knows
every message's parent, the next its grandparent, then the fourth, eighth ...
ancestor, so a dialogue of n turns takes about log2(n) rounds. Branches are ranked
by the scores of their messages.

A turn is written ``<|im_start|>role``, a line break, the text and ``<|im_end|>``. Control
strings inside texts are made harmless by a second bar after every ``<|``, and
taking it out restores the text. The loss mask lists the spans of the text that a
model learns to write: the assistant's texts without their markers.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchstar.llm.texts import stored

START, END = "<|im_start|>", "<|im_end|>\n"
ROLE_BREAK = "<|break|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def restored(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def reply_paths(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """The paths of ``messages`` (tree, node, parent, score) from a root to a leaf: tree, leaf, node, up, branch.

    ``up`` counts from the leaf. ``branch`` ranks a tree's paths from 1 by total score (null counts as 0), ties to the
    smaller leaf; with ``branches`` only that many are kept. A node is a number that is unique in its tree. A
    reply has a larger number than its parent; a message whose parent is missing or not smaller is a root.
    """
    nodes = messages.select("tree", "node")
    parents = messages.where("parent < node").select("tree", "node", F.col("parent").alias("above"))
    parents = parents.join(nodes.withColumnRenamed("node", "above"), ["tree", "above"], "left_semi")
    jump = stored(parents.select("tree", "node", "above"), "chat-parents")
    answered = jump.select("tree", F.col("above").alias("node"))
    paths = nodes.join(answered, ["tree", "node"], "left_anti").select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("bigint").alias("up"))
    paths, step = stored(paths, "chat-paths"), 1
    while not jump.isEmpty():
        higher = paths.join(jump, ["tree", "node"]).select("tree", "leaf", F.col("above").alias("node"), (F.col("up") + step).alias("up"))
        paths = stored(paths.unionByName(higher), "chat-paths")
        further = jump.select("tree", F.col("node").alias("above"), F.col("above").alias("next"))
        jump = stored(jump.join(further, ["tree", "above"]).select("tree", "node", F.col("next").alias("above")), "chat-parents")
        step *= 2
    scored = paths.join(messages.select("tree", "node", "score"), ["tree", "node"])
    totals = scored.groupBy("tree", "leaf").agg(F.coalesce(F.sum("score"), F.lit(0)).alias("total"))
    ranked = totals.withColumn("branch", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), "leaf")))
    ranked = ranked.where(F.col("branch") <= branches) if branches else ranked
    return paths.join(ranked.drop("total"), ["tree", "leaf"])


def format_chats(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """One text for each chosen path of ``messages`` (tree, node, parent, score, role, text): tree, branch, formatted, loss.

    ``loss`` is the loss mask: start (from 0) and length in characters, in order. Null roles and texts are empty.
    """
    role = F.replace(escaped(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(ROLE_BREAK))
    turns = reply_paths(messages, branches).join(messages.select("tree", "node", "role", "text"), ["tree", "node"])
    turns = turns.withColumn("head", F.concat(F.lit(START), role, F.lit("\n"))).withColumn("body", escaped(F.coalesce("text", F.lit(""))))
    size = F.length("head") + F.length("body") + len(END)
    before = F.sum(size).over(Window.partitionBy("tree", "leaf").orderBy(F.desc("up"))) - size
    span = F.when(F.col("role") == LEARNED_ROLE, F.struct((F.col("before") + F.length("head")).alias("start"), F.length("body").alias("length")))
    turn = F.struct((-F.col("up")).alias("place"), F.concat("head", "body", F.lit(END)).alias("written"), span.alias("span"))
    chats = turns.withColumn("before", before).groupBy("tree", "branch", "leaf").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    written = F.array_join(F.transform("turns", lambda t: t["written"]), "")
    loss = F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull())
    return chats.select("tree", "branch", written.alias("formatted"), loss.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted text, as they were before formatting."""
    written = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda part: part != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(END))
        return F.struct(restored(F.replace(role, F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"), restored(text).alias("text"))

    return F.transform(written, turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda s: restored(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"]))), "")


def conversation_trees(turns: DataFrame) -> DataFrame:
    """Conversations stored turn by turn (conv_id, turn, role, text) as trees without branches.

    Rows of a conversation follow each other by turn, repeated turns by role and text; a null turn comes first.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("bigint")
    rows = turns.select(F.struct("conv_id").alias("tree"), place.alias("node"), "role", "text")
    return rows.withColumn("parent", F.col("node") - 1).withColumn("score", F.lit(0))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and describe each from what is read back from its formatted text.

    conv_id, n_turns, turns_sha256 (role and text of every turn, each with a line break), loss_chars and loss_sha256 (the text
    under the loss mask) and formatted_chars. A null conv_id makes a conversation of its own; no turns give no rows.
    """
    chats = format_chats(stored(conversation_trees(turns), "chat-trees"))
    read = chats.select("tree.conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_loss(F.col("formatted"), F.col("loss")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
