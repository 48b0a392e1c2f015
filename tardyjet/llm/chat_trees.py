"""Reply trees as training conversations.

Messages name the message that they reply to. Every path from a first message to a last reply is
a branch; branches are ranked by the scores of their messages, and the chosen ones are written out
as one text each, with a mask over what the assistant said.

Paths are followed by self-joins that double their reach each time, so a thread of a thousand
replies takes ten of them.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardyjet.llm.storage import stored


def replies_in_turn(conversations: DataFrame) -> DataFrame:
    """Plain conversations as reply trees: each turn replies to the one before it.

    Takes ``conv_id, turn, role, text`` and gives what :func:`best_branches` needs. Rows are
    ordered by turn; of equal turns all are kept, in the order of role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    tree = F.coalesce(F.col("conv_id").cast("string"), F.lit("none"))
    at = F.col("at")
    return conversations.withColumn("at", F.row_number().over(order)).select(
        F.col("conv_id").alias("tree_id"),
        F.concat_ws(":", tree, at).alias("message_id"),
        F.when(at > 1, F.concat_ws(":", tree, at - 1)).alias("parent_id"),
        "role",
        "text",
        F.lit(1.0).alias("score"),
    )


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``(tree_id, leaf_id, branch_score, turns)``: the best branches of each tree, best first.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``; message ids are unique.
    A branch's score is the mean of its messages'. Ties go to the smaller leaf id. ``turns`` is an
    array of ``role`` and ``text`` from the first message to the last. A null score counts as 0. A
    message whose parent is missing starts a tree of its own; messages that reply to each other in
    a circle have no first one and are left out, as are messages without an id.
    """
    nodes = messages.where("message_id is not null")
    parents = nodes.select(F.col("message_id").alias("up")).distinct()
    named = nodes.select(
        "tree_id", F.col("message_id").alias("node"), F.col("parent_id").alias("up"), F.coalesce("score", F.lit(0.0)).alias("total")
    )
    # first messages name no parent, and would all be looked up in one task
    replies = named.where("up is not null").join(parents.withColumn("known", F.lit(True)), "up", "left")
    links = stored(
        replies.unionByName(named.where("up is null").withColumn("known", F.lit(None).cast("boolean")))
        .select(
            "tree_id",
            "node",
            F.when(F.col("known"), F.col("up")).alias("up"),
            F.when(F.col("known").isNull(), F.col("node")).alias("root"),
            F.col("total").cast("double").alias("total"),
            F.lit(1).cast("long").alias("length"),
        ),
        "reply-links",
    )
    jumps, open_ = [links], links.where("up is not null").count()
    while open_:
        above = jumps[-1].select(*(F.col(c).alias(f"{c}_above") for c in ("node", "up", "root", "total", "length")))
        # messages whose path is complete take no part in the join
        further = jumps[-1].where("up is not null").join(above, F.col("up") == F.col("node_above"), "left")
        further = further.select(
            "tree_id",
            "node",
            F.col("up_above").alias("up"),
            F.coalesce("root", "root_above").alias("root"),
            (F.col("total") + F.coalesce("total_above", F.lit(0.0))).alias("total"),
            (F.col("length") + F.coalesce("length_above", F.lit(0))).alias("length"),
        )
        jumps.append(stored(further.unionByName(jumps[-1].where("up is null")), "reply-links"))
        before, open_ = open_, jumps[-1].where("up is not null").count()
        if open_ == before:  # only circles are left
            break

    replied = links.where("up is not null").select(F.col("up").alias("node")).distinct()
    leaves = jumps[-1].where("up is null").join(replied, "node", "left_anti")
    best_first = Window.partitionBy("tree_id", "root").orderBy(F.desc("branch_score"), "node")
    chosen = (
        leaves.withColumn("branch_score", F.col("total") / F.col("length"))
        .withColumn("place", F.row_number().over(best_first))
        .where(F.col("place") <= branches)
    )
    path = chosen.select(F.col("node").alias("leaf_id"), "node", F.lit(0).cast("long").alias("back"))
    for i, jump in enumerate(jumps[:-1]):
        steps = jump.where("up is not null").select("node", "up")
        further = path.join(steps, "node").select("leaf_id", F.col("up").alias("node"), (F.col("back") + 2**i).alias("back"))
        path = stored(path.unionByName(further), "reply-paths")  # or the plan would double with each step
    turns = (
        path.join(nodes.select(F.col("message_id").alias("node"), "role", "text"), "node")
        .groupBy("leaf_id")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("back")).alias("at"), "role", "text"))).alias("turns"))
    )
    return chosen.join(turns, chosen["node"] == turns["leaf_id"]).select(
        "tree_id", "leaf_id", "branch_score", F.transform("turns", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("turns")
    )


# A turn is "### role: text</turn>" and a line end. Inside roles and texts a backslash stands
# before whatever could be taken for a mark, so "##" and "</turn>" never occur there.
_TURN = "### {}: {}</turn>\n"
_MARKS = re.compile(r"\\|(?<=#)#|(?<=<)/turn>")
_TURNS = re.compile(r"### ((?:[^\\:]|\\.)*): (.*?)</turn>\n", re.DOTALL)


def escaped(text: str) -> str:
    return _MARKS.sub(lambda mark: "\\" + mark[0], text)


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: list[dict], learned_role: str = "assistant") -> tuple[str, list[dict]]:
    """The conversation as one text, and the spans of it that a model should learn to write."""
    parts, spans, at = [], [], 0
    for turn in turns:
        role, text = turn["role"] or "", escaped(turn["text"] or "")
        part = _TURN.format(escaped(role).replace(":", "\\:"), text)
        parts.append(part)
        at += len(part)
        if role == learned_role:
            end = at - len("</turn>\n")
            spans.append({"start": end - len(text), "end": end})
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that :func:`format_turns` was given, with null as empty."""
    return [(unescaped(role), unescaped(text)) for role, text in _TURNS.findall(formatted)]


def formatted_branch(turns: Column) -> Column:
    """A struct of ``formatted`` and ``loss_spans`` for an array of ``role`` and ``text``.

    The spans count characters and cover each of the assistant's texts once. Null roles and texts
    count as empty.
    """

    @F.arrow_udf("formatted string, loss_spans array<struct<start:long,end:long>>")
    def run(branches: pa.Array) -> pa.Array:
        made = [format_turns(x or []) for x in branches.to_pylist()]
        spans = pa.array([x[1] for x in made], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        return pa.StructArray.from_arrays([pa.array([x[0] for x in made], pa.string()), spans], names=["formatted", "loss_spans"])

    return run(turns)


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``(tree_id, leaf_id, branch_score, formatted, loss_spans)``: chosen branches as texts."""
    best = best_branches(messages, branches)
    return best.withColumn("made", formatted_branch(F.col("turns"))).select(
        "tree_id", "leaf_id", "branch_score", "made.formatted", "made.loss_spans"
    )


def branch_digests(formatted: DataFrame) -> DataFrame:
    """Reads formatted branches back and sums up their turns and what the loss mask covers.

    Gives ``tree_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    """
    kind = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    @F.arrow_udf(kind)
    def run(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [_digest(text, marked) for text, marked in zip(texts.to_pylist(), spans.to_pylist(), strict=True)]
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = list(zip(*rows, strict=True)) or [()] * 5
        names = [part.split()[0] for part in kind.split(", ")]
        return pa.StructArray.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=names)

    return formatted.select("tree_id", run("formatted", "loss_spans").alias("read")).select("tree_id", "read.*")


def _digest(text: str, spans: list[dict]) -> tuple:
    from hashlib import sha256

    turns = parse_turns(text)
    learned = "".join(unescaped(text[s["start"] : s["end"]]) for s in spans)
    told = "".join(f"{role}\n{said}\n" for role, said in turns)
    return len(turns), sha256(told.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest(), len(text)
