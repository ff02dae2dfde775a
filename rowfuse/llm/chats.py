"""Turn reply trees into training conversations.

Messages that answer each other form trees. Every path from a first message to an
unanswered one is a possible conversation; the best paths of each tree are
formatted, with control strings in the texts made harmless in a way that can be
undone.

Paths are followed by joining a table of links to itself, each time doubling how
far a link reaches, so a tree of depth n takes log2(n) joins.
"""

from __future__ import annotations

import re
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import keep, prepare_workers

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
# Control strings of common chat templates; a backslash after the first character breaks them.
CONTROL = r"(\||/?s>|/?SYS>|/?INST\])"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: Column) -> Column:
    """Put one more backslash into every control string, broken or not."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: str) -> str:
    return re.sub(r"([<\[])\\(\\*)" + CONTROL, r"\1\2\3", text)


def escape_role(role: Column) -> Column:
    """A role stands on one line: backslashes are doubled and line ends written as ``\\n``."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def read_conversation(conversation: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation, as they were."""
    return [(unescape_role(role), unescape(text)) for role, text in TURN.findall(conversation)]


def _reach(links: DataFrame) -> DataFrame:
    """Links that go twice as far, with the sums over the messages passed.

    Those that have come to a first message stay as they are.
    """
    ahead = links.select("tree", F.col("node").alias("up"), F.col("up").alias("next"),
                         F.col("depth").alias("more"), F.col("total").alias("more_total"))
    longer = links.where("up is not null").join(ahead, ["tree", "up"]).select(
        "tree", "node", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"),
        (F.col("total") + F.col("more_total")).alias("total"))
    return longer.union(links.where("up is null"))


def format_trees(messages: DataFrame, paths_per_tree: int = 1, trained_role: str = "assistant") -> DataFrame:
    """The best paths of each reply tree as formatted conversations.

    ``messages`` has ``tree``, ``node`` (unique in its tree), ``parent`` (the node
    it answers), ``role``, ``text`` and ``score``. The paths of a tree are ranked
    by their mean score, equal ones by their last node. Returns ``(tree, leaf,
    conversation, loss_spans)``, where ``loss_spans`` are the code points of the
    texts of ``trained_role``, end exclusive.

    A message whose parent is null or missing starts a tree's path. Null roles
    and texts are empty, null scores 0. Rows without a tree or node are left out;
    of several rows with one node, the least by parent, score, role and text
    counts. Messages that answer each other in a circle are on no path.
    """
    known = keep(messages.where("tree is not null and node is not null").groupBy("tree", "node").agg(
        F.min(F.struct("parent", F.coalesce("score", F.lit(0.0)).alias("score"),
                       F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"))).alias("message")), "messages")
    nodes = known.select("tree", "node", "message.parent", "message.score")
    parents = nodes.select("tree", F.col("node").alias("parent"), F.col("node").alias("up"))
    reach = [keep(nodes.join(parents, ["tree", "parent"], "left").select(
        "tree", "node", "up", F.lit(1).alias("depth"), F.col("score").cast("double").alias("total")), "reply-links")]
    open_links, total = reach[0].where("up is not null").count(), nodes.count()
    while open_links and 1 << len(reach) <= 2 * total:
        reach.append(keep(_reach(reach[-1]), "reply-links"))
        open_links = reach[-1].where("up is not null").count()

    answered = reach[0].where("up is not null").select("tree", F.col("up").alias("node")).distinct()
    best = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("depth")), "node")
    leaves = reach[-1].where("up is null").join(answered, ["tree", "node"], "left_anti").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= paths_per_tree)
    path = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("bigint").alias("back"))
    for step in range(len(reach) - 1, -1, -1):
        up = reach[step].where("up is not null").select("tree", "node", "up")
        path = keep(path.union(path.join(up, ["tree", "node"]).select(
            "tree", "leaf", F.col("up").alias("node"), F.col("back") + (1 << step))), "reply-paths")

    head = F.concat(F.lit(TURN_START), escape_role(F.col("message.role")), F.lit("\n"))
    text = escape(F.col("message.text"))
    turns = path.join(known, ["tree", "node"]).select(
        "tree", "leaf", (-F.col("back")).alias("place"), (F.col("message.role") == trained_role).alias("trained"),
        F.length(head).alias("head"), F.length(text).alias("body"), F.concat(head, text, F.lit(TURN_END)).alias("turn"))
    so_far = Window.partitionBy("tree", "leaf").orderBy("place")
    end = F.sum(F.length("turn")).over(so_far) - len(TURN_END)
    placed = turns.withColumn("end", end).withColumn("start", F.col("end") - F.col("body"))
    ordered = F.array_sort(F.collect_list(F.struct("place", "turn", "trained", "start", "end")))
    return placed.groupBy("tree", "leaf").agg(ordered.alias("turns")).select(
        "tree", "leaf", F.array_join("turns.turn", "").alias("conversation"),
        F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: F.struct(t["start"], t["end"])).alias("loss_spans"))


def reply_chains(conversations: DataFrame) -> DataFrame:
    """Plain conversations as trees of one path: each turn answers the one before.

    Rows of one turn come in the order of role and text, a null turn first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select("conv_id", "turn", "role", "text").withColumn(
        "node", F.row_number().over(order).cast("bigint")).select(
        F.col("conv_id").alias("tree"), "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
        "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, and digest what reading the result gives back."""
    prepare_workers(conversations.sparkSession)
    formatted = format_trees(reply_chains(conversations)).select("tree", "conversation", "loss_spans")

    def run(batches):
        for batch in batches:
            rows = []
            for conversation, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = read_conversation(conversation)
                trained = "".join(unescape(conversation[s["start"]:s["end"]]) for s in spans)
                rows.append((len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                             len(trained), sha256(trained.encode()).hexdigest(), len(conversation)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c) for c in zip(*rows))],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                     "loss_sha256 string, formatted_chars bigint")
