"""Every branch of scored reply trees, from the first message to the last reply, as one chat.

Parents are followed by doubling steps: self-joins give each message the one 2, 4, 8
messages above it, so chains of any length take few passes. The same steps then list
the messages of every branch, each once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..core import with_ordinal
from .tables import keep, read_table


def _ancestors(nodes: DataFrame) -> list[DataFrame]:
    """``(node, up, steps)`` for 1, 2, 4 and so on steps up, fewer where a root is met."""
    parents = nodes.select(F.col("node").alias("found"))
    reach = [keep(nodes.where("parent is not null").join(parents, F.col("parent") == F.col("found")).select(
        "node", F.col("parent").alias("up"), F.lit(1).cast("bigint").alias("steps")).unionAll(
        nodes.where("parent is null").select("node", "node", F.lit(0).cast("bigint"))), "replies")]
    roots, arrived = nodes.where("parent is null").select(F.col("node").alias("up")), -1
    while True:
        now = reach[-1].join(roots, "up", "left_semi").count()
        if now == arrived:
            # No message is further from its root; what hasn't arrived leads to a loop.
            return reach[:-1]
        arrived, last = now, reach[-1]
        further = last.select(F.col("node").alias("up"), F.col("up").alias("higher"), F.col("steps").alias("more"))
        reach.append(keep(last.join(further, "up").select(
            "node", F.col("higher").alias("up"), (F.col("steps") + F.col("more")).alias("steps")), "replies"))


def list_branches(messages: DataFrame) -> DataFrame:
    """``(leaf_id, root_id, turns, branch_score, branch_rank)`` for each branch.

    ``messages`` has message_id, parent_id, role, text and score. A root has no parent and
    a leaf no reply; a root without replies is a branch of one. Repeated rows count once.
    Messages that lead to a missing message or a loop are in no branch, and rows without
    an id are left out. ``turns`` holds role and text as they are. A branch's score is the
    mean of its messages' scores, null ones left out; branches of a root are ranked by it,
    null last, equal ones by their leaf. An empty table gives an empty result.
    """
    known = keep(messages.where("message_id is not null").groupBy(F.col("message_id").alias("node")).agg(
        F.min(F.struct("parent_id", "role", "text", "score")).alias("message")), "messages")
    nodes = known.select("node", F.col("message.parent_id").alias("parent"))
    reach = _ancestors(nodes)
    answered = nodes.select(F.col("parent").alias("node")).where("node is not null")
    roots = nodes.where("parent is null").select(F.col("node").alias("up"))
    leaves = reach[-1].join(roots, "up", "left_semi").join(answered, "node", "left_anti").select(
        F.col("node").alias("leaf_id"), F.col("up").alias("root_id"))

    path = leaves.select("leaf_id", F.col("leaf_id").alias("node"), F.lit(0).cast("bigint").alias("back"))
    for power in reversed(range(len(reach))):
        step = reach[power].where(F.col("steps") == 1 << power).select("node", "up")
        path = keep(path.unionAll(path.join(step, "node").select(
            "leaf_id", F.col("up").alias("node"), F.col("back") + (1 << power))), "branches")
    turn = F.struct((-F.col("back")).alias("place"), F.col("message.role").alias("role"), F.col("message.text").alias("text"))
    chats = keep(path.join(known, "node").groupBy("leaf_id").agg(
        F.array_sort(F.collect_list(turn)).alias("turns"), F.avg("message.score").alias("branch_score")), "chats")

    # Ranks come from one order of all branches, so a root may have any number of them.
    scored = leaves.join(chats.select("leaf_id", (-F.col("branch_score")).alias("below")), "leaf_id").withColumn(
        "unscored", F.col("below").isNull())
    ordered = keep(with_ordinal(scored, ["root_id", "unscored", "below", "leaf_id"], "at"), "ranks")
    first = ordered.groupBy("root_id").agg(F.min("at").alias("first"))
    ranks = ordered.join(first, "root_id").select("leaf_id", "root_id", (F.col("at") - F.col("first") + 1).cast("int").alias("branch_rank"))
    return chats.join(ranks, "leaf_id").select(
        "leaf_id", "root_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"),
        "branch_score", "branch_rank")


def reply_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every branch of the table ``messages``."""
    return list_branches(read_table(spark, tables_dir, "messages"))
