"""Repair the structure of damaged conversations at least cost.

A conversation should open with one system turn at most and then alternate between user
and assistant, whole pairs only. Rows may be kept, given another role or deleted, and
turns inserted; blank and repeated rows must go, and keeping a truncated one costs extra.

A generalised LR parser reads the roles and tries all edits side by side. Its stacks share
what lies below their tops, and of equal tops only the one with the least cost, then the
least audit, goes on. As soon as all tops agree on the first edits, these are settled and
leave memory. So a conversation of any length streams through its task.
"""

from __future__ import annotations

from collections import deque
from functools import lru_cache
from hashlib import sha256
from itertools import batched, chain, groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from .tables import prepare_workers

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
COST = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5
ROLES = {"u": "user", "a": "assistant"}
# Conversation = [Head Pairs], Head = [s], Pairs = [Pairs] u a. States of the parser by what
# it has read: 0 nothing, 1 Head, 2 Head u, 3 Head Pairs, 4 Head Pairs u.
SHIFTS = {(0, "s"): "s", (1, "u"): 2, (2, "a"): "ua", (3, "u"): 4, (4, "a"): "Pairs ua"}
# A finished right-hand side: how many symbols leave the stack, and the state that follows.
REDUCTIONS = {"s": (1, 1), "ua": (2, 3), "Pairs ua": (3, 3)}
WHOLE = (0, 3)
# Two insertions and a deletion lead from any top to where any other could go on. One
# that costs more than that above the cheapest can't win any more.
MOST_BEHIND = 12
# Edits are settled in runs of about this many.
PENDING = 64
ROWS_PER_BATCH = 1000


@lru_cache(maxsize=None)
def read_role(stack: tuple, role: str) -> tuple | None:
    """The stack, as (state, stack below), after one more role initial; None if it doesn't fit."""
    if stack[0] == 0 and role == "u":
        stack = 1, stack  # an empty Head
    state = SHIFTS.get((stack[0], role))
    if state is None:
        return None
    stack = state, stack
    if state in REDUCTIONS:
        symbols, state = REDUCTIONS[state]
        for _ in range(symbols):
            stack = stack[1]
        stack = state, stack
    return stack


class StructureParser:
    """Cheapest edits of one conversation, given its rows one by one."""

    def __init__(self):
        self.tops = {(0, None): (0, "")}
        self._insert()
        self.rows: deque = deque()
        self.expected = "u"

    def _offer(self, stack: tuple | None, cost: int, audit: str) -> None:
        if stack and (stack not in self.tops or (cost, audit) < self.tops[stack]):
            self.tops[stack] = cost, audit

    def _insert(self) -> None:
        for _ in range(2):  # a third insertion in a row never helps
            for stack, (cost, audit) in list(self.tops.items()):
                for role in ROLES:
                    self._offer(read_role(stack, role), cost + COST["I"], audit + "I")

    def add(self, row: tuple) -> list[tuple]:
        """Take the next row, (role, fault, ...), and return the edits that are settled."""
        role, fault = row[:2]
        self.rows.append(row)
        before, self.tops = self.tops, {}
        more = TRUNCATED_COST if fault == "truncated" else 0
        for stack, (cost, audit) in before.items():
            self._offer(stack, cost + COST["D"], audit + "D")
            if fault not in ("blank", "duplicate"):
                self._offer(read_role(stack, role[:1]), cost + COST["K"] + more, audit + "K")
                for other in ROLES:
                    self._offer(read_role(stack, other), cost + COST["R"] + more, audit + "R")
        self._insert()
        limit = min(self.tops.values())[0] + MOST_BEHIND
        self.tops = {stack: best for stack, best in self.tops.items() if best[0] <= limit}
        return self._settle(commonprefix([audit for _, audit in self.tops.values()])) if len(self.rows) >= PENDING else []

    def finish(self) -> list[tuple]:
        return self._settle(min(best for stack, best in self.tops.items() if stack[0] in WHOLE)[1])

    def _settle(self, audit: str) -> list[tuple]:
        """Apply the first edits: (edit, new role or None, row or None)."""
        edits = []
        for edit in audit:
            row = None if edit == "I" else self.rows.popleft()
            role = None if edit == "D" else row[0] if edit == "K" else ROLES[self.expected]
            if role:
                self.expected = "a" if role[0] == "u" else "u"
            edits.append((edit, role, row))
        self.tops = {stack: (cost, text[len(audit):]) for stack, (cost, text) in self.tops.items()}
        return edits


def _batches(rows, schema: pa.Schema):
    """``rows`` as Arrow batches of a bounded number of rows."""
    for chunk in batched(rows, ROWS_PER_BATCH):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*chunk), schema)], schema=schema)


def _conversations(batches):
    """For each conversation in turn its id and its rows without the id, both as they come."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=itemgetter(0))


def _fault(text: str, repeated: bool) -> str | None:
    body = text.rstrip(WHITE_SPACE)
    return "blank" if not body else "duplicate" if repeated else None if body.endswith(SENTENCE_ENDS) else "truncated"


def _last(parser: StructureParser):
    """The edits that are open until the conversation has ended."""
    yield from parser.finish()


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Every row of every conversation with what was done to it, and the inserted turns.

    Returns ``(conv_id, edit, fault, turn, given_role, role, text)``, each conversation's
    rows together and in order: by turn, null first, then role and text. ``edit`` is K, R, D
    or I (kept, new role, deleted, inserted); ``role`` and ``text`` are null for deleted
    rows, ``turn`` and ``given_role`` for inserted ones. ``fault`` is blank, duplicate,
    truncated or null. Null roles and texts count as one space, and a null id is a
    conversation of its own. An empty table gives an empty result.
    """
    prepare_workers(conversations.sparkSession)
    rows = conversations.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    ordered = rows.withColumn("repeated", F.row_number().over(seen) > 1).repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    result = T.StructType([
        rows.schema["conv_id"], T.StructField("edit", T.StringType()), T.StructField("fault", T.StringType()),
        rows.schema["turn"], *(T.StructField(c, T.StringType()) for c in ("given_role", "role", "text"))])
    schema = to_arrow_schema(result)

    def edits(batches):
        for conv_id, turns in _conversations(batches):
            parser = StructureParser()
            settled = chain.from_iterable(parser.add((role, _fault(text, repeated), turn, text))
                                          for _, turn, role, text, repeated in turns)
            for edit, role, row in chain(settled, _last(parser)):
                given, fault, turn, text = row or (None, None, None, "")
                yield conv_id, edit, fault, turn, given, role, None if role is None else text

    return ordered.mapInArrow(lambda batches: _batches(edits(batches), schema), result)


def repair_report(repaired: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """What was wrong with each conversation of ``conv_ids``, and digests of its repair.

    ``repaired`` comes from ``repair_conversations``. Counts: turns missing between the
    first and the last, rows by fault, and neighbours whose roles may not follow each
    other; then the cost, the edits as one string, and the SHA-256 of the repaired turns.
    A conversation without any row has zeros, no edits and the digest of the empty string.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    result = T.StructType([repaired.schema["conv_id"], *(T.StructField(c, T.LongType()) for c in counts),
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])
    schema = to_arrow_schema(result)

    def reports(batches):
        for conv_id, edits in _conversations(batches):
            found, audit, digest = dict.fromkeys(counts, 0), [], sha256()
            last_turn, last_role, between = None, None, b""
            for _, edit, fault, turn, given, role, text in edits:
                audit.append(edit)
                found["cost"] += COST[edit] + (TRUNCATED_COST if fault == "truncated" and role is not None else 0)
                if fault:
                    found[fault] += 1
                if given is not None:
                    found["illegal"] += last_role is not None and last_role + given[:1] not in ("su", "ua", "au")
                    last_role = given[:1]
                if turn is not None:
                    found["gaps"] += 0 if last_turn is None else max(0, turn - last_turn - 1)
                    last_turn = turn
                if role is not None:
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
            yield conv_id, *found.values(), "".join(audit), digest.hexdigest()

    found = repaired.mapInArrow(lambda batches: _batches(reports(batches), schema), result)
    every = conv_ids.select(F.col("conv_id").alias("every_id")).distinct()
    return every.join(found, F.col("every_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("every_id").alias("conv_id"), *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
