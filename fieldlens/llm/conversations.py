"""Repairing the structure of conversations with as few edits as possible.

A sound conversation has an optional system message and then pairs of a user's and an
assistant's message.  Messages that are blank or repeat an earlier one have to go; one
whose text breaks off may stay at a price.  The cheapest edits of a conversation are
found by depth-first branch and bound.  The search sees only a code of each message,
so texts never gather in one place: conversations are ordered in blocks of turns, and
the edits are joined back to the messages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.session import materialize

KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 1, 2, 5, 5
#: A conversation is ordered in blocks of so many turns, so that no task has to hold a very long one.
BLOCK_TURNS = 4096

#: What a conversation so far ends with.
START, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_LEGAL = {"su", "ua", "au"}


class _Node(NamedTuple):
    """A prefix of the edits: messages read, what the repaired conversation ends with, cost, and the last edit."""

    read: int
    ends: int
    cost: int
    edit: str = ""
    before: _Node | None = None


def _next_role(ends: int) -> str:
    return "a" if ends == USER else "u"


def _moves(roles: str, faults: str, read: int, ends: int) -> Iterator[tuple[str, int, int, int]]:
    """``(edit, cost, messages read, ends with)`` for every edit that may come next."""
    role = _next_role(ends)
    yield "I", INSERT, read, _AFTER[role]
    if read == len(roles):
        return
    yield "D", DELETE, read + 1, ends
    if faults[read] in ".t":
        price = BROKEN_OFF * (faults[read] == "t")
        if roles[read] == role or (roles[read] == "s" and ends == START):
            yield "K", KEEP + price, read + 1, _AFTER[roles[read]]
        yield "R", REROLE + price, read + 1, _AFTER[role]


def _suffix_bounds(roles: str, faults: str) -> list[list[float]]:
    """The least cost of all messages from each on, for each end of the conversation so far."""
    bounds: list[list[float]] = [[0, float("inf"), float("inf"), 0]]
    for read in range(len(roles), -1, -1):
        if read < len(roles):
            bounds.append([min(cost + bounds[-1][then] for _, cost, at, then in _moves(roles, faults, read, ends) if at > read)
                           for ends in range(4)])
        for _ in range(2):  # an insertion may follow another
            bounds[-1] = [min(b, INSERT + bounds[-1][_AFTER[_next_role(ends)]]) for ends, b in enumerate(bounds[-1])]
    return bounds[::-1]


@lru_cache(maxsize=1 << 14)
def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits; of equally cheap ones, those first in ASCII order.

    ``roles`` has each message's role as ``s``, ``u``, ``a`` or ``-`` for any other, and
    ``faults`` its fault as ``b`` for blank, ``d`` for duplicate, ``t`` for truncated or ``.``.

    Prefixes are taken depth first, the most promising next and equal ones in ASCII
    order.  One is given up where its cost and the bound of what follows can't beat the
    best whole repair so far, or where a prefix that came first reached the same place as
    cheaply.  When none is left, the best repair is proved optimal.
    """
    bounds = _suffix_bounds(roles, faults)
    stack, best, reached = [_Node(0, START, 0)], None, {}
    while stack:
        node = stack.pop()
        if best and node.cost + bounds[node.read][node.ends] >= best.cost:
            continue
        if reached.get(node[:2], float("inf")) <= node.cost:
            continue
        reached[node[:2]] = node.cost
        if node.read == len(roles) and node.ends in (START, ASSISTANT):
            best = node
            continue
        stack += sorted((_Node(read, ends, node.cost + cost, edit, node)
                         for edit, cost, read, ends in _moves(roles, faults, node.read, node.ends)),
                        key=lambda n: (n.cost + bounds[n.read][n.ends], n.edit), reverse=True)
    edits, node = [], best
    while node.before:
        edits.append(node.edit)
        node = node.before
    return best.cost, "".join(reversed(edits))


def _roles_after(roles: str, edits: str) -> Iterator[str]:
    """For each message the roles that its edits leave, in order: inserted ones as capitals; at last those after all messages."""
    ends, read, made = START, 0, ""
    for edit in edits:
        if edit != "D":
            role = roles[read] if edit == "K" else _next_role(ends)
            made += role.upper() if edit == "I" else role
            ends = _AFTER[role]
        if edit != "I":
            yield made
            read, made = read + 1, ""
    yield made


PLAN = ("blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "blocks array<array<string>>, rest string")


def _plan(codes: pa.Array) -> pa.Array:
    """Edits of each conversation, given the role and fault of each message in one string a block."""
    rows = []
    for blocks in codes.to_pylist():
        whole = "".join(blocks)
        roles, faults = whole[::2], whole[1::2]
        cost, edits = cheapest_edits(roles, faults)
        made = list(_roles_after(roles, edits))
        lists, done = [], 0
        for block in blocks:
            lists.append(made[done:done + len(block) // 2])
            done += len(block) // 2
        rows.append({"blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
                     "illegal": sum(a + b not in _LEGAL for a, b in zip(roles, roles[1:])),
                     "cost": cost, "audit": edits, "blocks": lists, "rest": made[-1]})
    kinds = [(k, pa.int64()) for k in ("blank", "duplicate", "truncated", "illegal", "cost")]
    return pa.array(rows, pa.struct([*kinds, ("audit", pa.string()), ("blocks", pa.list_(pa.list_(pa.string()))),
                                     ("rest", pa.string())]))


def _ordered(messages: DataFrame, key: str) -> DataFrame:
    """The distinct messages with their number of copies and their place in a block of turns."""
    distinct = messages.groupBy(F.col(key).alias("key"), "turn", "role", "text").agg(F.count("*").alias("copies"))
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-1 << 62))
    order = Window.partitionBy("key", "block").orderBy("turn", "role", "text")
    return distinct.withColumn("block", block).withColumns({
        "at": F.sum("copies").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("copies"),
        "new_turn": F.col("turn").isNotNull() & ~F.lag("turn").over(order).eqNullSafe(F.col("turn")),
        "said": F.xxhash64("role", "text")})


def _codes(ordered: DataFrame) -> DataFrame:
    """One row a conversation, with the codes of its messages by block and its missing turns."""
    first = ordered.groupBy("key", "said").agg(F.min(F.struct("block", "at")).alias("first"))
    small = ordered.select("key", "block", "at", "turn", "new_turn", "copies", "said", "role_code", "fault")
    known = small.join(first.withColumnRenamed("key", "same_key").withColumnRenamed("said", "same_said"),
                       F.col("key").eqNullSafe(F.col("same_key")) & (F.col("said") == F.col("same_said")))
    again = F.when(F.col("fault") == "b", "b").otherwise("d")
    fault = F.when(F.col("first") == F.struct("block", "at"), F.col("fault")).otherwise(again)
    code = F.concat("role_code", fault, F.expr("repeat(concat(role_code, if(fault = 'b', 'b', 'd')), int(copies - 1))"))
    blocks = known.groupBy("key", "block").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", code.alias("code")))), lambda r: r["code"]), "").alias("code"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.sum(F.col("new_turn").cast("long")).alias("turns"))
    listed = F.array_sort(F.collect_list(F.struct("block", "code")))
    gaps = F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0))
    return blocks.groupBy("key").agg(listed.alias("listed"), gaps.alias("gaps"))


def repair_conversations(messages: DataFrame, key: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """The repairs of ``messages (key, turn, role, text)``, and the repaired messages.

    The first table has one row a conversation: ``gaps`` (turn numbers that are missing),
    how many messages are ``blank``, ``duplicate`` (role and text as in an earlier one) or
    ``truncated`` (no full stop, question or exclamation mark at the end), each counted
    for its first fault only, ``illegal`` (neighbours whose roles don't fit), ``cost``, and
    ``audit``: the initials of the edits Keep, Rerole, Delete and Insert.

    The second has the messages that are left, in order of ``block``, ``at`` and ``step``,
    with ``role``, ``text`` and whether the message was ``inserted``.

    Messages are ordered by turn, those without one first, and then by role and text.  A
    null text is blank, and a null role fits nowhere.  Rows without a key are one
    conversation.  An empty table gives empty ones, and other columns are left aside.
    """
    filled = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+$", "")
    ordered = materialize(_ordered(messages, key).withColumns({
        "role_code": F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("-"),
        "fault": F.when(filled == "", "b").when(F.right(filled, F.lit(1)).isin(".", "!", "?"), ".").otherwise("t")}))
    codes = _codes(ordered)
    plans = materialize(codes.withColumn("plan", F.arrow_udf(_plan, PLAN)(F.transform("listed", lambda b: b["code"])))
                        .select("key", "gaps", "plan.*", F.transform("listed", lambda b: b["block"]).alias("numbers")))
    reports = plans.select(F.col("key").alias(key), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return reports, _repaired(ordered, plans).withColumnRenamed("key", key)


def _repaired(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """Carry out the plans: the messages that are left, inserted ones included."""
    edits = plans.select(F.col("key").alias("same_key"), F.explode(F.arrays_zip(
        F.col("numbers").alias("number"), F.col("blocks").alias("roles"))).alias("b")).select("same_key", "b.*")
    same = F.col("key").eqNullSafe(F.col("same_key")) & (F.col("block") == F.col("number"))
    made = F.get("roles", F.col("at").cast("int"))
    inserted = F.col("made").rlike("^[A-Z]$")
    role = F.when(F.col("role_code") == F.lower("made"), F.col("role")).otherwise(_role(F.lower("made")))
    changed = (ordered.join(edits, same).select("key", "block", "at", "role", "text", "role_code", F.posexplode(F.split(made, "")))
               .withColumnRenamed("pos", "step").withColumnRenamed("col", "made").where("made != ''")
               .select("key", "block", "at", "step", F.when(inserted, _role(F.lower("made"))).otherwise(role).alias("role"),
                       F.when(inserted, "").otherwise(F.col("text")).alias("text"), inserted.alias("inserted")))
    added = (plans.where("rest != ''").select("key", F.lit((1 << 63) - 1).alias("block"), F.lit(0).cast("long").alias("at"),
                                              F.posexplode(F.split("rest", "")))
             .where("col != ''").select("key", "block", "at", F.col("pos").alias("step"), _role(F.lower("col")).alias("role"),
                                        F.lit("").alias("text"), F.lit(True).alias("inserted")))
    return changed.unionByName(added)


def _role(initial: Column) -> Column:
    return F.when(initial == "u", "user").when(initial == "a", "assistant").otherwise("system")


def digests(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """``(key, digest)``: the SHA-256 of each conversation's ``role:text`` lines in order.

    A digest needs its lines one after the other, so each conversation is read in order
    as a stream, of which one batch is held at a time.
    """
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running, done = None, None, []
        for batch in batches:
            for k, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if running is None or k != current:
                    if running:
                        done.append((current, running.hexdigest()))
                    current, running = k, hashlib.sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
            if done:
                yield _pairs(done, batch.schema)
                done = []
        if running:
            yield _pairs([(current, running.hexdigest())], batch.schema)

    lines = repaired.repartition(key).sortWithinPartitions(key, "block", "at", "step").select(
        key, F.concat_ws(":", "role", "text").alias("line"))
    return lines.mapInArrow(digest, f"`{key}` {repaired.schema[key].dataType.simpleString()}, digest string")


def _pairs(rows: list[tuple], lines: pa.Schema) -> pa.RecordBatch:
    keys, values = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(keys, lines.field(0).type), pa.array(values, pa.string())],
                                      names=[lines.field(0).name, "digest"])
