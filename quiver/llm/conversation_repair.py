"""Cheapest repairs of conversations whose turns are damaged or out of order.

A repaired conversation is empty, or user and assistant take turns in it, the
assistant last, behind at most one system turn. Each turn can be kept (K),
given the role that fits (R) or deleted (D), and empty turns can be inserted
(I). These edits are the arcs of a lattice over turns and states, and an
auction finds the shortest path through it.

Long conversations are cut into blocks of turns. What a block costs from any
state to any other is found for all blocks at a time; only those few numbers
pass along a conversation in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice
from operator import add
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiver.llm.tables import BATCH_ROWS, held, prepared
from quiver.operators.ranking import dense_rank0

SPACES = " \t\n\x0b\x0c\r"
# Turns that are repaired at a time.
BLOCK = 64
DELETE, RENAME, INSERT, KEEP_TRUNCATED = 2, 1, 5, 5
# States of a repaired conversation: nothing yet, or the role of its last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The state behind an inserted or renamed turn.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The most that the costs from two states to the end differ by: two turns are inserted.
WRONG_STATE = 2 * INSERT


class Arc(NamedTuple):
    """An edit, its cost, and how far it leads among the nodes (four for each turn)."""

    edit: str
    cost: int
    ahead: int


@lru_cache(maxsize=None)
def turn_arcs(role: str, fault: str) -> tuple[tuple[Arc, ...], ...]:
    """The edits before or of a turn from each state, in alphabetical order.

    Faults are b(lank), d(uplicate), t(runcated) or a point for none.
    """
    out = []
    for state in range(4):
        arcs = [Arc("D", DELETE, 4), Arc("I", INSERT, NEXT[state] - state)]
        if fault not in "bd":
            more = KEEP_TRUNCATED if fault == "t" else 0
            if (state, role) in KEPT:
                arcs.append(Arc("K", more, 4 + KEPT[state, role] - state))
            arcs.append(Arc("R", RENAME + more, 4 + NEXT[state] - state))
        out.append(tuple(arcs))
    return tuple(out)


class Lattice:
    """The edits of a block of turns, with a price for every node.

    ``exits`` are the costs from each state behind the block to the end of the
    conversation; the last block has none. A price never exceeds what an arc
    costs plus the price behind it, so it is a lower bound of the cost from
    there to the end.
    """

    def __init__(self, roles: str, faults: str, exits: tuple[int, ...] | None) -> None:
        if exits is None:
            done = Arc("", 0, 4)
            last = tuple((*[done] * (s in (START, ASSISTANT)), Arc("I", INSERT, NEXT[s] - s)) for s in range(4))
        else:
            last = tuple((Arc("", exits[s], 4),) for s in range(4))
        self.arcs = [arcs for turn in zip(roles, faults) for arcs in turn_arcs(*turn)] + list(last)
        self.end = len(self.arcs)
        least = min(exits or (0,))
        self.prices = [0] * 4
        for fault in ("", *reversed(faults)):
            least += DELETE if fault and fault in "bdt" else 0
            self.prices += [least] * 4
        self.prices.reverse()

    def auction(self, origin: int) -> int:
        """The cost from a state before the block to the end.

        A path grows from the origin. Where its last node can be left at its
        price, the path is extended; else the price rises to the cheapest way
        on, and the path is contracted by that node.
        """
        prices, path = self.prices, [origin]
        while (node := path[-1]) < self.end:
            cost, following = min((arc.cost + prices[node + arc.ahead], node + arc.ahead) for arc in self.arcs[node])
            if cost <= prices[node]:
                path.append(following)
            else:
                prices[node] = cost
                if len(path) > 1:
                    path.pop()
        return prices[origin]

    def trace(self, origin: int) -> tuple[str, int]:
        """The alphabetically first of the cheapest edits, and the state that they end in.

        After the auction every cheapest path runs along tight arcs, whose
        cost is the difference of the prices. Nodes from which tight arcs do
        not reach the end are left again.
        """
        self.auction(origin)
        path, edits, dead = [origin], [], set()
        while (node := path[-1]) < self.end:
            for arc in self.arcs[node]:
                following = node + arc.ahead
                if following not in dead and self.prices[node] == arc.cost + self.prices[following]:
                    path.append(following)
                    edits.append(arc.edit)
                    break
            else:
                dead.add(path.pop())
                edits.pop()
        return "".join(edits), path[-1] % 4


@lru_cache(maxsize=1 << 14)
def crossing_costs(roles: str, faults: str, last: bool) -> list[int]:
    """The costs from each state before a block to the end or, row by row, to each state behind it."""
    if last:
        lattice = Lattice(roles, faults, None)
        return [lattice.auction(s) for s in range(4)]
    to = [Lattice(roles, faults, tuple(0 if s == t else WRONG_STATE for s in range(4))) for t in range(4)]
    return [lattice.auction(s) for s in range(4) for lattice in to]


@lru_cache(maxsize=1 << 14)
def cheapest_edits(roles: str, faults: str, exits: tuple[int, ...] | None, first: bool) -> list[tuple[str, int]]:
    """``Lattice.trace`` from each state before a block; the first block has one only."""
    lattice = Lattice(roles, faults, exits)
    return [lattice.trace(s) for s in range(1 if first else 4)]


def _mapped(rows: DataFrame, function: Callable[[Iterable[dict]], Iterable[tuple]], **columns: str) -> DataFrame:
    """A table with ``columns`` from a function over the small rows of each partition."""
    kinds = {"string": pa.string(), "bigint": pa.int64(), "array<string>": pa.list_(pa.string()), "array<bigint>": pa.list_(pa.int64())}
    schema = pa.schema([(name, kinds[kind]) for name, kind in columns.items()])

    def batches(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = function(row for batch in arrow for row in batch.to_pylist())
        while part := list(islice(made, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(zip(*part), schema.types)], schema=schema)

    return rows.mapInArrow(batches, ", ".join(f"{name} {kind}" for name, kind in columns.items()))


def _exits(blocks: Iterable[dict]) -> Iterator[tuple]:
    """The costs behind every block, from the costs of crossing the later blocks, the last block first."""
    conversation, behind = None, []
    for row in blocks:
        costs = row["costs"]
        if row["conversation"] != conversation:
            conversation, behind = row["conversation"], costs
        else:
            behind = [min(map(add, costs[s:s + 4], behind)) for s in range(0, 16, 4)]
        least = min(behind)
        yield conversation, row["block"] - 1, [c - least for c in behind]


def _chosen(blocks: Iterable[dict]) -> Iterator[tuple]:
    """The edits of every block, given the state that the blocks before it end in."""
    conversation, state, step = None, START, 0
    for row in blocks:
        if row["conversation"] != conversation:
            conversation, state, step = row["conversation"], START, 0
        edits = row["edits"][state]
        yield conversation, row["block"], step, state, edits, row["roles"], row["faults"]
        state, step = row["ends"][state], step + len(edits)


def _single_edits(blocks: Iterable[dict], size: int) -> Iterator[tuple]:
    """One row for each edit: its place in the repair, the turn it is about, the role it gives and its cost."""
    for row in blocks:
        state, turn = row["state"], 0
        for i, edit in enumerate(row["edits"]):
            place, cost = None, {"I": INSERT, "D": DELETE, "R": RENAME, "K": 0}[edit]
            if edit in "IR":
                state = NEXT[state]
            elif edit == "K":
                state = KEPT[state, row["roles"][turn]]
            if edit != "I":
                place = row["block"] * size + turn
                cost += KEEP_TRUNCATED * (edit != "D" and row["faults"][turn] == "t")
                turn += 1
            yield row["conversation"], row["step"] + i, edit, place, ROLES[state] if edit in "IR" else None, cost


def _key(value: Column) -> Column:
    """An id or number as a text that is never null."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def _with_id(rows: DataFrame, kind: str) -> DataFrame:
    """``rows`` with conv_id in place of its text form."""
    conv_id = F.when(F.col("conversation") != "", F.substr("conversation", F.lit(2)).cast(kind))
    return rows.select(conv_id.alias("conv_id"), *(c for c in rows.columns if c != "conversation"))


def _marked(turns: DataFrame) -> DataFrame:
    """Every turn's place in its conversation and its fault, without its text.

    Only the first of equal turns is none of the duplicates, however many
    there are; a join with the firsts keeps equal turns spread.
    """
    text = F.rtrim("text", F.lit(SPACES))
    initial, final = F.substring("role", 1, 1), F.right(text, F.lit(1))
    light = turns.select(
        "conversation", "turn", "role", "same", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
        F.when(text == "", "b").when(final.isin(".", "!", "?"), ".").otherwise("t").alias("fault"))
    placed = dense_rank0(light, ["conversation"], ["turn", "role", "same"], "place")
    first = placed.groupBy("conversation", "same").agg(F.min("place").alias("place")).select(
        "conversation", "place", F.lit(True).alias("first"))
    fault = F.when(F.col("first").isNull() & (F.col("fault") != "b"), "d").otherwise(F.col("fault"))
    return placed.join(first, ["conversation", "place"], "left").select(
        "conversation", "place", "turn", "same", "initial", fault.alias("fault"))


def _blocks(marked: DataFrame, size: int) -> DataFrame:
    """The roles and faults of ``size`` turns as texts, and the role before them."""
    turns = F.sort_array(F.collect_list(F.struct("place", "initial", "fault")))
    blocks = marked.groupBy("conversation", F.floor(F.col("place") / size).alias("block")).agg(turns.alias("turns")).select(
        "conversation", "block", F.array_join("turns.initial", "").alias("roles"), F.array_join("turns.fault", "").alias("faults"))
    order = Window.partitionBy("conversation").orderBy("block")
    return blocks.select("*", F.lag(F.right("roles", F.lit(1)), 1, "").over(order).alias("before"),
                         F.lead("block").over(order).isNull().alias("last"))


def _edits(blocks: DataFrame, size: int) -> DataFrame:
    """The cheapest edits of every conversation, one row each."""
    key = {"conversation": "string", "block": "bigint"}
    costs = _mapped(blocks.where("block > 0"), lambda rows: (
        (r["conversation"], r["block"], crossing_costs(r["roles"], r["faults"], r["last"])) for r in rows), **key, costs="array<bigint>")
    exits = _mapped(costs.repartition("conversation").sortWithinPartitions("conversation", F.desc("block")), _exits,
                    **key, exits="array<bigint>")

    def traced(rows: Iterable[dict]) -> Iterator[tuple]:
        for r in rows:
            ways = cheapest_edits(r["roles"], r["faults"], r["exits"] and tuple(r["exits"]), r["block"] == 0)
            yield r["conversation"], r["block"], [w[0] for w in ways], [w[1] for w in ways], r["roles"], r["faults"]

    texts = {"roles": "string", "faults": "string"}
    ways = _mapped(blocks.join(exits, ["conversation", "block"], "left"), traced, **key,
                   edits="array<string>", ends="array<bigint>", **texts)
    chosen = _mapped(ways.repartition("conversation").sortWithinPartitions("conversation", "block"), _chosen,
                     **key, step="bigint", state="bigint", edits="string", **texts)
    return _mapped(held(chosen, "block-edits"), lambda rows: _single_edits(rows, size), conversation="string", step="bigint", edit="string",
                   place="bigint", new_role="string", cost="bigint")


class Repair(NamedTuple):
    """``conversations``: conv_id, gaps, blank, duplicate, truncated, illegal, cost.
    ``turns``: conv_id, step, edit, turn, role, text."""

    conversations: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame, block: int = BLOCK) -> Repair:
    """The cheapest repair of every conversation of a table conv_id, turn, role, text.

    Turns are taken in the order of ``turn``, nulls first, then of role and a
    hash of the text. A null role or text counts as empty, and rows without
    conv_id are one conversation. The first fault of a turn counts: blank,
    duplicate (an earlier turn has the same role and text), truncated (no
    sentence ends it). Blank and duplicate turns must go. Of equally cheap
    repairs the alphabetically first edits are taken.

    ``turns`` of the result has every edit in order; deleted turns have no
    role and text there. ``gaps`` counts the numbers missing among the turns,
    ``illegal`` neighbours whose roles may not follow each other. ``block``
    sets how many turns are repaired at a time, and changes no result.
    """
    prepared(turns.sparkSession)
    kind = dict(turns.dtypes)["conv_id"]
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select(_key(F.col("conv_id")).alias("conversation"), "turn", role.alias("role"), text.alias("text"),
                        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("same"))
    marked = held(_marked(rows), "marked-turns")
    blocks = held(_blocks(marked, block), "turn-blocks")
    edits = held(_edits(blocks, block), "edits")

    exact = F.col("turn").cast("decimal(20,0)")
    gaps = F.max(exact) - F.min(exact) + 1 - F.count_distinct("turn")
    counts = marked.groupBy("conversation").agg(F.coalesce(gaps, F.lit(0)).cast("bigint").alias("gaps"), *(
        F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")))
    roles = F.concat("before", "roles")
    legal = F.regexp_count(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    illegal = blocks.groupBy("conversation").agg(F.sum(F.length(roles) - 1 - legal).alias("illegal"))
    costs = edits.groupBy("conversation").agg(F.sum("cost").alias("cost"))
    conversations = counts.join(illegal, "conversation").join(costs, "conversation")

    # Equal turns of one number are one row here: all but the first of them are deleted.
    number = _key(F.col("turn")).alias("number")
    texts = rows.groupBy("conversation", "same", number).agg(F.first("role").alias("role"), F.first("text").alias("text"))
    about = marked.select("conversation", "place", "turn", number, "same")
    kept = edits.join(about, ["conversation", "place"], "left").withColumn("same", F.when(F.col("edit").isin("K", "R"), F.col("same")))
    repaired = kept.join(texts, ["conversation", "same", "number"], "left").select(
        "conversation", "step", "edit", "turn", F.coalesce("new_role", "role").alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))
    return Repair(_with_id(conversations, kind), _with_id(repaired, kind))


def digests(turns: DataFrame) -> DataFrame:
    """conv_id, audit and repaired_sha256 of the ``turns`` of a repair.

    The audit is the edits as one text; the hash is of the lines ``role:text``
    that are left, joined by line breaks. Lines are hashed as they stream by,
    so a conversation may be longer than a task's memory.
    """
    kind = dict(turns.dtypes)["conv_id"]

    def joined(rows: Iterable[dict]) -> Iterator[tuple]:
        conversation = None
        for row in rows:
            if row["conversation"] != conversation:
                if conversation is not None:
                    yield conversation, "".join(edits), digest.hexdigest()
                conversation, edits, digest, gap = row["conversation"], [], hashlib.sha256(), ""
            edits.append(row["edit"])
            if row["edit"] != "D":
                digest.update(f"{gap}{row['role']}:{row['text']}".encode())
                gap = "\n"
        if conversation is not None:
            yield conversation, "".join(edits), digest.hexdigest()

    lines = turns.select(_key(F.col("conv_id")).alias("conversation"), "step", "edit", "role", "text")
    lines = lines.repartition("conversation").sortWithinPartitions("conversation", "step")
    return _with_id(_mapped(lines, joined, conversation="string", audit="string", repaired_sha256="string"), kind)
