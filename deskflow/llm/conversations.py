"""Repairs conversations at the least cost.

A sound conversation is empty, or has an optional system turn and then pairs of
a user and an assistant turn. A repair keeps, deletes or gives another role to
turns and inserts empty ones. Finding the cheapest is a search for the lightest
derivation: items such as "the first 3 turns are repaired and the last role is
user" follow from other items at a cost, and an agenda settles them from the
lightest on until the goal is settled (Knuth's generalisation of Dijkstra's
algorithm). Among equal costs the audit, the edits' letters in order, decides.

1. Turns that repeat an earlier role and text of their conversation are marked.
2. Turns are put into blocks by their number, so that a long conversation is many
   rows. Each block yields the lightest repair between any two roles around it.
3. Per conversation, these are joined to one repair: rules with two premises,
   the repair so far and the block's.
4. The edits go back to the blocks, which hold the texts.

Turns follow their number, missing ones first, then role and text. A missing role
or text counts as one space. Turns without a conversation id are ignored. Repeated
rows are repeated turns. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskflow.session import fresh_work_dir

# A block holds the turns whose numbers differ only below this size.
BLOCK_TURNS = 64
DELETE, KEEP, REROLE, INSERT, TRUNCATED = 4, 0, 3, 3, 3

# What the last turn so far may be, and which roles may follow: nothing yet, a
# system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = "-sua"
FOLLOWS = {START: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
# A conversation may end here.
SOUND = (START, ASSISTANT)

# The block of turns without a number.
_BEFORE_ALL = -(2**63)
_CONTENT = "[^\\x20\\x09-\\x0D]"
Value = tuple[int, str]


def lightest(axioms: Iterable[tuple[Value, object]], follow: Callable[[object, Value], Iterable[tuple[Value, object]]],
             goals: set) -> dict[object, Value]:
    """The least value of every goal that can be derived.

    ``follow`` gives what an item, once settled, leads to. Values never get
    smaller on the way, so an item is settled when it leaves the agenda.
    """
    agenda, settled, open_goals = [], {}, set(goals)
    for entry in axioms:
        heappush(agenda, entry)
    while agenda and open_goals:
        value, item = heappop(agenda)
        if item not in settled:
            settled[item] = value
            open_goals.discard(item)
            for entry in follow(item, value):
                heappush(agenda, entry)
    return {goal: settled[goal] for goal in goals if goal in settled}


def _inserts(last: str, value: Value) -> Iterator[tuple[str, Value]]:
    """An inserted turn after ``last``."""
    for role in FOLLOWS[last].replace(SYSTEM, ""):
        yield role, (value[0] + INSERT, value[1] + "I")


@lru_cache(maxsize=10_000)
def block_repairs(turns: str, before: str) -> dict[str, Value]:
    """The lightest repair of a block for every role that it can end with.

    ``turns`` has a letter for each turn: its role's, ``x`` for an unknown role
    or ``d`` if it must go; a capital stands for a truncated text.
    """
    def follow(item, value):
        done, last = item
        if done == len(turns):
            return
        for role, inserted in _inserts(last, value):
            yield inserted, (done, role)
        letter = turns[done]
        cost, audit = value
        yield (cost + DELETE, audit + "D"), (done + 1, last)
        if letter != "d":
            extra = TRUNCATED if letter.isupper() else 0
            if letter.lower() in FOLLOWS[last]:
                yield (cost + KEEP + extra, audit + "K"), (done + 1, letter.lower())
            for role in FOLLOWS[last].replace(SYSTEM, ""):
                yield (cost + REROLE + extra, audit + "R"), (done + 1, role)

    goals = {(len(turns), last) for last in FOLLOWS}
    return {last: value for (_, last), value in lightest([((0, ""), (0, before))], follow, goals).items()}


def repair(blocks: list[str]) -> Value:
    """Cost and audit of the lightest repair of a conversation, given by blocks."""
    goal = "repaired"

    def follow(item, value):
        done, last = item
        if done < len(blocks):
            for after, (cost, audit) in block_repairs(blocks[done], last).items():
                yield (value[0] + cost, value[1] + audit), (done + 1, after)
        elif last in SOUND:
            yield value, (done + 1, goal)
        elif last != goal:
            for role, inserted in _inserts(last, value):
                yield inserted, (done, role)

    end = (len(blocks) + 1, goal)
    return lightest([((0, ""), (0, START))], follow, {end})[end]


def edits_of(blocks: list[str], audit: str) -> list[list[str]]:
    """The edits of each turn, block by block: the roles inserted before it and
    then ``K`` (keep), ``D`` (delete) or its new role as a capital. Turns that are
    inserted at the very end form one more entry of the last block."""
    last, at, edits = START, 0, []
    for turns in blocks:
        own = []
        for turn in turns:
            roles = ""
            while audit[at] == "I":
                last = FOLLOWS[last][-1]
                roles, at = roles + last, at + 1
            edit, at = audit[at], at + 1
            if edit == "K":
                last = turn.lower()
            elif edit == "R":
                last = FOLLOWS[last][-1]
                edit = last.upper()
            own.append(roles + edit)
        edits.append(own)
    rest = ""
    while at < len(audit):
        last = FOLLOWS[last][-1]
        rest, at = rest + last, at + 1
    if rest:
        edits[-1].append(rest)
    return edits


def _described(turns: DataFrame) -> DataFrame:
    """Each turn with its fault, if any, and its letter for ``block_repairs``."""
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    text, role = F.col("text"), F.col("role")
    fault = (F.when(~text.rlike(_CONTENT), "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~text.rlike(f"[.!?][\\x20\\x09-\\x0D]*\\z"), "truncated"))
    initial = F.substring(role, 1, 1)
    known = F.when(initial.isin(SYSTEM, USER, ASSISTANT), initial).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(known))
    return rows.withColumn("fault", fault).withColumn("letter", letter.otherwise(known)).withColumn("initial", known)


def _blocks(turns: DataFrame) -> DataFrame:
    """One row per conversation and block, with its turns in order and what the
    repair and the report need to know of them."""
    rows = _described(turns)
    number = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(_BEFORE_ALL))
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    packed = F.struct("turn", "role", "text", (F.col("letter") == "d").alias("last"), "letter", "initial")
    blocks = rows.groupBy("conv_id", number.alias("block")).agg(
        F.sort_array(F.collect_list(packed)).alias("turns"), count("blank"), count("duplicate"), count("truncated"),
        F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn"))
    joined = lambda field: F.array_join(F.col(f"turns.{field}"), "")
    return blocks.withColumns({"letters": joined("letter"), "initials": joined("initial"),
                               "numbers": F.size(F.array_distinct(F.array_compact("turns.turn")))})


def _planned(blocks: DataFrame) -> DataFrame:
    """One row per conversation: its report, and the edits of its blocks.

    What is gathered here is two letters per turn, about as much as the audit
    that is returned for it.
    """
    summed = lambda name: F.sum(name).cast("bigint").alias(name)
    numbers = F.max("last_turn") - F.min("first_turn") + 1 - F.sum("numbers")
    whole = blocks.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("block", "letters", "initials"))).alias("parts"),
        F.coalesce(numbers, F.lit(0)).cast("bigint").alias("gaps"), summed("blank"), summed("duplicate"), summed("truncated"))
    kept = ["conv_id", "gaps", "blank", "duplicate", "truncated"]
    plan = "illegal bigint, cost bigint, audit string, blocks array<bigint>, edits array<array<string>>"
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in whole.schema if f.name in kept)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for initials, letters in zip(batch["initials"], batch["letters"]):
                turns = "".join(initials)
                cost, audit = repair(list(letters))
                rows.append((sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(turns, turns[1:]))), cost,
                             audit, edits_of(list(letters), audit)))
            illegal, cost, audit, edits = zip(*rows) if rows else ((), (), (), ())
            yield batch[kept].assign(illegal=illegal, cost=cost, audit=audit, blocks=batch["blocks"], edits=edits)

    return whole.select(*kept, F.col("parts.letters").alias("letters"), F.col("parts.initials").alias("initials"),
                        F.col("parts.block").alias("blocks")).mapInPandas(solve, f"{fields}, {plan}")


class Repair(NamedTuple):
    """``report`` has a row per conversation: ``conv_id``, ``gaps`` (missing turn
    numbers), turns that are ``blank``, ``duplicate`` or ``truncated``, ``illegal``
    neighbours, and the repair's ``cost`` and ``audit``. ``turns`` has the repaired
    conversations: ``conv_id``, ``block`` and its ``turns`` in order."""
    report: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Find faults in conversations (``conv_id``, ``turn``, ``role``, ``text``)
    and repair them."""
    spark = turns.sparkSession
    folder = fresh_work_dir(spark, "conversations")
    _blocks(turns).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    _planned(blocks).write.parquet(f"{folder}/plans")
    plans = spark.read.parquet(f"{folder}/plans")

    edits = plans.select("conv_id", F.inline(F.arrays_zip(F.col("blocks").alias("block"), F.col("edits").alias("edits"))))
    turn = lambda role, text: F.struct(role.alias("role"), text.alias("text"))
    user, assistant, empty = F.lit("user"), F.lit("assistant"), F.lit("")

    def edited(edit, i):
        old = F.get("turns", i)
        return F.transform(F.split(edit, ""), lambda c: F.when(c == "u", turn(user, empty)).when(
            c == "a", turn(assistant, empty)).when(c == "K", turn(old["role"], old["text"])).when(
            c == "U", turn(user, old["text"])).when(c == "A", turn(assistant, old["text"])))

    repaired = blocks.select("conv_id", "block", "turns").join(edits, ["conv_id", "block"]).select(
        "conv_id", "block", F.array_compact(F.flatten(F.transform("edits", edited))).alias("turns"))
    return Repair(plans.drop("blocks", "edits"), repaired)


def digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of the ``role:text`` lines of each conversation.

    A digest has to read a conversation in order; only one block of it is held
    at a time.
    """
    line = lambda t: F.concat(t["role"], F.lit(":"), t["text"])
    lines = turns.where(F.size("turns") > 0).select(
        "conv_id", "block", F.array_join(F.transform("turns", line), "\n").alias("lines"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "block").select("conv_id", "lines")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            ids, sums = [], []
            for conv_id, text in zip(batch["conv_id"], batch["lines"]):
                if state is not None and conv_id == current:
                    state.update(b"\n")
                else:
                    if state is not None:
                        ids.append(current)
                        sums.append(state.hexdigest())
                    current, state = conv_id, hashlib.sha256()
                state.update(text.encode())
            yield pd.DataFrame({"conv_id": ids, "sha256": sums})
        if state is not None:
            yield pd.DataFrame({"conv_id": [current], "sha256": [state.hexdigest()]})

    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInPandas(digest, f"conv_id {kind}, sha256 string")
