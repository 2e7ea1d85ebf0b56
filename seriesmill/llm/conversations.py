"""Repair the turn structure of conversations with as few edits as possible.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn.  Turns may be kept (K), given another role (R), deleted (D) or
inserted (I) at fixed costs; the cheapest sequence of edits is a shortest path
through four states, found by the Viterbi recurrence from the last turn to the first.

Conversations of any length are cut into parts that are worked on in parallel.
What a part needs to know of those behind it is the cost of going on from each
state, and only up to a constant.  All parts start from a guess.  Where the costs
that arrive from behind differ from the guess by more than a constant, parts are run
again, until both runs agree up to a constant.  There are few such cost vectors, so
there are few passes, however many parts a conversation has.  The stitched costs
then lead a forward pass to the first of the cheapest edit sequences in the alphabet.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.llm.texts import BLANKS, stored

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3  # costs
ROLES = ("system", "user", "assistant")
# First letters of roles, as places in "sua"; 3 is any other.
OTHER = 3
SOUND, CUT_OFF, BLANK, DUPLICATE = range(4)  # faults
# States: nothing so far, then after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(START, 0): SYSTEM, (START, 1): USER, (SYSTEM, 1): USER, (ASSISTANT, 1): USER, (USER, 2): ASSISTANT}
# The state after a turn whose role is free to choose.
MADE = (USER, USER, ASSISTANT, USER)
FAR = 1 << 20
Costs = tuple[int, ...]


def _with_inserts(costs: list[int]) -> Costs:
    """Costs from each state when turns may be inserted first."""
    for _ in costs:
        costs = [min(c, INSERT + costs[MADE[q]]) for q, c in enumerate(costs)]
    return tuple(costs)


# A conversation may end before its first turn or after an assistant's.
FINAL = _with_inserts([0, FAR, FAR, 0])


def _edits(code: int, after: Costs, state: int) -> dict[str, tuple[int, int]]:
    """What can be done with a turn (initial * 4 + fault) in ``state``: cost of the whole rest, and next state."""
    initial, fault = divmod(code, 4)
    out = {"D": (DELETE + after[state], state)}
    if fault in (SOUND, CUT_OFF):
        extra = TRUNCATED * (fault == CUT_OFF)
        if (state, initial) in KEPT:
            to = KEPT[state, initial]
            out["K"] = (extra + after[to], to)
        out["R"] = (REROLE + extra + after[MADE[state]], MADE[state])
    return out


@functools.cache
def _before(code: int, after: Costs) -> tuple[Costs, int]:
    """Costs before a turn from those after it, less their minimum, and that minimum."""
    costs = _with_inserts([min(c for c, _ in _edits(code, after, q).values()) for q in range(4)])
    return tuple(c - min(costs) for c in costs), min(costs)


@functools.cache
def _choice(code: int, after: Costs, state: int) -> tuple[str, int, int]:
    """The cheapest edits up to and including a turn, first in the alphabet, the state after them, and their cost."""
    costs, least = _before(code, after)
    done, whole = "", costs[state] + least
    while True:
        ways = _edits(code, after, state) | {"I": (INSERT + costs[MADE[state]] + least, MADE[state])}
        edit = min(e for e, (cost, _) in ways.items() if cost == costs[state] + least)
        done, state = done + edit, ways[edit][1]
        if edit != "I":
            return done, state, whole - after[state]


def costs_before(codes: bytes, after: Costs, known: tuple[Costs, Costs] | None = None) -> Costs:
    """Costs, up to a constant, before all turns of a part.

    ``known`` gives another run of the part: the costs it ended with and those it found.
    As soon as both runs differ only by a constant, they find the same.
    """
    other = known[0] if known else None
    for code in reversed(codes):
        if after == other:
            return known[1]
        after = _before(code, after)[0]
        if known:
            other = _before(code, other)[0]
    return after


def least_edits(codes: bytes, after: Costs, state: int, last: bool) -> tuple[str, int, int]:
    """The edits of a part entered in ``state``, the state it is left in, and their cost."""
    behind = [after]
    for code in reversed(codes):
        behind.append(_before(code, behind[-1])[0])
    behind.pop()
    done, total = [], 0
    for code in codes:
        edits, state, cost = _choice(code, behind.pop(), state)
        done.append(edits)
        total += cost
    while last and state in (SYSTEM, USER):
        done.append("I")
        state, total = MADE[state], total + INSERT
    return "".join(done), state, total


def _turns(conversations: DataFrame) -> DataFrame:
    """The columns in use; a turn's ``mark`` stands for its role and text."""
    both = F.struct(F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    return (conversations.where("conv_id is not null")
            .select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), both.alias("t"))
            .select("conv_id", "turn", F.struct(F.xxhash64("t.role", "t.text").alias("a"),
                                                F.xxhash64("t.text", F.lit(1), "t.role").alias("b")).alias("mark"), "t.*"))


def _code(role: Column, text: Column) -> Column:
    """Initial and fault of a turn by itself."""
    end = F.rtrim(F.coalesce(text, F.lit("")), F.lit(BLANKS.decode()))
    initial = F.when(role.startswith("s"), 0).when(role.startswith("u"), 1).when(role.startswith("a"), 2).otherwise(OTHER)
    return initial * 4 + F.when(end == "", BLANK).when(F.right(end, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(CUT_OFF)


def marked_turns(turns: DataFrame) -> DataFrame:
    """One row per different turn: how often it stands there, its code, and whether it repeats an earlier one."""
    rows = stored(turns.groupBy("conv_id", "turn", "mark").agg(F.first(_code(F.col("role"), F.col("text"))).cast("int").alias("code"),
                                                             F.count("*").alias("copies")), "turns")
    # Only what occurs at several turns has a row here, counted before it is moved.
    first = (rows.groupBy("conv_id", "mark").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    repeated = F.col("first").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn"))
    return rows.join(first, ["conv_id", "mark"], "left").select("conv_id", "turn", "mark", "code", "copies",
                                                                repeated.alias("repeated"))


PART = "conv_id long, part long, turn long, mark struct<a:long,b:long>"
# Adjacent roles that may stand in a sound conversation, as initial * 4 + next initial.
LEGAL = (0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1)


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation of a batch of sorted turns, with the codes of its turns and what can be counted."""
    for number, batch in enumerate(batches):
        if not batch.num_rows:
            continue
        conv, code, copies = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("conv_id", "code", "copies"))
        repeated = batch.column("repeated").to_numpy(zero_copy_only=False)
        again = np.where(code % 4 == BLANK, code, code // 4 * 4 + DUPLICATE)
        codes = np.repeat(again, copies).astype(np.uint8)
        at = np.cumsum(copies) - copies
        codes[at] = np.where(repeated, again, code)
        first = np.flatnonzero(np.r_[True, conv[1:] != conv[:-1]])
        starts = at[first]
        wrong = np.r_[False, ~np.isin(codes[:-1] // 4 * 4 + codes[1:] // 4, LEGAL)]
        wrong[starts] = False
        counts = [np.add.reduceat(x.astype(np.int64), starts) for x in
                  (codes % 4 == BLANK, codes % 4 == DUPLICATE, codes % 4 == CUT_OFF, wrong)]
        ends = np.r_[starts[1:], len(codes)]
        part = (int(batch.column("range")[0].as_py()) << 32) + number
        heads = batch.take(pa.array(first))
        yield pa.RecordBatch.from_arrays(
            [heads.column("conv_id"), pa.array(np.full(len(first), part)), heads.column("turn"), heads.column("mark"),
             pa.array([codes[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()), *map(pa.array, counts),
             pa.array(codes[starts].astype(np.int32) // 4), pa.array(codes[ends - 1].astype(np.int32) // 4)],
            ["conv_id", "part", "turn", "mark", "codes", "blank", "duplicate", "truncated", "illegal", "opens", "closes"])


def conversation_parts(marked: DataFrame) -> DataFrame:
    """All conversations in parts, each a stretch of turns in order."""
    order = ["conv_id", "turn", "mark"]
    ranged = marked.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("range", F.spark_partition_id())
    return stored(ranged.mapInArrow(_packed, f"{PART}, codes binary, blank long, duplicate long, truncated long, "
                                             "illegal long, opens int, closes int"), "conversation-parts")


def _rows(batches: Iterable[pa.RecordBatch], make, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist([make(row) for row in batch.to_pylist()], schema)


RUN = "conv_id long, part long, after binary, before binary"
RUN_ARROW = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("after", pa.binary()), ("before", pa.binary())])


def _stitched(table: pa.Table) -> pa.Table:
    """The costs behind every part of one conversation or, where a part has no run from them, only those costs (part NULL)."""
    runs = table.to_pylist()
    found = {(r["part"], r["after"]): r["before"] for r in runs}
    after, out = bytes(FINAL), []
    for part in sorted({r["part"] for r in runs}, reverse=True):
        out.append({"conv_id": runs[0]["conv_id"], "part": part, "after": after})
        if (part, after) not in found:
            out = [{"conv_id": runs[0]["conv_id"], "part": None, "after": after}]
            break
        after = found[part, after]
    return pa.Table.from_pylist(out, pa.schema(list(RUN_ARROW)[:3]))


def costs_behind(parts: DataFrame) -> DataFrame:
    """``after``: the costs of going on behind each part, for conversations of several parts."""
    def first_run(row):
        return row | {"after": bytes(FINAL), "before": bytes(costs_before(row["codes"], FINAL))}

    def next_run(row):
        return row | {"before": bytes(costs_before(row["codes"], tuple(row["after"]), (FINAL, tuple(row["before"]))))}

    guessed = runs = stored(parts.mapInArrow(lambda b: _rows(b, first_run, RUN_ARROW), RUN), "turn-costs")
    while True:
        behind = stored(runs.groupBy("conv_id").applyInArrow(_stitched, "conv_id long, part long, after binary"), "turn-costs")
        missing = behind.where("part is null").drop("part")
        if not missing.head(1):
            return behind
        # All parts of the conversation run from the new costs, since the next ones in line may need them too.
        again = parts.join(missing, "conv_id").join(guessed.drop("after"), ["conv_id", "part"])
        more = stored(again.select("conv_id", "part", "codes", "after", "before")
                      .mapInArrow(lambda b: _rows(b, next_run, RUN_ARROW), RUN), "turn-costs")
        runs = runs.unionByName(more)


def _entered(table: pa.Table) -> pa.Table:
    """The state in which each part of one conversation is entered."""
    state, out = START, []
    for row in sorted(table.to_pylist(), key=lambda r: r["part"]):
        out.append({"conv_id": row["conv_id"], "part": row["part"], "state": state})
        state = row["leaves"][state]
    return pa.Table.from_pylist(out, pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("state", pa.int32())]))


def part_edits(parts: DataFrame) -> DataFrame:
    """``edits`` and their ``cost`` for every part: those of the cheapest repair of its conversation that comes first in the alphabet."""
    span = parts.groupBy("conv_id").agg(F.min("part").alias("first"), F.max("part").alias("last"))
    several = parts.join(span.where("first != last"), "conv_id").select("conv_id", "part", "codes")
    behind = costs_behind(several).join(span, "conv_id").select("conv_id", "part", "after", (F.col("part") == F.col("last")).alias("last"))

    def trace(row):
        after, last = tuple(row["after"] or FINAL), row["last"] is not False
        # A conversation of one part starts at its start; others are entered in a state not known yet.
        ways = [least_edits(row["codes"], after, q, last) for q in (range(4) if row["after"] else [START])]
        return row | dict(zip(("edits", "leaves", "costs"), zip(*ways)))

    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("edits", pa.list_(pa.string())),
                        ("leaves", pa.list_(pa.int32())), ("costs", pa.list_(pa.int64()))])
    traced = stored(parts.select("conv_id", "part", "codes").join(behind, ["conv_id", "part"], "left")
                    .mapInArrow(lambda b: _rows(b, trace, schema),
                                "conv_id long, part long, edits array<string>, leaves array<int>, costs array<long>"), "turn-edits")
    states = (traced.where(F.size("leaves") > 1).select("conv_id", "part", "leaves").groupBy("conv_id")
              .applyInArrow(_entered, "conv_id long, part long, state int"))
    entered = F.coalesce("state", F.lit(START))
    return traced.join(states, ["conv_id", "part"], "left").select(
        "conv_id", "part", F.get("edits", entered).alias("edits"), F.get("costs", entered).alias("cost"))


def _applied(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out edits on the turns that follow them; only one turn is held at a time."""
    conv, edits, at, place, state = None, "", 0, 0, START
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                        ("text", pa.string())])
    out: list[tuple] = []

    def inserted():
        nonlocal at, place, state
        while edits[at : at + 1] == "I":
            state, at, place = MADE[state], at + 1, place + 1
            out.append((conv, place, "I", ROLES[state - 1], ""))

    def flushed():
        rows, out[:] = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema), []
        return rows

    for batch in batches:
        for number, new, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "edits", "role", "text"))):
            if new is not None:
                inserted()
                if number != conv:
                    conv, place, state = number, 0, START
                edits, at = new, 0
                continue
            inserted()
            edit, at = edits[at], at + 1
            if edit != "D":
                state = MADE[state] if edit == "R" else KEPT[state, "sua".index(role[0])]
                place += 1
                out.append((conv, place, edit, ROLES[state - 1] if edit == "R" else role, text))
        if out:
            yield flushed()
    inserted()
    if out:
        yield flushed()


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on every conversation, and the turns of the repaired ones.

    The report has ``conv_id``, ``gaps`` (turn numbers missing between the smallest and
    the largest), the numbers of ``blank``, ``duplicate`` and ``truncated`` turns (each
    turn counts by its first fault) and of ``illegal`` neighbours, the ``cost`` of the
    repair and its ``audit``, the edits in order.  Blank turns and repeats are always
    deleted; a text without a closing mark costs extra if it stays.

    The turns have ``conv_id``, ``place`` (from 1), ``edit``, ``role`` and ``text``, in
    order within each partition, with all turns of a conversation in one.

    Turns are taken by number, NULL first; those that share a number by a hash of role
    and text.  A NULL text is blank, a NULL role like an unknown one.  Rows without a
    conversation are left out.
    """
    turns = _turns(conversations)
    marked = stored(marked_turns(turns), "turns")
    parts = conversation_parts(marked)
    edits = stored(part_edits(parts).join(parts.select("conv_id", "part", "turn", "mark"), ["conv_id", "part"]), "turn-edits")
    numbers = marked.select("conv_id", "turn").distinct().groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    # Where two parts meet, the last role of one stands beside the first of the other.
    before = F.lag("closes").over(Window.partitionBy("conv_id").orderBy("part"))
    met = F.when(before.isNotNull() & ~(before * 4 + F.col("opens")).isin(*LEGAL), 1).otherwise(0)
    faults = parts.withColumn("met", met).groupBy("conv_id").agg(
        *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")), F.sum(F.col("illegal") + F.col("met")).alias("illegal"))
    audits = edits.groupBy("conv_id").agg(
        F.sum("cost").alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "edits"))), lambda e: e["edits"]), "").alias("audit"))
    tagged = (turns.select("conv_id", "turn", "mark", F.lit(1).alias("tag"), F.lit(None).cast("string").alias("edits"), "role", "text")
              .unionByName(edits.select("conv_id", "turn", "mark", F.lit(0).alias("tag"), "edits"), allowMissingColumns=True))
    repaired = (tagged.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "mark", "tag")
                .select("conv_id", "edits", "role", "text")
                .mapInArrow(_applied, "conv_id long, place long, edit string, role string, text string"))
    return numbers.join(faults, "conv_id").join(audits, "conv_id"), repaired


def turn_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and the digest of its turns as lines ``role:text``, from the turns that ``repair`` gives."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        done: list[tuple[int, str]] = []
        for batch in batches:
            for number, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                line = f"{role}:{text}".encode()
                if number == conv:
                    digest.update(b"\n" + line)
                    continue
                if digest:
                    done.append((conv, digest.hexdigest()))
                conv, digest = number, hashlib.sha256(line)
            yield _digest_rows(done)
            done = []
        yield _digest_rows([(conv, digest.hexdigest())] if digest else [])

    return turns.mapInArrow(run, "conv_id long, repaired_sha256 string")


def _digest_rows(done: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())],
                                      ["conv_id", "repaired_sha256"])
