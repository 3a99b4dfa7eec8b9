"""Repair of conversations whose turns are lost, empty, repeated or out of order.

A sound conversation is an optional system turn, then user and assistant in
turns.  The cheapest edits come from a dynamic programme whose state is the role of the
last turn.  Costs of the four states differ by little, so once the least is taken
off, few different cost vectors exist.  Tables hold what every block of four turns
makes of each vector (the method of the Four Russians), and a conversation is read
back to front, one block at a time.  Read front to back, a block is opened up
again to choose its edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelab.session import materialize, ship_package

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = "sua"
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1  # costs; the last is for keeping a truncated turn
END = (0, 4, 2, 0)  # costs after the last turn: what is missing gets inserted
# Kinds of turns: 0 is one that goes in any case, then s, u, a and others, each whole or truncated.
BLOCK, CODES = 4, 9


def _follow(state: int) -> int:
    """The role that may always come next."""
    return ASSISTANT if state == USER else USER


def _kept(state: int, code: int) -> int | None:
    """The state after keeping a turn of this kind, if it may stand here."""
    role = (code + 1) // 2
    allowed = {SYSTEM: state == START, USER: state != USER, ASSISTANT: state == USER}
    return role if allowed.get(role) else None


def _choices(state: int, code: int, after: tuple) -> list[tuple[int, str, int]]:
    """Cost, letter and next state of each edit of one turn."""
    worse = CUT_OFF * (code % 2 == 0)
    found = [(DELETE + after[state], "D", state), (REROLE + worse + after[_follow(state)], "R", _follow(state))]
    if kept := _kept(state, code):
        found.append((worse + after[kept], "K", kept))
    return found


def _step(after: tuple, code: int) -> tuple:
    """Costs before a turn from those after it."""
    if not code:
        return after
    costs = [min(_choices(q, code, after))[0] for q in range(4)]
    for _ in range(3):
        costs = [min(costs[q], INSERT + costs[_follow(q)]) for q in range(4)]
    return tuple(costs)


@cache
def _tables() -> tuple[list[tuple], list[list[int]], np.ndarray]:
    """All cost vectors less their minimum, and the vector before each turn and each block."""
    vectors, turns = [END], []
    for vector in vectors:
        turns.append([])
        for code in range(CODES):
            costs = _step(vector, code)
            costs = tuple(x - min(costs) for x in costs)
            if costs not in vectors:
                vectors.append(costs)
            turns[-1].append(vectors.index(costs))
    single, blocks = np.array(turns), np.arange(len(vectors))[:, None]
    for _ in range(BLOCK):  # the last turn of a block comes first
        blocks = single[blocks].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, turns, blocks


@cache
def _edits(right: int, block: int, state: int) -> tuple[tuple, int, int]:
    """The edits of each turn of a block, as (letter, new role), with the state after it and their cost.

    ``right`` is the cost vector after the block.  Of equal costs, the first letter in
    the alphabet wins.
    """
    vectors, turns, _ = _tables()
    codes = [block // CODES ** i % CODES for i in reversed(range(BLOCK))]
    after = [right]
    for code in reversed(codes[1:]):
        after.append(turns[after[-1]][code])
    out, total = [], 0
    for code, vector in zip(codes, reversed(after)):
        own = []
        while code:
            costs = vectors[vector]
            here = _step(costs, code)
            found = [("I", _follow(state), INSERT)] if here[state] == INSERT + here[_follow(state)] else []
            found += [(letter, q, cost - costs[q]) for cost, letter, q in _choices(state, code, costs) if cost == here[state]]
            letter, state, cost = min(found)
            own.append((letter, ROLES.get(state) if letter in "IR" else None))
            total += cost
            if letter != "I":
                break
        out.append(tuple(own))
    return tuple(out), state, total


def _blocks(codes: np.ndarray) -> list[int]:
    full = np.zeros(-(-len(codes) // BLOCK) * BLOCK, np.int64)
    full[:len(codes)] = codes
    return (full.reshape(-1, BLOCK) @ CODES ** np.arange(BLOCK)[::-1]).tolist()


def _vectors_after(blocks: list[int], right: int) -> list[int]:
    """The cost vector before the first block, then that after each block."""
    table, out = _tables()[2], [right]
    for block in reversed(blocks):
        out.append(int(table[out[-1], block]))
    return out[::-1]


def _codes(turns: pa.StructArray) -> np.ndarray:
    """Kinds of the turns: those that go in any case count as none."""
    initial, fault = turns.field("initial").to_numpy(), turns.field("fault").to_numpy()
    return np.where((fault == 1) | (fault == 2), 0, 1 + 2 * initial + (fault == 3))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a piece of a long conversation does to every cost vector and state."""
    for batch in batches:
        before, state, last = [], [], []
        for turns in batch.column("turns"):
            blocks = _blocks(_codes(turns.values))
            before.append([])
            state.append([])
            for right in range(len(_tables()[0])):
                vectors = _vectors_after(blocks, right)
                before[-1].append(vectors[0])
                for q in range(4):
                    for block, vector in zip(blocks, vectors[1:]):
                        q = _edits(vector, block, q)[1]
                    state[-1].append(q)
            last.append(turns.values.field("initial")[-1].as_py())
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv"), batch.column("piece"), pa.array(before, pa.list_(pa.int32())),
             pa.array(state, pa.list_(pa.int32())), pa.array(last, pa.int32())], ["conv", "piece", "before", "state", "last"])


def _connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each piece of a long conversation starts and ends, from the summaries of all."""
    for batch in batches:
        rows = []
        for conv, pieces in zip(batch.column("conv").to_pylist(), batch.column("pieces").to_pylist()):
            rights = [0]
            for p in reversed(pieces[1:]):
                rights.append(p["before"][rights[-1]])
            state, previous = START, None
            for p, right in zip(pieces, reversed(rights)):
                rows.append((conv, p["piece"], right, state, previous, p is pieces[-1]))
                state, previous = p["state"][4 * right + state], p["last"]
        yield pa.RecordBatch.from_pylist([dict(zip(_EDGES.names, r)) for r in rows], _EDGES)


_EDGES = pa.schema([("conv", pa.string()), ("piece", pa.int64()), ("right", pa.int32()), ("state", pa.int32()),
                    ("previous", pa.int32()), ("final", pa.bool_())])
_SCRIPT = ("conv string, piece long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "edits array<struct<place: long, role: string, entry: binary>>")


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of faults and the cheapest edits of each piece."""
    for batch in batches:
        rows = []
        for row in range(batch.num_rows):
            turns = batch.column("turns")[row].values
            right, state, previous, final = (batch.column(c)[row].as_py() for c in ("right", "state", "previous", "final"))
            initial, fault, copies = (turns.field(c).to_numpy() for c in ("initial", "fault", "copies"))
            pairs = np.concatenate([[-1 if previous is None else previous], initial])
            sound = ((pairs[:-1] % 2 == 0) & (pairs[1:] == 1)) | ((pairs[:-1] == 1) & (pairs[1:] == 2)) | (pairs[:-1] < 0)
            illegal = int((~sound).sum() + (copies - 1).sum())
            blocks = _blocks(_codes(turns))
            letters, total = [], 0
            for block, vector in zip(blocks, _vectors_after(blocks, right)[1:]):
                found, state, cost = _edits(vector, block, state)
                letters += found
                total += cost
            audit, edits, places, entries = [], [], turns.field("place").to_pylist(), turns.field("entry")
            gone = np.where((fault == 1) | (fault == 2), copies, copies - 1).tolist()
            for i, (own, more) in enumerate(zip(letters, gone)):
                for letter, role in own:
                    audit.append(letter)
                    if letter != "D":
                        edits.append({"place": places[i], "role": role, "entry": entries[i].as_py() if letter != "I" else None})
                audit.append("D" * more)
                total += DELETE * more
            while final and END[state]:
                state = _follow(state)
                audit.append("I")
                edits.append({"place": places[-1], "role": ROLES[state], "entry": None})
                total += INSERT
            again = copies[fault == 2].sum() + (copies - 1)[(fault == 0) | (fault == 3)].sum()
            rows.append((int(copies[fault == 1].sum()), int(again), int((fault == 3).sum()), illegal, total, "".join(audit), edits))
        columns = list(zip(*rows)) if rows else [[]] * 7
        edit = pa.struct([("place", pa.int64()), ("role", pa.string()), ("entry", pa.binary())])
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv"), batch.column("piece"), *(pa.array(c, pa.int64()) for c in columns[:5]),
             pa.array(columns[5], pa.string()), pa.array(columns[6], pa.list_(edit))],
            ["conv", "piece", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "edits"])


def repair_conversations(turns: DataFrame, piece: int = 1 << 16) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and its turns after the cheapest repair.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Rows are
    taken by turn, those without one first; rows that share a turn are ordered by role and
    text.  A null role or text is empty, and rows without a conv_id are one conversation.

    A turn is blank without any character but white space, else a duplicate if an earlier
    one has its role and text, else truncated if it doesn't end with ``.``, ``!`` or ``?``.
    Roles are told by their first letter.  Blank turns and duplicates are deleted.  What is left
    becomes an optional system turn and pairs of user and assistant: deleting a turn
    costs 3, giving it another role 2, inserting an empty one 2, and each
    truncated turn that stays 1.

    The first result has conv_id, gaps (missing turn numbers), blank, duplicate, truncated,
    illegal (neighbours whose roles may not follow each other), cost and audit: the edits in
    order, K(eep), R(ole), D(elete) or I(nsert), the first in the alphabet among the cheapest.
    The second has conv_id, place (in order), role and text, for each turn that stays or is new.

    Conversations of any length are cut into pieces of ``piece`` different turns.  Only a
    short summary of each piece meets the others of its conversation.
    """
    ship_package(turns.sparkSession)
    id_type = turns.schema["conv_id"].dataType
    blanks = r"concat(' \t\n', char(11), char(12), '\r')"
    rows = turns.select(
        F.expr("coalesce(concat('=', cast(conv_id as string)), '')").alias("conv"), F.expr("turn is not null").alias("known"),
        F.expr("coalesce(cast(turn as long), 0)").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("content", F.expr("unhex(md5(text))")).withColumn(
        "entry", F.expr("unhex(md5(concat_ws('|', hex(content), known, turn, length(role), role, conv)))"))
    key = ["conv", "known", "turn", "role", "head", "content"]
    entries = (rows.select("entry", *key[:4], F.left("text", F.lit(32)).alias("head"), "content",
                           F.expr(f"right(trim(trailing {blanks} from text), 1)").alias("last"))
               .groupBy("entry", *key, "last").agg(F.count("*").alias("copies")))
    first = entries.groupBy("conv", "role", "content").agg(F.min(F.struct("known", "turn", "entry")).alias("one"))
    fault = F.expr("case when last = '' then 1 when one is null then 2 when last not in ('.', '!', '?') then 3 else 0 end")
    initial = F.expr(f"coalesce(nullif(instr('{INITIALS}', left(role, 1)), 0), 4) - 1")
    sorted_entries = (
        entries.join(first.select("one.entry", "one"), "entry", "left")
        .select("entry", *key, "copies", F.when(F.col("role") == "", 3).otherwise(initial).alias("initial"), fault.alias("fault"))
        .repartitionByRange(*key).sortWithinPartitions(*key).withColumn("place", F.monotonically_increasing_id()))
    pieces = materialize(
        sorted_entries.groupBy("conv", F.expr(f"place div {piece}").alias("piece"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "initial", "fault", "copies", "entry"))).alias("turns")),
        "conversations", spread=False)

    long = pieces.groupBy("conv").count().where("count > 1").select("conv")
    edges = (pieces.join(long, "conv", "left_semi")
             .mapInArrow(_summaries, "conv string, piece long, before array<int>, state array<int>, last int")
             .groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("piece", "before", "state", "last"))).alias("pieces"))
             .mapInArrow(_connect, "conv string, piece long, right int, state int, previous int, final boolean"))
    script = materialize(
        pieces.join(edges, ["conv", "piece"], "left")
        .select("conv", "piece", "turns", F.coalesce("right", F.lit(0)).alias("right"), F.coalesce("state", F.lit(START)).alias("state"),
                "previous", F.coalesce("final", F.lit(True)).alias("final"))
        .mapInArrow(_repair, _SCRIPT), "conversations", spread=False)

    conv_id = F.expr("if(conv = '', null, substring(conv, 2))").cast(id_type).alias("conv_id")
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    gaps = rows.groupBy("conv").agg(F.expr(
        "coalesce(max(turn) filter (where known) - min(turn) filter (where known) + 1 "
        "- count(distinct if(known, turn, null)), 0)").alias("gaps"))
    report = (script.groupBy("conv").agg(*(F.sum(c).alias(c) for c in counts),
                                         F.sort_array(F.collect_list(F.struct("piece", "audit"))).alias("audits"))
              .join(gaps, "conv").select(conv_id, "gaps", *counts, F.array_join("audits.audit", "").alias("audit")))
    edits = script.select("conv", "piece", F.posexplode("edits").alias("at", "edit")).select("conv", "piece", "at", "edit.*")
    texts = rows.select("entry", F.col("role").alias("own_role"), "text").dropDuplicates(["entry"])
    repaired = edits.join(texts, "entry", "left").select(
        conv_id, F.struct("piece", "at").alias("place"), F.coalesce("role", "own_role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """conv_id and sha256 of each conversation's lines ``role:text``, in the order of place.

    A hash reads its text in order, so one task reads each conversation, as a stream.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv, line in zip(batch.column("conv").to_pylist(), batch.column("line").to_pylist()):
                if digest is None or conv != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["conv", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.string()), pa.array([digest.hexdigest()])], ["conv", "sha256"])

    id_type = turns.schema["conv_id"].dataType
    return (turns.select(F.col("conv_id").cast("string").alias("conv"), "place", F.concat("role", F.lit(":"), "text").alias("line"))
            .repartition("conv").sortWithinPartitions("conv", "place").select("conv", "line")
            .mapInArrow(run, "conv string, sha256 string").select(F.col("conv").cast(id_type).alias("conv_id"), "sha256"))
