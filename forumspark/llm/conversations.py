"""Repair of conversations whose turns were dropped, blanked, cut short, repeated or given to the wrong role.

A whole conversation reads: a system turn or none, then user and assistant in
alternation.  Its rows are parsed by generalised shift and reduce steps over
this grammar.  All ways to keep, rerole, delete or insert turns are followed
together as a set of stacks; stacks that become equal merge into the cheapest.
Runs of at most 64 rows are parsed in parallel from every stack that may stand
before them, and only these results are put together along a conversation, so
that a very long one is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forumspark.sources.tables import stored

RUN_BITS = 6
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
STACKS = ("", "s", "u", "su", "T", "Tu")
WHOLE = ("", "T")
ORDERLY = ("su", "ua", "au")

# The cheapest way to each stack: its cost and its edits' initials.
Ways = dict[str, tuple[int, str]]


def shift(stack: str, role: str) -> str | None:
    """The stack after a turn of the role ``s``, ``u`` or ``a``; None where the grammar has no such turn.

    T stands for whole exchanges: an answered question joins those before it,
    and the system turn if there is one.
    """
    if role == "a":
        return "T" if stack.endswith("u") else None
    if role == "u":
        return None if stack.endswith("u") else stack + "u"
    return "s" if role == "s" and not stack else None


def _offer(ways: Ways, stack: str | None, cost: int, edits: str) -> bool:
    """Keep a way unless the stack has a better one; says whether it was kept."""
    if stack is None or (stack in ways and ways[stack] <= (cost, edits)):
        return False
    ways[stack] = cost, edits
    return True


def with_insertions(ways: Ways) -> Ways:
    """All ways that go on from ``ways`` with inserted turns, or none."""
    ways, fresh = dict(ways), list(ways)
    while fresh:
        stack = fresh.pop()
        cost, edits = ways[stack]
        fresh += [s for s in (shift(stack, r) for r in ROLES) if _offer(ways, s, cost + INSERT, edits + "I")]
    return ways


def read_turn(ways: Ways, turn: str) -> Ways:
    """The ways after one more row: a role's initial, in upper case if truncated, ``o`` for other roles, ``x`` if it must go."""
    after: Ways = {}
    role, extra = turn.lower(), TRUNCATED * turn.isupper()
    for stack, (cost, edits) in with_insertions(ways).items():
        _offer(after, stack, cost + DELETE, edits + "D")
        if turn != "x":
            _offer(after, shift(stack, role), cost + extra, edits + "K")
            for new in ROLES:
                _offer(after, shift(stack, new), cost + REROLE + extra, edits + "R")
    return after


@lru_cache(1 << 14)
def parse_run(turns: str) -> dict[str, Ways]:
    """For every stack that may stand before a run of rows, the ways through the run."""
    found = {}
    for stack in STACKS:
        ways: Ways = {stack: (0, "")}
        for turn in turns:
            ways = read_turn(ways, turn)
        found[stack] = ways
    return found


def join_run(ways: Ways, turns: str) -> Ways:
    """The ways through all rows so far and one more run."""
    after: Ways = {}
    through = parse_run(turns)
    for stack, (cost, edits) in ways.items():
        for end, (more, further) in through[stack].items():
            _offer(after, end, cost + more, edits + further)
    return after


def best_repair(ways: Ways) -> tuple[int, str]:
    """Cost and edits of the cheapest whole conversation, the ASCII-least edits among equals."""
    ways = with_insertions(ways)
    return min(ways[s] for s in WHOLE if s in ways)


def replay(stack: str, edits: str, rows: list[dict]) -> tuple[str, list[dict]]:
    """Apply ``edits`` to rows (role, text) that follow ``stack``: the stack after them and the repaired turns."""
    left, turns = iter(rows), []
    for edit in edits:
        row = {"role": None, "text": ""} if edit == "I" else next(left)
        if edit == "D":
            continue
        # The grammar leaves one role only for a turn that doesn't keep its own.
        role = row["role"][0] if edit == "K" else "a" if stack.endswith("u") else "u"
        stack = shift(stack, role)
        turns.append({"role": row["role"] if edit == "K" else ROLES[role], "text": row["text"]})
    return stack, turns


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    rows = (r for batch in batches for start in range(0, batch.num_rows, 64) for r in batch.slice(start, 64).to_pylist())
    return groupby(rows, key=lambda r: r["conv_id"])


def _choose_edits(schema: pa.Schema):
    """For rows of runs in order: every run's share of its conversation's edits, and the conversation's totals with the first run."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, runs in _by_conversation(batches):
            ways, seen, last, illegal = {"": (0, "")}, [], "", 0
            for r in runs:
                ways = join_run(ways, r["turns"])
                roles = last + r["roles"]
                illegal += sum(a + b not in ORDERLY for a, b in zip(roles, roles[1:]))
                last = roles[-1]
                seen.append((r["run"], r["turns"]))
            cost, audit = best_repair(ways)
            stack, at, out = "", 0, [{"conv_id": conv_id, "illegal": illegal, "cost": cost, "audit": audit}]
            for number, turns in seen:
                start, left = at, len(turns)
                while left:
                    left -= audit[at] != "I"
                    at += 1
                if number == seen[-1][0]:
                    at = len(audit)
                out.append({"conv_id": conv_id, "run": number, "stack": stack, "edits": audit[start:at]})
                stack, _ = replay(stack, audit[start:at], [{"role": t.lower(), "text": ""} for t in turns])
            for start in range(0, len(out), 1000):
                yield pa.RecordBatch.from_pylist(out[start:start + 1000], schema)
    return run


def _apply_edits(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, runs in _by_conversation(batches):
            for r in runs:
                _, turns = replay(r["stack"], r["edits"], r["rows"])
                yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "run": r["run"], "turns": turns}], schema)
    return run


def _digest(schema: pa.Schema):
    """SHA-256 per conversation of its turns as ``role:text`` lines, read in order and never held together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, runs in _by_conversation(batches):
            sha, between = hashlib.sha256(), ""
            for r in runs:
                for turn in r["turns"]:
                    sha.update(f"{between}{turn['role']}:{turn['text']}".encode())
                    between = "\n"
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "repaired_sha256": sha.hexdigest()}], schema)
    return run


def _in_order(runs: DataFrame) -> DataFrame:
    return runs.repartition("conv_id").sortWithinPartitions("conv_id", "run")


def _map(df: DataFrame, make, columns: str) -> DataFrame:
    """``df`` through the function that ``make`` builds; the result has conv_id and ``columns``."""
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(columns)])
    return df.mapInArrow(make(to_arrow_schema(schema)), schema)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Judge and repair all conversations: a row for each, and the repaired turns in runs.

    ``turns`` has (conv_id, turn, role, text).  A conversation's rows are taken by
    turn, null first, then by role and text; a null role or text counts as one
    space, and rows with a null conv_id are one conversation.  A row is blank without a
    visible character, a duplicate if its role and text stood earlier, or
    truncated if its last visible character isn't one of ``.!?``; the first of
    these counts.  The judgement has (conv_id, gaps, blank, duplicate, truncated,
    illegal, cost, audit); gaps are turn numbers missing between the lowest and
    the highest.  The repaired turns are (conv_id, run, turns), ``turns`` being
    (role, text) in order.  No rows give no rows; further columns are not read.
    """
    space = F.lit(" ")
    given = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    # Rows of a long conversation lie in many partitions; a row's place orders them.
    spread = given.repartitionByRange("conv_id", "turn", "role", F.xxhash64("text")).sortWithinPartitions("conv_id", "turn", "role", "text")
    rows = stored(spread.withColumn("place", F.monotonically_increasing_id()), "ordered-turns")
    run = F.shiftright("place", RUN_BITS).alias("run")

    same = "conv_id", "role", F.sha2("text", 256)
    first = rows.groupBy(*same).agg(F.min("place").alias("first")).select("first")
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    facts = rows.select("conv_id", "place", run, initial.alias("role"), (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
                        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("open"))
    facts = facts.join(first, F.col("place") == F.col("first"), "left").withColumn("duplicate", ~F.col("blank") & F.col("first").isNull())
    facts = facts.withColumn("truncated", F.col("open") & ~F.col("blank") & ~F.col("duplicate"))
    letter = F.when(F.col("blank") | F.col("duplicate"), "x").when(F.col("truncated"), F.upper("role")).otherwise(F.col("role"))
    of_run = F.sort_array(F.collect_list(F.struct("place", letter.alias("turn"), "role")))
    counts = [F.sum(F.col(c).cast("long")).alias(c) for c in ("blank", "duplicate", "truncated")]
    runs = stored(facts.groupBy("conv_id", "run").agg(of_run.alias("rows"), *counts)
                  .select("conv_id", "run", F.array_join("rows.turn", "").alias("turns"), F.array_join("rows.role", "").alias("roles"),
                          "blank", "duplicate", "truncated"), "turn-runs")
    chosen = stored(_map(_in_order(runs.select("conv_id", "run", "turns", "roles")), _choose_edits,
                         "run long, stack string, edits string, illegal long, cost long, audit string"), "chosen-edits")

    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    counted = runs.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")])
    totals = chosen.where("audit is not null").select(F.col("conv_id").alias("of"), "illegal", "cost", "audit")
    spans = rows.groupBy(F.col("conv_id").alias("in")).agg(gaps)
    judged = (counted.join(totals, F.col("conv_id").eqNullSafe(F.col("of"))).join(spans, F.col("conv_id").eqNullSafe(F.col("in")))
              .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))

    texts = rows.groupBy("conv_id", run).agg(F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("rows"))
    edits = chosen.where("run is not null").select(F.col("conv_id").alias("of"), F.col("run").alias("at"), "stack", "edits")
    both = texts.join(edits, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("run") == F.col("at"))).select("conv_id", "run", "stack", "edits", "rows")
    return judged, _map(both, _apply_edits, "run long, turns array<struct<role:string,text:string>>")


def judge_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, repair and digest of the repaired text for every conv_id of ``conversations``.

    The columns of the judgement, then repaired_sha256.  A conversation without
    rows in ``turns`` has counts of 0, no edits and the digest of an empty text.
    """
    judged, repaired = repair_conversations(turns)
    digests = _map(_in_order(repaired), _digest, "repaired_sha256 string").withColumnRenamed("conv_id", "of")
    found = judged.join(digests, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of").withColumnRenamed("conv_id", "of")
    every = conversations.select("conv_id").distinct()
    return (every.join(found, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
            .fillna(0, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"])
            .fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}))
