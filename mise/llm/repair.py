"""The cheapest repair of a conversation's structure.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn.  Roles count by their first letter.
Each turn is kept, given another role, or deleted, and empty turns may be
inserted; blank and repeated turns must go, and a turn that breaks off costs
extra while it stays.

The repair is found by iterative-deepening A*: a depth-first search that takes
edits in the order of their letters and gives up where the cost so far and a
lower bound for the rest exceed the bound.  Then the bound rises to the least
cost that exceeded it.  States that failed are remembered with the cost that the
rest takes at least.  So the first path that is accepted has the least cost, and
of those the first audit in ASCII order.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mise.session import materialize

DELETE, RENAME, INSERT, CUT_OFF = 4, 3, 3, 3
# What may follow: the state after each role, by the state before it.  0 is the start, and 0 and 3 are complete.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_COMPLETE = (0, 3)
_LEGAL = ("su", "ua", "au")
_SPACE = r"\x20\x09-\x0D"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def least_costs(roles: str, faults: str) -> list[int]:
    """A lower bound for the repair of the turns from each place on.

    Turns that must go cost a deletion, turns that break off their extra cost.
    An edit mends at most two neighbouring places where roles do not follow each
    other, and costs least where it deletes a turn that breaks off.
    """
    bounds, base, mended, run, unit, after = [0], 0, 0, 0, RENAME, ""
    for role, fault in zip(reversed(roles), reversed(faults)):
        if fault in "bd":
            base += DELETE
        else:
            base += CUT_OFF * (fault == "t")
            legal = role + after in _LEGAL if after else role == "a"
            if legal:
                mended, run, unit = mended + (run + 1) // 2 * unit, 0, RENAME
            run += not legal
            if fault == "t":
                # It touches the places on both its sides.
                unit = DELETE - CUT_OFF
            after = role
        bounds.append(base + mended + (run + 1) // 2 * unit)
    return bounds[::-1]


def cheapest_repair(roles: str, faults: str) -> tuple[int, str, str]:
    """Cost, edits and new roles for turns given by the first letters of their roles and faults.

    Faults are ``b`` (blank), ``d`` (repeated), ``t`` (breaks off) and ``-``.
    Edits are D, I, K and R; the new roles have one letter for each turn that remains.
    """
    count, rest = len(roles), least_costs(roles, faults)
    failed: dict[tuple[int, int], int] = {}

    def needed(at: int, state: int) -> int:
        return failed.get((at, state), rest[at])

    def steps(at: int, state: int) -> Iterator[tuple[str, str, int, int, int]]:
        """Edits in the order of their letters: letter, role, cost, next turn, next state."""
        stays = at < count and faults[at] not in "bd"
        extra = CUT_OFF if stays and faults[at] == "t" else 0
        new = "a" if state == 2 else "u"
        if at < count:
            yield "D", "", DELETE, at + 1, state
        yield "I", new, INSERT, at, _NEXT[state][new]
        if stays and roles[at] in _NEXT[state]:
            yield "K", roles[at], extra, at + 1, _NEXT[state][roles[at]]
        if stays:
            yield "R", new, RENAME + extra, at + 1, _NEXT[state][new]

    bound = rest[0]
    while True:
        # Each entry: place, state, what may still be spent, edits left to try, least cost seen, how it was reached.
        path = [[0, 0, bound, steps(0, 0), None, ("", "", 0)]]
        while path:
            at, state, budget, left, least, reached = path[-1]
            if at == count and state in _COMPLETE:
                edits = [entry[5] for entry in path[1:]]
                return bound, "".join(e[0] for e in edits), "".join(e[1] for e in edits)
            step = next(left, None)
            if step is None:
                failed[at, state] = max(least, needed(at, state))
                path.pop()
                if path:
                    total = reached[2] + failed[at, state]
                    path[-1][4] = total if path[-1][4] is None else min(path[-1][4], total)
                continue
            letter, role, cost, then, state = step
            if cost + needed(then, state) <= budget:
                path.append([then, state, budget - cost, steps(then, state), None, (letter, role, cost)])
            else:
                total = cost + needed(then, state)
                path[-1][4] = total if least is None else min(least, total)
        bound = failed[0, 0]


def _find_repairs(roles: pa.Array, faults: pa.Array) -> pa.Array:
    found = [cheapest_repair(r, f) for r, f in zip(roles.to_pylist(), faults.to_pylist())]
    columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.string()))]
    return pa.StructArray.from_arrays(columns, ["cost", "audit", "roles"])


def _first_letter(role: Column) -> Column:
    # Roles without a letter of their own count as "?", so that there is one letter for each turn.
    return F.when(F.length(role) > 0, F.substring(role, 1, 1)).otherwise("?")


def repair_conversations(rows: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Find and mend the faults of every conversation; gives a report and the repaired turns.

    The report has ``conv, gaps, blank, duplicate, truncated, illegal, cost, audit``:
    turn numbers that are missing, turns by their first fault, neighbours whose roles
    do not follow each other, and the repair with its cost.  The repaired turns are
    ``conv, place, edit, role, text``, counted from 0.

    Turns are taken by ascending number, those without one first, equal ones by
    role and text.  A null role or text counts as one space.  Rows without a
    conversation form one of their own.  Other columns are ignored, and an empty
    table gives no rows.  A conversation's texts are never gathered in memory,
    only two letters for each turn.
    """
    named = rows.select(
        F.col(f"`{conv_col}`").alias("conv"),
        F.col(f"`{turn_col}`").alias("turn"),
        F.coalesce(F.col(f"`{role_col}`"), F.lit(" ")).alias("role"),
        F.coalesce(F.col(f"`{text_col}`"), F.lit(" ")).alias("text"),
    )
    # All windows are within a conversation, so one shuffle serves them.
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "text")
    seen = Window.partitionBy("conv", "role", "text").orderBy("at")
    fault = (
        F.when(~F.col("text").rlike(f"[^{_SPACE}]"), "b")
        .when(F.col("copy") > 1, "d")
        .when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), "t")
        .otherwise("-")
    )
    turns = named.repartition("conv").withColumn("at", F.row_number().over(order) - 1).withColumn("copy", F.row_number().over(seen))
    turns = materialize(turns.withColumn("fault", fault).drop("copy"), "numbered_turns")

    letters = F.sort_array(F.collect_list(F.struct("at", _first_letter(F.col("role")).alias("r"), F.col("fault").alias("f"))))
    grouped = turns.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"),
        *[F.count_if(F.col("fault") == letter).alias(name) for name, letter in (("blank", "b"), ("duplicate", "d"), ("truncated", "t"))],
        letters.alias("letters"),
    )
    grouped = grouped.withColumns({"roles": F.array_join("letters.r", ""), "faults": F.array_join("letters.f", "")})
    pairs = F.transform(F.sequence(F.lit(1), F.length("roles")), lambda i: F.substring("roles", i, F.lit(2)))
    illegal = F.size(F.filter(pairs, lambda p: (F.length(p) == 2) & ~p.isin(*_LEGAL))).cast("bigint")
    find = F.arrow_udf(_find_repairs, "struct<cost:bigint,audit:string,roles:string>")
    found = grouped.select("conv", "gaps", "blank", "duplicate", "truncated", illegal.alias("illegal"), find("roles", "faults").alias("found"))
    found = materialize(found, "repairs")
    report = found.select("conv", "gaps", "blank", "duplicate", "truncated", "illegal", "found.cost", "found.audit")
    return report, _apply(turns, found.select("conv", "found.audit", "found.roles"))


def _apply(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns that the edits leave, in their new order."""

    def number(audit: pa.Array, roles: pa.Array) -> pa.Array:
        """Every turn that remains: its place, edit, role and the place it had, or null if it is new."""
        sizes, rows = [], []
        for edits, letters in zip(audit.to_pylist(), roles.to_pylist()):
            at = place = 0
            for edit in edits:
                if edit != "D":
                    rows.append((place, edit, letters[place], None if edit == "I" else at))
                    place += 1
                at += edit != "I"
            sizes.append(place)
        kinds = (pa.int32(), pa.string(), pa.string(), pa.int32())
        columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
        offsets = pa.array(np.cumsum([0, *sizes]).astype("int32"))
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, ["place", "edit", "letter", "at"]))

    numbered = F.arrow_udf(number, "array<struct<place:int,edit:string,letter:string,at:int>>")("audit", "roles")
    left = repairs.select("conv", F.explode_outer(numbered).alias("new")).select("conv", "new.*").where(F.col("place").isNotNull())
    old = turns.select(F.col("conv").alias("_conv"), F.col("at").alias("_at"), F.col("role").alias("_role"), "text")
    joined = left.join(old, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("at") == F.col("_at")), "left")
    role = F.when(F.col("edit") == "K", F.col("_role")).when(F.col("letter") == "u", "user").otherwise("assistant")
    return joined.select("conv", "place", "edit", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def digests(turns: DataFrame) -> DataFrame:
    """``conv, sha256`` over the ``role:text`` lines of each conversation, which are read one after the other."""

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for key, line in zip(batch.column(0).to_pylist(), batch.column(1)):
                if digest is None or key != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = key, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.as_py().encode())
            yield _as_batch(done, batch.schema.field(0).type)
            kind = batch.schema.field(0).type
        if digest is not None:
            yield _as_batch([(current, digest.hexdigest())], kind)

    lines = turns.select("conv", F.concat_ws(":", "role", "text").alias("line"), "place")
    ordered = lines.repartition("conv").sortWithinPartitions("conv", "place").select("conv", "line")
    return ordered.mapInArrow(of_partition, turns.select("conv").schema.add("sha256", "string"))


def _as_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], ["conv", "sha256"])
