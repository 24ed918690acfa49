"""Repair the order of roles in conversations at least cost, then render them.

Legal conversations may start with a system turn and alternate between user and
assistant from a user turn on.  Dynamic programming over this automaton picks,
for every turn, whether to keep it, merge it into the turn before, give it
another role, or put empty turns in front.

Long conversations are cut into parts.  A part is summed up by the least cost
between any two states, so the states at all borders follow from these small
tables, and every part is then repaired and rendered by itself.
"""

from __future__ import annotations

from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.repeats import saved

STATES = ["start", "system", "user", "assistant"]
NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
MERGED, RELABELLED, INSERTED = 1.0, 2.0, 1.5
OPEN, CLOSE = "<|im_start|>{role}\n", "<|im_end|>\n"
RESULT = "rendered string, n_turns int, n_merged int, n_relabelled int, n_inserted int"


@lru_cache(1000)
def moves(role: str | None) -> list[list[tuple[float, bool, tuple[int, ...]]]]:
    """For a turn of ``role``, by state before and after: cost, whether it merges, and inserted empty turns."""
    out = [[(inf, False, ()) for _ in STATES] for _ in STATES]
    for before in range(4):
        chains = [((), before)]
        for _ in range(2):
            chains += [((*made, n), n) for made, last in chains for n in NEXT[last] if n != 1]
        for made, last in chains:
            for after in NEXT[last]:
                cost = len(made) * INSERTED + (RELABELLED if STATES[after] != role else 0)
                out[before][after] = min(out[before][after], (cost, False, made))
        if before:
            cost = MERGED + (RELABELLED if STATES[before] != role else 0)
            out[before][before] = min(out[before][before], (cost, True, ()))
    return out


def advance(costs: list[float], role: str | None) -> tuple[list[float], list[int]]:
    """Least cost of every state after one more turn, and the state before it."""
    table = moves(role)
    best = [min((costs[a] + table[a][b][0], a) for a in range(4)) for b in range(4)]
    return [c for c, _ in best], [a for _, a in best]


def border_costs(roles: list[str | None]) -> list[float]:
    """Least cost of a part from each state to each, row by row."""
    out: list[float] = []
    for start in range(4):
        costs = [0.0 if s == start else inf for s in range(4)]
        for role in roles:
            costs, _ = advance(costs, role)
        out += costs
    return out


def borders(parts: list[list[float]]) -> list[int]:
    """The states at all borders of the cheapest repair, from the start to the end."""
    costs, back = [0.0, inf, inf, inf], []
    for table in parts:
        best = [min((costs[a] + table[4 * a + b], a) for a in range(4)) for b in range(4)]
        costs = [c for c, _ in best]
        back.append([a for _, a in best])
    path = [min(range(4), key=lambda s: costs[s])]
    for before in reversed(back):
        path.append(before[path[-1]])
    return path[::-1]


def render(turns: list[dict], start: int, end: int, last: bool) -> tuple[str, int, int, int, int]:
    """A part's text between two states, and how many turns were made, merged, relabelled and inserted.

    A turn is closed when the next one opens, which may be in the next part.
    """
    costs, back = [0.0 if s == start else inf for s in range(4)], []
    for turn in turns:
        costs, before = advance(costs, turn["role"])
        back.append(before)
    path = [end]
    for before in reversed(back):
        path.append(before[path[-1]])
    path.reverse()
    out, counts, opened = [], [0, 0, 0, 0], start > 0
    for turn, a, b in zip(turns, path, path[1:]):
        _, merged, made = moves(turn["role"])[a][b]
        text = turn["text"] or ""
        if merged:
            out.append("\n" + text)
        for state in () if merged else (*made, b):
            out.append((CLOSE if opened else "") + OPEN.format(role=STATES[state]))
            opened = True
        if not merged:
            out.append(text)
        counts[0] += 0 if merged else len(made) + 1
        counts[1] += merged
        counts[2] += turn["role"] != STATES[b]
        counts[3] += len(made)
    return "".join(out) + (CLOSE if last else ""), *counts


def with_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add ``part``: a turn's place in its conversation, in parts of ``part_turns`` turns.

    All turns are sorted into ranges, which may split a conversation anywhere.
    The places of a long one follow from its counts in the ranges before.
    """
    order = ["conv_id", "turn", "role", "text", "copy"]
    rows = turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    rows = saved(rows.withColumn("range", F.shiftright("place", 33)))
    counts = rows.groupBy("conv_id", "range").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    own = Window.partitionBy("conv_id")
    counts = counts.withColumns({"total": F.sum("n").over(own), "before": F.sum("n").over(own.orderBy("range")) - F.col("n")})
    long = saved(counts.where(F.col("total") > part_turns).select("conv_id", "range", (F.col("before") - F.col("first")).alias("shift")))
    same = F.col("r.conv_id").eqNullSafe(F.col("l.conv_id")) & (F.col("r.range") == F.col("l.range"))
    part = F.coalesce(F.floor((F.col("place") + F.col("shift")) / part_turns), F.lit(0))
    return rows.alias("r").join(long.alias("l"), same, "left").select("r.conv_id", "turn", "role", "text", part.alias("part"))


def format_conversations(turns: DataFrame, part_turns: int = 1000) -> DataFrame:
    """Repaired and rendered conversations of (conv_id, turn, role, text).

    One row per conversation and part, with ``rendered`` and counts of the
    repairs; the parts of a conversation, in order, join to its whole text.  A
    part holds up to ``part_turns`` turns.  Turns are ordered by number, those
    without one first, then by role and text.  Equal rows count once if they have
    a conversation and a number; others may be an answer given twice and all
    stay.  Unknown and NULL roles are relabelled, and a NULL text is empty.
    """
    copy = F.when(F.col("conv_id").isNull() | F.col("turn").isNull(), F.monotonically_increasing_id())
    rows = with_parts(turns.select("conv_id", "turn", "role", "text", copy.alias("copy")).distinct(), part_turns)
    rows = rows.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def costs(column: pa.Array) -> pa.Array:
        return pa.array([border_costs(r) for r in column.to_pylist()], pa.list_(pa.float64()))

    def states(column: pa.Array) -> pa.Array:
        return pa.array([borders(p) for p in column.to_pylist()], pa.list_(pa.int32()))

    def text(column: pa.Array, start: pa.Array, end: pa.Array, last: pa.Array) -> pa.Array:
        out = [render(*x) for x in zip(column.to_pylist(), start.to_pylist(), end.to_pylist(), last.to_pylist(), strict=True)]
        kinds = [pa.string(), *[pa.int32()] * 4]
        names = [f.split()[0] for f in RESULT.split(", ")]
        return pa.StructArray.from_arrays([pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds)], names)

    rows = saved(rows)
    tables = rows.select("conv_id", "part", F.arrow_udf(costs, "array<double>")(F.col("turns.role")).alias("costs"))
    path = tables.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("parts"))
    path = path.select("conv_id", "parts.part", F.arrow_udf(states, "array<int>")(F.col("parts.costs")).alias("states"))
    path = path.select("conv_id", "states", F.posexplode("part").alias("k", "part"))
    ends = path.select("conv_id", "part", F.col("states")[F.col("k")].alias("start"), F.col("states")[F.col("k") + 1].alias("end"), (F.col("k") + 2 == F.size("states")).alias("last"))
    same = F.col("r.conv_id").eqNullSafe(F.col("e.conv_id")) & (F.col("r.part") == F.col("e.part"))
    done = rows.alias("r").join(ends.alias("e"), same).select("r.conv_id", "r.part", F.arrow_udf(text, RESULT)("turns", "start", "end", "last").alias("done"))
    return done.select("conv_id", "part", "done.*")
