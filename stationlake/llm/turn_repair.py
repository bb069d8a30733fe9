"""Conversations brought back to the turns that chat training needs, by the cheapest edits.

A sound conversation is an optional system message followed by user and assistant in turn. Faults are found
with Spark: blank messages, repeats and texts that break off. Each conversation is then searched for the
edits that mend it at the least cost, among equals those whose initials come first in ASCII:

===========  ====================================================================
``K`` keep   free
``R`` role   3: the message becomes one of the user or the assistant
``D`` drop   4: the only choice for blank and repeated messages
``I`` add    3: an empty message of the user or the assistant
===========  ====================================================================

A broken-off text that stays costs 3 more. The search is branch and bound over two characters a message;
texts never meet in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.session import checkpoint_root, scratch_folder

WHITE = r"\x20\x09-\x0D"
SOUND, BLANK, REPEATED, BROKEN = ".", "b", "r", "t"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
REROLE, DROP, ADD, BROKEN_STAYS = 3, 4, 3, 3

#: Where a conversation can stand: at its start, or after a message of system, user or assistant.
START = "-"
FOLLOWS = {START: "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = (START, "a")
#: Messages joined to one string before a transcript is hashed.
JOINED_MESSAGES = 1000
EDITED = "struct<cost:long,illegal:long,edits:array<struct<row:long,edit:string,role:string>>>"


def turn_after(state: str) -> str:
    """The role that a changed or added message gets."""
    return FOLLOWS[state][-1]


def moves(state: str, role: str, fault: str) -> list[tuple[str, int, str]]:
    """The edits open for a message, in ASCII order: initial, cost and where the conversation then stands."""
    found = [("D", DROP, state)]
    if fault not in (BLANK, REPEATED):
        extra = BROKEN_STAYS if fault == BROKEN else 0
        if role in FOLLOWS[state]:
            found.append(("K", extra, role))
        found.append(("R", REROLE + extra, turn_after(state)))
    return found


def least_costs(messages: str) -> list[dict[str, int]]:
    """For each message and state, what the rest of the conversation costs at least."""
    costs = [{}] * (len(messages) // 2 + 1)
    for i in range(len(costs) - 1, -1, -1):
        if 2 * i == len(messages):
            here = {state: 0 if state in COMPLETE else len(messages) * DROP + 9 for state in FOLLOWS}
        else:
            role, fault = messages[2 * i : 2 * i + 2]
            here = {state: min(cost + costs[i + 1][after] for _, cost, after in moves(state, role, fault)) for state in FOLLOWS}
        for _ in FOLLOWS:  # added messages lead from state to state
            here = {state: min(cost, ADD + here[turn_after(state)]) for state, cost in here.items()}
        costs[i] = here
    return costs


@dataclass(frozen=True)
class Branch:
    """An edit that is still to be tried after the first ``depth`` ones of the current path."""

    depth: int
    edit: str
    message: int
    state: str
    cost: int


def cheapest_edits(messages: str) -> tuple[int, str, str]:
    """The least cost, the edits' initials and the role initial that each leaves (``-`` for none).

    ``messages`` has the role's initial and the fault of each message. Depth-first branch and bound with a
    stack of its own: a branch is cut when its cost and the least cost of the rest don't beat the best
    result so far, or when its node, a message and a state, was reached before at no higher cost. Among
    branches with equal bounds the smallest initial is followed first, so what was reached first also has the
    smaller audit. When the stack is empty, the result is proved the best.
    """
    rest, n = least_costs(messages), len(messages) // 2
    path, states = [], []
    best: tuple[int, str, str] | None = None
    reached: dict[tuple[int, str], int] = {}
    stack = [Branch(0, "", 0, START, 0)]
    while stack:
        branch = stack.pop()
        i, state, cost = branch.message, branch.state, branch.cost
        if best and cost + rest[i][state] >= best[0] or reached.get((i, state), cost + 1) <= cost:
            continue
        reached[i, state] = cost
        del path[branch.depth :], states[branch.depth :]
        path.append(branch.edit)
        states.append(START if branch.edit == "D" else state)
        if i == n and state in COMPLETE:
            best = cost, "".join(path), "".join(states[1:])
            continue
        open_edits = [("I", ADD, turn_after(state), i)]
        if i < n:
            open_edits += [(*move, i + 1) for move in moves(state, *messages[2 * i : 2 * i + 2])]
        bound = lambda e: (e[1] + rest[e[3]][e[2]], e[0])
        for edit, more, after, at in sorted(open_edits, key=bound, reverse=True):
            stack.append(Branch(len(path), edit, at, after, cost + more))
    return best


def _edited(parts: list[dict]) -> dict:
    messages = "".join(part["messages"] for part in parts)
    rows = chain.from_iterable(range(part["first"], part["first"] + len(part["messages"]) // 2) for part in parts)
    roles = messages[::2]
    illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
    cost, audit, left = cheapest_edits(messages)
    edits = [{"row": None if edit == "I" else next(rows), "edit": edit, "role": ROLES.get(role)} for edit, role in zip(audit, left)]
    return {"cost": cost, "illegal": illegal, "edits": edits}


@dataclass(frozen=True)
class Repairs:
    """``conversations``: one row each, with faults, ``cost`` and ``audit``. ``messages``: the mended ones.

    ``conversations`` has ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``, where ``gaps``
    counts the turn numbers missing between the first and the last, and ``illegal`` neighbours that cannot
    follow each other. ``messages`` has ``conv_id, step, edit, role, text``, where ``step`` orders a conversation.
    """

    conversations: DataFrame
    messages: DataFrame


def _initial(role: Column) -> Column:
    first = F.substring(role, 1, 1)
    return F.when(first.isin(*ROLES), first).otherwise(START)


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> Repairs:
    """Find the faults of every conversation and mend it.

    Messages go by turn, null turns first; those of one turn by role and text. Null roles and texts are one
    space. Null conversation ids are one conversation. An empty table gives no rows.

    All messages are sorted over the whole cluster and numbered in that order, so a long conversation lies in
    several partitions, each of which is packed into one string; the search sees those strings alone. Faults
    and edits are joined by row number. So no conversation, repeated text or turn gathers its texts in a task.
    """
    spark, path = turns.sparkSession, scratch_folder(turns.sparkSession, "turns")
    checkpoint_root(spark)
    space = F.lit(" ")
    rows = turns.select(
        F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(F.col(role), space).alias("role"), F.coalesce(F.col(text), space).alias("text")
    )
    same = F.md5(F.concat_ws(":", F.octet_length("role"), "role", "text"))
    # The place in the input only spreads messages that are alike over several partitions.
    rows = rows.withColumns({"same": same, "place": F.monotonically_increasing_id()})
    order = ["conv_id", "turn", "role", "same", "place"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("place")
    ordered.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)

    firsts = rows.groupBy("conv_id", "same").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("first"))
    is_blank, is_broken = ~F.rlike("text", F.lit(f"[^{WHITE}]")), ~F.rlike("text", F.lit(rf"[.!?][{WHITE}]*\z"))
    fault = F.when(is_blank, BLANK).when(is_broken, BROKEN).otherwise(SOUND)
    coded = rows.select("row", "conv_id", _initial(F.col("role")).alias("initial"), fault.alias("fault")).join(firsts, "row", "left")
    code = F.concat("initial", F.when(F.col("first").isNull() & (F.col("fault") != BLANK), REPEATED).otherwise(F.col("fault")))

    in_order = lambda column: F.array_sort(F.collect_list(column))
    packed = F.array_join(F.transform(in_order(F.struct("row", code.alias("code"))), lambda x: x["code"]), "")
    parts = coded.groupBy("conv_id", F.shiftright("row", 33).alias("part")).agg(F.min("row").alias("first"), packed.alias("messages"))

    @F.arrow_udf(EDITED)
    def edited(conversations: pa.Array) -> pa.Array:
        struct = pa.struct([("row", pa.int64()), ("edit", pa.string()), ("role", pa.string())])
        kind = pa.struct([("cost", pa.int64()), ("illegal", pa.int64()), ("edits", pa.list_(struct))])
        return pa.array([_edited(x.as_py()) for x in conversations], kind)

    # A number of its own keeps Spark from merging these few bytes, and the whole search, into one task.
    spread = parts.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "conv_id")
    searched = spread.groupBy("conv_id").agg(in_order(F.struct("first", "messages")).alias("parts")).withColumn("found", edited("parts")).checkpoint()
    coded_all = F.array_join("parts.messages", "")
    count = lambda letter: (F.length(coded_all) - F.length(F.replace(coded_all, F.lit(letter), F.lit("")))).cast("long")
    turns_held = rows.groupBy(F.col("conv_id").alias("id")).agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    conversations = searched.join(turns_held, F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"),
        count(BLANK).alias("blank"), count(REPEATED).alias("duplicate"), count(BROKEN).alias("truncated"),
        "found.illegal", "found.cost", F.array_join("found.edits.edit", "").alias("audit"),
    )
    steps = searched.select("conv_id", F.posexplode("found.edits").alias("step", "x")).where("x.edit <> 'D'")
    steps = steps.select("conv_id", "step", "x.edit", F.col("x.role").alias("new_role"), "x.row")
    kept = rows.select("row", "role", "text")
    messages = steps.join(kept, "row", "left").select(
        "conv_id", "step", "edit", F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return Repairs(conversations, messages)


def transcript_digests(messages: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines in order, joined by line feeds.

    Stretches of messages are joined first; the digest then takes them one at a time, so a long transcript
    never has to fit in memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = ready = None
        for batch in batches:
            finished = []
            for row in batch.to_pylist():
                if ready and row["conv_id"] == before:
                    ready.update(b"\n")
                else:
                    finished += [(before, ready.hexdigest())] if ready else []
                    before, ready = row["conv_id"], hashlib.sha256()
                ready.update(row["lines"].encode())
            yield found(finished, batch.schema)
        if ready:
            yield found([(before, ready.hexdigest())], batch.schema)

    def found(digests: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        ids, texts = zip(*digests) if digests else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, schema.field("conv_id").type), pa.array(texts, pa.string())], ["conv_id", "sha256"])

    line = F.struct("step", F.concat_ws(":", "role", "text").alias("line"))
    lines = F.array_join(F.transform(F.array_sort(F.collect_list(line)), lambda x: x["line"]), "\n")
    stretches = messages.groupBy("conv_id", F.floor(F.col("step") / JOINED_MESSAGES).alias("stretch")).agg(lines.alias("lines"))
    ordered = stretches.repartition("conv_id").sortWithinPartitions("conv_id", "stretch")
    kind = messages.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "lines").mapInArrow(digest, f"conv_id {kind}, sha256 string")
