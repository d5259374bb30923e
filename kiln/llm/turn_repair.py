"""Repair the structure of conversations with the fewest and mildest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Four edits lead there: keep a turn (K, free), give it the other
role (R, 1), delete it (D, 2), or insert an empty user or assistant turn (I, 5). Blank
and repeated turns must go. A turn that breaks off costs 5 more if it stays.

The edits are found by iterative-deepening A*: a depth-first search that tries D, I, K
and R in this order and gives up a path when its cost and the least that the remaining
turns must cost pass the bound. The bound rises by one until a path is accepted. What
has failed with a certain allowance is remembered and not searched again with less.
The first path accepted is the cheapest, and among the cheapest the first by letters.

Long conversations are searched in stretches of ``STRETCH`` turns, from the last to the
first. Each stretch is solved for every state in which it can begin, and its costs
are exact end costs for the stretch before it, so that the work grows in step with the
number of turns and the result is that of one search over all.

Turns are numbered and compared as rows of a few bytes. What a task sees of a whole
conversation is one letter per turn, as many as its list of edits has.

Defined cases: NULL texts and roles are empty; turns stand by number, a NULL number
first, equal numbers by role and a hash of the text; a role that does not begin with s,
u or a cannot stay; NULL conversation ids are one conversation; an empty table gives an
empty result; other columns do not matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.llm.conversations import fold_conversations, in_order
from kiln.operators.ordered import grouped_running_totals
from kiln.sources.workspace import freeze

SPACES = r"\x20\x09-\x0D"
STRETCH = 64
#: Turns whose letters are gathered in one row before a conversation's rows are joined.
LETTER_BLOCK = 4096

# States: 0 nothing yet, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
NEEDED = (("u", 2), ("u", 2), ("a", 3), ("u", 2))
#: What is still to be inserted when the turns end in each state, and its cost.
ENDINGS, END_COSTS = ("", "II", "I", ""), (0, 10, 5, 0)


@lru_cache(maxsize=200_000)
def cheapest_edits(turns: str, state: int, after: tuple[int, ...]) -> tuple[int, str, int]:
    """(cost, edits, last state) for a stretch that begins in ``state``; ``after`` is
    what follows each last state costs. A turn's letter is x if it must go, else its
    role's initial (o for roles that cannot stay), upper-case if it breaks off."""
    n = len(turns)
    least = [min(after)] * (n + 1)
    for i in range(n - 1, -1, -1):
        least[i] = least[i + 1] + (2 if turns[i] == "x" or turns[i].isupper() else 0)
    failed: dict[tuple[int, int], int] = {}

    def search(i: int, state: int, left: int) -> tuple[str, int] | None:
        if i == n:
            return ("", state) if after[state] <= left else None
        if least[i] > left or failed.get((i, state), -1) >= left:
            return None
        role, then = NEEDED[state]
        own = turns[i].lower()
        moves = [("D", i + 1, state, 2), ("I", i, then, 5)]
        if own != "x":
            kept = 5 if turns[i].isupper() else 0
            if own == role:
                moves.append(("K", i + 1, then, kept))
            elif own == "s" and state == 0:
                moves.append(("K", i + 1, 1, kept))
            if own != role:
                moves.append(("R", i + 1, then, kept + 1))
        for edit, j, to, cost in moves:
            found = search(j, to, left - cost)
            if found is not None:
                return edit + found[0], found[1]
        failed[i, state] = left
        return None

    bound = least[0]
    while (found := search(0, state, bound)) is None:
        bound += 1
    return bound, *found


def repair_turns(turns: str) -> tuple[int, str]:
    """(cost, edits) of a whole conversation given by its turns' letters."""
    solved, after = [], END_COSTS
    for first in range((len(turns) - 1) // STRETCH * STRETCH, -1, -STRETCH):
        low = min(after)
        options = [cheapest_edits(turns[first : first + STRETCH], s, tuple(c - low for c in after)) for s in (range(4) if first else (0,))]
        solved.append(options)
        after = tuple(low + cost for cost, _, _ in options)
    state, edits = 0, []
    for options in reversed(solved):
        _, part, state = options[state]
        edits.append(part)
    return after[0], "".join(edits) + ENDINGS[state]


def written_roles(turns: str, edits: str) -> Iterator[tuple[int | None, str]]:
    """For each edit that leaves a turn: the turn's place (None if inserted) and the
    initial of the role it gets (= if it keeps its own)."""
    state, place = 0, 0
    for edit in edits:
        place += edit != "I"
        if edit == "D":
            continue
        role, then = NEEDED[state]
        stays = edit == "K"
        state = 1 if stays and state == 0 and turns[place - 1].lower() == "s" else then
        yield (None if edit == "I" else place), "=" if stays else role


def judged_turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> tuple[DataFrame, DataFrame]:
    """(the turns with a row number, each turn's place in its conversation with its
    fault, if any, and the initial of the turn before it)."""
    said = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    said = freeze(said.withColumn("row", F.monotonically_increasing_id()), "turns")
    marks = said.select(
        "row", "conversation", "turn", "role", F.unhex(F.md5("text")).alias("hash"), F.left("role", F.lit(1)).alias("initial"),
        (~F.col("text").rlike(f"[^{SPACES}]")).alias("blank"), (~F.col("text").rlike(rf"[.!?][{SPACES}]*\z")).alias("open"),
    )
    placed = freeze(grouped_running_totals(marks, "conversation", ["turn", "role", "hash"], {}, "place", {"before": "initial"}), "placed-turns")
    first = placed.groupBy(F.col("conversation").alias("c"), F.col("role").alias("r"), F.col("hash").alias("h")).agg(F.min("place").alias("first"))
    same = F.col("conversation").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("hash") == F.col("h"))
    fault = F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate").when(F.col("open"), "truncated")
    judged = placed.join(first, same).select("row", "conversation", "turn", "place", "initial", "before", fault.alias("fault"))
    return said, freeze(judged, "judged-turns")


def _letters(judged: DataFrame) -> DataFrame:
    """conversation, letters: one letter per turn, in order."""
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    joined = lambda at: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(at, "letter"))), lambda s: s["letter"]), "")
    blocks = judged.withColumns({"letter": letter, "block": F.floor((F.col("place") - 1) / LETTER_BLOCK)})
    blocks = blocks.groupBy("conversation", "block").agg(joined("place").alias("letter"))
    return blocks.groupBy("conversation").agg(joined("block").alias("letters"))


def _search_all(letters: DataFrame) -> DataFrame:
    """``letters`` with the cost and edits of each conversation."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [repair_turns(x) for x in batch.column("letters").to_pylist()]
            columns = [pa.array([c for c, _ in found], pa.int64()), pa.array([e for _, e in found], pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "cost", "audit"])

    return letters.mapInArrow(search, T.StructType([*letters.schema.fields, T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType())]))


def _written(edits: DataFrame) -> DataFrame:
    """One row per turn that the edits leave: its new position, place before and role."""
    kind = edits.schema["conversation"]
    schema = T.StructType([kind, *T.StructType.fromDDL("position long, place long, new_role string").fields])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, letters, audit in zip(*(batch.column(c) for c in ("conversation", "letters", "audit"))):
                turns = list(written_roles(letters.as_py(), audit.as_py()))
                for a in range(0, len(turns), 50_000):
                    places, roles = zip(*turns[a : a + 50_000])
                    columns = [pa.array([key.as_py()] * len(places), key.type), pa.array(range(a + 1, a + 1 + len(places)), pa.int64()), pa.array(places, pa.int64()), pa.array(roles, pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return edits.mapInArrow(write, schema)


def repair_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """(the repaired turns: conversation, position, role and text; a report per
    conversation: gaps in the turn numbers, turns by fault, neighbours out of order, and
    the cost and letters of the edits)."""
    said, judged = judged_turns(turns, conversation, turn, role, text)
    edits = freeze(_search_all(_letters(judged)), "turn-edits")
    written = _written(edits).withColumnRenamed("conversation", "c").withColumnRenamed("place", "p")
    own = judged.select("conversation", "place", "row")
    kept = written.where("p IS NOT NULL").join(own, F.col("c").eqNullSafe(F.col("conversation")) & (F.col("p") == F.col("place")))
    roles = F.when(F.col("new_role") == "u", "user").when(F.col("new_role") == "a", "assistant")
    kept = kept.select("row", "position", roles.alias("new_role")).join(said, "row").select("conversation", "position", F.coalesce("new_role", "role").alias("role"), "text")
    added = written.where("p IS NULL").select(F.col("c").alias("conversation"), "position", roles.alias("role"), F.lit("").alias("text"))

    fault = lambda name: F.count_if(F.col("fault") == name).alias(name)
    lawful = F.concat("before", "initial").isin("su", "ua", "au")
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    report = judged.groupBy("conversation").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), fault("blank"), fault("duplicate"), fault("truncated"),
        F.count_if((F.col("place") > 1) & ~lawful).alias("illegal"),
    )
    report = report.join(edits.select(F.col("conversation").alias("c"), "cost", "audit"), F.col("conversation").eqNullSafe(F.col("c"))).drop("c")
    return kept.unionByName(added).withColumnRenamed("conversation", conversation), report.withColumnRenamed("conversation", conversation)


class _Digest:
    def __init__(self) -> None:
        self.sum, self.joint = hashlib.sha256(), ""

    def add(self, row: dict) -> None:
        self.sum.update(f"{self.joint}{row['role']}:{row['text']}".encode())
        self.joint = "\n"

    def result(self) -> dict:
        return {"repaired_sha256": self.sum.hexdigest()}


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per id in ``conversations``: faults, edits and a digest of the repaired
    turns. A conversation without turns has no faults and no edits."""
    repaired, report = repair_conversations(turns)
    digests = fold_conversations(in_order(repaired, "conv_id", "position"), "conv_id", _Digest, "repaired_sha256 string")
    same = lambda right: F.col("conv_id").eqNullSafe(F.col(right))
    found = conversations.select("conv_id").distinct().join(report.withColumnRenamed("conv_id", "r_id"), same("r_id"), "left")
    found = found.join(digests.withColumnRenamed("conv_id", "d_id"), same("d_id"), "left")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    empty: Column = F.lit(hashlib.sha256(b"").hexdigest())
    return found.select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", empty).alias("repaired_sha256"),
    )
