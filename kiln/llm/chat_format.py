"""Format conversations with a chat template, and know which text to learn from.

The template is a black box: a function from turns to text. Each conversation is
rendered turn by turn. What the output gains when a turn is added is that turn's
span. A template that also changes what it had written before rewrites history; such
a turn is marked, since text that changes later cannot be learnt from. The place of a
turn's own words in its span is found by rendering the turn once more with a single
rare character in place of the words.

A template may declare how many earlier turns a turn's span depends on. Only those
are then rendered again with each turn, so that the work grows with the length of the
conversation and not with its square. Without that, each step renders all turns so far.

Defined cases: a NULL text or role is empty; turns stand by number, a NULL number
first, equal numbers by role and text; repeated rows are turns of their own; an empty
table gives an empty result; other columns do not matter.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kiln.llm.conversations import fold_conversations, in_order

Turn = tuple[str, str]
#: The turn's place in its conversation, its own output, where that begins in the whole
#: output, which part of it is to be learnt from, and whether earlier output changed.
FORMATTED = "place int, role string, piece string, begins long, learn_from int, learn_to int, rewrites boolean"


@dataclass(frozen=True)
class Template:
    """``render`` writes turns (role, text); ``context`` is the number of earlier turns
    that a turn's output depends on (None: all of them)."""

    render: Callable[[Sequence[Turn]], str]
    context: int | None = None


# The standing format: "### role: text </turn>", each on a line of its own.
HEAD, TAIL = "### ", " </turn>\n"
CONTROL = re.compile(r"\\|###|</turn>")
ROLE_CONTROL = re.compile(r"\\|###|</turn>|:")
ESCAPED = re.compile(r"\\(\\|###|</turn>|:)")
TURN = re.compile(r"### ((?:\\(?:\\|###|</turn>|:)|[^\\:])*+): (.*) </turn>\n", re.DOTALL)


def escape(text: str, control: re.Pattern[str] = CONTROL) -> str:
    """``text`` with a backslash before each control string and backslash."""
    return control.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def render_marked(turns: Sequence[Turn]) -> str:
    return "".join(f"{HEAD}{escape(role, ROLE_CONTROL)}: {escape(text)}{TAIL}" for role, text in turns)


def read_marked(piece: str) -> Turn:
    """The turn that ``render_marked`` wrote."""
    found = TURN.fullmatch(piece)
    if found is None:
        raise ValueError(f"not a formatted turn: {piece[:80]!r}")
    return unescape(found[1]), unescape(found[2])


MARKED = Template(render_marked, context=1)


class Formatter:
    """Renders one conversation turn by turn."""

    def __init__(self, template: Template, learnt_roles: Sequence[str]) -> None:
        self.template, self.learnt_roles = template, learnt_roles
        self.held: deque[Turn] = deque(maxlen=template.context)
        self.place, self.length = 0, 0

    def add(self, role: str, text: str) -> dict:
        earlier, render = list(self.held), self.template.render
        shown, now = (render(earlier) if earlier else ""), render([*earlier, (role, text)])
        rewrites = not now.startswith(shown)
        if rewrites and self.template.context is not None:
            raise ValueError("the template changes earlier output, so its context must be None")
        known = 0 if rewrites else len(shown)
        begins = 0 if rewrites else self.length
        learn = self._words(earlier, role, now, known) if role in self.learnt_roles else (0, 0)
        self.held.append((role, text))
        self.place, self.length = self.place + 1, begins + len(now) - known
        return {"place": self.place, "role": role, "piece": now[known:], "begins": begins, "learn_from": learn[0], "learn_to": learn[1], "rewrites": rewrites}

    def _words(self, earlier: list[Turn], role: str, now: str, known: int) -> tuple[int, int]:
        """Where the turn's own words stand in its piece: between what precedes and
        what follows a rare character in their place. (0, 0) if they are left out."""
        others = role + "".join(r + t for r, t in earlier)
        rare = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in others)
        probe = self.template.render([*earlier, (role, rare)])
        at = probe.find(rare)
        return (0, 0) if at < known else (at - known, len(now) - (len(probe) - at - 1) - known)


def format_chats(
    turns: DataFrame, template: Template = MARKED, learnt_roles: Sequence[str] = ("assistant",),
    conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """One row per turn, with the conversation's id and the columns ``FORMATTED``.

    The pieces of a conversation, by place, make up its formatted text. A piece that
    rewrites history holds the whole text up to its turn and replaces those before it.
    Pieces of a conversation follow one another within a partition."""
    whole = turns.select(
        F.col(conversation), F.col(turn).alias("_turn"), F.coalesce(F.col(role), F.lit("")).alias("_role"), F.coalesce(F.col(text), F.lit("")).alias("_text")
    )
    schema = StructType([turns.schema[conversation], *StructType.fromDDL(FORMATTED).fields])
    arrow = to_arrow_schema(schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, state = None, None
        for batch in batches:
            rows = []
            for key, _, said_by, said in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or key != own:
                    own, state = key, Formatter(template, learnt_roles)
                rows.append({conversation: key, **state.add(said_by, said)})
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return in_order(whole, conversation, "_turn", "_role", "_text").mapInArrow(write, schema)


class _Digest:
    def __init__(self) -> None:
        self.turns, self.learnt = hashlib.sha256(), hashlib.sha256()
        self.n, self.learnt_chars, self.chars = 0, 0, 0

    def add(self, row: dict) -> None:
        role, text = read_marked(row["piece"])
        learnt = unescape(row["piece"][row["learn_from"] : row["learn_to"]])
        self.turns.update(f"{role}\n{text}\n".encode())
        self.learnt.update(learnt.encode())
        self.n, self.learnt_chars, self.chars = self.n + 1, self.learnt_chars + len(learnt), self.chars + len(row["piece"])

    def result(self) -> dict:
        return {
            "n_turns": self.n, "turns_sha256": self.turns.hexdigest(), "loss_chars": self.learnt_chars,
            "loss_sha256": self.learnt.hexdigest(), "formatted_chars": self.chars,
        }


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations in the standing format and read them back: per
    conversation, its turns, what is to be learnt from, and the formatted length."""
    results = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return fold_conversations(format_chats(turns), "conv_id", _Digest, results)
