"""Chat conversations as training text with a loss mask, from a declarative template.

A template says how each role's turns are marked, which roles are trained and
which role may follow which. A finite-state machine, whose state is the role
of the turn before, checks the order of turns. Marks that occur inside a text
are escaped, so the formatted text can be cut back into the very same turns.
All work is column expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, ESCAPE = "start", "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks, trained roles and allowed orders.

    ``marks`` has the opening and closing mark of each role. Turns of any
    other role are written with ``other``: an opening mark, the role's name, a
    mark before the text, and a closing mark. ``follows`` is the machine: the
    roles allowed after each role, and after ``start``; ``ends`` are the roles
    a finished conversation may end with.
    """

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")})
    other: tuple[str, str, str] = ("[TURN]", "[SAYS]", "[/TURN]")
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = self.controls()
        firsts = {c[:1] for c in controls}
        if len(set(controls)) < len(controls) or any(len(c) < 2 or ESCAPE in c or firsts & set(c[1:]) for c in controls):
            raise ValueError("marks must differ, have two characters or more, no backslash, and no mark's first character further on")

    def controls(self) -> list[str]:
        return [m for pair in self.marks.values() for m in pair] + list(self.other)

    def _places(self, escaped: str) -> str:
        """Pattern of the escapes between a mark's first character and its rest.

        No mark's first character occurs later in a mark, so places never
        overlap, and a text's end and the mark after it never form one.
        """
        by_first: dict[str, list[str]] = {}
        for c in self.controls():
            by_first.setdefault(c[0], []).append(re.escape(c[1:]))
        return "|".join(rf"(?<={re.escape(first)}){escaped}(\\*)(?={'|'.join(rests)})" for first, rests in by_first.items())

    def escape(self, text: Column) -> Column:
        """``text`` with one more backslash inside everything that reads like a mark."""
        groups = "".join(f"${i + 1}" for i in range(len({c[0] for c in self.controls()})))
        return F.regexp_replace(text, F.lit(self._places("")), F.lit(rf"\\{groups}"))

    def unescape(self, text: Column) -> Column:
        groups = "".join(f"${i + 1}" for i in range(len({c[0] for c in self.controls()})))
        return F.regexp_replace(text, F.lit(self._places(r"\\")), F.lit(groups))


def _by_role(role: Column, values: dict[str, Column], other: Column) -> Column:
    return reduce(lambda rest, item: F.when(role == item[0], item[1]).otherwise(rest), values.items(), other)


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """``(conv_id, segments, accepted, problem)`` of every conversation in ``turns(conv_id, turn, role, text)``.

    ``segments`` are ``(text, loss)`` in order; put together they are the
    training text, and ``loss`` marks what a model learns to write. Rows are
    taken by ``turn``, null first, ties by role and text; a repeated row is a
    turn of its own. A null text or role is empty, and rows with a null
    ``conv_id`` are one conversation. ``problem`` names the first turn, counted from 0,
    that the machine refuses, or the role a conversation may not end with; it
    is null where the conversation is accepted. Refused conversations are
    formatted all the same. Other columns are ignored.
    """
    t = template or ChatTemplate()
    role, text = F.coalesce("role", F.lit("")), t.escape(F.coalesce("text", F.lit("")))
    opening = _by_role(role, {r: F.lit(m[0]) for r, m in t.marks.items()}, F.concat(F.lit(t.other[0]), t.escape(role), F.lit(t.other[1])))
    closing = _by_role(role, {r: F.lit(m[1]) for r, m in t.marks.items()}, F.lit(t.other[2]))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text"), opening.alias("opening"), closing.alias("closing")).alias("said"))
    rows = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    allowed = F.array(*[F.lit(f"{before}\n{after}") for before, afters in t.follows.items() for after in afters])
    moves = F.transform("said", lambda x, i: F.concat_ws("\n", F.when(i == 0, START).otherwise(F.col("said.role")[i - 1]), x["role"]))
    refused = F.array_position(F.transform(moves, lambda m: F.array_contains(allowed, m)), False)
    last = F.element_at("said.role", -1)
    problem = F.when(refused > 0, F.concat(F.lit("turn "), refused - 1, F.lit(": "), F.translate(F.element_at(moves, refused.cast("int")), "\n", ">")))
    problem = F.coalesce(problem, F.when(~last.isin(*t.ends), F.concat(F.lit("ends with "), last)))

    def segment(part: Column, loss: Column) -> Column:
        return F.struct(part.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("said", lambda x: F.array(segment(x["opening"], F.lit(False)), segment(x["text"], x["role"].isin(*t.trained)), segment(x["closing"], F.lit(False)))))
    return rows.select("conv_id", segments.alias("segments"), problem.isNull().alias("accepted"), problem.alias("problem"))


def training_text(segments: Column) -> Column:
    """The formatted conversation as one text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column, template: ChatTemplate | None = None) -> Column:
    """Everything under the loss mask, unescaped, with nothing between."""
    t = template or ChatTemplate()
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: t.unescape(s["text"])), "")


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The ``(role, text)`` of every turn of a formatted conversation, read from its text alone."""
    t = template or ChatTemplate()
    openings = [m[0] for m in t.marks.values()] + [t.other[0]]
    pieces = F.filter(F.split(formatted, f"(?={'|'.join(map(re.escape, openings))})"), lambda p: p != "")

    def between(piece: Column, opening: str, closing: str) -> Column:
        return F.substring(piece, F.lit(len(opening) + 1), F.length(piece) - len(opening) - len(closing))

    def turn(piece: Column) -> Column:
        rest = between(piece, t.other[0], t.other[2])
        name = F.substring_index(rest, t.other[1], 1)
        said = F.substring(rest, F.length(name) + len(t.other[1]) + 1, F.length(rest))
        found = F.struct(t.unescape(name).alias("role"), t.unescape(said).alias("text"))
        for role, (opening, closing) in t.marks.items():
            known = F.struct(F.lit(role).alias("role"), t.unescape(between(piece, opening, closing)).alias("text"))
            found = F.when(F.startswith(piece, F.lit(opening)), known).otherwise(found)
        return found

    return F.transform(pieces, turn)
