"""Chat formatting that can be read back: rendered turns are parsed again and escaped until they match their source.

The grammar, where a text or role may hold anything that is not a control string::

    conversation = turn*
    turn         = "<s>[ROLE]" role "[/ROLE]" "[INST]" text "[/INST]" "</s>"      (text to read)
                 | "<s>[ROLE]" role "[/ROLE]" "[OUT]"  text "[/OUT]"  "</s>"      (text to learn)

A control string inside a text gets a backslash after its first character (``</s>`` becomes
``<\\/s>``), and so does one that already has backslashes there; reading takes one off again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, functions as F

from sightrank.llm.arrow import map_rows

CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|(?:ROLE|INST|OUT)\]))")
ESCAPED = re.compile(r"([<\[])\\(\\*/?(?:s>|(?:ROLE|INST|OUT)\]))")
BARE = re.compile(r"<s>|</s>|\[/?(?:ROLE|INST|OUT)\]")
TURN = re.compile(r"<s>\[ROLE\](.*?)\[/ROLE\]\[(INST|OUT)\](.*?)\[/\2\]</s>", re.DOTALL)
LEARNED_ROLES = frozenset({"assistant"})


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def parse(rendered: str) -> list[tuple[str, str, int, int]] | None:
    """``(role, text, start, end)`` of every turn, start and end those of its escaped text if it is to be
    learned, else 0; None for text outside the grammar."""
    turns, at = [], 0
    while at < len(rendered):
        m = TURN.match(rendered, at)
        if not m or BARE.search(m[1]) or BARE.search(m[3]):
            return None
        learned = m[2] == "OUT"
        turns.append((unescape(m[1]), unescape(m[3]), m.start(3) if learned else 0, m.end(3) if learned else 0))
        at = m.end()
    return turns


def render(role: str, text: str, learned_roles: frozenset[str] = LEARNED_ROLES) -> tuple[str, int, int]:
    """A turn as it stands in training text, with the span under the loss mask (0, 0: none).

    The plain form is kept when parsing gives back the same role and text; what conflicts is escaped.
    """
    tag = "OUT" if role in learned_roles else "INST"
    for put in (str, escape):
        out = f"<s>[ROLE]{put(role)}[/ROLE][{tag}]{put(text)}[/{tag}]</s>"
        turns = parse(out)
        if turns and len(turns) == 1 and turns[0][:2] == (role, text):
            return out, *turns[0][2:]
    raise ValueError(f"no form of this {role!r} turn reads back as it was")


def format_turns(conversations: DataFrame, learned_roles: frozenset[str] = LEARNED_ROLES) -> DataFrame:
    """Rendered turns: ``(conv_id, turn, rendered, loss_start, loss_end)``.

    The training text of a conversation is its ``rendered`` strings by ``turn`` with nothing between them;
    rows of equal ``turn`` stand by their rendered text.  Null roles and texts count as empty.  A turn is
    rendered alone, so one conversation of any length is spread over tasks.
    """
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, turn, role, text in rows:
            yield conv_id, turn, *render(role or "", text or "", learned_roles)

    ddl = "conv_id long, turn long, rendered string, loss_start long, loss_end long"
    return map_rows(conversations.select("conv_id", "turn", "role", "text"), run, ddl)


def read_back(formatted: DataFrame) -> DataFrame:
    """What a reader recovers from each conversation's formatted text, as counts and digests.

    ``turns_sha256`` digests role, newline, text, newline of every turn, ``loss_sha256`` all unescaped text
    under the loss mask.  Turns stream through sorted partitions, so memory holds one turn, not a conversation.
    """
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        current = None
        for conv_id, rendered, start, end in rows:
            if current is None or conv_id != current[0]:
                if current:
                    yield finish(current)
                current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text, _, _ in parse(rendered):
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
            learned = unescape(rendered[start:end])
            current[3] += len(learned)
            current[4].update(learned.encode())
            current[5] += len(rendered)
        if current:
            yield finish(current)

    def finish(c: list) -> tuple:
        return c[0], c[1], c[2].hexdigest(), c[3], c[4].hexdigest(), c[5]

    ddl = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")
    ordered = formatted.repartition(F.col("conv_id")).sortWithinPartitions("conv_id", "turn", "rendered")
    return map_rows(ordered.select("conv_id", "rendered", "loss_start", "loss_end"), run, ddl)
