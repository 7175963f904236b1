"""Chat template formatting with round-trip validation.

Each turn is rendered, parsed back and compared with its source. A mismatch means the content
conflicts with the template's grammar, so progressively stricter escaping is applied until they
match. Ordinary text is left unchanged, and content cannot inject a turn of its own.
"""

import hashlib
import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame

from cupel.functions.expressions import aliased_columns
from cupel.llm.batches import map_records

# Conversations are partitioned across tasks in ranges ("stretches") of TURNS_PER_STRETCH turn
# numbers. A task closes a segment once it reaches SEGMENT_CHARS characters.
TURNS_PER_STRETCH = 256
SEGMENT_CHARS = 256 * 1024

# An escaped character is written like `\u{3c}`, with its code point in hexadecimal.
_ESCAPE = re.compile(r"\\u\{([0-9a-f]{1,5})\}")
_ESCAPE_CHARACTERS = frozenset(r"\u{}0123456789abcdef")

_SEGMENT_FIELDS = (
    "segment struct<stretch: bigint, part: int>, is_whole boolean, text string,"
    " loss_spans array<struct<start: int, end: int>>"
)
_AUDIT_FIELDS = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint"
)


class Turn(NamedTuple):
    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A turn and the offsets of its escaped text in the rendered string."""

    turn: Turn
    start: int
    end: int


class _Segment(NamedTuple):
    """Consecutive rendered turns. `is_last` marks the final segment of a stretch."""

    text: str
    turns: list[ParsedTurn]
    is_last: bool


class TemplateParseError(ValueError):
    """Raised when text is not a valid sequence of turns for a template."""


def unescape(text: str) -> str:
    """Decode the escape sequences in a rendered role or text."""
    return _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)


@dataclass(frozen=True)
class Template:
    """Chat template that renders a turn as `start`, role, `role_end`, text, `end`, `separator`."""

    start: str = "<|im_start|>"
    role_end: str = "\n"
    end: str = "<|im_end|>"
    separator: str = "\n"

    def __post_init__(self) -> None:
        if any(
            map(_ESCAPE_CHARACTERS.issuperset, (self.start, self.role_end, self.end))
        ):
            raise ValueError(
                "Each marker needs a character that escapes are not written with"
            )

    def parse(self, rendered: str) -> list[ParsedTurn]:
        """Parse rendered text into turns. Neither `start` nor `end` may occur inside a turn."""
        turns, offset = [], 0
        while offset < len(rendered):
            role_start = offset + len(self.start)
            role_stop = rendered.find(self.role_end, role_start)
            start = role_stop + len(self.role_end)
            stop = rendered.find(self.end, start)
            body = rendered[role_start:stop]
            if (
                min(role_stop, stop) < 0
                or not rendered.startswith(self.start, offset)
                or not rendered.startswith(self.end + self.separator, stop)
                or self.start in body
                or self.end in rendered[role_start:role_stop]
            ):
                raise TemplateParseError(f"No well-formed turn at character {offset}")
            turn = Turn(
                unescape(rendered[role_start:role_stop]), unescape(rendered[start:stop])
            )
            turns.append(ParsedTurn(turn, start, stop))
            offset = stop + len(self.end) + len(self.separator)
        return turns

    def render(self, turn: Turn) -> str:
        """Render `turn` with the least escaping that round-trips exactly."""
        for role, text in self._ever_more_escaped(turn):
            rendered = (
                f"{self.start}{role}{self.role_end}{text}{self.end}{self.separator}"
            )
            try:
                if [parsed.turn for parsed in self.parse(rendered)] == [turn]:
                    return rendered
            except TemplateParseError:
                continue
        raise TemplateParseError("The template's markers conflict with one another")

    def _ever_more_escaped(self, turn: Turn) -> Iterator[Turn]:
        """Yield the turn as is, then with markers escaped, then with all marker chars escaped."""
        yield turn
        text_markers = [self.start, self.end]
        role_markers = [self.start, self.end, self.role_end]
        yield Turn(_escape(turn.role, role_markers), _escape(turn.text, text_markers))
        yield Turn(
            _escape(turn.role, "".join(role_markers)),
            _escape(turn.text, "".join(text_markers)),
        )


def _escape(text: str, reserved: Iterable[str]) -> str:
    """Escape the first character of each reserved string and each literal escape sequence."""
    pattern = "|".join([_ESCAPE.pattern, *map(re.escape, reserved)])
    return re.sub(
        f"(?s)(?={pattern}).", lambda match: f"\\u{{{ord(match[0]):x}}}", text
    )


def format_conversations(
    turns: DataFrame,
    template: Template = Template(),
    loss_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as training text with a loss mask.

    Returns `conv_id`, `segment`, `text` and `loss_spans`, the `start` and `end` code point offsets
    of each text whose role is in `loss_roles`. Concatenating the segments in ascending order gives
    the full conversation, and turns are never split. A conversation that fits in the first segment
    of stretch 0 is marked `is_whole`.

    A null role or text is treated as empty, and rows with a null `conv_id` form one conversation.
    Rows are ordered by turn (nulls last), then by role and text; duplicates are all rendered. Empty
    input produces an empty result. Other columns are ignored.
    """

    def render_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, stretch), group in groupby(
            rows, itemgetter("conv_id", "stretch")
        ):
            first_row = next(group)
            is_only_stretch = stretch == 0 and not first_row["is_notice"]
            turn_rows = group if first_row["is_notice"] else chain([first_row], group)
            source = (Turn(row["role"], row["text"]) for row in turn_rows)
            for part, (text, parsed, is_last) in enumerate(
                _render_segments(source, template)
            ):
                yield {
                    "conv_id": conv_id,
                    "segment": (stretch, part),
                    "is_whole": is_only_stretch and part == 0 and is_last,
                    "text": text,
                    "loss_spans": [
                        (p.start, p.end) for p in parsed if p.turn.role in loss_roles
                    ],
                }

    normalized_columns = aliased_columns(
        stretch=f"coalesce(turn DIV {TURNS_PER_STRETCH}, {2**63 - 1}L)",
        role="coalesce(role, '')",
        text="coalesce(text, '')",
        is_notice="false",
    )
    rows = turns.select("conv_id", "turn", *normalized_columns)
    # A sentinel row in stretch 0 flags that other stretches exist. Its null turn sorts first.
    sentinels = (
        rows.filter("stretch != 0")
        .select("conv_id")
        .distinct()
        .select("conv_id", *aliased_columns(stretch="0L", is_notice="true"))
    )
    sorted_rows = (
        rows.unionByName(sentinels, allowMissingColumns=True)
        .repartition("conv_id", "stretch")
        .sortWithinPartitions("conv_id", "stretch", "turn", "role", "text")
    )
    return map_records(
        sorted_rows, render_partition, f"{_id_field_ddl(turns)}, {_SEGMENT_FIELDS}"
    )


def _render_segments(turns: Iterable[Turn], template: Template) -> Iterator[_Segment]:
    """Render turns into segments of bounded length, round-trip validating each full segment."""
    buffered_turns, rendered_turns, length = [], [], 0
    for turn in turns:
        if length >= SEGMENT_CHARS:
            yield _verified(
                "".join(rendered_turns), buffered_turns, template, is_last=False
            )
            buffered_turns, rendered_turns, length = [], [], 0
        buffered_turns.append(turn)
        rendered_turns.append(template.render(turn))
        length += len(rendered_turns[-1])
    if buffered_turns:
        yield _verified("".join(rendered_turns), buffered_turns, template, is_last=True)


def _verified(
    text: str, source: list[Turn], template: Template, is_last: bool
) -> _Segment:
    parsed = template.parse(text)
    if [p.turn for p in parsed] != source:
        raise TemplateParseError("The template's turns run into one another")
    return _Segment(text, parsed, is_last)


def audit_conversations(
    segments: DataFrame, template: Template = Template()
) -> DataFrame:
    """Parse formatted conversations into one audit row each, for reconciliation with the source.

    `turns_sha256` hashes the role, a newline, the text and a newline for each of the `n_turns`.
    `loss_chars` and `loss_sha256` describe the unescaped text under the loss mask. Segments marked
    `is_whole` are audited map-side, so their text is not shuffled. Hashing is sequential, so the
    segments of any other conversation stream through a single task, one batch at a time.
    """

    def audit_single_segments(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            if row["is_whole"]:
                yield {
                    "conv_id": row["conv_id"],
                    "audit": _audit_conversation([row], template),
                }
            else:
                yield row

    def audit_remaining(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, audit), group in groupby(rows, itemgetter("conv_id", "audit")):
            yield {"conv_id": conv_id} | (audit or _audit_conversation(group, template))

    id_field = _id_field_ddl(segments)
    partial_audits = map_records(
        segments,
        audit_single_segments,
        f"{id_field}, {_SEGMENT_FIELDS}, audit struct<{_AUDIT_FIELDS}>",
    )
    sorted_rows = partial_audits.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return map_records(sorted_rows, audit_remaining, f"{id_field}, {_AUDIT_FIELDS}")


def _audit_conversation(segments: Iterable[dict], template: Template) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for segment in segments:
        counts["formatted_chars"] += len(segment["text"])
        for (role, text), _, _ in template.parse(segment["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in segment["loss_spans"]:
            loss_text = unescape(segment["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _id_field_ddl(rows: DataFrame) -> str:
    return f"conv_id {rows.schema['conv_id'].dataType.simpleString()}"
