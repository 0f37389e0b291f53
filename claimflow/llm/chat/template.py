r"""Chat templates defined by a grammar, so that rendered text can be parsed back into turns.

::

    conversation = turn*
    turn         = turn_start role role_end text turn_end separator

Rendered roles and texts never contain a control string, so parsing is unambiguous. In a text, a
control string is escaped by inserting a backslash after its first character, and one that already
looks escaped gets an extra backslash. Roles are escaped by percent-encoding.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple
from urllib.parse import quote, unquote


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A parsed turn and the code point span of its escaped text in the formatted conversation."""

    turn: Turn
    start: int
    end: int


class ChatSyntaxError(ValueError):
    """Raised when text does not match the template's grammar."""


@dataclass(frozen=True)
class ChatTemplate:
    """The turn delimiters of a chat format. ``controls`` lists all special token strings."""

    turn_start: str
    role_end: str
    turn_end: str
    separator: str
    controls: tuple[str, ...]

    def __post_init__(self):
        if (
            not {self.turn_start, self.turn_end} <= set(self.controls)
            or not self.role_end
        ):
            raise ValueError(
                "a turn must start and end with a control string, and end its role"
            )
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string has at least two characters, and no backslash"
            )

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn]]:
        """Return the formatted conversation and its parsed turns, verified to match the input."""
        formatted = "".join(map(self._render_turn, turns))
        parsed = self.parse(formatted)
        if [item.turn for item in parsed] != list(turns):
            raise ChatSyntaxError("the template's turns run into each other")
        return formatted, parsed

    def parse(self, formatted: str) -> list[ParsedTurn]:
        """Parse a formatted conversation into turns in a single left-to-right pass."""
        turns, position = [], 0
        while position < len(formatted):
            role_start = self._skip(formatted, position, self.turn_start)
            role_end = self._field_end(formatted, role_start, self._role_stop)
            start = self._skip(formatted, role_end, self.role_end)
            end = self._field_end(formatted, start, self._text_stop)
            position = self._skip(formatted, end, self.turn_end + self.separator)
            turn = Turn(
                unquote(formatted[role_start:role_end]),
                self.unescape(formatted[start:end]),
            )
            turns.append(ParsedTurn(turn, start, end))
        return turns

    def unescape(self, text: str) -> str:
        """Unescape the control strings in text taken from a formatted conversation."""
        return self._escape_mark.sub("", text) if "\\" in text else text

    def _render_turn(self, turn: Turn) -> str:
        """Render a turn with the least escaping that lets it round-trip through the parser."""
        for role, text in self._escalations(turn):
            header = self.turn_start + role + self.role_end
            formatted = header + text + self.turn_end + self.separator
            try:
                if [item.turn for item in self.parse(formatted)] == [turn]:
                    return formatted
            except ChatSyntaxError:
                continue
        raise ChatSyntaxError(
            f"the template can't express a turn of the role {turn.role!r}"
        )

    def _escalations(self, turn: Turn) -> Iterator[Turn]:
        """Yield the turn unchanged, then cumulatively escape each control string and the role."""
        yield turn
        text = turn.text
        for control in self.controls:
            text, n_escaped = re.subn(_escape_pattern(control, ""), r"\\", text)
            if n_escaped:
                yield Turn(turn.role, text)
        yield Turn(quote(turn.role, safe=""), text)

    @staticmethod
    def _skip(formatted: str, position: int, delimiter: str) -> int:
        if not formatted.startswith(delimiter, position):
            raise ChatSyntaxError(f"expected {delimiter!r} at character {position}")
        return position + len(delimiter)

    @staticmethod
    def _field_end(formatted: str, start: int, stop_pattern: re.Pattern) -> int:
        match = stop_pattern.search(formatted, start)
        return match.start() if match else len(formatted)

    @cached_property
    def _text_stop(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self.controls)))

    @cached_property
    def _role_stop(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, (self.role_end, *self.controls))))

    @cached_property
    def _escape_mark(self) -> re.Pattern:
        return re.compile(
            "|".join(_escape_pattern(control, r"\\") for control in self.controls)
        )


def _escape_pattern(control: str, marker: str) -> str:
    """Build a regex for ``marker`` after the first character of a possibly escaped control string."""
    return rf"(?<={re.escape(control[0])}){marker}(?=\\*{re.escape(control[1:])})"


CHATML = ChatTemplate(
    turn_start="<|im_start|>",
    role_end="\n",
    turn_end="<|im_end|>",
    separator="\n",
    controls=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
)

ROLE_HEADERS = ChatTemplate(
    turn_start="<|start_header_id|>",
    role_end="<|end_header_id|>\n\n",
    turn_end="<|eot_id|>",
    separator="",
    controls=(
        "<|start_header_id|>",
        "<|end_header_id|>",
        "<|eot_id|>",
        "<|begin_of_text|>",
        "<|end_of_text|>",
    ),
)
