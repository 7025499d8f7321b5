"""Chat template grammar, with a parser that validates all rendered output.

chat  = turn*
turn  = opening field separator field closing gap
field = (escape and an escapable character | any character that starts no control string)*
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from typing import NamedTuple

Turn = tuple[str, str]
"""A ``(role, text)`` pair."""

# Escape levels: nothing, only escape characters and control strings, or every escapable character.
_NOTHING, _CONFLICTS, _EVERYTHING = range(3)
_ESCAPE_LEVELS_ASCENDING = sorted(
    product((_NOTHING, _CONFLICTS, _EVERYTHING), repeat=2), key=sum
)


class ChatParseError(ValueError):
    """Raised when a text does not match the template's grammar."""


class ParsedTurn(NamedTuple):
    """A turn with the start and end offsets of its escaped text, in code points."""

    role: str
    text: str
    start: int
    end: int


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit a turn. Roles missing from ``labels`` are rendered as is."""

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    gap: str = "\n"
    escape: str = "\\"
    labels: tuple[tuple[str, str], ...] = (
        ("system", "System"),
        ("user", "User"),
        ("assistant", "Assistant"),
    )

    split_controls: bool = False
    """Escape an embedded control string after its first character, so it never appears intact.

    Tokenizers ignore escaping. Set this if the control strings are special tokens.
    """

    def __post_init__(self):
        literals = [
            self.opening,
            self.separator,
            self.closing,
            *(label for _, label in self.labels),
        ]
        if (
            len(self.escape) != 1
            or not all(literals)
            or self.escape in "".join(literals)
        ):
            raise ValueError(
                "a template needs one escape character, and strings without it"
            )
        self.render([(role, "") for role, _ in self.labels])

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn]]:
        """Return a text that parses back to exactly ``turns``, along with the parsed turns.

        Each turn is first rendered unescaped, and escaping increases only until it round-trips.
        Backslashes in paths and formulas therefore usually stay unchanged.
        """
        for render_turn in (self._with_least_escaping, self._written):
            text = "".join(map(render_turn, turns))
            if (parsed := self._recovered(text, turns)) is not None:
                return text, parsed
        raise ValueError(f"{self} cannot tell its own labels and control strings apart")

    def parse(self, text: str) -> list[ParsedTurn]:
        """Parse a rendered text into turns in a single left-to-right pass."""

        def consume(expected: str, pos: int) -> int:
            if not text.startswith(expected, pos):
                raise ChatParseError(f"expected {expected!r} at position {pos}")
            return pos + len(expected)

        turns, pos = [], 0
        while pos < len(text):
            pos = consume(self.opening, pos)
            label = text[pos : self._role.end(text, pos)]
            start = consume(self.separator, pos + len(label))
            end = self._text.end(text, start)
            pos = consume(self.closing + self.gap, end)
            role = self._roles_by_label.get(label, self._role.unescaped(label))
            turns.append(ParsedTurn(role, self.unescape(text[start:end]), start, end))
        return turns

    def unescape(self, escaped_text: str) -> str:
        """Return a turn's original text, given its slice of the rendered text."""
        return self._text.unescaped(escaped_text)

    def _with_least_escaping(self, turn: Turn) -> str:
        for levels in _ESCAPE_LEVELS_ASCENDING:
            if self._recovered(rendered := self._written(turn, *levels), [turn]):
                break
        return rendered

    def _written(
        self, turn: Turn, role_level: int = _EVERYTHING, text_level: int = _EVERYTHING
    ) -> str:
        role, text = turn
        label = dict(self.labels).get(role) or self._role.escaped(role, role_level)
        escaped_text = self._text.escaped(text, text_level)
        return f"{self.opening}{label}{self.separator}{escaped_text}{self.closing}{self.gap}"

    def _recovered(
        self, text: str, expected: Sequence[Turn]
    ) -> list[ParsedTurn] | None:
        """Return the parsed turns if ``text`` parses to ``expected``, otherwise None."""
        try:
            parsed = self.parse(text)
        except ChatParseError:
            return None
        return parsed if [turn[:2] for turn in parsed] == list(expected) else None

    @cached_property
    def _roles_by_label(self) -> dict[str, str]:
        return {label: role for role, label in self.labels}

    @cached_property
    def _text(self) -> "_Field":
        return _Field(self.escape, [self.opening, self.closing], self.split_controls)

    @cached_property
    def _role(self) -> "_Field":
        """The role field. Escaping the first letter disambiguates a role spelled like a label."""
        controls = [self.opening, self.separator, self.closing]
        initials = [label[0] for label in self._roles_by_label]
        return _Field(self.escape, controls, self.split_controls, initials)


class _Field:
    """A free-text field terminated by the next unescaped control string."""

    def __init__(
        self,
        escape: str,
        controls: list[str],
        split: bool,
        extra_escapable: Sequence[str] = (),
    ):
        parts = [
            (text[:1], text[1:]) if split and text[1:] else ("", text)
            for text in controls
        ]
        split_pattern = "|".join(
            f"(?<={re.escape(head)})(?={re.escape(tail)})" for head, tail in parts
        )
        escapable = [
            escape,
            *(head + tail[0] for head, tail in parts),
            *extra_escapable,
        ]
        escapable_pattern = f"[{''.join(map(re.escape, escapable))}]"
        control_pattern = "|".join(map(re.escape, controls))
        escape_pattern = re.escape(escape)
        self.escape = escape
        self.pairs = re.compile(f"{escape_pattern}({escapable_pattern})")
        self.tokens = re.compile(
            f"{escape_pattern}{escapable_pattern}|({control_pattern})"
        )
        self.marked = {
            _CONFLICTS: re.compile(f"(?={escape_pattern})|{split_pattern}"),
            _EVERYTHING: re.compile(f"(?={escapable_pattern})"),
        }

    def end(self, text: str, start: int) -> int:
        control_starts = (
            token.start() for token in self.tokens.finditer(text, start) if token[1]
        )
        return next(control_starts, len(text))

    def escaped(self, value: str, level: int) -> str:
        return (
            value
            if level == _NOTHING
            else self.escape.join(self.marked[level].split(value))
        )

    def unescaped(self, escaped_text: str) -> str:
        return self.pairs.sub(r"\1", escaped_text)


# The ChatML format. Its two delimiters are special tokens in the vocabularies that use it.
CHATML = ChatTemplate(
    "<|im_start|>", "\n", "<|im_end|>", labels=(), split_controls=True
)
