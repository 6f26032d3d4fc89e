"""A parseable chat template with round-trip validation.

chat    = { turn }
turn    = opening content closing | other-opening content other-middle content other-closing
content = { escape | any character that doesn't begin a control token }
escape  = "\\x{" code point in hexadecimal "}"
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from itertools import accumulate

Turn = tuple[str, str]
Span = tuple[int, int]

_ESCAPE = re.compile(r"\\x\{([0-9a-f]{1,5})\}")


class ChatTemplate:
    """A chat format defined by the control tokens that delimit each role's turns.

    ``marks`` maps known roles to their opening and closing tokens. For any other role, the three
    tokens in ``other`` delimit the role name and content. ``reserved`` tokens are not delimiters,
    but are also escaped in content. No control token may be a prefix of another.
    """

    def __init__(
        self,
        marks: Mapping[str, tuple[str, str]],
        other: tuple[str, str, str],
        reserved: Sequence[str] = (),
    ) -> None:
        self._marks, self._other = dict(marks), other
        self._roles = {pair: role for role, pair in marks.items()}
        tokens = sorted(
            {*other, *reserved, *(token for pair in self._roles for token in pair)}
        )
        if len(self._roles) < len(marks) or any(
            map(str.startswith, tokens[1:], tokens)
        ):
            raise ValueError(f"These control strings can't be told apart: {tokens}")
        token_pattern = "|".join(map(re.escape, tokens))
        self._control = re.compile(f"({token_pattern})")
        # Escape levels: (0) nothing; (1) the first character of each control token or escape
        # sequence; (2) any character that could start one, even in combination with later text.
        first_chars = re.escape("".join(token[0] for token in tokens))
        patterns = [
            "(?!)",
            f"(?s)(?={token_pattern}|{_ESCAPE.pattern}).",
            rf"[\\{first_chars}]",
        ]
        self._levels = list(map(re.compile, patterns))

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[Span], int]:
        """Render turns and return the text, content spans and number of escaped turns.

        The text parses back to exactly the input turns. Only turns that would otherwise fail this
        round trip are escaped.
        """
        rendered = [self._write(turn, 0) for turn in turns]
        unescaped = rendered
        for level in range(1, len(self._levels) + 1):
            text = "".join(rendered)
            parsed_turns, spans = self.parse(text)
            if parsed_turns == list(turns):
                return text, spans, sum(map(str.__ne__, unescaped, rendered))
            if level < len(self._levels):
                rendered = [
                    (
                        turn_text
                        if self.parse(turn_text)[0] == [turn]
                        else self._write(turn, level)
                    )
                    for turn_text, turn in zip(rendered, turns)
                ]
        raise ValueError(
            "The template's control strings clash with the escapes themselves"
        )

    def parse(self, text: str) -> tuple[list[Turn], list[Span]]:
        """Parse text into turns and their content spans, stopping at the first syntax error."""
        segments = self._control.split(text)
        end_offsets = list(accumulate(map(len, segments)))
        turns, spans, pos = [], [], 0
        while not segments[pos]:
            if (
                role := self._roles.get(tuple(segments[pos + 1 : pos + 4 : 2]))
            ) is not None:
                pos += 4
            elif tuple(segments[pos + 1 : pos + 6 : 2]) == self._other:
                role, pos = unescape(segments[pos + 2]), pos + 6
            else:
                break
            turns.append((role, unescape(segments[pos - 2])))
            spans.append((end_offsets[pos - 3], end_offsets[pos - 2]))
        return turns, spans

    def _write(self, turn: Turn, level: int) -> str:
        role, text = (
            self._levels[level].sub(_escape, field) if level else field
            for field in turn
        )
        if turn[0] in self._marks:
            return text.join(self._marks[turn[0]])
        opening, middle, closing = self._other
        return f"{opening}{role}{middle}{text}{closing}"


def unescape(content: str) -> str:
    """Decode the escape sequences in a rendered turn's content."""
    return _ESCAPE.sub(lambda match: chr(int(match[1], 16)), content)


def _escape(character: re.Match) -> str:
    return f"\\x{{{ord(character[0]):x}}}"


INSTRUCTION_TEMPLATE = ChatTemplate(
    marks={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[RESP]", "</s>"),
    },
    other=("[ROLE]", "[/ROLE]", "[/TURN]"),
    reserved=["<s>"],
)
