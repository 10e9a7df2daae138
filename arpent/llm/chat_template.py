"""The default chat template: delimited turns that can be parsed back losslessly.

Special tokens inside a text are escaped by inserting a backslash, and backslashes are doubled. A
text therefore cannot open or close a turn, either for this module's parser or for a tokenizer.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

BOS_TOKEN = "<s>"
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
# For any other role, the role name is written between ROLE_START and ROLE_END.
ROLE_START = "[ROLE]"
ROLE_END = "[SAYS]"
OTHER_END = "[/SAYS]"
SPECIAL_TOKENS = (
    BOS_TOKEN,
    *sum(ROLE_DELIMITERS.values(), ()),
    ROLE_START,
    ROLE_END,
    OTHER_END,
)

_SPECIAL_TOKEN_PATTERN = re.compile(f"({'|'.join(map(re.escape, SPECIAL_TOKENS))})")
_ROLE_BY_OPENING_TOKEN = {
    opening: role for role, (opening, _) in ROLE_DELIMITERS.items()
}


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


def render(turns: Sequence[Turn]) -> str:
    """Render a conversation as a single string, starting with the BOS token."""
    return BOS_TOKEN + render_further(turns)


def render_further(turns: Sequence[Turn]) -> str:
    """Render turns without the BOS token. The output does not depend on earlier turns."""
    parts = []
    for role, text in turns:
        opening, closing = ROLE_DELIMITERS.get(role) or (
            ROLE_START + escape(role) + ROLE_END,
            OTHER_END,
        )
        parts += opening, escape(text), closing
    return "".join(parts)


def parse(formatted: str) -> list[Turn]:
    """Parse the output of :func:`render` back into turns."""
    turns, role = [], None
    parts = _SPECIAL_TOKEN_PATTERN.split(formatted)
    for token, content in zip(parts[1::2], map(unescape, parts[2::2])):
        if token == ROLE_START:
            role = content
        elif token == ROLE_END or token in _ROLE_BY_OPENING_TOKEN:
            turns.append(Turn(_ROLE_BY_OPENING_TOKEN.get(token, role), content))
    return turns


def escape(text: str) -> str:
    """Escape backslashes and special tokens in the text."""
    text = text.replace("\\", "\\\\")
    if "[" in text or "<" in text:
        return _SPECIAL_TOKEN_PATTERN.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}", text
        )
    return text


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)
