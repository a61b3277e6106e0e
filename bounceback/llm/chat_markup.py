"""A ChatML-style template that delimits turns with special tokens and round-trips losslessly."""

import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

START, END = "<|im_start|>", "<|im_end|>"

_TURN_PATTERN = re.compile(
    f"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL
)
_TOKEN_START_PATTERN = re.compile(r"<(\\*\|)")
_ESCAPED_TOKEN_START_PATTERN = re.compile(r"<\\(\\*\|)")


class Message(NamedTuple):
    """One turn of a conversation."""

    role: str
    text: str


def render(messages: Sequence[Message]) -> str:
    """Render each turn as ``START``, the URL-encoded role, a newline, escaped text and ``END``."""
    return "".join(
        f"{START}{quote(role)}\n{escape(text)}{END}\n" for role, text in messages
    )


def parse(formatted: str) -> list[Message]:
    """Parse the output of ``render`` back into messages."""
    return [
        Message(unquote(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def escape(text: str) -> str:
    """Add a backslash inside every ``<|``, even if already escaped, to prevent special tokens."""
    return _TOKEN_START_PATTERN.sub(r"<\\\1", text) if "<" in text else text


def unescape(text: str) -> str:
    """Remove the backslashes added by ``escape``."""
    return _ESCAPED_TOKEN_START_PATTERN.sub(r"<\1", text)
