"""The built-in chat template, whose output can be parsed back into messages losslessly."""

import re
from collections.abc import Callable, Sequence

Message = dict[str, str]
Template = Callable[[Sequence[Message]], str]

BEGIN = "<s>"
# Opening and closing markers for the standard roles. Any other role name is written between ROLE markers.
_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_ROLE_BY_OPENING_MARKER = {opening: role for role, (opening, _) in _MARKERS.items()}
_CONTROL = re.compile(r"(</?s>|\[/?(?:SYS|INST|REPLY|ROLE|END)\])")
# Matches the position after the first character of a control token, including one already escaped with backslashes.
_ESCAPE_POSITION = (
    r"(?:(?<=<)(?=\\*/?s>)|(?<=\[)(?=\\*/?(?:SYS|INST|REPLY|ROLE|END)\]))"
)
_ESCAPE = re.compile(_ESCAPE_POSITION)
_UNESCAPE = re.compile(_ESCAPE_POSITION + r"\\")


def escape(text: str) -> str:
    """Escape control tokens with a backslash so that content cannot inject a turn. Other text is unchanged."""
    return _ESCAPE.sub(r"\\", text) if "<" in text or "[" in text else text


def unescape(text: str) -> str:
    """Remove the backslashes added by ``escape``."""
    return _UNESCAPE.sub("", text) if "\\" in text else text


def render_marked(messages: Sequence[Message]) -> str:
    """Render messages, each with a ``role`` and a ``content``, as in ``<s>[INST]Hi[/INST][REPLY]Hello</s>``."""
    parts = [BEGIN]
    for message in messages:
        opening, closing = _MARKERS.get(message["role"]) or (
            f"[ROLE]{escape(message['role'])}[/ROLE]",
            "[END]",
        )
        parts += [opening, escape(message["content"]), closing]
    return "".join(parts)


def parse_marked(rendered: str) -> list[Message]:
    """Parse the output of ``render_marked`` back into messages."""
    parts = _CONTROL.split(rendered)
    messages = []
    for before, marker, after in zip(
        parts[:-1:2], parts[1::2], parts[2::2], strict=True
    ):
        role = (
            unescape(before)
            if marker == "[/ROLE]"
            else _ROLE_BY_OPENING_MARKER.get(marker)
        )
        if role is not None:
            messages.append({"role": role, "content": unescape(after)})
    return messages
