"""Chat template for rendering conversations as text and parsing them back.

Each turn is delimited by two markers. A marker inside a message is escaped by inserting a backslash after its first
character, and backslashes are doubled. This is lossless and prevents a message from closing its turn or injecting one.
"""

import re
from collections.abc import Iterator

from logmill.session import register_pickle_by_value

register_pickle_by_value(__name__)

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# For any other role, the role name is written between the first two markers.
CUSTOM_ROLE_MARKERS = ("[ROLE]", "[SAYS]", "[/ROLE]")
CONTROL_STRINGS = (
    BOS_TOKEN,
    *CUSTOM_ROLE_MARKERS,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
)

_CONTROL_PATTERN = re.compile("|".join(map(re.escape, CONTROL_STRINGS)))
_ESCAPE_PATTERN = re.compile(
    "|".join(
        [r"\\", *(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL_STRINGS)]
    )
)
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_CLOSING_MARKER = {closing: role for role, (_, closing) in ROLE_MARKERS.items()}


def escape(text: str) -> str:
    """Escape control strings and backslashes in the text."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return the opening marker, escaped message and closing marker for a turn."""
    opening, closing = ROLE_MARKERS.get(role) or (
        f"{CUSTOM_ROLE_MARKERS[0]}{escape(role)}{CUSTOM_ROLE_MARKERS[1]}",
        CUSTOM_ROLE_MARKERS[2],
    )
    return opening, escape(text), closing


def parse_turns(rendered: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each rendered turn."""
    position, custom_role = 0, ""
    for marker in _CONTROL_PATTERN.finditer(rendered):
        content = unescape(rendered[position : marker.start()])
        position = marker.end()
        if marker[0] == CUSTOM_ROLE_MARKERS[1]:
            custom_role = content
        elif (
            marker[0] == CUSTOM_ROLE_MARKERS[2] or marker[0] in _ROLE_BY_CLOSING_MARKER
        ):
            yield _ROLE_BY_CLOSING_MARKER.get(marker[0], custom_role), content
