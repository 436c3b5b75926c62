r"""Render conversations with a chat template and parse them back losslessly.

Assistant turns use ``<s>assistant\ntext</s>``, and all other turns use ``[INST]role\ntext[/INST]``. Roles
and texts are escaped by doubling backslashes and inserting a backslash after the first character of
each control string, so content can never open or close a turn.
"""

import re

ASSISTANT = "assistant"
CONTROL_STRINGS = ("<s>", "</s>", "[INST]", "[/INST]")

_NEEDS_ESCAPE_PATTERN = re.compile("|".join(map(re.escape, ("\\", *CONTROL_STRINGS))))
_ESCAPE_SEQUENCE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile(
    r"(?:<s>|\[INST\])([^\n]*)\n(.*?)(?:</s>|\[/INST\])", re.DOTALL
)


def escape(text: str) -> str:
    return _NEEDS_ESCAPE_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text
    )


def unescape(text: str) -> str:
    return _ESCAPE_SEQUENCE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], text
    )


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's header, body and footer. Newlines in the role are escaped, since a newline ends the header."""
    open_tag, close_tag = (
        CONTROL_STRINGS[:2] if role == ASSISTANT else CONTROL_STRINGS[2:]
    )
    return open_tag + escape(role).replace("\n", "\\n") + "\n", escape(text), close_tag


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation into ``(role, text)`` pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]
