"""The word split rule in plain Python, for user functions that run on
executors inside pandas or table functions. Same rule as
``rivulet.functions.text.tokenize``."""

from __future__ import annotations

import re

# ASCII white space: space, tab, LF, VT, FF, CR.
_WHITESPACE = re.compile(r"[ \t\n\x0b\f\r]+")


def split_text(text: str | None) -> list[str]:
    """Tokens of ``text``: trailing empty tokens dropped, a leading empty token kept
    when the text starts with white space and holds another character, one empty
    token for empty text and none for blank or null text."""
    if text is None:
        return []
    if text == "":
        return [""]
    stripped = text.rstrip(" \t\n\x0b\f\r")
    if stripped == "":
        return []
    return _WHITESPACE.split(stripped)
