"""The word split rule and the sensitive-word blocklist.

Split rule: split on runs of ASCII white space (space, tab, LF, VT, FF, CR).
Trailing empty tokens are dropped; a leading empty token is kept when the
text starts with white space and holds another character; empty text gives
one empty token; blank or null text gives none. Case, punctuation, U+00A0 and
other non-ASCII characters stay inside tokens. This is the behaviour of
``String.split("\\\\s+")`` on the JVM, which counting jobs have always used.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as a regular expression: space, tab, LF, VT, FF, CR.
WHITESPACE = r"[ \t\n\x0B\f\r]+"
# The look-behind starts a match at the beginning of a run only, so long inner runs stay cheap.
TRAILING_WHITESPACE = r"(?<![ \t\n\x0B\f\r])[ \t\n\x0B\f\r]++\z"

# The sensitive words the word counters drop, matched exactly and case-sensitively.
BLOCKED_WORDS = ("fuck", "cnm", "sb")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str) -> Column:
    """``array<string>`` of the tokens of ``text`` under the split rule (null for null)."""
    text = _col(text)
    stripped = F.regexp_replace(text, TRAILING_WHITESPACE, "")
    return (F.when(text == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, WHITESPACE, -1)))


def is_blocked(word: Column | str, blocked: Iterable[str] = BLOCKED_WORDS) -> Column:
    """True for an exact blocklist match; null words are never blocked."""
    word = _col(word)
    return F.coalesce(word.isin(list(blocked)), F.lit(False))


def report_line(word: Column | str, count: Column | str) -> Column:
    """A ``word / count`` report line."""
    return F.format_string("%s / %d", _col(word), _col(count))
