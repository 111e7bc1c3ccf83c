"""Clean texts line by line, then reject documents that lost too much.

A line fails when it

* is mostly marks: more than ``MOST_MARKS`` of its characters are ASCII punctuation;
* is navigation: it has ``MENU_MARKS`` separators such as ``|``, or is a short line of menu words;
* is boilerplate: it holds a phrase of site notices and has at most ``NOTICE_WORDS`` words;
* stutters: more than half of its words repeat the word before;
* is a fragment: fewer than ``FRAGMENT_WORDS`` words and no closing punctuation.

Failing lines are removed. A document goes if it loses more than ``MOST_LOST``
of its characters (white space aside), has fewer than ``LEAST_WORDS`` words, or
repeats itself: more than ``MOST_REPEATED`` percent of its words lie in windows
of eight words that the text holds twice or more.
"""

from __future__ import annotations

import re
from operator import eq
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from rivulet.llm.texts import add_text_columns, read_documents

LEAST_WORDS = 20
MOST_REPEATED = 30
REPEAT_WORDS = 8
MOST_MARKS = 0.15
MENU_MARKS = 3
NOTICE_WORDS = 30
FRAGMENT_WORDS = 4
MOST_LOST = 0.5

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
_MARKS = re.compile(r"[!-/:-@\[-`{-~]+")
_MENU = re.compile(r"[|»›•·]| > ")
_MENU_WORDS = {"home", "about", "contact", "login", "logout", "register", "search", "menu", "next",
               "previous", "back", "top", "share", "print", "help", "sitemap", "archive", "faq"}
_NOTICE = re.compile(
    r"all rights reserved|cookie|javascript|privacy policy|terms of (?:use|service)|sign (?:in|up)"
    r"|log in|subscribe to|click here|read more|powered by|alle rechte vorbehalten|datenschutz"
    r"|tous droits réservés|mentions légales|todos los derechos reservados", re.IGNORECASE)
_CLOSING = tuple(".!?:;…。！？\"')]»”’|")


class TextCounts(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def repeated_words(words: list) -> int:
    """How many words lie in windows of ``REPEAT_WORDS`` words that occur twice or more."""
    if len(words) <= REPEAT_WORDS:
        return 0
    number: dict = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), dtype=np.int64, count=len(words))
    width = 1
    while width < REPEAT_WORDS:  # number the windows of twice the width by their two halves
        pairs = ids[:-width] * (int(ids.max()) + 1) + ids[width:]
        _, ids = np.unique(pairs, return_inverse=True)
        width *= 2
    repeated = np.bincount(ids)[ids] > 1
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(repeated)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + REPEAT_WORDS, -1)
    return int((np.cumsum(edges) > 0).sum())


def count_text(text: str) -> TextCounts:
    words = text.encode("utf-8", "replace").split()  # bytes split at ASCII white space only
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return TextCounts(len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
                      len(lines) - len(set(lines)), repeated_words(words))


def line_fails(line: str) -> bool:
    """Whether a line that isn't blank breaks one of the rules above."""
    if len(line) - len(_MARKS.sub("", line)) > MOST_MARKS * len(line):
        return True
    tokens = line.split()
    words = len(tokens)
    if 2 * sum(map(eq, tokens, tokens[1:])) > words:
        return True
    if words <= NOTICE_WORDS and _NOTICE.search(line):
        return True
    if len(_MENU.findall(line)) >= MENU_MARKS:
        return True
    if words < FRAGMENT_WORDS:
        return not line.endswith(_CLOSING)
    return words <= 12 and sum(w.lower() in _MENU_WORDS for w in tokens) * 2 > words


def clean_text(text: str) -> tuple[str, float]:
    """The text without its failing lines, and the share of characters that they held."""
    kept, lost, total = [], 0, 0
    for line in text.split("\n"):
        bare = line.strip()
        total += len(bare)
        if bare and line_fails(bare):
            lost += len(bare)
        else:
            kept.append(line)
    return "\n".join(kept), lost / total if total else 0.0


_RESULT = StructType([*(StructField(name, LongType()) for name in TextCounts._fields),
                      StructField("base_failed", BooleanType()), StructField("lost", DoubleType()),
                      StructField("kept", BooleanType()), StructField("clean_text", StringType())])


def judge_texts(docs: DataFrame, text: str = "text", with_text: bool = True) -> DataFrame:
    """``docs`` with the counts, the verdict ``kept`` and ``clean_text`` of each whole text.

    A null or empty text has no words and is rejected. ``clean_text`` is null
    where nothing was removed, or always with ``with_text=False``. Earlier
    columns with these names are replaced; all rows and other columns are kept.
    """
    def judge(value: str | None) -> tuple:
        value = value or ""
        counts = count_text(value)
        failed = (counts.n_words < LEAST_WORDS
                  or 100 * counts.n_repeat_words > MOST_REPEATED * counts.n_words)
        cleaned, lost = clean_text(value)
        return (*counts, failed, lost, not failed and lost <= MOST_LOST,
                cleaned if with_text and lost else None)

    def start():
        return lambda texts: list(zip(*map(judge, texts))) if texts else [[]] * len(_RESULT)

    return add_text_columns(docs, text, start, _RESULT)


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document of a data folder."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return judge_texts(docs, with_text=False).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "lost")
