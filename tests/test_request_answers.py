"""A word's requests, answered from its changes: odd rows and the state that is kept."""

from __future__ import annotations

import pandas as pd
import pytest

from rivulet.streaming.request_answers import answer_word

SECOND = 1_000_000


class WordState:
    """What ``answer_word`` uses of a group's state, with the watermark as a plain number of seconds."""

    exists, hasTimedOut, get, timeout = False, False, None, None

    def __init__(self):
        self.watermark = 0

    def getCurrentWatermarkMs(self):
        return 1000 * self.watermark

    def update(self, value):
        self.get, self.exists = value, True

    def setTimeoutTimestamp(self, timeout):
        self.timeout = timeout


def rows(*found):
    """(at, change, request_id) as Spark hands them over: columns with a null come as floats."""
    return pd.DataFrame([(None if at is None else at * SECOND, *rest) for at, *rest in found],
                        columns=["at", "change", "request_id"]).astype("float64")


def answers(state, *batches):
    return sorted(tuple(r) for frame in answer_word(("w",), iter(batches), state) for r in frame.itertuples(index=False))


@pytest.mark.filterwarnings("ignore:invalid value")
def test_requests_wait_for_the_watermark_and_count_earlier_changes():
    state = WordState()
    # Two batches, unordered; a message without a time counts from the start, a request without one sees none but these.
    assert answers(state, rows((5, 2, None), (4, None, 1), (None, 1, None)), rows((9, None, 2), (3, 1, None), (5, None, 3))) == []
    assert state.timeout == 4 * 1000 + 1
    state.watermark, state.hasTimedOut = 6, True
    assert answers(state) == [(1, "w", 2), (3, "w", 4)]
    assert state.get[0] == 4 and state.timeout == 9 * 1000 + 1
    state.hasTimedOut = False
    assert answers(state, rows((None, None, 4)), rows((8, -1, None))) == [(4, "w", 4)]
    state.watermark, state.hasTimedOut = 10, True
    assert answers(state) == [(2, "w", 3)]
