"""User table functions: their rows beside the input's fields, and how these travel."""

from __future__ import annotations

from rivulet.operators.user_functions import table_function
from rivulet.plans.user_functions import SplitWords

SENTENCES = [(1, "a b"), (1, "a b"), (2, None), (3, ""), (4, " \t"), (5, " é\U0001f600 "), (None, "x")]


def split(spark):
    return table_function(spark.createDataFrame(SENTENCES, "id int, sentence string"), SplitWords,
                          "pos: int, word: string", "sentence")


def test_each_emitted_row_follows_the_fields_of_its_input(spark):
    assert sorted(map(tuple, split(spark).collect()), key=str) == sorted(
        2 * [(1, "a b", 0, "a"), (1, "a b", 1, "b")] + [
            (3, "", 0, ""), (5, " é\U0001f600 ", 0, ""), (5, " é\U0001f600 ", 1, "é\U0001f600"), (None, "x", 0, "x")], key=str)


def test_inputs_share_a_batch(spark):
    """An Arrow table function sends one batch for each input row."""
    plan = split(spark)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPythonUDTF" in plan and "ArrowEvalPythonUDTF" not in plan
