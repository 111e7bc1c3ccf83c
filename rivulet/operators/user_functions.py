"""Running user code: table functions, filters, flat maps, combiners, ordered
reducers and aggregators over sorted groups.

Built-in column expressions remain the fast path; these operators exist for
logic that has to be Python. All of them move data in batches, never
one row per call across the JVM boundary, and none collects a whole group:

* a table function is a Python UDTF joined laterally to its input rows, in pickled
  batches: Arrow would take a batch of its own for the few rows of each input;
* a filter is an iterator pandas UDF, prepared once per task before the loop;
* a flat map is ``mapInPandas`` with a new output schema;
* a combiner is folded per Arrow batch on the map side, then the partial
  values (one per key and batch) are folded again after the shuffle;
* an ordered reducer folds each batch's rows in order per key and then folds
  the partial states of a key in the order of their first position;
* an aggregator reads each sorted group as an iterator and emits any number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udtf

from rivulet.session import ship_code


def table_function(df: DataFrame, fn_class: type, return_type: str, arg: str) -> DataFrame:
    """Run a user table function on ``arg`` of every row and append its output
    fields to the input fields; a row for which it emits nothing is dropped.

    ``fn_class`` has an ``eval(self, value)`` generator, as for ``@udtf``.
    """
    ship_code(df.sparkSession)
    fn = udtf(fn_class, returnType=return_type, useArrow=False)
    return df.lateralJoin(fn(F.col(arg).outer()))


def prepared_filter(df: DataFrame, column: str, prepare: Callable[[], Any],
                    keep: Callable[[Any, pd.Series], pd.Series]) -> DataFrame:
    """Keep rows for which ``keep(prepared, values)`` is true; ``prepare`` runs once
    per task, before the first row is tested."""

    ship_code(df.sparkSession)

    @pandas_udf("boolean")
    def decide(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        prepared = prepare()
        for values in batches:
            yield keep(prepared, values)

    return df.filter(decide(F.col(column)))


def flat_map(df: DataFrame, fn: Callable[[Any], Iterable[tuple]], schema: str,
             columns: Sequence[str]) -> DataFrame:
    """Emit the tuples ``fn(row)`` returns for each row (a namedtuple of
    ``columns``), under a new ``schema``; input fields are not carried."""
    ship_code(df.sparkSession)
    names = [f.strip().split(" ")[0] for f in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [out for row in batch.itertuples(index=False) for out in fn(row)]
            yield pd.DataFrame(rows, columns=names)

    return df.select(*columns).mapInPandas(run, schema)


@dataclass
class Combiner:
    """A user aggregate combined partially before the shuffle and finally after:
    ``init`` maps a batch of rows to values, ``combine`` folds a Series of values
    into one (it must be associative), ``zero`` is the empty result."""
    init: Callable[[pd.DataFrame], pd.Series]
    combine: Callable[[pd.Series], Any]
    zero: Any
    value_type: str


PARTIAL_KEY_LIMIT = 100_000


def combine_by_key(df: DataFrame, keys: Sequence[str], combiner: Combiner, out: str,
                   key_limit: int = PARTIAL_KEY_LIMIT) -> DataFrame:
    """One row per key: the combiner folded over the key's rows.

    Each task folds its Arrow batches into one partial value per key, flushing
    when it holds ``key_limit`` keys, so memory stays bounded; after the
    shuffle a key has at most a few partial values per task to fold.
    """
    ship_code(df.sparkSession)
    keys = list(keys)
    partial_schema = ", ".join([f"{f.name} {f.dataType.simpleString()}"
                                for f in df.select(*keys).schema] + [f"_v {combiner.value_type}"])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[pd.DataFrame] = []
        held = 0
        for batch in batches:
            if batch.empty:
                continue
            values = batch[keys].assign(_v=combiner.init(batch).values)
            folded = values.groupby(keys, dropna=False, sort=False)["_v"] \
                           .agg(combiner.combine).reset_index()
            pending.append(folded)
            held += len(folded)
            if held >= key_limit:
                merged = pd.concat(pending).groupby(keys, dropna=False, sort=False)["_v"] \
                           .agg(combiner.combine).reset_index()
                pending, held = [merged], len(merged)
                if held >= key_limit:
                    yield merged
                    pending, held = [], 0
        if pending:
            yield pd.concat(pending).groupby(keys, dropna=False, sort=False)["_v"] \
                    .agg(combiner.combine).reset_index()

    @pandas_udf(combiner.value_type)
    def final(values: pd.Series) -> Any:
        return combiner.combine(values) if len(values) else combiner.zero

    partials = df.select(*df.columns).mapInPandas(partial, partial_schema)
    return partials.groupBy(*keys).agg(final(F.col("_v")).alias(out))


SortedGroup = Callable[[Any, Iterator[tuple]], Iterator[tuple]]


def aggregate_sorted(df: DataFrame, key: str, order: Sequence[str], fn: SortedGroup, schema: str,
                     rows_per_batch: int = 10_000) -> DataFrame:
    """Run the user aggregator ``fn(key, rows)`` over each group of equal ``key`` values.

    ``rows`` yields the group's other columns as tuples, in ``order``; ``fn`` yields any
    number of tuples of ``schema``. Spark sorts the groups on disk where needed and
    both sides are iterators, so memory doesn't grow with a group. A group stays in
    one task, as its order demands.
    """
    ship_code(df.sparkSession)
    names = [f.strip().split(" ")[0] for f in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        found = (out for value, group in groupby(rows, key=itemgetter(0))
                 for out in fn(value, (row[1:] for row in group)))
        while part := list(islice(found, rows_per_batch)):
            yield pd.DataFrame(part, columns=names)

    ordered = df.select(key, *[c for c in df.columns if c != key]).repartition(key).sortWithinPartitions(key, *order)
    return ordered.mapInPandas(run, schema)


@dataclass
class OrderedReducer:
    """A user reducer folding a group's rows in order, starting from nothing.

    ``step(state, row)`` folds one row (``state`` is None at the start) and
    ``merge(earlier, later)`` joins the states of two consecutive runs of rows.
    States are dicts whose fields match ``state_schema``.
    """
    step: Callable[[dict | None, Any], dict]
    merge: Callable[[dict, dict], dict]
    state_schema: str


def reduce_in_order(df: DataFrame, key: str, order: str, reducer: OrderedReducer,
                    key_limit: int = PARTIAL_KEY_LIMIT) -> DataFrame:
    """One row per non-null ``key``: the reducer's final state.

    Rows are range-partitioned and sorted on ``order``, so each task sees a
    contiguous run of the order and folds it per key (flushing at
    ``key_limit`` keys). Every partial state covers a contiguous run, and the
    partial states of a key -- a few per task -- are shuffled by key, sorted
    by their first row and merged in that order in one pass per partition,
    which is exact for any reducer whose ``merge`` matches ``step``.
    """
    ship_code(df.sparkSession)
    key_type = df.schema[key].dataType.simpleString()
    order_type = df.schema[order].dataType.simpleString()
    partial_schema = f"{key} {key_type}, _first {order_type}, {reducer.state_schema}"
    state_names = [f.strip().split(" ")[0] for f in reducer.state_schema.split(",")]

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict = {}
        firsts: dict = {}

        def flush():
            frame = pd.DataFrame([{key: k, "_first": firsts[k], **v} for k, v in states.items()],
                                 columns=[key, "_first", *state_names])
            states.clear()
            firsts.clear()
            return frame

        for batch in batches:
            batch = batch[batch[key].notna()]
            for row in batch.itertuples(index=False):
                k = getattr(row, key)
                if k not in states:
                    firsts[k] = getattr(row, order)
                states[k] = reducer.step(states.get(k), row)
                if len(states) >= key_limit:
                    yield flush()
        if states:
            yield flush()

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # rows arrive clustered by key and sorted by first position; a key may
        # continue into the next Arrow batch, so the open state carries over
        current, state, out = None, None, []
        for batch in batches:
            for row in batch.to_dict("records"):
                part = {n: row[n] for n in state_names}
                if row[key] != current:
                    if current is not None:
                        out.append({key: current, **state})
                    current, state = row[key], part
                else:
                    state = reducer.merge(state, part)
            if len(out) >= key_limit:
                yield pd.DataFrame(out, columns=[key, *state_names])
                out = []
        if current is not None:
            out.append({key: current, **state})
        if out:
            yield pd.DataFrame(out, columns=[key, *state_names])

    n = df.sparkSession.sparkContext.defaultParallelism
    ordered = df.repartitionByRange(n, order).sortWithinPartitions(order)
    partials = ordered.mapInPandas(partial, partial_schema)
    clustered = partials.repartition(key).sortWithinPartitions(key, "_first")
    return clustered.mapInPandas(final, f"{key} {key_type}, {reducer.state_schema}")
