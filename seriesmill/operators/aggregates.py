"""Aggregates written by users, which work on groups of any size.

An aggregate says how to start, add a value, merge two states and finish.  Every task
reduces its own rows to one state per group, and only states are shuffled, so a group
with most of the rows is worked on by all tasks.
"""

from __future__ import annotations

import functools
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# States that a task holds before it passes them on.
GROUPS_HELD = 100_000


@dataclass(frozen=True)
class Aggregate:
    """``merge`` must give the same however values are dealt and ordered; states are pickled between tasks."""

    start: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], dict[str, Any]]


def aggregate_groups(df: DataFrame, by: list[str], value: str, aggregate: Aggregate, result: str) -> DataFrame:
    """One row per group with the columns of ``result`` (a schema), as ``finish`` gives them by name.

    Every value is added, NULL too.
    """
    keys = StructType([df.schema[c] for c in by])
    states = StructType([*keys.fields]).add("_state", "binary")
    finished = StructType([*keys.fields, *StructType.fromDDL(result).fields])
    state_schema, result_schema = to_arrow_schema(states), to_arrow_schema(finished)

    def reduced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, Any] = {}

        def emptied() -> pa.RecordBatch:
            rows = [dict(zip(by, key)) | {"_state": pickle.dumps(state)} for key, state in held.items()]
            held.clear()
            return pa.RecordBatch.from_pylist(rows, state_schema)

        for batch in batches:
            *key_columns, values = (c.to_pylist() for c in batch.columns)
            for *key, v in zip(*key_columns, values):
                key = tuple(key)
                held[key] = aggregate.add(held[key] if key in held else aggregate.start(), v)
            if len(held) > GROUPS_HELD:
                yield emptied()
        yield emptied()

    def merged(table: pa.Table) -> pa.Table:
        state = functools.reduce(aggregate.merge, map(pickle.loads, table.column("_state").to_pylist()))
        return pa.Table.from_pylist([table.slice(0, 1).select(by).to_pylist()[0] | aggregate.finish(state)], result_schema)

    rows = df.select(*by, F.col(value).alias("_value"))
    return rows.mapInArrow(reduced, states).groupBy(*by).applyInArrow(merged, finished)


# Logarithms are summed as whole multiples of 2^-60, so the sum does not depend on the order.
_UNIT = 1 << 60

GEOMETRIC_MEAN = Aggregate(
    start=lambda: (0, 0),
    add=lambda s, v: (s[0] + 1, s[1] + round(math.log(v) * _UNIT)) if v is not None and v > 0 else s,
    merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
    finish=lambda s: {"n": s[0], "geometric_mean": math.exp(s[1] / s[0] / _UNIT) if s[0] else None})
"""Geometric mean of the values above 0; others are passed over."""
